"""Test helpers for comparing results with their SQL definitions and building small raw datasets."""

import io
import math
import os
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from decimal import ROUND_HALF_UP, Decimal
from itertools import zip_longest
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from erario import rules
from erario.columns import INSTRUMENT_QUESTIONS, TAX_AMOUNTS
from erario.definitions import build_standalone_sql
from erario.sources import schemas

RAW_SCHEMAS = {
    "revenue_lines": schemas.REVENUE_LINES,
    "tax_filings": schemas.TAX_FILINGS,
    "tax_forms": schemas.TAX_FORMS,
    "entity_classes": schemas.ENTITY_CLASSES,
    "survey_returns": schemas.survey_returns(INSTRUMENT_QUESTIONS),
    "revenue_files": schemas.LANDED_FILES,
    "survey_archives": schemas.LANDED_FILES,
}
FUNDING_SOURCE_BY_CATEGORY = {
    category: name for name, category in rules.FUNDING_SOURCES.items()
}


def get_sample_dir(size: str) -> str:
    """Return the directory of the shared sample dataset of the given size."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / size)


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB and return its result."""
    return run_duckdb_query(build_standalone_sql(name), data_dir)


def to_tuples(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, optionally selecting a subset of columns."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def assert_rows_equal(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""

    def sort_key(row: Sequence) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = Counter(map(tuple, actual))
    expected = Counter(map(tuple, expected))
    extra_rows = sorted((actual - expected).elements(), key=sort_key)
    missing_rows = sorted((expected - actual).elements(), key=sort_key)
    for extra, missing in zip_longest(extra_rows, missing_rows, fillvalue=()):
        assert len(extra) == len(missing) and all(
            map(values_match, extra, missing)
        ), f"{extra} != {missing}"


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring order."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert {f.name: f.type for f in actual_table.schema} == {
        f.name: f.type for f in expected.schema
    }
    assert_rows_equal(
        to_tuples(actual_table, *expected.column_names), to_tuples(expected)
    )


def physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as formatted text."""
    with redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def get_write_stage_peak_memory(
    spark: SparkSession, job: Callable[[], object], rows: int
) -> int:
    """Run a job and return the peak execution memory (bytes) of stages writing ``rows`` records."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        status_store.lastStageAttempt(max(info.stageIds))
        for info in job_infos
        if info.stageIds
    )
    return max(
        stage.peakExecutionMemory() for stage in stages if stage.outputRecords() == rows
    )


def number(text: object) -> Decimal | None:
    """Parse text as an exact Decimal, or return None if it is not numeric."""
    numeric_match = re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", str(text), re.ASCII
    )
    return Decimal(text) if numeric_match else None


def whole(text: object) -> int | None:
    """Parse text as a 32-bit integer, or return None if malformed, fractional or out of range."""
    value = number(text)
    in_range = value is not None and -(2**31) <= value < 2**31
    return int(value) if in_range and value == value.to_integral_value() else None


def parse_amount(text: object) -> Decimal | None:
    """Parse a monetary amount, rounding half away from zero to cents. Return None if invalid."""
    value = number(text)
    in_range = value is not None and value.copy_abs() < Decimal("9999999999999999.995")
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP) if in_range else None


def write_file(path: Path, content: bytes) -> Path:
    """Write a file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return path


def write_raw_tables(raw_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write raw Parquet tables. Omitted tables are empty; ``line_no`` defaults to row number."""
    raw_dir.mkdir(parents=True, exist_ok=True)
    for table_name, schema in RAW_SCHEMAS.items():
        rows = [
            {"line_no": line_no, **row}
            for line_no, row in enumerate(tables.get(table_name, ()), 1)
        ]
        arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(arrow_table, raw_dir / f"{table_name}.parquet")
    return str(raw_dir)


def line(
    collected: str | None, category: str = rules.OWN, place: str = "010101", **overrides
) -> dict:
    """Build a municipal revenue ledger row."""
    return {
        "sec_ejec": "300001",
        "ano_doc": 2022,
        "mes_doc": 1,
        "nivel_gobierno_nombre": rules.LOCAL_LEVEL,
        "departamento_ejecutora": place[:2],
        "provincia_ejecutora": place[2:4],
        "distrito_ejecutora": place[4:],
        "departamento_ejecutora_nombre": f"D{place[:2]}",
        "provincia_ejecutora_nombre": f"P{place[:4]}",
        "rubro_nombre": FUNDING_SOURCE_BY_CATEGORY[category],
        "monto_pia": "0",
        "monto_pim": "0",
        "monto_recaudado": collected,
        **overrides,
    }


def filing(
    billed: str | None = "0", collected: str | None = "0", entity: int = 1, **overrides
) -> dict:
    """Build an annual tax filing row with a distinct ubigeo for each entity."""
    return {
        "sec_ejec": f"3{entity:05d}",
        "ubigeo": f"01{100 + entity:04d}",
        "ano_aplicacion": 2023,
        "periodo": 1,
        "formulario_id": 1,
        "ano_estadistica": 2022,
        "mes_estadistica": 13,
        **dict.fromkeys(TAX_AMOUNTS, "0"),
        "mon_emisionpredial_afecto": billed,
        "mon_recaudactual_ordin": collected,
        **overrides,
    }


def make_class_assignment(
    class_name: str | None, entity: int = 1, year: int = 2022
) -> dict:
    """Build a row that assigns an entity to a class for a year."""
    return {
        "sec_ejec": f"3{entity:05d}",
        "ano_aplicacion": year,
        "clasificacion": class_name,
    }


def answers(entity: int = 1, **overrides) -> dict:
    """Build a survey response row for an entity's ubigeo."""
    return {"ubigeo": f"01{100 + entity:04d}", "ano": 2022, **overrides}
