"""Tests for job outputs and reports, and for table state after a failure or rerun."""

import pytest
from pyspark.sql.functions import expr

from erario import rules
from erario.jobs import gold
from erario.jobs.diagnosis import gold_quality_diagnosis
from erario.jobs.publishing import Build
from erario.jobs.rebuild import rebuild_all_layers
from erario.operators.constraints import ConstraintError
from erario.quality.keys import check_constraints
from erario.sources.database import Database
from erario.sources.store import TableStore
from tests.support import (
    answers,
    assert_rows_equal,
    assert_tables_equal,
    run_sql_definition,
    filing,
    line,
    to_tuples,
    write_raw_tables,
)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture(scope="module")
def flawed(tmp_path_factory) -> str:
    """Write synthetic raw data with one row of each kind that jobs must quarantine or exclude."""
    return write_raw_tables(
        tmp_path_factory.mktemp("flawed"),
        revenue_lines=[
            line("1"),
            line("1"),
            line("0"),
            line("N/D"),
            line("2", nivel_gobierno_nombre=rules.NATIONAL_LEVEL),
            line("4", nivel_gobierno_nombre=None, provincia_ejecutora_nombre="x" * 51),
            line("8", distrito_ejecutora=None),
            line("16", rubro_nombre="OTRO", place="070201"),
        ],
        tax_filings=[
            filing("10", entity=1),
            filing("20", entity=2, ubigeo="010101"),
            filing("40", entity=3, ubigeo=None),
            filing("80", entity=4, ubigeo="990101"),
            filing("5", mes_estadistica=1),
        ],
        survey_returns=[answers(p19d_t="3"), answers(p19d_t="5"), answers(ubigeo=None)],
    )


@pytest.fixture(scope="module")
def store(spark, flawed, tmp_path_factory) -> TableStore:
    output_dir = str(tmp_path_factory.mktemp("out"))
    rebuild_all_layers(spark, flawed, output_dir)
    return TableStore(spark, output_dir)


@pytest.mark.parametrize(
    ("table", "columns", "expected"),
    [
        ("silver_revenue_quarantine", ["rejected_text.monto_recaudado"], [("N/D",)]),
        (
            "dim_geography_conflicts",
            ["prefijo_ubigeo", "rejected_for"],
            [("0101", "key:prefijo_ubigeo"), ("0702", "not_null:macro_region")],
        ),
        (
            "fiscal_autonomy_left_out",
            ["reason", "collected"],
            [("null_place", 8), ("unknown_source", 16)],
        ),
        (
            "territorial_distribution_left_out",
            ["reason", "collected"],
            [("null_level", 4), ("unknown_place", 24)],
        ),
        (
            "government_levels_found",
            ["nivel_gobierno_nombre", "n_lines"],
            [(rules.LOCAL_LEVEL, 6), (rules.NATIONAL_LEVEL, 1), (None, 1)],
        ),
        (
            "tax_compliance_quarantine",
            ["sec_ejec", "rejected_for"],
            [("300002", "key:ubigeo"), ("300003", "not_null:ubigeo")],
        ),
        ("tax_compliance_orphans", ["prefijo_ubigeo", "n_rows"], [("9901", 1)]),
        (
            "municipal_structure_quarantine",
            ["line_no", "rejected_for"],
            [(2, "key:ubigeo"), (3, "not_null:ubigeo")],
        ),
    ],
)
def test_quarantined_and_excluded_rows_are_recorded(store, table, columns, expected):
    assert_rows_equal(to_tuples(store.read(table).select(*columns)), expected)


def test_duplicate_or_null_keys_block_publishing(store):
    original_version = store.current("fiscal_autonomy")
    valid_df = store.read("fiscal_autonomy")
    invalid_dfs = {
        "key:ubigeo": valid_df.union(valid_df),
        "not_null:ubigeo": valid_df.withColumn("ubigeo", expr("string(NULL)")),
    }
    for constraint, invalid_df in invalid_dfs.items():
        with pytest.raises(ConstraintError, match=constraint), Build(
            store, "fiscal_autonomy"
        ) as build:
            build.report("side_table", lambda: valid_df)
            build.write(invalid_df)
    assert store.current("fiscal_autonomy") == original_version
    assert "side_table" not in store


def test_gold_table_is_rebuilt_from_stored_silver_tables(spark, flawed, empty, store):
    assert_tables_equal(
        gold.fiscal_autonomy(spark, empty, store.root),
        run_sql_definition("fiscal_autonomy", flawed),
    )
