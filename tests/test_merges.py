"""Tests that merges match row-by-row reference implementations and are idempotent."""

import csv
import io
import zipfile
from collections import defaultdict
from decimal import Decimal
from functools import partial

import pyarrow.parquet as pq
import pytest

from erario.jobs import merges
from erario.operators.joins import BROADCAST_LIMIT_SETTING
from erario.plans.tables import Tables
from erario.sources.store import TableStore
from tests.messy import csv_bytes, make_landed_file_rows, zip_bytes
from tests.support import (
    RAW_SCHEMAS,
    parse_amount,
    assert_rows_equal,
    assert_tables_equal,
    run_sql_definition,
    line,
    write_file,
    to_tuples,
    whole,
    write_raw_tables,
    get_write_stage_peak_memory,
)


@pytest.fixture(params=["messy", "sample"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_raw_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def records(content: bytes, separator: str) -> list[dict]:
    text = content.decode("utf-8-sig", "replace")
    header, *rows = list(
        csv.reader(io.StringIO(text, newline=""), delimiter=separator)
    ) or [[]]
    columns = [name.lower().replace("ñ", "n") for name in header]
    return [
        dict(zip(columns, (f or None for f in row)))
        for row in rows
        if len(row) == len(columns)
    ]


def collected(rows: list[dict]) -> Decimal:
    return sum(
        (parse_amount(row.get("monto_recaudado")) or 0 for row in rows), Decimal("0.00")
    )


def test_latest_extract_replaces_entire_entity_month(spark, data_dir, tmp_path):
    ledger_by_key = defaultdict(list)
    reissues_by_key = defaultdict(lambda: defaultdict(list))
    for record in read_raw_rows(data_dir, "revenue_lines"):
        ledger_by_key[record["sec_ejec"], record["ano_doc"], record["mes_doc"]].append(
            record
        )
    for file in read_raw_rows(data_dir, "revenue_files"):
        for record in records(file["content"], ","):
            key = (
                record.get("sec_ejec"),
                whole(record.get("ano_doc")),
                whole(record.get("mes_doc")),
            )
            if None not in key:
                reissues_by_key[key][file["file_no"]].append(record)
    expected = []
    for key in {*ledger_by_key, *reissues_by_key}:
        original_rows = ledger_by_key.get(key, [])
        file_no = max(reissues_by_key.get(key, [None]))
        merged_rows = reissues_by_key[key][file_no] if file_no else original_rows
        outcome = "kept" if not file_no else "replaced" if original_rows else "added"
        totals = len(merged_rows), collected(merged_rows), collected(original_rows)
        expected.append((key[0] or "(none)", *key[1:], outcome, file_no, *totals))

    store = TableStore(spark, str(tmp_path))
    assert_rows_equal(
        to_tuples(merges.merge_revenue_reissues(spark, data_dir, store.root)), expected
    )
    stored_rows = to_tuples(store.read(merges.MERGED_LEDGER))
    assert len(stored_rows) == sum(row[5] for row in expected)
    version = store.current(merges.MERGED_LEDGER)
    assert_rows_equal(
        to_tuples(merges.merge_revenue_reissues(spark, data_dir, store.root)), expected
    )
    assert store.current(merges.MERGED_LEDGER) == version


def test_incremental_merge_rewrites_only_affected_partition_and_keeps_prior_reissues(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path / "out"))
    columns = RAW_SCHEMAS["revenue_lines"].names

    def run_merge(raw_dir: str) -> list[tuple]:
        merged_df = merges.merge_revenue_reissues(spark, raw_dir, store.root)
        return sorted(to_tuples(merged_df.drop("sec_ejec", "ano_doc", "n_lines")))

    extract = csv_bytes(
        [line("10"), line("20", mes_doc=2), line("40", mes_doc=4)], columns
    )
    ledger_rows = [line(str(month), mes_doc=month) for month in (1, 2, 3)]
    run_merge(
        write_raw_tables(
            tmp_path / "first",
            revenue_lines=ledger_rows,
            revenue_files=make_landed_file_rows(extract),
        )
    )
    original_partitions = set(store.current(merges.MERGED_LEDGER).parts)

    write_file(
        tmp_path / "later" / "revenue_files" / "b.csv",
        csv_bytes([line("22", mes_doc=2)], columns),
    )
    assert run_merge(str(tmp_path / "later")) == [
        (1, "replaced", 1, 10, 1),
        (2, "replaced", 2, 22, 2),
        (3, "kept", None, 3, 3),
        (4, "added", 1, 40, 0),
    ]
    (rewritten_partition,) = (
        set(store.current(merges.MERGED_LEDGER).parts) - original_partitions
    )
    assert rewritten_partition.endswith("mes_doc=2")

    assert run_merge(
        write_raw_tables(
            tmp_path / "anew", revenue_lines=[line("5"), line("6", mes_doc=6)]
        )
    ) == [
        (1, "replaced", 1, 10, 5),
        (2, "added", 2, 22, 0),
        (4, "added", 1, 40, 0),
        (6, "kept", None, 6, 6),
    ]


def test_initial_merge_does_not_sort_ledger_by_month(spark, configure, tmp_path):
    configure("spark.sql.maxConcurrentOutputFileWriters", 0)
    store = TableStore(spark, str(tmp_path))
    ledger_df = spark.range(480, numPartitions=1).selectExpr(
        "id",
        "int(2022 + id % 48 DIV 12) AS ano_doc",
        "int(1 + id % 12) AS mes_doc",
        "IF(id % 5 = 0, 'replaced', NULL) AS rejected_for",
    )
    stage_ledger = partial(
        store.stage_partitions, merges.MERGED_LEDGER, ledger_df, merges.MONTH_KEY, None
    )
    assert (
        get_write_stage_peak_memory(spark, lambda: store.publish(*stage_ledger()), 480)
        == 0
    )
    stored_df = store.screened_rows(store.current(merges.MERGED_LEDGER))
    assert_rows_equal(to_tuples(stored_df), to_tuples(ledger_df))


def test_merge_handles_reissues_above_broadcast_limit(spark, configure, tmp_path):
    configure(BROADCAST_LIMIT_SETTING, 0)
    extract = csv_bytes(
        [line("10"), line("40", mes_doc=4)], RAW_SCHEMAS["revenue_lines"].names
    )
    ledger_rows = [line("1"), line("1"), line("2", mes_doc=2), line("3", sec_ejec=None)]
    raw_dir = write_raw_tables(
        tmp_path,
        revenue_lines=ledger_rows,
        revenue_files=make_landed_file_rows(extract),
    )
    assert_rows_equal(
        to_tuples(
            merges.merge_revenue_reissues(spark, raw_dir).drop("sec_ejec", "ano_doc")
        ),
        [
            (1, "replaced", 1, 1, 10, 2),
            (1, "kept", None, 1, 3, 3),
            (2, "kept", None, 1, 2, 2),
            (4, "added", 1, 1, 40, 0),
        ],
    )


def test_latest_correction_replaces_entire_survey_response(spark, data_dir, tmp_path):
    original_rows = sorted(
        read_raw_rows(data_dir, "survey_returns"), key=lambda row: -row["line_no"]
    )
    survey_by_key = {
        (row["ubigeo"], row["ano"]): ("kept", None, row) for row in original_rows
    }
    existing_keys = set(survey_by_key)
    for file in sorted(
        read_raw_rows(data_dir, "survey_archives"), key=lambda row: row["file_no"]
    ):
        if zipfile.is_zipfile(content := io.BytesIO(file["content"])):
            archive = zipfile.ZipFile(content)
            for name in (n for n in archive.namelist() if n.lower().endswith(".csv")):
                for row in records(archive.read(name), ";"):
                    key = row.get("ubigeo"), whole(row.get("ano"))
                    survey_by_key[key] = (
                        "replaced" if key in existing_keys else "added",
                        file["file_no"],
                        row,
                    )

    def get_report_values(row: dict) -> tuple:
        staff, women, men = (
            whole(row.get(f"p19d_{suffix}")) for suffix in ("t", "nm", "nh")
        )
        appointed_share = (
            (women + men) / staff if staff and None not in (women, men) else None
        )
        tax_office_values = row.get("p32"), whole(row.get("p32_1_t"))
        return (
            row.get("tipomuni"),
            staff,
            *tax_office_values,
            row.get("p17_8"),
            appointed_share,
        )

    expected = [
        (*k, outcome, file_no, *get_report_values(row))
        for k, (outcome, file_no, row) in survey_by_key.items()
        if None not in k
    ]
    store = TableStore(spark, str(tmp_path))
    assert_rows_equal(
        to_tuples(merges.merge_survey_reissues(spark, data_dir, store.root)), expected
    )
    stored_table = store.read(merges.MERGED_SURVEY).toArrow()
    assert set(Tables(spark, data_dir).silver_survey.columns) < set(
        stored_table.column_names
    )
    expected_on_rerun = [
        (*row[:2], row[2].replace("added", "replaced"), *row[3:]) for row in expected
    ]
    assert_rows_equal(
        to_tuples(merges.merge_survey_reissues(spark, data_dir, store.root)),
        expected_on_rerun,
    )
    assert_tables_equal(store.read(merges.MERGED_SURVEY), stored_table)


def test_newer_archive_takes_precedence_after_earlier_archives_are_removed(
    spark, tmp_path
):
    def make_archive(*csv_rows: str) -> bytes:
        return zip_bytes(
            {"a.csv": "\n".join(["Año;Ubigeo;P19D_T", *csv_rows]).encode()}
        )

    store = TableStore(spark, str(tmp_path / "out"))
    earlier_archives = make_landed_file_rows(
        make_archive("2022;010101;1", "2022;010102;9"), make_archive("2022;010101;2")
    )
    merges.merge_survey_reissues(
        spark, write_raw_tables(tmp_path, survey_archives=earlier_archives), store.root
    )
    write_file(
        tmp_path / "later" / "survey_archives" / "c.zip", make_archive("2022;010101;3")
    )
    merged_df = merges.merge_survey_reissues(spark, str(tmp_path / "later"), store.root)
    assert_rows_equal(
        to_tuples(merged_df, "ubigeo", "outcome", "file_no", "p19d_t"),
        [("010101", "replaced", 3, 3), ("010102", "kept", None, 9)],
    )


def test_corrections_with_invalid_keys_are_quarantined(spark, tmp_path):
    content = "Año;Ubigeo\n2022.0;010101\n20x2;010102\n2022;\n".encode()
    raw_dir = write_raw_tables(
        tmp_path, survey_archives=make_landed_file_rows(zip_bytes({"a.csv": content}))
    )
    store = TableStore(spark)
    merged_df = merges.merge_survey_reissues(spark, raw_dir, store.root)
    assert to_tuples(merged_df, "ubigeo", "ano", "outcome") == [
        ("010101", 2022, "added")
    ]
    assert_rows_equal(
        to_tuples(
            store.read("survey_reissues_quarantine").select(
                "rejected_for", "rejected_key.*"
            )
        ),
        [("unusable_key", "010102", "20x2"), ("unusable_key", None, "2022")],
    )


def test_tax_round_merge_is_idempotent_and_order_independent(
    spark, messy, empty, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    filings_df = Tables(spark, messy).annual_filings
    merges.merge_tax_round(spark, empty, store.root)
    merges.upsert_filings(store, filings_df.filter("ano_aplicacion >= 2025"))
    merges.upsert_filings(
        store, filings_df.filter("ano_aplicacion < 2025 OR ano_aplicacion IS NULL")
    )
    rerun_df = merges.merge_tax_round(spark, messy, store.root)
    assert set(to_tuples(rerun_df, "outcome")) == {("unchanged",)}
    assert_tables_equal(
        rerun_df.drop("outcome"),
        run_sql_definition("merge_tax_round", messy).drop_columns("outcome"),
    )
    assert "outcome" not in store.read(merges.TAX_CLAIMS).columns
