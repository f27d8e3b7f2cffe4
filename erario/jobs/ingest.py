"""Ingest landed files into tables of raw string columns."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from erario.columns import BILLED
from erario.functions.aggregates import total
from erario.functions.numbers import parse_money, whole_number
from erario.operators.constraints import ConstraintError
from erario.operators.reshape import literal_table, union_all, union_labelled
from erario.session import run_concurrently
from erario.sources.deliveries import Delivery
from erario.sources.raw import (
    CORRECTIONS,
    SOURCES,
    RawFolder,
    raise_for_file_status,
    read_text_records,
)
from erario.sources.store import TableStore, Version


def read_revenue_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load landed ledger extracts with differing schemas into the ``reissued_lines`` table.

    Columns are matched by name in each file, and values are kept as unmodified strings.
    """
    raw = RawFolder(spark, data_dir)
    store = TableStore(spark, output_dir)
    return _replace(raw, "revenue_files", store, "reissued_lines").drop("record_no")


def unpack_survey_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the columns in use from landed survey archives into ``reissued_returns``."""
    raw = RawFolder(spark, data_dir)
    store = TableStore(spark, output_dir)
    return _replace(raw, "survey_archives", store, "reissued_returns")


def ingest_landed_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expected: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Ingest each landed file exactly once and return a cumulative per-file audit report.

    Covers corrections and any yearly CSV or ZIP files. Records from new files are appended to
    ``landed_<source>`` or its quarantine. ``landed_files`` lists each file's record counts, control
    total and status: ``complete``, ``partial``, ``empty``, ``unreadable``, ``unread`` for an
    unknown file type, or ``missing`` for an ``expected`` name, such as ``revenue_lines/2024.csv``,
    that has never landed. With ``strict``, the run fails before publishing anything if a file is
    missing, or if a landed file is neither complete nor empty.
    """
    raw = RawFolder(spark, data_dir)
    store = TableStore(spark, output_dir)
    sources = [
        *(name for name in CORRECTIONS if name in raw),
        *filter(raw.is_published, SOURCES),
    ]
    if not sources:
        raise FileNotFoundError(f"{data_dir} holds no landed files")
    staged = run_concurrently(
        spark, [partial(_ingest_source, raw, name, store, strict) for name in sources]
    )

    audits = {
        name: store.current(f"landed_{name}_per_file")
        for name in (*CORRECTIONS, *SOURCES)
    }
    audits |= {source: versions[-1] for source, versions in zip(sources, staged)}
    audit_dfs = {name: store.rows(audit) for name, audit in audits.items() if audit}
    landed_df = union_labelled(audit_dfs, "source")
    expected_rows = [(*name.split("/", 1), "missing") for name in expected]
    missing_df = literal_table(
        spark, expected_rows, "source string, file_name string, status string"
    ).join(landed_df, ["source", "file_name"], "left_anti")
    if strict:
        raise_for_file_status(missing_df, "missing")
    metric_cols = ["n_records", "n_read", "n_quarantined", "control_total"]
    report = store.stage(
        "landed_files", union_all([landed_df, missing_df]).fillna(0, metric_cols)
    )
    store.publish(*(version for versions in staged for version in versions), report)
    return store.rows(report)


def _replace(raw: RawFolder, source: str, store: TableStore, table: str) -> DataFrame:
    """Overwrite ``table`` with the valid records, quarantine the rest, and count both per file."""
    delivery = raw.delivery(source, store)
    accepted, quarantine = store.stage_screened(table, read_text_records(delivery))
    audit = store.stage(f"{table}_per_file", delivery.account(store.rows(quarantine)))
    store.publish(*delivery.manifest, audit, quarantine, accepted)
    return store.rows(accepted)


def _ingest_source(
    raw: RawFolder, source: str, store: TableStore, strict: bool
) -> list[Version]:
    """Stage a source's new files and return the versions to publish, with the audit table last."""
    delivery = raw.delivery(source, store)
    landed_df = delivery.files()
    previous_audit = store.current(f"landed_{source}_per_file")
    if previous_audit:
        delivery.skip(store.rows(previous_audit))
        if not delivery.files().join(store.rows(previous_audit), "file_no").isEmpty():
            raise ConstraintError(
                f"{source} gives a new file the number of an earlier one"
            )

    if previous_audit and delivery.files().isEmpty():
        versions = [previous_audit]
    else:
        # Each run appends one part per table, so the audit table has one part per completed run.
        completed_runs = len(previous_audit.parts) if previous_audit else 0
        appended = [
            _append_parts(store, version, completed_runs)
            for version in _stage_delivery(delivery, store)
        ]
        versions = [*delivery.manifest, *appended]
    if strict:
        landed_audit_df = store.rows(versions[-1]).join(
            landed_df, "file_no", "left_semi"
        )
        raise_for_file_status(landed_audit_df, "partial", "unreadable", "unread")
    return versions


def _stage_delivery(delivery: Delivery, store: TableStore) -> list[Version]:
    """Stage a delivery and return its quarantine, record and audit versions, in that order."""
    table = f"landed_{delivery.source}"
    control_col = _control_total_column(delivery.source)
    accepted, quarantine = store.stage_screened(table, read_text_records(delivery))
    control_df = store.rows(accepted).select("file_no", control_col.alias("figure"))
    totals_df = control_df.groupBy("file_no").agg(
        total("figure").alias("control_total")
    )
    audit_df = delivery.account(store.rows(quarantine)).join(
        totals_df, "file_no", "left"
    )
    return [quarantine, accepted, store.stage(f"{table}_per_file", audit_df.fillna(0))]


def _control_total_column(source: str) -> Column:
    """Return the column to sum when checking a file's completeness, or 0 for reference data."""
    if source.startswith("survey"):
        return whole_number("p19d_t")
    if source.startswith("revenue"):
        return parse_money("monto_recaudado")
    return parse_money(BILLED) if source == "tax_filings" else lit(0)


def _append_parts(store: TableStore, staged: Version, num_parts: int) -> Version:
    """Append the staged parts to the table's first ``num_parts`` parts, merging their schemas."""
    if not num_parts:
        return staged
    current = store.current(staged.table)
    fields = {
        field["name"]: field
        for version in (current, staged)
        for field in version.schema["fields"]
    }
    schema = {**staged.schema, "fields": list(fields.values())}
    return replace(
        staged, parts=[*current.parts[:num_parts], *staged.parts], schema=schema
    )
