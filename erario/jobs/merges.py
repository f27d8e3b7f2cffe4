"""Merge late-arriving and corrected data into stored tables.

Conflicts are resolved by ranks stored on the rows, never by processing time, so merges are
idempotent. Each result replaces its table atomically. Corrections persist in the merged tables
after their files are removed from the landing folder.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from erario.columns import ENTITY_YEAR_KEY, UBIGEO_YEAR_KEY, TAX_AMOUNTS, TAX_NAMES
from erario.functions.aggregates import sum_if
from erario.functions.labels import fill_null_label
from erario.functions.numbers import parse_money, whole_number
from erario.operators.constraints import REJECTED_FOR
from erario.operators.dedup import last_per_key
from erario.operators.joins import skewed_lookup_join, sparse_lookup_join
from erario.operators.reshape import union_all
from erario.operators.restatement import upsert_candidates
from erario.plans.property_tax import (
    annual_filings,
    resolve_candidates,
    select_top_candidates,
)
from erario.plans.survey import clean_survey, with_typed_counts
from erario.plans.tables import Tables
from erario.scratch import materialize
from erario.sources.deliveries import Delivery
from erario.sources.raw import RawFolder, read_text_records
from erario.sources.store import TableStore, Version

TAX_CLAIMS = "tax_claims"
MERGED_LEDGER = "merged_ledger"
MERGED_SURVEY = "merged_survey"

MONTH_KEY = ["ano_doc", "mes_doc"]
ENTITY_MONTH_KEY = ["sec_ejec", *MONTH_KEY]

# Filings from reporting rounds in or after this year are treated as new.
FIRST_NEW_YEAR = 2025


def merge_tax_round(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_new_year: int = FIRST_NEW_YEAR,
) -> DataFrame:
    """Merge new reporting rounds into the stored tax table and return each row's merge outcome.

    Filings from ``first_new_year`` onwards are new. Earlier filings are read only for the initial
    load, when the table does not exist yet.
    """
    raw = RawFolder(spark, data_dir)
    store = TableStore(spark, output_dir)
    filings_df = annual_filings(raw.tax_filings(), raw.tax_forms())
    if TAX_CLAIMS not in store:
        upsert_filings(store, get_historical_filings(filings_df, first_new_year))
    return upsert_filings(
        store, filings_df.filter(col("ano_aplicacion") >= first_new_year)
    )


def get_historical_filings(filings_df: DataFrame, first_new_year: int) -> DataFrame:
    """Return the filings whose reporting year is null or before ``first_new_year``."""
    return filings_df.filter(
        isnull("ano_aplicacion") | (col("ano_aplicacion") < first_new_year)
    )


def upsert_filings(store: TableStore, filings_df: DataFrame) -> DataFrame:
    """Upsert ``annual_filings`` into ``tax_claims`` and return its amounts with their ``outcome``.

    Each amount is stored with the rank of its filing, so old filings are never reread and new
    ones can arrive out of order.
    """
    incoming_df = select_top_candidates(filings_df)
    stored_df = store.read(TAX_CLAIMS) if TAX_CLAIMS in store else incoming_df.limit(0)
    merged_df = upsert_candidates(
        stored_df, incoming_df, ENTITY_YEAR_KEY, compared=["ubigeo", *TAX_AMOUNTS]
    )
    version = store.stage(TAX_CLAIMS, merged_df, ["ano_estadistica"])
    store.publish(version.without("outcome"))
    return resolve_candidates(store.rows(version).drop(*TAX_NAMES)).selectExpr(
        "* EXCEPT (outcome)", "outcome"
    )


def merge_revenue_reissues(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply reissued monthly extracts to the ledger and compare each entity-month before and after.

    Ledger lines have no primary key, so the latest file overwrites the entire entity-month. The
    resulting lines are stored in ``merged_ledger`` and the replaced lines in its quarantine. The
    raw ledger is not modified.
    """
    raw = RawFolder(spark, data_dir)
    store = TableStore(spark, output_dir)
    return compare_months(store.screened_rows(apply_extracts(raw, store)))


def apply_extracts(raw: RawFolder, store: TableStore) -> Version:
    """Update ``merged_ledger``, rewriting only the month partitions affected by a newer file.

    A full rewrite happens only on the initial load or when the raw ledger has changed.
    """
    delivery = raw.delivery("revenue_files", store)
    records_df = _cast_and_validate_key(read_text_records(delivery), *ENTITY_MONTH_KEY)
    reissued_df = _quarantine_rejects(
        store, delivery, "ledger_reissues", records_df
    ).drop("record_no")
    current = store.current(MERGED_LEDGER)
    origins = _origins(raw, "revenue_lines", current)

    if current and current.origins == origins:
        latest_files_df = _get_latest_unapplied_files(
            reissued_df, applied=store.rows(current)
        )
        affected_months = latest_files_df.select(*MONTH_KEY).distinct().collect()
        if not affected_months:
            return current
        ledger_df = store.screened_rows(current.only(MONTH_KEY, affected_months))
    else:
        if current:
            applied_df = store.rows(current).filter("file_no IS NOT NULL")
            retained_df = skewed_lookup_join(
                applied_df, delivery.files(), ["file_no"], "left_anti"
            )
            reissued_df = reissued_df.unionByName(retained_df)
        current = None
        latest_files_df = _get_latest_unapplied_files(
            reissued_df, applied=reissued_df.limit(0)
        )
        ledger_df = raw.revenue_lines().selectExpr(
            "*", "bigint(NULL) AS file_no", f"string(NULL) AS {REJECTED_FOR}"
        )

    merged_df = replace_months(ledger_df, reissued_df, latest_files_df)
    accepted, quarantine = store.stage_partitions(
        MERGED_LEDGER, merged_df, MONTH_KEY, current
    )
    store.publish(quarantine, replace(accepted, origins=origins))
    return accepted


def replace_months(
    ledger_df: DataFrame, reissued_df: DataFrame, latest_files_df: DataFrame
) -> DataFrame:
    """Overwrite entity-months in a screened ledger with the lines from their latest file.

    Superseded original lines (null ``file_no``) are kept and marked as rejected. Superseded lines
    from older reissues are dropped.
    """
    joined_df = sparse_lookup_join(
        ledger_df,
        latest_files_df.withColumnRenamed("file_no", "newer"),
        ENTITY_MONTH_KEY,
    )
    reason = coalesce(REJECTED_FOR, when(col("newer").isNotNull(), "replaced"))
    retained_df = joined_df.filter("newer IS NULL OR file_no IS NULL").withColumn(
        REJECTED_FOR, reason
    )
    replacements_df = skewed_lookup_join(
        reissued_df, latest_files_df, [*ENTITY_MONTH_KEY, "file_no"], "left_semi"
    )
    return union_all([retained_df.drop("newer"), replacements_df])


def compare_months(screened_ledger_df: DataFrame) -> DataFrame:
    """Return each entity-month's merge outcome and its revenue before and after the merge."""
    lines_df = screened_ledger_df.withColumn("amount", parse_money("monto_recaudado"))
    is_current = col(REJECTED_FOR).isNull()
    is_unchanged = F.max("file_no").isNull()
    current_total = sum_if(is_current, "amount")
    replaced_total = sum_if(~is_current, "amount")
    outcome = (
        when(is_unchanged, "kept")
        .when(bool_and(is_current), "added")
        .otherwise("replaced")
    )
    return lines_df.groupBy(fill_null_label("sec_ejec"), *MONTH_KEY).agg(
        outcome.alias("outcome"),
        F.max("file_no").alias("file_no"),
        count_if(is_current).alias("n_lines"),
        current_total.alias("collected"),
        when(is_unchanged, current_total)
        .otherwise(replaced_total)
        .alias("collected_before"),
    )


def merge_survey_reissues(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert corrected returns from landed archives into the stored survey.

    A correction overwrites the entire return, even where its own values are blank.
    ``merged_survey`` is initialized from the cleaned survey and keeps all its columns. The result
    contains the main columns, the ``outcome`` and, unless the row was ``kept``, the ``file_no`` of
    the archive that supplied it.
    """
    merged_df = apply_archives(Tables.building(spark, data_dir, output_dir))
    source_file_no = when(col("outcome") != "kept", col("file_no")).alias("file_no")
    output_cols = (
        "tipomuni",
        "p19d_t",
        "p32",
        "p32_1_t",
        "p17_8",
        "pct_personal_nombrado",
    )
    return merged_df.select(*UBIGEO_YEAR_KEY, "outcome", source_file_no, *output_cols)


def apply_archives(tables: Tables) -> DataFrame:
    """Update ``merged_survey`` and return it with each row's ``outcome``."""
    raw, store = tables.raw, tables.store
    current = store.current(MERGED_SURVEY)
    origins = _origins(raw, "survey_returns", current)
    if not current:
        stored_df = (
            clean_survey(raw.survey_returns()) if origins else tables.silver_survey
        )
    elif current.origins == origins:
        stored_df = store.rows(current)
    else:
        applied_df = store.rows(current).filter("file_no IS NOT NULL")
        stored_df = union_all([clean_survey(raw.survey_returns()), applied_df])

    delivery = raw.delivery("survey_archives", store)
    records_df = _cast_and_validate_key(
        read_text_records(delivery, stored_df.columns), "ubigeo", "ano"
    )
    corrections_df = _quarantine_rejects(store, delivery, "survey_reissues", records_df)
    merged_df = get_latest_returns(
        stored_df.filter("ubigeo IS NOT NULL"), with_typed_counts(corrections_df)
    )
    version = replace(store.stage(MERGED_SURVEY, merged_df, ["ano"]), origins=origins)
    store.publish(version.without("outcome"))
    return store.rows(version)


def get_latest_returns(stored_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Deduplicate survey returns by ubigeo and year in a single shuffle.

    Keeps the latest correction, or the first original return if there is none.
    """
    combined_df = union_all(
        [stored_df.withColumn("is_stored", lit(True)), corrections_df]
    )
    # Original returns have a null file_no, so they rank lowest; ties go to the first line.
    # A redelivered correction takes precedence over its stored copy.
    rank = expr("struct(file_no, record_no, -line_no, is_stored IS NULL AS is_new)")
    outcome = (
        when(count("is_stored") == 0, "added")
        .when(F.max(rank)["is_new"], "replaced")
        .otherwise("kept")
    )
    return last_per_key(
        combined_df, UBIGEO_YEAR_KEY, rank, also=[outcome.alias("outcome")]
    ).drop("is_stored")


def _origins(raw: RawFolder, source: str, current: Version | None) -> dict[str, str]:
    """Return a merged table's lineage: the raw source's fingerprint, else its current origins."""
    if source in raw:
        return {source: raw.fingerprint(source)}
    return dict(current.origins) if current else {}


def _get_latest_unapplied_files(
    reissued_df: DataFrame, applied: DataFrame
) -> DataFrame:
    """Return the highest ``file_no`` per entity-month, where it exceeds any already applied."""
    combined_df = union_all(
        [
            reissued_df,
            applied.selectExpr(*ENTITY_MONTH_KEY, "file_no AS applied").dropna(),
        ]
    )
    latest_df = combined_df.groupBy(*ENTITY_MONTH_KEY).agg(
        *(F.max(c).alias(c) for c in ("file_no", "applied"))
    )
    return materialize(
        latest_df.filter("file_no > applied OR applied IS NULL").drop("applied")
    )


def _cast_and_validate_key(
    records_df: DataFrame, code_col: str, *numbers: str
) -> DataFrame:
    """Cast the ``numbers`` key columns to integers and flag records with a null or invalid key."""
    cast_cols = {name: whole_number(name) for name in numbers}
    has_invalid_key = concat(code_col, *cast_cols.values()).isNull()
    return records_df.withColumns(
        {
            **cast_cols,
            REJECTED_FOR: coalesce(REJECTED_FOR, when(has_invalid_key, "unusable_key")),
            "rejected_key": when(has_invalid_key, struct(code_col, *numbers)),
        }
    )


def _quarantine_rejects(
    store: TableStore, delivery: Delivery, table: str, records_df: DataFrame
) -> DataFrame:
    """Parse once, publish the file manifest and the quarantine, and return the valid records."""
    accepted, quarantine = store.stage_screened(table, records_df)
    store.publish(*delivery.manifest, quarantine)
    return store.rows(accepted)
