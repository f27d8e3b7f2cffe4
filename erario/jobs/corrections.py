"""Propagate data corrections and rule changes to the gold tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    least,
    lit,
    shiftleft,
    struct,
    when,
)

from erario import rules
from erario.columns import (
    COMPLIANCE,
    GOVERNMENT_LEVEL,
    UBIGEO_YEAR_KEY,
    REVENUE_WITHOUT_DEBT,
    TERRITORY_COLUMNS,
)
from erario.functions.labels import NULL_LABEL
from erario.functions.numbers import MONEY
from erario.jobs import merges
from erario.jobs.gold import store_funding_rules
from erario.jobs.merges import MERGED_LEDGER, MERGED_SURVEY, TAX_CLAIMS
from erario.jobs.rebuild import build_tables
from erario.operators.constraints import Constraints, enforce_constraints
from erario.operators.reshape import literal_table, union_labelled
from erario.plans import dimensions
from erario.plans.autonomy import compute_autonomy
from erario.plans.constraints import KEYS, LOAD_CONTROL_COLUMNS
from erario.plans.ledger import CATEGORY_AMOUNTS, build_additive_ledger
from erario.plans.tables import FACTS, GOLD, SILVER, Tables
from erario.quality.revenue import summarise_unmatched_revenue
from erario.session import run_concurrently

_KEY_COLUMNS = ("ano", "ubigeo", *TERRITORY_COLUMNS, GOVERNMENT_LEVEL)
# A table's main ratio is the first of these columns present in its schema.
_MAIN_RATIOS = ("ratio_autonomia", "p75_cumplimiento_grupo", "pct_canon", COMPLIANCE)
_CHANGE_TOLERANCE = 1e-9


def refresh_gold_from_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_new_year: int = merges.FIRST_NEW_YEAR,
) -> DataFrame:
    """Merge all corrections, rebuild the silver and gold tables, and return a row-level diff.

    Reissued extracts, tax filings and corrected survey responses are merged with those from earlier
    runs. An interrupted run leaves no partial tables and is completed by the next run. The diff
    compares every row of the six stored fact tables with a baseline built from the uncorrected
    sources, which excludes filings from ``first_new_year`` onwards.
    """
    tables = Tables.building(spark, data_dir, output_dir)
    raw, store = tables.raw, tables.store
    baseline = tables.from_sources().keep("ledger", "fiscal_autonomy", "tax_compliance")
    baseline.use(
        "annual_filings",
        merges.get_historical_filings(tables.annual_filings, first_new_year),
    )

    def merge_and_rebuild() -> None:
        steps = {
            "tax_filings": lambda: merges.upsert_filings(store, tables.annual_filings),
            "revenue_files": lambda: merges.apply_extracts(raw, store),
            "survey_archives": lambda: merges.apply_archives(tables),
        }
        run_concurrently(
            spark, [step for source, step in steps.items() if source in raw]
        )
        build_tables(_use_merged_data(tables), *SILVER, *GOLD)

    _, before = run_concurrently(
        spark, [merge_and_rebuild, partial(baseline.fetch, *FACTS)]
    )
    diffs = {
        name: _diff_fact_table(name, before[name], store.read(name)) for name in FACTS
    }
    return union_labelled(diffs, "table_name")


def apply_funding_rule_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    changes: str | Sequence[tuple] | None = None,
) -> DataFrame:
    """Upsert funding rules, rebuild fiscal autonomy, and report the impact.

    ``changes`` is a sequence of ``dim_funding_source`` rows or the path to a CSV file of them with
    a header; it defaults to the proposed rules. Nulls or duplicate names fail validation before
    anything is written. Revenue that still matches no rule is written to
    ``unknown_funding_sources``. Returns the rebuilt table, with each row's ratio under the original
    rules and its ``outcome``.
    """
    tables = Tables.building(spark, data_dir, output_dir)
    store = tables.store
    rule_changes = _load_rule_changes(spark, changes)
    unchanged_rules = tables.dim_funding_source.join(
        rule_changes, "rubro_nombre", "left_anti"
    )
    store_funding_rules(tables, unchanged_rules.unionByName(rule_changes))

    # The canon share in municipal_structure uses the same denominator as the autonomy ratio.
    downstream_tables = [
        "fiscal_autonomy",
        *filter(store.__contains__, ["municipal_structure"]),
    ]
    unmatched = summarise_unmatched_revenue(
        tables.silver_revenue, tables.dim_funding_source
    )
    write_report = partial(store.overwrite, "unknown_funding_sources", unmatched)
    run_concurrently(
        spark, [partial(build_tables, tables, *downstream_tables), write_report]
    )

    baseline = build_additive_ledger(
        tables.silver_revenue, dimensions.build_dim_funding_source(spark)
    )
    amount_cols = [*CATEGORY_AMOUNTS.values(), REVENUE_WITHOUT_DEBT]
    before = compute_autonomy(baseline).select(
        *UBIGEO_YEAR_KEY,
        struct(*amount_cols).alias("was"),
        col("ratio_autonomia").alias("ratio_before"),
    )
    outcome = (
        when(isnull("was"), "inserted")
        .when(col("was") != struct(*amount_cols), "updated")
        .otherwise("unchanged")
    )
    joined = store.read("fiscal_autonomy").join(before, list(UBIGEO_YEAR_KEY), "left")
    ratio_cols = ("ratio_autonomia", "flag_denominador_negativo", "ratio_before")
    return joined.select(
        *UBIGEO_YEAR_KEY, *amount_cols, *ratio_cols, outcome.alias("outcome")
    )


def _use_merged_data(tables: Tables) -> Tables:
    """Override the inputs of ``tables`` with the stored merged data, where available."""
    store = tables.store
    tables.use("claims", store.read(TAX_CLAIMS))
    if MERGED_LEDGER in store:
        ledger_lines = store.read(MERGED_LEDGER).drop("file_no")
        tables.use("revenue_lines", ledger_lines).use("level_lines", ledger_lines)
    if MERGED_SURVEY in store:
        # Corrected responses have no source line number; assign a negative one so they sort first.
        line_no = coalesce("line_no", -shiftleft("file_no", 32) - col("record_no"))
        responses = store.read(MERGED_SURVEY).withColumn("line_no", line_no)
        tables.use("typed_returns", responses.drop("file_no", "record_no"))
    return tables


def _diff_fact_table(table: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each key's ``outcome`` and its main amount and ratio, before and after."""
    join_keys = list(KEYS[table])
    dtypes = {name: dtype for name, dtype in after.dtypes if name not in join_keys}
    snapshots = {"before": before, "after": after}
    old_df, new_df = (
        df.select(*join_keys, struct(*dtypes).alias(s)) for s, df in snapshots.items()
    )

    def is_unchanged(name: str) -> Column:
        old = col("before")[name]
        new = col("after")[name]
        is_close = (
            F.abs(old - new) <= _CHANGE_TOLERANCE
            if dtypes[name] == "double"
            else old == new
        )
        return coalesce(is_close, old.eqNullSafe(new))

    outcome = (
        when(isnull("before"), "inserted")
        .when(isnull("after"), "deleted")
        .when(least(*map(is_unchanged, dtypes)), "unchanged")
        .otherwise("updated")
    )
    ratio_col = next((name for name in _MAIN_RATIOS if name in dtypes), None)
    return old_df.join(new_df, join_keys, "full").select(
        *(
            name if name in join_keys else lit(NULL_LABEL).alias(name)
            for name in _KEY_COLUMNS
        ),
        outcome.alias("outcome"),
        *(
            col(s)[LOAD_CONTROL_COLUMNS[table]].cast(MONEY).alias(f"amount_{s}")
            for s in snapshots
        ),
        *(
            expr(f"{s}.{ratio_col}" if ratio_col else "double(NULL)").alias(
                f"ratio_{s}"
            )
            for s in snapshots
        ),
    )


def _load_rule_changes(
    spark: SparkSession, changes: str | Sequence[tuple] | None
) -> DataFrame:
    schema = dimensions.FUNDING_RULE_SCHEMA
    if isinstance(changes, str):
        options = {
            "header": True,
            "enforceSchema": False,
            "mode": "FAILFAST",
            "escape": '"',
        }
        df = spark.read.csv(changes, schema, **options)
    else:
        rows = rules.PROPOSED_FUNDING_RULES if changes is None else changes
        df = literal_table(spark, rows, schema)
    enforce_constraints(
        df,
        Constraints(key=["rubro_nombre"], not_null=df.columns),
        "The change of rules",
    )
    return df
