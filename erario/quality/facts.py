"""Audits of the fact tables: out-of-range values, abrupt changes, coverage gaps and flags."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    size,
    struct,
    when,
)

from erario import rules
from erario.columns import BILLED, COLLECTED, COMPLIANCE, UBIGEO_YEAR_KEY
from erario.functions.aggregates import sum_if
from erario.functions.numbers import MONEY, ratio
from erario.operators import panel
from erario.operators.checks import (
    Range,
    check_ranges,
    count_flags,
    count_nulls_and_zeros,
)
from erario.operators.ranking import top_k
from erario.operators.reshape import union_all, union_labelled
from erario.plans.compliance import median_billing_per_place
from erario.plans.ledger import CATEGORY_AMOUNTS
from erario.plans.tables import FACTS, PLACE_FACTS, Tables

PLAUSIBLE_RANGES = {
    "fiscal_autonomy": (
        Range("ratio_autonomia", 0, 1, flag="flag_denominador_negativo"),
        Range("monto_deuda", 0),
    ),
    "tax_compliance": (
        Range(COMPLIANCE, 0, 1, flag="flag_cumplimiento_atipico"),
        Range("brecha_emision_recaudacion", 0),
    ),
    "revenue_potential": (Range("p75_cumplimiento_grupo", 0, 1),),
    "municipal_structure": (
        Range("pct_personal_tributario", 0, 1, flag="flag_personal_inconsistente"),
        Range("pct_personal_nombrado", 0, 1),
        Range("pct_canon", 0, 1),
        Range("cantidad_instrumentos_gestion", 0, 15),
    ),
}

MAIN_MEASURES = {
    "fiscal_autonomy": tuple(CATEGORY_AMOUNTS.values()),
    "tax_compliance": (BILLED, COLLECTED),
    "municipal_structure": ("personal_total",),
}


def audit_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values outside their plausible range, and how many of them are unflagged."""
    tables = Tables(spark, data_dir).keep("fiscal_autonomy", "tax_compliance")
    audits = {
        name: check_ranges(df, PLAUSIBLE_RANGES[name])
        for name, df in tables.fetch(*PLAUSIBLE_RANGES).items()
    }
    return union_labelled(audits, "table_name")


def audit_null_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and zeros per numeric column and year, to detect measures no longer reported."""
    facts = Tables(spark, data_dir).keep("ledger", "tax_compliance").fetch(*FACTS)
    audits = {name: count_nulls_and_zeros(df, ["ano"]) for name, df in facts.items()}
    return union_labelled(audits, "table_name").select(
        "table_name", "column_name", "ano", "n_rows", "n_null", "n_zero"
    )


def flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flagged rows per quality flag, table and year."""
    facts = (
        Tables(spark, data_dir)
        .keep("tax_compliance")
        .fetch(*PLACE_FACTS, "revenue_potential")
    )
    audits = {name: count_flags(df, ["ano"]) for name, df in facts.items()}
    return union_labelled(audits, "table_name").select(
        "table_name", "flag", "ano", "n_rows", "n_flagged", "share"
    )


def audit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing years for each municipality in each fact table.

    When years are missing, year-over-year comparisons cover different populations.
    """
    tables = Tables(spark, data_dir)
    keys = {name: tables[name].select(*UBIGEO_YEAR_KEY) for name in PLACE_FACTS}
    group_cols = ["table_name", "ubigeo"]
    return panel.coverage(
        union_labelled(keys, "table_name"), group_cols, "ano", rules.YEARS
    ).select(
        *group_cols,
        (len(rules.YEARS) - size("missing")).alias("n_years"),
        array_join(col("missing").cast("array<string>"), ",").alias("missing_years"),
        (size("missing") == 0).alias("complete"),
    )


def audit_yearly_jumps(
    spark: SparkSession, data_dir: str, times: int = 10
) -> DataFrame:
    """Find municipal measures that rise or fall year over year by more than a factor of ``times``.

    The ``difference`` column distinguishes large absolute changes from jumps off a small base.
    """
    measures = _unpivot_main_measures(Tables(spark, data_dir))
    return panel.find_abrupt_changes(
        measures, ["measure", "ubigeo"], "ano", "amount", times
    )


def audit_extremes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List the top ``k`` rows of each main measure by absolute value, for manual review."""
    order_by = [F.abs("amount").desc(), *UBIGEO_YEAR_KEY]
    largest = top_k(
        _unpivot_main_measures(Tables(spark, data_dir)).dropna(),
        k,
        order_by,
        by=["measure"],
    )
    return largest.select("measure", "position", *UBIGEO_YEAR_KEY, "amount")


def threshold_sweep(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = (20, 50, 100)
) -> DataFrame:
    """Evaluate the billing-spike flag at several multiples of each municipality's median."""
    billing = Tables(spark, data_dir).tax_compliance.select("ubigeo", BILLED)
    with_median = billing.filter(col(BILLED) > 0).withColumn(
        "median", median_billing_per_place()
    )

    def summarise_spikes(threshold: int) -> Column:
        is_spike = col(BILLED) > col("median") * threshold
        multiple = when(is_spike, ratio(BILLED, "median"))
        return struct(
            lit(threshold).alias("threshold"),
            count_if(is_spike).alias("n_rows"),
            count_distinct(when(is_spike, col("ubigeo"))).alias("n_places"),
            sum_if(is_spike, BILLED).alias("billed"),
            F.min(multiple).alias("min_multiple"),
            F.max(multiple).alias("max_multiple"),
        )

    spikes = with_median.filter(col(BILLED) > col("median") * min(thresholds))
    return spikes.agg(array(*map(summarise_spikes, thresholds)).alias("sweep")).select(
        inline("sweep")
    )


def _unpivot_main_measures(tables: Tables) -> DataFrame:
    """Unpivot the main measures to one ``amount`` per ubigeo, year and ``measure``."""
    return union_all(
        tables[name].unpivot(
            list(UBIGEO_YEAR_KEY),
            [col(m).cast(MONEY).alias(m) for m in measures],
            "measure",
            "amount",
        )
        for name, measures in MAIN_MEASURES.items()
    )
