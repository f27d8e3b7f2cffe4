"""Summary reports of the key indicators at national and province level."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from erario import rules
from erario.columns import (
    BILLED,
    COLLECTED,
    COMPLIANCE,
    POTENTIAL,
    UBIGEO_PREFIX,
    REVENUE_WITHOUT_DEBT,
)
from erario.functions.aggregates import ratio_of_sums, total
from erario.functions.labels import period
from erario.operators.quantiles import mean_and_median
from erario.operators.reshape import union_all, union_labelled, with_totals
from erario.plans.compliance import has_valid_compliance
from erario.plans.ledger import CATEGORY_AMOUNTS
from erario.plans.potential import untapped
from erario.plans.tables import Tables

_OWN = CATEGORY_AMOUNTS[rules.OWN]
_CANON = CATEGORY_AMOUNTS[rules.CANON]


def headline_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nationwide municipal revenue, autonomy, compliance and untapped tax per year.

    Autonomy and compliance are reported both in aggregate and as the median across municipalities.
    """
    tables = Tables(spark, data_dir).keep("fiscal_autonomy", "tax_compliance")
    valid_df = tables.tax_compliance.filter(has_valid_compliance())
    ratio_dfs = {
        "median_autonomy": tables.fiscal_autonomy.select(period(), "ratio_autonomia"),
        "median_compliance": valid_df.select(period(), COMPLIANCE),
    }
    long_df = union_labelled(
        {name: df.toDF("period", "value") for name, df in ratio_dfs.items()}, "name"
    )
    medians_df = (
        mean_and_median(
            long_df, ["name", "period"], "value", "value", totals=["period"]
        )
        .groupBy("period")
        .pivot("name", list(ratio_dfs))
        .max("median_value")
    )
    amounts_df = with_totals(
        _union_fact_amounts(tables).withColumn("period", period()), "period"
    )
    return (
        amounts_df.groupBy("period")
        .agg(*_indicators())
        .join(medians_df, "period", "left")
    )


def province_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute municipal revenue, autonomy, compliance and untapped tax per province and year."""
    tables = Tables(spark, data_dir).keep("ledger", "tax_compliance")
    provinces_df = (
        _union_fact_amounts(tables).groupBy(UBIGEO_PREFIX, "ano").agg(*_indicators())
    )
    return tables.dim_geography.join(provinces_df, UBIGEO_PREFIX)


def _union_fact_amounts(tables: Tables) -> DataFrame:
    """Union the additive measures of three fact tables so they can be summed without a join."""
    return union_all(
        [
            tables.fiscal_autonomy.select(
                UBIGEO_PREFIX, "ano", _OWN, _CANON, REVENUE_WITHOUT_DEBT
            ),
            tables.tax_compliance.select(UBIGEO_PREFIX, "ano", BILLED, COLLECTED),
            untapped(tables.revenue_potential).select(UBIGEO_PREFIX, "ano", POTENTIAL),
        ]
    )


def _indicators() -> list[Column]:
    return [
        total(REVENUE_WITHOUT_DEBT).alias("revenue"),
        ratio_of_sums(_OWN, REVENUE_WITHOUT_DEBT).alias("autonomy"),
        ratio_of_sums(_CANON, REVENUE_WITHOUT_DEBT).alias("canon_share"),
        count(BILLED).alias("n_filings"),
        total(BILLED).alias("billed"),
        ratio_of_sums(COLLECTED, BILLED).alias("compliance"),
        total(POTENTIAL).alias("untapped"),
    ]
