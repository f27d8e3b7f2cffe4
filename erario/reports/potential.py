"""Reports on untapped property tax, estimated against peer group compliance benchmarks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    max_by,
    percentile_approx,
    when,
)

from erario import rules
from erario.columns import BILLED, COLLECTED, COMPLIANCE, UBIGEO_YEAR_KEY, POTENTIAL
from erario.functions.aggregates import total, sum_if
from erario.functions.labels import ALL_LABEL, period
from erario.functions.numbers import ratio
from erario.operators.ranking import top_k
from erario.operators.reshape import fan_out, with_totals
from erario.plans.potential import (
    QUALITY_FLAGS,
    PEER_GROUP,
    gap_to_benchmark,
    filter_benchmark_peers,
    untapped,
    with_benchmarks,
)
from erario.plans.tables import Tables

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def potential_headline(
    spark: SparkSession, data_dir: str, doubts: Sequence[str] = QUALITY_FLAGS
) -> DataFrame:
    """Sum untapped property tax, overall and by macro-region and year.

    Only shortfalls count: a municipality above its benchmark does not offset one below it. Rows
    with any of the quality flags in ``doubts`` are excluded.
    """
    regional_df = Tables(spark, data_dir).by_region("revenue_potential")
    untapped_df = untapped(regional_df, doubts).withColumn("period", period())
    group_cols = ["macro_region", "period"]
    n_years = when(col("period") == ALL_LABEL, len(rules.YEARS)).otherwise(1)
    return (
        with_totals(untapped_df, *group_cols)
        .groupBy(*group_cols)
        .agg(count("*").alias("n"), total(POTENTIAL).alias("potential"))
        .withColumn("yearly_average", ratio("potential", n_years))
    )


def top_potential_by_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` municipality-years by untapped property tax, per year and overall."""
    untapped_df = untapped(Tables(spark, data_dir).revenue_potential).withColumn(
        "period", period()
    )
    top_df = top_k(
        with_totals(untapped_df, "period"),
        k,
        [desc(POTENTIAL), *UBIGEO_YEAR_KEY],
        ["period"],
    )
    return top_df.select(
        "period",
        "position",
        *UBIGEO_YEAR_KEY,
        "municipio_etiqueta",
        "clasificacion",
        POTENTIAL,
    )


def top_potential_cumulative(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` municipalities by untapped property tax summed over all years.

    Groups by ``ubigeo`` because municipality names are not unique.
    """
    totals_df = (
        untapped(Tables(spark, data_dir).revenue_potential)
        .groupBy("ubigeo")
        .agg(
            max_by("municipio_etiqueta", "ano").alias("municipio_etiqueta"),
            count("*").cast("int").alias("n_years"),
            total(POTENTIAL).alias("potential"),
        )
    )
    return top_k(totals_df, k, [desc("potential"), "ubigeo"]).select(
        "position", *totals_df.columns
    )


def potential_scenarios(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (50, 75, 90)
) -> DataFrame:
    """Compute untapped tax per class and year for each benchmark percentile."""
    compliance_df = Tables(spark, data_dir).keep("tax_compliance").tax_compliance
    scenarios_df = fan_out(
        with_benchmarks(
            filter_benchmark_peers(compliance_df),
            {f"p{pct}": pct / 100 for pct in percentiles},
        ),
        [*PEER_GROUP, BILLED, COLLECTED, "flag_emision_atipica_alta"],
        ({"percentile": pct, "benchmark": col(f"p{pct}")} for pct in percentiles),
    ).withColumn("gap", gap_to_benchmark(col("benchmark")))
    has_valid_gap = expr("gap > 0 AND benchmark != 0 AND NOT flag_emision_atipica_alta")
    return scenarios_df.groupBy(*PEER_GROUP, "percentile", "benchmark").agg(
        count_if(has_valid_gap).alias("n_below"),
        sum_if(has_valid_gap, "gap").alias("potential"),
    )


def approx_peer_percentiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (50, 75, 90)
) -> DataFrame:
    """Approximate compliance percentiles in one pass, using a quantile sketch per peer group."""
    probabilities = [pct / 100 for pct in percentiles]
    approx_quantiles = percentile_approx(COMPLIANCE, probabilities, _QUANTILE_ACCURACY)
    return (
        filter_benchmark_peers(Tables(spark, data_dir).tax_compliance)
        .groupBy(*PEER_GROUP)
        .agg(
            count("*").alias("n"),
            *(
                approx_quantiles[index].alias(f"p{pct}")
                for index, pct in enumerate(percentiles)
            ),
        )
    )
