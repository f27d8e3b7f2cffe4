"""``revenue_potential``: additional tax a municipality would collect at its peer benchmark."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from erario import rules
from erario.columns import (
    BILLED,
    COLLECTED,
    COMPLIANCE,
    UBIGEO_YEAR_KEY,
    POTENTIAL,
    UBIGEO_PREFIX,
)
from erario.functions.numbers import round_to_money
from erario.operators.joins import skewed_lookup_join
from erario.operators.quantiles import exact_quantiles
from erario.plans.compliance import has_valid_compliance

PEER_GROUP = ("clasificacion", "ano")

# Data quality flags that exclude a row's potential from totals.
QUALITY_FLAGS = (
    "flag_grupo_sin_referencia",
    "flag_cumplimiento_atipico",
    "flag_emision_atipica_alta",
)


def filter_benchmark_peers(tax_compliance: DataFrame) -> DataFrame:
    """Keep the rows used for benchmarks: those with a class and valid compliance."""
    return tax_compliance.filter(
        col("clasificacion").isNotNull() & has_valid_compliance()
    )


def with_benchmarks(
    tax_compliance: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Add the named exact compliance quantiles for each row's class and year."""
    benchmarks = exact_quantiles(
        filter_benchmark_peers(tax_compliance), PEER_GROUP, COMPLIANCE, quantiles
    )
    return skewed_lookup_join(tax_compliance, benchmarks, PEER_GROUP)


def gap_to_benchmark(benchmark: Column) -> Column:
    """Return the extra revenue at the ``benchmark`` collection rate; null if nothing is billed."""
    billed = col(BILLED)
    return when(billed != 0, round_to_money(benchmark * billed - col(COLLECTED)))


def estimate_potential(
    tax_compliance: DataFrame, quantile: float = rules.PEER_QUANTILE
) -> DataFrame:
    """Compute each row's peer benchmark and revenue gap, which is negative above the benchmark.

    ``tax_compliance`` is read several times, so pass a stored or materialized table.
    """
    benchmark = col("p75_cumplimiento_grupo")
    return with_benchmarks(tax_compliance, {"p75_cumplimiento_grupo": quantile}).select(
        *UBIGEO_YEAR_KEY,
        UBIGEO_PREFIX,
        "municipalidad_nombre",
        "municipio_etiqueta",
        "clasificacion",
        COMPLIANCE,
        benchmark,
        gap_to_benchmark(benchmark).alias(POTENTIAL),
        "flag_cumplimiento_atipico",
        (coalesce(benchmark, lit(0)) == 0).alias("flag_grupo_sin_referencia"),
        "flag_emision_atipica_alta",
    )


def untapped(
    revenue_potential: DataFrame, exclusion_flags: Sequence[str] = QUALITY_FLAGS
) -> DataFrame:
    """Keep the rows included in totals: positive potential and none of ``exclusion_flags`` set."""
    filtered = revenue_potential.filter(col(POTENTIAL) > 0)
    for flag_name in exclusion_flags:
        filtered = filtered.filter(~col(flag_name))
    return filtered
