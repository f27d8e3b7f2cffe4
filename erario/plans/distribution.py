"""Distribution of budgeted and collected revenue by territory and government level."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from erario.columns import (
    GOVERNMENT_LEVEL,
    UBIGEO_PREFIX,
    REVENUE_AMOUNTS,
    TERRITORY_COLUMNS,
)
from erario.functions.aggregates import cents_total
from erario.functions.codes import province_prefix
from erario.functions.numbers import to_cents, parse_money
from erario.plans.ledger import summarise_excluded_lines, sums

LEVEL_AMOUNTS = ("monto_pim", "monto_recaudado")


def aggregate_by_territory(ledger: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Sum budget and collected revenue by macro-region, department, level and year."""
    return (
        _aggregate_by_province(ledger, dim_geography)
        .dropna(subset=["macro_region", GOVERNMENT_LEVEL])
        .groupBy(*TERRITORY_COLUMNS, GOVERNMENT_LEVEL, "ano")
        .agg(*map(cents_total, REVENUE_AMOUNTS))
    )


def summarise_territory_exclusions(
    ledger: DataFrame, dim_geography: DataFrame
) -> DataFrame:
    """Summarise the lines excluded from the territorial table, by reason and year."""
    reason = when(col(GOVERNMENT_LEVEL).isNull(), "null_level").when(
        col("macro_region").isNull(), "unknown_place"
    )
    return summarise_excluded_lines(
        _aggregate_by_province(ledger, dim_geography), reason
    )


def raw_totals_by_level(raw: DataFrame) -> DataFrame:
    """Count lines and sum budget and collected revenue by level and year, including null levels.

    This reads the raw ledger, because cleaning drops the national level. An unparseable amount
    is ignored, but the other amount on the same line is still included.
    """
    typed = raw.withColumns({name: parse_money(name) for name in LEVEL_AMOUNTS})
    return (
        typed.withColumns({name: to_cents(name) for name in LEVEL_AMOUNTS})
        .groupBy(GOVERNMENT_LEVEL, col("ano_doc").alias("ano"))
        .agg(*map(cents_total, LEVEL_AMOUNTS), count("*").alias("n_lines"))
    )


def aggregate_by_level(raw_totals: DataFrame) -> DataFrame:
    """Return budget and collected revenue per non-null government level and year."""
    return raw_totals.filter(col(GOVERNMENT_LEVEL).isNotNull()).drop("n_lines")


def _aggregate_by_province(ledger: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Aggregate by province before joining geography, to avoid skew from the capital's lines."""
    grouped = ledger.groupBy(
        province_prefix().alias(UBIGEO_PREFIX), GOVERNMENT_LEVEL, "ano"
    )
    return grouped.agg(*sums(*REVENUE_AMOUNTS)).join(
        dim_geography, UBIGEO_PREFIX, "left"
    )
