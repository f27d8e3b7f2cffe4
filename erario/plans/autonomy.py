"""``fiscal_autonomy``: how much of its revenue each municipality raises itself."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from erario import rules
from erario.columns import (
    GOVERNMENT_LEVEL,
    UBIGEO_YEAR_KEY,
    UBIGEO_PREFIX,
    REVENUE_WITHOUT_DEBT,
)
from erario.functions.aggregates import cents_total
from erario.functions.codes import province_prefix
from erario.functions.flags import flag
from erario.functions.numbers import ratio, ratio_if_positive_denominator
from erario.plans.ledger import (
    AUTONOMY_AMOUNTS,
    CATEGORY_AMOUNTS,
    is_local,
    summarise_excluded_lines,
    sums,
)

OWN_REVENUE = CATEGORY_AMOUNTS[rules.OWN]


def aggregate_local_ledger(ledger: DataFrame) -> DataFrame:
    """Aggregate local lines to the coarsest grain that autonomy and its exclusion summary need."""
    grouped = ledger.filter(is_local()).groupBy(*UBIGEO_YEAR_KEY, "known_source")
    aggregated = grouped.agg(*sums("monto_recaudado", *AUTONOMY_AMOUNTS))
    return aggregated.withColumn(GOVERNMENT_LEVEL, lit(rules.LOCAL_LEVEL))


def filter_municipal_lines(ledger: DataFrame) -> DataFrame:
    """Keep the rows used for autonomy: local, with a ubigeo and a known funding source."""
    return ledger.filter(is_local() & col("ubigeo").isNotNull() & col("known_source"))


def autonomy_totals() -> list[Column]:
    """Return aggregates for collected revenue per funding category and the total excluding debt."""
    return [cents_total(name) for name in AUTONOMY_AMOUNTS]


def compute_autonomy(ledger: DataFrame) -> DataFrame:
    """Compute revenue by category and the autonomy ratio per ubigeo and year. Supports streaming.

    Reversals can make a yearly total negative. The ratio is then kept and the row flagged.
    """
    totals = (
        filter_municipal_lines(ledger).groupBy(*UBIGEO_YEAR_KEY).agg(*autonomy_totals())
    )
    return totals.select(
        *UBIGEO_YEAR_KEY,
        province_prefix().alias(UBIGEO_PREFIX),
        *AUTONOMY_AMOUNTS,
        ratio(OWN_REVENUE, REVENUE_WITHOUT_DEBT).alias("ratio_autonomia"),
        flag(col(REVENUE_WITHOUT_DEBT) < 0).alias("flag_denominador_negativo"),
    )


def summarise_autonomy_exclusions(ledger: DataFrame) -> DataFrame:
    """Summarise the local lines excluded from autonomy, by reason and year."""
    reason = when(col("ubigeo").isNull(), "null_place").when(
        ~col("known_source"), "unknown_source"
    )
    return summarise_excluded_lines(ledger.filter(is_local()), reason)


def canon_share() -> Column:
    """Return resource transfers as a share of non-debt revenue; null unless that is positive."""
    return ratio_if_positive_denominator("monto_canon", REVENUE_WITHOUT_DEBT)
