"""Roll-forward of property-tax arrears."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from erario.columns import (
    ARREARS_COMPONENTS,
    BALANCE_COMPONENTS,
    BILLED,
    COLLECTED_COMPONENTS,
    ENTITY_YEAR_KEY,
)
from erario.functions.aggregates import row_sum
from erario.functions.numbers import MONEY_TOTAL, ratio_if_positive_denominator
from erario.plans.tables import Tables


def tax_arrears_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll each entity's unpaid property-tax balance forward from year to year.

    The opening balance is the closing balance of the immediately preceding year, if present.
    Opening balance plus unpaid billing minus arrears collected should equal the closing balance.
    Any difference is reported as ``unexplained`` and is never corrected.
    """
    prior_year_window = (
        Window.partitionBy("sec_ejec").orderBy("ano_estadistica").rangeBetween(-1, -1)
    )
    closing = row_sum(BALANCE_COMPONENTS)
    collected = row_sum(ARREARS_COMPONENTS)
    opening = F.max(closing).over(prior_year_window)
    unpaid = col(BILLED) - row_sum(COLLECTED_COMPONENTS)
    amounts = {
        "opening_balance": opening,
        "new_unpaid": unpaid,
        "arrears_collected": collected,
        "closing_balance": closing,
        "unexplained": closing - (opening + unpaid - collected),
    }
    return Tables(spark, data_dir).silver_property_tax.select(
        *ENTITY_YEAR_KEY,
        *(amount.cast(MONEY_TOTAL).alias(name) for name, amount in amounts.items()),
        ratio_if_positive_denominator(collected, opening).alias("recovery_rate"),
        ratio_if_positive_denominator("mon_recaudanter_coac", collected).alias(
            "enforced_share"
        ),
    )
