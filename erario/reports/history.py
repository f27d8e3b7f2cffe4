"""Reports on the history of compliance restatements and class assignments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit

from erario.columns import (
    BILLED,
    COLLECTED_COMPONENTS,
    ENTITY_YEAR_KEY,
    REPORTING_PERIOD_KEY,
)
from erario.functions.aggregates import row_sum
from erario.functions.flags import is_uncollected
from erario.functions.numbers import MONEY_TOTAL, ratio
from erario.operators import panel
from erario.operators.restatement import claimed_amount, latest_non_zero
from erario.plans.property_tax import AMOUNT_RANK, get_yearly_classes
from erario.plans.tables import Tables
from erario.sources.raw import RawFolder


def replay_compliance(annual_filings_df: DataFrame) -> DataFrame:
    """Compute the ``compliance_by_round`` report from the given filings.

    Computes per-entity deltas between reporting rounds and takes their running sums, which avoids
    resolving the whole year's restatements again for every round.
    """
    amount_cols = (BILLED, *COLLECTED_COMPONENTS)
    per_round_df = annual_filings_df.groupBy(
        *ENTITY_YEAR_KEY, *REPORTING_PERIOD_KEY
    ).agg(*(latest_non_zero(name, AMOUNT_RANK) for name in amount_cols))
    entity_window = Window.partitionBy(*ENTITY_YEAR_KEY).orderBy(*REPORTING_PERIOD_KEY)
    as_of_df = per_round_df.withColumns(
        {name: F.max(name).over(entity_window) for name in amount_cols}
    )

    billed = claimed_amount(BILLED)
    collected = row_sum(map(claimed_amount, COLLECTED_COMPONENTS))
    metrics = {
        "n_entities": lit(1),
        "billed": billed,
        "collected": collected,
        "n_uncollected": is_uncollected(billed, collected).cast("int"),
    }
    deltas_df = as_of_df.withColumns(metrics).withColumns(
        {name: col(name) - lag(name, default=0).over(entity_window) for name in metrics}
    )
    cumulative_window = Window.partitionBy("ano_estadistica").orderBy(
        *REPORTING_PERIOD_KEY
    )
    totals_df = (
        deltas_df.groupBy("ano_estadistica", *REPORTING_PERIOD_KEY)
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .withColumns({name: F.sum(name).over(cumulative_window) for name in metrics})
    )
    return totals_df.dropna(subset=list(REPORTING_PERIOD_KEY)).select(
        "ano_estadistica",
        *REPORTING_PERIOD_KEY,
        "n_entities",
        col("billed").cast(MONEY_TOTAL),
        col("collected").cast(MONEY_TOTAL),
        ratio("collected", "billed").alias("compliance"),
        "n_uncollected",
    )


def compliance_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's overall compliance as of every reporting round.

    This indicates how much a recent year's value may still be revised.
    """
    return replay_compliance(Tables(spark, data_dir).annual_filings)


def class_history_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each entity's yearly class assignments into year ranges with an unchanged class."""
    classes_df = get_yearly_classes(RawFolder(spark, data_dir).entity_classes())
    spans_df = panel.spans(classes_df, "sec_ejec", "ano_clasificacion", "clasificacion")
    return spans_df.withColumnsRenamed(
        {"first": "first_year", "last": "last_year", "previous": "previous_class"}
    )
