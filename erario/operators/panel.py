"""Operators for panel data: tables with at most one row per entity and integer period.

Windows partitioned by entity stay small because their size is bounded by the number of periods.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    lag,
    lead,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from erario.functions.flags import flag
from erario.functions.numbers import ratio


def filter_balanced_panel(
    df: DataFrame, entity_col: str, period_col: str, periods: Sequence[int]
) -> DataFrame:
    """Filter to ``periods``, keeping only the entities observed in all of them."""
    period_count = count("*").over(Window.partitionBy(entity_col))
    counted_df = df.filter(col(period_col).isin(*periods)).withColumn(
        "_present", period_count
    )
    return counted_df.filter(col("_present") == len(periods)).drop("_present")


def coverage(
    df: DataFrame, group_cols: Sequence[str], period_col: str, periods: Sequence[int]
) -> DataFrame:
    """Return an array of ``missing`` periods for each entity observed in any of ``periods``."""
    missing_exprs = (when(~bool_or(col(period_col) == p), p) for p in sorted(periods))
    grouped = df.filter(col(period_col).isin(*periods)).groupBy(*group_cols)
    return grouped.agg(array_compact(array(*missing_exprs)).alias("missing"))


def pair_consecutive_periods(
    df: DataFrame, entity_col: str, period_col: str, periods: Sequence[int]
) -> DataFrame:
    """Pair each entity's previous and current rows as ``before`` and ``after`` structs.

    Covers every period but the first. A struct is null where the entity has no row, so panel
    entries and exits also appear as transitions.
    """
    rows_by_period = map_from_entries(collect_list(struct(period_col, struct("*"))))
    history_df = df.groupBy(entity_col).agg(rows_by_period.alias("history"))
    exploded_df = history_df.withColumn(period_col, explode(lit(sorted(periods)[1:])))
    return exploded_df.select(
        entity_col,
        period_col,
        try_element_at("history", col(period_col) - 1).alias("before"),
        try_element_at("history", period_col).alias("after"),
    )


def find_abrupt_changes(
    df: DataFrame,
    group_cols: Sequence[str],
    period_col: str,
    value_col: str,
    max_ratio: int,
) -> DataFrame:
    """Find positive values that rose or fell by a factor above ``max_ratio`` in one period."""
    window = Window.partitionBy(*group_cols).orderBy(period_col)
    is_consecutive = lag(period_col).over(window) + 1 == col(period_col)
    pairs_df = df.filter(col(value_col) > 0).select(
        *group_cols,
        period_col,
        when(is_consecutive, lag(value_col).over(window)).alias("previous_value"),
        col(value_col).alias("current_value"),
    )
    previous = col("previous_value")
    current = col("current_value")
    return pairs_df.filter(
        (current > previous * max_ratio) | (previous > current * max_ratio)
    ).withColumns(
        {
            "factor": ratio(current, previous),
            "difference": (current - previous).cast(df.schema[value_col].dataType),
        }
    )


def spans(df: DataFrame, entity_col: str, period_col: str, value_col: str) -> DataFrame:
    """Collapse consecutive periods with the same value into spans (gaps and islands).

    Each span has its ``first`` and ``last`` period, the value of the entity's ``previous`` span
    and an ``is_latest`` flag.
    """
    window = Window.partitionBy(entity_col).orderBy(period_col)
    is_same_span = flag(
        (lag(value_col).over(window) == col(value_col))
        & (lag(period_col).over(window) + 1 == col(period_col))
    )
    boundaries_df = df.withColumn("_starts", ~is_same_span).withColumns(
        {
            "first": F.max(when(col("_starts"), col(period_col))).over(window),
            "_ends": lead("_starts", default=True).over(window),
        }
    )
    return boundaries_df.filter("_ends").select(
        entity_col,
        "first",
        col(period_col).alias("last"),
        value_col,
        lag(value_col).over(window).alias("previous"),
        lead(period_col).over(window).isNull().alias("is_latest"),
    )
