"""Exact, interpolated quantiles for groups of any size.

Spark's ``percentile`` holds a group's distinct values in one task, which is only safe for small
groups. Clamping values to bounds that enclose a quantile does not change that quantile. For
large groups, approximate sketches therefore find tight bounds around each quantile first, and
values are clamped to them so that ``percentile`` processes only a few distinct values. The
input rows are never shuffled or sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    percentile,
    percentile_approx,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
)

from erario.operators.joins import skewed_lookup_join
from erario.operators.reshape import with_totals
from erario.scratch import materialize

MAX_VALUES_PER_GROUP = 100_000

# Each pass splits the current range into this many equal-frequency buckets. Sketch error is under
# half a bucket and a one-bucket margin is kept on each side, so at most five buckets remain.
_NUM_BUCKETS = 1_000
_SKETCH_ACCURACY = 4 * _NUM_BUCKETS
_REDUCTION_FACTOR_PER_PASS = _NUM_BUCKETS // 5


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    also: Sequence[Column] = (),
    max_values: int = MAX_VALUES_PER_GROUP,
) -> DataFrame:
    """Compute each named quantile of ``value_col`` as a column, with one row per group.

    Values must be finite. Nulls are ignored, and an all-null group yields null. ``also`` lists
    extra aggregates to compute in the same pass. No task holds more than about ``max_values``
    values per group. ``df`` is scanned several times, so pass a stored or materialized table.
    """
    value = col(value_col).cast("double")
    counts_df = df.groupBy(*group_cols).agg(count(value).alias("_size"))
    num_candidates = counts_df.agg(F.max("_size")).first()[0] or 0

    initial_bounds = _bounds_struct(lit(float("-inf")), lit(float("inf")))
    bounded_df = df.withColumns(dict.fromkeys(quantiles, initial_bounds))
    while num_candidates > max_values:
        bounds_df = _narrow_bounds(bounded_df, group_cols, value, quantiles)
        bounded_df = skewed_lookup_join(df, bounds_df, group_cols)
        num_candidates //= _REDUCTION_FACTOR_PER_PASS

    return bounded_df.groupBy(*group_cols).agg(
        *also,
        *(
            percentile(_clamp(value, col(name)), quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
    )


def mean_and_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    suffix: str,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n``, ``mean_<suffix>`` and ``median_<suffix>`` of each group's non-null values.

    Each column in ``totals`` also gets ``(all)`` groups, computed from the unaggregated rows.
    """
    values_df = materialize(
        df.filter(col(value_col).isNotNull()).select(*group_cols, value_col)
    )
    return exact_quantiles(
        with_totals(values_df, *totals),
        group_cols,
        value_col,
        {f"median_{suffix}": 0.5},
        also=[count("*").alias("n"), avg(value_col).alias(f"mean_{suffix}")],
    )


def decimal_median_over(value: Column, window: WindowSpec) -> Column:
    """Compute a decimal median without rounding over a small window, such as a few years."""
    sorted_values = sort_array(collect_list(value).over(window))
    size = F.size(sorted_values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def _bounds_struct(low: Column, high: Column) -> Column:
    return struct(low.alias("low"), high.alias("high"))


def _clamp(value: Column, bounds: Column) -> Column:
    low, high = bounds["low"], bounds["high"]
    return when(value < low, low).when(value > high, high).otherwise(value)


def _narrow_bounds(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Tighten the bounds per group and quantile, keeping both interpolation values in range."""
    percentages = expr(
        f"array({', '.join(f'{step / _NUM_BUCKETS}D' for step in range(_NUM_BUCKETS + 1))})"
    )

    def compute_bounds(name: str, quantile: float) -> Column:
        low = col(name)["low"]
        high = col(name)["high"]
        value_in_range = when((value > low) & (value < high), value)
        splits = percentile_approx(value_in_range, percentages, _SKETCH_ACCURACY)
        rank_in_range = floor(quantile * (count(value) - 1)) - count_if(value <= low)
        buckets_per_rank = try_divide(lit(_NUM_BUCKETS), count(value_in_range))
        low_idx = floor(rank_in_range * buckets_per_rank) - 1
        high_idx = ceil((rank_in_range + 2) * buckets_per_rank) + 1
        return _bounds_struct(
            when(low_idx >= 0, splits[least(low_idx, lit(_NUM_BUCKETS))]).otherwise(
                F.min(low)
            ),
            when(
                high_idx <= _NUM_BUCKETS, splits[greatest(high_idx, lit(0))]
            ).otherwise(F.max(high)),
        ).alias(name)

    return df.groupBy(*group_cols).agg(
        *(compute_bounds(*item) for item in quantiles.items())
    )
