"""Deduplication and duplicate detection.

These operators use aggregations instead of ranking windows to handle skew: map-side partial
aggregation reduces a hot key to one row per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, max_by


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the first row per key by ``order_col``, which must be non-null and unique per key.

    Each column is aggregated separately, so unused columns can be pruned from the plan.
    """
    agg_exprs = (
        f"min_by(`{c}`, `{order_col}`) AS `{c}`" for c in df.columns if c not in keys
    )
    return df.groupBy(*keys).agg(*map(expr, agg_exprs))


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: Column | str,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Keep the row with the highest non-null ``order_col`` per key, plus ``also`` aggregates."""
    non_key_sql = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    last_row = max_by(expr(f"struct({non_key_sql})"), order_col).alias("_row")
    return (
        df.groupBy(*keys).agg(*also, last_row).selectExpr("* EXCEPT (_row)", "_row.*")
    )


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its count in ``copies``, treating nulls as equal."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Build a 128-bit row hash as two grouping keys, for use on wide, mostly distinct rows.

    The probability of any collision among a trillion rows is about 1e-15. Spark's hash skips
    nulls, so a null indicator for each column is hashed as well.
    """
    values = ", ".join(f"`{name}`" for name in columns)
    null_flags = ", ".join(f"`{name}` IS NULL" for name in columns)
    return [
        expr(f"xxhash64({seed}, {values}, {null_flags}) AS _hash_{seed}")
        for seed in (1, 2)
    ]


def find_duplicate_groups(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group of duplicates on ``columns``, with its size in ``copies``.

    Shuffles a row hash and the subset of ``columns`` listed in ``keep`` instead of full rows.
    """
    grouped_df = df.groupBy(*fingerprint(columns), *keep).agg(
        count("*").alias("copies"), *also
    )
    return grouped_df.filter(col("copies") > 1).drop("_hash_1", "_hash_2")
