"""Join operators that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    sequence,
)

from erario.functions.flags import flag
from erario.operators.dedup import first_per_key
from erario.operators.reshape import union_all
from erario.scratch import materialize, materialize_and_measure

# Session config keys for the broadcast size limit and the maximum rows per key in one task.
BROADCAST_LIMIT_SETTING = "spark.erario.broadcastLimitBytes"
HOT_KEY_SETTING = "spark.erario.hotKeyRows"
_DEFAULTS = {BROADCAST_LIMIT_SETTING: 32 * 1024 * 1024, HOT_KEY_SETTING: 500_000}

# Maximum Bloom filter size in 64-bit words. Gives about 1% false positives at two million keys.
_BLOOM_FILTER_WORDS = 2**19


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join and broadcast it if it is within the size limit."""
    df, is_small = _materialize_and_check_size(df)
    return broadcast(df) if is_small else df


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` using null-safe key equality, preserving column order."""
    aliases = {name: f"_lookup_{name}" for name in join_keys}
    condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def skewed_lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a ``lookup_join`` that handles key skew in ``df``. Eagerly materializes ``lookup_df``.

    A small lookup table is broadcast. Otherwise each hot key is salted in proportion to its row
    count. Adaptive query execution alone is not enough: it detects skew by compressed size, so
    it misses hot keys whose rows compress well.
    """
    lookup_df, is_small = _materialize_and_check_size(lookup_df)
    if is_small:
        return lookup_join(df, broadcast(lookup_df), join_keys, how)
    return _salted_lookup_join(df, lookup_df, join_keys, how)


def sparse_lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Run a left ``skewed_lookup_join`` optimized for a wide, stored table with few matches.

    If the lookup table is too large to broadcast, a Bloom filter of its keys is broadcast instead.
    Only rows that pass the filter are shuffled and joined; the rest get nulls without a shuffle.
    The join keys must have the same types on both sides.
    """
    lookup_df, is_small = _materialize_and_check_size(lookup_df)
    if is_small:
        return lookup_join(df, broadcast(lookup_df), join_keys)

    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in join_keys)})"
    word_index = expr(f"pmod({key_hash}, {_BLOOM_FILTER_WORDS})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int({key_hash} >> {shift} & 63))" for shift in (40, 46, 52)
        )
    )
    bloom_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    probed_df = df.join(
        broadcast(materialize(bloom_df)), word_index == col("_word"), "left"
    )
    may_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    candidates_df, unmatched_df = (
        probed_df.filter(cond).drop("_word", "_bits")
        for cond in (may_match, ~may_match)
    )
    return union_all(
        [_salted_lookup_join(candidates_df, lookup_df, join_keys, "left"), unmatched_df]
    )


def asof_forward_join(
    df: DataFrame,
    history_df: DataFrame,
    by: Sequence[str],
    period: str,
    history_period: str,
    tolerance: int,
) -> DataFrame:
    """Join each row to the earliest history row in ``[period, period + tolerance]``.

    Periods must be integers, and ``history_df`` must be unique on ``by`` and ``history_period``.
    Each history row is exploded to the periods it can match, turning the range join into an
    equi-join. Unmatched rows are kept with nulls.
    """
    end = col(history_period)
    exploded_df = history_df.withColumn(period, explode(sequence(end - tolerance, end)))
    return df.join(
        first_per_key(exploded_df, [*by, period], history_period), [*by, period], "left"
    )


def flag_duplicates(
    df: DataFrame, keys: Sequence[str], order_col: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if another row has the same key and a lower ``order_col``.

    Keys containing a null are never flagged. Only duplicate keys are joined back, which usually
    avoids shuffling the input rows.
    """
    duplicate_keys_df = (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.min(order_col).alias("_first"), count("*").alias("_rows"))
        .filter(col("_rows") > 1)
        .drop("_rows")
    )
    joined_df = skewed_lookup_join(df, duplicate_keys_df, keys)
    return joined_df.withColumn(flag_col, flag(col(order_col) > col("_first"))).drop(
        "_first"
    )


def _salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    num_salts = ceil(count("*") / _get_int_setting(df, HOT_KEY_SETTING)).alias("_salts")
    hot_keys_df = broadcast_if_small(
        df.groupBy(*join_keys).agg(num_salts).filter("_salts > 1")
    )

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            lookup_join(input_df, hot_keys_df, join_keys)
            .withColumn("_salt", expr(salt_expr))
            .drop("_salts")
        )

    salted_df = add_salt(df, "spark_partition_id() % nvl(_salts, 1)")
    replicated_df = add_salt(lookup_df, "explode(sequence(0, nvl(_salts, 1) - 1))")
    return lookup_join(salted_df, replicated_df, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def _materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    size_bytes = expr("coalesce(sum(octet_length(to_json(struct(*)))), 0)")
    df, metrics = materialize_and_measure(df, size=size_bytes)
    return df, metrics["size"] <= _get_int_setting(df, BROADCAST_LIMIT_SETTING)


def _get_int_setting(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))
