"""Resolve restated figures across multiple reports.

Each report provides a *candidate* for every column it populates: a struct of the report's rank
and the value. The top-ranked candidate is selected per column, so one output row may combine
several reports. Because max is associative, commutative and idempotent, the same aggregate
supports map-side partial aggregation, incremental upserts and streaming state.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def top_ranked_candidate(
    name: str, rank_columns: Sequence[str], condition: str
) -> Column:
    """Aggregate to the rank and ``value`` struct of the top-ranked row matching a SQL condition.

    Ranks are compared column by column, with nulls lowest. The result keeps the column's name.
    """
    candidate = f"struct({', '.join(rank_columns)}, `{name}` AS value)"
    return F.expr(f"max(IF({condition}, {candidate}, NULL)) AS `{name}`")


def latest_non_null(name: str, rank_columns: Sequence[str]) -> Column:
    """Aggregate to the top-ranked candidate with a non-null value."""
    return top_ranked_candidate(name, rank_columns, f"`{name}` IS NOT NULL")


def latest_non_zero(name: str, rank_columns: Sequence[str]) -> Column:
    """Aggregate to the top-ranked non-zero candidate; 0 means "not reported on this form"."""
    return top_ranked_candidate(name, rank_columns, f"`{name}` != 0")


def claimed_amount(name: str) -> Column:
    """Extract the amount from a candidate column, defaulting to 0 if there is no candidate."""
    return F.expr(f"coalesce(`{name}`.value, 0)")


def upsert_candidates(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    compared: Sequence[str] = (),
) -> DataFrame:
    """Upsert incoming candidates into existing ones. Both inputs must have one row per key.

    The added ``outcome`` is ``inserted`` for a new key, ``updated`` if a value changed and
    ``unchanged`` otherwise, including when a newer report repeats the existing value. If
    ``compared`` is given, only those columns are checked for changes.
    """
    candidate_columns = [name for name in incoming.columns if name not in key]
    joined = existing.select(*key, struct(*candidate_columns).alias("old")).join(
        incoming.select(*key, struct(*candidate_columns).alias("new")),
        list(key),
        "full",
    )
    merge_exprs = {
        name: f"greatest(old.`{name}`, new.`{name}`)" for name in candidate_columns
    }
    compared_exprs = [
        (name, merge_exprs[name]) for name in compared or candidate_columns
    ]
    is_unchanged = " AND ".join(
        f"old.`{name}`.value <=> {expr}.value" for name, expr in compared_exprs
    )
    return joined.selectExpr(
        *key,
        *(f"{expr} AS `{name}`" for name, expr in merge_exprs.items()),
        f"IF(old IS NULL, 'inserted', IF({is_unchanged}, 'unchanged', 'updated')) AS outcome",
    )
