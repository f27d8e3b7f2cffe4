"""Data-quality checks that report counts without modifying the data."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, grouping, inline, lit
from pyspark.sql.types import NumericType

from erario.functions.aggregates import sum_if
from erario.functions.numbers import ratio
from erario.operators.dedup import count_row_occurrences, find_duplicate_groups
from erario.operators.reshape import summarise_columns, union_all
from erario.scratch import materialize_and_measure

Check = tuple[str, str]


def build_validation_report(
    df: DataFrame,
    checks: Mapping[Check, Column],
    breakdowns: Mapping[str, str],
    expected: Iterable[Check] = (),
    distinct_key: str | None = None,
) -> DataFrame:
    """Report the row count ``n`` and its ``share`` for each ``check_name`` and ``subject``.

    ``checks`` maps (check name, subject) pairs to conditions; ``duplicate_rows`` is always added.
    ``breakdowns`` (at least one is required) count rows per column value, and ``expected`` values
    are reported even when absent. ``distinct_key`` adds a ``distinct_keys`` count for that column.
    """
    duplicate_check = ("duplicate_rows", "all")
    distinct_check = ("distinct_keys", distinct_key)
    all_checks = [
        *checks,
        *expected,
        duplicate_check,
        *([distinct_check] if distinct_key else []),
    ]
    partial_counts = [
        _count_matches(df, checks, breakdowns, distinct_key),
        _findings(find_duplicate_groups(df, df.columns), {duplicate_check: "copies"}),
        _findings(
            df.sparkSession.range(1, numPartitions=1), dict.fromkeys(all_checks, "0L")
        ),
    ]
    report_df, metrics = materialize_and_measure(
        union_all(partial_counts)
        .groupBy("check_name", "subject")
        .agg(F.sum("n").alias("n")),
        all_rows=sum_if(col("check_name") == next(iter(breakdowns)), "n", "bigint"),
    )
    shares_df = report_df.withColumn("share", ratio("n", lit(metrics["all_rows"])))
    return (
        shares_df.filter("subject IS NOT NULL")
        .coalesce(1)
        .orderBy("check_name", "subject")
    )


def _count_matches(
    df: DataFrame,
    checks: Mapping[Check, Column],
    breakdowns: Mapping[str, str],
    key_col: str | None,
) -> DataFrame:
    """Compute partial counts for the checks, breakdowns and distinct keys in a single scan."""
    aliases = {check: f"_hits_{index}" for index, check in enumerate(checks)}
    counts = [
        F.count("*").alias("_rows"),
        *(count_if(checks[c]).alias(aliases[c]) for c in checks),
    ]
    group_cols = list(breakdowns.values())
    if not key_col:
        return _findings(df.groupBy(*group_cols).agg(*counts), aliases, breakdowns)

    # The second grouping set yields one row per key and only contributes to the distinct count.
    grouped_df = df.groupingSets([group_cols, [key_col]], *group_cols, key_col).agg(
        *counts, grouping(key_col).alias("_weight")
    )
    weighted_df = grouped_df.withColumns(
        {c: expr(f"{c} * _weight") for c in ("_rows", *aliases.values())}
    )
    return _findings(
        weighted_df,
        {**aliases, ("distinct_keys", key_col): f"nvl2({key_col}, 1L, 0L)"},
        breakdowns,
    )


def _findings(
    grouped_df: DataFrame,
    counts: Mapping[Check, str],
    breakdowns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Unpivot SQL ``counts`` and each breakdown's ``_rows`` into ``(check_name, subject, n)``."""
    entries = [
        f"{name!r}, {subject!r}, {count}" for (name, subject), count in counts.items()
    ]
    entries += [
        f"{name!r}, string({column}), _rows"
        for name, column in (breakdowns or {}).items()
    ]
    stack_expr = f"stack({len(entries)}, {', '.join(entries)})"
    return grouped_df.selectExpr(f"{stack_expr} AS (check_name, subject, n)")


def filter_funnel_counts(steps: Mapping[str, str]) -> list[Column]:
    """Build aggregates for ``rows_read`` and the rows remaining after each named SQL filter."""
    cumulative_filters = accumulate(
        (f"({sql})" for sql in steps.values()), "{} AND {}".format
    )
    return [
        F.count("*").alias("rows_read"),
        *(
            expr(f"count_if({sql}) AS {step}")
            for step, sql in zip(steps, cumulative_filters)
        ),
    ]


@dataclass(frozen=True)
class Range:
    """Inclusive bounds for a column, with an optional flag column marking known outliers."""

    column: str
    low: float
    high: float | None = None
    flag: str | None = None


def check_ranges(df: DataFrame, ranges: Sequence[Range]) -> DataFrame:
    """Report non-null, out-of-range and unflagged outlier counts, plus min and max, per range."""

    def build_summary_sql(rule: Range) -> str:
        below = f"{rule.column} < {rule.low}"
        above = "false" if rule.high is None else f"{rule.column} > {rule.high}"
        return f"""struct(
            '{rule.column}' AS column_name,
            count({rule.column}) AS n_values,
            count_if({below}) AS n_below,
            count_if({above}) AS n_above,
            count_if(({below} OR {above}) AND NOT {rule.flag or "false"}) AS n_unflagged,
            cast(min({rule.column}) AS double) AS min_value,
            cast(max({rule.column}) AS double) AS max_value)"""

    summary_df = df.selectExpr(
        f"array({', '.join(map(build_summary_sql, ranges))}) AS summaries"
    )
    return summary_df.select(inline("summaries"))


def count_nulls_and_zeros(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count rows, nulls and zeros for each group and numeric column."""
    numeric_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in group_cols
    ]
    return summarise_columns(
        df,
        group_cols,
        numeric_cols,
        "column_name",
        n_rows="count(*)",
        n_null="count_if({0} IS NULL)",
        n_zero="count_if({0} = 0)",
    )


def count_flags(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the row count, flagged count and flagged share per group and ``flag_*`` column."""
    flag_cols = [name for name in df.columns if name.startswith("flag_")]
    counts_df = summarise_columns(
        df, group_cols, flag_cols, "flag", n_rows="count(*)", n_flagged="count_if({0})"
    )
    return counts_df.withColumn("share", ratio("n_flagged", "n_rows"))


def find_dependency_violations(
    df: DataFrame, determinant: Column, *dependents: str
) -> DataFrame:
    """Find values of ``determinant`` that map to multiple values of ``dependents``.

    Rows with a null in either are ignored. ``n_minority`` is the minimum number of rows that
    would have to change for the functional dependency to hold.
    """
    non_null_df = df.select(determinant.alias("determinant"), *dependents).dropna()
    grouped = count_row_occurrences(non_null_df).groupBy("determinant")
    return grouped.agg(
        F.count("*").alias("n_values"),
        F.sum("copies").alias("n_rows"),
        (F.sum("copies") - F.max("copies")).alias("n_minority"),
    ).filter(col("n_values") > 1)
