"""Group comparisons: stratified mean differences, correlations and contingency tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    lit,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from erario.functions.flags import flag
from erario.functions.labels import ALL_LABEL, fill_null_label
from erario.functions.numbers import ratio
from erario.operators.reshape import fan_out, with_totals
from erario.scratch import materialize_and_measure


def with_pooled_stratum(df: DataFrame, stratum_col: str) -> DataFrame:
    """Label null strata ``(none)`` and replicate every row into a pooled ``(all)`` stratum."""
    return with_totals(
        df.withColumn(stratum_col, fill_null_label(stratum_col)), stratum_col
    )


def compute_stratified_mean_difference(
    df: DataFrame,
    stratum_col: str,
    is_exposed: Column,
    outcome_col: str,
    labels: tuple[str, str],
) -> DataFrame:
    """Compute the exposed minus unexposed mean outcome, both pooled and within each stratum.

    ``labels`` names the exposed and unexposed groups. Rows with null exposure are excluded.
    ``reverses`` flags strata whose gap is opposite in sign to the pooled gap (Simpson's paradox).
    """
    valid_df = df.withColumn("_exposed", is_exposed).filter(col("_exposed").isNotNull())
    conditions = dict(zip(labels, (col("_exposed"), ~col("_exposed"))))
    means = [
        avg(when(condition, col(outcome_col))) for condition in conditions.values()
    ]
    strata_df = (
        with_pooled_stratum(valid_df, stratum_col)
        .groupBy(stratum_col)
        .agg(
            *(
                count_if(condition).alias(f"n_{label}")
                for label, condition in conditions.items()
            ),
            *(mean.alias(f"mean_{label}") for label, mean in zip(labels, means)),
            (means[0] - means[1]).alias("gap"),
        )
    )
    pooled_gap = F.max(when(col(stratum_col) == ALL_LABEL, col("gap")))
    strata_df, metrics = materialize_and_measure(strata_df, sign=signum(pooled_gap))
    return strata_df.withColumn("reverses", flag(col("gap") * lit(metrics["sign"]) < 0))


def compute_correlations(
    df: DataFrame,
    group_cols: Sequence[str],
    factor_cols: Sequence[str],
    outcome_col: str,
) -> DataFrame:
    """Compute the count ``n`` and Pearson correlation with the outcome per group and ``factor``.

    The outcome must not be null. The correlation is null if ``n < 3`` or either input is constant.
    """
    factor_exprs = [col(name).cast("double").alias(name) for name in factor_cols]
    unpivoted_df = df.unpivot([*group_cols, outcome_col], factor_exprs, "factor", "_x")
    x = col("_x")
    y = when(x.isNotNull(), col(outcome_col))
    is_defined = (count(x) >= 3) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return unpivoted_df.groupBy(*group_cols, "factor").agg(
        count(x).alias("n"), when(is_defined, pearson).alias("correlation")
    )


def crosstab(
    df: DataFrame, row_col: str, pivot_col: str, values: Sequence[str]
) -> DataFrame:
    """Compute ``n``, ``row_share`` and ``column_share`` for all pairs of observed categories.

    ``values`` must list every value of ``pivot_col``, so empty cells can be filled without a join.
    """
    counts = array(*(count_if(col(pivot_col) == value) for value in values))
    wide_df = df.groupBy(row_col).agg(
        count("*").alias("in_row"), counts.alias("counts")
    )
    cells_df = fan_out(
        wide_df,
        [row_col, "in_row"],
        (
            {pivot_col: value, "n": col("counts")[index]}
            for index, value in enumerate(values)
        ),
    ).withColumn("in_column", F.sum("n").over(Window.partitionBy(pivot_col)))
    return cells_df.filter(col("in_column") > 0).select(
        row_col,
        pivot_col,
        "n",
        ratio("n", "in_row").alias("row_share"),
        ratio("n", "in_column").alias("column_share"),
    )
