"""A two-way fixed-effects model of compliance, with municipality and year effects."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, sort_array

from erario.columns import COMPLIANCE
from erario.functions.numbers import ratio
from erario.operators.reshape import literal_table
from erario.plans.compliance import has_valid_compliance
from erario.plans.tables import Tables
from erario.scratch import materialize


def compute_adjusted_means(
    panel_df: DataFrame, entity_col: str, period_col: str, value_col: str
) -> DataFrame:
    """Return the row count, ``raw_mean`` and composition-adjusted mean per integer period.

    Entities observed in the same periods have the same coefficients in the normal equations, so
    the panel is aggregated to one cell per observation pattern and period (at most 32 cells for
    four periods). Individual entity effects are never computed.
    """
    pattern = sort_array(collect_list(period_col).over(Window.partitionBy(entity_col)))
    cells_df = materialize(
        panel_df.withColumn("pattern", pattern)
        .groupBy("pattern", period_col)
        .agg(count("*").alias("n"), F.sum(value_col).alias("total"))
    )
    adjusted_df = literal_table(
        panel_df.sparkSession,
        _solve_period_effects(cells_df.collect()).items(),
        f"{period_col} int, adjusted_mean double",
    )
    raw_means_df = cells_df.groupBy(period_col).agg(
        F.sum("n").alias("n"), ratio(F.sum("total"), F.sum("n")).alias("raw_mean")
    )
    return raw_means_df.join(adjusted_df, period_col, "left")


def panel_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly mean compliance, controlling for which municipalities report.

    Unlike a balanced panel, this uses every municipality that has at least two years. The
    adjusted means are null unless all years are connected through shared municipalities.
    """
    panel_df = Tables(spark, data_dir).tax_compliance.filter(has_valid_compliance())
    return compute_adjusted_means(panel_df, "ubigeo", "ano", COMPLIANCE)


def _solve_period_effects(cells: Sequence[Row]) -> dict[int, float]:
    """Solve the normal equations for the period effects, absorbing entity effects by demeaning."""
    periods = sorted({period for _, period, _, _ in cells})
    normal_matrix = np.zeros((len(periods), len(periods)))
    rhs = np.zeros(len(periods))
    counts = np.zeros(len(periods))
    for pattern, period, n, total in cells:
        indicator = np.equal(periods, period)
        demeaned = indicator - np.isin(periods, pattern) / len(pattern)
        normal_matrix += n * np.outer(indicator, demeaned)
        rhs += total * demeaned
        counts += n * indicator

    adjacency = (normal_matrix != 0) | np.eye(len(periods), dtype=bool)
    if not periods or not np.linalg.matrix_power(adjacency, len(periods)).all():
        return {}
    effects = np.append(0, np.linalg.solve(normal_matrix[1:, 1:], rhs[1:]))
    mean_entity_effect = (
        sum(cell.total for cell in cells) - counts @ effects
    ) / counts.sum()
    return dict(zip(periods, (effects + mean_entity_effect).tolist()))
