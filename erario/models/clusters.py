"""Cluster municipalities into peer groups by revenue size and mix."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    ln,
    stddev_pop,
    struct,
)

from erario import rules
from erario.columns import REVENUE_WITHOUT_DEBT
from erario.functions.aggregates import ratio_of_sums, total
from erario.functions.numbers import ratio
from erario.operators.reshape import literal_table
from erario.plans.ledger import CATEGORY_AMOUNTS
from erario.plans.tables import Tables
from erario.scratch import materialize, materialize_and_measure

FEATURES = ("own_share", "canon_share", "log_size")

# Grid for initialising the centres: cells per standard deviation, radius in standard deviations.
_CELLS_PER_UNIT = 4
_GRID_RADIUS = 8

# Refinement stops when at most this fraction of municipalities would be reassigned.
_CONVERGENCE_TOLERANCE = 0.02

# Floating-point sums vary slightly with row order. Rounding them keeps cluster assignments
# independent of how the input is partitioned.
_ROUNDING_DIGITS = 9

Centres = Sequence[Sequence[float]]


def build_revenue_profiles(fiscal_autonomy: DataFrame) -> DataFrame:
    """Compute each municipality's own-revenue share, canon share and log of mean revenue.

    Only years with positive revenue are included.
    """

    def compute_share(category: str) -> Column:
        pooled_share = ratio_of_sums(CATEGORY_AMOUNTS[category], REVENUE_WITHOUT_DEBT)
        return _clip(pooled_share, 0.0, 1.0)

    by_municipality = fiscal_autonomy.filter(col(REVENUE_WITHOUT_DEBT) > 0).groupBy(
        "ubigeo"
    )
    return by_municipality.agg(
        compute_share(rules.OWN).alias("own_share"),
        compute_share(rules.CANON).alias("canon_share"),
        ln(ratio(total(REVENUE_WITHOUT_DEBT), count("*"))).alias("log_size"),
    )


def fit_centres(points: DataFrame, k: int) -> Centres:
    """Fit at most ``k`` k-means centres on standardised ``FEATURES``.

    Most iterations run on points binned into a weighted grid, which has at most 65 cells per
    dimension regardless of input size and is sorted for reproducibility. A few passes over the
    full dataset then refine the centres.
    """
    max_index = _GRID_RADIUS * _CELLS_PER_UNIT
    cell_indices = [
        _clip(F.round(col(name) * _CELLS_PER_UNIT), -max_index, max_index)
        for name in FEATURES
    ]
    grid = points.groupBy(
        array(*(index / _CELLS_PER_UNIT for index in cell_indices)).alias("cell")
    ).count()
    cells = materialize(grid.repartition(1).sortWithinPartitions("cell"))
    centres = [row.cell for row in cells.take(k + 1)]
    if len(centres) > k:
        training = cells.withColumn("features", array_to_vector("cell"))
        model = KMeans(k=k, seed=0, weightCol="count").fit(training)
        centres = [centre.tolist() for centre in model.clusterCenters()]

    # Each pass checks the previous centres for convergence: updating them must reassign few points.
    # Any reassignment lowers the sum of squared distances, so the loop terminates.
    prev_centres = None
    while True:
        is_reassigned = (
            col("cluster") != nearest(prev_centres) if prev_centres else lit(True)
        )
        clusters = (
            points.withColumn("cluster", nearest(centres))
            .groupBy("cluster")
            .agg(
                array(
                    *(F.round(avg(name), _ROUNDING_DIGITS) for name in FEATURES)
                ).alias("mean"),
                count("*").alias("n"),
                count_if(is_reassigned).alias("n_moved"),
            )
            .collect()
        )
        if sum(row.n_moved for row in clusters) <= _CONVERGENCE_TOLERANCE * sum(
            row.n for row in clusters
        ):
            return prev_centres
        means = {row.cluster: row.mean for row in clusters}
        prev_centres, centres = centres, [
            means.get(i, centre) for i, centre in enumerate(centres)
        ]


def nearest(centres: Centres) -> Column:
    """Return the index of the centre closest to each row's standardised ``FEATURES``."""
    distances = (
        " + ".join(
            f"pow({name} - {coordinate!r}D, 2)"
            for name, coordinate in zip(FEATURES, centre)
        )
        for centre in centres
    )
    candidates = ", ".join(
        f"struct({distance}, {i} AS at)" for i, distance in enumerate(distances)
    )
    return expr(f"array_min(array({candidates})).at")


def peer_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = len(rules.CLASSES),
) -> DataFrame:
    """Cluster municipalities by revenue size and mix, as an alternative to the assigned classes.

    The centres and feature scaling parameters are written to ``peer_cluster_model``, which is
    enough to assign a new municipality to a cluster.
    """
    tables = Tables.building(spark, data_dir, output_dir)
    profiles, feature_stats = materialize_and_measure(
        build_revenue_profiles(tables.fiscal_autonomy),
        **{
            name: array(
                F.round(avg(name), _ROUNDING_DIGITS),
                F.round(stddev_pop(name), _ROUNDING_DIGITS),
            )
            for name in FEATURES
        },
    )
    if profiles.isEmpty():
        return profiles.withColumn("cluster", lit(0))

    points = profiles.withColumn("profile", struct("*")).withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in feature_stats.items()
        }
    )
    centres = fit_centres(points, k)
    model_rows = [
        (cluster, name, coordinate, *feature_stats[name])
        for cluster, centre in enumerate(centres)
        for name, coordinate in zip(FEATURES, centre)
    ]
    schema = "cluster int, feature string, centre double, mean double, standard_deviation double"
    tables.store.overwrite(
        "peer_cluster_model", literal_table(spark, model_rows, schema).coalesce(1)
    )
    return points.select("profile.*", nearest(centres).alias("cluster"))


def _clip(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
