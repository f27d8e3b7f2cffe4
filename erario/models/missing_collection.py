"""Predict which municipalities will bill property tax but report no collection."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from erario import rules
from erario.columns import BILLED, COMPLIANCE, UBIGEO_YEAR_KEY
from erario.functions.numbers import ratio
from erario.operators.reshape import literal_table
from erario.plans.compliance import reporting_state
from erario.plans.tables import Tables
from erario.scratch import materialize

# Binary features available before the year's collection is known. Nulls are treated as false.
FEATURE_CONDITIONS = {
    "uncollected_last_year": "last_state = 'uncollected'",
    "not_billed_last_year": "last_state = 'not_billed'",
    "absent_last_year": "last_state IS NULL",
    "collected_half_last_year": "last_compliance >= 0.5",
    "uncollected_before": "uncollected_before",
    "autonomy_above_10_percent": "last_autonomy > 0.1",
    "autonomy_above_30_percent": "last_autonomy > 0.3",
    "has_tax_office": f"tiene_area_tributaria = '{rules.YES}'",
    "has_most_instruments": "cantidad_instrumentos_gestion >= 8",
    **{
        f"bills_above_1e{exponent}": f"{BILLED} > {10**exponent}"
        for exponent in (5, 6, 7)
    },
    **{f"class_{name}": f"clasificacion = '{name}'" for name in rules.CLASSES},
    # Step indicators carry nationwide shifts into later years, so other features don't absorb them.
    **{f"since_{year}": f"ano >= {year}" for year in rules.YEARS[1:]},
}

_RIDGE_PENALTY = 0.01


def build_labelled_samples(
    tax_compliance: DataFrame,
    municipal_structure: DataFrame,
    fiscal_autonomy: DataFrame,
) -> DataFrame:
    """Build ``label`` and features (``signals``) for municipality-years with positive billing."""
    history_window = Window.partitionBy("ubigeo").orderBy("ano")
    last_year = history_window.rangeBetween(-1, -1)
    earlier_years = history_window.rangeBetween(Window.unboundedPreceding, -2)
    tax_history = tax_compliance.select(
        *UBIGEO_YEAR_KEY,
        "clasificacion",
        BILLED,
        col("flag_sin_reporte_recaudacion").alias("label"),
        F.max(reporting_state()).over(last_year).alias("last_state"),
        F.max(COMPLIANCE).over(last_year).alias("last_compliance"),
        F.max("flag_sin_reporte_recaudacion")
        .over(earlier_years)
        .alias("uncollected_before"),
    )
    structure_features = municipal_structure.select(
        *UBIGEO_YEAR_KEY, "tiene_area_tributaria", "cantidad_instrumentos_gestion"
    )
    lagged_autonomy = fiscal_autonomy.selectExpr(
        "ubigeo", "ano + 1L AS ano", "ratio_autonomia AS last_autonomy"
    )
    features_sql = ", ".join(
        f"({condition}) IS TRUE" for condition in FEATURE_CONDITIONS.values()
    )
    return (
        tax_history.filter(col(BILLED) > 0)
        .join(structure_features, list(UBIGEO_YEAR_KEY), "left")
        .join(lagged_autonomy, list(UBIGEO_YEAR_KEY), "left")
        .selectExpr(*UBIGEO_YEAR_KEY, "label", f"array({features_sql}) AS signals")
    )


def fit_weights(samples: DataFrame) -> dict[str, float]:
    """Fit a ridge logistic regression and return its intercept and feature weights.

    Samples are pre-aggregated by features and label, so the optimizer sees a few thousand weighted
    rows regardless of input size. The rows are sorted to make the fit reproducible. A pseudo-count
    of 0.5 per label keeps the fit defined when a class has no samples.
    """
    prior = literal_table(
        samples.sparkSession,
        [([False] * len(FEATURE_CONDITIONS), label, 0.5) for label in (False, True)],
        "signals array<boolean>, label boolean, count double",
    )
    counts = samples.groupBy("signals", "label").count().union(prior)
    training = (
        counts.repartition(1)
        .sortWithinPartitions(*counts.columns)
        .select(
            array_to_vector(col("signals").cast("array<double>")).alias("features"),
            col("label").cast("double"),
            "count",
        )
    )
    estimator = LogisticRegression(weightCol="count", regParam=_RIDGE_PENALTY)
    model = estimator.fit(materialize(training))
    weights = model.coefficients.toArray().tolist()
    return {"intercept": model.intercept, **dict(zip(FEATURE_CONDITIONS, weights))}


def probability(weights: Mapping[str, float]) -> Column:
    """Return each sample's predicted probability of missing collection."""
    terms = (
        f"IF(signals[{i}], {weights[name]!r}D, 0)"
        for i, name in enumerate(FEATURE_CONDITIONS)
    )
    return expr(f"1 / (1 + exp(-({weights['intercept']!r}D + {' + '.join(terms)})))")


def area_under_roc(scores: DataFrame, group_col: str) -> DataFrame:
    """Compute the ROC AUC of ``score`` against the boolean ``label`` for each group."""
    counts_by_score = scores.groupBy(group_col, "score").agg(
        count_if("label").alias("positives"), count_if(~col("label")).alias("negatives")
    )
    cumulative_window = Window.partitionBy(group_col).orderBy("score")
    negatives_below = F.sum("negatives").over(cumulative_window) - col("negatives") / 2
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return (
        counts_by_score.withColumn("wins", col("positives") * negatives_below)
        .groupBy(group_col)
        .agg(
            (positives + negatives).alias("n_cases"),
            positives.alias("n_positive"),
            ratio(ratio(F.sum("wins"), positives), negatives).alias("area_under_roc"),
        )
    )


def predict_missing_collection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = max(rules.YEARS),
) -> DataFrame:
    """Score each municipality that billed in ``year`` by its risk of reporting no collection.

    The model is trained on earlier years only and written to ``missing_collection_model``.
    ``missing_collection_quality`` compares it on ``year`` against a naive baseline that predicts
    the previous year's outcome.
    """
    tables = Tables.building(spark, data_dir, output_dir)
    samples = materialize(
        build_labelled_samples(
            tables.tax_compliance, tables.municipal_structure, tables.fiscal_autonomy
        )
    )
    weights = fit_weights(samples.filter(col("ano") < year))
    predictions = samples.filter(col("ano") == year).withColumn(
        "probability", probability(weights)
    )

    baseline = col("signals")[
        list(FEATURE_CONDITIONS).index("uncollected_last_year")
    ].cast("double")
    score_cols = [col("probability").alias("model"), baseline.alias("last_year")]
    metrics = area_under_roc(
        predictions.unpivot("label", score_cols, "scorer", "score"), "scorer"
    )
    model = literal_table(
        spark, weights.items(), "term string, weight double"
    ).coalesce(1)
    tables.store.overwrite("missing_collection_model", model)
    tables.store.overwrite("missing_collection_quality", metrics)
    return predictions.drop("signals")
