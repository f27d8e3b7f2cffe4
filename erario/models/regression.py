"""Linear regression models of compliance, fitted in closed form from per-class moments."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, sqrt, try_divide, var_pop, when

from erario import rules
from erario.columns import COMPLIANCE
from erario.operators.reshape import fan_out, literal_table
from erario.plans.structure import has_tax_office
from erario.plans.tables import Tables
from erario.scratch import materialize

CLASS_TERMS = tuple(f"class_{name}" for name in rules.CLASSES)
STRUCTURE_TERMS = (
    "pct_canon",
    "pct_personal_nombrado",
    "cantidad_instrumentos_gestion",
    "personal_area_tributaria",
    "has_tax_office",
)
MODELS = {
    "class": CLASS_TERMS,
    "structure": STRUCTURE_TERMS,
    "both": (*CLASS_TERMS, *STRUCTURE_TERMS),
}

_NUMERIC = (*STRUCTURE_TERMS, COMPLIANCE)
_VARIABLES = (*CLASS_TERMS, *_NUMERIC)

# Relative tolerance for detecting constant or collinear features despite rounding error.
_NUMERICAL_TOLERANCE = 1e-11


def select_regression_samples(municipal_structure: DataFrame) -> DataFrame:
    """Select unflagged rows with a standard class and non-null compliance and share columns."""
    valid_df = municipal_structure.filter(
        ~col("flag_cumplimiento_atipico")
        & ~col("flag_personal_inconsistente")
        & col("clasificacion").isin(*rules.CLASSES)
    )
    samples_df = valid_df.withColumn("has_tax_office", has_tax_office().cast("int"))
    filled_df = samples_df.fillna(0, ["personal_area_tributaria", "has_tax_office"])
    return filled_df.selectExpr(
        "clasificacion", *(f"double({c}) AS {c}" for c in _NUMERIC)
    ).dropna()


def fit_models(samples_df: DataFrame) -> dict[str, dict[str, float]]:
    """Compute least-squares coefficients for every model from a single aggregation.

    Collinear terms get the minimum-norm solution, which does not affect the predictions.
    """
    moments = _compute_moments(samples_df)
    if moments is None:
        return {name: {} for name in MODELS}
    mean, covariance = moments
    stddev = np.sqrt(np.diag(covariance))
    scale = np.divide(
        1,
        stddev,
        out=np.zeros_like(stddev),
        where=stddev > _NUMERICAL_TOLERANCE * np.abs(mean),
    )

    def fit(terms: Sequence[str]) -> dict[str, float]:
        idx = [_VARIABLES.index(term) for term in terms]
        correlation = covariance[np.ix_(idx, idx)] * np.outer(scale[idx], scale[idx])
        inverse = np.linalg.pinv(correlation, _NUMERICAL_TOLERANCE, hermitian=True)
        slopes = scale[idx] * (inverse @ (scale[idx] * covariance[idx, -1]))
        intercept = float(mean[-1] - slopes @ mean[idx])
        return {"intercept": intercept, **dict(zip(terms, slopes.tolist()))}

    return {name: fit(terms) for name, terms in MODELS.items()}


def score_models(
    samples_df: DataFrame, coefficients: dict[str, dict[str, float]]
) -> DataFrame:
    """Return the sample count, RMSE and R-squared of each model."""
    residuals_df = fan_out(
        samples_df,
        [COMPLIANCE],
        (
            {"model": name, "residual": col(COMPLIANCE) - _prediction_expr(weights)}
            for name, weights in coefficients.items()
        ),
    )
    mse = avg(F.pow("residual", 2))
    has_variance = F.min(COMPLIANCE) < F.max(COMPLIANCE)
    scores_df = residuals_df.groupBy("model").agg(
        count("*").alias("n"),
        sqrt(mse).alias("rmse"),
        when(has_variance, 1 - try_divide(mse, var_pop(COMPLIANCE))).alias("r_squared"),
    )
    models_df = literal_table(
        samples_df.sparkSession, zip(coefficients), "model string"
    )
    return models_df.join(scores_df, "model", "left").fillna(0, ["n"])


def compliance_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test whether municipal structure explains compliance beyond what the class explains.

    Compares class-only, structure-only and combined models, and writes their
    coefficients to ``compliance_regression_coefficients``.
    """
    tables = Tables.building(spark, data_dir, output_dir)
    samples_df = materialize(select_regression_samples(tables.municipal_structure))
    coefficients = fit_models(samples_df)
    records = [
        (name, *term) for name, terms in coefficients.items() for term in terms.items()
    ]
    tables.store.overwrite(
        "compliance_regression_coefficients",
        literal_table(
            spark, records, "model string, term string, coefficient double"
        ).coalesce(1),
    )
    return score_models(samples_df, coefficients)


def _compute_moments(samples_df: DataFrame) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the mean vector and covariance matrix, or ``None`` if there are no samples.

    Class indicators are constant within a class, so no one-hot encoded columns are needed.
    """
    pairs = list(combinations_with_replacement(_NUMERIC, 2))
    class_stats = (
        samples_df.groupBy("clasificacion")
        .agg(
            count("*").alias("n"),
            expr(f"array({', '.join(f'avg({name})' for name in _NUMERIC)}) AS means"),
            expr(
                f"array({', '.join(f'covar_pop({a}, {b})' for a, b in pairs)}) AS covariances"
            ),
        )
        .collect()
    )
    if not class_stats:
        return None
    counts = np.array([row.n for row in class_stats])
    indicators = np.eye(len(CLASS_TERMS))[
        [rules.CLASSES.index(r.clasificacion) for r in class_stats]
    ]
    means = np.hstack([indicators, [row.means for row in class_stats]])
    upper = np.zeros((len(_NUMERIC), len(_NUMERIC)))
    upper[np.triu_indices(len(_NUMERIC))] = np.average(
        [r.covariances for r in class_stats], 0, counts
    )
    within_cov = np.pad(upper + np.triu(upper, 1).T, (len(CLASS_TERMS), 0))
    grand_mean = np.average(means, 0, counts)
    between_cov = (means - grand_mean).T * counts @ (means - grand_mean) / counts.sum()
    return grand_mean, within_cov + between_cov


def _prediction_expr(weights: dict[str, float]) -> Column:
    feature_exprs = {
        "intercept": "1",
        **{f"class_{name}": f"int(clasificacion = '{name}')" for name in rules.CLASSES},
    }
    terms = (
        f"{weight!r}D * {feature_exprs.get(term, term)}"
        for term, weight in weights.items()
    )
    return expr(" + ".join(terms) or "0D")
