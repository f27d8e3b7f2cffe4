"""Tests for models and sketches using brute-force references, error bounds and holdout accuracy."""

import math

import numpy as np
import pandas as pd
import pytest

from erario import rules
from erario.columns import COMPLIANCE
from erario.models import clusters, missing_collection, regression, year_effects
from erario.operators.reshape import literal_table
from erario.reports.potential import approx_peer_percentiles
from erario.sources.store import TableStore
from tests.messy import generate_messy_tables
from tests.support import (
    assert_rows_equal,
    run_sql_definition,
    filing,
    line,
    get_sample_dir,
    to_tuples,
    write_raw_tables,
)


@pytest.fixture(params=["messy", "sample"])
def folders(request) -> tuple[str, str]:
    """Return the raw directory and the job's input directory (raw data or tables built from it)."""
    raw_dir = request.getfixturevalue(request.param)
    return raw_dir, (
        request.getfixturevalue("built") if request.param == "sample" else raw_dir
    )


def fit_least_squares(features: pd.DataFrame, target: pd.Series) -> pd.Series:
    return pd.Series(
        np.linalg.lstsq(features.to_numpy(float), target)[0], features.columns
    )


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    pairwise_diffs = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def is_within_rank_error(
    estimate: float, values: pd.Series, quantile: float, rank_error: float
) -> bool:
    sorted_values = sorted(values.astype(float))
    n = len(values)
    min_rank = math.floor((quantile - rank_error) * n)
    max_rank = math.ceil((quantile + rank_error) * n) + 1
    return (
        sorted_values[min(max(min_rank, 1), n) - 1]
        <= estimate
        <= sorted_values[min(max_rank, n) - 1]
    )


def test_year_effects_match_dummy_variable_regression(spark, folders):
    raw_dir, input_dir = folders
    pdf = run_sql_definition("credible_compliance", raw_dir).to_pandas()
    ubigeo_dummies = pd.get_dummies(pdf.ubigeo)
    effects = fit_least_squares(
        ubigeo_dummies.join(pd.get_dummies(pdf.ano)), pdf.compliance
    )
    expected = [
        (
            year,
            len(values),
            values.mean(),
            effects.loc[year] + effects.loc[pdf.ubigeo].mean(),
        )
        for year, values in pdf.groupby("ano").compliance
    ]
    assert_rows_equal(
        to_tuples(year_effects.panel_year_effects(spark, input_dir)), expected
    )


@pytest.mark.parametrize(
    ("records", "expected"),
    [
        ([("a", 1, 1.0), ("a", 2, 2.0), ("b", 3, 5.0)], {1: None, 2: None, 3: None}),
        (
            [("a", 1, 1.0), ("a", 2, 2.0), ("b", 2, 4.0), ("b", 3, 5.0)],
            {1: 2.0, 2: 3.0, 3: 4.0},
        ),
        ([("a", 1, 1.0), ("b", 1, 2.0)], {1: 1.5}),
        ([], {}),
    ],
)
def test_adjusted_means_require_connected_panel(spark, records, expected):
    panel_df = literal_table(spark, records, "place string, year int, y double")
    adjusted_df = year_effects.compute_adjusted_means(panel_df, "place", "year", "y")
    assert_rows_equal(to_tuples(adjusted_df, "year", "adjusted_mean"), expected.items())


def test_regressions_match_row_level_least_squares(spark, folders):
    raw_dir, input_dir = folders
    pdf = run_sql_definition("municipal_structure", raw_dir).to_pandas()
    pdf = pdf[~pdf.flag_cumplimiento_atipico & ~pdf.flag_personal_inconsistente]
    pdf = pdf[pdf.clasificacion.isin(rules.CLASSES)]
    pdf = pdf.dropna(subset=[COMPLIANCE, "pct_canon", "pct_personal_nombrado"])
    pdf = pdf.assign(intercept=1, has_tax_office=pdf.tiene_area_tributaria == "1")
    pdf = pdf.assign(
        **{f"class_{name}": pdf.clasificacion == name for name in rules.CLASSES}
    )
    expected, target = [], pdf[COMPLIANCE]
    for name, terms in regression.MODELS.items():
        features = pdf[["intercept", *terms]].astype(float).fillna(0)
        mse = ((target - features @ fit_least_squares(features, target)) ** 2).mean()
        expected.append((name, len(pdf), math.sqrt(mse), 1 - mse / target.var(ddof=0)))

    store = TableStore(spark)
    assert_rows_equal(
        to_tuples(regression.compliance_regression(spark, input_dir, store.root)),
        expected,
    )
    stored_terms = to_tuples(
        store.read("compliance_regression_coefficients"), "model", "term"
    )
    assert_rows_equal(
        stored_terms,
        [
            (model, term)
            for model, model_terms in regression.MODELS.items()
            for term in ("intercept", *model_terms)
        ],
    )


def test_constant_and_collinear_features_do_not_increase_r_squared(spark):
    columns_ddl = ", ".join(
        f"{name} double" for name in (*regression.STRUCTURE_TERMS, COMPLIANCE)
    )
    records = [
        (name, 0.1, 0.7, x, 2 * x, 1.0, y)
        for name, x, y in zip("AAABB", [0, 1, 2, 0, 2], [0.0, 1.0, 0.0, 1.0, 1.0])
    ]
    training_df = literal_table(spark, records, f"clasificacion string, {columns_ddl}")
    scores_df = regression.score_models(training_df, regression.fit_models(training_df))
    assert_rows_equal(
        to_tuples(scores_df, "model", "r_squared"),
        [("structure", 0.0), ("class", 4 / 9), ("both", 4 / 9)],
    )


def test_model_outperforms_previous_year_baseline(spark, tmp_path):
    raw_dir = get_sample_dir("sf0.1")
    scores = missing_collection.predict_missing_collection(
        spark, raw_dir, str(tmp_path)
    ).toPandas()
    tax_states = run_sql_definition("tax_states", raw_dir).to_pandas()
    holdout = tax_states[(tax_states.ano == 2025) & (tax_states.due > 0)]
    assert_rows_equal(
        zip(scores.ubigeo, scores.label),
        zip(holdout.ubigeo, holdout.state == "uncollected"),
    )
    assert scores.probability.between(0, 1).all()

    baseline = scores.ubigeo.isin(
        tax_states.ubigeo[
            (tax_states.ano == 2024) & (tax_states.state == "uncollected")
        ]
    )
    auc_by_scorer = {
        "model": compute_roc_auc(scores.label, scores.probability),
        "last_year": compute_roc_auc(scores.label, baseline.astype(float)),
    }
    assert auc_by_scorer["model"] > auc_by_scorer["last_year"]
    stored_df = TableStore(spark, str(tmp_path)).read("missing_collection_quality")
    assert_rows_equal(
        to_tuples(stored_df, "scorer", "area_under_roc"), auc_by_scorer.items()
    )


def test_target_year_collections_do_not_leak_into_scores(spark, messy, tmp_path):
    tables = generate_messy_tables(seed=1)
    for row in tables["tax_filings"]:
        if row["ano_estadistica"] == 2025:
            row["mon_recaudactual_ordin"] = "123456"
    for row in tables["revenue_lines"]:
        if row["ano_doc"] == 2025:
            row["monto_recaudado"] = "1"
    predict = missing_collection.predict_missing_collection
    original_scores, altered_scores = (
        sorted(to_tuples(predict(spark, raw_dir), "ubigeo", "probability"))
        for raw_dir in (messy, write_raw_tables(tmp_path, **tables))
    )
    assert original_scores and original_scores == altered_scores


def test_municipality_without_history_is_scored(spark, tmp_path):
    raw_dir = write_raw_tables(
        tmp_path, tax_filings=[filing("5", ano_estadistica=2025)]
    )
    predictions_df = missing_collection.predict_missing_collection(spark, raw_dir)
    assert_rows_equal(to_tuples(predictions_df), [("010101", 2025, True, 0.5)])


def test_clusters_are_compact_converged_and_reproducible(spark, folders, configure):
    raw_dir, input_dir = folders
    store = TableStore(spark)
    assignments = (
        clusters.peer_clusters(spark, input_dir, store.root)
        .orderBy("ubigeo")
        .toPandas()
    )

    autonomy = (
        run_sql_definition("fiscal_autonomy", raw_dir)
        .to_pandas()
        .query("monto_total_sin_deuda > 0")
    )
    mean_amounts = (
        autonomy.set_index("ubigeo")
        .filter(like="monto_")
        .astype(float)
        .groupby("ubigeo")
        .mean()
    )
    shares = mean_amounts[["monto_recursos_propios", "monto_canon"]].div(
        mean_amounts.monto_total_sin_deuda, axis=0
    )
    features = (
        shares.clip(0, 1)
        .assign(size=np.log(mean_amounts.monto_total_sin_deuda))
        .to_numpy()
    )
    assert assignments[list(clusters.FEATURES)].to_numpy() == pytest.approx(features)

    scaled_features = pd.DataFrame((features - features.mean(0)) / features.std(0))
    assigned_sq_dist = (
        (
            scaled_features
            - scaled_features.groupby(assignments.cluster).transform("mean")
        )
        ** 2
    ).sum(axis=1)
    centroids = scaled_features.groupby(assignments.cluster).mean().to_numpy()
    nearest_sq_dist = (
        ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(2).min(1)
    )
    assert assignments.cluster.between(0, 6).all()
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-9).mean() >= 0.95
    assert assigned_sq_dist.sum() <= 0.4 * (scaled_features**2).sum().sum()
    assert store.read("peer_cluster_model").count() == 7 * len(clusters.FEATURES)

    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rerun_assignments = (
        clusters.peer_clusters(spark, input_dir, store.root)
        .orderBy("ubigeo")
        .toPandas()
    )
    assert rerun_assignments.equals(assignments)


def test_identical_municipalities_form_one_cluster(spark, empty, tmp_path):
    raw_dir = write_raw_tables(
        tmp_path, revenue_lines=[line("0.1", place=f"01010{n}") for n in range(3)]
    )
    assert to_tuples(clusters.peer_clusters(spark, raw_dir), "cluster") == [(0,)] * 3
    assert clusters.peer_clusters(spark, empty).isEmpty()


def test_approx_peer_percentiles_are_within_rank_error(spark, folders):
    raw_dir, input_dir = folders
    pdf = run_sql_definition("credible_compliance", raw_dir).to_pandas()
    groups = dict(list(pdf.groupby(["clasificacion", "ano"])))
    actual = to_tuples(approx_peer_percentiles(spark, input_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(group) for key, group in groups.items()
    }
    for class_name, year, _, *estimates in actual:
        for estimate, quantile in zip(estimates, (0.5, 0.75, 0.9)):
            assert is_within_rank_error(
                estimate, groups[class_name, year].compliance, quantile, 0.01
            )
