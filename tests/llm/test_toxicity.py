"""Test the block-max index against dense dot products and the toxicity model on fake insults."""

import random

import numpy as np
import pytest

from erario.llm.arrays import lengths_to_offsets
from erario.llm.block_max import BlockMaxIndex, Vectors
from erario.llm.toxicity import fit_toxicity, tf_idf
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_words, table

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grawlix", "snorkle", "blatherskite", "mumpsimus"]


def to_sparse(dense):
    return Vectors(
        np.nonzero(dense)[1],
        dense[dense > 0],
        lengths_to_offsets((dense > 0).sum(axis=1)),
    )


@pytest.fixture(scope="module")
def corpus():
    """Return rows and true labels. About half of the texts with an ambiguous word are toxic."""
    rng, rows, true_labels = random.Random(0), [], []
    for doc_id in range(2400):
        injected_terms = rng.choices(
            [rng.sample(INSULTS, 2), ["dubious"], []], [1, 1, 12]
        )[0]
        true_labels.append(int(rng.random() < len(injected_terms) / 2))
        rows.append((doc_id, " ".join(random_words(rng, 40) + injected_terms)))
    return rows, true_labels


@pytest.fixture(scope="module")
def model(spark, corpus):
    rows, true_labels = corpus
    label_rows = [
        *enumerate(true_labels[:1800]),
        (0, true_labels[0]),
        (None, 1),
        (1801, None),
        (99_999, 1),
    ]
    return fit_toxicity(
        make_documents_df(spark, rows), table(spark, label_rows, LABELS_SCHEMA)
    )


@pytest.mark.parametrize("k", [1, 10])
def test_nearest_returns_exact_top_k_and_breaks_ties_by_index(k):
    rng = np.random.default_rng(k)
    weights = rng.integers(1, 4, (1600, 60)) * (rng.random((1600, 60)) < 0.04)
    examples, queries = weights[:900], weights[900:]
    indices, scores = BlockMaxIndex(to_sparse(examples / 4), 60).nearest(
        to_sparse(queries / 4), k
    )
    dot_products = queries @ examples.T / 16
    expected_indices = np.argsort(-dot_products, axis=1, kind="stable")[:, :k]
    assert (scores == np.take_along_axis(dot_products, expected_indices, axis=1)).all()
    assert (indices == np.where(scores > 0, expected_indices, -1)).all()


def test_tf_idf_vectors_are_weighted_and_l2_normalized():
    vectors = tf_idf(
        to_sparse(np.array([[1, 3, 5], [0, 0, 2]])), np.array([2.0, 1.0, 0.0])
    )
    expected = np.array([2, 1 + np.log(3)])
    assert vectors.weights == pytest.approx(expected / np.linalg.norm(expected))
    assert vectors.offsets.tolist() == [0, 2, 2]


def test_held_out_texts_get_calibrated_scores_and_valid_evidence(spark, corpus, model):
    rows, true_labels = corpus
    for row in model.score(make_documents_df(spark, rows[1800:])).collect():
        if "dubious" not in row.text:
            assert abs(row.score - true_labels[row.doc_id]) < 0.2
        for example in row.evidence:
            assert (
                example.example_id < 1800
                and example.toxic == true_labels[example.example_id]
            )
            assert 0 < example.similarity <= 1
    (mean_score,) = (
        model.score(make_documents_df(spark, rows[1800:]))
        .selectExpr("avg(score)")
        .first()
    )
    assert mean_score == pytest.approx(np.mean(true_labels[1800:]), abs=0.03)


def test_document_frequencies_include_unlabelled_rows(corpus, model):
    rows, _ = corpus
    expected = (
        np.log((1 + len(rows)) / (1 + sum("grawlix" in text for _, text in rows))) + 1
    )
    assert np.isclose(model.idf, expected).any()


def test_scores_edge_case_rows(spark, model):
    toxic_texts = [
        "GRAWLIX, snorkles!",
        "GRAWLIX, snorkles!",
        "calm " * 400_000 + "mumpsimus grawlix",
    ]
    rows = [
        *((1, text) for text in toxic_texts),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    actual = model.score(make_documents_df(spark, rows)).collect()
    assert len(actual) == len(rows)
    assert all(
        (row.score >= 0.5) == bool(row.evidence) == (row.doc_id == 1) for row in actual
    )


def test_model_respects_size_limits(spark, corpus):
    rows, true_labels = corpus
    docs_df = make_documents_df(spark, rows)
    labels_df = table(spark, list(enumerate(true_labels)), LABELS_SCHEMA)
    capped_model = fit_toxicity(
        docs_df, labels_df, max_examples=500, max_terms=3, max_postings=30
    )
    assert (
        np.count_nonzero(capped_model.idf) == 3
        and 0 < len(capped_model.example_ids) < 500
    )


@pytest.mark.parametrize("rows", [[], [(1, "grawlix"), (2, None)]])
def test_predicts_non_toxic_without_training_labels(spark, rows):
    docs_df = make_documents_df(spark, rows)
    scores = (
        fit_toxicity(docs_df, table(spark, [], LABELS_SCHEMA))
        .score(docs_df)
        .select("score")
        .collect()
    )
    assert len(scores) == len(rows) and all(0 < score < 0.5 for (score,) in scores)
