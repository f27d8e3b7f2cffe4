"""Test quality signals against reference counts and the label model against ground truth."""

import random
from collections import Counter

import pytest

from erario.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    RULES,
    fit_label_model,
    score_quality,
    compute_text_signals,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_repetitive_rows
from tests.llm.expected import base_signals
from tests.support import physical_plan


def sentences(rng, count=15):
    def random_word():
        return "the" if rng.random() < 0.3 else "".join(rng.choices("abcdefgh", k=6))

    return " ".join(
        " ".join(random_word() for _ in range(10)).capitalize() + "."
        for _ in range(count)
    )


def test_signals_match_reference_counts(spark):
    texts = [text for _, text in make_repetitive_rows(seed=1)]
    texts += [
        "a\n\n \na\na\r\n#*$%&|<>!",
        "a b c\x0bd",
        "a a a a",
        "one two " * 100_000,
    ]
    actual = sorted(
        compute_text_signals(make_documents_df(spark, list(enumerate(texts)))).collect()
    )
    assert [row[1:6] for row in actual] == list(map(base_signals, texts))


def test_signals_plan_sorts_once_without_python_udfs_or_shuffles(spark):
    docs_df = spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    plan = physical_plan(compute_text_signals(docs_df))
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert plan.count("sort_array") == 1


def test_accuracies_are_recovered_without_labels():
    rng = random.Random(0)
    accuracies = [0.95, 0.85, 0.75, 0.6, 0.5]
    true_labels = rng.choices([GOOD, BAD], [7, 3], k=30_000)
    vote_matrix = [
        tuple(
            rng.choices([label, -label, ABSTAIN], [a, 1 - a, 0.4])[0]
            for a in accuracies
        )
        for label in true_labels
    ]
    model = fit_label_model(Counter(vote_matrix), len(accuracies))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.prior == pytest.approx(0.7, abs=0.02)

    def count_errors(predict):
        return sum(
            predict(votes) != (label == GOOD)
            for votes, label in zip(vote_matrix, true_labels)
        )

    assert (
        count_errors(lambda votes: model.posterior(votes) >= 0.5)
        < count_errors(lambda votes: BAD not in votes) / 3
    )


def test_scores_separate_prose_from_low_quality_text(spark):
    rng = random.Random(2)
    good_texts = [sentences(rng) for _ in range(200)]
    bad_texts = [
        *(sentences(rng).upper().replace(" ", "!! ") for _ in range(10)),
        *(sentences(rng).replace(" ", "### ") for _ in range(10)),
        *["buy now " * 100] * 10,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *((i, text) for i, text in enumerate(good_texts)),
        (0, good_texts[0]),
        *((None, t) for t in bad_texts),
    ]
    scored_df, model = score_quality(make_documents_df(spark, rows))
    actual = scored_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.quality == pytest.approx(model.posterior(row.votes))
        assert (row.quality >= 0.5) == (row.doc_id is not None)


def test_handles_empty_input(spark):
    scored_df, model = score_quality(make_documents_df(spark, []))
    assert scored_df.collect() == []
    assert model.accuracies() == [0.5] * len(RULES)
