"""Tests curriculum targets against a reference allocation, and order against schedule integrals."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException

from erario.llm.curriculum import Curriculum, assign_schedules_round_robin
from erario.operators.joins import BROADCAST_LIMIT_SETTING, HOT_KEY_SETTING
from tests.llm.corpus import make_documents_df, table, words
from tests.llm.expected import capped_targets

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
SCHEDULES = {
    "web": [9.0, 1.0],
    "books": [0.0, 0.0, 8.0],
    "tiny": [3.0],
    None: [2.0, 0.0, 2.0],
}


def make_schedules_df(spark, schedules=SCHEDULES):
    return table(spark, list(schedules.items()), "source string, weights array<double>")


def integrate_weights(weights, upper_bound=1.0):
    positions = np.linspace(0, upper_bound, 2001)
    return np.trapezoid(
        np.interp(positions, np.linspace(0, 1, len(weights)), weights), positions
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = rng.choices([*SCHEDULES, "unscheduled"], [50, 20, 2, 20, 5], k=1500)
    return [
        (doc_id, "w " * rng.randrange(30), source)
        for doc_id, source in enumerate(sources)
    ]


@pytest.mark.parametrize("whole_documents", [True, False])
def test_sampling_meets_source_targets_and_follows_schedules(
    spark, rows, whole_documents
):
    curriculum = Curriculum(
        make_documents_df(spark, rows, DOCUMENTS_SCHEMA),
        make_schedules_df(spark),
        1.2,
        2,
        whole_documents,
    )
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    targets = capped_targets(
        sizes, {s: integrate_weights(SCHEDULES.get(s, [0])) for s in sizes}, 1.2, 2
    )
    assert targets["tiny"] == 2 * sizes["tiny"]

    sampled_words = Counter()
    for row in curriculum.usage().collect():
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken <= 2 * row.size
        assert not whole_documents or row.taken in (0, row.size, 2 * row.size)
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=15 if whole_documents else 0.5)

    draws = sorted(curriculum.draws().collect())
    cumulative_words = Counter()
    assert [draw.step for draw in draws] == list(range(1, len(draws) + 1))
    assert [draw.position for draw in draws] == sorted(draw.position for draw in draws)
    for draw in draws:
        fraction = integrate_weights(
            SCHEDULES[draw.source], draw.position
        ) / integrate_weights(SCHEDULES[draw.source])
        midpoint = cumulative_words[draw.source] + draw.words / 2
        assert fraction * targets[draw.source] == pytest.approx(midpoint, abs=0.1)
        cumulative_words[draw.source] += draw.words


def test_stream_is_sorted_and_independent_of_physical_plan(spark, rows, configure):
    docs_df = make_documents_df(spark, rows, DOCUMENTS_SCHEMA)
    baseline = Curriculum(docs_df, make_schedules_df(spark)).stream().collect()
    assert [row.step for row in baseline] == list(range(1, len(baseline) + 1))
    assert all(row[:3] == rows[row.doc_id] and row.size == "extra" for row in baseline)
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure(HOT_KEY_SETTING, 100)
    assert (
        Curriculum(docs_df.repartition(7), make_schedules_df(spark)).stream().collect()
        == baseline
    )


def test_handles_edge_case_rows_and_budget_exceeding_all_caps(spark):
    rows = [
        *[(1, "a b", "x")] * 2,
        (1, "a b", "y"),
        (None, "c", None),
        (2, None, "void"),
        (3, "", "x"),
        (4, "w " * 200_000, "Z"),
    ]
    docs_df = make_documents_df(spark, rows, DOCUMENTS_SCHEMA)
    schedules_df = assign_schedules_round_robin(docs_df, [[5], [2], [1]])
    assert dict(schedules_df.collect()) == {
        "Z": [5],
        "void": [2],
        "x": [1],
        "y": [5],
        None: [2],
    }
    usage = (
        Curriculum(docs_df, schedules_df, budget=9)
        .usage()
        .select("doc_id", "taken")
        .collect()
    )
    expected = [(1, 4), (1, 4), (2, 0), (3, 0), (4, 400_000), (None, 2)]
    assert sorted(map(tuple, usage), key=repr) == expected


def test_rejects_negative_weight(spark):
    with pytest.raises(PySparkException, match="not negative"):
        Curriculum(
            make_documents_df(spark, [(1, "a", "x")], DOCUMENTS_SCHEMA),
            make_schedules_df(spark, {"x": [1.0, -1.0]}),
        )


def test_handles_empty_table(spark):
    docs_df = make_documents_df(spark, [], DOCUMENTS_SCHEMA)
    curriculum = Curriculum(docs_df, assign_schedules_round_robin(docs_df))
    assert curriculum.usage().collect() == curriculum.stream().collect() == []
