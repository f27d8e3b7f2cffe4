"""Tests the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from erario.llm.jaccard import SLICE_TEXTS_SETTING, JaccardJoin
from erario.llm.parity import bit_sketches, cell_sketches, shingle_sets
from erario.llm.texts import Texts
from erario.operators.joins import BROADCAST_LIMIT_SETTING, HOT_KEY_SETTING
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_documents_df,
    random_words,
)
from tests.llm.expected import jaccard_pairs, shingles, component_roots


def make_near_duplicate_clusters(seed):
    """Generate near-duplicates around the threshold, a chain, a large cluster and boilerplate."""
    rng = random.Random(seed)
    texts = []
    for length in (3, 6, 12, 25, 40, 90, 200, 600):
        original = random_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(length // 30 + 2))
            for _ in range(6)
        ]
        texts += [
            original[: round(length * fraction)]
            for fraction in (0.75, 0.82, 0.87, 0.93)
        ]
    chain = random_words(rng, 400)
    cluster_base = random_words(rng, 120)
    footer = random_words(rng, 30)
    texts += [chain[start : start + 100] for start in range(0, 150, 6)]
    texts += [
        apply_random_edits(rng, cluster_base, rng.randrange(5)) for _ in range(90)
    ]
    texts += [random_words(rng, rng.randrange(12)) + footer for _ in range(30)]
    texts = [" ".join(text) for text in texts]
    texts += [texts[40].upper(), *[texts[50]] * 30, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    return list(zip(rng.sample(range(-20, 5000), len(texts)), texts))


@pytest.mark.parametrize("width, threshold", [(4, 0.85), (5, 0.8), (1, 0.5), (3, 1.0)])
def test_clusters_and_pairs_match_brute_force(
    spark, small_blocks, configure, width, threshold
):
    configure(SLICE_TEXTS_SETTING, 8)
    rows = make_near_duplicate_clusters(seed=width)
    similarities = jaccard_pairs(rows, width, threshold)
    roots = component_roots(rows, similarities)
    join = JaccardJoin(make_documents_df(spark, rows), width, threshold)

    cluster_rows = join.classes().collect()
    expected = [
        (doc_id, len(shingles(text, width)), roots[doc_id]) for doc_id, text in rows
    ]
    assert sorted(row[:3] for row in cluster_rows) == sorted(expected)

    first_copy_ids = {row.first_copy_id for row in cluster_rows}
    expected_pairs = [
        (*pair, float(similarity))
        for pair, similarity in similarities.items()
        if first_copy_ids >= {*pair}
    ]
    assert sorted(map(tuple, join.pairs().collect())) == sorted(expected_pairs)


def test_similarity_threshold_is_inclusive(spark):
    letters = "abcdefghijklmnopqrst"
    rows = [
        (1, " ".join(letters)),
        (2, " ".join(letters[:17])),
        (3, " ".join(letters[4:])),
    ]
    assert list(
        map(
            tuple,
            JaccardJoin(make_documents_df(spark, rows), 1, 0.85).pairs().collect(),
        )
    ) == [(1, 2, 0.85)]


def test_handles_edge_case_rows_without_broadcast_joins(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure(HOT_KEY_SETTING, 2)
    long_doc_words = random_words(random.Random(1), 60_000)
    rows = [
        *[(5, "one two three")] * 2,
        (None, "ONE two  three"),
        (None, "alone"),
        (7, None),
        (8, None),
        (11, " ".join(long_doc_words)),
        (10, " ".join(long_doc_words[2000:])),
    ]
    docs_df = make_documents_df(spark, rows)
    join = JaccardJoin(docs_df)
    assert sorted((row[:3] for row in join.classes().collect()), key=repr) == [
        (10, 57_996, 10),
        (11, 59_996, 10),
        (5, 1, 5),
        (5, 1, 5),
        (7, 0, 7),
        (8, 0, 8),
        (None, 1, 5),
        (None, 1, None),
    ]
    deduplicated_df = join.representatives()
    assert deduplicated_df.schema == docs_df.schema
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=repr) == [
        10,
        5,
        7,
        8,
        None,
    ]


def test_handles_empty_table(spark):
    join = JaccardJoin(make_documents_df(spark, []))
    assert (
        join.classes().count()
        == join.pairs().count()
        == join.representatives().count()
        == 0
    )


def test_sketch_distances_never_exceed_symmetric_difference():
    rng = random.Random(2)
    for num_edits in range(30):
        original = random_words(rng, 200)
        pair = [
            " ".join(original),
            " ".join(apply_random_edits(rng, original, num_edits)),
        ]
        difference_size = len(shingles(pair[0], 3) ^ shingles(pair[1], 3))
        sets = shingle_sets(Texts.of(pa.array(pair)), 3)
        cells = cell_sketches(sets, np.array([50, 50]))
        bits = bit_sketches(sets)
        assert (cells[:50] != cells[50:]).sum() <= difference_size
        assert (
            difference_size / 2
            <= np.bitwise_count(bits[0] ^ bits[1]).sum()
            <= difference_size
        )
