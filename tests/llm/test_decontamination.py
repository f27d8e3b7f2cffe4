"""Tests benchmark contamination detection against brute-force edit distances."""

import random
import re

import numpy as np
import pytest

from erario.llm.arrays import lengths_to_offsets
from erario.llm.cgk import PassageIndex, build_index_for_recall
from erario.llm.decontamination import Decontamination
from erario.llm.queries import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_documents_df,
    random_words,
)
from tests.llm.expected import min_substring_edit_distance
from tests.support import assert_rows_equal, physical_plan, to_tuples

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("index_bytes", [2 << 20, 700])
def test_detects_edited_items_without_false_positives(spark, index_bytes):
    rng = random.Random(0)
    items = [
        random_words(rng, length, 300) for length in (8, 14, 20, 27, 33, 40, 47, 60)
    ]
    texts = []
    for item in items * 30:
        edited_item = apply_random_edits(rng, item, rng.randrange(len(item) // 4 + 2))
        prefix = random_words(rng, rng.randrange(30), 300)
        suffix = random_words(rng, rng.randrange(9), 300)
        texts.append(prefix + edited_item + suffix)
    docs_df = make_documents_df(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    benchmark_df = make_documents_df(
        spark,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
        ITEMS_SCHEMA,
    )
    report = (
        Decontamination(docs_df, benchmark_df, index_bytes=index_bytes)
        .report()
        .collect()
    )

    expected = {
        (doc_id, doc_id % len(items), distance)
        for doc_id, (text, item) in enumerate(zip(texts, items * 30))
        if (distance := min_substring_edit_distance(item, text))
        <= len(item) * 15 // 100
    }
    actual = {
        (r.doc_id, r.closest.item_id, r.closest.edits) for r in report if r.contaminated
    }
    assert len(report) == len(texts) and 100 < len(expected) < 200
    assert actual <= expected
    assert len(actual) >= 0.99 * len(expected)
    assert all(distance for _, _, distance in expected - actual)


def test_adds_walks_until_target_recall_is_reached():
    lengths = np.arange(20, 60)
    word_hashes = np.random.default_rng(0).integers(1, 2**64, lengths.sum(), np.uint64)
    passages = word_hashes, lengths_to_offsets(lengths), lengths // 5
    index = build_index_for_recall(*passages, recall=0.99, seed=0)
    assert index.recall(seed=1) >= 0.97
    assert PassageIndex(*passages, walks=1, seed=0).recall(seed=1) < 0.97


@pytest.mark.parametrize("index_bytes", [2 << 20, 400])
def test_handles_edge_case_documents_and_items(spark, index_bytes):
    rng = random.Random(1)
    question = "Größe: what is the capital of the Élan islands, and why?"
    essay = random_words(rng, 300)
    items = [(1, question), (1, question), (0, question), (None, " ".join(essay))]
    items += [(3, None), (4, "?")]
    contaminated_rows = [
        *[(1, "GRÖSSE — what is the “capital” of the élan islands and WHY")] * 2,
        (None, " ".join(essay[100:230])),
        (2, " ".join(random_words(rng, 300_000)) + " " + question),
    ]
    clean_rows = [(3, question[:27]), (4, question[27:]), (1, "the same id")]
    clean_rows += [(5, text) for text in EDGE_CASE_TEXTS]
    docs_df = make_documents_df(spark, contaminated_rows + clean_rows)
    decontamination = Decontamination(
        docs_df.coalesce(1),
        make_documents_df(spark, items, ITEMS_SCHEMA),
        index_bytes=index_bytes,
    )

    report = decontamination.report().collect()
    actual = [
        (r.doc_id, r.n_items, r.closest.item_id) for r in report if r.contaminated
    ]
    assert sorted(actual, key=repr) == [
        (1, 2, 0),
        (1, 2, 0),
        (2, 2, 0),
        (None, 1, None),
    ]
    assert decontamination.clean().schema == docs_df.schema
    assert_rows_equal(to_tuples(decontamination.clean(), "doc_id", "text"), clean_rows)


def test_corpus_is_scanned_once_without_shuffle(spark, corpus_dir):
    tables = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    decontamination = Decontamination(*tables)
    for plan in map(physical_plan, (decontamination.report(), decontamination.clean())):
        assert plan.count(") Scan parquet") == plan.count("search(") == 1
        assert not re.search("Exchange|Join|sha2", plan)


def test_handles_empty_tables(spark):
    docs_df = make_documents_df(spark, [(1, "a b")])
    benchmark_df = make_documents_df(spark, [(1, "a b")], ITEMS_SCHEMA)
    assert Decontamination(docs_df.limit(0), benchmark_df).report().collect() == []
    assert Decontamination(docs_df, benchmark_df.limit(0)).report().collect() == [
        (1, False, 0, None)
    ]
    assert Decontamination(docs_df, benchmark_df).clean().collect() == []
