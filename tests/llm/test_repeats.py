"""Test byte- and word-level substring deduplication against a brute-force window search."""

import random

import pytest

from erario.llm.substring_dedup import remove_repeated_words
from erario.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    make_documents_df,
    random_words,
    make_repetitive_rows,
    words,
)
from tests.llm.expected import utf8, remove_duplicate_spans


def check_bytes(spark, rows, width):
    result_rows = remove_repeated_bytes(make_documents_df(spark, rows), width).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), list(r.kept))
        for r in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(
        remove_duplicate_spans(rows, utf8, width, False), key=repr
    )
    return {row.doc_id: row for row in result_rows}


def check_words(spark, rows, width):
    result_rows = remove_repeated_words(make_documents_df(spark, rows), width).collect()
    actual = [
        (r.doc_id, r.n_words, list(map(tuple, r.removed)), words(r.kept))
        for r in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(
        remove_duplicate_spans(rows, words, width, True), key=repr
    )
    return {row.doc_id: row for row in result_rows}


def make_edge_case_rows():
    """Build null and duplicate IDs, duplicate rows, and a long text repeating itself and others."""
    rng = random.Random(3)
    text_a, text_b, text_c = (" ".join(random_words(rng, 40)) for _ in range(3))
    long_text = " ".join(
        [*random_words(rng, 30_000), text_a, *["again"] * 5000, "y" * 40_000, text_b]
    )
    return [
        *[(1, text_a)] * 2,
        *[(2, text_a)] * 2,
        (3, f"{text_b} left"),
        (3, f"right {text_b}"),
        (None, f"{text_c} {text_a}"),
        (None, text_c),
        (9, long_text),
        (10, long_text[100_000:]),
    ]


@pytest.mark.parametrize("width", [16, 50, 70])
def test_byte_dedup_matches_brute_force(spark, small_blocks, width):
    check_bytes(spark, make_repetitive_rows(seed=width), width)


@pytest.mark.parametrize("width", [1, 8, 20, 33])
def test_word_dedup_matches_brute_force(spark, small_blocks, width):
    check_words(spark, make_repetitive_rows(seed=width, count=300), width)


def test_byte_dedup_handles_edge_cases(spark):
    check_bytes(spark, make_edge_case_rows(), 50)


def test_word_dedup_handles_edge_cases(spark):
    check_words(spark, make_edge_case_rows(), 20)


def test_match_requires_min_length_within_one_document(spark):
    passage = "".join(random.Random(0).choices("abcdefghij", k=50))
    rows = [
        (1, passage[:25]),
        (2, passage[25:]),
        (3, f"<{passage}>"),
        (4, f"[{passage[:49]}]"),
        (5, f"({passage})"),
    ]
    actual = check_bytes(spark, rows, 50)
    assert [doc_id for doc_id, row in actual.items() if row.removed] == [5]
    assert actual[5].kept == b"()"


def test_word_dedup_preserves_whitespace(spark):
    actual = check_words(spark, [(1, "a b c"), (2, "one\ttwo\na  b\nc three")], 3)
    assert actual[2].kept == "one\ttwo\n three"


@pytest.mark.parametrize("check", [check_bytes, check_words])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_text(spark, check, rows):
    check(spark, rows, 20)


def test_rejects_invalid_thresholds(spark):
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeated_bytes(make_documents_df(spark, []), 15)
    with pytest.raises(ValueError, match="min_words"):
        remove_repeated_words(make_documents_df(spark, []), 0)
