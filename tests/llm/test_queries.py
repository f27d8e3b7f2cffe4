"""Test each report query against reference results on a sample corpus with added edge cases."""

import base64
import hashlib
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from erario.llm import definitions, queries
from erario.llm.license_templates import BASE_PHRASE_LABELS
from tests.llm import expected
from tests.llm.corpus import words
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    get_sample_dir,
    run_duckdb_query,
    to_tuples,
)


def sha256(content: bytes | str) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def read_parquet_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return to_tuples(pq.read_table(f"{data_dir}/{table_name}.parquet"), *columns)


@pytest.fixture(scope="module")
def rows(corpus_dir):
    return read_parquet_rows(corpus_dir, "documents", "doc_id", "text")


def test_personal_data(spark, corpus_dir, rows):
    actual = {
        row.doc_id: row for row in queries.personal_data(spark, corpus_dir).collect()
    }
    assert len(actual) == len(rows)
    for doc_id, text in rows:
        spans = expected.core_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(s[0] == kind for s in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert actual[doc_id][1:6] == (*counts, sha256(",".join(serialized_spans)))
        assert actual[doc_id].spans.startswith(",".join(serialized_spans))


def test_warc_round_trip(spark, corpus_dir):
    first_page_ids, expected_rows = {}, []
    for page_id, html in sorted(
        read_parquet_rows(corpus_dir, "pages", "page_id", "html")
    ):
        payload = expected.utf8(html)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record = (
            ("revisit", first_page_ids[payload])
            if payload in first_page_ids
            else ("response", None)
        )
        first_page_ids.setdefault(payload, page_id)
        expected_rows.append((page_id, len(payload), digest, *record))
    assert_rows_equal(
        to_tuples(queries.warc_round_trip(spark, corpus_dir)), expected_rows
    )


def test_license_scan(spark, corpus_dir, rows):
    actual = {
        row.doc_id: row for row in queries.license_scan(spark, corpus_dir).collect()
    }
    for doc_id, text in rows:
        n_words, matches = expected.find_phrase_matches(text, BASE_PHRASE_LABELS)
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_bounds = min(starts, default=None), max(starts, default=None)
        assert actual[doc_id][1:6] == (
            n_words,
            len(matches),
            *start_bounds,
            ",".join(labels),
        )
        assert (
            set(labels) <= set(actual[doc_id].labels.split(","))
            and 0 <= actual[doc_id].score <= 1
        )


def test_quality_verdicts(spark, corpus_dir, rows):
    actual = {
        row.doc_id: row for row in queries.quality_verdicts(spark, corpus_dir).collect()
    }
    for doc_id, text in rows:
        n_words, *_, n_repeated = signals = expected.base_signals(text)
        assert actual[doc_id][1:7] == (
            *signals,
            n_words < 50 or 2 * n_repeated > n_words,
        )
        assert not (actual[doc_id].base_failed and actual[doc_id].kept)
    labels = read_parquet_rows(corpus_dir, "labels", "doc_id", "quality")
    is_correct = [
        actual[n].kept == label for n, label in labels if not actual[n].base_failed
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_repeated_bytes(spark, corpus_dir, rows):
    deduplicated_rows = expected.remove_duplicate_spans(rows, expected.utf8, 50, False)
    assert_rows_equal(
        to_tuples(queries.repeated_bytes(spark, corpus_dir)),
        [
            (doc_id, size, size - len(retained), len(spans), sha256(bytes(retained)))
            for doc_id, size, spans, retained in deduplicated_rows
        ],
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.repeated_words, definitions.REPEATED_WORDS_SQL),
        (queries.near_duplicate_classes, definitions.NEAR_DUPLICATE_CLUSTERS_SQL),
    ],
    ids=["repeated_words", "near_duplicate_classes"],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, sql):
    assert_tables_equal(query(spark, corpus_dir), run_duckdb_query(sql, corpus_dir))


def test_benchmark_leaks(spark, corpus_dir, rows):
    items = [
        text.casefold()
        for (text,) in read_parquet_rows(corpus_dir, "benchmark", "text")
    ]
    expected_rows = [
        (doc_id, any(item in (text or "").casefold() for item in items))
        for doc_id, text in rows
    ]
    assert any(is_contaminated for _, is_contaminated in expected_rows)
    assert_rows_equal(
        to_tuples(queries.benchmark_leaks(spark, corpus_dir), "doc_id", "contaminated"),
        expected_rows,
    )


def test_source_mix(spark, corpus_dir):
    documents = read_parquet_rows(corpus_dir, "documents", "doc_id", "text", "source")
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in documents:
        sizes[source] += len(words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = expected.capped_targets(
        sizes, dict(zip(sorted_sources, [5, 2, 1] * len(sizes))), 1.5, 2
    )

    actual = queries.source_mix(spark, corpus_dir).collect()
    assert_rows_equal(
        (row[:4] for row in actual),
        [
            (doc_id, len(words(text)), sizes[src], float(targets[src]))
            for doc_id, text, src in documents
        ],
    )
    for row in actual:
        assert 0 <= row.taken <= 2 * row.size
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, abs=0.5)


def test_toxicity_scores_on_held_out_labels(spark):
    data_dir = get_sample_dir("sf0.1")
    actual = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    }
    for doc_id, row in actual.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    labels = read_parquet_rows(data_dir, "labels", "doc_id", "toxic")
    confusion_matrix = Counter(
        (toxic, actual[n].predicted) for n, toxic in labels if actual[n].held_out
    )
    assert confusion_matrix[1, 1] >= 0.7 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
