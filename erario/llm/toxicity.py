"""Score texts for toxicity with a k-nearest-neighbours classifier.

Texts are represented as TF-IDF vectors over terms associated with toxic examples. With the full
vocabulary, a long text would match on topic and language instead. A block-max inverted index finds
the exact top-k examples by cosine similarity, which are returned as evidence. Cross-validated
Platt scaling converts their similarity-weighted vote into a probability.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    exp,
    lit,
    log,
    pmod,
    xxhash64,
)

from erario.functions.aggregates import row_sum
from erario.llm.arrays import (
    changes,
    parent_indices,
    mix64,
    lengths_to_offsets,
    radix_argsort,
)
from erario.llm.block_max import BlockMaxIndex, Vectors
from erario.llm.documents import text_or_empty
from erario.llm.hash_filter import HashFilter
from erario.llm.staging import StagedTable
from erario.llm.texts import (
    SLICE_BYTES,
    tokenize_normalized,
    slice_batches,
    slices,
    whole,
)
from erario.operators.reshape import union_all

_EVIDENCE_SCHEMA = "array<struct<example_id: long, toxic: boolean, similarity: double>>"

# Prefix lengths used as stems. Indexing them alongside each word lets inflected forms match.
_STEM_BYTES = (4, 6)
# A term is selected if it is at least this many times as frequent in toxic texts as in clean ones,
# and its G-test is significant at p < 0.001.
_MIN_LIFT = 20
_MIN_G_STATISTIC = 10.83
# Weight of a clean pseudo-example added to every vote, to damp a few low-similarity neighbours.
_VOTE_SMOOTHING = 1.0
_FOLDS = range(4)
_LABEL_FOLD_COLUMNS = [
    f"{label}_{fold}" for fold in _FOLDS for label in ("clean", "toxic")
]


class Vocabulary:
    """A set of terms, stored as hashes sorted in ascending order."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self._filter = HashFilter(hashes)

    def count(self, texts: pa.Array) -> Vectors:
        """Return a sparse vector of term counts for each text."""
        hashes, rows = _extract_terms(texts)
        candidates = np.flatnonzero(self._filter.admits(hashes))
        hashes = hashes[candidates]
        rows = rows[candidates]
        terms = np.searchsorted(self.hashes, hashes)
        in_vocab = self.hashes.take(terms, mode="clip") == hashes
        packed_keys, counts = np.unique(
            rows[in_vocab] << 32 | terms[in_vocab], return_counts=True
        )
        rows, terms = np.divmod(packed_keys, 1 << 32)
        return Vectors(terms, counts, np.searchsorted(rows, np.arange(len(texts) + 1)))


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples, sorted by id, with Platt scaling parameters."""

    vocabulary: Vocabulary
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    intercept: float = 0.0
    slope: float = 1.0

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace the ``evidence``, ``vote`` and ``score`` (probability) columns.

        ``evidence`` lists the nearest examples as ``example_id``, ``toxic`` and ``similarity``,
        with ties broken by lowest id. Scores depend only on the full text, so duplicate rows score
        the same. Texts that are null, empty or contain no selected term get empty evidence and a
        vote of 0. Empty input returns an empty DataFrame.
        """

        @arrow_udf(_EVIDENCE_SCHEMA)
        def find_nearest(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._evidence(texts[rows]) for rows in slices(texts)]
            )

        def sum_weights(examples: Column) -> Column:
            return aggregate(examples, lit(0.0), lambda acc, x: acc + x.similarity**2)

        toxic_examples = F.filter("evidence", lambda example: example.toxic)
        # Mark the UDF nondeterministic so a filter on the score isn't pushed down and reruns it.
        return (
            docs.withColumn(
                "evidence", find_nearest.asNondeterministic()(docs[text_col])
            )
            .withColumn(
                "vote",
                sum_weights(toxic_examples)
                / (sum_weights(col("evidence")) + _VOTE_SMOOTHING),
            )
            .withColumn(
                "score", 1 / (1 + exp(-self.intercept - self.slope * col("vote")))
            )
        )

    def _evidence(self, texts: pa.Array) -> pa.Array:
        queries = tf_idf(self.vocabulary.count(texts), self.idf)
        indices, similarities = self.index.nearest(queries, self.neighbours)
        found = indices >= 0
        columns = (
            self.example_ids[indices[found]],
            self.toxic[indices[found]],
            similarities[found],
        )
        examples = pa.StructArray.from_arrays(
            columns, ["example_id", "toxic", "similarity"]
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(found.sum(axis=1)).astype(np.int32), examples
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    max_examples: int = 20_000,
    max_terms: int = 20_000,
    max_postings: int = 2_000_000,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on the documents listed in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    The model is shipped to every task, so its size is capped: a seeded sample of ``max_examples``
    labels, their ``max_terms`` most discriminative terms, and as many of those examples as fit in
    ``max_postings`` index entries. Document frequencies are computed over all of ``docs``.

    Label rows containing a null are dropped, and null texts are treated as empty. Examples are
    deduplicated by text and are toxic if any duplicate is labelled toxic. Other columns are
    ignored. Without toxic examples, nothing scores as toxic.
    """
    texts = docs.select(
        docs[id_col].cast("long").alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    examples = StagedTable(_sample_examples(texts, labels, max_examples, seed))
    terms, *terms_by_fold = _select_toxic_terms(examples.rows, max_terms)
    vocabulary = Vocabulary(reduce(np.union1d, terms_by_fold, terms))
    idf = _inverse_document_frequencies(texts, vocabulary)
    table, counts = _collect_example_counts(examples.rows, vocabulary, max_postings)

    def build_model(indices: np.ndarray, selected_terms: np.ndarray) -> ToxicityModel:
        weights = idf * np.isin(vocabulary.hashes, selected_terms)
        index = BlockMaxIndex(tf_idf(counts.take(indices), weights), len(weights))
        ids = table["doc_id"].to_numpy()[indices]
        toxic = table["toxic"].to_numpy()[indices]
        return ToxicityModel(vocabulary, weights, index, ids, toxic, neighbours)

    # Calibrate on out-of-fold votes: each fold is held out of both term selection and the index.
    fold_predictions = []
    for fold, fold_terms in zip(_FOLDS, terms_by_fold):
        fold_model = build_model(
            np.flatnonzero(table["fold"].to_numpy() != fold), fold_terms
        )
        fold_predictions.append(
            fold_model.score(examples.rows.filter(col("fold") == fold))
        )
    votes = (
        union_all(fold_predictions).select("vote", "toxic").toArrow().sort_by("vote")
    )
    examples.discard()
    intercept, slope = _fit_platt_scaling(
        votes["vote"].to_numpy(), votes["toxic"].to_numpy()
    )
    model = build_model(np.arange(len(table)), terms)
    return replace(model, intercept=intercept, slope=slope)


def tf_idf(counts: Vectors, idf: np.ndarray) -> Vectors:
    """Return L2-normalised vectors of ``(1 + log(count)) * idf``, dropping terms with zero IDF."""
    nonzero = np.flatnonzero(idf[counts.terms])
    terms = counts.terms[nonzero]
    offsets = np.searchsorted(nonzero, counts.offsets)
    weights = (1 + np.log(counts.weights[nonzero])) * idf[terms]
    rows = parent_indices(offsets)
    return Vectors(
        terms, weights / np.sqrt(np.bincount(rows, weights**2))[rows], offsets
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every word and stem."""
    words = tokenize_normalized(texts)
    word_rows = parent_indices(words.offsets)
    hashes, rows = [words.hashes()], [word_rows]
    for length in _STEM_BYTES:
        long_enough, stems = words.stems(length)
        hashes.append(mix64(stems))
        rows.append(word_rows[long_enough])
    return np.concatenate(hashes), np.concatenate(rows)


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    sample_key = xxhash64(lit(seed), "doc_id")
    sampled_labels = (
        labels.select(col("doc_id").cast("long"), col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    return (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
        .withColumns({"lot": sample_key, "fold": pmod(sample_key, lit(len(_FOLDS)))})
    )


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> list[np.ndarray]:
    """Select terms associated with toxicity, first on all examples, then holding out each fold."""
    label_fold = (2 * col("fold") + col("toxic").cast("int")).alias("kind")
    sizes = Counter(
        {
            _LABEL_FOLD_COLUMNS[i]: size
            for i, size in examples.groupBy(label_fold).count().collect()
        }
    )
    schema = ", ".join(f"{name} long" for name in ("term", *_LABEL_FOLD_COLUMNS))
    partial_counts = examples.select("text", label_fold).mapInArrow(
        _count_examples, schema
    )
    counts = StagedTable(
        partial_counts.groupBy("term").agg(
            *(F.sum(c).alias(c) for c in _LABEL_FOLD_COLUMNS)
        )
    )

    def select_terms(held_out_fold: int | None) -> np.ndarray:
        columns = [
            name
            for i, name in enumerate(_LABEL_FOLD_COLUMNS)
            if i // 2 != held_out_fold
        ]
        clean = row_sum(columns[::2])
        n_clean = sum(sizes[name] for name in columns[::2])
        toxic = row_sum(columns[1::2])
        n_toxic = sum(sizes[name] for name in columns[1::2])
        top_terms = (
            counts.rows.filter(toxic * n_clean >= _MIN_LIFT * clean * n_toxic)
            .withColumn("g", _g_statistic(toxic, clean, n_toxic, n_clean))
            .filter(col("g") >= _MIN_G_STATISTIC)
            .orderBy(desc("g"), "term")
            .limit(max_terms)
        )
        return top_terms.toArrow()["term"].to_numpy().view(np.uint64)

    term_sets = [select_terms(held_out_fold) for held_out_fold in (None, *_FOLDS)]
    counts.discard()
    return term_sets


def _count_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency by label and fold, for each batch slice."""
    for batch in slice_batches(batches, size=4 * SLICE_BYTES):
        hashes, rows = _extract_terms(batch["text"])
        order = radix_argsort([hashes])
        order = order[changes(hashes[order], rows[order])]
        is_new_term = changes(hashes[order])
        bins = (np.cumsum(is_new_term) - 1) * len(_LABEL_FOLD_COLUMNS) + batch[
            "kind"
        ].to_numpy()[rows[order]]
        counts = np.bincount(
            bins, minlength=is_new_term.sum() * len(_LABEL_FOLD_COLUMNS)
        ).reshape(-1, len(_LABEL_FOLD_COLUMNS))
        terms = hashes[order][is_new_term].view(np.int64)
        yield pa.record_batch(
            {"term": terms, **dict(zip(_LABEL_FOLD_COLUMNS, counts.T))}
        )


def _g_statistic(toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> Column:
    """Compute the log-likelihood ratio statistic for term-label independence (Dunning, 1993)."""

    def sum_n_log_n(*counts: Column | int) -> Column:
        return sum(coalesce(lit(n) * log(lit(n)), lit(0.0)) for n in counts)

    doc_freq, total = toxic + clean, n_toxic + n_clean
    cell_sum = sum_n_log_n(toxic, clean, n_toxic - toxic, n_clean - clean)
    return 2 * (
        cell_sum
        - sum_n_log_n(doc_freq, total - doc_freq, n_toxic, n_clean)
        + sum_n_log_n(total)
    )


def _inverse_document_frequencies(
    texts: DataFrame, vocabulary: Vocabulary
) -> np.ndarray:
    vocab_size = len(vocabulary.hashes)

    # The extra slot at the end holds the total document count.
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size + 1, np.int64)
        for batch in slice_batches(batches):
            counts[:-1] += np.bincount(
                vocabulary.count(batch["text"]).terms, minlength=vocab_size
            )
            counts[-1] += len(batch)
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_documents, "term long, count long"
    )
    doc_freqs = (
        partial_counts.groupBy("term").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(vocab_size + 1)
    counts[doc_freqs["term"].to_numpy()] = doc_freqs["count"].to_numpy()
    return np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1


def _collect_example_counts(
    examples: DataFrame, vocabulary: Vocabulary, max_postings: int
) -> tuple[pa.Table, Vectors]:
    """Collect the examples that fit in ``max_postings``, sorted by id, and their term counts."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            terms, counts, offsets = vocabulary.count(batch["text"])
            entries = pa.StructArray.from_arrays([terms, counts], ["term", "count"])
            entry_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), entries)
            yield batch.drop_columns("text").append_column("entries", entry_lists)

    schema = """doc_id long, toxic boolean, lot long, fold long,
                entries array<struct<term: long, count: long>>"""
    texts = examples.select("text", "doc_id", "toxic", "lot", "fold")
    term_counts = StagedTable(texts.mapInArrow(count_terms, schema))
    running_total = (
        F.sum(F.size("entries")).over(Window.orderBy("lot", "doc_id")).alias("so_far")
    )
    within_limit = term_counts.rows.select("lot", running_total).filter(
        col("so_far") <= max_postings
    )
    cutoff = within_limit.agg(F.max("lot")).first()[0]
    table = (
        term_counts.rows.filter(col("lot") <= lit(cutoff)).toArrow().sort_by("doc_id")
    )
    term_counts.discard()
    entry_lists = whole(table["entries"])
    terms, counts = (field.to_numpy() for field in entry_lists.flatten().flatten())
    return table, Vectors(
        terms, counts, lengths_to_offsets(entry_lists.value_lengths().to_numpy())
    )


def _fit_platt_scaling(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Fit the maximum-likelihood intercept and slope using Newton's method (Platt, 1999).

    Pseudo-observations (mostly clean at a vote of 0, mostly toxic at 1) act as a prior. They keep
    the parameters finite under perfect separation and give sensible values for empty input.
    """
    features = np.stack([np.ones(len(votes) + 4), [*votes, 0, 0, 1, 1]], axis=1)
    targets = np.array([*toxic, 0.05, 0.05, 0.95, 0.95])

    def log_loss(params: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, features @ params) - targets * (features @ params)
        )

    params = np.zeros(2)
    while True:
        probabilities = np.exp(-np.logaddexp(0, -features @ params))
        hessian = (features.T * probabilities * (1 - probabilities)) @ features
        step = np.linalg.solve(hessian, features.T @ (targets - probabilities))
        while log_loss(params + step) > log_loss(params):
            step /= 2
        if log_loss(params) - log_loss(params + step) < 1e-9:
            return float(params[0]), float(params[1])
        params += step
