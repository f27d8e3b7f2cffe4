"""Find the documents that contain a benchmark item, verbatim or lightly edited.

An index of the benchmark is shipped with the tasks, so the corpus is scanned once without a
shuffle. Large benchmarks are split into shards to bound the index size. Each additional shard
costs another scan, and its matches are joined back to the documents.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from erario.llm.arrays import changes, parent_indices, lengths_to_offsets, concat_ranges
from erario.llm.cgk import build_index_for_recall
from erario.llm.documents import TEXT_KEY, with_text_key, text_or_empty
from erario.llm.staging import materialize
from erario.llm.texts import tokenize_normalized, slices, whole
from erario.operators.reshape import union_all

_PASSAGE_WORDS = 64
_MATCHES_SCHEMA = (
    "array<struct<edit_rate: double, item_id: long, edits: long, end_word: long>>"
)


class Decontamination:
    """Matches the items of ``benchmark`` (``item_id``, ``text``) anywhere in the documents.

    Texts are compared word by word, ignoring case and punctuation. An item matches if its edit
    distance to a document span is at most ``max_edit_rate`` times its word count, rounded down.
    Items over 64 words are split evenly into passages that match independently, so partial overlap
    is also detected. Every match is verified, and exact matches are never missed. Items with the
    maximum number of edits are found with the given ``recall``, as measured on perturbed items.
    Each index holds about ``index_bytes`` of benchmark text.

    Documents and items that are null, empty or have no words never match, and documents are never
    truncated. Ids may be null or duplicated, and duplicate rows get the same result. Other columns
    are ignored. Empty input gives empty output, and an empty benchmark leaves all documents clean.
    """

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        max_edit_rate: float = 0.15,
        recall: float = 0.99,
        index_bytes: int = 2 << 20,
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
    ):
        if not 0 <= max_edit_rate <= 0.5:
            raise ValueError("max_edit_rate must be from 0 to 0.5")
        items = benchmark.select(
            col("item_id").cast("long"), text_or_empty("text").alias("text")
        )
        *extra_shards, last_shard = _parts(items.distinct(), index_bytes)
        documents = with_text_key(docs, id_col, text_col, struct("*").alias("row"))

        def search(shard: DataFrame) -> Column:
            return _find_best_matches(shard, max_edit_rate, recall, seed)

        self._rows = documents.withColumn("matches", search(last_shard))
        if extra_shards:
            shard_matches = [
                materialize(
                    documents.select(*TEXT_KEY, explode(search(shard)).alias("match"))
                )
                for shard in extra_shards
            ]
            extra_matches = (
                union_all(shard_matches)
                .groupBy(*TEXT_KEY)
                .agg(collect_set("match").alias("more"))
            )
            all_matches = concat("matches", coalesce("more", array()))
            self._rows = self._rows.join(extra_matches, TEXT_KEY, "left").withColumn(
                "matches", all_matches
            )

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``contaminated`` and the matched item count ``n_items`` per input row.

        ``closest`` is the match with the lowest edit rate, with ties broken by smallest item id.
        It holds ``edit_rate``, ``item_id``, ``edits`` and the exclusive end offset ``end_word``.
        """
        return self._rows.select(
            "doc_id",
            (size("matches") > 0).alias("contaminated"),
            size(array_distinct("matches.item_id")).cast("long").alias("n_items"),
            array_min("matches").alias("closest"),
        )

    def clean(self) -> DataFrame:
        """Return the input rows that match no benchmark item, with all their columns."""
        return self._rows.filter(size("matches") == 0).select("row.*")


def _parts(items: DataFrame, index_bytes: int) -> list[DataFrame]:
    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    num_shards = math.ceil(total_bytes / index_bytes)
    shard_id = pmod(xxhash64("item_id", "text"), lit(num_shards))
    return [items.filter(shard_id == i) for i in range(num_shards)]


def _find_best_matches(
    shard: DataFrame, max_edit_rate: float, recall: float, seed: int
) -> Column:
    """Return an array column with the best match in ``text``, if any, of each passage in a shard."""
    items = shard.toArrow().sort_by([("text", "ascending"), ("item_id", "ascending")])
    item_words = tokenize_normalized(items["text"])
    offsets, item_indices = _split_into_passages(item_words.offsets)
    if not len(item_indices):
        return array().cast(_MATCHES_SCHEMA)
    max_edits = np.floor(np.round(np.diff(offsets) * max_edit_rate, 9)).astype(np.int64)
    index = build_index_for_recall(
        item_words.hashes(), offsets, max_edits, recall, seed
    )
    item_ids = whole(items["item_id"]).take(item_indices)

    def search_slice(texts: pa.Array) -> pa.Array:
        doc_words = tokenize_normalized(texts)
        hits = np.unique(index.search(doc_words.hashes(), doc_words.offsets), axis=0)
        text_idx, passage, distance, end = hits[changes(hits[:, 0], hits[:, 1])].T
        matches = {
            "edit_rate": distance / index.lengths[passage],
            "item_id": item_ids.take(passage),
            "edits": distance,
            "end_word": end - doc_words.offsets[text_idx],
        }
        match_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            match_offsets, pa.record_batch(matches).to_struct_array()
        )

    @arrow_udf(_MATCHES_SCHEMA)
    def search(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([search_slice(texts[rows]) for rows in slices(texts)])

    return search("text")


def _split_into_passages(item_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split items into passages and return their word offsets and parent item indices."""
    lengths = np.diff(item_offsets)
    counts = -(-lengths // _PASSAGE_WORDS)
    item_idx = parent_indices(lengths_to_offsets(counts))
    starts = (
        item_offsets[item_idx]
        + concat_ranges(0, counts) * lengths[item_idx] // counts[item_idx]
    )
    return np.append(starts, item_offsets[-1]), item_idx
