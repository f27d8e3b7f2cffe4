"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Exact duplicates are removed, so each distinct text is processed once.
2. Sets are assigned to size bands, and a pair is compared in the band of its smaller set. There,
   two similar sets differ in at most ``d`` shingles, so their parity sketches differ in at most
   ``d`` cells.
3. By the pigeonhole principle they agree on one of their ``d + 1`` rarest cells. Sketches have
   more cells than that, so empty and boilerplate cells need not be used as join keys.
4. Texts that share a cell form a candidate group, labeled by its smallest id (the leader). Near
   duplicates share many cells but few leaders, so a set is shuffled to a few groups rather than
   once per cell.
5. Within a group, pairs are pruned by the Hamming distance of their bit sketches, then verified
   on the full sets. Large groups are split into slices and compared in tiles of bounded size.

Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Generator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from erario.llm.arrays import (
    changes,
    combine,
    parent_indices,
    lengths_to_offsets,
    concat_ranges,
    radix_argsort,
)
from erario.llm.blocks import Block, key_columns, derive_block, build_text_blocks
from erario.llm.documents import (
    TEXT_KEY,
    MAX_DOC_ID,
    WORD_PATTERN,
    deduplicate_texts,
    with_text_key,
    nest_rows_with_key,
)
from erario.llm.parity import Sets, cell_sketches, shingle_sets, find_similar_pairs
from erario.llm.staging import materialize
from erario.llm.tally import KeyRequest, first_owners
from erario.llm.texts import Texts
from erario.operators.components import connected_components
from erario.operators.joins import skewed_lookup_join

SLICE_TEXTS_SETTING = "spark.erario.llm.sliceTexts"
_DEFAULT_SLICE_TEXTS = 160
_SLICE_SHINGLES = 500_000
_NUM_SALTS = 4096
_TILE_KEY = ["leader", "row", "column"]


class JaccardJoin:
    """Matches documents by the Jaccard similarity of their ``shingle_words``-word shingle sets.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than one shingle
    uses all its words as a single shingle. A text that is null or has no words has no shingles and
    matches nothing, not even its duplicates. Texts are never truncated, and a pair matches if its
    similarity is at least ``threshold``. A null id sorts last. Duplicate rows get the same result.
    Other columns are ignored, and empty input gives empty output.

    The constructor generates candidates eagerly; the methods verify them.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        id_col: str = "doc_id",
        text_col: str = "text",
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )
        self._rows = nest_rows_with_key(docs, id_col, text_col)
        self._documents = with_text_key(docs, id_col, text_col)
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._texts = _find_candidates(
            deduplicate_texts(self._documents), shingle_words, self._threshold
        )
        members = self._texts.select(
            "text_id", "n_shingles", explode("leaders").alias("leader")
        )
        self._members = materialize(_assign_slices(members).filter("texts > 1"))

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct texts: ``left_id``, ``right_id`` and ``jaccard``.

        Each text is identified by its smallest id, and ``left_id`` is the smaller of the two. Use
        ``classes`` to map each text back to its documents.
        """
        edges = self._links(
            self._members, self._members, spanning=False, mirrored=True
        ).distinct()
        for end in ("low", "high"):
            ids = self._texts.select(
                col("text_id").alias(end), col("owner").alias(f"{end}_id")
            )
            edges = edges.join(ids, end)
        return edges.select(
            _id(least("low_id", "high_id")).alias("left_id"),
            _id(greatest("low_id", "high_id")).alias("right_id"),
            "jaccard",
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``first_copy_id`` per input row.

        ``component_id`` is the smallest id in the connected component, and ``first_copy_id`` is
        the smallest id with the same text.
        """
        texts = self._texts_with_heads().select("digest", "n_shingles", "owner", "head")
        texts = texts.withColumn("head", col("head.owner"))
        # Salt the join key so that a large group of duplicates is spread across many tasks.
        salt = pmod(xxhash64("doc_id"), lit(_NUM_SALTS)).alias("salt")
        salted_docs = materialize(self._documents.select("doc_id", "digest", salt))
        lookup = salted_docs.select("digest", "salt").distinct().join(texts, "digest")
        component = when(col("n_shingles") > 0, _id("head")).otherwise(col("doc_id"))
        return salted_docs.join(
            lookup.repartition("digest", "salt"), ["digest", "salt"]
        ).select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            _id("owner").alias("first_copy_id"),
        )

    def representatives(self) -> DataFrame:
        """Return the input row with the smallest id in each component, with all its columns.

        Ties between different texts with the same id are broken by the smallest SHA-256.
        """
        texts = self._texts_with_heads()
        head_keys = texts.filter(col("head") == struct(*TEXT_KEY)).select(*TEXT_KEY)
        blank_docs = self._documents.filter(~col("text").rlike(WORD_PATTERN))
        keys = materialize(head_keys.unionByName(blank_docs.select(*TEXT_KEY)))
        return (
            self._rows.join(keys, TEXT_KEY, "left_semi")
            .dropDuplicates(TEXT_KEY)
            .select("row.*")
        )

    def _texts_with_heads(self) -> DataFrame:
        """Return each distinct text with the smallest key in its component as ``head``."""
        texts = _with_roots(
            self._texts.select("text_id", "n_shingles", *TEXT_KEY), self._roots()
        )
        texts = materialize(texts)
        components = texts.groupBy("root").agg(
            F.min(struct(*TEXT_KEY)).alias("head"), count("*").alias("texts")
        )
        joined = skewed_lookup_join(
            texts, components.filter("texts > 1").drop("texts"), ["root"]
        )
        return joined.withColumn("head", coalesce("head", struct(*TEXT_KEY)))

    def _roots(self) -> DataFrame:
        """Compute connected components, skipping pairs already known to be connected.

        Each group is first compared with its own first slice, which fully resolves small groups
        and connects most of a large near-duplicate cluster in linear time. Only texts left outside
        the group's largest component are then compared with the rest of the group.
        """
        members = self._members
        pivots = members.filter("slice = 0").withColumn("slices", lit(1))
        roots = connected_components(
            self._links(pivots, members, spanning=True), "low", "high"
        )

        remaining = members.filter("slice > 0").select(
            "leader", "text_id", "n_shingles"
        )
        if remaining.isEmpty():
            return roots
        remaining = materialize(_with_roots(remaining, roots))
        sizes = remaining.groupBy("leader", "root").count()
        largest = sizes.groupBy("leader").agg(
            F.max(struct("count", "root")).alias("largest")
        )
        unresolved = skewed_lookup_join(remaining, largest, ["leader"]).filter(
            "root != largest.root"
        )
        extra_edges = self._links(
            _assign_slices(unresolved), _assign_slices(remaining), spanning=True
        )
        return connected_components(
            extra_edges.select("low", "high").union(roots), "low", "high"
        )

    def _links(
        self, left: DataFrame, right: DataFrame, spanning: bool, mirrored: bool = False
    ) -> DataFrame:
        """Return verified edges between the left and right slices of each group.

        Set ``mirrored`` when both sides are identical, to skip symmetric tiles.
        """
        tiles = _replicate_to_tiles(left, right, "row", "column").withColumn(
            "is_left", lit(True)
        )
        tiles = tiles.unionByName(
            _replicate_to_tiles(right, left, "column", "row").withColumn(
                "is_left", lit(False)
            )
        )
        if mirrored:
            tiles = tiles.filter(col("row") <= col("column"))
        tile_members = tiles.groupBy(*_TILE_KEY, "text_id").agg(
            F.max("is_left").alias("is_left"), F.max(~col("is_left")).alias("is_right")
        )
        threshold = self._threshold
        return materialize(
            tile_members.join(self._texts.select("text_id", "shingles"), "text_id")
            .groupBy(*_TILE_KEY)
            .applyInArrow(
                lambda tile: _tile_links(tile, threshold, spanning),
                "low long, high long, jaccard double",
            )
        )


def _find_candidates(
    documents: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each text with its candidate group ``leaders`` and, if it has any, its ``shingles``."""
    blocks = build_text_blocks(documents)
    hash_bits = min(64, blocks.size.bit_length() + 10)
    step = partial(_join_cells, width=width, threshold=threshold, hash_bits=hash_bits)
    blocks = first_owners(blocks, step, columns=1, density=float(1 / threshold - 1) / 2)
    schema = "owner long, digest binary, n_shingles long, leaders array<long>, shingles binary"
    texts = blocks.unpacked(_text_rows, schema)
    texts = materialize(texts.withColumn("text_id", monotonically_increasing_id()))
    blocks.discard()
    return texts


def _join_cells(
    block: Block, width: int, threshold: Fraction, hash_bits: int
) -> Generator:
    """Sketch each set for its size bands and find the group leaders of its rarest shared cells."""
    sets = shingle_sets(Texts(block["data"], block["offsets"]), width)
    text_idx, bands, max_diffs = _assign_size_bands(sets.sizes, threshold)
    num_cells = 3 * max_diffs // 2 + 8
    sketch_idx = parent_indices(lengths_to_offsets(num_cells))
    keys = combine(
        combine(bands[sketch_idx], concat_ranges(0, num_cells)),
        cell_sketches(sets.take(text_idx), num_cells),
    )

    key_stats = yield KeyRequest(
        [keys >> (64 - hash_bits)], owners=block["owner"][text_idx][sketch_idx]
    )

    shared = np.flatnonzero(key_stats.count > 1)
    shared = shared[radix_argsort([sketch_idx[shared], key_stats.count[shared]])]
    num_shared = np.bincount(sketch_idx[shared], minlength=len(num_cells))
    frequency_rank = concat_ranges(num_cells - num_shared, num_shared)
    prefix_cells = shared[frequency_rank <= max_diffs[sketch_idx[shared]]]

    members = text_idx[sketch_idx[prefix_cells]]
    leaders = key_stats.label[prefix_cells]
    order = np.lexsort([leaders, members])
    distinct = order[changes(members[order], leaders[order])]
    group_counts = np.bincount(members[distinct], minlength=len(sets.sizes))
    shingles = sets.take(np.flatnonzero(group_counts)).values
    yield derive_block(
        block,
        sizes=sets.sizes,
        groups=group_counts,
        leaders=leaders[distinct],
        shingles=shingles,
    )


def _assign_size_bands(
    sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set index, size band and maximum symmetric difference of a match, per sketch.

    A set is sketched for its own band and for the band of the smallest set it can match.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    bounds = [1]
    while bounds[-1] <= sizes.max(initial=0):
        bounds.append(bounds[-1] * denominator // numerator + 1)
    max_band = np.searchsorted(bounds, sizes, "right")
    min_band = np.searchsorted(bounds, -(-sizes * numerator // denominator), "right")
    counts = np.where(sizes > 0, max_band - min_band + 1, 0)
    bands = concat_ranges(min_band, counts)
    max_sizes = np.array(bounds)[bands] - 1
    return (
        parent_indices(lengths_to_offsets(counts)),
        bands,
        max_sizes * (denominator - numerator) // numerator,
    )


def _text_rows(block: Block) -> pa.RecordBatch:
    group_counts = block["groups"]
    sizes = block["sizes"]
    leaders = pa.ListArray.from_arrays(
        lengths_to_offsets(group_counts).astype(np.int32), block["leaders"]
    )
    shingles = Texts(
        block["shingles"].view(np.uint8),
        8 * lengths_to_offsets(sizes * (group_counts > 0)),
    )
    columns = {"n_shingles": sizes, "leaders": leaders, "shingles": shingles.to_arrow()}
    return pa.record_batch(key_columns(block) | columns)


def _assign_slices(members: DataFrame) -> DataFrame:
    """Hash-partition each group into enough slices to bound the texts and shingles per slice."""
    max_texts = int(
        members.sparkSession.conf.get(SLICE_TEXTS_SETTING, str(_DEFAULT_SLICE_TEXTS))
    )
    num_slices = ceil(
        greatest(count("*") / max_texts, F.sum("n_shingles") / _SLICE_SHINGLES)
    )
    groups = members.groupBy("leader").agg(
        count("*").alias("texts"), num_slices.alias("slices")
    )
    joined = skewed_lookup_join(members, groups, ["leader"])
    return joined.withColumn(
        "slice", pmod(xxhash64("leader", "text_id"), col("slices"))
    )


def _replicate_to_tiles(
    side: DataFrame, other: DataFrame, side_axis: str, other_axis: str
) -> DataFrame:
    """Replicate each member of ``side`` once for every slice of its group in ``other``."""
    slice_counts = other.groupBy("leader").agg(
        F.max("slices").cast("long").alias("facing")
    )
    return skewed_lookup_join(side, slice_counts, ["leader"], "inner").select(
        "leader",
        "text_id",
        col("slice").alias(side_axis),
        explode(sequence(lit(0), col("facing") - 1)).alias(other_axis),
    )


def _tile_links(tile: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    packed_shingles = Texts.of(tile["shingles"])
    ids = tile["text_id"].to_numpy()
    sets = Sets(packed_shingles.data.view(np.uint64), packed_shingles.offsets // 8)
    side_masks = tile["is_left"].to_numpy(), tile["is_right"].to_numpy()
    low = [ids[:0]]
    high = [ids[:0]]
    jaccard = [np.zeros(0)]
    for left, matches, similarities in find_similar_pairs(
        sets, *side_masks, threshold, spanning
    ):
        low.append(np.minimum(ids[left], ids[matches]))
        high.append(np.maximum(ids[left], ids[matches]))
        jaccard.append(similarities)
    return pa.table(
        list(map(np.concatenate, (low, high, jaccard))), ["low", "high", "jaccard"]
    )


def _with_roots(texts: DataFrame, roots: DataFrame) -> DataFrame:
    joined = texts.join(roots.withColumnRenamed("node", "text_id"), "text_id", "left")
    return joined.withColumn("root", coalesce("root", "text_id"))


def _id(owner: Column | str) -> Column:
    return nullif(owner, lit(MAX_DOC_ID))
