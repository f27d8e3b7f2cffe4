"""Store a corpus as a table of compressed blocks, each holding arrays for a batch of whole texts.

The deduplication operators track several numbers per word or byte. Spark rows would take ten times
the space of the numbers themselves, so they are serialized as arrays instead.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64

from erario.llm.staging import StagedTable
from erario.llm.texts import Texts, slice_batches

Block = dict[str, np.ndarray]

BLOCK_BYTES_SETTING = "spark.erario.llm.blockBytes"
_DEFAULT_BLOCK_BYTES = 2 << 20
PACKED_SCHEMA = "size long, arrays binary"
_DIGEST_BYTES = 32

# Rows are large and already compressed, so keep row groups small and check the size after each row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


class BlockTable:
    """A table of blocks staged in one or more ``parts``.

    ``size`` is the length of each block's longest array, summed over all blocks.
    """

    def __init__(self, parts: Sequence[StagedTable]):
        self.parts = parts
        self.rows = reduce(DataFrame.union, (part.rows for part in parts))
        self.size = self.rows.agg(F.sum("size")).first()[0] or 0

    def split(self, num_parts: int) -> "BlockTable":
        """Hash-partition the blocks into ``num_parts`` parts and discard the original parts.

        Exchanges rewrite one part at a time, which reduces peak disk usage.
        """
        parts = [
            stage_blocks(self.rows.filter(block_partition_id(num_parts) == i))
            for i in range(num_parts)
        ]
        self.discard()
        return BlockTable(parts)

    def discard(self) -> None:
        """Delete the staged parts."""
        for part in self.parts:
            part.discard()

    def unpacked(
        self, to_rows: Callable[[Block], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Deserialize each block and convert it to DataFrame rows with ``to_rows``."""

        def deserialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    to_rows(deserialize_block(arrays)) for arrays in batch["arrays"]
                )

        return self.rows.select("arrays").mapInArrow(deserialize_batches, schema)


def block_partition_id(num_parts: int) -> Column:
    """Return the hash partition ID of a row's ``block``, in ``range(num_parts)``."""
    return pmod(xxhash64("block"), lit(num_parts))


def stage_blocks(blocks_df: DataFrame) -> StagedTable:
    """Stage ``PACKED_SCHEMA`` rows that already have a ``block`` ID column."""
    return StagedTable(blocks_df, _PARQUET_OPTIONS)


def create_block_table(packed_df: DataFrame) -> BlockTable:
    """Assign block IDs to ``PACKED_SCHEMA`` rows and stage them."""
    return BlockTable(
        [stage_blocks(packed_df.withColumn("block", monotonically_increasing_id()))]
    )


def build_text_blocks(
    documents_df: DataFrame, extract_arrays: Callable[[Texts], Block] | None = None
) -> BlockTable:
    """Serialize documents from ``with_text_key`` into blocks.

    Blocks hold the document keys and the ``data`` and ``offsets`` of their texts. If
    ``extract_arrays`` is given, the arrays it returns are stored instead of the texts.
    """
    block_bytes = int(
        documents_df.sparkSession.conf.get(
            BLOCK_BYTES_SETTING, str(_DEFAULT_BLOCK_BYTES)
        )
    )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=block_bytes):
            texts = Texts.of(batch["text"])
            keys = {
                "owner": batch["owner"].to_numpy(),
                "digest": Texts.of(batch["digest"]).data,
            }
            yield serialize_block(
                keys | (extract_arrays(texts) if extract_arrays else texts._asdict())
            )

    return create_block_table(
        documents_df.select("owner", "digest", "text").mapInArrow(
            serialize_batches, PACKED_SCHEMA
        )
    )


def derive_block(block: Block, **arrays: np.ndarray) -> Block:
    """Return a new block with the keys and offsets of ``block`` plus the given arrays."""
    return {name: block[name] for name in ("owner", "digest", "offsets")} | arrays


def key_columns(block: Block) -> dict[str, pa.Array]:
    """Return the ``owner`` and ``digest`` of a block's texts as Arrow arrays."""
    digests = Texts(block["digest"], np.arange(len(block["owner"]) + 1) * _DIGEST_BYTES)
    return {"owner": pa.array(block["owner"]), "digest": digests.to_arrow()}


def serialize_block(block: Block) -> pa.RecordBatch:
    """Serialize a block to a single ``PACKED_SCHEMA`` row.

    Ascending multi-byte arrays are delta-encoded. All arrays are split into byte planes before
    compression.
    """
    layout, planes = [], []
    for name, values in block.items():
        is_delta_encoded = values.itemsize > 1 and bool(
            (values[1:] >= values[:-1]).all()
        )
        if is_delta_encoded:
            values = np.diff(values, prepend=values.dtype.type(0))
        width = significant_bytes(values)
        layout.append([name, values.dtype.str, len(values), width, is_delta_encoded])
        planes.append(_byte_matrix(values)[:, :width].T.ravel())
    body = pa.compress(np.concatenate(planes), "zstd", asbytes=True)
    size = max(map(len, block.values()))
    return pa.record_batch(
        {"size": [size], "arrays": [json.dumps(layout).encode() + b"\n" + body]}
    )


def deserialize_block(arrays: pa.BinaryScalar) -> Block:
    """Deserialize a block written by ``serialize_block``."""
    header, _, body = arrays.as_py().partition(b"\n")
    layout = json.loads(header)
    size = sum(length * width for _, _, length, width, _ in layout)
    planes = np.frombuffer(pa.decompress(body, size, "zstd"), np.uint8)
    block = {}
    for name, dtype, length, width, is_delta_encoded in layout:
        values = np.zeros(length, dtype)
        for plane in range(width):
            _byte_matrix(values)[:, plane], planes = planes[:length], planes[length:]
        block[name] = np.cumsum(values, dtype=dtype) if is_delta_encoded else values
    return block


def _byte_matrix(values: np.ndarray) -> np.ndarray:
    """Return a matrix with one row of bytes per value, least significant byte first."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)


def significant_bytes(values: np.ndarray) -> int:
    """Return the number of low-order bytes needed to represent every value, at least one."""
    max_value = int(values.view(f"u{values.itemsize}").max(initial=1))
    return (max_value.bit_length() + 7) // 8
