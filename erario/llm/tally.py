"""Aggregate keys across a corpus and join the results back to each block.

An exchange is a distributed group-by that returns its results to the source blocks:

1. Each block deduplicates its keys and sends one request message per destination shard.
   A block sends each key once regardless of its frequency, so hot keys cannot overload a shard.
2. Spark groups the requests by shard. Each shard sorts the keys and responds in request order.
3. Spark cogroups the responses with their block, which maps them back to its original keys.

Messages never include positions, and the shard count scales to keep shard size bounded. With very
many shards, each message would hold only a key or two. Blocks then address ranges of shards, and
the messages for a range form relay blocks that forward the requests through the same exchange.
"""

import copy
import math
from collections.abc import Callable, Generator, Iterator, Sequence
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from erario.llm.arrays import (
    Groups,
    changes,
    combine,
    mix64,
    lengths_to_offsets,
    run_offsets,
    invert_permutation,
)
from erario.llm.blocks import (
    PACKED_SCHEMA,
    Block,
    BlockTable,
    create_block_table,
    serialize_block,
    block_partition_id,
    significant_bytes,
    stage_blocks,
    deserialize_block,
)
from erario.llm.staging import StagedTable
from erario.llm.texts import Texts, sliding_uint64

# Maximum number of messages sent per block.
FAN_OUT_SETTING = "spark.erario.llm.fanOut"
_DEFAULT_FAN_OUT = 2048

_MESSAGE_HEADER_COLUMNS = ["shard", "block", "keys"]
_KEYS_PER_SHARD = 750_000
_SAMPLES_PER_SHARD = 64
_MAX_SAMPLES = 2_000_000


class KeyRequest(NamedTuple):
    """The keys that a block looks up, as one row of non-negative ``columns`` per key.

    If ``texts`` gives each key's source text index, in ascending order, a key counts once per text.
    If ``weights`` is set, counts are sums of weights. ``owners`` holds the ids to compare among
    equal keys. If a sorted ``alphabet`` is set, the columns are dictionary-encoded as indices into
    it, which are faster to sort.
    """

    columns: Sequence[np.ndarray]
    texts: np.ndarray | None = None
    owners: np.ndarray | None = None
    alphabet: np.ndarray | None = None
    weights: np.ndarray | None = None

    def spelled(self, columns: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Decode ``columns`` using ``alphabet``, if set."""
        return [
            column if self.alphabet is None else self.alphabet.take(column)
            for column in columns
        ]


class KeyCounts:
    """The ``labels`` and corpus-wide ``counts`` of a block's distinct keys, sorted by key.

    ``key`` maps each requested key to its index in these arrays.
    """

    def __init__(
        self, keys: KeyRequest, groups: Groups, labels: np.ndarray, counts: np.ndarray
    ):
        self._keys, self._groups = keys, groups
        self.key = groups.numbers()
        self.labels = labels
        self.counts = counts

    @cached_property
    def label(self) -> np.ndarray:
        """The label of each requested key."""
        return self.labels[self.key]

    @cached_property
    def count(self) -> np.ndarray:
        """The corpus-wide count of each requested key."""
        return self.counts[self.key]

    def is_new_in_text(self) -> np.ndarray:
        """Return whether each requested key is the first occurrence in its text."""
        return invert_permutation(
            _is_first_in_text(self._keys, self._groups), self._groups.order
        )


# A step yields a block's KeyRequest, receives its KeyCounts, and yields the next block. The code
# before the first yield runs more than once, so the keys must depend only on the block.
Step = Callable[[Block], Generator[KeyRequest | Block, KeyCounts, None]]


def name_keys(
    blocks: BlockTable, step: Step, columns: int, density: float = 1.0
) -> BlockTable:
    """Run a step, labelling each distinct key with a small, unique integer id.

    Like the functions below, this discards ``blocks``. ``columns`` is the number of key columns,
    and ``density`` is the expected number of keys per unit of ``blocks.size``.
    """
    return _run(blocks, _Exchange(step, columns, _shard_count(blocks, density)))


def count_keys(
    blocks: BlockTable, step: Step, columns: int, density: float = 1.0
) -> BlockTable:
    """Run a step that only needs key counts."""
    return _run(blocks, _CountExchange(step, columns, _shard_count(blocks, density)))


def rank_keys(
    blocks: BlockTable, step: Step, columns: int, waves: int = 1
) -> BlockTable:
    """Run a step, labelling each key with its dense rank using sampled range partitioning.

    More ``waves`` shuffle less data at a time, at the cost of one scan of the blocks per wave.
    """
    return _run(
        blocks,
        _RankExchange(step, columns, _sample_range_bounds(blocks, step, columns)),
        waves,
    )


def first_owners(
    blocks: BlockTable, step: Step, columns: int, density: float = 1.0
) -> BlockTable:
    """Run a step, labelling each key with the minimum of its ``owners``."""
    return _run(blocks, _MinOwnerExchange(step, columns, _shard_count(blocks, density)))


class _Exchange:
    """The three stages of an exchange: build requests, compute responses and apply them.

    Keys are hash-partitioned, and labels are derived from each key's index within its shard.
    Each message is addressed to ``stride`` consecutive shards.
    """

    label_type = np.uint64

    def __init__(self, step: Step, columns: int, num_shards: int):
        self.step = step
        self.shards = num_shards
        self.stride = 1
        self.key_names = [f"key{i}" for i in range(columns)]
        self.asked = [*self.key_names, "count"]

    def ask(
        self, batches: Iterator[pa.RecordBatch], wave: range
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, arrays in zip(batch["block"].to_pylist(), batch["arrays"]):
                keys = self.narrowed(next(self.step(deserialize_block(arrays))), wave)
                groups = Groups(keys.columns)
                distinct_keys = keys.spelled(groups.keys)
                order, shard_ids, offsets = self.deal(distinct_keys)
                values = [
                    *distinct_keys,
                    _count_keys(keys, groups),
                    *self.evidence(keys, groups),
                ]
                header = {
                    "shard": shard_ids.astype(np.int64),
                    "block": np.full(len(shard_ids), block_id),
                    "keys": np.diff(offsets),
                }
                payloads = (
                    _encode_messages(column[order], offsets) for column in values
                )
                yield pa.record_batch(header | dict(zip(self.asked, payloads)))

    def answer(self, requests: pa.Table) -> pa.Table:
        groups = Groups([_decode_messages(requests, name) for name in self.key_names])
        group_ids = groups.numbers()
        offsets = lengths_to_offsets(requests["keys"].to_numpy())
        counts = np.zeros(len(groups.offsets) - 1, np.uint64)
        np.add.at(counts, group_ids, _decode_messages(requests, "count"))
        labels = self.label_in_shard(requests, groups, group_ids)
        return (
            requests.select(_MESSAGE_HEADER_COLUMNS)
            .append_column("label", _encode_messages(labels, offsets))
            .append_column("count", _encode_messages(counts[group_ids], offsets))
            .append_column("distinct", pa.repeat(len(counts), len(requests)))
        )

    def finish(self, block_row: pa.Table, responses: pa.Table) -> pa.Table:
        generator = self.step(deserialize_block(block_row["arrays"][0]))
        keys = next(generator)
        groups = Groups(keys.columns)
        responses = responses.sort_by("shard")
        order = self.order_sent(keys, groups)
        labels = _decode_messages(responses, "label").view(self.label_type)
        if self.stride == 1:
            shard_ids = np.repeat(
                responses["shard"].to_numpy(), responses["keys"].to_numpy()
            )
            labels = self.label(labels, shard_ids.view(np.uint64))
        counts = invert_permutation(_decode_messages(responses, "count"), order)
        next_block = generator.send(
            KeyCounts(keys, groups, invert_permutation(labels, order), counts)
        )
        return pa.table(serialize_block(next_block)).append_column(
            "block", block_row["block"]
        )

    def deal(self, distinct_keys: Sequence[np.ndarray]) -> tuple:
        """Partition sorted keys and return their permutation, non-empty shard ids and offsets."""
        hashes = reduce(combine, distinct_keys[1:], mix64(distinct_keys[0]))
        shard_ids = ((hashes >> 32) * self.shards >> 32).astype(
            np.min_scalar_type(self.shards)
        )
        shard_ids //= self.stride
        order = np.argsort(shard_ids, kind="stable")
        offsets = run_offsets(changes(shard_ids[order]))
        return order, shard_ids[order[offsets[:-1]]], offsets

    def narrowed(self, keys: KeyRequest, wave: range) -> KeyRequest:
        """Hook to filter out keys outside the wave's shards, where that is cheap to check."""
        return keys

    def prepare(self, responses_df: DataFrame) -> None:
        """Hook to collect the cross-shard statistics that blocks need, after all shards respond."""

    def order_sent(self, keys: KeyRequest, groups: Groups) -> np.ndarray | slice:
        return self.deal(keys.spelled(groups.keys))[0]

    def evidence(self, keys: KeyRequest, groups: Groups) -> list[np.ndarray]:
        return []

    def label_in_shard(
        self, requests: pa.Table, groups: Groups, numbers: np.ndarray
    ) -> np.ndarray:
        return numbers

    def label(self, local_labels: np.ndarray, shard_ids: np.ndarray) -> np.ndarray:
        return local_labels * self.shards + shard_ids


class _CountExchange(_Exchange):
    """A count-only exchange. Every label is 0, which adds negligible shuffle cost."""

    def label_in_shard(
        self, requests: pa.Table, groups: Groups, numbers: np.ndarray
    ) -> np.ndarray:
        return np.zeros_like(numbers)

    def label(self, local_labels: np.ndarray, shard_ids: np.ndarray) -> np.ndarray:
        return local_labels


class _RankExchange(_Exchange):
    """A range-partitioned exchange that labels each key with its zero-based dense rank."""

    def __init__(self, step: Step, columns: int, splitters: np.ndarray):
        super().__init__(step, columns, len(splitters) + 1)
        self.splitters, self.below = splitters, None

    def narrowed(self, keys: KeyRequest, wave: range) -> KeyRequest:
        if len(wave) == self.shards or keys.weights is not None:
            return keys
        leading_splitters = self.splitters.view(">u8")[:: len(self.key_names)]
        bounds = np.pad(
            leading_splitters, 1, constant_values=np.array([0, 2**64 - 1], np.uint64)
        )
        (leading_column,) = keys.spelled(keys.columns[:1])
        indices = np.flatnonzero(
            (leading_column >= bounds[wave.start])
            & (leading_column <= bounds[wave.stop])
        )
        text_indices = None if keys.texts is None else keys.texts[indices]
        return keys._replace(
            columns=[column[indices] for column in keys.columns], texts=text_indices
        )

    def prepare(self, responses_df: DataFrame) -> None:
        shard_stats = responses_df.select("shard", "distinct").distinct().toArrow()
        sizes = np.zeros(self.shards, np.int64)
        sizes[shard_stats["shard"].to_numpy()] = shard_stats["distinct"].to_numpy()
        self.below = lengths_to_offsets(sizes).astype(np.uint64)

    def deal(self, distinct_keys: Sequence[np.ndarray]) -> tuple:
        bounds = self.splitters[self.stride - 1 :: self.stride]
        split_indices = np.searchsorted(_encode_sort_keys(distinct_keys), bounds)
        sizes = np.diff(split_indices, prepend=0, append=len(distinct_keys[0]))
        return slice(None), np.flatnonzero(sizes), lengths_to_offsets(sizes[sizes > 0])

    def order_sent(self, keys: KeyRequest, groups: Groups) -> np.ndarray | slice:
        return slice(None)

    def label(self, local_labels: np.ndarray, shard_ids: np.ndarray) -> np.ndarray:
        return self.below[shard_ids] + local_labels


class _MinOwnerExchange(_Exchange):
    """An exchange that labels each key with its minimum owner id, pre-aggregated per block."""

    label_type = np.int64

    def __init__(self, step: Step, columns: int, num_shards: int):
        super().__init__(step, columns, num_shards)
        self.asked.append("owner")

    def evidence(self, keys: KeyRequest, groups: Groups) -> list[np.ndarray]:
        return [groups.reduce(np.minimum, keys.owners)]

    def label_in_shard(
        self, requests: pa.Table, groups: Groups, numbers: np.ndarray
    ) -> np.ndarray:
        return groups.reduce(
            np.minimum, _decode_messages(requests, "owner").view(np.int64)
        )[numbers]

    def label(self, local_labels: np.ndarray, shard_ids: np.ndarray) -> np.ndarray:
        return local_labels


def _run(
    blocks: BlockTable, exchange: _Exchange, waves: int = 1, shards_per_block: int = 0
) -> BlockTable:
    """Run an exchange in which each block's keys span ``shards_per_block`` shards (0 for all)."""

    def apply_responses(block_row: pa.Table, responses: pa.Table) -> pa.Table:
        return exchange.finish(block_row, responses)

    fan_out = int(
        blocks.rows.sparkSession.conf.get(FAN_OUT_SETTING, str(_DEFAULT_FAN_OUT))
    )
    exchange.stride = math.ceil((shards_per_block or exchange.shards) / max(fan_out, 2))
    response_tables = (
        _compute_responses if exchange.stride == 1 else _compute_responses_via_relay
    )(blocks, exchange, waves)

    responses_df = _union_tables(response_tables)
    parts = []
    for partition_id, part in enumerate(blocks.parts):
        grouped_responses = responses_df.filter(
            block_partition_id(len(blocks.parts)) == partition_id
        ).groupBy("block")
        cogrouped = part.rows.groupBy("block").cogroup(grouped_responses)
        parts.append(
            stage_blocks(
                cogrouped.applyInArrow(apply_responses, f"{PACKED_SCHEMA}, block long")
            )
        )
        part.discard()
    for table in response_tables:
        table.discard()
    return BlockTable(parts)


def _build_requests(blocks: BlockTable, exchange: _Exchange, wave: range) -> DataFrame:
    """Build the request messages for the shards in ``wave``."""
    emit_requests = partial(exchange.ask, wave=wave)
    schema = _message_schema(exchange.asked)
    is_in_wave = col("shard").between(wave.start, wave.stop - 1)
    return blocks.rows.mapInArrow(emit_requests, schema).filter(is_in_wave)


def _compute_responses(
    blocks: BlockTable, exchange: _Exchange, waves: int
) -> list[StagedTable]:
    def aggregate_shard(requests: pa.Table) -> pa.Table:
        return exchange.answer(requests)

    schema = f"{_message_schema(['label', 'count'])}, distinct long"
    bounds = [exchange.shards * wave // waves for wave in range(waves + 1)]
    request_dfs = (
        _build_requests(blocks, exchange, wave)
        for wave in map(range, bounds, bounds[1:])
    )
    response_tables = [
        StagedTable(df.groupBy("shard").applyInArrow(aggregate_shard, schema))
        for df in request_dfs
    ]
    exchange.prepare(_union_tables(response_tables))
    return response_tables


def _compute_responses_via_relay(
    blocks: BlockTable, exchange: _Exchange, waves: int
) -> list[StagedTable]:
    """Compute responses through relay blocks, using as many per shard range as it has shards."""
    payload_names = exchange.asked
    key_names = exchange.key_names

    def build_relay_block(requests: pa.Table) -> pa.Table:
        header = {name: requests[name].to_numpy() for name in _MESSAGE_HEADER_COLUMNS}
        return pa.table(
            serialize_block(
                header
                | {name: _decode_messages(requests, name) for name in payload_names}
            )
        )

    def forward_requests(block: Block) -> Generator:
        owners = block["owner"].view(np.int64) if "owner" in block else None
        key_counts = yield KeyRequest(
            [block[name] for name in key_names], owners=owners, weights=block["count"]
        )
        yield {name: block[name] for name in _MESSAGE_HEADER_COLUMNS} | {
            "label": key_counts.label,
            "count": key_counts.count,
        }

    def encode_responses(block: Block) -> pa.RecordBatch:
        offsets = lengths_to_offsets(block["keys"])
        payloads = {
            name: _encode_messages(block[name], offsets) for name in ("label", "count")
        }
        return pa.record_batch(block | payloads)

    relay_id = pmod(xxhash64("block"), lit(exchange.stride))
    requests_df = _build_requests(blocks, exchange, range(exchange.shards))
    grouped_requests = requests_df.withColumn("relay", relay_id).groupBy(
        "shard", "relay"
    )
    relay_exchange = copy.copy(exchange)
    relay_exchange.step = forward_requests
    relay_blocks = _run(
        create_block_table(
            grouped_requests.applyInArrow(build_relay_block, PACKED_SCHEMA)
        ),
        relay_exchange,
        waves,
        exchange.stride,
    )
    response_table = StagedTable(
        relay_blocks.unpacked(encode_responses, _message_schema(["label", "count"]))
    )
    relay_blocks.discard()
    return [response_table]


def _union_tables(tables: Sequence[StagedTable]) -> DataFrame:
    return reduce(DataFrame.union, (table.rows for table in tables))


def _shard_count(blocks: BlockTable, density: float) -> int:
    shuffle_partitions = int(
        blocks.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(shuffle_partitions, math.ceil(blocks.size * density / _KEYS_PER_SHARD))


def _sample_range_bounds(blocks: BlockTable, step: Step, columns: int) -> np.ndarray:
    """Estimate balanced range partition bounds by sampling up to roughly ``_MAX_SAMPLES`` keys."""
    num_shards = _shard_count(blocks, 1.0)
    fraction = min(
        1.0, min(num_shards * _SAMPLES_PER_SHARD, _MAX_SAMPLES) / max(blocks.size, 1)
    )

    def sample_keys(block: Block) -> pa.RecordBatch:
        keys = next(step(block))
        rng = np.random.default_rng(block["digest"][:8])
        indices = rng.choice(
            len(keys.columns[0]), rng.binomial(len(keys.columns[0]), fraction)
        )
        sampled_keys = _encode_sort_keys(
            keys.spelled([column[indices] for column in keys.columns])
        )
        return pa.record_batch({"keys": [sampled_keys.tobytes()]})

    rows = (
        blocks.unpacked(sample_keys, "keys binary").filter("length(keys) > 0").collect()
    )
    keys = np.sort(
        np.frombuffer(b"".join(row["keys"] for row in rows), f"S{8 * columns}")
    )
    return np.unique(keys[:: max(1, len(keys) // num_shards)][1:])


def _encode_sort_keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Encode rows as byte strings that preserve their sort order."""
    return np.stack(columns, axis=1, dtype=">u8").view(f"S{8 * len(columns)}").ravel()


def _is_first_in_text(keys: KeyRequest, groups: Groups) -> np.ndarray:
    return groups.heads | changes(keys.texts[groups.order])


def _count_keys(keys: KeyRequest, groups: Groups) -> np.ndarray:
    if keys.weights is not None:
        return groups.reduce(np.add, keys.weights)
    if keys.texts is None:
        return np.diff(groups.offsets)
    return np.diff(lengths_to_offsets(_is_first_in_text(keys, groups))[groups.offsets])


def _message_schema(payload_names: Sequence[str]) -> str:
    return ", ".join(
        [
            "shard long, block long, keys long",
            *(f"{name} binary" for name in payload_names),
        ]
    )


def _encode_messages(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack lists of 64-bit integers as binary, dropping high bytes that are zero in all values."""
    width = significant_bytes(values)
    packed = np.ndarray(len(values), f"V{width}", values, strides=8).copy()
    return Texts(packed.view(np.uint8), offsets * width).to_arrow()


def _decode_messages(messages: pa.Table, column_name: str) -> np.ndarray:
    payloads = Texts.of(messages[column_name])
    num_keys = messages["keys"].to_numpy()
    widths = np.diff(payloads.offsets) // num_keys
    uint64_view = sliding_uint64(payloads.data)
    masks = ~np.uint64(0) >> (64 - 8 * widths).astype(np.uint64)
    if len(np.unique(widths)) == 1:
        return uint64_view[:: widths[0]] & masks[0]
    return uint64_view[
        lengths_to_offsets(np.repeat(widths, num_keys))[:-1]
    ] & np.repeat(masks, num_keys)
