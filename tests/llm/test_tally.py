"""Tests for array helpers, block serialization and key exchange correctness under task retries."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from erario.llm.arrays import range_mask, radix_argsort
from erario.llm.blocks import serialize_block, build_text_blocks, deserialize_block
from erario.llm.documents import with_text_key
from erario.llm.tally import (
    FAN_OUT_SETTING,
    KeyRequest,
    count_keys,
    first_owners,
    name_keys,
    rank_keys,
)
from tests.llm.corpus import make_documents_df, make_repetitive_rows
from tests.support import to_tuples


@pytest.mark.parametrize("bits", [(1,), (64,), (3, 50), (20, 20, 20), (64, 0, 64)])
def test_radix_argsort_is_stable_for_any_bit_width(bits):
    rng = np.random.default_rng(0)
    columns = [
        rng.choice(rng.integers(0, 2**width, 9, np.uint64), 5000) for width in bits
    ]
    assert (radix_argsort(columns) == np.lexsort(columns[::-1])).all()


def test_range_mask_handles_overlapping_empty_and_out_of_bounds_ranges():
    mask = range_mask(10, np.array([-3, 1, 5, 8]), np.array([2, 3, 4, 12]))
    assert np.flatnonzero(mask).tolist() == [0, 1, 2, 8, 9]


def test_block_serialization_round_trip():
    block = {
        "ascending": np.array([-(2**63), -1, 5, 2**63 - 1]),
        "hashes": np.array([2**64 - 1, 0, 256], np.uint64),
        "flags": np.array([True, False]),
        "nothing": np.zeros(0, np.int32),
    }
    restored = deserialize_block(serialize_block(block)["arrays"][0])
    for name, values in block.items():
        np.testing.assert_array_equal(restored[name], values, strict=True)


@pytest.mark.parametrize("exchange", [count_keys, name_keys, rank_keys, first_owners])
@pytest.mark.parametrize("fan_out", [2, 100])
def test_key_exchange_is_correct_after_task_retries(
    spark, small_blocks, configure, exchange, fan_out
):
    configure(FAN_OUT_SETTING, fan_out)

    def process_block(block):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A failure made up for the test")
        data = block["data"].astype(np.uint64)
        owners = np.repeat(block["owner"], np.diff(block["offsets"]))
        response = yield KeyRequest([data, np.roll(data, 1)], owners=owners)
        key = data * 256 + np.roll(data, 1)
        yield {
            "key": key,
            "owner": owners,
            "label": response.label,
            "count": response.count,
        }

    blocks = build_text_blocks(
        with_text_key(
            make_documents_df(spark, make_repetitive_rows(seed=0)), "doc_id", "text"
        )
    ).split(2)
    options = {"waves": 3} if exchange is rank_keys else {}
    result_df = exchange(blocks, process_block, columns=2, **options).unpacked(
        lambda block: pa.record_batch(
            {name: values.astype(np.int64) for name, values in block.items()}
        ),
        "key long, owner long, label long, count long",
    )
    rows = sorted(to_tuples(result_df), reverse=True)
    key_counts = Counter(row[0] for row in rows)
    labels = {(key, label) for key, _, label, _ in rows}
    assert all(count == key_counts[key] for key, _, _, count in rows)
    if exchange is name_keys:
        assert len(labels) == len(key_counts) == len({label for _, label in labels})
    if exchange is rank_keys:
        assert labels == {(key, rank) for rank, key in enumerate(sorted(key_counts))}
    if exchange is first_owners:
        assert labels == set({key: owner for key, owner, _, _ in rows}.items())
