"""Test that writes to the table store are atomic."""

import pytest

from erario.operators.reshape import literal_table
from erario.sources import store as storage
from erario.sources.store import TableStore
from tests.support import assert_rows_equal, to_tuples


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "with space"))


@pytest.fixture
def rows(spark):
    return lambda *records: literal_table(spark, records, "k int, v string")


def test_staged_version_is_not_visible_until_published(store, rows):
    staged_version = store.stage("t", rows((1, "007")))
    assert "t" not in store
    with pytest.raises(FileNotFoundError):
        store.read("t")
    store.publish(staged_version)
    store.stage("t", rows((2, "abandoned")))
    assert to_tuples(store.read("t")) == [(1, "007")]


def test_table_can_be_overwritten_with_rows_derived_from_itself(store, rows):
    original_df = store.overwrite("t", rows((1, "a"), (None, "b")), ["k"])
    store.overwrite("t", original_df.selectExpr("k + 1 AS k", "v"), ["k"])
    assert_rows_equal(to_tuples(store.read("t")), [(2, "a"), (None, "b")])
    assert_rows_equal(to_tuples(original_df), [(1, "a"), (None, "b")])
    assert len(store.superseded()) == 1


def test_rejected_rows_and_reasons_are_written_only_to_quarantine(store, rows):
    validated_df = rows((1, None), (2, "why")).withColumnRenamed("v", "rejected_for")
    store.publish(*store.stage_screened("t", validated_df))
    assert to_tuples(store.read("t")) == [(1,)]
    assert to_tuples(store.read("t_quarantine")) == [(2, "why")]


def test_streaming_writes_to_batch_table_are_rejected(store, rows):
    store.overwrite("t", rows((1, "a")))
    with pytest.raises(ValueError, match="batch job"):
        store.upsert("t", rows((2, "b")), ["k"])
    with pytest.raises(ValueError, match="batch job"):
        store.sink("t", rows((2, "b")), [])
    assert to_tuples(store.read("t")) == [(1, "a")]


def test_upserts_replace_by_key_and_are_compacted(store, rows, monkeypatch):
    monkeypatch.setattr(storage, "MAX_UPSERT_PARTS", 2)
    expected = {}
    for changes in ({1: "a", 2: "b"}, {2: None}, {3: "c"}, {1: "d"}):
        store.upsert("t", rows(*changes.items()), ["k"])
        expected |= changes
        assert_rows_equal(to_tuples(store.read("t")), expected.items())
        assert len(store.current("t").parts) <= 2
