"""Test that streams match the batch results regardless of micro-batching, stops and restarts."""

import random
import time
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from erario.session import ActionThreadPool
from erario.sources.store import TableStore
from erario.streaming import revenue
from erario.streaming.feed import Feed
from tests.support import line, to_tuples, write_raw_tables


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def feed(spark, landing) -> Feed:
    return Feed(spark, str(landing), files_per_batch=1, state_partitions=2)


def test_late_arriving_line_clears_negative_denominator_flag(tmp_path, landing, feed):
    def ingest_batch(name: str, *lines: dict):
        write_raw_tables(tmp_path / name, revenue_lines=lines)
        (tmp_path / name / "revenue_lines.parquet").rename(landing / f"{name}.parquet")
        autonomy_df = revenue.stream_fiscal_autonomy(
            feed, str(tmp_path / "out")
        ).orderBy("ano")
        return to_tuples(autonomy_df, "ano", "flag_denominador_negativo")

    assert revenue.stream_fiscal_autonomy(feed, str(tmp_path / "out")).isEmpty()
    assert ingest_batch("first", line("-5"), line("1", ano_doc=2025)) == [
        (2022, True),
        (2025, False),
    ]
    assert ingest_batch("late", line("9")) == [(2022, False), (2025, False)]


def test_polling_stream_publishes_until_stopped(spark, tmp_path, landing, feed):
    write_raw_tables(tmp_path, revenue_lines=[line("1"), line("-1")])
    store = TableStore(spark)
    polling_source = replace(feed, poll_interval="1 second")
    with ActionThreadPool(spark) as pool:
        future = pool.start(
            lambda: revenue.stream_revenue_quality(polling_source, store.root)
        )
        (tmp_path / "revenue_lines.parquet").rename(landing / "only.parquet")
        deadline = time.monotonic() + 120
        while "revenue_quality" not in store and time.monotonic() < deadline:
            time.sleep(0.2)
        (query,) = spark.streams.active
        query.processAllAvailable()
        query.stop()
    assert to_tuples(future.result(), "n_lines", "n_negative") == [(2, 1)]


def test_unparseable_lines_are_quarantined_and_settings_restored(
    spark, tmp_path, landing, feed
):
    write_raw_tables(tmp_path, revenue_lines=[line("1"), line("N/D")])
    (tmp_path / "revenue_lines.parquet").rename(landing / "only.parquet")
    original_settings = spark.conf.getAll
    assert revenue.stream_silver_revenue(feed, str(tmp_path / "out")).count() == 1
    assert (
        TableStore(spark, str(tmp_path / "out"))
        .read("silver_revenue_quarantine")
        .count()
        == 1
    )
    assert spark.conf.getAll == original_settings
