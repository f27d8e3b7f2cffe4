"""Test that reports are unchanged when every staging task fails once after emitting its rows."""

import pytest
from pyspark import TaskContext

from erario.llm import queries
from erario.llm.staging import StagedTable
from tests.support import assert_rows_equal, to_tuples


@pytest.mark.parametrize(
    "query",
    [
        queries.warc_round_trip,
        queries.repeated_bytes,
        queries.repeated_words,
        queries.near_duplicate_classes,
        queries.source_mix,
        queries.toxicity_scores,
    ],
)
def test_task_retries_are_idempotent(spark, corpus_dir, monkeypatch, query):
    expected = to_tuples(query(spark, corpus_dir))
    original_init = StagedTable.__init__

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")

    def init_with_failures(self, df, options=None):
        original_init(self, df.mapInArrow(fail_once, df.schema), options)

    monkeypatch.setattr(StagedTable, "__init__", init_with_failures)
    assert_rows_equal(to_tuples(query(spark, corpus_dir)), expected)
