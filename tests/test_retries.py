"""Test results when every task that reads the ledger fails once after emitting its rows."""

import pytest
from pyspark import TaskContext

from erario import scratch
from erario.jobs import gold
from erario.sources import database
from erario.sources.raw import RawFolder
from tests.support import assert_tables_equal, run_sql_definition


@pytest.fixture
def failing_ledger(monkeypatch):
    original_revenue_lines = RawFolder.revenue_lines

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")

    def read_with_injected_failure(self):
        lines_df = original_revenue_lines(self)
        return lines_df.mapInArrow(fail_first_attempt, lines_df.schema)

    monkeypatch.setattr(RawFolder, "revenue_lines", read_with_injected_failure)


def test_task_retries_do_not_double_count_amounts(spark, messy, failing_ledger):
    assert_tables_equal(
        gold.fiscal_autonomy(spark, messy), run_sql_definition("fiscal_autonomy", messy)
    )


def test_cluster_requires_jdbc_url_and_checkpoint_dir(spark, monkeypatch):
    for module in (scratch, database):
        monkeypatch.setattr(module, "runs_in_one_process", lambda _: False)
    with pytest.raises(RuntimeError, match="jdbc.url"):
        database.Database.configured(spark)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(spark)
