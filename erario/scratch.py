"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing here lives on an executor's own disk, so a lost executor costs only its running tasks.
"""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from erario.session import runs_in_one_process
from erario.sources import files


def checkpoint_root(spark: SparkSession) -> str:
    """Get or initialize the checkpoint directory, which must be configured outside local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_dir and not runs_in_one_process(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="erario-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory under the checkpoint root, to be deleted on application exit."""
    scratch_dir = f"{checkpoint_root(spark)}/erario-{uuid.uuid4().hex}"
    fs, path = files.get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, truncating its lineage. Use for results read several times."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``rows`` and return it with the aggregate metrics observed in the same pass."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def materialize_as_table(
    rows: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet and read it back, for compact storage and column pruning."""
    path = f"{create_scratch_folder(rows.sparkSession)}/rows"
    rows.write.options(**options or {}).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
