"""Intermediate tables staged in the shared checkpoint directory to survive executor loss."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from erario.scratch import create_scratch_folder
from erario.sources import files

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class StagedTable:
    """A DataFrame eagerly materialized as Parquet in a new scratch directory.

    Staging truncates the lineage, so upstream shuffle files are released immediately. A
    multi-step job therefore only needs enough disk space for one step.
    """

    def __init__(self, rows: DataFrame, options: Mapping[str, str] | None = None):
        self._spark = rows.sparkSession
        self._folder = create_scratch_folder(self._spark)
        table_path = f"{self._folder}/rows"
        with _enable_shuffle_cleanup(self._spark):
            rows.write.options(**{"compression": "zstd", **(options or {})}).parquet(
                table_path
            )
        self.rows = self._spark.read.schema(rows.schema).parquet(table_path)

    def discard(self) -> None:
        """Delete the scratch directory. Call only when the rows are no longer needed."""
        filesystem, path = files.get_fs_and_path(self._spark, self._folder)
        filesystem.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Return a DataFrame backed by a ``StagedTable`` that lasts until the application ends."""
    return StagedTable(rows).rows


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
