"""Shared streaming support: read from a landing folder and checkpoint beside the target table."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from erario.sources.store import TableStore

# RocksDB keeps state on disk rather than on the heap, and each micro-batch uploads only its changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """A streaming source over the landing folder for one raw table's Parquet files.

    With a ``poll_interval`` such as ``"1 minute"``, a stream runs until it is stopped; otherwise
    it ends after processing all available files. ``state_partitions`` is fixed when a stream first
    starts, and defaults to the session's shuffle partitions.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1_000
    poll_interval: str | None = None
    state_partitions: int | None = None

    def rows(self, schema: StructType) -> DataFrame:
        """Return a streaming DataFrame over the files not processed by an earlier run."""
        reader = self.spark.readStream.schema(schema)
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.folder
        )

    def append(
        self, store: TableStore, table: str, validated_df: DataFrame, year_col: str
    ) -> DataFrame:
        """Append a validated stream to a table and its quarantine, then return the table."""
        self._run(store.sink(table, validated_df, [year_col]), store, table)
        return store.read(table)

    def upsert(
        self,
        store: TableStore,
        table: str,
        aggregated_df: DataFrame,
        key: Sequence[str],
    ) -> DataFrame:
        """Upsert the aggregate rows updated by each micro-batch, then return the table.

        An interrupted batch is replayed on restart, which is safe because upserts are idempotent.
        """
        writer = aggregated_df.writeStream.foreachBatch(
            lambda batch_df, _: store.upsert(table, batch_df, key)
        )
        self._run(writer.outputMode("update"), store, table)
        if table not in store:
            store.upsert(
                table, self.spark.createDataFrame([], aggregated_df.schema), key
            )
        return store.read(table)

    def _run(self, writer: DataStreamWriter, store: TableStore, table: str) -> None:
        interval = self.poll_interval
        writer.trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        num_partitions = self.state_partitions or self.spark.conf.get(
            "spark.sql.shuffle.partitions"
        )
        with _override_settings(
            self.spark,
            {**_STATE_SETTINGS, "spark.sql.shuffle.partitions": num_partitions},
        ):
            query = writer.start(checkpointLocation=f"{store.root}/{table}/stream")
        query.awaitTermination()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings temporarily, which suffices as a stream copies them at startup."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
