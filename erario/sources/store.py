"""Versioned Parquet tables with atomic commits.

Overwriting a folder in place exposes partial writes to readers, and loses the old data if the
job fails. Instead, every write is staged in a new folder, where it can be validated, and becomes
visible once a small numbered commit file references it::

    <root>/<table>/parts/part=<number>-<id>/...
    <root>/<table>/commits/<number>.json

Nothing is overwritten or deleted. Each table supports one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from erario.operators.constraints import REJECTED_FOR, accepted_rows
from erario.operators.dedup import last_per_key
from erario.scratch import create_scratch_folder
from erario.session import unsorted_writes
from erario.sources import files

log = logging.getLogger(__name__)

# Upserts are merged on read, and compacted into one part once the part count exceeds this limit.
MAX_UPSERT_PARTS = 16

_STREAM_PART = "part=stream"

# Each open file buffers a row group, so tables with more partitions use smaller sizes. Parquet
# scales row groups down further under memory pressure, and fails if one falls below 1 MiB.
_FEW_FILES_OPTIONS = {"parquet.block.size": str(16 * 1024 * 1024)}
_MANY_FILES_OPTIONS = {
    "parquet.block.size": str(4 * 1024 * 1024),
    "parquet.page.size": str(64 * 1024),
    "parquet.dictionary.page.size": str(64 * 1024),
}


@dataclass(frozen=True)
class Version:
    """A table snapshot: the folders under ``<root>/<home>/parts`` that hold its rows.

    A table and its quarantine are separate ``verdict`` partitions of the same folders.
    If ``key`` is set, a row in a later part replaces the one with the same key in earlier parts.
    ``counts`` holds the metrics reported by the job that wrote the version, and ``origins`` holds
    the fingerprints of the sources and rules that produced its rows.
    """

    table: str
    home: str
    parts: Sequence[str]
    schema: Mapping
    verdict: str | None = None
    key: Sequence[str] = ()
    counts: Mapping[str, int] = field(default_factory=dict)
    origins: Mapping[str, str] = field(default_factory=dict)

    def only(
        self, columns: Sequence[str], partition_values: Iterable[Sequence[int]]
    ) -> "Version":
        """Prune a version created by ``stage_partitions`` to the given partitions."""
        selected_paths = {
            "/".join(f"{name}={value}" for name, value in zip(columns, values))
            for values in partition_values
        }
        return replace(
            self,
            parts=[
                part for part in self.parts if _partition_path(part) in selected_paths
            ],
        )

    def without(self, column: str) -> "Version":
        """Return this version with a column, such as run metadata, dropped from its schema."""
        fields = [entry for entry in self.schema["fields"] if entry["name"] != column]
        return replace(self, schema={**self.schema, "fields": fields})


def quarantine_table_name(table: str) -> str:
    """Return the name of the table that holds the rows rejected from ``table``."""
    return f"{table}_quarantine"


class TableStore:
    """Manages the tables under one root folder, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            files.qualify_path(spark, root) if root else create_scratch_folder(spark)
        )

    def __contains__(self, table: str) -> bool:
        return files.exists(self.spark, self._commit_file(table, 1))

    def current(self, table: str) -> Version | None:
        """Return the latest published version of a table, or None if there is none."""
        number = self._last_commit(table)
        if number == 0:
            return None
        return Version(
            **json.loads(files.read_text(self.spark, self._commit_file(table, number)))
        )

    def read(self, table: str) -> DataFrame:
        """Read the latest published version of a table."""
        version = self.current(table)
        if version is None:
            raise FileNotFoundError(
                f"No table {table} has been published under {self.root}"
            )
        return self.rows(version)

    def rows(self, version: Version) -> DataFrame:
        """Read the rows of a published or staged version."""
        schema = StructType.fromJson(version.schema)
        base_path = self._parts(version.home)
        if not version.parts:
            return self.spark.createDataFrame([], schema)
        storage_schema = (
            StructType(list(schema)).add("part", "string").add("verdict", "string")
        )
        reader = self.spark.read.schema(storage_schema).option("basePath", base_path)
        df = reader.parquet(*(f"{base_path}/{part}" for part in version.parts))
        if version.verdict:
            df = df.filter(col("verdict") == version.verdict)
        if version.key and len(version.parts) > 1:
            df = last_per_key(df, version.key, "part")
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def screened_rows(self, version: Version) -> DataFrame:
        """Read a validated version's accepted and quarantined rows, with rejection reasons."""
        schema = StructType.fromJson(version.schema).add(REJECTED_FOR, "string")
        return self.rows(replace(version, schema=schema.jsonValue(), verdict=None))

    def folder(self, version: Version) -> str:
        """Return the single data folder of a validated version, for external Parquet readers."""
        (part,) = version.parts
        folder = f"{self._parts(version.home)}/{part}/verdict={version.verdict}"
        files.create_folder(self.spark, folder)
        return folder

    def stage(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> Version:
        """Write rows to a new part that is invisible to the table's readers until published."""
        part = f"part={self._last_commit(table) + 1:010d}-{uuid.uuid4().hex}"
        writer = rows.write.partitionBy(*partition_by)
        if partition_depth := len(set(partition_by) - {"verdict"}):
            writer = writer.options(
                **(_MANY_FILES_OPTIONS if partition_depth > 1 else _FEW_FILES_OPTIONS)
            )
        with unsorted_writes(self.spark):
            writer.parquet(f"{self._parts(table)}/{part}")
        return Version(table, table, [part], rows.schema.jsonValue())

    def stage_screened(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> tuple[Version, Version]:
        """Stage validated rows as a table and its quarantine in a single pass.

        Columns whose name starts with ``rejected_`` appear in the quarantine only.
        """
        staged = self.stage(
            table, _with_validation_status(rows), ["verdict", *partition_by]
        )
        return _build_table_and_quarantine_versions(table, staged.parts, rows)

    def stage_partitions(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        base_version: Version | None,
    ) -> tuple[Version, Version]:
        """Like ``stage_screened``, but reuse ``base_version`` partitions absent from ``rows``."""
        parts = self.stage(
            table, _with_validation_status(rows), [*partition_by, "verdict"]
        ).parts
        for column in partition_by:
            parts = [
                f"{part}/{name}"
                for part in parts
                for name in files.list_names(self.spark, f"{self._parts(table)}/{part}")
                if name.startswith(f"{column}=")
            ]
        latest_parts = {
            _partition_path(part): part
            for part in [*(base_version.parts if base_version else ()), *parts]
        }
        return _build_table_and_quarantine_versions(
            table, sorted(latest_parts.values()), rows
        )

    def publish(self, *versions: Version) -> None:
        """Commit staged versions to their tables, one at a time."""
        for version in versions:
            number = self._last_commit(version.table) + 1
            commit_path = self._commit_file(version.table, number)
            files.create_text_file(self.spark, commit_path, json.dumps(asdict(version)))
            log.info(
                "Published %s, version %d %s",
                version.table,
                number,
                version.counts or "",
            )

    def overwrite(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return the stored rows. ``rows`` may derive from the same table."""
        version = self.stage(table, rows, partition_by)
        self.publish(version)
        return self.rows(version)

    def upsert(self, table: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Idempotently upsert rows by key, writing only those rows unless compaction is due."""
        current = self.current(table)
        if current and not current.key:
            raise ValueError(f"{table} under {self.root} was written by a batch job")
        staged = self.stage(table, rows)
        existing_parts = current.parts if current else ()
        version = replace(staged, parts=[*existing_parts, *staged.parts], key=key)
        if len(version.parts) > MAX_UPSERT_PARTS:
            version = replace(self.stage(table, self.rows(version)), key=key)
        self.publish(version)

    def sink(
        self, table: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> DataStreamWriter:
        """Publish a table and its quarantine for a validated stream; return its file sink writer."""
        current = self.current(table)
        folder = f"{self._parts(table)}/{_STREAM_PART}"
        if current and _STREAM_PART not in current.parts:
            raise ValueError(f"{table} under {self.root} was written by a batch job")
        files.create_folder(self.spark, folder)
        self.publish(*_build_table_and_quarantine_versions(table, [_STREAM_PART], rows))
        writer = _with_validation_status(rows).writeStream.partitionBy(
            "verdict", *partition_by
        )
        return writer.format("parquet").option("path", folder)

    def superseded(self) -> list[str]:
        """List data folders that no current version references, for a retention job to expire."""
        tables = files.list_names(self.spark, self.root)
        versions = filter(None, map(self.current, tables))
        active_parts = {
            (version.home, part.split("/")[0])
            for version in versions
            for part in version.parts
        }
        return [
            f"{self._parts(table)}/{part}"
            for table in tables
            for part in files.list_names(self.spark, self._parts(table))
            if (table, part) not in active_parts
        ]

    def _parts(self, table: str) -> str:
        return f"{self.root}/{table}/parts"

    def _commit_file(self, table: str, number: int) -> str:
        return f"{self.root}/{table}/commits/{number:010d}.json"

    def _last_commit(self, table: str) -> int:
        """Find the latest commit number by exponential search; numbers run from 1 without gaps."""
        latest, step = 0, 1
        while step:
            if files.exists(self.spark, self._commit_file(table, latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


def _partition_path(part: str) -> str:
    return part.partition("/")[2]


def _with_validation_status(validated_df: DataFrame) -> DataFrame:
    status = when(col(REJECTED_FOR).isNull(), "accepted").otherwise("rejected")
    return validated_df.withColumn("verdict", status)


def _build_table_and_quarantine_versions(
    table: str, parts: Sequence[str], validated_df: DataFrame
) -> tuple[Version, Version]:
    return (
        Version(
            table,
            table,
            parts,
            accepted_rows(validated_df).schema.jsonValue(),
            "accepted",
        ),
        Version(
            quarantine_table_name(table),
            table,
            parts,
            validated_df.schema.jsonValue(),
            "rejected",
        ),
    )
