"""File numbering, CSV parsing and ingestion status for a source's landed files."""

import re
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from erario.functions.aggregates import total
from erario.operators.constraints import REJECTED_FOR
from erario.operators.joins import broadcast_if_small
from erario.operators.reshape import literal_table, union_all
from erario.sources import files, landed, schemas
from erario.sources.files import FileInfo
from erario.sources.store import TableStore, Version

# Correction sources have a fixed format regardless of file name and are ordered by arrival time.
_ZIPPED = {"revenue_files": False, "survey_archives": True}
_SEMICOLON_SOURCES = ("survey_returns", "survey_archives")
_CSV_NAME_PATTERN = re.compile(r"\.csv(\.(gz|bz2|lz4))?$", re.IGNORECASE)

_LISTING_SCHEMA = "file_name string, size bigint, modified bigint"
_UNKNOWN_FILE_TYPE = "unknown_file_type"


class Delivery:
    """A directory, a single file, or a Parquet table of ``file_no``, ``file_name``, ``content``.

    Existing file numbers are preserved. Other files are numbered by arrival time, or by name for
    yearly sources. With a ``store``, the manifest persists each file's number, so new files get
    higher numbers even after older files are removed from the directory. Jobs must publish
    ``manifest`` before any rows that reference these numbers.
    """

    def __init__(
        self, spark: SparkSession, source: str, location: str, store: TableStore | None
    ):
        self.spark, self.source = spark, source
        self._separator = ";" if source in _SEMICOLON_SOURCES else ","
        self._cells, self._listed = None, {}
        manifest_table = f"{source}_manifest"
        manifest_df = (
            store.read(manifest_table) if store and manifest_table in store else None
        )
        if location.endswith(".parquet"):
            self._cells = spark.read.schema(schemas.LANDED_FILES).parquet(location)
        else:
            self._listed = self._numbered(
                files.list_files(spark, location), manifest_df
            )

        self.manifest: list[Version] = []
        if store:
            entries_df = (
                self._entries().unionByName(manifest_df).distinct()
                if manifest_df
                else self._entries()
            )
            self.manifest.append(store.stage(manifest_table, entries_df))

    def files(self) -> DataFrame:
        """Return the ``file_no`` and ``file_name`` of every file."""
        return self._entries().select("file_no", "file_name")

    def skip(self, processed_df: DataFrame) -> None:
        """Exclude already processed files, matched on number and name, before any file is read."""
        join_keys = ["file_no", "file_name"]
        if self._cells:
            self._cells = self._cells.join(
                broadcast_if_small(processed_df.select(join_keys)),
                join_keys,
                "left_anti",
            )
        else:
            pending_files = (
                self.files().join(processed_df, join_keys, "left_anti").collect()
            )
            self._listed = {
                row.file_no: self._listed[row.file_no] for row in pending_files
            }

    @cached_property
    def texts(self) -> landed.ChunkedCsvFiles:
        """The chunked CSV content of all files of a supported type."""
        is_zipped = _ZIPPED[self.source] if self._cells else True
        chunk_dfs = [
            landed.chunk_binary_content(
                self._cells or self._archives(), self._separator, is_zipped
            )
        ]
        if csv_files := self._of_type(zipped=False):
            chunk_dfs.append(
                landed.read_file_chunks(self.spark, csv_files, self._separator)
            )
        return landed.ChunkedCsvFiles(union_all(chunk_dfs), self._separator)

    def records(self, columns: Sequence[str]) -> DataFrame:
        """Return ``ChunkedCsvFiles.records`` plus one rejected row per file of unknown type."""
        records_df = self.texts.records(columns)
        if rejected_rows := [
            (file_no, _UNKNOWN_FILE_TYPE) for file_no in self._of_type(zipped=None)
        ]:
            schema = f"file_no bigint, {REJECTED_FOR} string"
            return union_all(
                [records_df, literal_table(self.spark, rejected_rows, schema)]
            )
        return records_df

    def account(self, rejected_df: DataFrame) -> DataFrame:
        """Return each file's ingestion status and record counts, given the rejected ``records``."""
        is_record = col("record_no").isNotNull()
        status = (
            when(count_if(col(REJECTED_FOR) == _UNKNOWN_FILE_TYPE) > 0, "unread")
            .when(
                count_if(col(REJECTED_FOR).isNotNull() & ~is_record) > 0, "unreadable"
            )
            .when(total("n_records", "bigint") == 0, "empty")
            .when(count_if(is_record) > 0, "partial")
            .otherwise("complete")
        )
        reasons_df = rejected_df.select("file_no", "record_no", REJECTED_FOR)
        return (
            union_all([self.files(), self.texts.record_counts(), reasons_df])
            .groupBy("file_no")
            .agg(
                F.max("file_name").alias("file_name"),
                status.alias("status"),
                total("n_records", "bigint").alias("n_records"),
                (total("n_records", "bigint") - count_if(is_record)).alias("n_read"),
                count_if(is_record).alias("n_quarantined"),
            )
        )

    def _numbered(
        self, listed_files: Sequence[FileInfo], manifest_df: DataFrame | None
    ) -> Mapping[int, FileInfo]:
        """Assign file numbers, reusing those already in the manifest.

        Files are matched on name, size and modification time. Only matching entries are collected.
        """
        file_numbers, max_file_no = {}, 0
        if manifest_df:
            listing_df = literal_table(
                self.spark, (file.identity for file in listed_files), _LISTING_SCHEMA
            )
            entries = listing_df.join(manifest_df, listing_df.columns).collect()
            file_numbers = {tuple(identity): file_no for *identity, file_no in entries}
            max_file_no = manifest_df.agg(F.max("file_no")).first()[0] or 0
        new_files = [file for file in listed_files if file.identity not in file_numbers]
        if self.source in _ZIPPED:
            new_files.sort(key=lambda file: file.modified)
        file_numbers |= {
            file.identity: file_no
            for file_no, file in enumerate(new_files, max_file_no + 1)
        }
        return {file_numbers[file.identity]: file for file in listed_files}

    def _entries(self) -> DataFrame:
        rows = ((file_no, *file.identity) for file_no, file in self._listed.items())
        listing_df = literal_table(
            self.spark, rows, f"file_no bigint, {_LISTING_SCHEMA}"
        )
        return (
            union_all([listing_df, self._cells.drop("content")])
            if self._cells
            else listing_df
        )

    def _of_type(self, zipped: bool | None) -> dict[int, FileInfo]:
        """Filter listed files by type: ZIP (``True``), CSV (``False``) or unknown (``None``)."""

        def is_zipped(file: FileInfo) -> bool | None:
            if self.source in _ZIPPED:
                return _ZIPPED[self.source]
            if file.name.lower().endswith(".zip"):
                return True
            return False if _CSV_NAME_PATTERN.search(file.name) else None

        return {
            file_no: file
            for file_no, file in self._listed.items()
            if is_zipped(file) is zipped
        }

    def _archives(self) -> DataFrame:
        """Read the listed archives as binary rows, including the empty files that Spark skips."""
        archives = self._of_type(zipped=True).items()
        empty_file_rows = [
            (file_no, b"") for file_no, file in archives if not file.size
        ]
        empty_files_df = literal_table(
            self.spark, empty_file_rows, "file_no bigint, content binary"
        )
        if non_empty_files := {
            file_no: file for file_no, file in archives if file.size
        }:
            path_rows = [
                (file_no, file.location) for file_no, file in non_empty_files.items()
            ]
            file_numbers_df = literal_table(
                self.spark, path_rows, "file_no bigint, path string"
            )
            binary_df = self.spark.read.format("binaryFile").load(
                [f.pattern for f in non_empty_files.values()]
            )
            numbered_df = binary_df.join(broadcast_if_small(file_numbers_df), "path")
            return empty_files_df.union(numbered_df.select(*empty_files_df.columns))
        return empty_files_df
