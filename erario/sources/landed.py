"""Parallel reader for CSV data of any size and layout in files, binary columns or ZIP archives.

Spark's CSV reader cannot open archives, matches columns by position, cannot split files with
multiline fields, and does not number records. This module scans each file once, splitting it into
chunks at line boundaries and collecting per-chunk metadata. The metadata is enough to detect quoted
fields that span chunks, find each file's header and number its records. Chunks are then parsed in
place. Every step uses the same CSV grammar, so results do not depend on chunk boundaries.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lag,
    last,
    lit,
    size,
    struct,
    udf,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from erario.operators.constraints import REJECTED_FOR
from erario.operators.joins import broadcast_if_small
from erario.operators.reshape import union_all
from erario.scratch import materialize, materialize_as_table
from erario.sources import pieces, records
from erario.sources.files import FileInfo
from erario.sources.pieces import NOT_AN_ARCHIVE, CHUNK_KEY

# Pickle the parser modules by value so the executors don't need this package installed.
cloudpickle.register_pickle_by_value(pieces)
cloudpickle.register_pickle_by_value(records)

CHUNK_BYTES_SETTING = "spark.erario.pieceBytes"
_DEFAULT_CHUNK_BYTES = 2 * 1024 * 1024

_CHUNK_SCHEMA = from_arrow_schema(pieces.CHUNK_SCHEMA)
# Keep row groups small: they spread one archive's chunks across tasks, and readers decompress a
# whole group at once. Chunks are unique, so dictionaries and statistics would only duplicate them.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary#content": "false",
    "parquet.column.statistics.enabled#content": "false",
}


def chunk_binary_content(
    files_df: DataFrame, separator: str, zipped: bool
) -> DataFrame:
    """Split rows of ``file_no`` and ``content`` into chunks, extracting CSV members if zipped."""
    chunk_bytes = _get_chunk_bytes(files_df.sparkSession)
    chunk_fn = partial(
        pieces.cut_cells, separator=separator, zipped=zipped, size=chunk_bytes
    )
    return files_df.select("file_no", "content").mapInArrow(chunk_fn, _CHUNK_SCHEMA)


def read_file_chunks(
    spark: SparkSession, files: Mapping[int, FileInfo], separator: str
) -> DataFrame:
    """Read plain or compressed text files, keyed by file number, into chunks in parallel."""
    lines_df = spark.read.text(
        [file.pattern for file in files.values()], lineSep="\n"
    ).select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("block"),
        col("value").cast("binary").alias("line"),
    )
    file_no_by_path = {file.path: file_no for file_no, file in files.items()}
    chunk_fn = partial(
        pieces.cut_lines,
        numbers=file_no_by_path,
        separator=separator,
        size=_get_chunk_bytes(spark),
    )
    return lines_df.mapInArrow(chunk_fn, _CHUNK_SCHEMA)


class ChunkedCsvFiles:
    """CSV files backed by materialized chunks. The source is scanned once, on construction."""

    def __init__(self, chunks_df: DataFrame, separator: str):
        self._separator = separator
        self._pieces = _align_to_record_boundaries(
            materialize_as_table(chunks_df, _PARQUET_OPTIONS), separator
        )
        self._facts = materialize(_with_record_offsets(self._pieces.drop("content")))

    def headers(self) -> DataFrame:
        """Return ``file_no`` and ``header`` for each readable CSV file that has a header."""
        return self._facts.where("problem IS NULL AND has_header").select(
            "file_no", "header"
        )

    def columns(self, prefix: str = "") -> list[str]:
        """Return the sorted, distinct column names starting with ``prefix`` across all headers."""
        names_df = self.headers().select(explode("header").alias("name"))
        matching_df = names_df.where(col("name").startswith(prefix)).distinct()
        return sorted(row.name for row in matching_df.collect())

    def record_counts(self) -> DataFrame:
        """Return ``file_no`` and ``n_records`` (valid or rejected) per chunk of readable files."""
        return self._facts.where("problem IS NULL").select("file_no", "n_records")

    def records(self, columns: Sequence[str]) -> DataFrame:
        """Parse data records into string ``columns``, matched by name per file, flagging rejects.

        Each row has a ``file_no`` and a ``record_no`` that is sequential within the file. Empty
        fields and missing columns are null. A record is rejected if its field count differs from
        the header's or it has an unclosed quote, which consumes the rest of the CSV file. A corrupt
        archive or a non-UTF-8 file produces a single rejected row. If ``columns`` is empty, only
        chunks that contain a rejected record are read.
        """
        should_parse = lit(bool(columns)) | expr(
            "opens OR NOT common_width <=> layout.width"
        )
        positions_udf = udf(
            partial(records.positions, list(columns)), "array<int>", useArrow=False
        )
        layout = struct(
            size("header").alias("width"), positions_udf("header").alias("positions")
        )
        layouts_df = (
            self._facts.where("problem IS NULL")
            .withColumn(
                "layout", F.max(when(col("has_header"), layout)).over(_file_window())
            )
            .where(should_parse & (col("n_records") > 0))
            .select(
                *CHUNK_KEY,
                "opens",
                "has_header",
                "before",
                "layout.width",
                "layout.positions",
            )
        )
        string_fields_ddl = ", ".join(
            f"`{name}` string" for name in (REJECTED_FOR, "rejected_text", *columns)
        )
        schema = StructType.fromDDL(
            f"file_no bigint, record_no bigint, {string_fields_ddl}"
        )
        parse_fn = partial(
            pieces.parse,
            separator=self._separator,
            schema=to_arrow_schema(schema),
            size=_get_chunk_bytes(self._facts.sparkSession),
        )
        chunks_df = self._pieces.select(*CHUNK_KEY, "content").join(
            broadcast_if_small(layouts_df), CHUNK_KEY
        )

        unreadable_df = self._facts.dropna(subset="problem").dropDuplicates(
            ["file_no", "member_no"]
        )
        unreadable_df = unreadable_df.select(
            "file_no", col("problem").alias(REJECTED_FOR)
        )
        return union_all([chunks_df.mapInArrow(parse_fn, schema), unreadable_df])


def _get_chunk_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(CHUNK_BYTES_SETTING, str(_DEFAULT_CHUNK_BYTES)))


def _file_window() -> WindowSpec:
    """Return a window over one CSV file's chunks, about one metadata row per 2 MB of input."""
    return Window.partitionBy("file_no", "member_no")


def _align_to_record_boundaries(chunks_df: DataFrame, separator: str) -> DataFrame:
    """Align chunks to record boundaries, rebuilding only those that split a quoted field."""
    if chunks_df.where("opens").isEmpty():
        return chunks_df
    quote_states_df = _propagate_quote_states(
        chunks_df.select(*CHUNK_KEY, "opens", "closes", "stays_open")
    )
    misaligned_df = broadcast_if_small(
        quote_states_df.where("starts_open OR ends_open").drop("ends_open")
    )
    fragments_df = (
        chunks_df.select(*CHUNK_KEY, "content")
        .join(misaligned_df, CHUNK_KEY)
        .mapInArrow(
            partial(pieces.split_at_records, separator=separator),
            "file_no bigint, member_no bigint, order bigint, piece_no bigint, content binary",
        )
    )
    merged_df = fragments_df.groupBy(*CHUNK_KEY).agg(
        expr("listagg(content) WITHIN GROUP (ORDER BY order) AS content")
    )
    metadata_fn = partial(
        pieces.describe,
        separator=separator,
        size=_get_chunk_bytes(chunks_df.sparkSession),
    )
    aligned_df = chunks_df.join(misaligned_df, CHUNK_KEY, "left_anti").withColumn(
        "piece_no", 2 * col("piece_no")
    )
    return aligned_df.unionByName(
        materialize_as_table(
            merged_df.mapInArrow(metadata_fn, _CHUNK_SCHEMA), _PARQUET_OPTIONS
        )
    )


def _propagate_quote_states(metadata_df: DataFrame) -> DataFrame:
    """Propagate the quote state through each CSV file using per-chunk state transitions.

    A chunk whose end state is independent of its start state resets the state. Any other chunk
    either preserves or toggles it.
    """
    running_window = _file_window().orderBy("piece_no")
    is_flipped = (
        count_if(expr("opens AND NOT stays_open")).over(running_window) % 2 == 1
    )
    reset_state = expr("IF(opens = stays_open, opens != flipped, NULL)")
    ends_open = coalesce(
        last(reset_state, True).over(running_window), lit(False)
    ) != col("flipped")
    record_start_chunk = expr("IF(closes OR NOT starts_open, piece_no, NULL)")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        metadata_df.where("opens IS NOT NULL")
        .withColumn("flipped", is_flipped)
        .withColumn("ends_open", ends_open)
        .withColumn("starts_open", lag("ends_open", 1, False).over(running_window))
        .withColumn("opened_in", F.max(record_start_chunk).over(preceding_window))
        .withColumn(
            "never_ends",
            F.max(record_start_chunk).over(_file_window()) < col("piece_no"),
        )
        .select(*CHUNK_KEY, "starts_open", "ends_open", "opened_in", "never_ends")
    )


def _with_record_offsets(metadata_df: DataFrame) -> DataFrame:
    """Compute each chunk's file-level error, header flag, data record count and record offset."""
    member_running_count = F.sum("records").over(_file_window().orderBy("piece_no"))
    has_header = (col("records") > 0) & (member_running_count == col("records"))
    has_unclosed_quote = col("opens") & (member_running_count > 0)
    n_records = col("records") - has_header.cast("int") + has_unclosed_quote.cast("int")
    source_file_window = Window.partitionBy("file_no")
    is_corrupt = col("problem").eqNullSafe(NOT_AN_ARCHIVE)
    file_running_count = F.sum("n_records").over(
        source_file_window.orderBy("member_no", "piece_no")
    )
    return (
        metadata_df.withColumn(
            "is_lost", F.max(is_corrupt).over(source_file_window) & ~is_corrupt
        )
        .where("NOT is_lost")
        .select(
            *CHUNK_KEY,
            "opens",
            "common_width",
            F.max("problem").over(_file_window()).alias("problem"),
            has_header.alias("has_header"),
            when(has_header, col("header")).alias("header"),
            n_records.alias("n_records"),
        )
        .withColumn("before", file_running_count - col("n_records"))
    )
