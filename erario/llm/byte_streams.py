"""Read files of any size as byte streams inside tasks, from any file system Spark supports.

Spark's binary reader loads each file into a single row, which must fit in memory and is limited to
2 GB. The text reader streams instead, and is lossless once the line separators are restored.
"""

import io
import itertools
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lower, regexp_extract

from erario.llm.texts import SLICE_BYTES, slice_batches
from erario.operators.reshape import union_all

# CRLF appears in every record header, and about once every 64 KiB in compressed data.
_SEPARATOR = b"\r\n"
_PASSTHROUGH_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"


def read_file_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read files as ordered chunks (``path``, ``size``, ``piece``), each file within one task.

    A file without an extension is read as a single chunk. Spark drops a leading UTF-8 byte order
    mark.
    """
    files_df = spark.read.format("binaryFile").load(path)
    extensions = [
        extension
        for (extension,) in files_df.select(_file_extension()).distinct().collect()
    ]
    return union_all(
        _read_lines(spark, path, extension) for extension in extensions or [""]
    )


def streams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, io.BufferedReader]]:
    """Yield the path and a byte stream for each file in a task's chunks.

    Each stream is valid only until the next one is requested.
    """
    batch_columns = (
        batch.to_pydict().values() for batch in slice_batches(batches, "piece")
    )
    rows = itertools.chain.from_iterable(itertools.starmap(zip, batch_columns))
    for (path, size), file_rows in itertools.groupby(rows, itemgetter(0, 1)):
        yield path, io.BufferedReader(
            _ChunkStream(map(itemgetter(2), file_rows), size), SLICE_BYTES
        )


def _file_extension() -> Column:
    return lower(regexp_extract("_metadata.file_name", r"\.[^.]*$", 0))


def _read_lines(spark: SparkSession, path: str, extension: str) -> DataFrame:
    # Register a passthrough codec for the extension so Spark neither decompresses nor splits files.
    # Shaded Hadoop builds rename the codec's config key, so read the key from the class.
    extension_key = getattr(spark._jvm, _PASSTHROUGH_CODEC).OPT_EXTENSION
    codec_options = {
        "io.compression.codecs": _PASSTHROUGH_CODEC,
        extension_key: extension,
    }
    lines_df = spark.read.options(**codec_options).text(
        path, not extension, _SEPARATOR.decode()
    )
    return lines_df.filter(_file_extension() == extension).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_size AS size",
        "binary(value) AS piece",
    )


class _ChunkStream(io.RawIOBase):
    """A byte stream over a file's chunks, with their separators restored.

    The file ``size`` determines whether the last chunk has a trailing separator.
    """

    def __init__(self, chunks: Iterator[bytes], size: int):
        self._pieces = chunks
        self._due = size
        self._ready = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if not self._ready and (chunk := next(self._pieces, None)) is not None:
            self._ready = memoryview(chunk + _SEPARATOR)[: self._due]
            self._due -= len(self._ready)
        data, self._ready = self._ready[: len(buffer)], self._ready[len(buffer) :]
        buffer[: len(data)] = data
        return len(data)
