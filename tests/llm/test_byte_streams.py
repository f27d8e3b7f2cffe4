"""Tests that files are read byte for byte, regardless of content or Spark's split size."""

import random

import pyarrow as pa

from erario.llm.byte_streams import read_file_chunks, streams


def read_contents(spark, path):
    def read_all(batches):
        for _, stream in streams(batches):
            yield pa.record_batch({"content": [stream.read()]})

    rows = (
        read_file_chunks(spark, str(path))
        .mapInArrow(read_all, "content binary")
        .collect()
    )
    return sorted(bytes(content) for (content,) in rows)


def test_files_are_not_decompressed_split_or_modified(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 50_000)
    rng = random.Random(0)
    file_contents = {
        "noise.gz": rng.randbytes(600_000),
        "line ends [1].warc": bytes(rng.choices(b"\r\r\nx", k=400_000)),
        "ends.warc": b"\r\n\r\na\r\n",
        "half.bz2": b"a\r",
        "UPPER.GZ": b"\xff\0\n",
        "bare": b"a\r\nb" * 30_000,
    }
    for name, content in file_contents.items():
        (tmp_path / name).write_bytes(content)
    assert read_contents(spark, tmp_path) == sorted(file_contents.values())
    assert read_contents(spark, tmp_path / "ends.warc") == [file_contents["ends.warc"]]
    assert read_contents(spark, tmp_path / "*.bz2") == [file_contents["half.bz2"]]


def test_large_file_is_read_in_small_chunks(spark, tmp_path):
    (tmp_path / "noise.gz").write_bytes(random.Random(0).randbytes(20 << 20))
    (max_chunk_bytes,) = (
        read_file_chunks(spark, str(tmp_path)).selectExpr("max(length(piece))").first()
    )
    assert max_chunk_bytes < 1 << 20


def test_handles_empty_folder(spark, tmp_path):
    assert read_contents(spark, tmp_path) == []
