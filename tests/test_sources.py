"""Round-trip tests for the source file readers. All malformed content is synthetic."""

import csv
import gzip
import io
import os
import random
from decimal import Decimal

import pyarrow as pa
import pytest
from erario.jobs.ingest import (
    ingest_landed_files,
    read_revenue_files,
    unpack_survey_archives,
)
from erario.operators.reshape import literal_table
from erario.plans.tables import Tables
from erario.quality.answers import audit_archive_layouts
from erario.sources import pieces, schemas
from erario.sources.landed import (
    CHUNK_BYTES_SETTING,
    ChunkedCsvFiles,
    chunk_binary_content,
)
from erario.sources.raw import IncompleteDeliveryError, RawFolder
from erario.sources.records import CsvChunk, QuoteScanner
from erario.sources.store import TableStore
from tests.messy import csv_bytes, make_landed_file_rows, zip_bytes
from tests.support import (
    RAW_SCHEMAS,
    assert_rows_equal,
    physical_plan,
    write_file,
    to_tuples,
    write_raw_tables,
)

CSV_EDGE_CASE_VALUES = [
    "plain",
    " pad ",
    "a,b",
    'say "x"',
    '"',
    "ñ\\",
    "a\nb",
    "a\n\nb\nc",
    "end\n",
    "\n",
    None,
]
LEDGER_HEADER = b"ANO_DOC,MES_DOC,MONTO_PIA,MONTO_PIM,MONTO_RECAUDADO\n"


def parse_with_stdlib_csv(text: str) -> list[tuple]:
    """Parse CSV text with the header A,B into one (rejection reason, a, b) tuple per data record."""
    # Mask bare CRs, which the csv module treats as record terminators, and append a sentinel
    # record to detect unclosed quotes, which it does not report.
    masked_text = (
        f"{text}\n".replace("\r\n", "\1").replace("\r", "\2").replace("\1", "\r\n")
        + "end\n"
    )
    _, *records, last_record = filter(
        None, csv.reader(io.StringIO(masked_text, newline=""))
    )
    rows = (
        [field.replace("\2", "\r") or None for field in record] for record in records
    )
    parsed_rows = [
        (None, *row) if len(row) == 2 else ("field_count", None, None) for row in rows
    ]
    return parsed_rows + [("unclosed_quote", None, None)] * (last_record != ["end"])


def replace_empty_strings_with_null(rows: list[dict]) -> list[dict]:
    """Replace empty strings with None, since CSV does not distinguish them from nulls."""
    return [
        {name: None if value == "" else value for name, value in row.items()}
        for row in rows
    ]


@pytest.mark.parametrize("piece_bytes", [40, 10**9])
@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_csv_reader_preserves_text_and_row_order(
    spark, tmp_path, configure, newline, piece_bytes
):
    configure("spark.sql.files.maxPartitionBytes", min(50 * piece_bytes, 10**9))
    configure(CHUNK_BYTES_SETTING, piece_bytes)
    rng = random.Random(2)
    folder = tmp_path / "tax_forms"
    values = [*CSV_EDGE_CASE_VALUES, "x\r\ny"]
    rows = [
        {"a": rng.choice(values), "b": f"{rng.choice(values)}{n}"} for n in range(600)
    ]
    write_file(
        folder / "1 [old] 5%.csv",
        csv_bytes(rows[:300], ["a", "b"], lineterminator=newline),
    )
    write_file(
        folder / "2" / "x.Csv",
        b'\xef\xbb\xbf\n\nA,B\nTUBO 5" PVC,1\n\n"x\r\ny",6" pipe',
    )
    write_file(folder / "2" / "y.csv.gz", gzip.compress(b'A,B\n"z\n",2\n'))
    write_file(
        folder / "3.csv",
        csv_bytes(rows[300:], ["b", "ex\ntra", "a"], lineterminator=newline),
    )
    result_df = (
        RawFolder(spark, str(tmp_path)).delivery("tax_forms").records(["a", "b"])
    )
    expected = [(row["a"], row["b"]) for row in rows]
    expected[300:300] = [('TUBO 5" PVC', "1"), ("x\r\ny", '6" pipe'), ("z\n", "2")]
    assert [
        row[2:]
        for row in sorted(to_tuples(result_df, "file_no", "record_no", "a", "b"))
    ] == expected


def test_only_required_ledger_columns_are_parsed(spark, tmp_path):
    write_file(
        tmp_path / "revenue_lines" / "2022.csv", LEDGER_HEADER + b"2022,1,1,2,3\n"
    )
    tables = Tables(spark, str(tmp_path))
    assert "especifica" not in physical_plan(tables.silver_revenue)
    assert "rubro_nombre" not in physical_plan(tables.government_level_distribution)
    assert to_tuples(tables.silver_revenue, "monto_recaudado") == [(3,)]


def test_quote_scanner_field_counts_match_csv_chunk_widths():
    rng = random.Random(8)
    for length in [*range(200)] * 10:
        content = "".join(
            [*rng.choices([*'",,\n\rañ', "\r\n"], k=length), "\n"]
        ).encode()
        field_counts = QuoteScanner(content, ",").count_fields(",")
        assert [n for n in field_counts if n] == list(
            CsvChunk(content, ",").widths
        ), content


def test_single_file_source_is_read_and_missing_source_raises(spark, tmp_path):
    write_file(tmp_path / "tax_forms.csv", b"FORMULARIO_ID,TITULO\n4,Arbitrios\n")
    raw = Tables(spark, str(tmp_path)).raw
    assert to_tuples(raw.tax_forms(), "formulario_id", "titulo") == [(4, "Arbitrios")]
    with pytest.raises(FileNotFoundError, match="tax_filings"):
        raw.tax_filings()


def test_survey_is_read_from_zip_and_csv_files(spark, tmp_path):
    csv_2022 = "﻿Año;Ubigeo;P23_1\r\n2022;010101;1\r\n".encode()
    csv_2023 = "﻿P23_9_2;P19D_T;Año\r\nx;3.0;2023\r\n".encode()
    write_file(
        tmp_path / "survey_returns" / "2022 [a].ZIP",
        zip_bytes({"a/b.csv": csv_2022, "c.pdf": b"%"}),
    )
    write_file(tmp_path / "survey_returns" / "2023.csv", csv_2023)
    survey_df = Tables(spark, str(tmp_path)).silver_survey.orderBy("line_no")
    assert to_tuples(survey_df, "ano", "ubigeo", "p19d_t", "p23_1", "p23_9_2") == [
        (2022, "010101", None, "1", None),
        (2023, None, 3, None, "x"),
    ]


def test_extracts_round_trip_with_reordered_extra_or_missing_columns(spark, tmp_path):
    rng = random.Random(4)
    columns = schemas.REVENUE_LINES.names
    values = [*CSV_EDGE_CASE_VALUES, "a\r\nb", "a\rb", "\0", "x" * 200_000]
    rows = [{name: rng.choice(values) for name in columns} for _ in range(30)]
    layouts = [columns, [*columns[::-1], "extra"], columns[1:]]
    files = [csv_bytes(rows, layout) for layout in layouts]
    result_df = read_revenue_files(
        spark, write_raw_tables(tmp_path, revenue_files=make_landed_file_rows(*files))
    )
    expected = [
        (file_no, *(row[name] if name in layout else None for name in columns))
        for file_no, layout in enumerate(layouts, start=1)
        for row in rows
    ]
    assert result_df.columns == ["file_no", *columns]
    assert_rows_equal(to_tuples(result_df), expected)


@pytest.mark.parametrize("piece_bytes", [5, 10**6])
@pytest.mark.parametrize("members", [0, 2])
def test_parsing_and_record_numbers_match_stdlib_at_any_chunk_size(
    spark, configure, members, piece_bytes
):
    configure(CHUNK_BYTES_SETTING, piece_bytes)
    rng, files, expected = random.Random(6), [], []
    for file_no in range(60):
        token_lists = (
            rng.choices([*'",\n\rñ', "\r\n"], k=300) for _ in range(members or 1)
        )
        texts = ["".join(["A,B\n", *tokens]) for tokens in token_lists]
        encoded = {f"{n}.csv": text.encode() for n, text in enumerate(texts)}
        files.append((file_no, zip_bytes(encoded) if members else encoded["0.csv"]))
        records = (record for text in texts for record in parse_with_stdlib_csv(text))
        expected += [
            (file_no, record_no, *record) for record_no, record in enumerate(records, 1)
        ]
    files_df = literal_table(spark, files, "file_no bigint, content binary")
    result_df = ChunkedCsvFiles(
        chunk_binary_content(files_df, ",", zipped=members > 0), ","
    ).records(["a", "b"])
    assert_rows_equal(to_tuples(result_df.drop("rejected_text")), expected)


def test_small_files_with_different_layouts_are_batched_together():
    input_batch = pa.record_batch(
        {
            "file_no": [1, 2, 3, 4],
            "content": [b"A,B\n1,2\n", b"3,x,4\n5\n", b'B\n6\n"7\n', b"A,B\n8,9\n"],
            "opens": [False, False, True, False],
            "has_header": [True, False, True, True],
            "before": [0, 10, 0, 0],
            "width": [2, 3, 1, 2],
            "positions": [[0, 1], [2, 0], [-1, 0], [0, 1]],
        }
    )
    id_fields = dict.fromkeys(["file_no", "record_no"], pa.int64())
    schema = pa.schema(
        id_fields | dict.fromkeys(["reason", "text", "a", "b"], pa.string())
    )
    batches = pieces.parse(iter([input_batch]), ",", schema, size=1000)
    assert [to_tuples(pa.table(batch)) for batch in batches] == [
        [
            (1, 1, None, None, "1", "2"),
            (2, 11, None, None, "4", "3"),
            (2, 12, "field_count", "5", None, None),
            (3, 1, None, None, None, "6"),
        ],
        [(3, 2, "unclosed_quote", '"7', None, None)],
        [(4, 1, None, None, "8", "9")],
    ]


def test_malformed_records_in_landing_folder_are_quarantined_and_counted(
    spark, tmp_path
):
    contents = {
        "z.csv": b'\xef\xbb\xbfSEC_EJEC,Ano_Doc\r\n007,\r\n\r\n1,2,3\r\nshort\r\nbare\rcr,""',
        "header.csv": b"SEC_EJEC,ANO_DOC\n",
        "latin1.csv": b"SEC_EJEC\n\xf1\n",
    }
    landing_dir = tmp_path / "raw" / "revenue_files"
    paths = [
        write_file(landing_dir / name, content) for name, content in contents.items()
    ]
    for arrival_time, path in enumerate(paths):
        os.utime(path, (arrival_time, arrival_time))

    result_df = read_revenue_files(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    store = TableStore(spark, str(tmp_path / "out"))
    assert_rows_equal(
        to_tuples(result_df, "sec_ejec", "ano_doc"), [("007", None), ("bare\rcr", None)]
    )
    assert_rows_equal(
        to_tuples(
            store.read("reissued_lines_quarantine"),
            "file_no",
            "rejected_for",
            "rejected_text",
        ),
        [
            (1, "field_count", "1,2,3"),
            (1, "field_count", "short"),
            (3, "not_utf8", None),
        ],
    )
    assert_rows_equal(
        to_tuples(store.read("reissued_lines_per_file")),
        [
            (1, "z.csv", "partial", 4, 2, 2),
            (2, "header.csv", "empty", 0, 0, 0),
            (3, "latin1.csv", "unreadable", 0, 0, 0),
        ],
    )
    assert [path.read_bytes() for path in paths] == list(contents.values())


def test_archives_are_unpacked_in_member_order_and_their_layouts_audited(
    spark, tmp_path
):
    header = [name for name in RAW_SCHEMAS["survey_returns"].names if name != "line_no"]
    extra_column_csv = csv_bytes(
        [{"ubigeo": "010101", "p23_2": "a;b\nc"}], [*header, "p99"], ";"
    )
    missing_column_csv = csv_bytes(
        [{"ubigeo": "020202"}], [n for n in header if n != "p23_2"], ";"
    )
    archive = zip_bytes(
        {
            "z.csv": extra_column_csv,
            "note.txt": b"x;y\n1;2",
            "a.csv": missing_column_csv,
        }
    )
    raw_dir = write_raw_tables(
        tmp_path,
        survey_archives=make_landed_file_rows(archive, archive[:-30], b"no archive"),
    )
    assert_rows_equal(
        to_tuples(
            unpack_survey_archives(spark, raw_dir),
            "file_no",
            "record_no",
            "ubigeo",
            "p23_2",
        ),
        [(1, 1, "010101", "a;b\nc"), (1, 2, "020202", None)],
    )
    assert_rows_equal(
        to_tuples(audit_archive_layouts(spark, raw_dir)),
        [(len(header) + 1, "", 1, 1, 1), (len(header) - 1, "p23_2", 1, 1, 1)],
    )


def test_ingestion_is_idempotent_and_reports_every_file(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "out"))
    staff_csv = b"Ano;P19D_T\n2022;3.0\n2022;2.5\n"
    revenue_csv = LEDGER_HEADER + b",,,,1.005\n,"
    archive_members = {"1.csv": staff_csv, "2.csv": b"\xff"}
    initial_dir = write_raw_tables(
        tmp_path / "given",
        revenue_files=[{"file_no": 7, "file_name": "a", "content": revenue_csv}],
        survey_archives=[
            {"file_no": 1, "file_name": "b", "content": zip_bytes(archive_members)},
            {"file_no": 2, "file_name": "c", "content": zip_bytes({"note.txt": b"x"})},
        ],
    )
    expected_initial_rows = [
        ("revenue_files", 7, "a", "partial", 2, 1, 1, Decimal("1.01")),
        ("survey_archives", 1, "b", "unreadable", 2, 2, 0, 3),
        ("survey_archives", 2, "c", "empty", 0, 0, 0, 0),
    ]
    with pytest.raises(IncompleteDeliveryError):
        ingest_landed_files(spark, initial_dir, store.root, strict=True)
    assert "revenue_files_manifest" not in store
    assert_rows_equal(
        to_tuples(ingest_landed_files(spark, initial_dir, store.root)),
        expected_initial_rows,
    )

    incremental_dir = tmp_path / "later"
    expected_files = ["revenue_lines/2022.csv", "revenue_lines/2023.csv"]
    write_file(incremental_dir / "revenue_files" / "d", LEDGER_HEADER + b",,,,5\n")
    write_file(
        incremental_dir / "revenue_lines" / "2022.csv", LEDGER_HEADER + b",,,,6\n"
    )
    write_file(incremental_dir / "revenue_lines" / "2023.xls", b"?")
    expected_incremental_rows = [
        ("revenue_files", 8, "d", "complete", 1, 1, 0, 5),
        ("revenue_lines", 1, "2022.csv", "complete", 1, 1, 0, 6),
        ("revenue_lines", 2, "2023.xls", "unread", 0, 0, 0, 0),
        ("revenue_lines", None, "2023.csv", "missing", 0, 0, 0, 0),
    ]
    for _ in range(2):
        report_df = ingest_landed_files(
            spark, str(incremental_dir), store.root, expected_files
        )
        assert_rows_equal(
            to_tuples(report_df), expected_initial_rows + expected_incremental_rows
        )
        stored_rows = to_tuples(
            store.read("landed_revenue_files"), "file_no", "monto_recaudado"
        )
        assert_rows_equal(stored_rows, [(7, "1.005"), (8, "5")])
