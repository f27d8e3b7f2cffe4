"""Tests that corrections and rule changes propagate to gold tables and downstream reports."""

import pytest

from erario import rules
from erario.jobs import gold
from erario.jobs.corrections import (
    apply_funding_rule_changes,
    refresh_gold_from_corrections,
)
from erario.operators.constraints import ConstraintError
from erario.reports.autonomy import global_autonomy
from erario.sources.store import TableStore
from tests.messy import csv_bytes, make_landed_file_rows, zip_bytes
from tests.support import (
    RAW_SCHEMAS,
    FUNDING_SOURCE_BY_CATEGORY,
    answers,
    assert_rows_equal,
    make_class_assignment,
    filing,
    line,
    write_file,
    to_tuples,
    write_raw_tables,
)

TAX_TABLES = {
    "tax_filings": [
        filing("100", "20"),
        filing("100", "60", entity=2),
        filing("100", "100", entity=2, ano_aplicacion=2025),
    ],
    "entity_classes": [
        make_class_assignment("A"),
        make_class_assignment("A", entity=2),
    ],
}
LEDGER_ROWS = [
    line("10"),
    line("30", rules.CANON, mes_doc=2),
    line("5", place="010109", sec_ejec="9"),
]
REISSUED_LEDGER_ROWS = [line("70"), line("5", place="020101", sec_ejec="9")]
SURVEY_ROWS = [answers(p19d_t="4"), answers(entity=2, p19d_t="6")]


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    """Apply all three correction types and return the raw directory, store and change report."""
    base_dir = tmp_path_factory.mktemp("corrections")
    raw_dir = write_raw_tables(
        base_dir / "raw",
        revenue_lines=LEDGER_ROWS,
        survey_returns=SURVEY_ROWS,
        revenue_files=make_landed_file_rows(
            csv_bytes(REISSUED_LEDGER_ROWS, RAW_SCHEMAS["revenue_lines"].names)
        ),
        survey_archives=make_landed_file_rows(
            zip_bytes({"a.csv": "Año;Ubigeo;P19D_T\n2022;010103;8".encode()})
        ),
        **TAX_TABLES,
    )
    store = TableStore(spark, str(base_dir / "out"))
    return (
        raw_dir,
        store,
        refresh_gold_from_corrections(spark, raw_dir, store.root).toArrow(),
    )


def test_corrections_update_target_and_dependent_rows(refreshed):
    metric_columns = ("amount_before", "amount_after", "ratio_before", "ratio_after")
    changes = to_tuples(
        refreshed[2],
        "table_name",
        "ubigeo",
        "nombre_departamento",
        "outcome",
        *metric_columns,
    )
    null_label = "(none)"
    assert_rows_equal(
        [(*row[:4], *(value and float(value) for value in row[4:])) for row in changes],
        [
            (
                "fiscal_autonomy",
                "010101",
                null_label,
                "updated",
                40.0,
                100.0,
                0.25,
                0.7,
            ),
            ("fiscal_autonomy", "010109", null_label, "deleted", 5.0, None, 1.0, None),
            ("fiscal_autonomy", "020101", null_label, "inserted", None, 5.0, None, 1.0),
            (
                "territorial_distribution",
                null_label,
                "D01",
                "updated",
                45.0,
                100.0,
                None,
                None,
            ),
            (
                "territorial_distribution",
                null_label,
                "D02",
                "inserted",
                None,
                5.0,
                None,
                None,
            ),
            (
                "government_level_distribution",
                null_label,
                null_label,
                "updated",
                45.0,
                105.0,
                None,
                None,
            ),
            (
                "tax_compliance",
                "010101",
                null_label,
                "unchanged",
                100.0,
                100.0,
                0.2,
                0.2,
            ),
            ("tax_compliance", "010102", null_label, "updated", 100.0, 100.0, 0.6, 1.0),
            (
                "revenue_potential",
                "010101",
                null_label,
                "updated",
                30.0,
                60.0,
                0.5,
                0.8,
            ),
            (
                "revenue_potential",
                "010102",
                null_label,
                "updated",
                -10.0,
                -20.0,
                0.5,
                0.8,
            ),
            (
                "municipal_structure",
                "010101",
                null_label,
                "updated",
                4.0,
                4.0,
                0.75,
                0.3,
            ),
            (
                "municipal_structure",
                "010102",
                null_label,
                "updated",
                6.0,
                6.0,
                None,
                None,
            ),
            (
                "municipal_structure",
                "010103",
                null_label,
                "inserted",
                None,
                8.0,
                None,
                None,
            ),
        ],
    )


def test_persisted_rule_changes_apply_to_later_autonomy_runs(spark, tmp_path):
    ledger_rows = [
        line("10"),
        line("30", rules.CANON),
        line("60", rubro_nombre="NUEVO "),
    ]
    raw_dir = write_raw_tables(
        tmp_path, revenue_lines=[*ledger_rows, line("7", rubro_nombre="OTRO")]
    )
    store = TableStore(spark, raw_dir)
    canon_as_own_revenue = [
        (FUNDING_SOURCE_BY_CATEGORY[rules.CANON], rules.CANON, True, True)
    ]
    columns = (
        "monto_recursos_propios",
        "monto_canon",
        "ratio_autonomia",
        "ratio_before",
        "outcome",
    )
    impact_df = apply_funding_rule_changes(
        spark, raw_dir, raw_dir, canon_as_own_revenue
    )
    assert to_tuples(impact_df, *columns) == [(40, 30, 1.0, 0.25, "updated")]

    header = b"rubro_nombre,categoria,es_numerador_autonomia,entra_en_denominador\n"
    changes_path = write_file(
        tmp_path / "changes.csv", header + b"NUEVO,TRANSFERENCIA,false,true\n"
    )
    apply_funding_rule_changes(spark, raw_dir, raw_dir, str(changes_path))
    unmatched_df = store.read("unknown_funding_sources")
    assert to_tuples(unmatched_df, "rubro_nombre", "collected") == [("OTRO", 7)]
    assert gold.dim_funding_source(spark, raw_dir, raw_dir).count() == 8
    assert to_tuples(
        gold.fiscal_autonomy(spark, raw_dir, raw_dir), "ratio_autonomia"
    ) == [(0.4,)]
    assert set(to_tuples(global_autonomy(spark, raw_dir), "ratio")) == {(0.4,)}


@pytest.mark.parametrize(
    "changes", [[("A", None, True, True)], [("A", "CANON", True, True)] * 2]
)
def test_invalid_rule_changes_are_rejected(spark, empty, tmp_path, changes):
    with pytest.raises(ConstraintError):
        apply_funding_rule_changes(spark, empty, str(tmp_path), changes)
    assert "dim_funding_source" not in TableStore(spark, str(tmp_path))
