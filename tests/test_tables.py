"""Test the business rules of the eleven tables against hand-calculated results."""

from decimal import Decimal

import pytest

from erario import rules
from erario.columns import BILLED, COMPLIANCE, POTENTIAL
from erario.plans.tables import Tables
from tests.support import (
    answers,
    assert_rows_equal,
    make_class_assignment,
    filing,
    line,
    to_tuples,
    write_raw_tables,
)

FEE_FORMS = [
    {"ano_aplicacion": year, "periodo": 1, "formulario_id": 4, "titulo": "Arbitrios"}
    for year in (2023, 2024)
]


@pytest.fixture
def tables(spark, tmp_path):
    return lambda **rows_by_table: Tables(
        spark, write_raw_tables(tmp_path, **rows_by_table)
    )


def get_values_by_entity(df, *columns) -> list:
    rows = to_tuples(df.orderBy("ubigeo", *df.columns[:2]), *columns)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def test_cleaning_preserves_nulls_negatives_and_duplicates(tables):
    lines = [
        line("1", nivel_gobierno_nombre=rules.NATIONAL_LEVEL),
        line("2", nivel_gobierno_nombre=None),
        line("3", monto_pim="N/D"),
        line("0.004"),
        line(None),
        line("-5"),
        line("-5"),
        line("6", provincia_ejecutora=None),
    ]
    assert_rows_equal(
        to_tuples(
            tables(revenue_lines=lines).silver_revenue, "ubigeo", "monto_recaudado"
        ),
        [
            ("010101", Decimal("2.00")),
            ("010101", None),
            ("010101", Decimal("-5.00")),
            ("010101", Decimal("-5.00")),
            (None, Decimal("6.00")),
        ],
    )


def test_each_amount_column_resolves_to_its_latest_nonzero_value(tables):
    filings = [
        *(filing("121", entity=1, ano_aplicacion=year) for year in (2024, 2025)),
        *(
            filing(billed, entity=2, periodo=period)
            for period, billed in [(4, None), (3, "0"), (2, "7"), (1, "5")]
        ),
        filing("100", "10", entity=3),
        filing("0", "40", entity=3, periodo=2),
        filing("0", None, entity=4),
        filing("8", entity=5),
        filing("9", entity=5, ano_aplicacion=None),
    ]
    property_tax_df = tables(tax_filings=filings).silver_property_tax
    assert get_values_by_entity(property_tax_df, BILLED, "mon_recaudactual_ordin") == [
        (121, 0),
        (7, 0),
        (100, 40),
        (0, 0),
        (8, 0),
    ]


def test_fee_forms_rank_last_in_ties_but_are_not_excluded(tables):
    filings = [
        filing("30", entity=1),
        filing("90", entity=1, formulario_id=4),
        filing("30", entity=2),
        filing("90", entity=2, formulario_id=4, ano_aplicacion=2024),
        filing("90", entity=3, formulario_id=4),
        filing("30", entity=4),
        filing("31", entity=4),
    ]
    property_tax_df = tables(
        tax_filings=filings, tax_forms=FEE_FORMS
    ).silver_property_tax
    assert get_values_by_entity(property_tax_df, BILLED) == [30, 90, 90, 31]


def test_missing_class_is_backfilled_from_up_to_two_years_later(tables):
    class_histories = {
        1: [("A", 2022), ("B", 2023)],
        2: [("C", 2024), ("B", 2023)],
        3: [("C", 2024)],
        4: [("A", 2021), ("D", 2025)],
        5: [(None, 2022), ("A", 2022), ("B", 2023)],
    }
    property_tax_df = tables(
        tax_filings=[filing(entity=entity) for entity in class_histories],
        entity_classes=[
            make_class_assignment(c, e, year)
            for e, rows in class_histories.items()
            for c, year in rows
        ],
    ).silver_property_tax
    assert get_values_by_entity(
        property_tax_df, "clasificacion", "ano_clasificacion"
    ) == [
        ("A", 2022),
        ("B", 2023),
        ("C", 2024),
        (None, None),
        ("B", 2023),
    ]


def test_plausibility_thresholds_are_exclusive(tables):
    amounts = [
        ("100", "200"),
        ("100", "201"),
        ("0", "5"),
        ("9999.99", "0"),
        ("10000", "0"),
    ]
    filings = [filing(*pair, entity) for entity, pair in enumerate(amounts)]
    flags = (
        "flag_cumplimiento_atipico",
        "flag_emision_sospechosa",
        "flag_sin_reporte_recaudacion",
    )
    assert get_values_by_entity(
        tables(tax_filings=filings).tax_compliance, COMPLIANCE, *flags
    ) == [
        (2.0, False, True, False),
        (2.01, True, True, False),
        (None, False, False, False),
        (0.0, False, True, True),
        (0.0, False, False, True),
    ]


def test_billing_above_twenty_times_entity_median_is_flagged(tables):
    billing_histories = [
        ["0", "100", "100", "2001"],
        ["100", "100", "2000"],
        ["1", "1000000"],
    ]
    filings = [
        filing(billed, entity=entity, ano_estadistica=year)
        for entity, history in enumerate(billing_histories)
        for year, billed in zip(rules.YEARS, history)
    ]
    outliers_df = tables(tax_filings=filings).tax_compliance.filter(
        "flag_emision_atipica_alta"
    )
    assert get_values_by_entity(outliers_df, BILLED) == [2001]


def test_autonomy_excludes_debt_and_flags_negative_totals(tables):
    amounts = {
        rules.OWN: "20",
        rules.TRANSFER: "50",
        rules.CANON: "30",
        rules.DEBT: "900",
    }
    lines = [line(amount, category) for category, amount in amounts.items()]
    lines += [line("10", rules.OWN, "010102"), line("-30", rules.CANON, "010102")]
    output_tables = tables(revenue_lines=lines, survey_returns=[answers(1), answers(2)])
    columns = ("monto_total_sin_deuda", "ratio_autonomia", "flag_denominador_negativo")
    assert get_values_by_entity(output_tables.fiscal_autonomy, *columns) == [
        (100, 0.2, False),
        (-20, -0.5, True),
    ]
    assert get_values_by_entity(output_tables.municipal_structure, "pct_canon") == [
        0.3,
        None,
    ]


def test_potential_is_gap_to_peer_p75_excluding_outliers(tables):
    amounts = [("1000", "200"), ("1000", "400"), ("1000", "600"), ("1000", "800")]
    amounts += [("0", "5"), ("1000", "5000"), ("1000", "0"), ("1000", "1")]
    potential_df = tables(
        tax_filings=[filing(*pair, entity) for entity, pair in enumerate(amounts)],
        entity_classes=[
            make_class_assignment(name, entity) for entity, name in enumerate("AAAAAAG")
        ],
    ).revenue_potential
    assert get_values_by_entity(
        potential_df, "p75_cumplimiento_grupo"
    ) == pytest.approx([*[0.65] * 6, 0, None])
    assert get_values_by_entity(potential_df, POTENTIAL) == [
        450,
        250,
        50,
        -150,
        None,
        -4350,
        0,
        None,
    ]
    assert get_values_by_entity(potential_df, "flag_grupo_sin_referencia") == [
        *[False] * 6,
        True,
        True,
    ]


def test_structure_includes_every_surveyed_municipality(tables):
    responses = [
        answers(
            1, p32_1_t="44", p19d_t="1", p23_1="1 ", p23_2=" 1", p23_4="1", p23_14=" 1 "
        ),
        answers(2, p32_1_t="3", p19d_t="0"),
        answers(3, p19d_t="5"),
        answers(3, p32_1_t="1", p19d_t="2"),
    ]
    structure_df = tables(
        survey_returns=responses, tax_filings=[filing(entity=2)]
    ).municipal_structure
    assert get_values_by_entity(
        structure_df,
        "cantidad_instrumentos_gestion",
        "pct_personal_tributario",
        "flag_personal_inconsistente",
        "tiene_dato_predial",
    ) == [(2, 44.0, True, False), (0, None, True, True), (0, None, False, False)]


def test_province_name_variants_do_not_double_count_revenue(tables):
    lines = [line("1"), line("2"), line("4", provincia_ejecutora_nombre="A")]
    lines.append(line("8", place="070201"))
    output_tables = tables(revenue_lines=lines)
    assert to_tuples(output_tables.dim_geography) == [
        ("0101", "D01", "P0101", "Oriente")
    ]
    assert to_tuples(output_tables.territorial_distribution, "monto_recaudado") == [
        (7,)
    ]
