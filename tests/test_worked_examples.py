"""Test reports and audits on small inputs against hand-calculated results."""

from erario.columns import BILLED
from erario.quality.filings import audit_subtotals
from erario.reports.arrears import tax_arrears_rollforward
from erario.reports.history import compliance_by_round
from tests.support import assert_rows_equal, filing, line, to_tuples, write_raw_tables


def test_compliance_is_computed_as_of_each_reporting_round(spark, tmp_path):
    filings = [
        filing("50", "0", entity=3, ano_aplicacion=None),
        filing("100", "30"),
        filing("50", "50", entity=2, periodo=2),
        filing("0", "80", ano_aplicacion=2024),
    ]
    assert_rows_equal(
        to_tuples(
            compliance_by_round(spark, write_raw_tables(tmp_path, tax_filings=filings))
        ),
        [
            (2022, 2023, 1, 2, 150, 30, 0.2, 1),
            (2022, 2023, 2, 3, 200, 80, 0.4, 1),
            (2022, 2024, 1, 3, 200, 130, 0.65, 1),
        ],
    )


def test_monthly_sums_are_reconciled_with_latest_annual_total(spark, tmp_path):
    amounts_by_entity = {
        1: [(1, "99"), (1, "10"), (2, "N/D"), (3, "5"), (13, "20"), (14, "7")],
        2: [(1, "4")],
        3: [(1, "4"), (13, "4")],
        4: [(13, "8")],
    }
    filings = [
        filing(billed, entity=entity, mes_estadistica=month)
        for entity, monthly_amounts in amounts_by_entity.items()
        for month, billed in monthly_amounts
    ]
    result_df = audit_subtotals(spark, write_raw_tables(tmp_path, tax_filings=filings))
    metric_columns = ("n_months", "monthly_sum", "annual_total", "difference")
    assert_rows_equal(
        to_tuples(result_df, "sec_ejec", "measure", *metric_columns),
        [("300001", BILLED, 3, 15, 20, 5), ("300002", BILLED, 1, 4, None, None)],
    )


def test_arrears_roll_forward_only_from_previous_year(spark, tmp_path):
    recovered_amounts = {"mon_recaudanter_ordi": "15", "mon_recaudanter_coac": "5"}
    filings = [
        filing("100", "60", mon_saldopredial_ord="70", mon_saldopredial_coac="10"),
        filing(
            "100",
            "70",
            ano_estadistica=2023,
            mon_saldopredial_ord="95",
            **recovered_amounts
        ),
        filing("10", "20", ano_estadistica=2025, **recovered_amounts),
    ]
    assert_rows_equal(
        to_tuples(
            tax_arrears_rollforward(
                spark, write_raw_tables(tmp_path, tax_filings=filings)
            )
        ),
        [
            ("300001", 2022, None, 40, 0, 80, None, None, None),
            ("300001", 2023, 80, 30, 20, 95, 5, 0.25, 0.25),
            ("300001", 2025, None, -10, 20, 0, None, None, 0.25),
        ],
    )
