"""Test the physical plan properties needed to scale to large inputs."""

import re

from erario.plans.tables import Tables
from erario.quality.facts import audit_extremes
from erario.reports.compliance import aggregate_compliance
from erario.reports.hypotheses import structure_correlations
from tests.support import physical_plan


def get_scanned_tables(plan: str) -> list[str]:
    return sorted(re.findall(r"Location: \w+ \[.*/(\w+)\.parquet\]", plan))


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_cleaning_does_not_shuffle(spark, sample):
    tables = Tables(spark, sample)
    assert count_shuffles(physical_plan(tables.silver_revenue)) == 0
    assert count_shuffles(physical_plan(tables.silver_survey)) == 0


def test_autonomy_prunes_scan_casts_once_and_aggregates_before_shuffle(spark, sample):
    plan = physical_plan(Tables(spark, sample).fiscal_autonomy)
    assert "EqualTo(nivel_gobierno_nombre,GOBIERNOS LOCALES)" in plan
    assert "ejecutora_nombre" not in plan and "especifica" not in plan
    assert plan.count("try_cast(monto_recaudado") == 1
    assert count_shuffles(plan) == 1 and "partial_sum" in plan


def test_report_scans_only_required_sources_and_columns(spark, sample):
    plan = physical_plan(aggregate_compliance(spark, sample))
    assert get_scanned_tables(plan) == ["tax_filings", "tax_forms"]
    assert "EqualTo(mes_estadistica,13)" in plan
    assert "mon_saldopredial_ord" not in plan and "Window" not in plan


def test_structure_correlations_scans_each_source_once_and_stays_in_jvm(spark, sample):
    plan = physical_plan(structure_correlations(spark, sample))
    assert (
        get_scanned_tables(plan) == sorted(set(get_scanned_tables(plan)))
        and len(get_scanned_tables(plan)) == 5
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_top_n_limit_is_applied_before_shuffle(spark, sample):
    plan = physical_plan(audit_extremes(spark, sample))
    assert "row_number(), 10, Partial" in plan
    assert get_scanned_tables(plan).count("revenue_lines") == 1
