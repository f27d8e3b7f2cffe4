"""The whole quality diagnosis of the fact tables as one job."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from erario.jobs.publishing import build_missing_tables
from erario.operators.reshape import union_labelled
from erario.plans.tables import GOLD, Tables
from erario.quality import facts, reconciliation
from erario.session import run_concurrently

# Each audit, and how to count the findings in its result.
AUDITS = {
    facts.audit_ranges: "sum(n_below + n_above)",
    facts.audit_extremes: "count(*)",
    facts.audit_yearly_jumps: "count(*)",
    facts.audit_null_zero: "sum(n_null + n_zero)",
    facts.audit_coverage: "count_if(NOT complete)",
    facts.flag_summary: "sum(n_flagged)",
    reconciliation.reconcile_totals: "count_if(NOT agrees)",
    reconciliation.reconcile_rows: "sum(n_different)",
}


def gold_quality_diagnosis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run eight audits on one build of the tables, keep their findings and count them.

    Reads the tables stored in ``output_dir`` without changing them, building only those that are
    missing. Each audit's full result is stored under its own name, replacing the last run's.
    """
    tables = Tables.building(spark, data_dir, output_dir)
    store = build_missing_tables(tables, "silver_revenue", "silver_property_tax", *GOLD)

    def run(
        audit: Callable[[SparkSession, str], DataFrame], findings: str
    ) -> DataFrame:
        result = store.overwrite(audit.__name__, audit(spark, store.root))
        return result.selectExpr(f"coalesce({findings}, 0) AS n_findings")

    counts = run_concurrently(spark, [partial(run, *entry) for entry in AUDITS.items()])
    return union_labelled(
        {audit.__name__: n for audit, n in zip(AUDITS, counts)}, "audit"
    )
