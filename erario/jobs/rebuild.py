"""Rebuild tables in dependency order."""

from concurrent.futures import Future
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from erario.jobs import gold, silver
from erario.jobs.publishing import build_missing_tables
from erario.operators.reshape import union_labelled
from erario.plans.constraints import control_figures
from erario.plans.tables import (
    CORRECTIONS_KEY,
    GOLD,
    SILVER,
    Tables,
    get_upstream_tables,
)
from erario.session import ActionThreadPool
from erario.sources import files
from erario.sources.store import TableStore

# Topological order: every table is listed after its upstream tables.
BUILDERS = {
    "silver_revenue": silver.build_silver_revenue,
    "silver_property_tax": silver.build_silver_property_tax,
    "silver_survey": silver.build_silver_survey,
    "dim_funding_source": gold.build_dim_funding_source,
    "government_level_distribution": gold.build_government_level_distribution,
    "dim_geography": gold.build_dim_geography,
    "fiscal_autonomy": gold.build_fiscal_autonomy,
    "tax_compliance": gold.build_tax_compliance,
    "territorial_distribution": gold.build_territorial_distribution,
    "revenue_potential": gold.build_revenue_potential,
    "municipal_structure": gold.build_municipal_structure,
}


class StaleTablesError(RuntimeError):
    """Raised when stored tables no longer match their sources and cannot be safely rebuilt."""


def rebuild_all_layers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild the three silver and eight gold tables, with all their reports.

    Each table is replaced atomically after validation, so an interrupted run leaves no partial
    tables and is safe to retry. A retry with the same ``run_id`` skips completed tables. Returns
    each table's row count and control total, read back from storage.
    """
    tables = Tables.building(spark, data_dir, output_dir)
    build_tables(tables, *BUILDERS, run_id=run_id)
    return compute_control_totals(tables.store)


def build_tables(tables: Tables, *names: str, run_id: str | None = None) -> None:
    """Build each named table and its reports as soon as its upstream tables are published."""
    futures: dict[str, Future] = {}

    def wait_for(*dependencies: str) -> None:
        for dependency in filter(futures.__contains__, dependencies):
            futures[dependency].result()

    def build_table(name: str) -> None:
        wait_for(*get_upstream_tables(name))
        success_marker = f"{tables.store.root}/runs/{run_id}/{name}"
        if not (run_id and files.exists(tables.spark, success_marker)):
            BUILDERS[name](tables)
            if run_id:
                files.create_text_file(tables.spark, success_marker, "")
        tables.forget(name)

    def report_orphans() -> None:
        wait_for("tax_compliance", "dim_geography")
        gold.write_orphan_report(tables)

    tables.keep("ledger")
    with ActionThreadPool(tables.spark, threads=len(BUILDERS) + 1) as pool:
        for name in filter(names.__contains__, BUILDERS):
            futures[name] = pool.start(partial(build_table, name))
        if "tax_compliance" in names:
            futures["orphans"] = pool.start(report_orphans)
    wait_for(*futures)


def refresh_tables(tables: Tables, *names: str) -> TableStore:
    """Build the named tables if they are missing, or if their sources or rules have changed.

    Stale upstream tables are rebuilt too. Tables that contain corrections are not, because
    rebuilding them from raw data would discard the corrections.
    """
    required = {
        *names,
        *(upstream for name in names for upstream in get_upstream_tables(name)),
    }
    stale = [
        name for name in BUILDERS if name in required and tables.changed_origins(name)
    ]
    for name in stale:
        changed_sources = tables.changed_origins(name) - {"dim_funding_source"}
        if changed_sources and CORRECTIONS_KEY in tables.store.current(name).origins:
            raise StaleTablesError(
                f"{name} is outdated; run refresh_gold_from_corrections"
            )
    build_tables(tables, *stale)
    return build_missing_tables(tables, *names)


def compute_control_totals(store: TableStore) -> DataFrame:
    """Return each stored table's layer, row count and control total, if it has one."""
    layers = dict.fromkeys(SILVER, "silver") | dict.fromkeys(GOLD, "gold")
    summary_dfs = {
        name: store.read(name).agg(lit(layer).alias("layer"), *control_figures(name))
        for name, layer in layers.items()
    }
    return union_labelled(summary_dfs, "table_name")
