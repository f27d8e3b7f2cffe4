"""Build the summary extracts for the five dashboard pages."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from erario.columns import GOVERNMENT_LEVEL, TERRITORY_COLUMNS
from erario.jobs.rebuild import refresh_tables
from erario.operators.reshape import union_all
from erario.plans.tables import GOLD, Tables
from erario.reports import (
    autonomy,
    compliance,
    distribution,
    hypotheses,
    overview,
    potential,
)
from erario.session import run_concurrently

Report = Callable[[SparkSession, str], DataFrame]

# The reports on each page, mapped to their label columns.
PAGES: dict[str, dict[Report, Sequence[str]]] = {
    "overview": {
        distribution.government_level_shares: ("ano", "measure"),
        distribution.territorial_shares: ("ano", GOVERNMENT_LEVEL, *TERRITORY_COLUMNS),
        overview.headline_indicators: ("period",),
        overview.province_scorecard: ("ano", "prefijo_ubigeo", "nombre_provincia"),
    },
    "autonomy": {
        autonomy.autonomy_summary: ("macro_region", "period"),
        autonomy.revenue_composition: ("macro_region", "period", "component"),
        autonomy.department_autonomy_ranking: ("nombre_departamento",),
    },
    "compliance": {
        compliance.compliance_summary: ("macro_region", "clasificacion", "period"),
        compliance.aggregate_compliance: ("ano",),
        compliance.reporting_status: ("ano", "clasificacion"),
    },
    "potential": {
        potential.potential_headline: ("macro_region", "period"),
        potential.top_potential_cumulative: ("ubigeo", "municipio_etiqueta"),
    },
    "hypotheses": {
        hypotheses.canon_effect_by_class: ("clasificacion",),
        hypotheses.tax_office_effect_by_class: ("clasificacion",),
        hypotheses.tax_staff_effect_by_class: ("clasificacion", "band"),
    },
}


def dashboard_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the extracts for the overview, autonomy, compliance, potential and hypotheses pages.

    All extracts come from the same build of the gold tables in ``output_dir``; missing or stale
    tables are built first. Each extract is written as ``dashboard_<report>``. Returns one row per
    metric value, with columns ``page``, ``extract``, ``label``, ``figure`` and ``value``.
    """
    store = refresh_tables(Tables.building(spark, data_dir, output_dir), *GOLD)

    def refresh(page: str, report: Report, label_cols: Sequence[str]) -> DataFrame:
        extract = store.overwrite(
            f"dashboard_{report.__name__}", report(spark, store.root)
        )
        return _unpivot_metrics(extract, label_cols).select(
            lit(page).alias("page"), lit(report.__name__).alias("extract"), "*"
        )

    tasks = [
        partial(refresh, page, *entry)
        for page in PAGES
        for entry in PAGES[page].items()
    ]
    return union_all(run_concurrently(spark, tasks))


def _unpivot_metrics(df: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    metric_cols = [
        name
        for name, dtype in df.dtypes
        if dtype != "string" and name not in label_cols
    ]
    stack_args = ", ".join(f"'{name}', double({name})" for name in metric_cols)
    return df.selectExpr(
        f"concat_ws(' / ', {', '.join(label_cols)}) AS label",
        f"stack({len(metric_cols)}, {stack_args}) AS (figure, value)",
    )
