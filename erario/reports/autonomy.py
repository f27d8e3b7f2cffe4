"""Reports on municipal fiscal autonomy."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, row_number, when

from erario import rules
from erario.columns import (
    COMPLIANCE,
    GOVERNMENT_LEVEL,
    UBIGEO_YEAR_KEY,
    UBIGEO_PREFIX,
    REVENUE_WITHOUT_DEBT,
)
from erario.functions.aggregates import ratio_of_sums, total, sum_if
from erario.functions.labels import fill_null_label, period
from erario.functions.numbers import MONEY, ratio
from erario.operators.quantiles import exact_quantiles, mean_and_median
from erario.operators.reshape import with_totals
from erario.plans import autonomy
from erario.plans.dimensions import with_funding_rule
from erario.plans.ledger import CATEGORY_AMOUNTS, build_additive_ledger
from erario.plans.tables import Tables
from erario.scratch import materialize

COMPONENTS = {
    "own": CATEGORY_AMOUNTS[rules.OWN],
    "transfers": CATEGORY_AMOUNTS[rules.TRANSFER],
    "canon": CATEGORY_AMOUNTS[rules.CANON],
    "debt": CATEGORY_AMOUNTS[rules.DEBT],
}


def autonomy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean and median municipal autonomy across macro-regions and years.

    A few wealthy districts skew the mean far above the median, so both are reported.
    """
    tables = Tables(spark, data_dir).keep("ledger")
    df = tables.by_region("fiscal_autonomy").withColumn("period", period())
    group_cols = ["macro_region", "period"]
    return mean_and_median(
        df, group_cols, "ratio_autonomia", "ratio", totals=group_cols
    )


def global_autonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute autonomy per government level as a ratio of sums, by year and overall."""
    tables = Tables(spark, data_dir)
    collected_col = "monto_recaudado"
    by_source = tables.silver_revenue.groupBy(
        fill_null_label(GOVERNMENT_LEVEL), "ano_doc", "rubro_nombre"
    ).agg(total(collected_col).alias(collected_col))
    classified = with_funding_rule(by_source, tables.dim_funding_source).filter(
        "categoria IS NOT NULL"
    )
    own_revenue = sum_if(col("es_numerador_autonomia"), collected_col)
    total_without_debt = sum_if(col("entra_en_denominador"), collected_col)
    return (
        with_totals(
            classified.select("*", period("ano_doc")), GOVERNMENT_LEVEL, "period"
        )
        .groupBy(GOVERNMENT_LEVEL, "period")
        .agg(
            own_revenue.alias("own_revenue"),
            total_without_debt.alias("total_without_debt"),
        )
        .withColumn("ratio", ratio("own_revenue", "total_without_debt"))
    )


def revenue_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down municipal revenue per macro-region into own revenue, transfers, canon and debt."""
    tables = Tables(spark, data_dir).keep("ledger")
    df = tables.by_region("fiscal_autonomy").withColumn("period", period())
    group_cols = ["macro_region", "period"]
    totals = (
        with_totals(df, "period")
        .groupBy(*group_cols)
        .agg(
            *(total(column).alias(name) for name, column in COMPONENTS.items()),
            total(REVENUE_WITHOUT_DEBT).alias("without_debt"),
        )
        .withColumn("with_debt", col("without_debt") + col("debt"))
    )
    components = totals.unpivot(
        [*group_cols, "with_debt", "without_debt"], None, "component", "amount"
    )
    is_non_debt = col("component") != "debt"
    return components.select(
        *group_cols,
        "component",
        "amount",
        ratio("amount", "with_debt").alias("share_with_debt"),
        when(is_non_debt, ratio("amount", "without_debt")).alias("share_without_debt"),
    )


def department_autonomy_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by their median municipal autonomy ratio."""
    tables = Tables(spark, data_dir).keep("ledger")
    department_col = "nombre_departamento"
    own_revenue_col = CATEGORY_AMOUNTS[rules.OWN]
    with_ratio = tables.fiscal_autonomy.filter("ratio_autonomia IS NOT NULL")
    with_geography = with_ratio.join(tables.dim_geography, UBIGEO_PREFIX)
    departments = exact_quantiles(
        materialize(
            with_geography.select(
                department_col, "ratio_autonomia", own_revenue_col, REVENUE_WITHOUT_DEBT
            )
        ),
        [department_col],
        "ratio_autonomia",
        {"median_ratio": 0.5},
        also=[
            count("*").alias("n"),
            avg("ratio_autonomia").alias("mean_ratio"),
            ratio_of_sums(own_revenue_col, REVENUE_WITHOUT_DEBT).alias("pooled_ratio"),
        ],
    )
    return departments.select(
        department_col,
        "n",
        "mean_ratio",
        "median_ratio",
        "pooled_ratio",
        row_number()
        .over(Window.orderBy(desc("median_ratio"), department_col))
        .alias("rank_most"),
        row_number()
        .over(Window.orderBy("median_ratio", department_col))
        .alias("rank_least"),
    )


def monthly_autonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each municipality's monthly own revenue and year-to-date autonomy ratio."""
    tables = Tables(spark, data_dir)
    ledger = build_additive_ledger(tables.silver_revenue, tables.dim_funding_source)
    own_revenue = col(autonomy.OWN_REVENUE)
    total_without_debt = col(REVENUE_WITHOUT_DEBT)
    ytd_window = Window.partitionBy(*UBIGEO_YEAR_KEY).orderBy("mes")
    return (
        autonomy.filter_municipal_lines(ledger)
        .groupBy(*UBIGEO_YEAR_KEY, "mes")
        .agg(*autonomy.autonomy_totals())
        .select(
            *UBIGEO_YEAR_KEY,
            "mes",
            own_revenue.alias("own_revenue"),
            total_without_debt.alias("total_without_debt"),
            F.sum(own_revenue).over(ytd_window).cast(MONEY).alias("own_to_date"),
            F.sum(total_without_debt)
            .over(ytd_window)
            .cast(MONEY)
            .alias("total_to_date"),
        )
        .withColumn("ratio_to_date", ratio("own_to_date", "total_to_date"))
    )


def entity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join fiscal autonomy with property-tax compliance per municipality and year."""
    tables = Tables(spark, data_dir).keep("ledger")
    joined = tables.by_region("fiscal_autonomy").join(
        tables.tax_compliance, list(UBIGEO_YEAR_KEY)
    )
    return joined.select(
        *UBIGEO_YEAR_KEY,
        "macro_region",
        "municipio_etiqueta",
        "clasificacion",
        REVENUE_WITHOUT_DEBT,
        "ratio_autonomia",
        COMPLIANCE,
        "brecha_emision_recaudacion",
        "flag_denominador_negativo",
        "flag_cumplimiento_atipico",
    )
