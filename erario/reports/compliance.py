"""Reports on property tax compliance (collected / billed) and municipal reporting status."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from erario import rules
from erario.columns import BILLED, COLLECTED, COMPLIANCE, UBIGEO_YEAR_KEY
from erario.functions.aggregates import ratio_of_sums, total
from erario.functions.labels import NULL_LABEL, fill_null_label, period
from erario.functions.numbers import ratio
from erario.operators import panel
from erario.operators.comparison import crosstab, with_pooled_stratum
from erario.operators.quantiles import mean_and_median
from erario.plans.compliance import has_valid_compliance, reporting_state
from erario.plans.tables import Tables


def compliance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median compliance by macro-region, class and year.

    Excludes rows with no billing and rows whose compliance is flagged as an outlier.
    """
    valid_df = (
        Tables(spark, data_dir)
        .by_region("tax_compliance")
        .filter(has_valid_compliance())
    )
    df = valid_df.withColumns(
        {"clasificacion": fill_null_label("clasificacion"), "period": period()}
    )
    group_cols = ["macro_region", "clasificacion", "period"]
    return mean_and_median(df, group_cols, COMPLIANCE, "compliance", totals=group_cols)


def aggregate_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute billed tax, collected tax, their gap and their ratio per year, over all rows."""
    yearly_df = (
        Tables(spark, data_dir).tax_compliance.groupBy("ano").agg(*_tax_totals())
    )
    return yearly_df.withColumns(
        {
            "gap": col("billed") - col("collected"),
            "compliance": ratio("collected", "billed"),
        }
    )


def balanced_panel_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly compliance for the municipalities present in every year.

    The balanced panel rules out trends caused by municipalities entering or leaving the data.
    """
    df = panel.filter_balanced_panel(
        Tables(spark, data_dir).tax_compliance, "ubigeo", "ano", rules.YEARS
    )
    return df.groupBy("ano").agg(
        *_tax_totals(),
        ratio_of_sums(COLLECTED, BILLED).alias("compliance"),
        count_if("flag_sin_reporte_recaudacion").alias("n_uncollected"),
    )


def flag_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly compliance with and without flagged rows.

    ``clean`` excludes outliers; ``reporting`` also excludes rows with billing but no collection.
    """
    is_clean = ~col("flag_cumplimiento_atipico") & ~col("flag_emision_atipica_alta")
    subset_filters = {
        "all": lit(True),
        "clean": is_clean,
        "reporting": is_clean & ~col("flag_sin_reporte_recaudacion"),
    }
    agg_exprs = []
    for name, condition in subset_filters.items():
        agg_exprs.append(count_if(condition).alias(f"n_{name}"))
        agg_exprs.append(
            ratio_of_sums(COLLECTED, BILLED, condition).alias(f"compliance_{name}")
        )
    return Tables(spark, data_dir).tax_compliance.groupBy("ano").agg(*agg_exprs)


def reporting_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the municipalities in each reporting state, per year and class."""
    df = Tables(spark, data_dir).tax_compliance.withColumn("state", reporting_state())
    states = ("not_billed", "uncollected", "collected")
    counts_df = (
        with_pooled_stratum(df, "clasificacion")
        .groupBy("ano", "clasificacion")
        .agg(
            count("*").alias("n"),
            *(count_if(col("state") == state).alias(f"n_{state}") for state in states),
        )
    )
    return counts_df.withColumns(
        {
            "share_not_billed": ratio("n_not_billed", "n"),
            "share_uncollected": ratio("n_uncollected", col("n") - col("n_not_billed")),
        }
    )


def reporting_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize year-over-year transitions between reporting states.

    The ``collected`` to ``uncollected`` transition shows how many municipalities stopped reporting
    and how much they collected the year before.
    """
    states_df = Tables(spark, data_dir).tax_compliance.select(
        *UBIGEO_YEAR_KEY, reporting_state().alias("state"), COLLECTED
    )
    transitions_df = panel.pair_consecutive_periods(
        states_df, "ubigeo", "ano", rules.YEARS
    ).selectExpr(
        "ano",
        "nvl(before.state, 'absent') AS status_before",
        "nvl(after.state, 'absent') AS status",
        f"before.{COLLECTED} AS collected_before",
        f"after.{COLLECTED} AS collected",
    )
    return transitions_df.groupBy("ano", "status_before", "status").agg(
        count("*").alias("n_places"),
        *(total(name).alias(name) for name in ("collected_before", "collected")),
    )


def zero_billing_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize zero-billing years per municipality and flag those that never bill property tax."""
    zero_year = when(col(BILLED) == 0, col("ano"))
    by_municipality = Tables(spark, data_dir).tax_compliance.groupBy("ubigeo")
    return by_municipality.agg(
        count("*").cast("int").alias("n_years"),
        count(zero_year).cast("int").alias("n_zero_years"),
        F.min(zero_year).alias("first_zero_year"),
        F.max(zero_year).alias("last_zero_year"),
        (count(zero_year) == len(rules.YEARS)).alias("always_zero"),
    ).filter("n_zero_years > 0")


def over_collection_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rows where collected property tax exceeds billed tax, by year and cause.

    Enforced collection of arrears is legitimate, while missing or negligible billing is a data error.
    """
    cause = (
        when(col(BILLED) <= 0, "not_billed")
        .when(col("flag_emision_sospechosa"), "token_billing")
        .when(col("mon_recaudactual_ordin") <= col(BILLED), "enforced_collection")
        .otherwise("ordinary_collection")
    )
    over_collected_df = Tables(spark, data_dir).tax_compliance.filter(
        col(COLLECTED) > col(BILLED)
    )
    return over_collected_df.groupBy("ano", cause.alias("cause")).agg(
        count("*").alias("n"),
        count_if("flag_cumplimiento_atipico").alias("n_flagged"),
        (total(COLLECTED) - total(BILLED)).alias("excess"),
    )


def class_region_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate municipal class by macro-region.

    When a class occurs in only one macro-region, the class and region effects are confounded.
    """
    regional_df = Tables(spark, data_dir).by_region("tax_compliance")
    df = regional_df.select(fill_null_label("clasificacion"), "macro_region")
    crosstab_df = crosstab(
        df, "clasificacion", "macro_region", [*rules.MACRO_REGIONS, NULL_LABEL]
    )
    return crosstab_df.withColumnsRenamed(
        {"row_share": "share_of_class", "column_share": "share_of_region"}
    )


def _tax_totals() -> list[Column]:
    return [
        count("*").alias("n"),
        total(BILLED).alias("billed"),
        total(COLLECTED).alias("collected"),
    ]
