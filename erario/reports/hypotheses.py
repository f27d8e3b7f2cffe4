"""Reports on the factors associated with high property tax compliance.

Small municipalities differ from large ones in nearly every respect, so pooled comparisons are
confounded by size. Every test is therefore also stratified by class.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, when

from erario import rules
from erario.columns import COMPLIANCE, UBIGEO_YEAR_KEY
from erario.functions.aggregates import share_of_rows
from erario.operators.comparison import (
    compute_correlations,
    with_pooled_stratum,
    compute_stratified_mean_difference,
)
from erario.operators.quantiles import exact_quantiles, mean_and_median
from erario.plans.autonomy import canon_share
from erario.plans.compliance import has_valid_compliance
from erario.plans.structure import has_tax_office
from erario.plans.tables import Tables
from erario.scratch import materialize

FACTORS = (
    "personal_area_tributaria",
    "personal_total",
    "pct_personal_tributario",
    "pct_personal_nombrado",
    "cantidad_instrumentos_gestion",
    "pct_canon",
)


def canon_effect_by_class(
    spark: SparkSession, data_dir: str, cut_off: float = 0.5
) -> DataFrame:
    """Test whether dependence on natural resource transfers is associated with lower compliance."""
    tables = Tables(spark, data_dir)
    valid_df = tables.tax_compliance.filter(has_valid_compliance())
    df = valid_df.join(tables.fiscal_autonomy, list(UBIGEO_YEAR_KEY))
    is_high = canon_share() > cut_off
    return compute_stratified_mean_difference(
        df, "clasificacion", is_high, COMPLIANCE, ("high", "low")
    )


def tax_office_effect_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether having a tax office is associated with higher compliance."""
    df = _load_structure_with_valid_compliance(spark, data_dir)
    return compute_stratified_mean_difference(
        df, "clasificacion", has_tax_office(), COMPLIANCE, ("with", "without")
    )


def tax_staff_effect_by_class(
    spark: SparkSession, data_dir: str, large: int = 5
) -> DataFrame:
    """Compare compliance by tax office size: no office, small, or at least ``large`` staff."""
    staff_count = when(has_tax_office(), col("personal_area_tributaria"))
    size_band = (
        when(~has_tax_office(), "no_office")
        .when(staff_count < large, "small")
        .when(staff_count >= large, "large")
    )
    banded_df = _load_structure_with_valid_compliance(spark, data_dir).withColumn(
        "band", size_band
    )
    df = with_pooled_stratum(banded_df.filter("band IS NOT NULL"), "clasificacion")
    return mean_and_median(df, ["clasificacion", "band"], COMPLIANCE, "compliance")


def tax_staff_share_effect_by_class(
    spark: SparkSession, data_dir: str, cut_off: float = 0.05
) -> DataFrame:
    """Test whether a higher share of tax staff is associated with higher compliance.

    Excludes survey responses that report more tax staff than total staff.
    """
    df = _load_structure_with_valid_compliance(spark, data_dir).filter(
        "NOT flag_personal_inconsistente"
    )
    is_high = col("pct_personal_tributario") > cut_off
    return compute_stratified_mean_difference(
        df, "clasificacion", is_high, COMPLIANCE, ("high", "low")
    )


def structure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear correlations of staffing, instruments and canon share with compliance."""
    df = with_pooled_stratum(
        _load_structure_with_valid_compliance(spark, data_dir), "clasificacion"
    )
    return compute_correlations(df, ["clasificacion"], FACTORS, COMPLIANCE)


def cohort_profile(
    spark: SparkSession, data_dir: str, cut_off: float = 0.5
) -> DataFrame:
    """Profile each compliance cohort by tax office, staff, instruments and digital cadastre."""
    structure_df = Tables(spark, data_dir).municipal_structure
    members_df = structure_df.filter("NOT flag_cumplimiento_atipico").select(
        _cohort(cut_off).alias("cohort"),
        has_tax_office().alias("has_office"),
        (col("tiene_catastro_digital") == rules.CADASTRE_YES).alias("has_cadastre"),
        col("personal_area_tributaria").alias("staff"),
        col("cantidad_instrumentos_gestion").alias("instruments"),
    )
    agg_exprs = [
        count("*").alias("n"),
        share_of_rows(col("has_office")).alias("share_with_office"),
        share_of_rows(col("has_cadastre")).alias("share_with_cadastre"),
        avg("staff").alias("mean_tax_staff"),
        avg("instruments").alias("mean_instruments"),
    ]
    cohort_stats_df = exact_quantiles(
        materialize(members_df),
        ["cohort"],
        "staff",
        {"median_tax_staff": 0.5},
        also=agg_exprs,
    )
    return cohort_stats_df.select(
        "cohort",
        "n",
        "share_with_office",
        "share_with_cadastre",
        "mean_tax_staff",
        "median_tax_staff",
        "mean_instruments",
    )


def _cohort(cut_off: float) -> Column:
    compliance = col(COMPLIANCE)
    return (
        when(~col("tiene_dato_predial"), "no_filing")
        .when(compliance.isNull(), "not_billed")
        .when(compliance <= 0, "uncollected")
        .when(compliance < cut_off, "low")
        .otherwise("acceptable")
    )


def _load_structure_with_valid_compliance(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    return Tables(spark, data_dir).municipal_structure.filter(has_valid_compliance())
