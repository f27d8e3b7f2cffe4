"""Audits of the revenue ledger: excluded funding sources, reversals and duplicate lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    min_by,
    struct,
    when,
    xxhash64,
)

from erario.columns import UBIGEO_YEAR_KEY, REVENUE_WITHOUT_DEBT
from erario.functions.aggregates import total, sum_if
from erario.functions.codes import normalize_funding_source
from erario.functions.labels import fill_null_label
from erario.functions.numbers import MONEY, from_cents
from erario.operators.checks import filter_funnel_counts
from erario.operators.dedup import find_duplicate_groups
from erario.operators.joins import skewed_lookup_join
from erario.plans import revenue
from erario.plans.autonomy import filter_municipal_lines
from erario.plans.dimensions import with_funding_rule
from erario.plans.ledger import build_additive_ledger, is_local
from erario.plans.tables import Tables
from erario.sources.raw import RawFolder


def unknown_funding_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue excluded from autonomy because its funding source is unknown or renamed."""
    tables = Tables(spark, data_dir)
    return summarise_unmatched_revenue(tables.silver_revenue, tables.dim_funding_source)


def summarise_unmatched_revenue(
    silver_revenue: DataFrame, dim_funding_source: DataFrame
) -> DataFrame:
    """Count lines and ubigeos and sum collected revenue per unmatched funding source and year."""
    unmatched = with_funding_rule(silver_revenue, dim_funding_source).filter(
        "categoria IS NULL"
    )
    return unmatched.groupBy(
        fill_null_label("rubro_nombre"), col("ano_doc").alias("ano")
    ).agg(
        count("*").alias("n_lines"),
        count_distinct("ubigeo").alias("n_places"),
        total("monto_recaudado").alias("collected"),
        sum_if(is_local(), "monto_recaudado").alias("local_collected"),
    )


def funding_source_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every funding source in the raw ledger with its line count after each cleaning step.

    Cleaning drops sources whose lines are all national or all zero (flagged as ``vanishes``), so
    the full catalogue has to be built from the raw ledger.
    """
    tables = Tables(spark, data_dir)
    lines = revenue.parse_revenue_lines(tables.raw.revenue_lines())
    counts = lines.groupBy(fill_null_label("rubro_nombre")).agg(
        *filter_funnel_counts(revenue.CLEANING_STEPS)
    )
    return with_funding_rule(counts, tables.dim_funding_source).select(
        "rubro_nombre",
        "categoria",
        col("rows_read").alias("n_raw"),
        col("not_national").alias("n_subnational"),
        col("readable_amounts").alias("n_readable"),
        col("not_all_zero").alias("n_cleaned"),
        (col("not_all_zero") == 0).alias("vanishes"),
    )


def audit_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate cleaned lines by cause and sum the revenue deduplication would remove.

    Cleaning drops the entity and budget item columns, so distinct raw lines can become identical.
    The ``cause`` is ``other_entity``, ``other_concept``, or ``resent`` if neither column differs.
    """
    parsed_lines = revenue.parse_revenue_lines(
        RawFolder(spark, data_dir).revenue_lines()
    )
    cleaned_lines = revenue.apply_cleaning_steps(parsed_lines, *revenue.CLEANING_STEPS)

    def varies_in_group(name: str) -> Column:
        return F.min(xxhash64(name)) != F.max(xxhash64(name))

    cause = when(varies_in_group("sec_ejec"), "other_entity").when(
        varies_in_group("especifica"), "other_concept"
    )
    duplicate_groups = find_duplicate_groups(
        cleaned_lines,
        revenue.COLUMNS,
        keep=["ano_doc", "monto_recaudado"],
        also=[cause.otherwise("resent").alias("cause")],
    )
    return (
        duplicate_groups.withColumn(
            "surplus", col("monto_recaudado") * (col("copies") - 1)
        )
        .groupBy(col("ano_doc").alias("ano"), "cause")
        .agg(
            count("*").alias("n_groups"),
            F.sum("copies").alias("n_lines"),
            total("surplus").alias("collected_at_stake"),
        )
    )


def audit_revenue_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month and funding source with the lowest amount in each negative yearly total.

    Negative totals are rare, so the ledger is filtered to their keys before aggregating by month.
    """
    tables = Tables(spark, data_dir)
    flagged_keys = tables.fiscal_autonomy.filter("flag_denominador_negativo").select(
        *UBIGEO_YEAR_KEY
    )
    ledger = build_additive_ledger(tables.silver_revenue, tables.dim_funding_source)
    denominator_lines = filter_municipal_lines(ledger).filter("entra_en_denominador")
    lines = skewed_lookup_join(
        denominator_lines, flagged_keys, UBIGEO_YEAR_KEY, "left_semi"
    )
    monthly_totals = lines.groupBy(
        *UBIGEO_YEAR_KEY, "mes", normalize_funding_source().alias("rubro_nombre")
    ).agg(
        from_cents(total("monto_recaudado", "bigint")).alias("month_amount"),
        count_if(col("monto_recaudado") < 0).alias("n_negative_lines"),
        from_cents(F.min("monto_recaudado")).alias("lowest_line"),
    )
    details = struct(
        "mes", "rubro_nombre", "month_amount", "n_negative_lines", "lowest_line"
    )
    yearly_totals = monthly_totals.groupBy(*UBIGEO_YEAR_KEY).agg(
        total("month_amount", MONEY).alias(REVENUE_WITHOUT_DEBT),
        min_by(details, struct("month_amount", "mes", "rubro_nombre")).alias("worst"),
    )
    return yearly_totals.select(*UBIGEO_YEAR_KEY, REVENUE_WITHOUT_DEBT, "worst.*")
