"""Audits of the raw tax filings: subtotals, form drift, discontinued measures, missing classes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    row_number,
    when,
)

from erario import rules
from erario.columns import (
    ENTITY_YEAR_KEY,
    FORM_KEY,
    REPORTING_PERIOD_KEY,
    TAX_AMOUNTS,
    TAX_COUNTS,
)
from erario.functions.flags import flag
from erario.functions.numbers import MONEY_TOTAL, whole_number
from erario.operators.reshape import summarise_columns
from erario.plans.property_tax import (
    SCOPE_FILTERS,
    deduplicate_form_titles,
    with_typed_amounts,
    get_yearly_classes,
)
from erario.sources.raw import RawFolder


def audit_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tax forms whose annual total is missing or differs from the sum of their months.

    The rest of the pipeline uses only the annual total, which is safe only if mismatches are rare.
    Resubmitted months are deduplicated by keeping the last line.
    """
    key_cols = [*ENTITY_YEAR_KEY, *FORM_KEY]
    filings = RawFolder(spark, data_dir).tax_filings().dropna(subset=key_cols)
    valid_filings = filings.filter(
        col("mes_estadistica").between(1, rules.ANNUAL_TOTAL_MONTH)
    )
    monthly_amounts = (
        with_typed_amounts(valid_filings)
        .groupBy(*key_cols, "mes_estadistica")
        .agg(
            *(
                expr(f"nvl(max_by({name}, line_no), 0) AS {name}")
                for name in TAX_AMOUNTS
            )
        )
        .withColumn("is_total", col("mes_estadistica") == rules.ANNUAL_TOTAL_MONTH)
    )
    form_totals = monthly_amounts.groupBy(*key_cols).agg(
        expr("int(count_if(NOT is_total)) AS n_months"),
        *(expr(f"""struct(
                    cast(sum(IF(is_total, NULL, {name})) AS {MONEY_TOTAL}) AS monthly_sum,
                    cast(max(IF(is_total, {name}, NULL)) AS {MONEY_TOTAL}) AS annual_total
                ) AS {name}""") for name in TAX_AMOUNTS),
    )
    return (
        form_totals.filter("n_months > 0")
        .unpivot([*key_cols, "n_months"], None, "measure", "sums")
        .select(*key_cols, "measure", "n_months", "sums.*")
        .filter("nvl(annual_total, 0) != monthly_sum")
        .withColumn("difference", col("annual_total") - col("monthly_sum"))
    )


def audit_form_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which form reports each amount in each reporting period, and when that changes.

    Forms are renumbered between reporting periods, so amounts are never mapped to a fixed form ID.
    """
    raw = RawFolder(spark, data_dir)
    totals = (
        raw.tax_filings()
        .filter(SCOPE_FILTERS["annual_total"])
        .dropna(subset=list(FORM_KEY))
    )
    form_usage = summarise_columns(
        with_typed_amounts(totals),
        FORM_KEY,
        TAX_AMOUNTS,
        "measure",
        n_filings="count_if({0} != 0)",
    ).filter("n_filings > 0")

    period_window = Window.partitionBy("measure", *REPORTING_PERIOD_KEY)
    is_main = (
        row_number().over(period_window.orderBy(desc("n_filings"), "formulario_id"))
        == 1
    )
    previous_main_form = lag("formulario_id").over(
        Window.partitionBy("measure", "is_main").orderBy(*REPORTING_PERIOD_KEY)
    )
    return (
        form_usage.join(
            deduplicate_form_titles(raw.tax_forms()), list(FORM_KEY), "left"
        )
        .select("measure", *FORM_KEY, "titulo", "n_filings", is_main.alias("is_main"))
        .withColumn(
            "moved", flag(col("is_main") & (col("formulario_id") != previous_main_form))
        )
    )


def audit_discontinued_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the filings with a non-zero value per measure and year, and flag discontinued measures.

    A measure is ``discontinued`` in the years after it was last reported. This applies to
    the taxpayer and property counts, so per-property metrics cannot be computed.
    """
    filings = (
        RawFolder(spark, data_dir)
        .tax_filings()
        .withColumnRenamed("ano_estadistica", "ano")
    )
    typed_filings = with_typed_amounts(filings.filter("ano IS NOT NULL")).withColumns(
        {name: whole_number(name) for name in TAX_COUNTS}
    )
    usage = summarise_columns(
        typed_filings,
        ["ano"],
        [*TAX_AMOUNTS, *TAX_COUNTS],
        "measure",
        n_filings="count(*)",
        n_stated="count_if({0} != 0)",
    )
    last_reported_year = expr("max(IF(n_stated > 0, ano, NULL))").over(
        Window.partitionBy("measure")
    )
    discontinued = flag(col("ano") > last_reported_year).alias("discontinued")
    return usage.select("measure", "ano", "n_filings", "n_stated", discontinued)


def audit_class_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entity-years by the offset in years to their nearest classification.

    A missing classification is backfilled from the next two years. This shows whether that
    window has the right direction and size. Ties resolve to the later year, and the offset is
    null for entities that were never classified.
    """
    raw = RawFolder(spark, data_dir)
    entity_years = (
        raw.tax_filings()
        .filter(" AND ".join(SCOPE_FILTERS.values()))
        .select(*ENTITY_YEAR_KEY)
    )
    classes = get_yearly_classes(raw.entity_classes()).withColumnRenamed(
        "ano_clasificacion", "year"
    )
    timeline = (
        entity_years.distinct()
        .withColumn("year", col("ano_estadistica"))
        .unionByName(
            classes.select("sec_ejec", "year", "clasificacion"),
            allowMissingColumns=True,
        )
    )
    window = Window.partitionBy("sec_ejec").orderBy("year")
    class_year = when(col("clasificacion").isNotNull(), col("year").cast("bigint"))
    prev_offset = F.max(class_year).over(window) - col("year")
    next_offset = F.min(class_year).over(
        window.rangeBetween(0, Window.unboundedFollowing)
    ) - col("year")
    nearest_offset = when(-prev_offset < next_offset, prev_offset).otherwise(
        coalesce(next_offset, prev_offset)
    )
    return (
        timeline.withColumn("years_away", nearest_offset)
        .filter(col("ano_estadistica").isNotNull())
        .groupBy(col("ano_estadistica").alias("ano"), "years_away")
        .agg(count("*").alias("n_entities"))
    )
