"""Build the gold layer: two dimension tables and six fact tables.

Each job reads its upstream tables from ``output_dir`` if they exist there, and otherwise derives
them from the raw sources. Each table also has a ``build_`` function, which lets a full rebuild
share one ledger scan across several tables.
"""

from pyspark.sql import DataFrame, SparkSession

from erario.columns import UBIGEO_PREFIX
from erario.jobs.publishing import Build
from erario.operators.constraints import rejected_rows, validate_rows
from erario.plans import autonomy, compliance, dimensions, distribution, structure
from erario.plans.potential import estimate_potential
from erario.plans.tables import Tables, rule_table_lineage
from erario.scratch import materialize
from erario.session import run_concurrently
from erario.sources.store import quarantine_table_name


def dim_geography(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the province dimension, with macro-regions, from locations in the cleaned ledger."""
    return build_dim_geography(Tables.building(spark, data_dir, output_dir))


def build_dim_geography(tables: Tables) -> DataFrame:
    """Write ``dim_geography`` and report provinces with no macro-region or multiple spellings."""
    provinces = materialize(dimensions.extract_provinces(tables.ledger))
    conflicts = rejected_rows(dimensions.validate_provinces(provinces))
    with Build.of(tables, "dim_geography") as build:
        build.report("dim_geography_conflicts", lambda: conflicts)
        return build.write(dimensions.geography(provinces))


def dim_funding_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the autonomy formula as a rule table and count the cleaned ledger lines per rule."""
    tables = Tables.building(spark, data_dir, output_dir)
    return dimensions.with_line_counts(
        build_dim_funding_source(tables), tables.silver_revenue
    )


def build_dim_funding_source(tables: Tables) -> DataFrame:
    """Write ``dim_funding_source`` with the current rules, including any applied changes."""
    return store_funding_rules(tables, tables.dim_funding_source)


def store_funding_rules(tables: Tables, funding_rules: DataFrame) -> DataFrame:
    """Write ``funding_rules`` as the active rules for subsequent builds in this store."""
    with Build(
        tables.store, "dim_funding_source", rule_table_lineage(funding_rules)
    ) as build:
        stored_rules = build.write(funding_rules.coalesce(1))
    tables.forget("dim_funding_source")
    return stored_rules


def fiscal_autonomy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the own-source share of revenue, excluding debt, per municipality and year."""
    return build_fiscal_autonomy(Tables.building(spark, data_dir, output_dir))


def build_fiscal_autonomy(tables: Tables) -> DataFrame:
    """Write ``fiscal_autonomy`` and report local lines excluded by location or funding source."""
    ledger = materialize(autonomy.aggregate_local_ledger(tables.ledger))
    with Build.of(tables, "fiscal_autonomy") as build:
        build.report(
            "fiscal_autonomy_left_out",
            lambda: autonomy.summarise_autonomy_exclusions(ledger),
        )
        return build.write(autonomy.compute_autonomy(ledger))


def territorial_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum budget and collected revenue by macro-region, department, government level and year."""
    return build_territorial_distribution(Tables.building(spark, data_dir, output_dir))


def build_territorial_distribution(tables: Tables) -> DataFrame:
    """Write ``territorial_distribution`` and report lines excluded by level or location."""
    ledger = tables.keep("ledger").ledger
    geography = tables.dim_geography
    exclusions = distribution.summarise_territory_exclusions(ledger, geography)
    with Build.of(tables, "territorial_distribution") as build:
        build.report("territorial_distribution_left_out", lambda: exclusions)
        return build.write(distribution.aggregate_by_territory(ledger, geography))


def government_level_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum budget and collected revenue from the raw ledger for every government level."""
    return build_government_level_distribution(
        Tables.building(spark, data_dir, output_dir)
    )


def build_government_level_distribution(tables: Tables) -> DataFrame:
    """Write ``government_level_distribution`` and report the line count for each level found."""
    totals = materialize(distribution.raw_totals_by_level(tables.level_lines))
    with Build.of(tables, "government_level_distribution") as build:
        build.report(
            "government_levels_found", lambda: totals.drop(*distribution.LEVEL_AMOUNTS)
        )
        return build.write(distribution.aggregate_by_level(totals))


def tax_compliance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare billed and collected property tax per municipality and year, with quality flags."""
    tables = Tables.building(spark, data_dir, output_dir)
    steps = [lambda: build_tax_compliance(tables), lambda: tables.dim_geography]
    compliance_df, _ = run_concurrently(spark, steps)
    write_orphan_report(tables)
    return compliance_df


def build_tax_compliance(tables: Tables) -> DataFrame:
    """Write ``tax_compliance`` and quarantine entities with a null or duplicate location code.

    When several entities share a code, the one with the smallest id is kept.
    """
    tables.keep("silver_property_tax")

    def get_rejected_entities() -> DataFrame:
        return rejected_rows(
            validate_rows(tables.silver_property_tax, compliance.ONE_ENTITY_PER_PLACE)
        )

    with Build.of(tables, "tax_compliance") as build:
        build.report(quarantine_table_name("tax_compliance"), get_rejected_entities)
        return build.write(compliance.compute_compliance(tables.silver_property_tax))


def write_orphan_report(tables: Tables) -> None:
    """Write ``tax_compliance`` row counts for each province missing from ``dim_geography``."""
    province_counts = tables.store.read("tax_compliance").groupBy(UBIGEO_PREFIX).count()
    orphans = province_counts.join(tables.dim_geography, UBIGEO_PREFIX, "left_anti")
    tables.store.overwrite(
        "tax_compliance_orphans", orphans.withColumnRenamed("count", "n_rows")
    )


def revenue_potential(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each municipality's extra tax revenue at its peers' 75th-percentile compliance."""
    return build_revenue_potential(Tables.building(spark, data_dir, output_dir))


def build_revenue_potential(tables: Tables) -> DataFrame:
    """Write ``revenue_potential``, with one row per ``tax_compliance`` row."""
    with Build.of(tables, "revenue_potential") as build:
        return build.write(
            estimate_potential(tables.keep("tax_compliance").tax_compliance)
        )


def municipal_structure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each municipality's staff and instruments with its compliance and canon dependence."""
    return build_municipal_structure(Tables.building(spark, data_dir, output_dir))


def build_municipal_structure(tables: Tables) -> DataFrame:
    """Write ``municipal_structure`` and quarantine responses with a missing or duplicate ubigeo."""

    def get_rejected_responses() -> DataFrame:
        answers = structure.select_structure_answers(tables.silver_survey)
        return rejected_rows(validate_rows(answers, structure.ONE_RETURN_PER_PLACE))

    with Build.of(tables, "municipal_structure") as build:
        build.report(
            quarantine_table_name("municipal_structure"), get_rejected_responses
        )
        inputs = tables.fetch("silver_survey", "tax_compliance", "fiscal_autonomy")
        return build.write(structure.describe_structure(**inputs))
