"""Audits of keys and names: constraint violations, unmatched join keys and ambiguous names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_distinct, lit

from erario.columns import UBIGEO_PREFIX
from erario.functions.codes import province_prefix
from erario.functions.numbers import ratio
from erario.operators.checks import find_dependency_violations
from erario.operators.constraints import (
    REJECTED_FOR,
    ConstraintError,
    count_violations,
    validate_rows,
)
from erario.operators.reconcile import match_keys
from erario.operators.reshape import union_labelled
from erario.plans.compliance import ONE_ENTITY_PER_PLACE
from erario.plans.constraints import warehouse_constraints
from erario.plans.dimensions import extract_provinces, validate_provinces
from erario.plans.tables import PLACE_FACTS, SILVER, Tables
from erario.scratch import materialize


def check_constraints(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find every key, not-null and string-length violation that would fail a load. Read-only.

    Covers the three silver tables, entities that collide on the ``tax_compliance`` key, and
    provinces with no region or name for ``dim_geography``. With ``strict``, any violation raises
    ``ConstraintError``.
    """
    tables = Tables(spark, data_dir).keep("silver_property_tax")
    validated = {
        name: validate_rows(
            tables[name], warehouse_constraints(name, tables[name].columns)
        )
        for name in SILVER
    }
    # Scan the ledger once for both the revenue and the geography constraints.
    line_counts = materialize(
        validated["silver_revenue"]
        .groupBy(
            REJECTED_FOR,
            province_prefix().alias("ubigeo"),
            col("departamento_ejecutora_nombre").alias("nombre_departamento"),
            col("provincia_ejecutora_nombre").alias("nombre_provincia"),
        )
        .agg(count("*").alias("n_lines"))
    )
    entity_conflicts = count_violations(
        validate_rows(tables.silver_property_tax, ONE_ENTITY_PER_PLACE)
    )
    violations = union_labelled(
        {
            "silver_revenue": count_violations(line_counts, weight="n_lines"),
            "silver_property_tax": count_violations(validated["silver_property_tax"]),
            "silver_survey": count_violations(validated["silver_survey"]),
            "tax_compliance": entity_conflicts.filter(col("rule") == "key"),
            "dim_geography": count_violations(
                validate_provinces(extract_provinces(line_counts))
            ),
        },
        "table_name",
    )
    if strict and (violation_rows := violations.collect()):
        raise ConstraintError(
            f"Broken constraints: {sorted(map(tuple, violation_rows))}"
        )
    return violations


def orphan_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the province prefixes in fact tables that are missing from the geography dimension.

    Rows with such a prefix are dropped from any view that joins on it, such as a map.
    """
    tables = Tables(spark, data_dir).keep("ledger")
    ubigeos_by_table = {
        "silver_revenue": tables.ledger.select(
            "ubigeo", col("n_lines").alias("n_rows")
        ),
        **{
            name: tables[name].select("ubigeo", lit(1).alias("n_rows"))
            for name in PLACE_FACTS
        },
    }
    with_prefix = (
        union_labelled(ubigeos_by_table, "table_name")
        .dropna()
        .withColumn(UBIGEO_PREFIX, province_prefix())
    )
    return (
        with_prefix.join(tables.dim_geography, UBIGEO_PREFIX, "left_anti")
        .groupBy("table_name", UBIGEO_PREFIX)
        .agg(
            F.sum("n_rows").alias("n_rows"), count_distinct("ubigeo").alias("n_places")
        )
    )


def key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly ``ubigeo`` match rates between the three sources, in both directions.

    A low rate in one direction only indicates narrower coverage in a source, not invalid codes.
    """
    tables = Tables(spark, data_dir)
    sources = {
        name: tables[name].withColumnRenamed(year_col, "ano")
        for name, year_col in SILVER.items()
    }
    matches = match_keys(sources, "ubigeo", ["ano"]).withColumnRenamed(
        "n_keys", "n_places"
    )
    return matches.withColumn("match_rate", ratio("n_matched", "n_places"))


def audit_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipality names shared by several ubigeos, and whether labels disambiguate them."""
    name_col = "municipalidad_nombre"
    label_col = "municipio_etiqueta"
    named_rows = Tables(spark, data_dir).tax_compliance.filter(
        col(name_col).isNotNull()
    )
    return (
        named_rows.groupBy(name_col)
        .agg(
            count_distinct("ubigeo").alias("n_places"),
            count("*").alias("n_rows"),
            count_distinct(label_col).alias("n_labels"),
            (count_distinct(label_col, "ubigeo") > count_distinct(label_col)).alias(
                "still_ambiguous"
            ),
        )
        .filter(col("n_places") > 1)
    )


def audit_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find functional dependency violations among location codes, names and entities.

    A province prefix should map to one department and province name, a ubigeo to one filing
    entity per year, and an entity to one ubigeo.
    """
    tables = Tables(spark, data_dir)
    name_cols = ("departamento_ejecutora_nombre", "provincia_ejecutora_nombre")
    ubigeo_year = concat("ubigeo", lit("/"), "ano_estadistica")
    violations = {
        "prefix_names": find_dependency_violations(
            tables.silver_revenue, province_prefix(), *name_cols
        ),
        "place_year_entity": find_dependency_violations(
            tables.silver_property_tax, ubigeo_year, "sec_ejec"
        ),
        "entity_place": find_dependency_violations(
            tables.raw.tax_filings(), col("sec_ejec"), "ubigeo"
        ),
    }
    return union_labelled(violations, "rule")
