"""``dim_geography`` and ``dim_funding_source``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from erario import rules
from erario.columns import UBIGEO_PREFIX
from erario.functions.codes import (
    classify_by_prefix,
    normalize_funding_source,
    province_prefix,
)
from erario.functions.labels import fill_null_label
from erario.operators.constraints import with_rejection_reasons
from erario.operators.reshape import literal_table

GEOGRAPHY_NAME_COLUMNS = ("nombre_departamento", "nombre_provincia")
FUNDING_RULE_SCHEMA = """rubro_nombre string, categoria string,
                  es_numerador_autonomia boolean, entra_en_denominador boolean"""


def extract_provinces(ledger: DataFrame) -> DataFrame:
    """Return each province prefix in the additive ledger with its most frequent pair of names.

    Ties are broken by ascending name. ``n_spellings`` counts the distinct pairs, and
    ``macro_region`` is null if no rule matches.
    """
    spellings = (
        ledger.dropna(subset=["ubigeo", *GEOGRAPHY_NAME_COLUMNS])
        .groupBy(province_prefix().alias(UBIGEO_PREFIX), *GEOGRAPHY_NAME_COLUMNS)
        .agg(F.sum("n_lines").alias("n_lines"))
    )
    provinces = spellings.groupBy(UBIGEO_PREFIX).agg(
        F.min(struct(-col("n_lines"), *GEOGRAPHY_NAME_COLUMNS)).alias("commonest"),
        count("*").alias("n_spellings"),
    )
    return provinces.select(
        UBIGEO_PREFIX,
        *(f"commonest.{name}" for name in GEOGRAPHY_NAME_COLUMNS),
        classify_by_prefix(UBIGEO_PREFIX, rules.MACRO_REGIONS).alias("macro_region"),
        "n_spellings",
    )


def geography(provinces: DataFrame) -> DataFrame:
    """Return one row per province with a macro-region, so joins on the prefix never fan out."""
    return provinces.filter(col("macro_region").isNotNull()).drop("n_spellings")


def validate_provinces(provinces: DataFrame) -> DataFrame:
    """Add rejection reasons for provinces with no macro-region or with multiple spellings."""
    checks = {
        "not_null:macro_region": "macro_region IS NULL",
        f"key:{UBIGEO_PREFIX}": "n_spellings > 1",
    }
    return with_rejection_reasons(provinces, checks)


def with_macro_region(facts: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Add ``macro_region`` by province prefix, using ``(none)`` for unknown provinces."""
    regions = dim_geography.select(UBIGEO_PREFIX, "macro_region")
    return facts.join(regions, UBIGEO_PREFIX, "left").withColumn(
        "macro_region", fill_null_label("macro_region")
    )


def build_dim_funding_source(spark: SparkSession) -> DataFrame:
    """Build a table of each funding source's category and role in the original autonomy formula."""
    sources = [
        (
            name,
            category,
            category in rules.AUTONOMY_NUMERATOR,
            category in rules.AUTONOMY_DENOMINATOR,
        )
        for name, category in rules.FUNDING_SOURCES.items()
    ]
    return literal_table(spark, sources, FUNDING_RULE_SCHEMA)


def with_funding_rule(lines: DataFrame, dim_funding_source: DataFrame) -> DataFrame:
    """Left join each row to the rule for its funding source. Supports streaming.

    The planner knows the size of the rule table, and broadcasts it.
    """
    lookup = dim_funding_source.withColumnRenamed("rubro_nombre", "_source")
    return lines.join(
        lookup, normalize_funding_source() == col("_source"), "left"
    ).drop("_source")


def with_line_counts(
    dim_funding_source: DataFrame, silver_revenue: DataFrame
) -> DataFrame:
    """Add ``n_lines``, the count of cleaned lines matching each source, to verify the rule table."""
    line_counts = silver_revenue.groupBy(
        normalize_funding_source().alias("rubro_nombre")
    ).count()
    return dim_funding_source.join(line_counts, "rubro_nombre", "left").select(
        *dim_funding_source.columns, coalesce("count", lit(0)).alias("n_lines")
    )
