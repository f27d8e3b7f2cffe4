"""``tax_compliance``: billed versus collected property tax per municipality and year."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, when

from erario import rules
from erario.columns import (
    BILLED,
    COLLECTED,
    COLLECTED_COMPONENTS,
    COMPLIANCE,
    UBIGEO_YEAR_KEY,
    UBIGEO_PREFIX,
)
from erario.functions.aggregates import row_sum
from erario.functions.codes import province_prefix
from erario.functions.flags import exceeds, is_uncollected
from erario.functions.labels import qualified_name
from erario.functions.numbers import MONEY
from erario.operators.constraints import Constraints
from erario.operators.dedup import first_per_key
from erario.operators.quantiles import decimal_median_over

# Resolved tax rows must be unique per ubigeo and year; among duplicates, keep the lowest entity code.
ONE_ENTITY_PER_PLACE = Constraints(
    key=("ubigeo", "ano_estadistica"), not_null=("ubigeo",), seniority="sec_ejec"
)


def median_billing_per_place() -> Column:
    """Return the median positive billed amount per ubigeo. Expects one row per ubigeo and year."""
    billed = col(BILLED)
    return decimal_median_over(when(billed > 0, billed), Window.partitionBy("ubigeo"))


def select_entity_per_place(silver_property_tax: DataFrame) -> DataFrame:
    """Drop null ubigeos and deduplicate by ubigeo and ``ano``, keeping the lowest entity code."""
    with_ubigeo = silver_property_tax.filter(col("ubigeo").isNotNull())
    return first_per_key(
        with_ubigeo.withColumnRenamed("ano_estadistica", "ano"),
        UBIGEO_YEAR_KEY,
        "sec_ejec",
    )


def compute_compliance(
    silver_property_tax: DataFrame, spike_multiple: int = rules.BILLING_SPIKE_MULTIPLE
) -> DataFrame:
    """Return one row per ubigeo and year with the collection gap, a display label and four flags."""
    collected = row_sum(COLLECTED_COMPONENTS)
    return select_entity_per_place(silver_property_tax).select(
        *UBIGEO_YEAR_KEY,
        province_prefix().alias(UBIGEO_PREFIX),
        "municipalidad_nombre",
        qualified_name("municipalidad_nombre", "provincia_nombre").alias(
            "municipio_etiqueta"
        ),
        "clasificacion",
        BILLED,
        *COLLECTED_COMPONENTS,
        collected.cast(MONEY).alias(COLLECTED),
        (col(BILLED) - collected).cast(MONEY).alias("brecha_emision_recaudacion"),
        COMPLIANCE,
        "flag_cumplimiento_atipico",
        "flag_emision_sospechosa",
        exceeds(BILLED, median_billing_per_place() * spike_multiple).alias(
            "flag_emision_atipica_alta"
        ),
        is_uncollected(BILLED, collected).alias("flag_sin_reporte_recaudacion"),
    )


def has_valid_compliance() -> Column:
    """Match the rows used in statistics: compliance is non-null and not flagged as an outlier."""
    return col(COMPLIANCE).isNotNull() & ~col("flag_cumplimiento_atipico")


def reporting_state() -> Column:
    """Label rows ``not_billed``, ``uncollected`` (billed, nothing collected) or ``collected``."""
    return (
        when(col(BILLED) <= 0, "not_billed")
        .when(col(COLLECTED) == 0, "uncollected")
        .otherwise("collected")
    )
