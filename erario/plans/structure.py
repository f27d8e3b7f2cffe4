"""``municipal_structure``: staffing and instruments joined with compliance and canon dependence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from erario import rules
from erario.columns import (
    COMPLIANCE,
    INSTRUMENT_QUESTIONS,
    UBIGEO_YEAR_KEY,
    UBIGEO_PREFIX,
)
from erario.functions.codes import province_prefix
from erario.functions.flags import exceeds, flag
from erario.functions.numbers import ratio
from erario.operators.constraints import Constraints
from erario.operators.dedup import first_per_key
from erario.plans.autonomy import canon_share

# Survey responses must be unique per ubigeo and year; among duplicates, keep the first.
ONE_RETURN_PER_PLACE = Constraints(
    key=UBIGEO_YEAR_KEY, not_null=("ubigeo",), seniority="line_no"
)


def instrument_count() -> Column:
    """Count yes answers to the fifteen management instrument questions every municipality is asked."""
    answers = (
        (
            f"trim({question})"
            if question == rules.PADDED_INSTRUMENT
            else f"rtrim({question})"
        )
        for question in INSTRUMENT_QUESTIONS
        if question != rules.PROVINCIAL_INSTRUMENT
    )
    return expr(" + ".join(f"int({answer} <=> '{rules.YES}')" for answer in answers))


def has_tax_office() -> Column:
    """Convert the tax-office answer to a boolean; null for anything but an exact yes or no."""
    answer = col("tiene_area_tributaria")
    return when(answer.isin(rules.YES, rules.NO), answer == rules.YES)


def select_structure_answers(silver_survey: DataFrame) -> DataFrame:
    """Select the municipal structure columns of each response. Yes/no answers keep their codes."""
    return silver_survey.select(
        *UBIGEO_YEAR_KEY,
        "line_no",
        "tipomuni",
        col("p32").alias("tiene_area_tributaria"),
        col("p32_1_t").alias("personal_area_tributaria"),
        col("p19d_t").alias("personal_total"),
        "pct_personal_nombrado",
        col("p17_8").alias("tiene_catastro_digital"),
        instrument_count().alias("cantidad_instrumentos_gestion"),
    )


def describe_structure(
    silver_survey: DataFrame, tax_compliance: DataFrame, fiscal_autonomy: DataFrame
) -> DataFrame:
    """Return one row per surveyed ubigeo and year, joined to that year's tax and revenue metrics."""
    responses = select_structure_answers(silver_survey).filter(
        col("ubigeo").isNotNull()
    )
    tax = tax_compliance.select(
        *UBIGEO_YEAR_KEY,
        "clasificacion",
        COMPLIANCE,
        "flag_cumplimiento_atipico",
        lit(True).alias("has_filed"),
    )
    revenue = fiscal_autonomy.select(*UBIGEO_YEAR_KEY, canon_share().alias("pct_canon"))
    joined = (
        first_per_key(responses, UBIGEO_YEAR_KEY, "line_no")
        .join(tax, list(UBIGEO_YEAR_KEY), "left")
        .join(revenue, list(UBIGEO_YEAR_KEY), "left")
    )
    tax_staff = col("personal_area_tributaria")
    total_staff = col("personal_total")
    return joined.select(
        *UBIGEO_YEAR_KEY,
        province_prefix().alias(UBIGEO_PREFIX),
        "tipomuni",
        "tiene_area_tributaria",
        tax_staff,
        total_staff,
        ratio(tax_staff, total_staff).alias("pct_personal_tributario"),
        "pct_personal_nombrado",
        "tiene_catastro_digital",
        "cantidad_instrumentos_gestion",
        flag(col("has_filed")).alias("tiene_dato_predial"),
        "clasificacion",
        COMPLIANCE,
        "pct_canon",
        flag(col("flag_cumplimiento_atipico")).alias("flag_cumplimiento_atipico"),
        exceeds(tax_staff, total_staff).alias("flag_personal_inconsistente"),
    )
