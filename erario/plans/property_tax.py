"""``silver_property_tax``: restated filings resolved into one row per entity and year.

A year is restated in later reporting periods and split across several forms, each of which
leaves the others' amounts at 0. Summing would double-count, so the latest value is selected per
column. Fee forms share the tax forms' columns but are sometimes the only source of a value, so
the form title is used only as a tiebreaker and never to exclude a filing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, min_by

from erario import rules
from erario.columns import (
    BILLED,
    COLLECTED_COMPONENTS,
    COMPLIANCE,
    ENTITY_YEAR_KEY,
    FORM_KEY,
    REPORTING_PERIOD_KEY,
    TAX_AMOUNTS,
    TAX_NAMES,
)
from erario.functions.aggregates import row_sum
from erario.functions.flags import exceeds, is_implausibly_small, contains_keyword
from erario.functions.numbers import parse_money, ratio
from erario.operators.dedup import first_per_key
from erario.operators.joins import asof_forward_join, lookup_join
from erario.operators.restatement import (
    claimed_amount,
    latest_non_null,
    latest_non_zero,
)

IDENTITY_COLUMNS = ("ubigeo", *TAX_NAMES)

# Filters that select the in-scope annual filings, in order.
SCOPE_FILTERS = {
    "annual_total": f"mes_estadistica = {rules.ANNUAL_TOTAL_MONTH}",
    "year_in_scope": f"ano_estadistica BETWEEN {min(rules.YEARS)} AND {max(rules.YEARS)}",
    "has_entity": "sec_ejec IS NOT NULL",
}

# Filing precedence: latest reporting period, then tax forms (for amounts), then file order.
IDENTITY_RANK = (*REPORTING_PERIOD_KEY, "line_no")
AMOUNT_RANK = (*REPORTING_PERIOD_KEY, "is_tax_form", "line_no")


def deduplicate_form_titles(forms: DataFrame) -> DataFrame:
    """Keep the first title in the catalogue for each reporting period and form."""
    return forms.groupBy(*FORM_KEY).agg(min_by("titulo", "line_no").alias("titulo"))


def with_typed_amounts(filings: DataFrame) -> DataFrame:
    """Parse the nine amount columns as money; unparseable values become null."""
    return filings.withColumns({name: parse_money(name) for name in TAX_AMOUNTS})


def annual_filings(filings: DataFrame, forms: DataFrame) -> DataFrame:
    """Return the in-scope annual totals with typed amounts. Supports streaming ``filings``.

    ``is_tax_form`` is true unless the form's catalogue title contains the fee keyword.
    """
    in_scope = filings.filter(" AND ".join(SCOPE_FILTERS.values()))
    form_types = deduplicate_form_titles(forms).select(
        *FORM_KEY, contains_keyword("titulo", rules.FEE_KEYWORD).alias("fee")
    )
    flagged = lookup_join(in_scope, form_types, FORM_KEY).withColumn(
        "is_tax_form", expr("fee IS NOT TRUE")
    )
    return with_typed_amounts(flagged.drop("fee"))


def select_top_candidates(
    filings: DataFrame, identity_columns: Sequence[str] = IDENTITY_COLUMNS
) -> DataFrame:
    """Select the top-ranked candidate for each identity and amount column, per entity and year."""
    return filings.groupBy(*ENTITY_YEAR_KEY).agg(
        *(latest_non_null(name, IDENTITY_RANK) for name in identity_columns),
        *(latest_non_zero(name, AMOUNT_RANK) for name in TAX_AMOUNTS),
    )


def resolve_candidates(candidates: DataFrame) -> DataFrame:
    """Replace candidate structs with their values and add the compliance ratio."""
    identity_exprs = {
        name: col(f"{name}.value")
        for name in IDENTITY_COLUMNS
        if name in candidates.columns
    }
    amount_exprs = {name: claimed_amount(name) for name in TAX_AMOUNTS}
    resolved = candidates.withColumns({**identity_exprs, **amount_exprs})
    return resolved.withColumn(COMPLIANCE, ratio(row_sum(COLLECTED_COMPONENTS), BILLED))


def with_plausibility_flags(resolved: DataFrame) -> DataFrame:
    """Flag implausibly high compliance and implausibly low billed amounts."""
    return resolved.withColumns(
        {
            "flag_cumplimiento_atipico": exceeds(
                COMPLIANCE, rules.MAX_PLAUSIBLE_COMPLIANCE
            ),
            "flag_emision_sospechosa": is_implausibly_small(
                BILLED, rules.MIN_PLAUSIBLE_BILLING
            ),
        }
    )


def get_yearly_classes(classes: DataFrame) -> DataFrame:
    """Return the class from the first row per entity and year, omitting the year if it is null."""
    with_keys = classes.filter("sec_ejec IS NOT NULL AND ano_aplicacion IS NOT NULL")
    deduplicated = first_per_key(with_keys, ["sec_ejec", "ano_aplicacion"], "line_no")
    return deduplicated.filter("clasificacion IS NOT NULL").selectExpr(
        "sec_ejec", "clasificacion", "tipo_meta", "ano_aplicacion AS ano_clasificacion"
    )


def resolve_property_tax(candidates: DataFrame, classes: DataFrame) -> DataFrame:
    """Resolve, flag and classify ``select_top_candidates`` output, one row per entity and year."""
    in_year_range = col("ano_aplicacion").between(
        min(rules.YEARS), max(rules.YEARS) + rules.CLASS_LOOKAHEAD_YEARS
    )
    classified = asof_forward_join(
        with_plausibility_flags(resolve_candidates(candidates)),
        get_yearly_classes(classes.filter(in_year_range)),
        by=["sec_ejec"],
        period="ano_estadistica",
        history_period="ano_clasificacion",
        tolerance=rules.CLASS_LOOKAHEAD_YEARS,
    )
    return classified.selectExpr("ano_estadistica", "* EXCEPT (ano_estadistica)")
