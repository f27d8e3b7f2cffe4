"""``silver_revenue``: the typed ledger of regional and local revenue lines. No shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from erario import rules
from erario.columns import GOVERNMENT_LEVEL, REVENUE_AMOUNTS
from erario.functions.codes import build_ubigeo
from erario.functions.numbers import parse_money
from erario.operators.constraints import REJECTED_FOR
from erario.operators.reshape import with_pushdown_barrier

COLUMNS = (
    "ano_doc",
    "mes_doc",
    "ubigeo",
    "departamento_ejecutora_nombre",
    "provincia_ejecutora_nombre",
    "distrito_ejecutora_nombre",
    GOVERNMENT_LEVEL,
    "rubro_nombre",
    *REVENUE_AMOUNTS,
)

_UBIGEO_PART_COLUMNS = (
    "departamento_ejecutora",
    "provincia_ejecutora",
    "distrito_ejecutora",
)

# Raw columns required for cleaning.
RAW_COLUMNS = (
    "sec_ejec",
    *_UBIGEO_PART_COLUMNS,
    *(name for name in COLUMNS if name != "ubigeo"),
)

# Filters that a typed line must pass, in order.
CLEANING_STEPS = {
    "not_national": f"{GOVERNMENT_LEVEL} IS NULL OR {GOVERNMENT_LEVEL} != '{rules.NATIONAL_LEVEL}'",
    "readable_amounts": "is_readable",
    "not_all_zero": " OR ".join(f"NOT {name} <=> 0" for name in REVENUE_AMOUNTS),
}


def parse_revenue_lines(raw: DataFrame) -> DataFrame:
    """Add the ubigeo to each raw line and parse its amounts as money.

    If a non-null amount fails to parse, ``is_readable`` is false and the line's original amount
    strings are preserved in ``rejected_text``.
    """
    parsed = with_pushdown_barrier(
        raw, {f"_{name}": parse_money(name) for name in REVENUE_AMOUNTS}
    )
    is_parseable = expr(
        " AND ".join(
            f"({name} IS NULL OR _{name} IS NOT NULL)" for name in REVENUE_AMOUNTS
        )
    )
    derived_columns = {
        **{name: col(f"_{name}") for name in REVENUE_AMOUNTS},
        "ubigeo": build_ubigeo(*_UBIGEO_PART_COLUMNS),
        "is_readable": is_parseable,
        "rejected_text": when(~is_parseable, struct("sec_ejec", *REVENUE_AMOUNTS)),
    }
    return parsed.withColumns(derived_columns).drop(
        *(f"_{name}" for name in REVENUE_AMOUNTS)
    )


def apply_cleaning_steps(typed: DataFrame, *steps: str) -> DataFrame:
    """Keep the typed lines that pass the named cleaning steps."""
    return typed.filter(" AND ".join(f"({CLEANING_STEPS[step]})" for step in steps))


def validate_revenue_lines(typed: DataFrame) -> DataFrame:
    """Drop national and all-zero lines, and mark those with an unparseable amount as rejected."""
    return apply_cleaning_steps(typed, "not_national", "not_all_zero").selectExpr(
        *COLUMNS,
        f"IF(is_readable, NULL, 'unreadable_amount') AS {REJECTED_FOR}",
        "rejected_text",
    )


def clean_revenue(raw: DataFrame) -> DataFrame:
    """Parse the raw lines and keep those that pass all cleaning steps.

    Lines are not deduplicated: the ledger has no key, and identical lines are separate revenue.
    """
    return apply_cleaning_steps(parse_revenue_lines(raw), *CLEANING_STEPS).selectExpr(
        *COLUMNS
    )
