"""The cleaned ledger in additive form, from which the revenue aggregates are built.

Every measure is an integer number of lines or cents, so the same aggregations work on individual
lines and on the pre-aggregated ledger. A job that needs several of them pre-aggregates once to
avoid rescanning the lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from erario import rules
from erario.columns import GOVERNMENT_LEVEL, REVENUE_AMOUNTS, REVENUE_WITHOUT_DEBT
from erario.functions.aggregates import total
from erario.functions.numbers import MONEY_TOTAL, to_cents, from_cents
from erario.plans.dimensions import with_funding_rule

# The column that holds the collected revenue of each funding category.
CATEGORY_AMOUNTS = {
    rules.OWN: "monto_recursos_propios",
    rules.TRANSFER: "monto_transferencias",
    rules.CANON: "monto_canon",
    rules.DEBT: "monto_deuda",
}

# Maps each amount in the autonomy formula to the funding rule predicate that selects its lines.
AUTONOMY_AMOUNTS = {
    **{
        name: f"categoria = '{category}'" for category, name in CATEGORY_AMOUNTS.items()
    },
    CATEGORY_AMOUNTS[rules.OWN]: "es_numerador_autonomia",
    REVENUE_WITHOUT_DEBT: "entra_en_denominador",
}

_GRAIN = (
    "ubigeo",
    "ano",
    GOVERNMENT_LEVEL,
    "nombre_departamento",
    "nombre_provincia",
    "known_source",
)


def build_additive_ledger(
    silver_revenue: DataFrame, dim_funding_source: DataFrame
) -> DataFrame:
    """Convert each cleaned line to cents and derive its autonomy amounts from its funding rule."""
    lines = with_funding_rule(silver_revenue, dim_funding_source)
    return lines.withColumns(
        {name: to_cents(name) for name in REVENUE_AMOUNTS}
    ).selectExpr(
        "ubigeo",
        "ano_doc AS ano",
        "mes_doc AS mes",
        GOVERNMENT_LEVEL,
        "departamento_ejecutora_nombre AS nombre_departamento",
        "provincia_ejecutora_nombre AS nombre_provincia",
        "rubro_nombre",
        "entra_en_denominador",
        "categoria IS NOT NULL AS known_source",
        "1L AS n_lines",
        *REVENUE_AMOUNTS,
        *(
            f"IF({predicate}, monto_recaudado, 0) AS {name}"
            for name, predicate in AUTONOMY_AMOUNTS.items()
        ),
    )


def sums(*measures: str) -> list[Column]:
    """Return sum aggregates for ``n_lines`` and the given measures, keeping their additive form."""
    return [expr(f"sum({name}) AS {name}") for name in ("n_lines", *measures)]


def aggregate_ledger(ledger: DataFrame) -> DataFrame:
    """Aggregate across months and funding sources to about one row per ubigeo, level and year."""
    return ledger.groupBy(*_GRAIN).agg(*sums(*REVENUE_AMOUNTS, *AUTONOMY_AMOUNTS))


def is_local() -> Column:
    """Match rows at the local (municipal) government level."""
    return col(GOVERNMENT_LEVEL) == rules.LOCAL_LEVEL


def summarise_excluded_lines(ledger: DataFrame, reason: Column) -> DataFrame:
    """Sum line counts and collected revenue by non-null ``reason`` and year."""
    collected = from_cents("monto_recaudado", MONEY_TOTAL)
    return (
        ledger.withColumns({"reason": reason, "collected": collected})
        .filter(col("reason").isNotNull())
        .groupBy("reason", "ano")
        .agg(*sums(), total("collected").alias("collected"))
    )
