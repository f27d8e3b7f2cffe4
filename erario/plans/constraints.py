"""Unique key, not-null and text width constraints for each table."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import count, lit

from erario.columns import (
    BILLED,
    COMPLIANCE,
    ENTITY_YEAR_KEY,
    GOVERNMENT_LEVEL,
    UBIGEO_YEAR_KEY,
    POTENTIAL,
    UBIGEO_PREFIX,
    REVENUE_AMOUNTS,
    REVENUE_WITHOUT_DEBT,
    TERRITORY_COLUMNS,
    get_instrument_columns,
)
from erario.functions.aggregates import total
from erario.functions.numbers import MONEY_TOTAL
from erario.operators.constraints import Constraints

KEYS = {
    "silver_revenue": (),
    "silver_property_tax": ENTITY_YEAR_KEY,
    "silver_survey": ("line_no",),
    "dim_geography": (UBIGEO_PREFIX,),
    "dim_funding_source": ("rubro_nombre",),
    "fiscal_autonomy": UBIGEO_YEAR_KEY,
    "territorial_distribution": (*TERRITORY_COLUMNS, GOVERNMENT_LEVEL, "ano"),
    "government_level_distribution": (GOVERNMENT_LEVEL, "ano"),
    "tax_compliance": UBIGEO_YEAR_KEY,
    "revenue_potential": UBIGEO_YEAR_KEY,
    "municipal_structure": UBIGEO_YEAR_KEY,
}

# The column summed as a control total to verify that a table was transferred completely.
CONTROL_COLUMNS = {
    "silver_revenue": "monto_recaudado",
    "silver_property_tax": BILLED,
    "silver_survey": "p19d_t",
    "fiscal_autonomy": REVENUE_WITHOUT_DEBT,
    "territorial_distribution": "monto_recaudado",
    "government_level_distribution": "monto_recaudado",
    "tax_compliance": BILLED,
    "municipal_structure": "personal_total",
}
# Loads copy stored rows, so they can also be reconciled on a column derived from doubles.
LOAD_CONTROL_COLUMNS = {**CONTROL_COLUMNS, "revenue_potential": POTENTIAL}

# Widths of the warehouse's text columns, in characters.
_REVENUE_WIDTHS = {
    "ubigeo": 6,
    "departamento_ejecutora_nombre": 50,
    "provincia_ejecutora_nombre": 50,
    "distrito_ejecutora_nombre": 50,
    "nivel_gobierno_nombre": 30,
    "rubro_nombre": 100,
}
_PROPERTY_TAX_WIDTHS = {
    "sec_ejec": 6,
    "ubigeo": 6,
    "departamento_nombre": 50,
    "provincia_nombre": 50,
    "distrito_nombre": 50,
    "municipalidad_nombre": 120,
    "clasificacion": 1,
}
_SURVEY_WIDTHS = {
    "ubigeo": 6,
    "departamento": 30,
    "provincia": 50,
    "distrito": 60,
    "tipomuni": 2,
    "p32": 2,
    "p17_8": 2,
}
_INSTRUMENT_WIDTH = 100
_ANALYTICAL_WIDTHS = {
    "ubigeo": 6,
    UBIGEO_PREFIX: 4,
    "nombre_departamento": 50,
    "nombre_provincia": 50,
    "macro_region": 20,
    GOVERNMENT_LEVEL: 30,
    "categoria": 30,
    "rubro_nombre": 100,
    "municipalidad_nombre": 120,
    "municipio_etiqueta": 180,
    "clasificacion": 1,
    "tipomuni": 2,
    "tiene_area_tributaria": 2,
    "tiene_catastro_digital": 2,
}
_WIDTH_OVERRIDES = {"territorial_distribution": {"macro_region": 30}}

# Nullable columns in the analytical tables: all ratios, plus fields that a source may omit.
_NULLABLE_COLUMNS = {
    "ratio_autonomia",
    COMPLIANCE,
    "p75_cumplimiento_grupo",
    "pct_personal_tributario",
    "pct_personal_nombrado",
    "pct_canon",
    "municipalidad_nombre",
    "municipio_etiqueta",
    "clasificacion",
    POTENTIAL,
    "tiene_area_tributaria",
    "tiene_catastro_digital",
    "personal_area_tributaria",
    "personal_total",
    "cantidad_instrumentos_gestion",
}


def control_figures(table: str) -> list[Column]:
    """Return aggregates for ``n_rows`` and ``control_total`` (null without a control column)."""
    column = CONTROL_COLUMNS.get(table)
    control_total = total(column) if column else lit(None).cast(MONEY_TOTAL)
    return [count("*").alias("n_rows"), control_total.alias("control_total")]


def publish_constraints(table: str, columns: Iterable[str]) -> Constraints:
    """Return the pre-publish constraints: a unique key and non-null keys, flags and amounts."""
    key = KEYS[table]
    required = [
        name for name in columns if key and name.startswith(("flag_", "mon_", "monto_"))
    ]
    return Constraints(key=key, not_null=(*key, *required))


def warehouse_constraints(table: str, columns: Sequence[str]) -> Constraints:
    """Return the stricter constraints for loading into a typed warehouse or database table."""
    if not table.startswith("silver_"):
        widths = _ANALYTICAL_WIDTHS | _WIDTH_OVERRIDES.get(table, {})
        return Constraints(
            key=KEYS[table],
            not_null=[name for name in columns if name not in _NULLABLE_COLUMNS],
            widths={name: widths[name] for name in columns if name in widths},
        )
    instrument_widths = dict.fromkeys(
        get_instrument_columns(columns), _INSTRUMENT_WIDTH
    )
    return {
        "silver_revenue": Constraints(
            not_null=("ubigeo", *REVENUE_AMOUNTS), widths=_REVENUE_WIDTHS
        ),
        "silver_property_tax": Constraints(
            key=ENTITY_YEAR_KEY, not_null=("ubigeo",), widths=_PROPERTY_TAX_WIDTHS
        ),
        "silver_survey": Constraints(
            key=UBIGEO_YEAR_KEY,
            not_null=("ubigeo",),
            widths={**_SURVEY_WIDTHS, **instrument_widths},
            seniority="line_no",
        ),
    }[table]
