"""Column names and column groups shared across tables. Names follow the published datasets."""

from collections.abc import Iterable

# Initial budget, modified budget and collected revenue.
REVENUE_AMOUNTS = ("monto_pia", "monto_pim", "monto_recaudado")
REVENUE_WITHOUT_DEBT = "monto_total_sin_deuda"
GOVERNMENT_LEVEL = "nivel_gobierno_nombre"

UBIGEO_PREFIX = "prefijo_ubigeo"
TERRITORY_COLUMNS = ("macro_region", "nombre_departamento")

# Billed, exempt and tax base amounts, followed by current-year collections, arrears collected and
# outstanding balances, each split into ordinary and enforced collection.
TAX_AMOUNTS = (
    "mon_emisionpredial_afecto",
    "mon_emisionpredial_exon",
    "mon_baseimponible_afecto",
    "mon_recaudactual_ordin",
    "mon_recaudactual_coac",
    "mon_recaudanter_ordi",
    "mon_recaudanter_coac",
    "mon_saldopredial_ord",
    "mon_saldopredial_coac",
)
TAX_COUNTS = ("num_contripredio", "num_prediototal")
TAX_NAMES = (
    "departamento_nombre",
    "provincia_nombre",
    "distrito_nombre",
    "municipalidad_nombre",
)

BILLED = "mon_emisionpredial_afecto"
COLLECTED_COMPONENTS = ("mon_recaudactual_ordin", "mon_recaudactual_coac")
ARREARS_COMPONENTS = ("mon_recaudanter_ordi", "mon_recaudanter_coac")
BALANCE_COMPONENTS = ("mon_saldopredial_ord", "mon_saldopredial_coac")
COLLECTED = "mon_recaudactual_total"
COMPLIANCE = "cumplimiento_meta_predial"
POTENTIAL = "potencial_no_aprovechado"

ENTITY_YEAR_KEY = ("sec_ejec", "ano_estadistica")
UBIGEO_YEAR_KEY = ("ubigeo", "ano")
REPORTING_PERIOD_KEY = ("ano_aplicacion", "periodo")
FORM_KEY = (*REPORTING_PERIOD_KEY, "formulario_id")

SURVEY_LOCATION_COLUMNS = (
    "ubigeo",
    "departamento",
    "provincia",
    "distrito",
    "tipomuni",
)

# Staff total columns and their component counts.
_STAFF_BY_CONTRACT = tuple(
    f"p19d_{group}" for group in ("nm", "nh", "cm", "ch", "lm", "lh", "vm", "vh")
)
_STAFF_BY_JOB = tuple(f"p19_{job}_t" for job in range(1, 7))
_TAX_STAFF_BY_SEX = ("p32_1_m", "p32_1_h")
STAFF_BREAKDOWNS = {
    "by_contract": ("p19d_t", _STAFF_BY_CONTRACT),
    "by_job": ("p19d_t", _STAFF_BY_JOB),
    "tax_staff_by_sex": ("p32_1_t", _TAX_STAFF_BY_SEX),
}
STAFF_COUNTS = ("p19d_t", *_STAFF_BY_CONTRACT, *_STAFF_BY_JOB)
TAX_STAFF_COUNTS = ("p32_1_t", *_TAX_STAFF_BY_SEX)
SURVEY_COUNTS = (*STAFF_COUNTS, *TAX_STAFF_COUNTS)

# All management-instrument columns share this prefix; sixteen are yes/no questions.
INSTRUMENT_PREFIX = "p23"
INSTRUMENT_QUESTIONS = tuple(f"{INSTRUMENT_PREFIX}_{number}" for number in range(1, 17))


def get_instrument_columns(columns: Iterable[str]) -> list[str]:
    """Return the management-instrument columns in ``columns``, sorted by name."""
    return sorted(name for name in columns if name.startswith(INSTRUMENT_PREFIX))
