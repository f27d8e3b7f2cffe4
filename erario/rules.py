"""Business rules: the codes, groupings and thresholds that every result depends on."""

# Years covered by the property tax analysis.
YEARS = (2022, 2023, 2024, 2025)

# Government levels as they appear in the ledger.
NATIONAL_LEVEL = "GOBIERNO NACIONAL"
REGIONAL_LEVEL = "GOBIERNOS REGIONALES"
LOCAL_LEVEL = "GOBIERNOS LOCALES"

# Funding categories. Canon is the transfer tied to natural resources.
OWN = "RECURSOS_PROPIOS"
TRANSFER = "TRANSFERENCIA"
CANON = "CANON"
DEBT = "DEUDA"

# The funding source that property tax is booked under.
MUNICIPAL_TAXES = "IMPUESTOS MUNICIPALES"

# Maps each ledger funding source to its category. Used to seed a store's rule table.
FUNDING_SOURCES = {
    "RECURSOS DIRECTAMENTE RECAUDADOS": OWN,
    MUNICIPAL_TAXES: OWN,
    "FONDO DE COMPENSACION MUNICIPAL": TRANSFER,
    "FONDO DE COMPENSACION REGIONAL - FONCOR": TRANSFER,
    "DONACIONES Y TRANSFERENCIAS": TRANSFER,
    "CANON Y SOBRECANON, REGALIAS, RENTA DE ADUANAS Y PARTICIPACIONES": CANON,
    "RECURSOS POR OPERACIONES OFICIALES DE CREDITO": DEBT,
}

# Fiscal autonomy is own-source revenue divided by total revenue excluding debt.
AUTONOMY_NUMERATOR = (OWN,)
AUTONOMY_DENOMINATOR = (OWN, TRANSFER, CANON)

# Proposed rules for renamed and new sources: (name, category, in numerator, in denominator).
PROPOSED_FUNDING_RULES = (
    ("Impuestos municipales", OWN, True, True),
    ("FONDO DE CAMINOS Y MUELLES", TRANSFER, False, False),
    ("FONDO DE COMPENSACIÓN MUNICIPAL", TRANSFER, False, True),
)

# Ubigeo prefixes of each macro-region; the first match takes precedence.
MACRO_REGIONS = {
    "Lima Metropolitana": ("1501", "0701"),
    "Lima Provincias": ("15",),
    "Norte": ("02", "06", "13", "14", "20", "24"),
    "Centro": ("09", "10", "11", "12", "19"),
    "Sur": ("03", "04", "05", "08", "18", "21", "23"),
    "Oriente": ("01", "16", "17", "22", "25"),
}

# Tax filings store the annual total as month 13.
ANNUAL_TOTAL_MONTH = 13

# Forms with this keyword in the title cover municipal fees rather than property tax.
FEE_KEYWORD = "ARBITRIO"

# Municipality classes, ordered roughly from large and urban to small and rural.
CLASSES = tuple("ABCDEFG")

# A missing class is backfilled from the next assignment within this many years.
CLASS_LOOKAHEAD_YEARS = 2

# Quality flag thresholds. The spike multiple is relative to the municipality's median billing.
MAX_PLAUSIBLE_COMPLIANCE = 2.0
MIN_PLAUSIBLE_BILLING = 10_000
BILLING_SPIKE_MULTIPLE = 20

# Quantile of peer group compliance used as a municipality's benchmark.
PEER_QUANTILE = 0.75

# Response codes for the annual survey. The cadastre question uses different codes.
YES, NO = "1", "2"
CADASTRE_YES, CADASTRE_NO = "8", "0"

# Management instrument questions: the first applies only to provincial municipalities and is
# excluded from the count; responses to the second have leading spaces.
PROVINCIAL_INSTRUMENT = "p23_4"
PADDED_INSTRUMENT = "p23_14"
