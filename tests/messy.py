"""Generate raw tables from low-cardinality values to force key collisions and data quality issues.

All names, codes and corrupted values are synthetic test data.
"""

import csv
import io
import random
import zipfile
from collections.abc import Mapping, Sequence

from erario import rules
from erario.columns import (
    INSTRUMENT_QUESTIONS,
    REVENUE_AMOUNTS,
    SURVEY_COUNTS,
    TAX_AMOUNTS,
    TAX_COUNTS,
    TAX_NAMES,
)

_PLACES = [
    f"{prefix}0{n}"
    for prefix in ("0101", "0201", "0701", "1501", "1505")
    for n in range(6)
]
_EDGE_CASE_PLACES = [
    None,
    "",
    "15",
    "10101",
    "0101011",
    "01010A",
    "070201",
    "990101",
    "150101 ",
]
_ENTITIES = [f"3000{n:02d}" for n in range(len(_PLACES))]
_EDGE_CASE_NAMES = [None, "", "Álamo", "alamo", "ALAMO ", "N" * 130]
_EDGE_CASE_AMOUNTS = [
    None,
    "0.00",
    "-0.004",
    "0.005",
    " 7 ",
    "+.5",
    "5.",
    "1.5E+3",
    "2e-2",
    "-90000",
]
_UNPARSEABLE_AMOUNTS = [
    "",
    " ",
    "N/D",
    "NaN",
    "inf",
    "1,200",
    "1.2.3",
    "\t5",
    "٣",
    "1e17",
    "5d",
    "-",
]


def csv_bytes(
    rows: Sequence[Mapping], header: Sequence[str], separator: str = ",", **dialect
) -> bytes:
    """Serialize rows in the published CSV format: upper-case headers, with ``ano`` as ``Año``."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, delimiter=separator, **dialect)
    writer.writerow("Año" if name == "ano" else name.upper() for name in header)
    writer.writerows([row.get(name) for name in header] for row in rows)
    return buffer.getvalue().encode("utf-8-sig" if separator == ";" else "utf-8")


def zip_bytes(members: Mapping[str, bytes]) -> bytes:
    """Build a ZIP archive from the given members, preserving their order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_landed_file_rows(*contents: bytes) -> list[dict]:
    """Build one landing table row per file, numbered in arrival order."""
    return [
        {"file_no": file_no, "file_name": f"file{file_no}", "content": content}
        for file_no, content in enumerate(contents, start=1)
    ]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all seven raw tables, keyed by table name."""
    generator = _MessyDataGenerator(seed)
    lines = [generator.line() for _ in range(1500)]
    filings = [generator.filing() for _ in range(900)]
    survey_returns = [generator.answers() for _ in range(220)]
    return {
        "revenue_lines": lines
        + lines[:40]
        + [{**row, "sec_ejec": None} for row in lines[30:50]],
        "tax_filings": filings + filings[:30],
        "tax_forms": [generator.form() for _ in range(40)],
        "entity_classes": [generator.assignment() for _ in range(150)],
        "survey_returns": survey_returns + survey_returns[:10],
        "revenue_files": make_landed_file_rows(
            *(generator.extract() for _ in range(6)), b"", b"\xff\xfe"
        ),
        "survey_archives": make_landed_file_rows(
            *(generator.archive() for _ in range(4)), b"no archive"
        ),
    }


class _MessyDataGenerator(random.Random):
    def mostly(
        self,
        common_values: Sequence,
        edge_cases: Sequence = (None,),
        edge_case_rate: float = 0.1,
    ):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else common_values
        )

    def amount(self, max_amount: int) -> str | None:
        common_values = [
            "0",
            str(self.randint(1, max_amount)),
            f"{self.uniform(0, max_amount):.3f}",
        ]
        return self.mostly(
            [self.mostly(common_values, _EDGE_CASE_AMOUNTS)], _UNPARSEABLE_AMOUNTS, 0.03
        )

    def entity_and_place(self) -> tuple[str | None, str | None]:
        index = self.randrange(len(_PLACES))
        entity_id = self.mostly([_ENTITIES[index]], [None, "3000000", "010100"], 0.05)
        return entity_id, self.mostly(
            [_PLACES[index]], [*_EDGE_CASE_PLACES, _PLACES[index - 1]], 0.06
        )

    def form_key(self) -> dict:
        return {
            "ano_aplicacion": self.mostly([2023, 2024, 2025, 2026]),
            "periodo": self.mostly([1, 2]),
            "formulario_id": self.mostly([1, 2]),
        }

    def line(self) -> dict:
        entity_id, ubigeo = self.entity_and_place()
        source = self.choice(list(rules.FUNDING_SOURCES))
        source_variants = [f"{source}  ", f" {source}", source.lower(), None]
        levels = [
            rules.NATIONAL_LEVEL,
            rules.REGIONAL_LEVEL,
            f"{rules.LOCAL_LEVEL} ",
            None,
        ]
        return {
            "sec_ejec": entity_id,
            "ano_doc": self.mostly(rules.YEARS, [2019, 2026], 0.03),
            "mes_doc": self.randint(1, 3),
            "nivel_gobierno_nombre": self.mostly([rules.LOCAL_LEVEL], levels, 0.3),
            "departamento_ejecutora": ubigeo and ubigeo[:2],
            "provincia_ejecutora": ubigeo and ubigeo[2:4],
            "distrito_ejecutora": ubigeo and ubigeo[4:],
            "departamento_ejecutora_nombre": self.mostly(
                [f"D{ubigeo}"[:3]], _EDGE_CASE_NAMES
            ),
            "provincia_ejecutora_nombre": self.mostly(
                ["ALAMO", "PINO"], _EDGE_CASE_NAMES
            ),
            "distrito_ejecutora_nombre": self.mostly(["ROBLE"], _EDGE_CASE_NAMES),
            "rubro_nombre": self.mostly([source], source_variants),
            "especifica": self.mostly(["1", "2"]),
            "especifica_nombre": self.choice(["TASA", 'A "B", C', "D\nE\r\nF", "G\\"]),
            **{name: self.amount(9_000) for name in REVENUE_AMOUNTS},
        }

    def filing(self) -> dict:
        entity_id, ubigeo = self.entity_and_place()
        return {
            "sec_ejec": entity_id,
            "ubigeo": ubigeo,
            **{
                name: self.mostly(["ALAMO", "PINO"], _EDGE_CASE_NAMES, 0.3)
                for name in TAX_NAMES
            },
            **self.form_key(),
            "ano_estadistica": self.mostly(rules.YEARS, [2021, 2026, None]),
            "mes_estadistica": self.mostly([13], [1, 2, 0, 14, None], 0.5),
            **{name: self.amount(20_000) for name in TAX_AMOUNTS},
            "mon_emisionpredial_afecto": self.mostly(
                [self.amount(60_000)], ["9000000"], 0.04
            ),
            "mon_emisionpredial_exon": self.choice(["0", "1188552", "1188.55"]),
            "mon_recaudactual_ordin": self.mostly([self.amount(20_000)], ["0"], 0.4),
            "mon_recaudactual_coac": self.mostly(["0"], [self.amount(2_000)], 0.2),
            **{
                name: self.mostly(["0"], ["12", "2.5", None], 0.02)
                for name in TAX_COUNTS
            },
        }

    def form(self) -> dict:
        return {
            **self.form_key(),
            "titulo": self.mostly(["PREDIAL", "Emisión de arbitrios"]),
        }

    def assignment(self) -> dict:
        return {
            "sec_ejec": self.mostly(_ENTITIES),
            "ano_aplicacion": self.mostly(range(2020, 2029)),
            "clasificacion": self.mostly("ABG", [None, "e", "SC"], 0.2),
            "tipo_meta": self.mostly([1, 2]),
        }

    def answers(self) -> dict:
        edge_case_counts = [
            None,
            "3.0",
            " 4",
            "1e1",
            "2.5",
            "NS",
            "-1",
            "3000000000",
            "700",
        ]
        edge_case_answers = [None, "", " 1", "1 ", "1.0", "SI"]
        return {
            "ano": self.mostly(rules.YEARS, [2021], 0.03),
            "ubigeo": self.entity_and_place()[1],
            "departamento": self.mostly(["ALAMO"], _EDGE_CASE_NAMES),
            "tipomuni": self.mostly("12"),
            **{
                name: self.mostly("0123456789", edge_case_counts)
                for name in SURVEY_COUNTS
            },
            **{
                name: self.mostly("12", edge_case_answers)
                for name in (*INSTRUMENT_QUESTIONS, "p32")
            },
            "p23_2": self.mostly("12", ["x;y\nz" * 30]),
            "p17_8": self.mostly("08", edge_case_answers),
        }

    def table(self, rows: list[dict], separator: str) -> bytes:
        header = self.sample([*rows[0], "extra"], len(rows[0]))
        content = csv_bytes(
            rows, header, separator, lineterminator=self.choice(["\n", "\r\n"])
        )
        return content + f"too{separator}short\n".encode()

    def extract(self) -> bytes:
        edge_case_months = [None, "2.0", "2.5", "13"]
        rows = [
            {**self.line(), "mes_doc": self.mostly("123", edge_case_months)}
            for _ in range(60)
        ]
        return self.table(rows, ",")

    def archive(self) -> bytes:
        def make_survey_csv() -> bytes:
            years = [self.mostly(["2022", "2020"], ["x"]) for _ in range(15)]
            rows = [{**self.answers(), "ano": year} for year in years]
            return self.table(rows, ";")

        return zip_bytes(
            {
                "notes.txt": b"note",
                "b/z.csv": make_survey_csv(),
                "a/y.CSV": make_survey_csv(),
            }
        )
