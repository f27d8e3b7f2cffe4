"""Schemas of the raw tables. Codes and amounts are kept as strings, exactly as published."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from erario import columns
from erario.functions.numbers import required_whole_number, whole_number


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


def _integer_fields(*names: str, nullable: bool = True) -> list[StructField]:
    return [StructField(name, IntegerType(), nullable) for name in names]


# A row's position in its source file, used as a tiebreaker. Values may not be consecutive.
_LINE_NO_FIELD = StructField("line_no", LongType(), False)
_FORM_KEY_FIELDS = [
    *_integer_fields(*columns.REPORTING_PERIOD_KEY),
    StructField("formulario_id", LongType()),
]

REVENUE_LINES = StructType(
    [
        *_string_fields("sec_ejec", "ejecutora_nombre"),
        *_integer_fields("ano_doc", "mes_doc", nullable=False),
        *_string_fields("nivel_gobierno_nombre"),
        *_string_fields("departamento_ejecutora", "departamento_ejecutora_nombre"),
        *_string_fields("provincia_ejecutora", "provincia_ejecutora_nombre"),
        *_string_fields("distrito_ejecutora", "distrito_ejecutora_nombre"),
        *_string_fields(
            "rubro_nombre", "especifica", "especifica_nombre", *columns.REVENUE_AMOUNTS
        ),
    ]
)

TAX_FILINGS = StructType(
    [
        _LINE_NO_FIELD,
        *_string_fields("sec_ejec", "ubigeo", *columns.TAX_NAMES),
        *_FORM_KEY_FIELDS,
        *_integer_fields("ano_estadistica", "mes_estadistica"),
        *_string_fields(*columns.TAX_AMOUNTS, *columns.TAX_COUNTS),
    ]
)

TAX_FORMS = StructType([_LINE_NO_FIELD, *_FORM_KEY_FIELDS, *_string_fields("titulo")])

ENTITY_CLASSES = StructType(
    [
        _LINE_NO_FIELD,
        *_string_fields("sec_ejec"),
        *_integer_fields("ano_aplicacion"),
        *_string_fields("clasificacion"),
        *_integer_fields("tipo_meta"),
    ]
)

# One row per landed file, with ``file_no`` giving the order of arrival.
LANDED_FILES = StructType(
    [
        StructField("file_no", LongType(), False),
        StructField("file_name", StringType(), False),
        StructField("content", BinaryType(), False),
    ]
)


def survey_returns(available_columns: Iterable[str]) -> StructType:
    """Build the schema for the survey columns in use, including available instrument columns."""
    return StructType(
        [
            _LINE_NO_FIELD,
            *_integer_fields("ano", nullable=False),
            *_string_fields(*columns.SURVEY_LOCATION_COLUMNS, *columns.STAFF_COUNTS),
            *_string_fields(*columns.get_instrument_columns(available_columns)),
            *_string_fields("p32", *columns.TAX_STAFF_COUNTS, "p17_8"),
        ]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select string columns by name and cast them to a schema of string and integer fields.

    An unparseable integer becomes null, or fails the job if its field is not nullable.
    """
    source_dtypes = dict(df.dtypes)

    def cast_field(field: StructField) -> Column | str:
        dtype = field.dataType.simpleString()
        if source_dtypes[field.name] == dtype:
            return f"`{field.name}`"
        parse_fn = whole_number if field.nullable else required_whole_number
        return parse_fn(field.name, dtype).alias(field.name)

    return df.select(*map(cast_field, schema))
