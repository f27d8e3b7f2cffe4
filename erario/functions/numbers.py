"""Numeric string parsing and safe division.

A valid number has an optional sign, ASCII digits with an optional decimal point, and an optional
exponent, and may be surrounded by spaces. Spark's casts are more permissive (non-ASCII digits,
tabs, ``NaN``), so input is validated with a regex first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    raise_error,
    try_divide,
    when,
)

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"

_DIGITS = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_ZERO_PATTERN = r"(?:0++\.?0*+|\.0++)(?:[eE][+-]?[0-9]++)?"


def _anchor_number_pattern(pattern: str) -> str:
    """Return ``pattern`` as an anchored SQL regex literal, allowing a sign and outer spaces."""
    return rf"r'^ *+[+-]?+(?:{pattern}) *+\z'"


# Exponents over four digits are not cast: rescaling 1e-99999999 to cents would stall a task for
# minutes. Such values either overflow or round to zero.
_CASTABLE_PATTERN = _anchor_number_pattern(r"[0-9.]++(?:[eE][+-]?0*[0-9]{1,4})?+")
_ZERO_OR_UNDERFLOW_PATTERN = _anchor_number_pattern(
    rf"{_ZERO_PATTERN}|{_DIGITS}[eE]-0*+[0-9]{{5,}}"
)

# Plain integers are recognised by regex alone, while scientific notation has to be evaluated.
# A 64-bit integer has at most 19 significant digits, excluding leading and trailing zeros.
_INTEGER_PATTERN = _anchor_number_pattern(r"[0-9]++(?:\.0*+)?+")
_SCIENTIFIC_PATTERN = _anchor_number_pattern(
    rf"(?=[0.]*+(?:\.?[0-9]){{0,19}}+[0.]*+[eE]){_DIGITS}[eE][+-]?[0-9]++"
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def parse_money(name: str) -> Column:
    """Parse a string column as ``MONEY``, rounding half away from zero to cents.

    Returns null on invalid input or overflow. Most source amounts are a literal ``0``, so a fast
    path skips the regex and the cast for them.
    """
    return expr(f"""coalesce(CASE WHEN `{name}` = '0' THEN 0
                          WHEN `{name}` RLIKE {_CASTABLE_PATTERN} THEN try_cast(`{name}` AS {MONEY}) END,
                     IF(`{name}` RLIKE {_ZERO_OR_UNDERFLOW_PATTERN}, 0, NULL))""")


def to_cents(name: str) -> Column:
    """Convert a money column to integer cents, which are faster to sum than a wide decimal."""
    return expr(f"IF(`{name}` = 0, 0, cast(`{name}` * 100 AS bigint))")


def from_cents(value: Column | str, dtype: str = MONEY) -> Column:
    """Convert integer cents to a decimal amount."""
    return (as_column(value) * expr("0.01BD")).cast(dtype)


def round_to_money(value: Column) -> Column:
    """Round a double to ``MONEY``, via six decimals so floating-point error cannot shift a cent."""
    return value.cast("decimal(28,6)").cast(MONEY)


def whole_number(name: str, dtype: str = "int") -> Column:
    """Parse a string column as an integer (``3.0`` is 3); null if non-integer or out of range."""
    # A value of at least 1 with 19 digits has at most 18 decimal places, so this cast is lossless.
    decimal_expr = f"try_cast(`{name}` AS decimal(38,18))"
    return expr(f"""CASE WHEN `{name}` RLIKE {_INTEGER_PATTERN}
                 THEN try_cast(substring_index(`{name}`, '.', 1) AS {dtype})
                 WHEN `{name}` RLIKE {_anchor_number_pattern(_ZERO_PATTERN)} THEN 0
                 WHEN `{name}` RLIKE {_SCIENTIFIC_PATTERN}
                      AND abs(try_cast(`{name}` AS double)) BETWEEN 1 AND 1e19 AND {decimal_expr} % 1 = 0
                 THEN try_cast({decimal_expr} AS {dtype}) END""")


def required_whole_number(name: str, dtype: str = "int") -> Column:
    """Like ``whole_number``, but fail the job on a null or unparseable value."""
    error_message = format_string(f"{name} must be a whole number, found %s", col(name))
    return coalesce(whole_number(name, dtype), raise_error(error_message).cast(dtype))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0 or either operand is null."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def ratio_if_positive_denominator(
    numerator: Column | str, denominator: Column | str
) -> Column:
    """Like ``ratio``, but return null unless the denominator is positive."""
    return when(as_column(denominator) > 0, ratio(numerator, denominator))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values in a double column with null."""
    return when(F.abs(value) < float("inf"), as_column(value))
