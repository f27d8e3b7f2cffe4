"""Column expressions for location codes and funding sources.

A location code (``ubigeo``) is a string: two characters each for department, province and district.
"""

import re
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    length,
    lit,
    rtrim,
    substring,
    try_element_at,
    when,
)

from erario import rules
from erario.functions.numbers import as_column


def build_ubigeo(department: str, province: str, district: str) -> Column:
    """Concatenate the three codes as is; the result is null if any input is null."""
    return concat(department, province, district)


def province_prefix(code: Column | str = "ubigeo") -> Column:
    """Extract the department and province prefix of a location code."""
    return substring(code, 1, 4)


def has_invalid_length(code: Column | str = "ubigeo") -> Column:
    """Return true if the location code is null or not six characters long."""
    return ~length(code).eqNullSafe(6)


def has_invalid_format(code: Column | str = "ubigeo") -> Column:
    """Return true if the location code is null or not six ASCII digits."""
    return ~as_column(code).rlike(r"^[0-9]{6}\z").eqNullSafe(True)


def classify_by_prefix(
    code: Column | str, prefixes: Mapping[str, Sequence[str]]
) -> Column:
    """Return the first label with a prefix that matches ``code``, or null if none matches."""
    patterns = {
        label: "|".join(map(re.escape, values)) for label, values in prefixes.items()
    }
    return coalesce(
        *(
            when(as_column(code).rlike(f"^({regex})"), label)
            for label, regex in patterns.items()
        )
    )


def normalize_funding_source(name: Column | str = "rubro_nombre") -> Column:
    """Trim trailing space padding from a funding source name; matching is otherwise exact."""
    return rtrim(name)


def classify_funding_source(
    name: Column | str = "rubro_nombre",
    sources: Mapping[str, str] = rules.FUNDING_SOURCES,
) -> Column:
    """Return the category of a funding source, or null if the source is unknown."""
    categories = create_map(*map(lit, chain.from_iterable(sources.items())))
    return try_element_at(categories, normalize_funding_source(name))
