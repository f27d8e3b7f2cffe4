"""Reference SQL definitions of each result, in the DuckDB dialect.

The queries in each package's ``sql`` directory favour clarity over speed and share no code with
the Spark plans that are tested against them. They reference raw tables and each other by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def definitions() -> dict[str, str]:
    """Return the SQL text of every definition, keyed by result name."""
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def build_standalone_sql(name: str) -> str:
    """Build one query that computes a result from the raw tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{definitions()[cte]})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", definitions()[name])
    derived = (source for source in sources if source in definitions())
    dependencies = [dep for source in derived for dep in _resolve_dependencies(source)]
    return list(dict.fromkeys([*dependencies, name]))
