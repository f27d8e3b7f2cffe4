"""Display labels for key columns in reports."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit

ALL_LABEL = "(all)"
NULL_LABEL = "(none)"


def fill_null_label(name: str) -> Column:
    """Replace nulls in a string column with ``(none)``, keeping the column name."""
    return coalesce(name, lit(NULL_LABEL)).alias(name)


def period(year: str = "ano") -> Column:
    """Cast the year to a string column named ``period``, so it can also hold ``(all)``."""
    return col(year).cast("string").alias("period")


def qualified_name(name: str, qualifier: str) -> Column:
    """Return ``NAME (QUALIFIER)``, omitting a null qualifier; a null name returns null."""
    return coalesce(concat(name, lit(" ("), qualifier, lit(")")), name)
