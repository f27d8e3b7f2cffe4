"""Data quality flags. A flag marks a suspect value without changing it, and is never null."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from erario.functions.numbers import as_column


def flag(condition: Column) -> Column:
    """Return ``condition`` with null coalesced to false."""
    return coalesce(condition, lit(False))


def exceeds(value: Column | str, threshold: Column | float) -> Column:
    """Flag values strictly greater than ``threshold``."""
    return flag(as_column(value) > threshold)


def is_implausibly_small(amount: Column | str, threshold: float) -> Column:
    """Flag positive amounts below ``threshold``, which may have been reported in thousands."""
    return flag((as_column(amount) > 0) & (as_column(amount) < threshold))


def is_uncollected(billed: Column | str, collected: Column | str) -> Column:
    """Flag rows with a positive billed amount and a collected amount of exactly zero."""
    return flag((as_column(billed) > 0) & (as_column(collected) == 0))


def contains_keyword(text: Column | str, keyword: str) -> Column:
    """Flag text that contains ``keyword``, ignoring case."""
    return flag(as_column(text).rlike(f"(?iu){re.escape(keyword)}"))
