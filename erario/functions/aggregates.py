"""Aggregates that follow the accounting convention: nulls are ignored and an empty sum is 0."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, expr, lit, when

from erario.functions.numbers import MONEY, MONEY_TOTAL, as_column, ratio


def total(name: str, dtype: str = MONEY_TOTAL) -> Column:
    """Return the exact sum of a column over a group."""
    return expr(f"cast(coalesce(sum(`{name}`), 0) AS {dtype})")


def sum_if(condition: Column, value: Column | str, dtype: str = MONEY_TOTAL) -> Column:
    """Return the exact sum of ``value`` over the rows in a group that match ``condition``."""
    return coalesce(F.sum(when(condition, as_column(value))), lit(0)).cast(dtype)


def cents_total(name: str) -> Column:
    """Sum a column of cents over a group and convert it to ``MONEY``, keeping the column name."""
    return expr(f"cast(coalesce(sum(`{name}`), 0) * 0.01BD AS {MONEY}) AS `{name}`")


def ratio_of_sums(
    numerator: str, denominator: str, condition: Column | None = None
) -> Column:
    """Divide the summed numerator by the summed denominator, giving a size-weighted ratio."""
    if condition is None:
        return ratio(total(numerator), total(denominator))
    return ratio(sum_if(condition, numerator), sum_if(condition, denominator))


def share_of_rows(condition: Column) -> Column:
    """Return the fraction of rows in a group that match ``condition``, treating null as false."""
    return ratio(count_if(condition), count("*"))


def row_sum(columns: Iterable[Column | str]) -> Column:
    """Sum columns row-wise; the result is null if any input is null."""
    return reduce(operator.add, map(as_column, columns))
