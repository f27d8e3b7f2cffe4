"""``silver_survey``: selected, typed columns of the yearly municipal survey. No shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from erario.columns import SURVEY_COUNTS
from erario.functions.numbers import ratio, whole_number
from erario.sources import schemas


def permanent_staff() -> Column:
    """Sum the female and male permanent staff counts."""
    return col("p19d_nm").cast("bigint") + col("p19d_nh")


def with_typed_counts(responses: DataFrame) -> DataFrame:
    """Parse headcounts as integers (null if unparseable) and add the share of permanent staff."""
    typed = responses.withColumns({name: whole_number(name) for name in SURVEY_COUNTS})
    return typed.withColumn("pct_personal_nombrado", ratio(permanent_staff(), "p19d_t"))


def clean_survey(responses: DataFrame) -> DataFrame:
    """Select and cast the location, staff, tax-office and instrument columns of each response.

    Instrument columns are matched by prefix. Answers mix codes with free text, so they are kept
    as unmodified strings.
    """
    actual_types = dict(responses.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in schemas.survey_returns(actual_types)
    }
    select_exprs = (
        f"`{name}`" if actual_types.get(name) == dtype else f"cast(`{name}` AS {dtype})"
        for name, dtype in expected_types.items()
    )
    return with_typed_counts(responses.selectExpr(*select_exprs))
