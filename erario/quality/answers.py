"""Audits of the municipal survey: answer codes, staff breakdowns and schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    count,
    count_if,
    lit,
    size,
    split,
    trim,
    when,
)

from erario import rules
from erario.columns import INSTRUMENT_QUESTIONS, STAFF_BREAKDOWNS
from erario.functions.aggregates import row_sum, sum_if
from erario.functions.labels import fill_null_label
from erario.operators.dedup import count_row_occurrences
from erario.operators.reshape import fan_out
from erario.plans.tables import Tables
from erario.sources import schemas
from erario.sources.raw import RawFolder


def audit_survey_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the answers to yes/no questions by year and municipality type.

    Exposes unexpected or space-padded codes, and questions that a municipality type is never asked.
    """
    responses = RawFolder(spark, data_dir).survey_returns()
    questions = [*INSTRUMENT_QUESTIONS, "p32", "p17_8"]
    answers = responses.unpivot(
        ["ano", fill_null_label("tipomuni")], questions, "question", "written"
    )

    answer = trim("written")
    is_cadastre = col("question") == "p17_8"
    is_yes = answer == when(is_cadastre, rules.CADASTRE_YES).otherwise(rules.YES)
    is_no = answer == when(is_cadastre, rules.CADASTRE_NO).otherwise(rules.NO)
    conditions = {
        "n_yes": is_yes,
        "n_no": is_no,
        "n_blank": answer.isNull() | (answer == ""),
        "n_other": ~is_yes & ~is_no & (answer != ""),
        "n_padded": (is_yes | is_no) & (answer != col("written")),
    }
    return (
        count_row_occurrences(answers)
        .groupBy("ano", "tipomuni", "question")
        .agg(
            *(
                sum_if(condition, "copies", "bigint").alias(name)
                for name, condition in conditions.items()
            )
        )
    )


def audit_staff_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staff counts by contract, job and sex against the reported totals, per year.

    Staff shares depend on those totals. A response with a missing count cannot be checked.
    """
    differences = (
        {
            "breakdown": name,
            "excess": row_sum(col(column).cast("bigint") for column in component_cols)
            - col(total_col),
        }
        for name, (total_col, component_cols) in STAFF_BREAKDOWNS.items()
    )
    excess = col("excess")
    return (
        fan_out(Tables(spark, data_dir).silver_survey, ["ano"], differences)
        .groupBy("breakdown", "ano")
        .agg(
            count("*").alias("n_returns"),
            count(excess).alias("n_checked"),
            count_if(excess < 0).alias("n_short"),
            count_if(excess > 0).alias("n_over"),
            F.max(F.abs(excess)).alias("largest_difference"),
        )
    )


def audit_archive_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the schemas of the landed survey archives and the expected columns each lacks.

    A correction replaces an entire response, so a column missing from its file erases stored answers.
    """
    raw = RawFolder(spark, data_dir)
    expected_cols = sorted(
        set(schemas.survey_returns(raw.survey_returns().columns).names) - {"line_no"}
    )
    missing_cols = array_except(split(lit(",".join(expected_cols)), ","), "header")
    return (
        raw.delivery("survey_archives")
        .texts.headers()
        .groupBy(
            size("header").alias("n_columns"),
            array_join(missing_cols, ",").alias("missing_columns"),
        )
        .agg(
            count("*").alias("n_tables"),
            F.min("file_no").alias("first_file_no"),
            F.max("file_no").alias("last_file_no"),
        )
    )
