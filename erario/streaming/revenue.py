"""Streaming jobs for incoming revenue lines, reusing the batch jobs' transformations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from erario.columns import UBIGEO_YEAR_KEY
from erario.functions.codes import classify_funding_source, has_invalid_format
from erario.plans import revenue
from erario.plans.autonomy import compute_autonomy
from erario.plans.dimensions import build_dim_funding_source
from erario.plans.ledger import build_additive_ledger
from erario.sources import schemas
from erario.sources.store import TableStore
from erario.streaming.feed import Feed

_MONTH_KEY = ("ano_doc", "mes_doc")


def stream_silver_revenue(source: Feed, output_dir: str | None = None) -> DataFrame:
    """Clean incoming revenue lines and append them to ``silver_revenue`` exactly once.

    Identical lines are legitimate revenue, so replays cannot be deduplicated by content; Spark's
    file sink logs its committed batches instead. Lines with an unparseable amount go to the
    quarantine table.
    """
    validated_df = revenue.validate_revenue_lines(
        revenue.parse_revenue_lines(source.rows(schemas.REVENUE_LINES))
    )
    return source.append(
        TableStore(source.spark, output_dir), "silver_revenue", validated_df, "ano_doc"
    )


def stream_fiscal_autonomy(source: Feed, output_dir: str | None = None) -> DataFrame:
    """Keep ``fiscal_autonomy`` up to date as revenue lines arrive.

    Running totals are kept in streaming state, and each micro-batch writes only the updated rows.
    Lines are classified using the store's funding rules as of the start of the stream.
    """
    store = TableStore(source.spark, output_dir)
    rules_table = "dim_funding_source"
    funding_rules_df = (
        store.read(rules_table)
        if rules_table in store
        else build_dim_funding_source(source.spark)
    )
    lines_df = revenue.clean_revenue(source.rows(schemas.REVENUE_LINES))
    autonomy_df = compute_autonomy(build_additive_ledger(lines_df, funding_rules_df))
    return source.upsert(store, "fiscal_autonomy", autonomy_df, UBIGEO_YEAR_KEY)


def compute_monthly_quality(raw_df: DataFrame) -> DataFrame:
    """Count raw lines and each type of defect per ledger month, across all government levels."""
    defect_conditions = {
        "n_bad_code": has_invalid_format(),
        "n_unreadable": ~col("is_readable"),
        "n_all_zero": ~expr(revenue.CLEANING_STEPS["not_all_zero"]),
        "n_negative": col("monto_recaudado") < 0,
        "n_unknown_source": classify_funding_source().isNull(),
    }
    by_month = revenue.parse_revenue_lines(raw_df).groupBy(*_MONTH_KEY)
    return by_month.agg(
        count("*").alias("n_lines"),
        *(
            count_if(condition).alias(name)
            for name, condition in defect_conditions.items()
        ),
    )


def stream_revenue_quality(source: Feed, output_dir: str | None = None) -> DataFrame:
    """Upsert data quality counts for incoming lines into ``revenue_quality`` each micro-batch."""
    counts_df = compute_monthly_quality(source.rows(schemas.REVENUE_LINES))
    return source.upsert(
        TableStore(source.spark, output_dir), "revenue_quality", counts_df, _MONTH_KEY
    )
