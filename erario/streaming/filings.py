"""Streaming job for incoming property-tax filings."""

from pyspark.sql import DataFrame

from erario.columns import ENTITY_YEAR_KEY
from erario.plans import property_tax
from erario.sources import schemas
from erario.sources.store import TableStore
from erario.streaming.feed import Feed


def stream_tax_restatements(
    source: Feed, forms_df: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Upsert each entity's resolved tax values into ``resolved_tax`` as filings arrive.

    The state holds the top-ranked candidate for each value, so arrival order does not matter: a
    late filing from an older reporting round only fills in values that no newer one has reported.
    """
    filings_df = property_tax.annual_filings(source.rows(schemas.TAX_FILINGS), forms_df)
    candidates_df = property_tax.select_top_candidates(filings_df, ["ubigeo"])
    resolved_df = property_tax.with_plausibility_flags(
        property_tax.resolve_candidates(candidates_df)
    )
    return source.upsert(
        TableStore(source.spark, output_dir),
        "resolved_tax",
        resolved_df,
        ENTITY_YEAR_KEY,
    )
