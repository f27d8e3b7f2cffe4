"""Connected components of filing entities linked by shared location codes (ubigeos)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from erario.operators.components import connected_components
from erario.operators.joins import skewed_lookup_join
from erario.scratch import materialize
from erario.sources.raw import RawFolder


def group_entities(filings: DataFrame) -> DataFrame:
    """Return each entity with its component's minimum entity ID, entity count and ubigeo count.

    Entities sharing a ubigeo are linked to its minimum entity ID rather than pairwise, so even a
    heavily shared ubigeo adds only one edge per entity. Most share none and never enter the graph.
    """
    entity_ubigeos = materialize(
        filings.select("sec_ejec", "ubigeo").dropna().distinct()
    )
    ubigeo_stats = entity_ubigeos.groupBy("ubigeo").agg(
        F.min("sec_ejec").alias("first"), count("*").alias("n")
    )
    edges = skewed_lookup_join(
        entity_ubigeos, ubigeo_stats.filter("n > 1").drop("n"), ["ubigeo"]
    )
    roots = connected_components(edges, "sec_ejec", "first").toDF("sec_ejec", "root")

    # Count each ubigeo once by attributing it to the minimum entity ID that used it.
    is_min_entity = col("first").isNull() | (col("first") == col("sec_ejec"))
    entities = materialize(
        edges.groupBy("sec_ejec")
        .agg(count_if(is_min_entity).alias("places"))
        .join(roots, "sec_ejec", "left")
        .select("sec_ejec", coalesce("root", "sec_ejec").alias("group_id"), "places")
    )
    groups = entities.groupBy("group_id").agg(
        count("*").alias("n_entities"), F.sum("places").alias("n_places")
    )
    return skewed_lookup_join(
        entities, groups.filter("n_entities > 1"), ["group_id"]
    ).select(
        "sec_ejec",
        "group_id",
        coalesce("n_entities", lit(1)).alias("n_entities"),
        coalesce("n_places", "places").alias("n_places"),
    )


def linked_entity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group entities that are transitively linked by filing under the same ubigeo.

    A filing under a neighbour's code can displace that neighbour from ``tax_compliance``, and
    the neighbour may in turn have used a third code, so each group is best reviewed as a whole.
    """
    return group_entities(RawFolder(spark, data_dir).tax_filings())
