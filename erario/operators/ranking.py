"""Top-k selection and sequential row IDs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from erario.operators.joins import broadcast_if_small
from erario.scratch import materialize_as_table


def top_k(
    df: DataFrame, k: int, order_cols: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows per group by ``order_cols``, with a 1-based ``position``.

    Spark pushes row-number limits of up to 1,000 below the shuffle, so each task shuffles at
    most ``k`` rows per group regardless of group size.
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order_cols))
    return df.withColumn("position", position).filter(col("position") <= k)


def with_dense_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Prepend ``id_col`` with consecutive IDs starting at 1, without shuffling the rows.

    Rows are numbered within each partition, then shifted by a per-partition offset. They are
    written out first so that the IDs stay stable across task retries.
    """
    indexed_df = materialize_as_table(
        df.withColumns(
            {"_run": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partitions_df = indexed_df.groupBy("_run").agg(
        count("*").alias("size"), F.max("_row").alias("last")
    )
    cumulative_count = F.sum("size").over(Window.orderBy("_run"))
    offsets_df = partitions_df.select(
        "_run", (cumulative_count - col("last")).alias("_shift")
    )
    return indexed_df.join(broadcast_if_small(offsets_df), "_run").select(
        (col("_row") + col("_shift")).alias(id_col), *df.columns
    )
