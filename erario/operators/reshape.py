"""Reshaping operators: unions, unpivots, cubes and rollups."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from erario.functions.labels import ALL_LABEL


def literal_table(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of rules or parameters whose size is known to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*records)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table(dict(zip(struct_type.names, columns))), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames like ``union_all``, prepending each one's mapping key as ``label_col``."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def fan_out(
    df: DataFrame,
    id_cols: Sequence[Column | str],
    projections: Iterable[Mapping[str, object]],
) -> DataFrame:
    """Emit one row per input row and projection, unpivoting several value columns at once.

    Each projection must map the same output names to columns or literal values.
    """
    structs = [
        struct(*(lit(value).alias(name) for name, value in projection.items()))
        for projection in projections
    ]
    return df.select(*id_cols, inline(array(*structs)))


def summarise_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    label_col: str,
    **aggregates: str,
) -> DataFrame:
    """Apply the SQL ``aggregates`` to each column, returning one row per group and column.

    ``{0}`` in an aggregate is a placeholder for the column, whose name is output in ``label_col``.
    The input is scanned once and aggregated before unpivoting.
    """
    fields = ", ".join(f"{sql} AS {name}" for name, sql in aggregates.items())
    agg_exprs = (
        expr(f"struct({fields.format(f'`{name}`')}) AS `{name}`") for name in columns
    )
    unpivoted_df = (
        df.groupBy(*group_cols)
        .agg(*agg_exprs)
        .unpivot(list(group_cols), None, label_col, "summary")
    )
    return unpivoted_df.select(*group_cols, label_col, "summary.*")


def with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns through a generator so downstream filters do not recompute them.

    Predicate pushdown inlines a projected expression into a filter once per reference. A
    generator blocks this for its output columns, while filters on the other columns are still
    pushed down to the scan.
    """
    return fan_out(df, ["*"], [columns])


def with_totals(df: DataFrame, *dimensions: str) -> DataFrame:
    """Replicate each row with ``(all)`` in every combination of the given string columns.

    Grouping the result gives a cube with labelled totals, and also works for multi-pass
    aggregations.
    """
    for name in dimensions:
        df = df.withColumn(name, explode(array_distinct(array(name, lit(ALL_LABEL)))))
    return df


def with_subtotals(df: DataFrame, *hierarchy: str) -> DataFrame:
    """Replicate each row at every rollup level of the given string columns, coarsest first."""
    levels = [
        {
            name: col(name) if index < depth else ALL_LABEL
            for index, name in enumerate(hierarchy)
        }
        for depth in range(len(hierarchy) + 1)
    ]
    return fan_out(df, [name for name in df.columns if name not in hierarchy], levels)
