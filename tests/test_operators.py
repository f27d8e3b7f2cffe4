"""Test the generic operators against brute-force results, including large-input code paths."""

import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from erario.operators import panel
from erario.operators.comparison import compute_stratified_mean_difference
from erario.operators.components import connected_components
from erario.operators.constraints import (
    ConstraintError,
    Constraints,
    enforce_constraints,
    validate_rows,
)
from erario.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    HOT_KEY_SETTING,
    asof_forward_join,
    broadcast_if_small,
    skewed_lookup_join,
    sparse_lookup_join,
)
from erario.operators.quantiles import exact_quantiles
from erario.operators.ranking import with_dense_ids
from erario.operators.reshape import literal_table
from tests.support import assert_rows_equal, physical_plan, to_tuples

QUANTILES = {"least": 0.0, "median": 0.5, "p75": 0.75, "p90": 0.9, "most": 1.0}


@pytest.mark.parametrize("max_values", [10**6, 2_000, 20])
def test_quantiles_are_exact_regardless_of_pass_count(spark, max_values):
    rng = np.random.default_rng(3)
    groups = {
        "smooth": rng.normal(size=30_000),
        "one value holds most": np.where(
            rng.random(20_000) < 0.7, 0, rng.random(20_000)
        ),
        "two values": np.repeat([1.0, 2.0], 5_000),
        "nearly equal": 1 + rng.integers(0, 9_000, 9_000) * 1e-15,
        "long tail": rng.pareto(0.2, 8_001),
        "single": np.array([4.0]),
        None: np.array([-1.0, 3.0]),
    }
    records = [
        (name, value) for name, values in groups.items() for value in values.tolist()
    ]
    df = literal_table(
        spark, [*records, ("smooth", None), ("nulls", None)], "g string, x double"
    )
    actual = exact_quantiles(
        df.repartition(5), ["g"], "x", QUANTILES, max_values=max_values
    )
    actual = {name: values for name, *values in to_tuples(actual)}
    assert actual.pop("nulls") == [None] * len(QUANTILES)
    for name, values in groups.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, list(QUANTILES.values())), 1e-12, 0
        )


def test_quantiles_are_exact_when_merging_many_sketches_of_sorted_rows(spark):
    df = spark.range(2_000_001, numPartitions=150).selectExpr(
        "0 AS g", "double(id) AS x"
    )
    assert_rows_equal(
        to_tuples(exact_quantiles(df, ["g"], "x", QUANTILES, max_values=100)),
        [(0, *(quantile * 2_000_000 for quantile in QUANTILES.values()))],
    )


def find_connected_components(edges) -> list[tuple[int, int]]:
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]


def test_connected_components_handles_chains_hubs_and_random_edges(spark):
    rng = random.Random(5)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(range(200), range(1, 201)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2999, leaf) for leaf in range(2000, 2500)),
        *((rng.randrange(4000, 4300), rng.randrange(4000, 4300)) for _ in range(200)),
        (5000, 5000),
    ]
    edges_df = literal_table(spark, [*edges, (7, None)], "a int, b int")
    result_df = connected_components(edges_df, "a", "b")
    assert_rows_equal(to_tuples(result_df), find_connected_components(edges))


def test_asof_join_matches_nearest_forward_row_within_tolerance(spark):
    rng = random.Random(7)
    history = {(rng.randrange(8), rng.randrange(20)) for _ in range(40)}
    rows = [(key, year) for key in [*range(9), None] for year in range(20)]
    result_df = asof_forward_join(
        literal_table(spark, rows, "k int, year int"),
        literal_table(spark, history, "k int, since int"),
        by=["k"],
        period="year",
        history_period="since",
        tolerance=3,
    )
    expected = [
        (
            key,
            year,
            next((y for y in range(year, year + 4) if (key, y) in history), None),
        )
        for key, year in rows
    ]
    assert_rows_equal(to_tuples(result_df), expected)


def test_dense_ids_are_contiguous_across_skewed_and_empty_partitions(spark):
    df = (
        spark.range(1000, numPartitions=9)
        .filter("id < 300 OR id % 97 = 0")
        .select(lit("x"))
    )
    assert sorted(to_tuples(with_dense_ids(df, "n"), "n")) == [
        (n + 1,) for n in range(df.count())
    ]


def test_lookup_is_broadcast_only_below_size_limit(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df, lookup_df = spark.range(10), spark.range(1000)
    assert "BroadcastHashJoin" in physical_plan(
        df.join(broadcast_if_small(lookup_df), "id")
    )
    configure(BROADCAST_LIMIT_SETTING, 1000)
    assert "Broadcast" not in physical_plan(
        df.join(broadcast_if_small(lookup_df), "id")
    )


def test_skewed_join_balances_partitions_when_lookup_is_too_large_to_broadcast(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure(BROADCAST_LIMIT_SETTING, 1000)
    configure(HOT_KEY_SETTING, 50)
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 900 END AS k"
    df = spark.range(9000, numPartitions=60).selectExpr("id", key_expr)
    lookup_df = spark.range(600).selectExpr("id AS k", "-id AS v")
    joined_df = skewed_lookup_join(df, lookup_df, ["k"])
    assert_rows_equal(
        to_tuples(joined_df), to_tuples(df.join(lookup_df, "k", "left"), "id", "k", "v")
    )
    rows_per_partition = Counter(to_tuples(joined_df.select(spark_partition_id())))
    assert max(rows_per_partition.values()) < 9000 / 5


def test_validation_reports_every_violated_constraint(spark):
    records = [(1, "a", "ññ"), (2, "a", "too long"), (3, None, None), (4, None, "b")]
    df = literal_table(spark, records, "line int, k string, text string")
    constraints = Constraints(
        key=["k"], not_null=["k"], widths={"text": 2}, seniority="line"
    )
    assert_rows_equal(
        to_tuples(validate_rows(df, constraints), "line", "rejected_for"),
        [(1, None), (2, "width:text,key:k"), (3, "not_null:k"), (4, "not_null:k")],
    )
    with pytest.raises(ConstraintError, match="key:k"):
        enforce_constraints(df.filter("k IS NOT NULL"), Constraints(key=["k"]), "table")
    assert enforce_constraints(df, Constraints(key=["line"]), "table") == 4


def test_simpsons_paradox_is_flagged(spark):
    records = [("big", True, 0.9)] + [("big", False, 0.8)] * 5
    records += [("small", True, 0.2)] * 5 + [
        ("small", False, 0.1),
        ("small", None, 9.0),
    ]
    df = literal_table(spark, records, "size string, exposed boolean, y double")
    result_df = compute_stratified_mean_difference(
        df, "size", col("exposed"), "y", ("yes", "no")
    )
    assert dict(to_tuples(result_df, "size", "reverses")) == {
        "(all)": False,
        "big": True,
        "small": True,
    }


def test_abrupt_changes_are_not_detected_across_missing_or_zero_years(spark):
    series = {"gap": {1: 1, 3: 99}, "zero": {1: 1, 2: 0, 3: 99}, "edge": {1: 1, 2: 10}}
    series["fall"] = {1: 11, 2: 1}
    records = [
        (k, year, Decimal(x))
        for k, values in series.items()
        for year, x in values.items()
    ]
    df = literal_table(spark, records, "k string, year int, x decimal(18,2)")
    assert to_tuples(
        panel.find_abrupt_changes(df, ["k"], "year", "x", 10), "k", "difference"
    ) == [("fall", -10)]


def test_spans_are_split_at_missing_periods(spark):
    records = [
        ("e", year, value) for year, value in [(1, "A"), (2, "A"), (4, "A"), (5, "B")]
    ]
    spans_df = panel.spans(
        literal_table(spark, records, "e string, y int, v string"), "e", "y", "v"
    )
    assert_rows_equal(
        to_tuples(spans_df),
        [
            ("e", 1, 2, "A", None, False),
            ("e", 4, 4, "A", "A", False),
            ("e", 5, 5, "B", "A", True),
        ],
    )


def test_sparse_lookup_join_does_not_shuffle_unmatched_rows(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(2000, numPartitions=1).selectExpr(
        "nullif(id % 1000, 0) AS k", "id"
    )
    lookup_rows = [(None, "none"), (7, "one"), (7, "two"), (8, None), (5000, "unused")]
    joined_df = sparse_lookup_join(
        df, literal_table(spark, lookup_rows, "k bigint, v string"), ["k"]
    )
    actual = to_tuples(joined_df.withColumn("task", spark_partition_id()))
    expected = [
        (*row, value)
        for row in to_tuples(df)
        for value in [v for k, v in lookup_rows if k == row[0]] or [None]
    ]
    assert_rows_equal([row[:3] for row in actual], expected)
    assert (
        len({partition_id for k, *_, partition_id in actual if k not in (None, 7, 8)})
        == 1
    )
