"""Mix data sources according to weights that change during training.

A source's schedule is a piecewise linear function, given as weights at evenly spaced knots from
the start of training (0) to the end (1). Its integral is the source's overall weight, which sets
its target word count. The normalized cumulative area is the fraction of that target due by a given
position. Each document is assigned the position at which its middle word is due, so sorting by
position interleaves the sources according to their schedules.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    explode,
    expr,
    first,
    forall,
    greatest,
    least,
    lit,
    pmod,
    raise_error,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from erario.llm.documents import TEXT_KEY, with_text_key, split_words
from erario.llm.staging import materialize
from erario.operators.joins import lookup_join, skewed_lookup_join
from erario.operators.ranking import with_dense_ids

_DOCUMENT_KEY = [*TEXT_KEY, "source"]

# Assigned round-robin: a high decreasing weight, a constant weight and a low increasing weight.
# Their overall weights are 5, 2 and 1.
DEFAULT_SCHEDULES = ((7.5, 5.0, 2.5), (2.0,), (0.5, 1.0, 1.5))


class Curriculum:
    """A training order for ``docs``, given ``schedules`` with ``source`` and a ``weights`` array.

    A total of ``budget`` times the corpus word count is allocated to sources by overall weight.
    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed.
    Each source is sampled in a seeded random order, repeating for more epochs if needed. With
    ``whole_documents``, sampling stops at the document boundary nearest the target; otherwise the
    last sample is truncated to the remaining word count.

    Words are split on ASCII whitespace. Null or empty texts have no words and are never sampled,
    and a text of any length is one document. A null source is treated like any other, and sources
    without a schedule are not sampled. Rows with the same id, text and source are deduplicated;
    the id may be null. Position ties are broken by id. Other columns are ignored, empty input
    gives empty output, and results are deterministic.
    """

    def __init__(
        self,
        docs: DataFrame,
        schedules: DataFrame,
        budget: float = 1.0,
        max_epochs: float = 2.0,
        whole_documents: bool = True,
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
        source_col: str = "source",
    ):
        if budget < 0 or max_epochs <= 0:
            raise ValueError(
                "budget must not be negative, and max_epochs must be positive"
            )
        extra_cols = docs[source_col].alias("source"), struct("*").alias("row")
        self._documents = with_text_key(docs, id_col, text_col, *extra_cols)
        size = F.size(split_words("text")).cast("long").alias("size")
        self._sizes = materialize(
            self._documents.select("doc_id", *_DOCUMENT_KEY, size).distinct()
        )
        self.sources = _with_targets(
            _compute_source_totals(self._sizes, schedules), budget, max_epochs
        )

        doc_offsets = _with_offsets(self._sizes.filter("size > 0"), self.sources, seed)
        samples = _draws(doc_offsets, math.ceil(max_epochs), whole_documents)
        self._draws = with_dense_ids(
            materialize(samples).orderBy("position", *_DOCUMENT_KEY, "epoch"), "step"
        )

    def draws(self) -> DataFrame:
        """Return the sampling plan.

        Columns: ``step`` (1-based), ``position``, ``doc_id``, ``source``, ``epoch`` and ``words``.
        """
        return self._draws.select(
            "step", "position", "doc_id", "source", "epoch", "words"
        )

    def usage(self) -> DataFrame:
        """Return each document's size, source size and target, and words sampled (``taken``)."""
        doc_usage = self._draws.groupBy(*_DOCUMENT_KEY).agg(
            F.sum("words").alias("taken"), F.min("step").alias("first_step")
        )
        sources = self.sources.select("source", "source_size", "target")
        return skewed_lookup_join(
            lookup_join(self._sizes, doc_usage, _DOCUMENT_KEY), sources, ["source"]
        ).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
            "first_step",
        )

    def stream(self) -> DataFrame:
        """Return sampled input rows in training order; plan columns replace same-named columns."""
        rows = self._documents.select(*_DOCUMENT_KEY, "row")
        samples = lookup_join(self._draws, rows, _DOCUMENT_KEY, "inner")
        plan_cols = ["step", "position", "epoch", "words"]
        input_cols = [
            name
            for name in rows.schema["row"].dataType.names
            if name.lower() not in plan_cols
        ]
        return (
            samples.repartitionByRange("step")
            .dropDuplicates(["step"])
            .sortWithinPartitions("step")
            .select(*(col("row")[name].alias(name) for name in input_cols), *plan_cols)
        )


def assign_schedules_round_robin(
    docs: DataFrame,
    schedules: Sequence[Sequence[float]] = DEFAULT_SCHEDULES,
    source_col: str = "source",
) -> DataFrame:
    """Assign schedules to sources round-robin, in code point order with nulls last."""
    sources = materialize(docs.select(docs[source_col].alias("source")).distinct())
    numbered = with_dense_ids(sources.orderBy(asc_nulls_last("source")), "number")
    choices = array(
        *(lit([float(weight) for weight in weights]) for weights in schedules)
    )
    schedule_idx = ((col("number") - 1) % len(schedules)).cast("int")
    return numbered.select("source", choices[schedule_idx].alias("weights"))


def _compute_source_totals(sizes: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return each source's document count, size, schedule, cumulative ``areas`` and ``weight``."""
    schedule = first(col("weights").cast("array<double>"))
    is_valid = (
        (count("*") == 1) & (F.size(schedule) > 0) & forall(schedule, lambda w: w >= 0)
    )
    error = raise_error("A source needs one schedule, of weights that are not negative")
    validated = schedules.groupBy("source").agg(
        when(is_valid, schedule).otherwise(error).alias("weights")
    )
    totals = sizes.groupBy("source").agg(
        count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    weights = coalesce("weights", lit([0.0]))
    knots = when(F.size(weights) > 1, weights).otherwise(concat(weights, weights))
    areas_sql = """aggregate(
        sequence(1, size(weights) - 1),
        array(0d),
        (areas, at) -> array_append(areas, areas[at - 1] + (weights[at - 1] + weights[at]) / 2)
    )"""
    return materialize(
        lookup_join(totals, validated, ["source"])
        .withColumn("weights", knots)
        .withColumn("areas", expr(areas_sql))
        .withColumn("weight", element_at("areas", -1) / (F.size("weights") - 1))
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` word counts by water-filling, redistributing the excess of capped sources."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (level * weight >= cap)
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(level * weight, cap))
        level = max(level, (budget * total_words - capped_words) / uncapped_weight)
        prev_num_capped = num_capped


def _with_offsets(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Add the source columns and each document's word ``offset`` within its source.

    To avoid skew, the prefix sum for a source of n documents is computed within sqrt(n) random
    buckets and then across them, so no window partition has more than about sqrt(n) rows.
    """
    sort_hash = xxhash64(lit(seed), *TEXT_KEY)
    bucket = pmod(sort_hash, ceil(sqrt("documents")))
    bucketed = skewed_lookup_join(sizes, sources, ["source"]).withColumn(
        "bucket", bucket
    )

    def sum_preceding(window: WindowSpec) -> Column:
        return F.sum("size").over(window) - col("size")

    bucket_sizes = bucketed.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
    bucket_offset = sum_preceding(Window.partitionBy("source").orderBy("bucket")).alias(
        "ahead"
    )
    local_offset = sum_preceding(
        Window.partitionBy("source", "bucket").orderBy(sort_hash, *TEXT_KEY)
    )
    joined = lookup_join(
        bucketed,
        bucket_sizes.select("source", "bucket", bucket_offset),
        ["source", "bucket"],
    )
    return joined.withColumn("offset", col("ahead") + local_offset)


def _draws(doc_offsets: DataFrame, epochs: int, whole_documents: bool) -> DataFrame:
    candidates = doc_offsets.withColumn(
        "epoch", explode(sequence(lit(0), lit(epochs - 1)))
    )
    size, target = col("size"), col("target")
    start_offset = col("epoch") * col("source_size") + col("offset")
    if whole_documents:
        words = when(start_offset + size / 2 < target, size)
    else:
        words = least(size, F.round(target).cast("long") - start_offset)
    samples = candidates.withColumn("words", words).filter("words > 0")
    demand = element_at("areas", -1) * (start_offset + col("words") / 2) / target
    return _with_position(samples.withColumn("demand", demand)).select(
        "doc_id", *_DOCUMENT_KEY, "epoch", "words", "position"
    )


def _with_position(samples: DataFrame) -> DataFrame:
    """Add ``position`` by inverting the cumulative area: find the segment, solve its quadratic."""
    areas = col("areas")
    weights = col("weights")
    demand = col("demand")
    num_segments = F.size(weights) - 1
    knots_reached = F.size(
        F.filter(F.slice(areas, 1, num_segments), lambda area: area <= demand)
    )
    knot = col("knot")
    height = weights[knot]
    slope = weights[knot + 1] - weights[knot]
    area = demand - areas[knot]
    sqrt_discriminant = sqrt(greatest(height * height + 2 * slope * area, lit(0)))
    fraction = coalesce(try_divide(2 * area, height + sqrt_discriminant), lit(0))
    return samples.withColumn("knot", knots_reached - 1).withColumn(
        "position", (knot + fraction) / num_segments
    )
