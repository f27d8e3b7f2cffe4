"""Reports that run each corpus operator over a folder of Parquet tables, one row per document.

The folder holds ``documents`` (``doc_id``, ``text``, ``source``) and, where needed, ``pages``,
``benchmark`` and ``labels``. Long outputs are reported as digests to make runs easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from erario.llm.curriculum import Curriculum, assign_schedules_round_robin
from erario.llm.decontamination import Decontamination
from erario.llm.documents import split_words
from erario.llm.jaccard import JaccardJoin
from erario.llm.license_templates import BASE_PHRASE_LABELS
from erario.llm.licenses import scan_licenses
from erario.llm.pii import RECOGNIZERS, find_pii
from erario.llm.quality import score_quality
from erario.llm.staging import materialize
from erario.llm.substring_dedup import remove_repeated_words
from erario.llm.suffix_dedup import remove_repeated_bytes
from erario.llm.toxicity import fit_toxicity
from erario.llm.warc import read_warc, resolve_revisits, write_warc
from erario.scratch import create_scratch_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag a deterministic 20% of document IDs, whose labels are held out for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count email addresses, IP addresses, card numbers and phone numbers, and list all PII spans.

    Spans are formatted as ``kind:start:end``; ``base_sha256`` hashes those of the four core kinds.
    """
    core_kinds = [recognizer.kind for recognizer in RECOGNIZERS if recognizer.core]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", find_pii("text").alias("found")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        sha2(format_spans(filter_by_kind(*core_kinds)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and report their payload and record metadata.

    ``refers_to`` is the page whose payload a revisit record shares. A corrupt record fails the job.
    """
    archive_dir = f"{create_scratch_folder(spark)}/archives"
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    payload_size = expr("IF(problem IS NULL, length(payload), raise_error(problem))")
    records = read_warc(spark, archive_dir).withColumn(
        "payload_bytes", payload_size.cast("long")
    )
    records = materialize(records.drop("archive", "url", "payload", "problem"))
    return resolve_revisits(records, "page_id", "payload_bytes").select(
        "page_id",
        coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its licences; ``score`` is the highest template coverage.

    The ``base`` columns, ``first_word`` and ``last_word`` use only ``BASE_PHRASE_LABELS`` matches.
    """

    def format_labels(findings: Column) -> Column:
        return array_join(sort_array(array_distinct(findings["label"])), ",")

    findings = col("scan.findings")
    base_findings = F.filter(
        findings, lambda finding: finding.label.isin(*BASE_PHRASE_LABELS.values())
    )
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", scan_licenses("text").alias("scan")).select(
        "doc_id",
        "scan.n_words",
        size(base_findings).cast("long").alias("n_base"),
        array_min(base_findings["start"]).alias("first_word"),
        array_max(base_findings["start"]).alias("last_word"),
        format_labels(base_findings).alias("base_labels"),
        format_labels(findings).alias("labels"),
        coalesce(array_max(findings["coverage"]), lit(0.0)).alias("score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents with ``quality`` >= 0.5 as ``kept``, unless too short or too repetitive."""
    scored_df, _ = score_quality(read_table(spark, data_dir, "documents"))
    fails_base_checks = expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return scored_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        fails_base_checks.alias("base_failed"),
        (~fails_base_checks & (col("quality") >= 0.5)).alias("kept"),
        "quality",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, and report per-document statistics."""
    deduplicated_df = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=50
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word sequences, and report per-document statistics."""
    deduplicated_df = remove_repeated_words(
        read_table(spark, data_dir, "documents"), min_words=20
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        _total_length("removed").alias("n_removed"),
        sha2(array_join(split_words("kept"), " "), 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with 4-word shingle Jaccard similarity >= 0.85."""
    jaccard_join = JaccardJoin(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )
    return jaccard_join.classes().select("doc_id", "n_shingles", "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the closest matching item."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    closest_cols = "closest.item_id", "closest.edit_rate"
    return (
        Decontamination(*tables)
        .report()
        .select("doc_id", "contaminated", "n_items", *closest_cols)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a curriculum of 1.5 times the corpus word count, and report words used per document."""
    docs = read_table(spark, data_dir, "documents")
    schedules = assign_schedules_round_robin(docs)
    return Curriculum(
        docs, schedules, budget=1.5, max_epochs=2, whole_documents=False
    ).usage()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity model trained without the ``held_out`` labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    scored_df = fit_toxicity(docs, train_labels).score(docs)
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def _total_length(spans_col: str) -> Column:
    zero = lit(0).cast("long")
    return aggregate(spans_col, zero, lambda total, span: total + span.end - span.start)
