"""Build a training stream from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` also contains the ``labels`` and ``benchmark`` tables. All stages pass through extra
columns regardless of name, never truncate text, and return empty output for empty input.

Usage: ``spark-submit corpus_pipeline.py <input directory> <new output directory>``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from erario.llm.curriculum import Curriculum, assign_schedules_round_robin
from erario.llm.decontamination import Decontamination
from erario.llm.jaccard import JaccardJoin
from erario.llm.pii import redact_pii
from erario.llm.queries import is_held_out, read_table
from erario.llm.staging import StagedTable
from erario.llm.toxicity import fit_toxicity
from erario.session import create_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher.

    The score depends only on the text, so duplicate rows get the same result and nulls in other
    columns have no effect. Null or empty text scores the same as text with no toxic features.
    """
    model = fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    scored = model.score(docs.select("text", struct("*").alias("row")))
    return scored.filter("score < 0.5").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Clusters use Jaccard similarity over 5-word shingles with a threshold of 0.8. Null ids sort
    last, and rows with the same id and text are deduplicated. Documents with null text or no words
    never match and are kept.
    """
    return JaccardJoin(docs, shingle_words=5, threshold=0.8).representatives()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Matching uses only the text, so duplicate rows get the same result. Null or empty text is kept.
    """
    return Decontamination(docs, read_table(spark, sf_dir, "benchmark")).clean()


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` if the column exists.

    No rows are dropped. Null text remains null and has a null length.
    """
    redacted = docs.withColumn("text", redact_pii("text"))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 1.5 times the corpus word count in training order, using each document at most twice.

    Sources are assigned weights 5, 2 and 1 round-robin, with a null source last. The result has one
    row per sample and adds ``step``, ``position``, ``epoch`` and ``words``, replacing any existing
    columns with those names. Null or empty text is never sampled, duplicate rows count as one
    document, and ties on position are broken by id.
    """
    return Curriculum(
        docs, assign_schedules_round_robin(docs), budget=1.5, max_epochs=2
    ).stream()


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", redact),
    ("source_mixing", mix_sources),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each output as Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        staged = StagedTable(stage(spark, docs, sf_dir))
        if previous:
            previous.discard()
        docs, previous = staged.rows, staged
    return docs


def main() -> None:
    """Build the training stream from a directory of tables and write it as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="new folder for the result")
    args = parser.parse_args()
    stream = run_pipeline(create_session(), args.data_dir)
    stream.sortWithinPartitions("step").write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
