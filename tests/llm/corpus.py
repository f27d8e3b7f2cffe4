"""Small synthetic corpora and the edge cases that every operator must handle."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Rows = list[tuple[int | None, str | None]]

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "x", "é", "\x00", "😀 ñ ß", "a b", "A  B\n"]

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "owner digest size block arrays removed kept text_id leader slice root head n_words "
    "n_shingles score spans position epoch target taken votes evidence item_id toxic row"
).split()


def make_documents_df(
    spark: SparkSession, rows: list, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to expose name collisions."""
    docs_df = table(spark, rows, schema).repartition(3)
    return docs_df.withColumns(
        {
            name: lit("extra")
            for name in COLLIDING_COLUMNS
            if name not in docs_df.columns
        }
    )


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame backed by a local relation, so reading it needs no Python task."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, length: int, vocab_size: int = 2000) -> list[str]:
    return [
        f"w{rng.randrange(vocab_size)}{'é' * rng.randrange(2)}" for _ in range(length)
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return the words after ``num_edits`` random substitutions, insertions and deletions."""
    result = list(original)
    for _ in range(num_edits):
        index = rng.randrange(len(result))
        result[index : index + 1] = rng.choice(
            [[], [f"n{rng.random()}"[3:]], ["new", result[index]]]
        )
    return result


def make_repetitive_rows(seed: int, count: int = 150) -> Rows:
    """Generate texts from shared passages, repeated words, short cycles and noise, with random ids."""
    rng = random.Random(seed)
    passages = [random_words(rng, 60) for _ in range(6)]

    def make_fragment() -> list[str]:
        start = rng.randrange(40)
        return rng.choice(
            [
                rng.choice(passages)[start : start + rng.randrange(5, 45)],
                [rng.choice("ab")] * rng.randrange(1, 45),
                ["x", "y", "zz"][: rng.randrange(2, 4)] * rng.randrange(1, 15),
                rng.choices("ab", k=rng.randrange(40)),
                random_words(rng, rng.randrange(30)),
            ]
        )

    texts = [
        rng.choice([" ", " ", "\n"]).join(
            word for _ in range(rng.randrange(1, 5)) for word in make_fragment()
        )
        for _ in range(count)
    ]
    texts += rng.choices(texts, k=count // 5) + 2 * EDGE_CASE_TEXTS
    return list(zip(rng.sample(range(-50, 10 * len(texts)), len(texts)), texts))
