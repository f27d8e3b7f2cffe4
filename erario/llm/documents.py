"""Document keys shared by the operators, independent of any other input columns.

A document is identified by its integer id and its text. Null text is treated as empty, and a null
id sorts last. Rows with the same id and text are the same document and get the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, sha2, struct, unhex

# Words are delimited by ASCII whitespace: space, and tab through carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TEXT_KEY = ["owner", "digest"]
MAX_DOC_ID = 2**63 - 1


def with_text_key(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select ``doc_id``, ``text``, ``TEXT_KEY`` (non-null id, text SHA-256) and ``extra_cols``."""
    doc_id = docs[id_col].cast("long")
    text = text_or_empty(docs[text_col])
    return docs.select(
        doc_id.alias("doc_id"),
        text.alias("text"),
        coalesce(doc_id, lit(MAX_DOC_ID)).alias("owner"),
        # A non-nullable digest stops joins from adding a null check that would hash the text twice.
        coalesce(unhex(sha2(text, 256)), lit(b"")).alias("digest"),
        *extra_cols,
    )


def nest_rows_with_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``TEXT_KEY`` and nest all input columns in a ``row`` struct to avoid name clashes."""
    return with_text_key(docs, id_col, text_col, struct("*").alias("row")).select(
        *TEXT_KEY, "row"
    )


def deduplicate_texts(documents: DataFrame) -> DataFrame:
    """Deduplicate the output of ``with_text_key`` by text, keeping the smallest id.

    Only ids are shuffled by digest, after map-side aggregation. Texts are shuffled by the full
    key, so a large group of duplicates is spread across tasks and does not cause skew.
    """
    min_ids = documents.groupBy("digest").agg(F.min("owner").alias("owner"))
    return documents.join(min_ids, TEXT_KEY, "left_semi").dropDuplicates(TEXT_KEY)


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into an array of words."""
    return regexp_extract_all(text_or_empty(text), lit(WORD_PATTERN), 0)
