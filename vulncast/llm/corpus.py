"""Schemas and readers for this package's input tables, and text expressions shared by its operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
CONVERSATIONS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"

# Word delimiters: the same ASCII whitespace characters that ``bytes.split`` uses.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{input_dir}/documents.parquet")


def read_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.schema(PAGES_SCHEMA).parquet(f"{input_dir}/pages.parquet")


def read_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.schema(CONVERSATIONS_SCHEMA).parquet(
        f"{input_dir}/conversations.parquet"
    )


def read_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.schema(EMBEDDINGS_SCHEMA).parquet(
        f"{input_dir}/embeddings.parquet"
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD, so that it is safe to decode."""
    return F.make_valid_utf8(text_or_empty())


def doc_id_sort_fields() -> list[Column]:
    """Return struct fields that sort documents by ``doc_id``, nulls last."""
    return [F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id")]
