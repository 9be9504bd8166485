"""Corpus preprocessing pipeline: filter, deduplicate, redact and pack raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last return the ``documents`` schema and drop any extra columns. Every stage processes texts of any length without
truncation, accepts nulls in any column, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulncast.llm import line_dedup, packing, quality, secret_scan, simhash
from vulncast.llm.corpus import read_documents
from vulncast.llm.queries import END_ID
from vulncast.session import new_run_folder
from vulncast.sources.filesystem import Folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, such as null or empty texts. Duplicate rows get the same result."""
    return (
        quality.evaluate_quality(docs.select(*COLUMNS)).filter("kept").select(*COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line, and drop documents whose lines are all removed.

    Null and blank texts have no lines and are kept. Duplicate rows count as one document and get the same result.
    """
    deduped_df = line_dedup.remove_repeated_lines(docs.select(*COLUMNS))
    all_lines_removed = (F.col("n_lines") > 0) & (
        F.size("removed_lines") == F.col("n_lines")
    )
    return _recompute_n_chars(deduped_df.filter(~all_lines_removed))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each group of near duplicates.

    Duplicate rows are reduced to one. Null, empty and blank texts form a single group.
    """
    return simhash.drop_near_duplicates(docs.select(*COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No rows are dropped, and texts without secrets are unchanged."""
    return _recompute_n_chars(
        secret_scan.find_secrets(docs.select(*COLUMNS)).withColumn(
            "text", secret_scan.redacted_text()
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ids, checksum and position in its sequence.

    All rows are packed, including duplicates. A null or empty text produces only the end token id.
    """
    return packing.pack_documents(docs, END_ID)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the final output is kept in the shared folder."""
    docs = read_documents(spark, sf_dir)
    output_folder = Folder(spark, new_run_folder(spark, "corpus"))
    with Folder.scratch(spark, "corpus-stages") as scratch:
        for name, stage in STAGES:
            docs = (output_folder if name == STAGES[-1][0] else scratch).store(
                name, stage(spark, docs, sf_dir)
            )
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)
