"""Exact and near-duplicate line removal across a corpus."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulncast.llm.corpus import WHITE_SPACE, doc_id_sort_fields, text_or_empty
from vulncast.llm.existence_join import BLOCK_ROWS
from vulncast.llm.expressions import let, index_range
from vulncast.llm.similarity_join import first_of_their_kind
from vulncast.session import bind_to_session, materialize

THRESHOLD = 0.8
_RESULT = ("n_lines", "removed_lines")


def remove_repeated_lines(
    docs: DataFrame, threshold: float = THRESHOLD, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Deduplicate lines in ``text``, adding ``n_lines`` (the original non-blank line count) and ``removed_lines``.

    A line is removed if its word set has a Jaccard similarity of at least ``threshold`` with any earlier line, even
    one that is itself removed. Line numbers are zero-based, and lines are ordered by ``doc_id`` (nulls last), document
    text hash and line number. Word matching is exact and case-sensitive. ``block_rows`` only affects join performance.

    Blank lines and null texts are preserved, and texts and lines are never truncated for comparison. Every row is
    returned, even if all its lines are removed, and empty input produces empty output. Rows with the same ``doc_id``
    and text are treated as one document and get the same result.
    """
    with first_of_their_kind(
        _non_blank_lines(docs), threshold, block_rows
    ) as first_occurrences:
        positions = first_occurrences.select("place.*").repartition("doc_id", "content")
        is_intact = (F.count("*") == F.max("non_empty")).alias("intact")
        by_document = positions.groupBy("doc_id", "content").agg(
            F.collect_list("line").alias("stay"), is_intact
        )
        materialized = materialize(
            by_document.select(
                F.struct("doc_id", "content").alias("document"), "stay", "intact"
            )
        )
    retained_by_doc = bind_to_session(materialized, docs.sparkSession)

    join_key = F.struct("doc_id", _content_hash()).alias("document")
    keyed_docs = docs.select(join_key, F.struct(docs.drop(*_RESULT)["*"]).alias("row"))
    joined = keyed_docs.join(retained_by_doc.hint("shuffle_hash"), "document", "left")
    lines = F.split(F.coalesce("row.text", F.lit("")), "\n")
    retained_indices = F.col("stay")
    # Avoid splitting the text again when all of its non-empty lines are retained.
    outcome = F.when(F.col("intact"), _unchanged_outcome(retained_indices)).otherwise(
        let(lines, lambda doc_lines: _outcome(doc_lines, retained_indices))
    )
    with_outcome = joined.select("row", outcome.alias("outcome"))
    text = F.coalesce("outcome.new_text", "row.text")
    return with_outcome.withColumn("row", F.col("row").withField("text", text)).select(
        "row.*", "outcome.n_lines", "outcome.removed_lines"
    )


def _unchanged_outcome(retained_indices: Column) -> Column:
    """Build the `_outcome` struct for a document with no removed lines."""
    return F.struct(
        F.size(retained_indices).cast("long").alias("n_lines"),
        index_range(F.lit(0)).alias("removed_lines"),
        F.lit(None).cast("string").alias("new_text"),
    )


def _outcome(lines: Column, retained_indices: Column) -> Column:
    """Build the deduplication result for a document's ``lines``; ``new_text`` is null if none are removed."""
    indices = index_range(F.size(lines))

    def build_outcome(non_blank_indices: Column) -> Column:
        removed_indices = F.coalesce(
            F.array_except(non_blank_indices, retained_indices), non_blank_indices
        )
        new_text = F.array_join(
            F.transform(F.array_except(indices, removed_indices), lambda i: lines[i]),
            "\n",
        )
        return F.struct(
            F.size(non_blank_indices).cast("long").alias("n_lines"),
            removed_indices.alias("removed_lines"),
            F.when(F.size(removed_indices) > 0, new_text).alias("new_text"),
        )

    return let(
        F.filter(indices, lambda i: F.ltrim(lines[i], F.lit(WHITE_SPACE)) != ""),
        build_outcome,
    )


def _content_hash() -> Column:
    return F.xxhash64(text_or_empty()).alias("content")


def _non_blank_lines(docs: DataFrame) -> DataFrame:
    # Splitting on a literal character is several times faster than on a regex, as is searching bytes over strings.
    text = text_or_empty()
    other_whitespace = sorted(set(WHITE_SPACE) - set(" \n"))
    has_other_whitespace = reduce(
        or_,
        [
            F.contains(text.cast("binary"), F.lit(char.encode()))
            for char in other_whitespace
        ],
    )
    normalised = F.when(
        has_other_whitespace,
        F.translate(text, "".join(other_whitespace), " " * len(other_whitespace)),
    ).otherwise(text)
    split_docs = docs.select(
        "doc_id", _content_hash(), F.split(normalised, "\n").alias("lines")
    )
    with_counts = split_docs.withColumn(
        "non_empty", F.size(F.array_remove("lines", ""))
    )
    # An inner explode would make Spark split each text again to check for an empty array.
    lines = with_counts.select("*", F.posexplode_outer("lines").alias("line", "words"))
    position = F.struct(*doc_id_sort_fields(), "content", "line", "non_empty")
    return lines.filter(F.ltrim("words") != "").select(position.alias("place"), "words")
