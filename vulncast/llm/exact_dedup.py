"""Exact deduplication by progressive refinement: compare lengths, then prefix hashes, then full-content hashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulncast.llm.bloom import BloomFilter, bloom_prefilter
from vulncast.llm.corpus import WHITE_SPACE, doc_id_sort_fields, text_or_empty
from vulncast.operators.relational import union_by_name
from vulncast.operators.skew import salted_left_join, adaptive_left_join
from vulncast.session import materialize

PREFIX_BYTES = 256
_RESULT = ("keep_id", "group_size", "kept")


def normalised_text() -> Column:
    """Return the text as UTF-8 bytes with whitespace removed."""
    text = text_or_empty()
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character))
    return text.cast("binary")


def full_hash(content: Column) -> Column:
    return F.sha2(content, 256)


def with_exact_duplicate_groups(
    docs_df: DataFrame,
    leave_out: Sequence[str] = ("text",),
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Add the ``keep_id`` and ``group_size`` of each row's duplicate group, and a ``kept`` flag.

    Texts are compared ignoring whitespace; null, empty and blank texts form one group. The row with the most code
    points is kept, with ties broken by smallest ``doc_id``, nulls last. Repeated rows are each counted and returned,
    and exactly one row per group is kept. Very long texts are compared in full, and empty input returns no rows.
    Columns in ``leave_out`` are dropped from the output.

    The first scan fingerprints each text by length and prefix hash. A text with a unique fingerprint has no duplicates,
    so only the others get a SHA-256. In the second scan a Bloom filter lets most unique texts bypass the fingerprint
    join; its false positive rate affects only how many do, not the result.
    """
    content = F.col("content")
    fingerprint = F.concat_ws(
        ":", F.length(content), F.xxhash64(F.substring(content, 1, prefix_bytes))
    ).alias("shape")
    contents_df = docs_df.select(normalised_text().alias("content"))
    fingerprints_df = materialize(
        contents_df.select(F.length(content).alias("length"), fingerprint)
    )
    collisions_df = _duplicate_values(
        bloom_prefilter(fingerprints_df, _duplicate_values(fingerprints_df, "length")),
        "shape",
    )

    passthrough_df = docs_df.drop(*leave_out, *_RESULT)
    texts_df = docs_df.select(
        F.struct(passthrough_df["*"]).alias("row"),
        normalised_text().alias("content"),
        F.struct(
            (-F.length(text_or_empty())).alias("shortness"), *doc_id_sort_fields()
        ).alias("claim"),
    )
    candidate = F.when(
        BloomFilter.of(collisions_df).might_contain(fingerprint),
        F.struct(fingerprint, content),
    ).alias("suspect")
    tagged_df = materialize(
        texts_df.select(
            "row", "claim", F.monotonically_increasing_id().alias("tag"), candidate
        )
    )
    candidates_df = tagged_df.filter(F.col("suspect").isNotNull()).select(
        "row", "claim", "tag", "suspect.*"
    )
    checked_df = adaptive_left_join(
        candidates_df,
        collisions_df.withColumn("survives", F.lit(True)),
        "shape",
        spread_by="tag",
    )
    digest = F.when(F.col("survives"), full_hash(content)).alias("digest")
    digests_df = materialize(checked_df.select("row", "claim", "tag", digest))

    def select_output(df: DataFrame, *values: Column) -> DataFrame:
        return df.select(
            "row.*", *[value.alias(name) for name, value in zip(_RESULT, values)]
        )

    unique_df = union_by_name(
        [
            tagged_df.filter(F.col("suspect").isNull()),
            digests_df.filter(F.col("digest").isNull()),
        ]
    )
    hashed_df = digests_df.filter(F.col("digest").isNotNull())
    groups_df = hashed_df.groupBy("digest").agg(
        F.min(F.struct("claim", "tag")).alias("best"), F.count("*").alias("size")
    )
    joined_df = salted_left_join(hashed_df, groups_df, "digest", spread_by="tag")
    return select_output(
        unique_df, F.col("claim.doc_id"), F.lit(1).cast("long"), F.lit(True)
    ).union(
        select_output(
            joined_df,
            F.col("best.claim.doc_id"),
            F.col("size"),
            F.col("best.tag") == F.col("tag"),
        )
    )


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return the rows that ``with_exact_duplicate_groups`` keeps, with their original columns."""
    wrapped_df = docs_df.select("doc_id", "text", F.struct("*").alias("document"))
    return with_exact_duplicate_groups(wrapped_df).filter("kept").select("document.*")


def _duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the values of ``column`` that occur more than once."""
    return materialize(
        df.groupBy(column).count().filter(F.col("count") > 1).drop("count")
    )
