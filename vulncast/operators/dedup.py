"""Deduplication of records from multiple feeds to one record per vulnerability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulncast.functions.scores import severity_from_label, source_priority
from vulncast.operators.relational import keep_first, union_by_name


def has_id(col_name: str = "vuln_id") -> Column:
    """Check that an id column is neither null nor empty."""
    return F.col(col_name).isNotNull() & (F.col(col_name) != "")


def source_priority_order(*tiebreakers: str) -> list[Column]:
    """Return the sort order for duplicate records: source priority, then ``tiebreakers`` (default ``record_id``)."""
    return [
        source_priority(F.col("source")),
        *map(F.col, tiebreakers or ("record_id",)),
    ]


def deduplicate_records(
    records: DataFrame, tiebreakers: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Keep one full row per ``vuln_id``, preferring the highest-priority source, then the lowest ``tiebreakers``.

    Rows without an id cannot be matched to other records, so they are deduplicated only against their own copies.
    All columns are shuffled, so select or derive the required ones first.
    """
    # Lead with a hash: Spark's sort prefix is the first eight bytes of the first key, which ids like CVE-2024-... share.
    temp_cols = {
        "_id_hash": F.xxhash64("vuln_id"),
        "_alone": F.when(~has_id(), F.struct("source", *tiebreakers)),
    }
    keys = ["_id_hash", "vuln_id", "_alone"]
    return keep_first(
        records.withColumns(temp_cols), keys, source_priority_order(*tiebreakers)
    ).drop(*temp_cols)


def select_deduplicated_values(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` for each unique record. Projecting before deduplication avoids shuffling descriptions."""
    return deduplicate_records(
        records.select("record_id", "vuln_id", "source", *columns)
    )


def union_records_and_advisories(
    records: DataFrame, advisories: DataFrame
) -> DataFrame:
    """Union records and package advisories into one wide table, without deduplication."""
    from_records = records.select(
        F.lit("record").alias("origin"),
        F.col("record_id").alias("row_id"),
        "source",
        "vuln_id",
        "published_date",
        "description",
        "severity",
        "attack_vector",
        "attack_complexity",
        "impact_type",
    )
    from_advisories = advisories.select(
        F.lit("advisory").alias("origin"),
        F.col("node_id").alias("row_id"),
        F.col("advisory_id").alias("vuln_id"),
        "published_date",
        "description",
        severity_from_label(F.col("severity_label")).alias("severity"),
        "ecosystem",
        "package_name",
        "summary",
    )
    return union_by_name([from_records, from_advisories])


def find_upserts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming records to upsert, marked ``inserted`` (new id) or ``replaced`` (higher-priority source).

    Both inputs must have one row per ``vuln_id``. Only the id and source columns of ``existing`` are read.
    """
    priority = source_priority(F.col("source"))
    existing_priorities = existing.select("vuln_id", priority.alias("_stored"))
    return (
        incoming.join(existing_priorities, "vuln_id", "left")
        .filter(F.col("_stored").isNull() | (priority < F.col("_stored")))
        .select(
            *incoming.columns,
            F.when(F.col("_stored").isNull(), "inserted")
            .otherwise("replaced")
            .alias("action"),
        )
    )
