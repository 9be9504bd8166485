"""Compute trailing 30-day statistics for every record.

A record's window contains the rows of its group published in the preceding 720 hours; rows with the same
timestamp are included only up to its ``record_id``. Instead of using a sliding window frame, each record is added
to a running total when it is published and subtracted when it expires. Only narrow rows are sorted, the cost is
independent of the number of rows per window, and large groups are distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulncast.functions.scores import (
    clamp_severity,
    imputed_severity,
    source_reliability,
)
from vulncast.functions.time import MICROS_PER_DAY, utc_day
from vulncast.operators.relational import union_by_name
from vulncast.operators.skew import running_totals

PERIOD_DAYS = 30

# Sum severities as decimals so that additions and subtractions cancel exactly.
_SEVERITY_DECIMAL_TYPE = "decimal(18, 14)"


def trailing_statistics(
    df: DataFrame, keys: Sequence[str], with_previous: bool = False
) -> DataFrame:
    """Add ``severity_30d_avg`` and ``vuln_freq_30d`` to each dated record, grouped by ``keys``.

    ``severity`` must be in [0, 10] or null. The frequency counts rows with a non-null ``vuln_id``.
    ``with_previous`` adds ``previous_30d``, the same count for the previous window.
    """
    # Emit an event each time a record enters or leaves a window. Age is measured in 30-day periods.
    age = F.col("_age")
    sign = F.when(age == 0, 1).when(age == 1, -1).otherwise(0)
    has_vuln_id = F.col("vuln_id").isNotNull().cast("int")
    deltas = {
        "_severity": (sign * F.coalesce("severity", F.lit(0.0))).cast(
            _SEVERITY_DECIMAL_TYPE
        ),
        "_scored": sign * F.col("severity").isNotNull().cast("int"),
        "vuln_freq_30d": sign * has_vuln_id,
    }
    if with_previous:
        deltas["previous_30d"] = (
            F.when(age == 1, 1).when(age == 2, -1).otherwise(0) * has_vuln_id
        )

    events_df = (
        df.filter(F.isnotnull("published_date"))
        .withColumn("_age", F.explode(F.lit([0, 1, 2] if with_previous else [0, 1])))
        .select(
            *keys,
            (
                F.unix_micros("published_date") + age * (PERIOD_DAYS * MICROS_PER_DAY)
            ).alias("_instant"),
            (age == 0).alias("_arrives"),
            "record_id",
            "severity",
            *[delta.alias(name) for name, delta in deltas.items()],
        )
    )
    totals_df = running_totals(
        events_df, keys, ["_instant", "_arrives", "record_id"], list(deltas)
    )
    return (
        totals_df.filter("_arrives")
        .withColumn("published_date", F.timestamp_micros("_instant"))
        .withColumn(
            "severity_30d_avg",
            F.try_divide(F.col("_severity").cast("double"), "_scored"),
        )
        .drop("_instant", "_arrives", "_severity", "_scored")
    )


def source_trends(df: DataFrame, with_previous: bool = False) -> DataFrame:
    """Compute trailing statistics per source for every record, imputing missing severities as 0.

    Undated records belong to no window. They are flagged as ``filled`` and imputed with two means over all
    records: the severity, and the id count of each record's source.
    """
    imputed_df = df.withColumn("severity", imputed_severity(F.col("severity")))
    dated_df = trailing_statistics(imputed_df, ["source"], with_previous).drop(
        "published_date"
    )

    source_totals_df = imputed_df.groupBy("source").agg(
        F.count("*").cast("double").alias("size"),
        F.count("vuln_id").alias("ids"),
        F.sum("severity").alias("severity"),
    )
    global_means = F.struct(
        F.try_divide(F.sum("severity"), F.sum("size")).alias("severity_30d_avg"),
        F.try_divide(F.sum(F.col("size") * F.col("ids")), F.sum("size")).alias(
            "vuln_freq_30d"
        ),
    )
    undated_df = (
        imputed_df.filter(F.col("published_date").isNull())
        .withColumn("_means", source_totals_df.agg(global_means).scalar())
        .select("record_id", "source", "severity", "_means.*")
    )
    return union_by_name(
        [
            dated_df.withColumn("filled", F.lit(False)),
            undated_df.withColumn("filled", F.lit(True)),
        ]
    )


def segment_trends(df: DataFrame) -> DataFrame:
    """Compute trailing statistics per segment for dated records, excluding missing severities from the mean."""
    segmented_df = df.filter(F.isnotnull("segment_id")).withColumn(
        "severity", clamp_severity(F.col("severity"))
    )
    return trailing_statistics(segmented_df, ["segment_id"]).select(
        "record_id", "segment_id", "published_date", "severity_30d_avg", "vuln_freq_30d"
    )


def trend_annotation(df: DataFrame) -> DataFrame:
    """Annotate each record with its source's reliability, recent severity and volume trend.

    The trend is ``increasing`` when the volume exceeds 80% of the previous window's volume.
    """
    is_increasing = 5 * F.col("vuln_freq_30d") > 4 * F.col("previous_30d")
    return source_trends(df, with_previous=True).select(
        "record_id",
        F.col("severity").alias("current_severity"),
        "severity_30d_avg",
        "vuln_freq_30d",
        "previous_30d",
        F.when(is_increasing, "increasing")
        .when(~is_increasing, "stable")
        .alias("trend"),
        source_reliability(F.col("source")).alias("source_reliability"),
    )


def daily_source_totals(df: DataFrame) -> DataFrame:
    """Aggregate totals per source and publication day as input to `daily_periods`."""
    return (
        df.filter(F.isnotnull("published_date"))
        .groupBy("source", utc_day(F.col("published_date")).alias("published_day"))
        .agg(
            F.count("*").alias("records"),
            F.count("vuln_id").alias("ids"),
            F.sum(
                imputed_severity(F.col("severity")).cast(_SEVERITY_DECIMAL_TYPE)
            ).alias("severity"),
        )
    )


def daily_periods(daily_totals: DataFrame) -> DataFrame:
    """Compute volume and mean severity for each non-empty window of 30 calendar days, keyed by its last day."""
    window_end = F.explode(
        F.sequence("published_day", F.date_add("published_day", PERIOD_DAYS - 1))
    )
    return (
        daily_totals.withColumn("last_day", window_end)
        .groupBy("source", "last_day")
        .agg(
            F.sum("ids").alias("vuln_freq_30d"),
            (F.sum("severity").cast("double") / F.sum("records")).alias(
                "severity_30d_avg"
            ),
        )
    )
