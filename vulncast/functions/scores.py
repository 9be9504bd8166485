"""Column expressions for severities, probabilities, and source priority and reliability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vulncast.functions.basic import band, clip, lookup
from vulncast.rules import feeds


def nan_to_null(score: Column) -> Column:
    """Replace NaN with null so that aggregates and comparisons skip it."""
    return F.when(~F.isnan(score), score)


def zero_if_missing(score: Column) -> Column:
    """Replace null and NaN with 0."""
    return F.coalesce(nan_to_null(score), F.lit(0.0))


def clamp_severity(severity: Column) -> Column:
    """Clamp ``severity`` to [0, 10], returning null if it is missing."""
    return clip(nan_to_null(severity), 0.0, feeds.MAX_SEVERITY)


def imputed_severity(severity: Column) -> Column:
    """Clamp ``severity`` to [0, 10], imputing 0 if it is missing."""
    return F.coalesce(clamp_severity(severity), F.lit(0.0))


def is_high(severity: Column) -> Column:
    """Return whether ``severity`` meets the high-severity threshold, or null if it is missing."""
    return nan_to_null(severity) >= feeds.HIGH_SEVERITY


def severity_from_label(label: Column) -> Column:
    """Map an advisory's severity label to a score, ignoring case. Unknown labels map to 0."""
    return lookup(F.upper(label), feeds.LABEL_SEVERITY, 0.0)


def severity_from_breadth(affected: Column) -> Column:
    """Estimate severity from the number of affected packages, for feeds without scores."""
    package_count = F.coalesce(F.array_size(affected), F.lit(0))
    return F.least(
        package_count * feeds.SEVERITY_PER_AFFECTED_PACKAGE, F.lit(feeds.MAX_SEVERITY)
    )


def severity_band(severity: Column) -> Column:
    """Return the band name for ``severity``, or null if it is missing."""
    return F.when(
        nan_to_null(severity).isNotNull(),
        band(severity, feeds.SEVERITY_BANDS, feeds.LOWEST_SEVERITY_BAND),
    )


def confidence_band(probability: Column) -> Column:
    """Map a probability to a confidence label, from ``Very Low`` to ``Very High``."""
    return band(probability, feeds.CONFIDENCE_BANDS, feeds.LOWEST_CONFIDENCE_BAND)


def source_priority(
    source: Column, order: Sequence[str] = feeds.SOURCE_ORDER
) -> Column:
    """Return the source's rank, where 0 is the most trusted. Unlisted sources tie for last."""
    return lookup(source, {name: rank for rank, name in enumerate(order)}, len(order))


def source_reliability(source: Column) -> Column:
    """Return the source's reliability label."""
    return lookup(source, feeds.SOURCE_RELIABILITY, feeds.UNKNOWN_RELIABILITY)


def most_probable(probabilities: Column) -> Column:
    """Return the zero-based argmax of ``probabilities``, breaking ties by lowest index."""
    return (F.array_position(probabilities, F.array_max(probabilities)) - 1).cast("int")


def top_k_classes(probabilities: Column, k: int) -> Column:
    """Return the top ``k`` class indices by descending probability, breaking ties by lowest index."""
    sort_keys = F.transform(
        probabilities,
        lambda probability, index: F.struct(-probability, index.alias("position")),
    )
    return F.slice(F.sort_array(sort_keys), 1, k)["position"]


def log_loss(probabilities: Column, label_index: Column) -> Column:
    """Return the negative log probability of the true class, floored at probability 1e-15 to allow unseen classes."""
    return -F.log(F.greatest(F.get(probabilities, label_index), F.lit(1e-15)))
