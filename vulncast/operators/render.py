"""Render the report tables as one Markdown document per segment."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulncast.functions.basic import lookup
from vulncast.functions.text import non_empty
from vulncast.operators.relational import union_by_name

TABLES = (
    "near_list",
    "far_list",
    "key_changes",
    "rank_movement",
    "forecast_diff",
    "past_editions",
    "feed_totals",
)


def report_documents(
    tables: Mapping[str, DataFrame], near_year: int, far_year: int
) -> DataFrame:
    """Render a ``markdown`` report for each segment with a near-term forecast, omitting empty sections."""
    name = F.col("vulnerability")
    kind = F.col("kind")
    rank = F.col("forecast_rank")
    factors = non_empty(F.array_join("factors", "; "))
    entry = F.concat_ws(
        ": ",
        F.format_string("%d. %s (%.1f%%)", rank, name, 100 * F.col("confidence")),
        factors,
    )
    changes = {
        "new_number_one": F.format_string("- %s takes the lead", name),
        "new_entry": F.format_string("- %s enters at rank %d", name, rank),
        "big_move": F.format_string(
            "- %s moves from rank %d to %d", name, "current_rank", rank
        ),
        "dropped": F.format_string("- %s drops out from rank %d", name, "current_rank"),
    }
    rank_summary = F.format_string(
        "first %d, last %d, forecast %d", "first_rank", "last_rank", rank
    )
    movement_text = F.format_string("- %s: %s (%s)", name, "movement", rank_summary)
    edition_text = F.format_string("### %d\n\n%s\n", "edition_year", "list_text")
    near_movement_df = tables["rank_movement"].filter(F.col("target_year") == near_year)
    sections = {
        f"Forecast for {near_year}": _build_section_lines(
            tables["near_list"], entry, rank
        ),
        f"Forecast for {far_year}": _build_section_lines(
            tables["far_list"], entry, rank
        ),
        "Changes from the current list": _build_section_lines(
            tables["key_changes"], lookup(kind, changes), rank
        ),
        "Movement against history": _build_section_lines(
            near_movement_df, movement_text, rank
        ),
        f"From {near_year} to {far_year}": _render_forecast_diff(
            tables["forecast_diff"]
        ),
        "Past editions": _build_section_lines(
            tables["past_editions"], edition_text, F.col("edition_year")
        ),
    }
    lines_df = union_by_name(
        section_df.withColumns(
            {"section": F.lit(index), "heading": F.lit(f"## {heading}\n\n")}
        )
        for index, (heading, section_df) in enumerate(sections.items())
    )
    return (
        lines_df.repartition("segment_id")
        .groupBy("segment_id", "section", "heading")
        .agg(
            F.concat(
                "heading", _concat_ordered(F.col("line"), F.col("order"), "\n")
            ).alias("text")
        )
        .groupBy("segment_id")
        .agg(
            F.min("section").alias("first_section"),
            _concat_ordered(F.col("text"), F.col("section"), "\n\n").alias("text"),
        )
        .filter(F.col("first_section") == 0)
        .select(
            "segment_id",
            F.concat(_render_header(tables["feed_totals"]), "text").alias("markdown"),
        )
    )


def _render_forecast_diff(diff_df: DataFrame) -> DataFrame:
    """Render the shifts, largest first, followed by emerging and removed risks."""
    name, kind = F.col("vulnerability"), F.col("kind")
    old_pct = 100 * F.col("old_confidence")
    new_pct = 100 * F.col("new_confidence")
    rank_change = F.when(
        F.col("direction") == "same", F.format_string("stays at rank %d", "new_rank")
    ).otherwise(F.format_string("goes from rank %d to %d", "old_rank", "new_rank"))
    confidence_change = F.format_string(
        "%.1f%% to %.1f%% (%+.1f points)", old_pct, new_pct, new_pct - old_pct
    )
    lines = {
        "shift": F.format_string(
            "- %s %s; confidence %s", name, rank_change, confidence_change
        ),
        "emerging": F.format_string(
            "- %s emerges at rank %d with confidence %.1f%%", name, "new_rank", new_pct
        ),
        "removed": F.format_string("- %s leaves from rank %d", name, "old_rank"),
    }
    group = lookup(
        kind, {change_kind: index for index, change_kind in enumerate(lines)}
    )
    return _build_section_lines(
        diff_df,
        lookup(kind, lines),
        F.coalesce("shift_place", "new_rank", "old_rank"),
        group,
    )


def _build_section_lines(
    df: DataFrame, line: Column, order_by: Column, group: Column | None = None
) -> DataFrame:
    """Build a section's lines with a (``group``, ``order_by``) sort key. By default, nulls sort last."""
    group = order_by.isNull().cast("int") if group is None else group
    sort_key = F.struct(group.alias("part"), order_by.alias("rank"))
    return df.select("segment_id", sort_key.alias("order"), line.alias("line"))


def _concat_ordered(text: Column, order_by: Column, separator: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_by, text.alias("text"))))["text"],
        separator,
    )


def _render_header(feed_totals_df: DataFrame) -> Column:
    mean_text = F.coalesce(F.format_number("mean_severity", 2), F.lit("unknown"))
    high_text = F.format_string(
        "%d or %.1f%%",
        "high_count",
        100 * F.col("high_count") / F.greatest("records", F.lit(1)),
    )
    template = "All feeds together hold %d records (mean severity %s, %s of high severity) and %d package advisories."
    summary = feed_totals_df.select(
        F.format_string(template, "records", mean_text, high_text, "advisories")
    ).scalar()
    return F.format_string(
        "# Top ten risks of segment %d\n\n%s\n\n", "segment_id", summary
    )
