"""Publish the report: near-term and long-range lists per segment, comparisons and feed summaries."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulncast.features.text_scores import Scorer
from vulncast.functions.tagging import Keywords
from vulncast.functions.text import numbered_list
from vulncast.operators import compare, lists, rankings, render, summaries
from vulncast.operators.advisories import advisory_series
from vulncast.operators.forecast import Forecaster
from vulncast.operators.relational import union_by_name
from vulncast.plans import collect
from vulncast.plans.forecast import forecast_overall
from vulncast.rules.categories import CATEGORY_KEYWORDS
from vulncast.rules.forecast import DEFAULT_FORECAST_RULES, ForecastRules
from vulncast.session import run_concurrently
from vulncast.sources.tables import overwrite_table


def write_report_tables(
    proposals: DataFrame,
    history: DataFrame,
    records: DataFrame,
    advisories: DataFrame,
    output_dir: str,
    near_year: int,
    far_year: int,
    tiebreak: str = "candidate_id",
) -> dict[str, DataFrame]:
    """Write all report tables, overwriting any previous output, and return them by name.

    ``records`` must be deduplicated and ``advisories`` must have a numeric ``severity``.
    """

    def get_top_ten(year: int) -> DataFrame:
        return lists.unique_top_ten(
            proposals.filter(F.col("target_year") == year), tiebreak
        )

    advisory_count = advisories.agg(F.count("*")).scalar()
    tables = _write_tables(
        output_dir,
        {
            "near_list": get_top_ten(near_year),
            "far_list": lists.reserved_top_ten(get_top_ten(far_year)),
            "past_editions": rankings.ranked_lists(history),
            "feed_totals": records.agg(*summaries.severity_statistics()).withColumn(
                "advisories", advisory_count
            ),
            "record_series": summaries.severity_series(records),
            "advisory_series": advisory_series(advisories),
        },
    )
    near_list = tables["near_list"]
    far_list = tables["far_list"]
    comparisons = {
        "key_changes": compare.key_changes(near_list, rankings.latest_edition(history)),
        "rank_movement": compare.rank_movement(
            near_list.unionByName(far_list), history
        ),
        "forecast_diff": compare.forecast_diff(near_list, far_list),
    }
    return tables | _write_tables(output_dir, comparisons)


def publish_report(
    proposals: DataFrame,
    history: DataFrame,
    records: DataFrame,
    advisories: DataFrame,
    output_dir: str,
    near_year: int,
    far_year: int,
) -> DataFrame:
    """Write the report from submitted proposals and return its ``cover_sheet``, one row per segment."""
    tables = write_report_tables(
        proposals, history, records, advisories, output_dir, near_year, far_year
    )
    list_text = numbered_list(F.col("forecast_rank"), F.col("vulnerability"))
    new_entry_count, shift_count = (
        F.count_if(F.col("kind") == kind) for kind in ("new_entry", "shift")
    )

    def aggregate_by_segment(table_name: str, agg_expr: Column) -> DataFrame:
        return tables[table_name].groupBy("segment_id").agg(agg_expr)

    cover_sheet = (
        aggregate_by_segment("near_list", list_text.alias(f"list_{near_year}"))
        .join(
            aggregate_by_segment("far_list", list_text.alias(f"list_{far_year}")),
            "segment_id",
        )
        .join(
            aggregate_by_segment("key_changes", new_entry_count.alias("new_entries")),
            "segment_id",
            "left",
        )
        .join(
            aggregate_by_segment("forecast_diff", shift_count.alias("shifts")),
            "segment_id",
            "left",
        )
        .join(
            records.groupBy("segment_id").agg(*summaries.severity_statistics()),
            "segment_id",
            "left",
        )
        .fillna(0, ["new_entries", "shifts", "records", "high_count"])
        .withColumn("advisories", tables["feed_totals"].select("advisories").scalar())
    )
    return overwrite_table(cover_sheet, output_dir, "cover_sheet")


def report_from_feeds(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: datetime,
    near_year: int,
    far_year: int,
    editions: DataFrame | None = None,
    scorer: Scorer | None = None,
    keywords: Keywords = CATEGORY_KEYWORDS,
    rules: ForecastRules = DEFAULT_FORECAST_RULES,
) -> DataFrame:
    """Run the full pipeline from raw inputs and return ``final_lists``, with rank movement and feed totals."""
    forecaster = Forecaster(as_of, (near_year, far_year), rules=rules)
    ingest_steps = (
        partial(collect.collect_history, editions=editions),
        partial(collect.collect_records, keywords=keywords),
        collect.collect_advisories,
    )
    history, records, advisories = run_concurrently(
        spark, ingest_steps, lambda step: step(spark, input_dir, output_dir)
    )
    forecast = overwrite_table(
        forecast_overall(records, history, forecaster, scorer, keywords),
        output_dir,
        "forecast",
    )

    tables = write_report_tables(
        forecast,
        history,
        records,
        advisories,
        output_dir,
        near_year,
        far_year,
        tiebreak="forecast_rank",
    )
    final_lists = (
        compare.with_movement(
            union_by_name([tables["near_list"], tables["far_list"]]), history
        )
        .select(
            "segment_id",
            "target_year",
            "forecast_rank",
            "vulnerability",
            "confidence",
            "origin",
            "movement",
        )
        .withColumn("totals", tables["feed_totals"].select(F.struct("*")).scalar())
        .select("*", "totals.*")
        .drop("totals")
    )
    return overwrite_table(final_lists, output_dir, "final_lists")


def write_documents(
    spark: SparkSession, report_dir: str, near_year: int, far_year: int
) -> DataFrame:
    """Render a Markdown report per segment from the tables in ``report_dir`` and write them to ``documents``."""
    tables = {
        name: spark.read.parquet(f"{report_dir}/{name}") for name in render.TABLES
    }
    return overwrite_table(
        render.report_documents(tables, near_year, far_year), report_dir, "documents"
    )


def _write_tables(
    output_dir: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(
            tables,
            run_concurrently(
                spark,
                tables,
                lambda name: overwrite_table(tables[name], output_dir, name),
            ),
        )
    )
