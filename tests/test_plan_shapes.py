"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from tests.support import get_executed_plan
from vulncast.queries.catalog import QUERIES

EXPECTED_SHUFFLES = {
    "ingest_csv": 0,
    "categorize_records": 0,
    "categorize_with_rules": 0,
    "one_hot": 0,
    "ingest_nvd": 1,
    "dedup_records": 1,
    "latest_edition": 2,
    "nearest_category": 4,
    "entries_exits": 2,
    "feed_timeline": 2,
    "emerging_terms": 2,
    "reserved_top_ten": 2,
    "forecast_top_ten": 4,
}


@pytest.fixture(autouse=True)
def many_splits(as_on_a_cluster, configure):
    """Split the sample files into many input partitions to simulate a large table."""
    configure("spark.sql.files.maxPartitionBytes", "64")


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_queries_run_in_jvm_with_expected_shuffle_count(spark, sample_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, sample_dir))
    assert len(re.findall(r"\bExchange ", plan)) == EXPECTED_SHUFFLES[name]
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plan)


def test_json_page_is_parsed_once(spark, sample_dir):
    assert (
        get_executed_plan(QUERIES["ingest_advisory_cves"](spark, sample_dir)).count(
            "from_json("
        )
        == 1
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("recent_records", "GreaterThanOrEqual(published_date"),
        ("recent_records", "LessThanOrEqual(published_date"),
        ("advisory_series", "IsNotNull(published_date)"),
        ("unique_top_ten", "IsNotNull(confidence)"),
        ("key_changes", "EqualTo(target_year,2025)"),
    ],
)
def test_predicates_are_pushed_down_to_scan(spark, sample_dir, configure, name, pushed):
    configure("spark.sql.maxMetadataStringLength", "1000")
    assert pushed in get_executed_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    ["severity_series", "feed_overlap", "enrich_advisories", "approx_distinct_ids"],
)
def test_unused_description_column_is_pruned(spark, sample_dir, name):
    assert "description" not in get_executed_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize("name", ["most_affected_packages", "unique_top_ten"])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(QUERIES[name](spark, sample_dir)),
    )
