"""Check that skew-aware operators match brute-force results and spread hot keys across tasks."""

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    assert_same_rows,
    get_executed_plan,
    records,
    collect_sorted_rows,
    run_sql,
    utc,
)
from vulncast.features import encoding
from vulncast.operators import aliases, keyword_rules, rankings, rolling, skew
from vulncast.queries.catalog import QUERIES, get_reference_sql
from vulncast.sources.tables import create_literal_table, read_table

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def largest_partition_share(df) -> float:
    sizes = Counter(
        partition
        for (partition,) in collect_sorted_rows(
            df.withColumn("task", F.spark_partition_id()), "task"
        )
    )
    return max(sizes.values()) / sizes.total()


def test_running_totals_split_hot_key_across_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", "24")
    amounts = {
        key: [n % 7 - 2 for n in range(size)]
        for key, size in {"hot": 2000, None: 500, "cold": 3}.items()
    }
    rows = [
        (key, n, amount)
        for key, values in amounts.items()
        for n, amount in enumerate(values)
    ]
    df = create_literal_table(spark, rows, "key STRING, n INT, amount LONG")
    result = skew.running_totals(df, ["key"], ["n"], ["amount"])
    assert_rows(
        result,
        [
            (key, *total)
            for key, values in amounts.items()
            for total in enumerate(accumulate(values))
        ],
    )
    assert largest_partition_share(result) < 1 / 3


def test_salted_join_distributes_hot_and_null_keys(spark):
    df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") < 1500, 0).when(F.col("id") >= 2700, F.col("id"))
    )
    lookup_df = spark.range(2900).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    result = skew.salted_left_join(df, lookup_df, "key", spread_by="id")
    assert_same_rows(result, df.join(lookup_df, "key", "left"))
    assert largest_partition_share(result) < 0.4


def test_hot_key_threshold_decreases_with_more_shuffle_partitions(spark, configure):
    df = spark.range(0, 400_000, 1, 1).withColumn(
        "key", F.when(F.col("id") < 400, -1).otherwise(F.col("id"))
    )
    assert -1 not in skew.find_hot_keys(df, "key")
    configure("spark.sql.shuffle.partitions", "20000")
    assert -1 in skew.find_hot_keys(df, "key")


def test_name_matching_splits_large_segment_across_partitions(spark):
    current = [(1, 2024, n + 1, f"shared words current{n} mark{n}") for n in range(700)]
    retired = [
        (1, 2020, n + 1, f"shared words retired{n} mark{699 - n}") for n in range(700)
    ]
    schema = "segment_id BIGINT, edition_year INT, list_rank INT, vulnerability STRING"
    history = create_literal_table(spark, current + retired, schema)
    df_class = type(spark.range(0))
    joins = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "join",
            lambda *args, join=df_class.join: joins.append(join(*args)) or joins[-1],
        )
        result = rankings.nearest_category(history)
    expected = [(row[3], n) for n, row in enumerate(current)] + [
        (row[3], 699 - n) for n, row in enumerate(retired)
    ]
    assert_rows(result, expected, "vulnerability", "class_idx")
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(
            joins[0].groupBy(F.spark_partition_id()).count()
        )
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_only_small_tables_are_collected(spark):
    assert len(skew.collect_if_small(spark.range(5), 5)) == 5
    assert skew.collect_if_small(spark.range(6), 5) is None
    assert (
        skew.collect_if_small(spark.range(5).select(F.repeat(F.lit("x"), 1_000_000)))
        is None
    )


def test_rolling_window_excludes_lower_bound_and_ends_at_current_row(spark):
    days = [(1, 1), (1, 15), (1, 15), (1, 31), (3, 15)]
    rows = [
        {"vuln_id": "a", "published_date": utc(2024, *day), "severity": 2.0 * n}
        for n, day in enumerate(days, 1)
    ]
    expected = [
        (1, 2.0, 1.0),
        (2, 3.0, 2.0),
        (3, 4.0, 3.0),
        (4, 6.0, 3.0),
        (5, 10.0, 1.0),
    ]
    result = rolling.source_trends(records(spark, *rows))
    assert_rows(result, expected, "record_id", "severity_30d_avg", "vuln_freq_30d")


def test_missing_count_is_imputed_with_mean_over_rows(spark):
    rows = [
        {"vuln_id": "a", "source": source} for source in ("nvd", "nvd", "nvd", "osv")
    ]
    assert (
        collect_sorted_rows(
            rolling.source_trends(records(spark, *rows)), "vuln_freq_30d", "filled"
        )
        == [(2.5, True)] * 4
    )


def test_trailing_statistics_with_skewed_timestamps(spark):
    rng = random.Random(1)
    rows = [
        {
            "record_id": record_id,
            "vuln_id": rng.choice(["a", "", None]),
            "published_date": utc(2024, 1, 1)
            + timedelta(days=rng.choice([30] * 50 + list(range(100)))),
            "severity": rng.random() * 10,
        }
        for record_id in rng.sample(range(10**12), 600)
    ]

    def compute_expected(row):
        day_diffs = [
            ((row["published_date"] - other["published_date"]).days, other)
            for other in rows
        ]
        tied_rows = [
            other
            for days, other in day_diffs
            if days == 0 and other["record_id"] <= row["record_id"]
        ]
        window_rows = tied_rows + [other for days, other in day_diffs if 0 < days < 30]
        return (
            row["record_id"],
            sum(other["severity"] for other in window_rows) / len(window_rows),
            sum(other["vuln_id"] is not None for other in window_rows),
            sum(
                other["vuln_id"] is not None
                for days, other in day_diffs
                if 30 <= days < 60
            ),
        )

    result = rolling.trailing_statistics(
        records(spark, *rows), ["source"], with_previous=True
    )
    assert_rows(
        result,
        map(compute_expected, rows),
        "record_id",
        "severity_30d_avg",
        "vuln_freq_30d",
        "previous_30d",
    )


@pytest.mark.parametrize(
    "name",
    [
        "trend_annotation",
        "segment_rolling_severity",
        "feed_breakdowns",
        "identifier_clusters",
    ],
)
def test_query_matches_reference_sql_with_many_partitions(spark, odd_dir, name):
    assert_same_rows(
        QUERIES[name](spark, odd_dir), run_sql(get_reference_sql(name), odd_dir)
    )


def test_connected_components_when_chain_and_star_exceed_chunk_size(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "8")
    chain = [f"chain {n}" for n in range(300)]
    spokes = [f"spoke {n}" for n in range(200)]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", spoke) for spoke in spokes),
        ("alone", "alone"),
        ("x", "y"),
        ("y", "x"),
    ]
    random.Random(2).shuffle(edges)

    nodes_by_component = {}
    edges_df = create_literal_table(spark, edges, "a STRING, b STRING")
    for node, component in collect_sorted_rows(
        aliases.connected_components(edges_df, batches_per_chunk=1)
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, [chain, [*spokes, "hub"], ["alone"], ["x", "y"]])
    )


def test_categories_match_reference_sql_above_broadcast_limit(spark, odd_dir):
    records_df, rules_df = (
        read_table(spark, odd_dir, name) for name in ("vuln_records", "keyword_rules")
    )
    result = keyword_rules.categorize_with_rules(records_df, rules_df, max_broadcast=2)
    assert_same_rows(
        result, run_sql(get_reference_sql("categorize_with_rules"), odd_dir)
    )


def test_empty_rule_table_skips_join(spark, odd_dir):
    records_df, rules_df = (
        read_table(spark, odd_dir, name) for name in ("vuln_records", "keyword_rules")
    )
    result = keyword_rules.categorize_with_rules(records_df, rules_df.limit(0))
    assert "Join" not in get_executed_plan(result)
    assert set(collect_sorted_rows(result.drop("record_id"))) == {("Other", None, 0)}


def test_encodings_match_reference_sql_above_broadcast_limit(spark, odd_dir):
    records_df = read_table(spark, odd_dir, "vuln_records")
    assert_same_rows(
        encoding.one_hot(records_df, max_broadcast=2),
        run_sql(get_reference_sql("one_hot"), odd_dir),
    )
    labelled_df = encoding.with_label_index(records_df, max_broadcast=2).select(
        "record_id", "label_idx", "label_name"
    )
    assert_same_rows(labelled_df, run_sql(get_reference_sql("label_encode"), odd_dir))
