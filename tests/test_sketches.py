"""Check that sketch estimates stay within their documented error bounds."""

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, run_sql
from vulncast.operators import sketches
from vulncast.queries import features, records
from vulncast.queries import sql_fragments as sql


@pytest.fixture(params=["larger_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_ids(spark, folder):
    exact_sql = f"""
        SELECT ['month', 'source', '', 'all'][grouping(source, month) + 1], source, month,
               count(*), count(DISTINCT vuln_id)
        FROM (SELECT *, CAST(date_trunc('month', {sql.PUBLISHED_DAY}) AS DATE) AS month FROM vuln_records)
        WHERE vuln_id <> '' GROUP BY ROLLUP (source, month)"""
    estimates = collect_sorted_rows(records.approx_distinct_ids(spark, folder))
    for actual, expected in zip(
        estimates, collect_sorted_rows(run_sql(exact_sql, folder)), strict=True
    ):
        assert actual[:4] == expected[:4]
        assert actual[4] == pytest.approx(expected[4], rel=0.05, abs=2)


def test_severity_quantiles(spark, folder):
    exact_sql = f"SELECT source, {sql.CATEGORY}, list(severity) FROM vuln_records WHERE NOT isnan(severity) GROUP BY ALL"
    estimates = collect_sorted_rows(records.approx_severity_quantiles(spark, folder))
    for actual, (*group_key, values) in zip(
        estimates, collect_sorted_rows(run_sql(exact_sql, folder)), strict=True
    ):
        assert actual[:3] == (*group_key, len(values))
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual[3:], strict=True):
            assert estimate in values
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.01
            ) * len(values)
            assert sum(value < estimate for value in values) <= (quantile + 0.01) * len(
                values
            )


def test_frequent_terms(spark, folder):
    terms_sql = f"SELECT unnest(terms) AS term FROM ({features.WORDS_AND_PAIRS_SQL})"
    exact_counts = dict(
        collect_sorted_rows(
            run_sql(f"SELECT term, count(*) FROM ({terms_sql}) GROUP BY term", folder)
        )
    )
    estimates = dict(collect_sorted_rows(features.approx_frequent_terms(spark, folder)))
    total = sum(exact_counts.values())

    assert len(estimates) == min(1000, len(exact_counts))
    assert all(
        abs(count - exact_counts[term]) <= total / 20_000
        for term, count in estimates.items()
    )
    min_count = min((exact_counts[term] for term in estimates), default=0)
    assert all(
        exact_counts[term] <= min_count + total / 10_000
        for term in exact_counts.keys() - estimates.keys()
    )


def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    common_terms = [F.lit("always"), F.when(F.col("id") % 2 == 0, "often")]
    documents = spark.range(20_000).select(
        F.array(F.concat(F.lit("rare "), "id"), *common_terms).alias("terms")
    )

    top_two = dict(
        collect_sorted_rows(sketches.approx_frequent_terms(documents, 2, tracked=200))
    )
    assert top_two == pytest.approx({"always": 20_000, "often": 10_000}, abs=350)
    top_three = dict(
        collect_sorted_rows(sketches.approx_frequent_terms(documents, 3, tracked=200))
    )
    (rare_term,) = top_three.keys() - top_two.keys()
    assert (
        top_three.pop(rare_term) == 1 and int(rare_term.removeprefix("rare ")) < 20_000
    )
    assert top_three == pytest.approx({"always": 20_000, "often": 10_000}, abs=350)


def test_large_uniform_vocabulary_returns_k_terms_without_full_aggregation(
    spark, monkeypatch
):
    documents = spark.range(1_200_000).select(
        F.array((F.col("id") % 600_000).cast("string")).alias("terms")
    )
    grouped_row_counts = []
    original_group_by = type(documents).groupBy

    def group_by_spy(df, *keys):
        if str(keys[0]) == "term":
            grouped_row_counts.append(df.count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(documents), "groupBy", group_by_spy)
    estimates = dict(
        collect_sorted_rows(sketches.approx_frequent_terms(documents, 1000))
    )
    assert len(estimates) == 1000 and all(int(term) < 600_000 for term in estimates)
    assert all(abs(count - 2) <= 1_200_000 / 20_000 for count in estimates.values())
    assert 0 < sum(grouped_row_counts) < 20_000
