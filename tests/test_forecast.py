"""Worked forecast examples using the built-in editions, from ranking history to final top-ten lists."""

import math
import statistics
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, assert_same_rows, collect_sorted_rows, table, utc
from vulncast.operators import class_scores, compare, lists, rankings
from vulncast.operators.forecast import Forecaster
from vulncast.plans.forecast import forecast_from_scores
from vulncast.queries import forecasts
from vulncast.rules.categories import CLASS_NAMES
from vulncast.rules.forecast import RESERVED_RISKS, ForecastRules
from vulncast.sources.tables import load_published_editions

(
    ACCESS,
    EXPOSURE,
    INJECTION,
    DESIGN,
    CONFIG,
    COMPONENTS,
    AUTHENTICATION,
    DESERIALIZATION,
    LOGGING,
    FORGERY,
) = CLASS_NAMES

FORECASTER = Forecaster(utc(2025, 3, 1), (2025, 2029))

PROPOSED = {
    ACCESS: 0.396,
    DESIGN: 0.201,
    CONFIG: 0.123,
    EXPOSURE: 0.070,
    AUTHENTICATION: 0.044,
    DESERIALIZATION: 0.032,
    COMPONENTS: 0.028,
    FORGERY: 0.023,
    LOGGING: 0.016,
    INJECTION: 0.009,
}


@pytest.fixture
def history(spark):
    return rankings.ranking_history(load_published_editions(spark))


@pytest.fixture
def even_base(history):
    return rankings.latest_edition(history).withColumn("p", F.lit(0.1))


def top_ten(spark, candidates):
    rows = [
        {
            "candidate_id": n,
            "segment_id": 0,
            "target_year": 2025,
            "vulnerability": name,
            "confidence": confidence,
        }
        for n, (name, confidence) in enumerate(candidates)
    ]
    return lists.unique_top_ten(table(spark, "forecast_candidates", rows))


def values_by_rank(df, column="vulnerability"):
    return [value for _, value in collect_sorted_rows(df, "forecast_rank", column)]


def test_latest_built_in_edition_classes_and_trends(history):
    trends = [-0.4, -0.25, 0.2, 0.0, -0.05, -0.3, 0.5, 0.0, -0.1, 0.0]
    assert collect_sorted_rows(
        rankings.latest_edition(history), "class_idx", "vulnerability", "trend"
    ) == list(zip(range(10), CLASS_NAMES, trends))


def test_retired_risks_map_to_nearest_class_by_token_overlap(history):
    retired_df = rankings.nearest_category(history).filter(
        ~F.col("vulnerability").isin(*CLASS_NAMES)
    )
    expected = [
        ("Cross-Site Scripting", 0, False),
        ("XML External Entities", 0, False),
        ("Insecure Direct Object References", 3, True),
        ("Missing Function Level Access Control", 0, True),
        ("Site Request Forgery", 9, True),
        ("Unvalidated Redirects and Forwards", 0, False),
    ]
    assert_rows(
        retired_df.select("vulnerability", "class_idx", F.col("similarity") > 0),
        expected,
    )


def test_forecast_from_uniform_base_probabilities(even_base):
    expected = {
        2025: [
            (ACCESS, 0.179558),
            (DESIGN, 0.162017),
            (CONFIG, 0.116950),
            (EXPOSURE, 0.100773),
            (COMPONENTS, 0.056354),
            (AUTHENTICATION, 0.049724),
            (DESERIALIZATION, 0.043094),
            (LOGGING, 0.036464),
            (FORGERY, 0.029834),
            (INJECTION, 0.012994),
        ],
        2029: [
            (AUTHENTICATION, 0.102273),
            (DESIGN, 0.087573),
            (CONFIG, 0.079029),
            (ACCESS, 0.067752),
            (EXPOSURE, 0.048304),
            (COMPONENTS, 0.028125),
            (LOGGING, 0.022336),
            (INJECTION, 0.009594),
            (DESERIALIZATION, 0.005993),
            (FORGERY, 0.004661),
        ],
    }
    forecast_df = FORECASTER.top_ten(even_base)
    result = forecast_df.select(
        "target_year", "forecast_rank", "vulnerability", F.round("confidence", 6)
    )
    assert_rows(
        result,
        [
            (year, rank, *row)
            for year, rows in expected.items()
            for rank, row in enumerate(rows, 1)
        ],
    )


def test_supports_custom_keys_and_rules(history):
    keys = ("tenant", "product")
    tenants_df = history.withColumns(
        {"tenant": F.explode(F.lit(["a", "b"])), "product": F.lit("web")}
    ).drop("segment_id")
    forecaster = Forecaster(
        utc(2030, 1, 1), [2030], rules=ForecastRules({}, {}, {}, {}, {}, {}), keys=keys
    )
    result = forecaster.top_ten(
        rankings.latest_edition(tenants_df, keys).withColumn("p", F.lit(0.1))
    )
    expected = [
        (tenant, name, 0.1 * (1 - 0.08 * index))
        for tenant in "ab"
        for index, name in enumerate(CLASS_NAMES)
    ]
    assert_rows(result, expected, "tenant", "vulnerability", "confidence")


def test_segment_column_is_optional_for_single_list(spark, history):
    score_rows = [
        {"score_id": n, "segment_id": 0, "probabilities": [0.55 - n / 10] + [0.05] * 9}
        for n in range(3)
    ]
    keyed_inputs = (
        history,
        table(spark, "class_scores", score_rows),
        top_ten(spark, PROPOSED.items()),
    )

    def run_all_steps(history, scores_df, near_term_df, keys):
        for (
            name
        ) in "latest_edition persistence rank_pivot entries_exits ranked_lists nearest_category".split():
            yield getattr(rankings, name)(history, keys)
        classes_df = rankings.latest_edition(history, keys)
        long_term_df = lists.reserved_top_ten(near_term_df, keys=keys)
        yield class_scores.top_classes(scores_df, classes_df, keys=keys)
        yield forecast_from_scores(
            scores_df.limit(0), history, replace(FORECASTER, keys=keys)
        )
        forecast_df = forecast_from_scores(
            scores_df, history, replace(FORECASTER, keys=keys)
        )
        yield lists.unique_top_ten(forecast_df, "forecast_rank", keys=keys)
        yield compare.key_changes(long_term_df, classes_df, keys)
        yield compare.rank_movement(near_term_df, history, keys)
        yield compare.forecast_diff(near_term_df, long_term_df, keys)

    unkeyed_results = run_all_steps(*(df.drop("segment_id") for df in keyed_inputs), [])
    for unkeyed_df, keyed_df in zip(
        unkeyed_results, run_all_steps(*keyed_inputs, ["segment_id"]), strict=True
    ):
        assert_same_rows(unkeyed_df, keyed_df.drop("segment_id"))


def test_later_rank_swap_can_override_earlier_swap(even_base):
    ranked_df = even_base.withColumns(
        {"target_year": F.lit(2029), "forecast_rank": F.col("list_rank")}
    )
    assert values_by_rank(FORECASTER.pin(ranked_df), "class_idx") == [
        0,
        4,
        6,
        1,
        3,
        5,
        2,
        7,
        8,
        9,
    ]
    assert values_by_rank(
        FORECASTER.pin(ranked_df.filter("class_idx < 3")), "class_idx"
    ) == [0, 1, 2]


def test_trend_factor_threshold_is_exclusive(even_base):
    factors_df = FORECASTER.with_factors(
        even_base.withColumn("target_year", F.lit(2025))
    )
    actual = dict(collect_sorted_rows(factors_df, "vulnerability", "factors"))
    assert (actual[LOGGING], actual[INJECTION]) == (
        [],
        ["Historical trend: increasing"],
    )


@pytest.mark.parametrize("years", [(), (2024, 2029)])
def test_past_or_missing_target_years_are_rejected(years):
    with pytest.raises(ValueError):
        Forecaster(utc(2025, 3, 1), years)


def test_probabilities_are_perturbed_with_standard_normal_noise(spark, larger_dir):
    rows = collect_sorted_rows(
        forecasts.perturb_scores(spark, larger_dir),
        "segment_id",
        "target_year",
        "p_before",
        "z",
        "p",
    )
    samples = [row[3] for row in rows]
    standard_error = 1 / math.sqrt(len(rows))
    assert abs(statistics.mean(samples)) < 4 * standard_error
    assert abs(statistics.stdev(samples) - 1) < 4 * standard_error
    assert (
        abs(statistics.mean(abs(z) < 1 for z in samples) - 0.6827) < 2 * standard_error
    )

    pairs_by_group = {}
    for segment, year, p_before, z, p in rows:
        pairs_by_group.setdefault((segment, year), []).append(
            (min(1, max(0.001, p_before + 0.15 * (year - 2025) * z)), p)
        )
    for weights, probabilities in (zip(*pairs) for pairs in pairs_by_group.values()):
        assert probabilities == pytest.approx(
            [weight / sum(weights) for weight in weights]
        )


def test_noise_depends_only_on_row_key(even_base):
    noisy_forecaster = replace(FORECASTER, noise=True)
    two_segments_df = even_base.unionByName(
        even_base.withColumn("segment_id", F.lit(1))
    ).repartition(5)
    assert_same_rows(
        noisy_forecaster.top_ten(two_segments_df).filter("segment_id = 0"),
        noisy_forecaster.top_ten(even_base),
    )


def test_fallback_risks_rank_below_candidates_regardless_of_confidence(spark):
    result = top_ten(spark, [(INJECTION, 0.1), (INJECTION, 0.3)])
    assert values_by_rank(result, "confidence") == [0.3] + [0.4] * 9
    assert values_by_rank(result)[:3] == [INJECTION, AUTHENTICATION, EXPOSURE]


def test_key_changes_rank_movement_and_forecast_diff(spark, history):
    names = list(PROPOSED)
    near_term_df = top_ten(spark, PROPOSED.items())
    long_term_df = lists.reserved_top_ten(near_term_df)

    assert values_by_rank(long_term_df) == [*RESERVED_RISKS, *names[:5]]
    assert compare.key_changes(near_term_df, rankings.latest_edition(history)).isEmpty()
    assert ", ".join(
        values_by_rank(compare.rank_movement(near_term_df, history), "movement")
    ) == (
        "stable, new entry, increasing, decreasing, increasing, increasing, decreasing, new entry, stable, decreasing"
    )
    expected = [
        *((name, "shift", rank, "down") for rank, name in enumerate(names[:5], 1)),
        *((name, "removed", None, None) for name in names[5:]),
        *((name, "emerging", None, None) for name in RESERVED_RISKS),
    ]
    assert_rows(
        compare.forecast_diff(near_term_df, long_term_df),
        expected,
        "vulnerability",
        "kind",
        "shift_place",
        "direction",
    )
