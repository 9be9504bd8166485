"""Check rank probabilities against a Monte Carlo simulation that forecasts many copies of each segment."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, assert_same_rows, collect_sorted_rows, utc
from vulncast.operators.forecast import Forecaster
from vulncast.operators.uncertainty import rank_chances
from vulncast.queries.catalog import QUERIES
from vulncast.sources.tables import create_literal_table

FORECASTER = Forecaster(utc(2025, 3, 1), [2025, 2026, 2031])
RISKS = [
    "Injection",
    "Insecure Design",
    "Security Misconfiguration",
    "Cross-Site Scripting",
    *"ABCDEFGH",
]
CLASS_KEY_COLUMNS = ("segment_id", "target_year", "class_idx")


@pytest.fixture
def base(spark):
    rows = [
        (size, index, name, (index % 3 - 1) / 2, 0.4 / 2**index * (index < 9))
        for size in (1, 3, 12)
        for index, name in enumerate(RISKS[:size])
    ]
    return create_literal_table(
        spark,
        rows,
        "segment_id LONG, class_idx INT, vulnerability STRING, trend DOUBLE, p DOUBLE",
    )


def test_rank_probabilities_match_monte_carlo_frequencies(base):
    replicated_df = base.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(4000)))
    )
    noisy_df = replace(FORECASTER, noise=True, keys=["segment_id", "copy"]).top_ten(
        replicated_df
    )
    counts = Counter(
        {
            tuple(row[:-1]): row[-1]
            for row in noisy_df.groupBy(*CLASS_KEY_COLUMNS, "forecast_rank")
            .count()
            .collect()
        }
    )
    for *key, probabilities in collect_sorted_rows(
        rank_chances(base, FORECASTER), *CLASS_KEY_COLUMNS, "rank_chances"
    ):
        frequencies = np.array([counts[*key, rank] for rank in range(1, 11)]) / 4000
        tolerance = (
            0
            if key[1] == 2025
            else 0.005 + 0.15 * np.sqrt(frequencies * (1 - frequencies))
        )
        assert (np.abs(probabilities - frequencies) <= tolerance).all()


def test_rank_probabilities_are_independent_of_other_segments_and_row_order(base):
    segment_df = rank_chances(
        base.filter("segment_id = 12").orderBy(F.desc("class_idx")).repartition(3),
        FORECASTER,
    )
    assert_same_rows(
        segment_df, rank_chances(base, FORECASTER).filter("segment_id = 12")
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_ranks_match_noiseless_forecast_and_probabilities_sum_to_one_per_rank(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    result = QUERIES["forecast_uncertainty"](spark, folder).toArrow()
    ranked = collect_sorted_rows(
        QUERIES["pin_positions"](spark, folder),
        *CLASS_KEY_COLUMNS,
        "vulnerability",
        "forecast_rank",
    )
    assert_rows(
        result.drop_columns("rank_chances"),
        [(*row, rank if rank <= 10 else None) for *row, rank in ranked],
    )
    groups = {}
    for segment, year, probabilities in collect_sorted_rows(
        result, "segment_id", "target_year", "rank_chances"
    ):
        groups.setdefault((segment, year), []).append(probabilities)
    assert all(
        np.sum(rows, axis=0).tolist() == [index < len(rows) for index in range(10)]
        for rows in groups.values()
    )
