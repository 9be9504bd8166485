"""Tests for model queries on a small synthetic dataset with text-determined labels, plus edge-case rows."""

import logging
from collections import Counter

import pytest

from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import assert_rows, collect_sorted_rows, utc, write_tables
from vulncast.queries.catalog import QUERIES

# Each entry is (label, description text, forecast class index of the keyword in that text).
KINDS = [
    ("Weak", "a weak cipher", 1),
    ("Splice", "a blind sql splice", 2),
    ("Reach", "ssrf through the proxy", 9),
]

SEPARABLE_ROWS = {
    record_id: {
        "record_id": record_id,
        "vuln_id": f"CLEAR-{record_id}",
        "source": "nvd",
        "collected_at": utc(2025 if record_id % 4 == 0 else 2023, 1, 1),
        "description": f"Product {record_id % 7} has {KINDS[record_id % 3][1]}",
        "severity": float(record_id % 11),
        "impact_type": KINDS[record_id % 3][0],
    }
    for record_id in range(2004, 2244)
}
LATER_RECORD_IDS = [record_id for record_id in SEPARABLE_ROWS if record_id % 4 == 0]
EDGE_CASE_ROWS = [
    {**row, "impact_type": None} for row in EDGE_CASE_TABLES["vuln_records"]
]


@pytest.fixture
def run(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {
            **EDGE_CASE_TABLES,
            "vuln_records": [*SEPARABLE_ROWS.values(), *EDGE_CASE_ROWS],
        },
    )
    return lambda name: QUERIES[name](spark, data_dir).toArrow()


@pytest.mark.parametrize(
    "name", ["forest_classifier", "score_saved_model", "stream_classify_records"]
)
def test_forest_classifies_holdout_records_correctly(run, name):
    predictions = dict(collect_sorted_rows(run(name), "record_id", "predicted_idx"))
    assert [predictions[record_id] for record_id in LATER_RECORD_IDS] == [
        KINDS[record_id % 3][2] for record_id in LATER_RECORD_IDS
    ]


@pytest.mark.parametrize(
    ("name", "column", "unlabelled"),
    [
        ("train_boosted_classifier", "predicted", 0),
        ("classify_records", "primary_category", len(EDGE_CASE_ROWS)),
    ],
)
def test_boosting_continues_while_loss_decreases_and_fits_all_labels(
    run, caplog, name, column, unlabelled
):
    with caplog.at_level(logging.INFO, "vulncast"):
        predictions = dict(collect_sorted_rows(run(name), "record_id", column))
    assert "after 200 iterations" in caplog.text
    assert len(predictions) == len(SEPARABLE_ROWS) + unlabelled
    assert all(
        predictions[record_id] == row["impact_type"]
        for record_id, row in SEPARABLE_ROWS.items()
    )


def test_evaluation_reports_perfect_precision_and_recall_on_separable_data(run):
    expected = [(label, 60, 20, 1.0, 1.0) for label, _, _ in KINDS]
    assert_rows(
        run("evaluate_classifier"),
        expected,
        "impact_type",
        "training_rows",
        "support",
        "precision",
        "recall",
    )


def test_selects_informative_features_and_drops_constant_features(run):
    selected = dict(collect_sorted_rows(run("select_features"), "feature", "selected"))
    assert (
        selected["text_cipher"]
        and selected["text_blind sql"]
        and selected["has_crypto"]
    )
    assert not (selected["has_cloud"] or selected["source_nvd"] or selected["year"])


def test_top_features_include_category_keywords(run):
    top_features = collect_sorted_rows(run("top_features"), "place", "feature")
    assert [rank for rank, _ in top_features] == list(range(1, 21))
    assert {"text_cipher", "text_sql", "text_ssrf"} <= {
        feature for _, feature in top_features
    }


def test_forecast_from_edge_case_feeds_has_one_base_probability_per_risk(run):
    result = run("forecast_from_feeds")
    assert (
        max(
            Counter(
                name
                for name, _ in set(
                    collect_sorted_rows(result, "vulnerability", "base_p")
                )
            ).values()
        )
        == 1
    )
    classes = collect_sorted_rows(run("latest_edition"), "segment_id", "class_idx")
    expected_ranks = [
        (segment, year, index + 1)
        for segment, index in classes
        if index < 10
        for year in (2025, 2029)
    ]
    assert_rows(result, expected_ranks, "segment_id", "target_year", "forecast_rank")


def test_backtest_does_not_leak_future_data(spark, tmp_path, caplog):
    def make_record(record_id, segment, year, text, **overrides):
        fields = {
            "source": "osv",
            "collected_at": utc(year, 1, 1),
            "segment_id": segment,
            "description": text,
        }
        return {
            "record_id": record_id,
            "vuln_id": f"ID-{record_id}",
            **fields,
            **overrides,
        }

    def make_edition(segment, year, *names):
        ranked_names = enumerate(names, start=1)
        return [
            {
                "segment_id": segment,
                "edition_year": year,
                "list_rank": rank,
                "original_name": name,
            }
            for rank, name in ranked_names
        ]

    vuln_records = [
        make_record(record_id, 1, 2022, "sql" if record_id % 4 else "cipher")
        for record_id in range(40)
    ]
    vuln_records += [make_record(40, 2, 2022, "sql"), make_record(41, 3, 2023, "sql")]
    # If leaked, these future records would take priority in deduplication and reassign every record in segment 1.
    vuln_records += [
        make_record(100 + n, 9, 2023, "cipher", vuln_id=f"ID-{n}", source="nvd")
        for n in range(40)
    ]
    exposure = "Sensitive Data Exposure"
    editions = (
        make_edition(1, 2019, "Old")
        + make_edition(1, 2022, "Gone", exposure, "Injection")
        + make_edition(2, 2022, "Injection")
    )
    editions += (
        make_edition(1, 2023, "Injection", "New", exposure, "New")
        + make_edition(3, 2022, "A")
        + make_edition(3, 2024, "A")
    )
    data_dir = write_tables(
        tmp_path, {"vuln_records": vuln_records, "ranking_editions": editions}
    )

    with caplog.at_level(logging.INFO, "vulncast"):
        result = QUERIES["backtest_forecast"](spark, data_dir)
    expected = [
        (1, 2023, "Injection", 40, 1, 3, 1, 0, 2),
        (1, 2023, exposure, 40, 2, 2, 3, 1, 1),
        (1, 2023, "Gone", 40, 3, 1, None, None, None),
        (1, 2023, "New", 40, None, None, 2, None, None),
    ]
    assert_rows(result.drop("base_p"), expected)
    expected_base_p = {"Injection": 0.75, exposure: 0.25, "Gone": 0, "New": None}
    assert dict(
        collect_sorted_rows(result, "vulnerability", "base_p")
    ) == pytest.approx(expected_base_p, abs=0.03)
    assert (
        "2023: over 2 risks, the forecast was off by 0.50 ranks and the old list by 1.50"
        in caplog.text
    )
