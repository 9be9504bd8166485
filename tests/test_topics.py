import numpy as np

from tests.support import assert_rows, records, utc
from vulncast.operators.topics import topics_by_category


def test_topics_by_category_with_zero_counts_and_constant_share(spark):
    texts_by_month = {
        1: ["aws alpha", "npm alpha"],
        2: ["aws beta", "aws beta", "npm alpha", "beta"],
        4: [
            "AWS npm alpha",
            "aws npm alpha",
            "aws npm beta",
            "npm alpha",
            "beta",
            "beta",
        ],
    }
    rows = [
        {"description": text, "published_date": utc(2024, month, 1)}
        for month in texts_by_month
        for text in texts_by_month[month]
    ]
    result = topics_by_category(
        records(spark, *rows, {"description": "grpc gamma"}),
        {"A": ["alpha"], "G": ["gamma"]},
    )

    covariance = np.cov([1 / 2, 1 / 4, 4 / 6], [1, 1 / 4, 3 / 6], fweights=[2, 4, 6])
    correlation = round(
        covariance[0, 1] / np.sqrt(covariance[0, 0] * covariance[1, 1]), 9
    )
    expected = [
        ("has_cloud", "A", 3, 6, 6, 1.0, None),
        ("has_cloud", "Other", 3, 6, 6, 1.0, None),
        ("has_package", "A", 5, 6, 6, 5 / 3, correlation),
        ("has_package", "Other", 1, 6, 6, 1 / 3, -correlation),
    ]
    assert_rows(result, expected)
