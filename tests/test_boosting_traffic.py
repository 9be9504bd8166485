"""The data collected to the driver in each boosting iteration must not grow with the number of training rows."""

import pickle

import pytest
from pyspark import RDD
from tests.test_boosting import (
    LABELS,
    NO_SAMPLING_BOOSTER,
    WIDTH,
    generate_training_data,
    make_feature_df,
)

NUM_ROWS = 4000


@pytest.fixture
def collected_bytes(monkeypatch):
    sizes, original_collect = [], RDD.collect

    def collect_and_record_size(rdd):
        result = original_collect(rdd)
        sizes.append(len(pickle.dumps(result)))
        return result

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    return sizes


def test_each_iteration_collects_less_than_one_byte_per_row(spark, collected_bytes):
    NO_SAMPLING_BOOSTER.fit(
        make_feature_df(spark, *generate_training_data(NUM_ROWS)), LABELS, WIDTH
    )
    assert (
        len(collected_bytes) == NO_SAMPLING_BOOSTER.max_iterations
        and max(collected_bytes) < NUM_ROWS
    )
