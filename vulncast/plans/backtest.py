"""Backtest a forecast as of a past date, using the previous edition as the baseline."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulncast.functions.time import as_utc
from vulncast.models.forest import ForestClassifier, forest_records
from vulncast.operators.forecast import Forecaster
from vulncast.operators.rankings import SEGMENT
from vulncast.operators.relational import union_by_name
from vulncast.plans.forecast import compute_segment_base_probabilities
from vulncast.session import materialize
from vulncast.sources.tables import overwrite_table

log = logging.getLogger(__name__)

_KEY_COLUMNS = ("segment_id", "target_year", "vulnerability")
_VALUE_COLUMNS = ("records", "base_p", "forecast_rank", "previous_rank", "actual_rank")
_LOGGED_YEARS = 50


def backtest_forecast(
    records: DataFrame, history: DataFrame, as_of: datetime, output_dir: str
) -> DataFrame:
    """Forecast every edition from the year of ``as_of`` onward using point-in-time data.

    The forecast uses only records collected before ``as_of`` and editions from earlier years. Writes and returns
    ``backtest``, with the forecast, previous and actual rank of every risk in the last known or target edition.
    Also writes ``backtest_errors``, the mean absolute errors of the forecast and the baseline per target year.
    """
    as_of = as_utc(as_of)
    train_df = materialize(
        forest_records(records.filter(F.col("collected_at") < as_of))
    )
    is_past = F.col("edition_year") < as_of.year
    classes = compute_segment_base_probabilities(
        ForestClassifier().fit(train_df), train_df, history.filter(is_past), SEGMENT
    )
    actuals = history.filter(~is_past).withColumnsRenamed(
        {"edition_year": "target_year", "list_rank": "actual_rank"}
    )
    base_df = materialize(
        classes.join(actuals.select(*_KEY_COLUMNS[:2]).distinct(), "segment_id")
    )

    rank_dfs = [
        base_df.select(
            *_KEY_COLUMNS,
            "records",
            "base_p",
            F.col("list_rank").alias("previous_rank"),
        ),
        Forecaster(as_of, [as_of.year])
        .top_ten(base_df)
        .select(*_KEY_COLUMNS, "forecast_rank"),
        actuals.select(*_KEY_COLUMNS, "actual_rank"),
    ]
    ranks = (
        union_by_name(rank_dfs)
        .groupBy(*_KEY_COLUMNS)
        .agg(*[F.min(name).alias(name) for name in _VALUE_COLUMNS])
        .withColumn(
            "records", F.max("records").over(Window.partitionBy(*_KEY_COLUMNS[:2]))
        )
        .filter(F.col("records").isNotNull())
        .withColumn(
            "forecast_error", F.abs(F.col("forecast_rank") - F.col("actual_rank"))
        )
        .withColumn(
            "baseline_error", F.abs(F.col("previous_rank") - F.col("actual_rank"))
        )
    )
    result = overwrite_table(ranks, output_dir, "backtest")
    errors = overwrite_table(mean_errors(result), output_dir, "backtest_errors")
    for row in errors.orderBy("target_year").take(_LOGGED_YEARS):
        log.info(
            "%d: over %d risks, the forecast was off by %.2f ranks and the old list by %.2f",
            *row,
        )
    return result


def mean_errors(backtest: DataFrame) -> DataFrame:
    """Average the forecast and baseline errors per target year, over the ``risks`` where both are non-null."""
    error_cols = ["forecast_error", "baseline_error"]
    means = [F.avg(name).alias(f"mean_{name}") for name in error_cols]
    return (
        backtest.dropna(subset=error_cols)
        .groupBy("target_year")
        .agg(F.count("*").alias("risks"), *means)
    )
