"""Dates, forecast years and other settings used by the built-in queries."""

from datetime import datetime, timezone

AS_OF = datetime(2025, 3, 1, tzinfo=timezone.utc)
NEAR_YEAR = 2025
FAR_YEAR = 2029
TARGET_YEARS = (NEAR_YEAR, FAR_YEAR, 2031)
BACKTEST_AS_OF = datetime(2023, 1, 1, tzinfo=timezone.utc)
TIMELINE_GRAINS = ("instant", "week", "month")

# Records collected before this timestamp are used for training; the rest form the holdout set.
TRAINING_CUTOFF = datetime(2024, 7, 1, tzinfo=timezone.utc)

# Spark session config key for the pretrained sentiment model directory.
SENTIMENT_MODEL_SETTING = "spark.vulncast.sentimentModel"
