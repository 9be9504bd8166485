"""Long-format features for the per-record classifier, with no limit on stop words or categorical levels.

A model has to ship both to every task. Here they remain DataFrames, broadcast when small and joined otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulncast.features.encoding import (
    CATEGORICAL_COLUMNS,
    NAME_INDEX_SCHEMA,
    index_distinct_values,
    explode_indicators,
)
from vulncast.features.matrices import RecordFeatures
from vulncast.features.state import load_state, save_state
from vulncast.features.tfidf import Vocabulary, with_unigrams_and_bigrams
from vulncast.features.vectors import long_form
from vulncast.operators.skew import adaptive_left_join
from vulncast.rules.categories import TOPIC_PATTERNS
from vulncast.sources.tables import create_literal_table, overwrite_table


@dataclass(frozen=True)
class LongMatrix:
    """Long-format equivalent of `RecordFeatures`. ``levels`` holds each indicator's ``position`` and ``name``."""

    stop_words: DataFrame
    vocabulary: Vocabulary
    levels: DataFrame

    @classmethod
    def fit(cls, records: DataFrame, stop_words: DataFrame) -> LongMatrix:
        """Fit the vocabulary and the indicator levels on ``records``."""
        levels = index_distinct_values(
            explode_indicators(records, CATEGORICAL_COLUMNS), ["column", "feature"]
        )
        return cls(
            stop_words,
            Vocabulary.fit(with_unigrams_and_bigrams(records, stop_words)),
            levels,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LongMatrix:
        """Load the fitted state that `save` wrote to ``path``."""
        stop_words, levels = (
            spark.read.parquet(f"{path}/{name}") for name in ("stop_words", "levels")
        )
        return cls(stop_words, Vocabulary(**load_state(spark, path)), levels)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted state under ``path``."""
        overwrite_table(self.stop_words, path, "stop_words")
        overwrite_table(self.levels, path, "levels")
        save_state(spark, path, asdict(self.vocabulary))

    def names(self) -> DataFrame:
        """Return the matrix ``position`` and ``name`` of every feature."""
        leading_names = self._without_indicators.names_before_indicators
        fixed_rows = [
            *enumerate(leading_names),
            *enumerate(TOPIC_PATTERNS, len(leading_names) + self.levels.count()),
        ]
        indicators = self.levels.withColumn(
            "position", F.col("position") + len(leading_names)
        )
        return create_literal_table(
            self.levels.sparkSession, fixed_rows, NAME_INDEX_SCHEMA
        ).unionByName(indicators)

    def encode(
        self, df: DataFrame, keep_cols: Sequence[str] = ("record_id",)
    ) -> DataFrame:
        """Return ``keep_cols``, ``feature`` and ``value`` per non-zero feature, ignoring unseen terms and levels."""
        base_features = self._without_indicators
        vectors = base_features.assemble(
            with_unigrams_and_bigrams(df, self.stop_words), keep_cols
        )
        lookup = self.levels.select(
            F.col("name").alias("feature"), F.lit(1.0).alias("value")
        )
        joined = adaptive_left_join(
            explode_indicators(df, CATEGORICAL_COLUMNS, *keep_cols),
            lookup,
            "feature",
            keep_cols[0],
        )
        matched_indicators = joined.filter(F.col("value").isNotNull()).drop("column")
        return long_form(
            vectors, "features", base_features.names, keep_cols
        ).unionByName(matched_indicators)

    @property
    def _without_indicators(self) -> RecordFeatures:
        return RecordFeatures((), self.vocabulary, ())
