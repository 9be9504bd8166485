"""Feature matrices for the forecast and per-record classifiers.

Each is fitted once and then encodes records independently, in batch or streaming, so a record's features
never depend on which other records are encoded with it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulncast.features.encoding import (
    CATEGORICAL_COLUMNS,
    fit_indicators,
    indicator_names,
)
from vulncast.features.scaling import Scaling
from vulncast.features.state import load_state, save_state
from vulncast.features.text_scores import NEUTRAL_SCORE
from vulncast.features.tfidf import (
    VOCABULARY_SIZE,
    Vocabulary,
    with_words,
    with_unigrams_and_bigrams,
)
from vulncast.features.vectors import long_form, build_count_vectorizer
from vulncast.functions.scores import imputed_severity, zero_if_missing
from vulncast.functions.tagging import topic_flags
from vulncast.functions.time import calendar_features
from vulncast.rules.categories import TOPIC_PATTERNS

# Numeric forecast inputs, each with the default used when its column is absent.
_SCORE_DEFAULTS = {
    "severity": 0.0,
    "impact_score": 0.0,
    "exploitability_score": 0.0,
    "sentiment": NEUTRAL_SCORE,
}


def _text_names(vocabulary: Vocabulary) -> list[str]:
    return [f"text_{term}" for term in vocabulary.terms]


def _assemble(
    documents: DataFrame,
    vocabulary: Vocabulary,
    extras: Sequence[Column],
    keep_cols: list[str],
) -> DataFrame:
    """Return ``keep_cols`` and a ``features`` vector of the TF-IDF weights followed by ``extras``."""
    extra_cols = {
        f"_feature_{position}": value for position, value in enumerate(extras)
    }
    df = documents.withColumns(extra_cols)
    input_cols = list(extra_cols)
    if vocabulary.terms:
        df = vocabulary.vectorize(df, "_text")
        input_cols = ["_text", *input_cols]
    return (
        VectorAssembler(inputCols=input_cols, outputCol="features")
        .transform(df)
        .select(*keep_cols, "features")
    )


@dataclass(frozen=True)
class ForecastFeatures:
    """TF-IDF weights and four standardised scores: severity, impact, exploitability and sentiment."""

    inputs: ClassVar = ("description", *_SCORE_DEFAULTS)

    vocabulary: Vocabulary
    scaling: Scaling

    @classmethod
    def fit(
        cls, records: DataFrame, vocabulary_size: int = VOCABULARY_SIZE
    ) -> ForecastFeatures:
        """Fit the vocabulary and the scaling on ``records``."""
        return cls(
            Vocabulary.fit(with_words(records), vocabulary_size),
            Scaling.fit(records, cls._scores(records)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ForecastFeatures:
        """Load the fitted state that `save` wrote to ``path``."""
        state = load_state(spark, path)
        return cls(Vocabulary(**state["vocabulary"]), Scaling(**state["scaling"]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted state to ``path``."""
        save_state(spark, path, asdict(self))

    @property
    def names(self) -> list[str]:
        """The feature names in matrix order."""
        return [*_text_names(self.vocabulary), *_SCORE_DEFAULTS]

    def transform(self, records: DataFrame) -> DataFrame:
        """Add the sparse vector column ``features``."""
        scores = self.scaling.apply(self._scores(records))
        return _assemble(
            with_words(records), self.vocabulary, list(scores.values()), records.columns
        )

    def long_form(self, records: DataFrame) -> DataFrame:
        """Return one row per record and feature, omitting absent terms but always including the four scores."""
        text_features = self.vocabulary.term_weights(with_words(records)).select(
            "record_id",
            F.concat(F.lit("text_"), "term").alias("feature"),
            F.col("weight").alias("value"),
        )
        scores = records.withColumns(self.scaling.apply(self._scores(records)))
        return text_features.unionByName(
            scores.unpivot("record_id", list(_SCORE_DEFAULTS), "feature", "value")
        )

    @staticmethod
    def _scores(records: DataFrame) -> dict[str, Column]:
        return {
            name: (
                zero_if_missing(F.col(name))
                if name in records.columns
                else F.lit(default)
            )
            for name, default in _SCORE_DEFAULTS.items()
        }


@dataclass(frozen=True)
class RecordFeatures:
    """Unigram and bigram TF-IDF weights, calendar features, severity, indicators and topic flags, in that order."""

    inputs: ClassVar = (
        "description",
        "published_date",
        "severity",
        *CATEGORICAL_COLUMNS,
    )

    stop_words: Sequence[str]
    vocabulary: Vocabulary
    indicators: Sequence[str]

    @classmethod
    def fit(
        cls,
        records: DataFrame,
        stop_words: Sequence[str],
        vocabulary_size: int = VOCABULARY_SIZE,
    ) -> RecordFeatures:
        """Fit the vocabulary and the indicator levels on ``records``."""
        vocabulary = Vocabulary.fit(
            with_unigrams_and_bigrams(records, stop_words), vocabulary_size
        )
        return cls(list(stop_words), vocabulary, fit_indicators(records))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RecordFeatures:
        """Load the fitted state that `save` wrote to ``path``."""
        state = load_state(spark, path)
        return cls(
            state["stop_words"], Vocabulary(**state["vocabulary"]), state["indicators"]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted state to ``path``."""
        save_state(spark, path, asdict(self))

    @property
    def names(self) -> list[str]:
        """The feature names in matrix order."""
        return [*self.names_before_indicators, *self.indicators, *TOPIC_PATTERNS]

    @property
    def names_before_indicators(self) -> list[str]:
        """The names of the text, calendar and severity features."""
        return [*_text_names(self.vocabulary), *self._numbers()]

    def transform(self, records: DataFrame) -> DataFrame:
        """Add the sparse vector column ``features``, ignoring terms and levels not seen during fitting."""
        return self.assemble(
            with_unigrams_and_bigrams(records, self.stop_words), records.columns
        )

    def assemble(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and the ``features`` vector for records already tokenised into ``terms``."""
        extras = list(self._numbers().values())
        if self.indicators:
            with_levels = df.withColumn("_levels", F.array_compact(indicator_names()))
            df = build_count_vectorizer(
                self.indicators, "_levels", "_indicators"
            ).transform(with_levels)
            extras.append(F.col("_indicators"))
        extras.extend(topic_flags(F.col("description")).values())
        return _assemble(df, self.vocabulary, extras, list(keep_cols))

    def long_form(
        self, records: DataFrame, keep_cols: Sequence[str] = ("record_id",)
    ) -> DataFrame:
        """Return one row per record and non-zero feature."""
        return long_form(self.transform(records), "features", self.names, keep_cols)

    @staticmethod
    def _numbers() -> dict[str, Column]:
        return {
            **calendar_features(F.col("published_date")),
            "severity": imputed_severity(F.col("severity")),
        }
