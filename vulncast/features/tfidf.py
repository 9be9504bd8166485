"""TF-IDF over the most frequent terms.

Fitting shuffles one partial count per term and task. Weighting is row-wise and needs no shuffle.
MLlib's estimators are not used for fitting because they break ties at the vocabulary cutoff arbitrarily
and give zero weight to terms that appear in every document.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulncast.features.vectors import long_form, build_count_vectorizer
from vulncast.functions import text
from vulncast.functions.basic import string_array
from vulncast.operators.skew import SMALL_TABLE_ROWS, collect_if_small, salted_left_join

VOCABULARY_SIZE = 1000

# An in-memory collection, or a DataFrame of any size with a ``word`` column.
StopWords = Collection[str] | DataFrame


def with_words(records: DataFrame) -> DataFrame:
    """Add ``terms``: the Unicode word tokens of each description, or of a placeholder if it is blank."""
    return records.withColumn(
        "terms", text.unicode_words(text.model_text(F.col("description")))
    )


def with_unigrams_and_bigrams(records: DataFrame, stop_words: StopWords) -> DataFrame:
    """Add ``terms``: the ASCII unigrams and bigrams of each description after stop word removal.

    A stop word table too large to ship to every task is joined instead, which requires a ``record_id`` column.
    """
    local_stop_words = (
        _collect_stop_words_if_small(stop_words)
        if isinstance(stop_words, DataFrame)
        else stop_words
    )
    if local_stop_words is None:
        tokenized = _with_stop_words_removed(records, _usable(stop_words))
    else:
        tokenized = records.withColumn(
            "terms", text.ascii_words(F.col("description"), local_stop_words)
        )
    return tokenized.withColumn("terms", text.append_bigrams(F.col("terms")))


def collect_stop_words(stop_words: DataFrame) -> list[str]:
    """Collect the stop words that are valid tokens. The list is stored in the model, so its size is limited."""
    local_stop_words = _collect_stop_words_if_small(stop_words)
    if local_stop_words is None:
        raise ValueError(
            f"A model's stop list may hold up to {SMALL_TABLE_ROWS} distinct words."
        )
    return local_stop_words


def _usable(stop_words: DataFrame) -> DataFrame:
    return (
        stop_words.filter(F.col("word").rlike(r"\A[a-z]{2,}\z"))
        .select("word")
        .distinct()
    )


def _collect_stop_words_if_small(stop_words: DataFrame) -> list[str] | None:
    rows = collect_if_small(_usable(stop_words))
    return None if rows is None else sorted(row.word for row in rows)


def _with_stop_words_removed(records: DataFrame, stop_words: DataFrame) -> DataFrame:
    words = records.select(
        "record_id",
        F.posexplode(text.ascii_words(F.col("description"))).alias("seat", "word"),
    )
    flagged = salted_left_join(
        words,
        stop_words.withColumn("stops", F.lit(True)),
        "word",
        spread_by="record_id",
    )
    ordered_words = F.sort_array(F.collect_list(F.struct("seat", "word")))["word"]
    filtered = (
        flagged.filter(F.col("stops").isNull())
        .groupBy("record_id")
        .agg(ordered_words.alias("terms"))
    )
    return records.join(filtered, "record_id", "left").withColumn(
        "terms", F.coalesce("terms", string_array([]))
    )


@dataclass(frozen=True)
class Vocabulary:
    """Terms in code point order with their inverse document frequencies."""

    terms: Sequence[str]
    weights: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, size: int = VOCABULARY_SIZE) -> Vocabulary:
        """Fit a vocabulary of the ``size`` most frequent ``terms``, breaking ties by code point order."""
        # In a sorted array, a term's first occurrence differs from the previous element. Counting those
        # gives the document frequency without shuffling document ids.
        is_first_occurrence = ~F.get("terms", F.col("slot") - 1).eqNullSafe(
            F.col("term")
        )
        top_terms = (
            df.select(F.sort_array("terms").alias("terms"))
            .select("terms", F.posexplode_outer("terms").alias("slot", "term"))
            .dropna(subset="term")
            .groupBy("term")
            .agg(
                F.count("*").alias("occurrences"),
                F.count_if(is_first_occurrence).alias("holders"),
            )
            .orderBy(F.desc("occurrences"), "term")
            .limit(size)
        )
        idf = text.inverse_document_frequency(
            F.lit(float(df.count())), F.col("holders")
        )
        rows = sorted(top_terms.select("term", idf).collect())
        return cls([term for term, _ in rows], [weight for _, weight in rows])

    def vectorize(self, df: DataFrame, output_col: str) -> DataFrame:
        """Replace ``terms`` with an L2-normalised TF-IDF vector. The vocabulary must not be empty."""
        stages = [
            build_count_vectorizer(self.terms, "terms", "_counts"),
            ElementwiseProduct(
                scalingVec=Vectors.dense(self.weights),
                inputCol="_counts",
                outputCol="_weights",
            ),
            Normalizer(inputCol="_weights", outputCol=output_col),
        ]
        return PipelineModel(stages).transform(df).drop("terms", "_counts", "_weights")

    def term_weights(
        self, df: DataFrame, keep_cols: Sequence[str] = ("record_id",)
    ) -> DataFrame:
        """Return one row for each vocabulary ``term`` in each document, with its TF-IDF ``weight``."""
        if not self.terms:
            return df.select(
                *keep_cols, F.lit("").alias("term"), F.lit(0.0).alias("weight")
            ).limit(0)
        return long_form(
            self.vectorize(df, "_text"), "_text", self.terms, keep_cols
        ).toDF(*keep_cols, "term", "weight")
