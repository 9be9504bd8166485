"""Conversions between token arrays, sparse vectors and long-format tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulncast.sources.tables import create_literal_table


def build_count_vectorizer(
    vocabulary: Sequence[str], input_col: str, output_col: str
) -> CountVectorizerModel:
    """Build a stage that converts a token array to a sparse count vector, ignoring out-of-vocabulary tokens."""
    return CountVectorizerModel.from_vocabulary(
        list(vocabulary), inputCol=input_col, outputCol=output_col
    )


def long_form(
    df: DataFrame,
    vector_col: str,
    feature_names: Sequence[str],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Explode a vector column into one row per non-zero element, with ``keep_cols``, ``feature`` and ``value``.

    The feature names are safe to broadcast because fitting limits their number.
    """
    name_lookup = create_literal_table(
        df.sparkSession, enumerate(feature_names), "position INT, feature STRING"
    )
    elements = (
        df.select(*keep_cols, F.unwrap_udt(vector_col).alias("vector"))
        .select(*keep_cols, "vector.indices", "vector.values")
        .select(
            *keep_cols, "indices", F.posexplode_outer("values").alias("slot", "value")
        )
        .filter(F.col("value") != 0)
    )
    # Dense vectors have no indices, so fall back to the array position.
    indexed = elements.withColumn(
        "position", F.coalesce(F.get("indices", "slot"), "slot")
    )
    return indexed.join(F.broadcast(name_lookup), "position").select(
        *keep_cols, "feature", "value"
    )
