"""Random forest classifier whose mean class probabilities form the basis of a forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulncast.features.matrices import ForecastFeatures
from vulncast.features.state import NotFittedError, latest_model_path, new_save
from vulncast.functions.basic import lookup
from vulncast.functions.scores import confidence_band, most_probable
from vulncast.models.labels import assign_weak_labels
from vulncast.models.trees import (
    Forest,
    ForestSettings,
    grow_forest,
    ranked_importances,
    training_matrix,
    training_rows,
)
from vulncast.operators.dedup import select_deduplicated_values
from vulncast.operators.summaries import keyword_category
from vulncast.rules.categories import CLASS_NAMES


class ForestClassifier:
    """Predicts each record's probabilities for the ten forecast classes. Trained on keyword-derived labels."""

    def __init__(self, settings: ForestSettings = ForestSettings()):
        self.settings = settings
        self.features: ForecastFeatures | None = None
        self._forest: Forest | None = None

    def fit(
        self, records: DataFrame, category: Column | str | None = None
    ) -> ForestClassifier:
        """Fit the features and the forest on the records whose ``category`` is one of the ten forecast categories.

        ``category`` is a column of custom labels, or an expression such as ``keyword_category(custom_keywords)``.
        It defaults to the category derived from the built-in keywords.
        """
        category = F.col(category) if isinstance(category, str) else category
        labelled_df = assign_weak_labels(
            records.withColumn(
                "category", keyword_category() if category is None else category
            )
        )
        train_df = training_rows(labelled_df, [*ForecastFeatures.inputs, "class_idx"])
        features = ForecastFeatures.fit(train_df)
        matrix = training_matrix(
            train_df,
            features,
            F.col("class_idx"),
            len(CLASS_NAMES),
            self.settings.max_training_rows,
        )
        self.features, self._forest = features, grow_forest(matrix, self.settings)
        return self

    def score(self, records: DataFrame, output_col: str = "probabilities") -> DataFrame:
        """Add the ten class probabilities, indexed by ``class_idx``, without dropping rows, shuffling or refitting."""
        self._require_fitted()
        scored_df = self._forest.with_probabilities(
            self.features.transform(records), output_col
        )
        return scored_df.select(*records.columns, output_col)

    def classify(self, records: DataFrame) -> DataFrame:
        """Apply `score` and add the most probable class with its ``probability`` and confidence ``band``."""
        probability = F.array_max("probabilities")
        return self.score(records).withColumns(
            {
                "predicted_idx": most_probable(F.col("probabilities")),
                "probability": probability,
                "band": confidence_band(probability),
            }
        )

    def importances(self) -> list[tuple[str, float]]:
        """Return all features with their normalised importances, in descending order."""
        self._require_fitted()
        return ranked_importances(self.features.names, self._forest.importances())

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest with its fitted features."""
        self._require_fitted()
        with new_save(spark, path) as model_dir:
            self._forest.save(spark, f"{model_dir}/forest")
            self.features.save(spark, f"{model_dir}/features")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ForestClassifier:
        """Load the most recently saved forest from ``path``."""
        model = cls()
        model_dir = latest_model_path(spark, path)
        model.features = ForecastFeatures.load(spark, f"{model_dir}/features")
        model._forest = Forest.load(spark, f"{model_dir}/forest")
        return model

    def _require_fitted(self) -> None:
        if self._forest is None:
            raise NotFittedError("Fit or load the forest first.")


def forest_records(archive_df: DataFrame) -> DataFrame:
    """Deduplicate the archive, keeping only the segment ID, collection time and the forest's input columns."""
    input_cols = [
        name for name in ForecastFeatures.inputs if name in archive_df.columns
    ]
    return select_deduplicated_values(
        archive_df, "segment_id", "collected_at", *input_cols
    ).drop("vuln_id", "source")


def class_probability(probabilities: Column, name: Column) -> Column:
    """Return the forest's probability for the class that exactly matches ``name``, or 0 for an unknown class."""
    class_idx = lookup(
        name, {class_name: index for index, class_name in enumerate(CLASS_NAMES)}
    )
    return F.coalesce(F.get(probabilities, class_idx), F.lit(0.0))
