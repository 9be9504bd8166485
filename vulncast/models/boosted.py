"""Per-record classifier: feature selection, standardisation and gradient-boosted trees trained on analyst labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulncast.features.encoding import fit_labels, label_index
from vulncast.features.matrices import RecordFeatures
from vulncast.features.state import (
    NotFittedError,
    latest_model_path,
    load_state,
    new_save,
    save_state,
)
from vulncast.functions.basic import string_array
from vulncast.functions.scores import confidence_band, top_k_classes, most_probable
from vulncast.models.boosting import Booster
from vulncast.models.tree_ensemble import TreeEnsemble
from vulncast.models.trees import (
    MAX_TRAINING_ROWS,
    ranked_importances,
    training_matrix,
    training_rows,
)
from vulncast.session import materialize
from vulncast.sources.tables import ensure_min_partitions

EXPLAINED_FEATURES = 10

# Sample few features per tree so that importance is spread across correlated features.
FEATURE_SELECTOR = Booster(max_iterations=100, feature_sampling=0.1, max_bins=4)


@dataclass(frozen=True)
class BoostingSettings:
    """Boosters for feature selection and final training, and the row limit that applies to both."""

    booster: Booster = Booster()
    selection: Booster = FEATURE_SELECTOR
    max_training_rows: int = MAX_TRAINING_ROWS


@dataclass(frozen=True)
class FeatureSelection:
    """Features fitted on labelled records, with their boosted-tree importances."""

    features: RecordFeatures
    labels: list[str]
    importances: list[float]
    matrix: DataFrame

    @classmethod
    def fit(
        cls,
        records: DataFrame,
        stop_words: Sequence[str],
        settings: BoostingSettings = BoostingSettings(),
    ) -> FeatureSelection:
        """Fit on the records that have an ``impact_type``, and keep their ``matrix`` for further training."""
        train_df = training_rows(
            records.dropna(subset="impact_type"),
            [*RecordFeatures.inputs, "impact_type"],
        )
        features = RecordFeatures.fit(train_df, stop_words)
        labels = fit_labels(train_df)
        sample_df = training_matrix(
            train_df,
            features,
            label_index(labels),
            len(labels),
            settings.max_training_rows,
        )
        # The sample's partitioning and row order are fixed, so the generated keys are stable across runs.
        key = F.monotonically_increasing_id().alias("key")
        label = F.col("label").cast("int")
        matrix = materialize(
            ensure_min_partitions(sample_df.select(key, label, "features"))
        )
        width = len(features.names)
        trees, _ = settings.selection.fit(
            matrix.withColumn("values", vector_to_array("features")), len(labels), width
        )
        importances = trees.importances(width)
        if not importances.any():
            # With no splits there is no basis for dropping any feature, so use uniform importances.
            importances = np.full(len(importances), 1 / len(importances))
        return cls(features, labels, importances.tolist(), matrix)

    @property
    def selected(self) -> list[int]:
        """The indices of the features whose importance is at least the mean."""
        threshold = min(np.mean(self.importances), max(self.importances))
        return [
            index
            for index, importance in enumerate(self.importances)
            if importance >= threshold
        ]


class BoostedClassifier:
    """Predicts a record's ``impact_type`` with a single multiclass `TreeEnsemble`."""

    def __init__(self, settings: BoostingSettings = BoostingSettings()):
        self.settings = settings
        self.labels: list[str] = []
        self.training_losses: list[float] = []
        self.features: RecordFeatures | None = None
        self._selected: list[int] = []
        self._scaler: StandardScalerModel | None = None
        self._ensemble: TreeEnsemble | None = None

    def fit(self, records: DataFrame, stop_words: Sequence[str]) -> BoostedClassifier:
        """Fit features, selection, standardisation and trees on the records that have an ``impact_type``."""
        selection = FeatureSelection.fit(records, stop_words, self.settings)
        self.labels, self.features, self._selected = (
            selection.labels,
            selection.features,
            selection.selected,
        )

        # Standardisation is per column, so applying it after feature selection gives the same values. Skip
        # mean centring: it does not affect tree splits and would make the matrix dense.
        selected_df = self._slice(selection.matrix, self._selected, "_selected")
        self._scaler = StandardScaler(inputCol="_selected", outputCol="_scaled").fit(
            selected_df
        )
        train_df = self._scaler.transform(selected_df).withColumn(
            "values", vector_to_array("_scaled")
        )
        self._ensemble, self.training_losses = self.settings.booster.fit(
            train_df, len(self.labels), len(self._selected)
        )
        return self

    def score(self, records: DataFrame) -> DataFrame:
        """Add ``probabilities``, in the order of `labels`, and the ``predicted`` label."""
        predicted = F.get(
            string_array(self.labels), most_probable(F.col("probabilities"))
        )
        return self._encode_and_score(records).select(
            *records.columns, predicted.alias("predicted"), "probabilities"
        )

    def explain(self, records: DataFrame) -> DataFrame:
        """Add the three most probable labels, a confidence band and the values of the most important features."""
        scored_df = self._encode_and_score(records).withColumn(
            "_leaders", top_k_classes(F.col("probabilities"), 3)
        )
        top_features = [name for name, _ in self.importances()[:EXPLAINED_FEATURES]]
        scored_df = self._slice(
            scored_df, list(map(self.features.names.index, top_features)), "_leading"
        ).withColumns(
            {
                "_names": F.transform(
                    "_leaders", lambda index: F.get(string_array(self.labels), index)
                ),
                "_shares": F.transform(
                    "_leaders", lambda index: F.get("probabilities", index)
                ),
            }
        )
        return scored_df.select(
            *records.columns,
            F.get("_names", 0).alias("primary_category"),
            F.get("_shares", 0).alias("probability"),
            confidence_band(F.get("_shares", 0)).alias("confidence"),
            F.slice("_names", 2, 2).alias("alternatives"),
            F.slice("_shares", 2, 2).alias("alternative_probabilities"),
            string_array(top_features).alias("top_features"),
            vector_to_array("_leading").alias("top_values"),
        )

    @property
    def iterations(self) -> int:
        """The number of boosting iterations retained in the model."""
        self._require_fitted()
        return self._ensemble.iterations

    @property
    def training_log_loss(self) -> float:
        """The log-loss of the retained trees on the training set."""
        return self.training_losses[self.iterations - 1]

    def importances(self) -> list[tuple[str, float]]:
        """Return the selected features with their normalised importances, in descending order."""
        self._require_fitted()
        names = self.features.names
        importances = self._ensemble.importances(len(self._selected))
        return ranked_importances(
            [names[index] for index in self._selected], importances
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees with all preprocessing and the label names."""
        self._require_fitted()
        summary = {
            "labels": self.labels,
            "selected": self._selected,
            "training_losses": self.training_losses,
        }
        with new_save(spark, path) as model_dir:
            self._scaler.write().overwrite().save(f"{model_dir}/scaler")
            self._ensemble.save(spark, model_dir)
            self.features.save(spark, f"{model_dir}/features")
            save_state(spark, f"{model_dir}/summary", summary)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedClassifier:
        """Load the most recently saved classifier from ``path``."""
        model = cls()
        model_dir = latest_model_path(spark, path)
        summary = load_state(spark, f"{model_dir}/summary")
        model.labels, model._selected = summary["labels"], summary["selected"]
        model.training_losses = summary["training_losses"]
        model.features = RecordFeatures.load(spark, f"{model_dir}/features")
        model._scaler = StandardScalerModel.load(f"{model_dir}/scaler")
        model._ensemble = TreeEnsemble.load(spark, model_dir)
        return model

    def _encode_and_score(self, records: DataFrame) -> DataFrame:
        self._require_fitted()
        selected_df = self._slice(
            self.features.transform(records), self._selected, "_selected"
        )
        scaled_df = self._scaler.transform(selected_df)
        return self._ensemble.with_probabilities(
            scaled_df, vector_to_array("_scaled"), len(self._selected)
        )

    @staticmethod
    def _slice(encoded_df: DataFrame, indices: list[int], output_col: str) -> DataFrame:
        return VectorSlicer(
            inputCol="features", outputCol=output_col, indices=indices
        ).transform(encoded_df)

    def _require_fitted(self) -> None:
        if self._ensemble is None:
            raise NotFittedError("Fit or load the classifier first.")
