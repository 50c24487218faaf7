"""Base learners for churn models: fitted Spark ML random forests and gradient-boosted trees."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit

from holdfast.learning.linear import build_weighted_examples
from holdfast.learning.settings import GradientBoostingParams, Settings
from holdfast.operators.folds import allocate_round_robin


@dataclass(frozen=True, eq=False)
class BaseLearner:
    """A fitted tree ensemble. ``models`` holds a single model, or the sub-forests of a large random forest.

    If the training data was missing a class, ``models`` is empty and every row gets the probability ``prior``.
    """

    settings: Settings
    prior: float
    models: Sequence[GBTClassificationModel | RandomForestClassificationModel] = ()

    @classmethod
    def fit(
        cls,
        settings: Settings,
        df: DataFrame,
        vector: Column,
        class_sizes: Sequence[int],
    ) -> Self:
        """Train on labelled ``df`` using the feature ``vector``. ``class_sizes`` is the (retained, churned) counts."""
        num_retained, num_churned = map(int, class_sizes)
        prior = (num_churned + 0.5) / (num_retained + num_churned + 1)
        if not num_retained or not num_churned:
            return cls(settings, prior)
        train_df = build_weighted_examples(df, vector, class_sizes, settings.balanced)
        model = (
            settings.classifier(num_retained + num_churned)
            .setWeightCol("weight")
            .fit(train_df)
        )
        model.setFeaturesCol("_vector").setProbabilityCol(
            "_classes"
        ).setRawPredictionCol("").setPredictionCol("")
        return cls(settings, prior, [model])

    @classmethod
    def joined(cls, settings: Settings, parts: Sequence[Self]) -> Self:
        """Merge the learners fitted for each of :meth:`Settings.parts` into one."""
        return cls(
            settings, parts[0].prior, [model for part in parts for model in part.models]
        )

    def with_probability(
        self, df: DataFrame, features: Column, output_col: str
    ) -> DataFrame:
        if not self.models:
            return df.withColumn(output_col, lit(self.prior))
        df = df.withColumns(
            {"_vector": array_to_vector(features), output_col: lit(0.0)}
        )
        for model, weight in zip(self.models, self._tree_shares()):
            weighted_prob = vector_to_array(col("_classes"))[1] * weight
            df = (
                model.transform(df)
                .withColumn(
                    output_col, least(col(output_col) + weighted_prob, lit(1.0))
                )
                .drop("_classes")
            )
        return df.drop("_vector")

    def importances(self, num_features: int) -> list[float]:
        """Return normalised gain-based feature importances, or uniform importances if there are no splits."""
        return normalize_importances(self.gains(num_features))

    def gains(self, num_features: int) -> np.ndarray:
        """Return feature importances scaled by the number of trees, so they can be summed across sub-forests."""
        weighted_importances = (
            model.featureImportances.toArray() * weight
            for model, weight in zip(self.models, self._tree_shares())
        )
        return sum(weighted_importances, np.zeros(num_features)) * self.settings.trees

    def save(self, model_dir: str) -> dict[str, Any]:
        """Save the Spark ML models under ``model_dir`` and return the metadata that :meth:`load` needs."""
        for i, model in enumerate(self.models):
            model.save(_get_part_path(model_dir, self.settings, i))
        return {
            "settings": self.settings.to_document(),
            "prior": self.prior,
            "parts": len(self.models),
        }

    @classmethod
    def load(cls, model_dir: str, metadata: dict[str, Any]) -> Self:
        settings = Settings.from_document(metadata["settings"])
        model_cls = (
            GBTClassificationModel
            if isinstance(settings, GradientBoostingParams)
            else RandomForestClassificationModel
        )
        # Legacy metadata only records whether a model exists, not the number of parts.
        num_parts = (
            metadata["parts"] if "parts" in metadata else int(metadata["has_trees"])
        )
        return cls(
            settings,
            metadata["prior"],
            [
                model_cls.load(_get_part_path(model_dir, settings, i))
                for i in range(num_parts)
            ],
        )

    def _tree_shares(self) -> list[float]:
        return [
            num_trees / self.settings.trees
            for num_trees in allocate_round_robin(self.settings.trees, len(self.models))
        ]


def normalize_importances(gains: np.ndarray) -> list[float]:
    """Scale the gains to sum to 1, or return uniform importances if they are all zero."""
    return (
        (gains / gains.sum()).tolist() if gains.any() else [1 / len(gains)] * len(gains)
    )


def _get_part_path(model_dir: str, settings: Settings, part_index: int) -> str:
    return (
        f"{model_dir}/{settings.model}-{part_index}"
        if part_index
        else f"{model_dir}/{settings.model}"
    )
