"""Scoring and persistence for a complete churn model: preprocessing, base learners and ensemble strategy."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, exp, lit

from holdfast.functions import voting
from holdfast.functions.values import typed_literal
from holdfast.learning.features import INPUTS_COL, FeatureSet
from holdfast.learning.members import BaseLearner
from holdfast.schema import BASE_PROBABILITIES
from holdfast.session import run_concurrently
from holdfast.sources import files
from holdfast.sources.store import VersionedOutput

ENSEMBLE_STRATEGIES = ("stacking", "voting", "hard_voting")


@dataclass(frozen=True, eq=False)
class ChurnModel:
    """A fitted churn model. ``strategy`` determines how the probability is computed:

    * ``logistic``: logistic regression on the features, with ``intercept`` and one coefficient each in ``weights``.
    * ``single``: the probability from the only base learner.
    * ``voting``, ``hard_voting``: a soft or hard vote of the three base learners, weighted by ``weights``.
    * ``stacking``: a meta-learner on the three base learners' probabilities. This is the fourth entry in ``members``
      if there is one, and a logistic regression otherwise.
    """

    strategy: str
    features: FeatureSet
    members: Sequence[BaseLearner] = ()
    weights: Sequence[float] = ()
    intercept: float = 0.0

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the churn ``probability`` to a batch or streaming DataFrame, plus base probabilities for an ensemble.

        Each row is scored from its own attributes and the parameters stored during training, so there is no shuffle.
        """
        return self.score_inputs(self.features.with_inputs(df)).drop(INPUTS_COL)

    def score_inputs(self, df: DataFrame) -> DataFrame:
        """Like :meth:`transform`, but for a DataFrame that already has the input array column."""
        if self.strategy == "logistic":
            return df.withColumn(
                "probability", _sigmoid(sum(self.linear_terms(), lit(self.intercept)))
            )
        features = self.features.for_trees()
        if self.strategy == "single":
            return self.members[0].with_probability(df, features, "probability")

        for learner, output_col in zip(self.members, BASE_PROBABILITIES):
            df = learner.with_probability(df, features, output_col)
        if len(self.members) > len(BASE_PROBABILITIES):
            return self.members[-1].with_probability(
                df, array(*BASE_PROBABILITIES), "probability"
            )
        if self.strategy == "stacking":
            return df.withColumn(
                "probability",
                _sigmoid(self.intercept + voting.weighted_sum(self.weights)),
            )
        vote_fn = voting.soft_vote if self.strategy == "voting" else voting.hard_vote
        return df.withColumn("probability", vote_fn(self.weights))

    def linear_terms(self) -> list[Column]:
        """Return each input's contribution to the log-odds of a logistic model."""
        inputs = col(INPUTS_COL)
        weights = iter(self.weights)
        num_numeric = len(self.features.numeric)
        terms = [
            coalesce(inputs[i], lit(0.0)) * next(weights) for i in range(num_numeric)
        ]
        for i, levels in enumerate(self.features.encoded_levels.values(), num_numeric):
            level_weights = typed_literal(
                [0.0, *(next(weights) for _ in levels)], "array<double>"
            )
            terms.append(level_weights[inputs[i].cast("int")])
        return terms

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the JSON metadata and the base learners' Spark ML models as a new version, replacing any previous one."""
        with VersionedOutput(spark, path).new_version() as model_dir:
            metadata = {
                "strategy": self.strategy,
                "features": self.features.to_document(),
                "members": run_concurrently(
                    spark,
                    [partial(learner.save, model_dir) for learner in self.members],
                ),
                "weights": list(self.weights),
                "intercept": self.intercept,
            }
            files.write_json(spark, f"{model_dir}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        store = VersionedOutput(spark, path)
        if not store.exists():
            raise FileNotFoundError(
                f"no churn model has been saved at {path}; run a training job first"
            )
        model_dir = store.current_folders()[-1]
        metadata = files.read_json(spark, f"{model_dir}/model.json")
        return cls(
            metadata["strategy"],
            FeatureSet.from_document(metadata["features"]),
            run_concurrently(
                spark,
                [
                    partial(BaseLearner.load, model_dir, learner_metadata)
                    for learner_metadata in metadata["members"]
                ],
            ),
            metadata["weights"],
            metadata["intercept"],
        )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
