"""Concurrent training of Spark ML models on splits of one customer table, with identical fits deduplicated."""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from statistics import fmean
from threading import Lock, Semaphore
from typing import NamedTuple, Self

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, expr, lit

from holdfast.functions.risk import predicted_class
from holdfast.functions.voting import VOTE_WEIGHTS
from holdfast.learning.features import INPUTS_COL, FeatureSet
from holdfast.learning.linear import LinearFit, fit_logistic, pack_examples
from holdfast.learning.members import BaseLearner, normalize_importances
from holdfast.learning.model import ENSEMBLE_STRATEGIES, ChurnModel
from holdfast.learning.settings import ENSEMBLE_MEMBERS, FINAL_MODELS, Settings
from holdfast.learning.validation import ValidationScheme, Split
from holdfast.operators import metrics
from holdfast.schema import BASE_PROBABILITIES, CUSTOMER_ID, LABEL, require_choice
from holdfast.session import action_pool, run_concurrently, materialize, parallelism

# Each tree level runs as a Spark job, so partitions must be large enough to justify the task overhead.
MIN_PARTITION_ROWS = 20_000
# A boosting task scans its cached rows several times, plus once for each iteration it has to recompute.
MAX_PARTITION_ROWS = 250_000
# A fit spends most of its time waiting for its next job. This covers three base learners on five folds and all data.
MAX_CONCURRENT_FITS = 18
# Each running fit caches its own copy of the rows. This many partitions per core, across all fits, keeps cores busy.
PARTITIONS_PER_CORE = 2


@dataclass(frozen=True)
class TrainingConfig:
    """A :class:`ChurnModel` strategy and its training parameters.

    ``final_model`` names the stacking meta-learner, and ``balanced`` enables class weights for the logistic strategy.
    """

    strategy: str = "stacking"
    members: tuple[Settings, ...] = ENSEMBLE_MEMBERS
    vote_weights: tuple[float, ...] = VOTE_WEIGHTS
    final_model: str = "logistic"
    balanced: bool = True

    def __post_init__(self):
        require_choice(
            "strategy", self.strategy, (*ENSEMBLE_STRATEGIES, "logistic", "single")
        )
        require_choice("final model", self.final_model, FINAL_MODELS)
        if (
            len(self.vote_weights) != len(VOTE_WEIGHTS)
            or min(self.vote_weights) < 0
            or not any(self.vote_weights)
        ):
            raise ValueError(
                f"a vote needs three weights, none negative and not all 0; got {self.vote_weights}"
            )

    @classmethod
    def single(cls, settings: Settings) -> Self:
        return cls("single", (settings,))


class TreeFitTask(NamedTuple):
    """The settings of a tree model and the cells to train it on."""

    settings: Settings
    cells: frozenset[int]


class Trainer:
    """Trains models on labelled customers that are preprocessed, assigned to folds and materialized once.

    Rows are partitioned and sorted by ID, so Spark ML sampling does not depend on the partitioning of the input.
    """

    def __init__(
        self,
        labelled_df: DataFrame,
        features: FeatureSet,
        scheme: ValidationScheme = ValidationScheme(),
    ):
        self.spark = labelled_df.sparkSession
        self.features = features
        self.scheme = scheme
        row_count = labelled_df.count()
        active_cores = max(
            1, min(parallelism(self.spark), row_count // MIN_PARTITION_ROWS)
        )
        num_partitions = active_cores * max(
            1, math.ceil(row_count / (active_cores * MAX_PARTITION_ROWS))
        )
        assigned_df = scheme.assign(
            features.with_inputs(labelled_df).select(CUSTOMER_ID, LABEL, INPUTS_COL)
        )
        self.rows = materialize(_repartition_by_id(assigned_df, num_partitions))
        self._partitions = num_partitions
        self._sizes = np.zeros((scheme.cell_count, 2), np.int64)
        for cell, label, size in self.rows.groupBy("cell", LABEL).count().collect():
            self._sizes[cell, label] = size
        self._recalls: dict[Settings, float] = {}
        self._vectors: dict[int, DataFrame] = {}
        self._storing_vectors = Lock()
        self._slots = PARTITIONS_PER_CORE * parallelism(self.spark)
        self._most_fits = max(
            1,
            min(
                MAX_CONCURRENT_FITS,
                self._slots * MAX_PARTITION_ROWS // max(row_count, 1),
            ),
        )
        self._turns = Semaphore(self._most_fits)

    @classmethod
    def prepared(
        cls,
        labelled_df: DataFrame,
        scheme: ValidationScheme = ValidationScheme(),
        derive: bool = False,
    ) -> Self:
        """Create a trainer on the standard features, learning imputation values and categories from ``labelled_df``."""
        return cls(labelled_df, FeatureSet.fit(labelled_df, derive=derive), scheme)

    def fit_each(
        self, requests: Sequence[tuple[TrainingConfig, Split]]
    ) -> Iterator[ChurnModel]:
        """Fit each config on its split's training cells, yielding models in order as soon as they are ready.

        Trees for later models train in the background. Identical fits are shared and released after their last use.
        """
        self._require_examples()
        ref_counts = Counter(
            task for request in requests for task in _plan_tree_fits(*request)
        )
        with action_pool(self.spark, MAX_CONCURRENT_FITS) as submit:
            futures = {
                task: submit(partial(self._fit_member, task)) for task in ref_counts
            }
            for config, split in requests:
                yield self._assemble(
                    config,
                    split,
                    {
                        task: futures[task].result()
                        for task in _plan_tree_fits(config, split)
                    },
                )
                ref_counts.subtract(_plan_tree_fits(config, split))
                futures = {
                    task: future for task, future in futures.items() if ref_counts[task]
                }

    def fit(self, requests: Sequence[tuple[TrainingConfig, Split]]) -> list[ChurnModel]:
        return list(self.fit_each(requests))

    def fit_on_everyone(self, config: TrainingConfig) -> ChurnModel:
        return self.fit([(config, self.scheme.final_split())])[0]

    def fit_logistic(self, cells: frozenset[int], balanced: bool = True) -> LinearFit:
        train_df = self.rows.filter(_in_cells(cells))
        packed_df = (
            None if self._packed is None else self._packed.filter(_in_cells(cells))
        )
        return fit_logistic(
            train_df,
            self.features.spelt_out(),
            self.class_sizes(cells),
            balanced,
            packed_df,
        )

    def importances(self, settings: Settings, cells: frozenset[int]) -> list[float]:
        """Fit a model on ``cells`` and return its feature importances, releasing each sub-model once it is read."""
        self._require_examples()
        gains = self._fit_parts(
            TreeFitTask(settings, cells),
            lambda part: part.gains(len(self.features.names)),
        )
        return normalize_importances(sum(gains))

    def predict(self, model: ChurnModel, cells: frozenset[int]) -> DataFrame:
        """Return the model's predictions for the customers in ``cells``."""
        scored_df = model.score_inputs(self.rows.filter(_in_cells(cells))).drop(
            INPUTS_COL, "cell"
        )
        return scored_df.withColumn("predicted", predicted_class(col("probability")))

    def predict_all(
        self, jobs: Sequence[tuple[ChurnModel, frozenset[int]]]
    ) -> DataFrame:
        """Union predictions by ``job`` index, materializing each first so that no query plan holds all the trees."""

        def materialize_predictions(job_index: int) -> DataFrame:
            return materialize(
                self.predict(*jobs[job_index]).withColumn("job", lit(job_index))
            )

        prediction_dfs = run_concurrently(
            self.spark, [partial(materialize_predictions, i) for i in range(len(jobs))]
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            prediction_dfs,
        )

    def held_out_predictions(self, configs: Sequence[TrainingConfig]) -> DataFrame:
        """Return out-of-fold predictions for each config. The ``recipe`` column is the index into ``configs``."""
        requests = [
            (config, split)
            for split in self.scheme.test_splits().values()
            for config in configs
        ]
        predictions_df = self.predict_all(
            [
                (model, split.test)
                for model, (_, split) in zip(self.fit(requests), requests)
            ]
        )
        return predictions_df.withColumn("recipe", col("job") % len(configs)).drop(
            "job"
        )

    def cross_validate(self, configs: Sequence[TrainingConfig]) -> DataFrame:
        """Return mean held-out metrics and composite scores per config. ``recipe`` is the index into ``configs``."""
        return compute_mean_scores(self.held_out_predictions(configs))

    def mean_recalls(self, candidates: Sequence[Settings]) -> list[float]:
        """Return each candidate's held-out churn recall, averaged over folds. A fold without churners counts as 0."""
        self._require_examples()
        splits = list(self.scheme.test_splits().values())

        def compute_recall(settings: Settings, split: Split) -> float:
            model = ChurnModel(
                "single",
                self.features,
                [self._fit_member(TreeFitTask(settings, split.train))],
            )
            return (
                self.predict(model, split.test)
                .filter(col(LABEL) == 1)
                .agg(avg("predicted"))
                .first()[0]
                or 0.0
            )

        uncached = [
            params
            for params in dict.fromkeys(c.effective() for c in candidates)
            if params not in self._recalls
        ]
        recalls = iter(
            run_concurrently(
                self.spark,
                [
                    partial(compute_recall, params, split)
                    for params in uncached
                    for split in splits
                ],
            )
        )
        self._recalls |= {
            params: fmean(next(recalls) for _ in splits) for params in uncached
        }
        return [self._recalls[candidate.effective()] for candidate in candidates]

    def class_sizes(self, cells: frozenset[int]) -> np.ndarray:
        """Return the counts of retained and churned customers in ``cells``."""
        return self._sizes[list(cells)].sum(axis=0)

    @cached_property
    def _packed(self) -> DataFrame | None:
        """The packed training data shared by all logistic regression fits."""
        return pack_examples(self.rows, self.features.spelt_out(), col("cell"))

    def _tree_vectors(self, num_fits: int) -> DataFrame:
        """Return the tree training data, materialized because every job in a fit serializes its input's plan.

        Each task sends statistics for all nodes, so concurrent fits that share the cores use fewer partitions each.
        """
        concurrency = min(num_fits, self._most_fits)
        num_partitions = (
            min(self._partitions, math.ceil(self._slots / concurrency))
            if concurrency > 1
            else self._partitions
        )
        with self._storing_vectors:
            if num_partitions not in self._vectors:
                df = (
                    self.rows
                    if num_partitions == self._partitions
                    else _repartition_by_id(self.rows, num_partitions)
                )
                self._vectors[num_partitions] = materialize(
                    _vectorize_features(df, self.features)
                )
            return self._vectors[num_partitions]

    def _fit_member(self, task: TreeFitTask) -> BaseLearner:
        return BaseLearner.joined(
            task.settings, self._fit_parts(task, lambda part: part)
        )

    def _fit_parts[T](
        self, task: TreeFitTask, extract: Callable[[BaseLearner], T]
    ) -> list[T]:
        """Fit the task's sub-models concurrently and return the result of ``extract`` for each."""
        class_sizes = self.class_sizes(task.cells)
        parts = task.settings.parts(max(int(class_sizes.sum()), 1))
        train_df = self._tree_vectors(
            max(len(parts), len(self.scheme.test_splits()))
        ).filter(_in_cells(task.cells))

        def fit_part(settings: Settings) -> T:
            with self._turns:
                return extract(
                    BaseLearner.fit(settings, train_df, col("vector"), class_sizes)
                )

        return run_concurrently(
            self.spark, [partial(fit_part, settings) for settings in parts]
        )

    def _assemble(
        self,
        config: TrainingConfig,
        split: Split,
        learners: dict[TreeFitTask, BaseLearner],
    ) -> ChurnModel:
        if config.strategy == "logistic":
            linear_fit = self.fit_logistic(split.train, config.balanced)
            return ChurnModel(
                "logistic",
                self.features,
                weights=linear_fit.weights,
                intercept=linear_fit.intercept,
            )

        def build_ensemble(strategy: str, cells: frozenset[int]) -> ChurnModel:
            members = [
                learners[TreeFitTask(settings, cells)] for settings in config.members
            ]
            return ChurnModel(strategy, self.features, members, config.vote_weights)

        if config.strategy != "stacking":
            return build_ensemble(config.strategy, split.train)
        out_of_fold_df = self.predict_all(
            [
                (build_ensemble("voting", inner.train), inner.test)
                for inner in split.inner
            ]
        )
        return fit_stacking_model(
            build_ensemble("voting", split.train),
            config,
            out_of_fold_df,
            self.class_sizes(split.train),
        )

    def _require_examples(self) -> None:
        if not self._sizes.any():
            raise ValueError("there are no labelled customers to train on")
        if not self.features.names:
            raise ValueError("there are no features to train on")


def fit_stacking_model(
    ensemble: ChurnModel,
    config: TrainingConfig,
    out_of_fold_df: DataFrame,
    class_sizes: Sequence[int],
) -> ChurnModel:
    """Fit a meta-learner on the out-of-fold probabilities of the ensemble's members and return the stacked model."""
    probability_cols = [col(name) for name in BASE_PROBABILITIES]
    if settings := FINAL_MODELS[config.final_model]:
        meta_learner = BaseLearner.fit(
            settings,
            out_of_fold_df,
            array_to_vector(array(*probability_cols)),
            class_sizes,
        )
        return replace(
            ensemble,
            strategy="stacking",
            members=[*ensemble.members, meta_learner],
            weights=(),
        )
    linear_fit = fit_logistic(out_of_fold_df, probability_cols, class_sizes)
    return replace(
        ensemble,
        strategy="stacking",
        weights=linear_fit.weights,
        intercept=linear_fit.intercept,
    )


def evaluate_folds(
    predictions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute per-fold metrics from the output of :meth:`Trainer.predict`."""
    outcomes_df = predictions_df.withColumns(
        {"attrited": col(LABEL) == 1, "predicted": col("predicted") == 1}
    )
    return metrics.evaluate(outcomes_df, [*group_cols, "fold"])


def compute_mean_scores(predictions_df: DataFrame) -> DataFrame:
    """Compute mean metrics and composite scores per ``recipe`` from :meth:`Trainer.held_out_predictions`."""
    return materialize(
        metrics.mean_over_folds(evaluate_folds(predictions_df, ["recipe"]), ["recipe"])
    )


def _repartition_by_id(df: DataFrame, num_partitions: int) -> DataFrame:
    return df.repartition(num_partitions, CUSTOMER_ID).sortWithinPartitions(CUSTOMER_ID)


def _vectorize_features(df: DataFrame, features: FeatureSet) -> DataFrame:
    """Select ``cell``, label and ``vector``. One-hot features are sparse, as a fit checks each stored value 3 times."""
    # Declaring the vector size saves Spark ML a job to infer it.
    size_metadata = {"ml_attr": {"num_attrs": len(features.names)}}
    dense_df = df.select(
        "cell",
        LABEL,
        array_to_vector(features.for_trees()).alias("vector", metadata=size_metadata),
    )
    if not features.encoded_levels:
        return dense_df
    compressed_df = VectorAssembler(
        inputCols=["vector"], outputCol="compressed"
    ).transform(dense_df)
    return compressed_df.select(
        "cell", LABEL, col("compressed").alias("vector", metadata=size_metadata)
    )


def _in_cells(cells: frozenset[int]) -> Column:
    return expr(f"cell IN ({', '.join(map(str, sorted(cells)))})")


def _plan_tree_fits(config: TrainingConfig, split: Split) -> list[TreeFitTask]:
    if config.strategy == "logistic":
        return []
    splits = [split, *split.inner] if config.strategy == "stacking" else [split]
    return [
        TreeFitTask(settings, s.train)
        for settings in reversed(config.members)
        for s in splits
    ]
