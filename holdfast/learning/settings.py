"""Tree model hyperparameters, default presets, and their mapping to Spark ML classifiers."""

import math
from dataclasses import asdict, dataclass, replace
from typing import Any, Self

from pyspark.ml.classification import Classifier, GBTClassifier, RandomForestClassifier

from holdfast.operators.folds import SEED, allocate_round_robin

# Maximum tree depth supported by Spark ML.
DEPTH_LIMIT = 30
# During forest training, executors cache a few values per row and tree, and the driver holds every node.
MAX_ROW_TREES = 25_000_000
MAX_GROWING_NODES = 5_000_000
# Below this number of trees, the feature values dominate cache usage.
CACHED_TREES = 25
# Checkpoint interval for the node ID cache. A depth-10 forest finishes before it could reuse a checkpoint.
FOREST_CHECKPOINT_PASSES = 12


@dataclass(frozen=True, kw_only=True)
class Settings:
    """Hyperparameters shared by forests and boosted trees. ``balanced`` gives both classes equal total weight."""

    model: str
    trees: int
    max_depth: int
    max_leaves: int | None = None
    balanced: bool = True
    seed: int = SEED

    def __post_init__(self):
        if self.trees < 1 or not 1 <= self.max_depth <= DEPTH_LIMIT:
            raise ValueError(
                f"a model needs at least one tree, and a depth from 1 to {DEPTH_LIMIT}: {self}"
            )

    def effective(self) -> Self:
        """Return a copy with ``max_leaves`` converted to a depth limit, since Spark ML grows trees level by level."""
        depth_limit = (
            self.max_leaves.bit_length() - 1 if self.max_leaves else DEPTH_LIMIT
        )
        return replace(
            self, max_depth=min(self.max_depth, depth_limit), max_leaves=None
        )

    def parts(self, rows: int) -> list[Self]:
        """Return the settings of the sub-models whose trees make up this model, given the training row count."""
        return [self]

    def classifier(self, rows: int) -> Classifier:
        """Build the Spark ML estimator for a training set with the given row count."""
        raise NotImplementedError

    def to_document(self) -> dict[str, Any]:
        return asdict(self)

    @staticmethod
    def from_document(document: dict[str, Any]) -> "Settings":
        return (
            GradientBoostingParams
            if "learning_rate" in document
            else RandomForestParams
        )(**document)


@dataclass(frozen=True, kw_only=True)
class RandomForestParams(Settings):
    """Random forest hyperparameters. Splits use Gini impurity and require ``ceil(min_split / 2)`` rows per child.

    With multiple trees, each trains on a bootstrap sample and each node considers ``sqrt(num_features)`` features.
    """

    min_split: int = 2

    def parts(self, rows: int) -> list[Self]:
        """Split a forest that would exceed memory into separately seeded sub-forests, as its trees are independent."""
        nodes_per_tree = min(2 ** (self.effective().max_depth + 1), rows)
        max_trees = min(
            max(MAX_ROW_TREES // rows, CACHED_TREES),
            MAX_GROWING_NODES // nodes_per_tree,
        )
        # Avoid single-tree sub-forests, which would disable both row and feature sampling.
        tree_counts = allocate_round_robin(
            self.trees, math.ceil(self.trees / max(max_trees, 3))
        )
        return [
            replace(self, trees=trees, seed=self.seed + (i << 20))
            for i, trees in enumerate(tree_counts)
        ]

    def classifier(self, rows: int) -> Classifier:
        return RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.effective().max_depth,
            minInstancesPerNode=math.ceil(self.min_split / 2),
            bootstrap=self.trees > 1,
            cacheNodeIds=True,
            checkpointInterval=FOREST_CHECKPOINT_PASSES,
            seed=self.seed,
        )


@dataclass(frozen=True, kw_only=True)
class GradientBoostingParams(Settings):
    """Hyperparameters for gradient boosting with log loss.

    Each leaf requires ``min_leaf_rows`` rows. ``min_gain`` is the minimum likelihood-ratio statistic for a split of
    the full training set; smaller nodes must achieve the same gain per row.
    """

    learning_rate: float
    row_share: float = 1.0
    column_share: float = 1.0
    min_leaf_rows: int = 4
    min_gain: float = 0.0

    def classifier(self, rows: int) -> Classifier:
        return GBTClassifier(
            maxIter=self.trees,
            stepSize=self.learning_rate,
            maxDepth=self.effective().max_depth,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.column_share)),
            minInstancesPerNode=self.min_leaf_rows,
            # Spark ML measures gain as residual variance reduction, which is four times the per-row statistic.
            minInfoGain=4 * self.min_gain / rows,
            seed=self.seed,
        )


FOREST = RandomForestParams(model="forest", trees=200, max_depth=10, min_split=5)
DEPTHWISE = GradientBoostingParams(
    model="depthwise",
    trees=200,
    learning_rate=0.05,
    max_depth=5,
    row_share=0.9,
    column_share=0.9,
)
LEAFWISE = replace(DEPTHWISE, model="leafwise", max_leaves=31, min_leaf_rows=20)
ENSEMBLE_MEMBERS = (FOREST, DEPTHWISE, LEAFWISE)

SINGLE_TREE = RandomForestParams(model="tree", trees=1, max_depth=8, min_split=20)

# Stacking meta-learners by name. None selects class-balanced logistic regression.
FINAL_MODELS = {
    "logistic": None,
    "tree": replace(SINGLE_TREE, model="final", max_depth=3),
    "forest": replace(FOREST, model="final", trees=100, max_depth=4),
}

# Small, strongly regularised model used by the adviser.
ADVISER = GradientBoostingParams(
    model="adviser",
    trees=120,
    learning_rate=0.08,
    max_depth=3,
    row_share=0.75,
    column_share=0.75,
    min_leaf_rows=20,
    min_gain=3,
    balanced=False,
)

# Models used to rank features by importance in the exploratory report.
IMPORTANCE_FOREST = RandomForestParams(
    model="forest", trees=300, max_depth=DEPTH_LIMIT, balanced=False
)
IMPORTANCE_BOOSTING = GradientBoostingParams(
    model="depthwise",
    trees=300,
    learning_rate=0.05,
    max_depth=6,
    row_share=0.8,
    column_share=0.8,
    balanced=False,
)
