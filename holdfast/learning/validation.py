"""Validation schemes that assign customers to training and test sets.

Each customer is assigned a ``fold`` and an inner fold for stacking's nested cross-validation. The pair is encoded as
a ``cell``. Every training or test set is a set of cells, so all fits can filter one table without copying it.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, xxhash64

from holdfast.operators.folds import (
    NUM_FOLDS,
    SEED,
    TEST_FRACTION,
    CustomerOrdering,
    allocate_round_robin,
)
from holdfast.schema import CUSTOMER_ID, require_choice, require_columns
from holdfast.sources.store import read_published

CV_METHODS = ("stratified", "shuffled")
HOLDOUT_METHODS = ("stratified_holdout", "plain_holdout")
MAX_FOLDS = 20


@dataclass(frozen=True)
class Split:
    """A train/test split of cells, with ``inner`` splits of the training cells."""

    train: frozenset[int]
    test: frozenset[int] = frozenset()
    inner: tuple["Split", ...] = ()


@dataclass(frozen=True)
class ValidationScheme:
    """Cross-validation on folds 1 to ``folds``, or a holdout with fold 1 as the test set and fold 0 for training.

    The method 'none' has no test set and skips the scans needed for exact fold sizes. If ``folds_path`` is set, fold
    assignments are read from that table (see :meth:`given`).
    """

    method: str = "stratified"
    folds: int = NUM_FOLDS
    seed: int = SEED
    folds_path: str | None = None

    def __post_init__(self):
        require_choice(
            "validation method", self.method, (*CV_METHODS, *HOLDOUT_METHODS, "none")
        )
        if not 2 <= self.folds <= MAX_FOLDS:
            raise ValueError(
                f"the number of folds must lie from 2 to {MAX_FOLDS}, not {self.folds}"
            )

    @classmethod
    def given(cls, spark: SparkSession, folds_path: str) -> Self:
        """Create a cross-validation scheme from a table that assigns each customer one ``fold``, numbered from 1.

        If the table has a ``group_id`` column, the inner folds also keep each group together.
        """
        folds_df = read_published(spark, folds_path)
        require_columns(folds_df, [CUSTOMER_ID, "fold"], folds_path)
        fold_ids = sorted(
            row.fold or 0
            for row in folds_df.select("fold").distinct().limit(MAX_FOLDS + 1).collect()
        )
        if fold_ids != list(range(1, len(fold_ids) + 1)):
            raise ValueError(
                f"the folds of {folds_path} must be numbered from 1 without gaps"
            )
        return cls(folds=len(fold_ids), folds_path=folds_path)

    @property
    def cell_count(self) -> int:
        return (self.folds + 1) * self.folds

    def assign(self, labelled_df: DataFrame) -> DataFrame:
        """Add the ``fold`` and ``cell`` columns."""
        if self.folds_path:
            assigned_df = self._look_up(labelled_df)
        elif self.method == "none":
            assigned_df = labelled_df.withColumn(
                "cell", pmod(xxhash64(lit(self.seed), CUSTOMER_ID), lit(self.folds))
            )
        else:
            ordering = CustomerOrdering.of(
                labelled_df, self.seed, stratified=self.method.startswith("stratified")
            )
            stratum_quotas = (
                ordering.holdout_quotas(TEST_FRACTION)
                if self.method in HOLDOUT_METHODS
                else ordering.fold_quotas(self.folds)
            )
            assigned_df = ordering.cut(
                [self._cell_quotas(fold_quotas) for fold_quotas in stratum_quotas],
                "cell",
            )
        fold_col = expr(f"int(cell div {self.folds})")
        return assigned_df.withColumns(
            {"cell": col("cell").cast("smallint"), "fold": fold_col}
        )

    def test_splits(self) -> dict[int, Split]:
        """Return the train/test splits, keyed by test fold."""
        num_test_folds = (
            self.folds
            if self.method in CV_METHODS
            else int(self.method in HOLDOUT_METHODS)
        )
        splits = {}
        for fold in range(1, num_test_folds + 1):
            test = frozenset(range(fold * self.folds, (fold + 1) * self.folds))
            train = frozenset(range(self.cell_count)) - test
            splits[fold] = Split(train, test, self._inner_splits(train))
        return splits

    def final_split(self) -> Split:
        """Return the split that trains on all data. Any cross-validation splits become its inner splits, reusing fits."""
        all_cells = frozenset(range(self.cell_count))
        if self.method in CV_METHODS:
            return Split(
                all_cells,
                inner=tuple(
                    Split(split.train, split.test)
                    for split in self.test_splits().values()
                ),
            )
        return Split(all_cells, inner=self._inner_splits(all_cells))

    def _look_up(self, labelled_df: DataFrame) -> DataFrame:
        folds_df = read_published(labelled_df.sparkSession, self.folds_path)
        group_key = "group_id" if "group_id" in folds_df.columns else CUSTOMER_ID
        cell_col = col("fold") * self.folds + pmod(
            F.hash(lit(self.seed), group_key), lit(self.folds)
        )
        assigned_df = labelled_df.join(
            folds_df.select(CUSTOMER_ID, cell_col.alias("cell")), CUSTOMER_ID, "left"
        )
        if (
            invalid_count := assigned_df.groupBy(CUSTOMER_ID)
            .agg(count("cell").alias("rows"))
            .filter("rows != 1")
            .count()
        ):
            raise ValueError(
                f"{invalid_count} customer(s) do not have exactly one fold in {self.folds_path}"
            )
        return assigned_df

    def _cell_quotas(self, fold_quotas: dict[int, int]) -> dict[int, int]:
        return {
            fold * self.folds + inner_fold: cell_size
            for fold, fold_size in fold_quotas.items()
            for inner_fold, cell_size in enumerate(
                allocate_round_robin(fold_size, self.folds, start=fold * fold_size)
            )
        }

    def _inner_splits(self, cells: frozenset[int]) -> tuple[Split, ...]:
        test_sets = (
            frozenset(cell for cell in cells if cell % self.folds == inner_fold)
            for inner_fold in range(self.folds)
        )
        return tuple(Split(cells - test, test) for test in test_sets)
