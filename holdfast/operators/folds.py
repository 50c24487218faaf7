"""Assign cross-validation folds and holdout sets of exact sizes.

Customers are ordered by id or by a seeded hash of it, and the ordering is split into ranges of the required sizes.
Only the boundary keys are looked up. Each row is then assigned by comparing its key with those boundaries, so the
table is never shuffled and the result is deterministic under any row order, partitioning or task retry.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from holdfast.operators.ranking import find_keys_at_positions
from holdfast.operators.skew import join_group_values
from holdfast.schema import CUSTOMER_ID, LABEL, require_choice
from holdfast.session import materialize

NUM_FOLDS = 5
SEED = 42
TEST_FRACTION = 0.2

# Maps each fold method to its (shuffled, stratified) flags.
FOLD_METHODS = {
    "stratified": (True, True),
    "shuffled": (True, False),
    "contiguous": (False, False),
    "stratified_ordered": (False, True),
}

# For each stratum, a mapping from split id to customer count, in assignment order.
Quotas = Sequence[dict[int, int]]


@dataclass(frozen=True)
class CustomerOrdering:
    """A deterministic ordering of customers, with one stratum per label if ``stratified``, otherwise just one."""

    customers: DataFrame
    seed: int | None
    stratified: bool
    sizes: list[int]
    label_of_first_id: int

    @classmethod
    def of(cls, df: DataFrame, seed: int | None, stratified: bool) -> Self:
        """Create an ordering randomised by ``seed``, or sorted by id if ``seed`` is None."""
        stratum = col(LABEL) if stratified else lit(0)
        row_count, churned_count, first_label = df.agg(
            count("*"), count_if(stratum == 1), min_by(stratum, CUSTOMER_ID)
        ).first()
        return cls(
            df,
            seed,
            stratified,
            [row_count - churned_count, churned_count],
            first_label,
        )

    def fold_quotas(self, folds: int) -> Quotas:
        """Allocate each stratum round-robin to folds 1 to ``folds``, starting with the stratum of the smallest id.

        Fold sizes therefore differ by at most one, both per stratum and overall.
        """
        if folds < 2:
            raise ValueError(f"cross-validation needs at least 2 folds, not {folds}")
        offsets = (self.sizes[1], 0) if self.label_of_first_id else (0, self.sizes[0])
        return [
            dict(enumerate(allocate_round_robin(size, folds, start), 1))
            for size, start in zip(self.sizes, offsets)
        ]

    def holdout_quotas(self, test_share: float) -> Quotas:
        """Allocate ``test_share`` of the rows, rounded up and proportionally by stratum, to split 1; the rest to 0."""
        if not 0 < test_share < 1:
            raise ValueError(
                f"the test share must lie between 0 and 1, not {test_share}"
            )
        test_total = math.ceil(sum(self.sizes) * Fraction(str(test_share)))
        first_test_size = round(
            Fraction(test_total * self.sizes[0], max(sum(self.sizes), 1))
        )
        return [
            {1: test_size, 0: size - test_size}
            for size, test_size in zip(
                self.sizes, (first_test_size, test_total - first_test_size)
            )
        ]

    def cut(self, quotas: Quotas, output_col: str) -> DataFrame:
        """Split the customers according to ``quotas`` and add each one's split id as ``output_col``."""
        # The hash is one-to-one on 64-bit ids, so sort keys never collide.
        sort_key = (
            col(CUSTOMER_ID)
            if self.seed is None
            else xxhash64(lit(self.seed), CUSTOMER_ID)
        )
        keyed_df = self.customers.withColumn("_place", sort_key)
        by = [LABEL] if self.stratified else []
        ranges = [
            (label, *quota)
            for label, stratum_quotas in enumerate(quotas)
            for quota in stratum_quotas.items()
            if quota[1]
        ]
        end_positions = [end - 1 for end in accumulate(size for _, _, size in ranges)]
        boundary_keys = find_keys_at_positions(
            keyed_df,
            "_place",
            end_positions,
            sum(self.sizes),
            by,
            hashed=self.seed is not None,
        )
        stratum = LABEL if self.stratified else 0
        when_clauses = "".join(
            f"WHEN {stratum} = {label} AND _place <= {boundary_keys[end]} THEN {split_id} "
            for (label, split_id, _), end in zip(ranges, end_positions)
        )
        return keyed_df.withColumn(
            output_col, expr(f"CASE {when_clauses} END") if when_clauses else lit(0)
        ).drop("_place")


def assign_folds(
    df: DataFrame, method: str | None = None, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold`` column using ``method``. By default, folds are stratified and not shuffled."""
    method = "stratified_ordered" if method is None else method
    require_choice("fold method", method, FOLD_METHODS)
    shuffled, stratified = FOLD_METHODS[method]
    ordering = CustomerOrdering.of(df, seed if shuffled else None, stratified)
    return ordering.cut(ordering.fold_quotas(folds), "fold")


def assign_grouped_folds(
    df: DataFrame, group_col: str, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign customers with the same ``group_col`` to the same ``fold``, and add their smallest id as ``group_id``.

    A customer with a null group forms a singleton group. Group counts are balanced across folds, both per label and
    overall; a group counts as churned if any member churned.
    """
    singleton_id = when(isnull(group_col), col(CUSTOMER_ID))
    keyed_df = df.withColumn(
        "_group", struct(col(group_col).alias("name"), singleton_id.alias("alone"))
    )
    groups_df = materialize(
        keyed_df.groupBy("_group").agg(
            F.min(CUSTOMER_ID).alias(CUSTOMER_ID),
            F.max(LABEL).alias(LABEL),
            count("*").alias("_members"),
        )
    )
    group_folds_df = (
        assign_folds(groups_df, "stratified", folds, seed)
        .drop(LABEL)
        .withColumnRenamed(CUSTOMER_ID, "group_id")
    )
    return join_group_values(
        keyed_df, group_folds_df, ["_group"], "_members", groups_df.count()
    ).drop("_group", "_members")


def assign_holdout(
    df: DataFrame, stratified: bool, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``held_out`` flag that is true for a random ``test_share`` of the rows, per label if ``stratified``."""
    ordering = CustomerOrdering.of(df, seed, stratified)
    return ordering.cut(ordering.holdout_quotas(test_share), "held_out").withColumn(
        "held_out", col("held_out") == 1
    )


def allocate_round_robin(size: int, num_buckets: int, start: int = 0) -> list[int]:
    """Return the count per bucket when ``size`` items are distributed round-robin from offset ``start``."""
    return [
        len(range((bucket - start) % num_buckets, size, num_buckets))
        for bucket in range(num_buckets)
    ]
