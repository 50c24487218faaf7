"""Row numbers, running totals and order statistics that avoid sorting a whole table or group in one task.

A plain window sorts each group in a single task. Here the rows are first range-partitioned into buckets (slices) of
bounded size. A window runs within each bucket, and the totals of the group's preceding buckets are joined on from a
small offsets table. A row's bucket depends only on its own key, so task retries are deterministic.

Sort order is ascending; negate a numeric column to sort descending. Grouping columns must not be null.
"""

import json
import math
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)

from holdfast.functions.values import typed_literal
from holdfast.operators.columns import create_small_df
from holdfast.session import parallelism

MIN_SLICE_ROWS = 10_000
MAX_SLICE_ROWS = 2_000_000
MAX_SLICES = 50_000
SAMPLES_PER_SLICE = 20
MIN_SAMPLES = 2_000


@dataclass(frozen=True)
class RangeBuckets:
    """A range partitioning into ``count`` buckets. Applying ``steps`` in order computes the bucket id, ``_slice``."""

    count: int
    steps: Sequence[Column]

    @classmethod
    def sampled(cls, df: DataFrame, keys: Sequence[str], rows: int, count: int) -> Self:
        """Build about ``count`` equal-sized buckets over ``keys``, where ``rows`` is the row count of ``df``.

        Boundaries come from a sample of bounded size. They only affect load balancing, never the results.
        """
        key, boundaries = struct(*keys), []
        if count > 1:
            fraction = min(1.0, max(count * SAMPLES_PER_SLICE, MIN_SAMPLES) / rows)
            sample_df = df.select(key.alias("key")).sample(fraction, seed=0)
            sorted_keys = json.loads(
                sample_df.agg(to_json(sort_array(collect_list("key")))).first()[0]
            )
            boundaries = [
                sorted_keys[len(sorted_keys) * i // count] for i in range(1, count)
            ]
        bounds_array = typed_literal(
            boundaries, f"array<{df.select(*keys).schema.simpleString()}>"
        )
        bucket_id = col("_slice")
        # Binary search for the number of boundaries at or below the key. One projection per step supports codegen,
        # whereas a higher-order function over the array would be interpreted.
        strides = [
            2**power for power in reversed(range(max(len(boundaries).bit_length(), 1)))
        ]
        steps = [
            bucket_id
            + when(
                get(bounds_array, bucket_id + (stride - 1)) <= key, stride
            ).otherwise(0)
            for stride in strides
        ]
        return cls(len(boundaries) + 1, [lit(0), *steps])

    @classmethod
    def of_hash(cls, hashed: str, count: int) -> Self:
        """Build buckets from the leading bits of a 64-bit hash column. Hashes are uniform, so no sampling is needed."""
        bits = count.bit_length()
        return cls(
            2**bits, [(shiftright(hashed, 64 - bits) + 2 ** (bits - 1)).cast("int")]
        )

    def assign(self, df: DataFrame) -> DataFrame:
        return reduce(lambda acc, step: acc.withColumn("_slice", step), self.steps, df)


def with_running_totals(
    df: DataFrame,
    order: Sequence[str],
    value_cols: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``<col>_through`` (inclusive cumulative sum) and ``<col>_total`` (group sum) for each of ``value_cols``.

    ``order`` must be unique within each group. ``df`` is scanned several times, so materialize it if it is expensive.
    """
    row_count = df.count()
    num_buckets = max(
        min(parallelism(df.sparkSession), row_count // MIN_SLICE_ROWS),
        math.ceil(row_count / MAX_SLICE_ROWS),
    )
    buckets = RangeBuckets.sampled(
        df, [*within, *order], row_count, min(num_buckets, MAX_SLICES)
    )
    bucketed_df = buckets.assign(df)
    partition_cols = [*within, "_slice"]

    bucket_window = Window.partitionBy(*partition_cols).orderBy(*order)
    frame_ends = {"through": Window.currentRow, "total": Window.unboundedFollowing}
    sum_exprs = {
        f"{name}_{suffix}": F.sum(name).over(
            bucket_window.rowsBetween(Window.unboundedPreceding, end)
        )
        for name in value_cols
        for suffix, end in frame_ends.items()
    }
    totals_df = bucketed_df.repartitionById(buckets.count, "_slice").withColumns(
        sum_exprs
    )
    if buckets.count > 1:
        join_condition = [col(name) == col(f"_of_{name}") for name in partition_cols]
        totals_df = totals_df.join(
            broadcast(_compute_bucket_offsets(bucketed_df, value_cols, within)),
            join_condition,
            "left",
        ).withColumns(
            {
                f"{name}_through": zeroifnull(f"_before_{name}")
                + col(f"{name}_through")
                for name in value_cols
            }
            | {
                f"{name}_total": coalesce(f"_all_{name}", f"{name}_total")
                for name in value_cols
            }
        )
    return totals_df.select(*df.columns, *sum_exprs)


def with_position(
    df: DataFrame, order: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the zero-based row number within each group, sorted by ``order``."""
    numbered_df = with_running_totals(
        df.withColumn("_row", lit(1)), order, ["_row"], within
    )
    return numbered_df.select(*df.columns, (col("_row_through") - 1).alias("position"))


def find_keys_at_positions(
    df: DataFrame,
    key: str,
    positions: Iterable[int],
    rows: int,
    by: Sequence[str] = (),
    hashed: bool = False,
) -> dict[int, Any]:
    """Return the ``key`` at each of a few zero-based ``positions`` when ``df`` is sorted by ``by`` and ``key``.

    Per-bucket row counts identify the buckets that contain the positions, and only those are shuffled and sorted.
    ``rows`` is the row count of ``df``. ``key`` must be unique, and ``by`` must have low cardinality, e.g. a label.
    """
    positions = sorted({position for position in positions if 0 <= position < rows})
    if not positions:
        return {}
    num_buckets = min(rows // MIN_SLICE_ROWS + 2, MAX_SLICES)
    partition_cols = [*by, "_slice"]
    buckets = (
        RangeBuckets.of_hash(key, num_buckets)
        if hashed
        else RangeBuckets.sampled(df, [key], rows, num_buckets)
    )
    bucketed_df = buckets.assign(df.select(*by, key))

    bucket_counts = sorted(bucketed_df.groupBy(*partition_cols).count().collect())
    offsets = [0, *accumulate(row["count"] for row in bucket_counts)]
    target_indices = {bisect_right(offsets, position) - 1 for position in positions}
    schema = f"{bucketed_df.select(*partition_cols).schema.toDDL()}, start bigint"
    target_buckets_df = create_small_df(
        df.sparkSession,
        [bucket_counts[i].asDict() | {"start": offsets[i]} for i in target_indices],
        schema,
    )
    position = (
        col("start") + row_number().over(Window.partitionBy("start").orderBy(key)) - 1
    )
    numbered_df = bucketed_df.join(broadcast(target_buckets_df), partition_cols).select(
        position.alias("position"), key
    )
    return dict(
        numbered_df.filter(
            array_contains(typed_literal(positions, "array<bigint>"), col("position"))
        ).collect()
    )


def single_partition_rank(*order: Column | str) -> Column:
    """Return a 1-based rank computed in one partition. Use only for fixed-size reports, e.g. one row per measure."""
    return row_number().over(Window.orderBy(*order))


def top(df: DataFrame, count: int, *order: Column | str) -> DataFrame:
    """Return the first ``count`` rows by ``order`` with their ``rank``. Each task emits only its local top rows."""
    return (
        df.orderBy(*order)
        .limit(count)
        .withColumn("rank", single_partition_rank(*order))
    )


def with_rank_by_score(
    df: DataFrame, score: Column, tiebreaker: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``rank`` by descending score, nulls last. Scales to tables of any size."""
    keyed_df = df.withColumns({"_unscored": score.isNull(), "_behind": -score})
    ranked_df = with_position(keyed_df, ["_unscored", "_behind", tiebreaker], within)
    return ranked_df.select(
        *df.columns, (col("position") + 1).cast("int").alias("rank")
    )


def _compute_bucket_offsets(
    bucketed_df: DataFrame, value_cols: Sequence[str], within: Sequence[str]
) -> DataFrame:
    """Return the sum of the preceding buckets and the group total for each bucket of a multi-bucket group.

    Each boundary splits at most one group, so there are at most two rows per bucket regardless of the group count.
    """
    cumulative_window = Window.partitionBy(*within).orderBy("_slice")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_sums_df = bucketed_df.groupBy(*within, "_slice").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    return bucket_sums_df.select(
        *(col(name).alias(f"_of_{name}") for name in (*within, "_slice")),
        *(
            (F.sum(name).over(cumulative_window) - col(name)).alias(f"_before_{name}")
            for name in value_cols
        ),
        *(F.sum(name).over(group_window).alias(f"_all_{name}") for name in value_cols),
        F.count("*").over(group_window).alias("_slices"),
    ).filter(col("_slices") > 1)
