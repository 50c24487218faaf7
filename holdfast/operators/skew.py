"""Joins that handle data skew by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# With a few numeric columns per row, this limits a broadcast to tens of megabytes.
MAX_BROADCAST_GROUPS = 200_000
ROWS_PER_SALT = 1_000_000


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count, ``rows``, is within the broadcast limit."""
    return broadcast(df) if rows <= MAX_BROADCAST_GROUPS else df


def join_group_values(
    rows: DataFrame,
    group_df: DataFrame,
    join_keys: Sequence[str],
    size: str,
    num_groups: int,
) -> DataFrame:
    """Inner-join ``rows`` to ``group_df``, a narrow table with one row per group.

    ``num_groups`` is the row count of ``group_df``, whose ``size`` column is an upper bound on each group's row count.
    Uses a broadcast join if there are few groups, otherwise a shuffle join with large groups salted by their size.
    """
    join_keys = list(join_keys)
    if num_groups <= MAX_BROADCAST_GROUPS:
        return rows.join(broadcast(group_df), join_keys)
    # Fewer than MAX_BROADCAST_GROUPS groups can exceed this size, so the skewed keys are always safe to broadcast.
    rows_per_salt = max(
        ROWS_PER_SALT, group_df.agg(F.sum(size)).first()[0] / MAX_BROADCAST_GROUPS
    )
    num_salts = ceil(col(size) / rows_per_salt)
    skewed_keys_df = group_df.filter(num_salts > 1).select(
        *join_keys, num_salts.alias("_salts")
    )
    salt = pmod(xxhash64(*rows.columns), coalesce("_salts", lit(1))) + 1
    salted_df = rows.join(broadcast(skewed_keys_df), join_keys, "left").withColumn(
        "_salt", salt
    )
    replicated_df = group_df.withColumn("_salt", explode(sequence(lit(1), num_salts)))
    return salted_df.join(replicated_df, [*join_keys, "_salt"]).drop("_salt", "_salts")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a table or stream, assuming rows that share ``key`` are identical. Streaming state holds only keys."""
    return df.dropDuplicates([key]) if df.isStreaming else df.distinct()
