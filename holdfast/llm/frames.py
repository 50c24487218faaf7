"""DataFrame helpers shared by the corpus operators."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.llm.batches import (
    SLICE_BYTES,
    pack,
    find_run_boundaries,
    mix64,
    hash_to_shard,
    rebatch_by_text_size,
    unpack,
)
from holdfast.operators import skew
from holdfast.session import configured, parallelism, get_checkpoint_dir
from holdfast.workers import ship_package

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROWS_PER_FILE = 1_000_000
# Character-level processing needs about twice as much memory per byte of text as word-level processing.
CHARACTER_SLICE_BYTES = SLICE_BYTES // 2
PACKED_SCHEMA = "part int, block binary"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

type Columns = Mapping[str, Any]


def materialize(
    df: DataFrame, max_rows: int | None = None, folder: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet to the checkpoint directory and read it back, so it is compact and survives executor loss.

    For a narrow table, pass an upper bound on the row count as ``max_rows`` to avoid writing many small files.
    ``folder`` overrides the checkpoint directory.
    """
    if max_rows is not None:
        df = df.coalesce(
            max(
                parallelism(df.sparkSession),
                compute_num_partitions(max_rows, ROWS_PER_FILE),
            )
        )
    path = f"{folder or get_checkpoint_dir(df.sparkSession)}/holdfast/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_clean_shuffle(
    df: DataFrame, folder: str | None = None
) -> DataFrame:
    """Like :func:`materialize`, but delete the shuffle files immediately instead of waiting for garbage collection."""
    with configured(df.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        return materialize(df, folder=folder)


def deduplicate_by_key(df: DataFrame, *columns: str, key: str = "doc_id") -> DataFrame:
    """Select ``key`` and ``columns``, drop null keys, and keep the row with the greatest values for each key.

    Duplicate keys are detected first, so only their rows are shuffled, unless there are too many keys to broadcast.
    """
    value_cols = [df[f"`{name}`"] for name in columns]
    keyed_df = df.select(col(key).cast("long").alias(key), *value_cols).where(
        col(key).isNotNull()
    )
    duplicate_keys = keyed_df.groupBy(key).count().where(col("count") > 1).select(key)

    def max_row_per_key(input_df: DataFrame) -> DataFrame:
        return (
            input_df.groupBy(key)
            .agg(F.max(struct(*value_cols)).alias("row"))
            .select(key, "row.*")
        )

    if not (num_duplicate_keys := duplicate_keys.count()):
        return keyed_df
    if num_duplicate_keys > skew.MAX_BROADCAST_GROUPS:
        return max_row_per_key(keyed_df)
    keys_df = broadcast(materialize(duplicate_keys, num_duplicate_keys))
    return keyed_df.join(keys_df, key, "left_anti").union(
        max_row_per_key(keyed_df.join(keys_df, key, "left_semi"))
    )


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return coalesce(make_valid_utf8(text), lit(""))


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes, plus one byte per row."""
    return docs.agg(F.sum(zeroifnull(octet_length("text")) + 1)).first()[0] or 0


def compute_num_partitions(total_size: float, partition_size: float) -> int:
    return max(1, math.ceil(total_size / partition_size))


def ddl_to_arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    columns: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings from column name to array."""
    ship_package(df.sparkSession)
    schema = ddl_to_arrow_schema(columns)
    return df.mapInArrow(
        lambda batches: (pa.record_batch(out, schema) for out in function(batches)),
        columns,
    )


def map_slices(
    docs: DataFrame,
    function: Callable[[pa.RecordBatch], Iterable[Columns]],
    columns: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``function`` to batches of about ``limit`` bytes of text to bound its memory usage."""
    sanitized = docs.withColumn("text", sanitize_text())
    return map_batches(
        sanitized,
        lambda batches: chain.from_iterable(
            map(function, rebatch_by_text_size(batches, limit))
        ),
        columns,
    )


def map_groups(
    df: DataFrame,
    keys: list[str],
    function: Callable[[pa.Table], Columns],
    columns: str,
) -> DataFrame:
    """Apply ``function`` to each group as a single table. The caller must ensure that group sizes are bounded."""
    ship_package(df.sparkSession)
    schema = ddl_to_arrow_schema(columns)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(function(group), schema), columns
    )


def map_pairs(
    left: DataFrame,
    right: DataFrame,
    parts: int,
    function: Callable[[pa.Table, pa.Table], Columns],
    columns: str,
) -> DataFrame:
    """Cogroup by ``part`` (0 to ``parts - 1``) and apply ``function`` to each group that has rows on both sides."""
    ship_package(left.sparkSession)
    schema = ddl_to_arrow_schema(columns)

    def apply(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return (
            pa.table(function(left_rows, right_rows), schema)
            if len(left_rows) and len(right_rows)
            else schema.empty_table()
        )

    grouped = [
        df.toDF(*df.columns).repartitionById(parts, "part").groupBy("part")
        for df in (left, right)
    ]
    return grouped[0].cogroup(grouped[1]).applyInArrow(apply, columns)


def pack_by_id(parts: int, ids: np.ndarray, *value_arrays: np.ndarray) -> Columns:
    """Serialize a task's ids and values for :func:`sum_by_id`, as one ``PACKED_SCHEMA`` row per hash partition."""
    partition_ids = hash_to_shard(mix64(ids.view(np.uint64)), parts).astype(
        np.min_scalar_type(parts)
    )
    order = np.argsort(partition_ids, kind="stable")
    bounds = find_run_boundaries(partition_ids[order])
    blocks = [
        pack(*(column[order[a:b]] for column in (ids, *value_arrays)))
        for a, b in zip(bounds, bounds[1:])
    ]
    return {"part": partition_ids[order[bounds[:-1]]], "block": blocks}


def sum_by_id(packed_df: DataFrame, parts: int, columns: str) -> DataFrame:
    """Deserialize the output of :func:`pack_by_id` and sum each value column by id."""

    def sum_partition(blocks: pa.Table) -> Columns:
        ids, *value_arrays = map(
            np.concatenate, zip(*(unpack(block.as_py()) for block in blocks["block"]))
        )
        order = np.argsort(ids)
        starts = find_run_boundaries(ids[order])[:-1]
        sums = (np.add.reduceat(values[order], starts) for values in value_arrays)
        return dict(zip(column_names, [ids[order[starts]], *sums]))

    column_names = ddl_to_arrow_schema(columns).names
    return map_groups(
        packed_df.repartitionById(parts, "part"), ["part"], sum_partition, columns
    )


def map_text_column(
    text: Column | str, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``function`` to a text column as a scalar Arrow UDF, in batches of bounded size."""
    ship_package(SparkSession.active())

    def apply(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_text_size(
            [pa.record_batch({"text": texts})], CHARACTER_SLICE_BYTES
        )
        return pa.concat_arrays([function(batch["text"]) for batch in batches])

    return arrow_udf(apply, return_type)(sanitize_text(text))
