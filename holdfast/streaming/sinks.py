"""Streaming table sinks with exactly-once semantics across restarts.

With an ``interval`` such as '1 minute', a query runs until stopped. Without one, it processes the available data
and terminates.
"""

import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from holdfast.sources import files
from holdfast.sources.store import Document

MERGE_FROM_FOLDERS = 8

# Late rows must not be dropped, so state never expires. RocksDB keeps it on disk instead of on the heap, and changelog
# checkpointing uploads only each batch's changes. Tracking the state row count would cost a read per write.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = Lock()


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, updated by streaming upserts.

    Each micro-batch writes its changed rows to a new directory, and reads return the latest row per key. A directory is
    compacted with newer ones only once their combined size reaches its own. Small updates therefore never rewrite the
    table, and the number of live directories grows logarithmically with table size. Each batch lists them in its own
    manifest and reads only the previous batch's manifest, so its cost is independent of the number of earlier batches.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]

    def exists(self) -> bool:
        return self._manifest(0).exists()

    def read(self) -> DataFrame:
        return self._latest(self.live_folders()).drop("_batch")

    def live_folders(self) -> list[str]:
        """Return the directories in the latest manifest. A retention policy may delete all others under ``rows``."""
        upper_bound = 1
        while self._manifest(upper_bound).exists():
            upper_bound *= 2
        num_batches = bisect_left(
            range(upper_bound),
            True,
            lo=1,
            key=lambda batch_id: not self._manifest(batch_id).exists(),
        )
        return list(self._manifest(num_batches - 1).read())

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently, skipping the write when an already committed batch is replayed."""
        if self._manifest(batch_id).exists():
            # The batch must still run: the state store is only updated as its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        live_dirs = self._manifest(batch_id - 1).read() if batch_id else {}
        live_dirs |= self._store(
            batch_df.withColumn("_batch", lit(batch_id).cast("bigint"))
        )
        sizes = list(live_dirs.values())
        compact_from = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes),
        )
        if len(sizes) - compact_from >= MERGE_FROM_FOLDERS:
            live_dirs = dict(list(live_dirs.items())[:compact_from]) | self._store(
                self._latest(list(live_dirs)[compact_from:])
            )
        self._manifest(batch_id).replace(live_dirs)

    def _manifest(self, batch_id: int) -> Document:
        """Return a batch's manifest, which maps the live directories, oldest first, to their sizes in bytes."""
        return Document(self.spark, f"{self.path}/batches/{batch_id}")

    def _store(self, rows: DataFrame) -> dict[str, int]:
        folder = f"rows/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{folder}")
        return {folder: files.size(self.spark, f"{self.path}/{folder}")}

    def _latest(self, folders: Sequence[str]) -> DataFrame:
        df = self.spark.read.parquet(*(f"{self.path}/{folder}" for folder in folders))
        if len(folders) == 1:
            return df
        return (
            df.groupBy(*self.keys)
            .agg(max_by(struct(*df.columns), "_batch").alias("row"))
            .select("row.*")
        )


def upsert_into(
    path: str, stream_df: DataFrame, keys: Sequence[str], interval: str | None = None
) -> DataFrame:
    """Upsert a streaming aggregation by ``keys`` into the :class:`KeyedTable` at ``path`` and return its contents."""
    spark = stream_df.sparkSession
    sink = KeyedTable(spark, path, keys)
    _run_streaming_query(
        spark,
        stream_df.writeStream.outputMode("update").foreachBatch(sink.write_batch),
        path,
        interval,
    )
    return sink.read() if sink.exists() else spark.createDataFrame([], stream_df.schema)


def append_to(
    path: str, stream_df: DataFrame, interval: str | None = None
) -> DataFrame:
    """Append the stream to the Parquet table at ``path`` and return the table's contents."""
    spark = stream_df.sparkSession
    _run_streaming_query(
        spark,
        stream_df.writeStream.format("parquet").option("path", path),
        path,
        interval,
    )
    return spark.read.schema(stream_df.schema).parquet(path)


def _run_streaming_query(
    spark: SparkSession, writer: DataStreamWriter, path: str, interval: str | None
) -> None:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # Apply the state store defaults that the user has not set, just long enough for the query to copy them at startup.
    with _query_start_lock:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            query = (
                writer.option("checkpointLocation", f"{path}.checkpoint")
                .trigger(**trigger)
                .start()
            )
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
    query.awaitTermination()
