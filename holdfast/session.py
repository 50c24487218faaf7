"""SparkSession creation and helpers for checkpointing, configuration and parallelism."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_ACTIONS = 8

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Clean up each checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of each column expression makes building wide plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs run many similar plans in one session. These settings let them share generated code and compile faster.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(master: str | None = None, **settings: str) -> SparkSession:
    """Get or create the SparkSession for the jobs. Leave ``master`` unset when using ``spark-submit``."""
    builder = SparkSession.builder.appName("holdfast").config(
        map=DEFAULT_SETTINGS | settings
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="holdfast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return ``out_dir`` if set, otherwise a unique path for this job run under the checkpoint directory."""
    return (
        out_dir.rstrip("/")
        if out_dir
        else f"{get_checkpoint_dir(spark)}/holdfast/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss and cache eviction."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the SQL ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.set(key, value)


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than cores. Use before expensive per-row work."""
    num_cores = parallelism(df.sparkSession)
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


@contextmanager
def action_pool(
    spark: SparkSession, size: int = MAX_CONCURRENT_ACTIONS
) -> Iterator[Callable[[Callable], Future]]:
    """Yield a function that submits a Spark action to a thread pool, inheriting the caller's job group.

    Actions still pending when the block exits, for example after an error, are cancelled.
    """
    pool = ThreadPoolExecutor(size)
    try:
        yield lambda action: pool.submit(inheritable_thread_target(spark)(action))
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with action_pool(spark) as submit:
        return [future.result() for future in list(map(submit, actions))]
