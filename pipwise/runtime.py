"""Spark session setup, shared scratch storage, and helpers for materialization, partitioning and concurrency."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pipwise import filesystem
from pipwise.errors import PipwiseError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Spark regenerates the query plan description after every stage, even if it is never viewed.
    "spark.sql.ui.explainMode": "simple",
    # Streaming jobs checkpoint in every micro-batch, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each job or micro-batch generates several hundred classes, most of which can be reused.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Disable per-session class loaders so streams and tasks share those classes too. The library ships no artifacts.
    "spark.sql.artifact.isolation.enabled": "false",
}

_BUCKETS_PER_FOLDER = 8

# Approximate Parquet row size for the trading desk's tables.
_STORED_ROW_BYTES = 32

# Minimum core count assumed under dynamic allocation, where the cluster may have no executors yet.
_ELASTIC_CORES = 200

_SHARED_FOLDER_LOCK = threading.Lock()

T = TypeVar("T")

# Materializes a DataFrame as a staging table and returns that table.
Stage = Callable[[DataFrame], DataFrame]


class Setting(NamedTuple):
    """An integer Spark configuration setting with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's value for this setting, or the default if it is unset."""
        return int(spark.conf.get(self.key, str(self.default)))


def get_spark(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. If `master` is omitted, spark-submit or Spark sets it."""
    builder = SparkSession.builder.appName("pipwise").config(map=_SESSION_DEFAULTS)
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the application's scratch directory under `spark.checkpoint.dir`, accessible to all executors.

    Falls back to a temporary directory only when the setting is unset and Spark is running in local mode.
    """
    sc = spark.sparkContext
    with _SHARED_FOLDER_LOCK:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if not (
                current_dir
                and filesystem.is_direct_child(spark, current_dir, configured_dir)
            ):
                sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if sc.master.partition("[")[0] != "local":
                raise PipwiseError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="pipwise-"))
        return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, so later reads return the same rows even after executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def staging(spark: SparkSession, label: str) -> Iterator[Stage]:
    """Yield a function that stages DataFrames as Parquet in the shared directory until the `with` block exits.

    Unlike checkpoints, staged tables support column pruning and provide size statistics. Use `checkpoint` for any
    result that must outlive the block.
    """
    with filesystem.temporary_folder(spark, shared_folder(spark), label) as staging_dir:

        def stage(df: DataFrame) -> DataFrame:
            location = f"{staging_dir}/{uuid.uuid4().hex}"
            df.write.parquet(location)
            return spark.read.schema(df.schema).parquet(location)

        yield stage


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of a `with` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def cores(spark: SparkSession) -> int:
    """Estimate the cluster's task slots. `spark.default.parallelism` overrides the detected core count."""
    uses_dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return max(
        spark.sparkContext.defaultParallelism,
        _ELASTIC_CORES if uses_dynamic_allocation else 1,
    )


def file_count(df: DataFrame) -> int:
    """Count the input files of `df`. Unlike `inputFiles`, this avoids fetching each path from the JVM."""
    return len(df._jdf.inputFiles())


def estimated_rows(df: DataFrame) -> int:
    """Estimate the input row count from file sizes, falling back to `count()` for checkpointed or in-memory data."""
    if not file_count(df):
        return df.count()
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    source_sizes = (
        source.relation().sizeInBytes()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )
    return sum(source_sizes) // _STORED_ROW_BYTES


def first_row_per_partition(df: DataFrame) -> DataFrame:
    """Return the first row of each partition without scanning the rest, using only the LocalLimit of `limit(1)`."""
    local_limit = df.limit(1)._jdf.queryExecution().analyzed().child()
    dataset_class = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.classic.Dataset"
    )
    return DataFrame(
        dataset_class.ofRows(df.sparkSession._jsparkSession, local_limit),
        df.sparkSession,
    )


def ensure_parallelism(df: DataFrame, splits_per_core: int = 1) -> DataFrame:
    """Repartition a file scan that has too few splits per core. Other DataFrames are returned without a shuffle."""
    num_cores = cores(df.sparkSession)
    is_small_scan = (
        file_count(df) > 0
        and df.select().rdd.getNumPartitions() < splits_per_core * num_cores
    )
    return df.repartition(num_cores) if is_small_scan else df


def repartition_for_write(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Rebalance `df` for a write partitioned by `partition_columns`, so each output partition gets few files.

    Each output partition is salted into a few buckets. The salt includes the source partition ID, so duplicate rows
    are spread out too. Adaptive query execution then coalesces small buckets and splits large ones.
    """
    salted_df = df.selectExpr(
        "*", f"pmod(hash(spark_partition_id(), *), {_BUCKETS_PER_FOLDER}) AS _lot"
    )
    return salted_df.hint("rebalance", *partition_columns, "_lot").drop("_lot")


def run_concurrently(spark: SparkSession, **steps: Callable[[], T]) -> dict[str, T]:
    """Run independent Spark actions concurrently and return their results keyed by step name.

    Each step's name is added to its Spark job description. All steps finish before the first failure is raised, so no
    writes are left running in the background.
    """

    def run_step(name: str) -> T:
        parent_description = spark.sparkContext.getLocalProperty(
            "spark.job.description"
        )
        spark.sparkContext.setJobDescription(
            f"{parent_description} / {name}" if parent_description else name
        )
        return steps[name]()

    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_step), name)
            for name in steps
        }
    return {name: future.result() for name, future in futures.items()}
