"""SparkSession setup, shared working directories, and helpers for multi-step jobs."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketlake import storage
from ticketlake.partitioning import estimate_input_bytes, repartition_small_input

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let adaptive query execution size the partitions of cached micro-batches.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Recording a call site for every column expression slows down the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_MAX_RECOMPUTE_BYTES = 1 << 20
# A thread-local Spark property, so that concurrent jobs inherit it.
_SCRATCH_DIR_KEY = "ticketlake.scratch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_VECTORED_READS_KEY = "parquet.hadoop.vectored.io.enabled"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Results do not depend on them."""
    builder = SparkSession.builder.appName("ticketlake")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. A cluster must set it; a local session may leave it out."""
    context = spark.sparkContext
    if (
        shared_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return shared_dir
    if context.master.split("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="ticketlake-"))
    return context.getCheckpointDir()


def create_work_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory accessible to all executors, scoped to the application or enclosing :func:`scratch` block."""
    parent_dir = spark.sparkContext.getLocalProperty(
        _SCRATCH_DIR_KEY
    ) or get_shared_dir(spark)
    return storage.create_temp_dir(spark, parent_dir, f"ticketlake-{purpose}")


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the working directories created in the block so they do not accumulate during long runs."""
    with storage.temporary_folder(
        spark, get_shared_dir(spark), "ticketlake-scratch"
    ) as scratch_dir:
        with _use_scratch_dir(spark, scratch_dir):
            yield


def suspend_scratch(spark: SparkSession) -> AbstractContextManager[None]:
    """Exempt working directories created in the block from cleanup by any enclosing :func:`scratch`."""
    return _use_scratch_dir(spark, None)


@contextmanager
def _use_scratch_dir(spark: SparkSession, folder: str | None) -> Iterator[None]:
    previous_dir = spark.sparkContext.getLocalProperty(_SCRATCH_DIR_KEY)
    spark.sparkContext.setLocalProperty(_SCRATCH_DIR_KEY, folder)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_SCRATCH_DIR_KEY, previous_dir)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as each action in the block finishes, rather than waiting for garbage collection."""
    return setting(spark, _SHUFFLE_CLEANUP_KEY, "true")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark SQL setting within the block and restore its previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def disable_vectored_reads(spark: SparkSession) -> None:
    """Disable Parquet vectored reads for the rest of the session, unless explicitly configured in Spark.

    They use a thread pool in which each thread retains an off-heap buffer the size of a column chunk, so executor
    memory grows across scans. The setting is not restored because returned DataFrames are evaluated lazily.
    """
    if not any(
        spark.conf.get(prefix + _VECTORED_READS_KEY, None)
        for prefix in ("", "spark.hadoop.")
    ):
        spark.conf.set(_VECTORED_READS_KEY, "false")


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to Parquet in a working directory and read it back, so the result survives executor loss."""
    path = f"{create_work_dir(frame.sparkSession, 'step')}/rows"
    frame.write.options(**storage.WRITE_OPTIONS).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and collect ``aggregates`` as observed metrics in the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(frame.observe(observation, *metric_exprs)), observation.get


def materialize_if_expensive(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` for reuse, unless its input is small enough that recomputing is cheaper."""
    return (
        frame
        if estimate_input_bytes(frame) < _MAX_RECOMPUTE_BYTES
        else materialize(frame)
    )


def repartition_for_reuse(frame: DataFrame, bytes_per_task: int) -> DataFrame:
    """Apply :func:`repartition_small_input` and, if it repartitions, materialize the result for repeated scans."""
    repartitioned_df = repartition_small_input(frame, bytes_per_task)
    return frame if repartitioned_df is frame else materialize(repartitioned_df)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the block; lost partitions are recomputed from its lineage."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, waiting for all to finish before raising any exception."""
    with ThreadPoolExecutor(len(jobs) or 1) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, such as a report or model, without running Spark tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
