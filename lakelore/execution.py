"""Helpers for intermediate results: scratch storage, size-checked broadcasts, concurrent writes."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    lit,
    octet_length,
    struct,
    to_json,
)

from lakelore.sources import folders

MAX_BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 16 * 2**20
ARROW_BATCH_BYTES = 4 * 2**20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        shared_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory that is shared by all executors and lasts until the application ends.

    It is created under ``spark.checkpoint.dir``, which is optional only in local mode.
    """
    return folders.TemporaryFolder(spark, _get_shared_dir(spark)).path


def _write_and_reload(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    df.write.parquet(f"{path}/rows", partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/rows")


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it survives executor loss."""
    return _write_and_reload(df, create_scratch_dir(df.sparkSession), partition_by)


@contextmanager
def staged(df: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Materialize a DataFrame and clean up on exit, so long-running streams don't leak files."""
    temp_dir = folders.TemporaryFolder(
        df.sparkSession, _get_shared_dir(df.sparkSession)
    )
    try:
        yield _write_and_reload(df, temp_dir.path, partition_by)
    finally:
        temp_dir.remove()


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    size = lit(8 * (len(df.columns) + 1)).cast("long")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary") or dtype.endswith(">"):
            content = to_json(name) if dtype.endswith(">") else col(name)
            size += coalesce(octet_length(content), lit(0))
    return size


def _write_with_metrics(df: DataFrame, path: str) -> tuple[DataFrame, int, int]:
    """Write and reload a DataFrame, also returning the observed row count and estimated bytes."""
    metrics = Observation()
    observed_df = df.observe(
        metrics, count("*").alias("rows"), F.sum(estimate_row_bytes(df)).alias("bytes")
    )
    return (
        _write_and_reload(observed_df, path),
        metrics.get["rows"],
        metrics.get["bytes"] or 0,
    )


def materialize_with_broadcast_check(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether it is within the broadcast size limit."""
    materialized_df, _, size_bytes = _write_with_metrics(
        df, create_scratch_dir(df.sparkSession)
    )
    return materialized_df, size_bytes <= BROADCAST_BYTES


def cache_or_materialize(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Keep a typically small DataFrame in driver memory, or materialize it if it exceeds the limits.

    The size is measured during the write, so nothing is collected before its size is known.
    """
    spark = df.sparkSession
    temp_dir = folders.TemporaryFolder(spark, _get_shared_dir(spark))
    materialized_df, row_count, size_bytes = _write_with_metrics(df, temp_dir.path)
    if row_count > max_rows or size_bytes > BROADCAST_BYTES:
        return materialized_df
    local_df = spark.createDataFrame(materialized_df.toArrow(), materialized_df.schema)
    temp_dir.remove()
    return local_df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a :func:`cache_or_materialize` result if it was within the row and size limits.

    Larger results use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return broadcast(df) if df.isLocal() else df


def prepare_lookup_table(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Compute a lookup table once for a join, and broadcast it if it is small enough."""
    return broadcast_if_small(cache_or_materialize(df, max_rows))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions so that expensive per-row work uses all cores.

    Large inputs already have more partitions than cores and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() > parallelism else df.repartition(parallelism)
    )


def with_arrow_batch_limit(df: DataFrame) -> DataFrame:
    """Limit Arrow batches to a few MB in the DataFrame's session, unless a limit is already set.

    With long texts, Spark's default batch of 10,000 rows takes hundreds of MB per worker.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)
    return df


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    With ``withColumns``, predicate pushdown duplicates the expression for every reference to the
    column in a later filter. Filters on a generator's output are not pushed below the generator.
    """
    row = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(row)))


@contextmanager
def cached(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Keep a DataFrame cached while several outputs are written from it."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle.

    Waits for all actions to finish, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
