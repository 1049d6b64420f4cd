"""Helpers for reading file streams and running streaming queries over all available data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakelore.sources import folders
from lakelore.sources.tables import SCHEMAS, read_table, table_path

BATCHES = 3

_ROWS_PER_FILE = 20_000
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    staging_dir: str,
    batches: int = BATCHES,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Stream the given columns of a stored table in roughly ``batches`` micro-batches.

    A directory is streamed in place, and files added later are picked up by the next run. A
    micro-batch reads at least one whole file, so a single-file table is first split into
    ``staging_dir``. Later runs reuse the staged files.
    """
    path = table_path(data_dir, table)
    if folders.is_file(spark, path):
        path = staging_dir
        if not folders.is_committed(spark, path):
            _split_into_files(
                read_table(spark, data_dir, table).select(*columns), path, batches
            )
    files_per_batch = max(math.ceil(folders.count_data_files(spark, path) / batches), 1)
    return read_parquet_stream(spark, path, table, files_per_batch).select(*columns)


def _split_into_files(df: DataFrame, path: str, batches: int) -> None:
    """Write enough files for each micro-batch to be read in parallel, without shuffling."""
    rows_per_batch = max(math.ceil(df.count() / batches), 1)
    cores = df.sparkSession.sparkContext.defaultParallelism
    files_per_batch = min(math.ceil(rows_per_batch / _ROWS_PER_FILE), cores)
    writer = df.write.option(
        "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
    )
    writer.parquet(path, mode="overwrite")


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start or resume a query with ``partitions`` shuffle partitions, one per core by default.

    Adaptive query execution can't coalesce state store partitions, and each one commits files in
    every micro-batch, so a partition count tuned for batch jobs is far too high. The query copies
    the session config on start, after which the original setting is restored.
    """
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(
        _SHUFFLE_PARTITIONS_KEY, partitions or spark.sparkContext.defaultParallelism
    )
    try:
        return writer.option("checkpointLocation", checkpoint_dir).start()
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> None:
    """Process all data available since the last checkpoint in micro-batches, then stop."""
    query = start(spark, writer.trigger(availableNow=True), checkpoint_dir)
    try:
        query.awaitTermination()
    finally:
        query.stop()
