"""Run checkpointed pipeline stages so an interrupted run resumes after its last completed stage."""

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from lakelore.sources import folders

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def _find_committed_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    attempts = (
        f"{stage_dir}/{name}" for name in sorted(folders.children(spark, stage_dir))
    )
    return next(
        (attempt for attempt in attempts if folders.is_committed(spark, attempt)), None
    )


def run_stages(
    docs: DataFrame, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> DataFrame:
    """Write each stage's output as Parquet under the stage name and pass it to the next stage.

    A stage already committed in ``output_dir`` is read back instead of rerun, so use a new directory
    when the input or settings change. Each attempt writes to its own directory, and partial output
    from interrupted attempts is ignored.
    """
    spark = docs.sparkSession
    for name, stage in stages:
        attempt_dir = _find_committed_attempt(spark, f"{output_dir}/{name}")
        if attempt_dir is None:
            attempt_dir = f"{output_dir}/{name}/attempt-{uuid.uuid4().hex}"
            writer = stage(spark, docs, data_dir).write
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            ).parquet(attempt_dir)
        docs = spark.read.parquet(attempt_dir)
    return docs


def stage_sizes(
    spark: SparkSession, stages: Sequence[Stage], output_dir: str
) -> DataFrame:
    """Return the 1-based ``position``, output ``folder`` and ``rows`` count per completed ``stage``."""
    sizes = [
        spark.createDataFrame(
            [], "position int, stage string, folder string, rows long"
        )
    ]
    for position, (name, _) in enumerate(stages, start=1):
        if attempt_dir := _find_committed_attempt(spark, f"{output_dir}/{name}"):
            metadata_cols = map(lit, (position, name, attempt_dir))
            sizes.append(
                spark.read.parquet(attempt_dir).select(*metadata_cols, count("*"))
            )
    return reduce(DataFrame.union, sizes)
