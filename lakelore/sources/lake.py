"""Read and write lake datasets as Parquet, partitioned Parquet, JSON Lines and CSV.

The ``write_*`` functions use Spark's overwrite mode, so a rerun also clears any partial output
from an interrupted run.
"""

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit, zeroifnull
from pyspark.sql.types import StructType

from lakelore.sources import folders

MONTH_FOLDERS = ("year", "month")

# Escape quotes by doubling them, as RFC 4180 specifies and spreadsheets expect.
# charToEscapeQuoteEscaping would default to NUL, which would strip NUL characters from labels.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
# Gzip is not splittable, so cap the lines per file to keep reads of large JSON datasets parallel.
_JSON_FILE_LINES = 500_000

Schema = StructType | str


def _repartition_for_files(df: DataFrame, files: int | None) -> DataFrame:
    # Avoid coalesce, which would also reduce the parallelism of the upstream stage.
    return df if files is None else df.repartition(files)


def _partitioned_writer(df: DataFrame, by: Sequence[str]) -> DataFrameWriter:
    # Rebalancing avoids small files while still splitting oversized partitions.
    return df.hint("rebalance", *by).write.partitionBy(*by)


def read_parquet(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read Parquet files. An explicit schema skips inference and allows an empty dataset."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def write_parquet(
    df: DataFrame, path: str, files: int | None = None, compression: str = "snappy"
) -> DataFrame:
    """Overwrite a Parquet dataset and read it back. Writes one file per task by default."""
    _repartition_for_files(df, files).write.parquet(
        path, mode="overwrite", compression=compression
    )
    return read_parquet(df.sparkSession, path, df.schema)


def read_partitioned(
    spark: SparkSession, path: str, schema: Schema | None = None, **folder: object
) -> DataFrame:
    """Read a partitioned dataset. Filters such as ``year=2024, month=3`` prune partitions."""
    df = read_parquet(spark, path, schema)
    for column, value in folder.items():
        df = df.where(col(column).eqNullSafe(value))
    if schema is None:
        return df
    # Restore the declared column order, since Spark moves partition columns to the end.
    return df.select(
        (StructType.fromDDL(schema) if isinstance(schema, str) else schema).names
    )


def prune_month_partitions(lake_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Prune a lake scan to the year/month partitions present in ``rows``."""
    month_index = zeroifnull(col("year") * 12 + col("month"))
    # Safe to collect: four-digit years bound the number of distinct months at any row count.
    return lake_df.where(
        month_index.isin(rows.agg(collect_set(month_index)).first()[0])
    )


def write_partitioned(
    df: DataFrame, path: str, by: Sequence[str] = MONTH_FOLDERS
) -> DataFrame:
    """Overwrite an entire partitioned dataset, including stale partitions, and read it back."""
    _partitioned_writer(df, by).option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite"
    )
    return read_partitioned(df.sparkSession, path, df.schema)


def append_partitioned(
    df: DataFrame, path: str, by: Sequence[str] = MONTH_FOLDERS
) -> None:
    """Append rows to a partitioned dataset without modifying existing files."""
    _partitioned_writer(df, by).parquet(path, mode="append")


def overwrite_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``, which makes the write idempotent."""
    _partitioned_writer(df, by).option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite"
    )


def read_json(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read JSON Lines. If no schema is given, inferring one takes an extra pass."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def write_json(
    df: DataFrame, path: str, files: int | None = None, compression: str = "gzip"
) -> DataFrame:
    """Overwrite a JSON Lines dataset and read it back. Null fields are omitted.

    Every line repeats the field names, so plain text (``compression="none"``) is many times larger.
    """
    writer = _repartition_for_files(df, files).write.option(
        "zlib.compress.level", "BEST_SPEED"
    )
    if files is None:
        writer.option("maxRecordsPerFile", _JSON_FILE_LINES)
    writer.json(path, mode="overwrite", compression=compression)
    return read_json(df.sparkSession, path, df.schema)


def read_csv_report(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read :func:`write_csv_report` output. Empty fields are null unless they are quoted."""
    # Spark also reads quoted empty strings as null unless nullValue is a sentinel not in the data.
    return spark.read.csv(
        path, schema, multiLine=True, nullValue=uuid.uuid4().hex, **_CSV_DIALECT
    )


def write_csv_report(report: DataFrame, path: str) -> DataFrame:
    """Export an aggregated report as a single CSV file with a header and read it back."""
    report.coalesce(1).write.csv(
        path,
        mode="overwrite",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_DIALECT,
    )
    return read_csv_report(report.sparkSession, path, report.schema)


def copy_dataset(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Overwrite ``target`` with a copy of the Parquet dataset at ``source`` and return the copy."""
    folders.require_disjoint_paths(spark, source, target)
    return write_parquet(read_parquet(spark, source), target)


def reconcile_counts(
    copies: Mapping[str, DataFrame], expected: int, *measures: Column
) -> DataFrame:
    """Return each copy's row count, extra aggregates, and whether the count equals ``expected``."""
    totals = [
        df.agg(count("*").alias("records"), *measures).select(
            lit(name).alias("layout"), "*"
        )
        for name, df in copies.items()
    ]
    return reduce(DataFrame.unionByName, totals).withColumn(
        "matches", col("records") == expected
    )
