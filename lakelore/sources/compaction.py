"""Compact small files in a lake's year/month partitions without modifying existing files.

Each run writes compacted files under ``_compaction`` and takes effect when its manifest of replaced
files is committed. :class:`CompactedLake` then reads the compacted files instead of the originals.
Other readers ignore that directory and get the same rows from the original files as long as those
are retained. Files may be added between runs but must not be rewritten. Concurrent runs are not
supported.
"""

import uuid
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    substr,
)

from lakelore.execution import broadcast_if_small, cache_or_materialize, materialize
from lakelore.operators.ordering import null_safe_join
from lakelore.sources import folders
from lakelore.sources.lake import MONTH_FOLDERS, Schema

TARGET_FILE_BYTES = 128 * 2**20

_MERGED = "_compaction/merged"
_REPLACED = "_compaction/replaced"


def _extract_partition_value(name: str) -> Column:
    return (
        regexp_extract("file", f"(?:^|/){name}=([^/]*)/", 1).try_cast("int").alias(name)
    )


def get_partition_sizes(files: DataFrame) -> DataFrame:
    """Return the file count (``files``) and total size (``bytes``) of each year/month partition."""
    aggregates = count("*").alias("files"), F.sum("bytes").alias("bytes")
    return files.groupBy(*MONTH_FOLDERS).agg(*aggregates)


@dataclass(frozen=True)
class CompactedLake:
    """A compaction-aware Parquet lake at ``path``. If omitted, ``schema`` is inferred from all files."""

    spark: SparkSession
    path: str
    schema: Schema | None = None

    def read(self) -> DataFrame:
        """Read all rows, preferring compacted files. Filters on year or month prune partitions."""
        return self._read(self.live_files())

    def live_files(self) -> DataFrame:
        """List each live ``file``, relative to the lake root, with its size, year and month."""
        roots = [
            self.path,
            *[f"{self.path}/{_MERGED}/{run}" for run in self._committed_runs()],
        ]
        listing = self.spark.read.format("binaryFile").load(
            roots, recursiveFileLookup=True
        )
        relative_path = substr(
            "path", lit(len(folders.qualify_path(self.spark, self.path)) + 2)
        )
        files = listing.select(
            relative_path.alias("file"), col("length").alias("bytes")
        )
        live_files = files.join(self.replaced_files(), "file", "anti")
        return live_files.select("*", *map(_extract_partition_value, MONTH_FOLDERS))

    def replaced_files(self) -> DataFrame:
        """List each replaced ``file``. These can be deleted once all readers use :meth:`read`."""
        manifest_paths = [
            f"{self.path}/{_REPLACED}/{run}" for run in self._committed_runs()
        ]
        return self.spark.read.schema("file string").parquet(*manifest_paths)

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
        """Compact each partition that has more files than needed at ``target_bytes`` per file.

        Files are replaced only if every compacted partition keeps its row count, and an interrupted
        run has no effect. Returns year, month, files_before, bytes_before and files_after.
        """
        if target_bytes < 1:
            raise ValueError("the target size must be positive")
        files = materialize(self.live_files())
        max_files = greatest(ceil(col("bytes") / target_bytes), lit(1))
        sizes_before = cache_or_materialize(
            get_partition_sizes(files).withColumn("_allowance", max_files)
        )
        partitions_to_compact = sizes_before.where(
            col("files") > col("_allowance")
        ).drop("files", "bytes")
        if not partitions_to_compact.isEmpty():
            self._merge(
                null_safe_join(files, partitions_to_compact, MONTH_FOLDERS),
                partitions_to_compact,
            )
        sizes_after = get_partition_sizes(self.live_files()).selectExpr(
            *MONTH_FOLDERS, "files AS files_after"
        )
        return null_safe_join(sizes_before, sizes_after, MONTH_FOLDERS).selectExpr(
            *MONTH_FOLDERS,
            "files AS files_before",
            "bytes AS bytes_before",
            "files_after",
        )

    def _merge(self, files: DataFrame, partitions: DataFrame) -> None:
        run = f"compaction_run=r{uuid.uuid4().hex}"
        source_df = self._read(files)
        target_path = f"{self.path}/{_MERGED}/{run}"
        # Salt each partition's rows into one bucket per target file, with one task per bucket.
        salt = pmod(monotonically_increasing_id(), "_allowance")
        (
            null_safe_join(source_df, broadcast_if_small(partitions), MONTH_FOLDERS)
            .withColumn("_share", salt)
            .repartition(
                partitions.agg(F.sum("_allowance")).first()[0], *MONTH_FOLDERS, "_share"
            )
            .select(*source_df.columns)
            .write.option("maxRecordsPerFile", 0)
            .parquet(target_path, partitionBy=list(MONTH_FOLDERS))
        )
        compacted_df = self.spark.read.schema(source_df.schema).parquet(target_path)
        row_counts = [
            df.groupBy(*MONTH_FOLDERS).count() for df in (source_df, compacted_df)
        ]
        grouped_counts = (
            row_counts[0].union(row_counts[1]).groupBy(*MONTH_FOLDERS, "count")
        )
        if (
            mismatch := grouped_counts.agg(count("*").alias("sides"))
            .where(col("sides") == 1)
            .first()
        ):
            raise RuntimeError(
                f"merging changed the number of rows of {mismatch.year}-{mismatch.month}"
            )
        writer = files.select("file").write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(f"{self.path}/{_REPLACED}/{run}")

    def _committed_runs(self) -> list[str]:
        manifest_dir = f"{self.path}/{_REPLACED}"
        runs = folders.children(self.spark, manifest_dir)
        return [
            run
            for run in runs
            if folders.is_committed(self.spark, f"{manifest_dir}/{run}")
        ]

    def _read(self, files: DataFrame) -> DataFrame:
        # Spark already keeps a scan's file list on the driver, so collect() adds no scaling limit.
        paths_by_base = {}
        for (file,) in files.select("file").collect():
            base_path = (
                f"{self.path}/{_MERGED}" if file.startswith(_MERGED) else self.path
            )
            paths_by_base.setdefault(base_path, []).append(f"{self.path}/{file}")
        scans = [
            self._scan(base_path, paths)
            for base_path, paths in sorted(paths_by_base.items())
        ]
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        return reduce(union, scans or [self._scan(self.path, [self.path])])

    def _scan(self, base_path: str, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        df = reader.option("basePath", base_path).parquet(*paths, mergeSchema=True)
        return df.drop("compaction_run")
