"""Test that completed, interrupted and repeated compactions preserve all rows and existing files."""

import math
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from lakelore.plans import lake, lake_sql
from lakelore.sources import compaction
from lakelore.sources.compaction import CompactedLake
from tests.support import assert_same_rows, data_files, create_dataframe, to_tuples

SCHEMA = "id long, note string, year int, month int"
LARGE_PARTITION_ROWS = [(n % 50, None if n % 7 else "x", 2024, 1) for n in range(200)]
NULL_PARTITION_ROWS = [(1, "same", None, None)] * 30
SMALL_PARTITION_ROWS = [(5, "alone", 2024, 2)]
ROWS = LARGE_PARTITION_ROWS + NULL_PARTITION_ROWS + SMALL_PARTITION_ROWS


def append_partitioned_rows(spark, path, rows):
    writer = (
        create_dataframe(spark, SCHEMA, rows)
        .coalesce(1)
        .write.option("maxRecordsPerFile", 10)
    )
    writer.parquet(path, mode="append", partitionBy=["year", "month"])


@pytest.fixture
def stored(spark, out):
    append_partitioned_rows(spark, out, ROWS)
    return CompactedLake(spark, out)


def test_compacts_only_fragmented_partitions_and_preserves_original_files(
    spark, stored
):
    original_files = {file: file.read_bytes() for file in data_files(stored.path)}
    report_df = stored.compact().drop("bytes_before")
    assert_same_rows(report_df, [(2024, 1, 20, 1), (None, None, 3, 1), (2024, 2, 1, 1)])
    assert_same_rows(stored.read(), ROWS)
    assert_same_rows(spark.read.parquet(stored.path), ROWS)
    assert sorted("_compaction/" in file for file in stored.read().inputFiles()) == [
        0,
        1,
        1,
    ]
    assert stored.replaced_files().count() == 23
    assert all(file.read_bytes() == content for file, content in original_files.items())

    files_after_first_run = data_files(stored.path)
    stored.compact()
    assert data_files(stored.path) == files_after_first_run


def test_compacts_to_small_target_size_and_recompacts_after_append(spark, stored):
    stats = stored.compact(target_bytes=3000).where("month = 1").first()
    assert (
        1
        < stats.files_after
        <= math.ceil(stats.bytes_before / 3000)
        < stats.files_before
    )
    append_partitioned_rows(spark, stored.path, LARGE_PARTITION_ROWS[:15])
    assert_same_rows(stored.read(), ROWS + LARGE_PARTITION_ROWS[:15])
    assert set(to_tuples(stored.compact().select("files_after"))) == {(1,)}
    assert_same_rows(stored.read(), ROWS + LARGE_PARTITION_ROWS[:15])


def test_uncommitted_compaction_is_ignored(stored):
    stored.compact()
    (success_marker,) = Path(stored.path).glob("_compaction/replaced/*/_SUCCESS")
    success_marker.unlink()
    assert stored.live_files().count() == 24
    stored.compact()
    assert stored.live_files().count() == 3
    assert_same_rows(stored.read(), ROWS)


def test_row_count_mismatch_keeps_original_files_live(stored, monkeypatch):
    monkeypatch.setattr(
        compaction, "broadcast_if_small", lambda months_df: months_df.where("month = 1")
    )
    with pytest.raises(RuntimeError, match="number of rows"):
        stored.compact()
    assert_same_rows(stored.read(), ROWS)


def test_compaction_job_preserves_monthly_feed_totals(spark, tables):
    report_df = lake.lake_compaction(spark, tables.path).cache()
    expected_sql = f"""
        SELECT year, month, count(DISTINCT file_name), count(*), sum(total_amount)
        FROM ({lake_sql.ENRICHED_FEED}) JOIN transaction_feed USING (line_id) GROUP BY ALL"""
    totals_df = report_df.select("year", "month", "deliveries", "records", "revenue")
    assert_same_rows(totals_df, tables.query(expected_sql))
    is_compacted = (col("files_before") >= col("deliveries")) & (
        col("files_after") == 1
    )
    assert report_df.where(~is_compacted).isEmpty()
    report_df.unpersist()
