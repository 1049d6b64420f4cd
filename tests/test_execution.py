"""Tests for scratch directories, size-limited broadcasts and layered tables."""

from pathlib import Path
from unittest.mock import MagicMock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, raise_error

from lakelore import execution
from lakelore.sources import layers
from lakelore.sources.layers import LayeredTable, upsert_by_key
from tests.fakes import simulate_partial_write
from tests.support import assert_same_rows, create_dataframe, to_tuples

SCHEMA = "key int, value string"


def test_scratch_dir_is_created_under_checkpoint_dir(spark, tmp_path, monkeypatch):
    conf = {"spark.checkpoint.dir": str(tmp_path)}
    monkeypatch.setattr(
        type(spark.conf), "get", lambda _, key, default: conf.get(key, default)
    )
    assert execution.create_scratch_dir(spark).startswith(f"{tmp_path}/")


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.create_scratch_dir(mock_spark)


def test_lookup_table_is_broadcast_only_within_row_limit(spark):
    small_df = execution.prepare_lookup_table(spark.range(10), max_rows=10)
    large_df = execution.prepare_lookup_table(spark.range(11), max_rows=10)
    assert not small_df.inputFiles() and small_df.count() == 10
    assert large_df.inputFiles() and large_df.count() == 11


def test_staged_files_are_deleted_on_context_exit(spark):
    with execution.staged(spark.range(3)) as staged_df:
        files = [Path(urlparse(file).path) for file in staged_df.inputFiles()]
        assert staged_df.count() == 3 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert execution.run_concurrently(
        spark, spark.range(3).count, spark.range(5).count
    ) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        execution.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


@pytest.fixture
def table(spark, out):
    table = LayeredTable(spark, out, SCHEMA, upsert_by_key("key"))
    table.append(create_dataframe(spark, SCHEMA, [(1, "old"), (2, "old")]))
    return table


def test_read_snapshot_is_isolated_from_later_appends(spark, table):
    snapshot_df = table.read()
    table.append(create_dataframe(spark, SCHEMA, [(2, "new"), (3, "new")]))
    assert_same_rows(snapshot_df, [(1, "old"), (2, "old")])
    assert_same_rows(table.read(), [(1, "old"), (2, "new"), (3, "new")])


def test_partially_written_layer_is_ignored_then_overwritten(spark, table, out):
    simulate_partial_write(f"{out}/layers=1-1")
    simulate_partial_write(f"{out}/layers=0-1")
    assert_same_rows(table.read(), [(1, "old"), (2, "old")])
    table.append(create_dataframe(spark, SCHEMA, [(1, "new")]))
    assert table.last_layer() == 1
    assert_same_rows(table.read(), [(1, "new"), (2, "old")])


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = create_dataframe(spark, SCHEMA, [(1, "new")]).withColumn(
        "value", raise_error("stop").cast("string")
    )
    with pytest.raises(Exception, match="stop"):
        table.append(failing_df.repartition(2))
    assert_same_rows(table.read(), [(1, "old"), (2, "old")])


def test_append_skips_already_committed_layer(spark, table):
    table.append(create_dataframe(spark, SCHEMA, [(1, "again")]), layer=0)
    assert_same_rows(table.read(), [(1, "old"), (2, "old")])


def test_small_updates_are_compacted_without_rewriting_large_base_layer(
    spark, out, monkeypatch
):
    monkeypatch.setattr(layers, "MAX_LIVE_FOLDERS", 3)
    table = LayeredTable(spark, out, SCHEMA, upsert_by_key("key"))
    base_rows = {key: str(key) for key in range(5000)}
    table.append(create_dataframe(spark, SCHEMA, base_rows.items()))
    for n in (1, 2, 3, 4):
        table.append(create_dataframe(spark, SCHEMA, [(None, f"v{n}"), (n, "new")]))
    assert table.live_folders() == [
        f"{out}/layers={layer_range}" for layer_range in ("0-0", "1-3", "4-4")
    ]
    expected = base_rows | dict.fromkeys((1, 2, 3, 4), "new") | {None: "v4"}
    assert_same_rows(table.read(), expected.items())


def test_append_missing_inserts_all_new_keys_across_multiple_commits(spark, table):
    keys_df = spark.range(40).select(col("id").cast("int").alias("key"))
    table.append_missing(
        keys_df, ["key"], lambda df: df.withColumn("value", lit("new")), 3
    )
    assert table.last_layer() == 3
    assert dict(to_tuples(table.read())) == {
        n: "old" if n in (1, 2) else "new" for n in range(40)
    }
