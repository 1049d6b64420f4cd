"""Tests for lake job outputs on disk and in the catalog, including reruns."""

import csv
import gzip
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, lit

from lakelore.operators.learning.features import write_features
from lakelore.operators.retail import feed
from lakelore.plans import lake_sql, learning, learning_sql, sales, sales_sql
from lakelore.plans import lake as jobs
from lakelore.sources import catalog, lake
from lakelore.sources.tables import SchemaMismatchError, validate_schema, read_table
from tests import odd_rows
from tests.fakes import simulate_partial_write
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_files,
    create_dataframe,
    to_tuples,
    write_tables,
)

REJECTED_LINES = f"""
    SELECT line_id, file_name, json_line, status AS reason
    FROM ({lake_sql.FEED_LINES}) JOIN transaction_feed USING (line_id)
    WHERE status IN ('malformed', 'bad_type')"""


@pytest.mark.parametrize(
    "write",
    [
        lake.write_parquet,
        lake.write_partitioned,
        lake.write_json,
        lake.write_csv_report,
    ],
)
def test_every_layout_round_trips(spark, handmade, out, write):
    stored_df = write(sales.enrich_transactions(spark, handmade.path), out)
    assert_matches_sql(stored_df, handmade, sales_sql.ENRICHED_TRANSACTIONS)


def test_csv_special_characters_round_trip_with_spark_and_csv_reader(spark, out):
    chars = ["", "a", " ", ",", '"', "\\", "\n", "\r", "#", "\t", "'", "\x00"]
    labels = [None, *{a + b + c for a in chars for b in chars for c in chars}]
    rows = [(label, index, label) for index, label in enumerate(labels)]
    stored_df = lake.write_csv_report(
        create_dataframe(spark, "first string, n int, last string", rows), out
    )
    assert_same_rows(stored_df, rows)
    (csv_path,) = data_files(out)
    with csv_path.open(newline="") as csv_file:
        header, *records = csv.reader(csv_file)
    assert header == ["first", "n", "last"]
    assert_same_rows(
        records, [(label or "", str(n), label or "") for label, n, _ in rows]
    )


def test_json_can_be_read_without_a_schema(spark, out):
    lake.write_json(
        create_dataframe(spark, "name string, n int", [("", 1), (None, 2)]), out
    )
    assert_same_rows(
        lake.read_json(spark, out).select("name", "n"), [("", 1), (None, 2)]
    )


def test_load_overwrites_stale_and_partial_output(spark, handmade, out):
    for subdir in ("parquet", "partitioned/year=1999/month=1", "json"):
        simulate_partial_write(f"{out}/{subdir}")
    totals_df = jobs.transaction_lake_load(spark, handmade.path, out, files=2)
    assert_matches_sql(totals_df, handmade, lake_sql.LAYOUT_TOTALS)
    assert not Path(out, "partitioned/year=1999").exists()
    assert len(data_files(f"{out}/json")) == len(data_files(f"{out}/parquet")) == 2
    for file in data_files(f"{out}/parquet"):
        assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"


def test_load_gzips_json_unless_compression_is_disabled(spark, handmade, tmp_path, out):
    jobs.transaction_lake_load(spark, handmade.path, out, files=1)
    (compressed_file,) = data_files(f"{out}/json")
    lines = gzip.decompress(compressed_file.read_bytes()).splitlines()
    assert len(lines) == len(handmade.rows("retail_transactions"))

    uncompressed_dir = f"{tmp_path}/plain"
    jobs.transaction_lake_load(
        spark, handmade.path, uncompressed_dir, files=1, json_compression="none"
    )
    (uncompressed_file,) = data_files(f"{uncompressed_dir}/json")
    assert sorted(lines) == sorted(uncompressed_file.read_bytes().splitlines())
    assert compressed_file.stat().st_size < uncompressed_file.stat().st_size / 4


def test_large_json_output_is_split_for_parallel_reads(spark, out, monkeypatch):
    monkeypatch.setattr(lake, "_JSON_FILE_LINES", 4)
    stored_df = lake.write_json(spark.range(10, numPartitions=1), out)
    assert_same_rows(stored_df, [(n,) for n in range(10)])
    assert len(data_files(out)) == 3


def test_load_rejects_schema_mismatch(spark, handmade, tmp_path, out):
    invalid_df = read_table(spark, handmade.path, "retail_transactions").drop("city")
    invalid_df.withColumn("price", lit("1")).write.parquet(
        f"{tmp_path}/retail_transactions.parquet"
    )
    with pytest.raises(
        SchemaMismatchError, match="price should be double.*city .* missing"
    ):
        jobs.transaction_lake_load(spark, str(tmp_path), out)
    assert not Path(out).exists()


def test_numeric_columns_are_cast_to_declared_width(spark):
    input_df = create_dataframe(
        spark, "extra string, score float, turn bigint", [("x", 0.5, 3)]
    )
    validated_df = validate_schema(input_df, "turn int, score double")
    assert validated_df.dtypes == [("turn", "int"), ("score", "double")]
    assert to_tuples(validated_df) == [(3, 0.5)]


def test_reading_one_month_prunes_other_partitions(spark, handmade, out):
    enriched_df = sales.enrich_transactions(spark, handmade.path)
    lake.write_partitioned(enriched_df, out)
    simulate_partial_write(f"{out}/year=2024/month=5")
    stored_df = lake.read_partitioned(spark, out, enriched_df.schema)
    for year, month in [(2024, 2), (None, None)]:
        expected_df = enriched_df.where(
            col("year").eqNullSafe(year) & col("month").eqNullSafe(month)
        )
        month_df = lake.read_partitioned(
            spark, out, enriched_df.schema, year=year, month=month
        )
        assert_same_rows(month_df, expected_df)
        assert_same_rows(
            lake.prune_month_partitions(stored_df, expected_df), expected_df
        )


@pytest.mark.parametrize("target", ["raw", "raw/inner", ".", "other/../raw/"])
def test_copy_rejects_target_overlapping_source(spark, tmp_path, target):
    spark.range(3).write.parquet(f"{tmp_path}/raw")
    with pytest.raises(ValueError, match="overlaps"):
        lake.copy_dataset(spark, f"{tmp_path}/raw", f"file://{tmp_path}/{target}")
    assert lake.copy_dataset(spark, f"{tmp_path}/raw", f"{tmp_path}/raw2").count() == 3


def test_feed_is_split_into_accepted_and_quarantined_lines(spark, handmade, out):
    jobs.json_feed_load(spark, handmade.path, out)
    accepted_sql = (
        f"SELECT * EXCLUDE status FROM ({lake_sql.FEED_LINES}) WHERE status = 'ok'"
    )
    assert_matches_sql(spark.read.parquet(f"{out}/accepted"), handmade, accepted_sql)
    assert_matches_sql(
        spark.read.parquet(f"{out}/quarantine"), handmade, REJECTED_LINES
    )


def test_parse_feed_checks_numeric_type_bounds(spark):
    # Synthetic feed lines.
    expected = {
        '{"price": 1e400}': "bad_type",
        '{"price": 1' + "0" * 30 + "}": "ok",
        '{"quantity": -2147483648}': "ok",
        '{"quantity": -2147483649}': "bad_type",
        '{"quantity": 1e0}': "bad_type",
        '{"other": 1e400}': "ok",
    }
    lines_df = create_dataframe(
        spark, "line string, json_line string", zip(expected, expected)
    )
    assert (
        dict(to_tuples(feed.parse_feed(lines_df).select("line", "status"))) == expected
    )


def test_refresh_appends_each_line_once_without_rewriting_existing_files(
    spark, tmp_path, out
):
    def run_refresh(*timestamps):
        lines = [
            {
                "line_id": n,
                "json_line": json.dumps(odd_rows.SALE | {"timestamp": timestamp}),
            }
            for n, timestamp in enumerate(timestamps)
        ]
        tables = write_tables(
            tmp_path / f"delivery{len(lines)}",
            retail_transactions=odd_rows.TRANSACTIONS,
            transaction_feed=[*lines, {"line_id": 99, "json_line": "{"}],
        )
        months_df = jobs.late_partition_refresh(spark, tables.path, out)
        assert_matches_sql(months_df, tables, lake_sql.REFRESHED_MONTHS)
        return {
            file: file.stat().st_mtime_ns for file in data_files(f"{out}/partitioned")
        }

    first_mtimes = run_refresh("2024-02-01", "never")
    second_mtimes = run_refresh("2024-02-01", "never", "2024-07-04")
    assert first_mtimes.items() <= second_mtimes.items()
    assert [
        file.parent.name for file in second_mtimes.keys() - first_mtimes.keys()
    ] == ["month=7"]
    rejected_df = feed.quarantine_table(spark, f"{out}/rejected").read()
    assert to_tuples(rejected_df) == [(99, None, "{", "malformed")]


def test_external_table_is_queryable_and_keeps_files_after_drop(spark, handmade, out):
    jobs.external_table_publish(spark, handmade.path, out, table_name="published")
    assert spark.sql("SELECT count(*) FROM published").first()[0] == len(
        odd_rows.TRANSACTIONS
    )
    for report in ("top_states", "top_products", "recent_months", "ranked_purchases"):
        sql = getattr(sales_sql, report.upper())
        assert_matches_sql(spark.read.parquet(f"{out}/reports/{report}"), handmade, sql)
    files = data_files(f"{out}/parquet")
    catalog.drop_external_table(spark, "published")
    catalog.drop_external_table(spark, "published")
    assert files and data_files(f"{out}/parquet") == files


def test_publishing_never_drops_a_managed_table(spark, out):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="managed"):
        catalog.replace_external_table(spark, "precious", "id bigint", out)
    assert spark.table("precious").count() == 3


def test_analytics_job_writes_complete_reports_from_existing_lake(
    spark, handmade, tmp_path, out
):
    lake.write_partitioned(
        sales.enrich_transactions(spark, handmade.path), f"{tmp_path}/lake"
    )
    simulate_partial_write(f"{out}/reports/customer_segments")
    jobs.retail_analytics_run(spark, "unused", out, lake_path=f"{tmp_path}/lake")
    for name in ("customer_segments", "product_performance"):
        report_df = getattr(sales, name)(spark, handmade.path)
        assert len(data_files(f"{out}/reports/{name}")) == 1
        assert_same_rows(
            lake.read_csv_report(spark, f"{out}/reports/{name}", report_df.schema),
            report_df,
        )
    for name in (
        "geographic_revenue",
        "time_trends",
        "channel_performance",
        "top_customers_per_state",
    ):
        stored_df = spark.read.parquet(f"{out}/reports/{name}")
        assert_matches_sql(stored_df, handmade, getattr(sales_sql, name.upper()))
    row_counts = [
        spark.read.parquet(f"{out}/features/{subdir}").count()
        for subdir in ("table", "set_aside")
    ]
    assert all(row_counts) and sum(row_counts) == len(odd_rows.TRANSACTIONS)


def test_features_can_be_stored_as_mllib_vectors(spark, handmade, out):
    stored_df = write_features(
        sales.enrich_transactions(spark, handmade.path), out, mllib_vectors=True
    )
    assert len(stored_df.columns) == 21 + 4 + 1
    expected = handmade.query(
        f"SELECT features FROM ({learning_sql.TRANSACTION_FEATURES})"
    )
    assert_same_rows(stored_df.select(vector_to_array(col("features"))), expected)


def test_saved_encodings_apply_without_transactions_table(
    spark, handmade, tmp_path, out
):
    learning.transaction_features(spark, handmade.path, out)
    feed_only_tables = write_tables(
        tmp_path, transaction_feed=odd_rows.TABLES["transaction_feed"]
    )
    encodings_path = f"{out}/features/encodings"
    encoded_df = learning.features_for_new_rows(
        spark, feed_only_tables.path, encodings_path=encodings_path
    )
    assert_matches_sql(encoded_df, handmade, learning_sql.FEED_FEATURES)
