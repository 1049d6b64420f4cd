"""Jobs that load, refresh, compact, publish and report on the transaction data lake."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    sha2,
    zeroifnull,
)

from lakelore.execution import materialize, run_concurrently, ensure_min_partitions
from lakelore.operators.learning.features import write_features
from lakelore.operators.ordering import null_safe_join
from lakelore.operators.retail import feed, rankings, reports
from lakelore.operators.retail.transactions import enrich, with_calendar
from lakelore.plans.sales import enrich_transactions
from lakelore.plans.steps import resolve_output_dir, read_parsed_feed
from lakelore.sources import catalog, folders, lake
from lakelore.sources.compaction import TARGET_FILE_BYTES, CompactedLake
from lakelore.sources.tables import (
    ENRICHED_SCHEMA,
    FEED_LAKE_SCHEMA,
    read_table,
    table_path,
)

_REPORT_KEYS = {
    reports.customer_segments: ("age_group", "is_premium"),
    reports.product_performance: ("product", "category"),
    reports.geographic_revenue: ("state", "city"),
    reports.time_trends: ("year", "month"),
    reports.channel_performance: ("channel", "payment_method"),
}
# Maps report-specific metric columns to their common names in the overview.
_OVERVIEW_NAMES = {
    "transaction_count": "transactions",
    "sales_count": "transactions",
    "total_revenue": "revenue",
    "avg_satisfaction": "satisfaction",
}
_CSV_EXPORTS = (reports.customer_segments, reports.product_performance)
_PUBLISHED_REPORTS = (
    reports.top_states,
    reports.top_products,
    reports.recent_months,
    rankings.ranked_purchases,
)


def transaction_lake_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files: int | None = None,
    json_compression: str = "gzip",
) -> DataFrame:
    """Write the enriched transactions in three layouts, and reconcile the row counts read back.

    Writes ``parquet``, ``partitioned`` and ``json``. ``files`` sets the file count for the two
    unpartitioned layouts. Use ``json_compression="none"`` for uncompressed JSON Lines.
    """
    out = resolve_output_dir(spark, output_dir)
    enriched = enrich_transactions(spark, data_dir)
    expected_count, *written_dfs = run_concurrently(
        spark,
        enriched.count,
        lambda: lake.write_parquet(enriched, f"{out}/parquet", files),
        lambda: lake.write_partitioned(enriched, f"{out}/partitioned"),
        lambda: lake.write_json(enriched, f"{out}/json", files, json_compression),
    )
    layouts = dict(zip(("parquet", "partitioned", "json"), written_dfs))
    null_date_count = count_if(isnull("date")).alias("undated_records")
    return lake.reconcile_counts(
        layouts, expected_count, null_date_count, reports.revenue()
    )


def partitioned_lake_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write enriched transactions partitioned by year and month, and summarize each partition."""
    path = f"{resolve_output_dir(spark, output_dir)}/partitioned"
    lake_df = lake.write_partitioned(enrich_transactions(spark, data_dir), path)
    return lake_df.groupBy(*lake.MONTH_FOLDERS).agg(
        reports.row_count("records"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        reports.revenue(),
    )


def processed_zone_copy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``processed`` directory with an exact copy of the raw transactions."""
    target_path = f"{resolve_output_dir(spark, output_dir)}/processed"
    return lake.copy_dataset(
        spark, table_path(data_dir, "retail_transactions"), target_path
    )


def json_feed_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the JSON feed into ``accepted`` and ``quarantine``; return each line's status."""
    out = resolve_output_dir(spark, output_dir)
    parsed = materialize(read_parsed_feed(spark, data_dir))
    run_concurrently(
        spark,
        lambda: lake.write_parquet(feed.get_valid_records(parsed), f"{out}/accepted"),
        lambda: lake.write_parquet(
            feed.get_rejected_lines(parsed), f"{out}/quarantine"
        ),
    )
    return feed.get_line_statuses(parsed)


def feed_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, invalid and late-arriving lines in each feed file."""
    return feed.file_report(with_calendar(read_parsed_feed(spark, data_dir)))


def json_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the JSON feed's field names and types from all lines, without sampling."""
    return feed.infer_feed_schema(
        ensure_min_partitions(read_table(spark, data_dir, "transaction_feed"))
    )


def late_partition_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid feed records to their month partitions, and report counts before and after.

    The ``partitioned`` dataset is initialized from the transactions if it doesn't exist. The load
    is append-only and idempotent: a record is skipped if its partition already contains its
    ``line_id``, so reruns and restarts add no duplicates. ``records_added`` counts all rows from
    the feed, including those appended by earlier runs.
    """
    out = resolve_output_dir(spark, output_dir)
    path = f"{out}/partitioned"

    def ensure_initial_load() -> None:
        if not folders.is_committed(spark, path):
            lake.write_partitioned(enrich_transactions(spark, data_dir), path)

    parsed, _ = run_concurrently(
        spark,
        lambda: materialize(read_parsed_feed(spark, data_dir)),
        ensure_initial_load,
    )
    incoming = enrich(feed.get_valid_records(parsed))
    existing = lake.prune_month_partitions(
        lake.read_partitioned(spark, path, FEED_LAKE_SCHEMA), incoming
    )
    new_rows = incoming.join(existing, "line_id", "anti")
    run_concurrently(
        spark,
        lambda: lake.append_partitioned(new_rows, path),
        lambda: feed.quarantine_table(spark, f"{out}/rejected").append(
            feed.get_rejected_lines(parsed)
        ),
    )
    return (
        lake.read_partitioned(spark, path, FEED_LAKE_SCHEMA)
        .groupBy(*lake.MONTH_FOLDERS)
        .agg(
            count_if(isnull("line_id")).alias("records_before"),
            count("line_id").alias("records_added"),
            reports.row_count("records_after"),
            reports.revenue(),
        )
    )


def lake_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    lake_path: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the small files in each month partition, and return per-partition statistics.

    Compacts the lake at ``lake_path``. If no path is given, valid feed records are first written to
    ``lake``, partitioned by month and source file. Row counts and revenue are computed from the
    compacted files. No files are deleted; use :class:`CompactedLake` to read the result and list
    the obsolete files.
    """
    path = lake_path or f"{resolve_output_dir(spark, output_dir)}/lake"
    if not lake_path and not folders.is_committed(spark, path):
        delivery_id = sha2("file_name", 256).alias("delivery")
        line_deliveries = read_table(spark, data_dir, "transaction_feed").select(
            "line_id", delivery_id
        )
        records = enrich(
            feed.get_valid_records(read_parsed_feed(spark, data_dir))
        ).join(line_deliveries, "line_id")
        lake.write_partitioned(records, path, [*lake.MONTH_FOLDERS, "delivery"])
    compacted_lake = CompactedLake(spark, path, None if lake_path else FEED_LAKE_SCHEMA)
    file_stats = compacted_lake.compact(target_bytes)

    records = compacted_lake.read()
    partition_cols = lake.MONTH_FOLDERS
    totals = records.groupBy(*partition_cols).agg(
        reports.row_count("records"), reports.revenue()
    )
    feed_records = records.join(
        read_table(spark, data_dir, "transaction_feed"), "line_id"
    )
    delivery_counts = feed_records.groupBy(*partition_cols).agg(
        count_distinct("file_name").alias("deliveries")
    )
    return null_safe_join(
        null_safe_join(file_stats, totals, partition_cols),
        delivery_counts,
        partition_cols,
        "left",
    ).select(
        *partition_cols,
        zeroifnull("deliveries").alias("deliveries"),
        *["files_before", "bytes_before", "files_after", "records", "revenue"],
    )


def external_table_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table_name: str = "lake_transactions",
) -> DataFrame:
    """Register the lake as an external table, run reports on it, and return column completeness.

    The table is registered twice to show that dropping it preserves the data files. Four standard
    reports are then computed from the table and written to ``reports``.
    """
    *namespace, _ = table_name.split(".")
    catalogs = catalog.list_catalogs(spark)
    if len(namespace) == 2 and namespace[0] not in catalogs:
        raise ValueError(f"no catalog {namespace[0]!r}; there are {catalogs}")

    out = resolve_output_dir(spark, output_dir)
    lake.write_parquet(enrich_transactions(spark, data_dir), f"{out}/parquet")
    for _ in range(2):
        table = catalog.replace_external_table(
            spark, table_name, ENRICHED_SCHEMA, f"{out}/parquet"
        )
    run_concurrently(
        spark, *[partial(_deliver, report, table, out) for report in _PUBLISHED_REPORTS]
    )
    return catalog.column_completeness(table)


def _deliver(report: reports.Report, enriched: DataFrame, out: str) -> DataFrame:
    write = lake.write_csv_report if report in _CSV_EXPORTS else lake.write_parquet
    return write(report(enriched), f"{out}/reports/{report.__name__}")


def _to_overview_rows(name: str, rows: DataFrame, keys: Iterable[Column]) -> DataFrame:
    string_keys = [
        key.cast("string").alias(f"key_{i}") for i, key in enumerate(keys, start=1)
    ]
    return rows.withColumnsRenamed(_OVERVIEW_NAMES).select(
        lit(name).alias("report"),
        *string_keys,
        "transactions",
        "revenue",
        "satisfaction",
    )


def retail_analytics_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    lake_path: str | None = None,
) -> DataFrame:
    """Write five reports, the state rankings and the feature table, and return an overview.

    Reads the Parquet lake at ``lake_path``, or first writes one to ``parquet`` if no path is given.
    Overwrites ``features`` and the outputs under ``reports``, two of which are single CSV files.
    The overview is computed from the written data.
    """
    out = resolve_output_dir(spark, output_dir)
    if lake_path:
        lake_df = lake.read_parquet(spark, lake_path, ENRICHED_SCHEMA)
    else:
        lake_df = lake.write_parquet(
            enrich_transactions(spark, data_dir), f"{out}/parquet"
        )
    features, _, *report_dfs = run_concurrently(
        spark,
        partial(write_features, lake_df, f"{out}/features"),
        partial(_deliver, rankings.top_customers_per_state, lake_df, out),
        *[partial(_deliver, report, lake_df, out) for report in _REPORT_KEYS],
    )

    overview_dfs = [
        _to_overview_rows(report.__name__, report_df, map(col, keys))
        for (report, keys), report_df in zip(_REPORT_KEYS.items(), report_dfs)
    ]
    totals = features.agg(
        reports.row_count(), reports.revenue(), reports.satisfaction()
    )
    overview_dfs.append(
        _to_overview_rows("transaction_features", totals, [lit(None)] * 2)
    )
    return reduce(DataFrame.unionByName, overview_dfs)
