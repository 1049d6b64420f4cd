"""Tests for running totals and top-N queries on data skewed by a hot key or duplicate rows."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col, desc, lit

from lakelore.operators import ordering
from lakelore.operators.retail.rankings import ranked_purchases_all
from lakelore.operators.retail.transactions import with_total_amount
from lakelore.plans import sales, sales_sql, traces, traces_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_dataframe,
    physical_plan,
    to_tuples,
)

SCHEMA = "shop string, day int, note string, amount double"


def make_skewed_rows(copies: int) -> list[tuple]:
    rng = random.Random(7)
    shops = ["hot"] * 6 + ["a", "b", None, "😀"]
    notes = [None, "", 'q"uote', "～", "😀"]
    rows = [
        (
            rng.choice(shops),
            rng.choice([None, n]),
            rng.choice(notes),
            rng.choice([None, n / 4]),
        )
        for n in range(1500)
    ]
    null_amount_rows = [("quiet", n, None, None) for n in range(200)]
    return (
        list(dict.fromkeys(rows))
        + null_amount_rows
        + [("hot", 700, "copy", 1.5)] * copies
    )


@pytest.mark.parametrize("copies", [0, 900])
def test_running_totals_carry_over_between_range_buckets(spark, copies):
    rows = make_skewed_rows(copies)
    expected = []
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    for _, group in groupby(sorted_rows, lambda row: row[0]):
        total = None
        for position, row in enumerate(group, 1):
            total = total if row[3] is None else (total or 0) + row[3]
            expected.append((*row, position, total))

    order_by = [col("day"), col("note"), col("amount")]
    totals = {"position": lit(1), "total": col("amount")}
    result = ordering.with_running_totals(
        create_dataframe(spark, SCHEMA, rows), ["shop"], order_by, totals, 60
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "job, sql",
    [
        (sales.cumulative_revenue, sales_sql.CUMULATIVE_REVENUE),
        (sales.ranked_purchases_all, sales_sql.RANKED_PURCHASES_ALL),
        (traces.span_latency_report, traces_sql.SPAN_LATENCIES),
    ],
    ids=["revenue", "ranks", "latencies"],
)
def test_jobs_match_sql_across_many_range_buckets(spark, sample, monkeypatch, job, sql):
    monkeypatch.setattr(ordering, "RANGE_ROWS", 200)
    assert_matches_sql(job(spark, sample.path), sample, sql)


def test_range_bucket_size_is_bounded_with_duplicate_rows(spark):
    df = create_dataframe(spark, SCHEMA, make_skewed_rows(copies=900))
    bucketed_df = ordering.with_range_bucket(
        df, [*map(col, df.columns)], range_rows=100
    )
    assert (
        max(count for _, count in to_tuples(bucketed_df.groupBy("_range").count()))
        < 300
    )


def test_pruning_reduces_candidates_and_preserves_top_n(spark):
    df = create_dataframe(
        spark,
        SCHEMA,
        make_skewed_rows(copies=0) + [("pair", 1, None, 2.0), ("pair", 2, None, None)],
    )
    order_by = [desc("amount"), "day", "note"]
    candidates_df = ordering.prune_top_n_candidates(df, ["shop"], "amount", 3)
    assert candidates_df.where(col("shop") == "hot").count() < 20
    assert_same_rows(
        ordering.top_n_per_group(candidates_df, ["shop"], order_by, 3),
        ordering.top_n_per_group(df, ["shop"], order_by, 3),
    )


@pytest.fixture
def eager_skew_handling(spark):
    """Lower the AQE size thresholds so a partition of a few kilobytes can count as skewed."""
    config_keys = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    for key in config_keys:
        spark.conf.set(f"spark.sql.adaptive.{key}", "2k")
    yield
    for key in config_keys:
        spark.conf.unset(f"spark.sql.adaptive.{key}")


def test_ranking_splits_skewed_amount_across_tasks(
    spark, no_broadcasts, eager_skew_handling
):
    purchases_df = spark.range(20_000, numPartitions=4).selectExpr(
        "'AA' AS state",
        "'Lamp' AS product",
        "string(id) AS transaction_id",
        "if(id < 100, 2000D + id, 1500D) AS price",
        "1 AS quantity",
        "0D AS discount",
    )
    ranked_df = ranked_purchases_all(with_total_amount(purchases_df))
    rank_counts = Counter(row.rank_in_state for row in ranked_df.collect())
    assert rank_counts == dict.fromkeys(range(1, 101), 1) | {101: 19_900}
    assert "skew=true" in physical_plan(ranked_df)
