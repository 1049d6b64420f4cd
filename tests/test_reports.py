"""Tests for what row set comparisons miss: sort order, rounding, error bounds and query plans."""

from bisect import bisect_left, bisect_right

import pytest

from lakelore.operators.retail import profiles
from lakelore.operators.retail.feed import get_valid_records
from lakelore.plans import (
    documents,
    prompts,
    sales,
    sales_sql,
    traces,
    traces_sql,
    vectors,
)
from lakelore.plans.steps import read_parsed_feed
from tests.support import create_dataframe, physical_plan, to_tuples


@pytest.mark.parametrize(
    ("report", "column"),
    [
        (sales.customer_segments, "total_revenue"),
        (sales.product_performance, "revenue"),
        (sales.geographic_revenue, "revenue"),
        (sales.channel_performance, "revenue"),
        (sales.top_states, "total_revenue"),
        (sales.top_products, "revenue"),
    ],
)
def test_reports_are_sorted_by_revenue_desc_nulls_last(spark, handmade, report, column):
    values = [row[column] for row in report(spark, handmade.path).collect()]
    assert values == sorted(values, key=lambda value: (value is None, -(value or 0)))


def test_months_are_sorted_chronologically(spark, handmade):
    months = [
        (row.year, row.month)
        for row in sales.time_trends(spark, handmade.path).collect()
    ]
    assert months == [(None, None), *sorted(months[1:])]
    recent_months = [
        (row.year, row.month)
        for row in sales.recent_months(spark, handmade.path).collect()
    ]
    assert recent_months == months[::-1][:6]


def test_half_cents_are_rounded_away_from_zero(spark, handmade):
    metrics_by_state = {
        state: metrics
        for state, _, *metrics in to_tuples(sales.top_states(spark, handmade.path))
    }
    assert metrics_by_state["CC"] == [1.01, 1.01]
    assert metrics_by_state["DD"] == [-1.01, -1.01]


def test_profiling_handles_constant_single_value_and_all_null_columns(spark):
    df = create_dataframe(
        spark, "same int, once double, never double", [(3, 1.5, None), (3, None, None)]
    )
    assert to_tuples(profiles.describe_columns(df, df.columns)) == [
        ("same", 2, 3.0, 0.0, 3.0, 3.0),
        ("once", 1, 1.5, None, 1.5, 1.5),
        ("never", 0, None, None, None, None),
    ]
    bins_df = profiles.histogram(df, ["same", "never"], bins=2).select(
        "column_name", "bin", "count"
    )
    assert sorted(to_tuples(bins_df)) == [("same", 1, 2), ("same", 2, 0)]
    summary = "once 1 1.50 null 1.50 1.50\nnever 0 null null null null"
    assert to_tuples(profiles.summarize_columns(df, ["once", "never"])) == [
        (2, summary)
    ]


def test_approx_unique_customers_within_tolerance(spark, tables):
    exact_result = tables.query("""
        SELECT ['city', 'state', 'all'][1 + grouping(state) + grouping(city)], state, city,
            count(*), count(DISTINCT customer_id)
        FROM retail_transactions GROUP BY ROLLUP (state, city)""")
    exact_counts = {row[:4]: row[4] for row in to_tuples(exact_result)}
    estimates = to_tuples(sales.approx_unique_customers(spark, tables.path))
    assert len(estimates) == len(exact_counts)
    for *group_key, estimate in estimates:
        assert estimate == pytest.approx(exact_counts[tuple(group_key)], rel=0.03)


def assert_quantiles_within_bounds(estimates_df, groups, quantiles):
    values_by_group = {row[:-1]: sorted(row[-1] or []) for row in to_tuples(groups)}
    rows = to_tuples(estimates_df)
    assert len(rows) == len(values_by_group)
    for row in rows:
        values = values_by_group[row[:-4]]
        count = row[-4]
        estimates = row[-3:]
        assert count == len(values)
        if not values:
            assert estimates == (None, None, None)
            continue
        assert list(estimates) == sorted(estimates)
        for quantile, estimate in zip(quantiles, estimates):
            assert bisect_left(values, estimate) <= (quantile + 0.005) * count + 1
            assert bisect_right(values, estimate) >= (quantile - 0.005) * count - 1


def test_approx_amount_quantiles_within_bounds(spark, tables):
    amounts = tables.query(f"""
        SELECT state, list(total_amount) FILTER (total_amount IS NOT NULL)
        FROM ({sales_sql.ENRICHED_TRANSACTIONS}) GROUP BY ALL""")
    estimates_df = sales.approx_amount_quantiles(spark, tables.path)
    assert_quantiles_within_bounds(estimates_df, amounts, [0.5, 0.9, 0.99])


def test_approx_latency_percentiles_within_bounds(spark, tables):
    durations = tables.query(
        f"""
        SELECT start_time::DATE, span_kind, attributes[lower(span_kind) || '.model'], list(duration)
        FROM ({traces_sql.SPANS})
        WHERE duration IS NOT NULL AND span_kind IN ('LLM', 'EMBEDDING') GROUP BY ALL"""
    )
    estimates_df = traces.approx_latency_percentiles(spark, tables.path)
    assert_quantiles_within_bounds(estimates_df, durations, [0.5, 0.95, 0.99])


def test_report_prunes_unused_columns(spark, handmade):
    plan = physical_plan(sales.top_states(spark, handmade.path))
    assert "struct<price:double,quantity:int,discount:double,state:string>" in plan
    assert "TakeOrderedAndProject" in plan and "partial_sum" in plan


def test_top_n_limit_is_applied_before_shuffle(spark, handmade):
    plan = physical_plan(sales.top_spenders_per_state(spark, handmade.path))
    assert "row_number(), 3, Partial" in plan


def test_feed_filter_does_not_reparse_json(spark, handmade):
    plan = physical_plan(get_valid_records(read_parsed_feed(spark, handmade.path)))
    assert plan.count("from_json") == 2 and "Python" not in plan


@pytest.mark.parametrize(
    "job", [documents.chunk_documents, documents.chunk_stats, documents.chunk_overlap]
)
def test_documents_are_chunked_once_without_shuffle(spark, handmade, job):
    plan = physical_plan(job(spark, handmade.path))
    assert plan.count("split_text") == 1 and "Exchange" not in plan


def test_generate_sql_pushes_down_filter_and_sends_requests_once(
    spark, handmade, monkeypatch
):
    monkeypatch.setattr(prompts, "write_parquet", lambda df, path: df)
    plan = physical_plan(prompts.generate_sql(spark, handmade.path))
    assert "EqualTo(chain_name,sql_draft)" in plan and plan.count("generate(") == 1


def test_similarity_search_avoids_cross_join(spark, handmade):
    plan = physical_plan(vectors.similarity_search(spark, handmade.path))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
