"""Tests for clustering invariants and prediction quality on held-out data."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from lakelore.operators.learning.kmeans import GroupedKMeans
from lakelore.plans import learning, sales, sales_sql, vectors_sql
from lakelore.plans.customers import MEASURES
from tests import brute_force
from tests.support import InputTables, assert_same_rows, create_dataframe, to_tuples

VECTOR_SCHEMA = "group string, id bigint, vector array<double>"
SALES_SUBQUERY = f"({sales_sql.ENRICHED_TRANSACTIONS})"


def validate_clusters(vectors, labels, distances, k):
    """Validate labels and squared distances; count rows assigned to their nearest centroid."""
    labels = np.asarray(labels)
    assert set(labels) == set(range(labels.max() + 1)) and labels.max() < k
    centroids = np.array(
        [vectors[labels == n].mean(axis=0) for n in range(labels.max() + 1)]
    )
    squared_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert np.allclose(
        distances, squared_distances[np.arange(len(labels)), labels], atol=1e-9
    )
    return (np.asarray(distances) <= squared_distances.min(axis=1) + 1e-9).sum()


def write_modified_tables(
    tables: InputTables, output_dir, table_name: str, sql: str
) -> str:
    tables.database.execute(f"COPY ({sql}) TO '{output_dir}/{table_name}.parquet'")
    return str(output_dir)


def read_quality_metrics(spark, output_dir):
    return spark.read.parquet(f"{output_dir}/quality").first()


def test_kmeans_converges_on_multi_block_group_regardless_of_partitioning(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 3))
    df = create_dataframe(
        spark, VECTOR_SCHEMA, [("hot", n, vector) for n, vector in enumerate(vectors)]
    )
    kmeans = GroupedKMeans(4, block_rows=700, tolerance=0.03)
    assignments = kmeans.fit(df)[1].toPandas().sort_values("id")
    assert validate_clusters(
        vectors, assignments.cluster, assignments.distance, 4
    ) >= 0.97 * len(vectors)
    assert_same_rows(
        kmeans.fit(df.repartition(3))[1], assignments.itertuples(index=False)
    )


def test_kmeans_raises_when_not_converged(spark):
    vectors = np.random.default_rng(1).normal(size=(600, 3))
    df = create_dataframe(
        spark, VECTOR_SCHEMA, [("hot", n, vector) for n, vector in enumerate(vectors)]
    )
    with pytest.raises(RuntimeError, match="haven't settled"):
        GroupedKMeans(4, block_rows=100, tolerance=0, max_passes=1).fit(df)


def test_rare_vectors_among_duplicates_get_their_own_clusters(spark):
    rows = [("copies", n, [float(n) if n < 3 else 9.0]) for n in range(1000)] + [
        ("one", 0, [1.0])
    ]
    centroids_df, _ = GroupedKMeans(5, block_rows=50).fit(
        create_dataframe(spark, VECTOR_SCHEMA, rows)
    )
    expected = [("copies", [value]) for value in (0.0, 1.0, 2.0, 9.0)] + [
        ("one", [1.0])
    ]
    assert_same_rows(centroids_df.drop("cluster"), expected)


def test_collection_clusters(spark, tables, out):
    assignments = (
        learning.collection_clusters(spark, tables.path, out).toArrow().to_pandas()
    )
    points = tables.query(vectors_sql.STORED_POINTS).to_pandas()
    assert len(assignments) == sum(vector.any() for vector in points.vector)
    converged_count = total_sum_of_squares = 0
    for _, rows in assignments.merge(points).groupby("collection_name"):
        vectors = brute_force.normalize_vectors(rows.vector.tolist())
        converged_count += validate_clusters(vectors, rows.cluster, rows.distance, 8)
        total_sum_of_squares += ((vectors - vectors.mean(axis=0)) ** 2).sum()
    assert (
        converged_count >= 0.98 * len(assignments)
        and assignments.distance.sum() <= 0.6 * total_sum_of_squares
    )
    clusters = assignments[["collection_name", "cluster"]].drop_duplicates()
    assert spark.read.parquet(f"{out}/centres").count() == len(clusters)


def test_customer_clusters(spark, tables, out):
    assignments = (
        learning.customer_clusters(spark, tables.path, out).toArrow().to_pandas()
    )
    finite_predicate = " AND ".join(f"isfinite({column})" for column in MEASURES)
    profiles = tables.query(
        f"FROM customer_profiles WHERE {finite_predicate}"
    ).to_pandas()
    assert sorted(assignments.customer_id) == sorted(profiles.customer_id)
    assert spark.read.parquet(f"{out}/centres").count() == min(5, len(profiles))
    assert spark.read.parquet(f"{out}/scaling").count() == len(MEASURES)
    if len(rows := assignments.merge(profiles)):
        values = rows[list(MEASURES)]
        vectors = ((values - values.mean()) / values.std()).fillna(0).to_numpy()
        assert validate_clusters(vectors, rows.segment, rows.distance, 5) >= 0.98 * len(
            rows
        )
        assert rows.distance.sum() <= 0.5 * (vectors**2).sum()


def test_every_holdout_purchase_gets_an_in_range_satisfaction_score(spark, tables):
    result = learning.satisfaction_prediction(spark, tables.path)
    holdout_sql = f"""
        SELECT transaction_id, customer_id, "timestamp", customer_satisfaction
        FROM {SALES_SUBQUERY} WHERE date >= '2024-07-01'"""
    rows = to_tuples(result)
    assert_same_rows([row[:4] for row in rows], tables.query(holdout_sql))
    assert all(1 <= row[4] <= 5 for row in rows)


def test_satisfaction_model_beats_mean_baseline_without_leakage(
    spark, sample, tmp_path, out
):
    result = learning.satisfaction_prediction(spark, sample.path, out)
    predictions = result.toPandas().dropna(subset="customer_satisfaction")
    (train_mean,) = to_tuples(
        sample.query(
            f"SELECT avg(customer_satisfaction) FROM {SALES_SUBQUERY} WHERE date < '2024-07-01'"
        )
    )
    rmses = [
        np.sqrt(((predicted - predictions.customer_satisfaction) ** 2).mean())
        for predicted in (predictions.predicted, train_mean[0])
    ]
    assert rmses[0] < 0.8 * rmses[1]
    assert list(read_quality_metrics(spark, out)) == pytest.approx(
        [len(predictions), *rmses]
    )

    holdout_df = sales.enrich_transactions(spark, sample.path).where(
        "date >= '2024-07-01'"
    )
    reloaded_result = PipelineModel.load(f"{out}/model").transform(holdout_df)
    assert_same_rows(reloaded_result.select(result.columns), result)

    masked_dir = write_modified_tables(
        sample,
        tmp_path,
        "retail_transactions",
        """
        SELECT * REPLACE (
            if("timestamp" >= '2024-07', NULL, customer_satisfaction) AS customer_satisfaction)
        FROM retail_transactions""",
    )
    masked_result = learning.satisfaction_prediction(spark, masked_dir)
    assert_same_rows(
        masked_result.drop("customer_satisfaction"),
        result.drop("customer_satisfaction"),
    )


def test_every_pre_cutoff_customer_gets_a_churn_probability(spark, tables):
    rows = to_tuples(learning.churn_prediction(spark, tables.path))
    expected_sql = f"""
        SELECT customer_id, count(*) FILTER (date < '2024-07-01') AS transactions,
            DATE '2024-07-01' - max(date) FILTER (date < '2024-07-01'),
            count(*) FILTER (date BETWEEN '2024-07-01' AND '2024-09-28') = 0
        FROM {SALES_SUBQUERY} WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING transactions > 0"""
    assert_same_rows([row[:4] for row in rows], tables.query(expected_sql))
    assert all(0 <= row[4] <= 1 for row in rows)


def test_churn_model_meets_auc_threshold_without_leakage(spark, sample, tmp_path, out):
    result = learning.churn_prediction(spark, sample.path, out)
    predictions = result.toPandas()
    churned_scores, retained_scores = (
        predictions.churn_probability[predictions.churned == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(churned_scores[:, None] - retained_scores).mean() + 1) / 2
    assert auc > 0.8 and read_quality_metrics(
        spark, out
    ).area_under_roc == pytest.approx(auc, abs=0.01)
    assert predictions.churn_probability.mean() == pytest.approx(
        predictions.churned.mean(), abs=0.1
    )

    pre_cutoff_sql = """FROM retail_transactions WHERE "timestamp" < '2024-07'"""
    pre_cutoff_result = learning.churn_prediction(
        spark,
        write_modified_tables(sample, tmp_path, "retail_transactions", pre_cutoff_sql),
    )
    assert_same_rows(pre_cutoff_result.drop("churned"), result.drop("churned"))


def test_every_known_state_gets_four_weeks_of_forecasts(spark, tables):
    rows = to_tuples(learning.revenue_forecast(spark, tables.path))
    actual_revenue_sql = f"""
        SELECT state, date, coalesce(sum(total_amount), 0)
        FROM (
            SELECT state, DATE '2024-09-03' + unnest(range(28))::INT AS date
            FROM {SALES_SUBQUERY} AS sales
            WHERE state IS NOT NULL AND sales.date < '2024-09-03' GROUP BY state)
        LEFT JOIN {SALES_SUBQUERY} USING (state, date) GROUP BY ALL"""
    assert_same_rows([row[:3] for row in rows], tables.query(actual_revenue_sql))
    assert all(0 <= row[3] < np.inf for row in rows)


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, sample, tmp_path, out
):
    result = learning.revenue_forecast(spark, sample.path, out)
    daily_totals = sample.query(
        f"SELECT state, date, sum(total_amount) FROM {SALES_SUBQUERY} GROUP BY ALL"
    )
    revenue = {
        (state, day): total or 0 for state, day, total in to_tuples(daily_totals)
    }
    errors = []
    for state, day, actual, forecast in to_tuples(result):
        baseline_day = day - timedelta(
            weeks=1 + (day - learning.FORECAST_FROM).days // 7
        )
        errors.append(
            (forecast - actual, revenue.get((state, baseline_day), 0) - actual)
        )
    rmses = np.sqrt(np.square(errors).mean(axis=0))
    assert rmses[0] < 0.9 * rmses[1]
    assert list(read_quality_metrics(spark, out)) == pytest.approx(rmses)

    pre_cutoff_sql = """FROM retail_transactions WHERE "timestamp" < '2024-09-03'"""
    pre_cutoff_result = learning.revenue_forecast(
        spark,
        write_modified_tables(sample, tmp_path, "retail_transactions", pre_cutoff_sql),
    )
    assert_same_rows(pre_cutoff_result.drop("actual"), result.drop("actual"))


def test_every_holdout_question_gets_a_known_category(spark, tables):
    rows = to_tuples(learning.question_category_prediction(spark, tables.path))
    questions = brute_force.non_blank_questions(tables)
    holdout = [
        question
        for question in questions
        if question["asked_at"].date() >= learning.TEST_FROM
    ]
    assert_same_rows(
        [row[:2] for row in rows],
        [(question["question_id"], question["category"]) for question in holdout],
    )
    train_categories = {
        question["category"]
        for question in questions
        if question["asked_at"].date() < learning.TEST_FROM
    }
    assert {row[2] for row in rows} <= train_categories - {None}


def test_category_prediction_uses_only_text_and_ignores_case(
    spark, sample, tmp_path, out
):
    result = learning.question_category_prediction(spark, sample.path, out)
    predictions = result.toPandas().dropna()
    accuracy = (predictions.predicted == predictions.category).mean()
    assert accuracy > 0.8 and read_quality_metrics(
        spark, out
    ).accuracy == pytest.approx(accuracy)

    uppercase_dir = write_modified_tables(
        sample,
        tmp_path,
        "kb_questions",
        """
        SELECT * REPLACE ('  ' || upper(question) AS question,
            if(asked_at >= '2024-07-01', 'other', category) AS category)
        FROM kb_questions""",
    )
    uppercase_result = learning.question_category_prediction(spark, uppercase_dir)
    assert_same_rows(uppercase_result.drop("category"), result.drop("category"))


@pytest.mark.parametrize(
    ("job", "cutoff", "fallback"),
    [
        (learning.satisfaction_prediction, date(1400, 1, 1), 3.0),
        (learning.churn_prediction, date(1500, 3, 2), 0.5),
        (learning.question_category_prediction, date(2000, 1, 1), None),
    ],
)
def test_models_without_training_rows_fall_back(spark, handmade, job, cutoff, fallback):
    assert {row[-1] for row in to_tuples(job(spark, handmade.path, cutoff=cutoff))} == {
        fallback
    }
