"""Feature engineering, clustering and prediction jobs that save their models and metrics."""

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, isnotnull, lit

from lakelore.execution import materialize, run_concurrently
from lakelore.operators.generation.answering import clean_questions
from lakelore.operators.learning import features, prediction, segments
from lakelore.operators.learning.forecasting import forecast_revenue
from lakelore.operators.learning.prediction import root_mean_squared_error
from lakelore.operators.retail import feed
from lakelore.plans.customers import MEASURES
from lakelore.plans.sales import enrich_transactions
from lakelore.plans.steps import (
    compute_current_points,
    resolve_output_dir,
    read_parsed_feed,
)
from lakelore.sources.lake import read_parquet, write_parquet
from lakelore.sources.tables import read_table

TEST_FROM = date(2024, 7, 1)
FORECAST_FROM = date(2024, 9, 3)


def transaction_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table for all complete transactions to ``features``, and read it back."""
    path = f"{resolve_output_dir(spark, output_dir)}/features"
    features_df = features.write_features(enrich_transactions(spark, data_dir), path)
    index_cols = features.INDEX_COLUMNS.values()
    return features_df.select(
        "transaction_id", "customer_id", "timestamp", *index_cols, "features"
    )


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit label encodings for category, payment method, channel and age group."""
    return features.index_categories(read_table(spark, data_dir, "retail_transactions"))


def features_for_new_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    encodings_path: str | None = None,
) -> DataFrame:
    """Build feature vectors for valid feed records without refitting the label encodings.

    The encodings are loaded from ``encodings_path``. If no path is given, they are first fitted on
    the transactions and saved to ``encodings``.
    """
    if encodings_path:
        encodings = read_parquet(spark, encodings_path)
    else:
        path = f"{resolve_output_dir(spark, output_dir)}/encodings"
        encodings = write_parquet(index_categories(spark, data_dir), path)
    encoded = features.prepare_features(
        feed.get_valid_records(read_parsed_feed(spark, data_dir)), encodings
    )
    return encoded.select("line_id", "status", "features")


def collection_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 8,
    seed: int = 42,
) -> DataFrame:
    """Cluster each collection's points into topics, and write the centroids to ``centres``."""
    topics = segments.cluster_collection_topics(
        compute_current_points(spark, data_dir), k, seed
    )
    write_parquet(topics.centres, f"{resolve_output_dir(spark, output_dir)}/centres")
    return topics.members


def customer_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Cluster customers into segments, and write the ``scaling`` parameters and ``centres``."""
    output_root = resolve_output_dir(spark, output_dir)
    profiles = read_table(spark, data_dir, "customer_profiles")
    segmentation = segments.segment_customers(profiles, MEASURES, k, seed)
    run_concurrently(
        spark,
        lambda: write_parquet(segmentation.scaling, f"{output_root}/scaling", files=1),
        lambda: write_parquet(segmentation.centres, f"{output_root}/centres"),
    )
    return segmentation.members


def _save_model_and_metrics(
    model: PipelineModel, quality: DataFrame, output_dir: str | None
) -> None:
    spark = quality.sparkSession
    output_root = resolve_output_dir(spark, output_dir)
    run_concurrently(
        spark,
        lambda: model.write().overwrite().save(f"{output_root}/model"),
        lambda: write_parquet(quality, f"{output_root}/quality"),
    )


def satisfaction_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = TEST_FROM,
) -> DataFrame:
    """Train a satisfaction model on purchases before the cutoff, and score those on or after it.

    Saves the ``model`` and writes its RMSE and that of a training-mean baseline to ``quality``.
    """
    label_col = "customer_satisfaction"
    enriched = enrich_transactions(spark, data_dir)
    train_df = enriched.where((col("date") < cutoff) & isnotnull(label_col))
    model = prediction.fit_satisfaction(train_df)
    predictions = model.transform(enriched.where(col("date") >= cutoff))
    training_mean = lit(train_df.agg(avg(label_col)).first()[0])
    metrics = predictions.agg(
        count(label_col).alias("scored_rows"),
        root_mean_squared_error(col("predicted"), label_col).alias("rmse"),
        root_mean_squared_error(training_mean, label_col).alias("baseline_rmse"),
    )
    _save_model_and_metrics(model, metrics, output_dir)
    return predictions.select(
        "transaction_id", "customer_id", "timestamp", label_col, "predicted"
    )


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = TEST_FROM,
) -> DataFrame:
    """Return each customer's predicted churn probability and actual outcome.

    Churn means no purchases in the 90 days from the cutoff. The model is trained on a snapshot from
    90 days earlier, whose labels are known by the cutoff. Saves the ``model`` and writes its ROC
    AUC and calibration metrics to ``quality``.
    """
    train_cutoff = cutoff - timedelta(prediction.CHURN_DAYS)
    enriched = enrich_transactions(spark, data_dir)
    activity = materialize(prediction.customer_activity(enriched, train_cutoff, cutoff))
    model = prediction.fit_churn(activity.where(col("cutoff") == train_cutoff))
    predictions = model.transform(activity.where(col("cutoff") == cutoff)).select(
        "customer_id", "transactions", "recency_days", "churned", "churn_probability"
    )
    eval_df = predictions.withColumn("label", col("churned").cast("double"))
    roc_auc = BinaryClassificationEvaluator(
        rawPredictionCol="churn_probability"
    ).evaluate(eval_df)
    metrics = eval_df.agg(
        count("*").alias("customers"),
        lit(roc_auc).alias("area_under_roc"),
        avg("churn_probability").alias("mean_probability"),
        avg("label").alias("share_churned"),
    )
    _save_model_and_metrics(model, metrics, output_dir)
    return predictions


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = FORECAST_FROM,
) -> DataFrame:
    """Return forecast and actual revenue per state for the four weeks from the cutoff.

    Writes the forecast's RMSE and that of a seasonal naive baseline (the last week repeated) to
    ``quality``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    forecast = forecast_revenue(enrich_transactions(spark, data_dir), cutoff)
    saved_forecast = write_parquet(forecast, f"{output_root}/forecast")
    metrics = saved_forecast.agg(
        root_mean_squared_error(col("forecast"), "actual").alias("rmse"),
        root_mean_squared_error(col("baseline"), "actual").alias("baseline_rmse"),
    )
    write_parquet(metrics, f"{output_root}/quality")
    return saved_forecast.drop("baseline")


def question_category_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = TEST_FROM,
) -> DataFrame:
    """Train a classifier on labelled questions before the cutoff, and categorize later questions.

    Saves the ``model`` and writes its accuracy on the labelled test questions to ``quality``.
    """
    questions = clean_questions(read_table(spark, data_dir, "kb_questions"))
    is_before_cutoff = col("asked_at").cast("date") < cutoff
    model = prediction.fit_question_categories(
        questions.where(is_before_cutoff & isnotnull("category"))
    )
    predictions = model.transform(questions.where(~is_before_cutoff))
    metrics = predictions.agg(
        count("category").alias("labelled_rows"),
        avg((col("predicted") == col("category")).cast("double")).alias("accuracy"),
    )
    _save_model_and_metrics(model, metrics, output_dir)
    return predictions.select("question_id", "category", "predicted")
