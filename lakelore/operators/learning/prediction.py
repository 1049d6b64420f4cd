"""MLlib models for satisfaction, churn and question categories.

Each pipeline starts with a SQL preprocessing stage, so a saved model can be applied to raw rows.
Predictions are rounded to hide floating-point differences caused by the order of partial sums.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    sqrt,
    struct,
    when,
)

from lakelore.operators.learning.features import INDEX_COLUMNS

LOWEST_SCORE, HIGHEST_SCORE = 1.0, 5.0
CHURN_DAYS = 90

_ACTIVITY_WINDOW_DAYS = (30, 90, 180)


def _add_columns_transformer(**columns: str) -> SQLTransformer:
    select_list = ", ".join(f"{sql} AS {name}" for name, sql in columns.items())
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")


def fit_satisfaction(train_df: DataFrame) -> PipelineModel:
    """Fit a ridge regression of satisfaction on price, quantity, discount and categorical features.

    The model adds ``predicted``, which is clipped to the score range even for null inputs and
    unseen labels. With no training rows, it predicts the midpoint of the range.
    """
    if train_df.isEmpty():
        return PipelineModel(
            [
                _add_columns_transformer(
                    predicted=f"{(LOWEST_SCORE + HIGHEST_SCORE) / 2}D"
                )
            ]
        )
    numeric_exprs = {
        "log_price": "log1p(abs(coalesce(price, 0)))",
        "root_price": "sqrt(abs(coalesce(price, 0)))",
        "log_quantity": "log1p(greatest(quantity, 0))",
        "given_discount": "coalesce(discount, 0)",
        "no_price": "int(price IS NULL)",
        "no_discount": "int(discount IS NULL)",
    }
    # MLlib rejects empty feature names. The prefix makes an empty label valid and distinct from null.
    label_exprs = {
        f"{name}_label": f"coalesce('=' || {name}, 'null')" for name in INDEX_COLUMNS
    }
    index_cols = list(INDEX_COLUMNS.values())
    one_hot_cols = [f"{name}_flags" for name in INDEX_COLUMNS]
    clipped_prediction = (
        f"least(greatest(prediction, {LOWEST_SCORE}D), {HIGHEST_SCORE}D)"
    )
    stages = [
        _add_columns_transformer(**numeric_exprs, **label_exprs),
        StringIndexer(
            inputCols=list(label_exprs), outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=[*numeric_exprs, *one_hot_cols], outputCol="features"
        ),
        LinearRegression(labelCol="customer_satisfaction", regParam=1e-3),
        _add_columns_transformer(predicted=f"round({clipped_prediction}, 4)"),
    ]
    return Pipeline(stages=stages).fit(train_df)


def customer_activity(enriched: DataFrame, *cutoffs: date) -> DataFrame:
    """Return point-in-time activity features and a churn label per customer and ``cutoff``.

    Only customers with a purchase before the cutoff are included. A customer has ``churned`` if
    they made no purchase in the ``CHURN_DAYS`` days starting at the cutoff.
    """

    def activity_as_of(cutoff: date) -> Column:
        days_ago = datediff(lit(cutoff), "date")
        return struct(
            lit(cutoff).alias("cutoff"),
            count_if(days_ago > 0).alias("transactions"),
            F.min(when(days_ago > 0, days_ago)).alias("recency_days"),
            *[
                count_if(days_ago.between(1, days)).alias(f"last_{days}")
                for days in _ACTIVITY_WINDOW_DAYS
            ],
            (count_if(days_ago.between(1 - CHURN_DAYS, 0)) == 0).alias("churned"),
        )

    return (
        enriched.where(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(array(*map(activity_as_of, cutoffs)).alias("views"))
        .select("customer_id", inline("views"))
        .where(col("transactions") > 0)
    )


def fit_churn(activity: DataFrame) -> PipelineModel:
    """Fit a logistic regression of ``churned`` on recent activity, adding ``churn_probability``.

    Features use fixed lookback windows, so they stay comparable at later cutoffs with more history.
    If the training data lacks either class, the model predicts the smoothed churn rate.
    """
    num_customers, num_churned = activity.agg(count("*"), count_if("churned")).first()
    if num_churned in (0, num_customers):
        return PipelineModel(
            [
                _add_columns_transformer(
                    churn_probability=f"{(num_churned + 1) / (num_customers + 2)}D"
                )
            ]
        )
    feature_exprs = {
        f"log_last_{days}": f"log1p(last_{days})" for days in _ACTIVITY_WINDOW_DAYS
    }
    feature_exprs["absence"] = (
        f"least(recency_days, {max(_ACTIVITY_WINDOW_DAYS)}) / {CHURN_DAYS}"
    )
    stages = [
        _add_columns_transformer(**feature_exprs),
        VectorAssembler(inputCols=list(feature_exprs), outputCol="features"),
        # Iteratively reweighted least squares converges in a few passes; L-BFGS needs dozens.
        GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-2),
        _add_columns_transformer(churn_probability="round(prediction, 6)"),
    ]
    return Pipeline(stages=stages).fit(
        activity.withColumn("label", col("churned").cast("int"))
    )


def fit_question_categories(
    train_df: DataFrame, num_features: int = 2**16
) -> PipelineModel:
    """Fit a Naive Bayes classifier on question unigrams and bigrams, adding ``predicted``.

    Terms are hashed into ``num_features`` buckets, so none is out of vocabulary. Case and
    whitespace are ignored. With no training rows, the prediction is null.
    """
    if train_df.isEmpty():
        return PipelineModel([_add_columns_transformer(predicted="string(NULL)")])
    tokenize_sql = r"""
        SELECT *, words || zip_with(words, array_prepend(words, '^'),
                                    (word, before) -> concat_ws(' ', before, word)) AS terms
        FROM (SELECT *, regexp_extract_all(lower(upper(question)), r'[\p{L}\p{N}]+', 0) AS words
              FROM __THIS__)"""
    label_indexer = StringIndexer(inputCol="category", outputCol="label").fit(train_df)
    stages = [
        SQLTransformer(statement=tokenize_sql),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        # Unused features are smoothed too, so the default would overwhelm a small training set.
        NaiveBayes(smoothing=0.1),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(train_df))


def root_mean_squared_error(prediction: Column, actual: str) -> Column:
    """Return an aggregate expression for the RMSE over rows where ``actual`` is not null."""
    return sqrt(avg((prediction - col(actual)) ** 2))
