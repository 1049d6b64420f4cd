"""Feature engineering for transactions.

Label encodings are kept in a table rather than a fitted ``StringIndexer``, so they can be queried,
stored as Parquet and scale beyond one machine's memory. An unseen label flags its row instead of
failing the job.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, count, isnull, lit, when

from lakelore.execution import (
    cache_or_materialize,
    prepare_lookup_table,
    run_concurrently,
)
from lakelore.operators.ordering import with_running_totals
from lakelore.sources.lake import write_parquet

# The feature vector holds the numeric features followed by the label indices.
NUMERIC_FEATURES = ("price", "quantity", "discount", "customer_satisfaction")
INDEX_COLUMNS = {
    "category": "category_idx",
    "payment_method": "payment_idx",
    "channel": "channel_idx",
    "age_group": "age_group_idx",
}
FEATURE_COLUMNS = (*NUMERIC_FEATURES, *INDEX_COLUMNS.values())
FEATURE_INPUTS = (*NUMERIC_FEATURES, *INDEX_COLUMNS)


def _any_null(columns: Sequence[str]) -> Column:
    return reduce(or_, map(isnull, columns))


def index_categories(
    df: DataFrame, columns: Sequence[str] = tuple(INDEX_COLUMNS)
) -> DataFrame:
    """Fit label encodings, indexing each column's labels from 0.0 by descending frequency.

    Ties are broken by code point order. Nulls are not indexed.
    """
    counts = (
        df.unpivot([], list(columns), "column_name", "label")
        .where(col("label").isNotNull())
        .groupBy("column_name", "label")
        .agg(count("*").alias("frequency"))
    )
    order = [-col("frequency"), col("label")]
    ranked = with_running_totals(
        cache_or_materialize(counts), ["column_name"], order, {"place": lit(1)}
    )
    return ranked.withColumn("label_index", col("place") - 1.0).drop("place")


def encode_labels(
    df: DataFrame,
    encodings: DataFrame,
    output_columns: Mapping[str, str] = INDEX_COLUMNS,
) -> DataFrame:
    """Add an index column for each label column. Null and unseen labels get a null index."""
    encodings = (
        broadcast(encodings) if encodings.isLocal() else prepare_lookup_table(encodings)
    )
    encoded = df
    for column, output_column in output_columns.items():
        indices = encodings.where(col("column_name") == column).select(
            col("label").alias(column), col("label_index").alias(output_column)
        )
        encoded = encoded.join(indices, column, "left")
    return encoded.select(*df.columns, *output_columns.values())


def assemble_features(
    df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Assemble ``columns`` into a ``features`` array of doubles, or null if any input is null."""
    values = array(*[col(column).cast("double") for column in columns])
    return df.withColumn("features", when(~_any_null(columns), values))


def prepare_features(
    transactions: DataFrame, encodings: DataFrame | None = None
) -> DataFrame:
    """Add the four label indices, ``features`` and a ``status`` that explains null features.

    If ``encodings`` is omitted, the encodings are fitted on ``transactions``.
    """
    if encodings is None:
        encodings = index_categories(transactions)
    status = (
        when(_any_null(FEATURE_INPUTS), "missing_value")
        .when(col("features").isNull(), "unseen_label")
        .otherwise("ok")
    )
    return assemble_features(encode_labels(transactions, encodings)).withColumn(
        "status", status
    )


def write_features(
    enriched: DataFrame,
    path: str,
    files: int | None = None,
    mllib_vectors: bool = False,
) -> DataFrame:
    """Fit encodings, encode the transactions, then write and return the feature table.

    Three datasets are written under ``path``: ``table`` (all columns, the indices and
    ``features``), ``encodings`` and ``set_aside`` (rows with a null input). Features default to
    plain arrays, which any engine can read and cost half as much to write as ``mllib_vectors``.
    """
    has_null_input = _any_null(FEATURE_INPUTS)
    encodings = cache_or_materialize(index_categories(enriched))
    features_df = assemble_features(
        encode_labels(enriched.where(~has_null_input), encodings)
    )
    if mllib_vectors:
        features_df = features_df.withColumn(
            "features", array_to_vector(col("features"))
        )
    written_df, *_ = run_concurrently(
        enriched.sparkSession,
        lambda: write_parquet(features_df, f"{path}/table", files),
        lambda: write_parquet(encodings.hint("rebalance"), f"{path}/encodings"),
        lambda: write_parquet(enriched.where(has_null_input), f"{path}/set_aside"),
    )
    return written_df
