"""Retrieval reports: question coverage, document usage and recall."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    posexplode_outer,
    when,
)


def category_report(retrieved: DataFrame) -> DataFrame:
    """Summarize ``hits`` by question category: hit counts, documents cited and top-hit scores."""
    is_top_hit = col("place") == 0
    has_no_hits = col("place").isNull()
    top_score = when(is_top_hit, col("hit.score"))
    return (
        retrieved.select("category", posexplode_outer("hits").alias("place", "hit"))
        .groupBy("category")
        .agg(
            count_if(is_top_hit | has_no_hits).alias("questions"),
            count_if(has_no_hits).alias("without_hits"),
            count("place").alias("hits"),
            count_distinct("hit.doc_id").alias("documents_cited"),
            avg(top_score).alias("avg_top_score"),
            F.min(top_score).alias("min_top_score"),
        )
    )


def source_usage(indexed_chunks: DataFrame, hits: DataFrame) -> DataFrame:
    """Return hit counts and best score per indexed document, including unused and empty ones."""
    chunk_counts = indexed_chunks.groupBy("doc_id", "collection_name").agg(
        count("chunk_no").alias("chunks")
    )
    hit_stats = hits.groupBy("doc_id").agg(
        count_distinct("chunk_no").alias("chunks_used"),
        count("*").alias("hits"),
        count_if(col("rank") == 1).alias("top_hits"),
        count_distinct("question_id").alias("questions"),
        F.max("score").alias("best_score"),
    )
    count_cols = ["chunks_used", "hits", "top_hits", "questions"]
    return chunk_counts.join(hit_stats, "doc_id", "left").fillna(0, count_cols)


def recall_report(approximate_hits: DataFrame, exact_hits: DataFrame) -> DataFrame:
    """Compute the recall of approximate search per collection.

    A hit counts as correct if it scores at least as high as the lowest exact hit of its search.
    """
    score_thresholds = exact_hits.groupBy("search_id").agg(F.min("score").alias("bar"))
    return (
        approximate_hits.join(score_thresholds, "search_id", "left")
        .groupBy("collection_name")
        .agg(
            count_if(col("rank") == 1).alias("searches"),
            count("*").alias("hits"),
            count_if(col("score") >= col("bar")).alias("good_hits"),
        )
        .withColumn("recall", col("good_hits") / col("hits"))
    )
