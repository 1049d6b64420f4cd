"""Topic clustering for vector collections and customer segmentation, both using k-means."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from lakelore.execution import cache_or_materialize, materialize
from lakelore.functions.numbers import finite_or_null
from lakelore.operators.learning.kmeans import GroupedKMeans
from lakelore.operators.retail.profiles import describe_columns
from lakelore.operators.retrieval.points import get_searchable_points


class Topics(NamedTuple):
    """Cluster ``centres`` per collection, with each point's cluster and distance in ``members``."""

    centres: DataFrame
    members: DataFrame


class Segments(NamedTuple):
    """Column ``scaling`` statistics, standardised ``centres`` and segment ``members``."""

    scaling: DataFrame
    centres: DataFrame
    members: DataFrame


def cluster_collection_topics(points: DataFrame, k: int = 8, seed: int = 42) -> Topics:
    """Cluster each collection's non-zero vectors, L2-normalized, into at most ``k`` topics."""
    vectors = materialize(get_searchable_points(points).toDF("group", "id", "vector"))
    results = GroupedKMeans(k, seed, unit_length=True).fit(vectors)
    renames = {"group": "collection_name", "id": "point_id"}
    return Topics(*(df.withColumnsRenamed(renames) for df in results))


def segment_customers(
    profiles: DataFrame, columns: Sequence[str], k: int = 5, seed: int = 42
) -> Segments:
    """Cluster customers with finite values in all ``columns``, standardised so none dominates."""
    complete_profiles = profiles.select(
        "customer_id",
        *[finite_or_null(col(column)).alias(column) for column in columns]
    ).dropna()
    scaling = cache_or_materialize(describe_columns(complete_profiles, columns))
    standardised = [
        (
            (col(row.column_name) - row.mean) / row.stddev
            if row.min != row.max
            else lit(0.0)
        )
        for row in scaling.collect()
    ]
    vectors = complete_profiles.select(
        lit("customers"), "customer_id", array(*standardised)
    )
    centres, members = GroupedKMeans(k, seed, restarts=8).fit(
        vectors.toDF("group", "id", "vector")
    )
    renames = {"id": "customer_id", "cluster": "segment"}
    return Segments(
        scaling.select("column_name", "mean", "stddev"),
        centres.drop("group").withColumnsRenamed(renames),
        members.drop("group").withColumnsRenamed(renames),
    )
