"""Validate, deduplicate and report on vector point writes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if, desc, max_by, when

from lakelore.execution import cache_or_materialize
from lakelore.functions.vectors import all_finite, all_zero
from lakelore.operators.joins import LookupTable
from lakelore.operators.ordering import first_per_group

POINT_KEY = ("collection_name", "point_id")
REJECTION_REASONS = (
    "unknown_collection",
    "missing_id",
    "wrong_dimension",
    "bad_values",
)


def validate_writes(writes: DataFrame, collections: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each write's first failed check, or null if it is valid."""
    reason = (
        when(col("dimension").isNull(), "unknown_collection")
        .when(col("point_id").isNull(), "missing_id")
        .when(~array_size("vector").eqNullSafe(col("dimension")), "wrong_dimension")
        .when(~all_finite("vector"), "bad_values")
    )
    dimensions = cache_or_materialize(
        collections.select("collection_name", "dimension")
    )
    registry = LookupTable(dimensions, is_small=dimensions.isLocal())
    join_keys = {"collection_name": col("collection_name")}
    return registry.join(writes, join_keys, salt=col("write_id")).withColumn(
        "reason", reason
    )


def get_latest_writes(points: DataFrame) -> DataFrame:
    """Return the row with the highest ``write_id`` for each point."""
    return first_per_group(points, POINT_KEY, [desc("write_id")])


def apply_writes(writes: DataFrame, collections: DataFrame) -> DataFrame:
    """Return the latest valid write per point, regardless of duplicates or arrival order."""
    valid_writes = validate_writes(writes, collections).where(col("reason").isNull())
    return get_latest_writes(
        valid_writes.select(*POINT_KEY, "write_id", "vector", "payload.text")
    )


def get_searchable_points(points: DataFrame) -> DataFrame:
    """Return point keys and vectors, excluding zero vectors, which have no cosine similarity."""
    return points.where(~all_zero("vector")).select(*POINT_KEY, "vector")


def collection_status(writes: DataFrame, collections: DataFrame) -> DataFrame:
    """Count points and overwritten and rejected writes per collection, registered or not.

    Vectors are reduced to two flags during the scan and never shuffled.
    """
    is_valid = col("reason").isNull()

    def count_writes_if(condition: Column) -> Column:
        return F.sum(when(condition, col("writes")))

    write_stats = (
        validate_writes(writes, collections)
        .select(*POINT_KEY, "write_id", "reason", all_zero("vector").alias("is_zero"))
        .distinct()
        .groupBy(*POINT_KEY, "reason")
        .agg(count("*").alias("writes"), max_by("is_zero", "write_id").alias("is_zero"))
        .groupBy("collection_name")
        .agg(
            F.sum("writes").alias("writes"),
            *[
                count_writes_if(col("reason") == reason).alias(reason)
                for reason in REJECTION_REASONS
            ],
            count_if(is_valid).alias("points"),
            (count_writes_if(is_valid) - count_if(is_valid)).alias("overwritten"),
            count_if(is_valid & col("is_zero")).alias("zero_vectors"),
        )
    )
    registry = collections.select("collection_name", "dimension")
    return registry.join(write_stats, "collection_name", "full").fillna(
        0, write_stats.columns[1:]
    )
