"""Register Parquet directories as external tables without moving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import StructType


def list_catalogs(spark: SparkSession) -> list[str]:
    """Return the names of the catalogs available in this session."""
    return [catalog.name for catalog in spark.catalog.listCatalogs()]


def register_external_table(
    spark: SparkSession, table_name: str, schema: str, path: str
) -> DataFrame:
    """Create and return an external table with the given schema over a Parquet directory."""
    spark.catalog.createTable(table_name, path, "parquet", StructType.fromDDL(schema))
    return spark.table(table_name)


def drop_external_table(spark: SparkSession, table_name: str) -> None:
    """Drop an external table if it exists, leaving its data files in place.

    Raises ``ValueError`` for other table types, because dropping a managed table deletes its data.
    """
    if not spark.catalog.tableExists(table_name):
        return
    table_type = spark.catalog.getTable(table_name).tableType
    if table_type != "EXTERNAL":
        raise ValueError(f"{table_name} is {table_type.lower()}, not an external table")
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": table_name})


def replace_external_table(
    spark: SparkSession, table_name: str, schema: str, path: str
) -> DataFrame:
    """Create or replace an external table over a Parquet directory."""
    drop_external_table(spark, table_name)
    return register_external_table(spark, table_name, schema, path)


def column_completeness(df: DataFrame) -> DataFrame:
    """Return each column's position, name, type and non-null count, with the total row count."""
    column_stats = [
        struct(
            lit(position).alias("position"),
            lit(name).alias("column_name"),
            lit(dtype).alias("column_type"),
            count(name).alias("filled"),
        )
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    counts = df.agg(
        array(*column_stats).alias("columns"), count("*").alias("total_records")
    )
    return counts.select(inline("columns"), "total_records")
