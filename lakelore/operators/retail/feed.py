"""Validation and schema inference for raw JSON Lines feeds."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_sort,
    arrays_zip,
    col,
    collect_set,
    count,
    count_if,
    get,
    inline,
    isnull,
    json_object_keys,
    lit,
    size,
    trunc,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lakelore.execution import with_columns_evaluated_once
from lakelore.functions import strict_json
from lakelore.functions.numbers import finite_or_null
from lakelore.functions.text import or_empty
from lakelore.sources.layers import LayeredTable, upsert_by_key
from lakelore.sources.tables import TRANSACTION_SCHEMA

STATUSES = ("ok", "blank", "malformed", "bad_type")
QUARANTINE_SCHEMA = "line_id bigint, file_name string, json_line string, reason string"
_RAW_FEED_COLUMNS = ("file_name", "received_at", "json_line")


def _has_type_mismatch(field: StructField) -> Column:
    raw_value = strict_json.get_probed_field(col("_probe"), field.name)
    parsed_value = col("_record")[field.name]
    if isinstance(field.dataType, StringType):
        return raw_value.isNotNull() & ~strict_json.is_string(raw_value)
    if isinstance(field.dataType, DoubleType):
        parsed_value = finite_or_null(parsed_value)
    return raw_value.isNotNull() & (
        strict_json.is_string(raw_value) | parsed_value.isNull()
    )


def parse_feed(feed: DataFrame, schema: str = TRANSACTION_SCHEMA) -> DataFrame:
    """Parse each ``json_line``, adding a validation ``status`` and the fields in ``schema``.

    The status is ``blank``, ``malformed`` (not exactly one JSON object), ``bad_type`` (a field
    doesn't match its declared type) or ``ok``. Valid lines keep their parsed fields; all others
    keep their raw text instead.
    """
    struct_type = StructType.fromDDL(schema)
    line = col("json_line")
    is_ok = col("status") == "ok"
    status = (
        when(or_empty(line).rlike(r"\A[ \t\r\n]*\z"), "blank")
        .when(col("_probe").isNull(), "malformed")
        .when(reduce(or_, map(_has_type_mismatch, struct_type)), "bad_type")
        .otherwise("ok")
    )
    parsed = with_columns_evaluated_once(
        feed,
        _probe=strict_json.probe_fields(line, struct_type.names),
        _record=strict_json.decode(line, struct_type),
    )
    return (
        with_columns_evaluated_once(parsed, status=status)
        .withColumns(
            {"_record": when(is_ok, col("_record")), "json_line": when(~is_ok, line)}
        )
        .select(*feed.columns, "status", "_record.*")
    )


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the ``line_id`` and schema fields of each valid line."""
    return parsed.where(col("status") == "ok").drop("status", *_RAW_FEED_COLUMNS)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return lines to quarantine with their file, text and reason.

    Blank lines are excluded because they need no repair.
    """
    return parsed.where(col("status").isin("malformed", "bad_type")).select(
        "line_id", "file_name", "json_line", col("status").alias("reason")
    )


def quarantine_table(spark: SparkSession, path: str) -> LayeredTable:
    """Return the table of rejected lines across loads, upserted by ``line_id``."""
    return LayeredTable(spark, path, QUARANTINE_SCHEMA, upsert_by_key("line_id"))


def get_line_statuses(parsed: DataFrame) -> DataFrame:
    """Return the ``line_id``, status and schema fields of every line."""
    return parsed.drop(*_RAW_FEED_COLUMNS)


def file_report(parsed: DataFrame) -> DataFrame:
    """Count each file's lines by status, along with its undated and late-arriving valid lines.

    ``parsed`` must have a ``date`` column. A line is ``late`` if it is dated before the month it
    arrived in, and so updates an earlier partition.
    """
    status = col("status")
    arrival_month = trunc(col("received_at").cast("date"), "month")
    return parsed.groupBy("file_name").agg(
        count("*").alias("lines"),
        *[count_if(status == name).alias(name) for name in STATUSES],
        count_if((status == "ok") & isnull("date")).alias("undated"),
        count_if(col("date") < arrival_month).alias("late"),
    )


def infer_feed_schema(feed: DataFrame) -> DataFrame:
    """Infer the type of each top-level JSON field, and count its occurrences and nulls.

    A mix of integers and floats is inferred as ``double``; any other mix falls back to ``string``.
    """
    line = col("json_line")
    names = col("field_name")
    objects = with_columns_evaluated_once(
        feed.select(line),
        field_name=json_object_keys(line),
        value=strict_json.probe_values(line),
    )
    pairs = arrays_zip("field_name", "value")
    deduplicated = F.filter(
        pairs, lambda pair, i: array_position(names, pair["field_name"]) == i + 1
    )
    has_duplicate_keys = size(array_distinct(names)) < size(names)
    fields = objects.select(
        inline(when(has_duplicate_keys, deduplicated).otherwise(pairs))
    )
    observed_types = array_sort(collect_set("kind"))
    return (
        fields.groupBy(
            "field_name", strict_json.infer_spark_type(col("value")).alias("kind")
        )
        .agg(count("*").alias("lines"))
        .groupBy("field_name")
        .agg(
            when(size(observed_types) == 1, get(observed_types, 0))
            .when(observed_types == lit(["bigint", "double"]), "double")
            .otherwise("string")
            .alias("inferred_type"),
            F.sum("lines").alias("lines_present"),
            F.sum(when(col("kind").isNull(), col("lines")).otherwise(0)).alias(
                "null_values"
            ),
        )
    )
