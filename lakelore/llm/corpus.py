"""Corpus table schemas and document keys.

A document is keyed by both its ``doc_id`` and its text, so null and duplicate IDs are handled
safely. Results include a ``text_hash`` column for this purpose. Null text is treated as empty.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from lakelore.sources.tables import validate_schema, table_path

# Words are delimited by ASCII whitespace, exactly matching ``bytes.split()``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sentinel for null IDs, so that they sort last.
MAX_ID = 2**63 - 1

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table and validate it against its declared schema."""
    return validate_schema(
        spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name]
    )


def text_or_empty(column: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(column, lit(""))


def utf8_bytes(column: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def document_key() -> dict[str, Column]:
    """Return the composite document key as named expressions over a documents table."""
    return {
        "doc_id": col("doc_id").cast("long"),
        "text_hash": xxhash64(text_or_empty()),
    }


def key_columns() -> list[Column]:
    """Return :func:`document_key` as a list of aliased columns for ``select``."""
    return [value.alias(name) for name, value in document_key().items()]


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already sets a limit.

    Spark's default suits short rows. With full documents it buffers far more than a task needs.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
