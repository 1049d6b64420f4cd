"""Profile document sizes, headings and metadata, entirely in the JVM and without shuffles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    length,
    lit,
    map_from_arrays,
    posexplode,
    regexp_count,
    regexp_extract_all,
    try_element_at,
)

from lakelore.functions.text import (
    INFORMATION_SEPARATORS,
    line_count,
    preview,
    strip,
    word_count,
)

# Standard metadata fields other than the source, and the default for a missing source.
DESCRIPTIVE_FIELDS = ("title", "author", "created_at", "document_type")
UNKNOWN_SOURCE = "Unknown"


def get_source(metadata: Column | str = "metadata") -> Column:
    """Extract ``source`` from a metadata map, defaulting to ``UNKNOWN_SOURCE``."""
    source = try_element_at(metadata, lit("source"))
    return coalesce(source, lit(UNKNOWN_SOURCE)).alias("source")


def with_metadata(documents: DataFrame, **fields: Column) -> DataFrame:
    """Add a ``metadata`` map column built from the given columns or literals."""
    values = array(*[value.cast("string") for value in fields.values()])
    return documents.withColumn("metadata", map_from_arrays(lit(list(fields)), values))


def document_metadata(documents: DataFrame) -> DataFrame:
    """Extract each document's five standard metadata fields into columns."""
    fields = [
        try_element_at("metadata", lit(key)).alias(key) for key in DESCRIPTIVE_FIELDS
    ]
    return documents.select("doc_id", "collection_name", get_source(), *fields)


def document_stats(documents: DataFrame, preview_width: int = 500) -> DataFrame:
    """Return character, word and line counts for each document's full text, plus a preview."""
    return documents.select(
        "doc_id",
        length("page_content").alias("char_count"),
        word_count("page_content", INFORMATION_SEPARATORS).alias("word_count"),
        line_count("page_content").alias("line_count"),
        preview("page_content", preview_width).alias("preview"),
    )


def document_outline(documents: DataFrame, limit: int = 10) -> DataFrame:
    """Extract the first ``limit`` headings (lines starting with ``#``) from each document.

    Only line feeds are treated as line terminators. ``level`` counts every ``#`` in the line, not
    just the leading ones.
    """
    headings = regexp_extract_all("page_content", lit(r"(?md)^#.*"), 0)
    return documents.select(
        "doc_id", posexplode(F.slice(headings, 1, limit)).alias("place", "line")
    ).select(
        "doc_id",
        (col("place") + 1).alias("heading_no"),
        regexp_count("line", lit("#")).alias("level"),
        strip(btrim("line", lit("#"))).alias("title"),
    )
