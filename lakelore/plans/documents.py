"""Profiling, chunking and embedding jobs for knowledge base text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from lakelore.execution import ensure_min_partitions
from lakelore.models import STAND_IN_EMBEDDER, Embedder
from lakelore.operators import calls
from lakelore.operators.retrieval import chunking, documents
from lakelore.sources.tables import read_table


def document_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return character, word and line counts and a preview for each document."""
    return documents.document_stats(read_table(spark, data_dir, "kb_documents"))


def document_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each document's first ten headings and their levels."""
    return documents.document_outline(read_table(spark, data_dir, "kb_documents"))


def document_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each document's source, title, author, creation date and type."""
    return documents.document_metadata(read_table(spark, data_dir, "kb_documents"))


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into overlapping chunks with their offsets."""
    texts = read_table(spark, data_dir, "kb_documents").select("doc_id", "page_content")
    return chunking.chunk_documents(texts)


def chunk_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chunk count and chunk length statistics for each document."""
    return chunking.chunk_stats(read_table(spark, data_dir, "kb_documents"))


def chunk_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between adjacent chunks, both by offset and by text."""
    return chunking.chunk_overlap(read_table(spark, data_dir, "kb_documents"))


def embed_text(
    spark: SparkSession,
    data_dir: str,
    *,
    embedder: Embedder = STAND_IN_EMBEDDER,
    batch_size: int = calls.EMBEDDING_BATCH_SIZE,
) -> DataFrame:
    """Embed each question and return its vector and dimension, or the embedding error."""
    questions = ensure_min_partitions(read_table(spark, data_dir, "kb_questions"))
    return calls.embed_text(questions, "question", embedder, batch_size).select(
        "question_id",
        "vector",
        array_size("vector").alias("dimension"),
        "embedding_call.error",
    )
