"""Jobs that run a single corpus operator over a full table and report the results.

Reports contain digests in place of texts and token ids, so that runs can be compared cheaply. Call
the operators directly for the full output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sha2,
    size,
    transform,
)

from lakelore.execution import create_scratch_dir
from lakelore.llm.corpus import WORD_PATTERN, read_table
from lakelore.llm.decontamination import MatchConfig, find_contamination
from lakelore.llm.kneser_ney import KneserNeyModel
from lakelore.llm.packing import PackingConfig, pack_documents
from lakelore.llm.quality import classify_quality, filter_trusted_documents
from lakelore.llm.secret_scan import SECRET_FORMATS, with_secrets
from lakelore.llm.simhash import near_duplicate_groups
from lakelore.llm.substring_dedup import remove_repeated_windows
from lakelore.llm.suffix_dedup import remove_duplicate_substrings
from lakelore.llm.tokens import default_tokenizer_path
from lakelore.llm.warc import build_page_index, read_warc, write_warc


def quality_verdicts(
    spark: SparkSession, data_dir: str, *, order: int = 5, model_path: str | None = None
) -> DataFrame:
    """Report each document's perplexity and keep flag, using a model trained on trusted documents.

    If ``model_path`` is set, the saved model is loaded instead and no labels are needed.
    """
    docs = read_table(spark, data_dir, "documents")
    if model_path:
        model = KneserNeyModel.load(spark, model_path)
    else:
        trusted_docs = filter_trusted_documents(
            docs, read_table(spark, data_dir, "labels")
        )
        model = KneserNeyModel.train(trusted_docs, order)
    return classify_quality(docs, model).select(
        "doc_id", "lang", "perplexity", "threshold", "keep"
    )


def repeated_window_report(
    spark: SparkSession, data_dir: str, *, window: int = 20
) -> DataFrame:
    """Deduplicate word windows; report each document's removed word count and kept-word digest."""
    deduplicated = remove_repeated_windows(
        read_table(spark, data_dir, "documents"), window
    )
    kept_words = array_join(regexp_extract_all("text", lit(WORD_PATTERN), 0), " ")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(kept_words, 256).alias("kept_sha256")
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    capacity: int = 4096,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Report the position and checksum of each document chunk in the packed training sequences."""
    docs = read_table(spark, data_dir, "documents")
    chunks = pack_documents(
        docs, tokenizer_path or default_tokenizer_path(), PackingConfig(capacity)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def benchmark_leaks(
    spark: SparkSession, data_dir: str, *, error_rate: float = 0.1
) -> DataFrame:
    """Report exact and approximate matches of benchmark passages, with their document offsets."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, MatchConfig(error_rate)).drop(
        "text_hash"
    )


def seen_string_report(
    spark: SparkSession, data_dir: str, *, length: int = 50
) -> DataFrame:
    """Count each document's bytes duplicated from earlier documents and hash the remaining bytes."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), length
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of known-format secrets per document, plus all detected spans."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    kinds = [secret_format.kind for secret_format in SECRET_FORMATS]
    return with_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[size(filter_secrets(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(filter_secrets(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, and index them by reading and verifying every record.

    Archives are written to the ``warc`` subdirectory, which must not already contain files.
    """
    warc_dir = f"{output_dir or create_scratch_dir(spark)}/warc"
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    return build_page_index(read_warc(spark, warc_dir))


def near_duplicate_report(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Report each document's SimHash fingerprint and the lowest doc_id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    return groups.select("doc_id", fingerprint, "component_id")
