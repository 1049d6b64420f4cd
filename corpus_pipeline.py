"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the table directory. Every
stage except the last preserves its input columns, including any extra ones, and empty input yields
empty output. See the individual operators for how they handle nulls, ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lakelore.execution import create_scratch_dir
from lakelore.llm.corpus import read_table
from lakelore.llm.decontamination import drop_contaminated
from lakelore.llm.kneser_ney import KneserNeyModel
from lakelore.llm.packing import pack_documents
from lakelore.llm.quality import drop_low_quality, filter_trusted_documents
from lakelore.llm.secret_scan import redact_secrets
from lakelore.llm.simhash import drop_near_duplicates
from lakelore.llm.stages import run_stages
from lakelore.llm.tokens import default_tokenizer_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or empty texts and those that score far worse than others in their language."""
    trusted_docs = filter_trusted_documents(docs, read_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, KneserNeyModel.train(trusted_docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest doc_id in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute n_chars. A null text stays null and gets a null n_chars."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's tokens into segments of 4,096-token sequences. Null text counts as empty."""
    return pack_documents(docs, default_tokenizer_path())


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents, writing each result as Parquet for the next stage to read.

    If ``output_dir`` is set, results are stored there and a rerun skips completed stages.
    """
    docs = read_table(spark, sf_dir, "documents")
    return run_stages(docs, STAGES, sf_dir, output_dir or create_scratch_dir(spark))
