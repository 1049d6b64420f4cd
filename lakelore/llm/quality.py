"""Filter documents by their perplexity under a language model trained on trusted text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    btrim,
    ceil,
    col,
    expr,
    lit,
    log2,
    octet_length,
    sort_array,
    split,
    sqrt,
    transform,
    xxhash64,
)

from lakelore.execution import materialize
from lakelore.llm.corpus import document_key, text_or_empty
from lakelore.llm.kneser_ney import KneserNeyModel
from lakelore.operators.joins import LookupTable

_STEPS_PER_DOUBLING = 1024
# Shorter sentences also occur in unrelated texts.
_MIN_SENTENCE_BYTES = 24
# Unrelated texts can share a sentence or two, such as a footer.
_FAMILY_SENTENCES = 3
# Approximate cost in bits of predicting end-of-text, for texts of a few thousand bytes.
_END_BITS = 12


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents that have a good quality label and no bad or toxic label."""
    labels_by_doc = labels.where(col("doc_id").isNotNull()).groupBy("doc_id")
    is_trusted = (F.min("quality") == 1) & ~F.max("toxic").eqNullSafe(1)
    trusted_ids = (
        labels_by_doc.agg(is_trusted.alias("is_trusted"))
        .where("is_trusted")
        .select("doc_id")
    )
    return LookupTable.of(trusted_ids).join(docs, {"doc_id": col("doc_id")}, "semi")


def near_duplicate_key(text: Column) -> Column:
    """Build a key shared by exact duplicates and most near-duplicates.

    The key combines the smallest hashes of the longer sentences, all of which must match. A text
    with too few distinct sentences is keyed on its full content, so that one line of boilerplate
    never determines the key.
    """
    parts = transform(split(text, r"\."), lambda part: btrim(part, lit(" \t\r\n")))
    sentences = F.filter(parts, lambda part: octet_length(part) >= _MIN_SENTENCE_BYTES)
    hashes = array_distinct(transform(sentences, lambda sentence: xxhash64(sentence)))
    ranked_hashes = array_append(sort_array(hashes), xxhash64(text))
    return xxhash64(F.slice(ranked_hashes, 1, _FAMILY_SENTENCES))


def language_quantiles(scores: DataFrame, quantile: float) -> DataFrame:
    """Compute the given ``quantile`` of document perplexity for each ``lang``.

    Each near-duplicate group (``family``) counts once, using its geometric mean. Otherwise a heavily
    duplicated text, which the model may have memorized, would set a threshold no other text can meet.

    Perplexities are first rounded up by less than 0.07%, so the final aggregation holds a histogram
    of a few thousand bins regardless of the number of documents per language.
    """
    perplexity_bin = ceil(log2("perplexity") * _STEPS_PER_DOUBLING)
    group_bins = scores.groupBy("lang", "family").agg(
        ceil(avg(perplexity_bin)).alias("step")
    )
    quantile_bin = expr(f"percentile_disc({quantile:f}) WITHIN GROUP (ORDER BY step)")
    return group_bins.groupBy("lang").agg(
        F.pow(2.0, quantile_bin / _STEPS_PER_DOUBLING).alias("quantile")
    )


def classify_quality(
    docs: DataFrame,
    model: KneserNeyModel,
    quantile: float = 0.7,
    tolerance: float = 1.15,
    noise_bits: float = 3.0,
) -> DataFrame:
    """Flag documents to keep by comparing their perplexity with a per-language threshold.

    The threshold is ``tolerance`` times the language's quantile, so only documents clearly worse
    than most of the corpus are rejected. Perplexity is a mean over n predictions, so for short texts
    it has higher variance and is inflated by the end-of-text prediction. The threshold allows for
    that prediction and for ``noise_bits / sqrt(n)`` bits of noise per byte.

    Returns one row per document: doc_id, text_hash, lang, copies, n_bytes, perplexity, threshold and
    ``keep``. Null and empty texts are rejected and excluded from the quantiles. A null language
    forms its own group. Identical texts in the same language get the same result. Rows with the same
    id, text and language are one document, counted in ``copies``. Other columns are ignored.
    """
    if not 0 < quantile <= 1:
        raise ValueError("the quantile must be above 0 and at most 1")
    texts = docs.select(
        "doc_id", "text", "lang", near_duplicate_key(text_or_empty()).alias("family")
    )
    scores = materialize(model.perplexities(texts, carried=["lang", "family"]))
    has_text = col("n_bytes") > 0
    quantiles = LookupTable.of(language_quantiles(scores.where(has_text), quantile))
    num_predictions = col("n_bytes") + 1
    margin = tolerance * F.pow(
        2.0, noise_bits / sqrt(num_predictions) + _END_BITS / num_predictions
    )
    return (
        quantiles.join(scores, {"lang": col("lang")}, salt=col("doc_id"))
        .withColumn("threshold", col("quantile") * margin)
        .withColumn("keep", has_text & (col("perplexity") <= col("threshold")))
        .drop("family", "quantile")
    )


def drop_low_quality(
    docs: DataFrame, model: KneserNeyModel, **options: float
) -> DataFrame:
    """Return the rows that pass :func:`classify_quality`, preserving duplicates and all columns."""
    classified = classify_quality(docs, model, **options)
    join_keys = document_key() | {"lang": col("lang")}
    return LookupTable.of(classified.where(~col("keep")).select(*join_keys)).join(
        docs, join_keys, "anti"
    )
