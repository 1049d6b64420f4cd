"""Test the language model against a reference model and predictions against held-out labels."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, col

from lakelore.llm import jobs
from lakelore.llm.corpus import read_table
from lakelore.llm.kneser_ney import FALLBACK_DISCOUNTS, KneserNeyModel, discounts
from lakelore.llm.quality import (
    classify_quality,
    drop_low_quality,
    language_quantiles,
    near_duplicate_key,
    filter_trusted_documents,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    group_texts_by_id,
    edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, create_dataframe, to_tuples


def char_ngrams(text, order):
    padded = b"\xff" * (order - 1) + (text or "").encode() + b"\xfe"
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in char_ngrams(text, order))
        for length in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[length] = (
                0,
                *discounts([counts_of_counts[n] for n in (1, 2, 3, 4)]),
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        if not ngram:
            return 1 / 256
        backoff_prob = self.probability(ngram[1:])
        counts = self.followers[ngram[:-1]]
        discount = self.discounts[len(ngram)]
        count = counts.get(ngram[-1], 0)
        backoff_mass = sum(discount[min(n, 3)] for n in counts.values())
        discounted_count = count - discount[min(count, 3)]
        return (
            (discounted_count + backoff_mass * backoff_prob) / sum(counts.values())
            if counts
            else backoff_prob
        )

    def perplexity(self, text):
        counts = Counter(char_ngrams(text, self.order))
        bits = sum(
            -n * math.log2(self.probability(ngram)) for ngram, n in counts.items()
        )
        return 2 ** (bits / counts.total())


TRUSTED_DOCUMENTS = [(n, generate_text(1000 + n, 200)) for n in range(20)] + [
    (20, None),
    (21, "😀 Odd one, this."),
]


@pytest.fixture(scope="module")
def model(spark):
    return KneserNeyModel.train(documents(spark, TRUSTED_DOCUMENTS), order=4)


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert discounts([5, 0, 1, 1]) == discounts([10, 1, 50, 1]) == FALLBACK_DISCOUNTS


def test_probabilities_sum_to_one_in_seen_and_unseen_contexts(spark, model):
    contexts = [b" ka", b"zzz", b"qre", b"\xff\xff\xff"]
    rows = [
        (c, int.from_bytes(c + bytes([n]), "little"))
        for c in contexts
        for n in range(256)
    ]
    scored_df = model.with_probability(
        create_dataframe(spark, "known binary, gram long", rows)
    )
    assert_same_rows(
        scored_df.groupBy("known").sum("probability"), [(c, 1.0) for c in contexts]
    )


def test_perplexities_match_reference_model(spark, model, monkeypatch):
    monkeypatch.setattr("lakelore.llm.kneser_ney._SLICE_GRAMS", 5_000)
    rows = edge_case_documents()
    reference_model = ReferenceNgramModel(
        [text for _, text in TRUSTED_DOCUMENTS], order=4
    )
    expected = {
        (doc_id, len(text.encode())): reference_model.perplexity(text)
        for doc_id, texts in group_texts_by_id(rows)
        for text in texts
    }
    scores = model.perplexities(documents(spark, rows), block_bytes=40_000).collect()
    assert len(scores) == len(expected)
    assert {(r.doc_id, r.n_bytes): r.perplexity for r in scores} == pytest.approx(
        expected
    )


def test_quantiles_are_per_language(spark):
    scales = {"en": 1, None: 7}
    rows = [
        (lang, n, float(n * scale))
        for lang, scale in scales.items()
        for n in range(1, 101)
    ]
    scores_df = create_dataframe(
        spark, "lang string, family long, perplexity double", rows
    )
    quantiles_df = language_quantiles(scores_df, 0.7)
    assert dict(to_tuples(quantiles_df)) == pytest.approx(
        {"en": 70, None: 490}, rel=1e-3
    )


def test_trusts_only_documents_with_consistent_positive_labels(spark):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, 1, 0),
        (4, 0, 0),
        (5, None, 0),
    ]
    labels = create_dataframe(
        spark, "doc_id long, quality int, toxic int", [*labels, (None, 1, 0)]
    )
    docs_df = documents(
        spark, [(doc_id, "text") for doc_id in (None, 1, 2, 3, 4, 5, 6)]
    )
    assert_same_rows(
        filter_trusted_documents(docs_df, labels).select("doc_id"), [(1,), (2,)]
    )


def test_drops_only_low_quality_and_empty_texts(spark, model, no_broadcasts):
    clean = [(n, generate_text(n, 80)) for n in range(30)] + [
        (None, generate_text(31, 80)),
        (3, generate_text(3, 80)),
    ]
    low_quality = [
        (3, generate_text(40, 80).upper()),
        (None, "$$$ ### " * 30),
        (41, None),
        (42, ""),
    ]
    docs_df = documents(spark, clean + low_quality, lang=None)
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(filtered_df.select("doc_id", "text"), clean)


def test_keeps_short_clean_texts_despite_noisy_perplexity(spark, model):
    rows = [(n, generate_text(n, 200)) for n in range(60)] + [
        (n, generate_text(n, 1)) for n in range(60, 75)
    ]
    docs_df = documents(spark, rows + [(99, "$$$ ###")])
    predictions = {
        row.doc_id: row for row in classify_quality(docs_df, model).collect()
    }
    assert [doc_id for doc_id, row in predictions.items() if not row.keep] == [99]
    assert all(
        predictions[n].perplexity > predictions[0].threshold for n in range(60, 75)
    )


def test_heavily_duplicated_trusted_text_does_not_skew_threshold(spark):
    duplicates = [
        (n, generate_text(0, 300) + f" {generate_text(n, 2)}" * (n % 2))
        for n in range(100, 400)
    ]
    clean = [(n, generate_text(n, 300)) for n in range(1, 30)]
    model = KneserNeyModel.train(documents(spark, TRUSTED_DOCUMENTS + duplicates[:50]))
    filtered_df = drop_low_quality(
        documents(spark, clean + duplicates + [(99, "$$$ ### " * 30)]), model
    )
    assert_same_rows(filtered_df.select("doc_id", "text"), clean + duplicates)


def test_shared_footer_does_not_group_texts_as_near_duplicates(spark):
    footers = [f"Made-up notice number {n} of this site." for n in range(12)]
    texts = [
        f"{n} {generate_text(n, n % 61)}. {line}\n{line}"
        for n, line in enumerate(footers * 60)
    ]
    keys_df = create_dataframe(spark, "text string", zip(texts * 2)).select(
        near_duplicate_key(col("text"))
    )
    assert keys_df.distinct().count() == len(texts)


def test_quantile_includes_every_document_from_dominant_source(spark, model):
    dominant_rows = [
        (n, f"{generate_text(n, 9)[:20]}. Made-up footer of a busy site.")
        for n in range(90)
    ]
    docs_df = documents(
        spark, dominant_rows + [(n, generate_text(n, 80)) for n in range(90, 100)]
    )
    predictions = classify_quality(docs_df, model).collect()
    quantile = sorted(row.perplexity for row in predictions)[69]
    for row in predictions:
        margin = 1.15 * 2 ** (3 / math.sqrt(row.n_bytes + 1) + 12 / (row.n_bytes + 1))
        assert row.threshold == pytest.approx(quantile * margin, rel=1e-3)


def test_saved_model_classifies_unlabelled_corpus(spark, model, tmp_path):
    docs_df = documents(
        spark,
        [(n, generate_text(n, 50)) for n in range(10)] + [(10, None), (11, "#" * 99)],
    )
    docs_df.drop(*CONFLICTING_COLUMNS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    model.save(str(tmp_path / "model"))
    actual_df = jobs.quality_verdicts(
        spark, str(tmp_path), model_path=str(tmp_path / "model")
    )
    assert_same_rows(
        actual_df, classify_quality(docs_df, model).select(actual_df.columns)
    )


def test_predictions_agree_with_held_out_labels(spark, sample):
    docs_df, labels_df = (
        read_table(spark, sample.path, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 2 == 0
    trained_model = KneserNeyModel.train(
        filter_trusted_documents(docs_df, labels_df.where(~is_held_out))
    )
    predictions_df = classify_quality(docs_df, trained_model).join(
        labels_df.where(is_held_out), "doc_id"
    )
    keep_rates = dict(
        to_tuples(predictions_df.groupBy("quality").agg(avg(col("keep").cast("int"))))
    )
    assert keep_rates[1] >= 0.95 and keep_rates[0] <= 0.3
