"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) as a Spark table.

The model predicts UTF-8 bytes, so it needs no tokenizer and has no out-of-vocabulary words. Each
n-gram is packed into a little-endian integer. The start and end markers are two bytes that never
occur in valid UTF-8.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    least,
    lit,
    log2,
    map_from_entries,
    rint,
    sequence,
    struct,
    transform_values,
    try_element_at,
)

from lakelore.execution import materialize, staged
from lakelore.llm.arrays import uint64_windows, sizes_to_offsets, mix_bits
from lakelore.llm.blocks import (
    ROUTING_SCHEMA,
    Block,
    BlockedCorpus,
    unpack_messages,
    pack_messages,
)
from lakelore.llm.corpus import limit_arrow_batches, utf8_bytes

START, END = 0xFF, 0xFE

# Discounts for counts of 1, 2 and 3+, used when the data is too sparse to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Costs are fixed-point integers, so that a document's total doesn't depend on adjacent documents.
_UNITS_PER_BIT = 2**20
_SLICE_GRAMS = 2**20


def discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate one order's three discounts from the number of n-grams with counts 1, 2, 3 and 4."""
    n = [0, *counts_of_counts]
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    ratio = n[1] / (n[1] + 2 * n[2])
    estimates = tuple(
        count - (count + 1) * ratio * n[count + 1] / n[count] for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _drop_leading_bytes(ngram: Column, num_bytes: Column) -> Column:
    return call_function("shiftright", ngram, num_bytes * 8)


def _ngram_context(ngram: Column, order: Column) -> Column:
    return ngram - call_function(
        "shiftleft", _drop_leading_bytes(ngram, order - 1), (order - 1) * 8
    )


@dataclass(frozen=True)
class KneserNeyModel:
    """A byte-level language model stored as one row per ``order`` and ``context``.

    ``shares`` maps each byte observed after the context to its discounted probability, and
    ``backoff`` is the interpolation weight of the next lower order.
    """

    order: int
    contexts: DataFrame

    @classmethod
    def train(cls, docs: DataFrame, order: int = 5) -> Self:
        """Train a model on the ``text`` column. An empty table yields a uniform distribution."""
        if not 2 <= order <= 7:
            raise ValueError("the order must be between 2 and 7")
        limit_arrow_batches(docs.sparkSession)
        partial_counts = docs.select(utf8_bytes().alias("text")).mapInArrow(
            lambda batches: _count_ngrams(batches, order), "gram long, count long"
        )
        with (
            staged(
                partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
            ) as max_order_counts,
            staged(_with_continuation_counts(max_order_counts, order)) as counts,
        ):
            return cls(order, materialize(_smooth_counts(counts, order)))

    def save(self, path: str) -> None:
        """Save the model to a new directory, so that later runs can score other corpora with it."""
        self.contexts.write.parquet(f"{path}/contexts")
        settings = self.contexts.sparkSession.range(1).select(
            lit(self.order).alias("order")
        )
        settings.write.parquet(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model. The contexts table is read lazily from ``path``."""
        order = spark.read.parquet(f"{path}/settings").first()["order"]
        return cls(order, spark.read.parquet(f"{path}/contexts"))

    def with_probability(self, ngrams: DataFrame) -> DataFrame:
        """Add the conditional ``probability`` of the last byte of each ``gram`` given its context."""
        result = ngrams.withColumn("probability", lit(1 / 256))
        for order in range(1, self.order + 1):
            contexts = self.contexts.where(col("order") == order).drop("order")
            # Broadcast contexts of up to one byte, since they have at most 256 rows.
            contexts = broadcast(contexts) if order <= 2 else contexts
            suffix = _drop_leading_bytes(col("gram"), lit(self.order - order))
            discounted_prob = try_element_at(
                "shares", _drop_leading_bytes(suffix, lit(order - 1))
            )
            interpolated_prob = coalesce(discounted_prob, lit(0.0)) + col(
                "backoff"
            ) * col("probability")
            joined = result.join(
                contexts, _ngram_context(suffix, lit(order)) == col("context"), "left"
            )
            probability = coalesce(interpolated_prob, "probability")
            result = joined.select(*ngrams.columns, probability.alias("probability"))
        return result

    def perplexities(
        self,
        docs: DataFrame,
        carried: Sequence[str] = (),
        block_bytes: int = 16 * 2**20,
    ) -> DataFrame:
        """Compute the per-byte perplexity of each document.

        Returns doc_id, text_hash, the ``carried`` passthrough columns, copies, n_bytes and
        perplexity. Rows with the same id, text and passthrough columns count as one document.

        Each block's distinct n-grams are joined to the model, so the full model is never collected.
        The end marker is also scored, so perplexity is defined for null and empty texts.
        """
        blocks = BlockedCorpus(docs, block_bytes, carried)
        requests = blocks.map(
            partial(_distinct_ngrams, self.order), f"{ROUTING_SCHEMA}, gram array<long>"
        )
        ngrams = blocks.by_bucket(requests).applyInArrow(
            _requested_ngrams, "bucket long, gram long"
        )
        cost = rint(-log2("probability") * _UNITS_PER_BIT).cast("int")
        costs = self.with_probability(ngrams).select(
            "bucket", "gram", cost.alias("cost")
        )
        cogrouped = blocks.by_bucket(requests).cogroup(blocks.by_bucket(costs))
        responses = cogrouped.applyInArrow(
            _lookup_ngram_costs, f"{ROUTING_SCHEMA}, cost array<int>"
        )
        passthrough_schema = "".join(
            f"`{name}` {dtype}, " for name, dtype in docs.select(*carried).dtypes
        )
        return blocks.map_with(
            responses,
            partial(_score_block, self.order),
            f"doc_id long, text_hash long, {passthrough_schema}copies long, n_bytes long, perplexity double",
        )


def _with_continuation_counts(max_order_counts: DataFrame, order: int) -> DataFrame:
    """Add continuation counts (the number of distinct preceding bytes) for all lower orders."""
    lower_orders = explode(sequence(lit(1), lit(order - 1))).alias("order")
    extended_ngram = _drop_leading_bytes(col("gram"), order - 1 - col("order"))
    continuation_counts = (
        max_order_counts.select("gram", lower_orders)
        .select("order", extended_ngram.alias("extended"))
        .distinct()
        .groupBy("order", _drop_leading_bytes(col("extended"), lit(1)).alias("gram"))
        .count()
    )
    return max_order_counts.withColumn("order", lit(order)).unionByName(
        continuation_counts
    )


def _smooth_counts(counts: DataFrame, max_order: int) -> DataFrame:
    ngram = col("gram")
    order = col("order")
    count = col("count")
    counts_of_counts = counts.groupBy("order").agg(
        array(*[count_if(count == n) for n in (1, 2, 3, 4)])
    )
    counts_of_counts_by_order = dict(counts_of_counts.collect())
    discount_table = [
        discount
        for ngram_order in range(1, max_order + 1)
        for discount in discounts(counts_of_counts_by_order.get(ngram_order, [0] * 4))
    ]
    discount = element_at(
        lit(discount_table), (3 * (order - 1) + least(count, lit(3))).cast("int")
    )
    discounted_counts = collect_list(
        struct(_drop_leading_bytes(ngram, order - 1), count - discount)
    )
    discounted_probs = transform_values(
        map_from_entries("kept"), lambda _, n: n / col("total")
    )
    return (
        counts.groupBy("order", _ngram_context(ngram, order).alias("context"))
        .agg(
            discounted_counts.alias("kept"),
            F.sum(count).alias("total"),
            (F.sum(discount) / F.sum(count)).alias("backoff"),
        )
        .select("order", "context", discounted_probs.alias("shares"), "backoff")
    )


def _iter_ngram_slices(texts: Iterable[bytes], order: int) -> Iterator[np.ndarray]:
    """Yield slices of n-grams from the padded, concatenated texts.

    N-grams that end in ``START`` cross a document boundary.
    """
    start_padding = bytes([START] * (order - 1))
    end_marker = bytes([END])
    windows = uint64_windows(
        start_padding + b"".join(text + end_marker + start_padding for text in texts)
    )
    windows = windows[: len(windows) - order + 1]
    for start in range(0, len(windows), _SLICE_GRAMS):
        yield (windows[start : start + _SLICE_GRAMS] & 256**order - 1).view(np.int64)


def _is_valid_ngram(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams >> 8 * (order - 1) != START


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ngrams in _iter_ngram_slices(batch["text"].to_pylist(), order):
            distinct_ngrams, counts = pc.value_counts(ngrams).flatten()
            partial_counts = pa.record_batch({"gram": distinct_ngrams, "count": counts})
            yield partial_counts.filter(
                _is_valid_ngram(distinct_ngrams.to_numpy(), order)
            )


def _distinct_ngrams(order: int, block: Block) -> pa.Table:
    """Return a block's distinct n-grams grouped by bucket, in deterministic order."""
    slices = pa.chunked_array(map(pc.unique, _iter_ngram_slices(block.texts, order)))
    ngrams = np.sort(pc.unique(slices).to_numpy())
    ngrams = ngrams[_is_valid_ngram(ngrams, order)]
    return pack_messages(
        block.number, block.keys(mix_bits(ngrams.view(np.uint64))) >> 32, gram=ngrams
    )


def _requested_ngrams(asked: pa.Table) -> pa.Table:
    ngrams = pc.unique(pc.list_flatten(asked["gram"]))
    return pa.table(
        {"bucket": pa.repeat(asked["bucket"][0], len(ngrams)), "gram": ngrams}
    )


def _lookup_ngram_costs(asked: pa.Table, costs: pa.Table) -> pa.Table:
    """Replace the n-grams in each request message with their costs."""
    ngrams = asked["gram"].combine_chunks()
    matched_costs = (
        costs["cost"].take(pc.index_in(ngrams.values, costs["gram"])).combine_chunks()
    )
    cost_lists = pa.ListArray.from_arrays(ngrams.offsets, matched_costs)
    return asked.drop_columns("gram").append_column("cost", cost_lists)


def _score_block(order: int, block: Block, answers: pa.Table) -> pa.Table:
    distinct_ngrams = pc.list_flatten(_distinct_ngrams(order, block)["gram"])
    costs = np.append(unpack_messages(answers.sort_by("bucket"), "cost")["cost"], 0)
    sizes = np.array([len(text) for text in block.texts])
    offsets = sizes_to_offsets(sizes + order)
    total_costs = np.zeros(len(sizes), np.int64)
    for ngrams in _iter_ngram_slices(block.texts, order):
        cumulative_costs = sizes_to_offsets(
            costs[pc.index_in(ngrams, distinct_ngrams).fill_null(-1).to_numpy()]
        )
        total_costs += np.diff(cumulative_costs[offsets.clip(0, len(ngrams))])
        offsets -= len(ngrams)
    return block.results(
        n_bytes=sizes, perplexity=2 ** (total_costs / _UNITS_PER_BIT / (sizes + 1))
    )
