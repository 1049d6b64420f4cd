"""Calling models from tasks. A failure marks its own row, and every call is timed for tracing.

The functions are declared nondeterministic so that the optimizer never copies a call into a
filter. A result that several outputs need should still be written once and read back.
"""

import json
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import batched
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, to_json

from lakelore.execution import with_arrow_batch_limit
from lakelore.models.interfaces import (
    Embedder,
    LanguageModel,
    ModelError,
    describe_failure,
)
from lakelore.operators.arrays import to_vectors

EMBEDDING_BATCH_SIZE = 5
CALL_TYPE = "struct<error:string, start_time:timestamp_ntz, end_time:timestamp_ntz>"


@dataclass(frozen=True)
class RateLimit:
    """Limits on the load that a job puts on a served model.

    At most ``tasks`` tasks call it, or any number with None. Each sends ``batch_size`` prompts at
    once, or one batch of texts to embed, waits for the replies and then pauses.
    """

    tasks: int | None = 8
    batch_size: int = 5
    pause_seconds: float = 1.0


def limit_task_concurrency(df: DataFrame, pacing: RateLimit | None) -> DataFrame:
    """Deal rows to no more tasks than may call a model at once."""
    return df.repartition(pacing.tasks) if pacing and pacing.tasks else df


class CallResult(NamedTuple):
    """A call's value or error, and its times in microseconds. All are None if none was made."""

    value: Any = None
    error: str | None = None
    start_time: int | None = None
    end_time: int | None = None


def _now_micros() -> int:
    return time.time_ns() // 1000


def _to_result_structs(
    values: pa.Array, outcomes: Sequence[CallResult]
) -> pa.StructArray:
    starts = pa.array([outcome.start_time for outcome in outcomes], pa.timestamp("us"))
    ends = pa.array([outcome.end_time for outcome in outcomes], pa.timestamp("us"))
    errors = pa.array([outcome.error for outcome in outcomes], pa.string())
    calls = pa.StructArray.from_arrays(
        [errors, starts, ends],
        ["error", "start_time", "end_time"],
        mask=starts.is_null(),
    )
    return pa.StructArray.from_arrays([values, calls], ["value", "call"])


def _unpack_call_result(
    df: DataFrame, outcome: Column, value: str, call: str
) -> DataFrame:
    parts = {value: col("_outcome.value"), call: col("_outcome.call")}
    return df.withColumn("_outcome", outcome).withColumns(parts).drop("_outcome")


def _embed_batch(embedder: Embedder, texts: list[str]) -> list[CallResult]:
    started = _now_micros()
    try:
        vectors = np.asarray(embedder.embed(texts), np.float32)
        if vectors.shape != (len(texts), embedder.dimension):
            raise ModelError("wrong_dimension")
        if not np.isfinite(vectors).all():
            raise ModelError("bad_values")
    except Exception as failure:
        if len(texts) > 1:
            return [
                outcome for text in texts for outcome in _embed_batch(embedder, [text])
            ]
        return [CallResult(None, describe_failure(failure), started, _now_micros())]
    ended = _now_micros()
    return [CallResult(vector, None, started, ended) for vector in vectors]


def embed_texts(
    embedder: Embedder,
    texts: Sequence[str | None],
    batch_size: int = EMBEDDING_BATCH_SIZE,
    pacing: RateLimit | None = None,
) -> tuple[pa.Array, list[CallResult]]:
    """Inside a task: the texts' vectors, null where there is none, and how each call went."""
    present = [row for row, text in enumerate(texts) if text is not None]
    outcomes = [CallResult(None, "no_text", _now_micros(), _now_micros())] * len(texts)
    matrix = np.zeros((len(texts), embedder.dimension), np.float32)
    for rows in batched(present, batch_size):
        for row, outcome in zip(
            rows, _embed_batch(embedder, [texts[row] for row in rows])
        ):
            outcomes[row] = outcome
            if outcome.error is None:
                matrix[row] = outcome.value
        if pacing:
            time.sleep(pacing.pause_seconds)
    failed = np.array([outcome.error is not None for outcome in outcomes], bool)
    return to_vectors(matrix, failed), outcomes


def embed_text(
    df: DataFrame,
    text: Column | str,
    embedder: Embedder,
    batch_size: int = EMBEDDING_BATCH_SIZE,
    pacing: RateLimit | None = None,
) -> DataFrame:
    """Add ``vector`` and the ``embedding_call`` that made it, with its error and times.

    A batch that fails is sent again text by text. Null text gives the error ``no_text``.
    """

    @arrow_udf(f"value array<float>, call {CALL_TYPE}")
    def embed(column: pa.Array) -> pa.Array:
        return _to_result_structs(
            *embed_texts(embedder, column.to_pylist(), batch_size, pacing)
        )

    outcome = embed.asNondeterministic()(text)
    rows = limit_task_concurrency(with_arrow_batch_limit(df), pacing)
    return _unpack_call_result(rows, outcome, "vector", "embedding_call")


def embed_batches(
    df: DataFrame, texts: Column, embedder: Embedder, pacing: RateLimit | None = None
) -> DataFrame:
    """Send each row's array of texts as one call; ``embedded`` has a value and a call for each."""

    @arrow_udf(f"array<struct<value: array<float>, call: {CALL_TYPE}>>")
    def embed(column: pa.Array) -> pa.Array:
        batches = (row.as_py() for row in column)
        parts = [
            _to_result_structs(*embed_texts(embedder, some, len(some), pacing))
            for some in batches
        ]
        offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, pa.concat_arrays(parts))

    rows = limit_task_concurrency(with_arrow_batch_limit(df), pacing)
    return rows.withColumn("embedded", embed.asNondeterministic()(texts))


def complete_prompt(
    model: LanguageModel,
    prompt: str | None,
    model_name: str,
    options: Mapping[str, Any],
) -> CallResult:
    """Inside a task: send one prompt, unless it is None."""
    if prompt is None:
        return CallResult()
    started = _now_micros()
    try:
        reply = model.complete(prompt, model_name, options)
        if not isinstance(reply, str):
            raise ModelError("no_reply")
        # A reply that was cut inside a surrogate pair could not be stored as it is.
        return CallResult(
            reply.encode(errors="replace").decode(), None, started, _now_micros()
        )
    except Exception as failure:
        return CallResult(None, describe_failure(failure), started, _now_micros())


def _complete_with_rate_limit(
    model: LanguageModel, requests: Iterable[tuple], pacing: RateLimit
) -> Iterator[CallResult]:
    with ThreadPoolExecutor(pacing.batch_size) as pool:
        for batch in batched(requests, pacing.batch_size):
            yield from pool.map(lambda request: complete_prompt(model, *request), batch)
            time.sleep(pacing.pause_seconds)


def generate_text(
    df: DataFrame,
    prompt: Column | str,
    model: LanguageModel,
    model_name: Column | None = None,
    options: Column | None = None,
    pacing: RateLimit | None = None,
) -> DataFrame:
    """Add ``response`` and the ``generation_call`` that made it, with its error and times.

    ``model_name`` and ``options`` (a struct of sampling options) may differ from row to row. A row
    with a null prompt is not sent, and both new columns are null for it.
    """

    @arrow_udf(f"value string, call {CALL_TYPE}")
    def generate(prompts: pa.Array, names: pa.Array, settings: pa.Array) -> pa.Array:
        requests = zip(
            prompts.to_pylist(),
            names.to_pylist(),
            map(json.loads, settings.to_pylist()),
        )
        if pacing:
            outcomes = list(_complete_with_rate_limit(model, requests, pacing))
        else:
            outcomes = [complete_prompt(model, *request) for request in requests]
        return _to_result_structs(
            pa.array([outcome.value for outcome in outcomes], pa.string()), outcomes
        )

    name = lit(model.name) if model_name is None else model_name
    settings = lit("{}") if options is None else coalesce(to_json(options), lit("{}"))
    outcome = generate.asNondeterministic()(prompt, name, settings)
    rows = limit_task_concurrency(with_arrow_batch_limit(df), pacing)
    return _unpack_call_result(rows, outcome, "response", "generation_call")
