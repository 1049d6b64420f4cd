"""Batch question answering over indexed chunks: retrieval, prompt rendering and generation."""

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)

from lakelore.functions.templates import render_prompt
from lakelore.functions.text import strip, word_count
from lakelore.models import STAND_IN_EMBEDDER, STAND_IN_MODEL, Embedder, LanguageModel
from lakelore.models.interfaces import get_backend_name
from lakelore.operators.calls import CALL_TYPE, RateLimit, embed_text, generate_text
from lakelore.operators.joins import LookupTable
from lakelore.operators.retrieval.chunking import CHUNK_KEY
from lakelore.operators.retrieval.search import (
    DEFAULT_TILING,
    TOP_K,
    NearestNeighborSearch,
    Tiling,
)
from lakelore.sources.layers import LayeredTable

# Default prompt and sampling options, chosen to keep answers grounded in the retrieved context.
ANSWER_TEMPLATE = "Context: {context}\n\nQuestion: {question}\nAnswer:"
ANSWER_OPTIONS = {"temperature": 0.1}

QUESTION_COLUMNS = ("question_id", "collection_name", "question")
# Error recorded when a question's collection has chunks with missing embeddings.
INCOMPLETE_COLLECTION = "incomplete_collection"

# Output columns added to each question.
ANSWER_SCHEMA = f"""
    answer string, error string, sources string,
    hits array<struct<doc_id:bigint, chunk_no:int, text:string, metadata:map<string,string>,
                      score:double>>,
    embedding_call {CALL_TYPE}, generation_call {CALL_TYPE},
    prompt_tokens int, setting_id string"""


def clean_questions(df: DataFrame) -> DataFrame:
    """Trim whitespace from ``question`` and drop rows where it is null or blank."""
    return df.withColumn("question", strip("question")).where(col("question") != "")


def format_context(hits_col: str = "hits") -> Column:
    """Concatenate hit texts in rank order, separated by newlines."""
    return array_join(col(hits_col)["text"], "\n")


def format_sources(hits_col: str = "hits") -> Column:
    """Format hits as comma-separated ``doc_id:chunk_no`` citations in rank order."""
    citations = transform(
        hits_col, lambda hit: concat_ws(":", hit["doc_id"], hit["chunk_no"])
    )
    return array_join(citations, ",")


@dataclass(frozen=True)
class Answerer:
    """Answers questions from ``chunks``, whose vectors must come from the same ``embedder``.

    Each question must have a unique ``question_id``, and retrieval is scoped to its
    ``collection_name``. Questions are read more than once, so pass a scan or a materialized
    DataFrame. ``options`` are the model's sampling options. Each hit contains the chunk key, score
    and ``payload`` columns, of which only the text is required for answering. Questions against
    ``incomplete`` collections get an error rather than an answer based on partial data.
    """

    chunks: DataFrame
    embedder: Embedder = STAND_IN_EMBEDDER
    model: LanguageModel = STAND_IN_MODEL
    k: int = TOP_K
    template: str = ANSWER_TEMPLATE
    options: Mapping[str, float] = field(default_factory=ANSWER_OPTIONS.copy)
    payload: Sequence[str] = ("text", "metadata")
    tiling: Tiling = DEFAULT_TILING
    model_name: str | None = None
    pacing: RateLimit | None = None
    incomplete: LookupTable | None = None
    prepared: NearestNeighborSearch | None = None

    @property
    def setting_id(self) -> str:
        """A hash of the backend, model name, ``k``, template and sampling options."""
        model_config = [get_backend_name(self.model), self.model_name]
        config = [*model_config, self.k, self.template, sorted(self.options.items())]
        return hashlib.sha256(json.dumps(config).encode()).hexdigest()[:16]

    @property
    def is_own(self) -> Column:
        """A predicate matching stored rows generated with these settings, including the backend."""
        return col("setting_id") == self.setting_id

    @contextmanager
    def in_steps(self, questions_df: DataFrame, step_col: str) -> Iterator[Self]:
        """Yield an answerer prepared to process the questions one ``step_col`` value at a time."""
        with self._search().in_place(questions_df, step_col, self.k) as search:
            yield replace(self, prepared=search)

    def expecting(self, questions_df: DataFrame) -> Self:
        """Return an answerer for a step that queries only the collections in ``questions_df``."""
        return replace(self, prepared=self._search().expecting(questions_df))

    def _search(self) -> NearestNeighborSearch:
        if self.prepared:
            return self.prepared
        points_df = self.chunks.select(
            "collection_name", "vector", *CHUNK_KEY, *self.payload
        )
        return NearestNeighborSearch(points_df, CHUNK_KEY, tiling=self.tiling)

    def retrieve(self, questions_df: DataFrame) -> DataFrame:
        """Return one row per question and hit, including the hit's rank."""
        embedded_df = embed_text(
            questions_df, "question", self.embedder, pacing=self.pacing
        )
        queries_df = embedded_df.select("question_id", "collection_name", "vector")
        return self._search().ranked(queries_df, ["question_id"], self.k)

    def with_hits(
        self, questions_df: DataFrame, text: Column | str = "question"
    ) -> DataFrame:
        """Add each question's ``hits``, and list them in ``sources`` as ``doc_id:chunk_no``."""
        embedded_df = embed_text(questions_df, text, self.embedder, pacing=self.pacing)
        retrieved_df = self._search().with_hits(embedded_df, ["question_id"], self.k)
        return retrieved_df.withColumn("sources", format_sources())

    def prompt(self, question: Column) -> Column:
        """Render the prompt template with the question and the context from its ``hits``."""
        return render_prompt(self.template, context=format_context(), question=question)

    def complete(self, df: DataFrame, prompt: Column) -> DataFrame:
        """Send a prompt column to the language model with the configured sampling options."""
        option_cols = [lit(value).alias(name) for name, value in self.options.items()]
        options = struct(*option_cols) if option_cols else None
        name = lit(self.model_name or self.model.name)
        return generate_text(df, prompt, self.model, name, options, self.pacing)

    def with_answer(
        self, retrieved_df: DataFrame, text: Column | str = "question"
    ) -> DataFrame:
        """Add the ``answer`` generated from the ``hits``, or an ``error`` on failure.

        Questions with no hits are still answered. Questions that failed to embed are not.
        """
        prompt = self.prompt(col(text) if isinstance(text, str) else text)
        error = col("embedding_call.error")
        if self.incomplete:
            join_keys = {"collection_name": col("collection_name")}
            retrieved_df = self.incomplete.join(retrieved_df, join_keys)
            error = coalesce(error, when(col("unembedded") > 0, INCOMPLETE_COLLECTION))
        prompts_df = retrieved_df.withColumn("prompt", when(error.isNull(), prompt))
        result_cols = {
            "error": coalesce(error, "generation_call.error"),
            "prompt_tokens": word_count("prompt"),
            "setting_id": lit(self.setting_id),
        }
        df = self.complete(prompts_df, col("prompt")).withColumnRenamed(
            "response", "answer"
        )
        return df.withColumns(result_cols).drop("prompt", "unembedded")

    def answer_missing(self, df: DataFrame, answers_table: LayeredTable) -> None:
        """Append answers for questions that have no stored answer under these settings.

        Retrieval runs once for all pending questions. Answers are then generated and committed in
        batches.
        """
        is_done = isnotnull("answer") & self.is_own
        answers_table.append_missing(
            df,
            QUESTION_COLUMNS,
            self.with_answer,
            is_done=is_done,
            prepare=self.with_hits,
        )

    def answer_questions(
        self, df: DataFrame, text: Column | str = "question"
    ) -> DataFrame:
        """Run retrieval and generation, adding the ``ANSWER_SCHEMA`` columns to each question."""
        return self.with_answer(self.with_hits(df, text), text)
