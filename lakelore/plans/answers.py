"""Retrieval and question answering over the knowledge base."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, size

from lakelore.execution import materialize, ensure_min_partitions
from lakelore.models import (
    STAND_IN_EMBEDDER,
    STAND_IN_MODEL,
    DigestModel,
    Embedder,
    LanguageModel,
)
from lakelore.operators.calls import RateLimit, embed_text
from lakelore.operators.generation import comparison, staleness
from lakelore.operators.generation.answering import (
    ANSWER_OPTIONS,
    ANSWER_TEMPLATE,
    QUESTION_COLUMNS,
    Answerer,
    format_context,
    clean_questions,
)
from lakelore.operators.retrieval import coverage
from lakelore.operators.retrieval.chunking import CHUNK_KEY, chunk_documents
from lakelore.operators.retrieval.documents import get_source, with_metadata
from lakelore.operators.retrieval.indexing import (
    IncompleteIndexError,
    Indexer,
    require_embedded,
)
from lakelore.operators.retrieval.search import TOP_K
from lakelore.operators.tracing import spans
from lakelore.plans.steps import (
    CONTEXT_SIZE,
    index_corpus,
    build_indexed_answerer,
    resolve_output_dir,
    traced_indexing,
)
from lakelore.sources.tables import read_table
from lakelore.sources.vector_store import VectorStore


def _build_unindexed_answerer(
    spark: SparkSession, data_dir: str, embedder: Embedder, k: int, *payload: str
) -> Answerer:
    """Build an answerer over freshly embedded chunks, for one-off searches with no stored index.

    Fails if a chunk can't be embedded.
    """
    documents = ensure_min_partitions(read_table(spark, data_dir, "kb_documents"))
    chunks = embed_text(chunk_documents(documents, keep_empty=True), "text", embedder)
    columns = ["collection_name", *CHUNK_KEY, "vector", "embedding_call", *payload]
    projected_chunks = materialize(chunks.select(columns))
    require_embedded(projected_chunks)
    return Answerer(projected_chunks, embedder, k=k, payload=payload)


def retrieve_chunks(
    spark: SparkSession,
    data_dir: str,
    *,
    embedder: Embedder = STAND_IN_EMBEDDER,
    k: int = TOP_K,
) -> DataFrame:
    """Retrieve the top-k chunks for each question from its collection, with text and source."""
    retriever = _build_unindexed_answerer(
        spark, data_dir, embedder, k, "text", "metadata"
    )
    hits = retriever.retrieve(read_table(spark, data_dir, "kb_questions"))
    return hits.select("question_id", "rank", *CHUNK_KEY, "score", get_source(), "text")


def retrieval_category_report(
    spark: SparkSession,
    data_dir: str,
    *,
    embedder: Embedder = STAND_IN_EMBEDDER,
    k: int = TOP_K,
) -> DataFrame:
    """Report retrieval coverage and top-hit scores per question category."""
    questions = clean_questions(read_table(spark, data_dir, "kb_questions"))
    return coverage.category_report(
        _build_unindexed_answerer(spark, data_dir, embedder, k).with_hits(questions)
    )


def source_usage_report(
    spark: SparkSession,
    data_dir: str,
    *,
    embedder: Embedder = STAND_IN_EMBEDDER,
    k: int = TOP_K,
) -> DataFrame:
    """Report how often each document is retrieved, including documents with no hits."""
    retriever = _build_unindexed_answerer(spark, data_dir, embedder, k)
    hits = retriever.retrieve(read_table(spark, data_dir, "kb_questions"))
    return coverage.source_usage(retriever.chunks, hits)


def rag_answer_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    embedder: Embedder = STAND_IN_EMBEDDER,
    model: LanguageModel = STAND_IN_MODEL,
    k: int = TOP_K,
    template: str = ANSWER_TEMPLATE,
    options: Mapping[str, float] = ANSWER_OPTIONS,
    pacing: RateLimit | None = None,
    project: str = spans.PROJECT,
) -> DataFrame:
    """Index the documents and answer every question from its collection, citing the chunks used.

    Writes the index to ``store``, the answers (with source text, metadata and any error) to
    ``answers``, and traces of all calls to ``spans``. Chat sessions are ignored. A question gets an
    error if its collection isn't fully embedded. Reruns only process questions that have no answer
    for the current settings.
    """
    out = resolve_output_dir(spark, output_dir)
    answerer = build_indexed_answerer(
        spark,
        data_dir,
        out,
        embedder,
        model,
        pacing,
        k=k,
        template=template,
        options=options,
    )
    questions = clean_questions(read_table(spark, data_dir, "kb_questions"))
    answers = staleness.answer_table(spark, f"{out}/answers")
    answerer.answer_missing(questions, answers)
    stored_answers = answers.read()
    trace_log = spans.TraceLog(spark, f"{out}/spans", project)
    trace_log.record(spans.answer_spans(stored_answers, embedder, model))
    source_count = size("hits.doc_id").alias("source_count")
    requested_answers = stored_answers.join(questions, "question_id", "semi")
    return requested_answers.select(
        "question_id", "question", "answer", source_count, "sources"
    )


def answer_prompt_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    embedder: Embedder = STAND_IN_EMBEDDER,
    model: LanguageModel = STAND_IN_MODEL,
    settings: Mapping[str, comparison.AnswerSetting] = comparison.DEFAULT_SETTINGS,
    pacing: RateLimit | None = None,
) -> DataFrame:
    """Answer every question with each of the named ``settings`` for comparison.

    Answers accumulate in ``compared_answers``; reruns only generate those that are missing or whose
    setting changed. Real models use the default rate limit unless ``pacing`` is given.
    """
    out = resolve_output_dir(spark, output_dir)
    if isinstance(model, DigestModel):
        defaults = {"num_ctx": CONTEXT_SIZE}
        settings = {
            n: replace(s, options={**defaults, **s.options})
            for n, s in settings.items()
        }
    if model is not STAND_IN_MODEL or embedder is not STAND_IN_EMBEDDER:
        pacing = pacing or RateLimit()
    answerer = build_indexed_answerer(
        spark, data_dir, out, embedder, model, pacing, payload=["text"]
    )
    questions = clean_questions(read_table(spark, data_dir, "kb_questions"))
    answers = comparison.comparison_table(spark, f"{out}/compared_answers")
    comparison.compare_settings(questions, answerer, settings, answers)
    current_answers = answers.read().where(col("setting").isin(*settings))
    return current_answers.join(questions, "question_id", "semi").select(
        "question_id", "setting", "sources", "prompt_length", "answer", "error"
    )


def store_and_query_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    embedder: Embedder = STAND_IN_EMBEDDER,
    model: LanguageModel = STAND_IN_MODEL,
    k: int = 3,
    collection: str = "knowledge_base",
) -> DataFrame:
    """Index the ``documents`` table as one collection and query it with the ``benchmark`` texts."""
    store = VectorStore(spark, f"{resolve_output_dir(spark, output_dir)}/store")
    collection_col = lit(collection).alias("collection_name")
    corpus = with_metadata(
        read_table(spark, data_dir, "documents"), source=col("source")
    )
    corpus = corpus.select(
        "doc_id", collection_col, col("text").alias("page_content"), "metadata"
    )
    store.require_model(corpus, embedder)
    Indexer(store, embedder).index_documents(corpus, reindex=True)
    chunks = store.chunks()
    require_embedded(chunks)

    benchmark = read_table(spark, data_dir, "benchmark")
    questions = benchmark.toDF("question_id", "question").select("*", collection_col)
    answerer = Answerer(chunks, embedder, model, k, payload=["text"])
    return answerer.answer_questions(questions).select(
        col("question_id").alias("item_id"),
        "sources",
        format_context().alias("context"),
        "answer",
    )


def stale_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    embedder: Embedder = STAND_IN_EMBEDDER,
    model: LanguageModel = STAND_IN_MODEL,
) -> DataFrame:
    """Apply document revisions and regenerate the answers whose context changed.

    Questions with no answer from this model in ``current_answers`` are first answered from the
    existing index. After the revisions, retrieval is rerun only for the affected collections.
    Returns the old and new sources and answer for each refreshed question.

    Reruns retry failed calls. Revisions are applied only once every question's original context is
    known, so the job fails if a chunk or a question can't be embedded before then.
    """
    out = resolve_output_dir(spark, output_dir)
    indexer = index_corpus(spark, data_dir, out, embedder)
    answerer = Answerer(indexer.store.chunks(), embedder, model)
    require_embedded(answerer.chunks)
    answers = staleness.answer_table(spark, f"{out}/current_answers")
    staleness.retry_failed_generations(answers, answerer)
    questions = clean_questions(read_table(spark, data_dir, "kb_questions"))
    is_embedded = isnull("embedding_call.error")
    is_done = is_embedded & answerer.is_own
    answers.append_missing(
        questions,
        QUESTION_COLUMNS,
        answerer.with_answer,
        is_done=is_done,
        prepare=answerer.with_hits,
    )
    old_answers = answers.read()
    embedding_failures = old_answers.where(~is_embedded)
    active_failures = embedding_failures.join(questions, "question_id", "semi")
    if not embedding_failures.isEmpty() and (failure_count := active_failures.count()):
        raise IncompleteIndexError(
            f"{failure_count} questions could not be embedded; run again"
        )

    revisions = read_table(spark, data_dir, "kb_revisions")
    with traced_indexing(indexer, out):
        indexer.apply_revisions(revisions)
    updated_answerer = Answerer(indexer.store.chunks(), embedder, model)
    require_embedded(updated_answerer.chunks)
    answers.append(staleness.refresh_answers(old_answers, revisions, updated_answerer))
    return (
        answers.read()
        .where(isnotnull("replaced"))
        .select(
            "question_id",
            col("replaced.sources").alias("old_sources"),
            col("sources").alias("new_sources"),
            col("replaced.answer").alias("old_answer"),
            col("answer").alias("new_answer"),
        )
    )
