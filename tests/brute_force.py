"""Brute-force reference implementations of chunking, retrieval and answering to test Spark jobs."""

import hashlib
import math
import unicodedata
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby
from typing import NamedTuple

import numpy as np

WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)


class Chunk(NamedTuple):
    collection_name: str
    doc_id: int
    chunk_no: int
    start_index: int
    text: str
    source: str
    vector: list[float]


class Answer(NamedTuple):
    hits: list[tuple[float, Chunk]]
    sources: str
    context: str
    text: str


def _split_recursively(text, offset, size, overlap, separators):
    matching_separators = [separator for separator in separators if separator in text]
    if matching_separators:
        first, *rest = text.split(matching_separators[0])
        pieces = [first] + [matching_separators[0] + piece for piece in rest]
        remaining_separators = separators[
            separators.index(matching_separators[0]) + 1 :
        ]
    else:
        pieces, remaining_separators = list(text), ()
    buffer, buffer_len = [], 0
    for piece in pieces:
        if buffer_len + len(piece) > size:
            yield offset - buffer_len, "".join(buffer)
            while buffer and (buffer_len > overlap or buffer_len + len(piece) > size):
                buffer_len -= len(buffer.pop(0))
        if len(piece) > size:
            yield from _split_recursively(
                piece, offset, size, overlap, remaining_separators
            )
        else:
            buffer.append(piece)
            buffer_len += len(piece)
        offset += len(piece)
    yield offset - buffer_len, "".join(buffer)


def split(text, size=1000, overlap=200):
    return [
        (offset + len(raw) - len(raw.lstrip(WHITESPACE)), raw.strip(WHITESPACE))
        for offset, raw in _split_recursively(
            text or "", 0, size, overlap, ("\n\n", "\n", " ")
        )
        if raw.strip(WHITESPACE)
    ]


def embed(text):
    vector = [0.0] * 64
    for is_token, chars in groupby(
        text.lower(), lambda c: unicodedata.category(c)[0] in "LN"
    ):
        if is_token:
            token_hash = int(hashlib.md5("".join(chars).encode()).hexdigest()[:8], 16)
            vector[token_hash % 64] += -1 if token_hash // 64 % 2 else 1
    return vector


def digest(prompt):
    return hashlib.sha256(prompt.encode()).hexdigest()


def cosine(a, b):
    score = math.sumprod(a, b) / math.sqrt(math.sumprod(a, a) * math.sumprod(b, b))
    return float(Decimal(str(score)).quantize(Decimal("0.000001"), ROUND_HALF_UP))


def chunks_of(documents):
    def get_source(document):
        source = (document.get("metadata") or {}).get("source")
        return "Unknown" if source is None else source

    return [
        Chunk(
            doc["collection_name"],
            doc["doc_id"],
            chunk_no,
            start,
            text,
            get_source(doc),
            embed(text),
        )
        for doc in documents
        for chunk_no, (start, text) in enumerate(split(doc["page_content"]))
    ]


def latest_documents(tables):
    revisions = sorted(tables.rows("kb_revisions"), key=lambda row: row["revision_id"])
    return list(
        {row["doc_id"]: row for row in tables.rows("kb_documents") + revisions}.values()
    )


def non_blank_questions(tables):
    questions = sorted(tables.rows("kb_questions"), key=lambda row: row["question_id"])
    stripped = [
        row | {"question": (row["question"] or "").strip(WHITESPACE)}
        for row in questions
    ]
    return [row for row in stripped if row["question"]]


def session_histories(tables):
    """Return a ``{turn: content}`` mapping for each session, ordered by turn."""
    sessions = defaultdict(dict)
    for row in sorted(tables.rows("chat_messages"), key=lambda row: row["turn"]):
        sessions[row["session_id"]][row["turn"]] = row["content"] or ""
    return sessions


class Corpus:
    """An in-memory corpus that scores a question against every chunk in its collection."""

    def __init__(self, documents):
        self.chunks = chunks_of(documents)
        self.collections = defaultdict(list)
        for chunk in self.chunks:
            if any(chunk.vector):
                self.collections[chunk.collection_name].append(chunk)

    def ask(self, collection, question, k=4):
        query_vector = embed(question)
        candidates = self.collections[collection] if any(query_vector) else []
        scored = [(cosine(query_vector, chunk.vector), chunk) for chunk in candidates]
        hits = sorted(
            scored, key=lambda hit: (-hit[0], hit[1].doc_id, hit[1].chunk_no)
        )[:k]
        sources = ",".join(f"{chunk.doc_id}:{chunk.chunk_no}" for _, chunk in hits)
        context = "\n".join(chunk.text for _, chunk in hits)
        prompt = f"Context: {context}\n\nQuestion: {question}\nAnswer:"
        return Answer(hits, sources, context, digest(prompt))

    def follow_up(self, question_row, history):
        standalone = "\n".join([*history, question_row["question"]])
        return standalone, self.ask(
            question_row["collection_name"], standalone.strip(WHITESPACE)
        )


def normalize_vectors(vectors):
    matrix = np.array(vectors, float)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
