"""Test cut points against a quadratic search and packed pieces against full-text tokenization."""

import os
from itertools import accumulate, groupby, pairwise
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakelore.llm import jobs
from lakelore.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from lakelore.llm.tokens import SENTENCE_END, Encoder, default_tokenizer_path
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    sample_documents,
)

EDGE_CASE_STRINGS = [
    " ",
    "\n",
    "\x1c",
    "\u00a0",
    "\u0301",
    "ΑΣ",
    "İ",
    "'s",
    "~",
    ".",
    "7",
    "<|endoftext|>",
]
EDGE_CASE_STRINGS += ["Word", "ÉTÉ", "ß", "!!", ",", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(
        Path(default_tokenizer_path()).read_text(encoding="utf-8"), cached_words=50
    )


def sequence_lengths(pieces):
    """Assert that each sequence's pieces are contiguous and return the sequence lengths."""
    lengths = []
    for _, group in groupby(pieces, lambda piece: piece.sequence_id):
        group = list(group)
        *offsets, length = accumulate((piece.length for piece in group), initial=0)
        assert [piece.offset for piece in group] == offsets
        lengths.append(length)
    return lengths


@given(st.lists(st.tuples(st.integers(1, 10), st.sampled_from([0, 3, 40])), min_size=1))
def test_monotonic_queue_finds_minimum_cost_cuts(steps):
    positions = list(accumulate((step for step, _ in steps), initial=0))
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def cost(start, end):
        return 10 - (end - start) + penalties[end]

    min_cost = {0: 0}
    for end in positions[1:]:
        min_cost[end] = min(
            min_cost[start] + cost(start, end)
            for start in min_cost
            if end - start <= 10
        )
    cuts = find_optimal_cuts(positions, list(penalties.values()), capacity=10)
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and max(np.diff(cuts)) <= 10
    assert sum(cost(*window) for window in pairwise(cuts)) == min_cost[positions[-1]]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=4)).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    for text, encoded in zip(
        texts, encoder.encode([text.encode() for text in texts]), strict=True
    ):
        assert (np.frombuffer(encoded, "<u4") & ~SENTENCE_END).tolist() == ids_of(text)[
            :-1
        ]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(
        encoding="utf-8"
    )
    text = "See example.com  now.\n\nThen stop!"
    flagged_ids = np.frombuffer(
        Encoder(tokenizer_json).encode([text.encode()])[0], "<u4"
    )
    assert (flagged_ids & ~SENTENCE_END).tolist() == Tokenizer.from_str(
        tokenizer_json
    ).encode(text).ids
    assert (flagged_ids >= SENTENCE_END).sum() == 2


def test_packing_preserves_tokens_and_order_of_edge_case_documents(spark, ids_of):
    rows = edge_case_documents()
    pieces_df = pack_documents(
        documents(spark, rows), default_tokenizer_path(), PackingConfig(200), 60_000
    )
    pieces = sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    rows.sort(key=lambda row: (row[0] is None, row[0], (row[1] or "").encode()))
    expected = [token for _, text in rows for token in ids_of(text)]
    assert (
        np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
        == expected
    )
    assert [piece.doc_id for piece in pieces if piece.start == 0] == [
        doc_id for doc_id, _ in rows
    ]
    assert max(sequence_lengths(pieces)) <= 200


def test_sequences_end_at_sentence_boundaries_and_are_padded(spark, ids_of):
    text = " ".join(f"{generate_text(n, 4).replace('.', '')}." for n in range(100))
    pieces_df = pack_documents(
        documents(spark, [(1, text)]), default_tokenizer_path(), PackingConfig(70)
    )
    sequences = assemble_sequences(pieces_df, capacity=70, pad_id=9).collect()
    assert sum(row.length for row in sequences) == len(ids_of(text))
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids[row.length - 1] in ids_of(".")
        assert ids[row.length :] == [9] * (
            0 if row.length.bit_count() == 1 else 70 - row.length
        )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, []), default_tokenizer_path()).isEmpty()


def test_report_covers_every_token_once_with_low_padding_overhead(
    spark, sample, ids_of
):
    report_df = jobs.packed_pieces(spark, sample.path)
    pieces = sorted(
        report_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    tokens = {
        doc_id: np.array(ids_of(text), "<u4")
        for doc_id, text in sample_documents(sample)
    }
    doc_offsets = dict.fromkeys(tokens, 0)
    for piece in pieces:
        ids = tokens[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (doc_offsets[piece.doc_id], len(ids))
        assert piece.ids_crc32 == crc32(ids[piece.start : piece.start + piece.length])
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in tokens.items()}
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 4096 and sum(lengths) > 0.985 * 4096 * len(lengths)


def test_large_ranges_get_separate_partitions(spark, monkeypatch):
    monkeypatch.setattr("lakelore.llm.packing.MAX_RANGES", 10)
    docs_df = documents(spark, [(n, generate_text(n, 100)) for n in range(400)])
    pieces_df = pack_documents(docs_df, default_tokenizer_path(), range_bytes=2000)
    assert pieces_df.rdd.getNumPartitions() >= 10
