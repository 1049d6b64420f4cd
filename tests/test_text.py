"""Tests for the text splitter, hashing embedder and prompt templates."""

import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length, lit

from lakelore.functions import text
from lakelore.functions.templates import render_prompt
from lakelore.models import HashingEmbedder
from lakelore.operators.retrieval.chunking import Splitter
from tests import brute_force
from tests.support import create_dataframe, to_tuples

TEXT_FRAGMENTS = ["a", "bcd", "😀", " ", "\n", "\n\n", "\xa0", "x" * 25]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


@settings(max_examples=1000, deadline=None, database=None)
@given(TEXT_STRATEGY, st.integers(1, 30), st.integers(0, 29))
def test_chunks_are_bounded_slices_that_cover_the_text(content, size, overlap):
    overlap %= size
    chunks = Splitter(size, overlap).split(content)
    assert chunks == brute_force.split(content, size, overlap)
    covered = set()
    for start, chunk in chunks:
        assert 0 < len(chunk) <= size and content.startswith(chunk, start)
        covered.update(range(start, start + len(chunk)))
    assert all(
        offset in covered or char.isspace() for offset, char in enumerate(content)
    )
    for (start, chunk), (next_start, _) in zip(chunks, chunks[1:]):
        assert start <= next_start and start + len(chunk) - next_start <= overlap


def test_splitter_rejects_overlap_equal_to_chunk_size():
    with pytest.raises(ValueError, match="overlap"):
        Splitter(size=10, overlap=10)


def test_embedder_tokenizes_unicode_letters_and_numbers():
    all_unicode_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assert list(HashingEmbedder().embed([all_unicode_chars])[0]) == brute_force.embed(
        all_unicode_chars
    )


def test_word_count_and_strip_handle_all_whitespace(spark):
    assert sorted(text.WHITE_SPACE) == sorted(brute_force.WHITESPACE)
    lines = create_dataframe(
        spark, "line string", [(f"{char}a{char}b{char}",) for char in text.WHITE_SPACE]
    )
    counts = lines.select(text.word_count("line"), length(text.strip("line")))
    assert set(to_tuples(counts)) == {(2, 3)}


def test_format_two_decimals_rounds_half_away_from_zero(spark):
    cases = {
        1.005: "1.01",
        -2.675: "-2.68",
        -0.001: "0.00",
        12345678.0: "12345678.00",
        None: "null",
    }
    numbers = create_dataframe(spark, "number double", [(number,) for number in cases])
    assert (
        dict(to_tuples(numbers.select("number", text.format_two_decimals("number"))))
        == cases
    )


def test_render_prompt_inserts_values_literally(spark):
    prompt = render_prompt("{{{a}}} { {b} }", a=lit("{b}"), b=lit(7))
    assert spark.range(1).select(prompt).first()[0] == "{{b}} { 7 }"
