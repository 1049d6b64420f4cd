"""Test chunking against a byte-by-byte gear hash and containment against a set-based reference."""

from hypothesis import given, settings
from hypothesis import strategies as st

from lakelore.llm.fingerprints import (
    GEAR,
    ChunkingConfig,
    containment,
    format_fingerprint,
    with_fingerprints,
)
from tests.llm.corpora import documents, edge_case_documents, generate_text
from tests.support import assert_same_rows, create_dataframe, to_tuples


def rolling_hash_chunks(data):
    chunks, chunk, state = [], b"", 0
    for byte in data:
        chunk += bytes([byte])
        state = (2 * state + int(GEAR[byte])) % 2**16
        zero_bits = 6 if len(chunk) < 32 else 4
        if len(chunk) == 256 or (len(chunk) >= 16 and state >> 16 - zero_bits == 0):
            chunks, chunk, state = [*chunks, chunk], b"", 0
    return [*chunks, chunk] if chunk else chunks


def reference_containment(inner, outer):
    inner, outer = (
        set(rolling_hash_chunks((text or "").encode())) for text in (inner, outer)
    )
    return (
        sum(map(len, inner & outer)) / sum(map(len, inner))
        if inner
        else float(not outer)
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.binary(max_size=40), st.integers(1, 30)), max_size=8))
def test_chunks_match_reference_rolling_hash(runs):
    data = b"".join(pattern * repeats for pattern, repeats in runs)
    assert ChunkingConfig().split(data) == rolling_hash_chunks(data)


def test_containment_is_length_weighted_and_shift_resistant(spark):
    text = generate_text(1, 600)
    pairs = {
        "shifted": (text, f"😀 {text[:2000]} inserted {text[2000:]}"),
        "excerpt": (text[1000:3000], text),
        "reversed": (text, text[1000:3000]),
        "unrelated": (text, generate_text(2, 600)),
        "repetitive": ("a" * 5000, "a" * 300),
        "both empty": (None, ""),
        "empty inside": ("", text),
        "empty outside": (text, None),
    }
    pairs_df = create_dataframe(
        spark, "name string, a string, b string", [(k, *v) for k, v in pairs.items()]
    )
    fingerprints_df = with_fingerprints(pairs_df, a="a", b="b")
    scores = dict(to_tuples(fingerprints_df.select("name", containment("a", "b"))))
    assert_same_rows(
        scores.items(), [(k, reference_containment(*v)) for k, v in pairs.items()]
    )
    assert (
        min(scores["shifted"], scores["excerpt"]) > 0.9 > 0.6 > scores["reversed"] > 0.4
    )
    assert scores["unrelated"] == 0


def test_only_equal_texts_have_equal_fingerprints(spark):
    rows = edge_case_documents()
    fingerprints_df = with_fingerprints(documents(spark, rows), spans="text")
    formatted = to_tuples(fingerprints_df.select("text", format_fingerprint("spans")))
    actual = [(text or "", fingerprint) for text, fingerprint in formatted]
    assert len(actual) == len(rows)
    assert (
        len(set(actual))
        == len(dict(actual))
        == len({fingerprint for _, fingerprint in actual})
    )


def test_empty_input_returns_no_rows(spark):
    assert with_fingerprints(documents(spark, []), fingerprint="text").isEmpty()
