"""Test suffix sorting against ``sorted`` and substring deduplication against brute force."""

import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from lakelore.llm import jobs
from lakelore.llm.suffix_dedup import remove_duplicate_substrings
from lakelore.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, iter_sorted_buckets
from tests.llm.corpora import (
    documents,
    group_texts_by_id,
    edge_case_documents,
    sample_documents,
)
from tests.support import assert_same_rows

REPETITIVE_BYTES = st.lists(
    st.tuples(
        st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"abcde"]), st.integers(0, 90)
    ),
    max_size=8,
).map(lambda runs: b"".join(pattern * repeats for pattern, repeats in runs))


def brute_force(rows, length):
    seen_substrings = set()
    for doc_id, texts in group_texts_by_id(rows):
        current_id_substrings = set()
        for data in map(str.encode, texts):
            substrings = [
                data[start : start + length] for start in range(len(data) - length + 1)
            ]
            removal_mask = bytearray(len(data))
            for start, substring in enumerate(substrings):
                if substring in seen_substrings:
                    removal_mask[start : start + length] = b"\1" * length
            current_id_substrings.update(substrings)
            deduplicated = bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            )
            yield doc_id, len(data), sum(removal_mask), len(
                re.findall(b"\1+", removal_mask)
            ), deduplicated
        seen_substrings |= current_id_substrings


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, max_examples=60)
@given(
    REPETITIVE_BYTES | st.binary(max_size=200),
    st.sampled_from([7, 64, 2**16]),
    st.integers(1, 3),
)
@example(b"\0" * 300, 64, 1)
def test_concatenated_buckets_equal_suffix_array(text, bucket_size, step):
    positions = np.arange(0, len(text), step)
    actual = np.concatenate(list(iter_sorted_buckets(text, positions, bucket_size)))
    assert actual.tolist() == sorted(positions.tolist(), key=lambda start: text[start:])


@pytest.mark.parametrize(
    "length, block_bytes, hot_count",
    [(50, 8_000, 2**16), (50, 30_000, 10), (9, 2**24, 100)],
)
def test_edge_case_documents_match_brute_force(spark, length, block_bytes, hot_count):
    rows = edge_case_documents()
    result_df = remove_duplicate_substrings(
        documents(spark, rows), length, block_bytes, hot_count
    )
    assert_same_rows(
        result_df.selectExpr("doc_id", "n_bytes", "n_removed", "size(spans)", "kept"),
        brute_force(rows, length),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_preserves_rows_when_input_has_no_text(spark, rows):
    result_df = remove_duplicate_substrings(documents(spark, rows))
    assert_same_rows(
        result_df.select("doc_id", "kept"), [(doc_id, b"") for doc_id, _ in rows]
    )


def test_report_matches_brute_force(spark, sample):
    expected = brute_force(sample_documents(sample), 50)
    assert_same_rows(
        jobs.seen_string_report(spark, sample.path),
        [
            (*counts, sha256(deduplicated).hexdigest())
            for *counts, deduplicated in expected
        ],
    )
