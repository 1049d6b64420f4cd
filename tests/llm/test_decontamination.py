"""Test the filtered, banded search against brute-force alignment of all passage-document pairs."""

import random

import numpy as np
import pytest

from lakelore.llm import jobs
from lakelore.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    sample_documents,
)
from tests.support import assert_same_rows, create_dataframe, to_tuples

ITEM_SCHEMA = "item_id long, text string"


def min_edit_distance(passage, text):
    codes = np.array([*map(ord, text)])
    columns = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for character in passage:
        row = np.append(
            row[0] + 1, np.minimum(row[:-1] + (codes != ord(character)), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - columns) + columns
    return int(row.min())


def best_excerpt(item, text, starts=None):
    """Return (size, edits) of the best excerpt of 80+ characters by exhaustive search, or None."""
    text_codes = np.array([*map(ord, text)])
    columns = np.arange(len(text) + 1)
    starts = np.arange(starts or len(item))
    item_codes = np.array([*map(ord, item)])
    rows = np.zeros((len(starts), len(columns)), int)
    matches = []
    for size in range(1, len(item) + 1):
        is_viable = (starts + size <= len(item)) & (rows.min(axis=1) <= len(item) // 10)
        starts, rows = starts[is_viable], rows[is_viable]
        mismatch = text_codes != item_codes[starts + size - 1, None]
        rows = np.hstack(
            [rows[:, :1] + 1, np.minimum(rows[:, :-1] + mismatch, rows[:, 1:] + 1)]
        )
        rows = np.minimum.accumulate(rows - columns, axis=1) + columns
        if size >= 80 and len(rows) and (edits := int(rows.min())) <= size // 10:
            matches.append((10 * edits - size, rows.min(axis=0).argmin(), -size, edits))
    return (-min(matches)[2], min(matches)[3]) if matches else None


def best_match(item, text, size):
    """Return (size, edits) of the first passage, falling back to an excerpt starting within it."""
    text = " ".join(text.split())
    edits = min_edit_distance(item[:size], text)
    if edits <= MatchConfig().budgets(np.array(size)):
        return size, edits
    return best_excerpt(item[: size + 159], text, size)


def apply_random_edits(text, num_edits, rng):
    """Return a copy of ``text`` corrupted by random deletions, substitutions or insertions."""
    characters = list(text)
    edit_types = rng.choice([["", "#", "insert"], [""], ["insert"], ["#"]])
    for pos in rng.sample(range(len(text)), num_edits):
        edit_type = rng.choice(edit_types)
        characters[pos] = f"{text[pos]}😀" if edit_type == "insert" else edit_type
    return "".join(characters)


def test_finds_exactly_the_matches_within_edit_budget(spark, monkeypatch):
    for name, value in {
        "CACHE_POSITIONS": 700,
        "HITS_AT_ONCE": 50,
        "BANDS_AT_ONCE": 40,
    }.items():
        monkeypatch.setattr(f"lakelore.llm.decontamination._{name}", value)
    rng = random.Random(5)
    items = list(
        enumerate(
            [
                generate_text(70, 6),
                generate_text(71, 15),
                generate_text(72, 30),
                "ab" * 30,
            ]
        )
    )
    rows = []
    for doc_id in range(150):
        item = rng.choice(items)[1]
        leak = apply_random_edits(item, rng.randint(0, len(item) // 7), rng)
        rows.append(
            (
                doc_id,
                generate_text(doc_id, doc_id % 3 * 9)
                + leak
                + generate_text(999, doc_id % 2 * 9),
            )
        )
    halves = items[2][1][:90], items[2][1][90:]
    rows += [(200 + n, halves[n % 2]) for n in range(12)]

    expected = [
        (doc_id, item_id, edits)
        for doc_id, text in rows
        for item_id, item in items
        if (edits := min_edit_distance(item, " ".join(text.split())))
        <= MatchConfig().budgets(np.array(len(item)))
    ]
    benchmark_df = create_dataframe(spark, ITEM_SCHEMA, items)
    matches_df = find_contamination(
        documents(spark, rows), benchmark_df, shard_chars=200
    )
    assert 60 < len(expected) < 140
    expected += [
        (doc_id, item_id, match[1])
        for doc_id, text in rows
        for item_id, item in items
        if (match := best_match(item, text, len(item))) and match[0] < len(item)
    ]
    assert_same_rows(matches_df.select("doc_id", "item_id", "edits"), expected)


def test_detects_verbatim_excerpts_at_any_offset(spark):
    items = [(1, generate_text(60, 60)[:200]), (2, generate_text(61, 200)[:1024])]
    excerpts = [
        f"<{item[start : start + size]}>"
        for _, item in items
        for size, step in {71: 9, 80: 1, 160: 20, 444: 29}.items()
        for start in range(0, len(item) - size + 1, step)
    ]
    rows = list(enumerate(excerpts))
    clean_df = drop_contaminated(
        documents(spark, rows), create_dataframe(spark, ITEM_SCHEMA, items)
    )
    assert_same_rows(
        clean_df.select("doc_id", "text"), [row for row in rows if len(row[1]) < 80]
    )


def test_edited_excerpts_match_brute_force(spark):
    rng = random.Random(8)
    item = generate_text(62, 120)[:599] + "?"
    rows = []
    for doc_id in range(90):
        size = rng.randint(70, 190)
        start = rng.choice([0, 200 - size // 2, 600 - size, rng.randint(0, 600 - size)])
        leak = apply_random_edits(
            item[start : start + size], rng.randint(size // 20, size // 6), rng
        )
        rows.append(
            (
                doc_id,
                (
                    generate_text(doc_id, doc_id % 3)
                    + leak
                    + generate_text(9, doc_id % 2)
                ).strip(),
            )
        )
    expected = [
        (doc_id, passage, *match)
        for doc_id, text in rows
        for passage in range(3)
        if (match := best_match(item[200 * passage :], text, 200))
    ]
    contaminated_ids = {
        doc_id for doc_id, text in rows if best_excerpt(item, " ".join(text.split()))
    }
    assert 30 < len(contaminated_ids) < 85 and contaminated_ids == {
        row[0] for row in expected
    }
    matches_df = find_contamination(
        documents(spark, rows), create_dataframe(spark, ITEM_SCHEMA, [(1, item)])
    )
    assert_same_rows(
        matches_df.select("doc_id", "passage", "passage_chars", "edits"), expected
    )


def test_spans_index_original_text_regardless_of_case_and_whitespace(spark):
    item = generate_text(80, 20)
    leak = item.upper().replace(" ", " \n\u00a0")
    rows = [(1, f"İ😀  \t before {leak}  after"), (2, leak)]
    matches = find_contamination(
        documents(spark, rows), create_dataframe(spark, ITEM_SCHEMA, [(7, item)])
    ).collect()
    assert [
        (dict(rows)[row.doc_id][row.start : row.end], row.edits) for row in matches
    ] == [(leak, 0)] * 2


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    long_item = generate_text(90, 400)
    items = [(1, None), (2, ""), (3, "a a a"), (None, long_item), (None, long_item)]
    leaks = [
        (10, long_item[700:1300]),
        (None, long_item),
        (50, f"{generate_text(9, 20_000)} {long_item}"),
    ]
    docs_df = documents(spark, edge_case_documents() + leaks * 2)
    clean_df = drop_contaminated(docs_df, create_dataframe(spark, ITEM_SCHEMA, items))
    assert clean_df.dtypes == docs_df.dtypes
    expected = [
        row for row in edge_case_documents() if not (row[1] or "").startswith("a a a ")
    ]
    assert_same_rows(clean_df.select("doc_id", "text"), expected)


def test_short_items_match_exactly_between_word_boundaries(spark):
    items = [
        (1, "Who wrote Hamlet?"),
        (2, "who wrote"),
        (3, "2+2"),
        (4, "2+2"),
        (5, "首都是哪里"),
    ]
    texts = [
        "So  WHO\nwrote Hamlet? Who wrote it?",
        "Who wrot Hamlet?",
        "anywho wrote",
        "who",
    ]
    texts += ["wrote", "2+2", "12+2, 2+22, (2+2)", "法国的首都是哪里呢", " ", None]
    benchmark_df = create_dataframe(spark, ITEM_SCHEMA, [*items, (6, " ")])
    matches_df = find_contamination(documents(spark, enumerate(texts)), benchmark_df)
    expected = [(0, 1, 4, 21), (0, 2, 4, 13), (7, 5, 3, 8)]
    expected += [(5, 3, 0, 3), (5, 4, 0, 3), (6, 3, 13, 16), (6, 4, 13, 16)]
    assert_same_rows(matches_df.select("doc_id", "item_id", "start", "end"), expected)


@pytest.mark.parametrize(
    "rows, items",
    [([], [(1, generate_text(1, 20))]), ([(1, generate_text(1, 20))], [])],
)
def test_empty_input_returns_no_matches(spark, rows, items):
    assert find_contamination(
        documents(spark, rows), create_dataframe(spark, ITEM_SCHEMA, items)
    ).isEmpty()


def test_report_flags_documents_containing_benchmark_items(spark, sample):
    items = [row["text"].lower() for row in sample.rows("benchmark")]
    contaminated_ids = {
        i
        for i, text in sample_documents(sample)
        if any(x in text.lower() for x in items)
    }
    actual = to_tuples(jobs.benchmark_leaks(spark, sample.path).select("doc_id"))
    assert contaminated_ids and {doc_id for doc_id, in actual} == contaminated_ids
