"""Small input tables that cover edge cases.

All data is synthetic, including the chat turns and the deliberately malformed JSON.
"""

import json
import math
from datetime import datetime, timedelta

# Falls in the daylight saving time gap of the test session's time zone.
BASE_TIME = datetime(2024, 3, 10, 2, 30)
LATER_TIME = datetime(2024, 8, 1)

SALE = {
    "customer_id": "CUST_000001",
    "transaction_id": "TXN_1",
    "product": "Lamp",
    "category": "Home",
    "price": 1200.0,
    "quantity": 1,
    "discount": 0.0,
    "city": "Ashby",
    "state": "AA",
    "timestamp": "2024-02-29T10:00:00",
    "customer_satisfaction": 4.0,
    "payment_method": "card",
    "is_premium": True,
    "age_group": "25-34",
    "channel": "web",
}
LABELS = [
    "",
    " Lamp ",
    'a,"b"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    "#1",
    "\\N",
    "null",
    "😀",
    "～",
]
TIMESTAMPS = [
    "",
    "n/a",
    "2023-02-29",
    "2024-13-01T00:00:00",
    "2024-1-05T00:00:00",
    "2024-01-5T00:00:00",
    " 2024-01-05",
    "17/03/2024 09:41",
    "0000-01-01",
    "1500-03-01",
    "1970-01-01T00:00:00",
    "2024-07-01",
    "2024-09-10 junk",
    "2023-12-31T23:59:59+05:00",
]

TRANSACTIONS = [
    SALE,
    SALE,
    {},
    *[SALE | {column: None} for column in SALE],
    *[
        SALE | {"product": label, "channel": label, "age_group": label}
        for label in LABELS
    ],
    *[
        SALE | {"timestamp": text, "state": "BB", "price": 1500.5}
        for text in TIMESTAMPS
    ],
    SALE | {"price": 500.0, "quantity": 2},
    SALE | {"product": "Gift", "quantity": 0, "customer_id": ""},
    SALE | {"state": "aa", "customer_id": "CUST_1234567", "discount": 1.0},
    SALE | {"state": "AA ", "customer_id": "CUST_1", "price": None},
    # Amounts of 1.005 and -1.005, which floating-point arithmetic would round incorrectly.
    SALE
    | {"state": "CC", "price": 2.01, "discount": 0.5, "customer_satisfaction": 4.1},
    SALE | {"state": "DD", "price": 2.01, "discount": 0.5, "quantity": -1},
    SALE
    | {
        "state": "EE",
        "price": 99999999.99,
        "quantity": 2_000_000_000,
        "product": "Fleet",
        "channel": "bulk",
        "age_group": "firm",
        "customer_id": "CUST_000003",
        "timestamp": "2022-05-05",
    },
]

FEED_LINES = [
    json.dumps(SALE),
    json.dumps(SALE),
    json.dumps(
        SALE | {"channel": "kiosk", "timestamp": "2021-06-01", "product": ' "q" \\ 😀'}
    ),
    json.dumps(SALE | {"category": None, "till": {"price": "x"}, "tags": [1]}),
    None,
    "",
    " \t\r\n",
    "{}",
    ' {"price": 3, "quantity": -0} \n',
    '{"Price": "x", "": 1}',
    "42",
    "null",
    '"text"',
    "[]",
    "[{}]",
    '{"city": "A"',
    '{"city": "A"} x',
    '{"city": "A"}{}',
    '{"city": "A"},{}',
    '{"city": "A"}]',
    '{"city": "A"},{"checksum":"1"}]',
    "{'city': 'A'}",
    '{"city": "A",}',
    '{"price": NaN}',
    '{"quantity": 01}',
    '{"city": "tab\there"}',
    '{"note": "tab\there"}',
    '{"note": "\\q"}',
    '{"city": 7}',
    '{"city": true}',
    '{"city": {}}',
    '{"price": "1.5"}',
    '{"price": ""}',
    '{"price": "NaN"}',
    '{"price": [1]}',
    '{"price": 1e2}',
    '{"quantity": 2.0}',
    '{"quantity": 2147483648}',
    '{"quantity": "2"}',
    '{"is_premium": 1}',
    '{"is_premium": "true"}',
    '{"city": "A", "city": "A", "till": {"lane": 1, "lane": 1}}',
    '{"parcels": 1, "weight": 2, "huge": 9223372036854775808, "unset": null, "a\\" b": false}',
    '{"parcels": null, "weight": 2.5, "digits": "12"}',
]

PROFILES = [
    (1, 18, 50_000.0, 5, 1.0),
    (2, 79, -10.0, 5, 10.0),
    (3, 40, math.nan, 5, math.nan),
    (4, None, None, None, None),
    (5, 30, math.inf, 5, 5.5),
    (6, 33, 61_000.125, 5, 2.35),
    (1234567, 41, 900_000.0, 5, -math.inf),
]

PARAGRAPH = "lakes hold raw files and tables " * 12
TEXTS = [
    None,
    "",
    " \n\xa0\n",
    "a" * 999,
    "b" * 1000,
    "c" * 1001,
    "start " + "w" * 2500 + " end",
    "\n\n".join([PARAGRAPH] * 7),
    "\n\n".join([PARAGRAPH] * 7),
    "# C# notes #\r\n\r\n##\n #indented\n#tight ## \n"
    + "vectors find similar passages\r\n" * 80,
    "\n".join(f"# heading {number}" for number in range(12)) + "\n",
    "😀 emoji and ÉCOLE under_score ½ " * 70,
    "one\x0btwo\x0cthree\x1cfour\x85five\rsix\n\n",
    "?!... ---",
    "x" * 400 + "\n\n\n" + "y" * 998 + "\n\n" + "z " * 700,
]
METADATA = [
    None,
    {},
    {"source": None},
    {"source": "", "title": "T"},
    {"source": "a.md", "more": "x"},
]

REVISIONS = [
    (5, 8, "guides", "\n\n".join([PARAGRAPH] * 3 + ["a new closing paragraph"])),
    (2, 8, "guides", "an older version that arrives late"),
    (3, 10, "guides", "  "),
    (1, 10, "guides", "vectors that must not come back"),
    (4, 99, "fresh", "a new document about lakes"),
    (4, 99, "fresh", "a new document about lakes"),
    (6, 12, "other", TEXTS[11]),
    (7, 1, "guides", "similar passages at last"),
    (8, 21, "guides", None),
]

WRITES = [
    (1, "small", 1, [1, 0], "first"),
    (9, "small", 1, [3, 4], "last"),
    (9, "small", 1, [3, 4], "last"),
    (5, "small", 1, [0, 1], "late"),
    (10, "small", 1, [1], "too short"),
    (11, "small", 2, [6, 8], ""),
    (12, "small", 3, [0, -0.0], "zero"),
    (13, "small", 4, [-3, -4], None),
    (14, "small", None, [1, 1], "no id"),
    (15, "small", 5, [1, None], "gap"),
    (16, "small", 5, [1, math.nan], "nan"),
    (17, "small", 5, [-math.inf, 1], "infinite"),
    (17, "small", 5, [-math.inf, 1], "infinite"),
    (18, "small", 5, None, "none"),
    (19, "small", 5, [], "empty"),
    (20, "Small", 1, [1, 1], "unknown collection"),
    (21, "small", 6, [1e-30, 1e30], "extreme"),
    (22, "zeros", 1, [0, 0], "only zero"),
]
INVALID_VECTORS = [None, [], [0, 0], [1, 0, 0], [None, 1], [math.nan, 1], [math.inf, 1]]
SEARCHES = [
    ("small", [3, 4], None),
    ("small", [30, 40], 1),
    *[("small", [1, 0], top_k) for top_k in (2**31 - 1, 0, -1)],
    *[("small", vector, 3) for vector in INVALID_VECTORS],
    ("wide", [1] * 128, 3),
    ("zeros", [1, 1], 3),
    ("nowhere", [1, 0], 3),
]

QUESTIONS = [
    ("guides", None, "Where do lakes hold raw files?", "how_to", None),
    ("guides", None, "\xa0 Where do lakes hold raw files?\n", "how_to", True),
    ("guides", None, None, "how_to", False),
    ("guides", None, " \t", None, False),
    ("guides", None, "???", "", False),
    ("nowhere", None, "What is {context}?", "meaning", False),
    ("fresh", None, "new lakes", "meaning", False),
    ("other", None, "emoji", None, False),
    ("guides", 1, "", None, True),
    ("guides", 1, "What finds similar passages?", "meaning", False),
    ("guides", 1, " Memory ", None, True),
    ("other", 1, "And the tables?", "how_to", True),
    ("guides", 1, "QUIT", None, True),
    ("guides", 1, "Too late?", "meaning", True),
    ("guides", 1, "quit", None, True),
    ("guides", 2, "école emoji", None, True),
    ("guides", 3, "vectors", "meaning", True),
    ("guides", 4, "quit", None, True),
    ("guides", 5, None, None, True),
]
MESSAGES = [
    (1, 3, "assistant", " Files and tables. "),
    (1, 0, "system", None),
    (1, 2, "user", "What do lakes hold?"),
    (1, 2, "user", "What do lakes hold?"),
    (3, 0, "user", ""),
    (5, 7, "user", "😀" * 150),
    *[(6, turn * 40, "user", f"message {turn}") for turn in range(9)],
]

REQUESTS = [
    (
        1,
        "topic_brief",
        "{topic} and {topic}",
        {"topic": "$1 \\ {topic}", "unused": "x"},
        None,
    ),
    (
        1,
        "topic_brief",
        "{topic} and {topic}",
        {"topic": "$1 \\ {topic}", "unused": "x"},
        None,
    ),
    (
        2,
        "topic_brief",
        "{{topic}} {{{topic}}} { } {} {a b} {é} }{",
        {"topic": ""},
        None,
    ),
    (3, None, None, {"topic": "x"}, None),
    (
        4,
        "sql_draft",
        "{table}: {requirement}",
        {"table": "t", "requirement": None},
        None,
    ),
    (
        5,
        "sql_draft",
        "{table}: {requirement}",
        {"table": "t", "requirement": "count\xa0rows"},
        3,
    ),
    (
        6,
        "sql_draft",
        "{table}: {requirement}",
        {"table": "t", "requirement": "count\xa0rows"},
        2,
    ),
    (7, "SQL_DRAFT", "{Topic}", {"topic": "x"}, None),
    (8, "free_prompt", "no placeholders\n", None, None),
    (9, "free_prompt", "", None, 0),
    (10, "free_prompt", "{topic}", None, None),
    (11, "free_prompt", "{topic}", {"topic": "word " * 4097}, None),
]


def make_span(trace_id, span_id, parent_id, duration_ms=5, kind="CHAIN", **overrides):
    end = (
        None if duration_ms is None else BASE_TIME + timedelta(milliseconds=duration_ms)
    )
    return {
        "trace_id": trace_id,
        "span_id": span_id,
        "parent_id": parent_id,
        "project_name": "desk",
        "span_name": f"step_{span_id}",
        "span_kind": kind,
        "start_time": BASE_TIME,
        "end_time": end,
        "status_code": "OK",
    } | overrides


LLM_RESPONSES = [
    ("200", '{"response": " a\\n\\"b\\" ", "done": true}'),
    ("200", '{"response": ""}'),
    ("200", '{"response": "cut", "done"'),
    ("200", '{"response": "a"} more'),
    ("200", '{"response": 5}'),
    ("200", '{"response": null}'),
    ("200", '{"Response": "a"}'),
    ("200", '{"inner": {"response": "a"}}'),
    ("200", '[{"response": "a"}]'),
    ("200", None),
    ("500", '{"response": "a"}'),
    ("200 ", '{"response": "a"}'),
    (None, '{"response": "a"}'),
]
TOKEN_COUNTS = ["12", "007", "12\n", " 12", "-1", "1234567890", "", "1.0", "n/a", None]

SPANS = [
    make_span("whole", "b", "a", 3_600_000.001),
    make_span("whole", "a", None),
    make_span("whole", "a", None),
    make_span("whole", "c", "b", 0, status_code="ERROR"),
    make_span("lost", "b", "a", None, project_name=None, status_code=None),
    make_span("lost", "c", "b", -5, kind=None),
    make_span("lost", "d", "a", None),
    make_span("twins", "a", None),
    make_span(
        "twins", "b", None, kind="EMBEDDING", attributes={"embedding.model": "small"}
    ),
    make_span("loop", "a", "b"),
    make_span("loop", "b", "a"),
    make_span("loop", "c", "b"),
    make_span("loop", "d", "d"),
    make_span("loop", "e", None),
    *[
        make_span("deep", f"{depth}", f"{depth - 1}" if depth else None)
        for depth in range(11)
    ],
    *[
        make_span(
            "replies",
            f"{n}",
            None,
            n,
            "LLM",
            span_name="complete",
            attributes={"llm.model": "tiny", "http.status": status, "http.body": body},
        )
        for n, (status, body) in enumerate(LLM_RESPONSES)
    ],
    *[
        make_span(
            "tokens",
            f"{n}",
            None,
            2,
            "LLM",
            span_name="complete",
            attributes={"llm.prompt_tokens": count, "llm.completion_tokens": "1"},
        )
        for n, count in enumerate(TOKEN_COUNTS)
    ],
    make_span("bare", "a", None, kind="LLM"),
]


def _rows_to_dicts(columns: str, rows, **constants) -> list[dict]:
    return [dict(zip(columns.split(), row)) | constants for row in rows]


def _add_row_numbers(rows) -> list[tuple]:
    return [(row_number, *row) for row_number, row in enumerate(rows, start=1)]


TABLES = {
    "retail_transactions": TRANSACTIONS,
    "transaction_feed": _rows_to_dicts(
        "line_id json_line",
        enumerate(FEED_LINES),
        file_name="day.jsonl",
        received_at=BASE_TIME,
    ),
    "customer_profiles": _rows_to_dicts(
        "customer_id age income purchases satisfaction_score", PROFILES
    ),
    "kb_documents": _rows_to_dicts(
        "doc_id collection_name page_content metadata",
        [
            *_add_row_numbers(
                ("guides", text, METADATA[n % 5]) for n, text in enumerate(TEXTS)
            ),
            (21, "other", "tables elsewhere", None),
            (22, "small", "for a collection that holds points", None),
            (23, "wide", "for a collection of another dimension", None),
            (24, "unused", " ", None),
        ],
    ),
    "kb_revisions": _rows_to_dicts(
        "revision_id doc_id collection_name page_content",
        REVISIONS,
        metadata={"source": "revised.md"},
        revised_at=LATER_TIME,
    ),
    "vector_collections": _rows_to_dicts(
        "collection_name dimension",
        [("small", 2), ("zeros", 2), ("wide", 128), ("other", 64)],
        embedding_model="outside",
        metric="cosine",
    ),
    "point_upserts": _rows_to_dicts(
        "write_id collection_name point_id vector payload",
        [(*write, None if text is None else {"text": text}) for *write, text in WRITES],
        sent_at=BASE_TIME,
    ),
    "search_requests": _rows_to_dicts(
        "search_id collection_name query_vector top_k",
        _add_row_numbers(SEARCHES),
        requested_at=BASE_TIME,
    ),
    "kb_questions": _rows_to_dicts(
        "question_id collection_name session_id question category use_conversational asked_at",
        [
            (*row, LATER_TIME if row[0] % 2 == 0 else BASE_TIME)
            for row in _add_row_numbers(QUESTIONS)
        ],
    ),
    "chat_messages": _rows_to_dicts("session_id turn role content", MESSAGES),
    "prompt_requests": _rows_to_dicts(
        "request_id chain_name template input_values model_options",
        [
            (*request, None if num_ctx is None else {"num_ctx": num_ctx})
            for *request, num_ctx in REQUESTS
        ],
        requested_at=BASE_TIME,
    ),
    "trace_spans": SPANS,
    "documents": _rows_to_dicts("doc_id text", enumerate(TEXTS)),
    "benchmark": _rows_to_dicts(
        "item_id text", enumerate([" raw files ", "", "?", "similar vectors"])
    ),
}
