"""Fuzz tests for parsing and span trees against standard library and pure Python references.

All input is synthetic, and much of it is deliberately malformed.
"""

import json
import math
import random
import re
from collections import Counter
from datetime import date

from pyspark.sql.functions import col, lit, map_from_arrays

from lakelore.functions.templates import render_template
from lakelore.functions.times import parse_date_prefix
from lakelore.operators.retail import feed
from lakelore.operators.tracing.trees import build_span_tree
from tests.support import assert_same_rows, create_dataframe

FIELD_TYPES = {"s": (str,), "d": (int, float), "i": (int,), "b": (bool,)}
SAMPLE_LINES = [
    '{"s": "a\\"b\\\\", "d": -1.5e3, "i": 12, "b": true}',
    '{"x": {"s": [1, "}"], "y": null}, "s": "\\u00e9\\n", "d": 7}',
    '{"i":2147483647,"b":false,"x":[],"s":""}',
]


def generate_corrupted_strings(
    samples: list[str], tokens: list[str], count: int
) -> list[str]:
    rng, texts = random.Random(11), set()
    while len(texts) < count:
        text = rng.choice(samples)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos] + rng.choice(tokens) + text[pos + rng.choice([0, 0, 1, 2]) :]
            )
        texts.add(text)
    return sorted(texts)


def generate_fuzzed_json_lines() -> list[str]:
    return generate_corrupted_strings(
        SAMPLE_LINES, [*"{}[]\",:\\ \n\t\x00/'-+.e019x", "", "", "null"], 20_000
    )


def parse_json_object(line: str) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_expected_parse_result(line: str) -> tuple:
    if (parsed := parse_json_object(line)) is None:
        return "malformed", None, None, None, None
    text, number, integer, flag = values = [parsed.get(name) for name in FIELD_TYPES]
    types_match = all(
        v is None or type(v) in types for v, types in zip(values, FIELD_TYPES.values())
    )
    if not (
        types_match
        and math.isfinite(number or 0)
        and -(2**31) <= (integer or 0) < 2**31
    ):
        return "bad_type", None, None, None, None
    return "ok", text, None if number is None else float(number), integer, flag


def test_feed_validation_matches_strict_json_parser(spark):
    lines = generate_fuzzed_json_lines()
    lines_df = create_dataframe(
        spark, "line string, json_line string", zip(lines, lines)
    ).repartition(4)
    parsed_df = feed.parse_feed(lines_df, "s string, d double, i int, b boolean")
    assert_same_rows(
        parsed_df.drop("json_line"),
        [(line, *get_expected_parse_result(line)) for line in lines],
    )


def test_schema_inference_matches_strict_json_parser(spark):
    lines = generate_fuzzed_json_lines()
    field_counts = Counter(
        name for line in lines for name in parse_json_object(line) or {}
    )
    fields_df = feed.infer_feed_schema(
        create_dataframe(spark, "json_line string", zip(lines)).repartition(4)
    )
    assert_same_rows(
        fields_df.select("field_name", "lines_present"), field_counts.items()
    )


def test_parse_date_prefix_accepts_only_valid_dates(spark):
    def get_expected_date(text):
        try:
            return date.fromisoformat(re.match(r"\d{4}-\d\d-\d\d|", text, re.ASCII)[0])
        except ValueError:
            return None

    texts = generate_corrupted_strings(
        ["2024-02-29T10:00", "1900-02-28", "0001-12-31"], [*"0139-T +٣", ""], 5000
    )
    dates_df = create_dataframe(spark, "text string", zip(texts)).withColumn(
        "date", parse_date_prefix(col("text"))
    )
    assert_same_rows(dates_df, [(text, get_expected_date(text)) for text in texts])


def test_templates_render_in_single_left_to_right_pass(spark):
    values = {"a": "{b}", "b": "$1\\", "a_1": ""}

    def get_expected_prompt(template):
        try:
            return re.sub(
                r"\{\{|\}\}|\{(\w+)\}",
                lambda m: values[m[1]] if m[1] else m[0][0],
                template,
            )
        except KeyError:
            return None

    templates = generate_corrupted_strings(
        ["{a} {{b}} {b}", "{{{a_1}}}"], [*"{}ab \n😀", ""], 3000
    )
    variable_map = map_from_arrays(lit(list(values)), lit(list(values.values())))
    templates_df = create_dataframe(spark, "template string", zip(templates))
    prompts_df = templates_df.withColumn(
        "prompt", render_template(col("template"), variable_map)
    )
    assert_same_rows(
        prompts_df,
        [(template, get_expected_prompt(template)) for template in templates],
    )


def test_span_tree_handles_random_forests_with_cycles_and_orphans(spark):
    rng, parents = random.Random(5), {}
    for trace_id, size in {"large": 400, "small": 40}.items():
        for n in range(size):
            choices = [
                None,
                "lost",
                str(rng.randrange(size)),
                str(n - rng.randint(1, 2)),
            ]
            parents[trace_id, str(n)] = rng.choices(choices, [1, 1, 6, 60])[0]

    paths = {}
    for trace_id, span_id in parents:
        path = [span_id]
        while (trace_id, parent_id := parents[trace_id, path[0]]) in parents and len(
            path
        ) <= 400:
            path.insert(0, parent_id)
        paths[trace_id, span_id] = path if len(path) <= 400 else []
    descendant_counts = Counter(
        (trace_id, ancestor_id)
        for (trace_id, _), path in paths.items()
        for ancestor_id in path[:-1]
    )
    expected = [
        (*key, None, None, None, None, "cycle")
        for key, path in paths.items()
        if not path
    ]
    for key, path in filter(lambda item: item[1], paths.items()):
        status = "orphaned" if parents[key[0], path[0]] else "rooted"
        expected.append(
            (
                *key,
                path[0],
                len(path) - 1,
                "/".join(path),
                descendant_counts[key],
                status,
            )
        )
    assert {row[-1] for row in expected} == {"rooted", "orphaned", "cycle"}

    schema = "trace_id string, span_id string, parent_id string, span_name string"
    spans_df = create_dataframe(
        spark, schema, [(*key, parent_id, key[1]) for key, parent_id in parents.items()]
    )
    assert_same_rows(build_span_tree(spans_df, task_spans=100), expected)
