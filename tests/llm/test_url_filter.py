"""Test URL parsing, rules and features, and the tree model's accuracy on held-out data.

All URLs are synthetic.
"""

import random
import re
import string

import pytest
from pyspark.sql.functions import col

from lakelore.llm.url_filter import (
    Rule,
    UrlModel,
    extract_host,
    classify_urls,
    lexical_features,
    extract_path,
)
from tests.llm.corpora import generate_text
from tests.support import assert_same_rows, create_dataframe, physical_plan, to_tuples

LABELLED_URL_SCHEMA = "url string, blocked boolean"
RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
]


def generate_labelled_urls(seed, count):
    """Yield labelled URLs. Blocked ones have a random host, many parameters or a risky suffix."""
    rng = random.Random(seed)
    for _ in range(count):
        site, page = generate_text(rng.random(), 2).replace(".", "").split()
        random_host = "".join(
            rng.choices(string.ascii_lowercase + string.digits * 2, k=16)
        )
        yield rng.choice(
            [
                (f"http://{random_host}.example/{page}", True),
                (f"https://{site}.example/{page}?a=1&b=2&c=3&d=4", True),
                (f"https://{site}.dark.example/{page}", True),
                *[(f"https://{site}.park.example/{page}", False)] * 2,
                *[(f"https://{site}.example/{page}/{rng.randint(1, 99)}?p=2", False)]
                * 3,
            ]
        )


def test_extracts_lexical_features(spark):
    url = col("url")
    features = lexical_features(url, extract_host(url), extract_path(url))
    urls_df = create_dataframe(
        spark, "url string", [("http://a-1.bb/x/%20/?p=1&q=2#z?r&s",), ("",)]
    )
    url_features, empty_url_features = (
        urls_df.withColumns(features).drop("url").collect()
    )
    expected = {
        "host_length": 6,
        "host_depth": 2,
        "path_depth": 2,
        "parameters": 2,
        "escapes": 1,
    }
    expected |= {
        "host_hyphens": 1,
        "host_digit_ratio": 1 / 6,
        "host_entropy": 2.2516292,
    }
    assert {name: url_features[name] for name in expected} == pytest.approx(expected)
    assert set(empty_url_features) == {0}


def test_longest_matching_rule_applies_and_malformed_urls_have_no_host(
    spark, no_broadcasts
):
    expected = [
        (
            "HTTP://WWW.Example.NET/en/a?x#y",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("x://net/", "net", "/", "net/", "block"),
        ("http://example.net?q=/en/", "example.net", "", None, "allow"),
        ("http://É.planet/\n://b.net/", "É.planet", "/\n://b.net/", None, "allow"),
        *[
            (
                "http://example.com/de/1",
                "example.com",
                "/de/1",
                "example.com/de/",
                "block",
            )
        ]
        * 2,
        *[(url, "", "", None, "allow") for url in (None, "", "example.net/" * 20_000)],
    ]
    pages_df = create_dataframe(
        spark, "url string, fold int, Host int", [(row[0], 7, 7) for row in expected]
    )
    predictions_df = classify_urls(
        pages_df,
        UrlModel.train(create_dataframe(spark, LABELLED_URL_SCHEMA, [])),
        RULES,
    )
    assert_same_rows(
        predictions_df.drop("block_probability"), [(r[0], 7, *r[1:]) for r in expected]
    )


def test_model_classifies_held_out_urls_without_python_udfs(spark):
    training_rows = [
        *generate_labelled_urls(1, 3000),
        (None, False),
        ("http://a.example/", None),
    ]
    model = UrlModel.train(
        create_dataframe(spark, LABELLED_URL_SCHEMA, training_rows),
        trees=6,
        sample_rows=1500,
    )
    predictions_df = classify_urls(
        create_dataframe(spark, LABELLED_URL_SCHEMA, generate_labelled_urls(2, 1000)),
        model,
    )
    predictions = to_tuples(predictions_df.select("blocked", "verdict"))
    assert (
        sum(blocked == (verdict == "block") for blocked, verdict in predictions) >= 980
    )
    assert not re.search("Python|Arrow|UDF", physical_plan(predictions_df))


def test_handles_single_class_training_data_and_empty_input(spark):
    labelled_df = create_dataframe(
        spark, LABELLED_URL_SCHEMA, [("http://a.example/", True)]
    )
    model = UrlModel.train(labelled_df)
    assert to_tuples(classify_urls(labelled_df, model).select("verdict")) == [
        ("block",)
    ]
    assert classify_urls(labelled_df.limit(0), model).isEmpty()


@pytest.mark.parametrize("rows", [0, 300])
def test_save_and_load_preserves_predictions(spark, out, rows):
    trained_model = UrlModel.train(
        create_dataframe(spark, LABELLED_URL_SCHEMA, generate_labelled_urls(5, rows)),
        trees=2,
    )
    trained_model.save(out)
    loaded_model = UrlModel.load(spark, out)
    urls_df = create_dataframe(
        spark, LABELLED_URL_SCHEMA, generate_labelled_urls(6, 50)
    )
    assert loaded_model.trees == trained_model.trees
    assert_same_rows(
        classify_urls(urls_df, loaded_model), classify_urls(urls_df, trained_model)
    )
