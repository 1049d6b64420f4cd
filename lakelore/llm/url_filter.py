"""Allow or block URLs using rules, falling back to gradient-boosted trees on lexical features.

Features, rules and trees are all evaluated as Spark SQL expressions. MLlib is used only to train
the trees, on a bounded sample.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple, Self

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    length,
    lit,
    log2,
    pmod,
    rand,
    regexp_count,
    regexp_extract,
    replace,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from lakelore.execution import staged
from lakelore.llm.corpus import text_or_empty
from lakelore.operators.joins import LookupTable

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Statistics are computed for the last one, two and three DNS labels of a host.
_SUFFIX_LABELS = (1, 2, 3)
_FOLDS = 5
# Pseudo-count that smooths the block rates of rare suffixes toward the global rate.
_PRIOR_URLS = 10
_ROWS_PER_TASK = 25_000


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


class Split(NamedTuple):
    """An internal decision tree node. Leaves are plain floats."""

    feature: str
    threshold: float
    up_to: "Split | float"
    above: "Split | float"


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``.
    """
    host = regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def extract_path(url: Column | str) -> Column:
    """Extract the path, up to ``?`` or ``#``, or an empty string if the URL has no host."""
    return regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 2)


def character_entropy(text: Column) -> Column:
    """Compute the Shannon entropy of a string's characters in bits; 0 for an empty string."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - probability * log2(probability)

    entropy = aggregate(array_distinct(F.split(text, "")), lit(0.0), add_entropy_term)
    return when(text != "", entropy).otherwise(0.0)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Build the numeric lexical feature columns for a URL, keyed by feature name."""

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(length(text), lit(1))

    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "parameters": count_matches(query, "[^&;]+"),
        "host_hyphens": count_matches(host, "-"),
        "escapes": count_matches(url, "[%@]"),
        "url_digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "url_entropy": character_entropy(url),
        "host_entropy": character_entropy(host),
    }


def _parse_urls(df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    url = text_or_empty("url")
    fold = pmod(xxhash64(url), lit(_FOLDS)).cast("int")
    url_cols = {
        "url": url,
        "host": extract_host(url),
        "path": extract_path(url),
        "fold": fold,
    }
    return df.select(
        *passthrough_cols, *[column.alias(name) for name, column in url_cols.items()]
    )


def _host_suffix(labels: int) -> Column:
    return substring_index("host", ".", -labels)


def _suffix_statistics(labelled: DataFrame) -> DataFrame:
    """Compute out-of-fold counts of total and blocked URLs for each host suffix and fold.

    A URL's features use only the other folds, which prevents target leakage.
    """
    suffixes = explode(array_distinct(array(*map(_host_suffix, _SUFFIX_LABELS))))
    other_folds = explode(array_remove(lit(list(range(_FOLDS))), col("fold")))
    return (
        labelled.select(suffixes.alias("suffix"), "fold", "blocked")
        .groupBy("suffix", "fold")
        .agg(count("*").alias("urls"), count_if("blocked").alias("bad_urls"))
        .select("suffix", "urls", "bad_urls", other_folds.alias("fold"))
        .groupBy("suffix", "fold")
        .agg(F.sum("urls").alias("urls"), F.sum("bad_urls").alias("bad_urls"))
    )


def _with_features(
    parsed: DataFrame, suffix_stats: LookupTable, block_rate: float
) -> DataFrame:
    url_count, blocked_count = (coalesce(name, lit(0)) for name in ("urls", "bad_urls"))
    smoothed_rate = (blocked_count + _PRIOR_URLS * block_rate) / (
        url_count + _PRIOR_URLS
    )
    for labels in _SUFFIX_LABELS:
        join_keys = {"suffix": _host_suffix(labels), "fold": col("fold")}
        parsed = (
            suffix_stats.join(parsed, join_keys, salt=col("url"))
            .withColumns(
                {
                    f"suffix{labels}_urls": url_count,
                    f"suffix{labels}_block_rate": smoothed_rate,
                }
            )
            .drop("urls", "bad_urls")
        )
    return parsed.withColumns(lexical_features(col("url"), col("host"), col("path")))


def _extract_mllib_tree(
    node, feature_names: Sequence[str], weight: float
) -> Split | float:
    """Convert a JVM tree to ``Split`` nodes, since MLlib's Python API does not expose nodes."""
    if node.numDescendants() == 0:
        return weight * node.prediction()
    children = (
        _extract_mllib_tree(child, feature_names, weight)
        for child in (node.leftChild(), node.rightChild())
    )
    split = node.split()
    return Split(feature_names[split.featureIndex()], split.threshold(), *children)


def _tree_from_lists(tree: list | float) -> Split | float:
    return (
        Split(*tree[:2], *map(_tree_from_lists, tree[2:]))
        if isinstance(tree, list)
        else tree
    )


def _tree_to_column(tree: Split | float) -> Column:
    if not isinstance(tree, Split):
        return lit(tree)
    goes_left = col(tree.feature) <= tree.threshold
    return when(goes_left, _tree_to_column(tree.up_to)).otherwise(
        _tree_to_column(tree.above)
    )


@dataclass(frozen=True)
class UrlModel:
    """Gradient-boosted trees and the host suffix statistics they use as features.

    The tree outputs sum to half the log-odds that a URL is blocked.
    """

    trees: Sequence[Split | float]
    suffixes: LookupTable
    block_rate: float

    @classmethod
    def train(
        cls,
        labelled: DataFrame,
        trees: int = 12,
        depth: int = 4,
        sample_rows: int = 200_000,
    ) -> Self:
        """Train a model on rows with a ``url`` and a boolean ``blocked`` label.

        Suffix statistics use all rows. The trees are trained on a stratified sample of at most
        about ``sample_rows`` rows, up to half from each class, reweighted to the true class sizes.

        Rows with a null label are ignored, and null URLs are treated as empty. With only one class,
        the model always predicts that class; with no rows, it allows everything.
        """
        parsed = _parse_urls(labelled.where(col("blocked").isNotNull()), "blocked")
        total_count, blocked_count = parsed.agg(count("*"), count_if("blocked")).first()
        suffix_stats = LookupTable.of(_suffix_statistics(parsed))
        block_rate = blocked_count / max(total_count, 1)
        if blocked_count in (0, total_count):
            return cls(
                [float("inf") if blocked_count else float("-inf")],
                suffix_stats,
                block_rate,
            )

        weights = [
            max(1.0, 2 * size / sample_rows)
            for size in (blocked_count, total_count - blocked_count)
        ]
        parsed = parsed.withColumn(
            "weight", when(col("blocked"), weights[0]).otherwise(weights[1])
        )
        with staged(parsed.where(rand(0) * col("weight") < 1)) as sample:
            featurized = _with_features(sample, suffix_stats, block_rate)
            feature_names = [
                name for name in featurized.columns if name not in sample.columns
            ]
            assembler = VectorAssembler(inputCols=feature_names, outputCol="features")
            examples = assembler.transform(featurized).select(
                "features", "weight", col("blocked").cast("double").alias("label")
            )
            classifier = GBTClassifier(
                maxIter=trees, maxDepth=depth, stepSize=0.3, weightCol="weight", seed=0
            )
            with staged(examples) as staged_examples:
                gbt_model = classifier.fit(
                    staged_examples.coalesce(
                        min(total_count, sample_rows) // _ROWS_PER_TASK + 1
                    )
                )
        extracted_trees = [
            _extract_mllib_tree(tree._java_obj.rootNode(), feature_names, weight)
            for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights)
        ]
        return cls(extracted_trees, suffix_stats, block_rate)

    def save(self, path: str) -> None:
        """Save the model to a new directory, so later crawls can be classified without labels."""
        self.suffixes.table.write.parquet(f"{path}/suffixes")
        model_json = json.dumps({"trees": self.trees, "block_rate": self.block_rate})
        self.suffixes.table.sparkSession.range(1).select(lit(model_json)).write.text(
            f"{path}/trees"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        model_data = json.loads(spark.read.text(f"{path}/trees").first()[0])
        suffix_stats = LookupTable.of(spark.read.parquet(f"{path}/suffixes"))
        return cls(
            [*map(_tree_from_lists, model_data["trees"])],
            suffix_stats,
            model_data["block_rate"],
        )


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add host, path, ``rule``, ``verdict`` and the model's ``block_probability`` for each ``url``.

    The longest matching rule applies, with ties broken by rule order. If no rule matches, ``rule``
    is null and the URL is blocked when its probability exceeds 0.5.

    A URL that is null or lacks ``://`` has an empty host and path. Every row is classified, and
    identical URLs get identical results. Input columns are preserved, except that the added columns
    replace any with the same name.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    margin = sum(map(_tree_to_column, model.trees))
    parsed = _parse_urls(pages, struct("*").alias("page"))
    scored = _with_features(parsed, model.suffixes, model.block_rate).withColumns(
        {
            "decision": coalesce(*rule_matches, lit(None).cast("array<string>")),
            "block_probability": 1 / (1 + exp(-2 * margin)),
        }
    )
    prediction = when(col("block_probability") > 0.5, "block").otherwise("allow")
    added_cols = {
        "host": host,
        "path": path,
        "rule": col("decision")[0],
        "verdict": coalesce(col("decision")[1], prediction),
        "block_probability": col("block_probability"),
    }
    passthrough_cols = {
        name: col("page")[name]
        for name in pages.columns
        if name.lower() not in added_cols
    }
    return scored.select(
        *[
            column.alias(name)
            for name, column in (passthrough_cols | added_cols).items()
        ]
    )
