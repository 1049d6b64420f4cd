"""Tests for exact and approximate search on collections too large for a single task."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakelore.operators.retrieval import cell_index
from lakelore.operators.retrieval.cell_index import CellIndex
from lakelore.operators.retrieval.matching import find_top_k_matches
from lakelore.operators.retrieval.search import NearestNeighborSearch, Tiling
from lakelore.plans import vectors, vectors_sql
from tests import brute_force
from tests.support import assert_same_rows, create_dataframe, physical_plan, to_tuples

POINT_SCHEMA = "collection_name string, point_id bigint, vector array<float>"
QUERY_SCHEMA = (
    "search_id bigint, collection_name string, vector array<float>, top_k int"
)


def test_results_do_not_depend_on_tiling(spark):
    # Use few distinct small vectors to produce many ties, duplicates and zero vectors.
    rng = np.random.default_rng(3)
    names = ["hot"] * 5 + ["cold"]
    points = [(names[n % 6], n, rng.integers(-1, 2, 3).tolist()) for n in range(150)]
    queries = [
        (n, (names + ["none"])[n % 7], rng.integers(-1, 2, 3).tolist(), n % 9)
        for n in range(70)
    ]
    expected = {}
    for search_id, name, vector, k in queries:
        scored = [
            (-brute_force.cosine(vector, point_vector), point_id)
            for collection, point_id, point_vector in points
            if collection == name and any(vector) and any(point_vector)
        ]
        expected[search_id] = [
            (point_id, -score) for score, point_id in sorted(scored)[:k]
        ]

    queries_df = create_dataframe(spark, QUERY_SCHEMA, queries)
    for tiling in (Tiling(), Tiling(queries=7, points=11)):
        search = NearestNeighborSearch(
            create_dataframe(spark, POINT_SCHEMA, points), ["point_id"], tiling=tiling
        )
        ranked = search.ranked(queries_df, ["search_id"], col("top_k"))
        assert_same_rows(
            ranked.select("search_id", "rank", "point_id", "score"),
            [
                (key, rank, *hit)
                for key, hits in expected.items()
                for rank, hit in enumerate(hits, 1)
            ],
        )
        rows = search.with_hits(
            queries_df, ["search_id"], col("top_k"), keep_vector=True
        ).collect()
        assert_same_rows(
            [row[:4] for row in rows],
            [(n, c, [*map(float, v)], k) for n, c, v, k in queries],
        )
        assert {row.search_id: to_tuples(row.hits) for row in rows} == expected


def test_tiles_exclude_text_and_apply_top_k_before_merge(spark, no_broadcasts):
    points = create_dataframe(
        spark,
        f"{POINT_SCHEMA}, text string",
        [("hot", n, [1, n], f"t{n}") for n in range(9)],
    )
    queries = create_dataframe(
        spark, QUERY_SCHEMA, [(n, "hot", [1, n], 1) for n in range(9)]
    )
    search = NearestNeighborSearch(
        points, ["point_id"], tiling=Tiling(queries=3, points=3)
    )
    hits = search.ranked(queries, ["search_id"], col("top_k"))
    plan = physical_plan(hits)
    assert "WindowGroupLimit" in plan and "salt_" in plan
    assert not any("text#" in line for line in plan.splitlines() if "CoGroups" in line)
    assert_same_rows(hits.select("search_id", "text"), [(n, f"t{n}") for n in range(9)])


@pytest.mark.parametrize("dimension", [2, 64, 1024])
def test_near_ties_are_resolved_in_double_precision(dimension):
    rng = np.random.default_rng(dimension)
    points = rng.normal(size=dimension) + rng.normal(0, 1e-5, (500, dimension))
    queries = rng.normal(size=(3, dimension))
    for query, indices, scores in zip(queries, *find_top_k_matches(queries, points, 5)):
        ranking = sorted(
            (-brute_force.cosine(query, point), n) for n, point in enumerate(points)
        )
        assert list(zip(-scores, indices)) == ranking[:5]


@pytest.fixture(scope="module")
def topical():
    """Return 3,200 vectors clustered around 40 topic centroids."""
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(40, 24))
    return (
        centroids[rng.integers(40, size=3200)] + rng.normal(0, 0.5, (3200, 24))
    ).astype("f4")


def test_persisted_index_has_high_recall_with_few_probes(spark, topical, out):
    point_vectors = topical[:3000]
    query_vectors = topical[3000:]
    points = [("big", n, vector) for n, vector in enumerate(point_vectors)] + [
        ("tiny", 0, point_vectors[0])
    ]
    CellIndex.build(create_dataframe(spark, POINT_SCHEMA, points), out)

    index = CellIndex(spark, out)
    num_cells = index.centroids.count()
    max_probes = index.probes.agg(F.max("probes")).first()[0]
    assert max_probes < num_cells / 5

    top_k_values = [4] * 199 + [3500]
    queries = [
        (n, "big", vector, k)
        for n, (vector, k) in enumerate(zip(query_vectors, top_k_values))
    ]
    queries += [
        (200, "tiny", query_vectors[0], 4),
        (201, "big", [0] * 24, 4),
        (202, "none", query_vectors[0], 4),
    ]
    hits = index.search(
        create_dataframe(spark, QUERY_SCHEMA, queries), ["search_id"], col("top_k")
    ).toPandas()
    assert hits.groupby("search_id").point_id.nunique().tolist() == [4] * 199 + [
        3000,
        1,
    ]

    scores = (
        brute_force.normalize_vectors(query_vectors)
        @ brute_force.normalize_vectors(point_vectors).T
    )
    hits = hits[hits.search_id < 199]
    assert np.allclose(hits.score, scores[hits.search_id, hits.point_id], atol=1e-6)
    assert (hits.score >= np.sort(scores)[hits.search_id, -4] - 1e-6).mean() > 0.95


def test_related_points_with_many_duplicate_vectors(spark, topical, out):
    point_vectors = np.vstack([topical[:2000], np.tile(topical[0], (1000, 1))])
    points = create_dataframe(
        spark,
        POINT_SCHEMA,
        [("big", n, vector) for n, vector in enumerate(point_vectors)],
    )
    related = cell_index.find_related_points(points, out).toPandas()
    assert related.groupby("point_id").neighbour_id.nunique().tolist() == [4] * 3000

    scores = (
        brute_force.normalize_vectors(point_vectors)
        @ brute_force.normalize_vectors(point_vectors).T
    )
    np.fill_diagonal(scores, -2)
    assert np.allclose(
        related.score, scores[related.point_id, related.neighbour_id], atol=1e-6
    )
    assert (related.score >= np.sort(scores)[related.point_id, -4] - 1e-6).mean() > 0.95


def test_approximate_search_job(spark, tables, out):
    exact_hits = tables.query(vectors_sql.SEARCH_HITS).to_pandas()
    approx_hits = vectors.approx_similarity_search(spark, tables.path, out)
    assert_same_rows(
        approx_hits.select("search_id", "rank"),
        exact_hits[["search_id", "rank"]].values.tolist(),
    )
    min_exact_scores = exact_hits.groupby("search_id").score.min()
    meets_cutoff = [
        hit.score >= min_exact_scores[hit.search_id] for hit in approx_hits.collect()
    ]
    assert sum(meets_cutoff) >= 0.95 * len(meets_cutoff)
    assert_same_rows(
        vectors.approx_similarity_search(spark, tables.path, out, reuse_index=True),
        approx_hits,
    )

    report = vectors.search_recall_report(
        spark, tables.path, out, reuse_index=True
    ).collect()
    totals = [
        sum(row[name] for row in report) for name in ("searches", "hits", "good_hits")
    ]
    assert totals == [len(min_exact_scores), len(meets_cutoff), sum(meets_cutoff)]


def test_related_points_job(spark, tables):
    related = vectors.approx_related_points(spark, tables.path)
    actual = related.toArrow().to_pandas()
    stored_points = tables.query(
        f"FROM ({vectors_sql.STORED_POINTS}) ORDER BY point_id"
    ).to_pandas()
    expected_row_count = 0
    for name, points in stored_points.groupby("collection_name"):
        points = points[[vector.any() for vector in points.vector]]
        k, rows = min(4, len(points) - 1), actual[actual.collection_name == name]
        if k < 1:
            continue
        expected_row_count += k * len(points)
        unit_vectors = brute_force.normalize_vectors(points.vector.tolist())
        scores = unit_vectors @ unit_vectors.T - 3 * np.eye(len(points))
        point_indices, neighbor_indices = (
            points.point_id.searchsorted(rows[column])
            for column in ("point_id", "neighbour_id")
        )
        assert np.allclose(
            rows.score, scores[point_indices, neighbor_indices], atol=1e-6
        )
        assert (rows.score >= np.sort(scores)[point_indices, -k] - 1e-6).mean() >= 0.9
    unique_pairs = actual.drop_duplicates(
        ["collection_name", "point_id", "neighbour_id"]
    )
    assert len(unique_pairs) == len(actual) == expected_row_count
