"""Score a block of queries against a block of points within a single task."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakelore.operators.arrays import squared_norms, to_matrix, normalize_rows

# Scores are rounded to 6 decimal places before they are compared.
SCORE_SCALE = 1e6

_QUERY_BATCH_SIZE = 64
_BUCKETS_PER_HIT = 8


class Matches(NamedTuple):
    """Row indices of the matching points, best first, and their rounded scores."""

    places: np.ndarray
    scores: np.ndarray


def _filter_valid_vectors(
    vectors: pa.Array, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of complete, finite, non-zero vectors of ``dimension``."""
    indices = np.flatnonzero(
        pc.list_value_length(vectors).fill_null(-1).to_numpy() == dimension
    )
    if not dimension or not len(indices):
        return indices[:0], np.empty((0, dimension))
    matrix = to_matrix(vectors.take(indices))
    norms = squared_norms(matrix)
    is_valid = np.isfinite(norms) & (norms > 0)
    return indices[is_valid], matrix[is_valid]


def _select_candidates(approx_scores: np.ndarray, k: int, dimension: int) -> np.ndarray:
    """Return the indices of points that may be in any query's top ``k``, given float32 scores.

    Each row is split into buckets. At least ``k`` points reach the ``k``-th largest bucket maximum,
    so points below that threshold by more than the float32 and rounding error can be pruned.
    """
    num_points = approx_scores.shape[1]
    bucket_starts = np.arange(
        0, num_points, max(num_points // (k * _BUCKETS_PER_HIT), 1)
    )
    threshold = np.partition(
        np.maximum.reduceat(approx_scores, bucket_starts, axis=1), -k
    )[:, -k, None]
    tolerance = 2 * (dimension + 2) * np.finfo(np.float32).eps + 1 / SCORE_SCALE
    return np.flatnonzero((approx_scores >= threshold - tolerance).any(axis=0))


def _exact_top_k(queries: np.ndarray, points: np.ndarray, k: int) -> Matches:
    num_points = len(points)
    norm_products = np.sqrt(np.outer(squared_norms(queries), squared_norms(points)))
    scores = queries @ points.T * SCORE_SCALE / norm_products
    # Pack the rounded score and point index into one integer key, so selection also breaks ties.
    sort_keys = (
        np.arange(num_points) - np.trunc(scores + np.copysign(0.5, scores)) * num_points
    )
    top_keys = np.sort(np.partition(sort_keys, k - 1)[:, :k]).astype(np.int64)
    negated_scores, indices = np.divmod(top_keys, num_points)
    return Matches(indices, -negated_scores / SCORE_SCALE)


def _compute_matches(
    queries: np.ndarray, points: np.ndarray, hit_counts: np.ndarray
) -> Matches:
    """Return each query's top ``hit_counts`` matches (at least one), flattened in query order.

    All pairs are scored in float32 only to select candidates, which are rescored in float64.
    Queries are batched by hit count, so a query with a large count slows down few others.
    """
    offsets = hit_counts.cumsum() - hit_counts
    query_order = hit_counts.argsort(kind="stable")
    matches = Matches(np.empty(hit_counts.sum(), np.int64), np.empty(hit_counts.sum()))
    queries_f32, points_f32 = (
        normalize_rows(matrix).astype(np.float32) for matrix in (queries, points)
    )
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = query_order[start : start + _QUERY_BATCH_SIZE]
        ranks = np.arange(hit_counts[batch].max())
        candidates = _select_candidates(
            queries_f32[batch] @ points_f32.T, len(ranks), points.shape[1]
        )
        top_k = _exact_top_k(queries[batch], points[candidates], len(ranks))
        mask = ranks < hit_counts[batch, None]
        positions = (offsets[batch, None] + ranks)[mask]
        matches.places[positions], matches.scores[positions] = (
            candidates[top_k.places[mask]],
            top_k.scores[mask],
        )
    return matches


def find_top_k_matches(queries: np.ndarray, points: np.ndarray, k: int) -> Matches:
    """Return a row of top ``k`` cosine matches per query, breaking ties by lowest point index."""
    matches = _compute_matches(queries, points, np.full(len(queries), k))
    return Matches(matches.places.reshape(-1, k), matches.scores.reshape(-1, k))


class PointBlock:
    """The points searched by one task. Each hit has a point's ``payload`` columns and its score."""

    def __init__(self, points: pa.Table, key: Sequence[str], payload: Sequence[str]):
        points = points.sort_by([(name, "ascending") for name in key])
        self.dimension = pc.max(pc.list_value_length(points["vector"])).as_py() or 0
        self.rows, self.matrix = _filter_valid_vectors(points["vector"], self.dimension)
        self.payload = points.select(payload)

    def search(self, vectors: pa.Array, k: np.ndarray) -> pa.ListArray:
        """Return a list of the top ``k`` hits for each query vector."""
        query_rows, matrix = _filter_valid_vectors(vectors, self.dimension)
        hit_counts = np.zeros(len(vectors), np.int64)
        hit_counts[query_rows] = k[query_rows].clip(0, len(self.rows))
        hit_rows, scores = self.rows[:0], np.empty(0)
        if (has_hits := hit_counts[query_rows] > 0).any():
            indices, scores = _compute_matches(
                matrix[has_hits], self.matrix, hit_counts[query_rows[has_hits]]
            )
            hit_rows = self.rows[indices]
        columns = [
            column.combine_chunks() for column in self.payload.take(hit_rows).columns
        ]
        names = [*self.payload.column_names, "score"]
        hits = pa.StructArray.from_arrays([*columns, pa.array(scores)], names)
        return pa.ListArray.from_arrays(
            np.append(0, hit_counts.cumsum()).astype(np.int32), hits
        )
