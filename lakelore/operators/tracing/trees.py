"""Reconstruct trace call trees of arbitrary depth.

Nearly all traces are small enough to traverse in one task after a single shuffle. Larger traces
are resolved by pointer jumping with joins, which takes O(log depth) iterations.
"""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    nvl2,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lakelore.execution import broadcast_if_small, cache_or_materialize, materialize
from lakelore.operators.joins import LookupTable
from lakelore.operators.tracing.traces import SPAN_KEY

MAX_SPANS_PER_TASK = 20_000

_TREE_SCHEMA = pa.schema(
    {
        "trace_id": pa.string(),
        "span_id": pa.string(),
        "top_span_id": pa.string(),
        "depth": pa.int32(),
        "path": pa.string(),
        "descendants": pa.int64(),
        "link": pa.string(),
    }
)


def build_span_tree(
    spans: DataFrame, task_spans: int = MAX_SPANS_PER_TASK
) -> DataFrame:
    """Return each span's topmost ancestor, depth, name path and descendant count.

    ``link`` is ``rooted``, ``orphaned`` (the topmost ancestor references a missing parent) or
    ``cycle`` (there is no topmost ancestor, and the other computed columns are null).
    """
    links = spans.select(*SPAN_KEY, "parent_id", "span_name")
    trace_sizes = links.groupBy("trace_id").count()
    large_traces = cache_or_materialize(
        trace_sizes.where(col("count") > task_spans).select("trace_id")
    )

    num_buckets = max(
        links.count() // task_spans, spans.sparkSession.sparkContext.defaultParallelism
    )
    small_trees = (
        links.join(broadcast_if_small(large_traces), "trace_id", "anti")
        .withColumn("bucket", pmod(xxhash64("trace_id"), lit(num_buckets)))
        .groupBy("bucket")
        .applyInArrow(_walk_traces, from_arrow_schema(_TREE_SCHEMA))
    )
    if large_traces.isEmpty():
        return small_trees
    large_trace_links = links.join(broadcast_if_small(large_traces), "trace_id", "semi")
    return small_trees.unionByName(
        _walk_by_pointer_jumping(large_trace_links.distinct())
    )


def _walk_traces(links: pa.Table) -> pa.Table:
    """Traverse whole traces breadth-first. Unvisited spans are in a cycle or descend from one."""
    columns = [*SPAN_KEY, "parent_id", "span_name"]
    unique_links = links.group_by(columns, use_threads=False).aggregate([])
    trace_ids, span_ids, parent_ids, names = (
        unique_links[column].to_pylist() for column in columns
    )
    row_by_key = {key: row for row, key in enumerate(zip(trace_ids, span_ids))}
    parent_rows = [row_by_key.get(key) for key in zip(trace_ids, parent_ids)]
    children = defaultdict(list)
    for row, parent in enumerate(parent_rows):
        children[parent].append(row)

    top_id, depth, path, descendants = ([None] * len(span_ids) for _ in range(4))
    status = ["cycle"] * len(span_ids)
    bfs_order = children[None]
    for row in bfs_order:
        parent, descendants[row] = parent_rows[row], 0
        if parent is None:
            top_id[row], depth[row], path[row] = span_ids[row], 0, names[row]
            status[row] = "rooted" if parent_ids[row] is None else "orphaned"
        else:
            top_id[row], depth[row], status[row] = (
                top_id[parent],
                depth[parent] + 1,
                status[parent],
            )
            path[row] = f"{path[parent]}/{names[row]}"
        bfs_order.extend(children.get(row, ()))
    for row in reversed(bfs_order):
        if parent_rows[row] is not None:
            descendants[parent_rows[row]] += descendants[row] + 1
    return pa.table(
        [trace_ids, span_ids, top_id, depth, path, descendants, status],
        schema=_TREE_SCHEMA,
    )


def _walk_by_pointer_jumping(links: DataFrame) -> DataFrame:
    """Compute the same result as ``_walk_traces`` with iterative self-joins.

    After iteration *n*, each span tracks the ancestor chain of up to ``2**n`` spans ending at it:
    the chain's topmost span, depth and path, and the next ancestor's ID (``above``). ``size``
    counts the spans whose chain contains it. Each iteration joins a chain to its next ancestor's
    chain. The join is salted because one span may be the ancestor of most of its trace. If an
    iteration resolves no spans, only cycles remain.
    """
    ancestor_id = col("above")
    ancestor = col("upper")
    spans = materialize(
        links.select(
            *SPAN_KEY,
            col("parent_id").alias("above"),
            col("span_id").alias("top_span_id"),
            lit(0).alias("depth"),
            col("span_name").alias("path"),
            lit(1).cast("long").alias("size"),
            when(isnull("parent_id"), "rooted").alias("link"),
        )
    )
    prev_unresolved = None
    num_unresolved = spans.where(ancestor_id.isNotNull()).count()
    while num_unresolved not in (0, prev_unresolved):
        chain = struct("above", "top_span_id", "depth", "path", "link")
        ancestors = spans.select(
            "trace_id", col("span_id").alias("above"), chain.alias("upper")
        )
        size_increments = (
            spans.where(ancestor_id.isNotNull())
            .groupBy("trace_id", ancestor_id.alias("span_id"))
            .agg(F.sum("size").alias("gain"))
        )
        joined = LookupTable(ancestors, is_small=False).join(
            spans.where(ancestor_id.isNotNull()),
            {"trace_id": col("trace_id"), "above": ancestor_id},
            salt=col("span_id"),
        )
        extended_chains = joined.withColumns(
            {
                "above": ancestor["above"],
                "top_span_id": coalesce(ancestor["top_span_id"], "top_span_id"),
                "depth": col("depth") + zeroifnull(ancestor["depth"] + 1),
                "path": concat_ws("/", ancestor["path"], "path"),
                "link": nvl2(ancestor, ancestor["link"], lit("orphaned")),
            }
        )
        spans = materialize(
            spans.where(ancestor_id.isNull())
            .unionByName(extended_chains.drop("upper"))
            .join(size_increments, SPAN_KEY, "left")
            .withColumn("size", col("size") + zeroifnull("gain"))
            .drop("gain")
        )
        prev_unresolved = num_unresolved
        num_unresolved = spans.where(ancestor_id.isNotNull()).count()

    spans = spans.withColumn("descendants", col("size") - 1).fillna({"link": "cycle"})
    tree_columns = ("top_span_id", "depth", "path", "descendants")
    masked_columns = [
        when(ancestor_id.isNull(), col(name)).alias(name) for name in tree_columns
    ]
    return spans.select(*SPAN_KEY, *masked_columns, "link")
