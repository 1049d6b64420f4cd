"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when, xxhash64

from lakelore.execution import materialize
from lakelore.operators.joins import LookupTable

_ROWS_PER_FILE = 500_000


def partition_for_write(df: DataFrame, estimated_rows: int) -> DataFrame:
    """Coalesce a narrow DataFrame based on its estimated row count to avoid writing small files."""
    return df.coalesce(estimated_rows // _ROWS_PER_FILE + 1)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges between ``one`` and ``other``.

    The root is the smallest node in the component and gets no row of its own. Each iteration finds
    every node's smallest neighbour, then relinks the node and its other smaller neighbours to that
    neighbour's own smallest neighbour, halving every path. Each iteration is materialized to shared
    storage, and the loop ends when no edge changes.
    """
    edges = edges_df.where(col("one") != col("other")).select(
        greatest("one", "other").alias("node"), least("one", "other").alias("root")
    )
    edges = materialize(edges)
    edge_count = edges.count()
    while True:
        parents = edges.groupBy("node").agg(F.min("root").alias("least"))
        parents = LookupTable.of(partition_for_write(parents, edge_count))
        with_parent = parents.join(edges, {"node": col("node")}, salt=col("root"))
        with_grandparent = parents.renamed("least", "beyond").join(
            with_parent, {"node": col("least")}, salt=xxhash64("node", "root")
        )
        source = when(col("root") == col("least"), col("node")).otherwise(col("root"))
        target = coalesce("beyond", "least")
        new_edges = with_grandparent.select(
            source.alias("node"),
            target.alias("root"),
            (target != col("root")).alias("moved"),
        )
        new_edges = new_edges.groupBy("node", "root").agg(F.max("moved").alias("moved"))
        new_edges = materialize(partition_for_write(new_edges, edge_count))
        edges = new_edges.drop("moved")
        if new_edges.where("moved").isEmpty():
            return edges
