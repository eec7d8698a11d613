"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

The number of iterations is logarithmic in the length of the longest chain. Each step is an
aggregation and a join and never collects an adjacency list, so the algorithm tolerates heavy skew,
such as a node with a third of all edges.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from natalis.operators.grouping import aggregate
from natalis.operators.joins import skew_join
from natalis.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    Roots themselves get no row. ``edges`` must have two columns and no nulls.
    """
    edges = materialize(_contract_partitions(edges.toDF("high", "low")))
    while True:
        nodes = _lower_neighbours(edges)
        if nodes.where("degree > 1").isEmpty():
            return edges.toDF("node", "root")
        edges = _large_star(edges, nodes)
        edges = _small_star(edges, _lower_neighbours(edges))


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Run union-find per partition, emitting one edge from each non-root node to its local root."""

    # Nested, so that it is pickled by value and the executors don't need this package.
    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parent = {}

        def find_root(node):
            path = []
            while node in parent:
                path.append(node)
                node = parent[node]
            parent.update(dict.fromkeys(path, node))
            return node

        for batch in batches:
            for edge in zip(batch["high"], batch["low"]):
                low, high = sorted(map(find_root, edge))
                if low != high:
                    parent[high] = low
        if parent:
            yield pd.DataFrame(
                {"high": list(parent), "low": [find_root(node) for node in parent]}
            )

    return edges.mapInPandas(contract_partition, edges.schema)


def _lower_neighbours(edges: DataFrame) -> DataFrame:
    """Return the smallest neighbour and the degree of each node that has a smaller neighbour."""
    endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (node, below)")
    nodes = aggregate(endpoints, ["node"], "min(below) AS lowest", "count(*) AS degree")
    return materialize(nodes.where("lowest IS NOT NULL"))


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = skew_join(
        edges, nodes.withColumnRenamed("node", "low"), ["low"], "left", spread_by="high"
    )
    return materialize(
        joined.selectExpr("high", "coalesce(lowest, low) AS low").distinct()
    )


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join(
        edges, nodes.withColumnRenamed("node", "high"), ["high"], spread_by="low"
    )
    return materialize(
        joined.selectExpr(
            "IF(low = lowest, high, low) AS high", "lowest AS low"
        ).distinct()
    )
