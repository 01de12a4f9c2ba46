"""Connected components by iterative graph contraction.

Each iteration splits the edges into partitions of bounded size, finds the components within each
partition, and maps every node to the lowest-ranked root found for it in any partition. Ranks are
re-randomised per iteration, which shrinks any graph by a constant factor in expectation
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Even a long chain
therefore needs only a logarithmic number of iterations.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.operators.keys import join_skewed_lookup
from roadflow.sources.scratch import truncate_lineage

LINKS_PER_TASK = 250_000


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked node reachable through the edges in its partition."""

    def find_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pdfs = list(batches)
        if not pdfs:
            return
        local_edges = pd.concat(pdfs)
        codes, nodes = pd.factorize(pd.concat([local_edges["a"], local_edges["b"]]))
        ranks = np.empty(len(nodes), np.int64)
        ranks[codes] = np.concatenate([local_edges["rank_a"], local_edges["rank_b"]])
        # Union-find: index nodes by rank, attach higher roots to lower ones and compress paths.
        rank_order = np.argsort(ranks)
        a, b = np.split(np.argsort(rank_order)[codes], 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        nodes = nodes[rank_order]
        ranks = ranks[rank_order]
        yield pd.DataFrame({"node": nodes, "root": nodes[root], "rank": ranks[root]})

    ranked = edges.selectExpr(
        "*", *[f"xxhash64({endpoint}, {seed}) AS rank_{endpoint}" for endpoint in "ab"]
    )
    node_type = edges.schema["a"].dataType.simpleString()
    return ranked.mapInPandas(
        find_roots, f"node {node_type}, root {node_type}, rank long"
    )


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with the node it was contracted into, if any."""
    joined = join_skewed_lookup(df, mapping.toDF(column, "target"), column, how="left")
    return joined.withColumn(column, F.coalesce("target", column)).select(*df.columns)


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return the `component` of every `node` linked to another by the edge columns `a` and `b`.

    Each component is identified by one of its nodes.
    """
    mappings = []
    for seed in count():
        edges = truncate_lineage(
            edges.where("a != b")
            .selectExpr("least(a, b) a", "greatest(a, b) b")
            .distinct()
        )
        num_partitions = math.ceil(edges.count() / links_per_task)
        if num_partitions <= 1:
            break
        # Range partitioning co-locates adjacent ids but still splits a high-degree node's edges.
        roots = _find_local_roots(
            edges.repartitionByRange(num_partitions, "a", "b"), seed
        )
        mapping = roots.groupBy("node").agg(F.min_by("root", "rank").alias("component"))
        mappings.append(truncate_lineage(mapping))
        edges = _remap_nodes(_remap_nodes(edges, "a", mappings[-1]), "b", mappings[-1])
    roots = _find_local_roots(edges.coalesce(1), seed)
    components = truncate_lineage(roots.selectExpr("node", "root AS component"))
    while mappings:
        components = _remap_nodes(mappings.pop(), "component", components)
    return components


def with_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`. An isolated node is its own component."""
    joined = join_skewed_lookup(df, connected_components(edges), "node", how="left")
    return joined.withColumn("component", F.coalesce("component", "node"))
