"""Connected components and parent-chain roots, computed in a logarithmic number of iterations.

Each iteration is materialized, which keeps query plans short and limits recomputation after an
executor failure to one iteration.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtrail.operators.joins import lookup
from claimtrail.operators.rows import union_by_name
from claimtrail.session import materialize_pass

# Number of edges a task buffers in memory before merging them.
EDGES_PER_MERGE = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Label each `node` with its `component`, given undirected edges of string IDs `a` and `b`.

    The label is an arbitrary node in the component. Uses randomised contraction (Bögeholz et al.,
    ICDE 2020): each node is contracted into its lowest-hash neighbour, which shrinks any graph by
    a constant factor per iteration. Each task first merges its local edges, like a map-side
    combiner, so a high-degree node shuffles one row per task rather than one per edge.
    """
    edges = edges.select("a", "b")
    merge = partial(_merge_locally, edges_per_merge=edges_per_merge)
    mappings = []
    for seed in count():
        hashed_edges = edges.withColumns(
            {f"{endpoint}_hash": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
        )
        star_edges = materialize_pass(
            hashed_edges.mapInArrow(merge, "node string, centre string, hash long")
        )
        representative = F.min_by("centre", F.struct("hash", "centre"))
        mapping = star_edges.groupBy("node").agg(representative.alias("target"))
        mappings.append(mapping)
        endpoints = lookup(star_edges, mapping, ["node"]).select(
            F.col("target").alias("a"), F.col("centre").alias("node")
        )
        contracted_edges = lookup(endpoints.distinct(), mapping, ["node"]).select(
            "a", F.col("target").alias("b")
        )
        edges = materialize_pass(
            contracted_edges.filter(F.col("a") != F.col("b")).distinct()
        )
        if edges.isEmpty():
            break

    labels = mappings.pop().withColumnRenamed("target", "component")
    for mapping in reversed(mappings):
        target_labels = labels.withColumnRenamed("node", "target")
        labels = lookup(mapping, target_labels, ["target"]).select(
            "node", F.coalesce("component", "target").alias("component")
        )
    return labels


def find_chain_roots(nodes: DataFrame) -> DataFrame:
    """Add `root` and `depth` to each unique `node` by following `parent` links.

    A node whose parent is null or unknown is a root. Uses pointer doubling: each iteration advances
    every unresolved node to its ancestor's ancestor. If an iteration resolves no nodes, the
    remaining ones lead into cycles and get a null `root` and `depth`.
    """
    known_parents = nodes.select(
        F.col("node").alias("parent"), F.lit(True).alias("known")
    )
    is_root = F.isnull("known")
    state = materialize_pass(
        lookup(nodes, known_parents, ["parent"], spread_by=["node"]).select(
            *nodes.columns,
            F.when(is_root, F.col("node")).otherwise(F.col("parent")).alias("ancestor"),
            (~is_root).cast("long").alias("depth"),
            is_root.alias("done"),
        )
    )
    resolved_df = state.filter("done")
    while state.agg(F.bool_or("done") & ~F.bool_and("done")).first()[0]:
        unresolved_df = state.filter(~F.col("done"))
        jumps = union_by_name(unresolved_df, resolved_df).select(
            F.col("node").alias("ancestor"),
            F.struct("ancestor", "depth", "done").alias("jump"),
        )
        state = materialize_pass(
            lookup(unresolved_df, jumps, ["ancestor"], "inner").select(
                *nodes.columns,
                "jump.ancestor",
                (F.col("depth") + F.col("jump.depth")).alias("depth"),
                "jump.done",
            )
        )
        resolved_df = union_by_name(resolved_df, state.filter("done"))
    return union_by_name(
        resolved_df.select(*nodes.columns, F.col("ancestor").alias("root"), "depth"),
        state.filter(~F.col("done")).select(*nodes.columns),
    )


def _merge_locally(
    batches: Iterator[pa.RecordBatch], edges_per_merge: int
) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += len(batch)
        if edge_count >= edges_per_merge:
            yield _build_star_edges(pa.concat_batches(buffer))
            buffer, edge_count = [], 0
    if buffer:
        yield _build_star_edges(pa.concat_batches(buffer))


def _build_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Link each node to the lowest-hash node of its connected component within this batch."""
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[codes] = np.concatenate([edges["a_hash"], edges["b_hash"]])
    # Index the nodes in hash order, so the lowest index in a component is its centre.
    order = np.argsort(hashes)
    nodes = endpoints.dictionary.take(order)
    hashes = hashes[order]
    a, b = np.argsort(order)[codes].reshape(2, -1)

    # Union-find: link each edge's higher endpoint to the lower one, compress paths, and repeat.
    centre = np.arange(len(nodes))
    while (a != b).any():
        np.minimum.at(centre, np.maximum(a, b), np.minimum(a, b))
        while (centre[centre] != centre).any():
            centre = centre[centre]
        a, b = centre[a], centre[b]
    return pa.record_batch(
        {"node": nodes, "centre": nodes.take(centre), "hash": hashes[centre]}
    )
