"""Exact nearest neighbour search by cosine similarity, as a block matrix join on int8 codes.

Queries and candidates are hash-partitioned into blocks. Each task takes one block from each side
and multiplies their int8 codes tile by tile. The known quantisation errors give lower and upper
bounds on each true cosine, so pairs whose upper bound is below the query's k-th best lower bound
are pruned. The few remaining pairs are rescored in double precision and merged into one heap per
query. The bounds always hold, so no true neighbour is lost.

Each side is shuffled once per block of the other, so blocks are as large as task memory allows.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtrail.llm.frames import materialize_table
from claimtrail.operators.rows import top_per_group

NEIGHBOURS = 5
# Approximate per-block limits on the number of vectors and of total vector components.
BLOCK_ROWS = 1 << 17
BLOCK_VALUES = 1 << 23

_TILE_QUERIES, _TILE_CANDIDATES = 256, 2_048
_RECOMPUTED_VALUES = 1 << 20
_MAX_QUANTISED_VALUE = 127
# Widens the bounds enough to cover double-precision rounding error.
_EPSILON = 1e-9


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = NEIGHBOURS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top `k` candidates per query by cosine similarity, excluding the query's own id.

    Both inputs need an integer `vec_id` and an `embedding`; other columns are ignored. Returns
    `query_id`, `rank` (1-based, ties broken by smaller id), `vec_id` and the exact `score`.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a
    null or non-finite value. Rows are deduplicated by id, keeping the smallest vector. Only
    vectors of the same dimension are compared. `block_rows` bounds task memory and does not
    affect the result.
    """
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    cores = queries.sparkSession.sparkContext.defaultParallelism
    sizes = _size(queries), _size(candidates)
    num_query_blocks, num_candidate_blocks = block_grid(*sizes, cores, block_rows)

    def hash_to_block(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")

    def explode_block_ids(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def group_by_block(
        vectors: DataFrame, query_block: Column, candidate_block: Column
    ):
        return (
            vectors.withColumn("dimension", F.size("embedding"))
            .withColumn("query_block", query_block)
            .withColumn("candidate_block", candidate_block)
            .groupBy("dimension", "query_block", "candidate_block")
        )

    block_top_k_df = (
        group_by_block(
            queries,
            hash_to_block(num_query_blocks),
            explode_block_ids(num_candidate_blocks),
        )
        .cogroup(
            group_by_block(
                candidates,
                explode_block_ids(num_query_blocks),
                hash_to_block(num_candidate_blocks),
            )
        )
        .applyInArrow(
            lambda query_table, candidate_table: _search_block(
                query_table, candidate_table, k
            ),
            "query_id long, vec_id long, score double",
        )
    )
    ranked_df = top_per_group(
        block_top_k_df, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return ranked_df.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )


def block_grid(
    query_size: tuple[int, int],
    candidate_size: tuple[int, int],
    cores: int,
    block_rows: int = BLOCK_ROWS,
) -> tuple[int, int]:
    """Return the number of blocks for each side, given its (vector count, component count).

    Candidates are split further to use idle cores, as long as the replicated queries do not
    outnumber the candidates.
    """
    num_query_blocks, num_candidate_blocks = (
        max(1, ceil(num_rows / block_rows), ceil(num_values / BLOCK_VALUES))
        for num_rows, num_values in (query_size, candidate_size)
    )
    target_candidate_blocks = min(
        cores // num_query_blocks, candidate_size[0] // max(query_size[0], 1)
    )
    return num_query_blocks, max(num_candidate_blocks, target_candidate_blocks)


def _size(vectors: DataFrame) -> tuple[int, int]:
    num_rows, num_values = vectors.agg(F.count("*"), F.sum(F.size("embedding"))).first()
    return num_rows, num_values or 0


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists(embedding, lambda value: value != 0)
    return materialize_table(
        vectors.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


@dataclass(frozen=True)
class Quantised:
    """Int8-quantised vectors: `scales * codes` approximates each unit vector with L2 error `errors`."""

    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        """Quantise the rows of a matrix of doubles."""
        # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        unit_vectors = vectors / norms[:, None]
        scales = np.abs(unit_vectors).max(axis=1) / _MAX_QUANTISED_VALUE
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        return cls(vectors, norms, codes, scales, errors)

    def cosine_bounds(self, other: "Quantised") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each pair's cosine similarity, using Cauchy-Schwarz."""
        # BLAS has no integer matmul, but floats represent these sums of int8 products exactly.
        dtype = (
            np.float32
            if self.codes.shape[1] * _MAX_QUANTISED_VALUE**2 < 1 << 24
            else np.float64
        )
        products = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        estimates = products * self.scales[:, None] * other.scales
        margins = np.outer(1 + self.errors, 1 + other.errors) - (1 - _EPSILON)
        return estimates - margins, estimates + margins

    def cosines(
        self, rows: np.ndarray, other: "Quantised", columns: np.ndarray
    ) -> np.ndarray:
        """Compute double-precision cosines for the given pairs; equal vectors tie exactly."""
        dot_products = np.empty(len(rows))
        batch_size = max(1, _RECOMPUTED_VALUES // self.vectors.shape[1])
        for batch_start in range(0, len(rows), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            dot_products[batch] = (
                self.vectors[rows[batch]] * other.vectors[columns[batch]]
            ).sum(axis=1)
        return dot_products / (self.norms[rows] * other.norms[columns])


def _iter_tiles(
    block: pa.Table, tile_size: int
) -> Iterator[tuple[np.ndarray, Quantised]]:
    for tile_start in range(0, block.num_rows, tile_size):
        tile = block.slice(tile_start, tile_size)
        values = (
            tile["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
        )
        yield tile["vec_id"].to_numpy(), Quantised.of(values.reshape(tile.num_rows, -1))


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    candidate_tiles = list(_iter_tiles(candidates, _TILE_CANDIDATES))
    batches = [
        pa.RecordBatch.from_pylist(
            _search_tile(query_ids, query_vectors, candidate_tiles, k), schema
        )
        for query_ids, query_vectors in _iter_tiles(queries, _TILE_QUERIES)
    ]
    return pa.Table.from_batches(batches, schema)


def _search_tile(
    query_ids: np.ndarray,
    query_vectors: Quantised,
    candidate_tiles: list[tuple[np.ndarray, Quantised]],
    k: int,
) -> list[dict]:
    # Entries are (score, ~id), so the root of each min-heap is its lowest-ranked neighbour.
    heaps = [[] for _ in query_ids]
    for candidate_ids, candidate_vectors in candidate_tiles:
        lower, upper = query_vectors.cosine_bounds(candidate_vectors)
        is_self_match = query_ids[:, None] == candidate_ids
        lower[is_self_match] = -np.inf
        thresholds = np.array(
            [heap[0][0] if len(heap) == k else -np.inf for heap in heaps]
        )
        if len(candidate_ids) >= k:
            thresholds = np.maximum(thresholds, np.partition(lower, -k, axis=1)[:, -k])
        rows, columns = np.nonzero((upper >= thresholds[:, None]) & ~is_self_match)
        _push_top_k(
            heaps,
            rows,
            query_vectors.cosines(rows, candidate_vectors, columns),
            candidate_ids[columns],
            k,
        )
    return [
        {"query_id": query_id, "vec_id": ~inverted_id, "score": score}
        for query_id, heap in zip(query_ids.tolist(), heaps)
        for score, inverted_id in heap
    ]


def _push_top_k(
    heaps: list[list], rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> None:
    """Push only each row's top `k` candidates to its heap, so many ties cannot slow the loop."""
    order = np.lexsort((ids, -scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    for row, score, vec_id in zip(
        rows[top_k].tolist(), scores[top_k].tolist(), ids[top_k].tolist()
    ):
        push = heapq.heappush if len(heaps[row]) < k else heapq.heappushpop
        push(heaps[row], (score, ~vec_id))
