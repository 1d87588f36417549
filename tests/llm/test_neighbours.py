"""Test the block join against brute-force cosine similarity, and its quantisation error bounds."""

import math

import numpy as np
import pytest

from claimtrail.llm import queries
from claimtrail.llm.neighbours import (
    BLOCK_VALUES,
    Quantised,
    block_grid,
    nearest_neighbours,
)
from tests.llm.support import read_column_by_key
from tests.support.frames import create_df, collect_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force(vectors, query_ids, k=5):
    def cosine(a, b):
        return math.sumprod(a, b) / (math.hypot(*a) * math.hypot(*b))

    for query_id in sorted(query_ids):
        scored = [
            (-cosine(vectors[query_id], v), i)
            for i, v in vectors.items()
            if i != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, round(-neg_score, 9)


@pytest.mark.parametrize("dimension", [1, 3, 64, 1_500])
def test_cosine_bounds_are_valid_and_tight(dimension):
    vectors = np.random.default_rng(1).standard_t(3, (200, dimension))
    normalised = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    lower, upper = Quantised.of(vectors * 1e200).cosine_bounds(
        Quantised.of(vectors * 1e-200)
    )
    assert (lower <= normalised @ normalised.T).all() and (
        normalised @ normalised.T <= upper
    ).all()
    assert np.median(upper - lower) < 0.12


@pytest.mark.parametrize("block_rows", [40, 8_192])
def test_matches_brute_force_with_ties_and_near_ties(spark, block_rows):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(2_500, 8))
    matrix[::3] = matrix[0]
    matrix[1::7] = matrix[1] + rng.normal(size=matrix[1::7].shape) / 1_000
    vectors = {i - 100: vector for i, vector in enumerate(matrix.tolist())}
    df = create_df(spark, vectors.items(), VECTOR_SCHEMA)
    result = nearest_neighbours(df.filter("vec_id % 50 = 0"), df, block_rows=block_rows)
    assert sorted(collect_rows(result)) == list(
        brute_force(vectors, range(-100, 2_400, 50))
    )


def test_block_grid_limits_shuffle_size_and_task_memory():
    def compute_grid(n_rows, dimension, cores):
        return block_grid(*[(n, n * dimension) for n in (n_rows // 50, n_rows)], cores)

    assert compute_grid(0, 64, cores=8) == (1, 1)
    assert compute_grid(5_000_000, 64, cores=8) == (1, 39)
    assert compute_grid(5_000_000, 64, cores=4_000) == (1, 50)
    assert (
        5_000_000 * 4_096 / compute_grid(5_000_000, 4_096, cores=8)[1] <= BLOCK_VALUES
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 2.0]),
        (2, [0.0, 2.0]),
        (2, [5.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [(3, [-3.0, 0.0]), (4, [1.0, 0.0, 0.0]), *enumerate(invalid_vectors, 10)]
    df = create_df(
        spark, [(*row, "x") for row in rows], f"{VECTOR_SCHEMA}, dimension string"
    )
    assert sorted(collect_rows(nearest_neighbours(df, df))) == [
        (1, 1, 2, 0),
        (1, 2, 3, -1),
        (2, 1, 1, 0),
        (2, 2, 3, 0),
        (3, 1, 2, 0),
        (3, 2, 1, -1),
    ]
    assert nearest_neighbours(df, df.limit(0)).collect() == []
    assert nearest_neighbours(df.limit(0), df).collect() == []


def test_query_has_full_recall(spark, sample_dir):
    vectors = read_column_by_key(sample_dir, "embeddings", "vec_id", "embedding")
    expected = brute_force(vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0])
    assert sorted(collect_rows(queries.nearest_embeddings(spark, sample_dir))) == list(
        expected
    )
