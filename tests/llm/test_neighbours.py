"""Test nearest neighbour search with one-bit quantisation against brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from salesmart.llm.neighbours import build_index, find_nearest_neighbours
from salesmart.llm.one_bit_codes import Quantiser
from tests.comparing import collect_tuples
from tests.llm.corpus import make_dataframe

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def random_vectors(count, dimension):
    """Generate random vectors with varying norms and a non-zero mean."""
    rng = np.random.default_rng(dimension)
    return (
        rng.standard_normal((count, dimension)) * rng.uniform(0.5, 2, (count, 1)) + 0.5
    )


@pytest.mark.parametrize(
    ("dimension", "block_rows"), [(64, 16_384), (64, 500), (21, 40)]
)
def test_recall_is_high_and_scores_are_exact(spark, dimension, block_rows):
    vectors = random_vectors(1500, dimension)
    vectors_df = make_dataframe(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    actual = collect_tuples(
        find_nearest_neighbours(
            build_index(vectors_df),
            vectors_df.filter("vec_id % 20 = 0"),
            10,
            block_rows=block_rows,
        )
    )

    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 1500, 20)
        for vec_id in np.argsort(-dot_products[query_id])[:10]
    }
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in range(0, 1500, 20) for rank in range(1, 11)
    ]
    assert len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.97 * len(expected)
    assert [row[3] for row in actual] == pytest.approx(
        [dot_products[row[0], row[2]] for row in actual], rel=1e-12
    )


def test_estimates_are_unbiased_and_bounds_prune_most_vectors():
    vectors = random_vectors(3000, 128)
    quantiser = Quantiser.around(vectors.mean(axis=0), seed=0)
    codes = quantiser.encode(vectors[50:])
    queries = vectors[:50]
    estimates, bounds = (
        quantiser.upper_bounds(queries, codes, quantiser.signs(codes), z)
        for z in (0, 1.9)
    )
    dot_products = queries @ vectors[50:].T
    assert codes.bits.shape == (2950, 128 // 8)
    assert (
        abs((estimates - dot_products).mean()) < 0.02 * (estimates - dot_products).std()
    )
    assert (dot_products <= bounds).mean() > 0.96
    assert (bounds >= np.sort(dot_products, axis=1)[:, [-10]]).mean() < 0.1


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [5.0, 5.0]),
        (10, [1.0, 2.0]),
        (10, [1.0, 2.0]),
        (12, [3.0]),
        (11, [1.0, 1.0]),
    ]
    vectors_df = make_dataframe(
        spark, rows, VECTOR_SCHEMA, clashing="rank score bits query_block"
    )
    assert collect_tuples(
        find_nearest_neighbours(build_index(vectors_df), vectors_df, 20)
    ) == [
        *[(10, 1, 11, 3.0), (10, 2, 12, 3.0)],
        *[(11, 1, 10, 3.0), (11, 2, 12, 3.0)],
        *[(12, 1, 10, 3.0), (12, 2, 11, 3.0)],
    ]


def test_handles_heavily_duplicated_vector(spark):
    vectors = random_vectors(900, 32)
    vectors[::3] = 5 * vectors[0]
    vectors_df = make_dataframe(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    result_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id = 6"), 4, block_rows=300
    )
    assert collect_tuples(result_df, "rank", "vec_id") == [
        (1, 0),
        (2, 3),
        (3, 9),
        (4, 12),
    ]


def test_handles_empty_index_or_queries(spark):
    empty_df = make_dataframe(spark, [], VECTOR_SCHEMA)
    single_row_df = make_dataframe(spark, [(1, [1.0])], VECTOR_SCHEMA)
    assert find_nearest_neighbours(build_index(empty_df), single_row_df, 3).isEmpty()
    index = build_index(single_row_df)
    assert (
        find_nearest_neighbours(index, empty_df, 3).isEmpty()
        and find_nearest_neighbours(index, single_row_df, 3).isEmpty()
    )
