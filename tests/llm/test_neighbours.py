"""Tests for cross-polytope LSH nearest-neighbour search against brute force."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from footfall.llm.neighbours import (
    CrossPolytopeHasher,
    embedding_neighbours,
    hadamard_transform,
    nearest_neighbours,
)
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def compute_recall(results, ids, matrix, query_ids):
    """Return the recall@5 of ``results``, asserting that their scores and ordering are exact."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    row_by_id = {vec_id: row for row, vec_id in enumerate(ids)}
    hits = 0
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    for query_id in query_ids:
        cosines = unit_vectors @ unit_vectors[row_by_id[query_id]]
        neighbours = [
            (row_by_id[vec_id], score)
            for result_query_id, _, vec_id, score in results
            if result_query_id == query_id
        ]
        assert [score for _, score in neighbours] == pytest.approx(
            sorted((cosines[row] for row, _ in neighbours))[::-1], abs=1e-14
        )
        hits += len({row for row, _ in neighbours} & set(np.argsort(-cosines)[1:6]))
    return hits / (5 * len(query_ids))


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]]) / math.sqrt(2)
    np.testing.assert_allclose(
        hadamard_transform(np.eye(8)), np.kron(h2, np.kron(h2, h2))
    )


def test_multiprobe_order_is_stable_and_covers_all_buckets_across_polytopes():
    hasher = CrossPolytopeHasher.draw(dimensions=6, rows=100_000, tables=2, seed=1)
    points = np.random.default_rng(1).normal(size=(5, 8))
    all_probes = hasher.probe(points, hasher.buckets)
    assert hasher.axes == (8, 8, 1)
    assert (np.sort(all_probes.reshape(5, -1)) == np.arange(2 * hasher.buckets)).all()
    for num_probes in (1, 7):
        assert (hasher.probe(points, num_probes) == all_probes[:, :, :num_probes]).all()


def test_recall_holds_for_unsampled_queries_and_skewed_bucket(spark):
    matrix = np.random.default_rng(2).normal(size=(3_000, 48))
    matrix[:1_000] = matrix[0] + 0.05 * matrix[:1_000]
    vectors_df = make_vectors_df(spark, list(enumerate(matrix.tolist())))
    results = collect_sorted(
        nearest_neighbours(
            vectors_df,
            vectors_df.filter("vec_id % 10 = 0"),
            sample_queries=60,
            tile_size=64,
        )
    )
    assert compute_recall(results, range(3_000), matrix, range(0, 3_000, 10)) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (7, [3.0, 4.0]),
        (7, [3.0, 4.0]),
        (5, [6.0, 8.0]),
        (9, [1e300]),
        (8, [-1.0, 0.0]),
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 20)]
    )
    results = collect_sorted(
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 20"))
    )
    assert results == [(0, 1, 9, 1.0), (0, 2, 5, 0.6), (0, 3, 7, 0.6), (0, 4, 8, -1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_has_no_neighbours(spark, rows):
    assert (
        collect_sorted(
            nearest_neighbours(
                make_vectors_df(spark, rows), make_vectors_df(spark, rows)
            )
        )
        == []
    )


def test_sample_embeddings_recall(spark, samples):
    table = pq.read_table(samples / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    ids = table["vec_id"].to_pylist()
    matrix = np.array(table["embedding"].to_pylist())
    results = collect_sorted(embedding_neighbours(spark, str(samples / "sf0.1")))
    assert (
        compute_recall(
            results, ids, matrix, [vec_id for vec_id in ids if vec_id % 50 == 0]
        )
        >= 0.9
    )
