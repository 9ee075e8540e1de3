"""Tests for approximate nearest neighbour search, checked against brute force."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import rows
from vulnscope.llm import queries
from vulnscope.llm.hash_tables import LSHConfig, LSHIndex, generate_perturbations
from vulnscope.llm.multiprobe import Shards, compute_recall, nearest_neighbours


def make_vectors_df(spark, records):
    return spark.createDataFrame(
        list(records), "vec_id bigint, embedding array<double>"
    )


def generate_clustered_vectors(count):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(40, 24))[rng.integers(40, size=count)]
    points += 0.15 * rng.normal(size=points.shape)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def validate_and_compute_recall(results, matrix, k=20):
    """Validate neighbour scores and ranks for every 20th vector and return recall@k."""
    hits = []
    for query_id in range(0, len(matrix), 20):
        scores = matrix @ matrix[query_id]
        scores[query_id] = -np.inf
        _, ranks, ids, actual_scores = zip(
            *[row for row in results if row[0] == query_id]
        )
        assert ranks == tuple(range(1, k + 1)) and list(actual_scores) == sorted(
            actual_scores, reverse=True
        )
        assert actual_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        hits += [vec_id in ids for vec_id in np.argsort(-scores)[:k]]
    return np.mean(hits)


@pytest.mark.parametrize("spread", [0, 1], ids=["unit length", "lengths that vary"])
def test_recall_across_shards_and_blocks(spark, spread):
    matrix = generate_clustered_vectors(3000) * np.random.default_rng(9).lognormal(
        0, spread, (3000, 1)
    )
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    input_dfs = vectors_df, vectors_df.where("vec_id % 20 = 0")
    options = {"shard_values": 40_000, "block_queries": 80}
    approx_df, exact_df = (
        nearest_neighbours(*input_dfs, recall=recall, **options) for recall in (0.95, 1)
    )
    assert validate_and_compute_recall(rows(exact_df), matrix) == 1
    assert (
        0.93
        <= validate_and_compute_recall(rows(approx_df), matrix)
        == compute_recall(approx_df, exact_df)
    )


def test_candidate_set_is_small_on_clustered_data_and_grows_with_target_recall():
    matrix = generate_clustered_vectors(8000)
    index = LSHIndex(matrix, 20, LSHConfig())
    probes = index.tables.probes(matrix[0])
    selections = [
        index.tables.best_probes(probes, index.usual_radius, recall)
        for recall in (0.3, 0.99)
    ]
    low_mask, high_mask = (
        index.held_by(probes.keys[selection]) for selection in selections
    )
    assert (
        0 < low_mask.sum() < high_mask.sum() < 0.05 * len(matrix)
        and high_mask[low_mask].all()
    )


def test_queries_probe_few_shards_and_high_norm_vector_gets_own_shard(
    spark, monkeypatch
):
    matrix = generate_clustered_vectors(6000)
    calls = []
    original_cells = Shards.cells
    matrix[1] *= 3
    monkeypatch.setattr(
        Shards, "cells", lambda *args: calls.append(args[:2]) or original_cells(*args)
    )
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), shard_values=6400
    )
    assert validate_and_compute_recall(rows(neighbours_df), matrix) >= 0.93

    shard_by_id = dict(rows(calls[0][0].rows, "id", "shard"))
    shard_sizes = Counter(shard_by_id.values())
    assert (
        shard_sizes.pop(shard_by_id[1]) == 1
        and len(shard_sizes) == 30
        and max(shard_sizes.values()) < 250
    )
    assert sum(probes_df.count() for _, probes_df in calls) < 300 * len(shard_sizes) / 3


def test_search_handles_query_whose_squared_norm_underflows():
    matrix = generate_clustered_vectors(500)
    neighbour_ids, _ = LSHIndex(matrix, 5, LSHConfig()).search(
        matrix[0] * 1e-200, np.ones(500, bool), 1
    )
    assert neighbour_ids.tolist() == np.argsort(-matrix @ matrix[0])[:5].tolist()


def test_ranking_is_exact_for_differences_below_float32_precision():
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=48) + 1e-8 * rng.normal(size=(2000, 48))
    index = LSHIndex(matrix, 20, LSHConfig())
    neighbour_ids, _ = index.search(matrix[0], np.ones(len(matrix), bool), 0.95)
    assert neighbour_ids.tolist() == np.argsort(-matrix @ matrix[0])[:20].tolist()


def test_perturbations_start_with_query_bucket_then_nearest_boundaries():
    perturbations = generate_perturbations(3, 100).tolist()
    assert perturbations[:4] == [[0, 0, 0], [1, 0, 0], [0, 1, 0], [1, 1, 0]]
    assert len({*map(tuple, perturbations)}) == len(perturbations) == 27


def test_ties_among_many_duplicate_vectors_break_by_smallest_id(spark):
    matrix = generate_clustered_vectors(900)
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 3"), k=5, shard_values=10_000
    )
    assert rows(neighbours_df, "rank", "vec_id") == list(
        enumerate([0, 6, 9, 12, 15], 1)
    )


def test_handles_invalid_vectors_duplicates_and_fewer_than_k_rows(spark):
    valid_records = [
        (0, [1.0, 2.0]),
        (1, [-3.0]),
        (2, [0.0, 0.0, 7.0]),
        (3, [0.5, 0.25]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    records = valid_records * 2 + list(enumerate(invalid_vectors, 10)) + [(None, [5.0])]
    vectors_df = with_conflicting_columns(make_vectors_df(spark, records))
    assert rows(
        nearest_neighbours(vectors_df, vectors_df.where("vec_id NOT IN (1, 2, 3)"))
    ) == [
        (0, 1, 3, 1.0),
        (0, 2, 2, 0.0),
        (0, 3, 1, -3.0),
    ]
    single_df = vectors_df.where("vec_id = 1")
    assert rows(nearest_neighbours(single_df, single_df, skip_own_id=False)) == [
        (1, 1, 1, 9.0)
    ]
    for input_dfs in (
        (single_df, single_df),
        (vectors_df, single_df.limit(0)),
        (single_df.limit(0), vectors_df),
    ):
        assert nearest_neighbours(*input_dfs).isEmpty()


def test_recall_on_sample_embeddings(spark, large_dir):
    vectors = rows(
        queries.read_table(spark, large_dir, "embeddings"), "vec_id", "embedding"
    )
    results = rows(queries.approximate_neighbours(spark, large_dir))
    assert (
        validate_and_compute_recall(
            results, np.array([vector for _, vector in vectors])
        )
        >= 0.93
    )
