"""Tests for exact top-k search against brute-force pairwise scoring."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import run_sql, with_conflicting_columns
from tests.support import assert_same_rows, rows
from vulnscope.llm import maxscore, queries
from vulnscope.llm.maxscore import quantize, top_inner_products


def make_sparse_vectors_df(spark, vectors):
    records = [
        (vec_id, [t for t, _ in pairs], [w for _, w in pairs])
        for vec_id, pairs in vectors.items()
    ]
    schema = "vec_id bigint, terms array<bigint>, weights array<bigint>"
    return spark.createDataFrame(records, schema)


def brute_force_top_k(vectors, query_ids, k):
    term_weights = {vec_id: Counter() for vec_id in vectors}
    for vec_id, pairs in vectors.items():
        for term, weight in pairs:
            term_weights[vec_id][term] += weight
    for query_id in sorted(query_ids):
        scores = {
            vec_id: sum(
                w * term_weights[vec_id][t] for t, w in term_weights[query_id].items()
            )
            for vec_id in vectors
        }
        top_ids = sorted(
            set(vectors) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


@pytest.mark.parametrize(
    ("terms", "length", "weights"),
    [
        (8, 30, range(-900, 900)),
        (300, 5, range(1, 50)),
        (200, 3, range(-3, 2)),
        (3, 3, range(-1, 2)),
    ],
    ids=["dense", "sparse", "mostly zero scores", "many ties"],
)
def test_search_matches_brute_force_across_shards_and_blocks(
    spark, terms, length, weights
):
    rng = random.Random(7)
    vectors = {
        vec_id: [
            (rng.randrange(terms), rng.choice(weights))
            for _ in range(rng.randrange(length + 1))
        ]
        for vec_id in range(-200, 400)
    }
    vectors_df = make_sparse_vectors_df(spark, vectors)
    result_df = top_inner_products(
        vectors_df, vectors_df.where("vec_id % 10 = 0"), 5, True, 3000, 25
    )
    assert rows(result_df) == list(brute_force_top_k(vectors, range(-200, 400, 10), 5))


def test_search_handles_mixed_dense_and_sparse_terms(spark):
    rng = random.Random(3)
    vectors = {
        vec_id: [
            (term, rng.randint(-99, 99))
            for term in [0, 1, 2, 3, *rng.sample(range(3, 40), 3)]
        ]
        for vec_id in range(500)
    }
    vectors_df = make_sparse_vectors_df(spark, vectors)
    result_df = top_inner_products(
        vectors_df, vectors_df.where("vec_id % 10 = 0"), 5, shard_values=3000
    )
    assert rows(result_df) == list(brute_force_top_k(vectors, range(0, 500, 10), 5))


def test_low_weight_common_term_is_probed_not_traversed(monkeypatch):
    common_postings = maxscore._PostingList(
        np.arange(10_000), np.ones(10_000, np.int64), 1, 1
    )
    rare_postings = maxscore._PostingList(
        np.arange(0, 10_000, 500), np.arange(20) * 10, 0, 190
    )
    probe_sizes = []
    original_probe = maxscore._QueryTerm.probe
    monkeypatch.setattr(
        maxscore._QueryTerm,
        "probe",
        lambda t, r: probe_sizes.append(len(r)) or original_probe(t, r),
    )
    terms = [
        maxscore._QueryTerm(common_postings, 1),
        maxscore._QueryTerm(rare_postings, 1),
    ]
    top_rows, scores = maxscore._max_score_search(terms, np.ones(10_000, bool), 2)
    assert (list(top_rows), list(scores), probe_sizes) == (
        [9500, 9000],
        [191, 181],
        [20, 2],
    )


def test_handles_edge_case_vectors_duplicates_and_fewer_than_k_rows(spark):
    valid_records = [
        (0, [1.0, -0.0001]),
        (1, [0.0, 0.0]),
        (2, []),
        (3, [-0.5, 1.0, 9.0]),
        (4, [2.0]),
    ]
    invalid_embeddings = [None, [None, 1.0], [math.nan], [math.inf], [-math.inf]]
    records = (
        valid_records * 2 + list(enumerate(invalid_embeddings, 10)) + [(None, [5.0])]
    )
    embeddings_df = spark.createDataFrame(
        records, "vec_id bigint, embedding array<float>"
    )
    vectors_df = with_conflicting_columns(
        quantize(with_conflicting_columns(embeddings_df))
    )
    assert rows(
        top_inner_products(vectors_df, vectors_df.where("vec_id NOT IN (1, 2, 3, 4)"))
    ) == [
        (0, 1, 4, 2048 * 1024),
        (0, 2, 1, 0),
        (0, 3, 2, 0),
        (0, 4, 3, -512 * 1024 - 1024),
    ]
    single_vector_df = vectors_df.where("vec_id = 2")
    assert rows(
        top_inner_products(single_vector_df, single_vector_df, skip_own_id=False)
    ) == [(2, 1, 2, 0)]
    for input_dfs in (
        (single_vector_df, single_vector_df),
        (vectors_df, single_vector_df.limit(0)),
        (single_vector_df.limit(0), vectors_df),
    ):
        assert top_inner_products(*input_dfs).isEmpty()


def test_large_norm_vector_works_as_candidate_and_query(spark):
    rng = random.Random(5)
    vectors = {
        vec_id: [(term, rng.randint(-999, 999)) for term in range(6)]
        for vec_id in range(1, 60)
    }
    vectors[0] = [(0, 2**40), (1, -(2**41)), (2, 2**39), (3, 2**38), (4, 7)]
    vectors_df = make_sparse_vectors_df(spark, vectors)
    assert rows(top_inner_products(vectors_df, vectors_df, 3)) == list(
        brute_force_top_k(vectors, vectors, 3)
    )


@pytest.mark.parametrize("component", [3e38, -3e38, 1e13])
def test_raises_on_potential_score_overflow(spark, component):
    records = [(0, [1.0]), (1, [component])]
    vectors_df = quantize(
        spark.createDataFrame(records, "vec_id bigint, embedding array<float>")
    )
    for query_id, vec_id in (0, 1), (1, 0):
        with pytest.raises(
            PythonException,
            match=f"query {query_id} and vector {vec_id} could overflow",
        ):
            rows(
                top_inner_products(vectors_df, vectors_df.where(f"vec_id = {query_id}"))
            )


def test_overflow_check_sums_duplicate_terms(spark):
    vectors_df = make_sparse_vectors_df(
        spark, {vec_id: [(0, 2**30)] * 3 for vec_id in (0, 1)}
    )
    with pytest.raises(PythonException, match="could overflow"):
        rows(top_inner_products(vectors_df, vectors_df))


def test_excludes_vector_with_null_weight(spark):
    vectors_df = make_sparse_vectors_df(
        spark, {0: [(0, 2)], 1: [(0, 3)], 2: [(0, 9), (1, None)]}
    )
    assert rows(top_inner_products(vectors_df, vectors_df)) == [
        (0, 1, 1, 6),
        (1, 1, 0, 6),
    ]


def test_exact_top_k_matches_sql_on_sample_embeddings(spark, large_dir):
    expected = run_sql(large_dir, "embeddings", "exact_top_k")
    assert_same_rows(queries.exact_top_k(spark, large_dir), expected)
