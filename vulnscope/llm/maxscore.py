"""Exact top-k inner product search with MaxScore.

Each query term has an upper bound on its score contribution. The lowest-bound terms, whose bounds
sum to less than the current k-th best score, are non-essential: a row matching only those cannot
enter the top k. Only the posting lists of essential terms are traversed. The remaining terms are
probed in descending bound order for rows that can still reach the top k (Turtle and Flood, "Query
Evaluation: Strategies and Optimizations", 1995). Weights are signed integers, so there is no
rounding error.
"""

import math
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, col, floor, forall, size, transform

from vulnscope.llm.arrays import unpack_lists
from vulnscope.llm.search_grid import (
    BLOCK_QUERIES,
    SHARD_VALUES,
    top_k_rows,
    is_finite,
    search_shards,
)

# If the product of two vectors' norms is below this limit, every partial score fits in 64 bits.
_MAX_NORM_PRODUCT = 0.999 * 2.0**63
# Number of rows fully scored per requested result to set the initial threshold.
_SEEDS_PER_RESULT = 16
# Postings of a term that occurs in every row of a shard are indexed directly, without row indices.
_ALL_ROWS = slice(None)


def quantize(
    vectors: DataFrame,
    scale: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Quantize dense vectors to `vec_id`, `terms` (dimensions) and `weights` (floor(`scale` * x)).

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    vector = col(vector_column)

    def quantize_component(x: Column) -> Column:
        return floor(x.cast("double") * scale)

    return vectors.where(is_finite(vector)).select(
        col(id_column).alias("vec_id"),
        transform(vector, lambda _, dimension: dimension).alias("terms"),
        transform(vector, quantize_component).alias("weights"),
    )


def top_inner_products(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    shard_values: int = SHARD_VALUES,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's top `k` rows by inner product: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs store sparse vectors as `vec_id` and equal-length integer arrays `terms` and
    `weights`. Weights of duplicate terms are summed. Ties are broken by ascending id. A row that
    shares no term with a query scores 0 and is still a candidate, so a query gets `k` results
    whenever that many rows exist.

    Vectors that contain nulls or have mismatched array lengths are dropped. Ids are deduplicated.
    If either input is empty, the result is empty. Other columns are not read. If the product of a
    query's norm and a candidate's norm is about 2^63 or more, the score could overflow, and the
    search fails with an error that reports both ids.
    """

    def search_shard(
        shard: pa.Table, block: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids, (index, norms) = shard["id"].to_numpy(), _build_inverted_index(shard)
        for query in block.select(["id", "terms", "values"]).to_pylist():
            allowed = (ids != query["id"]) | (not skip_own_id)
            _check_score_overflow(query, ids, norms * allowed)
            pairs = zip(query["terms"], query["values"])
            terms = [
                _QueryTerm(index[t], weight)
                for t, weight in pairs
                if weight and t in index
            ]
            yield _max_score_search(terms, allowed, k)

    return search_shards(
        _select_valid_vectors(rows),
        _select_valid_vectors(queries),
        search_shard,
        k,
        "int64",
        shard_values,
        block_queries,
    )


class _PostingList(NamedTuple):
    """A term's row indices in ascending order, their weights, and the min and max weight."""

    rows: np.ndarray | slice
    weights: np.ndarray
    least: int
    greatest: int


class _QueryTerm(NamedTuple):
    """A query term's posting list and its weight in the query."""

    postings: _PostingList
    weight: int

    def bound(self) -> int:
        """Return an upper bound on the term's score contribution. Rows without the term get 0."""
        return max(
            self.weight * self.postings.least, self.weight * self.postings.greatest, 0
        )

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Return the term's score contribution for each of the given rows."""
        posting_rows = self.postings.rows
        if isinstance(posting_rows, slice):
            return self.postings.weights.take(rows) * self.weight
        positions = np.minimum(posting_rows.searchsorted(rows), len(posting_rows) - 1)
        return (
            (posting_rows[positions] == rows)
            * self.postings.weights[positions]
            * self.weight
        )


def _max_score_search(
    terms: list[_QueryTerm], allowed: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` of a shard's `allowed` rows and their scores."""
    terms = sorted(terms, key=_QueryTerm.bound, reverse=True)
    # suffix_bounds[i] is an upper bound on the combined contribution of terms[i:].
    suffix_bounds = [*accumulate(map(_QueryTerm.bound, reversed(terms)), initial=0)][
        ::-1
    ]
    partial_scores = np.zeros(len(allowed), np.int64)
    matched = np.zeros(len(allowed), bool)

    # Traverse posting lists until the remaining terms are non-essential. Once the remaining bound
    # drops to half the total, fully score the top candidates to set the threshold.
    threshold, n_essential = None, 0
    while n_essential < len(terms) and (
        threshold is None or suffix_bounds[n_essential] >= threshold
    ):
        postings, weight = terms[n_essential]
        partial_scores[postings.rows] += postings.weights * weight
        matched[postings.rows] = True
        n_essential += 1
        if threshold is None and 2 * suffix_bounds[n_essential] <= suffix_bounds[0]:
            threshold = _kth_score_lower_bound(
                np.flatnonzero(matched & allowed),
                partial_scores,
                terms[n_essential:],
                k,
            )

    # Rows that match no query term remain candidates unless k rows are known to score above 0.
    rows = np.flatnonzero(allowed & matched if threshold and threshold > 0 else allowed)
    scores = partial_scores[rows]
    for term, remaining_bound in zip(terms[n_essential:], suffix_bounds[n_essential:]):
        competitive = np.flatnonzero(scores >= threshold - remaining_bound)
        rows = rows[competitive]
        scores = scores[competitive] + term.probe(rows)
    return top_k_rows(rows, scores, k)


def _kth_score_lower_bound(
    rows: np.ndarray,
    partial_scores: np.ndarray,
    remaining_terms: list[_QueryTerm],
    k: int,
) -> int | None:
    """Return a lower bound on the k-th best score, or None if there are fewer than `k` rows."""
    if len(rows) < k:
        return None
    seed_rows, scores = top_k_rows(rows, partial_scores[rows], k * _SEEDS_PER_RESULT)
    return int(
        np.sort(scores + sum(term.probe(seed_rows) for term in remaining_terms))[-k]
    )


def _check_score_overflow(query: dict, ids: np.ndarray, norms: np.ndarray) -> None:
    magnitudes = Counter()
    max_norm_row = norms.argmax()
    for term, weight in zip(query["terms"], query["values"]):
        magnitudes[term] += abs(weight)
    if math.hypot(*magnitudes.values()) * norms[max_norm_row] >= _MAX_NORM_PRODUCT:
        raise OverflowError(
            f"The score of query {query['id']} and vector {ids[max_norm_row]} could overflow 64 bits; "
            "use smaller weights"
        )


def _build_inverted_index(
    shard: pa.Table,
) -> tuple[dict[int, _PostingList], np.ndarray]:
    """Return each term's posting list and each row's norm, assuming no duplicate terms cancel."""
    terms, offsets = unpack_lists(shard["terms"])
    order = np.argsort(terms, kind="stable")
    terms = terms[order]
    rows = np.repeat(np.arange(shard.num_rows), np.diff(offsets))[order]
    is_first = np.ones(len(terms), bool)
    is_first[1:] = (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])
    values = unpack_lists(shard["values"])[0][order]
    group_starts = np.flatnonzero(is_first)
    weights = np.add.reduceat(values, group_starts)
    magnitudes = np.add.reduceat(np.abs(values.astype(np.float64)), group_starts)
    norms = np.sqrt(np.bincount(rows[is_first], magnitudes**2, shard.num_rows))
    unique_terms, term_starts = np.unique(terms[is_first], return_index=True)
    posting_rows = [
        _ALL_ROWS if len(term_rows) == shard.num_rows else term_rows
        for term_rows in np.split(rows[is_first], term_starts[1:])
    ]
    postings = zip(
        unique_terms.tolist(), posting_rows, np.split(weights, term_starts[1:])
    )
    index = {
        term: _PostingList(r, w, int(w.min()), int(w.max())) for term, r, w in postings
    }
    return index, norms


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    no_null_weights = forall("weights", lambda weight: weight.isNotNull())
    terms_aligned = size(array_compact("terms")) == size("weights")
    is_valid = terms_aligned & (size("terms") == size("weights")) & no_null_weights
    return vectors.where(is_valid).select(
        col("vec_id").cast("bigint").alias("id"),
        "terms",
        col("weights").cast("array<bigint>").alias("values"),
    )
