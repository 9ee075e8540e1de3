"""Tests for near-duplicate detection, checked against all-pairs weighted Jaccard similarity."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import documents, generate_words, with_conflicting_columns
from tests.support import rows
from vulnscope.llm import near_duplicates, queries, tallies
from vulnscope.llm.arrays import expand_ranges
from vulnscope.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from vulnscope.llm.prefixes import compute_prefix_keys
from vulnscope.llm.shingle_sets import build_weighted_sets
from vulnscope.llm.weighted_sampling import Banding, weighted_minhash_samples


def brute_force_near_duplicates(texts):
    counts, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        words = (text or "").lower().split()
        counts[doc_id] = Counter(
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
        )
        for shingle in counts[doc_id]:
            inverted_index[shingle].append(doc_id)
    idf = {
        shingle: 2 - math.log(len(ids), len(texts))
        for shingle, ids in inverted_index.items()
    }
    sets = {
        n: {s: (1 + math.log(c)) * idf[s] for s, c in counts[n].items()} for n in counts
    }
    totals = {n: sum(weights.values()) for n, weights in sets.items()}

    classes = {n: n for n in texts}
    posting_lists = set(map(tuple, inverted_index.values()))
    for a, b in {pair for ids in posting_lists for pair in combinations(ids, 2)}:
        overlap = sum(
            min(sets[a][s], sets[b][s]) for s in sets[a].keys() & sets[b].keys()
        )
        if classes[a] != classes[b] and overlap >= 0.8 * (
            totals[a] + totals[b] - overlap
        ):
            low, high = sorted((classes[a], classes[b]))
            classes = {
                n: low if label == high else label for n, label in classes.items()
            }
    return sorted(classes.items())


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.mark.parametrize("size", [3, 40, 700])
def test_minhash_collision_rate_matches_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    elements = rng.integers(2**64, size=size, dtype=np.uint64)
    weights_a, weights_b = rng.lognormal(0, 1, (2, size))
    signature_a = weighted_minhash_samples(elements, weights_a, 6000, seed=0)
    signature_b = weighted_minhash_samples(
        elements[:0:-1], weights_b[:0:-1], 6000, seed=0
    )
    weights_b[0] = 0
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert np.mean(signature_a == signature_b) == pytest.approx(similarity, abs=0.025)


@pytest.mark.parametrize(
    "tile_shingles", [1_000_000, 4000], ids=["one tile", "many tiles"]
)
def test_clusters_near_threshold_match_brute_force(spark, tile_shingles):
    rng = random.Random(13)
    originals = [generate_words(0, 90)] * 150 + [
        generate_words(n // 6, 60) for n in range(6, 240)
    ]
    ids = rng.sample(range(-(2**40), 2**40), len(originals))
    texts = {
        n: apply_random_edits(rng, words, rng.randrange(5))
        for n, words in zip(ids, originals)
    }
    chain_words = generate_words("chain", 400)
    texts |= {n: " ".join(chain_words[6 * n : 6 * n + 100]) for n in range(50)}
    classes_df = near_duplicate_classes(
        documents(spark, texts), block_bytes=20_000, tile_shingles=tile_shingles
    )
    expected = brute_force_near_duplicates(texts)
    assert rows(classes_df) == expected
    assert (49, 0) in expected and len({label for _, label in expected}) > 100


def test_detects_cluster_that_dominates_corpus(spark):
    words = generate_words(1, 300)
    texts = {n: " ".join([*words[:n], f"own{n}", *words[n + 1 :]]) for n in range(300)}
    classes_df = near_duplicate_classes(documents(spark, texts), tile_shingles=10_000)
    assert set(rows(classes_df, "class_id")) == {(0,)}


def test_set_in_large_component_is_compared_only_with_candidate_tiles(spark):
    members_df = spark.range(2000).selectExpr(
        "id", "id AS fingerprint", "0 AS size", "0 AS home"
    )
    key_expr = "key -> named_struct('key', key, 'leads', true)"
    chained_df = members_df.selectExpr(
        "id", "fingerprint", f"transform(array(id, id + 1), {key_expr}) keys"
    )
    edges_df = spark.range(1, 100).selectExpr("id AS a", "0L AS b")
    comparisons = near_duplicates._plan_cross_tile_comparisons(
        members_df, chained_df, edges_df, tile_shingles=2000
    )
    comparisons = set(rows(comparisons, "id", "tile", "other"))
    tile_by_id = {n: tile for n, tile, _ in comparisons}
    pairs = [pair for n in range(99, 1999) for pair in ((n, n + 1), (n + 1, n))]
    assert (
        comparisons == {(a, tile_by_id[a], tile_by_id[b]) for a, b in pairs}
        and len(set(tile_by_id.values())) > 90
    )


def generate_templated_texts(count):
    """Generate texts that wrap a long common template in two phrases shared with adjacent texts."""
    template = generate_words("template", 150)
    phrases = [generate_words(n, 14) for n in range(count + 1)]
    texts = {n: " ".join(phrases[n] + template + phrases[n + 1]) for n in range(count)}
    return texts | {-n: f"{texts[n]} and more" for n in range(10, count, 10)}


def test_templated_texts_match_brute_force_with_multi_stage_aggregation(
    spark, monkeypatch
):
    monkeypatch.setattr(tallies, "_MAX_DIRECT_BUCKETS", 2)
    texts = generate_templated_texts(150)
    classes_df = near_duplicate_classes(
        documents(spark, texts), block_bytes=9000, tile_shingles=4000
    )
    expected = brute_force_near_duplicates(texts)
    assert rows(classes_df) == expected and len({label for _, label in expected}) == 150


def test_comparisons_scale_linearly_on_templated_texts(spark, monkeypatch):
    recorded_starts = []

    def expand_ranges_spy(starts, sizes):
        recorded_starts.extend(starts)
        return expand_ranges(starts, sizes)

    def count_comparisons(num_texts):
        recorded_starts.clear()
        docs = documents(spark, generate_templated_texts(num_texts))
        sets_df = build_weighted_sets(
            docs, col("doc_id"), col("text"), 5, 0.8, Banding(), 10**6
        )
        sets_df = sets_df.checkpoint()
        with monkeypatch.context() as patch:
            patch.setattr(near_duplicates, "expand_ranges", expand_ranges_spy)
            near_duplicates._link_similar_sets_in_cell(
                sets_df.withColumn("tile", lit(0)).toArrow(), 0.8
            )
        members_df = sets_df.selectExpr("id", "fingerprint", "size", "0 AS home")
        empty_edges_df = members_df.selectExpr("id AS a", "id AS b").limit(0)
        comparisons_df = near_duplicates._plan_cross_tile_comparisons(
            members_df, compute_prefix_keys(sets_df, 0.8), empty_edges_df, 4000
        )
        return np.array([len(recorded_starts), comparisons_df.count()])

    small_counts = count_comparisons(400)
    large_counts = count_comparisons(800)
    assert all(large_counts < 2.3 * small_counts) and all(large_counts < 8 * 800)


def test_block_emits_few_shuffle_rows_at_terabyte_scale():
    keys = np.unique(
        np.random.default_rng(0).integers(2**64, size=300_000, dtype=np.uint64)
    )
    buckets_per_terabyte = 2**40 // tallies.BLOCK_BYTES // 2
    requests = tallies.KeyAggregator(np.add, buckets_per_terabyte, 5).ask(
        0, keys, keys, np.ones(len(keys))
    )
    assert len(requests) < 600


def test_handles_edge_case_rows_and_extra_columns(spark):
    long_doc_words = generate_words(2, 60_000)
    texts = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS "),
        (6, "two"),
    ]
    texts += [
        (7, " ".join(long_doc_words)),
        (8, " ".join(long_doc_words[900:])),
        (9, " ".join(long_doc_words[:30_000])),
    ]
    texts += [(10, "same row"), (10, "same row"), (None, "two")]
    docs = with_conflicting_columns(documents(spark, texts))
    classes = [label for _, label in rows(near_duplicate_classes(docs))]
    assert classes == [1, 1, 1, 4, 4, 6, 7, 7, 9, 10, 10, None]
    expected = [row for row in dict.fromkeys(rows(docs)) if row[0] not in (2, 3, 5, 8)]
    assert rows(drop_near_duplicates(docs)) == expected


def test_heavily_duplicated_row_is_compared_once(spark):
    text = " ".join(generate_words(3, 30))
    docs = documents(spark, [(1, text)] * 20_000 + [(2, f"{text} more")])
    assert rows(near_duplicate_classes(docs).groupBy("class_id").count()) == [
        (1, 20_001)
    ]


@pytest.mark.parametrize("texts", [{}, {5: "alone"}])
def test_handles_empty_and_single_row_input(spark, texts):
    assert rows(near_duplicate_classes(documents(spark, texts))) == [
        (n, n) for n in texts
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = dict(
        rows(queries.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    assert rows(
        queries.near_duplicates(spark, sample_dir)
    ) == brute_force_near_duplicates(texts)
