"""Test the generic operators against plain Python, NumPy and pandas reference implementations."""

import itertools
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, lit

from tests.support import at, rows
from vulnscope.operators import (
    cover,
    graphs,
    keys,
    ordering,
    sets,
)

pytestmark = pytest.mark.usefixtures("many_tasks")


def make_sets_df(spark, item_sets):
    records = [(set_id, sorted(items)) for set_id, items in enumerate(item_sets)]
    return spark.createDataFrame(records, "set_id bigint, items array<bigint>")


def generate_overlapping_sets(count, seed):
    """Generate distinct sets, many of which are supersets or near-duplicates of an earlier one."""
    rng = random.Random(seed)
    item_sets = [frozenset(range(12)), frozenset(range(8, 13)), frozenset([40])]
    while len(item_sets) < count:
        candidate = rng.choice(item_sets) ^ frozenset(
            rng.sample(range(60), rng.choice([1, 1, 2, 6]))
        )
        if candidate and candidate not in item_sets:
            item_sets.append(candidate)
    return item_sets


def test_positions_are_consecutive_with_mixed_sort_directions(spark):
    values = [(n % 7 if n % 3 else None, f"row{n:03}") for n in range(300)]
    df = spark.createDataFrame(values, "level int, name string")
    numbered_df = ordering.with_position(df, [desc_nulls_last("level"), "name"])
    expected = sorted(values, key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
    assert rows(numbered_df) == [(i + 1, *row) for i, row in enumerate(expected)]


def test_top_k_is_unchanged_above_single_task_limit(spark, monkeypatch):
    df = spark.range(200).selectExpr("id * 37 % 200 AS value")
    expected = [(i + 1, 199 - i) for i in range(50)]
    assert rows(ordering.top_k(df, [desc("value")], 50)) == expected
    monkeypatch.setattr(ordering, "_SINGLE_TASK_ROWS", 10)
    assert rows(ordering.top_k(df, [desc("value")], 50)) == expected


@pytest.mark.parametrize("k", [2, 1200])
def test_top_k_per_group(spark, k):
    df = spark.range(4000).selectExpr("if(id < 3, 'small', NULL) AS team", "id")
    top_df = ordering.top_k_per_group(df, ["team"], ["id"], k)
    small_group_rows = [("small", n, n + 1) for n in range(min(k, 3))]
    assert rows(top_df) == small_group_rows + [(None, n + 3, n + 1) for n in range(k)]


@pytest.mark.parametrize(
    ("combine", "fold"), [(F.sum, sum), (F.min, min), (F.max, max)]
)
def test_running_aggregates_span_range_partitions_for_skewed_group(
    spark, combine, fold
):
    rng = random.Random(1)
    groups = ["hot"] * 4 + [None] * 3 + ["a", "b", "c"]
    values = [
        (rng.choice(groups), n, rng.choice([None, rng.randint(-99, 99)]))
        for n in range(400)
    ]
    df = spark.createDataFrame(values, "team string, step int, value bigint")
    running_df = ordering.with_running_aggregates(
        df, ["team"], ["step"], combine, total=col("value")
    )

    def compute_running_aggregate(team, step):
        window_values = [
            v for t, s, v in values if t == team and s <= step and v is not None
        ]
        return fold(window_values) if window_values else None

    expected = [
        (step, compute_running_aggregate(team, step)) for team, step, _ in values
    ]
    assert rows(running_df, "step", "total") == expected


@pytest.mark.parametrize("used", [[], [-5, 2**40], [-7, 2**63 - 1]])
def test_surrogate_ids_are_unused_unique_and_independent_of_row_order(spark, used):
    existing_ids_df = spark.createDataFrame(
        [(value,) for value in used], "row_id bigint"
    )
    names_df = spark.range(9000).selectExpr("string(id) AS name")
    assigned = rows(keys.assign_surrogate_ids(names_df, ["name"], existing_ids_df))
    assert len({row_id for row_id, _ in assigned} - set(used)) == 9000
    assert (
        rows(
            keys.assign_surrogate_ids(
                names_df.repartition(5), ["name"], existing_ids_df
            )
        )
        == assigned
    )


def test_connected_components_of_long_chains_and_star_graph(spark):
    nodes = random.Random(3).sample(range(-(2**40), 2**40), 1500)
    shuffled = nodes[:700]
    ascending = sorted(nodes[700:1000])
    spokes = nodes[1000:]
    edges = [*itertools.pairwise(shuffled), *itertools.pairwise(ascending), (5, 5)]
    edges += [(max(spokes), spoke) for spoke in spokes] * 2
    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert rows(components_df) == sorted(
        (node, min(component))
        for component in (shuffled, ascending, spokes)
        for node in sorted(component)[1:]
    )


def test_ancestor_chains(spark):
    forest = [(n, n + 1) for n in range(20)] + [(20, None), (50, None), (51, 18)]
    chains_df = graphs.ancestor_chains(
        spark.createDataFrame(forest, "node bigint, parent bigint")
    )
    expected = {n: list(range(20, n - 1, -1)) for n in range(21)} | {
        50: [50],
        51: [20, 19, 18, 51],
    }
    assert dict(rows(chains_df)) == expected


@pytest.mark.parametrize("sets_per_key", [0, 4, 999])
def test_contained_sets_match_brute_force(spark, monkeypatch, sets_per_key):
    monkeypatch.setattr(sets, "_SETS_PER_KEY", sets_per_key)
    # The last set saturates its signature, so every overlapping set becomes a candidate subset.
    item_sets = generate_overlapping_sets(200, seed=4) + [
        frozenset([40, 41]),
        frozenset(range(8, 3000)),
    ]
    contained_df = sets.find_contained_sets(
        make_sets_df(spark, item_sets), col("set_id") % 3 != 1
    )
    assert rows(contained_df) == [
        (a, b, len(item_sets[b]))
        for a, b in itertools.product(range(len(item_sets)), repeat=2)
        if b % 3 != 1 and item_sets[b] <= item_sets[a]
    ]


@pytest.mark.parametrize("largest", [False, True])
def test_subsets_are_found_across_tile_boundaries(spark, monkeypatch, largest):
    monkeypatch.setattr(sets, "_MAX_SHELF_ITEMS", 300)
    monkeypatch.setattr(sets, "_STRIP_ITEMS", 1500)
    monkeypatch.setattr(sets, "_BITMAP_SETS", 70)
    monkeypatch.setattr(sets, "_BITMAP_ITEMS", 40)
    rng = random.Random(8)
    item_sets = generate_overlapping_sets(200, seed=8) * 2
    since, until = (
        [rng.choice([None, *map(at, range(5))]) for _ in item_sets] for _ in range(2)
    )
    sets_df = spark.createDataFrame(
        list(zip(itertools.count(), map(sorted, item_sets), since, until)),
        "set_id bigint, items array<bigint>, since timestamp_ntz, until timestamp_ntz",
    )
    expected = []
    for a, items in enumerate(item_sets):
        subset_ids = [
            b for b, other in enumerate(item_sets) if b % 3 != 1 and other < items
        ]
        in_window_ids = [
            b
            for b in subset_ids
            if None in (since[b], until[a]) or since[b] <= until[a]
        ]
        in_window_ids.sort(key=lambda b: -len(item_sets[b]))
        expected += [
            (a, b, len(item_sets[b])) for b in in_window_ids[: 1 if largest else None]
        ]
    eligible = col("set_id") % 3 != 1
    time_cols = ("since", "until")
    contained_df = sets.find_contained_sets(
        sets_df, eligible, largest, proper=True, times=time_cols
    )
    assert rows(contained_df) == sorted(expected)


def test_largest_nested_subset_is_found_without_enumerating_all_pairs(
    spark, monkeypatch
):
    find_candidates = sets.containment_candidates
    candidate_dfs = []

    def record_candidates(*args):
        candidate_dfs.append(find_candidates(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(sets, "containment_candidates", record_candidates)
    sets_df = make_sets_df(spark, [range(size) for size in range(1, 301)])
    assert rows(sets.find_largest_subsets(sets_df, col("set_id") % 2 == 0)) == [
        (n, n - n % 2) for n in range(300)
    ]
    assert candidate_dfs[0].count() <= 2 * 300


def test_candidates_per_set_stay_bounded_as_set_count_grows_over_fixed_items(spark):
    rng = random.Random(4)
    # Each set has four layers, and the three items in a layer always co-occur.
    layer_sets = {frozenset(rng.sample(range(0, 600, 3), 4)) for _ in range(8000)}
    item_sets = [
        {start + n for start in layers for n in range(3)} for layers in layer_sets
    ]
    for count in 800, 8000:
        sets_df = make_sets_df(spark, item_sets[:count])
        assert sets.containment_candidates(sets_df, lit(True)).count() < 6 * count
    assert sets.lsh_candidate_pairs(sets_df, 0.8).count() < 6 * count


@pytest.mark.parametrize(
    ("threshold", "per_slice"), [(0.5, 999), (0.8, 999), (0.8, 60), (0.9, 60)]
)
def test_similarity_search_matches_every_set_with_a_neighbour(
    spark, monkeypatch, threshold, per_slice
):
    monkeypatch.setattr(sets, "_SLICE_SETS", per_slice)
    item_sets = generate_overlapping_sets(250, seed=5) + [
        frozenset(range(100, 135)),
        frozenset(range(100, 128)),
    ]

    def jaccard(a, b):
        return len(item_sets[a] & item_sets[b]) / len(item_sets[a] | item_sets[b])

    actual = rows(sets.find_similar_sets(make_sets_df(spark, item_sets), threshold))
    pairs = itertools.permutations(range(len(item_sets)), 2)
    ids_with_neighbour = {a for a, b in pairs if jaccard(a, b) >= threshold}
    assert [row[0] for row in actual] == sorted(ids_with_neighbour)
    assert all(
        threshold <= similarity == jaccard(a, b) < 1 for a, b, similarity in actual
    )
    assert ((250, 251, 0.8) in actual) == (threshold <= 0.8)


@pytest.mark.parametrize(("per_slice", "tile_sets"), [(999, 999), (20, 7)])
def test_neighbours_are_found_when_many_sets_share_a_base(
    spark, monkeypatch, per_slice, tile_sets
):
    monkeypatch.setattr(sets, "_SLICE_SETS", per_slice)
    monkeypatch.setattr(sets, "_TILE_SETS", tile_sets)
    # The base set is the only neighbour of each of its supersets.
    base = set(range(40))
    supersets = [base | set(range(100 * n, 100 * n + 10)) for n in range(1, 200)]
    unrelated = [set(range(100 * n, 100 * n + 30)) for n in range(200, 600)]
    actual = rows(
        sets.find_similar_sets(make_sets_df(spark, [base, *supersets, *unrelated]), 0.8)
    )
    assert actual == [(0, 1, 0.8)] + [(n, 0, 0.8) for n in range(1, 200)]


def test_lsh_candidates_are_independent_of_bucket_slicing(
    spark, monkeypatch, many_tasks
):
    sets_df = make_sets_df(spark, generate_overlapping_sets(250, seed=5))
    expected = rows(sets.lsh_candidate_pairs(sets_df, 0.5))
    monkeypatch.setattr(sets, "_SLICE_SETS", 3)
    assert expected and rows(sets.lsh_candidate_pairs(sets_df, 0.5)) == expected


def test_cooccurrence_counts_are_summed_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(sets, "_BLOCK_SETS", 16)
    monkeypatch.setattr(sets, "_BLOCK_ITEMS", 9)
    item_sets = generate_overlapping_sets(200, seed=6)
    expected = Counter(
        pair for items in item_sets for pair in itertools.combinations(sorted(items), 2)
    )
    actual = rows(sets.count_cooccurrences(make_sets_df(spark, item_sets)))
    assert {(a, b): count for a, b, count in actual} == expected


@pytest.mark.parametrize("steps", [4, 100])
def test_greedy_cover_matches_sequential_reference(spark, steps):
    rng = random.Random(7)
    names = [f"item{n}" for n in range(30)] + ["", "～", "\U0001f433"]
    weighted_sets = [
        (rng.sample(names, rng.randint(1, 3)), rng.randint(1, 2)) for _ in range(90)
    ]
    df = spark.createDataFrame(weighted_sets, "items array<string>, weight bigint")
    expected = []
    while weighted_sets and len(expected) < steps:
        gains = Counter(
            item for items, weight in weighted_sets for item in items * weight
        )
        expected.append(min(gains, key=lambda item: (-gains[item], item)))
        weighted_sets = [
            entry for entry in weighted_sets if expected[-1] not in entry[0]
        ]
    assert cover.greedy_cover(df.checkpoint(), steps) == expected
