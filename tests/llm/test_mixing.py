"""Tests for source mixing, checked against hand-computed trees and an exact recursive allocator."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, col, lit, xxhash64

from tests.llm.corpus import with_conflicting_columns
from tests.support import rows
from vulnscope.llm import queries
from vulnscope.llm.mixing import MixtureLevel, allocate_leaf_budgets, mix_sources


def compute_leaf_budgets(spark, leaves, levels, budget, max_epochs):
    records = [(list(path), tokens) for path, tokens in leaves.items()]
    leaves_df = spark.createDataFrame(records, "path array<string>, tokens bigint")
    allocations = allocate_leaf_budgets(leaves_df, levels, budget, max_epochs).collect()
    return {tuple(leaf.path): leaf.budget for leaf in allocations}


def make_docs_df(spark, records):
    return spark.createDataFrame(records, "doc_id bigint, source string, n bigint")


def reference_allocate_budget(capacities, weights, budget, depth=0):
    """Recursively split a budget by weight, redistributing any excess over a child's capacity."""
    if depth == len(next(iter(capacities))):
        return dict.fromkeys(capacities, budget)
    children = defaultdict(dict)
    for path, capacity in capacities.items():
        children[path[depth]][path] = capacity
    limits, capped, shares = (
        {name: sum(subtree.values()) for name, subtree in children.items()},
        {},
        {},
    )
    while uncapped := set(limits) - set(capped):
        rate = Fraction(
            budget - sum(capped.values()), sum(weights[name] for name in uncapped)
        )
        shares = {name: rate * weights[name] for name in uncapped}
        if all(shares[name] <= limits[name] for name in uncapped):
            break
        capped |= {
            name: limits[name] for name in uncapped if shares[name] > limits[name]
        }
    shares |= capped
    allocations = (
        reference_allocate_budget(children[name], weights, shares[name], depth + 1)
        for name in shares
    )
    return {
        path: share for allocation in allocations for path, share in allocation.items()
    }


@pytest.mark.parametrize(
    ("budget", "expected"),
    [
        (40, [10, 10, 20]),
        (200, [10, 90, 100]),
        (600, [10, 190, 400]),
        (10**15, [10, 190, 1000]),
    ],
    ids=[
        "enough",
        "a sibling steps in",
        "an ancestor's sibling steps in",
        "all used up",
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_ancestors(
    spark, budget, expected
):
    leaves = {("books", "rare"): 5, ("books", "common"): 95, ("web", "crawl"): 500}
    budgets = compute_leaf_budgets(
        spark,
        leaves,
        [MixtureLevel("domain"), MixtureLevel("source")],
        budget,
        max_epochs=2,
    )
    assert budgets == dict(zip(leaves, expected))


def test_budgets_match_recursive_reference(spark):
    rng = random.Random(10)
    weights = {name: rng.randint(1, 9) for name in "abcde"}
    leaves = {
        tuple(rng.choices("abcde", k=3)): int(10 ** rng.uniform(1, 12))
        for _ in range(70)
    }
    budget = sum(leaves.values()) // 50
    budgets = compute_leaf_budgets(
        spark, leaves, [MixtureLevel("any", weights)] * 3, budget, max_epochs=1
    )
    expected = reference_allocate_budget(leaves, weights, budget)
    assert sum(budgets.values()) == budget
    assert all(
        abs(budgets[p] - expected[p]) < 3 and budgets[p] <= leaves[p] for p in leaves
    )


def test_path_weight_overrides_name_weight_and_zero_weight_excludes_leaf(spark):
    leaves = dict.fromkeys(
        [("a", "en"), ("a", None), ("b", "en"), ("b", None), ("c", "en")], 999
    )
    levels = [
        MixtureLevel("domain", {"c": 0}),
        MixtureLevel("lang", {"en": 3, ("b", "en"): 0.25}),
    ]
    assert compute_leaf_budgets(spark, leaves, levels, 200, 1) == dict(
        zip(leaves, [75, 25, 20, 80])
    )
    with pytest.raises(ValueError):
        MixtureLevel("lang", {"en": -1})


def test_each_leaf_samples_full_epochs_then_seeded_partial_epoch(spark, many_tasks):
    rng = random.Random(11)
    records = [
        (n, "small" if n % 10 == 0 else "hot", rng.randint(1, 50)) for n in range(2000)
    ]
    docs = make_docs_df(spark, records)

    def sample_mixture(df, budget, seed=0):
        mixed_df = mix_sources(
            df, [MixtureLevel("source")], col("n"), budget, max_epochs=4, seed=seed
        )
        return set(rows(mixed_df, "source", "epoch", "doc_id", "n"))

    sampled = sample_mixture(docs, 24_000)
    for name in "small", "hot":
        assert (
            12_000 <= sum(n for source, _, _, n in sampled if source == name) < 12_050
        )
    epoch_counts = Counter(row[:2] for row in sampled)
    assert epoch_counts.keys() == {("hot", 0), ("small", 0), ("small", 1), ("small", 2)}
    assert (
        epoch_counts["small", 0]
        == epoch_counts["small", 1]
        == 200
        > epoch_counts["small", 2]
    )
    assert sampled < sample_mixture(docs.repartition(7), 25_000)
    assert len(sampled ^ sample_mixture(docs, 24_000, seed=1)) > 300


def test_handles_nulls_duplicates_extra_columns_and_empty_input(spark):
    records = [(1, "a", 5)] * 2 + [
        (2, "a", None),
        (3, "a", -4),
        (None, None, 10),
        (4, "b", 0),
    ]
    docs = with_conflicting_columns(make_docs_df(spark, records))
    mixed_df = mix_sources(
        docs.withColumn("epoch", lit("old")), [MixtureLevel("source")], col("n")
    )
    assert mixed_df.columns == [*docs.columns, "epoch"]
    assert rows(mixed_df) == [
        (*row, 0) for row in rows(docs.where("NOT source <=> 'b'"))
    ]
    assert mix_sources(
        make_docs_df(spark, []), [MixtureLevel("source")], col("n")
    ).isEmpty()


def test_sample_corpus_mixture_matches_domain_weights(spark, large_dir):
    mixed_df = queries.source_mixture(spark, large_dir)
    tokens_by_domain = dict(rows(mixed_df.groupBy("domain").sum("n_tokens")))
    shares = {
        domain: count / sum(tokens_by_domain.values())
        for domain, count in tokens_by_domain.items()
    }
    assert shares == pytest.approx(queries.DOMAIN_WEIGHTS, abs=0.005)


def test_sampled_documents_match_sequential_reference(spark, many_tasks):
    rng = random.Random(11)
    records = [
        (n, "small" if n < 12 else "large", rng.randint(1, 99)) for n in range(300)
    ]
    records += [(300, "huge", 10**9), (301, "huge", 5)]
    docs, budget = make_docs_df(spark, records), 1000
    sort_keys = [
        xxhash64(xxhash64("doc_id"), lit(n).cast("bigint"), lit(7)) for n in range(3)
    ]
    sort_keys = dict(docs.select("doc_id", array(*sort_keys)).collect())

    expected, sampled_tokens = [], Counter()
    for epoch in range(3):
        for doc_id, source, size in sorted(
            records, key=lambda row: sort_keys[row[0]][epoch]
        ):
            if sampled_tokens[source] < budget:
                sampled_tokens[source] += size
                expected.append((doc_id, epoch))
    mixed_df = mix_sources(
        docs, [MixtureLevel("source")], col("n"), 3 * budget, max_epochs=3, seed=7
    )
    assert rows(mixed_df, "doc_id", "epoch") == sorted(expected)
    # A document far larger than its leaf's budget is sampled in full, exactly once.
    assert [row for row in expected if row[0] == 300] == [(300, 0)] and expected[-1][
        1
    ] > 0
