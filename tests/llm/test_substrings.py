"""Tests for substring deduplication against a brute-force reference that indexes every window."""

import math
import random
import re

import pytest

from tests.llm.corpus import (
    documents,
    generate_words,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows
from vulnscope.llm import queries, tallies
from vulnscope.llm.substrings import DifferenceCover, remove_repeated_passages


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def brute_force_deduplicate(texts, window):
    tokenized = [
        (math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in texts
    ]
    first_doc_ids = {}
    for doc_id, words in sorted(tokenized):
        removed = set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
                < doc_id
            ):
                removed.update(range(start, start + window))
        remaining_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        yield doc_id, remaining_words, len(words), len(removed), sorted(removed)


def assert_equals_brute_force(spark, texts, window=13, **options):
    docs_df = with_conflicting_columns(documents(spark, texts))
    actual = [
        (
            math.inf if row.doc_id is None else row.doc_id,
            split_words(row.text),
            row.n_words,
            row.n_removed,
            [position for start, end in row.removed for position in range(start, end)],
        )
        for row in remove_repeated_passages(docs_df, window, **options).collect()
    ]
    assert sorted(actual) == sorted(brute_force_deduplicate(texts, window))


def test_removes_full_windows_at_every_alignment_and_keeps_shorter_matches(spark):
    texts = []
    for case in range(98):
        passage = generate_words(f"passage {case}", 13 - case // 49)
        for doc_id, offset in (2 * case, case % 7), (2 * case + 1, case // 7 % 7):
            texts.append((doc_id, " ".join([f"x{doc_id}"] * offset + passage)))
    cleaned_df = remove_repeated_passages(documents(spark, texts), block_bytes=2000)
    assert rows(cleaned_df.where("n_removed > 0"), "doc_id", "n_removed") == [
        (doc_id, 13) for doc_id in range(1, 98, 2)
    ]


@pytest.mark.parametrize(
    ("window", "cover"),
    [
        (13, DifferenceCover()),
        (13, DifferenceCover(13, (0, 1, 3, 9))),
        (9, DifferenceCover(3, (1, 2))),
    ],
)
def test_matches_brute_force_on_two_word_vocabulary(spark, window, cover):
    rng = random.Random(5)
    separators = [" ", " ", "\n", "\t\v", "\r\f "]
    texts = [
        (
            doc_id,
            "".join(
                rng.choice("aé") + rng.choice(separators)
                for _ in range(rng.randrange(50))
            ),
        )
        for doc_id in rng.sample(range(-(2**62), 2**61), 120)
    ]
    texts = [(doc_id, text.rstrip() if doc_id % 2 else text) for doc_id, text in texts]
    assert_equals_brute_force(spark, texts, window, cover=cover, block_bytes=1500)


def test_preserves_formatting_around_removed_passage(spark):
    passage = " ".join(generate_words(1, 13))
    texts = {
        1: passage,
        2: f" Title\n\n{passage}\nEnd.\n",
        3: passage.upper(),
        4: passage,
    }
    assert rows(
        remove_repeated_passages(documents(spark, texts)), "doc_id", "text"
    ) == [
        (1, passage),
        (2, " Title\n\nEnd.\n"),
        (3, passage.upper()),
        (4, ""),
    ]


def test_handles_nulls_duplicate_ids_skew_and_long_text(spark):
    hot_passage, duplicate_text, long_text = (
        " ".join(generate_words(n, size)) for n, size in enumerate((20, 30, 200_000))
    )
    texts = [(n, f"{n} {hot_passage} {n}") for n in range(10, 600)]
    texts += [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, duplicate_text),
        (4, duplicate_text),
        (None, duplicate_text),
        (None, "no\xa0id"),
    ]
    texts += [
        (5, f"{long_text} {hot_passage}"),
        (6, long_text[-500:]),
        (7, "la " * 100),
    ]
    assert_equals_brute_force(spark, texts, block_bytes=50_000)


@pytest.mark.parametrize("texts", [[], [(1, None)], [(1, "too short")]])
def test_handles_input_without_full_window(spark, texts):
    assert_equals_brute_force(spark, texts)


def test_rejects_incomplete_or_oversized_difference_cover(spark):
    with pytest.raises(ValueError):
        DifferenceCover(7, (0, 1, 2))
    with pytest.raises(ValueError):
        remove_repeated_passages(documents(spark, []), window=6)


def test_matches_reference_sql_on_sample_corpus(spark, sample_dir):
    expected = run_sql(sample_dir, "documents", "substring_dedup")
    assert_same_rows(queries.substring_dedup(spark, sample_dir), expected)


def test_matches_brute_force_above_direct_bucket_limit(spark, monkeypatch):
    monkeypatch.setattr(tallies, "_MAX_DIRECT_BUCKETS", 2)
    texts = [
        (n, " ".join(generate_words(n, 20) + generate_words(f"shared {n % 9}", 15)))
        for n in range(90)
    ]
    assert_equals_brute_force(
        spark, [*texts, (90, ""), (None, texts[0][1])], block_bytes=1000
    )
