"""Tests for importance resampling against zlib and a Python reference. All texts are synthetic."""

import hashlib
import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, generate_words, with_conflicting_columns
from tests.support import read_records, rows
from vulnscope.llm import importance, queries
from vulnscope.llm.arrays import lengths_to_offsets
from vulnscope.llm.checksums import crc32
from vulnscope.llm.importance import (
    HashedNgrams,
    kl_divergence,
    select_sampled_documents,
    importance_resample,
)


def reference_resample(
    docs, targets, seed=0, percent=10, min_words=20, max_order=1, size=10_000
):
    def split_words(text):
        lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)

    def hash_ngrams(text):
        words = split_words(text)
        orders = range(1, max_order + 1)
        ngrams = [words[i : i + n] for n in orders for i in range(len(words) - n + 1)]
        return [zlib.crc32(" ".join(ngram).encode()) % size for ngram in ngrams]

    source_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    source_total = source_counts.total() + size
    target_total = target_counts.total() + size
    scored = []
    for doc_id, text in docs:
        buckets = hash_ngrams(text)
        ratios = [
            (target_counts[b] + 1)
            * source_total
            / ((source_counts[b] + 1) * target_total)
            for b in buckets
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios)
        key = f"{seed}:{'' if doc_id is None else doc_id}".encode()
        uniform = (int(hashlib.sha256(key).hexdigest()[:8], 16) + 0.5) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        scored.append(
            [doc_id, len(split_words(text)), len(buckets), weight, score, None]
        )
    eligible = [row for row in scored if row[1] >= min_words]
    eligible.sort(key=lambda row: (-row[4], row[0] is None, row[0] or 0, row[2]))
    for rank, row in enumerate(eligible[: len(eligible) * percent // 100], 1):
        row[5] = rank
    return Counter(map(tuple, scored))


def test_crc32_matches_zlib_across_input_lengths():
    rng = random.Random(1)
    lengths = [*range(300), *range(70), 511, 512, 513, 4096, 3_000_001]
    strings = [rng.randbytes(n) for n in rng.sample(lengths, len(lengths))] + [
        bytes(200),
        bytes(3),
    ]
    data = np.frombuffer(b"".join(strings), np.uint8)
    offsets = lengths_to_offsets(list(map(len, strings)))
    assert crc32(data, offsets).tolist() == list(map(zlib.crc32, strings))
    assert crc32(data[:0], lengths_to_offsets([])).tolist() == []


@pytest.mark.parametrize("part_bytes", [1, 2, 7, 50, 10_000])
def test_features_are_independent_of_chunk_boundaries(monkeypatch, part_bytes):
    monkeypatch.setattr(importance, "_PART_BYTES", part_bytes)
    rng = random.Random(part_bytes)
    texts = [
        "".join(rng.choices("aBé  ,", k=rng.choice([0, 0, 1, 9, 200])))
        for _ in range(60)
    ]
    expected = Counter(
        (
            order,
            row,
            zlib.crc32(" ".join(words[start : start + order]).encode()) % 10_000,
        )
        for row, words in enumerate(
            re.findall("[abé]+", text.lower()) for text in texts
        )
        for order in range(1, 5)
        for start in range(len(words) - order + 1)
    )
    feature_groups = HashedNgrams(max_order=4).features(
        pa.array(["skipped", *texts], pa.binary())[1:]
    )
    assert (
        Counter((n, *pair) for n, *columns in feature_groups for pair in zip(*columns))
        == expected
    )


def test_peak_memory_does_not_grow_with_text_length():
    def measure_peak_bytes(num_words):
        texts = pa.array([b"word " * num_words])
        tracemalloc.start()
        try:
            assert (
                sum(len(buckets) for *_, buckets in HashedNgrams().features(texts))
                == num_words
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(10_000_000) < 1.2 * measure_peak_bytes(1_000_000)


def test_query_matches_reference_implementation(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_records(sample_dir, "documents")
    ]
    targets = [row["text"] for row in read_records(sample_dir, "benchmark")]
    expected = sorted(
        (row[0], *row[2:]) for row in reference_resample(docs, targets, seed=2024)
    )
    result_df = queries.importance_resampling(spark, sample_dir)
    assert result_df.dtypes == [
        (name, "bigint") for name in "doc_id n_features weight score rank".split()
    ]
    assert rows(result_df) == expected


def test_edge_cases_and_higher_order_ngrams_match_reference(spark, many_tasks):
    texts = [
        None,
        "",
        " .,\x00_`{",
        "ÉCOLE école A-b_C 4x4",
        "日本語" * 900,
        "x" * 2_500_000 + " y",
    ]
    docs = list(enumerate(texts + [" ".join(generate_words(n, n)) for n in range(40)]))
    docs += [docs[30]] * 3 + [(None, docs[40][1]), (31, "another text under a used id")]
    targets = [None, " ".join(generate_words(25, 25)), "école ÉCOLE"]
    result_df = importance_resample(
        with_conflicting_columns(documents(spark, docs)),
        documents(spark, enumerate(targets)),
        percent=50,
        min_words=3,
        ngrams=HashedNgrams(max_order=3, buckets=97),
    )
    assert Counter(rows(result_df)) == reference_resample(
        docs, targets, 0, 50, 3, max_order=3, size=97
    )


def test_samples_documents_similar_to_target(spark):
    def generate_topic_text(topic, seed):
        return " ".join(random.Random(seed).choices(generate_words(topic, 50), k=30))

    docs_df = documents(spark, {n: generate_topic_text(n % 5, n) for n in range(100)})
    target_df = documents(spark, {n: generate_topic_text(3, -n) for n in range(20)})
    sampled_df = select_sampled_documents(
        with_conflicting_columns(docs_df), importance_resample(docs_df, target_df)
    )
    assert [doc_id % 5 for doc_id, _ in rows(sampled_df, "doc_id", "text")] == [3] * 10
    ngrams = HashedNgrams(buckets=300)
    baseline_df = docs_df.where("doc_id < 10")
    assert (
        kl_divergence(sampled_df, target_df, ngrams)
        < kl_divergence(baseline_df, target_df, ngrams) / 2
    )


def test_kl_divergence_matches_hand_computed_value(spark):
    ngrams = HashedNgrams(buckets=2)
    empty_df = documents(spark, [])
    divergence = kl_divergence(documents(spark, {1: "a A", 2: None}), empty_df, ngrams)
    assert divergence == pytest.approx(
        math.log(0.5 / 0.75) / 2 + math.log(0.5 / 0.25) / 2
    )


def test_handles_empty_tables(spark):
    docs = [(1, "one two")]
    empty_df = documents(spark, [])
    assert importance_resample(empty_df, documents(spark, docs)).isEmpty()
    assert rows(importance_resample(documents(spark, docs), empty_df)) == [
        *reference_resample(docs, [])
    ]
    with pytest.raises(ValueError):
        importance_resample(empty_df, empty_df, percent=101)
