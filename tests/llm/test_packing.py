"""Tests for length bucketing and batch packing, with boundaries checked by exhaustive search."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import sentencepiece

from tests.llm.corpus import with_conflicting_columns
from tests.support import read_records, rows
from vulnscope.llm import queries
from vulnscope.llm.packing import (
    bucket_batches,
    optimal_bucket_boundaries,
    build_padded_batches,
)
from vulnscope.llm.token_counts import resolve_tokenizer_path


def make_lengths_df(spark, records):
    return spark.createDataFrame(list(records), "doc_id bigint, n_tokens bigint")


def padding(histogram, bounds):
    return sum(
        n * (min(b for b in bounds if b >= size) - size)
        for size, n in histogram.items()
    )


@pytest.mark.parametrize("buckets", [1, 2, 4, 11, 30])
def test_bucket_boundaries_minimize_padding(buckets):
    rng = random.Random(buckets)
    for _ in range(20):
        histogram = {
            size: 10 ** rng.randrange(11) for size in rng.sample(range(1, 300), 11)
        }
        *shorter_lengths, max_length = sorted(histogram)
        splits = [
            (*cut_points, max_length)
            for cut_points in combinations(shorter_lengths, min(buckets, 11) - 1)
        ]
        bounds = optimal_bucket_boundaries(histogram, buckets)
        assert tuple(bounds) in splits
        assert padding(histogram, bounds) == min(
            padding(histogram, split) for split in splits
        )


def test_packs_each_token_once_into_full_batches_within_budget(spark, many_tasks):
    rng = random.Random(12)
    lengths = {n: 17 if n % 3 == 0 else rng.randint(1, 150) for n in range(1500)} | {
        -1: 100_000
    }
    docs = make_lengths_df(spark, lengths.items())
    packed = bucket_batches(docs, max_length=64, buckets=5, batch_tokens=300).collect()

    tokens_by_doc = Counter()
    batches = defaultdict(list)
    for row in sorted(packed):
        assert row.token_start == tokens_by_doc[row.doc_id]
        assert 0 <= row.padding == row.bucket_length - row.n_tokens
        tokens_by_doc[row.doc_id] += row.n_tokens
        batches[row.batch_id, row.bucket_length].append(row.slot)
    assert tokens_by_doc == lengths

    histogram = Counter(row.n_tokens for row in packed)
    min_padding = padding(histogram, optimal_bucket_boundaries(histogram, 5))
    assert sum(row.padding for row in packed) == min_padding
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 300
        assert len(slots) == 300 // length or (batch_id + 1, length) not in batches

    assert rows(bucket_batches(docs.repartition(3), 64, 5, 300)) == sorted(packed)
    assert rows(bucket_batches(docs, 64, 5, 300, seed=1)) != sorted(packed)


def test_handles_nulls_duplicates_extra_columns_and_empty_input(spark):
    records = [(1, 5), (1, 5), (None, 3), (2, None), (3, 0), (4, -1)]
    packed_df = bucket_batches(
        with_conflicting_columns(make_lengths_df(spark, records)), buckets=1
    )
    assert rows(packed_df, "doc_id", "copy", "n_tokens", "padding", "batch_id") == [
        (1, 0, 5, 0, 0),
        (1, 1, 5, 0, 0),
        (None, 0, 3, 2, 0),
    ]
    assert rows(bucket_batches(make_lengths_df(spark, []))) == []
    with pytest.raises(ValueError):
        bucket_batches(make_lengths_df(spark, []), max_length=10, batch_tokens=9)


def test_padded_batches_preserve_all_tokens(spark):
    rng = random.Random(4)
    records = [
        (n, [rng.randrange(99) for _ in range(rng.randrange(40))]) for n in range(80)
    ]
    records += [(5, [7, 8])] * 40 + [(None, [1, None]), (None, [None, 1]), (6, None)]
    records += [(-1, list(range(5000)))]
    docs = spark.createDataFrame(records, "doc_id bigint, token_ids array<int>")
    options = {"pad_id": -9, "max_length": 16, "buckets": 3, "batch_tokens": 64}

    chunk_counts = Counter()
    for batch in build_padded_batches(
        with_conflicting_columns(docs), **options
    ).collect():
        assert len(batch.input_ids) * batch.bucket_length <= 64
        for tokens, length, doc_id, start in zip(*batch[2:], strict=True):
            assert tokens[length:] == [-9] * (batch.bucket_length - length)
            chunk_counts[doc_id, start, tuple(tokens[:length])] += 1
    assert chunk_counts == Counter(
        (doc_id, start, tuple(tokens[start : start + 16]))
        for doc_id, tokens in records
        for start in range(0, len(tokens or []), 16)
    )
    assert build_padded_batches(docs.limit(0)).isEmpty()


def test_sample_corpus_round_trips_through_batches(spark, sample_dir):
    chunks, num_pad_tokens = [], 0
    for batch in queries.length_buckets(spark, sample_dir).toArrow().to_pylist():
        assert len(batch["input_ids"]) * batch["bucket_length"] <= 65_536
        for ids, length, doc_id, start in zip(*list(batch.values())[2:], strict=True):
            assert ids[length:] == [queries.PAD_ID] * (batch["bucket_length"] - length)
            chunks.append((doc_id, start, ids[:length]))
            num_pad_tokens += len(ids) - length

    reconstructed = defaultdict(list)
    for doc_id, start, ids in sorted(chunks):
        assert start == len(reconstructed[doc_id])
        reconstructed[doc_id] += ids
    tokenizer = sentencepiece.SentencePieceProcessor(
        resolve_tokenizer_path(queries.TOKENIZER)
    )
    docs = read_records(sample_dir, "documents")
    assert reconstructed == {
        doc["doc_id"]: tokenizer.encode(doc["text"], add_eos=True) for doc in docs
    }
    assert num_pad_tokens < 0.12 * sum(map(len, reconstructed.values()))
