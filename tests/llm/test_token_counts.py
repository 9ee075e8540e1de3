"""Tests for token counts against the tokenizer libraries' output on unsplit text."""

import random
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql.functions import lit, unhex

from tests.llm.corpus import documents, generate_words, with_conflicting_columns
from tests.support import rows
from vulnscope.llm import queries, token_counts
from vulnscope.llm.arrays import balanced_slices
from vulnscope.llm.token_counts import count_tokens, resolve_tokenizer_path
from vulnscope.llm.token_ids import encode_tokens

TOKENIZER_FILES = [
    "piece_bpe_32k.model",
    "byte_bpe_50k.json",
    "word_bpe_49k.json",
    "byte_bpe_50k.tiktoken",
]
EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "▁",
    ".",
    ",",
    "'s",
    "12",
    "<s>",
    "<|endoftext|>",
]
EDGE_CASE_FRAGMENTS += [
    "中文",
    "。",
    "\U0001f433",
    "e\N{COMBINING ACUTE ACCENT}",
    "ﬁ",
    "\0",
    "İ",
    " " * 40,
]


def load_encoder(name):
    path = Path(resolve_tokenizer_path(name))
    return token_counts._ENCODERS[path.suffix](path.read_bytes())


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_splitting_preserves_token_counts_and_ids(spark, name):
    rng = random.Random(4)
    fragments = EDGE_CASE_FRAGMENTS + generate_words(0, 20)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(200)]
    texts += ["", " ", "a" * 500, " " * 500]
    docs_df = documents(spark, enumerate(texts)).coalesce(2)
    counts_df = count_tokens(
        docs_df, resolve_tokenizer_path(name), batch_bytes=300, piece_chars=3
    )
    assert rows(counts_df, "doc_id", "n_tokens") == list(
        enumerate(load_encoder(name).lengths(texts))
    )
    encoded_df = encode_tokens(
        docs_df, resolve_tokenizer_path(name), batch_bytes=300, piece_chars=3
    )
    token_ids = [
        np.frombuffer(token_ids, "<u2").tolist()
        for _, token_ids in rows(encoded_df, "doc_id", "token_ids")
    ]
    assert token_ids == load_encoder(name).ids(texts)


def test_token_id_overflow_raises_error(spark):
    encoded_df = encode_tokens(
        documents(spark, {1: "hello"}),
        resolve_tokenizer_path(TOKENIZER_FILES[0]),
        token_bytes=1,
    )
    with pytest.raises(Exception, match="do not fit in 1 bytes"):
        encoded_df.collect()


@pytest.mark.parametrize("separator", [" ", ""])
def test_encodes_long_text_in_small_batches(separator):
    encoder = load_encoder(TOKENIZER_FILES[0])
    text = separator.join(generate_words(1, 100_000))
    original_lengths = encoder.lengths
    batch_sizes = []
    (expected,) = original_lengths([text])

    def lengths_spy(texts):
        batch_sizes.append(len("".join(texts).encode()))
        return original_lengths(texts)

    encoder.lengths = lengths_spy
    assert list(encoder.count([text], batch_bytes=50_000, piece_chars=1000)) == [
        expected
    ]
    assert 40_000 < max(batch_sizes) < 70_000


def test_batches_are_balanced_by_size():
    sizes = [0, 9, 1, 1, 1, 1, 1, 1, 1, 1, 1, 0]
    assert [sum(sizes[batch_slice]) for batch_slice in balanced_slices(sizes, 10)] == [
        9,
        9,
    ]
    assert list(balanced_slices([0, 0], 10)) == [slice(0, 2)]
    assert list(balanced_slices([], 10)) == []


def test_handles_nulls_duplicates_invalid_utf8_extra_columns_and_empty_input(spark):
    path = resolve_tokenizer_path(TOKENIZER_FILES[0])
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "a b"), (1, "a b"), (None, None)])
    )
    counts_df = count_tokens(docs_df.withColumn("n_tokens", lit("old")), path)
    assert rows(counts_df, "doc_id", "n_tokens") == [(1, 2), (1, 2), (None, 0)]
    assert rows(counts_df.drop("n_tokens")) == rows(docs_df)
    invalid_utf8_df = spark.range(1).select(
        unhex(lit("61ff")).cast("string").alias("text")
    )
    assert count_tokens(invalid_utf8_df, path).select("n_tokens").first()[0] == 2
    assert count_tokens(documents(spark, []), path).isEmpty()
    with pytest.raises(ValueError):
        count_tokens(docs_df, "vocabulary.txt")


def test_matches_sentencepiece_on_sample_corpus(spark, sample_dir):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.TOKENIZER)
    )
    texts = rows(queries.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in texts
    ]
    assert rows(queries.token_counts(spark, sample_dir)) == [
        (*row, row[2] > 4096) for row in expected
    ]
