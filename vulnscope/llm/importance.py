"""Importance resampling of documents to match the word distribution of a target corpus.

Source and target are each modelled as a bag of hashed n-grams. A document's log importance weight
is the sum of its features' log ratios, and taking the top weights after adding Gumbel noise samples
without replacement (Xie et al., "Data Selection for Language Models via Importance Resampling",
2023). Logarithms are stored as fixed-point integers (thousandths), so results do not depend on
summation order.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    concat_ws,
    conv,
    desc,
    floor,
    lit,
    ln,
    sha2,
    when,
)

from vulnscope.llm.arrays import pack_bytes, unpack_bytes
from vulnscope.llm.checksums import crc32
from vulnscope.llm.expressions import text_or_empty
from vulnscope.llm.words import Words
from vulnscope.operators.ordering import with_position
from vulnscope.operators.placement import prepare_lookup_table
from vulnscope.session import materialize

_SCALE = 1000
_PART_BYTES = 1024 * 1024

# Word bytes, and a translation table that lowercases them and maps all other bytes to spaces.
_WORD_BYTES = rb"0-9A-Za-z\x80-\xff"
_REST_OF_WORD = re.compile(rb"[%b]*" % _WORD_BYTES)
_NORMALIZATION_TABLE = re.sub(rb"[^%b]" % _WORD_BYTES, b" ", bytes(range(256))).lower()


@dataclass(frozen=True)
class HashedNgrams:
    """Space-joined n-grams of 1 to `max_order` words, hashed into `buckets` with CRC-32.

    A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
    """

    max_order: int = 1
    buckets: int = 10_000

    def features(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield batches of same-order n-grams as (order, text indices, bucket indices).

        Each batch is dictionary-encoded so that only its distinct n-grams are hashed.
        """
        for first_text, words, n_overlap in self._parts(texts):
            ngrams = unigrams = pack_bytes(words.letters, words.letter_offsets)
            for order in range(1, self.max_order + 1):
                starts = np.flatnonzero(words.begins_run(order))
                if order > 1:
                    ngram_words = [
                        unigrams.take(starts + offset) for offset in range(order)
                    ]
                    ngrams = pc.binary_join_element_wise(*ngram_words, b" ")
                n_seen = max(n_overlap - order + 1, 0)
                encoded = ngrams[n_seen:].dictionary_encode()
                buckets = (
                    crc32(*unpack_bytes(encoded.dictionary)) % self.buckets
                ).astype(np.intp)
                text_indices = first_text + words.text_of[starts[n_seen:]]
                yield order, text_indices, buckets[encoded.indices.to_numpy()]

    def _parts(self, texts: pa.Array) -> Iterator[tuple[int, Words, int]]:
        """Yield chunks of about 1 MB as (first text index, words, number of overlapping words).

        A chunk may end mid-text at a word boundary. The next chunk then repeats enough trailing
        words to form the n-grams that span the boundary.
        """
        data, offsets = unpack_bytes(texts)
        start, overlap = 0, []
        while start < len(data):
            end = min(start + _PART_BYTES, len(data))
            first = offsets.searchsorted(start, "right") - 1
            last = offsets.searchsorted(end)
            end = _REST_OF_WORD.match(data.data, end, offsets[last]).end()
            normalized = data[start:end].tobytes().translate(_NORMALIZATION_TABLE)
            part = np.frombuffer(b" ".join([*overlap, normalized]), np.uint8)
            bounds = np.concatenate(
                [[0], offsets[first + 1 : last] - end + len(part), [len(part)]]
            )
            words = Words(pack_bytes(part, bounds))
            yield first, words, len(overlap)

            n_tail = (
                min(self.max_order - 1, words.counts[-1]) if end < offsets[last] else 0
            )
            start = end
            overlap = part[words.starts[-n_tail] :].tobytes().split() if n_tail else []


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 0,
    ngrams: HashedNgrams = HashedNgrams(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample `percent` of the documents with at least `min_words` words, rounded down.

    Returns one row per document: `doc_id`, `n_words`, `n_features`, `weight`, `score` (the weight
    plus noise derived from `seed` and the id) and a 1-based `rank`, which is null if the document
    is not sampled. Texts are scanned twice and never shuffled. Only the two bucket count tables are
    collected to the driver, and ranking uses a distributed sort.

    A null or empty text has no features and weight 0. Long texts are processed in 1 MB chunks
    without truncation. Ties are broken by ascending id. Rows with duplicate ids are separate
    documents with the same noise; a null id gets the same noise as an empty id and sorts last among
    ties. An empty `target` is treated as a uniform distribution, and empty `docs` returns no rows.
    Other columns are not read.
    """
    if not 0 <= percent <= 100:
        raise ValueError("The share to draw is between 0 and 100 percent")
    counts = (bucket_counts(df, ngrams, text_column) for df in (docs, target))
    texts = docs.select(col(id_column).alias("doc_id"), col(text_column).alias("text"))
    weighted = with_importance_weights(texts, bucket_log_ratios(*counts), ngrams).drop(
        "text"
    )
    scored = materialize(
        weighted.withColumn("score", col("weight") + _gumbel_noise(seed))
    )

    is_eligible = col("n_words") >= min_words
    sample_size = scored.where(is_eligible).count() * percent // 100
    sort_keys = [desc("score"), asc_nulls_last("doc_id"), "n_features"]
    rank = when(col("position") <= sample_size, col("position")).alias("rank")
    ranked = with_position(scored.where(is_eligible), sort_keys).select(
        *scored.columns, rank
    )
    return ranked.unionByName(scored.where(~is_eligible), allowMissingColumns=True)


def select_sampled_documents(
    docs: DataFrame, rankings: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Filter `docs` to the ids ranked by `importance_resample`, keeping all columns."""
    sampled_ids = prepare_lookup_table(
        rankings.where("rank IS NOT NULL").selectExpr("doc_id AS drawn_id")
    )
    return docs.join(
        sampled_ids, docs[id_column].eqNullSafe(sampled_ids["drawn_id"]), "left_semi"
    )


def kl_divergence(
    docs: DataFrame,
    target: DataFrame,
    ngrams: HashedNgrams = HashedNgrams(),
    text_column: str = "text",
) -> float:
    """Return the Kullback-Leibler divergence KL(target || docs) over the buckets, in nats.

    A good sample has a much lower divergence than a random sample of the same size. Counts use
    add-one smoothing, so an input with no features is treated as a uniform distribution.
    """
    smoothed_counts = (
        np.add(bucket_counts(df, ngrams, text_column), 1) for df in (docs, target)
    )
    source_probs, target_probs = (counts / counts.sum() for counts in smoothed_counts)
    return float(target_probs @ np.log(target_probs / source_probs))


def bucket_counts(
    docs: DataFrame, ngrams: HashedNgrams, text_column: str = "text"
) -> list[int]:
    """Count features per bucket across all texts. Each task emits one partial count per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ngrams.buckets, np.int64)
        for batch in batches:
            for *_, buckets in ngrams.features(batch["text"]):
                counts += np.bincount(buckets, minlength=ngrams.buckets)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "features": counts[nonempty_buckets]}
        )

    texts = docs.select(text_or_empty(text_column).cast("binary").alias("text"))
    partial_counts = texts.mapInArrow(count_partition, "bucket bigint, features bigint")
    totals = dict(partial_counts.groupBy("bucket").agg(F.sum("features")).collect())
    return [totals.get(bucket, 0) for bucket in range(ngrams.buckets)]


def bucket_log_ratios(source: list[int], target: list[int]) -> np.ndarray:
    """Return each bucket's target-to-source log probability ratio in thousandths, rounded down.

    Both distributions use add-one smoothing to avoid zero probabilities.
    """
    source_total, target_total = (
        float(sum(counts) + len(counts)) for counts in (source, target)
    )
    ratios = (
        (t + 1) * source_total / ((s + 1) * target_total)
        for s, t in zip(source, target)
    )
    return np.array([math.floor(_SCALE * math.log(ratio)) for ratio in ratios])


def with_importance_weights(
    docs: DataFrame,
    log_ratios: np.ndarray,
    ngrams: HashedNgrams,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace `n_words`, `n_features` and `weight` (the sum of the feature log ratios)."""
    names = ["n_words", "n_features", "weight"]

    @arrow_udf(", ".join(f"{name} bigint" for name in names))
    def compute_weights(texts: pa.Array) -> pa.Array:
        counts = np.zeros((ngrams.max_order, len(texts)), np.int64)
        weights = np.zeros(len(texts), np.int64)
        for order, text_indices, buckets in ngrams.features(texts):
            counts[order - 1] += np.bincount(text_indices, minlength=len(texts))
            weights += np.bincount(
                text_indices, log_ratios[buckets], len(texts)
            ).astype(np.int64)
        return pa.StructArray.from_arrays(
            [counts[0], counts.sum(axis=0), weights], names
        )

    stats = compute_weights(text_or_empty(text_column).cast("binary"))
    return docs.withColumns({name: stats[name] for name in names})


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from the seed and id alone, so task retries are deterministic."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(digest.substr(1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return floor(-_SCALE * ln(-ln(uniform)))
