"""Represent documents as sets of word shingles with TF-IDF weights."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame

from vulnscope.llm.arrays import expand_ranges, lengths_to_offsets
from vulnscope.llm.tallies import (
    REQUEST_SCHEMA,
    KeyAggregator,
    partition_into_blocks,
    unpack_totals,
)
from vulnscope.llm.weighted_sampling import Banding
from vulnscope.llm.words import Words, ngram_hashes

_SET_COLUMN_TYPES = {
    "id": ("bigint", pa.int64()),
    "fingerprint": ("binary", pa.binary()),
    "bands": ("array<bigint>", pa.list_(pa.int64())),
    "size": ("int", pa.int32()),
    "total": ("double", pa.float64()),
    "shingles": ("binary", pa.binary()),
    "weights": ("binary", pa.binary()),
}

# Prevents floating-point error from rejecting a similarity that is exactly at the threshold.
ROUNDING_TOLERANCE = 1e-9


def tf_idf(term_freqs: np.ndarray, doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
    """Compute shingle weights as (1 + ln tf) * (1 + ln(N / df) / ln N), where N is `n_docs`.

    The IDF factor ranges from 1 for a shingle in every document to 2 for one in a single document.
    Without that floor, the text shared by a large cluster of near duplicates would have so little
    weight relative to each copy's edits that the cluster could never be detected.
    """
    idf = np.log(n_docs / np.minimum(doc_freqs, n_docs)) / np.log(max(n_docs, 2))
    return ((1 + np.log(term_freqs)) * (1 + idf)).astype(np.float32)


def build_weighted_sets(
    docs: DataFrame,
    doc_id: Column,
    text: Column,
    shingle_words: int,
    threshold: float,
    banding: Banding,
    block_bytes: int,
) -> DataFrame:
    """Build a weighted set for each document whose similarity to another could reach `threshold`.

    Document frequencies are computed over the whole corpus. A shingle unique to one document cannot
    be in any intersection, so documents with too much weight in unique shingles cannot be near
    duplicates and are pruned. Each output row has the `id`, the full set's `fingerprint`, `bands`
    and `total` weight, and the shared subset's `size`, packed 64-bit `shingles` and 32-bit `weights`,
    sorted by ascending document frequency, then hash. Duplicate rows produce a single set.
    """
    blocks = partition_into_blocks(docs, doc_id, text, block_bytes)
    n_docs = blocks.documents
    doc_freq_aggregator = KeyAggregator(np.add, blocks.buckets, tag_bytes=5)

    def count_doc_freqs(key: tuple, rows: pa.Table) -> pa.Table:
        shingles, _, _ = _count_shingles(rows["text"], shingle_words)
        distinct_shingles, doc_freqs = np.unique(shingles, return_counts=True)
        return doc_freq_aggregator.ask(
            key[0].as_py(), distinct_shingles, distinct_shingles, doc_freqs
        )

    def build_block_sets(rows: pa.Table, responses: pa.Table) -> pa.Table:
        shingles, term_freqs, offsets = _count_shingles(rows["text"], shingle_words)
        doc_freqs = unpack_totals(responses)[
            np.unique(shingles, return_inverse=True)[1]
        ]
        weights = tf_idf(term_freqs, doc_freqs, n_docs)
        is_shared = doc_freqs > 1
        totals, shared_totals = (
            np.add.reduceat(values, offsets[:-1], dtype=np.float64)
            for values in (weights, weights * is_shared)
        )
        ids = rows["id"].to_numpy()
        row_slices = [slice(*bounds) for bounds in pairwise(offsets)]

        sets, band_cache = {}, {}
        for row in np.flatnonzero(
            shared_totals >= (threshold - ROUNDING_TOLERANCE) * totals
        ):
            row_shingles, row_weights, row_doc_freqs = (
                array[row_slices[row]] for array in (shingles, weights, doc_freqs)
            )
            shared_indices = np.argsort(row_doc_freqs, kind="stable")[
                np.count_nonzero(row_doc_freqs <= 1) :
            ]
            fingerprint = xxhash.xxh3_128_digest(
                row_shingles.tobytes() + term_freqs[row_slices[row]].tobytes()
            )
            if fingerprint not in band_cache:
                band_cache[fingerprint] = banding.keys(row_shingles, row_weights)
            metadata = (
                ids[row],
                fingerprint,
                band_cache[fingerprint],
                len(shared_indices),
                totals[row],
            )
            payload = (
                row_shingles[shared_indices].tobytes(),
                row_weights[shared_indices].tobytes(),
            )
            sets[ids[row], fingerprint] = dict(
                zip(_SET_COLUMN_TYPES, metadata + payload)
            )
        types = {
            name: arrow_type for name, (_, arrow_type) in _SET_COLUMN_TYPES.items()
        }
        return pa.Table.from_pylist(list(sets.values()), pa.schema(types))

    # Both passes reuse the same shuffle of the documents.
    docs_by_block = blocks.rows.groupBy("block")
    responses = doc_freq_aggregator.answer(
        docs_by_block.applyInArrow(count_doc_freqs, REQUEST_SCHEMA)
    )
    schema = ", ".join(
        f"{name} {spark_type}" for name, (spark_type, _) in _SET_COLUMN_TYPES.items()
    )
    return docs_by_block.cogroup(responses.groupBy("block")).applyInArrow(
        build_block_sets, schema
    )


def _count_shingles(texts: pa.ChunkedArray, length: int) -> tuple[np.ndarray, ...]:
    """Return each text's distinct shingles in ascending order, with their term frequencies.

    The last array holds per-text offsets. A text with too few words is padded to form one shingle.
    """
    words = Words(texts)
    counts = np.maximum(words.counts, length)
    hashes = np.insert(
        words.hashes()[0], np.repeat(words.offsets[1:], counts - words.counts), 0
    )
    starts = expand_ranges(lengths_to_offsets(counts)[:-1], counts - length + 1)
    shingles = ngram_hashes(hashes, starts, length)
    offsets = lengths_to_offsets(counts - length + 1)

    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_boundary = np.ones(len(shingles) + 1, bool)
    is_boundary[1:-1] = shingles[1:] != shingles[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return (
        shingles[boundaries[:-1]],
        np.diff(boundaries),
        np.searchsorted(boundaries, offsets),
    )
