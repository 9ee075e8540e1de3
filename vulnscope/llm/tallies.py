"""Compute corpus-wide aggregates per n-gram and return them to the documents that contain it.

One row per n-gram would shuffle several times the corpus size. Instead, documents are grouped into
blocks. Each block pre-aggregates its keys and sends them as packed requests to their hash buckets.
A bucket combines the values from all blocks and responds in request order, so responses need no
document id, position or key. Even a hot key shared by a third of all documents reaches its bucket
only once per block.

A large corpus has so many buckets that a block would have only one or two keys for each. Requests
are then routed through relays, each of which rebatches many blocks' keys for one group of buckets.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, octet_length, pmod, xxhash64

from vulnscope.llm.arrays import pack_bytes, unpack_bytes

BLOCK_BYTES = 2 * 1024 * 1024
REQUEST_SCHEMA = "block int, bucket int, tags binary, values binary"
_RESPONSE_SCHEMA = "block int, bucket int, values binary"

_BLOCKS_PER_BUCKET = 2
# A bucket gets at most one request per block, so this bounds its size regardless of key skew.
# Above the limit (about 8 TB of text), the block size grows instead, reaching 25 MB at 100 TB.
_MAX_BLOCKS = 4_000_000
# Per-document overhead used when sizing blocks, so that many short documents cannot overfill one.
_ROW_OVERHEAD_BYTES = 64

# Above this bucket count, per-row size and processing overhead outweigh a second shuffle of the keys.
_MAX_DIRECT_BUCKETS = 16_384
# In requests to a relay, each key's tag is followed by its bucket's index within the group.
_LANE_DTYPE = np.dtype(np.uint16)


@dataclass(frozen=True)
class DocumentBlocks:
    """Partitioned `rows` of `block`, `id` and binary `text`, with document and bucket counts."""

    rows: DataFrame
    documents: int
    buckets: int


def partition_into_blocks(
    docs: DataFrame, doc_id: Column, text: Column, block_bytes: int
) -> DocumentBlocks:
    """Partition documents into blocks of about `block_bytes`, hashing id and text to avoid skew."""
    rows = docs.select(
        doc_id.cast("bigint").alias("id"), text.cast("binary").alias("text")
    )
    n_docs, total_bytes = rows.agg(
        count("*"), F.sum(octet_length("text") + _ROW_OVERHEAD_BYTES)
    ).first()
    n_blocks = (total_bytes or 0) // block_bytes + 1
    block = pmod(xxhash64("id", "text"), lit(min(n_blocks, _MAX_BLOCKS))).cast("int")
    return DocumentBlocks(
        rows.withColumn("block", block), n_docs, n_blocks // _BLOCKS_PER_BUCKET + 1
    )


@dataclass(frozen=True)
class KeyAggregator:
    """Aggregates a 64-bit value per key across all blocks using `combine`, such as `np.add`.

    The upper 32 bits of a key determine its bucket. Within a bucket, which holds fewer than a million
    keys, it is identified by `tag_bytes` bytes of its tag. The per-key collision probability is
    therefore below 2 ** (20 - 8 * tag_bytes), regardless of corpus size.
    """

    combine: np.ufunc
    buckets: int
    tag_bytes: int

    def ask(
        self, block: int, keys: np.ndarray, tags: np.ndarray, values: np.ndarray
    ) -> pa.Table:
        """Build `REQUEST_SCHEMA` rows in a block's task. Keys must be distinct and ascending."""
        shift = np.uint64(32)
        fanout = self._buckets_per_relay()
        bucket_ids = (((keys >> shift) * np.uint64(self.buckets)) >> shift).astype(
            np.int32
        )
        tags = _as_byte_matrix(tags)[:, : self.tag_bytes]
        if fanout > 1:
            tags = np.hstack(
                [tags, _as_byte_matrix((bucket_ids % fanout).astype(_LANE_DTYPE))]
            )
        return _build_requests(block, bucket_ids // fanout, tags, values)

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return one row of `block`, `bucket` and aggregated `values` for each request row."""
        fanout = self._buckets_per_relay()
        if fanout == 1:
            return self._settled(requests_df)

        def sort_by_bucket(requests: pa.Table) -> tuple[np.ndarray, ...]:
            """Sort a relay's keys by bucket and return the sort indices, bucket ids and tags."""
            packed_tags = unpack_bytes(requests["tags"])[0].reshape(
                -1, self.tag_bytes + _LANE_DTYPE.itemsize
            )
            bucket_offsets = (
                packed_tags[:, self.tag_bytes :].copy().view(_LANE_DTYPE).ravel()
            )
            order = np.argsort(bucket_offsets, kind="stable")
            bucket_ids = requests["bucket"][0].as_py() * fanout + bucket_offsets[
                order
            ].astype(np.int32)
            return order, bucket_ids, packed_tags[order, : self.tag_bytes]

        def forward_requests(relay_key: tuple, requests: pa.Table) -> pa.Table:
            requests = requests.sort_by("block")
            order, bucket_ids, tags = sort_by_bucket(requests)
            values = unpack_bytes(requests["values"])[0].view(np.int64)
            return _build_requests(
                relay_key[0].as_py(), bucket_ids, tags, values[order]
            )

        def route_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            requests = requests.sort_by("block")
            totals = unpack_totals(responses)
            reordered_totals = np.empty_like(totals)
            reordered_totals[sort_by_bucket(requests)[0]] = totals
            return _build_responses(requests, reordered_totals)

        # A relay serves as many blocks as there are bucket groups, so it holds about one block's keys.
        relays = requests_df.withColumn(
            "relay", expr(f"block - block % {fanout} + bucket")
        )
        relays = relays.groupBy("relay")
        responses_df = self._settled(
            relays.applyInArrow(forward_requests, REQUEST_SCHEMA)
        )
        return relays.cogroup(responses_df.groupBy("block")).applyInArrow(
            route_responses, _RESPONSE_SCHEMA
        )

    def _buckets_per_relay(self) -> int:
        return math.isqrt(self.buckets) + 1 if self.buckets > _MAX_DIRECT_BUCKETS else 1

    def _settled(self, requests_df: DataFrame) -> DataFrame:
        def aggregate_bucket(requests: pa.Table) -> pa.Table:
            values = unpack_bytes(requests["values"])[0].view(np.int64)
            tags = np.zeros(len(values), np.uint64)
            packed_tags = unpack_bytes(requests["tags"])[0]
            _as_byte_matrix(tags)[:, : self.tag_bytes] = packed_tags.reshape(
                -1, self.tag_bytes
            )
            _, key_indices, totals = combine_by_key(tags, values, self.combine)
            return _build_responses(requests, totals[key_indices])

        return requests_df.groupBy("bucket").applyInArrow(
            aggregate_bucket, _RESPONSE_SCHEMA
        )


def unpack_totals(responses: pa.Table) -> np.ndarray:
    """Unpack the corpus-wide aggregate of each requested key, in key order. Runs in a block's task."""
    return unpack_bytes(responses.sort_by("bucket")["values"])[0].view(np.int64)


def combine_by_key(
    keys: np.ndarray, values: np.ndarray, combine: np.ufunc
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, each input key's index into them, and per-key aggregates."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    is_group_start = np.ones(len(keys), bool)
    is_group_start[1:] = sorted_keys[1:] != sorted_keys[:-1]
    key_indices = np.empty_like(order)
    key_indices[order] = np.cumsum(is_group_start) - 1
    return (
        sorted_keys[is_group_start],
        key_indices,
        combine.reduceat(values[order], np.flatnonzero(is_group_start)),
    )


def _build_requests(
    sender_id: int, bucket_ids: np.ndarray, tags: np.ndarray, values: np.ndarray
) -> pa.Table:
    """Pack `tags` and `values` into one request row per bucket. `bucket_ids` must be ascending."""
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    offsets = np.append(starts, len(bucket_ids))
    return pa.table(
        {
            "block": np.full(len(starts), sender_id, np.int32),
            "bucket": bucket_ids[starts],
            "tags": pack_bytes(tags, offsets),
            "values": pack_bytes(values.astype(np.int64), offsets),
        }
    )


def _build_responses(requests: pa.Table, totals: np.ndarray) -> pa.Table:
    offsets = unpack_bytes(requests["values"])[1] // totals.itemsize
    return requests.select(["block", "bucket"]).append_column(
        "values", pack_bytes(totals, offsets)
    )


def _as_byte_matrix(tags: np.ndarray) -> np.ndarray:
    return tags.view(np.uint8).reshape(-1, tags.itemsize)
