"""Exact prefix filtering to prune candidate pairs in a weighted set similarity join.

All sets sort their shingles in the same global order, rarest first. The overlap of two sets is at
most the suffix weight of either one from their first common shingle, so similar sets must share a
shingle in both prefixes, with a shorter prefix for the lighter set (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008). Boilerplate shingles sort last, so they
generate no candidate pairs.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vulnscope.llm.arrays import balanced_slices, expand_ranges, unpack_bytes
from vulnscope.llm.shingle_sets import ROUNDING_TOLERANCE

_BATCH_SHINGLES = 250_000

# Upper bound on the rounding error of a cumulative sum over one task's weights.
_SUM_TOLERANCE = 1e-3


def min_overlap_fraction(threshold: float) -> float:
    """Return the overlap needed to reach `threshold`, as a fraction of the sum of both totals."""
    return (threshold - ROUNDING_TOLERANCE) / (1 + threshold)


class WeightedPrefixes:
    """Prefix index over a table of sets from `build_weighted_sets`.

    `keys` holds each set's prefix: the shingles that could be the first it shares with a similar
    set. For each key, `owner` is the row index of its set, `room` is the maximum total weight of a
    similar set, and `leads` indicates whether that set could weigh at least as much as the owner.
    """

    def __init__(self, sets: pa.Table | pa.RecordBatch, threshold: float):
        packed, offsets = unpack_bytes(sets["weights"])
        self.weights = packed.view(np.float32).astype(np.float64)
        self.offsets = offsets // 4
        self.shingles = unpack_bytes(sets["shingles"])[0].view(np.uint64)
        self.totals = sets["total"].to_numpy()

        set_ids = np.repeat(np.arange(len(sets)), np.diff(self.offsets))
        cum_weights = np.append(0, np.cumsum(self.weights))
        suffix_weights = (
            cum_weights[self.offsets[1:]][set_ids] - cum_weights[:-1] + _SUM_TOLERANCE
        )
        prefix_idx = np.flatnonzero(
            suffix_weights >= (threshold - ROUNDING_TOLERANCE) * self.totals[set_ids]
        )
        self.keys = self.shingles[prefix_idx]
        self.owner = set_ids[prefix_idx]
        self.room = (
            suffix_weights[prefix_idx] / min_overlap_fraction(threshold)
            - self.totals[self.owner]
        )
        self.leads = self.room >= self.totals[self.owner]
        self.starts = np.searchsorted(self.owner, np.arange(len(sets) + 1))

    def partners(self, row: int) -> np.ndarray:
        """Return a boolean mask of the candidate matches for the set at index `row`."""
        prefix_idx = np.arange(*self.starts[row : row + 2])
        mask = np.zeros(len(self.totals), bool)
        for probe_idx, (keys, entries) in zip(
            (prefix_idx[self.leads[prefix_idx]], prefix_idx), self._postings
        ):
            start, end = (
                keys.searchsorted(self.keys[probe_idx], side)
                for side in ("left", "right")
            )
            matches = entries[expand_ranges(start, end - start)]
            max_totals = self.room[probe_idx]
            within_bound = (
                np.repeat(max_totals, end - start) >= self.totals[self.owner[matches]]
            )
            mask[
                self.owner[
                    matches[within_bound & (self.room[matches] >= self.totals[row])]
                ]
            ] = True
        return mask

    @cached_property
    def _postings(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Posting lists as (sorted keys, entry indices): non-leading keys, then leading keys."""
        order = np.argsort(self.keys)
        groups = (
            order[self.leads[order] == is_leading] for is_leading in (False, True)
        )
        return [(self.keys[entries], entries) for entries in groups]


def compute_prefix_keys(sets: DataFrame, threshold: float) -> DataFrame:
    """Return each set's `id`, `fingerprint` and prefix `keys`, an array of (`key`, `leads`)."""

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in balanced_slices(batch["size"].to_numpy(), _BATCH_SHINGLES):
                prefixes = WeightedPrefixes(batch[rows], threshold)
                fields = [prefixes.keys.view(np.int64), prefixes.leads]
                keys = pa.StructArray.from_arrays(fields, ["key", "leads"])
                key_lists = pa.ListArray.from_arrays(prefixes.starts, keys)
                yield batch[rows].select(["id", "fingerprint"]).append_column(
                    "keys", key_lists
                )

    schema = (
        "id bigint, fingerprint binary, keys array<struct<key: bigint, leads: boolean>>"
    )
    return sets.drop("bands").mapInArrow(extract_prefixes, schema)
