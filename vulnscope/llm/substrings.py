"""Deduplicate passages across documents using difference-cover anchors, keeping the earliest copy.

A difference cover modulo `v` is a set of residues whose differences give every residue. So wherever
a window starts in two documents, there is a shift below `v` that maps both starts onto the cover,
and the two copies share the short anchor that begins there (Burkhardt and Kärkkäinen, "Fast
Lightweight Suffix Array Construction and Checking", 2003). Only anchors are hashed corpus-wide.
Repeated anchors are extended to their enclosing windows, which determine what is removed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from vulnscope.llm.arrays import expand_ranges, lengths_to_offsets, pack_bytes
from vulnscope.llm.expressions import text_or_empty
from vulnscope.llm.tallies import (
    BLOCK_BYTES,
    REQUEST_SCHEMA,
    KeyAggregator,
    combine_by_key,
    partition_into_blocks,
    unpack_totals,
)
from vulnscope.llm.words import Words, ngram_hashes

_RESULT_SCHEMA = (
    "doc_id bigint, text binary, n_words bigint, n_removed bigint,"
    " removed array<struct<start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class DifferenceCover:
    """The word positions, modulo `period`, at which anchors begin."""

    period: int = 7
    residues: tuple[int, ...] = (0, 1, 3)

    def __post_init__(self):
        valid_residues = set(self.residues) & set(range(self.period))
        if (
            len({(a - b) % self.period for a in valid_residues for b in valid_residues})
            < self.period
        ):
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}"
            )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    cover: DifferenceCover = DifferenceCover(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, the remaining `text`, `n_words`, `n_removed` and the
    `removed` word index ranges (zero-based, end-exclusive). Words are split on ASCII whitespace and
    compared exactly. A word is removed with its trailing whitespace; other formatting is preserved.
    Windows are matched against the original input, using 64-bit hashes within small groups.

    Null text is treated as empty, and a very long text is processed whole by its block's task. Empty
    input gives empty output. Rows with the same id are not deduplicated against each other, and null
    ids sort last. Other columns are not read.
    """
    if cover.period > window:
        raise ValueError("The period of the cover must not exceed the window")
    blocks = partition_into_blocks(
        docs, col(id_column), text_or_empty(text_column), block_bytes
    )
    # An anchor hash collision only causes an unnecessary extension, so short tags are sufficient.
    count_aggregator = KeyAggregator(np.add, blocks.buckets, tag_bytes=4)
    min_id_aggregator = KeyAggregator(np.minimum, blocks.buckets, tag_bytes=8)

    def count_anchors(key: tuple, rows: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            _DocumentBlock(rows, window, cover).anchor_keys, return_counts=True
        )
        return count_aggregator.ask(key[0].as_py(), keys, keys, counts)

    def extend_anchors(key: tuple, rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows, window, cover)
        window_starts = block.windows_around(unpack_totals(responses) > 1)
        keys, key_indices, min_ids = block.group_windows(window_starts)
        tags = np.empty_like(keys)
        tags[key_indices] = ngram_hashes(block.hashes[1], window_starts, window)
        return min_id_aggregator.ask(key[0].as_py(), keys, tags, min_ids)

    def remove_windows(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows, window, cover)
        window_starts = block.windows_around(
            unpack_totals(responses.filter(pc.field("of_anchors"))) > 1
        )
        _, key_indices, _ = block.group_windows(window_starts)
        min_ids = unpack_totals(responses.filter(~pc.field("of_anchors")))
        duplicate_starts = window_starts[
            min_ids[key_indices] < block.holders(window_starts)
        ]
        return pa.table(
            {
                "doc_id": rows["id"],
                **_remove_windows(block.words, duplicate_starts, window),
            }
        )

    # All three passes reuse the same shuffle of the documents.
    docs_by_block = blocks.rows.groupBy("block")
    anchor_counts = count_aggregator.answer(
        docs_by_block.applyInArrow(count_anchors, REQUEST_SCHEMA)
    )
    window_min_ids = min_id_aggregator.answer(
        docs_by_block.cogroup(anchor_counts.groupBy("block")).applyInArrow(
            extend_anchors, REQUEST_SCHEMA
        )
    )
    responses = anchor_counts.withColumn("of_anchors", lit(True)).unionByName(
        window_min_ids.withColumn("of_anchors", lit(False))
    )
    cleaned_df = docs_by_block.cogroup(responses.groupBy("block")).applyInArrow(
        remove_windows, _RESULT_SCHEMA
    )
    return cleaned_df.withColumn("text", col("text").cast("string"))


class _DocumentBlock:
    """The words and anchors of a block of documents."""

    def __init__(self, rows: pa.Table, window: int, cover: DifferenceCover):
        self.window, self.period = window, cover.period
        self.ids = rows["id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        self.words = words = Words(rows["text"])
        self.hashes = words.hashes()

        anchor_words = window - cover.period + 1
        positions = np.arange(len(words.text_of)) - words.offsets[words.text_of]
        in_cover = np.isin(np.arange(cover.period), cover.residues)[
            positions % cover.period
        ]
        self.anchors = np.flatnonzero(in_cover & words.begins_run(anchor_words))
        self.anchor_keys = ngram_hashes(self.hashes[0], self.anchors, anchor_words)

    def windows_around(self, is_repeated: np.ndarray) -> np.ndarray:
        """Return starts of windows containing a repeated anchor, given a mask of distinct anchors."""
        repeated_anchors = self.anchors[
            is_repeated[np.unique(self.anchor_keys, return_inverse=True)[1]]
        ]
        is_candidate = np.zeros(len(self.words.text_of), bool)
        for shift in range(self.period):
            is_candidate[np.maximum(repeated_anchors - shift, 0)] = True
        return np.flatnonzero(is_candidate & self.words.begins_run(self.window))

    def group_windows(
        self, window_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct window keys, each window's key index, and the minimum id per key."""
        keys = ngram_hashes(self.hashes[0], window_starts, self.window)
        return combine_by_key(keys, self.holders(window_starts), np.minimum)

    def holders(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the document id for each word index."""
        return self.ids[self.words.text_of[word_indices]]


def _remove_windows(
    words: Words, window_starts: np.ndarray, window: int
) -> dict[str, pa.Array | np.ndarray]:
    """Remove the windows at the word indices `window_starts` and return the result columns."""
    is_range_start = np.ones(len(window_starts), bool)
    is_range_start[1:] = (np.diff(window_starts) > window) | (
        np.diff(words.text_of[window_starts]) > 0
    )
    starts = window_starts[is_range_start]
    ends = window_starts[np.roll(is_range_start, -1)] + window
    text_indices = words.text_of[starts]
    range_offsets = np.searchsorted(starts, words.offsets)

    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_counts = (
        np.minimum(next_word_starts, words.text_starts[text_indices + 1])
        - words.starts[starts]
    )
    remaining_bytes = np.delete(
        words.data, expand_ranges(words.starts[starts], byte_counts)
    )
    ranges = pa.StructArray.from_arrays(
        [starts - words.offsets[text_indices], ends - words.offsets[text_indices]],
        ["start", "end"],
    )
    return {
        "text": pack_bytes(
            remaining_bytes,
            words.text_starts - lengths_to_offsets(byte_counts)[range_offsets],
        ),
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(ends - starts)[range_offsets]),
        "removed": pa.ListArray.from_arrays(range_offsets, ranges),
    }
