"""Encode texts as token ids, packed as bytes so that they are cheap to store and shuffle."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from vulnscope.llm.arrays import (
    balanced_slices,
    expand_ranges,
    lengths_to_offsets,
    pack_bytes,
    unpack_bytes,
)
from vulnscope.llm.expressions import text_or_empty
from vulnscope.llm.token_counts import Encoder, make_encoder_loader

# Limit the batch size because a tokenizer needs tens of bytes of memory per byte of text.
_ENCODER_BATCH_BYTES = 256 * 1024

# An ASCII space and the last byte of SentencePiece's whitespace marker.
_SPACE_LAST_BYTES = (0x20, "▁".encode()[-1])


def encode_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int | None = None,
    token_bytes: int = 2,
    text_column: str = "text",
    batch_bytes: int = 4 * 1024 * 1024,
    piece_chars: int = 8192,
) -> DataFrame:
    """Add or replace `token_ids`, the token ids of the full text followed by `eos_id`, if given.

    Ids are packed into a binary column as little-endian unsigned integers of `token_bytes` bytes;
    overflow raises an error. Accepts the same tokenizer files as `count_tokens`. If the tokenizer
    never merges across spaces, each distinct word is encoded once per batch. There is no shuffle.

    Rows are processed independently, and all rows and other columns are preserved, so empty input
    gives empty output. Null text is treated as empty; long texts are split at safe token boundaries.
    """
    load_encoder = make_encoder_loader(tokenizer_path)
    id_dtype = np.dtype(f"<u{token_bytes}")

    def encode_batch(encoder: Encoder, texts: pa.Array) -> pa.Array:
        segments, text_offsets = (
            _split_words(texts)
            if encoder.stops_at_spaces
            else (texts, range(len(texts) + 1))
        )
        dict_array = segments.dictionary_encode()
        dict_token_ids, offsets = _encode_all(
            encoder, dict_array.dictionary, piece_chars
        )
        if dict_token_ids.max(initial=eos_id or 0) > np.iinfo(id_dtype).max:
            raise ValueError(f"The tokenizer's ids do not fit in {token_bytes} bytes")

        dict_indices = dict_array.indices.to_numpy()
        lengths = np.diff(offsets)[dict_indices]
        ids = dict_token_ids.astype(id_dtype)[
            expand_ranges(offsets[dict_indices], lengths)
        ]
        token_offsets = lengths_to_offsets(lengths)[text_offsets]
        if eos_id is None:
            return pack_bytes(ids, token_offsets)
        return pack_bytes(
            np.insert(ids, token_offsets[1:], eos_id),
            token_offsets + np.arange(len(token_offsets)),
        )

    @arrow_udf("binary")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_encoder()
        for texts in batches:
            batch_slices = balanced_slices(
                pc.binary_length(texts).to_numpy(), batch_bytes
            )
            yield from (
                encode_batch(encoder, texts[batch_slice])
                for batch_slice in batch_slices
            )

    return docs.withColumn(
        "token_ids", token_ids(text_or_empty(text_column).cast("binary"))
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on the first space after each word and return the segments and per-text offsets.

    The delimiter is dropped because the tokenizer restores it by prepending a space to each input.
    """
    data, starts = unpack_bytes(texts)
    is_delimiter = np.append(data == _SPACE_LAST_BYTES[0], False)
    for byte in _SPACE_LAST_BYTES:
        is_delimiter[1:] &= data != byte
    is_delimiter[starts] = is_delimiter[starts - 1] = False
    splits = np.flatnonzero(is_delimiter)
    splits_before = np.searchsorted(splits, starts)
    offsets = np.insert(
        splits - np.arange(len(splits)), splits_before, starts - splits_before
    )
    return pack_bytes(data[~is_delimiter[:-1]], offsets), splits_before + np.arange(
        len(starts)
    )


def _encode_all(
    encoder: Encoder, segments: pa.Array, piece_chars: int
) -> tuple[np.ndarray, ...]:
    """Encode all segments and return the concatenated token ids and per-segment offsets."""
    ids, lengths = [], []
    for batch_slice in balanced_slices(
        pc.binary_length(segments).to_numpy(), _ENCODER_BATCH_BYTES
    ):
        texts = [
            segment.decode(errors="replace")
            for segment in segments[batch_slice].to_numpy(False)
        ]
        encoded = encoder.encode(texts, piece_chars)
        ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
        lengths += map(len, encoded)
    return np.concatenate(ids), lengths_to_offsets(lengths)
