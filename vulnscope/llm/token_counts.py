"""Compute exact token counts with an Arrow UDF that encodes in batches and returns only lengths.

A tokenizer needs tens of bytes of memory per byte of text, so long texts are split at safe token
boundaries and the chunks are encoded in batches of roughly equal byte size.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from vulnscope.llm.arrays import balanced_slices
from vulnscope.llm.expressions import text_or_empty

# Pre-tokenization pattern that byte-level BPE rank files expect.
_RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_WORD_END = re.compile(r"(?<=[^\W_])[ \n,.。，]")
_CONTEXT_CHARS = 64

# Probe string that any whitespace, case or Unicode normalisation would change.
_NORMALISATION_PROBE = " A\u00a0\ufb01\t "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_column: str = "text",
    batch_bytes: int = 512 * 1024,
    piece_chars: int = 8192,
) -> DataFrame:
    """Add or replace `n_tokens`, the token count of the full text with no special tokens added.

    The tokenizer is a SentencePiece `.model`, a `tokenizers` `.json` or a `.tiktoken` rank file. It
    is read once and shipped with the job. Texts longer than `piece_chars` are split at the next safe
    boundary; text with no such boundary is encoded whole. There is no shuffle.

    Rows are processed independently, and all rows and other columns are preserved, so empty input
    gives empty output. Null or empty text has 0 tokens; invalid UTF-8 counts as replacement characters.
    """
    load_encoder = make_encoder_loader(tokenizer_path)

    @arrow_udf("bigint")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_encoder()
        for texts in batches:
            counts = np.zeros(len(texts), np.int64)
            for batch_slice in balanced_slices(
                pc.binary_length(texts).to_numpy(), batch_bytes
            ):
                decoded = [
                    text.decode(errors="replace")
                    for text in texts[batch_slice].to_pylist()
                ]
                counts[batch_slice] = encoder.count(decoded, batch_bytes, piece_chars)
            yield pa.array(counts)

    return docs.withColumn(
        "n_tokens", token_count(text_or_empty(text_column).cast("binary"))
    )


def make_encoder_loader(tokenizer_path: str) -> Callable[[], "Encoder"]:
    """Return a loader that captures the tokenizer file's bytes and builds the encoder in a task."""
    path = Path(tokenizer_path)
    if path.suffix not in _ENCODERS:
        raise ValueError(f"A tokenizer file ends in one of {', '.join(_ENCODERS)}")
    return partial(_ENCODERS[path.suffix], path.read_bytes())


class Encoder:
    """Base class for token counting and encoding. Subclasses wrap a tokenizer library in `ids`."""

    # Whether encoding two texts joined by a space equals concatenating their separate encodings.
    stops_at_spaces = False

    def ids(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each text, without chunking."""
        raise NotImplementedError

    def lengths(self, texts: list[str]) -> list[int]:
        """Return the token count of each text, without chunking."""
        return list(map(len, self.ids(texts)))

    def encode(self, texts: list[str], piece_chars: int) -> list[list[int]]:
        """Return the token ids of each text, encoding long texts in chunks."""
        encoded = self.ids([text if len(text) <= piece_chars else "" for text in texts])
        for text, ids in zip(texts, encoded):
            if len(text) > piece_chars:
                overlap = 0
                for chunk, sign in self._terms(text, piece_chars, self._keeps_ids):
                    (chunk_ids,) = self.ids([chunk])
                    ids += chunk_ids[overlap:] if sign > 0 else []
                    overlap = len(chunk_ids)
        return encoded

    def boundaries(self, text: str, start: int) -> Iterator[int]:
        """Yield candidate split positions from `start` onwards, which no token should span."""
        return (match.start() for match in _WORD_END.finditer(text, start))

    def count(self, texts: list[str], batch_bytes: int, piece_chars: int) -> np.ndarray:
        """Return the token count of each text, encoding long texts in chunks."""
        chunked_texts = enumerate(
            self._terms(text, piece_chars, self._keeps_count) for text in texts
        )
        row_indices, chunks, signs = zip(
            *[(row, *term) for row, terms in chunked_texts for term in terms]
        )
        lengths = np.zeros(len(chunks), np.int64)
        for batch_slice in balanced_slices(
            [len(chunk.encode()) for chunk in chunks], batch_bytes
        ):
            lengths[batch_slice] = self.lengths(list(chunks[batch_slice]))
        return np.bincount(row_indices, lengths * signs).astype(np.int64)

    def _terms(
        self, text: str, piece_chars: int, is_safe: Callable[[list[str]], bool]
    ) -> Iterator[tuple[str, int]]:
        """Yield (chunk, sign) pairs whose signed token counts sum to the text's token count.

        Tokenizers treat the start of a text specially, so each chunk after the first overlaps the
        previous one by a character, and that character's own token count is subtracted.
        """
        start = 0
        while start + piece_chars < len(text):
            candidates = self.boundaries(text, start + piece_chars + 1)
            split_pos = next(
                (
                    pos
                    for pos in candidates
                    if is_safe(_boundary_test_strings(text, pos))
                ),
                None,
            )
            if split_pos is None:
                break
            yield text[start:split_pos], 1
            start = split_pos - 1
            yield text[start], -1
        yield text[start:], 1

    def _keeps_count(self, test_strings: list[str]) -> bool:
        unsplit, left, right, overlap = self.lengths(test_strings)
        return unsplit == left + right - overlap

    def _keeps_ids(self, test_strings: list[str]) -> bool:
        unsplit, left, right, overlap = self.ids(test_strings)
        return unsplit == left + right[len(overlap) :]


def _boundary_test_strings(text: str, split_pos: int) -> list[str]:
    """Return a boundary's context, whole and split, to detect normalisation and special tokens."""
    left = text[max(split_pos - _CONTEXT_CHARS, 0) : split_pos]
    right = text[split_pos : split_pos + _CONTEXT_CHARS]
    return [left + right, left, left[-1] + right, left[-1]]


class _SentencePieceEncoder(Encoder):
    def __init__(self, vocabulary: bytes):
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(
            model_proto=vocabulary
        )
        pieces = (
            model.id_to_piece(i)
            for i in range(model.vocab_size())
            if not model.is_byte(i)
        )
        self.joined = {a + b for piece in pieces for a, b in pairwise(piece)}
        combined_ids, prefix_ids, probe_ids = self.ids(
            [f"a {_NORMALISATION_PROBE}", "a", _NORMALISATION_PROBE]
        )
        self.stops_at_spaces = (
            all(pair[0] == "▁" for pair in self.joined if pair[1] == "▁")
            and combined_ids == prefix_ids + probe_ids
            and model.decode(combined_ids) == f"a {_NORMALISATION_PROBE}"
        )

    def ids(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)

    def boundaries(self, text: str, start: int) -> Iterator[int]:
        """Yield positions between two characters that are never adjacent in a vocabulary piece."""
        for pos in range(start, len(text)):
            if text[pos - 1 : pos + 1].replace(" ", "▁") not in self.joined:
                yield pos


class _HuggingFaceEncoder(Encoder):
    def __init__(self, vocabulary: bytes):
        import tokenizers

        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.model = tokenizers.Tokenizer.from_buffer(vocabulary)
        self.model.no_truncation()
        self.model.no_padding()

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.model.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def lengths(self, texts: list[str]) -> list[int]:
        return [
            len(encoding)
            for encoding in self.model.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class _TiktokenEncoder(Encoder):
    def __init__(self, vocabulary: bytes):
        import tiktoken

        lines = map(bytes.split, vocabulary.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.model = tiktoken.Encoding(
            "ranks",
            pat_str=_RANK_FILE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def ids(self, texts: list[str]) -> list[list[int]]:
        return list(map(self.model.encode_ordinary, texts))


_ENCODERS = {
    ".model": _SentencePieceEncoder,
    ".json": _HuggingFaceEncoder,
    ".tiktoken": _TiktokenEncoder,
}
