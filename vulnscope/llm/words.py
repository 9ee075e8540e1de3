"""Vectorised tokenisation of text batches into flat arrays of word offsets and hashes."""

import numpy as np
import xxhash

from vulnscope.llm.arrays import ArrowColumn, pack_bytes, unpack_bytes

_NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """A column of non-null texts, tokenised on ASCII whitespace.

    `data` holds the concatenated text bytes and `letters` the concatenated word bytes. Word indices
    span all texts: text `i` contains the words in `offsets[i]:offsets[i + 1]`.
    """

    def __init__(self, texts: ArrowColumn):
        self.data, self.text_starts = unpack_bytes(texts)
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        follows_boundary = np.concatenate([[True], ~is_word_byte])
        follows_boundary[self.text_starts] = True
        is_word_start = is_word_byte & follows_boundary[:-1]

        self.starts = np.flatnonzero(is_word_start)
        self.letters = self.data[is_word_byte]
        self.letter_offsets = np.append(
            np.flatnonzero(is_word_start[is_word_byte]), len(self.letters)
        )
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)
        self.text_of = np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return two independent 64-bit hashes per word, with shape (2, num_words)."""
        encoded = pack_bytes(self.letters, self.letter_offsets).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, vocabulary)), np.uint64
        )
        return digests.reshape(-1, 2).T.take(encoded.indices.to_numpy(), axis=1)

    def begins_run(self, length: int) -> np.ndarray:
        """Return a mask of the words that start a full n-gram of `length` words in their text."""
        return np.arange(len(self.text_of)) + length <= self.offsets[1:][self.text_of]


def ngram_hashes(
    word_hashes: np.ndarray, start_indices: np.ndarray, length: int
) -> np.ndarray:
    """Hash the n-gram of `length` words starting at each of `start_indices`."""
    state = word_hashes[start_indices]
    for offset in range(1, length):
        state *= _NGRAM_HASH_MULTIPLIER
        state += word_hashes[offset:][start_indices]
    return state
