"""Vectorised CRC-32 over batches of byte strings.

Strings of equal length are stacked as the rows of a byte matrix. Their checksums are updated one
column at a time, so the number of NumPy calls depends on the lengths and not on the number of rows.
"""

import numpy as np

# The CRC-32 generator polynomial used by zlib, in reflected form (lowest power in the highest bit).
_POLYNOMIAL = np.uint32(0xEDB88320)

# Maximum matrix width. Longer strings are split into chunks of this many bytes.
_MAX_WIDTH = 64


def _build_crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ (table & 1) * _POLYNOMIAL
    return table


_CRC_TABLE = _build_crc_table()


def crc32(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the unsigned CRC-32 of the bytes between each pair of consecutive offsets."""
    starts, lengths = offsets[:-1], np.diff(offsets)
    next_power_of_two = np.int64(1) << np.frexp(lengths - 1)[1]
    widths = np.where(lengths > _MAX_WIDTH, next_power_of_two, lengths)

    checksums = np.empty(len(lengths), np.uint32)
    sort_order = np.argsort(widths, kind="stable")
    unique_widths, group_starts = np.unique(widths[sort_order], return_index=True)
    for width, rows in zip(unique_widths, np.split(sort_order, group_starts[1:])):
        if width > _MAX_WIDTH:
            checksums[rows] = ~_compute_long_string_states(
                data, starts[rows], lengths[rows], width
            )
        else:
            matrix = data[starts[rows, None] + np.arange(width)]
            checksums[rows] = ~_update_crc_states(
                np.full(len(rows), 0xFFFFFFFF, np.uint32), matrix
            )
    return checksums


def _update_crc_states(states: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Return each CRC state updated with the bytes of the corresponding matrix row."""
    for column in matrix.T:
        states = _CRC_TABLE[states.astype(np.uint8) ^ column] ^ (states >> 8)
    return states


def _compute_long_string_states(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Compute the final CRC states of strings that are too long to process byte by byte.

    An all-ones initial state is equivalent to a zero state with the first four bytes inverted, and
    leading zeros leave a zero state unchanged. The strings can therefore be left-padded and split
    into chunks. CRC is linear, so two chunks are combined by advancing the first state by the
    length of the second chunk and XORing the two states.
    """
    padded = np.zeros((len(starts), width), np.uint8)
    for row, start, length in zip(padded, starts, lengths):
        row[-length:] = data[start : start + length]
        row[-length:][:4] ^= 0xFF
    chunks = padded.reshape(-1, _MAX_WIDTH)
    states = _update_crc_states(np.zeros(len(chunks), np.uint32), chunks)

    shifts = np.arange(0, 32, 8, dtype=np.uint32)
    single_byte_states = (np.arange(256, dtype=np.uint32) << shifts[:, None]).ravel()
    advance_tables = _update_crc_states(
        single_byte_states, np.zeros((1, _MAX_WIDTH), np.uint8)
    ).reshape(4, 256)

    def advance(values: np.ndarray) -> np.ndarray:
        terms = [
            table[(values >> shift) & 0xFF]
            for table, shift in zip(advance_tables, shifts)
        ]
        return np.bitwise_xor.reduce(terms)

    while len(states) > len(starts):
        states, advance_tables = advance(states[::2]) ^ states[1::2], advance(
            advance_tables
        )
    return states
