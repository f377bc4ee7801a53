"""Byte-aligned coding of 32-bit numbers with separate control bytes (Lemire et al., 2018).

Each number takes one to four data bytes, low byte first. Its length minus one is kept in two bits
of a control byte, the first of four numbers in the lowest bits.
"""

from __future__ import annotations

import numpy as np

# Lookup tables by control byte: the lengths of its four integers, and which of 16 bytes are stored.
_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1
_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def encode_numbers(numbers: np.ndarray) -> bytes:
    """All control bytes, then all data bytes. Zeros fill up the last group of four."""
    padded = np.zeros((len(numbers) + 3) // 4 * 4, "<u4")
    padded[: len(numbers)] = numbers
    len_codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = (
        len_codes[0::4]
        | len_codes[1::4] << 2
        | len_codes[2::4] << 4
        | len_codes[3::4] << 6
    )
    data = padded.view(np.uint8).compress(_BYTE_MASKS.take(control, axis=0).ravel())
    return control.tobytes() + data.tobytes()


def decode_numbers(block: bytes, count: int) -> np.ndarray:
    """Decode ``count`` integers from a ``block`` produced by ``encode_numbers``."""
    n_groups = (count + 3) // 4
    control, data = np.split(np.frombuffer(block, np.uint8), [n_groups])
    byte_positions = np.flatnonzero(_BYTE_MASKS.take(control, axis=0))
    if len(control) != n_groups or len(byte_positions) != len(data):
        raise ValueError("The block's length does not match its control bytes")
    decoded = np.zeros(16 * n_groups, np.uint8)
    decoded[byte_positions] = data
    return decoded.view("<u4")[:count]
