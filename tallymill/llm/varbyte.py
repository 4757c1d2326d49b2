"""Byte-aligned variable-length encoding of 32-bit integers, with separate control bytes.

Each value takes one to four little-endian data bytes. Its length minus one is stored separately as
a two-bit code, packed four per control byte, lowest bits first. This is the layout of Lemire,
Kurz and Rupp, "Stream VByte: faster byte-oriented integer compression", 2018.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# For each control byte, which of the 16 bytes of its four values are stored.
_STORED_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def encode(values: np.ndarray) -> bytes:
    """Encode as control bytes followed by data bytes, zero-padding the last group of four."""
    padded = np.zeros(-(-len(values) // 4) * 4, "<u4")
    padded[: len(values)] = values
    codes = (padded > 0xFF).view(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    byte_indices = np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))
    return control.tobytes() + padded.view(np.uint8).take(byte_indices).tobytes()


def decode(encoded: bytes, n_values: int) -> np.ndarray:
    """Decode :func:`encode` output, placing data bytes with one table lookup per control byte."""
    n_groups = -(-n_values // 4)
    stream = np.frombuffer(encoded, np.uint8)
    byte_indices = np.flatnonzero(_STORED_BYTE_MASKS.take(stream[:n_groups], axis=0))
    if len(stream) != n_groups + len(byte_indices):
        raise ValueError("the control bytes do not match the data bytes")
    values = np.zeros(n_groups * 16, np.uint8)
    values[byte_indices] = stream[n_groups:]
    return values.view("<u4")[:n_values]
