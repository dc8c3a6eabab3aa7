"""Stream VByte (Lemire, Kurz and Rupp, 2018): byte-aligned encoding of unsigned 32-bit integers.

Each value takes one to four little-endian data bytes. Its length minus one is stored as a two-bit
code in a separate control stream, four codes per byte starting at the least significant bits. The
input is zero-padded to a multiple of four values.
"""

from __future__ import annotations

import numpy as np

_CODES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3
# For each control byte, a mask of which of its four values' 16 bytes are stored in the data stream.
_STORED_BYTE_MASKS = (np.arange(4) <= _CODES[:, :, None]).reshape(256, 16)


def control_size(count: int) -> int:
    """Return the number of control bytes for ``count`` values."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode ``values`` and return the control and data streams."""
    padded = np.zeros(4 * control_size(len(values)), "<u4")
    padded[: len(values)] = values
    codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    byte_mask = _STORED_BYTE_MASKS.take(control, axis=0).ravel()
    return control.tobytes(), padded.view(np.uint8).compress(byte_mask).tobytes()


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` values from the control and data streams."""
    byte_mask = _STORED_BYTE_MASKS.take(
        np.frombuffer(control, np.uint8), axis=0
    ).ravel()
    padded = np.zeros(len(byte_mask), np.uint8)
    padded[np.flatnonzero(byte_mask)] = np.frombuffer(data, np.uint8)
    return padded.view("<u4")[:count]
