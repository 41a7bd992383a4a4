"""Stream VByte codec: 32-bit integers in one to four bytes each, with lengths stored separately.

The encoding starts with one control byte for every four integers, which stores each length minus
one in two bits, lowest bits first. The integers' little-endian bytes follow (Lemire, Kurz and
Rupp, "Stream VByte: faster byte-oriented integer compression", 2018).
"""

import numpy as np

from lotledger.llm.arrays import lengths_to_offsets

# Lookup tables indexed by control byte: the byte lengths of its four integers, and their bitmasks.
_LENGTHS = (((np.arange(256)[:, None] >> np.arange(0, 8, 2)) & 3) + 1).astype(np.uint8)
_MASKS = ((1 << 8 * _LENGTHS.astype(np.int64)) - 1).astype(np.uint32)


def encode(values: np.ndarray) -> bytes:
    """Encode integers from 0 to 2**32 - 1 as control bytes followed by data bytes."""
    length_codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    byte_planes = []
    indices = np.flatnonzero(values > 0xFF)
    high_bits = values
    while len(indices):
        high_bits = (
            high_bits[high_bits > 0xFF] >> 8 if byte_planes else values[indices] >> 8
        )
        length_codes[indices] = len(byte_planes) + 1
        byte_planes.append((indices, high_bits))
        indices = indices[high_bits > 0xFF]
    offsets = lengths_to_offsets(length_codes[: len(values)] + 1)
    data = np.empty(offsets[-1], np.uint8)
    data[offsets[:-1]] = values.astype(np.uint8)
    for byte_index, (indices, high_bits) in enumerate(byte_planes, start=1):
        data[offsets[indices] + byte_index] = high_bits.astype(np.uint8)
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    return control.tobytes() + data.tobytes()


def decode(code: bytes, count: int) -> np.ndarray:
    """Decode ``count`` integers without branching, using lookup tables for offsets and masks."""
    control = np.frombuffer(code, np.uint8, -(-count // 4))
    offsets = lengths_to_offsets(_LENGTHS.take(control, axis=0).ravel()[:count])
    if len(control) + offsets[-1] != len(code):
        raise ValueError("the control bytes do not describe the data")
    sliding_u32 = np.ndarray(
        offsets[-1], "<u4", code + bytes(4), len(control), strides=1
    )
    return sliding_u32[offsets[:-1]] & _MASKS.take(control, axis=0).ravel()[:count]
