"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): integers of one to four bytes, with lengths stored separately.

Each control byte packs the lengths of four integers, two bits each, starting at the least significant bits. The
data bytes store the integers in little-endian order, with high-order zero bytes omitted.
"""

import numpy as np

# Lookup table from a control byte to the byte lengths of its four integers.
LENGTHS = ((np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1).astype(np.uint8)
# MASKS[n] is the bit mask for an n-byte integer.
MASKS = np.array([2 ** (8 * n) - 1 for n in range(5)], np.uint32)


def control_size(n_values: int) -> int:
    return (n_values + 3) // 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit integers and return the control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    length_codes = np.zeros(control_size(len(values)) * 4, np.uint8)
    for mask in MASKS[1:4]:
        length_codes[: len(values)] += values > mask
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    byte_mask = (
        (MASKS[1:] & 0x01010101).astype("<u4")[length_codes[: len(values)]].view(bool)
    )
    return control, np.compress(byte_mask, values.view(np.uint8))


def decode(control: np.ndarray, data: np.ndarray, n_values: int) -> np.ndarray:
    """Decode integers by looking up their lengths, loading four bytes at each offset and masking off the excess."""
    lengths = LENGTHS.take(control, axis=0).ravel()[:n_values]
    end_offsets = np.cumsum(lengths, dtype=np.int64)
    if len(lengths) < n_values or end_offsets[-1:].sum() != len(data):
        raise ValueError("the control bytes do not describe the data bytes")
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    unaligned_view = np.ndarray(len(data) + 1, "<u4", padded, strides=(1,))
    return unaligned_view[end_offsets - lengths] & MASKS[lengths]
