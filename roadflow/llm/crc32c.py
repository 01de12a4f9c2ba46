"""Vectorized CRC-32C over a batch of messages.

A CRC is linear, so a message's 32-bit words can be folded in a tree reduction with a fan-in of 16.
Each level of the tree takes a few array operations over the whole batch.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np

from roadflow.llm.arrays import concat_ranges

# The Castagnoli polynomial, bit-reversed.
_POLYNOMIAL = 0x82F63B78
# Prefix word that advances a zero register to the CRC's initial value of all ones.
_INIT_PREFIX = (0x641F6454).to_bytes(4, "little")
# Constant added after the rotation when masking a checksum.
_MASK_DELTA = 0xA282EAD8
_FOLD_FACTOR = 16


@cache
def _get_shift_tables(level: int) -> np.ndarray:
    """Return lookup tables that advance the low and high halves by 16 ** `level` zero words."""
    half_values = np.arange(1 << 16, dtype=np.uint32)
    registers = np.stack([half_values, half_values << 16])
    if level:
        for _ in range(_FOLD_FACTOR):
            registers = _advance_registers(registers, level - 1)
    else:
        for _ in range(32):
            registers = (registers >> 1) ^ (registers & 1) * np.uint32(_POLYNOMIAL)
    return registers


def _advance_registers(registers: np.ndarray, level: int) -> np.ndarray:
    low_table, high_table = _get_shift_tables(level)
    return low_table.take(registers & 0xFFFF) ^ high_table.take(registers >> 16)


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C checksum of each message."""
    # Zeros before the prefix leave a zero register unchanged, so they are safe to use as padding.
    padded = [bytes(-len(message) % 4) + _INIT_PREFIX + message for message in messages]
    words = np.frombuffer(b"".join(padded), "<u4")
    word_counts = np.fromiter(map(len, padded), np.int64) // 4
    level = 0
    while len(words) > len(messages):
        block_counts = -(-word_counts // _FOLD_FACTOR)
        blocks = np.zeros(block_counts.sum() * _FOLD_FACTOR, np.uint32)
        blocks[
            concat_ranges(
                np.cumsum(block_counts) * _FOLD_FACTOR - word_counts, word_counts
            )
        ] = words
        words = np.zeros(block_counts.sum(), np.uint32)
        for column in blocks.reshape(-1, _FOLD_FACTOR).T:
            words = _advance_registers(words, level) ^ column
        word_counts, level = block_counts, level + 1
    return ~_advance_registers(words, 0)


def masked_crc32c(messages: Sequence[bytes]) -> list[bytes]:
    """Compute masked (rotated and offset) CRCs, which stay reliable on data with embedded CRCs."""
    checksums = crc32c(messages)
    masked = ((checksums >> 15) | (checksums << 17)) + np.uint32(_MASK_DELTA)
    return [value.to_bytes(4, "little") for value in masked.tolist()]
