"""Vectorised CRC-32C for batches of messages. The standard library only provides the older CRC-32."""

from collections.abc import Sequence

import numpy as np

from ridetally.llm.arrays import sizes_to_bounds

# The bit-reversed Castagnoli polynomial, and the constant that record formats add to mask a checksum.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8
_BLOCK_DOUBLINGS = 4
_BLOCK_BYTES = 4 << _BLOCK_DOUBLINGS


class Crc32c:
    """Batch CRC-32C. CRCs are linear, so block CRCs are computed in parallel, shifted past later blocks and XORed."""

    def __init__(self) -> None:
        half_words = np.arange(1 << 16, dtype=np.uint32)
        table = np.stack([half_words, half_words << 16])
        prefix = 0xFFFFFFFF
        for _ in range(32):
            table = (table >> 1) ^ (table & 1) * _POLYNOMIAL
            prefix = (prefix ^ _POLYNOMIAL) << 1 | 1 if prefix >> 31 else prefix << 1
        self._tables = [table]
        # This 4-byte prefix takes a zero register to the standard initial value, so zero padding before it has no effect.
        self._opening = prefix.to_bytes(4, "little")

    def of(self, messages: Sequence[bytes]) -> np.ndarray:
        """Return the checksum of each message. Requires at least one message."""
        padded = [
            bytes(-(len(message) + 4) % _BLOCK_BYTES) + self._opening + message
            for message in messages
        ]
        block_counts = np.array([len(message) // _BLOCK_BYTES for message in padded])
        bounds = sizes_to_bounds(block_counts)
        registers = np.zeros(bounds[-1], np.uint32)
        for column in (
            np.frombuffer(b"".join(padded), "<u4").reshape(len(registers), -1).T
        ):
            registers = _advance(registers ^ column, self._tables[0])
        trailing_blocks = (
            np.repeat(bounds[1:], block_counts) - np.arange(len(registers)) - 1
        )
        for bit in range(int(trailing_blocks.max()).bit_length()):
            to_shift = np.flatnonzero(trailing_blocks & 1 << bit)
            registers[to_shift] = _advance(
                registers[to_shift], self._table(_BLOCK_DOUBLINGS + bit)
            )
        return ~np.bitwise_xor.reduceat(registers, bounds[:-1])

    def masked(self, messages: Sequence[bytes]) -> list[int]:
        """Return masked (rotated and offset) checksums, which stay reliable when the data itself embeds checksums."""
        checksums = self.of(messages)
        return ((checksums >> 15 | checksums << 17) + _MASK_DELTA).tolist()

    def _table(self, doublings: int) -> np.ndarray:
        """Return the lookup table that advances a register's low and high halves by ``4 << doublings`` zero bytes."""
        while len(self._tables) <= doublings:
            self._tables.append(_advance(self._tables[-1], self._tables[-1]))
        return self._tables[doublings]


def _advance(registers: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0].take(registers & 0xFFFF) ^ table[1].take(registers >> 16)
