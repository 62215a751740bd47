"""Canonical length-limited Huffman codes, with vectorised batch encoding and decoding."""

from __future__ import annotations

import numpy as np

from wicketworks.llm.batches import lengths_to_offsets, positions_within_runs

# A code plus its padding must fit in 32 bits, as must a (symbol, length) lookup table entry.
MAX_CODE_BITS = 24
BLOCK_SYMBOLS = 256


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return each symbol's optimal code length, limited to `max_bits`, or 0 for unused symbols.

    Uses package-merge (Larmore and Hirschberg, 1990). The limit is raised if it leaves too few codes.
    """
    symbols = np.flatnonzero(counts)
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    max_bits = max(max_bits, (len(symbols) - 1).bit_length())
    if max_bits > MAX_CODE_BITS:
        raise ValueError(f"codes may have up to {MAX_CODE_BITS} bits, not {max_bits}")
    weights = counts[symbols].astype(np.int64)
    packages, leaves_by_level = weights[:0], []
    for _ in range(max_bits):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        leaves_by_level.append(order < len(symbols))
        packages = items[order[:-1:2]] + items[order[1::2]]

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(symbols) - 2, len(symbols))
    for is_leaf in reversed(leaves_by_level):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[symbols[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


def block_counts(sizes: np.ndarray) -> np.ndarray:
    """Return the number of blocks for each sequence size. Blocks never span sequences."""
    return -(-sizes // BLOCK_SYMBOLS)


class CanonicalHuffmanCode:
    """Canonical Huffman code built from code lengths. Codes are assigned in (length, symbol) order."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.bits = int(lengths.max(initial=1))
        symbols = np.flatnonzero(lengths)
        symbols = symbols[np.argsort(lengths[symbols], kind="stable")]
        # The lookup table is indexed by `bits`-bit windows. Each code fills the range of indices it is a prefix of.
        entry_counts = 1 << (self.bits - lengths[symbols].astype(np.int64))
        self.left_aligned = np.zeros(len(lengths), np.uint64)
        self.left_aligned[symbols] = lengths_to_offsets(entry_counts)[:-1].view(
            np.uint64
        ) << (64 - self.bits)
        self.table = np.zeros(1 << self.bits, np.uint32)
        self.table[: entry_counts.sum()] = np.repeat(
            symbols << 8 | lengths[symbols], entry_counts
        )

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode the non-empty sequences delimited by `offsets`, padding each to a byte boundary.

        Returns the encoded bytes, the sequence byte offsets, and each block's bit offset within its sequence.
        """
        bit_lengths = self.lengths[symbols].astype(np.int64)
        bit_lengths[offsets[1:] - 1] += -np.add.reduceat(bit_lengths, offsets[:-1]) % 8
        bit_offsets = lengths_to_offsets(bit_lengths)
        # Group codes by the 32-bit word they start in. A code may overflow into the next word.
        word_indices = bit_offsets[:-1] >> 5
        shifted = self.left_aligned[symbols] >> (bit_offsets[:-1] & 31).view(np.uint64)
        packed = np.bitwise_or.reduceat(
            shifted, np.flatnonzero(np.diff(word_indices, prepend=-1) > 0)
        )
        words = np.append(packed >> 32, np.uint64(0))
        words[1:] |= packed & 0xFFFFFFFF

        num_blocks = block_counts(np.diff(offsets))
        starts = np.repeat(offsets[:-1], num_blocks)
        checkpoints = (
            bit_offsets[starts + BLOCK_SYMBOLS * positions_within_runs(num_blocks)]
            - bit_offsets[starts]
        )
        return (
            words.astype(">u4").view(np.uint8)[: bit_offsets[-1] // 8],
            bit_offsets[offsets] // 8,
            checkpoints,
        )

    def decode(
        self, data: bytes, checkpoints: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode sequences of the given `sizes`, whose blocks start at the bit offsets in `checkpoints`.

        Blocks are decoded in lockstep, with one table lookup per symbol. Reads past a partial block are discarded.
        """
        padded = data + bytes(BLOCK_SYMBOLS * self.bits // 8 + 4)
        lookahead = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        bit_offsets = checkpoints.astype(np.int64)
        entries = np.empty((BLOCK_SYMBOLS, len(bit_offsets)), np.uint32)
        for entry in entries:
            window = lookahead.take(bit_offsets >> 3) >> (
                32 - self.bits - (bit_offsets & 7)
            )
            entry[:] = self.table.take(window & ((1 << self.bits) - 1))
            bit_offsets += entry & 0xFF
        num_blocks = block_counts(sizes)
        remaining = np.repeat(
            sizes, num_blocks
        ) - BLOCK_SYMBOLS * positions_within_runs(num_blocks)
        return entries.T[np.arange(BLOCK_SYMBOLS) < remaining[:, None]] >> 8
