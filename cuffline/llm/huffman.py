"""Canonical length-limited Huffman codes, with vectorised encoding and table-driven decoding."""

import numpy as np

from cuffline.llm.arrays import lengths_to_offsets, run_start_mask

# A code and its offset within a byte must fit 32 bits, and the decoding table has 2 ** bits rows.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` from symbol counts; 0 for unused symbols.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990).
    """
    used_symbols = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_CODE_BITS or len(used_symbols) > 2**max_bits:
        raise ValueError(
            f"{len(used_symbols)} symbols cannot be given codes of up to {max_bits} bits"
        )
    used_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    leaves = counts[used_symbols].astype(np.int64)
    levels, packages = [], leaves[:0]
    for _ in range(max_bits):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(leaves))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(leaves) - 2, 1)
    for is_leaf in reversed(levels):
        n_selected_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_symbols[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class CanonicalCode:
    """A Huffman code with codewords ordered by length, then symbol, so lengths alone define it."""

    def __init__(self, lengths: bytes):
        self.lengths = np.frombuffer(lengths, np.uint8)
        self.max_bits = int(self.lengths.max(initial=0))
        used_symbols = np.flatnonzero(self.lengths)
        symbols = used_symbols[np.argsort(self.lengths[used_symbols], kind="stable")]
        padding_bits = self.max_bits - self.lengths[symbols].astype(np.int64)
        self.words = np.zeros(len(self.lengths), np.uint64)
        self.words[symbols] = lengths_to_offsets(1 << padding_bits)[:-1] >> padding_bits
        self._table = np.repeat(symbols.astype(np.int32), 1 << padding_bits)

    def encode(
        self, symbols: np.ndarray, block_symbols: int
    ) -> tuple[bytes, np.ndarray]:
        """Return the packed codewords, most significant bit first, and each block's bit offset."""
        lengths = self.lengths[symbols]
        offsets = lengths_to_offsets(lengths)
        # Align each codeword in a 64-bit window that begins at the 32-bit word holding its first bit.
        word_indices = offsets[:-1] >> 5
        aligned = self.words[symbols] << (64 - (offsets[:-1] & 31) - lengths).astype(
            np.uint64
        )
        merged = np.add.reduceat(aligned, np.flatnonzero(run_start_mask(word_indices)))
        stream = np.zeros(len(merged) + 1, np.uint32)
        stream[:-1] = merged >> 32
        stream[1:] |= merged.astype(np.uint32)
        payload = stream.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8]
        return payload, offsets[:-1:block_symbols]

    def decode(
        self, payload: bytes, block_offsets: np.ndarray, block_symbols: int, count: int
    ) -> np.ndarray:
        """Decode the first `count` symbols from the blocks starting at the given bit offsets.

        Blocks are independent, so they are decoded in lockstep, with one table lookup per symbol.
        """
        padded = payload + bytes(4 * (block_symbols + 1))
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(np.int64)
        shift = 32 - self.max_bits
        mask = (1 << self.max_bits) - 1
        bit_pos = block_offsets.astype(np.int64)
        symbols = np.empty((min(block_symbols, count), len(bit_pos)), np.int32)
        for row in symbols:
            self._table.take(
                windows[bit_pos >> 3] >> (shift - (bit_pos & 7)) & mask,
                out=row,
                mode="clip",
            )
            bit_pos += self.lengths[row]
        return symbols.T.ravel()[:count]
