"""Canonical, length-limited Huffman coding of token ids, vectorized with NumPy."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from tilltrip.llm.batches import to_binary_array, get_bytes_and_offsets, to_list_array
from tilltrip.tasks import lengths_to_offsets, concat_ranges, explode_lists

# A code is read from a 32-bit window that starts up to seven bits before it.
MAX_CODE_LENGTH = 25


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute the optimal code length for each token id, limited to ``max_bits``.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990). Unused ids get length 0.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"Cannot give {len(used_ids):,} ids codes of at most {max_bits} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights = counts[used_ids]

    leaf_masks, packages = [], weights[:0]
    for _ in range(max_bits):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        leaf_masks.append(order < len(used_ids))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code. Codes are assigned by (length, id), so lengths fully define it."""

    def __init__(self, lengths: np.ndarray, block_tokens: int):
        self.lengths = np.asarray(lengths, np.uint8)
        self.block_tokens = block_tokens
        self._bits = int(self.lengths.max(initial=1))
        used_ids = np.flatnonzero(self.lengths)
        self._ordered = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        self._spans = 1 << (self._bits - self.lengths[self._ordered].astype(np.int64))

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each token id, left-aligned in a 64-bit word."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ordered] = lengths_to_offsets(self._spans)[:-1].astype(
            np.uint64
        ) << (64 - self._bits)
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table from each ``_bits``-wide bit pattern to the id whose code prefixes it."""
        return np.repeat(self._ordered.astype(np.uint32), self._spans)

    def encode(
        self, ids: np.ndarray, counts: np.ndarray
    ) -> tuple[pa.Array, pa.ListArray]:
        """Encode consecutive non-empty sequences of ``counts`` ids, most significant bit first.

        Returns each sequence's payload and checkpoints (the bit offset of each of its blocks).
        """
        lengths = self.lengths.take(ids)
        seq_offsets = lengths_to_offsets(counts)
        seq_bits = np.add.reduceat(lengths, seq_offsets[:-1], dtype=np.int64)
        # Zero-pad each sequence to a byte boundary.
        lengths[seq_offsets[1:] - 1] += (-seq_bits % 8).astype(np.uint8)
        bit_offsets = lengths_to_offsets(lengths)[:-1]
        codes = self._codes.take(ids)
        shifts = (bit_offsets & 63).view(np.uint64)

        # Codes are shorter than 64 bits, so a code starts in every word except possibly the last,
        # and only a word's last code can overflow into the next word.
        first_idx = np.searchsorted(bit_offsets, np.arange(0, bit_offsets[-1] + 1, 64))
        last_idx = np.append(first_idx[1:], len(ids)) - 1
        words = np.append(
            np.bitwise_or.reduceat(codes >> shifts, first_idx), np.uint64(0)
        )
        words[1:] |= codes[last_idx] << (63 - shifts[last_idx]) << 1

        block_counts, block_offsets = self._blocks(counts)
        seq_starts = np.repeat(seq_offsets[:-1], block_counts)
        checkpoints = bit_offsets[seq_starts + block_offsets] - bit_offsets[seq_starts]
        return to_binary_array(words.astype(">u8"), (seq_bits + 7) // 8), to_list_array(
            checkpoints, block_counts
        )

    def decode(
        self, payloads: pa.Array, checkpoints: pa.Array, counts: np.ndarray
    ) -> np.ndarray:
        """Decode the first ``counts`` ids of each payload's blocks listed in ``checkpoints``.

        Blocks are independent, so each step decodes one id from every block at once.
        """
        data, byte_offsets = get_bytes_and_offsets(payloads)
        seq_indices, bit_offsets = explode_lists(checkpoints)
        positions = 8 * byte_offsets[seq_indices] + bit_offsets.to_numpy()
        num_steps = min(self.block_tokens, counts.max())
        padded = np.append(data, np.zeros(4 * num_steps + 4, np.uint8))
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )

        ids = np.empty((num_steps, len(positions)), np.uint32)
        mask = (1 << self._bits) - 1
        for step in range(num_steps):
            lookahead = windows.take(positions >> 3) >> (
                32 - self._bits - (positions & 7)
            )
            ids[step] = self._table.take(lookahead & mask, mode="clip")
            positions += self.lengths.take(ids[step])
        remaining = counts[seq_indices] - self._blocks(counts)[1]
        return ids.T[np.arange(num_steps) < remaining[:, None]]

    def decode_between(
        self,
        payloads: pa.Array,
        checkpoints: pa.Array,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Decode a non-empty token range from each payload, reading only the blocks it overlaps."""
        first_blocks, skip_counts = np.divmod(starts, self.block_tokens)
        counts = skip_counts + stops - starts
        block_counts, _ = self._blocks(counts)
        block_indices = concat_ranges(
            checkpoints.offsets.to_numpy()[:-1] + first_blocks, block_counts
        )
        ids = self.decode(
            payloads,
            to_list_array(checkpoints.values.take(block_indices), block_counts),
            counts,
        )
        return ids[
            concat_ranges(lengths_to_offsets(counts)[:-1] + skip_counts, stops - starts)
        ]

    def _blocks(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the block count per sequence and each block's token offset within its sequence."""
        block_counts = -(-counts // self.block_tokens)
        return (
            block_counts,
            concat_ranges(np.zeros_like(block_counts), block_counts)
            * self.block_tokens,
        )
