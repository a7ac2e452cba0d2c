"""A file format that maps 64-bit keys to fixed-size entries using a minimal perfect hash function.

The function is a cascade of bit arrays (Limasset et al., 2017). Each key sets a bit in the first
level where it does not collide with another key, and its slot is that bit's rank: the number of set
bits before it. This maps n keys to slots 0 to n - 1, with under two probes per lookup on average.
Keys are not stored; a 32-bit fingerprint per slot is used to detect missing keys.

    header   level count, key count and cell count of each level         uint64 each
    cells    64 bits of a level and the number of set bits before them   uint64, uint32
    slots    a fingerprint and an entry
"""

import numpy as np
import pyarrow as pa

from syntaxmill.llm import arrays

BITS_PER_KEY = 2
WORD = np.dtype("<u8")
CELL = np.dtype([("bits", WORD), ("rank", "<u4")])
# A random read costs about as much as reading this many extra bytes sequentially.
BYTES_PER_SEEK = 2**16


def _slot_dtype(entry_dtype: np.dtype) -> np.dtype:
    return np.dtype([("fingerprint", "<u4"), ("entry", entry_dtype)])


def _hash_keys(keys: np.ndarray, seed: int) -> np.ndarray:
    return arrays.mix64(arrays.mix64(keys.view(np.uint64)) + np.uint64(seed))


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return _hash_keys(keys, 0).astype(np.uint32)


def _bit_positions(keys: np.ndarray, level: int, n_cells: int) -> np.ndarray:
    return (_hash_keys(keys, level + 1) % np.uint64(64 * n_cells)).astype(np.int64)


def build(keys: np.ndarray, entries: np.ndarray) -> bytes:
    """Serialize distinct 64-bit keys and their entries as a perfect hash file."""
    if len(np.unique(keys)) < len(keys):
        raise ValueError("the keys are not distinct")
    levels = []
    in_slot_order = []
    remaining = np.arange(len(keys))
    while len(remaining) or not levels:
        n_cells = BITS_PER_KEY * len(remaining) // 64 + 1
        positions = _bit_positions(keys[remaining], len(levels), n_cells)
        bits = np.bincount(positions, minlength=64 * n_cells) == 1
        is_collision_free = bits[positions]
        levels.append(np.packbits(bits, bitorder="little").view(WORD))
        in_slot_order.append(
            remaining[is_collision_free][np.argsort(positions[is_collision_free])]
        )
        remaining = remaining[~is_collision_free]

    header = np.array([len(levels), len(keys), *map(len, levels)], WORD)
    cells = np.empty(sum(map(len, levels)), CELL)
    cells["bits"] = np.concatenate(levels)
    cells["rank"] = arrays.lengths_to_offsets(
        np.bitwise_count(cells["bits"]).astype(np.int64)
    )[:-1]
    order = np.concatenate(in_slot_order)
    slots = np.empty(len(keys), _slot_dtype(entries.dtype))
    slots["fingerprint"], slots["entry"] = _fingerprints(keys[order]), entries[order]
    return header.tobytes() + cells.tobytes() + slots.tobytes()


class PerfectHashFile:
    """Reader for an open file created by `build`. Looking up a few keys takes a few small reads."""

    def __init__(self, file: pa.NativeFile, entry_dtype: np.dtype):
        self._file = file
        self._slot = _slot_dtype(entry_dtype)
        n_levels, self.n_keys = self._read(0, WORD, 2).tolist()
        self._levels = self._read(2 * WORD.itemsize, WORD, n_levels).tolist()
        header_bytes = (2 + n_levels) * WORD.itemsize
        self._starts = header_bytes + CELL.itemsize * arrays.lengths_to_offsets(
            self._levels
        )

    def _read(self, start: int, kind: np.dtype, n: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(n * kind.itemsize, start), kind)

    def _take(
        self, start: int, kind: np.dtype, n: int, indices: np.ndarray
    ) -> np.ndarray:
        """Read `indices` from a stored array of length `n`, using random reads or one full scan."""
        if len(indices) * BYTES_PER_SEEK > n * kind.itemsize:
            return self._read(start, kind, n)[indices]
        return np.array(
            [self._read(start + i * kind.itemsize, kind, 1)[0] for i in indices], kind
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Hash each key to its slot. A missing key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        remaining = np.arange(len(keys))
        for level, n_cells in enumerate(self._levels):
            cell_indices, bit_offsets = np.divmod(
                _bit_positions(keys[remaining], level, n_cells), 64
            )
            cells = self._take(self._starts[level], CELL, n_cells, cell_indices)
            mask = np.uint64(1) << bit_offsets.astype(np.uint64)
            is_set = (cells["bits"] & mask) != 0
            slots[remaining[is_set]] = (
                cells["rank"] + np.bitwise_count(cells["bits"] & (mask - 1))
            )[is_set]
            remaining = remaining[~is_set]
        return slots

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys found in the file and their entries."""
        slots = self.slots(keys)
        keys, slots = keys[slots >= 0], slots[slots >= 0]
        records = self._take(self._starts[-1], self._slot, self.n_keys, slots)
        is_found = records["fingerprint"] == _fingerprints(keys)
        return keys[is_found], records["entry"][is_found]
