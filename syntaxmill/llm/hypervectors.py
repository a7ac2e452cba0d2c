"""Encode texts as sums of random bipolar (+1/-1) hypervectors for language identification.

Each letter is assigned a random vector. An n-gram vector is the element-wise product of its letter
vectors, each rotated once per following letter. A text vector is the sum of its n-gram vectors
(Joshi et al., 2016).

Signs are bit-packed, with 1 meaning negative, so a product is an XOR of 64 dimensions at a time and
a sum is computed from bit counts. The cost per letter is therefore the same in every script.
"""

import unicodedata
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from syntaxmill.llm import arrays

WORD_BITS = 64
BOUNDARY = " "
# Counts over RUN_LENGTH vectors fill exactly six bits, and RUNS_AT_ONCE runs fit in a core's cache.
RUN_LENGTH, RUNS_AT_ONCE = 63, 64


class HypervectorSpace(NamedTuple):
    """Hypervector settings: `dimensions` is a multiple of 64, and `order` is the n-gram length."""

    dimensions: int = 2048
    order: int = 3
    seed: int = 0

    def letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        """Hash each code point to a bit-packed vector, so that no lookup table is needed."""
        seeds = arrays.mix64(
            arrays.mix64(code_points.astype(np.uint64)) + np.uint64(self.seed)
        )
        return arrays.mix64(
            seeds[:, None] + np.arange(self.dimensions // WORD_BITS, dtype=np.uint64)
        )


class _Spelling(NamedTuple):
    """Texts encoded as one array of indices into `alphabet`, with per-text offsets."""

    alphabet: np.ndarray
    symbols: np.ndarray
    bounds: np.ndarray
    has_letter: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None]) -> "_Spelling":
        """Encode lowercased NFC letters and marks, with one boundary around and between words."""
        normalized = (
            unicodedata.normalize("NFC", text or "").lower() for text in texts
        )
        padded = [f"{BOUNDARY}{text}{BOUNDARY}" for text in normalized]
        starts = arrays.lengths_to_offsets([len(text) for text in padded])[:-1]
        codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)

        distinct_codes = np.flatnonzero(np.bincount(codes))
        categories = np.array(
            [unicodedata.category(chr(code))[0] for code in distinct_codes]
        )
        marks = distinct_codes[categories == "M"]
        letters = distinct_codes[categories == "L"]
        alphabet = np.concatenate([[ord(BOUNDARY)], marks, letters])
        code_to_symbol = np.zeros(
            distinct_codes[-1] + 1, np.min_scalar_type(len(alphabet))
        )
        code_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols = code_to_symbol[codes]

        keep_mask = (symbols | np.roll(symbols, 1)) > 0
        keep_mask[starts] = True
        offsets = arrays.lengths_to_offsets(
            np.add.reduceat(keep_mask, starts, dtype=np.int64)
        )
        has_letter = np.maximum.reduceat(symbols, starts) > len(marks)
        return cls(alphabet, symbols[keep_mask], offsets, has_letter)


def _count_bits(vectors: np.ndarray) -> np.ndarray:
    """Count the set bits in each dimension across the `RUN_LENGTH` vectors of each run.

    Full adders reduce three vectors of equal weight to a sum of that weight and a carry of twice
    that weight.
    """
    counts, weight = 0, 1
    while len(vectors):
        sum_bits, carries = vectors[0], []
        for a, b in zip(vectors[1::2], vectors[2::2]):
            half_sum = a ^ b
            carries.append((a & b) | (half_sum & sum_bits))
            sum_bits = sum_bits ^ half_sum
        counts += np.unpackbits(
            sum_bits.view(np.uint8), axis=1, bitorder="little"
        ) * np.uint8(weight)
        vectors, weight = carries, 2 * weight
    return counts


def bundle(texts: list[str | None], space: HypervectorSpace) -> np.ndarray:
    """Return the exact sum of each text's n-gram vectors, or zeros if the text has no letters.

    Texts shorter than one n-gram are padded with boundary symbols.
    """
    alphabet, symbols, offsets, has_letter = _Spelling.of(texts)
    letter_vectors = space.letter_vectors(alphabet)
    rotated = [
        np.roll(letter_vectors, space.order - 1 - k, axis=1) for k in range(space.order)
    ]
    n_grams = has_letter * np.maximum(np.diff(offsets) - space.order + 1, 1)
    n_runs = -(-n_grams // RUN_LENGTH)
    text_indices = arrays.parent_indices(n_runs)
    run_indices = arrays.concat_ranges(0, n_runs)

    n_negative = np.zeros((len(texts), space.dimensions), np.int64)
    for i in range(0, len(text_indices), RUNS_AT_ONCE):
        text_idx, run_idx = (
            column[i : i + RUNS_AT_ONCE] for column in (text_indices, run_indices)
        )
        gram_idx = run_idx * RUN_LENGTH + np.arange(RUN_LENGTH)[:, None]
        start = offsets[text_idx] + gram_idx
        last = offsets[text_idx + 1] - 1
        gram_vectors = rotated[0].take(symbols[np.minimum(start, last)], axis=0)
        for k in range(1, space.order):
            gram_vectors ^= rotated[k].take(
                symbols[np.minimum(start + k, last)], axis=0
            )
        gram_vectors[gram_idx >= n_grams[text_idx]] = 0
        counts = _count_bits(gram_vectors)
        for lo, hi in pairwise([*arrays.run_starts(text_idx), len(text_idx)]):
            n_negative[text_idx[lo]] += counts[lo:hi].sum(axis=0, dtype=np.uint16)
    return n_grams[:, None] - 2 * n_negative
