"""Render the trees of a parse forest as text, one level at a time, using Arrow."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from syntaxmill.chart.grammar import ChartGrammar


class TreeTextBuffer:
    """An append-only buffer of strings addressed by id. Id 0 is the empty string."""

    def __init__(self, grammar: ChartGrammar):
        self._grammar = grammar
        self._empty = pa.scalar("", pa.large_string())
        self._count = 1
        self._offsets = np.zeros(2**12, np.int64)
        self._bytes = np.empty(2**18, np.uint8)

    def take(self, text_ids: np.ndarray) -> pa.Array:
        """Return the strings with the given ids."""
        buffers = map(pa.py_buffer, (self._offsets, self._bytes))
        return pa.LargeStringArray.from_buffers(self._count, *buffers).take(text_ids)

    def add(self, texts: pa.Array) -> np.ndarray:
        """Append a newly computed (unsliced) array of strings and return their ids."""
        first_id = self._count
        used_bytes = self._offsets[self._count]
        if len(texts):
            _, offsets, data = texts.cast(pa.large_string()).buffers()
            ends = np.frombuffer(offsets, np.int64, len(texts) + 1)[1:]
            self._offsets = _write_with_resize(
                self._offsets, first_id + 1, used_bytes + ends
            )
            self._bytes = _write_with_resize(
                self._bytes, used_bytes, np.frombuffer(data, np.uint8, ends[-1])
            )
            self._count += len(texts)
        return np.arange(first_id, self._count)

    def join(self, step: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Concatenate each step's child strings inside its brackets and return the result ids.

        An empty unary chain reuses its child's id.
        """
        opening, closing, has_brackets = self._grammar.brackets
        text_ids = left.copy()
        new_rows = np.flatnonzero(has_brackets[step] | (right != 0))
        steps = pa.array(step[new_rows])
        children = self.take(np.append(left[new_rows], right[new_rows]))
        parts = (
            opening.take(steps),
            children[: len(new_rows)],
            children[len(new_rows) :],
            closing.take(steps),
        )
        text_ids[new_rows] = self.add(pc.binary_join_element_wise(*parts, self._empty))
        return text_ids

    def sorted_within(self, groups: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        """Return the ids sorted by group, then by text in code point order."""
        keys = pa.record_batch({"group": groups, "text": self.take(text_ids)})
        order = pc.sort_indices(keys, [("group", "ascending"), ("text", "ascending")])
        return text_ids[order.to_numpy()]


def _write_with_resize(array: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write `values` at `start` and return the array.

    If the values don't fit, reallocate it at twice the required size.
    """
    stop = start + len(values)
    if stop > len(array):
        array, old_array = np.empty(2 * stop, array.dtype), array
        array[:start] = old_array[:start]
    array[start:stop] = values
    return array
