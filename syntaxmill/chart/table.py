"""Memory layout of the parse chart for a block of units. Populated by `dense` and `sparse`."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from syntaxmill.chart.grammar import COST_SCALE, INFINITE_COST, ChartGrammar

# Cost resolution of a quantized (`rough`) chart, which gives a range of about 2,000 nats.
QUANTIZATION_STEP = COST_SCALE // 16
MAX_QUANTIZED_COST = 2**14
# The number of (cell, step) pairs can far exceed the chart size, so enumerate them in chunks.
WAYS_AT_ONCE = 2**18


class Block(NamedTuple):
    """A batch of units: their lengths, and one entry per candidate tag of each word."""

    lengths: np.ndarray
    unit: np.ndarray
    position: np.ndarray
    tag: np.ndarray
    cost: np.ndarray


def cells_per_unit(grammar: ChartGrammar, n_words: int) -> np.ndarray:
    """Return each symbol's cell count in one unit's chart; 0 for rule tails too long to fit."""
    n_widths = np.minimum(grammar.longest, n_words) + 1
    n_widths[grammar.n_named :] *= grammar.shortest[grammar.n_named :] <= n_words
    return n_widths * (n_words + 1)


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range indices and values."""
    counts = np.maximum(stops - starts, 0)
    range_idx = np.arange(len(counts)).repeat(counts)
    return range_idx, np.arange(len(range_idx)) + (stops - counts.cumsum())[range_idx]


def iter_chunk_slices(starts: np.ndarray, stops: np.ndarray) -> Iterator[slice]:
    """Return one or more slices that group ranges into chunks of about `WAYS_AT_ONCE` values."""
    chunk_ids = np.maximum(stops - starts, 0).cumsum() // WAYS_AT_ONCE
    boundaries = (np.flatnonzero(chunk_ids[1:] != chunk_ids[:-1]) + 1).tolist()
    return map(slice, [0, *boundaries], [*boundaries, len(starts)])


def iter_range_chunks(
    starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the output of `expand_ranges` in chunks of about `WAYS_AT_ONCE` values.

    Always yields at least one chunk and never splits a range.
    """
    for chunk in iter_chunk_slices(starts, stops):
        range_idx, values = expand_ranges(starts[chunk], stops[chunk])
        yield range_idx + chunk.start, values


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    return np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]


def select(mask: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Filter parallel arrays to the rows where `mask` is true."""
    rows = mask.nonzero()[0]
    return [column[rows] for column in columns]


class Workspace:
    """A buffer reused across charts, since resetting memory is cheaper than allocating pages."""

    def __init__(self):
        self._bytes = np.empty(0, np.uint8)

    def cells(self, count: int, dtype: type) -> np.ndarray:
        """Return an uninitialized array, reusing the previous array's memory where possible."""
        size = count * np.dtype(dtype).itemsize
        if size > len(self._bytes):
            self._bytes = np.empty(size + size // 8, np.uint8)
        return self._bytes[:size].view(dtype)


class Chart:
    """The minimum cost of each symbol over each span, as `plane(symbol)[width, start, unit]`.

    Shorter units are left-padded with untagged words. All planes share the flat array `cells`,
    which is 32-bit when no cost can overflow. `never` is the sentinel for no parse.

    A `rough` chart is quantized to 16 bits. It rounds costs, stores them relative to each word's
    lowest-cost tag, and prunes any phrase whose cost is still out of range.
    `step_cost` and `word_cost` hold the grammar's and the block's costs on the chart's scale.

    A `narrow` chart stays 32-bit even if a tree's cost could overflow, which is rare in practice.
    Trees that overflow are pruned; all others keep their exact cost.

    No symbol spans fewer than `shortest` words in any unit, and a rule tail's cells for shorter
    spans may be uninitialized.
    """

    # Semiring operations: `either` combines alternatives and `both` combines children.
    either, both = np.minimum, np.add

    def __init__(
        self,
        grammar: ChartGrammar,
        block: Block,
        rough: bool = False,
        narrow: bool = False,
        workspace: Workspace | None = None,
    ):
        self._lay_out(grammar, block, len(block.lengths))
        self.step_cost = grammar.cost
        self.word_cost = block.cost
        self.never = (2**32 - 1 - int(grammar.cost.max())) // 2
        dtype = np.uint32
        self._most_per_word = grammar.most_per_word + int(block.cost.max())
        if rough:
            self._round_costs()
            self.never = (2**16 - 1 - int(self.step_cost.max())) // 2
            dtype = np.uint16
            max_cost_per_word = grammar.most_per_word // QUANTIZATION_STEP + 3
            self._most_per_word = max_cost_per_word + int(self.word_cost.max())
        elif (1 if narrow else self.n_words) * self._most_per_word >= self.never:
            self.never, dtype = INFINITE_COST, np.int64
        self.cells = (workspace or Workspace()).cells(self._firsts[-1], dtype)

    def _lay_out(self, grammar: ChartGrammar, block: Block, n_units: int) -> None:
        self.grammar, self.block, self.n_words = (
            grammar,
            block,
            int(block.lengths.max()),
        )
        self.n_units, self.padding = n_units, self.n_words - block.lengths
        self.row_size, self.shortest = (self.n_words + 1) * n_units, grammar.shortest
        sizes = cells_per_unit(grammar, self.n_words) * n_units
        self._firsts = np.append(0, sizes.cumsum())
        self._symbol_of_row = np.arange(len(sizes), dtype=np.int32).repeat(
            sizes // self.row_size
        )

    def _round_costs(self) -> None:
        offsets = self.place(self.block.unit, self.block.position)
        min_costs = np.full(self.row_size, INFINITE_COST)
        np.minimum.at(min_costs, offsets, self.word_cost)
        self.step_cost, self.word_cost = (
            np.minimum(
                (costs + QUANTIZATION_STEP // 2) // QUANTIZATION_STEP,
                MAX_QUANTIZED_COST,
            )
            for costs in (self.step_cost, self.word_cost - min_costs[offsets])
        )

    def plane(self, symbol: int) -> np.ndarray:
        """Return a view of one symbol's cells, indexed by width, start and unit."""
        cells = self.cells[self._firsts[symbol] : self._firsts[symbol + 1]]
        return cells.reshape(-1, self.n_words + 1, self.n_units)

    def place(self, unit: np.ndarray, position: np.ndarray | int) -> np.ndarray:
        """Return the offset of a unit's word within any row of any plane."""
        return (self.padding[unit] + position) * self.n_units + unit

    def row(self, symbol: np.ndarray | int, width: np.ndarray | int) -> np.ndarray:
        """Return the row offset in `cells` for a symbol and width. Add `place` to index a span."""
        return self._firsts[symbol] + width * self.row_size

    def symbol_at(self, cell: np.ndarray) -> np.ndarray:
        """Return the symbol whose plane contains each cell."""
        return self._symbol_of_row[cell // self.row_size]

    def roots(self) -> np.ndarray:
        """Return each unit's root cell index, or 0 if it has no complete parse."""
        widths = np.minimum(self.block.lengths, self.grammar.longest[self.grammar.top])
        cells = self.row(self.grammar.top, widths) + self.place(
            np.arange(self.n_units), 0
        )
        return cells * (
            (widths == self.block.lengths) & (self.cells[cells] < self.never)
        )

    def may_have_lost_trees(self) -> np.ndarray:
        """Return a mask of unparsed units whose trees may have been pruned by cost overflow."""
        return (self.roots() == 0) & (
            self.block.lengths * self._most_per_word >= self.never
        )

    def word_cells(self) -> np.ndarray:
        """Return the cell index of each entry in the block."""
        return self.row(self.block.tag, 1) + self.place(
            self.block.unit, self.block.position
        )

    def put_words(self) -> None:
        """Write the block's tag costs to the width-1 rows, which must already be cleared."""
        self.cells[self.word_cells()] = self.word_cost


class BitChart(Chart):
    """A boolean chart of whether each symbol can cover each span, packed eight units per byte."""

    either, both, never = np.bitwise_or, np.bitwise_and, 0

    def __init__(self, grammar: ChartGrammar, block: Block, workspace: Workspace):
        self._lay_out(grammar, block, (len(block.lengths) + 7) // 8)
        self.step_cost = np.full(len(grammar.cost), 0xFF)
        self.cells = workspace.cells(self._firsts[-1], np.uint8)

    def place(self, unit: np.ndarray, position: np.ndarray | int) -> np.ndarray:
        return (self.padding[unit] + position) * self.n_units + unit // 8

    def put_words(self) -> None:
        cells = self.word_cells()
        bits = self.block.unit & 7
        for bit in range(8):
            self.cells[cells[bits == bit]] |= 1 << bit

    def has_tree(self) -> np.ndarray:
        """Return a mask of the units that have a complete parse, regardless of cost."""
        lengths = self.block.lengths
        start_symbol = self.grammar.top
        units = np.arange(len(lengths))
        widths = np.minimum(lengths, self.grammar.longest[start_symbol])
        bits = self.cells[self.row(start_symbol, widths) + self.place(units, 0)] >> (
            units & 7
        )
        return (widths == lengths) & (bits & 1 == 1)
