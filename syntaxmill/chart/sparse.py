"""Sparse CKY parsing: work scales with the constituents found rather than with grammar size.

Each span width uses the same few array operations, over all steps whose right child has been found.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from syntaxmill.chart.table import Chart, iter_range_chunks, select

# Bounds per-task memory regardless of how many steps the grammar has per symbol.
MAX_WAITING = 2**21


class ChartCapacityError(Exception):
    """Raised when a multi-unit chart exceeds `MAX_WAITING` pending steps and needs fewer units."""


class _PendingSteps(NamedTuple):
    """Steps with a matched right child, which try one left child per width up to `last`.

    `left` and `parent` are base cell indices, computed for a parent span of width zero.
    """

    left: np.ndarray
    parent: np.ndarray
    cost: np.ndarray
    last: np.ndarray


def _offer(chart: Chart, cells: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Update cells where the new cost is lower, and return the distinct newly reachable cells."""
    cells, costs = select(costs < chart.never, cells, costs)
    new_cells = np.sort(cells[chart.cells[cells] == chart.never])
    np.minimum.at(chart.cells, cells, costs.astype(chart.cells.dtype))
    return new_cells[np.diff(new_cells, prepend=-1) != 0]


def _apply_unary_chains(chart: Chart, cells: np.ndarray) -> np.ndarray:
    symbols, (steps, bounds) = chart.symbol_at(cells), chart.grammar.chains_by_foot
    offsets = cells - chart.row(symbols, 0)
    costs = chart.cells[cells]
    new_cells = [cells]
    for child, step_idx in iter_range_chunks(bounds[symbols], bounds[symbols + 1]):
        parents = offsets[child] + chart.row(chart.grammar.parent[steps[step_idx]], 0)
        new_cells.append(
            _offer(chart, parents, costs[child] + chart.step_cost[steps[step_idx]])
        )
    return np.concatenate(new_cells)


def _iter_pending_steps(
    chart: Chart, rights: np.ndarray, width: int
) -> Iterator[_PendingSteps]:
    """Yield steps with a right child in `rights`, skipping any missing a single-word left child."""
    grammar = chart.grammar
    symbols = chart.symbol_at(rights)
    offsets = rights - chart.row(symbols, width)
    starts = offsets // chart.n_units - chart.padding[offsets % chart.n_units]
    (steps, bounds), costs = grammar.pairs_by_right, chart.cells[rights]
    prev_word_base = chart.row(np.arange(len(grammar.symbols)), 1) - chart.n_units
    is_multiword = grammar.longest > 1
    for right, step_idx in iter_range_chunks(
        bounds[symbols], bounds[symbols + 1] * (starts > 0)
    ):
        left = grammar.left[step := steps[step_idx]]
        viable = is_multiword[left] | (
            chart.cells[prev_word_base[left] + offsets[right]] < chart.never
        )
        right, step, left = select(viable, right, step, left)
        stop = offsets[right] + width * chart.n_units
        yield _PendingSteps(
            chart.row(left, -width) + stop,
            chart.row(grammar.parent[step], 0) + stop,
            chart.step_cost[step] + costs[right],
            np.minimum(grammar.longest[left], starts[right]) + width,
        )


def _extend_pending_steps(
    chart: Chart, pending: _PendingSteps, new_steps: Iterator[_PendingSteps]
) -> _PendingSteps:
    parts, size = [pending], len(pending.last)
    for part in new_steps:
        parts.append(part)
        size += len(part.last)
        if size > MAX_WAITING and chart.n_units > 1:
            raise ChartCapacityError
    return _PendingSteps(*map(np.concatenate, zip(*parts)))


def fill_sparsely(chart: Chart) -> None:
    """Fill a new chart in place using sparse CKY, or raise `ChartCapacityError`."""
    chart.cells.fill(chart.never)
    pending = _PendingSteps(*np.empty((4, 0), np.int64))
    new_cells = _apply_unary_chains(
        chart, _offer(chart, chart.word_cells(), chart.word_cost)
    )
    for width in range(2, chart.n_words + 1):
        pending = _PendingSteps(*select(pending.last >= width, *pending))
        pending = _extend_pending_steps(
            chart, pending, _iter_pending_steps(chart, new_cells, width - 1)
        )
        offset = width * (chart.row_size - chart.n_units)
        left_cost = chart.cells[pending.left + offset]
        parent, cost, left_cost = select(
            left_cost < chart.never, pending.parent, pending.cost, left_cost
        )
        new_cells = _apply_unary_chains(
            chart, _offer(chart, parent + offset, cost + left_cost)
        )
