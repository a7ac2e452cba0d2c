"""Dense CKY parsing: apply each rule to all start positions and units of a block at once."""

from collections import defaultdict

import numpy as np
from numpy.lib.stride_tricks import as_strided

from syntaxmill.chart.table import Chart


def _view_by_span_end(plane: np.ndarray) -> np.ndarray:
    """Return a view that maps `[width, stop]` to the plane's `[width, stop - width]`."""
    width_stride, start_stride, unit_stride = plane.strides
    return as_strided(
        plane, strides=(width_stride - start_stride, start_stride, unit_stride)
    )


class _PlaneEvaluator:
    """Fills a chart's planes, grouping the grammar's steps by how they are applied.

    A step is skipped until its children occur in some unit, so rare rules add no work for most
    blocks.
    """

    def __init__(self, chart: Chart):
        self.chart = chart
        self.grammar = chart.grammar
        self.n_words = chart.n_words
        self._either = chart.either
        self._both = chart.both
        self.planes = list(map(chart.plane, range(len(self.grammar.symbols))))
        self._by_stop = {}
        self._shortest = [self.n_words + 1] * len(self.planes)
        self._longest = self.grammar.longest.tolist()
        self._chains = defaultdict(list)
        for parent, child, _, cost in self._steps(self.grammar.chains_by_foot[0]):
            self._chains[child].append((parent, cost))

    def _steps(self, indices: np.ndarray) -> list[tuple[int, int, int, np.integer]]:
        symbol_cols = self.grammar.parent, self.grammar.left, self.grammar.right
        costs = self.chart.step_cost[indices].astype(self.chart.cells.dtype)
        return list(zip(*(column[indices].tolist() for column in symbol_cols), costs))

    def fill(self) -> None:
        self._start_rows(width=1)
        self.chart.put_words()
        self._finish_rows()
        self._group_pairs()
        for width in range(2, self.n_words + 1):
            self._start_rows(width)
            self._add_one_word(width)
            self._add_any_split(width)
            self._finish_rows()
        self.chart.shortest = np.array(self._shortest)

    def _start_rows(self, width: int) -> None:
        """Reset `_best`, which maps each symbol to its `[start, unit]` costs at this width."""
        self._width, self._best = width, {}
        for symbol, plane in enumerate(self.planes[: self.grammar.n_named]):
            if width < len(plane):
                self._best[symbol] = plane[width, :-width]
                self._best[symbol].fill(self.chart.never)

    def _offer(
        self, symbol: int, costs: np.ndarray, extra_cost: np.ndarray | np.integer
    ) -> None:
        if (best := self._best.get(symbol)) is None:
            best = self._best[symbol] = self.planes[symbol][self._width, : -self._width]
            best.fill(self.chart.never)
        self._either(best, self._both(costs, extra_cost), out=best)

    def _finish_rows(self) -> None:
        best = self._best
        width = self._width
        unreachable = self.chart.never
        child_costs = {
            child: best[child].copy() for child in self._chains if child in best
        }
        for child, costs in child_costs.items():
            for parent, cost in self._chains[child]:
                self._offer(parent, costs, cost)
        for symbol in self._by_stop.keys() - best.keys():
            if width <= self._longest[symbol]:
                self.planes[symbol][width, :-width] = unreachable
        for symbol in best.keys() - self._by_stop.keys():
            if self._either.reduce(best[symbol], axis=None) != unreachable:
                self._shortest[symbol] = width
                self._by_stop[symbol] = _view_by_span_end(self.planes[symbol])

    def _group_pairs(self) -> None:
        """Group binary steps, merging those that differ only in a single-word child.

        Most steps have such a child and therefore only one split point. Each merged group needs
        a row of costs, so merging stops once the groups use as much memory as the chart.
        """
        max_rows = len(self.chart.cells) // self.chart.row_size
        min_width = np.where(
            self.grammar.longest == 1, self._shortest, self.grammar.shortest
        ).tolist()
        self._word_first, self._word_last, self._any_split = {}, {}, defaultdict(list)
        for parent, left, right, cost in self._steps(self.grammar.pairs_by_right[0]):
            if min_width[left] + min_width[right] > self.n_words:
                continue
            has_capacity = len(self._word_first) + len(self._word_last) < max_rows
            if has_capacity and self._longest[left] == 1:
                self._merge_word(self._word_first, (parent, right), left, cost)
            elif has_capacity and self._longest[right] == 1:
                self._merge_word(self._word_last, (parent, left), right, cost)
            else:
                self._any_split[left, right].append((parent, cost))

    def _merge_word(
        self, groups: dict, key: tuple[int, int], tag: int, cost: np.integer
    ) -> None:
        costs = self._both(self.planes[tag][1, :-1], cost)
        groups[key] = (
            self._either(costs, groups[key], out=costs) if key in groups else costs
        )

    def _add_one_word(self, width: int) -> None:
        starts = slice(self.n_words - width + 1)
        for (parent, sibling), costs in self._word_first.items():
            if self._shortest[sibling] <= width - 1 <= self._longest[sibling]:
                self._offer(
                    parent, costs[starts], self._by_stop[sibling][width - 1, width:]
                )
        for (parent, sibling), costs in self._word_last.items():
            if self._shortest[sibling] <= width - 1 <= self._longest[sibling]:
                self._offer(
                    parent, self.planes[sibling][width - 1, starts], costs[width - 1 :]
                )

    def _add_any_split(self, width: int) -> None:
        for (left, right), parents in self._any_split.items():
            low = max(self._shortest[left], width - self._longest[right])
            high = min(self._longest[left], width - self._shortest[right]) + 1
            if low < high:
                left_costs = self.planes[left][low:high, :-width]
                right_costs = self._by_stop[right][
                    width - low : width - high : -1, width:
                ]
                child_costs = self._either.reduce(self._both(left_costs, right_costs))
                for parent, cost in parents:
                    self._offer(parent, child_costs, cost)


def fill_densely(chart: Chart) -> None:
    """Fill a new chart in place using dense CKY."""
    _PlaneEvaluator(chart).fill()
