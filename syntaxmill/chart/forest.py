"""Extract the nodes and edges of complete parse trees by traversing a filled chart top-down."""

from typing import NamedTuple

import numpy as np

from syntaxmill.chart.grammar import INFINITE_COST
from syntaxmill.chart.table import (
    Chart,
    is_run_start,
    iter_chunk_slices,
    iter_range_chunks,
    expand_ranges,
    select,
)

NULL_NODE = 0


class Edges(NamedTuple):
    """Derivations of nodes by one grammar step. A unary chain's right child is `NULL_NODE`."""

    step: np.ndarray
    parent: np.ndarray
    left: np.ndarray
    right: np.ndarray


class Forest(NamedTuple):
    """A parse forest with edges grouped by level, bottom-up.

    It has one leaf per lexical entry and one root per unit, with `NULL_NODE` for missing ones.
    """

    n_nodes: int
    levels: list[Edges]
    leaves: np.ndarray
    roots: np.ndarray


def _deduplicate_cells(cells: np.ndarray) -> np.ndarray:
    sorted_cells = np.sort(cells)
    return sorted_cells[is_run_start(sorted_cells)]


def _matches(parents: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return expand_ranges(*_find_parent_ranges(parents, symbols))


def _find_parent_ranges(
    parents: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return parents.searchsorted(symbols), parents.searchsorted(symbols, "right")


def _top_k_cost_mask(
    node: np.ndarray, cost: np.ndarray, k: int | None, inf: int
) -> np.ndarray:
    """Flag candidates with one of their node's k lowest costs, or any finite cost if k is None."""
    if k is None:
        return cost < inf
    mask = np.zeros(len(cost), bool)
    cost = cost.astype(np.int64)
    for _ in range(k):
        min_cost = np.full(node.max(initial=0) + 1, inf - 1)
        np.minimum.at(min_cost, node, np.where(mask, INFINITE_COST, cost))
        mask = cost <= min_cost[node]
    return mask


def _build_unary_edges(
    chart: Chart, cells: np.ndarray, width: int, k: int | None
) -> list[np.ndarray]:
    grammar = chart.grammar
    symbols = chart.symbol_at(cells)
    _, chains = _matches(
        grammar.parent[len(grammar.pairs) :], np.flatnonzero(np.bincount(symbols))
    )
    steps = grammar.chains[chains]
    steps = steps[grammar.longest[grammar.left[steps]] >= width]
    offset = chart.row(grammar.left[steps], width) - chart.row(
        grammar.parent[steps], width
    )
    edges = []
    for node, step_idx in iter_range_chunks(
        *_find_parent_ranges(grammar.parent[steps], symbols)
    ):
        child = cells[node] + offset[step_idx]
        cost = chart.step_cost[steps[step_idx]] + chart.cells[child]
        mask = _top_k_cost_mask(node, cost, k, chart.never)
        edges.append(select(mask, steps[step_idx], cells[node], child))
    return list(map(np.concatenate, zip(*edges)))


def _build_binary_edges(
    chart: Chart, cells: np.ndarray, width: int, k: int | None
) -> list[np.ndarray]:
    """Build the binary edges for the given parent cells.

    A parent's many steps share only a few left children, so each left child is looked up once.
    """
    grammar = chart.grammar
    symbols = chart.symbol_at(cells)
    _, steps = _matches(
        grammar.parent[: len(grammar.pairs)], np.flatnonzero(np.bincount(symbols))
    )
    left_symbols = grammar.left[steps]
    right_symbols = grammar.right[steps]
    step_idx, splits = expand_ranges(
        np.maximum(
            chart.shortest[left_symbols], width - grammar.longest[right_symbols]
        ),
        np.minimum(grammar.longest[left_symbols], width - chart.shortest[right_symbols])
        + 1,
    )
    keys = (grammar.parent[steps] * len(grammar.symbols) + left_symbols)[
        step_idx
    ] * width + splits
    order = np.argsort(keys, stable=True)
    steps = steps[step_idx[order]]
    splits = splits[order]
    bounds = np.append(np.flatnonzero(is_run_start(keys[order])), len(order))
    base = chart.row(grammar.parent[steps], width)
    step_cost = chart.step_cost[steps]
    left_offset = (chart.row(grammar.left[steps], splits) - base)[bounds[:-1]]
    right_offset = (
        chart.row(grammar.right[steps], width - splits) + splits * chart.n_units - base
    )
    group_start, group_stop = _find_parent_ranges(
        grammar.parent[steps[bounds[:-1]]], symbols
    )
    edges = []
    for chunk in iter_chunk_slices(bounds[group_start], bounds[group_stop]):
        node, group = expand_ranges(group_start[chunk], group_stop[chunk])
        cell = cells[chunk][node]
        left_cost = chart.cells[cell + left_offset[group]]
        node, group, cell, left_cost = select(
            left_cost < chart.never, node, group, cell, left_cost
        )
        left_idx, idx = expand_ranges(bounds[group], bounds[group + 1])
        right_cost = chart.cells[cell[left_idx] + right_offset[idx]]
        left_idx, idx, right_cost = select(
            right_cost < chart.never, left_idx, idx, right_cost
        )
        cost = step_cost[idx] + left_cost[left_idx] + right_cost
        left_idx, idx = select(
            _top_k_cost_mask(node[left_idx], cost, k, chart.never), left_idx, idx
        )
        cell = cell[left_idx]
        offset = left_offset[group[left_idx]]
        edges.append(
            [steps[idx], cell, cell + offset, cell + right_offset[idx], splits[idx]]
        )
    return list(map(np.concatenate, zip(*edges)))


def build_forest(chart: Chart, k: int | None = None) -> Forest:
    """Build a forest containing each unit's `k` best trees, or all its trees if `k` is None.

    Each cell represents two nodes: `cell` at the top of a unary chain and `-cell` at the bottom.
    """
    roots = chart.roots()
    pending, widths = select(roots != NULL_NODE, roots, chart.block.lengths)
    levels, nodes = [], [np.array([NULL_NODE])]
    while width := int(widths.max(initial=0)):
        top_cells = _deduplicate_cells(pending[widths == width])
        step, parent, child = _build_unary_edges(chart, top_cells, width, k)
        levels.append(Edges(step, parent, -child, np.full(len(step), NULL_NODE)))
        bottom_cells = _deduplicate_cells(child)
        step, parent, left, right, split = _build_binary_edges(
            chart, bottom_cells, width, k
        )
        levels.append(Edges(step, -parent, left, right))
        nodes += [top_cells, -bottom_cells]
        pending = np.concatenate([pending[widths < width], left, right])
        widths = np.concatenate([widths[widths < width], split, width - split])

    # Sort as unsigned so that NULL_NODE comes first and keeps its id.
    node_keys = np.sort(np.concatenate(nodes).view(np.uint64))

    def get_ids(keys: np.ndarray) -> np.ndarray:
        idx = node_keys.searchsorted(keys.view(np.uint64), "right") - 1
        return idx * (node_keys[idx] == keys.view(np.uint64))

    levels = [
        Edges(step, *map(get_ids, keys))
        for step, *keys in reversed(levels)
        if len(step)
    ]
    return Forest(len(node_keys), levels, get_ids(-chart.word_cells()), get_ids(roots))
