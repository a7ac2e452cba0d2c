"""Array representation of a compiled grammar's tables, for indexing by the chart parser."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Costs are -COST_SCALE * log(probability), stored as integers so that sums are exact.
COST_SCALE = 1_000_000
INFINITE_COST = 2**61

# Step kinds: a binary rule, a complete chain of unary rules, and a single unary rule.
PAIR, CHAIN, LINK = range(3)


def _sort_table(table: pa.Table, *columns: str) -> pa.Table:
    return table.sort_by([(name, "ascending") for name in columns])


def _columns_to_numpy(table: pa.Table, *columns: str) -> list[np.ndarray]:
    return [table[name].to_numpy() for name in columns]


class ChartGrammar:
    """Arrays built from `operators.chart_tables` for finding the `k` best trees rooted at `top`.

    Steps are parallel arrays. `pairs` and `chains` hold the indices of each kind, sorted by parent.
    The first `n_named` symbols appear in the original rules; the rest are their tail symbols.
    A symbol spans between `shortest` and `longest` words. `rule_no` is an index into `rule_ids`.
    """

    def __init__(self, symbols: pa.Table, steps: pa.Table, top: str, k: int = 1):
        symbols = _sort_table(symbols, "is_tail", "symbol")
        self.symbols = symbols["symbol"].to_pylist()
        is_tail, self.is_label = _columns_to_numpy(symbols, "is_tail", "is_label")
        self.shortest, self.longest = _columns_to_numpy(symbols, "shortest", "longest")
        self.k, self.top, self.n_named = (
            k,
            self.symbols.index(top),
            np.count_nonzero(~is_tail),
        )

        self.rule_ids = steps["rule_id"].drop_null().unique()
        cols = ["parent", "left", "right"]
        indices = {
            col: pc.index_in(steps[col], symbols["symbol"]).cast("int64")
            for col in cols
        }
        indices["rule_no"] = pc.index_in(steps["rule_id"], self.rule_ids).fill_null(-1)
        steps = pa.table(dict(zip(steps.column_names, steps.columns)) | indices)
        steps, is_link = (
            _sort_table(steps, "kind", *cols, "cost", "opening"),
            pc.field("kind") == LINK,
        )
        self._links = _columns_to_numpy(
            steps.filter(is_link), "rule_no", "parent", "left", "cost"
        )
        steps = steps.filter(~is_link)
        kind, self.parent, self.left, self.right = _columns_to_numpy(
            steps, "kind", *cols
        )
        self.cost, self.rule_no = _columns_to_numpy(steps, "cost", "rule_no")
        self.opening, self.closing = _columns_to_numpy(steps, "opening", "closing")
        self.pairs = np.flatnonzero(kind == PAIR)
        self.chains = np.flatnonzero(kind == CHAIN)

    @cached_property
    def most_per_word(self) -> int:
        """Upper bound on the per-word rule cost of a minimum-cost tree."""
        max_chain_cost = np.zeros(len(self.symbols), int)
        np.maximum.at(max_chain_cost, self.parent[self.chains], self.cost[self.chains])
        pair_cost = (
            self.cost + max_chain_cost[self.left] + max_chain_cost[self.right]
        )[self.pairs]
        return int(pair_cost.max(initial=max_chain_cost.max()))

    @cached_property
    def brackets(self) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """`opening` and `closing` as Arrow arrays, and a mask of the steps that emit brackets."""
        arrays = (
            pa.array(values, pa.large_string())
            for values in (self.opening, self.closing)
        )
        return *arrays, self.opening != ""

    def _by_right_child(self, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        steps = steps[np.argsort(self.right[steps], stable=True)]
        return steps, self.right[steps].searchsorted(np.arange(len(self.symbols) + 1))

    @cached_property
    def pairs_by_right(self) -> tuple[np.ndarray, np.ndarray]:
        """Binary steps sorted by right child, and each symbol's start offset."""
        return self._by_right_child(self.pairs)

    @cached_property
    def chains_by_foot(self) -> tuple[np.ndarray, np.ndarray]:
        """Chains between distinct symbols, sorted by bottom symbol, and each symbol's offset."""
        return self._by_right_child(
            self.chains[(self.parent != self.left)[self.chains]]
        )

    def one_child_rules(self) -> list[tuple[int, int, int, float]]:
        """Return `(rule_no, parent, child, probability)` for each productive unary rule."""
        productive_symbols = set(self.parent[self.chains].tolist())
        return [
            (rule_no, parent, child, np.exp(-cost / COST_SCALE))
            for rule_no, parent, child, cost in zip(*self._links)
            if child in productive_symbols
        ]

    @cached_property
    def chain_sums(self) -> np.ndarray:
        """Total weight of all unary chains, including cycles, between any two named symbols."""
        sums = np.eye(self.n_named, dtype=np.longdouble)
        power = np.zeros_like(sums)
        for _, parent, child, probability in self.one_child_rules():
            power[parent, child] = probability
        while np.any(sums + (delta := sums @ power) > sums):
            sums, power = sums + delta, power @ power
            if sums.max() > 1e12:
                raise ValueError(
                    "a cycle of one-child rules has a probability of 1 or more"
                )
        return sums
