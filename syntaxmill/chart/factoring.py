"""Left-factor a grammar: share prefixes among a label's rules to get the same trees in fewer steps.

A larger treebank mostly adds variants of existing rules. Giving each variant its own tail symbol
would increase both the steps per block and, by making charts larger, the number of blocks.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa

from syntaxmill.chart.grammar import CHAIN, PAIR, ChartGrammar

# Factoring is repeated in every task, so skip it for grammars with more steps than this.
MAX_FACTORED_STEPS = 100_000

STEP_COLUMNS = ["kind", "parent", "left", "right", "cost", "opening", "closing"]

# The sequences of named symbols that a symbol can expand to, with their costs.
ChildSequences = list[tuple[tuple[int, ...], int]]


def _group_rules_by_parent(
    grammar: ChartGrammar, n_words: int
) -> dict[tuple[int, str, str], ChildSequences]:
    """Group the multi-child rules that fit within `n_words` words by parent and brackets."""
    columns = grammar.parent, grammar.left, grammar.right, grammar.cost
    steps = list(zip(*(column[grammar.pairs].tolist() for column in columns)))
    tails = {
        parent: (left, right)
        for parent, left, right, _ in steps
        if parent >= grammar.n_named
    }
    rules = defaultdict(list)
    for step, (parent, left, right, cost) in zip(grammar.pairs, steps):
        if (
            parent not in tails
            and grammar.shortest[left] + grammar.shortest[right] <= n_words
        ):
            children = [left, right]
            while children[-1] in tails:
                children[-1:] = tails[children[-1]]
            brackets = grammar.opening[step], grammar.closing[step]
            rules[parent, *brackets].append((tuple(children), cost))
    return rules


def factor_grammar(grammar: ChartGrammar, n_words: int) -> ChartGrammar:
    """Left-factor a grammar, preserving trees and costs up to `n_words` words but not rule ids.

    A tail symbol represents all suffixes of a shared prefix, each with its cost relative to the
    cheapest suffix. Identical tails share one symbol.
    """
    if len(grammar.cost) > MAX_FACTORED_STEPS or grammar.n_named == len(
        grammar.symbols
    ):
        return grammar
    tails = {}
    pending = list(_group_rules_by_parent(grammar, n_words).items())
    chains = (
        getattr(grammar, name)[grammar.chains].tolist() for name in STEP_COLUMNS[1:]
    )
    steps = [
        (CHAIN, lhs, *rest) for lhs, *rest in zip(*chains) if lhs < grammar.n_named
    ]
    while pending:
        (parent, *brackets), sequences = pending.pop()
        by_first_child = defaultdict(list)
        for children, cost in sequences:
            if len(children) == 2:
                steps.append((PAIR, parent, *children, cost, *brackets))
            else:
                by_first_child[children[0]].append((children[1:], cost))
        for first_child, suffixes in by_first_child.items():
            min_cost = min(cost for _, cost in suffixes)
            tail = tuple(sorted((suffix, cost - min_cost) for suffix, cost in suffixes))
            if tail not in tails:
                tails[tail] = symbol = grammar.n_named + len(tails)
                steps.append((CHAIN, symbol, symbol, symbol, 0, "", ""))
                pending.append(((symbol, "", ""), tail))
            steps.append((PAIR, parent, first_child, tails[tail], min_cost, *brackets))

    symbols = _build_symbol_table(grammar, list(tails), n_words)
    columns = dict(zip(STEP_COLUMNS, map(pa.array, zip(*steps))))
    columns |= {
        col: symbols["symbol"].take(columns[col]) for col in ("parent", "left", "right")
    }
    columns["rule_id"] = pa.nulls(len(steps), pa.int64())
    return ChartGrammar(
        symbols, pa.table(columns), grammar.symbols[grammar.top], grammar.k
    )


def _build_symbol_table(
    grammar: ChartGrammar, tails: list[ChildSequences], n_words: int
) -> pa.Table:
    """Build a table of the grammar's unchanged named symbols followed by the new tail symbols."""
    named = slice(grammar.n_named)
    shortest = grammar.shortest[named].tolist()
    longest = grammar.longest[named].tolist()
    for tail in tails:
        shortest.append(
            min(sum(shortest[child] for child in suffix) for suffix, _ in tail)
        )
        max_width = max(sum(longest[child] for child in suffix) for suffix, _ in tail)
        longest.append(min(max_width, n_words))
    return pa.table(
        {
            "symbol": grammar.symbols[named]
            + [f"(tail {n})" for n in range(len(tails))],
            "is_tail": np.arange(len(shortest)) >= grammar.n_named,
            "is_label": grammar.is_label[named].tolist() + [False] * len(tails),
            "shortest": shortest,
            "longest": longest,
        }
    )
