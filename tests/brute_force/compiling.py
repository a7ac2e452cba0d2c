"""Compile rules into parser tables using a unary chain search and exact width bounds."""

import heapq
from collections import Counter, defaultdict
from typing import NamedTuple

import pyarrow as pa

from syntaxmill.chart.grammar import CHAIN, LINK, PAIR, ChartGrammar
from syntaxmill.operators.chart_tables import NARROW_WIDTH, UNLIMITED_WIDTH


class Rule(NamedTuple):
    lhs: str
    rhs: tuple[str, ...]
    cost: int


class Step(NamedTuple):
    kind: int
    parent: str
    left: str
    right: str
    cost: int
    rule_id: int | None
    opening: str
    closing: str


def collect_rules(grammar):
    rows = grammar.rules.select("lhs", "rhs", "cost").collect()
    return sorted(Rule(lhs, tuple(rhs), cost) for lhs, rhs, cost in rows)


def _format_brackets(*symbols):
    labels = [symbol for symbol in symbols if " " not in symbol]
    return "".join(f" ({label}" for label in labels), ")" * len(labels)


def _tail_symbol(labels):
    return "@" + " ".join(labels) if len(labels) > 1 else labels[0]


def _chains(rules, symbols, k):
    unary_rules = defaultdict(list)
    for lhs, rhs, cost in rules:
        if len(rhs) == 1:
            unary_rules[lhs].append((rhs[0], cost))
    chain_counts = Counter()
    heap = sorted((0, (symbol,)) for symbol in symbols)
    while heap:
        cost, chain = heapq.heappop(heap)
        top, bottom = chain[0], chain[-1]
        chain_counts[top, bottom] += 1
        if chain_counts[top, bottom] <= k:
            yield Step(
                CHAIN, top, bottom, bottom, cost, None, *_format_brackets(*chain[:-1])
            )
            for child, rule_cost in unary_rules[bottom]:
                heapq.heappush(heap, (cost + rule_cost, (*chain, child)))


def steps(rules, tags, k):
    """Compile rules into parser steps. Each rule's ID is its index in `rules`."""
    rule_steps = set()
    for rule_id, (lhs, rhs, cost) in enumerate(rules):
        kind, right = (PAIR, _tail_symbol(rhs[1:])) if len(rhs) > 1 else (LINK, rhs[0])
        rule_steps.add(
            Step(kind, lhs, rhs[0], right, cost, rule_id, *_format_brackets(lhs))
        )
        for i in range(1, len(rhs) - 1):
            rule_steps.add(
                Step(
                    PAIR,
                    _tail_symbol(rhs[i:]),
                    rhs[i],
                    _tail_symbol(rhs[i + 1 :]),
                    0,
                    None,
                    "",
                    "",
                )
            )
    bottom_symbols = {*tags, *(step.parent for step in rule_steps if step.kind == PAIR)}
    chains = _chains(rules, bottom_symbols.union(rule[0] for rule in rules), k)
    return [*rule_steps, *(chain for chain in chains if chain.left in bottom_symbols)]


def compute_width_bounds(steps, tags):
    """Return the minimum and maximum span width of each symbol, in words, as two mappings."""
    min_widths = defaultdict(lambda: UNLIMITED_WIDTH, dict.fromkeys(tags, 1))
    max_widths = defaultdict(lambda: 1)
    previous = None
    while previous != (previous := (dict(min_widths), dict(max_widths))):
        for kind, parent, left, right, *_ in steps:
            children = [left, right] if kind == PAIR else [left]
            min_widths[parent] = min(
                min_widths[parent], sum(min_widths[child] for child in children)
            )
            width = max(
                max_widths[parent], sum(max_widths[child] for child in children)
            )
            max_widths[parent] = width if width <= NARROW_WIDTH else UNLIMITED_WIDTH
    return min_widths, max_widths


def build_chart_grammar(rules, tags, start_symbol, k):
    all_steps = steps(rules, tags, k)
    min_widths, max_widths = compute_width_bounds(all_steps, tags)
    original_symbols = {start_symbol, *tags}.union(
        *({lhs, *rhs} for lhs, rhs, _ in rules)
    )
    symbols = [
        (
            name,
            name not in original_symbols,
            " " not in name,
            min_widths[name],
            max_widths[name],
        )
        for name in original_symbols.union(step.parent for step in all_steps)
    ]
    columns = ["symbol", "is_tail", "is_label", "shortest", "longest"]
    return ChartGrammar(
        _to_arrow_table(symbols, columns),
        _to_arrow_table(all_steps, Step._fields),
        start_symbol,
        k,
    )


def _to_arrow_table(rows, columns):
    return pa.table(list(map(list, zip(*rows))), list(columns))
