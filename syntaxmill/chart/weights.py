"""Chart readers that sum over a unit's parse forest using inside and outside passes."""

import numpy as np
import pyarrow as pa

from syntaxmill.chart.forest import NULL_NODE, Forest, build_forest
from syntaxmill.chart.grammar import COST_SCALE, INFINITE_COST, ChartGrammar
from syntaxmill.chart.table import Chart


def _get_named_symbol_chains(grammar: ChartGrammar) -> np.ndarray:
    return grammar.chains[grammar.left[grammar.chains] < grammar.n_named]


def _compute_inside_weights(chart: Chart, forest: Forest) -> tuple:
    """Return each node's minimum cost and inside weight, and the edge weights for each level.

    Weights are relative to the node's best tree to avoid underflow on low-probability sentences.
    """
    grammar = chart.grammar
    # A chain step represents all unary chains between its endpoints. Their total weight is `mass`
    # times that of the best chain.
    mass = np.ones(len(grammar.cost))
    chains = _get_named_symbol_chains(grammar)
    log_chain_sums = np.log(
        grammar.chain_sums[grammar.parent[chains], grammar.left[chains]]
    )
    mass[chains] = np.exp(log_chain_sums + grammar.cost[chains] / COST_SCALE)
    cost = np.full(forest.n_nodes, INFINITE_COST)
    weight = np.zeros(forest.n_nodes)
    edge_weights = []
    cost[forest.leaves], weight[forest.leaves] = chart.block.cost, 1
    cost[NULL_NODE], weight[NULL_NODE] = 0, 1
    for step, parent, left, right in forest.levels:
        edge_costs = grammar.cost[step] + cost[left] + cost[right]
        np.minimum.at(cost, parent, edge_costs)
        relative_prob = np.exp((cost[parent] - edge_costs) / COST_SCALE)
        edge_weights.append(relative_prob * mass[step] * weight[left] * weight[right])
        np.add.at(weight, parent, edge_weights[-1])
    return cost, weight, edge_weights


def probabilities(chart: Chart, units: pa.RecordBatch) -> tuple[np.ndarray, dict]:
    """Return each unit's total log probability and the posterior probability of its best tree."""
    forest = build_forest(chart)
    cost, weight, _ = _compute_inside_weights(chart, forest)
    total = np.maximum(weight[forest.roots], 1)
    is_unparsed = forest.roots == NULL_NODE
    return np.arange(units.num_rows), {
        "log_prob": pa.array(
            np.log(total) - cost[forest.roots] / COST_SCALE, mask=is_unparsed
        ),
        "best_share": pa.array(1 / total, mask=is_unparsed),
    }


def _aggregate_by_rule(grammar: ChartGrammar, step_counts: np.ndarray) -> np.ndarray:
    """Convert expected step counts to expected rule counts.

    A unary rule receives a chain step's count in proportion to the weight of the chains using it.
    """
    rule_counts = np.zeros(len(grammar.rule_ids))
    is_rule = grammar.rule_no >= 0
    rule_counts[grammar.rule_no[is_rule]] = step_counts[is_rule]
    chains = _get_named_symbol_chains(grammar)
    chain_sums = grammar.chain_sums
    endpoints = (grammar.parent[chains], grammar.left[chains])
    counts_per_weight = np.zeros_like(chain_sums)
    counts_per_weight[endpoints] = step_counts[chains] / chain_sums[endpoints]
    context_weights = chain_sums.T @ counts_per_weight @ chain_sums.T
    for rule_no, parent, child, probability in grammar.one_child_rules():
        rule_counts[rule_no] = probability * context_weights[parent, child]
    return rule_counts


def rule_uses(chart: Chart, units: pa.RecordBatch) -> tuple[np.ndarray, dict]:
    """Return expected rule counts over the block's trees, weighting each unit by `n_places`."""
    grammar = chart.grammar
    forest = build_forest(chart)
    _, weight, edge_weights = _compute_inside_weights(chart, forest)
    node_counts = np.zeros(forest.n_nodes)
    step_counts = np.zeros(len(grammar.cost))
    node_counts[forest.roots] = units["n_places"].to_numpy()
    for (step, parent, left, right), level_weights in zip(
        forest.levels[::-1], edge_weights[::-1]
    ):
        edge_counts = node_counts[parent] * level_weights / weight[parent]
        for counts, indices in (
            (node_counts, left),
            (node_counts, right),
            (step_counts, step),
        ):
            np.add.at(counts, indices, edge_counts)

    rule_counts = _aggregate_by_rule(grammar, step_counts)
    return np.zeros(len(rule_counts), int), {
        "rule_id": grammar.rule_ids,
        "expected": rule_counts,
    }
