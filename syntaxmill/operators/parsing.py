"""Parse distinct units: best trees, k-best trees, charts, probabilities and expected rule counts.

The input has one row per `unit_id`, with its space-separated `words`. Additional columns are passed
through to the output, so weights and flags do not need to be joined back.

Units are parsed without repartitioning. The output of `corpus.distinct_units` is already
hash-partitioned; use `session.repartition_if_needed` for other inputs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, try_divide, when

from syntaxmill.chart import readout, weights
from syntaxmill.chart.grammar import ChartGrammar
from syntaxmill.chart.readout import read_best_trees, read_charts
from syntaxmill.functions.trees import ROOT, flat_tree, sentence
from syntaxmill.model import Grammar, Lexicon
from syntaxmill.operators import chart_tables, compilation, tagging

# A full parse forest is many times larger than its chart, so it is built in smaller blocks.
CELLS_FOR_ALL_TREES = readout.MAX_CELLS // 8

# A cover is any sequence of fragments. Each fragment costs more than any tree can, so the
# lowest-cost cover has the fewest fragments.
COVER_SYMBOL = "any pieces"
FRAGMENT_COST = 2**48

RANKED_TREES_SCHEMA = "rank int, cost bigint, gap bigint, bracket string"


def _read_charts(
    units: DataFrame,
    lexicon: Lexicon,
    get_chart_grammar: Callable[[], ChartGrammar],
    reader: readout.Reader,
    columns: str,
    **options,
) -> DataFrame:
    def kernel(batches: tagging.Batches) -> tagging.Batches:
        return read_charts(batches, get_chart_grammar(), reader, **options)

    return tagging.map_with_leaves(units, lexicon, kernel, columns)


def _cover_rules(grammar: Grammar) -> Callable[[], ChartGrammar]:
    label = col("lhs")
    rules = grammar.rules.select("lhs", "rhs", "cost")
    labels = rules.select(label).union(grammar.lexicon.entries.select("tag")).distinct()
    rhs = explode(array(array(label), array(label, lit(COVER_SYMBOL))))
    fragment_labels = labels.filter(chart_tables.is_label(label) & (label != ROOT))
    cover_rules = fragment_labels.select(lit(COVER_SYMBOL), rhs, lit(FRAGMENT_COST))
    return Grammar(rules.union(cover_rules), grammar.lexicon, top=COVER_SYMBOL).steps()


def parse(units: DataFrame, grammar: Grammar, rough: bool = False) -> DataFrame:
    """Return each unit's lowest-cost tree: `parsed`, `cost`, `bracket` and `n_unknown` words.

    Ties are broken by the smallest bracket string. An unparseable unit gets a null cost and a flat
    tree built from each word's lowest-cost tag.

    A `rough` parse searches with rounded costs and prunes very unlikely phrases, which halves the
    chart size. It parses the same units and reports each tree's exact cost, but may miss a tree
    whose cost is lower by less than the rounding error.
    """
    columns = "parsed boolean, cost bigint, bracket string, n_unknown bigint"
    get_chart_grammar = grammar.steps()
    tree = col("bracket")

    def kernel(batches: tagging.Batches) -> tagging.Batches:
        return read_best_trees(batches, get_chart_grammar(), rough)

    parses = tagging.map_with_leaves(units, grammar.lexicon, kernel, columns)
    return parses.withColumn(
        "bracket", when(col("parsed"), tree).otherwise(flat_tree(tree))
    )


def best_k(units: DataFrame, grammar: Grammar, k: int) -> DataFrame:
    """Return up to `k` trees per unit: 1-based `rank`, `cost`, `gap` to the best, and `bracket`."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    return _read_charts(
        units,
        grammar.lexicon,
        grammar.steps(k),
        readout.best_trees,
        RANKED_TREES_SCHEMA,
        max_cells=readout.MAX_CELLS // k,
    )


def unparsed_units(parses: DataFrame) -> DataFrame:
    """Return `unit_id` and `words` for the rows where `parse` fell back to a flat tree."""
    unparsed = parses.filter(~col("parsed"))
    return unparsed.select("unit_id", sentence(col("bracket")).alias("words"))


def cover_with_phrases(units: DataFrame, grammar: Grammar) -> DataFrame:
    """Cover each unit with the fewest subtrees, breaking ties by lowest cost.

    Returns `n_pieces`, `cost` and `bracket`.
    """
    rules = _cover_rules(grammar)
    return _read_charts(
        units, grammar.lexicon, rules, readout.best_trees, RANKED_TREES_SCHEMA
    ).select(
        *units.drop("words").columns,
        expr(f"int(cost div {FRAGMENT_COST})").alias("n_pieces"),
        (col("cost") % FRAGMENT_COST).alias("cost"),
        flat_tree(col("bracket")).alias("bracket"),
    )


def chart(units: DataFrame, grammar: Grammar) -> DataFrame:
    """Return the minimum `cost` of each `label` for each span from `start` up to `stop`."""
    units = units.select("unit_id", "words")
    columns = "start int, stop int, label string, cost bigint"
    return _read_charts(
        units, grammar.lexicon, grammar.steps(), readout.span_costs, columns
    )


def probabilities(units: DataFrame, grammar: Grammar) -> DataFrame:
    """Compute each unit's `log_prob` over all trees and the best tree's share, `best_share`.

    Both are null for an unparseable unit.
    """
    return _read_charts(
        units,
        grammar.lexicon,
        grammar.steps(),
        weights.probabilities,
        "log_prob double, best_share double",
        max_cells=CELLS_FOR_ALL_TREES,
    )


def expected_rule_uses(units: DataFrame, grammar: Grammar) -> DataFrame:
    """Return the rules with their `expected` counts over all trees and re-estimated `probability`.

    Units are weighted by `n_places`. Each task pre-aggregates, so it shuffles one row per rule.
    """
    partial_counts = _read_charts(
        units,
        grammar.lexicon,
        grammar.steps(),
        weights.rule_uses,
        "rule_id bigint, expected double",
        max_cells=CELLS_FOR_ALL_TREES,
    )
    totals = partial_counts.groupBy("rule_id").agg(F.sum("expected").alias("expected"))
    rule_lookup = grammar.rules.select("lhs", "rhs", compilation.rule_id())
    rule_counts = totals.join(rule_lookup, "rule_id").drop("rule_id")
    rules_with_counts = grammar.rules.join(rule_counts, ["lhs", "rhs"], "left")
    # The grammar fits in a single task, so a window over its rules is safe.
    probability = try_divide(
        "expected", F.sum("expected").over(Window.partitionBy("lhs"))
    )
    return rules_with_counts.fillna(0.0, ["expected"]).withColumn(
        "probability", probability
    )
