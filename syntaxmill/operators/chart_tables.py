"""Compile rules (`lhs`, `rhs` array, `cost`) and lexicon tags into the chart parser's tables.

Symbols containing a space are helper symbols and emit no brackets. Labels never contain spaces.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    col,
    explode,
    least,
    lit,
    repeat,
    size,
    when,
)

from syntaxmill.chart.grammar import CHAIN, LINK, PAIR
from syntaxmill.operators import compilation

# Part of the cache key for compiled tables. Increment it whenever their contents would change.
FORMAT_VERSION = 1
SYMBOLS_SCHEMA = (
    "symbol string, is_tail boolean, is_label boolean, shortest bigint, longest bigint"
)
STEPS_SCHEMA = (
    "kind int, parent string, left string, right string, cost bigint, rule_id bigint, "
    "opening string, closing string"
)

# Symbols that can span more than NARROW_WIDTH words are treated as unbounded.
NARROW_WIDTH = 16
UNLIMITED_WIDTH = 2**30
WIDTH_PASSES = 3


def is_label(symbol: Column) -> Column:
    return ~symbol.contains(" ")


def _as_steps(
    rows: DataFrame, kind: int, ends: list[Column | str], ancestors: Column
) -> DataFrame:
    """Project rows to `STEPS_SCHEMA`, wrapping their children in the brackets of `ancestors`."""
    labels = F.filter(ancestors, is_label)
    opening = array_join(array_prepend(labels, ""), " (")
    steps = rows.select(
        lit(kind), *ends, "cost", "rule_id", opening, repeat(lit(")"), size(labels))
    )
    return steps.toDF(
        "kind", "parent", "left", "right", "cost", "rule_id", "opening", "closing"
    )


def steps(rules: DataFrame, tags: DataFrame, k: int = 1) -> DataFrame:
    """Build the steps that derive a `parent` from `left` and `right` symbols for `k`-best parsing.

    A tree consists of binary steps (`PAIR`) and words, each under exactly one, possibly empty,
    unary chain (`CHAIN`). Chains and unary rules (`LINK`) store their bottom symbol in both `left`
    and `right`. `LINK` steps are only used to sum over all chains. Each `rule_id` appears on one
    `PAIR` or `LINK` step.
    """
    rules = rules.select("lhs", "rhs", "cost", compilation.rule_id())
    binary_rules = compilation.binarize(rules)
    unary_rules = rules.filter(size("rhs") == 1)
    bottom_symbols = (
        tags.select(col("tag").alias("foot"))
        .union(binary_rules.select("lhs"))
        .distinct()
    )
    empty_chains = bottom_symbols.selectExpr(
        "foot AS top", "foot", "array(foot) AS labels", "0L AS cost"
    )
    chains = compilation.best_chains(rules, k, prefer_short=False).join(
        bottom_symbols, "foot", "left_semi"
    )
    chains = chains.unionByName(empty_chains).withColumn(
        "rule_id", lit(None).cast("bigint")
    )
    child = col("rhs")[0]
    ancestors = F.slice("labels", 1, size("labels") - 1)
    return (
        _as_steps(
            binary_rules, PAIR, ["lhs", "left_label", "right_label"], array("lhs")
        )
        .union(_as_steps(chains, CHAIN, ["top", "foot", "foot"], ancestors))
        .union(_as_steps(unary_rules, LINK, ["lhs", child, child], array("lhs")))
    )


def _sum_sequence_widths(sequences: DataFrame, widths: DataFrame) -> DataFrame:
    """Sum the width bounds of the right-hand-side symbols for each `symbol` and `rhs`."""
    rhs_symbols = sequences.select("symbol", "rhs", explode("rhs").alias("member"))
    return (
        rhs_symbols.join(widths.withColumnRenamed("symbol", "member"), "member")
        .groupBy("symbol", "rhs")
        .agg(F.sum("shortest").alias("shortest"), F.sum("longest").alias("longest"))
        .drop("rhs")
    )


def _merge_width_bounds(widths: DataFrame) -> DataFrame:
    """Compute width bounds for each `symbol` that hold across all of its alternatives."""
    max_width = F.max("longest")
    return widths.groupBy("symbol").agg(
        least(F.min("shortest"), lit(UNLIMITED_WIDTH)).alias("shortest"),
        when(max_width > NARROW_WIDTH, UNLIMITED_WIDTH)
        .otherwise(max_width)
        .alias("longest"),
    )


def symbols(
    rules: DataFrame, tags: DataFrame, n_passes: int = WIDTH_PASSES
) -> DataFrame:
    """Return every symbol in `steps` with the span width bounds used to prune the chart.

    The bounds start loose and each pass tightens them by one level of rules. They are valid after
    any number of passes, so `n_passes` does not affect parse results.
    """
    productions = rules.select(col("lhs").alias("symbol"), "rhs").distinct()
    tag_widths = tags.selectExpr("tag AS symbol", "1L AS shortest", "1L AS longest")
    # Include every right-hand-side symbol. Undefined symbols end up with an empty width range.
    base_widths = tag_widths.union(
        rules.select(explode("rhs"), lit(UNLIMITED_WIDTH), lit(1))
    )
    symbol_widths = _merge_width_bounds(
        base_widths.union(rules.select("lhs", size("rhs"), lit(UNLIMITED_WIDTH)))
    )
    for _ in range(n_passes):
        symbol_widths = _merge_width_bounds(
            base_widths.union(_sum_sequence_widths(productions, symbol_widths))
        )
    suffix_widths = _merge_width_bounds(
        _sum_sequence_widths(
            compilation.rule_suffixes(rules).withColumnRenamed("lhs", "symbol"),
            symbol_widths,
        )
    )
    all_symbols = symbol_widths.withColumn("is_tail", lit(False)).union(
        suffix_widths.select("*", lit(True))
    )
    return all_symbols.withColumn("is_label", is_label(col("symbol")))
