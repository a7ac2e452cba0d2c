"""Rewriting and checking a table of rules (`lhs`, `rhs` array, `cost`) of any size, by joins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    bool_and,
    coalesce,
    col,
    concat,
    count_if,
    dense_rank,
    exp,
    explode,
    forall,
    lit,
    regexp_replace,
    size,
    transform,
    when,
    xxhash64,
)

from syntaxmill.chart.grammar import COST_SCALE
from syntaxmill.functions.trees import ROOT
from syntaxmill.scratch import checkpoint


def rule_id() -> Column:
    """An id that follows from a rule's two sides."""
    return xxhash64("lhs", "rhs").alias("rule_id")


def best_chains(rules: DataFrame, k: int = 1, prefer_short: bool = True) -> DataFrame:
    """`labels` and `cost` of the `k` cheapest chains of one-child rules per `top` and `foot`.

    Ties go to the fewest rules, if `prefer_short`, and then to the smallest written chain. Chains
    are joined to chains, so every step doubles the length that is covered. The best way from a
    label to itself takes no rule; it counts, but gets no row. No chain holds a label more than `k`
    times, which changes the result only where a cycle is free.
    """
    labels, child = col("labels"), col("rhs")[0]
    merit = ["cost", *([size(labels)] if prefer_short else []), array_join(labels, " ")]
    rank = dense_rank().over(Window.partitionBy("top", "foot").orderBy(*merit))

    def is_rare(label: Column) -> Column:
        return size(labels) - size(array_remove(labels, label)) <= k

    def cheapest(chains: DataFrame) -> DataFrame:
        chains = chains.toDF("top", "foot", "labels", "cost").filter(
            forall(labels, is_rare)
        )
        ranked = chains.withColumn("rank", rank).filter(f"rank <= {k}")
        return checkpoint(
            ranked.filter(f"top != foot OR rank < {k}").drop("rank").distinct()
        )

    links = rules.filter(size("rhs") == 1)
    best = cheapest(links.select("lhs", child, array("lhs", child), "cost"))
    reach = 1
    while not best.filter(size(labels) > reach).isEmpty():
        upper = best.toDF("top", "middle", "above", "cost_above")
        lower = best.toDF("middle", "foot", "below", "cost_below")
        joined = upper.join(lower, "middle").selectExpr(
            "top",
            "foot",
            "slice(above, 1, size(above) - 1) || below",
            "cost_above + cost_below",
        )
        best = cheapest(best.union(joined))
        reach = 2 * reach
    return best


def unary_closure(rules: DataFrame) -> DataFrame:
    """The cheapest `chain` of one-child rules from each `top` down to each other label `foot`.

    Ties go to the fewest rules, and then to the smallest written chain.
    """
    return best_chains(rules).selectExpr(
        "top",
        "foot",
        "array_join(labels, ' ') AS chain",
        "size(labels) - 1 AS n_rules",
        "cost",
    )


def fold_chains(rows: DataFrame, chains: DataFrame) -> DataFrame:
    """Each row as it is, and once more under the top of every chain that ends in its `lhs`.

    The chain's cost is added; `prefix` and `suffix` are the brackets around the row's children.
    An `lhs` with a space is a helper symbol, which has none.
    """
    above = chains.select(
        "top", col("foot").alias("lhs"), "chain", col("cost").alias("extra")
    )
    lifted = rows.join(above, "lhs").withColumns(
        {"lhs": col("top"), "cost": col("cost") + col("extra")}
    )
    own_label = when(col("lhs").contains(" "), "").otherwise(col("lhs"))
    both = rows.withColumn("chain", own_label).unionByName(lifted.drop("top", "extra"))
    return both.select(
        *(name for name in rows.columns if name != "cost"),
        regexp_replace("chain", "([^ ]+) ?", "($1 ").alias("prefix"),
        regexp_replace("chain", "[^ ]+ ?", ")").alias("suffix"),
        "cost",
    )


def _helper_symbol(labels: Column) -> Column:
    return concat(lit("@"), array_join(labels, " "))


def _split(labels: Column) -> list[Column]:
    rest = _helper_symbol(F.slice(labels, 2, size(labels)))
    right = when(size(labels) == 2, labels[1]).otherwise(rest)
    return [labels[0].alias("left_label"), right.alias("right_label")]


def rule_suffixes(rules: DataFrame) -> DataFrame:
    """A helper `lhs` for each `rhs` of two or more labels that ends a longer rule."""
    rhs = col("rhs")
    endings = transform(rhs, lambda _, i: F.slice(rhs, i + 2, size(rhs)))
    distinct = (
        rules.select(explode(endings).alias("rhs")).filter(size(rhs) > 1).distinct()
    )
    return distinct.select(_helper_symbol(rhs).alias("lhs"), rhs)


def binarize(rules: DataFrame) -> DataFrame:
    """The rules of several children, with a `left_label` and a `right_label` in place of `rhs`.

    `A -> B C D` becomes `A -> B @C D` and `@C D -> C D`. Rules that end alike share their helper
    rules, which are free and have null in any further column.
    """
    helpers = rule_suffixes(rules).withColumn("cost", lit(0).cast("bigint"))
    both = rules.filter(size("rhs") > 1).unionByName(helpers, allowMissingColumns=True)
    return both.select("lhs", *_split(col("rhs")), *rules.drop("lhs", "rhs").columns)


def compile_rules(rules: DataFrame, chains: DataFrame) -> DataFrame:
    """Rules with exactly two children, which carry the brackets that restore the original trees.

    Helper rules leave no bracket. One-child rules live on in the `chains` that are folded in.
    """
    return fold_chains(binarize(rules.select("lhs", "rhs", "cost")), chains)


def compile_lexicon(entries: DataFrame, chains: DataFrame) -> DataFrame:
    """Lexicon entries with the `lhs`, `prefix` and `suffix` of every chain above their tag."""
    return fold_chains(
        entries.select("word_key", "tag", col("tag").alias("lhs"), "cost"), chains
    )


def _propagate_symbol_flags(symbols: DataFrame, members: DataFrame) -> DataFrame:
    """One step of inference: reachability goes down the rules, productivity goes up."""
    parents = symbols.filter("reachable").select(col("symbol").alias("lhs"))
    reached = members.join(parents, "lhs").select(
        "symbol", lit(True).alias("reachable")
    )
    completed = (
        members.join(symbols, "symbol")
        .groupBy("lhs", "rhs")
        .agg(bool_and("productive").alias("productive"))
        .select(col("lhs").alias("symbol"), "productive")
    )
    facts = symbols.unionByName(reached, True).unionByName(completed, True)
    return facts.groupBy("symbol").agg(
        *(F.max(name).alias(name) for name in symbols.columns[1:])
    )


def audit_symbols(rules: DataFrame, entries: DataFrame) -> DataFrame:
    """Per `symbol`: whether it is `defined`, `reachable` and `productive`, and its total `mass`."""
    members = rules.select("lhs", "rhs", explode("rhs").alias("symbol"))
    mentions = (
        rules.select(col("lhs").alias("symbol"), lit("rule").alias("kind"), "cost")
        .union(entries.select("tag", lit("entry"), "cost"))
        .unionByName(members.select("symbol"), allowMissingColumns=True)
    )
    n_rules, n_entries = (count_if(col("kind") == kind) for kind in ("rule", "entry"))
    symbols = mentions.groupBy("symbol").agg(
        n_rules.alias("n_rules"),
        n_entries.alias("n_entries"),
        (n_rules + n_entries > 0).alias("defined"),
        (col("symbol") == ROOT).alias("reachable"),
        (n_entries > 0).alias("productive"),
        coalesce(F.sum(exp(-col("cost") / COST_SCALE)), lit(0.0)).alias("mass"),
    )
    n_known = None
    while True:
        symbols = checkpoint(symbols)
        n_facts = symbols.select(
            count_if("reachable") + count_if("productive")
        ).first()[0]
        if n_facts == n_known:
            return symbols
        n_known = n_facts
        symbols = _propagate_symbol_flags(symbols, members)
