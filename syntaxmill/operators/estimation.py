"""Estimate a grammar and a lexicon from parse trees by relative frequency.

Counting and estimation are separate steps. Counts (`n`) are additive, so they can be weighted,
stored per fold or accumulated over a stream. A separate model is estimated for each combination
of `group_cols` values.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    flatten,
    lit,
    log,
    lower,
    split,
    transform,
    when,
)

from syntaxmill.chart.grammar import COST_SCALE
from syntaxmill.functions import trees
from syntaxmill.functions.binding import let, prepend, make_struct
from syntaxmill.functions.tokens import UNKNOWN, word_shape
from syntaxmill.operators import treebank
from syntaxmill.operators.counting import with_group_fraction
from syntaxmill.session import register_modules_by_value

register_modules_by_value(sys.modules[__name__])


def probability_to_cost(probability: Column) -> Column:
    """Convert a probability to an integer cost (scaled negative log probability)."""
    return F.round(-COST_SCALE * log(probability)).cast("bigint")


def estimate_conditional_probabilities(
    counts: DataFrame, condition_cols: list[str], outcome_col: str
) -> DataFrame:
    """Sum `n` per outcome and compute its `probability` and `cost` given `condition_cols`."""
    totals = counts.groupBy(*condition_cols, outcome_col).agg(F.sum("n").alias("n"))
    probabilities = with_group_fraction(totals, condition_cols, "probability")
    return probabilities.withColumn("cost", probability_to_cost(col("probability")))


def _count_rules_in_batch(batch: pa.RecordBatch, group_cols: Sequence[str]) -> pa.Table:
    """Sum `n` per rule in a batch of trees, returning `rhs` as a space-separated string.

    Siblings are contiguous after a stable sort by depth. In the original order, the first sibling
    immediately follows its parent.
    """
    nodes = pc.split_pattern(pc.ascii_ltrim(batch["bracket"], "("), " (")
    node_texts = nodes.flatten()
    labels = pc.list_element(pc.split_pattern(node_texts, " ", max_splits=1), 0)
    n_closed = pc.count_substring(node_texts, ")").to_numpy()
    depth = np.arange(len(node_texts)) - n_closed.cumsum() + n_closed
    children = np.argsort(depth, stable=True)[np.count_nonzero(depth == 0) :]
    offsets = np.flatnonzero(n_closed[children - 1] == 0)
    siblings = pa.ListArray.from_arrays(
        np.append(offsets, len(children)), labels.take(children)
    )
    parents = children[offsets] - 1
    tree_indices = pc.list_parent_indices(nodes).take(parents)
    rule_cols = {"lhs": labels.take(parents), "rhs": pc.binary_join(siblings, " ")}
    occurrences = pa.table(
        {name: batch[name].take(tree_indices) for name in [*group_cols, "n"]}
        | rule_cols
    )
    counts = occurrences.group_by(
        [*group_cols, *rule_cols], use_threads=False
    ).aggregate([("n", "sum")])
    return counts.select([*group_cols, *rule_cols, "n_sum"]).rename_columns(
        [*group_cols, *rule_cols, "n"]
    )


def count_rules(
    trees_df: DataFrame, group_cols: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Count each rule (`lhs`, `rhs` array), optionally weighting trees by the `weight` column."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _count_rules_in_batch(batch, group_cols).to_batches()

    one = lit(1).cast("bigint")
    weighted = trees_df.select(
        *group_cols, "bracket", (col(weight) * one if weight else one).alias("n")
    )
    rule_cols = (col("bracket").alias(name) for name in ("lhs", "rhs"))
    counts = weighted.mapInArrow(
        count_batches, weighted.select(*group_cols, *rule_cols, "n").schema
    )
    totals = counts.groupBy(*group_cols, "lhs", "rhs").agg(F.sum("n").alias("n"))
    return totals.withColumn("rhs", split("rhs", " "))


def count_words(trees_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count occurrences of each (`word`, `tag`) pair, preserving case."""
    return (
        treebank.tags(trees_df)
        .groupBy(*group_cols, "word", "tag")
        .agg(count("*").alias("n"))
    )


def estimate_rules(rule_counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum `n` per rule and compute its `probability` and `cost` given its `lhs`."""
    return estimate_conditional_probabilities(rule_counts, [*group_cols, "lhs"], "rhs")


def word_keys(word: Column, n_seen: Column) -> Column:
    """Return a word's lexicon keys. Words seen once also count toward the unknown-word keys."""
    singleton_keys = array_compact(array(lower(word), word_shape(word), lit(UNKNOWN)))
    return when(n_seen == 1, singleton_keys).otherwise(array(lower(word)))


def count_keys(word_counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Explode word counts into unaggregated (`word_key`, `tag`) counts."""
    # Frequent words do not skew this window: there is only one row per spelling and tag.
    n_seen = F.sum("n").over(Window.partitionBy(*group_cols, lower("word")))
    keys = explode(word_keys(col("word"), col("n_seen"))).alias("word_key")
    return word_counts.withColumn("n_seen", n_seen).select(
        *group_cols, keys, "tag", "n"
    )


def estimate_lexicon(
    word_counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each `word_key`'s count `n`, and its `probability` and `cost` given the `tag`."""
    lexicon = estimate_conditional_probabilities(
        count_keys(word_counts, group_cols), [*group_cols, "tag"], "word_key"
    )
    return lexicon.select(*group_cols, "word_key", "tag", "n", "probability", "cost")


def estimate_rules_by_parent(trees_df: DataFrame) -> DataFrame:
    """Estimate rule probabilities given `lhs` and the `parent` label ('' for the root)."""

    def make_rule(parent: Column, phrase: Column) -> Column:
        return make_struct(parent=parent, lhs=phrase.label, rhs=phrase.children.label)

    def extract_rules(phrases: Column) -> Column:
        def extract_child_rules(parent: Column) -> Column:
            subphrases = F.filter(parent.children, lambda child: child.word.isNull())
            return transform(
                subphrases,
                lambda c: make_rule(parent.label, phrases[trees.phrase_index(c)]),
            )

        return prepend(
            make_rule(lit(""), phrases[0]),
            flatten(transform(phrases, extract_child_rules)),
        )

    occurrences = treebank.explode_tree_records(
        trees_df, let(trees.phrases("bracket"), extract_rules)
    )
    return estimate_conditional_probabilities(
        occurrences.withColumn("n", lit(1)), ["parent", "lhs"], "rhs"
    )


def reestimate_rules(rules: DataFrame, rule_counts: DataFrame) -> DataFrame:
    """Update each rule's `n` and `cost` from new counts.

    Costs use add-one smoothing so that no rule gets zero probability; `n` is the raw count.
    """
    with_counts = rules.select("rule_id", "lhs", "rhs").join(
        rule_counts, ["lhs", "rhs"], "left"
    )
    smoothed = with_group_fraction(
        with_counts.withColumn("n", coalesce("n", lit(0)) + 1), ["lhs"]
    )
    return smoothed.select(
        "rule_id",
        "lhs",
        "rhs",
        (col("n") - 1).alias("n"),
        probability_to_cost(col("share")).alias("cost"),
    )
