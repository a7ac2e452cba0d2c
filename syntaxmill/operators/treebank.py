"""Validate tables of trees and explode them into nodes, tags, heads and edges.

The explode operators accept any DataFrame with a canonical `bracket` column (a treebank or parser
output) and pass its other columns through. They work row by row, so none of them shuffles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    conv,
    element_at,
    explode,
    flatten,
    inline,
    lit,
    sequence,
    sha2,
    substring,
    transform,
    when,
    zip_with,
)

from syntaxmill.functions import dependencies, trees
from syntaxmill.functions.binding import let, evaluate_once, prepend, make_struct
from syntaxmill.model import DependencyRules
from syntaxmill.session import repartition_if_needed

N_FOLDS = 4


def validate_trees(treebank: DataFrame) -> DataFrame:
    """Add each row's `status`, and for valid trees their `canonical` form and `n_words`."""
    tree = col("canonical")
    return (
        repartition_if_needed(treebank)
        .withColumn(
            "canonical", evaluate_once(trees.normalize_brackets(col("bracket")))
        )
        .withColumn("status", evaluate_once(trees.tree_status(tree)))
        .withColumn("canonical", when(col("status") == "valid", tree))
        .withColumn("n_words", trees.leaf_count(tree))
    )


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the valid rows from `validate_trees`, with `bracket` in canonical form."""
    valid = validated.filter(col("status") == "valid").withColumn(
        "bracket", col("canonical")
    )
    return valid.drop("canonical", "status", "n_words")


def filter_invalid(validated: DataFrame) -> DataFrame:
    """Return the invalid rows from `validate_trees`, with their original values and `status`."""
    return validated.filter(col("status") != "valid").drop("canonical", "n_words")


def valid_trees(treebank: DataFrame) -> DataFrame:
    """Return the valid trees of a treebank, in canonical form."""
    return filter_valid(validate_trees(treebank))


def with_folds(valid: DataFrame) -> DataFrame:
    """Assign a `fold` by hashing the sentence text, so duplicate sentences share a fold."""
    hex_digit = substring(sha2(trees.sentence(col("bracket")), 256), 1, 1)
    return valid.withColumn("fold", conv(hex_digit, 16, 10).cast("int") % N_FOLDS)


def replicate_to_training_folds(counts: DataFrame) -> DataFrame:
    """Replicate each row to every `fold` except its own, as training data for those folds."""
    all_folds = sequence(lit(0), lit(N_FOLDS - 1))
    return counts.withColumn("fold", explode(array_except(all_folds, array("fold"))))


def explode_tree_records(df: DataFrame, records: Column) -> DataFrame:
    """Explode an array of structs derived from the tree into rows, replacing `bracket`."""
    return df.select(
        *(name for name in df.columns if name != "bracket"), inline(records)
    )


def nodes(df: DataFrame) -> DataFrame:
    """Return one row per node.

    Adds `node_id` (in pre-order), `parent_id`, `depth`, `label`, `start`, `stop` and `word`.
    """

    def to_record(node: Column, parent_id: Column, word: Column) -> Column:
        fields = {name: node[name] for name in ("depth", "label", "start", "stop")}
        return make_struct(
            node_id=node.node_id, parent_id=parent_id, **fields, word=word
        )

    def flatten_nodes(phrases: Column) -> Column:
        children = transform(
            phrases,
            lambda p: transform(p.children, lambda c: to_record(c, p.node_id, c.word)),
        )
        root = to_record(phrases[0], lit(None).cast("int"), lit(None).cast("string"))
        return prepend(root, flatten(children))

    return explode_tree_records(df, let(trees.phrases("bracket"), flatten_nodes))


def tags(df: DataFrame) -> DataFrame:
    """Return one row per word: `idx` (1-based), `word` and `tag`."""
    indexed_words = transform(
        trees.tagged_words(col("bracket")),
        lambda leaf, i: make_struct(idx=i + 1, word=leaf.word, tag=leaf.tag),
    )
    return explode_tree_records(df, indexed_words)


def heads(df: DataFrame, rules: DependencyRules) -> DataFrame:
    """Return one row per phrase: `node_id`, `label`, `head_child_id`, `head_idx`, `head_word`."""

    def build_head_records(tree: Column) -> Column:
        return zip_with(
            tree.phrases,
            dependencies.find_heads(tree.phrases, rules.head_ranks),
            lambda phrase, head: make_struct(
                node_id=phrase.node_id,
                label=phrase.label,
                head_child_id=head.child_id,
                head_idx=head.idx,
                head_word=element_at(tree.words, head.idx),
            ),
        )

    return explode_tree_records(
        df, let(trees.phrases_and_words("bracket"), build_head_records)
    )


def basic_dependencies(df: DataFrame, rules: DependencyRules) -> DataFrame:
    """Return each word's incoming edge: `dep_idx`, `dep`, `relation`, `gov_idx` and `gov`."""
    return explode_tree_records(df, rules.basic("bracket")).drop("tag")


def collapsed_dependencies(df: DataFrame, rules: DependencyRules) -> DataFrame:
    """Return non-punctuation edges, collapsing prepositions and conjunctions into the relation."""
    edges = dependencies.drop_punctuation(rules.collapsed("bracket"))
    return explode_tree_records(df, edges).drop("tag")
