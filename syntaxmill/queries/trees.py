"""Queries for validating, converting, rendering and searching a treebank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from syntaxmill.functions import render
from syntaxmill.functions.binding import evaluate_once
from syntaxmill.functions.dependencies import drop_punctuation
from syntaxmill.functions.trees import leaf_count
from syntaxmill.model import DependencyRules
from syntaxmill.operators import tree_mining, treebank
from syntaxmill.plans import training
from syntaxmill.queries.inputs import read_valid_trees
from syntaxmill.scratch import new_scratch_path
from syntaxmill.sources import conll
from syntaxmill.sources.tables import read_table


def treebank_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Store valid trees in canonical form, quarantine the rest, and return each row's status."""
    treebank_df = read_table(spark, folder, "treebank")
    valid_df, invalid_df = training.clean_treebank(
        treebank_df, new_scratch_path(spark, "treebank")
    )
    valid_summary = valid_df.select(
        "tree_id",
        lit("valid").alias("status"),
        col("bracket").alias("canonical"),
        leaf_count(col("bracket")).alias("n_words"),
    )
    return valid_summary.unionByName(
        invalid_df.select("tree_id", "status"), allowMissingColumns=True
    )


def tree_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return every node with its parent, depth and span."""
    return treebank.nodes(read_valid_trees(spark, folder))


def pos_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return every word with its part-of-speech tag."""
    return treebank.tags(read_valid_trees(spark, folder))


def tree_heads(spark: SparkSession, folder: str) -> DataFrame:
    """Return every phrase with its head child and head word."""
    rules = DependencyRules(read_table(spark, folder, "head_rules"))
    return treebank.heads(read_valid_trees(spark, folder), rules)


def dependencies_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incoming typed dependency edge of every word."""
    rules = DependencyRules.load(spark, folder)
    return treebank.basic_dependencies(read_valid_trees(spark, folder), rules)


def dependencies_collapsed(spark: SparkSession, folder: str) -> DataFrame:
    """Return collapsed dependencies without punctuation, as they appear in reports."""
    rules = DependencyRules.load(spark, folder)
    return treebank.collapsed_dependencies(read_valid_trees(spark, folder), rules)


def pos_render(spark: SparkSession, folder: str) -> DataFrame:
    """Render each tree's tagged words in both the compat and readable styles."""
    tree = col("bracket")
    return read_valid_trees(spark, folder).select(
        "tree_id",
        render.render_tagged_text(tree, spaced=False).alias("compat"),
        render.render_tagged_text(tree).alias("readable"),
    )


def penn_render(spark: SparkSession, folder: str) -> DataFrame:
    """Render each tree in indented Penn Treebank bracket notation."""
    rendered = render.render_indented_tree(col("bracket")).alias("rendered")
    return read_valid_trees(spark, folder).select("tree_id", rendered)


def dependency_render(spark: SparkSession, folder: str) -> DataFrame:
    """Render each tree's collapsed dependencies as an edge list."""
    edges = drop_punctuation(DependencyRules.load(spark, folder).collapsed("bracket"))
    with_edges = read_valid_trees(spark, folder).withColumn(
        "edges", evaluate_once(edges)
    )
    rendered = render.render_edge_list(col("edges")).alias("rendered")
    return with_edges.select("tree_id", size("edges").alias("n_edges"), rendered)


def conll_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export tags and dependencies as CoNLL-U files and read back the sentence blocks."""
    output_path = new_scratch_path(spark, "export")
    rules = DependencyRules.load(spark, folder)
    conll.write_conll(read_valid_trees(spark, folder), rules, output_path, "tree_id")
    return conll.read_conll(spark, output_path).selectExpr(
        "bigint(sent_id) AS tree_id", "block"
    )


def dependency_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dependency path between each pair of proper names in a sentence."""
    return tree_mining.name_paths(
        read_valid_trees(spark, folder), DependencyRules.load(spark, folder)
    )


def treebank_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find sentences with conflicting annotations."""
    return tree_mining.find_annotation_conflicts(read_valid_trees(spark, folder))


def verb_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Build a valency dictionary of the complements that each verb takes."""
    rules = DependencyRules(read_table(spark, folder, "head_rules"))
    return tree_mining.verb_frames(read_valid_trees(spark, folder), rules)


def tree_pattern_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find agentive passives, double objects, nested clauses and subjectless clauses."""
    matches = tree_mining.search(read_valid_trees(spark, folder))
    return matches.select("pattern", "tree_id", "node_id", "start", "stop", "words")
