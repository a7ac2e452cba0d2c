"""Queries for estimating, compiling, validating and evaluating models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from syntaxmill.model import DependencyRules, Grammar, save_lexicon, save_rules
from syntaxmill.operators import compilation, estimation, evaluation, parsing, treebank
from syntaxmill.operators.analysis import Analyzer
from syntaxmill.plans import training
from syntaxmill.queries.inputs import read_valid_trees, read_web_documents
from syntaxmill.scratch import new_scratch_path, stage
from syntaxmill.sources.tables import read_table, write_table


def _format_rhs(rules: DataFrame) -> DataFrame:
    return rules.withColumn("rhs", array_join("rhs", " "))


def _estimate_rules(spark: SparkSession, folder: str) -> DataFrame:
    return estimation.estimate_rules(
        estimation.count_rules(read_valid_trees(spark, folder))
    )


def _estimate_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return estimation.estimate_lexicon(
        estimation.count_words(read_valid_trees(spark, folder))
    )


def _load_gold_trees(spark: SparkSession, folder: str) -> DataFrame:
    return stage(
        treebank.valid_trees(read_table(spark, folder, "treebank").fillna("", "genre"))
    )


def model_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the model and report which of its symbols are defined, reachable and productive."""
    grammar = Analyzer.load(spark, folder).grammar
    return compilation.audit_symbols(grammar.rules, grammar.lexicon.entries)


def grammar_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate and store the probability of every phrase structure rule in the treebank."""
    rules = save_rules(_estimate_rules(spark, folder), new_scratch_path(spark, "model"))
    return _format_rhs(rules).drop("rule_id")


def lexicon_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate and store the probability of every word and word shape per tag."""
    entries = save_lexicon(
        _estimate_lexicon(spark, folder), new_scratch_path(spark, "model")
    )
    return entries.drop("entry_id")


def parent_annotated_grammar(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate and store rule probabilities additionally conditioned on the parent label."""
    rules = estimation.estimate_rules_by_parent(read_valid_trees(spark, folder))
    return _format_rhs(
        write_table(rules, new_scratch_path(spark, "model"), "parent_rules")
    )


def markov_grammar(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate and store a smoothed, horizontally Markovized grammar; return its transitions."""
    return training.train_markov(
        read_valid_trees(spark, folder), new_scratch_path(spark, "model")
    )


def markov_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare Markov and plain grammar coverage on a held-out quarter of the treebank."""
    return training.held_out_coverage(read_valid_trees(spark, folder))


def unary_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Find the minimum-cost unary rule chain between any two labels of the estimated grammar."""
    return compilation.unary_closure(_estimate_rules(spark, folder))


def grammar_compile(spark: SparkSession, folder: str) -> DataFrame:
    """Store the estimated model as binary rules and a lexicon, with unary chains collapsed."""
    rules = _estimate_rules(spark, folder)
    entries = _estimate_lexicon(spark, folder)
    return training.compile_model(rules, entries, new_scratch_path(spark, "model"))


def train_and_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model on the treebank, publish it, and parse the documents with it."""
    output_path = new_scratch_path(spark, "training")
    treebank_df = read_table(spark, folder, "treebank")
    trees = training.train_and_parse(
        treebank_df,
        f"{output_path}/model",
        read_web_documents(spark, folder),
        output_path,
    )
    return trees.select("unit_id", "n_places", "parsed", "cost", "bracket")


def grammar_self_training(spark: SparkSession, folder: str) -> DataFrame:
    """Adapt the input rule costs with three self-training passes over the documents' best parses."""
    documents = read_web_documents(spark, folder)
    grammar = Grammar.load(spark, folder)
    return _format_rhs(
        training.self_train(documents, grammar, new_scratch_path(spark, "model"))
    )


def latent_grammar_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train and store a grammar whose labels are split into latent subcategories, like `NP^2`."""
    rules = training.train_latent(
        read_valid_trees(spark, folder), new_scratch_path(spark, "model")
    )
    return rules.selectExpr(
        "lhs",
        "rhs[0] AS left_label",
        "get(rhs, 1) AS right_label",
        "probability",
        "cost",
    )


def fast_tagger(spark: SparkSession, folder: str) -> DataFrame:
    """Predict an out-of-fold POS tag for every treebank word, without parsing."""
    return training.tag_held_out(
        read_valid_trees(spark, folder), new_scratch_path(spark, "taggers")
    )


def bracket_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the input model's labelled bracket scores on the treebank, per genre."""
    parse = partial(parsing.parse, grammar=Grammar.load(spark, folder))
    return evaluation.bracket_scores(_load_gold_trees(spark, folder), parse, "genre")


def tag_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the input model's tag confusion matrix for known and unknown words."""
    grammar = Grammar.load(spark, folder)
    parse = partial(parsing.parse, grammar=grammar)
    return evaluation.tag_confusion(
        _load_gold_trees(spark, folder), parse, grammar.lexicon
    )


def attachment_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the input model's dependency attachment scores on the treebank, per relation."""
    parse = partial(parsing.parse, grammar=Grammar.load(spark, folder))
    rules = DependencyRules.load(spark, folder)
    return evaluation.attachment_scores(_load_gold_trees(spark, folder), parse, rules)


def grammar_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate parsing accuracy with four-fold cross-validation on the treebank."""
    return training.cross_validate(read_valid_trees(spark, folder))
