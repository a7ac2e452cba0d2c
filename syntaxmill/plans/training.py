"""Jobs that train, adapt and cross-validate models.

Each model is published atomically as a new version of its folder, so readers never mix one model's
rules with another's lexicon, and a failed or interrupted job leaves the previous model in place.
"""

import logging
from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from syntaxmill.functions import trees
from syntaxmill.model import Grammar, Lexicon, ModelError, save_lexicon, save_rules
from syntaxmill.operators import (
    compilation,
    corpus,
    estimation,
    evaluation,
    markov,
    parsing,
    tagger,
)
from syntaxmill.operators import treebank as treebanks
from syntaxmill.operators.latent import LatentGrammar
from syntaxmill.operators.skew import never_broadcast
from syntaxmill.scratch import checkpoint, stage
from syntaxmill.session import run_concurrently, repartition_if_needed
from syntaxmill.sources.tables import write_table, write_tables
from syntaxmill.sources.versions import Versions

log = logging.getLogger(__name__)

FOLD_SCORES_SCHEMA = (
    "fold int, n_train bigint, n_trees bigint, n_gold bigint, n_predicted bigint, "
    "n_matched bigint, f1 double"
)


def clean_treebank(treebank: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Write and return the tables `valid_trees` (in canonical form) and `invalid_trees`."""
    validated = treebanks.validate_trees(treebank)
    valid = treebanks.filter_valid(validated)
    invalid = treebanks.filter_invalid(validated)
    return write_tables(output, valid_trees=valid, invalid_trees=invalid)


def publish_model(rules: DataFrame, entries: DataFrame, model_folder: str) -> DataFrame:
    """Publish rules and lexicon entries as a new model version, and return the stored rules."""
    with Versions(rules.sparkSession, model_folder).publishing() as draft:
        save_lexicon(entries, draft.folder)
        return save_rules(rules, draft.folder)


def train(treebank: DataFrame, model_folder: str) -> Grammar:
    """Estimate a grammar, publish it in `model_folder`, and return the reloaded grammar.

    A grammar that fails validation on load is not published.
    """
    with Versions(treebank.sparkSession, model_folder).publishing() as draft:
        valid, _ = clean_treebank(treebank, draft.folder)
        rule_counts = estimation.count_rules(valid)
        word_counts = estimation.count_words(valid)
        run_concurrently(
            lambda: save_rules(estimation.estimate_rules(rule_counts), draft.folder),
            lambda: save_lexicon(
                estimation.estimate_lexicon(word_counts), draft.folder
            ),
        )
        return Grammar.load(treebank.sparkSession, draft.folder)


def train_and_parse(
    treebank: DataFrame, model_folder: str, documents: DataFrame, output: str
) -> DataFrame:
    """Run `train`, then parse every distinct unit of the documents into the `trees` table."""
    units = corpus.distinct_units(corpus.units(documents))
    return write_table(
        parsing.parse(units, train(treebank, model_folder)), output, "trees"
    )


def compile_model(rules: DataFrame, entries: DataFrame, output: str) -> DataFrame:
    """Write `compiled_rules` and `compiled_lexicon`, both with unary chains collapsed."""
    chains = compilation.unary_closure(rules)
    compiled, _ = write_tables(
        output,
        compiled_rules=compilation.compile_rules(rules, chains),
        compiled_lexicon=compilation.compile_lexicon(entries, chains),
    )
    return compiled


def self_train(
    documents: DataFrame, grammar: Grammar, model_folder: str, n_passes: int = 3
) -> DataFrame:
    """Adapt rule costs to a corpus: parse it, re-estimate from the best trees, and repeat.

    The lexicon is unchanged. Publishes the adapted model in `model_folder` and returns its rules
    with their counts `n` from the last pass.
    """
    units = stage(corpus.distinct_units(corpus.units(documents)))
    for _ in range(n_passes):
        best_parses = parsing.parse(repartition_if_needed(units), grammar).filter(
            "parsed"
        )
        counts = estimation.count_rules(best_parses, weight="n_places")
        rules = estimation.reestimate_rules(grammar.rules, counts)
        grammar = Grammar(checkpoint(rules), grammar.lexicon)
    return publish_model(grammar.rules, grammar.lexicon.entries, model_folder)


def train_latent(
    valid: DataFrame,
    model_folder: str,
    n_splits: int = 2,
    min_word_count: int = 5,
    min_variant_share: float = 1e-3,
) -> DataFrame:
    """Train a grammar with latent subcategories, publish it, and return its rules.

    It loads and parses like any other grammar; `latent.strip_subcategories` restores the original
    labels in its trees. Words seen with a tag fewer than `min_word_count` times share that tag's
    weights. Rule variants with at most `min_variant_share` of the most frequent variant's count
    are pruned; 0 disables pruning.
    """
    if n_splits < 1:
        raise ValueError(f"n_splits must be at least 1, not {n_splits}")
    grammar = LatentGrammar(valid, min_word_count)
    for _ in range(n_splits):
        grammar.refine()
    entries = grammar.lexicon()
    return publish_model(grammar.rules(min_variant_share), entries, model_folder)


def _stage_folds(valid: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Assign folds and return the staged trees with the tree count of each non-empty fold."""
    gold = stage(treebanks.with_folds(valid.select("tree_id", "bracket")))
    return gold, dict(sorted(gold.groupBy("fold").count().collect()))


def _filter_fold(df: DataFrame, fold: int) -> DataFrame:
    return df.filter(col("fold") == fold)


def _union(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def cross_validate(valid: DataFrame) -> DataFrame:
    """Return bracket scores per `fold`, using a model trained on the other folds' `n_train` trees.

    Counts are computed once; each fold's model is estimated from the other folds' summed counts.
    """
    (gold, fold_sizes), group_cols = _stage_folds(valid), ["fold"]
    if not fold_sizes:
        return valid.sparkSession.createDataFrame([], FOLD_SCORES_SCHEMA)
    rule_counts = treebanks.replicate_to_training_folds(
        estimation.count_rules(gold, group_cols)
    )
    word_counts = treebanks.replicate_to_training_folds(
        estimation.count_words(gold, group_cols)
    )
    rules, entries = run_concurrently(
        lambda: stage(estimation.estimate_rules(rule_counts, group_cols)),
        lambda: stage(estimation.estimate_lexicon(word_counts, group_cols)),
    )
    grammars = {
        fold: Grammar(_filter_fold(rules, fold), Lexicon(_filter_fold(entries, fold)))
        for fold in fold_sizes
    }

    def parse_by_fold(units: DataFrame) -> DataFrame:
        return _union(
            parsing.parse(_filter_fold(units, fold), grammars[fold])
            for fold in fold_sizes
        )

    scores = evaluation.bracket_scores(gold, parse_by_fold, "fold", group_cols)
    n_train = sum(fold_sizes.values()) - col("n_trees")
    return scores.withColumn("n_train", n_train).to(
        StructType.fromDDL(FOLD_SCORES_SCHEMA)
    )


def _estimate_markov_steps(rule_counts: DataFrame) -> DataFrame:
    return markov.estimate_steps(markov.count_steps(rule_counts))


def held_out_coverage(valid: DataFrame, fold: int = 0) -> DataFrame:
    """Count the sentences in a held-out fold that the `plain` and `markov` grammars can parse.

    Both are trained on the other folds and share a lexicon. If there are too few trees to build
    a model, its coverage is zero.
    """
    gold = stage(treebanks.with_folds(valid.select("tree_id", "bracket")))
    held_out = _filter_fold(gold, fold)
    train_trees = gold.filter(col("fold") != fold)
    rule_counts, entries = run_concurrently(
        lambda: stage(estimation.count_rules(train_trees)),
        lambda: stage(estimation.estimate_lexicon(estimation.count_words(train_trees))),
    )

    def compute_coverage(name: str, rules: DataFrame) -> DataFrame:
        try:
            parse = partial(parsing.parse, grammar=Grammar(rules, Lexicon(entries)))
            counts = evaluation.coverage(held_out, parse)
        except ModelError as error:
            log.warning("there is no %s grammar without fold %d: %s", name, fold, error)
            counts = held_out.selectExpr("count(*) AS n_sentences", "0L AS n_parsed")
        return counts.select(lit(name).alias("grammar"), "*")

    return _union(
        run_concurrently(
            lambda: compute_coverage("plain", estimation.estimate_rules(rule_counts)),
            lambda: compute_coverage(
                "markov", markov.as_rules(stage(_estimate_markov_steps(rule_counts)))
            ),
        )
    )


def train_markov(valid: DataFrame, model_folder: str) -> DataFrame:
    """Estimate a Markovized grammar, publish it, and return its child-by-child steps.

    It loads and parses like any other model, and its trees use only the treebank's labels. Also
    writes the `markov_steps` table, and the result of `held_out_coverage` as the `coverage` table.
    """
    valid, versions = stage(valid), Versions(valid.sparkSession, model_folder)
    draft = versions.draft()

    def write_rules() -> DataFrame:
        steps = _estimate_markov_steps(estimation.count_rules(valid))
        steps = write_table(steps, draft.folder, "markov_steps")
        save_rules(markov.as_rules(steps), draft.folder)
        return steps

    def write_lexicon() -> None:
        save_lexicon(
            estimation.estimate_lexicon(estimation.count_words(valid)), draft.folder
        )

    def write_coverage() -> None:
        for row in write_table(
            held_out_coverage(valid), draft.folder, "coverage"
        ).collect():
            log.info("the %s grammar, on %d held-out sentences, parses %d", *row)

    steps, *_ = run_concurrently(write_rules, write_lexicon, write_coverage)
    versions.commit(draft)
    return steps


def _publish_tagger(
    entries: DataFrame, transitions: DataFrame, folder: str
) -> tagger.Tagger:
    with Versions(entries.sparkSession, folder).publishing() as draft:
        save_lexicon(entries, draft.folder)
        write_table(transitions, draft.folder, "tag_transitions")
        return tagger.Tagger.load(entries.sparkSession, draft.folder)


def train_tagger(valid: DataFrame, folder: str) -> tagger.Tagger:
    """Train a tagger on all the trees and save it in `folder`."""
    entries = tagger.estimate_emissions(checkpoint(estimation.count_words(valid)))
    transitions = tagger.estimate_transitions(tagger.count_transitions(valid))
    return _publish_tagger(entries, transitions, folder)


def tag_held_out(valid: DataFrame, output: str) -> DataFrame:
    """Return each word's `gold_tag` and out-of-fold `predicted_tag`.

    The tagger for fold k is trained on the other folds and saved in `<output>/fold-k`.
    """
    (gold, fold_sizes), group_cols = _stage_folds(valid), ["fold"]
    gold_tags = treebanks.tags(gold).selectExpr(
        "tree_id", "idx", "word", "fold", "tag AS gold_tag"
    )
    if not fold_sizes:
        return gold_tags.withColumn("predicted_tag", lit(None).cast("string"))
    word_counts = treebanks.replicate_to_training_folds(
        checkpoint(estimation.count_words(gold, group_cols))
    )
    transition_counts = treebanks.replicate_to_training_folds(
        tagger.count_transitions(gold, group_cols)
    )
    entries, transitions = run_concurrently(
        lambda: checkpoint(tagger.estimate_emissions(word_counts, group_cols)),
        lambda: checkpoint(tagger.estimate_transitions(transition_counts, group_cols)),
    )
    sentences = gold.select(
        "tree_id", "fold", trees.sentence(col("bracket")).alias("words")
    )

    def predict(fold: int) -> DataFrame:
        tables = _filter_fold(entries, fold), _filter_fold(transitions, fold)
        return _publish_tagger(*tables, f"{output}/fold-{fold}").tag(
            _filter_fold(sentences, fold)
        )

    predicted = _union(
        run_concurrently(*(partial(predict, fold) for fold in fold_sizes))
    )
    predicted = predicted.selectExpr("tree_id", "idx", "tag AS predicted_tag")
    return gold_tags.join(never_broadcast(predicted), ["tree_id", "idx"])
