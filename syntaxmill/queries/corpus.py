"""Queries for tokenizing, parsing and mining a corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from syntaxmill.functions.text import normalize_newlines
from syntaxmill.functions.tokens import word_count
from syntaxmill.model import DependencyRules, Grammar, Lexicon
from syntaxmill.operators import (
    annotation,
    corpus,
    corpus_mining,
    failure_mining,
    heavy_hitters,
    parsing,
    profiling,
    tagging,
    thesaurus,
)
from syntaxmill.plans import annotate
from syntaxmill.queries.inputs import load_http_recording, read_web_documents
from syntaxmill.scratch import new_scratch_path
from syntaxmill.sources.tables import read_table, write_table


def _distinct_units(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.distinct_units(parse_units(spark, folder)).select("unit_id", "words")


def _units_with_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return _distinct_units(spark, folder).withColumn(
        "n_words", word_count(col("words"))
    )


def _load_model(spark: SparkSession, folder: str) -> tuple[Grammar, DependencyRules]:
    return Grammar.load(spark, folder), DependencyRules.load(spark, folder)


def newline_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each readable document's line endings to LF and strip the final newline."""
    return read_web_documents(spark, folder).withColumn(
        "text", normalize_newlines(col("text"))
    )


def line_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split each readable document into numbered lines."""
    return corpus.lines(read_web_documents(spark, folder))


def ptb_tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each line in Penn Treebank style."""
    return corpus.tokenize(read_web_documents(spark, folder))


def parse_units(spark: SparkSession, folder: str) -> DataFrame:
    """Split each line into parse units of at most 40 words."""
    return corpus.units(read_web_documents(spark, folder))


def tag_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the candidate POS tags for each word of each distinct unit."""
    lexicon = Lexicon(read_table(spark, folder, "lexicon"))
    candidates = tagging.tag_candidates(_distinct_units(spark, folder), lexicon)
    return candidates.select("unit_id", "idx", "tag", "word", "word_key", "cost")


def parse_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Return every derivable constituent of each distinct unit, with its minimum cost."""
    return parsing.chart(_distinct_units(spark, folder), Grammar.load(spark, folder))


def constituency_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most probable parse of each distinct unit, falling back to a flat tree."""
    parses = parsing.parse(_distinct_units(spark, folder), Grammar.load(spark, folder))
    return parses.select("unit_id", "parsed", "cost", "bracket")


def pruned_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse faster using rounded costs and pruning; trees rarely differ from the exact parse."""
    grammar = Grammar.load(spark, folder)
    parses = parsing.parse(_units_with_word_count(spark, folder), grammar, rough=True)
    return parses.select("unit_id", "n_words", "parsed", "cost", "bracket")


def partial_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fewest phrases that cover each unit that has no complete parse."""
    grammar = Grammar.load(spark, folder)
    unparsed = parsing.unparsed_units(
        parsing.parse(_distinct_units(spark, folder), grammar)
    )
    return parsing.cover_with_phrases(unparsed, grammar)


def kbest_parses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three best parses of each distinct unit."""
    return parsing.best_k(
        _distinct_units(spark, folder), Grammar.load(spark, folder), k=3
    )


def sentence_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each distinct unit's inside probability and the posterior of its best parse."""
    return parsing.probabilities(
        _units_with_word_count(spark, folder), Grammar.load(spark, folder)
    )


def expected_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute expected rule counts over all corpus parses and re-estimate rule probabilities."""
    units = corpus.distinct_units(parse_units(spark, folder))
    rules = parsing.expected_rule_uses(units, Grammar.load(spark, folder))
    return rules.selectExpr(
        "rule_id", "lhs", "array_join(rhs, ' ') AS rhs", "expected", "probability"
    )


def annotate_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write all three analyses as tables and return each word's tag, relation and governor."""
    web_texts = read_table(spark, folder, "web_texts")
    return annotate.annotate_corpus(
        web_texts, *_load_model(spark, folder), new_scratch_path(spark, "corpus")
    )


def refresh_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Annotate the corpus, refetch it, and report the changes per document."""
    web_texts = read_table(spark, folder, "web_texts")
    model = _load_model(spark, folder)
    corpus_path = f"{new_scratch_path(spark, 'refresh')}/corpus"
    annotate.annotate_corpus(web_texts, *model, corpus_path)
    return annotate.refresh_corpus(
        web_texts, load_http_recording(spark, folder), *model, corpus_path
    )


def tag_document_table(spark: SparkSession, folder: str) -> DataFrame:
    """POS-tag every text in the `documents` warehouse table and write the result."""
    documents = read_table(spark, folder, "documents")
    tagged = annotation.tag_documents(documents, Grammar.load(spark, folder), "doc_id")
    return write_table(tagged, new_scratch_path(spark, "tagged"), "tagged_documents")


def parse_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the model's parse coverage for each document."""
    return profiling.coverage(
        read_web_documents(spark, folder), Grammar.load(spark, folder)
    )


def parse_failure_mining(spark: SparkSession, folder: str) -> DataFrame:
    """Compute error-mining suspicion scores for the unigrams and bigrams of unparsed units."""
    grammar = Grammar.load(spark, folder)
    return failure_mining.score_suspicious_ngrams(
        _distinct_units(spark, folder), grammar
    )


def unknown_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-vocabulary words with a POS tag inferred from their contexts."""
    return corpus_mining.unknown_words(
        parse_units(spark, folder), Grammar.load(spark, folder)
    )


def word_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count word occurrences by POS tag."""
    return corpus_mining.word_tag_counts(
        parse_units(spark, folder), Grammar.load(spark, folder)
    )


def noun_phrase_index(spark: SparkSession, folder: str) -> DataFrame:
    """Extract multiword noun phrases as candidate terms."""
    return corpus_mining.noun_phrase_index(
        parse_units(spark, folder), Grammar.load(spark, folder)
    )


def subject_verb_object(spark: SparkSession, folder: str) -> DataFrame:
    """Extract subject-verb-object triples with their frequencies."""
    return corpus_mining.subject_verb_object(
        parse_units(spark, folder), *_load_model(spark, folder)
    )


def dependency_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most strongly associated dependents per word and relation."""
    edges = corpus_mining.word_edges(
        parse_units(spark, folder), *_load_model(spark, folder)
    )
    return corpus_mining.collocations(edges)


def approx_frequent_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter dependencies (0.1% support threshold) without counting the rest."""
    edges = corpus_mining.word_edges(
        parse_units(spark, folder), *_load_model(spark, folder)
    )
    return heavy_hitters.frequent_keys(edges, corpus_mining.TRIPLE_COLUMNS)


def similar_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most distributionally similar words for each content word."""
    context_counts = thesaurus.count_contexts(
        parse_units(spark, folder), *_load_model(spark, folder)
    )
    return thesaurus.similar_words(context_counts)


def syntactic_complexity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's syntactic complexity from its trees and dependencies."""
    return profiling.complexity(parse_units(spark, folder), *_load_model(spark, folder))


def approx_corpus_size(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate distinct counts of units and words, per host and overall."""
    return profiling.corpus_size(parse_units(spark, folder))


def approx_line_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the line length distribution of the `documents` table, per language."""
    return profiling.line_lengths(
        read_table(spark, folder, "documents").fillna("", "lang"), "lang"
    )
