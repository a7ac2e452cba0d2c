"""Extract word lists, indexes and relations from a parsed corpus.

The input is the unit occurrences from `corpus.units`, with a `url` column. Duplicate units are
parsed and searched once but counted per occurrence. Flat fallback trees carry no syntactic
information, so their tags and structure are ignored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    flatten,
    get,
    inline,
    lower,
    row_number,
    size,
    struct,
    transform,
    when,
)

from syntaxmill.functions import trees
from syntaxmill.functions.binding import let, make_struct
from syntaxmill.model import DependencyRules, Grammar
from syntaxmill.operators import corpus, parsing
from syntaxmill.operators.annotation import annotate
from syntaxmill.operators.counting import most_frequent, with_group_total
from syntaxmill.scratch import stage


def _extract_occurrences(
    occurrences: DataFrame, grammar: Grammar, records: Column
) -> DataFrame:
    """Explode the structs that `records` extracts from `bracket` for each parsed occurrence."""
    annotated = annotate(occurrences, grammar, found=when(col("parsed"), records))
    return annotated.select("url", "line_no", inline("found"))


def _frequency_aggregates() -> list[Column]:
    return [count("*").alias("n"), count_distinct("url").alias("n_documents")]


def word_tag_counts(occurrences: DataFrame, grammar: Grammar) -> DataFrame:
    """Count occurrences and distinct documents for each lowercase `word` and its `tag`."""
    leaves = _extract_occurrences(
        occurrences, grammar, trees.tagged_words(col("bracket"))
    )
    counts = leaves.groupBy(lower("word").alias("word"), "tag").agg(
        *_frequency_aggregates()
    )
    # Each window partition holds at most one row per tag.
    return counts.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy("word"))
    )


def unknown_words(occurrences: DataFrame, grammar: Grammar) -> DataFrame:
    """Return out-of-vocabulary words with the tag the parser assigned most often."""
    annotated = annotate(
        occurrences,
        grammar,
        parsed=col("parsed"),
        leaves=trees.tagged_words(col("bracket")),
    )
    per_document = stage(
        annotated.select("url", "parsed", inline("leaves"))
        .withColumn("word_key", lower("word"))
        .join(grammar.lexicon.entries.select("word_key"), "word_key", "left_anti")
        .groupBy("word_key", when(col("parsed"), col("tag")).alias("tag"), "url")
        .agg(count("*").alias("n"))
    )
    counts = per_document.groupBy("word_key").agg(
        F.sum("n").alias("n"),
        count_distinct("url").alias("n_documents"),
        F.sum(when(col("tag").isNull(), col("n")).otherwise(0)).alias("n_unparsed"),
    )
    per_tag = per_document.groupBy("word_key", "tag").agg(F.sum("n").alias("n"))
    suggestions = per_tag.groupBy("word_key").agg(
        most_frequent("tag", "n").alias("suggested_tag")
    )
    return counts.join(suggestions, "word_key")


def _innermost_noun_phrases(tree: Column) -> Column:
    def filter_innermost(noun_phrases: Column) -> Column:
        # Phrases are in pre-order, so checking the next noun phrase is enough to detect nesting.
        return F.filter(
            noun_phrases,
            lambda phrase, i: (phrase.stop - phrase.start > 1)
            & (coalesce(get(noun_phrases, i + 1).start, phrase.stop) >= phrase.stop),
        )

    def format_phrase(phrase: Column) -> Column:
        words = F.slice(tree.words, phrase.start + 1, phrase.stop - phrase.start)
        return make_struct(phrase=lower(array_join(words, " ")))

    noun_phrases = F.filter(tree.phrases, lambda phrase: phrase.label == "NP")
    return transform(let(noun_phrases, filter_innermost), format_phrase)


def noun_phrase_index(occurrences: DataFrame, grammar: Grammar) -> DataFrame:
    """Return innermost multiword noun phrases with their counts and first occurrence."""
    noun_phrases = let(trees.phrases_and_words("bracket"), _innermost_noun_phrases)
    first_occurrence = F.min(struct("url", "line_no"))
    return (
        _extract_occurrences(occurrences, grammar, noun_phrases)
        .groupBy("phrase", "url")
        .agg(count("*").alias("n"), F.min("line_no").alias("line_no"))
        .groupBy("phrase")
        .agg(
            F.sum("n").alias("n"),
            count("*").alias("n_documents"),
            first_occurrence.url.alias("first_url"),
            first_occurrence.line_no.alias("first_line_no"),
        )
    )


def _extract_triples(edges: Column) -> Column:
    def build_triples(subject: Column) -> Column:
        is_passive = subject.relation == "nmod:by"

        def find_siblings(relation: Column | str) -> Column:
            return F.filter(
                edges,
                lambda edge: (edge.gov_idx == subject.gov_idx)
                & (edge.relation == relation),
            )

        return transform(
            find_siblings(when(is_passive, "nsubjpass").otherwise("dobj")),
            lambda object_edge: make_struct(
                subject=lower(subject.dep),
                verb=lower(subject.gov),
                object=lower(object_edge.dep),
                negated=size(find_siblings("neg")) > 0,
                passive=is_passive,
            ),
        )

    subjects = F.filter(
        edges,
        lambda edge: edge.relation.isin("nsubj", "nmod:by")
        & get(edges, edge.gov_idx - 1).tag.startswith("VB"),
    )
    return flatten(transform(subjects, build_triples))


def subject_verb_object(
    occurrences: DataFrame, grammar: Grammar, rules: DependencyRules
) -> DataFrame:
    """Count subject-verb-object triples, normalizing to active voice and flagging negation."""
    triples = _extract_occurrences(
        occurrences, grammar, let(rules.collapsed("bracket"), _extract_triples)
    )
    n, n_documents = _frequency_aggregates()
    return triples.groupBy("subject", "verb", "object", "negated").agg(
        n, count_if("passive").alias("n_passive"), n_documents
    )


TRIPLE_COLUMNS = ["relation", "gov", "dep"]


def word_edges(
    occurrences: DataFrame, grammar: Grammar, rules: DependencyRules
) -> DataFrame:
    """Return collapsed edges between lowercase words, each with its unit's occurrence count `n`."""
    parses = parsing.parse(corpus.distinct_units(occurrences), grammar).filter("parsed")
    edges = parses.select("n_places", inline(rules.collapsed("bracket")))
    return edges.filter(col("relation") != "root").selectExpr(
        "relation", "lower(gov) AS gov", "lower(dep) AS dep", "n_places AS n"
    )


def collocations(edges: DataFrame, top: int = 10, min_count: int = 2) -> DataFrame:
    """Return the `top` dependents per governor and relation, ranked by Dice coefficient."""
    counts = stage(edges.groupBy(*TRIPLE_COLUMNS).agg(F.sum("n").alias("n")))
    scored = counts.filter(col("n") >= min_count)
    for word_col in ("gov", "dep"):
        scored = with_group_total(
            scored, ["relation", word_col], f"n_{word_col}", among=counts
        )
    # Spark applies the per-group limit before the shuffle, so frequent governors do not cause skew.
    dice_window = Window.partitionBy("relation", "gov").orderBy(
        desc("dice"), desc("n"), "dep"
    )
    return (
        scored.selectExpr(*TRIPLE_COLUMNS, "n", "2 * n / (n_gov + n_dep) AS dice")
        .withColumn("rank", row_number().over(dice_window))
        .filter(col("rank") <= top)
    )
