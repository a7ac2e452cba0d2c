"""Hidden Markov model tagger that serves part-of-speech requests without parsing.

The model consists of two tables: a lexicon like the parser's, and tag transition costs.
Training and tagging use only joins, windows and built-in expressions.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    inline,
    lag,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from syntaxmill.chart.grammar import COST_SCALE
from syntaxmill.functions import trees
from syntaxmill.functions.binding import nested_literal, make_struct
from syntaxmill.functions.tokens import UNKNOWN
from syntaxmill.functions.trellis import find_min_cost_path
from syntaxmill.model import Lexicon, ModelError, collect_bounded
from syntaxmill.operators import estimation, tagging, treebank
from syntaxmill.sources.tables import read_table
from syntaxmill.sources.versions import Versions

# Sentinel tag for the start and end of a sentence. Real tags are never empty.
BOUNDARY = ""
# An unseen transition costs this much more than the least likely observed one.
UNSEEN_PENALTY = 2 * COST_SCALE
MAX_TAG_PAIRS = 2_000_000


def count_transitions(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the transitions from each `previous` tag to each `tag` in the trees."""
    tags = trees.leaf_tags(col("bracket"))
    boundary = array(lit(BOUNDARY))
    pairs = arrays_zip(
        concat(boundary, tags).alias("previous"), concat(tags, boundary).alias("tag")
    )
    return (
        treebank.explode_tree_records(df, pairs)
        .groupBy(*by, "previous", "tag")
        .agg(count("*").alias("n"))
    )


def estimate_transitions(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate the `cost` of each `tag` given the `previous` tag."""
    return estimation.estimate_conditional_probabilities(
        counts, [*by, "previous"], "tag"
    )


def estimate_emissions(word_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate a lexicon, adding one `UNK` pseudocount per tag so that every word can be tagged."""
    key_counts = estimation.count_keys(word_counts, by)
    pseudocounts = word_counts.select(*by, "tag").distinct()
    pseudocounts = pseudocounts.withColumns({"word_key": lit(UNKNOWN), "n": lit(1)})
    return estimation.estimate_conditional_probabilities(
        key_counts.unionByName(pseudocounts), [*by, "tag"], "word_key"
    )


def _split_at_unambiguous_words(words: DataFrame, sentence_key: list[str]) -> DataFrame:
    """Split sentences after each word with a single candidate tag, since all paths converge there.

    Returns one row per segment, with its ordered words (`stretch`) and preceding tag (`before`).
    """
    window = Window.partitionBy(*sentence_key).orderBy("idx")
    candidates = col("options")
    prev_tag = lag(when(size(candidates) == 1, candidates[0].tag), 1, BOUNDARY).over(
        window
    )
    return (
        words.withColumn("before", prev_tag)
        .withColumn("stretch_no", count("before").over(window))
        .groupBy(*sentence_key, "stretch_no")
        .agg(
            F.max("before").alias("before"),
            sort_array(collect_list(struct("idx", "word", candidates))).alias(
                "stretch"
            ),
        )
    )


def _tagged(
    segment: Column, prev_tag: Column, tags: list[str], costs: list[int]
) -> Column:
    """Tag a segment's words. `costs` is a flattened transition matrix, one row per previous tag."""
    tag_array = nested_literal(tags, "array<string>")
    cost_array = nested_literal(costs, "array<bigint>")

    def to_state(tag: Column) -> Column:
        return array_position(tag_array, tag).cast("int") - 1

    def to_trellis_step(word: Column) -> Column:
        return transform(
            word.options, lambda x: make_struct(cost=x.cost, state=to_state(x.tag))
        )

    path = find_min_cost_path(
        transform(segment, to_trellis_step),
        to_state(prev_tag),
        to_state(lit(BOUNDARY)),
        lambda prev_state, state: cost_array[prev_state * len(tags) + state],
    )
    return zip_with(
        segment,
        when(size(segment[0].options) == 1, array(lit(0))).otherwise(path),
        lambda word, option_idx: make_struct(
            idx=word.idx, word=word.word, tag=word.options[option_idx].tag
        ),
    )


class Tagger:
    """Finds the lowest-cost tag sequence for each sentence using the Viterbi algorithm.

    The costs of all tag pairs, including unseen ones, are inlined in an expression, so a model with
    more than `max_pairs` pairs is rejected.
    """

    def __init__(
        self, lexicon: Lexicon, transitions: DataFrame, max_pairs: int = MAX_TAG_PAIRS
    ):
        self.lexicon = lexicon
        tags = [BOUNDARY, *lexicon.tags]
        if len(tags) ** 2 > max_pairs:
            raise ModelError(f"the model has more than {max_pairs:,} pairs of tags")
        rows = collect_bounded(
            transitions["previous", "tag", "cost"], max_pairs, "pairs of tags"
        )
        seen_costs = {(prev_tag, tag): cost for prev_tag, tag, cost in rows}
        unseen_cost = max(seen_costs.values(), default=0) + UNSEEN_PENALTY
        costs = [seen_costs.get(pair, unseen_cost) for pair in product(tags, repeat=2)]
        self._tagged = _tagged(col("stretch"), col("before"), tags, costs)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Tagger":
        """Load from the `lexicon` and `tag_transitions` tables in the folder's current version."""
        folder = Versions(spark, folder).current_folder()
        lexicon = Lexicon(read_table(spark, folder, "lexicon"))
        return cls(lexicon, read_table(spark, folder, "tag_transitions"))

    def tag(self, sentences: DataFrame) -> DataFrame:
        """Tag the space-separated `words` of distinct rows, returning `idx`, `word` and `tag`.

        Words are shuffled once, on the other columns, which must uniquely identify each sentence.
        """
        key_cols = sentences.drop("words").columns
        words = tagging.look_up_words(sentences, self.lexicon)
        words = words.select(*key_cols, "idx", "word", col("tags").alias("options"))
        return _split_at_unambiguous_words(words, key_cols).select(
            *key_cols, inline(self._tagged)
        )
