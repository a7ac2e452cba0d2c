"""Evaluate a model against gold-standard trees."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_position,
    arrays_zip,
    bool_and,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from syntaxmill.functions import tokens, trees
from syntaxmill.functions.binding import let, evaluate_once, make_struct
from syntaxmill.model import DependencyRules, Lexicon
from syntaxmill.operators.skew import never_broadcast
from syntaxmill.session import repartition_if_needed

# Maps distinct units to parse trees, e.g. `parsing.parse` bound to a grammar.
Parse = Callable[[DataFrame], DataFrame]


def _reparse(
    gold_trees: DataFrame,
    parse: Parse,
    projection: Column,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Parse the gold sentences and evaluate `projection` on each gold and predicted `bracket`.

    Adds `gold` and `predicted` columns. `predicted` has one element per unit, since long sentences
    are split. `parse` receives each distinct unit once per combination of `group_cols`, which
    identify the model to use. `gold_trees` is scanned three times, so it should be materialized.
    """
    exploded_units = posexplode(tokens.split_into_units(trees.sentence(col("bracket"))))
    occurrences = gold_trees.select(
        "tree_id", *group_cols, exploded_units.alias("unit_no", "words")
    )
    occurrences = occurrences.withColumn("unit_id", tokens.unit_id(col("words")))
    parses = parse(
        occurrences.select("unit_id", *group_cols, "words").distinct()
    ).withColumn("view", projection)
    ordered_predictions = sort_array(collect_list(struct("unit_no", "view")))[
        "view"
    ].alias("predicted")
    parsed_occurrences = occurrences.join(
        never_broadcast(parses), ["unit_id", *group_cols]
    )
    predicted = never_broadcast(
        parsed_occurrences.groupBy("tree_id").agg(ordered_predictions)
    )
    return gold_trees.withColumn("gold", projection).join(predicted, "tree_id")


def coverage(gold_trees: DataFrame, parse: Parse) -> DataFrame:
    """Return one row counting all sentences (`n_sentences`) and fully parsed ones (`n_parsed`)."""
    exploded_units = explode(tokens.split_into_units(trees.sentence(col("bracket"))))
    occurrences = gold_trees.select("tree_id", exploded_units.alias("words"))
    occurrences = occurrences.withColumn("unit_id", tokens.unit_id(col("words")))
    parses = never_broadcast(
        parse(repartition_if_needed(occurrences.select("unit_id", "words").distinct()))
    )
    all_parsed = bool_and("parsed").alias("whole")
    sentences = occurrences.join(parses, "unit_id").groupBy("tree_id").agg(all_parsed)
    return sentences.agg(
        count("*").alias("n_sentences"), count_if("whole").alias("n_parsed")
    )


def _spans(phrases: Column) -> Column:
    return transform(
        phrases, lambda p: make_struct(label=p.label, start=p.start, stop=p.stop)
    )


def _labelled_brackets(unit_spans: Column) -> Column:
    """Return labelled spans with sentence-level positions, excluding each unit's root.

    Duplicate spans get a numeric suffix so that set operations preserve them.
    """

    def shift_spans(spans: Column, unit_no: Column) -> Column:
        preceding_units = F.slice(unit_spans, 1, unit_no)
        return let(
            aggregate(
                preceding_units, lit(0), lambda n_words, unit: n_words + unit[0].stop
            ),
            lambda offset: transform(
                F.slice(spans, 2, size(spans)),
                lambda span: concat_ws(
                    " ", span.label, span.start + offset, span.stop + offset
                ),
            ),
        )

    return let(
        sort_array(flatten(transform(unit_spans, shift_spans))),
        lambda sorted_spans: transform(
            sorted_spans,
            lambda span, i: when(
                span == get(sorted_spans, i - 1),
                concat_ws(" ", span, i - array_position(sorted_spans, span)),
            ).otherwise(span),
        ),
    )


def bracket_scores(
    gold_trees: DataFrame,
    parse: Parse,
    score_group_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute labelled bracket counts, `precision`, `recall`, `f1` and exact matches per group."""
    reparsed = _reparse(gold_trees, parse, _spans(trees.phrases("bracket")), group_cols)
    brackets = make_struct(
        gold=_labelled_brackets(array("gold")),
        predicted=_labelled_brackets(col("predicted")),
    )
    per_tree = reparsed.select(
        score_group_col, evaluate_once(brackets).alias("sides")
    ).select(
        score_group_col,
        size("sides.gold").alias("n_gold"),
        size("sides.predicted").alias("n_predicted"),
        size(array_intersect("sides.gold", "sides.predicted")).alias("n_matched"),
    )
    count_cols = ["n_gold", "n_predicted", "n_matched"]
    n_gold, n_predicted, n_matched = map(col, count_cols)
    totals = per_tree.groupBy(score_group_col).agg(
        count("*").alias("n_trees"),
        count_if((n_gold == n_matched) & (n_predicted == n_matched)).alias("n_exact"),
        *(F.sum(name).alias(name) for name in count_cols),
    )
    return totals.select(
        "*",
        try_divide(n_matched, n_predicted).alias("precision"),
        try_divide(n_matched, n_gold).alias("recall"),
        try_divide(2 * n_matched, n_gold + n_predicted).alias("f1"),
    )


def tag_confusion(gold_trees: DataFrame, parse: Parse, lexicon: Lexicon) -> DataFrame:
    """Count (`gold_tag`, `predicted_tag`) pairs separately for `known` and unknown words."""
    leaves = arrays_zip(
        trees.leaf_words(col("bracket")).alias("word"),
        col("gold").alias("gold_tag"),
        flatten("predicted").alias("predicted_tag"),
    )
    lexicon_keys = lexicon.entries.select("word_key").distinct()
    # Each window partition has at most one row per predicted tag.
    total = F.sum("n").over(Window.partitionBy("gold_tag", "known"))
    return (
        _reparse(gold_trees, parse, trees.leaf_tags(col("bracket")))
        .select(inline(leaves))
        .groupBy("word", "gold_tag", "predicted_tag")
        .agg(count("*").alias("n"))
        .join(lexicon_keys, lower("word") == col("word_key"), "left")
        .groupBy(
            "gold_tag", "predicted_tag", col("word_key").isNotNull().alias("known")
        )
        .agg(F.sum("n").alias("n"))
        .withColumn("share", col("n") / total)
    )


def attachment_scores(
    gold_trees: DataFrame, parse: Parse, rules: DependencyRules
) -> DataFrame:
    """Compute unlabelled and labelled attachment counts and labelled `f1` per `relation`."""

    def compare_edges(gold: Column, predicted: Column) -> Column:
        unit_offset = gold.dep_idx - predicted.dep_idx
        gov_idx = when(
            predicted.gov_idx > 0, predicted.gov_idx + unit_offset
        ).otherwise(0)
        return make_struct(
            gold=gold.relation,
            predicted=predicted.relation,
            attached=gov_idx == gold.gov_idx,
        )

    reparsed = _reparse(gold_trees, parse, rules.basic("bracket"))
    comparisons = zip_with("gold", flatten("predicted"), compare_edges)
    outcomes = (
        reparsed.select(inline(comparisons))
        .groupBy("gold", "predicted", "attached")
        .count()
    )
    unpivoted = outcomes.withColumn("same", col("gold") == col("predicted")).select(
        "*", posexplode(array("gold", "predicted")).alias("side", "relation")
    )
    is_gold = col("side") == 0
    conditions = {
        "n_gold": is_gold,
        "n_predicted": ~is_gold,
        "n_attached": is_gold & col("attached"),
        "n_labelled": is_gold & col("attached") & col("same"),
    }
    totals = unpivoted.groupBy("relation").agg(
        *(
            F.sum(col("count") * cond.cast("int")).alias(name)
            for name, cond in conditions.items()
        )
    )
    return totals.withColumn("f1", expr("2 * n_labelled / (n_gold + n_predicted)"))
