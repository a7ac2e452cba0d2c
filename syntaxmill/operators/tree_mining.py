"""Treebank queries: annotation conflicts, verb frames, pattern search and dependency paths."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_intersect,
    array_join,
    array_max,
    col,
    concat,
    concat_ws,
    count,
    element_at,
    exists,
    flatten,
    get,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_count,
    reverse,
    size,
    transform,
    when,
)

from syntaxmill.functions import dependencies, trees
from syntaxmill.functions.binding import let, evaluate_once, make_struct
from syntaxmill.model import DependencyRules
from syntaxmill.operators.counting import most_frequent, with_group_fraction
from syntaxmill.operators.treebank import explode_tree_records

# A predicate on a phrase and its tree (a struct with the arrays `phrases` and `words`).
Pattern = Callable[[Column, Column], Column]


def find_annotation_conflicts(valid: DataFrame) -> DataFrame:
    """Find sentences with multiple distinct trees, reporting the most frequent as `majority`."""
    tree = col("bracket")
    tag_sequence = array_join(trees.leaf_tags(tree), " ")
    return (
        valid.groupBy("bracket")
        .agg(count("*").alias("n"))
        .select("*", trees.sentence(tree).alias("sentence"), tag_sequence.alias("tags"))
        .groupBy("sentence")
        .agg(
            F.sum("n").alias("n_trees"),
            count("*").alias("n_variants"),
            most_frequent("bracket", "n").alias("majority"),
            F.max("n").alias("n_majority"),
            (F.min("tags") != F.max("tags")).alias("tags_differ"),
        )
        .filter(col("n_variants") > 1)
    )


def verb_frames(valid: DataFrame, rules: DependencyRules) -> DataFrame:
    """Count how often each `verb` is followed in its phrase by each `frame`, e.g. `NP PP:on`."""

    def extract_frames(tree: Column) -> Column:
        def format_complement(child: Column) -> Column:
            marker = when(child.label.isin("PP", "PRT"), lower(tree.words[child.start]))
            return concat_ws(":", child.label, marker)

        def build_frame(phrase: Column, head: Column) -> Column:
            following = F.filter(
                phrase.children, lambda child: child.node_id > head.node_id
            )
            frame = array_join(transform(following, format_complement), " ")
            is_verb = head.word.isNotNull() & head.label.startswith("VB")
            return when(is_verb, make_struct(verb=lower(head.word), frame=frame))

        return array_compact(
            transform(
                F.filter(tree.phrases, lambda phrase: phrase.label == "VP"),
                lambda p: let(
                    dependencies.find_head_child(p, rules.head_ranks),
                    lambda h: build_frame(p, h),
                ),
            )
        )

    frames = explode_tree_records(
        valid.select("bracket"), let(trees.phrases_and_words("bracket"), extract_frames)
    )
    return with_group_fraction(
        frames.groupBy("verb", "frame").agg(count("*").alias("n")), ["verb"]
    )


def _first_child(phrase: Column, label: str) -> Column:
    """Return the node id of the first child with `label`, or null if there is none."""
    return get(F.filter(phrase.children, lambda child: child.label == label), 0).node_id


def _is_agent_passive(phrase: Column, tree: Column) -> Column:
    agents = F.filter(
        phrase.children,
        lambda child: (child.label == "PP") & (lower(tree.words[child.start]) == "by"),
    )
    return (phrase.label == "VP") & (
        _first_child(phrase, "VBN") < array_max(agents.node_id)
    )


def _has_double_object(phrase: Column, tree: Column) -> Column:
    labels = concat(lit(" "), array_join(phrase.children.label, " "), lit(" "))
    return (phrase.label == "VP") & labels.contains(" NP NP ")


def _has_nested_clause(phrase: Column, tree: Column) -> Column:
    def is_nested_clause_parent(other: Column) -> Column:
        in_subtree = (other.node_id >= phrase.node_id) & (other.start < phrase.stop)
        return in_subtree & array_contains(other.children.label, "SBAR")

    return (phrase.label == "SBAR") & exists(tree.phrases, is_nested_clause_parent)


def _has_no_subject(phrase: Column, tree: Column) -> Column:
    vp_id = _first_child(phrase, "VP")
    np_id = _first_child(phrase, "NP")
    return (phrase.label == "S") & (least(vp_id, np_id) == vp_id)


PATTERNS: dict[str, Pattern] = {
    "agent_passive": _is_agent_passive,
    "double_object": _has_double_object,
    "nested_clause": _has_nested_clause,
    "no_subject": _has_no_subject,
}


def search(valid: DataFrame, patterns: dict[str, Pattern] = PATTERNS) -> DataFrame:
    """Return one row per `pattern` and matching phrase: `node_id`, `start`, `stop`, `words`."""

    def match_patterns(phrase: Column, tree: Column) -> Column:
        names = array(
            *(
                when(predicate(phrase, tree), name)
                for name, predicate in patterns.items()
            )
        )
        words = F.slice(tree.words, phrase.start + 1, phrase.stop - phrase.start)
        location = {field: phrase[field] for field in ("node_id", "start", "stop")}
        return transform(
            array_compact(names),
            lambda name: make_struct(
                pattern=name, **location, words=array_join(words, " ")
            ),
        )

    matches = let(
        trees.phrases_and_words("bracket"),
        lambda tree: flatten(
            transform(tree.phrases, lambda phrase: match_patterns(phrase, tree))
        ),
    )
    return explode_tree_records(valid, matches)


def _paths_to_root(edges: Column) -> Column:
    """Return the path from each non-compound proper noun to the root, in word order."""

    def append_governor(path: Column, _: Column) -> Column:
        gov_idx = edges[element_at(path, -1) - 1].gov_idx
        return when(gov_idx > 0, concat(path, array(gov_idx))).otherwise(path)

    def with_relations(path: Column) -> Column:
        return make_struct(
            idx=path, relations=transform(path, lambda idx: edges[idx - 1].relation)
        )

    names = F.filter(
        edges, lambda edge: (edge.tag == "NNP") & (edge.relation != "compound")
    )
    return transform(
        names.dep_idx,
        lambda idx: aggregate(edges, array(idx), append_governor, with_relations),
    )


def _dependency_path(source: Column, target: Column) -> Column:
    def build_path(n_shared: Column) -> Column:
        up = F.slice(source.relations, 1, size(source.idx) - n_shared)
        down = F.slice(target.relations, 1, size(target.idx) - n_shared)
        steps = concat(
            transform(up, lambda relation: concat(lit("<"), relation)),
            transform(reverse(down), lambda relation: concat(lit(">"), relation)),
        )
        return make_struct(
            from_idx=source.idx[0],
            to_idx=target.idx[0],
            top_idx=element_at(source.idx, -n_shared),
            n_edges=size(up) + size(down),
            path=array_join(steps, " "),
        )

    return let(size(array_intersect(source.idx, target.idx)), build_path)


def name_paths(valid: DataFrame, rules: DependencyRules) -> DataFrame:
    """Return the dependency `path` between each pair of names in a sentence, e.g. `<nsubj >dobj`.

    Each name's path to the root is computed once; a pair's path is the two root paths minus their
    shared edges. Pairs stay within one sentence and are generated one source name at a time
    rather than materialized all at once.
    """
    tree, names = col("bracket"), col("names")
    targets = F.slice(names, col("pos") + 2, size(names))
    passthrough_cols = [name for name in valid.columns if name != "bracket"]
    return (
        valid.filter(regexp_count(tree, lit(r"\(NNP ")) > 1)
        .select(
            *passthrough_cols,
            evaluate_once(let(rules.basic("bracket"), _paths_to_root)).alias("names")
        )
        .select("*", posexplode(names).alias("pos", "source"))
        .select(
            *passthrough_cols,
            inline(
                transform(targets, lambda name: _dependency_path(col("source"), name))
            )
        )
    )
