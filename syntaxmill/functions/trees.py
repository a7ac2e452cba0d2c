"""Column functions for parsing bracketed trees.

Spark has no recursive type, so a tree is stored as a bracketed string, `(LABEL child child)` with
`(TAG word)` at the leaves, and parsed into an array of phrases when its structure is needed.
All functions except `normalize_brackets` expect this format with single spaces.
"""

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_repeat,
    arrays_zip,
    coalesce,
    concat,
    flatten,
    get,
    instr,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    substr,
    substring_index,
    transform,
    trim,
    when,
)

from syntaxmill.functions.binding import built_once, let, make_struct
from syntaxmill.functions.text import count_char, replace_each

ROOT = "ROOT"

NAME = r"[^() ]++"
# Matches one word with all the brackets that open before it and close after it.
LEAF_PATTERN = rf"(?:\({NAME} (?=\())*+\(({NAME}) ({NAME})\)++"

# A sort key stores the node id in its low bits and the depth in its high bits.
ID_BITS = 32


def normalize_brackets(raw_tree: Column) -> Column:
    """Normalize a bracketed tree to one line with single spaces."""
    single_spaced = regexp_replace(
        replace_each(raw_tree, {"(": " ("}), r"[ \t\r\n]+", " "
    )
    return trim(replace_each(single_spaced, {"( ": "(", " )": ")"}))


def _is_single_tree(tree: Column) -> Column:
    """Check that balanced text is a sequence of valid leaves and its first bracket closes last."""
    bracket_runs = regexp_extract_all(
        regexp_replace(tree, r"^\(|[^()]+", ""), lit(r"\(*\)+"), 0
    )
    final_depth = aggregate(
        bracket_runs,
        lit(1),
        lambda depth, run: when(
            depth > 0, depth + 2 * (instr(run, ")") - 1) - length(run)
        ),
    )
    return (
        tree.rlike(rf"^{LEAF_PATTERN}(?: {LEAF_PATTERN})*+\z") & final_depth.isNotNull()
    )


def tree_status(tree: Column) -> Column:
    """Return `valid` or the first failed check: `empty`, `unbalanced`, `bad_shape` or `no_root`."""
    return (
        when(tree.isNull() | (tree == ""), "empty")
        .when(count_char(tree, "(") != count_char(tree, ")"), "unbalanced")
        .when(~_is_single_tree(tree), "bad_shape")
        .when(~tree.startswith(f"({ROOT} ("), "no_root")
        .otherwise("valid")
    )


def sentence(tree: Column) -> Column:
    """Return the tree's words joined by spaces."""
    return array_join(leaf_words(tree), " ")


def leaf_count(tree: Column) -> Column:
    """Count the words in the tree."""
    return regexp_count(tree, lit(r"\)+"))


def leaf_words(tree: Column) -> Column:
    """Extract the tree's words, from left to right."""
    return regexp_extract_all(tree, lit(f" ({NAME})"), 1)


def leaf_tags(tree: Column) -> Column:
    """Extract each word's POS tag, from left to right."""
    return regexp_extract_all(tree, lit(rf"\(({NAME}) [^(]"), 1)


def tagged_words(tree: Column) -> Column:
    """Return an array of (word, tag) structs, from left to right."""
    return arrays_zip(leaf_words(tree).alias("word"), leaf_tags(tree).alias("tag"))


def tag_node(tag: Column, word: Column) -> Column:
    """Format a leaf node as `(TAG word)`."""
    return concat(lit("("), tag, lit(" "), word, lit(")"))


def flat_tree(fragments: Column) -> Column:
    """Build a flat fallback tree from space-delimited fragments that the grammar cannot combine."""
    return concat(lit(f"({ROOT} (X "), fragments, lit("))"))


def node_texts(tree: Column) -> Column:
    """Return each node's text in pre-order: a phrase label, or `TAG word` plus closing brackets."""
    return split(substr(tree, lit(2)), r" \(")


def _count_preceding_ids(node_ids: Column, last_id: Column) -> Column:
    """For each id from 0 to `last_id`, count the smaller values in the sorted `node_ids`."""

    def expand_counts(bounds: Column) -> Column:
        def repeat_count(bound: Column, n_lower: Column) -> Column:
            prev_bound = coalesce(get(bounds, n_lower - 1), lit(-1))
            return array_repeat(n_lower, bound - prev_bound)

        return flatten(transform(bounds, repeat_count))

    return let(array_append(node_ids, last_id), expand_counts)


def _closing_bracket_node_ids(texts: Column) -> Column:
    """For each closing bracket, return the id of the leaf node whose text contains it."""

    def repeat_id_per_bracket(text: Column, node_id: Column) -> Column:
        n_brackets = octet_length(text) - octet_length(substring_index(text, ")", 1))
        return array_repeat(node_id, n_brackets)

    return flatten(transform(texts, repeat_id_per_bracket))


def node_depths(texts: Column) -> Column:
    """Return the depth of each node in `node_texts`: preceding opening minus closing brackets."""
    n_closed = _count_preceding_ids(_closing_bracket_node_ids(texts), size(texts) - 1)
    return transform(n_closed, lambda n, node_id: node_id - n)


def _encode_bracket_key(depth: Column, node_id: Column) -> Column:
    return shiftleft(depth.cast("bigint"), ID_BITS).bitwiseOR(node_id)


def _build_bracket_index(texts: Column) -> Column:
    """Build a struct of `texts`, word offsets (`starts`) and sorted keys (`opens`, `closes`).

    A bracket's key encodes its depth and the number of preceding nodes. The k-th opening bracket at
    a given depth matches the k-th closing bracket at that depth, so the key arrays are aligned.
    """
    n_nodes = size(texts)
    leaf_ids = F.filter(sequence(lit(0), n_nodes - 1), lambda i: texts[i].endswith(")"))

    def build_index(closing_ids: Column) -> Column:
        n_closed = _count_preceding_ids(closing_ids, n_nodes - 1)
        open_keys = transform(
            n_closed, lambda n, node_id: _encode_bracket_key(node_id - n, node_id)
        )
        close_keys = transform(
            closing_ids,
            lambda node_id, n: _encode_bracket_key(node_id - n, node_id + 1),
        )
        return make_struct(
            texts=texts,
            starts=_count_preceding_ids(leaf_ids, n_nodes),
            opens=sort_array(open_keys),
            closes=sort_array(close_keys),
        )

    return let(_closing_bracket_node_ids(texts), build_index)


def _nodes_by_depth(outline: Column) -> Column:
    def extract_word(text: Column) -> Column:
        last_token = substring_index(substring_index(text, ")", 1), " ", -1)
        return when(text.endswith(")"), last_token)

    def decode_node_id(key: Column) -> Column:
        return key.bitwiseAND(2**ID_BITS - 1)

    def build_nodes(texts: Column) -> Column:
        fields = {
            "node_id": transform(
                outline.opens, lambda key: decode_node_id(key).cast("int")
            ),
            "depth": transform(
                outline.opens, lambda key: shiftright(key, ID_BITS).cast("int")
            ),
            "label": transform(texts, lambda text: substring_index(text, " ", 1)),
            "start": transform(
                outline.opens, lambda key: outline.starts[decode_node_id(key)]
            ),
            "stop": transform(
                outline.closes, lambda key: outline.starts[decode_node_id(key)]
            ),
            "word": transform(texts, extract_word),
        }
        return arrays_zip(*(values.alias(name) for name, values in fields.items()))

    return let(
        transform(outline.opens, lambda key: outline.texts[decode_node_id(key)]),
        build_nodes,
    )


def _group_children(outline: Column, nodes: Column) -> Column:
    """Attach children to phrases. In depth order, a sibling opens where the previous one closed."""
    run_starts = F.filter(
        sequence(lit(1), size(nodes)),
        lambda i: ~get(outline.opens, i).eqNullSafe(outline.closes[i - 1]),
    )

    def attach_children(offsets: Column) -> Column:
        return transform(
            F.filter(nodes, lambda node: node.word.isNull()),
            lambda phrase, i: phrase.withField(
                "children", F.slice(nodes, offsets[i] + 1, offsets[i + 1] - offsets[i])
            ),
        )

    return sort_array(let(run_starts, attach_children))


@built_once
def phrases(tree: Column) -> Column:
    """Return the tree's phrase nodes in pre-order, each with a `children` array of nodes.

    A node has a pre-order `node_id`, a `depth`, a `label`, a word span from `start` to `stop`
    (exclusive), and a `word` if it is a leaf. Sorting is used instead of recursion, so there is no
    depth limit.
    """
    return let(
        let(node_texts(tree), _build_bracket_index),
        lambda outline: let(
            _nodes_by_depth(outline), partial(_group_children, outline)
        ),
    )


@built_once
def phrases_and_words(tree: Column) -> Column:
    """Return a struct of the tree's `phrases` and the `words` that their spans index into."""
    return make_struct(phrases=phrases(tree), words=leaf_words(tree))


def phrase_index(node: Column) -> Column:
    """Return a phrase's index in `phrases`: the number of preceding nodes minus preceding words."""
    return node.node_id - node.start
