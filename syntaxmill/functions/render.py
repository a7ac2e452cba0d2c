"""Output formatting for POS tags, parse trees, dependencies and exported sentences."""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    format_string,
    lit,
    regexp_replace,
    rpad,
    transform,
    when,
)

from syntaxmill.functions.binding import let
from syntaxmill.functions.text import replace_each
from syntaxmill.functions.trees import LEAF_PATTERN, node_depths, node_texts

INDENT = 2
HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


class Style(StrEnum):
    """`compat` concatenates words, units and tasks; `readable` adds separators and labels."""

    COMPAT = "compat"
    READABLE = "readable"


def render_tagged_text(tree: Column, spaced: bool = True) -> Column:
    """Render tagged words as `The/DT cat/NN`, or `The/DTcat/NN` if `spaced` is false."""
    return regexp_replace(
        tree, LEAF_PATTERN if spaced else f"{LEAF_PATTERN} ?", "$2/$1"
    )


def render_indented_tree(tree: Column) -> Column:
    """Pretty-print the tree, indented by depth and with a trailing newline.

    Every phrase starts a new line, as does a tag that follows a phrase.
    """

    def indent_nodes(texts: Column) -> Column:
        def format_node(depth: Column, i: Column) -> Column:
            is_inline = texts[i].endswith(")") & ~texts[i - 1].endswith("))")
            indented_newline = rpad(lit("\n"), 1 + INDENT * depth, " ")
            separator = (
                when(i == 0, "").when(is_inline, " ").otherwise(indented_newline)
            )
            return concat(separator, lit("("), texts[i])

        return transform(node_depths(texts), format_node)

    return concat(array_join(let(node_texts(tree), indent_nodes), ""), lit("\n"))


def render_edge_list(edges: Column) -> Column:
    """Render edges as a list, e.g. `[nsubj(runs-2, It-1), root(ROOT-0, runs-2)]`."""

    def format_edge(edge: Column) -> Column:
        governor = edge.gov, lit("-"), edge.gov_idx.cast("string")
        dependent = edge.dep, lit("-"), edge.dep_idx.cast("string")
        return concat(
            edge.relation, lit("("), *governor, lit(", "), *dependent, lit(")")
        )

    return concat(lit("["), array_join(transform(edges, format_edge), ", "), lit("]"))


def render_conll_block(sentence_id: Column, edges: Column) -> Column:
    """Render a sentence in ten-column CoNLL-U format: an id line, then one line per word."""

    def format_edge(edge: Column) -> Column:
        columns = (edge.dep_idx, edge.dep, edge.tag, edge.gov_idx, edge.relation)
        return format_string("%s\t%s\t_\t_\t%s\t_\t%s\t%s\t_\t_\n", *columns)

    lines = array_join(transform(edges, format_edge), "")
    return concat(lit("# sent_id = "), sentence_id.cast("string"), lit("\n"), lines)


def escape_html(text: Column) -> Column:
    """Escape `&`, `<` and `>` so the text cannot open or close an HTML element."""
    return replace_each(text, HTML_ESCAPES)
