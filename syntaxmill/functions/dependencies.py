"""Rule-based head finding and typed dependency extraction for parse trees.

An edge is a struct of `dep_idx`, `dep`, `tag`, `relation`, `gov_idx` and `gov`. Word indices are
1-based, with 0 reserved for the root. A tree's edges are stored as an array in word order.
"""

from collections import Counter, defaultdict

from pyspark.sql import Column, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_position,
    coalesce,
    concat_ws,
    element_at,
    flatten,
    get,
    lit,
    log2,
    lower,
    sequence,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from syntaxmill.functions.binding import (
    built_once,
    nested_literal,
    let,
    prepend,
    make_struct,
)
from syntaxmill.functions.trees import ROOT, phrase_index, phrases, tagged_words

NEGATIONS = ["not", "n't", "never"]
FORMS_OF_BE = [
    "be",
    "am",
    "is",
    "are",
    "was",
    "were",
    "been",
    "being",
    "'s",
    "'re",
    "'m",
]

# Lookup key for wildcard rules. Real labels never contain a space, so it cannot collide with one.
ANY_LABEL = "any label"

Rules = tuple[Row, ...]


def build_head_lookup(rules: Rules) -> Column:
    """Build a map literal of phrase label -> child label -> rank, where the lowest rank wins.

    The rank is twice the priority, plus one unless the rule searches from the right.
    """
    ranks = defaultdict(dict)
    for rule in sorted(rules, key=lambda rule: (rule.priority, not rule.from_right)):
        child_ranks = ranks[rule.parent]
        if ANY_LABEL not in child_ranks:
            child = ANY_LABEL if rule.child is None else rule.child
            child_ranks.setdefault(child, 2 * rule.priority + (not rule.from_right))
    return nested_literal(ranks, "map<string, map<string, bigint>>")


def _build_relation_lookup(rules: Rules) -> Column:
    """Build a map literal from each dependent label to its relation rules, in priority order."""
    sorted_rules = sorted(rules, key=lambda rule: (rule.priority, rule.rule_id))
    # Spark map lookups are linear scans, so put labels with many rules (usually common ones) first.
    label_counts = Counter(
        rule.dep_label for rule in sorted_rules if rule.dep_label is not None
    ).most_common()
    rules_by_label = {label: [] for label in [*dict(label_counts), ANY_LABEL]}
    for label, label_rules in rules_by_label.items():
        for rule in (rule for rule in sorted_rules if rule.dep_label in (label, None)):
            label_rules.append(rule.asDict())
            if (rule.parent, rule.head_label, rule.side) == (None, None, None):
                break
    rule_type = (
        "struct<parent: string, head_label: string, side: string, relation: string>"
    )
    return nested_literal(rules_by_label, f"map<string, array<{rule_type}>>")


def _lookup_by_label(lookup: Column, label: Column) -> Column:
    return coalesce(lookup[label], lookup[ANY_LABEL])


def find_head_child(phrase: Column, head_ranks: Column) -> Column:
    """Return the head child of a phrase. In a coordination, only the first conjunct is searched."""
    labels = phrase.children.label
    conjunction_pos = array_position(F.slice(labels, 2, size(labels)), "CC").cast("int")
    candidates = when(
        conjunction_pos > 0, F.slice(labels, 1, conjunction_pos)
    ).otherwise(labels)

    def select_head_position(ranks: Column) -> Column:
        best_rank = array_min(ranks)
        from_right = best_rank % 2 == 0
        tied_positions = transform(
            ranks, lambda rank, i: when(rank <= best_rank + 1, i + 1)
        )
        leftmost = array_position(ranks, best_rank).cast("int")
        return coalesce(when(from_right, array_max(tied_positions)), leftmost, lit(1))

    candidate_ranks = transform(
        candidates, lambda label: _lookup_by_label(head_ranks[phrase.label], label)
    )
    position = when(size(phrase.children) == 1, 1).otherwise(
        let(candidate_ranks, select_head_position)
    )
    return element_at(phrase.children, position)


def find_heads(tree_phrases: Column, head_ranks: Column) -> Column:
    """Return each phrase's head child (`child_id`, `child_label`) and head word index (`idx`).

    Each phrase starts with a pointer to a word or, if negative, to its head child phrase.
    Pointer jumping halves the remaining depth on each pass, so O(log n) passes are enough.
    """

    def to_pointer(child: Column) -> Column:
        return when(child.word.isNull(), -phrase_index(child)).otherwise(child.stop)

    def jump_pointers(pointers: Column, _: Column) -> Column:
        return transform(
            pointers, lambda ptr: when(ptr < 0, pointers[-ptr]).otherwise(ptr)
        )

    def resolve_head_words(children: Column) -> Column:
        passes = sequence(lit(0), log2(size(children)).cast("int"))
        word_indices = aggregate(passes, transform(children, to_pointer), jump_pointers)
        return zip_with(
            children,
            word_indices,
            lambda child, idx: make_struct(
                child_id=child.node_id, child_label=child.label, idx=idx
            ),
        )

    return let(
        transform(tree_phrases, lambda phrase: find_head_child(phrase, head_ranks)),
        resolve_head_words,
    )


def _match_relation(
    phrase: Column, head: Column, child: Column, relation_lookup: Column
) -> Column:
    side = when(child.node_id < head.child_id, "left").otherwise("right")
    matching_rules = F.filter(
        _lookup_by_label(relation_lookup, child.label),
        lambda rule: (
            (rule.parent.isNull() | (rule.parent == phrase.label))
            & (rule.head_label.isNull() | (rule.head_label == head.child_label))
            & (rule.side.isNull() | (rule.side == side))
        ),
    )
    return coalesce(get(matching_rules, 0).relation, lit("dep"))


def _attach_dependents(
    tree_phrases: Column, tree_heads: Column, relation_lookup: Column
) -> Column:
    """Attach non-head children to their phrase's head: one (dep_idx, gov_idx, relation) per word."""

    def get_head_idx(node: Column) -> Column:
        return when(node.word.isNull(), tree_heads[phrase_index(node)].idx).otherwise(
            node.stop
        )

    def attach_children(phrase: Column, head: Column) -> Column:
        return transform(
            F.filter(phrase.children, lambda child: child.node_id != head.child_id),
            lambda child: make_struct(
                dep_idx=get_head_idx(child),
                gov_idx=head.idx,
                relation=_match_relation(phrase, head, child, relation_lookup),
            ),
        )

    root_arc = make_struct(
        dep_idx=tree_heads[0].idx, gov_idx=lit(0), relation=lit("root")
    )
    return sort_array(
        prepend(root_arc, flatten(zip_with(tree_phrases, tree_heads, attach_children)))
    )


def _refine_relations(arcs: Column, leaves: Column) -> Column:
    """Add words and tags to the arcs, and refine relations that labels alone cannot distinguish."""

    def get_dependent(arc: Column) -> Column:
        return get(leaves, arc.dep_idx - 1)

    def get_governor(arc: Column) -> Column:
        return get(leaves, arc.gov_idx - 1)

    def is_passive_auxiliary(arc: Column) -> Column:
        is_be = lower(get_dependent(arc).word).isin(FORMS_OF_BE)
        return (arc.relation == "aux") & (get_governor(arc).tag == "VBN") & is_be

    def build_context(possessors: Column) -> Column:
        return make_struct(
            possessors=possessors,
            passives=F.filter(arcs, is_passive_auxiliary).gov_idx,
            objects=F.filter(
                arcs,
                lambda arc: (arc.relation == "dobj")
                & ~array_contains(possessors, arc.dep_idx),
            ),
        )

    def build_edge(arc: Column, context: Column) -> Column:
        base_relation = arc.relation
        is_negation = lower(get_dependent(arc).word).isin(NEGATIONS)
        is_first_of_multiple_objects = let(
            F.filter(context.objects, lambda other: other.gov_idx == arc.gov_idx),
            lambda objects: (size(objects) > 1) & (objects[0].dep_idx == arc.dep_idx),
        )
        relation = (
            when(arc.gov_idx == 0, base_relation)
            .when(array_contains(context.possessors, arc.dep_idx), "nmod:poss")
            .when((base_relation == "advmod") & is_negation, "neg")
            .when(is_passive_auxiliary(arc), "auxpass")
            .when(
                (base_relation == "nsubj")
                & array_contains(context.passives, arc.gov_idx),
                "nsubjpass",
            )
            .when((base_relation == "dobj") & is_first_of_multiple_objects, "iobj")
            .otherwise(base_relation)
        )
        return make_struct(
            dep_idx=arc.dep_idx,
            dep=get_dependent(arc).word,
            tag=get_dependent(arc).tag,
            relation=relation,
            gov_idx=arc.gov_idx,
            gov=coalesce(get_governor(arc).word, lit(ROOT)),
        )

    possessors = F.filter(arcs, lambda arc: get_dependent(arc).tag == "POS").gov_idx
    return let(
        let(possessors, build_context),
        lambda context: transform(arcs, lambda arc: build_edge(arc, context)),
    )


@built_once
def basic_edges(tree: Column, head_rules: Rules, dep_rules: Rules) -> Column:
    """Return the tree's basic dependencies: one incoming edge per word, including punctuation."""
    head_ranks = build_head_lookup(head_rules)
    relation_lookup = _build_relation_lookup(dep_rules)
    arcs = let(
        phrases(tree),
        lambda tree_phrases: let(
            find_heads(tree_phrases, head_ranks),
            lambda heads: _attach_dependents(tree_phrases, heads, relation_lookup),
        ),
    )
    return let(
        make_struct(links=arcs, leaves=tagged_words(tree)),
        lambda inputs: _refine_relations(inputs.links, inputs.leaves),
    )


def collapse_dependencies(edges: Column) -> Column:
    """Collapse prepositions and conjunctions into relation names, e.g. `nmod:on` and `conj:and`.

    The result still has one edge per word; punctuation edges get a null relation.
    """

    def append_marker(
        edge: Column, markers: Column, marker_relation: str, gov_idx: Column
    ) -> Column:
        candidates = transform(
            F.filter(
                markers,
                lambda m: (m.gov_idx == gov_idx) & (m.relation == marker_relation),
            ),
            lambda m: make_struct(
                distance=F.abs(m.dep_idx - edge.dep_idx), idx=m.dep_idx, word=m.dep
            ),
        )
        return concat_ws(":", edge.relation, lower(array_min(candidates).word))

    def relabel(edge: Column, markers: Column) -> Column:
        relation = (
            when(
                edge.relation == "nmod",
                append_marker(edge, markers, "case", edge.dep_idx),
            )
            .when(
                edge.relation == "conj",
                append_marker(edge, markers, "cc", edge.gov_idx),
            )
            .when(edge.relation != "punct", edge.relation)
        )
        return edge.withField("relation", relation)

    return let(
        edges,
        lambda basic_deps: let(
            F.filter(basic_deps, lambda edge: edge.relation.isin("case", "cc")),
            lambda markers: transform(basic_deps, lambda edge: relabel(edge, markers)),
        ),
    )


@built_once
def collapsed_edges(tree: Column, head_rules: Rules, dep_rules: Rules) -> Column:
    """Return the tree's `basic_edges` as collapsed dependencies."""
    return collapse_dependencies(basic_edges(tree, head_rules, dep_rules))


def drop_punctuation(edges: Column) -> Column:
    """Remove punctuation edges (null relation) from the output of `collapse_dependencies`."""
    return F.filter(edges, lambda edge: edge.relation.isNotNull())
