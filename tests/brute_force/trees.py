"""Recursive reference implementation of tree parsing, head finding, dependencies and formatting."""

import re
from dataclasses import dataclass, field

BE_FORMS = "be am is are was were been being 's 're 'm".split()


@dataclass(eq=False)
class Node:
    label: str
    id: int
    parent: "Node | None"
    depth: int
    start: int
    stop: int = 0
    word: str | None = None
    children: list = field(default_factory=list)

    def walk(self):
        yield self
        for child in self.children:
            yield from child.walk()

    @property
    def leaves(self):
        return [node for node in self.walk() if node.word is not None]

    @property
    def phrases(self):
        return [node for node in self.walk() if node.word is None]

    @property
    def words(self):
        return [leaf.word for leaf in self.leaves]

    @property
    def rhs(self):
        return tuple(child.label for child in self.children)

    def __str__(self):
        return f"({self.label} {self.word or ' '.join(map(str, self.children))})"


def read(bracket):
    """Parse a bracketed string into `(status, tree)`. The tree is None if the input is invalid."""
    tokens = re.findall(r"[()]|[^() \t\r\n]+", bracket or "")
    if not tokens:
        return "empty", None
    if tokens.count("(") != tokens.count(")"):
        return "unbalanced", None
    tokens, counts = [*tokens, ")", ")"], {"nodes": 0, "words": 0}

    def parse_node(parent):
        if tokens.pop(0) != "(" or tokens[0] in ("(", ")"):
            raise SyntaxError
        depth = parent.depth + 1 if parent else 0
        new_node = Node(tokens.pop(0), counts["nodes"], parent, depth, counts["words"])
        counts["nodes"] += 1
        if tokens[0] not in ("(", ")"):
            new_node.word = tokens.pop(0)
            counts["words"] += 1
        while new_node.word is None and (tokens[0] != ")" or not new_node.children):
            new_node.children.append(parse_node(new_node))
        if tokens.pop(0) != ")":
            raise SyntaxError
        new_node.stop = counts["words"]
        return new_node

    try:
        root = parse_node(None)
    except SyntaxError:
        return "bad_shape", None
    if len(tokens) != 2:
        return "bad_shape", None
    return (
        ("valid", root) if root.label == "ROOT" and root.children else ("no_root", None)
    )


def find_head_child(phrase, rules):
    candidates = phrase.children
    if "CC" in phrase.rhs[1:]:
        candidates = candidates[: phrase.rhs.index("CC", 1)]
    matches = [
        (child, rule)
        for child in candidates
        for rule in rules
        if rule.parent == phrase.label and rule.child in (None, child.label)
    ]
    if not matches:
        return phrase.children[0]
    min_priority = min(rule.priority for _, rule in matches)
    best_matches = [
        (child, rule) for child, rule in matches if rule.priority == min_priority
    ]
    return best_matches[-1 if any(rule.from_right for _, rule in best_matches) else 0][
        0
    ]


def find_head_leaf(node, rules):
    return (
        node
        if node.word is not None
        else find_head_leaf(find_head_child(node, rules), rules)
    )


@dataclass
class Edge:
    dep_idx: int
    dep: str
    relation: str
    gov_idx: int
    gov: str


def basic_edges(tree, head_rules, dep_rules):
    root_head = find_head_leaf(tree, head_rules)
    edges = [Edge(root_head.stop, root_head.word, "root", 0, "ROOT")]
    for phrase in tree.phrases:
        head, governor = find_head_child(phrase, head_rules), find_head_leaf(
            phrase, head_rules
        )
        for child in phrase.children:
            if child is head:
                continue
            matches = [
                (rule.priority, rule.rule_id, rule.relation)
                for rule in dep_rules
                if rule.parent in (None, phrase.label)
                and rule.head_label in (None, head.label)
                and rule.dep_label in (None, child.label)
                and rule.side in (None, "left" if child.id < head.id else "right")
            ]
            relation, leaf = min(matches)[2] if matches else "dep", find_head_leaf(
                child, head_rules
            )
            edges.append(
                Edge(leaf.stop, leaf.word, relation, governor.stop, governor.word)
            )
    edges.sort(key=lambda edge: edge.dep_idx)
    _relabel(edges, [None] + [leaf.label for leaf in tree.leaves])
    return edges


def find_child_edges(edges, gov_idx, relation):
    return [
        edge for edge in edges if edge.gov_idx == gov_idx and edge.relation == relation
    ]


def _relabel(edges, tags):
    for edge in edges:
        if edge.relation == "advmod" and edge.dep.lower() in ("not", "n't", "never"):
            edge.relation = "neg"
    for edge in edges:
        if (
            edge.relation == "aux"
            and edge.dep.lower() in BE_FORMS
            and tags[edge.gov_idx] == "VBN"
        ):
            edge.relation = "auxpass"
            for subject in find_child_edges(edges, edge.gov_idx, "nsubj"):
                subject.relation = "nsubjpass"
    for edge in edges:
        if (
            tags[edge.dep_idx] == "POS"
            and edge.gov_idx
            and edges[edge.gov_idx - 1].gov_idx
        ):
            edges[edge.gov_idx - 1].relation = "nmod:poss"
    for idx in range(len(tags)):
        if len(objects := find_child_edges(edges, idx, "dobj")) > 1:
            objects[0].relation = "iobj"


def collapse(edges):
    collapsed = []
    for edge in edges:
        markers = {
            "nmod": find_child_edges(edges, edge.dep_idx, "case"),
            "conj": find_child_edges(edges, edge.gov_idx, "cc"),
        }.get(edge.relation)
        relation = edge.relation
        if markers:
            relation += (
                ":"
                + min(markers, key=lambda m: abs(m.dep_idx - edge.dep_idx)).dep.lower()
            )
        if relation != "punct":
            collapsed.append(
                Edge(edge.dep_idx, edge.dep, relation, edge.gov_idx, edge.gov)
            )
    return collapsed


def format_tagged(tree, separator):
    return separator.join(f"{leaf.word}/{leaf.label}" for leaf in tree.leaves)


def indented(node):
    if node.word is not None:
        return str(node)
    text = f"({node.label}"
    for previous, child in zip([None, *node.children], node.children):
        is_inline = child.word is not None and (
            previous is None or previous.word is not None
        )
        text += (" " if is_inline else "\n" + "  " * child.depth) + indented(child)
    return text + (")" if node.parent else ")\n")


def format_edges(edges):
    formatted = (
        f"{e.relation}({e.gov}-{e.gov_idx}, {e.dep}-{e.dep_idx})" for e in edges
    )
    return f"[{', '.join(formatted)}]"
