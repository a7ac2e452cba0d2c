"""Expected rows for the treebank and model queries, in functions named after each query."""

import math
from collections import Counter
from dataclasses import astuple
from itertools import combinations, pairwise

from tests.brute_force import parsing, text, trees
from tests.brute_force.tables import most_common, group_by, safe_divide


def treebank_validate(t):
    for row in t.rows("treebank"):
        status, tree = trees.read(row.bracket)
        yield row.tree_id, status, tree and str(tree), tree and tree.stop


def tree_nodes(t):
    for tree_id, tree in t.gold.items():
        for n in tree.walk():
            yield tree_id, n.id, n.parent and n.parent.id, n.depth, n.label, n.start, n.stop, n.word


def pos_tags(t):
    return [
        (i, x.stop, x.word, x.label) for i, tree in t.gold.items() for x in tree.leaves
    ]


def tree_heads(t):
    for tree_id, tree in t.gold.items():
        for phrase in tree.phrases:
            child = trees.find_head_child(phrase, t.rows("head_rules"))
            leaf = trees.find_head_leaf(phrase, t.rows("head_rules"))
            yield tree_id, phrase.id, phrase.label, child.id, leaf.stop, leaf.word


def dependencies_basic(t):
    return [(i, *astuple(edge)) for i, tree in t.gold.items() for edge in t.edges(tree)]


def dependencies_collapsed(t):
    return [
        (i, *astuple(edge)) for i, tree in t.gold.items() for edge in t.collapsed(tree)
    ]


def pos_render(t):
    return [
        (i, trees.format_tagged(tree, ""), trees.format_tagged(tree, " "))
        for i, tree in t.gold.items()
    ]


def penn_render(t):
    return [(tree_id, trees.indented(tree)) for tree_id, tree in t.gold.items()]


def dependency_render(t):
    for tree_id, tree in t.gold.items():
        yield tree_id, len(t.collapsed(tree)), trees.format_edges(t.collapsed(tree))


def conll_export(t):
    for tree_id, tree in t.gold.items():
        lines = (
            f"{e.dep_idx}\t{e.dep}\t_\t_\t{leaf.label}\t_\t{e.gov_idx}\t{e.relation}\t_\t_\n"
            for e, leaf in zip(t.edges(tree), tree.leaves)
        )
        yield tree_id, f"# sent_id = {tree_id}\n" + "".join(lines)


def _path_to_root(edges, edge):
    return [edge] + (
        _path_to_root(edges, edges[edge.gov_idx - 1]) if edge.gov_idx else []
    )


def dependency_paths(t):
    for tree_id, tree in t.gold.items():
        edges = t.edges(tree)
        proper_nouns = (
            edge for edge, leaf in zip(edges, tree.leaves) if leaf.label == "NNP"
        )
        for a, b in combinations(
            (edge for edge in proper_nouns if edge.relation != "compound"), 2
        ):
            path_a, path_b = _path_to_root(edges, a), _path_to_root(edges, b)
            ancestor = next(edge for edge in path_a if edge in path_b)
            steps = [f"<{edge.relation}" for edge in path_a[: path_a.index(ancestor)]]
            steps += [
                f">{edge.relation}"
                for edge in reversed(path_b[: path_b.index(ancestor)])
            ]
            yield tree_id, a.dep_idx, b.dep_idx, ancestor.dep_idx, len(steps), " ".join(
                steps
            )


def treebank_conflicts(t):
    for sentence, annotations in group_by(
        t.gold.values(), lambda tree: " ".join(tree.words)
    ).items():
        parses = [str(tree) for tree in annotations]
        tags_differ = len({trees.format_tagged(tree, " ") for tree in annotations}) > 1
        if len(set(parses)) > 1:
            mode = most_common(parses)
            yield sentence, len(parses), len(set(parses)), mode, parses.count(
                mode
            ), tags_differ


def verb_frames(t):
    counts = Counter()
    for phrase in (
        p for tree in t.gold.values() for p in tree.phrases if p.label == "VP"
    ):
        head = trees.find_head_child(phrase, t.rows("head_rules"))
        frame = (
            child.label
            + (f":{child.words[0].lower()}" if child.label in ("PP", "PRT") else "")
            for child in phrase.children[phrase.children.index(head) + 1 :]
        )
        if head.word is not None and head.label.startswith("VB"):
            counts[head.word.lower(), " ".join(frame)] += 1
    return [
        (*key, *v[:2])
        for key, v in parsing.estimate_from_counts(counts, lambda key: key[0]).items()
    ]


def tree_pattern_search(t):
    for tree_id, tree in t.gold.items():
        for p in tree.phrases:
            has_agent = any(
                (a.label, b.label, b.words[0].lower()) == ("VBN", "PP", "by")
                for a, b in combinations(p.children, 2)
            )
            np_vp_labels = [label for label in p.rhs if label in ("NP", "VP")]
            matches = {
                "agent_passive": p.label == "VP" and has_agent,
                "double_object": p.label == "VP" and ("NP", "NP") in pairwise(p.rhs),
                "nested_clause": p.label == "SBAR"
                and sum(n.label == "SBAR" for n in p.walk()) > 1,
                "no_subject": p.label == "S" and np_vp_labels[:1] == ["VP"],
            }
            for pattern in filter(matches.get, matches):
                yield pattern, tree_id, p.id, p.start, p.stop, " ".join(p.words)


def model_load(t):
    rules = t.rows("grammar_rules")
    entries = t.rows("lexicon")
    by_lhs = group_by(rules, lambda rule: rule.lhs)
    by_tag = group_by(entries, lambda e: e.tag)
    reachable, productive = {"ROOT"}, set(by_tag)
    for _ in rules:
        reachable |= {
            symbol for rule in rules if rule.lhs in reachable for symbol in rule.rhs
        }
        productive |= {rule.lhs for rule in rules if productive.issuperset(rule.rhs)}
    for x in {*by_lhs, *by_tag}.union(*(rule.rhs for rule in rules)):
        rows = by_lhs[x] + by_tag[x]
        mass = math.fsum(math.exp(-row.cost / 1e6) for row in rows)
        yield x, len(by_lhs[x]), len(by_tag[x]), bool(
            rows
        ), x in reachable, x in productive, mass


def grammar_estimate(t):
    rules = parsing.estimate_rules(t.gold.values())
    return [(lhs, " ".join(rhs), *values) for (lhs, rhs), values in rules.items()]


def lexicon_estimate(t):
    return [
        (*key, *values)
        for key, values in parsing.estimate_lexicon(t.gold.values()).items()
    ]


def parent_annotated_grammar(t):
    counts = Counter(
        (p.parent.label if p.parent else "", p.label, " ".join(p.rhs))
        for tree in t.gold.values()
        for p in tree.phrases
    )
    return [
        (*key, *values)
        for key, values in parsing.estimate_from_counts(counts, lambda k: k[:2]).items()
    ]


def unary_closure(t):
    unary_rules = [
        (lhs, rhs, cost)
        for lhs, rhs, _, _, cost in grammar_estimate(t)
        if " " not in rhs
    ]

    def expand_chains(labels, prefix_cost):
        for lhs, child, cost in unary_rules:
            if lhs == labels[-1] and child not in labels:
                yield labels[0], child, prefix_cost + cost, len(labels), " ".join(
                    [*labels, child]
                )
                yield from expand_chains([*labels, child], prefix_cost + cost)

    chains = (
        chain
        for top in {rule[0] for rule in unary_rules}
        for chain in expand_chains([top], 0)
    )
    for top, bottom, cost, n_rules, chain in map(
        min, group_by(chains, lambda c: c[:2]).values()
    ):
        yield top, bottom, chain, n_rules, cost


def grammar_compile(t):
    def binarize(labels):
        return labels[0], labels[1] if len(labels) == 2 else "@" + " ".join(labels[1:])

    rows = set()
    chains = group_by(unary_closure(t), lambda chain: chain[1])
    for (lhs, rhs), (_, _, cost) in parsing.estimate_rules(t.gold.values()).items():
        for top, _, chain, n, chain_cost in (
            [(lhs, lhs, lhs, 0, 0), *chains[lhs]] if rhs[1:] else []
        ):
            prefix = "".join(f"({label} " for label in chain.split(" "))
            rows.add((top, *binarize(rhs), prefix, ")" * (n + 1), cost + chain_cost))
        for i in range(1, len(rhs) - 1):
            rows.add(("@" + " ".join(rhs[i:]), *binarize(rhs[i:]), "", "", 0))
    return rows


def train_and_parse(t):
    parser = parsing.Parser.estimated_from(t.gold.values())
    for unit_id, occurrences in group_by(t.places, lambda unit: unit.id).items():
        cost, bracket = parser.parse(occurrences[0].words)
        yield unit_id, len(occurrences), cost is not None, cost, bracket


def grammar_self_training(t):
    rules, parser = t.rows("grammar_rules"), t.parser
    entries = [(entry.word_key, entry.tag, entry.cost) for entry in t.rows("lexicon")]
    for _ in range(3):
        counts = Counter((rule.lhs, tuple(rule.rhs)) for rule in rules)
        for unit in t.parsed_places:
            _, best_tree = trees.read(parser.parse(unit.words)[1])
            counts.update((phrase.label, phrase.rhs) for phrase in best_tree.phrases)
        estimates = parsing.estimate_from_counts(counts, lambda key: key[0])
        parser = parsing.Parser(
            [(*key, values[2]) for key, values in estimates.items()], entries
        )
    for rule in rules:
        n, _, cost = estimates[rule.lhs, tuple(rule.rhs)]
        yield rule.rule_id, rule.lhs, " ".join(rule.rhs), n - 1, cost


def _reparse(gold, parser):
    """Yield (word offset, predicted tree) for each unit of the gold sentence."""
    offset = 0
    for words in text.split_into_units(gold.words):
        yield offset, trees.read(parser.parse(words)[1])[1]
        offset += len(words)


def _bracket_counts(gold, parser):
    def count_brackets(offset_trees):
        return Counter(
            (p.label, n + p.start, n + p.stop)
            for n, x in offset_trees
            for p in x.phrases[1:]
        )

    expected = count_brackets([(0, gold)])
    predicted = count_brackets(_reparse(gold, parser))
    return expected.total(), predicted.total(), (expected & predicted).total()


def bracket_scores(t):
    valid_rows = (row for row in t.rows("treebank") if row.tree_id in t.gold)
    for genre, rows in group_by(valid_rows, lambda row: row.genre or "").items():
        counts = [_bracket_counts(t.gold[row.tree_id], t.parser) for row in rows]
        n_gold, n_pred, n_matched = map(sum, zip(*counts))
        scores = (
            safe_divide(n_matched, n_pred),
            safe_divide(n_matched, n_gold),
            safe_divide(2 * n_matched, n_gold + n_pred),
        )
        yield genre, len(rows), sum(
            len(set(c)) == 1 for c in counts
        ), n_gold, n_pred, n_matched, *scores


def tag_confusion(t):
    counts = Counter()
    for gold in t.gold.values():
        predicted_leaves = (
            leaf for _, tree in _reparse(gold, t.parser) for leaf in tree.leaves
        )
        for expected, predicted in zip(gold.leaves, predicted_leaves, strict=True):
            counts[
                expected.label, predicted.label, expected.word.lower() in t.parser.tags
            ] += 1
    return [
        (*key, *v[:2])
        for key, v in parsing.estimate_from_counts(counts, lambda key: key[::2]).items()
    ]


def attachment_scores(t):
    n_gold, n_pred, n_attached, n_labelled = (Counter() for _ in range(4))
    for gold in t.gold.values():
        for offset, tree in _reparse(gold, t.parser):
            for expected, predicted in zip(t.edges(gold)[offset:], t.edges(tree)):
                head_matches = expected.gov_idx == (
                    predicted.gov_idx and predicted.gov_idx + offset
                )
                n_gold[expected.relation] += 1
                n_pred[predicted.relation] += 1
                n_attached[expected.relation] += head_matches
                n_labelled[expected.relation] += (
                    head_matches and expected.relation == predicted.relation
                )
    for rel, total in (n_gold + n_pred).items():
        yield rel, n_gold[rel], n_pred[rel], n_attached[rel], n_labelled[
            rel
        ], 2 * n_labelled[rel] / total


def fold_of(tree):
    return int(text.sha256(" ".join(tree.words))[0], 16) % 4


def grammar_cross_validation(t):
    for fold, test_trees in group_by(t.gold.values(), fold_of).items():
        train_trees = [tree for tree in t.gold.values() if fold_of(tree) != fold]
        parser = parsing.Parser.estimated_from(train_trees)
        n_gold, n_pred, n_matched = map(
            sum, zip(*(_bracket_counts(tree, parser) for tree in test_trees))
        )
        yield fold, len(train_trees), len(
            test_trees
        ), n_gold, n_pred, n_matched, safe_divide(2 * n_matched, n_gold + n_pred)


def markov_grammar(t):
    return [
        (*key, *values)
        for key, values in parsing.estimate_steps(t.gold.values()).items()
    ]


def markov_coverage(t):
    folds = group_by(t.gold.values(), lambda tree: fold_of(tree) == 0)
    baseline = parsing.Parser.estimated_from(folds[False])
    transitions = parsing.estimate_steps(folds[False])
    cost_fns = {
        "plain": lambda words: baseline.parse(words)[0],
        "markov": lambda words: parsing.min_markov_cost(
            transitions, baseline.tags_of(words)
        ),
    }
    for name, cost_fn in cost_fns.items():
        parsed = [
            None not in map(cost_fn, text.split_into_units(tree.words))
            for tree in folds[True]
        ]
        yield name, len(parsed), sum(parsed)
