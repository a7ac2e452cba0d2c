"""Chart parsing with unbinarized rules and bracketed trees; unary rules run to a fixed point."""

import math
from collections import Counter, defaultdict
from concurrent.futures import ProcessPoolExecutor
from itertools import pairwise
from multiprocessing import get_context

import numpy as np

from tests.brute_force import text


def probability_to_cost(probability):
    return round(-1e6 * math.log(probability))


def estimate_from_counts(counts, get_context_key):
    """Map each key to (count, probability, cost), conditioning on `get_context_key(key)`."""
    totals = Counter()
    for key, n in counts.items():
        totals[get_context_key(key)] += n
    probs = {key: n / totals[get_context_key(key)] for key, n in counts.items()}
    return {
        key: (counts[key], prob, probability_to_cost(prob))
        for key, prob in probs.items()
    }


def estimate_rules(trees):
    counts = Counter(
        (phrase.label, phrase.rhs) for tree in trees for phrase in tree.phrases
    )
    return estimate_from_counts(counts, lambda key: key[0])


def estimate_steps(trees):
    """Map each (lhs, previous label, next label) to (count, smoothed probability, cost)."""
    bigrams_by_lhs = defaultdict(Counter)
    transitions = {}
    for phrase in (phrase for tree in trees for phrase in tree.phrases):
        bigrams_by_lhs[phrase.label].update(pairwise(["", *phrase.rhs, ""]))
    for lhs, bigrams in bigrams_by_lhs.items():
        unigrams = Counter(label for _, label in bigrams.elements())
        for previous in {previous for previous, _ in bigrams}:
            seen = Counter(
                {label: n for (first, label), n in bigrams.items() if first == previous}
            )
            backoff = Counter(
                {label: n for label, n in unigrams.items() if label or previous}
            )
            for label, n in backoff.items():
                prob = (seen[label] + len(seen) * n / backoff.total()) / (
                    seen.total() + len(seen)
                )
                transitions[lhs, previous, label] = (
                    seen[label],
                    prob,
                    probability_to_cost(prob),
                )
    return transitions


def min_markov_cost(transitions, tags):
    """Return the lowest Markov parse cost, or None, given each word's `(cost, tag)` candidates."""
    active_chart = {}
    complete_chart = {}
    successors = defaultdict(list)
    for (lhs, previous, label), (_, _, cost) in transitions.items():
        successors[lhs, previous].append((label, cost))
    initial_states = {state: 0 for state in successors if not state[1]}

    def extend(target, states, children):
        for (lhs, previous), prefix_cost in states.items():
            for label, cost in successors[lhs, previous]:
                if label in children:
                    total = prefix_cost + cost + children[label]
                    target[lhs, label] = min(target.get((lhs, label), total), total)

    for stop in range(1, len(tags) + 1):
        for start in reversed(range(stop)):
            active = active_chart[start, stop] = {}
            cell = complete_chart[start, stop] = {
                tag: cost for cost, tag in tags[start] if stop == start + 1
            }
            for split in range(start + 1, stop):
                extend(active, active_chart[start, split], complete_chart[split, stop])
            snapshot = None
            while snapshot != (active, cell):
                snapshot = dict(active), dict(cell)
                extend(active, initial_states, cell)
                for (lhs, last), prefix_cost in active.items():
                    cell[lhs] = min(
                        cell.get(lhs, math.inf),
                        prefix_cost + transitions[lhs, last, ""][2],
                    )
    return complete_chart[0, len(tags)].get("ROOT")


def estimate_lexicon(trees):
    leaves = [leaf for tree in trees for leaf in tree.leaves]
    word_counts = Counter(leaf.word.lower() for leaf in leaves)
    entry_counts = Counter()
    for leaf in leaves:
        unk_keys = (
            ["UNK", text.shape(leaf.word)]
            if word_counts[leaf.word.lower()] == 1
            else []
        )
        entry_counts.update(
            (key, leaf.label) for key in [leaf.word.lower(), *unk_keys] if key
        )
    return estimate_from_counts(entry_counts, lambda key: key[1])


class KBestSemiring:
    """Semiring whose values are the k lowest-cost (cost, bracketed string) pairs."""

    def __init__(self, k):
        self.k = k

    def leaf(self, tag, word, cost):
        return [(cost, f"({tag} {word})")]

    def either(self, a, b):
        return sorted(a + b)[: self.k]

    def then(self, a, b):
        return sorted([(x + y, f"{s} {t}") for x, s in a for y, t in b])[: self.k]

    def apply(self, rule_idx, lhs, cost, children):
        return [
            (cost + child_cost, f"({lhs} {bracket})")
            for child_cost, bracket in children
        ]

    def settled(self, a, b):
        return a == b


class ExpectationSemiring:
    """Semiring over vectors holding the total weight, then each rule's weighted usage count."""

    def __init__(self, n_rules):
        self.size = n_rules + 1

    def leaf(self, tag, word, cost):
        value = np.zeros(self.size, np.longdouble)
        value[0] = np.exp(np.longdouble(-cost / 1e6))
        return value

    def either(self, a, b):
        return a + b

    def then(self, a, b):
        value = a[0] * b + b[0] * a
        value[0] = a[0] * b[0]
        return value

    def apply(self, rule_idx, lhs, cost, children):
        value = children * np.exp(np.longdouble(-cost / 1e6))
        value[rule_idx + 1] += value[0]
        return value

    def settled(self, a, b):
        return a.keys() == b.keys() and all(
            (a[x] - b[x] <= 1e-12 * a[x]).all() for x in a
        )


class Parser:
    def __init__(self, rules, entries):
        """Index the (lhs, rhs, cost) grammar rules and (word_key, tag, cost) lexicon entries."""
        self.rules = rules
        self.by_rhs = defaultdict(list)
        self.tags = defaultdict(list)
        for rule_idx, (lhs, rhs, cost) in enumerate(rules):
            self.by_rhs[tuple(rhs)].append((rule_idx, lhs, cost))
        for key, tag, cost in entries:
            self.tags[key].append((cost, tag))
        self.continuations = {}
        for rhs in self.by_rhs:
            for i in range(1, len(rhs)):
                self.continuations.setdefault(rhs[:i], set()).add(rhs[i])
        self.known = {}

    @classmethod
    def estimated_from(cls, trees):
        tables = estimate_rules(trees), estimate_lexicon(trees)
        return cls(
            *([(*key, value[2]) for key, value in table.items()] for table in tables)
        )

    def key(self, word):
        return next(
            key for key in (word.lower(), text.shape(word), "UNK") if key in self.tags
        )

    def tags_of(self, words):
        return [self.tags[self.key(word)] for word in words]

    def chart(self, words, semiring):
        """Build a chart mapping each (start, stop) span to its semiring values by label."""

        def accumulate(table, key, value):
            table[key] = semiring.either(table[key], value) if key in table else value

        def apply_rules(labels, sequences):
            labels = dict(labels)
            for rhs, value in sequences.items():
                for rule_idx, lhs, cost in self.by_rhs.get(rhs, []):
                    accumulate(labels, lhs, semiring.apply(rule_idx, lhs, cost, value))
            return labels

        cells, active_chart = {}, {}
        for stop in range(1, len(words) + 1):
            for start in reversed(range(stop)):
                sequences, word = {}, words[start]
                for split in range(start + 1, stop):
                    right_cell = cells[split, stop]
                    for prefix, left in (
                        active_chart[start, split] if right_cell else []
                    ):
                        for label in self.continuations[prefix].intersection(
                            right_cell
                        ):
                            accumulate(
                                sequences,
                                (*prefix, label),
                                semiring.then(left, right_cell[label]),
                            )
                entries = self.tags[self.key(word)] if stop == start + 1 else []
                base = apply_rules(
                    {t: semiring.leaf(t, word, cost) for cost, t in entries}, sequences
                )
                cell, prev_cell = base, {}
                while not semiring.settled(cell, prev_cell):
                    prev_cell, cell = cell, apply_rules(
                        base, {(x,): v for x, v in cell.items()}
                    )
                cells[start, stop] = cell
                sequences |= {(x,): v for x, v in cell.items()}
                active_chart[start, stop] = [
                    x for x in sequences.items() if x[0] in self.continuations
                ]
        return cells

    def best(self, words, k):
        return self.chart(words, KBestSemiring(k))[0, len(words)].get("ROOT", [])

    def _parse(self, words):
        """Return the best (cost, bracketed tree), or (None, flat tree) if there is no parse."""
        leaves = " ".join(
            f"({min(self.tags[self.key(word)])[1]} {word})" for word in words
        )
        return (self.best(words, 1) or [(None, f"(ROOT (X {leaves}))")])[0]

    def parse(self, words):
        if words not in self.known:
            self.known[words] = self._parse(words)
        return self.known[words]

    def parse_ahead(self, units):
        """Warm the parse cache in parallel on all cores; intended for many long units."""
        with ProcessPoolExecutor(mp_context=get_context("spawn")) as pool:
            self.known.update(zip(units, pool.map(self._parse, units, chunksize=100)))

    def weights(self, words):
        return self.chart(words, ExpectationSemiring(len(self.rules)))[
            0, len(words)
        ].get("ROOT")

    def cover(self, words):
        cells = self.chart(words, KBestSemiring(1))
        covers = [(0, 0, "(ROOT (X")]
        for stop in range(1, len(words) + 1):
            covers.append(
                min(
                    (n_fragments + 1, prefix_cost + cost, f"{bracket} {fragment}")
                    for start, (n_fragments, prefix_cost, bracket) in enumerate(covers)
                    for label, [(cost, fragment)] in cells[start, stop].items()
                    if label != "ROOT"
                )
            )
        n_fragments, cost, bracket = covers[-1]
        return n_fragments, cost, bracket + "))"
