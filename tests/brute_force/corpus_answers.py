"""Expected rows for the corpus queries, computed by functions named after each query."""

from collections import Counter, defaultdict
from itertools import pairwise, product
from statistics import fmean

import numpy as np

from tests.brute_force import parsing, text, trees
from tests.brute_force.tables import most_common, group_by, safe_divide


def newline_normalize(t):
    return [
        (url, "\n".join(text.split_lines(document)))
        for url, document in t.texts.items()
    ]


def line_split(t):
    return [
        (url, *line)
        for url, doc in t.texts.items()
        for line in enumerate(text.split_lines(doc))
    ]


def ptb_tokenize(t):
    for url, line_no, line in line_split(t):
        for idx, token in enumerate(text.tokenize(line), 1):
            yield url, line_no, idx, *token


def parse_units(t):
    for u in t.places:
        yield u.url, u.line_no, u.unit_no, u.id, " ".join(u.words), len(
            u.words
        ), u.segmented


def tag_candidates(t):
    for unit_id, words in t.distinct.items():
        for idx, word in enumerate(words, 1):
            for cost, tag in t.parser.tags[t.parser.key(word)]:
                yield unit_id, idx, tag, word, t.parser.key(word), cost


def parse_chart(t):
    for unit_id, words in t.distinct.items():
        for span, cell in t.parser.chart(words, parsing.KBestSemiring(1)).items():
            for label, [(cost, _)] in cell.items():
                yield unit_id, *span, label, cost


def constituency_parse(t):
    for unit_id, words in t.distinct.items():
        yield unit_id, t.cost(words) is not None, *t.parser.parse(words)


def partial_parse(t):
    return [
        (i, *t.parser.cover(words))
        for i, words in t.distinct.items()
        if t.cost(words) is None
    ]


def kbest_parses(t):
    for unit_id, words in t.distinct.items():
        for rank, (cost, bracket) in enumerate(t.parser.best(words, 3), 1):
            yield unit_id, rank, cost, cost - t.cost(words), bracket


def sentence_probability(t):
    for unit_id, words in t.distinct.items():
        if t.cost(words) is None:
            yield unit_id, len(words), None, None
        else:
            log_prob = float(np.log(t.weights(words)[0]))
            yield unit_id, len(words), log_prob, float(
                np.exp(-t.cost(words) / 1e6 - log_prob)
            )


def expected_rule_counts(t):
    rules = t.rows("grammar_rules")
    unit_counts = (
        t.weights(unit.words)[1:] / t.weights(unit.words)[0] for unit in t.parsed_places
    )
    expected = [float(count) for count in sum(unit_counts, np.zeros(len(rules)))]
    for rule, count in zip(rules, expected):
        total = sum(n for other, n in zip(rules, expected) if other.lhs == rule.lhs)
        yield rule.rule_id, rule.lhs, " ".join(rule.rhs), count, safe_divide(
            count, total
        )


def annotate_corpus(t):
    for unit in t.places:
        tree, parsed = t.tree(unit.words), t.cost(unit.words) is not None
        incoming = {
            edge.dep_idx: (edge.relation, edge.gov_idx) for edge in t.collapsed(tree)
        }
        for idx, leaf in enumerate(tree.leaves, 1):
            position = unit.url, unit.line_no, unit.unit_no, idx
            yield *position, leaf.word, leaf.label, *incoming.get(
                idx, (None, None)
            ), parsed


def tag_document_table(t):
    t.parser.parse_ahead(
        {u.words for row in t.rows("documents") for u in t.units_of(row.text)}
    )
    for document in t.rows("documents"):
        units = [unit.words for unit in t.units_of(document.text)]
        tagged = "\n".join(trees.format_tagged(t.tree(words), " ") for words in units)
        yield document.doc_id, len(units), sum(
            t.cost(w) is not None for w in units
        ), tagged


def parse_coverage(t):
    for url, units in t.units.items():
        parsed = [unit.words for unit in units if t.cost(unit.words) is not None]
        words = [word for unit in units for word in unit.words]
        yield (
            url,
            len(text.split_lines(t.texts[url])),
            len(units),
            sum(unit.segmented for unit in units),
            len(parsed),
            len(words),
            sum(word.lower() not in t.parser.tags for word in words),
            safe_divide(len(parsed), len(units)),
            safe_divide(sum(map(t.cost, parsed)), sum(map(len, parsed))),
        )


def _count_occurrences(occurrences):
    """Count occurrences and distinct URLs. Each occurrence is a tuple starting with its unit."""
    return len(occurrences), len({unit.url for unit, *_ in occurrences})


def unknown_words(t):
    leaves = ((unit, leaf) for unit in t.places for leaf in t.tree(unit.words).leaves)
    for key, group in group_by(leaves, lambda pair: pair[1].word.lower()).items():
        tags = [leaf.label for unit, leaf in group if t.cost(unit.words) is not None]
        if key not in t.parser.tags:
            yield key, *_count_occurrences(group), len(group) - len(tags), most_common(
                tags
            )


def word_tag_counts(t):
    leaves = [
        (u, x.word.lower(), x.label)
        for u in t.parsed_places
        for x in t.tree(u.words).leaves
    ]
    totals = Counter(word for _, word, _ in leaves)
    for (word, tag), group in group_by(leaves, lambda row: row[1:]).items():
        yield word, tag, *_count_occurrences(group), len(group) / totals[word]


def noun_phrase_index(t):
    noun_phrases = (
        (unit, " ".join(word.lower() for word in phrase.words))
        for unit in t.parsed_places
        for phrase in t.tree(unit.words).phrases
        if [node for node in phrase.walk() if node.label == "NP"] == [phrase]
        and len(phrase.words) > 1
    )
    for phrase, group in group_by(noun_phrases, lambda row: row[1]).items():
        yield phrase, *_count_occurrences(group), *min(
            (unit.url, unit.line_no) for unit, _ in group
        )


def subject_verb_object(t):
    triples = []
    for unit in t.parsed_places:
        edges = t.collapsed(t.tree(unit.words))
        for verb in (
            leaf for leaf in t.tree(unit.words).leaves if leaf.label.startswith("VB")
        ):
            negated = bool(trees.find_child_edges(edges, verb.stop, "neg"))
            for passive, roles in enumerate(
                [("nsubj", "dobj"), ("nmod:by", "nsubjpass")]
            ):
                for subj, obj in product(
                    *(trees.find_child_edges(edges, verb.stop, role) for role in roles)
                ):
                    words = subj.dep.lower(), verb.word.lower(), obj.dep.lower()
                    triples.append((unit, passive, *words, negated))
    for key, group in group_by(triples, lambda row: row[2:]).items():
        yield *key, len(group), sum(row[1] for row in group), _count_occurrences(group)[
            1
        ]


def edge_counts(t):
    edges = (
        edge for unit in t.parsed_places for edge in t.collapsed(t.tree(unit.words))
    )
    non_root_edges = (edge for edge in edges if edge.relation != "root")
    return Counter(
        (edge.relation, edge.gov.lower(), edge.dep.lower()) for edge in non_root_edges
    )


def dependency_collocations(t):
    counts = edge_counts(t)
    gov_counts = Counter()
    dep_counts = Counter()
    for (relation, gov, dep), n in counts.items():
        gov_counts[relation, gov] += n
        dep_counts[relation, dep] += n
    scored = (
        (
            relation,
            gov,
            dep,
            n,
            2 * n / (gov_counts[relation, gov] + dep_counts[relation, dep]),
        )
        for (relation, gov, dep), n in counts.items()
        if n >= 2
    )
    for rows in group_by(scored, lambda row: row[:2]).values():
        rows.sort(key=lambda row: (-row[4], -row[3], row[2]))
        yield from ((*row, rank) for rank, row in enumerate(rows[:10], 1))


def syntactic_complexity(t):
    for url, units in group_by(t.parsed_places, lambda unit: unit.url).items():
        parses = [t.tree(unit.words) for unit in units]
        edges = [t.collapsed(tree) for tree in parses]
        distances = [
            abs(e.gov_idx - e.dep_idx)
            for es in edges
            for e in es
            if e.relation != "root"
        ]
        yield (
            url,
            len(units),
            fmean(len(unit.words) for unit in units),
            fmean(max(node.depth for node in tree.walk()) for tree in parses),
            fmean(
                sum(p.label in ("S", "SQ", "SINV") for p in tree.phrases)
                for tree in parses
            ),
            safe_divide(sum(distances), len(distances)),
            fmean(any(edge.relation == "auxpass" for edge in es) for es in edges),
        )


def refresh_corpus(t):
    refreshed = t.downloaded
    for url in t.fetches:
        units = refreshed.units.get(url, t.units.get(url, []))
        if url not in refreshed.texts:
            change = "stale" if url in t.texts else "missing"
        elif url not in t.texts:
            change = "recovered"
        else:
            change = (
                "unchanged"
                if [u.id for u in units] == [u.id for u in t.units[url]]
                else "changed"
            )
        n_unseen = sum(unit.id not in t.distinct for unit in units)
        n_edges = sum(len(t.collapsed(t.tree(unit.words))) for unit in units)
        brackets = "\n".join(t.parser.parse(unit.words)[1] for unit in units)
        yield url, change, len(units), n_unseen, n_edges, brackets


def word_similarities(t):
    """Return weighted Jaccard similarities between same-class words with at least ten edges."""
    contexts = defaultdict(Counter)
    for tree in (t.tree(unit.words) for unit in t.parsed_places):
        word_classes = [None, *(leaf.label[:2] for leaf in tree.leaves)]
        for edge in (edge for edge in t.collapsed(tree) if edge.relation != "root"):
            gov, dep = edge.gov.lower(), edge.dep.lower()
            contexts[dep, word_classes[edge.dep_idx]][edge.relation, gov, "up"] += 1
            contexts[gov, word_classes[edge.gov_idx]][edge.relation, dep, "down"] += 1
    totals = {
        e: n
        for e in contexts
        if (n := contexts[e].total()) >= 10 and e[1] in ("NN", "VB", "JJ", "RB")
    }

    def weighted_jaccard(a, b):
        overlap = sum(
            min(contexts[a][key], contexts[b][key])
            for key in contexts[a].keys() & contexts[b].keys()
        )
        return overlap / (totals[a] + totals[b] - overlap)

    return {
        a: {b[0]: weighted_jaccard(a, b) for b in totals if b != a and b[1] == a[1]}
        for a in totals
    }


def parse_failure_mining(t):
    def extract_ngrams(words):
        lowered = [word.lower() for word in words]
        return {*lowered, *map(" ".join, pairwise(lowered))}

    n_units = Counter(
        ngram for words in t.distinct.values() for ngram in extract_ngrams(words)
    )
    failed = {
        words: extract_ngrams(words)
        for words in t.distinct.values()
        if t.cost(words) is None
    }
    suspicion = dict.fromkeys(n_units, 1.0)
    for _ in range(10):
        blame = Counter()
        for ngrams in failed.values():
            total = sum(suspicion[ngram] for ngram in ngrams)
            blame.update({ngram: suspicion[ngram] / total for ngram in ngrams})
        suspicion = {ngram: blame[ngram] / n_units[ngram] for ngram in blame}
    for ngram in blame:
        units = [
            (len(words), " ".join(words))
            for words, ngrams in failed.items()
            if ngram in ngrams
        ]
        yield ngram, n_units[ngram], len(units), blame[ngram], suspicion[ngram], min(
            units
        )[1]
