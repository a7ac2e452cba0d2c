"""Load a folder of tables into memory and cache intermediate results for the reference queries."""

from collections import Counter, defaultdict
from functools import cache, cached_property
from types import SimpleNamespace as Row

import pyarrow.parquet as pq

from tests.brute_force import network, text, trees
from tests.brute_force.parsing import Parser

ANALYSES = ("POS", "CONSTITUENCY", "DEPENDENCY")


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def most_common(values):
    counts = Counter(values)
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def safe_divide(numerator, denominator):
    return numerator / denominator if denominator else None


def fields(body, n):
    return [value or None for value in ((body or "").split("\t") + [""] * n)[:n]]


def route(analysis, url):
    return (
        "malformed"
        if url is None
        else analysis if analysis in ANALYSES else "unknown_type"
    )


class Tables:
    def __init__(self, folder):
        self.folder = folder
        for name in ("rows", "tree", "edges", "output", "weights"):
            setattr(self, name, cache(getattr(self, name)))

    def rows(self, name):
        return [
            Row(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    @cached_property
    def parser(self):
        rules = [(rule.lhs, rule.rhs, rule.cost) for rule in self.rows("grammar_rules")]
        return Parser(
            rules, [(e.word_key, e.tag, e.cost) for e in self.rows("lexicon")]
        )

    @cached_property
    def fetches(self):
        return {row.url: row for row in self.rows("web_texts")}

    @cached_property
    def texts(self):
        readable = (
            r
            for r in self.rows("web_texts")
            if r.content is not None and r.error is None
        )
        return {row.url: row.content.decode(errors="replace") for row in readable}

    @cached_property
    def answers(self):
        return {
            row.url: row
            for row in sorted(self.rows("http_answers"), key=lambda r: r.answer_id)
        }

    def download(self, url):
        """Return (outcome, text); the text is None unless the outcome is `ok`."""
        result = network.download(self.answers, url)
        return result.outcome, result.text

    def but(self, **overrides):
        """Return a new instance for the same folder, with overrides such as `texts` or `parser`."""
        clone = Tables(self.folder)
        vars(clone).update({"parser": self.parser} | overrides)
        return clone

    @cached_property
    def downloaded(self):
        texts = {url: self.download(url)[1] for url in self.answers}
        return self.but(
            texts={url: text for url, text in texts.items() if text is not None}
        )

    @staticmethod
    def units_of(document, url=None):
        units = []
        for line_no, line in enumerate(text.split_lines(document)):
            words = [word for _, word in text.tokenize(line)]
            for unit_no, unit in enumerate(text.split_into_units(words)):
                location = {"url": url, "line_no": line_no, "unit_no": unit_no}
                unit_id = text.sha256(" ".join(unit))
                units.append(
                    Row(**location, id=unit_id, words=unit, segmented=len(words) > 40)
                )
        return units

    @cached_property
    def units(self):
        return {
            url: self.units_of(document, url) for url, document in self.texts.items()
        }

    @cached_property
    def places(self):
        return [unit for units in self.units.values() for unit in units]

    @cached_property
    def distinct(self):
        return {unit.id: unit.words for unit in self.places}

    def cost(self, words):
        return self.parser.parse(words)[0]

    @cached_property
    def parsed_places(self):
        return [unit for unit in self.places if self.cost(unit.words) is not None]

    def tree(self, words):
        return trees.read(self.parser.parse(words)[1])[1]

    def weights(self, words):
        return self.parser.weights(words)

    def edges(self, tree):
        return trees.basic_edges(tree, self.rows("head_rules"), self.rows("dep_rules"))

    def collapsed(self, tree):
        return trees.collapse(self.edges(tree))

    @cached_property
    def gold(self):
        trees_by_id = {
            row.tree_id: trees.read(row.bracket)[1] for row in self.rows("treebank")
        }
        return {tree_id: tree for tree_id, tree in trees_by_id.items() if tree}

    def status(self, analysis, url):
        if route(analysis, url) not in ANALYSES:
            return route(analysis, url)
        return "ok" if url in self.texts else "fetch_error"

    def output(self, analysis, url, readable=False):
        if self.status(analysis, url) != "ok":
            return ""
        return "".join(
            self.printed(analysis, unit.words, readable) for unit in self.units[url]
        )

    def printed(self, analysis, words, readable=False):
        separator, end = (" ", "\n") if readable else ("", "")
        formatter = {
            "POS": lambda tree: trees.format_tagged(tree, separator) + end,
            "CONSTITUENCY": trees.indented,
            "DEPENDENCY": lambda tree: trees.format_edges(self.collapsed(tree)) + end,
        }[analysis]
        return formatter(self.tree(words))

    @cached_property
    def jobs(self):
        attempts = group_by(
            self.rows("task_attempts"), lambda row: (row.job_id, row.task_no)
        )

        def build_task(key, line):
            analysis = line.split("\t")[0]
            url = fields(line, 2)[1]
            latest = max(
                attempts[key], key=lambda a: (a.attempt, a.result_id), default=None
            )
            state = (
                "pending" if not latest else "ok" if latest.error is None else "failed"
            )
            return Row(
                key=key,
                raw=line,
                analysis=analysis,
                url=url,
                route=route(analysis, url),
                status=self.status(analysis, url),
                attempts=attempts[key],
                attempt=latest and latest.attempt,
                state=state,
                stored=(latest.output or "") if state == "ok" else "",
            )

        return {
            job.job_id: [
                build_task((job.job_id, i), line)
                for i, line in enumerate(text.split_lines(job.manifest))
            ]
            for job in self.rows("manifests")
        }

    @cached_property
    def tasks(self):
        return [task for tasks in self.jobs.values() for task in tasks]

    @cached_property
    def announcements(self):
        """Map each job ID to the time its first valid `new job` message was received."""
        first_received_at = {}
        for message in sorted(
            self.rows("job_messages"), key=lambda row: row.received_at
        ):
            kind, n, job_id = fields(message.body, 3)
            is_valid_size = n and n.isascii() and n.isdigit() and 1 <= int(n) < 2**31
            if kind == "new job" and is_valid_size and job_id in self.jobs:
                first_received_at.setdefault(job_id, message.received_at)
        return first_received_at

    @cached_property
    def events(self):
        events_by_id = {}
        for message in self.rows("worker_messages"):
            tag, *payload = fields(message.body, 7)
            e = Row(**vars(message))
            e.job_id = e.task_id = e.analysis = e.worker = e.error = None
            if tag == "ack task":
                e.kind, (e.worker, e.job_id, e.analysis, e.url, e.task_id, _) = (
                    "ack",
                    payload,
                )
            elif tag == "done task":
                e.kind, (e.job_id, _, e.analysis, e.url, e.worker, e.task_id) = (
                    "done",
                    payload,
                )
            else:
                e.kind, e.error, e.url = "error", tag, payload[0]
            events_by_id[e.message_id] = e
        return sorted(
            events_by_id.values(), key=lambda event: (event.sent_at, event.message_id)
        )
