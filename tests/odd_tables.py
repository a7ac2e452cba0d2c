"""Small edge-case input tables. All texts, URLs and malformed bytes are synthetic test data."""

import math
import re
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from syntaxmill.schemas import INPUT_SCHEMAS

BOM = "\N{BYTE ORDER MARK}"
ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<struct<name string, value string>>": pa.list_(
        pa.struct({"name": pa.string(), "value": pa.string()})
    ),
}


def timestamp_at(minutes: float) -> datetime:
    return datetime(2026, 3, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def append_parquet_file(folder, table_name: str, rows: list[tuple]) -> None:
    """Append the rows to a table as a new Parquet part file."""
    columns = dict(re.findall(r"(\w+) (\w+(?:<.*>)?)", INPUT_SCHEMAS[table_name]))
    schema = pa.schema(
        {column: ARROW_TYPES[data_type] for column, data_type in columns.items()}
    )
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    data = pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )
    pq.write_table(data, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def add_row_numbers(rows) -> list[tuple]:
    return [(row_number, *row) for row_number, row in enumerate(rows, 1)]


def _assign_uniform_costs(choices: dict[str, list]) -> list[tuple]:
    """Assign costs from a uniform distribution over each key's choices, so ties are common."""
    return [
        (key, x, round(1e6 * math.log(len(xs))))
        for key, xs in choices.items()
        for x in xs
    ]


EXPANSIONS = {
    "ROOT": ["S", "NP"],
    "S": ["NP VP .", "NP VP", "VP", "SBAR", "S , CC S .", "`` S , '' NP VP ."],
    "SBAR": ["IN S", "S"],
    "NP": [
        "DT NN",
        "DT JJ NN",
        "NN",
        "NNS",
        "NNP",
        "PRP",
        "NP",
        "NP PP",
        "NP CC NP",
        "NNP POS",
    ]
    + ["NP NN", "NNP NNP", "CD NNS", "UNDEFINED NN", "NP LOOP"],
    "VP": [
        "VBD",
        "VBD NP",
        "VBD PP",
        "VBD NP PP",
        "VBD NP NP",
        "VBD VP",
        "VBN PP",
        "VB",
        "VB NP",
    ]
    + ["VBD RB VP", "VBD SBAR", "VP PP"],
    "PP": ["IN NP"],
    "LOOP": ["LOOP"],
    "UNUSED": ["RB IN"],
}
WORDS = {
    "DT": "the a",
    "NN": "cat mat dog door café UNK UNK-CAP",
    "NNS": "dogs cats days UNK-S",
    "NNP": "kim lee UNK-CAP",
    "PRP": "it",
    "JJ": "small UNK",
    "CD": "UNK-NUM",
    "VBD": "sat saw gave was did said UNK-ED",
    "VBN": "opened UNK-ED",
    "VB": "run see dog UNK",
    "IN": "on with by that",
    "RB": "n't not",
    "CC": "and or",
    "POS": "'s",
    "SYM": "UNK-PUNCT",
    ".": ". ! ?",
    ",": ",",
    "``": "``",
    "''": "''",
}
HEAD_RULES = [
    ("S", "VP", 1, False),
    ("S", "S", 2, False),
    ("SBAR", "S", -3, False),
    ("VP", "VP", 1, False),
    ("VP", "VBD", 2, False),
    ("VP", "VBN", 2, True),
    ("PP", "NP", 1, False),
    ("NP", "NN", 1, True),
    ("NP", "NN", 5, False),
    ("NP", "NNS", 1, False),
    ("NP", "NNP", 1, True),
    ("NP", "NP", 2, False),
    ("NP", None, 3, True),
    ("NP", "DT", 4, False),
]
DEP_RULES = [
    (None, None, ".", None, "punct", 1),
    (None, None, ",", None, "punct", 1),
    (None, None, "CC", None, "cc", 2),
    ("NP", None, "DT", "left", "det", 3),
    ("NP", None, "DT", None, "shadowed", 3),
    ("NP", None, "NNP", "left", "compound", 4),
    ("NP", "NP", "NP", "right", "conj", 5),
    ("S", "S", "S", "right", "conj", 5),
    ("PP", None, None, None, "case", 6),
    (None, None, "POS", None, "case", 6),
    (None, None, "PP", None, "nmod", 7),
    (None, None, "RB", None, "advmod", 8),
    ("S", "VP", "NP", "left", "nsubj", 9),
    ("VP", None, "NP", "right", "dobj", 10),
    ("VP", "VP", None, "left", "aux", 11),
]

STORY = (
    "The cat sat on the mat.\r\nKim saw the dog with a small café.\rIt didn’t see Lee.\n\n"
    "The door was opened by Kim.\nKim's dog gave Lee Blorp 2 days!\nDogs and cats or Lee run\n"
    '"It sat," Kim said.\nThe cat sat on the mat.\non the\nKim said that it sat, and Lee sat.\n'
)
OTHER_STORY = "The cat sat on the mat.\nKim saw the dog with a cat."
TOKENIZER_TEXT = (
    'Dr. Lee paid $3.50, ("twice") at 10:30... -- see http://a.example/x?y=1. or a.b@c.example!\n'
    "n't 's I'M a-n't x's's shouldn't've Mrs.Smith Mrx. etc. [a]{b} “q” a\"b\" \"\"\n"
    f"{BOM}ΟΔΟΣ İstanbul e\N{COMBINING ACUTE ACCENT} 日本語 😀😀 \N{FULLWIDTH TILDE} a\x00b\x0cc\x85d"
    "\N{LINE SEPARATOR}e\N{NO-BREAK SPACE}f <b>&amp; a/b \\ $1 UNK Quickly NOTABLE"
)
LONG_LINES = (
    "It sat. " * 14
    + "Really?! "
    + "the dog " * 23
    + "\n"
    + ". " * 41
    + "\n"
    + "! " * 40
)
WEB_TEXTS = [
    ("http://a.example/story", STORY.encode(), None, timestamp_at(9)),
    ("http://A.example/story", OTHER_STORY.encode(), None, timestamp_at(2)),
    (
        "https://me@b.example:8080/tokens",
        TOKENIZER_TEXT.encode(),
        None,
        timestamp_at(3),
    ),
    ("http://b.example/long", LONG_LINES.encode(), None, timestamp_at(4)),
    (
        "bytes",
        b"a\xffb caf\xe9 \xe2\x82 \xed\xa0\x80 \xf0\x9f\x98 \xc0\xaf\n\n",
        None,
        timestamp_at(5),
    ),
    ("http://c.example/empty", b"", None, timestamp_at(6)),
    ("http://c.example/blank", b"\n \t\n", None, timestamp_at(7)),
    ("http://c.example/broken", b"The cat", "connection reset", timestamp_at(8)),
    ("http://c.example/silent", b"The cat", "", timestamp_at(8)),
    ("http://c.example/nothing", None, None, timestamp_at(8)),
]
URL = WEB_TEXTS[0][0]


def _make_response(url, body=None, status=200, failure=None, delay_ms=5, locations=()):
    headers = [(None, "x"), *(("LOCATION", location) for location in locations)]
    return url, status, failure, headers if locations else None, delay_ms, body


def _make_redirect(url, *locations, delay_ms=5):
    return _make_response(url, b"moved", 301, delay_ms=delay_ms, locations=locations)


HTTP_RESPONSES = [
    _make_response(URL, b"superseded"),
    _make_response(
        URL, f"{STORY}\nThe door sat on a dog.".encode(), locations=["/ignored"]
    ),
    _make_response(
        "http://A.example/story", f"\n\n{OTHER_STORY.removeprefix(BOM)}".encode()
    ),
    _make_response("https://me@b.example:8080/tokens", b"gone", 404),
    _make_response("http://b.example/long", None, 204),
    _make_response("bytes", b"never asked for"),
    _make_response("http://c.example/empty", b"The", failure=""),
    _make_response("http://c.example/blank", b"late", delay_ms=30_001),
    _make_redirect("http://c.example/broken", "//a.example/story", "/second"),
    _make_redirect("http://c.example/silent", "../0"),
    *(_make_redirect(f"http://c.example/{n}", str(n + 1)) for n in range(20)),
    _make_response("http://c.example/20", b"\n" * 1001),
    _make_redirect("http://d.example/slow", "/slower", delay_ms=20_000),
    _make_redirect("http://d.example/slower", URL, delay_ms=20_000),
    _make_redirect("http://d.example/loop", "/loop"),
    _make_redirect("http://d.example/local", "file:///made/up"),
    _make_redirect("http://d.example/dead", "/unanswered"),
    _make_redirect("http://d.example/null", None),
    _make_redirect("http://d.example/none"),
    _make_redirect("http://d.example/third", None, "", URL),
    _make_redirect("http://d.example/slow-loop", "/slow-loop", delay_ms=1429),
    _make_redirect("http://d.example/quick-loop", "/quick-loop", delay_ms=1428),
    _make_response("http:d.example/no-slashes", b"never asked for"),
    ("http://d.example/short", 200, None, [("content-length", "9")], 5, b"cut"),
    *(
        _make_response("http://E.example/busy", b"at last", status)
        for status in (503, 429, 200, 404)
    ),
    *(
        _make_response("http://e.example/down", status=status, delay_ms=2500)
        for status in (None, 500)
    ),
    *(_make_response("http://e.example/gone", status=status) for status in (404, 200)),
    _make_redirect("http://e.example/to-busy", "http://E.example/busy"),
]
MANIFESTS = {
    "all": "".join(
        f"{analysis}\t{row[0]}\n"
        for row in WEB_TEXTS
        for analysis in ("DEPENDENCY", "POS", "CONSTITUENCY")
    ),
    "007": f"POS\t{URL}\r\nPOS\t{URL}\textra\rDEPENDENCY\t{URL}",
    "7": (
        f"{BOM}POS\t{URL}\npos\t{URL}\nPOS {URL}\n\nPOS\t\n"
        f"POS\t\t{URL}\n\t{URL}\nPOS\t \nPOS\t<x>\n\n"
    ),
    "empty": "",
    "blank": "\n",
    "../_odd id: 100%+*é": f"CONSTITUENCY\t{URL}\n",
    "never announced": f"POS\t{URL}",
}
EDGE_LISTS = "[nsubj(sat-2, It-1), x(a-b-3, 1,5-04)]junk(a-1, b-2)[][[dep(a-1234567890, b-1) d(,-1, --2)]"
ATTEMPTS = [
    (1, "007", 0, 0, timestamp_at(1), "<b>é&lt;\r", None),
    (1, "007", 0, 0, timestamp_at(1), "<b>é&lt;\r", None),
    (2, "007", 1, 5, timestamp_at(2), "\nlater\r\n", None),
    (3, "007", 1, 1, timestamp_at(900), "stale", None),
    (5, "007", 2, 2, timestamp_at(500), EDGE_LISTS + "\n", None),
    (4, "007", 2, 2, timestamp_at(600), None, "lost"),
    (6, "007", 3, 0, timestamp_at(3), "beyond the manifest", None),
    (7, "7", -1, 0, timestamp_at(3), "negative", None),
    (8, "7", 0, 0, timestamp_at(4), "kept although the line is bad", None),
    (9, "7", 1, 0, timestamp_at(5), None, None),
    (10, "all", 0, 0, timestamp_at(6), "[a(b-1, c-2)]", None),
    (11, "all", 0, 3, timestamp_at(700), "[partial(b-1, c-2)]", ""),
    (12, "blank", 0, 0, timestamp_at(800), None, "no URL"),
    (13, "unknown job", 0, 0, timestamp_at(7), "orphan", None),
]
INVALID_SIZES = ["0", "-1", " 1", "+1", "2147483648", "", "１"]
JOB_MESSAGES = [
    (1, "new job\t5\t007\treceipt"),
    (50, "new job\t0005\t007"),
    (20, "new job\t2147483647\tempty"),
    (21, "new job\t1\tall"),
    (30, "new job\t000000000000000000002\t7"),
    (2, "new job\t3\tblank"),
    (3, "new job\t3\tno manifest"),
    *((4, f"new job\t{n}\tnever announced") for n in INVALID_SIZES),
    (5, "NEW JOB\t1\tnever announced"),
    (5, "Terminate"),
    (5, "new job"),
    (5, None),
    (40, "terminate\t7"),
    (20, "terminate"),
]
TASK_MESSAGES = [
    (9, f"j\tDEPENDENCY\t{URL}\tt1\textra"),
    (2, f"j\tPOS\t{URL}\tt2"),
    (3, "j\tPOS\t\tt3"),
    (3, f"j\t\t{URL}\tt4"),
    (3, "k\tPOS\thttp://c.example/empty\tt1"),
    (3, "k\tPOS\thttp://c.example/broken\tt2"),
    *((4, body) for body in (None, "", "j", f"\tPOS\t{URL}\tt5", f"j\tPOS\t{URL}\t")),
    (2, f"j\tCONSTITUENCY\t{URL}\tt2"),
    (1, f"j\tPOS\t{URL}\tt1"),
]
WORKER_MESSAGES = [
    (5, 5, "w1", f"done task\t007\tr\tPOS\t{URL}\tw1\tt1"),
    (59, 60, "w1", f"ack task\tw1\t007\tPOS\t{URL}\tt2"),
    (59, 59, "w1", f"ack task\tw1\t007\tPOS\t{URL}\tt3"),
    (59, 59, "w1", f"[Timeout, frame]\t{URL}"),
    (59.5, 61, "w1", f"[Refused\t{URL}"),
    (0, 1, "w1", f"[[Early, frame]\t{URL}"),
    (3000, 5000, "w1", f"[Timeout]\t{URL}"),
    (2999, 2999, "w1", f"ack task\tw1\t007\tPOS\t{URL}"),
    (60, 60, "w2", "ack task\tw2\t7\t\tHTTP://u@B.example:1/x\tt1\textra"),
    (61, 61, "w2", "\tHTTP://u@B.example:1/x"),
    (62, 62, "w2", "ack task\tw2\t7\tPOS\tHTTP://u@B.example:1/x\tt1"),
    (63, 63, None, "[Anonymous]\tno url"),
    (64, 64, "w2", None),
    (64, 64, "w2", "ACK TASK\tw2"),
    (65, 65, "w2", "done task\tonly in the log"),
    (66, 66, "w2", f"done task\t007\tr\t\t{URL}\tw2\tt1"),
    (67, 67, "w2", f"ack task\tw2\t007\tPOS\t{URL}\tt1"),
    (4, 90, "w1", f"done task\t007\tr\tDEPENDENCY\t{URL}\tw1\tt1"),
    (1, 99, "w1", f"ack task\tw1\t007\tPOS\t{URL}\tt1"),
]

IT_SAT = "(S (NP (PRP It)) (VP (VBD sat)) (. .))"
TREES = [
    "(ROOT (S (NP (DT The) (NN cat)) (VP (VBD sat) (PP (IN on) (NP (DT the) (NN mat)))) (. .)))",
    "(ROOT (S (NP (DT The) (NN cat)) (VP (VP (VBD sat)) "
    "(PP (IN on) (NP (DT the) (NN mat)))) (. .)))",
    "(ROOT (S (NP (NP (NNS Dogs)) (CC and) (NP (NNS cats)) (CC OR) (NP (NNP Lee))) (VP (VB run))))",
    "(ROOT (S (NP (PRP It)) (VP (VBD did) (RB N'T) (VP (VB run) (PRT (RP Off)))) (. .)))",
    "(ROOT (S (NP (NNP Kim)) (VP (VBD Was) (VP (VBN opened) (RB so) "
    "(PP (IN By) (NP (NNP Lee)))))))",
    "(ROOT (S (NP (NP (NNP Kim) (POS 's)) (NN dog)) (VP (VBD gave) (NP (NNP Lee) (NNP Blorp)) "
    "(NP (CD 2) (NNS days)) (NP (NNP Ann) (POS 's)))))",
    "(ROOT (NP (NNP Kim) (POS 's)))",
    "(ROOT (POS 's))",
    "(ROOT (NP (CC both) (NN a/b) (NNS $1) (PP (IN out) (IN of) (NP (DT 😀) (JJ \\)) (IN ago))))",
    "(ROOT (SBAR (IN that) (S (SBAR (S (VP (VB see)) (NP (NN Ünïcode)))))) (SBAR (SBAR word)))",
    "(ROOT (ROOT (A (B (C (NN x\N{NO-BREAK SPACE}y) (NN z\x85))))))",
    f"(ROOT {IT_SAT})",
    "\r\n( ROOT\t(S(NP(PRP It ) )\n  (VP ( VBD\tsat))(. .) ) )  ",
    "(ROOT (S (NP (NN It)) (VP (VBD sat)) (. .)))",
    f"(ROOT (S {' '.join([IT_SAT] * 15)}))",
    "(ROOT " + "(NP " * 120 + "(NN deep)" + ")" * 121,
    None,
    " \n",
    "word",
    "(ROOT (NN a)",
    ")(",
    "()",
    "(ROOT)",
    "(ROOT word)",
    "(root (NN a))",
    "((NN a))",
    "(ROOT (NN a b))",
    "(ROOT (NN))",
    "(ROOT (NN a) b)",
    "(ROOT b (NN a))",
    "(ROOT (NN a)) tail",
    "(ROOT (NN a)) (ROOT (NN b))",
    "(ROOT (NN a))) (X (Y (NN b))",
]


def _duplicate_first_row(rows: list[tuple]) -> list[tuple]:
    return [*rows, rows[0]]


ROWS_BY_TABLE = {
    "grammar_rules": add_row_numbers(
        (lhs, rhs.split(), cost) for lhs, rhs, cost in _assign_uniform_costs(EXPANSIONS)
    ),
    "lexicon": add_row_numbers(
        (key, tag, cost)
        for tag, key, cost in _assign_uniform_costs(
            {tag: keys.split() for tag, keys in WORDS.items()}
        )
    ),
    "head_rules": add_row_numbers(HEAD_RULES),
    "dep_rules": add_row_numbers(DEP_RULES),
    "web_texts": WEB_TEXTS,
    "http_answers": add_row_numbers(HTTP_RESPONSES),
    "manifests": [
        (job_id, manifest, timestamp_at(0)) for job_id, manifest in MANIFESTS.items()
    ],
    "task_attempts": ATTEMPTS,
    "job_messages": _duplicate_first_row(
        add_row_numbers(
            (timestamp_at(0), timestamp_at(m), body) for m, body in JOB_MESSAGES
        )
    ),
    "task_messages": _duplicate_first_row(
        add_row_numbers(
            (timestamp_at(m), timestamp_at(10), body) for m, body in TASK_MESSAGES
        )
    ),
    "worker_messages": _duplicate_first_row(
        add_row_numbers(
            (timestamp_at(sent), timestamp_at(received), *rest)
            for sent, received, *rest in WORKER_MESSAGES
        )
    ),
    "treebank": add_row_numbers(
        (["news", "News", None, ""][i % 4], x) for i, x in enumerate(TREES)
    ),
    "documents": add_row_numbers(
        zip(
            [STORY, STORY, TOKENIZER_TEXT, LONG_LINES, None, " \n"],
            ["en", "EN", None, "", "en", "de"],
        )
    ),
}


def write_all_tables(folder, **overrides: list[tuple]) -> str:
    """Write all input tables. Keyword arguments override the default rows by table name."""
    for table_name, rows in (ROWS_BY_TABLE | overrides).items():
        append_parquet_file(folder, table_name, rows)
    return str(folder)
