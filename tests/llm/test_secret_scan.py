import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from syntaxmill.llm import queries, secret_scan
from syntaxmill.llm.secret_scan import DEFAULT_RULES, Postings, Rule
from syntaxmill.llm.trigram_query import MATCH_ALL, build_trigram_query
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, generate_text, table

# All of these credentials are fake test values.
FAKE_SECRETS = {
    "assign": "😀 API_Key' = 'not-a-real-one' passwd=short",
    "access": "AKIA" + "X" * 16,
    "hex": "ab" * 16,
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nAAAA\n",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "x" * 12,
    "google": "AIza" + "x" * 35,
    "stripe": "sk_live_" + "x" * 16,
    "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxx",
    "bearer": "Authorization: Bearer " + "x" * 20,
    "url_password": "ftp://nobody:invented@host.invalid/",
}

PATTERNS = st.recursive(
    st.sampled_from(
        [
            "a",
            "B",
            "é",
            "ab",
            "abB",
            "Bab",
            "[ab]",
            "[A-B]",
            "[^a]",
            ".",
            r"\b",
            "(?=a)",
        ]
    ),
    lambda inner: st.lists(inner, min_size=2, max_size=4).map("".join)
    | st.builds("(?:{}|{})".format, inner, inner)
    | st.builds(
        "({}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{2,3}", "{4}"])
    )
    | st.builds("(?{}:{})".format, st.sampled_from(["i", "iu"]), inner),
    max_leaves=6,
)


def expected_spans(text, rules=DEFAULT_RULES):
    spans = [
        (*match.span(rule.group), rule.kind)
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.measured_group or rule.group]) >= rule.min_chars
    ]
    return [
        (kind, start, stop)
        for start, stop, kind in sorted(spans, key=lambda span: span[0])
    ]


def collect_findings(df):
    return sort_rows((row.doc_id, list(map(tuple, row.spans))) for row in df.collect())


def candidates(pattern, texts):
    postings = Postings(
        secret_scan._encode_postings(pa.array(texts, pa.string())), len(texts)
    )
    return postings.candidates(build_trigram_query(pattern)).tolist()


@given(PATTERNS, st.lists(st.text("abBAéÉ ", max_size=9), min_size=1), st.data())
@settings(deadline=None, max_examples=400)
def test_index_has_no_false_negatives(pattern, texts, data):
    relaxed_pattern = pattern.replace(r"\b", "").replace("(?=a)", "")
    texts.append(data.draw(st.from_regex(relaxed_pattern, fullmatch=True))[:14])
    matching_indices = {
        n for n, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    }
    assert matching_indices <= set(candidates(pattern, texts))


def test_index_prunes_candidates():
    texts = ["an apikey", "API_KEY", "api key", "tok", "en", "a token", None]
    assert candidates("(?i)(token|api_?key)", texts) == [0, 1, 5]
    assert candidates("to|api", texts) == list(range(7))
    assert [
        rule.kind
        for rule in DEFAULT_RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize("kind", FAKE_SECRETS)
def test_each_rule_detects_its_secret_type(kind):
    assert [span[0] for span in expected_spans(f"before {FAKE_SECRETS[kind]} .")] == [
        kind
    ]


def test_indexed_scan_matches_full_scan(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "SEGMENT_BYTES", 2000)
    secrets = [
        *FAKE_SECRETS.values(),
        f"token={FAKE_SECRETS['hex']}",
        " ".join(FAKE_SECRETS.values()),
    ]
    rows = EDGE_CASE_ROWS + [
        (n, f"{generate_text(n, 9**(n % 6))} {text}")
        for n, text in enumerate(secrets * 2)
    ]
    expected = [(doc_id, expected_spans(text)) for doc_id, text, *_ in rows]
    assert collect_findings(secret_scan.find_secrets(table(spark, rows))) == sort_rows(
        expected
    )


def test_assignment_span_includes_name_but_min_chars_applies_to_value(spark):
    # These credentials are fake test values.
    rows = [
        (1, "é Token = 'abcdefgh'"),
        (2, "password=1234567"),
        (3, "secret:" + "ab" * 16),
    ]
    assert collect_findings(secret_scan.find_secrets(table(spark, rows))) == [
        (1, [("assign", 2, 19)]),
        (2, []),
        (3, [("assign", 0, 39), ("hex", 7, 39)]),
    ]


def test_persisted_index_supports_new_rules(spark, tmp_path):
    path = str(tmp_path / "index")
    rules = [Rule("pin", r"pin (\d+)", 4, 1)]
    secret_scan.build_index(
        table(spark, [(1, "my pin 1234"), (2, "pin 12")])
    ).write.parquet(path)
    findings_df = secret_scan.scan_index(spark.read.parquet(path), rules)
    assert collect_findings(findings_df) == [(1, [("pin", 7, 11)]), (2, [])]


def test_empty_input(spark):
    assert secret_scan.find_secrets(table(spark, [])).collect() == []


def test_query_matches_full_scan(spark, folder, generated):
    def build_expected_row(doc_id, text, *_):
        base_spans = expected_spans(
            text, [*DEFAULT_RULES[:2], Rule("hex", "[0-9a-f]+", 32)]
        )
        serialized = [
            ",".join(":".join(map(str, s)) for s in spans)
            for spans in (base_spans, expected_spans(text))
        ]
        counts = (
            sum(span[0] == kind for span in base_spans)
            for kind in ("assign", "access", "hex")
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized[0].encode()).hexdigest(),
            serialized[1],
        )

    actual = queries.secret_findings(spark, folder).collect()
    assert sort_rows(actual) == sort_rows(
        build_expected_row(*document) for document in generated
    )
    assert any(document.n_assign for document in actual)
