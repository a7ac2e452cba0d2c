import random

import pytest

from syntaxmill.llm import line_dedup, queries
from syntaxmill.llm.line_dedup import BLOCK_CHARS, remove_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    sort_rows,
    generate_text,
    table,
    split_words,
)


def within_edit_distance(a, b, max_edits):
    if abs(len(a) - len(b)) > max_edits or not max_edits:
        return a == b
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    edit_offsets = (1, 1), (0, 1), (1, 0)
    return any(
        within_edit_distance(a[prefix_len + i :], b[prefix_len + j :], max_edits - 1)
        for i, j in edit_offsets
    )


def brute_force(rows, max_edits, min_near_chars=16, min_near_words=8):
    seen_by_length, seen_by_word_count = {}, {}
    for doc_id, text, *_ in sorted(rows):
        retained_lines = []
        removed_lines = []
        n_near_lines = 0
        for line_no, line in enumerate(text.split("\n")):
            lengths = range(
                max(len(line) - max_edits, min_near_chars), len(line) + max_edits + 1
            )
            candidates = (
                candidate
                for length in lengths
                for candidate in seen_by_length.get(length, ())
            )
            is_exact_duplicate = line in seen_by_length.get(len(line), ())
            is_near_duplicate = len(line) >= min_near_chars and any(
                within_edit_distance(line, c, max_edits) for c in candidates
            )
            if max_edits and len(words := tuple(split_words(line))) >= min_near_words:
                candidates = (
                    c
                    for k in (-1, 0, 1)
                    for c in seen_by_word_count.get(len(words) + k, ())
                )
                is_near_duplicate = is_near_duplicate or any(
                    within_edit_distance(words, candidate, 1)
                    for candidate in candidates
                )
                seen_by_word_count.setdefault(len(words), set()).add(words)
            if split_words(line) and (is_exact_duplicate or is_near_duplicate):
                removed_lines.append(line_no)
                n_near_lines += not is_exact_duplicate
            else:
                retained_lines.append(line)
            if split_words(line):
                seen_by_length.setdefault(len(line), set()).add(line)
        yield doc_id, "\n".join(retained_lines), removed_lines, n_near_lines


def run_line_dedup(spark, rows, *thresholds):
    result = remove_repeated_lines(table(spark, rows), *thresholds)
    return sort_rows(
        result.select("doc_id", "text", "removed_lines", "n_near_lines").collect()
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_line_dedup_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    alphabet = "ab😀\r"
    lengths = [
        4,
        5,
        6,
        9,
        BLOCK_CHARS - 1,
        BLOCK_CHARS,
        BLOCK_CHARS + 1,
        2 * BLOCK_CHARS + 1,
    ]
    base_lines = ["".join(rng.choices(alphabet, k=length)) for length in lengths] + [
        "      "
    ]
    lines = [
        apply_random_edits(rng.choice(base_lines), rng.randint(0, 3), rng, alphabet)
        for _ in range(240)
    ]
    rows = [(n, "\n".join(lines[n::40])) for n in range(40)]
    assert run_line_dedup(spark, rows, max_edits, 4) == sort_rows(
        brute_force(rows, max_edits, 4)
    )


def test_detects_single_character_edit_at_every_position(spark):
    rows = []
    for pos in range(2 * BLOCK_CHARS + 2):
        for inserted, n_deleted in ("!", 0), ("", 1), ("!", 1):
            line = generate_text(len(rows), 60, 60)[: 2 * BLOCK_CHARS + 1]
            rows.append(
                (len(rows), f"{line}\n{line[:pos]}{inserted}{line[pos + n_deleted :]}")
            )
    assert {
        tuple(removed_lines) for _, _, removed_lines, _ in run_line_dedup(spark, rows)
    } == {(1,)}


def test_removes_lines_one_word_edit_apart_but_not_two(spark):
    # Synthetic lines, each followed by a copy with a word inserted, deleted, replaced or transposed.
    rows, expected = [], []
    for n_words in 9, 10:
        for pos in range(n_words + 1):
            for inserted, n_deleted in (["another"], 0), ([], 1), (["another"], 1):
                words = generate_text(len(rows), n_words).split()
                edited_words = words[:pos] + inserted + words[pos + n_deleted :]
                expected.append(
                    (len(rows), " ".join(words), [1], int(edited_words != words))
                )
                rows.append((len(rows), f"{' '.join(words)}\n{' '.join(edited_words)}"))
    transposed_row = (100, "a b c d e f seven eight\na b c d e f eight seven")
    rng = random.Random(0)
    lines = [
        " ".join(rng.choices(["yes", "no"], k=rng.randint(7, 11))) for _ in range(200)
    ]
    high_overlap_rows = [(200 + n, "\n".join(lines[n::20])) for n in range(20)]
    expected += [(*transposed_row, [], 0), *brute_force(high_overlap_rows, 1)]
    assert run_line_dedup(
        spark, [*rows, transposed_row, *high_overlap_rows]
    ) == sort_rows(expected)


def test_transposition_counts_as_two_edits_despite_shared_deletion_variant(spark):
    rows = [(1, "a line that is long enough"), (2, "a line that is long enuogh")]
    assert run_line_dedup(spark, rows) == [(*row, [], 0) for row in rows]


def test_edge_case_rows(spark):
    long_line = generate_text(8, 40_000, 40_000)
    rows = EDGE_CASE_ROWS + [
        (20, long_line),
        (21, f"\n{long_line[:70_000]}!{long_line[70_000:]}\n"),
    ]
    expected_changes = {
        (None, generate_text(2, 60)): ("", [0, 1, 2, 3, 4], 0),
        (2**63 - 1, generate_text(6, 25)): ("", [0, 1, 2], 0),
        rows[-1]: ("\n", [1], 1),
    }
    expected = [
        (row[0], *expected_changes.get(row[:2], (row[1], [], 0))) for row in rows
    ]
    assert run_line_dedup(spark, rows) == sort_rows(expected)


def test_empty_input_preserves_columns(spark):
    documents = table(spark, [])
    result = remove_repeated_lines(documents)
    assert (
        result.columns == [*documents.columns, "n_near_lines"]
        and result.collect() == []
    )


def test_query_matches_brute_force(spark, folder, generated):
    expected = [
        (i, text, len(removed_lines), n)
        for i, text, removed_lines, n in brute_force(generated, 1)
    ]
    assert sort_rows(queries.deduplicated_lines(spark, folder).collect()) == sort_rows(
        expected
    )


def test_line_halves_match_regardless_of_whitespace_without_tokenizing(spark):
    rows = []
    for n, separator in enumerate([" ", "  ", "\t", " \x0b", "\f", "\r "]):
        for pos in range(9):
            words = [f"w{n}x{pos}y{i}" for i in range(9 + n % 2)]
            edited_words = words[:pos] + ["other"] * (n % 3) + words[pos + 1 :]
            rows.append(
                (
                    len(rows),
                    " ".join(words)
                    + f"\n{separator}{separator.join(edited_words)}{separator}",
                )
            )
    rows.append((len(rows), " \t\r\n \t\r\n\xa0\n\xa0"))
    assert run_line_dedup(spark, rows) == sort_rows(brute_force(rows, 1))
    hashed_lines = line_dedup._hash_lines(table(spark, rows), 1, 16, 8)
    assert (
        "regexp_extract_all"
        not in hashed_lines._jdf.queryExecution().sparkPlan().toString()
    )
