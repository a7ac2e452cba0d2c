"""Small synthetic corpora and helpers shared by the brute-force reference implementations."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import length, lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with columns the operators create, plus one that needs quoting.
CONFLICTING_COLUMNS = "key row group size shard slot count digest start ids line_nos removed_lines a.b".split()
SYLLABLES = "th er an on in re ou st ea ti ble nd ha ly es ment que".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return [word.encode().lower().decode() for word in split_words(text)]


def generate_text(seed, n_words, words_per_line=12):
    """Generate text from synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    words = [
        "".join(
            rng.choices(SYLLABLES, range(len(SYLLABLES), 0, -1), k=rng.randint(1, 3))
        )
        for _ in range(n_words)
    ]
    line_starts = range(0, n_words, words_per_line)
    return "\n".join(" ".join(words[i : i + words_per_line]) for i in line_starts)


def apply_random_edits(text, n_edits, rng, alphabet="xyz"):
    """Apply `n_edits` random character insertions, deletions or substitutions to the text."""
    for _ in range(n_edits):
        pos, (n_inserted, n_deleted) = rng.randrange(len(text)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        text = text[:pos] + rng.choice(alphabet) * n_inserted + text[pos + n_deleted :]
    return text


def edit_distance(pattern, text, anywhere=False):
    """Return the Levenshtein distance to `text`, or to its closest substring if `anywhere` is set."""
    costs = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_char in enumerate(pattern, 1):
        prev_costs, costs = costs, [i]
        for j, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (text_char != pattern_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return min(costs) if anywhere else costs[-1]


EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, None),
    (3, " \t\n\x0b\x0c\r ", "en", None),
    (4, "one", None, "a"),
    (5, "ONE", "en", "a"),
    (6, "Ünï çödé İ ΟΔΟΣ 😀 é a b c\x00d\x85e it's 42", "xx", "a"),
    (7, generate_text(1, 30_000), "en", "a"),
    (8, "w" * 50_000, "en", "a"),
    (9, generate_text(2, 60), "en", "a"),
    (9, generate_text(2, 60), "en", "a"),
    (10, generate_text(3, 60), "en", "a"),
    (10, generate_text(4, 60), "en", "a"),
    (None, generate_text(2, 60), "en", "a"),
    (None, generate_text(5, 60), "en", "a"),
    (None, None, None, None),
    (-(2**63), generate_text(6, 25), "en", "b"),
    (2**63 - 1, generate_text(6, 25), "en", "b"),
]


def table(spark, rows, n_partitions=3):
    """Build a DataFrame from `(doc_id, text[, lang, source])` rows, adding `CONFLICTING_COLUMNS`."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA
    )
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    documents = spark.createDataFrame(arrow_table).repartition(n_partitions)
    return documents.withColumns(
        {"n_chars": length("text").cast("bigint"), **extra_columns}
    )


def sort_rows(rows):
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
