"""Treebank-style tokenization, parse unit splitting and word shapes.

Tokens never contain spaces, so a token sequence is represented as one space-delimited string. This
keeps every step a plain string function inside whole-stage code generation.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sha2,
    when,
)

from syntaxmill.functions.binding import built_once, let
from syntaxmill.functions.text import count_char, replace_each

MAX_UNIT_WORDS = 40

SKIPPED_CHARS = r"\p{Z}\p{Cc}\x{FEFF}"
LETTERS = r"[\p{L}\p{M}\p{N}]++"

# Token types in order of precedence. Repeated groups are possessive because the JVM otherwise
# recurses once per repetition, and a long enough word would cause a stack overflow.
TOKEN_PATTERNS = {
    "url": r"https?://[A-Za-z0-9./_?=&%#~:-]*[A-Za-z0-9/]",
    "e-mail": r"[A-Za-z0-9][A-Za-z0-9._-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "abbreviation": r"(?:Mrs?|Ms|Dr|Prof|St|Inc|Co|etc)\.",
    "number": r"[0-9]++(?:[.,:][0-9]++)++",
    "word": rf"{LETTERS}(?:[-'’]{LETTERS})*+",
    "ellipsis or dash": r"\.\.\.|--",
    "other": rf"[^{SKIPPED_CHARS}]",
}
FINAL_CLITIC = r"(?i)(?=[n'’])(?<=[^ ])(n['’]t|['’](?:s|re|ve|ll|d|m))(?![^ ])"
OPENING_QUOTE = rf'"(?<=^"|[{SKIPPED_CHARS}(\[{{]")'
SPACE_AFTER_SENTENCE = r" (?<=^[.!?] | [.!?] )(?![.!?](?![^ ]))"

# Treebank escapes for apostrophes, brackets and quotes.
TREEBANK_SPELLING = {
    "’": "'",
    "(": "-LRB-",
    ")": "-RRB-",
    "[": "-LSB-",
    "]": "-RSB-",
    "{": "-LCB-",
    "}": "-RCB-",
    "“": "``",
    "”": "''",
    '"': "''",
}

# Lexicon keys for out-of-vocabulary words; the first matching shape applies.
UNKNOWN = "UNK"
NUMBER = "UNK-NUM"
PUNCTUATION = "UNK-PUNCT"
CAPITALIZED = "UNK-CAP"
SUFFIXES = {
    f"UNK-{suffix.upper()}": suffix
    for suffix in ("ing", "ed", "ly", "tion", "ble", "s")
}
SHAPES = [NUMBER, PUNCTUATION, *SUFFIXES, CAPITALIZED]


def _build_token_pattern(without: str | None = None) -> str:
    """Build the token regex. The common, unambiguous case (a plain word, then a space) is first."""
    patterns = (
        pattern
        for token_type, pattern in TOKEN_PATTERNS.items()
        if token_type != without
    )
    return f" ?+([A-Za-z]++(?= )|{'|'.join(patterns)})"


def raw_tokens(line: Column) -> Column:
    """Tokenize a line into space-delimited, unescaped tokens. Return '' if there are none."""
    # Trying the e-mail pattern at every token would be quadratic on a line like `a.a.a.a`.
    pattern = when(line.contains("@"), _build_token_pattern()).otherwise(
        _build_token_pattern(without="e-mail")
    )
    tokens = array_join(regexp_extract_all(line, pattern, 1), " ")
    has_apostrophe = line.contains("'") | line.contains("’")
    return when(has_apostrophe, regexp_replace(tokens, FINAL_CLITIC, " $1")).otherwise(
        tokens
    )


@built_once
def treebank_words(line: Column) -> Column:
    """Return the same tokens as `raw_tokens`, with treebank escapes applied."""
    needs_escaping = line.rlike(f"[{re.escape(''.join(TREEBANK_SPELLING))}]")
    with_curly_quotes = raw_tokens(regexp_replace(line, OPENING_QUOTE, "“"))
    escaped = replace_each(with_curly_quotes, TREEBANK_SPELLING)
    return when(needs_escaping, escaped).otherwise(raw_tokens(line))


def word_count(words: Column) -> Column:
    """Count the words in a non-empty, space-delimited string."""
    return count_char(words, " ") + 1


def split_into_units(words: Column, max_words: int = MAX_UNIT_WORDS) -> Column:
    """Split a line's words into an array of parse units. Return null if there are no words.

    Parsing is cubic in length, so a line longer than `max_words` is split at sentence boundaries,
    and sentences that are still too long are split into chunks. No words are dropped.
    """
    if max_words < 1:
        raise ValueError(f"max_words must be at least 1, not {max_words}")
    sentences = regexp_replace(words, SPACE_AFTER_SENTENCE, "\n")
    chunk_pattern = rf"[^ \n]++(?: [^ \n]++){{0,{max_words - 1}}}+"
    chunks = regexp_extract_all(sentences, lit(chunk_pattern), 0)
    return when(word_count(words) > max_words, chunks).when(words != "", array(words))


def unit_id(words: Column) -> Column:
    """Return a content hash used to deduplicate units, so that each is parsed only once."""
    return sha2(words, 256)


def word_shape(word: Column) -> Column:
    """Return the lexicon key for a word's shape, or null if no shape matches.

    Regex matching is skipped for the common case of words starting with a-z.
    """

    def matches(pattern: str) -> Column:
        return ((word < "a") | (word >= "{")) & word.rlike(pattern)

    def match_suffix(lowercased: Column) -> Column:
        return coalesce(
            *(
                when(lowercased.endswith(suffix), key)
                for key, suffix in SUFFIXES.items()
            )
        )

    return coalesce(
        when(matches(r"^[0-9]"), NUMBER),
        when(matches(r"^[^\p{L}\p{N}]*\z"), PUNCTUATION),
        let(lower(word), match_suffix),
        when(matches(r"^\p{Lu}"), CAPITALIZED),
    )
