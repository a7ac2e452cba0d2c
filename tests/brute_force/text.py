"""Character-level reference code for line splitting, tokenization, segmentation and word shapes."""

import hashlib
import unicodedata

import regex

WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+([-'’][\p{L}\p{M}\p{N}]+)*")
PATTERNS = [
    regex.compile(r"https?://[A-Za-z0-9./_?=&%#~:-]*[A-Za-z0-9/]"),
    regex.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    regex.compile(r"(Mrs?|Ms|Dr|Prof|St|Inc|Co|etc)\."),
    regex.compile(r"[0-9]+([.,:][0-9]+)+"),
    WORD,
    regex.compile(r"\.\.\.|--"),
    regex.compile(r".", regex.DOTALL),
]
CLITICS = ["n't", "'s", "'re", "'ve", "'ll", "'d", "'m"]
PTB_ESCAPES = dict(zip("()[]{}“”", "-LRB- -RRB- -LSB- -RSB- -LCB- -RCB- `` ''".split()))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def split_lines(text):
    lines = regex.split("\r\n|\r|\n", text or "")
    return lines[:-1] if lines[-1] == "" else lines


def _is_separator(character):
    category = unicodedata.category(character)
    return category[0] == "Z" or category == "Cc" or ord(character) == 0xFEFF


def tokenize(line):
    """Split a line into (raw token, normalized word) pairs."""
    tokens, pos = [], 0
    while pos < len(line):
        if _is_separator(line[pos]):
            pos += 1
            continue
        match = next(m for pattern in PATTERNS if (m := pattern.match(line, pos)))
        raw_tokens = [match[0]]
        normalized = match[0].replace("’", "'")
        for clitic in CLITICS if match.re is WORD else []:
            suffix = normalized[-len(clitic) :]
            if (
                suffix.isascii()
                and suffix.lower() == clitic
                and len(normalized) > len(clitic)
            ):
                raw_tokens = [match[0][: -len(clitic)], match[0][-len(clitic) :]]
        for raw in raw_tokens:
            if raw == '"':
                is_open_quote = (
                    pos == 0 or _is_separator(line[pos - 1]) or line[pos - 1] in "([{"
                )
                tokens.append((raw, "``" if is_open_quote else "''"))
            else:
                tokens.append((raw, PTB_ESCAPES.get(raw, raw.replace("’", "'"))))
        pos = match.end()
    return tokens


def split_into_units(words, limit=40):
    if len(words) <= limit:
        return [tuple(words)] if words else []
    sentences = [[]]
    for word in words:
        if (
            sentences[-1]
            and sentences[-1][-1] in (".", "!", "?")
            and word not in (".", "!", "?")
        ):
            sentences.append([])
        sentences[-1].append(word)
    return [
        tuple(sent[i : i + limit])
        for sent in sentences
        for i in range(0, len(sent), limit)
    ]


def shape(word):
    if word[0] in "0123456789":
        return "UNK-NUM"
    if not any(unicodedata.category(character)[0] in "LN" for character in word):
        return "UNK-PUNCT"
    for suffix in ("ing", "ed", "ly", "tion", "ble", "s"):
        if word.lower().endswith(suffix):
            return f"UNK-{suffix.upper()}"
    return "UNK-CAP" if unicodedata.category(word[0]) == "Lu" else None


def host(url):
    match = regex.match(r"[A-Za-z]+://(?:[^/?#@]*@)?([^/?#:]*)", url)
    return match[1].lower() if match else ""


def render_page(text, element="p"):
    body = (
        "\n".join(split_lines(text))
        .replace("&", "&amp;")
        .replace("<", "&lt;")
        .replace(">", "&gt;")
    )
    return (
        " <!DOCTYPE html>\n<html>\n<head>\n<title>Parsing Result</title>\n</head>\n<body>\n\n"
        f"<h1>Your result is:</h1>\n<{element}>{body}</{element}>\n\n</body>\n</html> "
    )
