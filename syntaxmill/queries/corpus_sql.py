"""DuckDB SQL equivalents of the decoding and line splitting queries."""

# Regexes over hex-encoded UTF-8: valid multibyte prefixes and complete byte sequences.
_CONTINUATION_BYTE = "[89AB]."
_THREE_BYTE_PREFIX = f"(?:E0[AB].|ED[89].|E[1-9A-CEF]{_CONTINUATION_BYTE})"
_FOUR_BYTE_PREFIX = f"(?:F0[9AB].|F48.|F[1-3]{_CONTINUATION_BYTE})"
_VALID_UTF8_SEQUENCE = (
    f"[0-7].|(?:C[2-9A-F]|D.){_CONTINUATION_BYTE}|{_THREE_BYTE_PREFIX}{_CONTINUATION_BYTE}"
    f"|{_FOUR_BYTE_PREFIX}{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}"
)
_INVALID_UTF8_SEQUENCE = (
    f"{_FOUR_BYTE_PREFIX}(?:{_CONTINUATION_BYTE})?|{_THREE_BYTE_PREFIX}|.."
)

DECODED_DOCUMENTS = f"""
SELECT url, decode(unhex(coalesce(array_to_string(list_transform(
    regexp_extract_all(hex(content), '(?:{_VALID_UTF8_SEQUENCE})+|{_INVALID_UTF8_SEQUENCE}'),
    lambda bytes: if(regexp_full_match(bytes, '(?:{_VALID_UTF8_SEQUENCE})+'), bytes, 'EFBFBD')
), ''), ''))) AS text
FROM web_texts
WHERE content IS NOT NULL AND error IS NULL
"""


def normalize_newlines_sql(column: str) -> str:
    """Build a SQL expression that normalizes line endings to LF and strips the final newline."""
    return (
        rf"regexp_replace(regexp_replace({column}, '\r\n?', chr(10), 'g'), '\n\z', '')"
    )


NORMALIZED_DOCUMENTS = (
    f"SELECT url, {normalize_newlines_sql('text')} AS text FROM ({DECODED_DOCUMENTS})"
)

DOCUMENT_LINES = f"""
SELECT url, (generate_subscripts(lines, 1) - 1)::INT AS line_no, unnest(lines) AS line
FROM (
    SELECT url, string_split({normalize_newlines_sql("text")}, chr(10)) AS lines
    FROM ({DECODED_DOCUMENTS})
    WHERE text <> ''
)
"""
