"""String helpers for decoding, line endings, TSV fields, URL hosts and ordered concatenation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    collect_list,
    get,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    sort_array,
    split,
    struct,
    substr,
    when,
)

HOST_PATTERN = r"^[A-Za-z]+://(?:[^/?#@]*@)?([^/?#:]*)"


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD and preserving the rest."""
    return make_valid_utf8(content.cast("string"))


def replace_each(text: Column, replacements: dict[str, str]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def count_char(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def drop_last_bytes(text: Column, n_bytes: Column) -> Column:
    """Drop `n_bytes` trailing ASCII characters without scanning a potentially very long string."""
    return substr(text.cast("binary"), lit(1), octet_length(text) - n_bytes).cast(
        "string"
    )


def line_end_length(text: Column) -> Column:
    """Return the length of the trailing line ending: 2 for CRLF, 1 for LF or CR, otherwise 0."""
    ends_with_newline = text.endswith("\n") | text.endswith("\r")
    return when(text.endswith("\r\n"), 2).otherwise(ends_with_newline.cast("int"))


def to_unix_newlines(text: Column) -> Column:
    """Convert CRLF and CR to LF."""
    return replace_each(text, {"\r\n": "\n", "\r": "\n"})


def normalize_newlines(text: Column) -> Column:
    """Convert all line endings to LF and strip a single trailing one."""
    return to_unix_newlines(drop_last_bytes(text, line_end_length(text)))


def split_lines(text: Column) -> Column:
    """Split text into lines, keeping blank ones. Return null for null or empty input."""
    return split(normalize_newlines(nullif(text, lit(""))), "\n")


def field(fields: Column, index: int) -> Column:
    """Return the field at a 0-based index of a split record, or null if it is missing or empty."""
    return nullif(get(fields, index), lit(""))


def to_tsv_record(*fields: Column) -> Column:
    """Join fields with tabs. Nulls become empty fields to preserve column positions."""
    return array_join(array(*(value.cast("string") for value in fields)), "\t", "")


def url_host(url: Column) -> Column:
    """Extract the lowercase host without user info or port, or '' if the input is not a URL."""
    return lower(regexp_extract(url, HOST_PATTERN, 1))


def concat_in_order(text: Column, order_by: list[str], separator: str = "") -> Column:
    """Aggregate a group's non-null strings by joining them in `order_by` order; '' if none."""
    sorted_structs = sort_array(collect_list(struct(*order_by, text.alias("piece"))))
    return array_join(sorted_structs["piece"], separator)
