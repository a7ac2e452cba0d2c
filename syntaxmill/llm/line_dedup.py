"""Exact and near-duplicate line removal using a deletion-neighbourhood join.

Two lines within `max_edits` character edits become equal after deleting at most that many
characters from each. Each line therefore emits the hashes of all its deletion variants, lines are
joined on those hashes, the edit distance is verified, and the later line is removed. The same
approach finds lines that are one word edit apart. Only Spark SQL functions are used.

Two lossless prefilters run first. Exact duplicates (the zero-deletion variants) are deduplicated
by a 128-bit hash, so even a line found in a third of all documents generates one neighbourhood.
Lines are then split into `max_edits + 1` segments. At least one segment is unaffected by the edits,
so a line that shares no segment with another has no near duplicate.

Every table grows with the corpus, so none is broadcast and the query plan is the same at any scale.
Adaptive query execution splits the skewed joins caused by very frequent lines or segments.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    first,
    floor,
    inline,
    lead,
    left,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
)

from syntaxmill.functions.binding import let, evaluate_once, make_struct
from syntaxmill.functions.text import count_char
from syntaxmill.llm.tables import document_key, to_keyed_rows, stage, stage_result
from syntaxmill.operators.skew import look_up, never_broadcast

# Variants are hashed in blocks, so each one rehashes a single block rather than the whole line.
BLOCK_CHARS = 48
# Sentinels for the position of a deleted word: no deletion, and a wildcard matching any position.
NO_GAP, ANY_GAP = -1, -2


def _segment_keys(line: Column, length: Column, max_edits: int) -> Column:
    """Return blocking keys such that any two lines within `max_edits` share at least one.

    The keys are hashes of the line's own segments and, for each shorter length it could match, of
    the substrings at every position where the first unedited segment can occur (Li, Deng, Wang and
    Feng, 2011).
    """
    keys = []
    for length_diff in range(max_edits + 1):
        target_length = length - length_diff
        bounds = [
            floor(target_length * i / (max_edits + 1)).cast("int")
            for i in range(max_edits + 2)
        ]
        for i in range(max_edits + 1):
            remaining_edits = max_edits - i
            for shift in range(
                max(-i, length_diff - remaining_edits),
                min(i, length_diff + remaining_edits) + 1,
            ):
                segment = substring(
                    line, bounds[i] + shift + 1, bounds[i + 1] - bounds[i]
                )
                keys.append(xxhash64(target_length, lit(i), segment))
    return array_distinct(array(*keys))


def _extract_words(line_col: str) -> Column:
    return regexp_extract_all(line_col, lit(r"\S+"), 0)


def _normalize_whitespace(line: Column) -> Column:
    """Collapse and trim whitespace. Most lines are already single-spaced and skip the regex."""
    needs_normalizing = reduce(
        or_, (line.contains(space) for space in ("  ", *"\t\x0b\f\r"))
    )
    return trim(
        when(needs_normalizing, regexp_replace(line, r"\s+", " ")).otherwise(line)
    )


def _half_keys(words: Column, n_words: Column) -> Column:
    """Return the equivalent of `_segment_keys` for one word edit.

    Segments are taken from either end of the space-separated string without splitting it.
    """
    keys = []
    for target_length in n_words, n_words - 1:
        half = shiftright(target_length, 1)
        for side, n in ("first", half), ("last", half - target_length):
            keys.append(xxhash64(target_length, lit(side), _take_words(words, n)))
    return array(*keys)


def _take_words(words: Column, n: Column) -> Column:
    """Return the first `n` words, or the last `-n` words if `n` is negative."""
    return call_function("substring_index", words, lit(" "), n)


def _hash_lines(
    documents: DataFrame, max_edits: int, min_near_chars: int, min_near_words: int
) -> DataFrame:
    """Return `place`, `digest`, `segments` and `word_segments` for every non-blank line."""
    line = col("line")
    length = col("length")
    n_words = col("n_words")
    word_segments = when(n_words >= min_near_words, _half_keys(col("words"), n_words))
    segments = when(length >= min_near_chars, _segment_keys(line, length, max_edits))
    return (
        documents.select(evaluate_once(document_key()).alias("key"), "text")
        .select("key", posexplode(split("text", "\n")).alias("line_no", "line"))
        .select("*", evaluate_once(_normalize_whitespace(line)).alias("words"))
        .filter(col("words") != "")
        .select("*", evaluate_once(F.length(line)).alias("length"))
        .select("*", evaluate_once(count_char(col("words"), " ") + 1).alias("n_words"))
        .select(
            struct("key", "line_no").alias("place"),
            make_struct(a=xxhash64(line), b=xxhash64(length, line)).alias("digest"),
            segments.alias("segments"),
            word_segments.alias("word_segments"),
        )
    )


def _group_by_document(line_locations: DataFrame, *aggregations: Column) -> DataFrame:
    """Collect `line_nos` per document `key`, along with any extra aggregations."""
    return line_locations.groupBy("place.key").agg(
        collect_set("place.line_no").alias("line_nos"), *aggregations
    )


def _find_candidate_lines(
    documents: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Return `line_id`, `place` and text for each distinct line sharing a segment with another.

    `by_words` indicates whether the shared segment is word-level or character-level. A line that
    shares both kinds appears once for each.
    """
    char_segments, word_segments = (
        first_occurrences.select(
            "place",
            lit(by_words).alias("by_words"),
            explode(segment_col).alias("segment"),
        )
        for segment_col, by_words in (("segments", False), ("word_segments", True))
    )
    segments = char_segments.unionByName(word_segments)
    shared_segments = stage(
        segments.groupBy("segment").count().filter("count > 1").select("segment")
    )
    candidates_by_document = stage(
        segments.join(never_broadcast(shared_segments), "segment", "left_semi")
        .groupBy("place.key")
        .agg(collect_set(struct("place.line_no", "by_words")).alias("picks"))
    )
    candidate_lines = let(
        split("text", "\n"),
        lambda lines: transform(
            "picks", lambda x: x.withField("line", lines[x["line_no"]])
        ),
    )
    return (
        documents.select(document_key().alias("key"), "text")
        .join(never_broadcast(candidates_by_document), "key")
        .select("key", inline(candidate_lines))
        .distinct()
        .select(
            monotonically_increasing_id().alias("line_id"),
            struct("key", "line_no").alias("place"),
            "by_words",
            "line",
        )
    )


def _last_gap() -> Column:
    return coalesce(array_max("gaps"), lit(0))


def _expand_deletions(lines: DataFrame) -> DataFrame:
    """Generate every variant with one more character deleted, at or after the last deletion."""
    gap = explode(sequence(_last_gap(), F.length("line") - 1)).alias("gap")
    return (
        lines.filter(_last_gap() < F.length("line"))
        .select("*", gap)
        .select(
            "line_id",
            array_append("gaps", col("gap")).alias("gaps"),
            overlay("line", lit(""), col("gap") + 1, 1).alias("line"),
        )
    )


def _hash_deletion_variants(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the hash (`variant`) and deletion positions (`gaps`) of each line's variants.

    A string's hash is the XOR of its block hashes. The last deletion leaves earlier blocks
    unchanged and shifts later blocks by one character, so neither needs rehashing per variant.
    """
    levels = [
        candidates.select("line_id", array().cast("array<int>").alias("gaps"), "line")
    ]
    while len(levels) < max_edits:
        levels.append(_expand_deletions(levels[-1]))
    blocks = regexp_extract_all("line", lit(f"(?s).{{1,{BLOCK_CHARS}}}"), 0)
    block_index, block, extended, offset = map(
        col, ("number", "block", "extended", "at")
    )

    def hash_block(content: Column) -> Column:
        return when(content == "", 0).otherwise(xxhash64(block_index, content))

    def xor(*hashes: Column) -> Column:
        return reduce(lambda acc, x: acc.bitwiseXOR(x), hashes)

    line_window = Window.partitionBy("line_id", "gaps").orderBy("number")
    running_window = line_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_hash = hash_block(block)
    shifted_hash = hash_block(substring(extended, 2, BLOCK_CHARS))
    prefix_hash = xor(bit_xor(block_hash).over(running_window), block_hash)
    suffix_hash = xor(
        bit_xor(shifted_hash).over(full_window),
        bit_xor(shifted_hash).over(running_window),
    )
    # Offset -1 in a line's first block represents the variant with no deletions.
    start_offset = when((block_index == 0) & (size("gaps") == 0), -1).otherwise(0)
    next_character = lead(block, 1, "").over(line_window).substr(1, 1)
    gap = block_index * BLOCK_CHARS + offset
    variant_hash = xor(
        col("others"), hash_block(overlay(extended, lit(""), offset + 1, 1))
    )
    return (
        reduce(DataFrame.unionByName, levels)
        .select("line_id", "gaps", posexplode(blocks).alias("number", "block"))
        .withColumn("extended", concat(block, next_character))
        .withColumns(
            {
                "others": xor(prefix_hash, suffix_hash),
                "intact": bit_xor(block_hash).over(full_window),
            }
        )
        .select("*", explode(sequence(start_offset, F.length(block) - 1)).alias("at"))
        .filter((offset < 0) | (gap >= _last_gap()))
        .select(
            "line_id",
            when(offset < 0, col("gaps"))
            .otherwise(array_append("gaps", gap))
            .alias("gaps"),
            when(offset < 0, col("intact")).otherwise(variant_hash).alias("variant"),
        )
    )


def _within_edit_distance(
    line: Column, other: Column, edit_span: Column, max_edits: int
) -> Column:
    """Check that two lines match outside `edit_span` of the first and are within `max_edits` in it.

    Spark's `levenshtein` takes quadratic time even with a threshold, so it runs only on that span.
    """
    prefix_length = edit_span["start"]
    suffix_length = F.length(line) - edit_span["stop"]
    substrings = (
        substring(x, prefix_length + 1, F.length(x) - prefix_length - suffix_length)
        for x in (line, other)
    )
    return (
        other.startswith(left(line, prefix_length))
        & other.endswith(right(line, suffix_length))
        & (levenshtein(*substrings, max_edits) >= 0)
    )


def _find_char_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the `place` of each line within `max_edits` character edits of an earlier line.

    Lines with the same variant and deletion positions differ only in the deleted characters, so a
    line is compared only with the earliest member of each such group. The lines are distinct, so
    the number sharing a variant is bounded by the variant's length and the alphabet size.
    """
    variant_window = Window.partitionBy("variant")
    is_shared = F.min("line_id").over(variant_window) < F.max("line_id").over(
        variant_window
    )
    shared_variants = stage(
        _hash_deletion_variants(candidates, max_edits)
        .withColumn("is_shared", is_shared)
        .filter("is_shared")
        .join(never_broadcast(candidates.drop("line")), "line_id")
    )
    earliest = shared_variants.groupBy("variant", col("gaps").alias("other_gaps")).agg(
        F.min(struct("place", "line_id")).alias("other")
    )
    within_edit_budget = size("gaps") + size("other_gaps") <= max_edits
    gaps = concat("gaps", "other_gaps")
    edit_span = make_struct(start=array_min(gaps), stop=array_max(gaps) + size("gaps"))
    pairs = (
        look_up(shared_variants, earliest, ["variant"])
        .filter(col("other.place") < col("place"))
        .filter(within_edit_budget | arrays_overlap("gaps", "other_gaps"))
        .groupBy("line_id", col("other.line_id").alias("other_id"))
        .agg(F.max(edit_span).alias("edited"))
    )
    other_lines = candidates.select(
        col("line_id").alias("other_id"), col("line").alias("other")
    )
    return (
        pairs.join(never_broadcast(other_lines), "other_id")
        .join(never_broadcast(candidates), "line_id")
        .filter(
            _within_edit_distance(col("line"), col("other"), col("edited"), max_edits)
        )
        .select("place")
    )


def _hash_word_variants(candidates: DataFrame) -> DataFrame:
    """Return the hash (`variant`) and deleted word position (`gap`) of each word-level variant.

    The hash is the XOR of position-dependent word hashes, so running XORs yield all variants.
    """
    position, gap = col("at"), col("gap")
    line_window = Window.partitionBy("line_id").orderBy("at")
    running_window = line_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word_hash = xxhash64(position, "word")
    shifted_hash = xxhash64(position - 1, "word")
    prefix_hash = bit_xor(word_hash).over(running_window).bitwiseXOR(word_hash)
    suffix_hash = (
        bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(bit_xor(shifted_hash).over(running_window))
    )
    gaps = when(position == 0, array(lit(NO_GAP), position)).otherwise(array(position))
    variant_hash = when(gap == NO_GAP, col("intact")).otherwise(col("shortened"))
    return (
        candidates.select(
            "line_id", posexplode(_extract_words("line")).alias("at", "word")
        )
        .withColumns(
            {
                "shortened": prefix_hash.bitwiseXOR(suffix_hash),
                "intact": bit_xor(word_hash).over(full_window),
            }
        )
        .withColumn("gap", explode(gaps))
        .select("line_id", "gap", variant_hash.alias("variant"))
    )


def _find_word_near_duplicates(candidates: DataFrame) -> DataFrame:
    """Return the `place` of each line within one word edit of an earlier line.

    Two lines sharing a variant are within one edit if they have the same deletion position or one
    has no deletion. A line is compared with the earliest compatible line rather than with all of
    its near duplicates.
    """
    variants = stage(_hash_word_variants(candidates))
    gap = col("gap")
    variant_flags = variants.groupBy("variant").agg(
        (F.min("line_id") < F.max("line_id")).alias("shared")
    )
    shared_variants = stage(
        look_up(
            variants,
            never_broadcast(variant_flags.filter("shared")),
            ["variant"],
            "left_semi",
        ).join(never_broadcast(candidates.drop("line")), "line_id")
    )
    earliest = (
        shared_variants.withColumn("fit", explode(array(gap, lit(ANY_GAP))))
        .groupBy("variant", "fit")
        .agg(F.min(struct("place", "line_id", "gap")).alias("other"))
    )
    compatible_gaps = when(gap == NO_GAP, array(lit(ANY_GAP))).otherwise(
        array(gap, lit(NO_GAP))
    )
    probes = shared_variants.withColumn("fit", explode(compatible_gaps))
    pairs = (
        look_up(probes, never_broadcast(earliest), ["variant", "fit"])
        .filter(col("other.place") < col("place"))
        .groupBy("line_id", col("other.line_id").alias("other_id"))
        .agg(F.min(make_struct(line=gap, other=col("other.gap"))).alias("gaps"))
    )

    def get_remaining_words(side: str) -> Column:
        return F.filter(_extract_words(side), lambda _, i: i != col("gaps")[side])

    other_lines = candidates.select(
        col("line_id").alias("other_id"), col("line").alias("other")
    )
    return (
        pairs.join(never_broadcast(other_lines), "other_id")
        .join(never_broadcast(candidates), "line_id")
        .filter(get_remaining_words("line") == get_remaining_words("other"))
        .select("place")
    )


def _find_lines_to_remove(
    documents: DataFrame, max_edits: int, min_near_chars: int, min_near_words: int
) -> DataFrame:
    lines = stage(_hash_lines(documents, max_edits, min_near_chars, min_near_words))
    first_occurrences = stage(
        lines.groupBy("digest").agg(
            F.min("place").alias("place"),
            first("segments").alias("segments"),
            first("word_segments").alias("word_segments"),
            count("*").alias("n"),
        )
    )
    duplicate_digests = first_occurrences.filter("n > 1").select(
        "digest", col("place").alias("first")
    )
    duplicates = (
        lines.join(never_broadcast(duplicate_digests), "digest")
        .filter(col("place") != col("first"))
        .select("place", lit(False).alias("near"))
    )
    if max_edits:
        candidates = stage(_find_candidate_lines(documents, first_occurrences))
        near_duplicates = _find_char_near_duplicates(
            candidates.filter("NOT by_words").drop("by_words"), max_edits
        )
        near_duplicates = near_duplicates.unionByName(
            _find_word_near_duplicates(candidates.filter("by_words").drop("by_words"))
        )
        duplicates = duplicates.unionByName(
            near_duplicates.withColumn("near", lit(True))
        )
    near_line_nos = collect_set(when(col("near"), col("place.line_no")))
    return _group_by_document(duplicates, size(near_line_nos).alias("n_near"))


def remove_repeated_lines(
    documents: DataFrame,
    max_edits: int = 1,
    min_near_chars: int = 16,
    min_near_words: int = 8,
) -> DataFrame:
    """Remove lines from each `text` that are within `max_edits` of any earlier line.

    Lines are split on LF and ordered by `doc_id`, then by position. Lines shorter than
    `min_near_chars` must match exactly, since one character can change their meaning. Unless
    `max_edits` is 0, lines with at least `min_near_words` words also match if one word was
    inserted, deleted or replaced. Words are delimited by ASCII whitespace.

    Every row is returned, with `removed_lines` (zero-based line numbers) and `n_near_lines` (how
    many of those were near rather than exact duplicates). Existing columns with these names are
    overwritten, and all others are preserved.

    Blank lines are always kept, null and empty texts are unchanged, and a text with every line
    removed becomes empty. Line length is unlimited; a line of `n` characters has about
    `n ** max_edits` variants. Null ids sort last, and different texts with the same id are ordered
    by hash. Rows with the same id and text are treated as one document and get the same result.
    Empty input produces empty output.
    """
    if not 0 <= max_edits < min_near_chars:
        raise ValueError("max_edits must be at least 0 and less than min_near_chars")
    if min_near_words < 2:
        raise ValueError("min_near_words must be at least 2")
    removals = stage_result(
        documents.sparkSession,
        lambda: _find_lines_to_remove(
            documents, max_edits, min_near_chars, min_near_words
        ),
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(sequence(lit(0), size(lines) - 1), "line_nos")
        return array_join(transform(remaining_line_nos, lambda i: lines[i]), "\n")

    text = col("row.text")
    line_nos = col("line_nos")
    deduplicated_text = when(line_nos.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )
    row = (
        col("row")
        .withField("text", deduplicated_text)
        .withField("removed_lines", sort_array(coalesce(line_nos, array())))
        .withField("n_near_lines", coalesce("n_near", lit(0)))
    )
    joined = to_keyed_rows(documents, document_key()).join(
        never_broadcast(removals), "key", "left"
    )
    return joined.select(inline(array(row)))
