"""Quality rules: fixed base rules, then robust outliers within each language and source.

Everything here is built from SQL functions. Texts are read once and never shuffled for scoring.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    rint,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from syntaxmill.functions.binding import let, evaluate_once, make_struct
from syntaxmill.llm import robust
from syntaxmill.llm.tables import (
    NARROW_ROW_BYTES,
    broadcast_if_small,
    document_key,
    stage,
    stage_result,
    exclude_documents,
)

WHITESPACE_CHARS = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
STEPS_PER_SPREAD = 64
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_plain_letters",
)

# Each transformed statistic, and the least standard deviation that it is credited with. Shares get
# the arcsine of their root, which evens out their variance.
FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "ln(1 + n_distinct_words) / ln(1 + n_words)": 0.035,
    "asin(sqrt(n_plain_letters / word_chars))": 0.04,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_dup_lines / n_lines))": 0.16,
    "asin(sqrt(n_repeat_words / n_words))": 0.16,
}
# What a document can be judged against, from the narrowest on.
GROUPING_LEVELS = ["source", "language", "corpus"]


@dataclass(frozen=True)
class QualityRules:
    """The thresholds of both steps.

    `support` is the share of a group from which its estimate is made, and `false_alarm_rate` the
    share of normally distributed documents that would be rejected. A group with fewer than
    `min_group_size` documents past the base rules is too small to estimate. It is judged against
    all such documents of its language or, if these are too few as well, of the corpus.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    support: float = 0.75
    false_alarm_rate: float = 1e-6
    min_group_size: int = 2 * len(FEATURES)

    @property
    def max_distance(self) -> float:
        return math.sqrt(
            robust.chi_square_quantile(1 - self.false_alarm_rate, len(FEATURES))
        )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs more than once."""
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)

    def window(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(this: Column, i: Column) -> Column:
            return this["text"].isin(
                get(ordered, i - 1)["text"], get(ordered, i + 1)["text"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def cover(so_far: Column, start: Column) -> Column:
        fresh = least(start - so_far["last"], lit(REPEAT_WINDOW))
        return make_struct(n=so_far["n"] + fresh, last=start)

    windows = transform(
        starts, lambda i: make_struct(text=concat_ws(" ", window(i)), start=i)
    )
    nothing = make_struct(n=lit(0), last=lit(-REPEAT_WINDOW))
    covered = aggregate(let(sort_array(windows), repeated_starts), nothing, cover)["n"]
    # Distinct hashes prove that no window repeats, which spares most texts the sort.
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(
            let(transform(starts, lambda i: xxhash64(window(i))), _count_duplicates)
            == 0,
            0,
        )
        .otherwise(covered)
    )


def compute_statistics(documents: DataFrame, **carried: Column) -> DataFrame:
    """The `carried` columns and the `STATISTICS` of every whole text; zeros for a null one.

    Lines count only if they have a word. Plain letters are those that are not upper case.
    """
    text = col("text")
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    words = array_remove(split(text, f"[{WHITESPACE_CHARS}]"), "")
    parts = documents.select(
        make_struct(**carried).alias("carried"), coalesce(text, lit("")).alias("text")
    ).select(
        "carried",
        "text",
        evaluate_once(make_struct(words=words, lines=lines)).alias("parts"),
    )
    words = col("parts.words")
    lines = col("parts.lines")
    values = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")),
        "n_dup_lines": _count_duplicates(lines),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_plain_letters": length(regexp_replace(text, r"[^\p{Ll}\p{Lo}\p{M}]+", "")),
    }
    return parts.select(
        "carried.*", *(values[name].cast("long").alias(name) for name in STATISTICS)
    )


def _group_key() -> Column:
    return struct("lang", "source")


def _group_document_key() -> Column:
    return document_key(to_json(_group_key()))


def _enclosing_groups() -> Column:
    """The groups that a row of a `group` lies in: that one, its language and the corpus."""
    lang = col("group.lang")
    source = col("group.source")
    every = lit(None)
    scopes = enumerate([(lang, source), (lang, every), (every, every)])
    return array(
        *(make_struct(level=lit(level), lang=a, source=b) for level, (a, b) in scopes)
    )


def _with_group_distance(points: DataFrame, rules: QualityRules) -> DataFrame:
    """Add each point's `distance` within the narrowest of its circles that is large enough."""
    p = len(FEATURES)
    passed = points.filter("NOT base_failed")
    row_bytes = NARROW_ROW_BYTES + 2 * octet_length(col("group").cast("string"))
    circles = (
        passed.groupBy("group")
        .count()
        .withColumn("circle", explode(_enclosing_groups()))
    )
    sizes = circles.groupBy("circle").agg(F.sum("count").alias("n"))
    chosen = stage(
        circles.join(sizes.filter(col("n") >= rules.min_group_size), "circle")
        .groupBy("group")
        .agg(F.min("circle").alias("circle"))
    )
    needed = broadcast_if_small(chosen.select(col("circle").alias("group")), row_bytes)
    members = passed.select(explode(_enclosing_groups()).alias("group"), "x")
    members = stage(members.join(needed, "group", "left_semi"))
    estimates = robust.estimate_robust_covariance(
        members, p, rules.support, rules.min_group_size
    )
    placed = points.join(broadcast_if_small(chosen, row_bytes), "group", "left")
    return robust.with_distance(placed.withColumn("group", col("circle")), estimates, p)


def _compute_verdicts(documents: DataFrame, rules: QualityRules) -> DataFrame:
    n_words = col("n_words")
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    failed = (n_words < max(rules.min_words, 1)) | repetitive
    coordinates = (
        rint(expr(feature) / spread * STEPS_PER_SPREAD) / STEPS_PER_SPREAD
        for feature, spread in FEATURES.items()
    )
    points = stage(
        compute_statistics(
            documents, key=_group_document_key(), group=_group_key()
        ).withColumns({"base_failed": failed, "x": when(~failed, array(*coordinates))})
    )
    passed = ~col("base_failed")
    kept = passed & coalesce(col("distance") <= rules.max_distance, lit(True))
    judged_by = when(
        col("distance").isNotNull(), lit(GROUPING_LEVELS)[col("circle.level")]
    )
    return _with_group_distance(points, rules).select(
        "key",
        *STATISTICS,
        "base_failed",
        "distance",
        kept.alias("kept"),
        judged_by.alias("judged_by"),
    )


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """One row per row: `doc_id`, `STATISTICS`, `base_failed`, `distance`, `kept` and `judged_by`.

    A document is kept if it passes the base rules and its robust Mahalanobis distance, among the
    documents of its `lang` and `source` that pass them too, is within the limit. Where those are
    too few, its language or else the corpus takes their place. Only if the whole corpus is too
    small to estimate is there no distance, and the base rules alone decide. `judged_by` says which
    of the `CIRCLES` gave the distance.

    Null and empty texts have no words and fail the base rules; long ones are measured whole. A
    null language or source is a value of its own, and a null id is passed on. Repeated rows each
    count and get the same verdict; documents tied at the edge of the trusted share enter it in
    equal parts. Other columns are ignored, and no rows give no rows.
    """
    verdicts = stage_result(
        documents.sparkSession, lambda: _compute_verdicts(documents, rules)
    )
    return verdicts.select("key.doc_id", *verdicts.columns[1:])


def drop_rejected(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The documents that `assess` keeps, with all their columns."""
    rejected = stage_result(
        documents.sparkSession,
        lambda: _compute_verdicts(documents, rules).filter("NOT kept").select("key"),
    )
    return exclude_documents(documents, _group_document_key(), rejected)
