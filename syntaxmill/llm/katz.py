"""A Katz backoff language model with Good-Turing discounts, stored in partitioned tables.

    P(w | h) = d(c) * c / total(h)            if `h w` was seen c > 0 times
             = backoff(h) * P(w | shorter h)  otherwise

`backoff(h)` redistributes exactly the mass freed by discounting to the words not seen after `h`, so
each context's probabilities sum to 1. `total(h)` is the count of `h`; if discounting frees no mass,
one `reserved` count is added and redistributed instead. Mass freed from unigrams is split evenly
among out-of-vocabulary words, whose number is estimated from the rarest training words.

A text is tokenized into its words plus an end token, which is also the context of its first word.
N-grams are never pruned. A model folder contains the Parquet tables `words` and `summary`, plus
`counts` and `contexts`, which are partitioned by order and shard. N-grams are sorted by context, so
each shard aggregates its contexts locally and only its first and last contexts are merged with
adjacent shards. Each task reads one shard.
"""

import math
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from syntaxmill.filesystem import qualified_uri
from syntaxmill.llm import arrays, vocabulary
from syntaxmill.llm import ngram_ranges as ranges
from syntaxmill.llm.files import create_output_folder
from syntaxmill.llm.ngram_ranges import MESSAGE_SCHEMA, ShardMessages
from syntaxmill.llm.tables import (
    LARGE_ROW_WRITE_OPTIONS,
    releasing_shuffles,
    stage,
    stage_result,
)
from syntaxmill.llm.vocabulary import NO_WORD, Texts, Vocabulary, map_blocks
from syntaxmill.llm.word_blocks import AggregationTree
from syntaxmill.scratch import staging_scope

# Counts above this threshold are not discounted.
MAX_DISCOUNTED = 5
# Additive smoothing constant for the unigram baseline.
PSEUDO_COUNT = 0.1
# Shard boundaries come from a sample of n-grams, which affects partitioning but never the counts.
# `MAX_SHARDS` caps the sample size and the metadata sent to each task; beyond it, shards grow.
TOKENS_PER_SHARD = 2_000_000
SAMPLES_PER_SHARD = 16
MAX_SHARDS = 2**19

SUMMARY_SCHEMA = (
    "order int, routes array<int>, splitters array<array<bigint>>, n_tokens bigint, "
    "vocabulary_size bigint, n_unseen_words bigint, discounts array<array<double>>, "
    "freed_for_unknown double"
)
SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double"
)
_HISTOGRAM_SCHEMA = "c bigint, n_grams bigint, n_tokens bigint"
_BOUNDARY_SCHEMA = (
    "shard bigint, context array<bigint>, count bigint, freed double, taken double"
)


@dataclass(frozen=True)
class KatzModel:
    """The location of a model's tables, and its global parameters.

    `splitters[n - 1]` holds the first n-gram of every shard except the first; a model with no
    tokens has no splitters. `discounts[n - 1][c]` is the discount factor for count c, and the last
    entry applies to all larger counts.
    """

    uri: str
    order: int
    routes: AggregationTree | None = None
    splitters: tuple[np.ndarray, ...] = ()
    n_tokens: int = 0
    vocabulary_size: int = 0
    n_unseen_words: int = 1
    discounts: tuple = ((1.0,),)
    freed_for_unknown: float = 0.0

    @property
    def words(self) -> Vocabulary:
        return Vocabulary(f"{self.uri}/words", self.routes)

    @property
    def unigram_total(self) -> int:
        return self.n_tokens + (self.freed_for_unknown == 0)

    def n_shards(self, n: int) -> int:
        return self.splitters[n - 1].shape[1] + 1

    def discounted(self, n: int, counts: np.ndarray) -> np.ndarray:
        return (
            np.take(self.discounts[n - 1], counts.astype(np.intp), mode="clip") * counts
        )

    def file(self, table: str, n: int, shard: int, name: str = "part") -> str:
        return f"{self.uri}/{table}/order={n}/shard={shard}/{name}.parquet"

    def counts(self, n: int, shard: int) -> list[np.ndarray]:
        """Read a shard's n-grams and their counts."""
        return ranges.read_part(self.file("counts", n, shard), n, "count")

    def of_contexts(
        self, shard: int, ngrams: np.ndarray, *columns: str
    ) -> list[np.ndarray]:
        """Look up `columns` in a shard's `contexts` table for each of the sorted `ngrams`."""
        n = len(ngrams)
        starts = arrays.run_starts(*ngrams[:-1])
        files = (self.file("contexts", n, shard, name) for name in ("part", "border"))
        parts = (ranges.read_part(file, n - 1, *columns) for file in files)
        interior, boundary = (
            ranges.look_up_values(ngrams[:-1, starts], *part) for part in parts
        )
        run_lengths = np.diff(starts, append=ngrams.shape[1])
        return [(a + b).repeat(run_lengths) for a, b in zip(interior, boundary)]


def good_turing_discounts(n_with_count: dict[int, int]) -> list[float]:
    """Return Katz discount factors for counts 0 to `MAX_DISCOUNTED + 1`, using 1 where invalid."""
    mass = [c * n_with_count.get(c, 0) for c in range(MAX_DISCOUNTED + 2)]
    factors = [1.0] * len(mass)
    if mass[1] > mass[-1]:
        cutoff_ratio = mass[-1] / mass[1]
        for c in range(1, MAX_DISCOUNTED + 1):
            factor = (
                (mass[c + 1] / mass[c] - cutoff_ratio) / (1 - cutoff_ratio)
                if mass[c]
                else 1.0
            )
            factors[c] = factor if 0 < factor < 1 else 1.0
    return factors


def estimate_unseen_words(n_with_count: dict[int, int]) -> int:
    """Return the bias-corrected Chao estimate of the number of unseen words, plus one."""
    singletons = n_with_count.get(1, 0)
    doubletons = n_with_count.get(2, 0)
    return 1 + singletons * (singletons - 1) // (2 * doubletons + 2)


def _lower_order_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop each n-gram's earliest word, and return the distinct results and inverse indices."""
    return ranges.distinct(np.delete(ngrams, -2, axis=0))


def _compute_range_bounds(
    texts: DataFrame, n_tokens: int, order: int
) -> tuple[np.ndarray, ...]:
    """Return range partition bounds for each order that split the tokens roughly evenly."""
    n_shards = min(math.ceil(n_tokens / TOKENS_PER_SHARD), MAX_SHARDS)
    stride = math.ceil(n_tokens / (SAMPLES_PER_SHARD * n_shards))

    def sample_ngrams(block_id: int, block: Texts) -> pa.Table:
        offset = np.random.default_rng(block_id).integers(stride)
        ids = block.ids[block.coded_grams(order)[:, offset::stride]]
        return pa.table(
            {"ids": arrays.to_list_array(ids.T.ravel().astype(np.int64), [ids.size])}
        )

    sampled = pc.list_flatten(
        map_blocks(texts, sample_ngrams, "ids array<bigint>").toArrow()["ids"]
    )
    ngrams = arrays.narrowed(sampled.to_numpy()).reshape(-1, order).T
    splitters = []
    for n in range(1, order + 1):
        unique_ngrams, inverse = ranges.distinct(ngrams[[*range(n - 1), -1]])
        splitters.append(
            unique_ngrams[:, np.unique(np.sort(inverse)[::SAMPLES_PER_SHARD])[1:]]
        )
    return tuple(splitters)


def _store_counts(received: pa.Table, model: KatzModel) -> pa.Table:
    """Write one shard's counts and return their histogram (`_HISTOGRAM_SCHEMA`).

    The next shard's first n-gram is appended with a count of 0, so that this shard contains every
    observed context it can be queried for.
    """
    messages = ShardMessages(received)
    n, shard, (counts,) = messages.order, messages.shard, messages.sums
    upper_bound = model.splitters[n - 1][:, shard : shard + 1]
    ngrams = np.hstack([messages.grams, upper_bound])
    padded = np.pad(counts, (0, upper_bound.shape[1]))
    ranges.write_part(model.file("counts", n, shard), ngrams, count=padded)

    counts = counts[messages.grams[n - 2] != NO_WORD]
    bins = np.minimum(counts, MAX_DISCOUNTED + 2)
    n_grams = np.bincount(bins)
    n_tokens = np.bincount(bins, counts).astype(np.int64)
    return pa.table(
        {"c": np.arange(len(n_grams)), "n_grams": n_grams, "n_tokens": n_tokens}
    )


def _count_ngrams(texts: DataFrame, model: KatzModel, n: int) -> DataFrame:
    """Return partial counts for order `n` as shard messages.

    The highest order is counted from the texts, and each lower order from the order above it.
    Lower-order messages are staged because they are reused as lookup requests for the counts that
    the higher order backs off to.
    """

    def count_from_texts(block_id: int, block: Texts) -> pa.Table:
        ngrams, inverse = block.grams(n)
        return ranges.parcels(
            block_id, model.splitters[n - 1], ngrams, np.bincount(inverse)
        )

    def count_from_higher_order(shard: int) -> pa.Table:
        higher_ngrams, counts = model.counts(n + 1, shard)
        ngrams, inverse = _lower_order_ngrams(higher_ngrams)
        return ranges.parcels(
            shard, model.splitters[n - 1], ngrams, np.bincount(inverse, counts)
        )

    if n == model.order:
        return map_blocks(texts, count_from_texts, MESSAGE_SCHEMA)
    messages = ranges.map_shards(
        texts.sparkSession,
        model.n_shards(n + 1),
        count_from_higher_order,
        MESSAGE_SCHEMA,
    )
    return stage(messages, LARGE_ROW_WRITE_OPTIONS)


def _count(messages: DataFrame, model: KatzModel, n: int) -> list[Row]:
    """Write the counts for order `n` and return their histogram (`_HISTOGRAM_SCHEMA`)."""
    shards = ranges.repartition_and_group(messages, model.n_shards(n), "shard")
    histograms = shards.applyInArrow(
        lambda received: _store_counts(received, model), _HISTOGRAM_SCHEMA
    )
    sums = (F.sum(name).alias(name) for name in ("n_grams", "n_tokens"))
    return sorted(histograms.groupBy("c").agg(*sums).collect())


def _with_discounts(model: KatzModel, histograms: list[list[Row]]) -> KatzModel:
    """Return the model with discounts and vocabulary statistics from its count histograms."""
    n_with_count = [{row.c: row.n_grams for row in rows} for rows in histograms]
    discounts = tuple(map(good_turing_discounts, n_with_count))
    discounted_bins = (row for row in histograms[0] if row.c <= MAX_DISCOUNTED)
    return replace(
        model,
        vocabulary_size=sum(n_with_count[0].values()),
        n_unseen_words=estimate_unseen_words(n_with_count[0]),
        discounts=discounts,
        freed_for_unknown=math.fsum(
            row.n_tokens * (1 - discounts[0][row.c]) for row in discounted_bins
        ),
    )


def _store_contexts(uri: str, contexts: np.ndarray, *sums: np.ndarray) -> None:
    count, freed_count, lower_mass = sums
    reserved = freed_count == 0
    total = count + reserved
    log_backoff = np.log10((freed_count + reserved) / total / (1 - lower_mass))
    ranges.write_part(
        uri, contexts, total=total, reserved=reserved, log_backoff=log_backoff
    )


def _look_up_counts_and_totals(received: pa.Table, model: KatzModel) -> pa.Table:
    requests = ShardMessages(received)
    (counts,) = ranges.look_up_values(
        requests.grams, *model.counts(requests.order, requests.shard)
    )
    if requests.order > 1:
        (totals,) = model.of_contexts(requests.shard, requests.grams, "total")
    else:
        totals = np.full(len(counts), model.unigram_total)
    return requests.replies(arrays.narrowed(counts), arrays.narrowed(totals))


def _write_interior_weights(replies: pa.Table, model: KatzModel, n: int) -> pa.Table:
    """Write the weights of a shard's interior contexts and return its boundary contexts' sums.

    These partial sums (`_BOUNDARY_SCHEMA`) are the count, the count freed by discounting, and the
    lower-order probability mass of the words seen after the context.
    """
    shard, (lower_counts, totals) = replies["sender"][0].as_py(), ranges.answers(
        replies
    )
    ngrams, counts = model.counts(n, shard)
    lower_mass = (model.discounted(n - 1, lower_counts) / totals)[
        _lower_order_ngrams(ngrams)[1]
    ] * (counts > 0)
    starts = arrays.run_starts(*ngrams[:-1])
    terms = counts, counts - model.discounted(n, counts), lower_mass
    contexts = ngrams[:-1, starts]
    sums = [np.add.reduceat(term, starts) for term in terms]
    _store_contexts(
        model.file("contexts", n, shard), contexts[:, 1:-1], *(x[1:-1] for x in sums)
    )
    boundaries = sorted({0, len(starts) - 1})
    columns = (
        [shard] * len(boundaries),
        contexts[:, boundaries].T.tolist(),
        *(x[boundaries] for x in sums),
    )
    return pa.table(dict(zip(("shard", "context", "count", "freed", "taken"), columns)))


def _write_boundary_weights(merged: pa.Table, model: KatzModel, n: int) -> pa.Table:
    shards, contexts, *sums = map(
        np.array, zip(*sorted(zip(*merged.to_pydict().values())))
    )
    _store_contexts(model.file("contexts", n, shards[0], "border"), contexts.T, *sums)
    return merged


def _write_backoff_weights(requests: DataFrame, model: KatzModel, n: int) -> None:
    """Write the `contexts` table for order `n`. Lower-order contexts must already be written."""

    def apply_by_key(
        func, df: DataFrame, n_groups: int, key: str, schema: str
    ) -> DataFrame:
        return ranges.repartition_and_group(df, n_groups, key).applyInArrow(
            lambda x: func(x, model), schema
        )

    n_shards = model.n_shards(n)
    context_window = Window.partitionBy("context")
    replies = apply_by_key(
        _look_up_counts_and_totals,
        requests,
        model.n_shards(n - 1),
        "shard",
        MESSAGE_SCHEMA,
    )
    boundaries = apply_by_key(
        partial(_write_interior_weights, n=n),
        replies,
        n_shards,
        "sender",
        _BOUNDARY_SCHEMA,
    )
    merged = boundaries.withColumns(
        {x: F.sum(x).over(context_window) for x in boundaries.columns[2:]}
    )
    written = apply_by_key(
        partial(_write_boundary_weights, n=n),
        merged,
        math.isqrt(n_shards),
        "shard",
        _BOUNDARY_SCHEMA,
    )
    written.write.format("noop").mode("append").save()


def _estimate_model(texts: DataFrame, model: KatzModel) -> KatzModel:
    """Count n-grams from the highest order down, then compute weights from the lowest order up."""
    model = replace(
        model, splitters=_compute_range_bounds(texts, model.n_tokens, model.order)
    )
    messages_by_order, histograms = {}, []
    for n in range(model.order, 0, -1):
        messages_by_order[n] = _count_ngrams(texts, model, n)
        histograms.insert(0, _count(messages_by_order[n], model, n))
    model = _with_discounts(model, histograms)
    for n in range(2, model.order + 1):
        _write_backoff_weights(messages_by_order[n - 1], model, n)
    return model


def fit(documents: DataFrame, folder: str, order: int = 2) -> KatzModel:
    """Train a model on all n-grams in `documents` and write it to a new or empty folder.

    Null text is treated as empty, giving a single end token, and long text is not truncated.
    Duplicate rows are each counted; ids and other columns are ignored. Words with equal counts
    differ only in their ids. Empty input produces a model that treats every token as the same
    unknown word.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = documents.sparkSession
    model = KatzModel(create_output_folder(spark, folder), order)
    with releasing_shuffles(spark), staging_scope(spark):
        vocab, texts = vocabulary.build_vocabulary(documents, model.words.uri)
        if n_tokens := texts.agg(F.sum("n_tokens")).first()[0]:
            model = _estimate_model(
                texts, replace(model, routes=vocab.routes, n_tokens=n_tokens)
            )
    summary = {name: value for name, value in vars(model).items() if name != "uri"}
    summary["splitters"] = [ngrams.ravel().tolist() for ngrams in model.splitters]
    summary_df = spark.createDataFrame(pa.Table.from_pylist([summary]), SUMMARY_SCHEMA)
    summary_df.write.parquet(f"{folder}/summary")
    return model


def load_model(spark: SparkSession, folder: str) -> KatzModel:
    """Load a model written by `fit`."""
    summary = spark.read.schema(SUMMARY_SCHEMA).parquet(f"{folder}/summary").first()
    ids = (arrays.narrowed(np.array(flat, np.int64)) for flat in summary.splitters)
    splitters = tuple(flat.reshape(n, -1) for n, flat in enumerate(ids, 1))
    partitioning = {
        "routes": summary.routes and AggregationTree(*summary.routes),
        "splitters": splitters,
    }
    return KatzModel(qualified_uri(spark, folder), **summary.asDict() | partitioning)


def _answer_shard_lookups(received: pa.Table, model: KatzModel) -> pa.Table:
    """Return each n-gram's count, its context's `reserved` flag, and its log backoff if unseen."""
    requests = ShardMessages(received)
    (counts,) = ranges.look_up_values(
        requests.grams, *model.counts(requests.order, requests.shard)
    )
    reserved, log_backoff = model.of_contexts(
        requests.shard, requests.grams, "reserved", "log_backoff"
    )
    return requests.replies(
        arrays.narrowed(counts), reserved, log_backoff * (counts == 0)
    )


def _look_up_ngrams(texts: DataFrame, model: KatzModel, n: int) -> DataFrame:
    def build_requests(block_id: int, block: Texts) -> pa.Table:
        return ranges.parcels(block_id, model.splitters[n - 1], block.grams(n)[0])

    requests = ranges.repartition_and_group(
        map_blocks(texts, build_requests, MESSAGE_SCHEMA), model.n_shards(n), "shard"
    )
    return stage(
        requests.applyInArrow(
            lambda received: _answer_shard_lookups(received, model), MESSAGE_SCHEMA
        ),
        LARGE_ROW_WRITE_OPTIONS,
    )


def _score_block(stored: pa.Table, replies: pa.Table, model: KatzModel) -> pa.Table:
    block = Texts.stored_in(stored, 0)
    word_counts = block.counts[block.codes]

    def score_tokens(n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the count of the n-gram ending at each token and the token's log10 probability."""
        if n <= 1:
            mass = model.discounted(1, block.counts)
            mass[block.counts == 0] = (
                model.freed_for_unknown or 1
            ) / model.n_unseen_words
            return word_counts, np.log10(mass / model.unigram_total)[block.codes]
        (lower_counts, log_probability), (ngrams, inverse) = score_tokens(
            n - 1
        ), block.grams(n)
        lookup_results = ranges.answers(replies.filter(pc.equal(replies["order"], n)))
        counts, reserved, log_backoff = (
            (x * (ngrams[-2] != NO_WORD))[inverse] for x in lookup_results
        )
        seen = np.flatnonzero(counts)
        totals = lower_counts[seen - 1] + reserved[seen].astype(float)
        log_probability += log_backoff
        log_probability[seen] = np.log10(model.discounted(n, counts[seen]) / totals)
        return counts, log_probability

    smoothed_total = model.n_tokens + PSEUDO_COUNT * (model.vocabulary_size + 1)
    sum_per_text = partial(np.add.reduceat, indices=block.starts)
    scores = arrays.append_columns(
        block.rows,
        n_tokens=np.diff(block.starts, append=len(block.codes)),
        n_known=sum_per_text(word_counts > 0, dtype=np.int64),
        unigram_score=sum_per_text(
            np.log10((word_counts + PSEUDO_COUNT) / smoothed_total)
        ),
        score=sum_per_text(score_tokens(len(model.splitters))[1]),
    )
    return pa.table(scores)


def score(documents: DataFrame, model: KatzModel) -> DataFrame:
    """Score documents, returning one `SCORES_SCHEMA` row per input row.

    `score` is the model's log10 probability of the full text, and `n_known` counts the tokens seen
    in training. `unigram_score` is the log10 probability under a smoothed unigram baseline, which
    helps distinguish unusual word order from rare words.

    Null or empty text is scored as a single end token, and long text is not truncated. Null ids
    are passed through. Duplicate rows are each scored, and texts with tied scores are all returned.
    Other columns are ignored, and empty input produces empty output.
    """
    spark = documents.sparkSession

    def compute_scores() -> DataFrame:
        texts = vocabulary.encode(documents, model.words)
        replies_by_order = [
            _look_up_ngrams(texts, model, n) for n in range(len(model.splitters), 1, -1)
        ]
        replies = reduce(
            DataFrame.union,
            replies_by_order or [spark.createDataFrame([], MESSAGE_SCHEMA)],
        )
        cogrouped = vocabulary.cogroup_with_responses(texts, replies)
        return cogrouped.applyInArrow(
            lambda block, block_replies: _score_block(block, block_replies, model),
            SCORES_SCHEMA,
        )

    return stage_result(spark, compute_scores)
