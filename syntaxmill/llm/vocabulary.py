"""Encode texts as blocks of word ids, using a vocabulary of any size that no task loads in full.

Words are hash-partitioned into shards. Each shard assigns ids in descending order of frequency, and
ids are interleaved across shards, so frequent words get small ids without a global sort.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql.functions import col, monotonically_increasing_id

from syntaxmill.llm import arrays, ngram_ranges, word_blocks
from syntaxmill.llm.files import create_file, open_file
from syntaxmill.llm.tables import LARGE_ROW_WRITE_OPTIONS, releasing_shuffles, stage
from syntaxmill.llm.word_blocks import (
    MESSAGE_SCHEMA,
    AggregationTree,
    process_requests,
    plan_aggregation_tree,
)
from syntaxmill.scratch import new_scoped_path, staging_scope

# Reserved ids for padding before the start of a text and for out-of-vocabulary words.
NO_WORD, UNKNOWN, FIRST_ID = 0, 1, 2
# Words are never empty, so the empty string is a safe end-of-text sentinel.
END = ""
# Estimated ratio of distinct words to tokens in a block, used to size the shards.
WORDS_PER_TOKEN = 0.25

TEXTS_SCHEMA = "rows binary, words binary, n_tokens bigint, block_id bigint"
_TOKENIZED_SCHEMA = "rows binary, words binary, n_tokens bigint, vocabulary binary"


class Texts(NamedTuple):
    """A block of documents: non-text columns, and token `codes` that index `ids` and `counts`.

    A text's tokens are its words plus one end token. `ids` is sorted ascending from `NO_WORD`.
    """

    rows: pa.RecordBatch
    starts: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    codes: np.ndarray

    @classmethod
    def stored_in(cls, blocks: pa.Table | pa.RecordBatch, index: int) -> "Texts":
        rows, words = (blocks[name][index].as_py() for name in ("rows", "words"))
        return cls(arrays.unpack_rows(rows), *arrays.unpack(words))

    def coded_grams(self, n: int) -> np.ndarray:
        """Return each token's n - 1 context codes, most recent first, followed by its own code.

        The context of a text's first word is a single end token.
        """
        shifted, context = self.codes, []
        for lag in range(1, n):
            context.append(shifted := np.roll(shifted, 1))
            if lag > 1:
                shifted[self.starts] = NO_WORD
        return np.stack([*context, self.codes])

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams as word ids, and the index of each token's n-gram."""
        ngram_codes, inverse = ngram_ranges.distinct(self.coded_grams(n))
        return self.ids[ngram_codes], inverse


def map_blocks(
    texts: DataFrame, func: Callable[[int, Texts], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to each block's id and texts, and return the resulting rows."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block_id in enumerate(batch["block_id"].to_pylist()):
                yield from func(block_id, Texts.stored_in(batch, i)).to_batches()

    return texts.mapInArrow(map_partition, schema)


def cogroup_with_responses(blocks: DataFrame, replies: DataFrame) -> PandasCogroupedOps:
    """Cogroup each block with the responses to its requests."""
    n_blocks = blocks.count()
    grouped_replies = ngram_ranges.repartition_and_group(replies, n_blocks, "sender")
    return ngram_ranges.repartition_and_group(blocks, n_blocks, "block_id").cogroup(
        grouped_replies
    )


def _split(batches: Iterator[pa.RecordBatch], n_bytes: int) -> Iterator[pa.RecordBatch]:
    """Tokenize into blocks whose `words` index a local vocabulary in `_order_by_frequency` order."""
    for rows in arrays.slice_batches_by_bytes(batches, n_bytes):
        words, codes, lengths = arrays.split_words(pc.ascii_lower(rows["text"]))
        hashes = map(xxhash.xxh3_64_intdigest, map(str.encode, [*words, END]))
        hashes, hash_indices = arrays.factorize(
            np.fromiter(hashes, np.uint64, len(words) + 1)
        )
        tokens = hash_indices.take(np.insert(codes, np.cumsum(lengths), len(words)))
        counts = arrays.narrowed(np.bincount(tokens, minlength=len(hashes)))
        ranks = np.empty(len(counts), np.min_scalar_type(len(counts)))
        ranks[_order_by_frequency(counts)] = np.arange(len(counts))
        starts = arrays.lengths_to_offsets(lengths + 1)[:-1]
        yield pa.record_batch(
            {
                "rows": [arrays.pack_rows(rows.drop_columns("text"))],
                "words": [arrays.pack(starts, counts, ranks.take(tokens))],
                "n_tokens": [len(tokens)],
                "vocabulary": [arrays.pack(hashes, counts)],
            }
        )


def _order_by_frequency(counts: np.ndarray) -> np.ndarray:
    """Return indices sorted by descending count, so most tokens get small, compressible ids."""
    return np.argsort(counts, stable=True)[::-1]


def _build_id_requests(
    batches: Iterator[pa.RecordBatch], routes: AggregationTree
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, packed in zip(batch["block_id"].to_pylist(), batch["vocabulary"]):
            yield from routes.parcels(
                block_id, 0, *arrays.unpack(packed.as_py())
            ).to_batches()


def _with_ids(block: pa.Table, replies: pa.Table) -> pa.Table:
    starts, local_counts, ranks = arrays.unpack(block["words"][0].as_py())
    ids, counts = ngram_ranges.answers(replies.rename_columns({"receiver": "shard"}))
    ids, codes = arrays.factorize(np.insert(ids, 0, NO_WORD))
    counts_by_code = np.zeros(len(ids), counts.dtype)
    counts_by_code[codes[1:]] = counts
    words = arrays.pack(
        starts,
        ids,
        counts_by_code,
        arrays.narrowed(codes[1:])[_order_by_frequency(local_counts)].take(ranks),
    )
    return block.set_column(
        block.column_names.index("words"), "words", pa.array([words])
    )


class Vocabulary(NamedTuple):
    """A sharded table of each word's `hash`, `id` and `count`. Empty if `routes` is None."""

    uri: str
    routes: AggregationTree | None = None

    def _file(self, shard: int) -> str:
        return f"{self.uri}/shard={shard}/part.parquet"

    def store(
        self, shard: int, hashes: np.ndarray, counts: np.ndarray
    ) -> list[np.ndarray]:
        counts = counts.astype(np.int64)
        ids = np.empty(len(hashes), np.int64)
        interleaved_ids = (
            FIRST_ID + shard + self.routes.n_shards * np.arange(len(hashes))
        )
        ids[_order_by_frequency(counts)] = interleaved_ids
        with create_file(self._file(shard)) as stream:
            table = pa.table(
                {"hash": hashes.view(np.int64), "id": ids, "count": counts}
            )
            pq.write_table(table, stream, compression="zstd", use_dictionary=["count"])
        return [arrays.narrowed(ids), arrays.narrowed(counts)]

    def look_up(
        self, shard: int, hashes: np.ndarray, _: np.ndarray
    ) -> list[np.ndarray]:
        ids = counts = np.zeros(len(hashes), np.int64)
        if self.routes:
            with open_file(self._file(shard)) as source:
                table = pq.ParquetFile(source).read(use_threads=False)
            stored_hashes, *values = (column.to_numpy() for column in table.columns)
            unigrams = hashes[np.newaxis], stored_hashes.view(np.uint64)[np.newaxis]
            ids, counts = ngram_ranges.look_up_values(*unigrams, *values)
        return [arrays.narrowed(np.maximum(ids, UNKNOWN)), arrays.narrowed(counts)]


def _encode(
    documents: DataFrame, vocabulary: Vocabulary, learn: bool
) -> tuple[Vocabulary, DataFrame]:
    spark = documents.sparkSession
    path = new_scoped_path(spark, "texts")
    with staging_scope(spark), releasing_shuffles(spark):
        rows = documents.select(col("doc_id").cast("bigint"), "text")
        tokenize = partial(_split, n_bytes=word_blocks.BLOCK_BYTES)
        blocks = rows.mapInArrow(tokenize, _TOKENIZED_SCHEMA)
        blocks = stage(
            blocks.withColumn("block_id", monotonically_increasing_id()),
            LARGE_ROW_WRITE_OPTIONS,
        )

        routes = vocabulary.routes or plan_aggregation_tree(blocks, WORDS_PER_TOKEN)
        vocabulary = vocabulary._replace(routes=routes) if learn else vocabulary
        handler = partial(Vocabulary.store if learn else Vocabulary.look_up, vocabulary)
        local_vocabularies = blocks.select("block_id", "vocabulary")
        requests = local_vocabularies.mapInArrow(
            partial(_build_id_requests, routes=routes), MESSAGE_SCHEMA
        )
        cogrouped = cogroup_with_responses(
            blocks.drop("vocabulary"), process_requests(requests, routes, handler)
        )
        texts = cogrouped.applyInArrow(_with_ids, TEXTS_SCHEMA)
        texts.write.options(**LARGE_ROW_WRITE_OPTIONS).parquet(path)
    return vocabulary, spark.read.schema(texts.schema).parquet(path)


def build_vocabulary(documents: DataFrame, uri: str) -> tuple[Vocabulary, DataFrame]:
    """Write the corpus vocabulary to `uri`, and stage the encoded documents as `encode` does."""
    return _encode(documents, Vocabulary(uri), learn=True)


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Stage documents as `TEXTS_SCHEMA` rows keyed by `block_id`. Null text is treated as empty."""
    return _encode(documents, vocabulary, learn=False)[1]
