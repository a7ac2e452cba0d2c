"""Store token ids in raw binary shards, with constant-time lookup by document id.

shards/000000.ids   raw little-endian token ids, sorted by ascending doc_id across all files
index/000000.mph    a `perfect_hash` map from doc_id to `INDEX_ENTRY_DTYPE`, one per hash bucket
keys/               a Parquet table of the stored doc_ids, which the index cannot enumerate
layout/             the token id width and the number of index files; written last
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, crc32, expr

from syntaxmill.filesystem import qualified_uri
from syntaxmill.llm import arrays, perfect_hash
from syntaxmill.llm.encoding import Encoder, ids_column, broadcast_encoder
from syntaxmill.llm.files import create_output_folder, create_file, open_file
from syntaxmill.llm.tables import broadcast_if_small, releasing_shuffles, stage
from syntaxmill.scratch import staging_scope
from syntaxmill.session import get_parallelism

KEYS_PER_INDEX_FILE = 1_000_000
IDS_PER_BATCH = 2**21
# `offset` is a document's token offset within its shard, and `start` is its global token offset.
INDEX_ENTRY_DTYPE = np.dtype(
    [("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<i4"), ("start", "<i8")]
)
KEYS_SCHEMA = "doc_id bigint, shard int, offset bigint, n_tokens int"
FETCHED_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
LAYOUT_SCHEMA = "id_bytes int, n_index_files int"


@dataclass(frozen=True)
class TokenStore:
    """Reader for a store created by `write_store`. Does not require a Spark session."""

    folder: str
    uri: str
    id_bytes: int
    n_index_files: int

    def shard_uri(self, shard: int) -> str:
        return f"{self.uri}/shards/{shard:06d}.ids"

    def index_uri(self, index_file: int) -> str:
        return f"{self.uri}/index/{index_file:06d}.mph"

    def find(self, index_file: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys in one index file and return the matching keys and their entries."""
        with open_file(self.index_uri(index_file)) as file:
            return perfect_hash.PerfectHashFile(file, INDEX_ENTRY_DTYPE).find(keys)

    def read(self, shard: int, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read and concatenate ranges of token ids from a shard, coalescing adjacent reads."""
        output_offsets = arrays.lengths_to_offsets(lengths)
        run_bounds = [*arrays.run_starts(offsets - output_offsets[:-1]), len(offsets)]
        with open_file(self.shard_uri(shard)) as file:
            data = b"".join(
                file.read_at(
                    (output_offsets[hi] - output_offsets[lo]) * self.id_bytes,
                    offsets[lo] * self.id_bytes,
                )
                for lo, hi in pairwise(run_bounds)
            )
        return np.frombuffer(data, f"<u{self.id_bytes}", output_offsets[-1])

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids using a few small reads, or None if it is not stored."""
        index_file = zlib.crc32(str(doc_id).encode()) % self.n_index_files
        _, entries = self.find(index_file, np.int64([doc_id]))
        if not len(entries):
            return None
        return self.read(entries["shard"][0], entries["offset"], entries["n_tokens"])


def _with_index_file(df: DataFrame, store: TokenStore) -> DataFrame:
    key_hash = crc32(col("doc_id").cast("string"))
    return df.withColumn("index_file", key_hash % store.n_index_files)


def _places(spark: SparkSession, store: TokenStore) -> DataFrame:
    return spark.read.schema(KEYS_SCHEMA).parquet(f"{store.folder}/keys")


def _deduplicate_by_id(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last_id = None
    for batch in filter(len, batches):
        doc_ids = batch["doc_id"].to_numpy()
        first_indices = arrays.run_starts(doc_ids)[int(doc_ids[0] == last_id) :]
        last_id = doc_ids[-1]
        yield batch if len(first_indices) == len(batch) else batch.take(first_indices)


def _write_shard(
    batches: Iterator[pa.RecordBatch], store: TokenStore, encoder: Broadcast
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    deduplicated = _deduplicate_by_id(chain([first_batch], batches))
    with create_file(store.shard_uri(shard)) as stream:
        for rows, token_ids, offsets in encoder.value.encode_batches(deduplicated):
            stream.write(token_ids.astype(f"<u{store.id_bytes}"))
            yield arrays.append_columns(
                rows.select(["doc_id"]),
                shard=np.full(len(rows), shard, np.int32),
                offset=tokens_written + offsets[:-1],
                n_tokens=np.diff(offsets).astype(np.int32),
            )
            tokens_written += len(token_ids)


def _write_index(spark: SparkSession, store: TokenStore) -> None:
    def write_index_file(file_id_table: pa.Table, locations: pa.Table) -> pa.Table:
        entries = np.empty(len(locations), INDEX_ENTRY_DTYPE)
        for name in INDEX_ENTRY_DTYPE.names:
            entries[name] = locations[name].to_numpy()
        with create_file(store.index_uri(file_id_table["id"][0].as_py())) as stream:
            stream.write(perfect_hash.build(locations["doc_id"].to_numpy(), entries))
        return file_id_table

    locations = _places(spark, store)
    shard_sizes = locations.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_offset = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shards = broadcast_if_small(
        stage(shard_sizes.select("shard", shard_offset.alias("before")))
    )
    locations = locations.join(shards, "shard").withColumn(
        "start", expr("before + offset")
    )
    locations_by_file = _with_index_file(locations, store).groupBy("index_file")
    cogrouped = (
        spark.range(store.n_index_files).groupBy("id").cogroup(locations_by_file)
    )
    cogrouped.applyInArrow(write_index_file, "id bigint").write.format("noop").mode(
        "append"
    ).save()


def write_store(documents: DataFrame, encoder: Encoder, folder: str) -> TokenStore:
    """Encode full documents into a new or empty folder, with one shard per shuffle partition.

    Token ids use two bytes if the vocabulary fits, and four otherwise. Null or empty text is
    encoded as just the end token. Rows with a null `doc_id` are dropped. Rows are deduplicated by
    `doc_id`, keeping the text that sorts first, with nulls last. Other columns are ignored, and
    empty input produces an empty store.
    """
    spark = documents.sparkSession
    texts = documents.select(col("doc_id").cast("bigint"), "text").dropna(
        subset="doc_id"
    )
    n_partitions = get_parallelism(spark)
    store = TokenStore(
        folder,
        create_output_folder(spark, folder),
        id_bytes=2 if encoder.max_id() < 2**16 else 4,
        n_index_files=max(n_partitions, math.ceil(texts.count() / KEYS_PER_INDEX_FILE)),
    )
    sorted_texts = texts.repartitionByRange(
        n_partitions, "doc_id"
    ).sortWithinPartitions("doc_id", asc_nulls_last("text"))
    with releasing_shuffles(spark), staging_scope(spark):
        write_shard = partial(
            _write_shard, store=store, encoder=broadcast_encoder(spark, encoder)
        )
        sorted_texts.mapInArrow(write_shard, KEYS_SCHEMA).write.parquet(
            f"{folder}/keys"
        )
        _write_index(spark, store)
    layout_exprs = (
        f"{store.id_bytes} AS id_bytes",
        f"{store.n_index_files} AS n_index_files",
    )
    spark.range(1, numPartitions=1).selectExpr(*layout_exprs).write.parquet(
        f"{folder}/layout"
    )
    return store


def load_store(spark: SparkSession, folder: str) -> TokenStore:
    """Load an existing token store from a folder."""
    layout = spark.read.schema(LAYOUT_SCHEMA).parquet(f"{folder}/layout").first()
    return TokenStore(folder, qualified_uri(spark, folder), *layout)


def stored_keys(spark: SparkSession, store: TokenStore) -> DataFrame:
    """Return the `doc_id` of every stored document."""
    return _places(spark, store).select("doc_id")


def _look_up_offsets(
    batches: Iterator[pa.RecordBatch], store: TokenStore
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        index_files = batch["index_file"].to_numpy()
        keys = batch["doc_id"].to_numpy()
        for lo, hi in pairwise([*arrays.run_starts(index_files), len(batch)]):
            matched_keys, entries = store.find(index_files[lo], keys[lo:hi])
            fields = {name: entries[name].copy() for name in INDEX_ENTRY_DTYPE.names}
            yield pa.record_batch({"doc_id": matched_keys, **fields})


def _read_payloads(
    batches: Iterator[pa.RecordBatch], store: TokenStore
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shards, offsets, lengths = (
            batch[c].to_numpy() for c in ("shard", "offset", "n_tokens")
        )
        for lo, hi in pairwise(
            [*arrays.run_starts(shards, offsets // IDS_PER_BATCH), len(batch)]
        ):
            token_ids = store.read(shards[lo], offsets[lo:hi], lengths[lo:hi])
            yield arrays.append_columns(
                batch.select(["doc_id", "start"]).slice(lo, hi - lo),
                n_tokens=lengths[lo:hi].astype(np.int64),
                ids=ids_column(token_ids, arrays.lengths_to_offsets(lengths[lo:hi])),
            )


def fetch(keys: DataFrame, store: TokenStore) -> DataFrame:
    """Return `doc_id`, `start`, `n_tokens` and `ids` for each distinct key found in the store."""
    n_partitions = get_parallelism(keys.sparkSession)
    distinct_keys = keys.select(col("doc_id").cast("bigint")).dropna().distinct()
    return (
        _with_index_file(distinct_keys, store)
        .repartition(n_partitions, "index_file")
        .sortWithinPartitions("index_file")
        .mapInArrow(
            partial(_look_up_offsets, store=store), f"{KEYS_SCHEMA}, start bigint"
        )
        .repartition(n_partitions, "shard", expr(f"offset DIV {IDS_PER_BATCH}"))
        .sortWithinPartitions("start")
        .mapInArrow(partial(_read_payloads, store=store), FETCHED_SCHEMA)
    )
