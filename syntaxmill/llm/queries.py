"""Queries that run each training-data operator on a table directory with production settings."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha1,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from syntaxmill.llm import (
    decontamination,
    jaccard,
    katz,
    language_id,
    line_dedup,
    packing,
    quality,
    secret_scan,
    sharding,
    token_store,
    warc_salvage,
    warc_writer,
)
from syntaxmill.llm.encoding import Encoder, get_tokenizer_path
from syntaxmill.llm.tables import stage_result
from syntaxmill.scratch import new_scratch_path, new_scoped_path
from syntaxmill.sources.tables import table_path

log = logging.getLogger(__name__)

N_SHARDS = 8
SEQUENCE_TOKENS = 2048
VOCABULARY, END_ID = "word_bpe_49k.json", 1

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(sf_dir, name))


def word_encoder() -> Encoder:
    """Return the tokenizer used to encode the training data."""
    return Encoder(get_tokenizer_path(VOCABULARY), END_ID)


def shard_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard with nine."""
    text = coalesce("text", lit(""))
    documents = read(spark, sf_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = sharding.place(
        col("doc_id"), sharding.even_layout(N_SHARDS + 1)
    )["shard"]
    return sharding.assign_shards(documents, sharding.even_layout(N_SHARDS)).select(
        *documents.columns,
        "shard",
        "slot",
        shard_after_resize.alias("grown_shard"),
        "region",
        "rack",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and quality verdict within its language and source."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    verdicts = quality.assess_quality(read(spark, sf_dir, "documents"))
    return verdicts.select(
        "doc_id", *count_cols, "base_failed", "kept", "distance", "judged_by"
    )


def read_archive_records(
    spark: SparkSession, folder: str, quarantine_path: str
) -> DataFrame:
    """Return one row per valid WARC record, and write any gaps to `quarantine_path`."""
    field = warc_salvage.field
    is_response = warc_salvage.field("WARC-Type") == "response"
    declared_bytes = field(warc_writer.PAYLOAD_LENGTH_HEADER).try_cast("bigint")
    declared_digest = substring_index(field("WARC-Payload-Digest"), ":", -1)
    columns = {
        "page_id": field(warc_writer.PAGE_ID).try_cast("bigint"),
        "payload_bytes": when(is_response, length("payload")).otherwise(declared_bytes),
        "payload_digest": when(is_response, sha1("payload")).otherwise(declared_digest),
        "record_type": field("WARC-Type"),
        "refers_to": field(warc_writer.ORIGINAL_PAGE_ID).try_cast("bigint"),
    }
    records, gaps = warc_salvage.salvage_archives(spark, folder, **columns)
    if not gaps.isEmpty():
        gaps.write.parquet(quarantine_path)
        log.warning(
            "the archives in %s are damaged; their gaps are in %s",
            folder,
            quarantine_path,
        )
    return records.select(*columns)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to new WARC archives and read back each page's record."""

    def job() -> DataFrame:
        folder = new_scoped_path(spark, "archives")
        warc_writer.write_archives(read(spark, sf_dir, "pages"), folder)
        return read_archive_records(spark, folder, new_scratch_path(spark, "gaps"))

    return stage_result(spark, job)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a trigram Katz model trained on 90% of the documents."""

    def job() -> DataFrame:
        documents = read(spark, sf_dir, "documents")
        held_out = (crc32(col("doc_id").cast("string")) % 10).eqNullSafe(0)
        model = katz.fit(
            documents.filter(~held_out), new_scoped_path(spark, "katz"), order=3
        )
        return katz.score(documents, model).select(
            "doc_id",
            held_out.alias("held_out"),
            "n_tokens",
            "n_known",
            lit(model.n_tokens).cast("bigint").alias("train_tokens"),
            col("unigram_score").alias("base_score"),
            "score",
        )

    return stage_result(spark, job)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return their positions and checksums."""
    documents = read(spark, sf_dir, "documents")
    pieces = packing.split_into_pieces(
        documents, word_encoder(), SEQUENCE_TOKENS
    ).select("doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.assign_to_sequences(
        pieces, SEQUENCE_TOKENS, packing.compute_stream_count(documents)
    )


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a token store and return each document's offset and checksum, read via its index."""

    def job() -> DataFrame:
        documents = read(spark, sf_dir, "documents")
        folder = new_scoped_path(spark, "tokens")
        token_store.write_store(documents, word_encoder(), folder)
        store = token_store.load_store(spark, folder)
        stored_tokens = token_store.fetch(token_store.stored_keys(spark, store), store)
        return stored_tokens.select(
            "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
        )

    return stage_result(spark, job)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    documents = read(spark, sf_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(documents).select(
        "doc_id", "text", size("removed_lines").alias("n_removed_lines"), "n_near_lines"
    )


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on four-word shingles."""
    config = jaccard.SimilarityConfig(width=4, min_percent=85)
    return jaccard.find_near_duplicate_groups(read(spark, sf_dir, "documents"), config)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages, with the matching item ids and spans."""
    documents = read(spark, sf_dir, "documents")
    benchmark = read(spark, sf_dir, "benchmark")
    return decontamination.find_leaks(documents, benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        _format_spans(col("leaks"), "item_id").alias("spans"),
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a checksum of the base rule matches."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return secret_scan.find_secrets(read(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(_format_spans(filter_spans(*base_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind").alias("spans"),
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 75% of the documents."""
    documents = read(spark, sf_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language_id.predict(
        documents, language_id.fit(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as comma-separated `label:start:stop` entries."""
    fields = label_field, "start", "stop"
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[field] for field in fields))
    )
    return array_join(formatted, ",")
