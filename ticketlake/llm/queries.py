"""Run the corpus operators with production settings on a directory containing ``documents`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from ticketlake.llm import (
    extraction,
    line_dedup,
    near_dedup,
    packing,
    quality,
    secret_scan,
    sentence_pieces,
    sharding,
)
from ticketlake.llm.labelled_pages import generate_labelled_pages
from ticketlake.llm.tokens import read_model

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PAGES = "page_id bigint, url string, html string"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
PIECE_MODEL = "piece_bpe_32k.model"
ENCODING_THREADS = 2
NUM_SHARDS = 40


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS).parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PAGES).parquet(f"{data_dir}/pages.parquet")


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, failed rules, host status and ``kept`` flag."""
    results = quality.evaluate_documents(read_documents(spark, data_dir))
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    reason_cols = ("failed_rules", "host", "host_failure_rate", "host_rejected")
    return results.select("doc_id", *signal_cols, "base_failed", "kept", *reason_cols)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return each chunk's position and token id checksum."""
    return packing.pack_pieces(
        token_pieces(read_documents(spark, data_dir)).drop("ids")
    )


def token_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into chunks for packing, each with its ``ids`` and their CRC-32."""
    chunks = packing.tokenize_into_pieces(
        docs, read_model(docs.sparkSession, PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts by kind and a hash of the pattern-matched spans."""
    scanned = secret_scan.find_secrets(
        read_documents(spark, data_dir), whole_matches=True
    )
    return scanned.select(
        "doc_id",
        *map(_span_count, ("assign", "access", "hex")),
        sha2(
            _format_spans(F.filter("secrets", lambda span: span.kind != "random")), 256
        ).alias("base_sha256"),
        _format_spans(col("secrets")).alias("spans"),
        _span_count("random"),
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards with equal row counts, clustered by language, source and length."""
    text_bytes_sql = "CAST(coalesce(text, '') AS binary)"
    metadata = read_documents(spark, data_dir).selectExpr(
        "doc_id",
        "lang",
        "source",
        "n_chars",
        f"length({text_bytes_sql}) + 16L AS size",
        f"crc32({text_bytes_sql}) AS text_crc32",
    )
    return sharding.assign_shards(
        metadata, ["lang", "source", "n_chars"], NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, checked against the reference library and by round-trip decoding."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    encoded = sentence_pieces.encode(
        docs, read_model(spark, PIECE_MODEL), threads=ENCODING_THREADS
    )
    return encoded.selectExpr(
        "doc_id", "CAST(size(ids) AS bigint) AS n_tokens", "ids", "parity", "round_trip"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing menus, adverts, comments and markup."""
    extracted = extraction.extract_main_text(
        read_pages(spark, data_dir),
        extraction.train_tree(generate_labelled_pages(spark)),
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return line_dedup.dedup_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.85 over three-word shingles."""
    config = near_dedup.SimilarityConfig(shingle_words=3, threshold=0.85)
    return near_dedup.find_near_duplicate_groups(
        read_documents(spark, data_dir), config
    )


def _span_count(kind: str) -> Column:
    return (
        size(F.filter("secrets", lambda span: span.kind == kind))
        .cast("bigint")
        .alias(f"n_{kind}")
    )


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )
