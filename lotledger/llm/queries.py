"""Predefined ``(spark, data_dir)`` queries that run each corpus operator on its full input table.

Texts and token ids are reported as digests, so runs can be compared without transferring the data.
Vocabularies are loaded from the directory given by ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from lotledger.llm import (
    bpe,
    licenses,
    lines,
    packing,
    quality,
    repeats,
    token_files,
    warc,
)
from lotledger.llm.corpus import read_documents
from lotledger.llm.license_templates import BASE_PHRASES, TEMPLATES
from lotledger.llm.linking import SimilarityConfig
from lotledger.llm.near_duplicates import find_near_duplicates
from lotledger.llm.tokens import WORD_VOCABULARY, DocumentTokenizer, vocabulary_path
from lotledger.scratch import materialize, new_scratch_path


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    output_dir = new_scratch_path(spark)
    tokenizer = DocumentTokenizer(vocabulary_path(WORD_VOCABULARY), end=2)
    token_files.write_token_files(
        read_documents(spark, data_dir), tokenizer, output_dir
    )
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with byte-level BPE and decode it again."""
    ranks = bpe.load_ranks(vocabulary_path(bpe.BYTE_VOCABULARY))
    encoded = bpe.encode(read_documents(spark, data_dir), ranks)
    digests = bpe.decode(
        encoded.withColumn("ids_sha256", sha2("ids", 256)), ranks
    ).select(
        "doc_id", "n_tokens", "ids_sha256", sha2("decoded", 256).alias("decoded_sha256")
    )
    with bpe.small_transfers(spark):
        return materialize(digests)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents and count the drops per document."""
    return lines.dedup_lines(read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% similarity of their three-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=3, percent=85)
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with revisit records for duplicate payloads, and read them back."""
    output_dir = new_scratch_path(spark)
    warc.archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), output_dir)
    return warc.read_pages(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality signals, its host's evaluation, and whether it is kept."""
    return quality.judge_documents(read_documents(spark, data_dir)).select(
        "doc_id",
        *quality.SIGNALS,
        "base_failed",
        "kept",
        "host",
        "host_rate",
        "host_rejected",
    )


def length_bucket_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into token sequences, each with its batch assignment and padding."""
    return packing.pack_documents(read_documents(spark, data_dir))


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and count the bytes removed per document."""
    return repeats.remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document names or quotes, with the similarity of its best match."""
    base_indices = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    scanned = licenses.scan_licenses(read_documents(spark, data_dir)).withColumn(
        "base", F.filter("matches", lambda match: match["template"].isin(base_indices))
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        _to_sorted_csv("base.label").alias("base_labels"),
        _to_sorted_csv("matches.label").alias("labels"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("score"),
    )


def _to_sorted_csv(array_col: str) -> Column:
    return array_join(sort_array(array_distinct(array_col)), ",")
