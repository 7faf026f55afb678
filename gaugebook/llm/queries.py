"""Predefined corpus pipelines: functions of ``(spark, data_dir)`` that process entire tables.

The data directory contains ``documents``, ``labels``, ``embeddings`` and ``pages``, each as
``<name>.parquet``. Vocabularies are loaded from ``TOKENIZER_DIR``. Pipelines that write files use
the shared scratch directory and return the data read back from it.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.llm import byte_bpe
from gaugebook.llm.embedding_dedup import similar_vector_groups
from gaugebook.llm.gated_attention import Weights
from gaugebook.llm.licenses import scan_licenses
from gaugebook.llm.line_dedup import remove_boilerplate
from gaugebook.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from gaugebook.llm.packing import split_into_chunks, pack_chunks
from gaugebook.llm.quality_classifier import fit_classifier, score_documents
from gaugebook.llm.quality_rules import apply_rules, fit_log_ratios
from gaugebook.llm.token_store import TokenStore
from gaugebook.llm.tokenizing import tokenize, vocabulary_file
from gaugebook.llm.warc import read_warc, write_warc
from gaugebook.operators.frames import repartition_if_small
from gaugebook.operators.joins import join_lookup
from gaugebook.workspace import scratch_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
STORE_TOKENIZER = "byte_bpe_50k.json"
STORE_END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
SEQUENCE_TOKENS = 4096

# The pages table has no crawl timestamp, so use a fixed one.
CRAWL_TIME = datetime(2024, 1, 10, tzinfo=timezone.utc)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if there are too few input splits to use all cores."""
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def train_classifier(spark: SparkSession, data_dir: str) -> Weights:
    """Train a document quality classifier on the training split."""
    return fit_classifier(
        _read_texts(spark, data_dir), _read_training_labels(spark, data_dir)
    )


def read_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents in the training split that are labelled high quality."""
    trusted_ids = (
        _read_training_labels(spark, data_dir)
        .filter(F.col("quality") == 1)
        .select("doc_id")
        .distinct()
    )
    return join_lookup(
        _read_texts(spark, data_dir), trusted_ids, ["doc_id"], "left_semi"
    )


def chunk_documents(docs: DataFrame) -> DataFrame:
    """Tokenize documents, append the end id and split into chunks that fit a sequence, each with a CRC-32."""
    tokens = tokenize(docs, vocabulary_file(PACKING_TOKENIZER), end_id=PACKING_END_ID)
    chunks = split_into_chunks(tokens.select("doc_id", "token_ids"), SEQUENCE_TOKENS)
    return chunks.select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "token_ids",
    )


def attention_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier fitted on the training split."""
    scored = score_documents(
        _read_texts(spark, data_dir), train_classifier(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        "n_passages",
        "top_passage",
        "top_attention",
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded bytes."""
    tokenizer = byte_bpe.tokenizer_from_ranks(vocabulary_file(RANKS_FILE))
    return byte_bpe.round_trip(_read_texts(spark, data_dir), tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("token_ends", F.lit(-1)), F.lit(0)).alias(
            "end_offset"
        ),
    )


def likelihood_ratio_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and apply the rules, using trusted documents as the reference corpus."""
    docs = _read_texts(spark, data_dir)
    return apply_rules(
        docs, fit_log_ratios(read_trusted_documents(spark, data_dir), docs)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_ratio",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings into connected components, linking pairs with cosine similarity >= 0.9."""
    return similar_vector_groups(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def set_sketch_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with word-bigram Jaccard similarity >= 0.8."""
    return near_duplicate_groups(
        _read_texts(spark, data_dir), SimilarityConfig(shingle_words=2, threshold=0.8)
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(_read_texts(spark, data_dir)).drop("text")


def cross_site_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in five or more sources."""
    return remove_boilerplate(
        read_documents(spark, data_dir).select("doc_id", "source", "text")
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store, read it back and return each document's token offset, count and CRC-32."""
    store = TokenStore(spark, scratch_path(spark, "token-store"))
    store.write(
        _read_texts(spark, data_dir),
        vocabulary_file(STORE_TOKENIZER),
        end_id=STORE_END_ID,
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def complement_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into as few training sequences as possible."""
    return pack_chunks(
        chunk_documents(_read_texts(spark, data_dir)).drop("token_ids"), SEQUENCE_TOKENS
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each record's metadata."""
    path = scratch_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), path, CRAWL_TIME)
    return read_warc(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
