"""Pipeline that turns raw documents into packed training sequences.

Usage: spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes a session, the output of the previous stage and the data directory. Its result is
materialized as Parquet, so losing an executor only requires recomputing part of one stage.
Both quality stages train on the labelled documents in the data directory rather than on their own
input, which may contain few negative examples after earlier filtering.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.llm.line_dedup import remove_boilerplate
from gaugebook.llm.near_dedup import drop_near_duplicates
from gaugebook.llm.packing import pack_chunks
from gaugebook.llm.quality_classifier import score_documents
from gaugebook.llm.quality_rules import apply_rules, fit_log_ratios
from gaugebook.llm.queries import (
    SEQUENCE_TOKENS,
    chunk_documents,
    read_documents,
    train_classifier,
    read_trusted_documents,
)
from gaugebook.session import build_session
from gaugebook.workspace import materialize, temporary_scratch

# Output columns of every stage except the last. Any other input columns are dropped.
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or dissimilar to the trusted documents.

    Duplicate texts get the same result.
    """
    evaluated = apply_rules(
        docs, fit_log_ratios(read_trusted_documents(spark, data_dir), docs)
    )
    return evaluated.filter("kept").select(DOCUMENT_COLUMNS)


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Null text is scored as an empty string. If there are no labels, all documents are kept.
    """
    scored = score_documents(docs, train_classifier(spark, data_dir))
    return scored.filter(F.col("predicted") == 1).select(DOCUMENT_COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that become blank as a result.

    An article or passage shared by many sources is kept in the document with the lowest ID.
    ``n_chars`` is recomputed for modified texts. Null and blank inputs pass through unchanged.
    """
    is_changed = F.col("n_removed_lines") > 0
    return (
        remove_boilerplate(docs.select(DOCUMENT_COLUMNS), originals_by="doc_id")
        .filter(~is_changed | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
        )
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping a single row with the lowest ID from each cluster.

    Texts are clustered at 80% similarity of their five-word shingles. Null and blank texts never
    match and are always kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk, with its packed ``token_ids``, ``sequence_id`` and ``offset``.

    Every row is packed; a null or empty text yields only the end-of-document token.
    """
    return pack_chunks(chunk_documents(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_per_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the packed chunks."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the placed pieces")
    args = parser.parse_args()
    spark = build_session()
    with temporary_scratch(spark):
        run(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
