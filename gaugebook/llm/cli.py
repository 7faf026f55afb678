"""CLI for the corpus operators: ``python -m gaugebook.llm COMMAND --input ... --output ...``."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from gaugebook.filesystem import Folder
from gaugebook.llm import byte_bpe, line_dedup, quality_classifier
from gaugebook.llm.embedding_dedup import similar_vector_groups
from gaugebook.llm.licenses import scan_licenses
from gaugebook.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from gaugebook.llm.packing import assemble_sequences, split_into_chunks, pack_chunks
from gaugebook.llm.quality_rules import apply_rules, fit_log_ratios
from gaugebook.llm.token_store import TokenStore
from gaugebook.llm.tokenizing import tokenize
from gaugebook.llm.warc import write_warc
from gaugebook.session import build_session
from gaugebook.workspace import temporary_scratch


def _run_rules(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add text measures, and a verdict against a trusted corpus."""
    return apply_rules(
        docs, fit_log_ratios(docs.sparkSession.read.parquet(args.trusted), docs)
    )


def _run_train(docs: DataFrame, args: Namespace) -> None:
    """Fit a quality classifier to labelled documents."""
    weights = quality_classifier.fit_classifier(
        docs, docs.sparkSession.read.parquet(args.labels)
    )
    quality_classifier.save_classifier(weights, Folder(docs.sparkSession, args.output))


def _run_score(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add the scores of a trained classifier."""
    weights = quality_classifier.load_classifier(
        Folder(docs.sparkSession, args.classifier)
    )
    return quality_classifier.score_documents(docs, weights)


def _run_licenses(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add the licences that each text states."""
    return scan_licenses(docs)


def _run_dedup_lines(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove the lines that many sites share. With --originals-by, a shared text stays in its first row."""
    return line_dedup.remove_boilerplate(
        docs, args.min_sites, site=args.site_column, originals_by=args.originals_by
    )


def _run_dedup_texts(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(
        docs, SimilarityConfig(args.shingle_words, args.threshold)
    )


def _run_dedup_embeddings(vectors: DataFrame, args: Namespace) -> DataFrame:
    """Group embeddings by cosine."""
    return similar_vector_groups(vectors, args.threshold)


def _run_encode(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add byte-level BPE ids and offsets, by a tiktoken rank file."""
    return byte_bpe.encode(docs, byte_bpe.tokenizer_from_ranks(args.ranks))


def _run_store(docs: DataFrame, args: Namespace) -> None:
    """Write a token store."""
    TokenStore(docs.sparkSession, args.output).write(
        docs, args.tokenizer, end_id=args.end_id
    )


def _run_pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Write training sequences."""
    tokens_df = tokenize(docs, args.tokenizer, end_id=args.end_id).select(
        "doc_id", "token_ids"
    )
    return assemble_sequences(
        pack_chunks(split_into_chunks(tokens_df, args.capacity), args.capacity)
    )


def _run_archive(pages: DataFrame, args: Namespace) -> None:
    """Write pages as WARC files."""
    write_warc(pages, args.output, datetime.now(timezone.utc))


def build_parser() -> ArgumentParser:
    """Build the argument parser. The parsed ``run`` attribute is the selected subcommand's handler."""
    parser = ArgumentParser(
        prog="python -m gaugebook.llm",
        description="Prepare a text corpus for training.",
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, on so many cores"
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, **options) -> None:
        """Register a subcommand. Each option maps to its default value, or to its type if required."""
        subparser = subcommands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--input", required=True, help="Parquet table to read")
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        for option, spec in options.items():
            flag = f"--{option.replace('_', '-')}"
            if isinstance(spec, type):
                subparser.add_argument(flag, type=spec, required=True)
            else:
                subparser.add_argument(
                    flag, type=type(spec), default=spec, help=f"default: {spec}"
                )

    add_command("rules", _run_rules, trusted=str)
    add_command("train", _run_train, labels=str)
    add_command("score", _run_score, classifier=str)
    add_command("licenses", _run_licenses)
    add_command(
        "dedup-lines",
        _run_dedup_lines,
        min_sites=line_dedup.MIN_SITES,
        site_column="source",
        originals_by="",
    )
    add_command(
        "dedup-texts",
        _run_dedup_texts,
        shingle_words=SimilarityConfig.shingle_words,
        threshold=SimilarityConfig.threshold,
    )
    add_command("dedup-embeddings", _run_dedup_embeddings, threshold=0.9)
    add_command("encode", _run_encode, ranks=str)
    add_command("store", _run_store, tokenizer=str, end_id=int)
    add_command("pack", _run_pack, tokenizer=str, end_id=int, capacity=4096)
    add_command("archive", _run_archive)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested subcommand and clean up its scratch files."""
    args = build_parser().parse_args(argv)
    spark = build_session(args.local_cores)
    with temporary_scratch(spark):
        result = args.run(spark.read.parquet(args.input), args)
        if result is not None:
            result.write.parquet(args.output)
