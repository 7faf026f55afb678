"""Command-line interface with one subcommand per job."""

from collections.abc import Sequence

from gaugebook.cli.arguments import build_parser
from gaugebook.session import build_session
from gaugebook.workspace import temporary_scratch


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and clean up its scratch files afterwards."""
    args = build_parser().parse_args(argv)
    spark = build_session(args.local_cores)
    with temporary_scratch(spark):
        args.run(spark, args)
