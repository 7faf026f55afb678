"""Argument parser for the CLI subcommands and their options."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import date

from gaugebook.cli import commands
from gaugebook.defaults import FETCH_PARALLELISM, METER_START, WEATHER_START

_PATH_OPTIONS = {
    "archive": "Parquet table of raw reports",
    "catalog-file": "the published station list: a text file, or its http(s) address",
    "checkpoint": "folder in which the stream saves its progress",
    "data-dir": "folder with one <table>.parquet per input table",
    "downloads": "folder of downloaded observation CSV files",
    "folders": "root of the meters' download folders",
    "inbox": "folder in which new files arrive",
    "list-url": "address of the published station list",
    "meters": "Parquet table of the meters to load",
    "output": "new folder for the result",
    "portal": "Parquet table of the supplier's published readings",
    "rows": "Parquet files of clean observations",
    "service-url": "address of the weather service, without a query",
    "stations": "the station catalog, as a table or as plain Parquet",
    "target": "folder to load into; created if absent",
}


def _add_day(
    parser: ArgumentParser, name: str, help_text: str, default: date | None = None
) -> None:
    parser.add_argument(
        f"--{name}",
        type=date.fromisoformat,
        default=default,
        required=default is None,
        metavar="YYYY-MM-DD",
        help=help_text if default is None else f"{help_text} (default: {default})",
    )


def _add_run_date(parser: ArgumentParser) -> None:
    _add_day(
        parser, "run-date", "the day on which the job counts as running", date.today()
    )


def _add_extra_stations(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--extra-station",
        nargs=3,
        action="append",
        default=[],
        metavar=("AWSMSC", "WBAN", "NAME"),
        help="a station that the published list lacks; may be repeated",
    )


def _add_download_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--keep-downloads", metavar="FOLDER", help="keep and reuse fetched files"
    )
    parser.add_argument("--parallel-requests", type=int, default=FETCH_PARALLELISM)


def _add_weather_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--archive", help=_PATH_OPTIONS["archive"])
    source_group.add_argument("--service-url", help=_PATH_OPTIONS["service-url"])
    _add_download_options(parser)

    selection_group = parser.add_argument_group(
        "station selection (repeatable; default: all stations)"
    )
    selection_group.add_argument(
        "--name", action="append", default=[], help="pattern of station names"
    )
    selection_group.add_argument(
        "--station", action="append", default=[], help="a station id"
    )

    cleaning_group = parser.add_argument_group("cleaning")
    cleaning_group.add_argument(
        "--measure",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "TYPE"),
        help="a further measure, as the service spells it, such as HourlyCloudBase bigint; may be repeated",
    )
    cleaning_group.add_argument(
        "--round-hours", action="store_true", help="round times to the hour"
    )
    cleaning_group.add_argument(
        "--keep-missing", action="store_true", help="store missing values as null"
    )
    cleaning_group.add_argument(
        "--file-scrub", action="store_true", help="use the older per-file scrub"
    )
    cleaning_group.add_argument(
        "--strict", action="store_true", help="fail on a malformed value"
    )


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The ``run`` attribute of the parsed arguments is the subcommand handler."""
    parser = ArgumentParser(
        prog="gaugebook", description="Load and clean weather and meter series."
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, on so many cores"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *path_options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_PATH_OPTIONS[option]
            )
        return subparser

    import_parser = add_command("import", commands.import_weather, "stations", "target")
    _add_weather_options(import_parser)
    _add_run_date(import_parser)
    _add_day(
        import_parser, "earliest", "first day for a station never loaded", WEATHER_START
    )
    import_parser.add_argument(
        "--no-compact", action="store_true", help="leave the new files as they are"
    )

    first_import_parser = add_command(
        "first-import", commands.import_files, "catalog-file", "downloads", "target"
    )
    _add_run_date(first_import_parser)
    _add_extra_stations(first_import_parser)

    onboard_parser = add_command(
        "onboard-stations",
        commands.onboard,
        "list-url",
        "service-url",
        "stations",
        "target",
    )
    _add_download_options(onboard_parser)
    _add_run_date(onboard_parser)

    backfill_parser = add_command(
        "backfill", commands.backfill_range, "stations", "output"
    )
    _add_weather_options(backfill_parser)
    _add_day(backfill_parser, "first-day", "first day to pull")
    _add_day(backfill_parser, "last-day", "last day to pull")
    backfill_parser.add_argument(
        "--keep-raw", action="store_true", help="keep the pulled rows as CSV"
    )

    for name, handler in (
        ("meter-import", commands.import_meters),
        ("meter-repair", commands.repair_meters),
    ):
        meter_parser = add_command(name, handler, "portal", "meters", "folders")
        _add_run_date(meter_parser)
        _add_day(
            meter_parser,
            "earliest",
            "first day that is wanted of any meter",
            METER_START,
        )

    _add_extra_stations(
        add_command("bootstrap-catalog", commands.bootstrap, "catalog-file", "target")
    )
    _add_extra_stations(
        add_command("refresh-catalog", commands.refresh, "catalog-file", "target")
    )

    append_parser = add_command("append", commands.append, "rows", "target")
    append_parser.add_argument(
        "--skip-existing", action="store_true", help="skip keys already stored"
    )
    add_command(
        "merge-corrections", commands.merge_corrections, "archive", "stations", "target"
    )
    add_command(
        "merge-revisions", commands.merge_meter_revisions, "folders", "portal", "target"
    )
    add_command("land", commands.land, "archive", "target")
    add_command("quarantine", commands.quarantine, "archive", "stations", "output")
    add_command("unify-names", commands.unify_names, "stations", "target")
    add_command("compact", commands.compact, "target")

    stream_parser = add_command(
        "stream", commands.stream, "inbox", "target", "checkpoint"
    )
    stream_parser.add_argument("job", choices=commands.STREAM_JOBS)
    stream_parser.add_argument(
        "--stations", help=f"{_PATH_OPTIONS['stations']}; needed for upserts"
    )
    stream_parser.add_argument(
        "--every", help="keep running, with a batch every so often: '5 minutes'"
    )
    stream_parser.add_argument(
        "--state-partitions",
        type=int,
        help="parts of the state; fixed at the first start",
    )

    queries = commands.get_available_queries()
    query_parser = add_command("query", commands.query, "data-dir")
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {queries[name].__doc__}" for name in sorted(queries)
    )
    query_parser.add_argument(
        "name", choices=sorted(queries), metavar="NAME", help="one of the runs below"
    )
    query_parser.add_argument(
        "--output",
        help=f"{_PATH_OPTIONS['output']}; without it, the first rows are shown",
    )
    return parser
