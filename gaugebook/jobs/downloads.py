"""Raw report sources for weather jobs: an archive table or downloads from the service."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.defaults import FETCH_PARALLELISM
from gaugebook.jobs.report import RunReport
from gaugebook.plans.requests import split_into_monthly_chunks
from gaugebook.sources.file_tree import FileTree
from gaugebook.sources.observation_files import read_response_files
from gaugebook.sources.service import Service, failed_requests, fetch_payloads


@dataclass(frozen=True)
class Download:
    """Settings for downloading from ``service`` to ``folder``. Reruns skip files already in the folder."""

    service: Service
    folder: str
    parallelism: int = FETCH_PARALLELISM


Source = DataFrame | Download


def download_reports(
    config: Download, plan: DataFrame, measures: Iterable[str], report: RunReport
) -> tuple[DataFrame, DataFrame]:
    """Download the planned ranges in monthly chunks and return the raw reports and failed requests.

    A request succeeds only if it returns status 200 and an observation header. A station's reports are
    dropped from its first failed month onward, so that loading them cannot advance its watermark past
    a gap. Writes ``failed_requests`` and ``rejected_lines`` to the run report.
    """
    downloads = FileTree(plan.sparkSession, config.folder)
    fetch_results = fetch_payloads(
        split_into_monthly_chunks(plan),
        config.service,
        downloads,
        config.parallelism,
        measures=measures,
        check_bodies=True,
    )
    failed = report.write("failed_requests", failed_requests(fetch_results))
    response_files = (
        fetch_results.filter(F.col("path").isNotNull())
        .join(get_earliest_failures(failed), "station", "left")
        .filter(
            F.col("failed_from").isNull() | (F.col("start_date") < F.col("failed_from"))
        )
        .select(
            "path",
            F.col("station").alias("folder"),
            F.substring_index("path", "/", -1).alias("file_name"),
            F.col("body_bytes").alias("size"),
            "start_date",
            "end_date",
        )
    )
    return (
        read_response_files(
            downloads, response_files, report.path_of("rejected_lines"), measures
        ),
        failed,
    )


def get_earliest_failures(failed: DataFrame) -> DataFrame:
    """Return the start date of each station's earliest failed request as ``failed_from``."""
    return failed.groupBy("station").agg(F.min("start_date").alias("failed_from"))
