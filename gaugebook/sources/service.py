"""Download planned requests from the weather service inside Spark tasks."""

import hashlib
import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, islice
from typing import Any, NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, IntegerType

from gaugebook.defaults import FETCH_ATTEMPTS, FETCH_PARALLELISM, SERVICE_DATASET
from gaugebook.functions.dates import format_date
from gaugebook.functions.names import batch_name
from gaugebook.plans.requests import address_requests
from gaugebook.schemas import BIGINT, DATE, SERVICE_MEASURES, TEXT, build_schema
from gaugebook.sources.file_tree import FileTree
from gaugebook.sources.observation_files import get_header_error
from gaugebook.sources.task_files import TaskFiles, path_of
from gaugebook.workspace import materialize, scratch_path

REQUEST_KEY = ["station", "start_date", "end_date"]

_OUTCOME_SCHEMA = build_schema(
    station=TEXT,
    start_date=DATE,
    end_date=DATE,
    attempts=IntegerType(),
    status=IntegerType(),
    succeeded=BooleanType(),
    body_bytes=BIGINT,
    body_sha256=TEXT,
    reason=TEXT,
    path=TEXT,
)


class DownloadError(RuntimeError):
    """Raised when a required download fails."""


class Response(NamedTuple):
    """The result of one request attempt. ``status`` is ``None`` if no response was received."""

    status: int | None
    body: bytes = b""

    @property
    def worth_retrying(self) -> bool:
        """Whether the failure may be transient: no response, rate limiting or a server error."""
        return self.status is None or self.status == 429 or 500 <= self.status <= 599

    @property
    def fault(self) -> str | None:
        """The failure reason based on the status alone, or ``None`` for HTTP 200."""
        return {200: None, None: "no_answer"}.get(self.status, f"status_{self.status}")


Sender = Callable[[Any], Iterator[Response]]


class Service(Protocol):
    """Interface for preparing and sending weather service requests."""

    base_url: str
    dataset: str

    def prepare(self, plan: DataFrame, max_attempts: int) -> DataFrame:
        """Add a ``request`` column with everything a task needs to send it. ``plan`` must have a ``url``."""

    def prepare_pages(self, urls: DataFrame) -> DataFrame:
        """Like :meth:`prepare`, but for rows that have only a ``url``."""

    def send(self, request: Any) -> Iterator[Response]:
        """Lazily yield one response per attempt. Runs in Spark tasks, so it must be picklable."""


@dataclass(frozen=True)
class HttpService:
    """HTTP client for the live service. Follows redirects and retries with exponential backoff."""

    base_url: str
    dataset: str = SERVICE_DATASET
    timeout_seconds: float = 60
    pause_seconds: float = 1
    open_url: Callable = urllib.request.urlopen

    def prepare(self, plan: DataFrame, max_attempts: int) -> DataFrame:
        """Add a ``request`` column containing the URL."""
        return self.prepare_pages(plan)

    def prepare_pages(self, urls: DataFrame) -> DataFrame:
        """Add a ``request`` column containing the URL."""
        return urls.withColumn("request", F.col("url"))

    def send(self, request: str) -> Iterator[Response]:
        """Request the URL each time the iterator advances, doubling the delay between attempts."""
        for retry in count():
            yield self._get(request)
            time.sleep(self.pause_seconds * 2**retry)

    def _get(self, url: str) -> Response:
        try:
            with self.open_url(url, timeout=self.timeout_seconds) as response:
                return Response(response.status, response.read())
        except urllib.error.HTTPError as error:
            return Response(error.code)
        except (OSError, http.client.HTTPException):
            return Response(None)


def request_with_retries(
    responses: Iterator[Response], max_attempts: int
) -> tuple[int, Response]:
    """Consume up to ``max_attempts`` responses, stopping at the first that is not retryable.

    Returns the number of attempts and the last response.
    """
    attempts, response = 0, Response(None)
    for response in islice(responses, max_attempts):
        attempts += 1
        if not response.worth_retrying:
            break
    return attempts, response


def _fetch_requests(
    batches: Iterable[pa.RecordBatch],
    send: Sender,
    max_attempts: int,
    check_bodies: bool,
    root: str,
    staging: str,
) -> Iterator[pa.RecordBatch]:
    files = TaskFiles(root)
    schema = to_arrow_schema(_OUTCOME_SCHEMA)

    def get_failure_reason(response: Response) -> str | None:
        return response.fault or (
            get_header_error(response.body) if check_bodies else None
        )

    def fetch_row(row: dict) -> dict:
        path_parts = row["station"], row["file_name"]
        attempts = 0
        response = (
            Response(200, files.read(*path_parts)) if row["saved"] else Response(None)
        )
        if get_failure_reason(response):
            attempts, response = request_with_retries(
                send(row["request"]), max_attempts
            )
        reason = get_failure_reason(response)
        should_store = not reason and (
            not check_bodies or b"\n" in response.body.rstrip(b"\r\n")
        )
        if should_store and attempts:
            files.publish(files.write_draft(staging, [response.body]), *path_parts)
        return {
            **row,
            "attempts": attempts,
            "status": response.status,
            "succeeded": not reason,
            "body_bytes": None if reason else len(response.body),
            "body_sha256": (
                None if reason else hashlib.sha256(response.body).hexdigest()
            ),
            "reason": reason,
            "path": path_of(*path_parts) if should_store else None,
        }

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [fetch_row(row) for row in batch.to_pylist()], schema
        )


def fetch_payloads(
    plan: DataFrame,
    service: Service,
    downloads: FileTree,
    parallelism: int = FETCH_PARALLELISM,
    max_attempts: int = FETCH_ATTEMPTS,
    *,
    measures: Iterable[str] = SERVICE_MEASURES,
    check_bodies: bool = False,
) -> DataFrame:
    """Download each distinct request in the plan to ``<station>/<start>_<end>.csv``.

    At most ``parallelism`` requests run concurrently, to limit load on the service. Returns one row
    per request with its ``url``, ``attempts``, last ``status`` and ``succeeded`` flag. Successful rows
    include the body's length, SHA-256 and ``path``; failed rows include a ``reason``. Bodies saved by
    an earlier run are reused and report zero attempts.

    With ``check_bodies``, a response fails unless it starts with an observation header, and saved
    bodies without one are downloaded again. Header-only responses succeed but are not saved.
    """
    add_urls = partial(
        address_requests,
        base_url=service.base_url,
        dataset=service.dataset,
        measures=measures,
    )
    file_name = batch_name(
        format_date(F.col("start_date")), format_date(F.col("end_date"))
    )
    requests = plan.select(*REQUEST_KEY, file_name.alias("file_name")).distinct()
    existing_files = downloads.listing().select(
        F.col("folder").alias("station"), "file_name", F.lit(True).alias("saved")
    )
    # Materialize the saved flags before downloading, so a retried task reports the same outcome as the lost one.
    flagged_requests = materialize(
        requests.join(existing_files.hint("merge"), ["station", "file_name"], "left"),
        "plan",
    )
    prepared = (
        service.prepare(add_urls(flagged_requests), max_attempts)
        .drop("url")
        .repartition(parallelism, *REQUEST_KEY)
    )
    with downloads.root.new_subfolder("_drafts") as staging:
        fetch_partition = partial(
            _fetch_requests,
            send=service.send,
            max_attempts=max_attempts,
            check_bodies=check_bodies,
            root=downloads.root.path,
            staging=staging.name,
        )
        return add_urls(
            materialize(
                prepared.mapInArrow(fetch_partition, _OUTCOME_SCHEMA), "fetched"
            )
        )


def failed_requests(outcomes: DataFrame) -> DataFrame:
    """Return the failed requests from the fetch outcomes."""
    return outcomes.where(~F.col("succeeded")).select(
        *REQUEST_KEY, "attempts", "status", "reason", "url"
    )


def fetch_page(
    spark: SparkSession, service: Service, url: str, max_attempts: int = FETCH_ATTEMPTS
) -> str:
    """Download one URL to the scratch directory, with bounded retries, and return the file path."""
    root = FileTree(spark, scratch_path(spark, "page")).root
    send = service.send
    root_path = root.path
    path_parts = ("page", "body")

    def fetch_partition(
        batches: Iterable[pa.RecordBatch], staging: str
    ) -> Iterator[pa.RecordBatch]:
        files = TaskFiles(root_path)
        for batch in batches:
            _, response = request_with_retries(
                send(batch["request"][0].as_py()), max_attempts
            )
            if not response.fault:
                files.publish(files.write_draft(staging, [response.body]), *path_parts)
            yield pa.record_batch({"fault": pa.array([response.fault], pa.string())})

    prepared = service.prepare_pages(
        spark.range(1, numPartitions=1).select(F.lit(url).alias("url"))
    )
    with root.new_subfolder("_drafts") as staging:
        (outcome,) = prepared.mapInArrow(
            partial(fetch_partition, staging=staging.name), "fault string"
        ).collect()
    if outcome.fault:
        raise DownloadError(f"{url}: {outcome.fault}")
    return f"{root_path}/{path_of(*path_parts)}"
