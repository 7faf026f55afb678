"""Services that replay recorded responses, so that an import can run offline."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugebook.defaults import SERVICE_DATASET
from gaugebook.functions.dates import month_start
from gaugebook.operators.dedupe import top_per_key
from gaugebook.sources.service import REQUEST_KEY, Response


@dataclass(frozen=True)
class RecordedService:
    """Replays ``responses`` by station and date range: the nth attempt gets the nth matching response.

    ``pages`` holds the ``url`` and ``body`` of any other resources that can be requested.
    """

    responses: DataFrame
    pages: DataFrame | None = None
    base_url: str = "recording:"
    dataset: str = SERVICE_DATASET

    def prepare(self, plan: DataFrame, max_attempts: int) -> DataFrame:
        """Add a ``request`` column with each request's first ``max_attempts`` recorded responses."""
        attempt = F.row_number().over(
            Window.partitionBy("asked").orderBy("response_id")
        )
        responses_by_key = (
            self.responses.withColumn("asked", self._asked())
            .withColumn("attempt", attempt)
            .filter(F.col("attempt") <= max_attempts)
            .groupBy("asked")
            .agg(
                F.array_sort(
                    F.collect_list(F.struct("attempt", "status", "body"))
                ).alias("request")
            )
        )
        # Use a sort-merge join: bodies compress so well that on-disk size understates the broadcast cost.
        return (
            plan.withColumn("asked", self._asked())
            .join(responses_by_key.hint("merge"), "asked", "left")
            .drop("asked")
        )

    def prepare_pages(self, urls: DataFrame) -> DataFrame:
        """Attach a response to each URL, with status 200 for recorded pages and 404 otherwise."""
        pages = self.pages or urls.withColumn("body", F.lit(None).cast("string"))
        status = F.when(F.col("body").isNull(), 404).otherwise(200).alias("status")
        return urls.join(pages, "url", "left").select(
            "url", F.array(F.struct(status, "body")).alias("request")
        )

    @staticmethod
    def send(request: list[dict] | None) -> Iterator[Response]:
        """Replay the recorded responses in order until they are exhausted."""
        return (
            Response(row["status"], (row["body"] or "").encode())
            for row in request or ()
        )

    @staticmethod
    def _asked() -> Column:
        return F.struct(*REQUEST_KEY)


class RecordedMonths(RecordedService):
    """Replays responses by station and month. Months with no recording return a header-only CSV."""

    def last_answers(self) -> "RecordedMonths":
        """Return a service that simulates a later run by replaying only each request's latest response."""
        latest_responses = top_per_key(
            self.responses.withColumn("asked", self._asked()), ["asked"], "response_id"
        )
        return RecordedMonths(
            latest_responses.drop("asked"), self.pages, self.base_url, self.dataset
        )

    @staticmethod
    def send(request: list[dict] | None) -> Iterator[Response]:
        """Replay the recorded responses, or a header-only CSV if there are none."""
        return RecordedService.send(
            request or [{"status": 200, "body": "STATION,DATE\n"}]
        )

    @staticmethod
    def _asked() -> Column:
        return F.struct("station", month_start("start_date").alias("month"))


def build_recorded_page(url: str, lines: DataFrame) -> DataFrame:
    """Concatenate ``(line_no, line)`` rows in order into a single ``(url, body)`` row."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    return lines.agg(
        F.lit(url).alias("url"), F.array_join(sorted_lines, "\n").alias("body")
    )
