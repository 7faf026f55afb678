"""Test approximate quantiles and distinct counts against exact results from DuckDB."""

from math import ceil, floor

import pytest

from gaugebook.queries import estimates
from gaugebook.queries.common_sql import MEASURE_LIST, READINGS, REPORTS
from tests.comparison import run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(sql: str, data_dir: str) -> dict:
    """Run the SQL in DuckDB and return each row's last column, keyed by the preceding columns."""
    rows = [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]
    return {row[:-1]: row[-1] for row in rows}


def assert_ranks_within_tolerance(
    quantiles: dict[float, float], sorted_values: list[float], tolerance: float
) -> None:
    for probability, estimate in quantiles.items():
        min_rank = max(floor((probability - tolerance) * len(sorted_values)), 1)
        assert (
            estimate
            in sorted_values[
                min_rank - 1 : ceil((probability + tolerance) * len(sorted_values))
            ]
        )
    assert [quantiles[probability] for probability in sorted(quantiles)] == sorted(
        quantiles.values()
    )


def test_measure_quantiles(spark, data_dir):
    values = exact(
        f"""SELECT station, measure, list(value::DOUBLE ORDER BY value)
            FROM stored_observations UNPIVOT (value FOR measure IN ({MEASURE_LIST}))
            WHERE value <> 0 GROUP BY ALL""",
        data_dir,
    )
    for row in estimates.approx_measure_quantiles(spark, data_dir).collect():
        sorted_values = values.pop((row.station, row.measure))
        assert row.value_count == len(sorted_values)
        assert_ranks_within_tolerance(
            {0.05: row.p05, 0.5: row.p50, 0.95: row.p95}, sorted_values, 0.01
        )
    assert not values


def test_arrival_delays(spark, data_dir):
    delays = exact(
        f"""WITH {REPORTS} SELECT station, list_sort(list(datediff('second', date, received_at)))
            FROM reports WHERE received_at >= date GROUP BY ALL""",
        data_dir,
    )
    for row in estimates.approx_arrival_delays(spark, data_dir).collect():
        sorted_delays = delays.pop((row.station,))
        assert (row.reports, row.max_delay) == (len(sorted_delays), sorted_delays[-1])
        assert_ranks_within_tolerance(
            {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}, sorted_delays, 0.005
        )
    assert not delays


def test_load_duration(spark, data_dir):
    sql = f"WITH {READINGS} SELECT meter_id, list_sort(list(4 * kwh)) FROM readings GROUP BY ALL"
    demands = exact(sql, data_dir)
    rows = estimates.approx_meter_load_duration(spark, data_dir).collect()
    assert len(rows) == 6 * len(demands)
    for (meter_id,), sorted_demands in demands.items():
        curve = [row for row in rows if row.meter_id == meter_id]
        assert {row.readings for row in curve} == {len(sorted_demands)}
        assert_ranks_within_tolerance(
            {row.percentile / 100: row.kw for row in curve}, sorted_demands, 0.005
        )


def test_archive_cardinality(spark, data_dir):
    counts = exact(
        f"""WITH {REPORTS}
            SELECT coalesce(month, 'all'),
                   [count(*), count(DISTINCT station), count(DISTINCT (station, date))]
            FROM (SELECT *, strftime(date, '%Y-%m') AS month FROM reports) GROUP BY ROLLUP (month)""",
        data_dir,
    )
    for row in estimates.approx_archive_cardinality(spark, data_dir).collect():
        report_count, *distinct_counts = counts.pop((row.period,))
        assert row.reports == report_count
        approx_counts = [row.approx_stations, row.approx_observations]
        assert approx_counts == pytest.approx(distinct_counts, rel=0.02, abs=1)
    assert not counts
