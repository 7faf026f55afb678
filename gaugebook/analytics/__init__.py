"""Aggregations over the loaded weather and meter data.

Windows partitioned only by station or meter run on daily or monthly aggregates, so partition size
is bounded by the date range regardless of reporting frequency.
"""
