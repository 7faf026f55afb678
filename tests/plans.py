"""Helpers for inspecting Spark query plans."""

import re

from pyspark.sql import DataFrame, DataFrameWriter


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``explain`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def pushed_filters(df: DataFrame) -> list[str]:
    """Return the description of each file scan, including its location, pushed filters and columns."""
    return [
        node
        for node in physical_plan(df, "formatted").split("\n\n")
        if "ReadSchema:" in node
    ]


def capture_scans(monkeypatch) -> list[str]:
    """Return a list that accumulates the :func:`pushed_filters` of each subsequent DataFrame write."""
    scans = []
    original_init = DataFrameWriter.__init__

    def record_scans(writer: DataFrameWriter, df: DataFrame) -> None:
        scans.extend(pushed_filters(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_scans)
    return scans


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""

    def count_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_subtree(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            count_subtree(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return count_subtree(df._jdf.queryExecution().executedPlan())


def shuffled_columns(df: DataFrame) -> list[list[str]]:
    """Return the input column names of each shuffle exchange."""
    inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", physical_plan(df, "formatted")
    )
    return [re.findall(r"(\w+)#", columns) for columns in inputs]
