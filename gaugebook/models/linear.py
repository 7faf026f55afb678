"""Least-squares regression over a whole DataFrame, in a single aggregation."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, ridge: float
) -> Column:
    """Fit a ridge regression of ``label_col`` on ``feature_cols`` and return the prediction expression.

    Only the sums of products are collected to the driver. ``ridge`` is the L2 regularization strength,
    relative to each feature's scale. If ``df`` is empty, the prediction is zero.
    """
    columns = [*feature_cols, label_col]
    pairs = [(i, j) for i in range(len(feature_cols)) for j in range(i, len(columns))]
    sums = df.selectExpr(
        *(f"sum(`{columns[i]}` * `{columns[j]}`)" for i, j in pairs)
    ).first()
    products = np.zeros((len(columns), len(columns)))
    for (i, j), total in zip(pairs, sums):
        products[i, j] = products[j, i] = total or 0.0
    gram, rhs = products[:-1, :-1], products[:-1, -1]
    weights = np.linalg.lstsq(gram + ridge * np.diag(np.diag(gram)), rhs, rcond=None)[0]
    return sum(
        (F.col(name) * float(weight) for name, weight in zip(feature_cols, weights)),
        F.lit(0.0),
    )
