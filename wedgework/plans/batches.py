"""Split a DataFrame into contiguous range batches without sorting it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx

from wedgework.functions.arithmetic import indicator


def batch_number(df: DataFrame, order_col: Column, num_batches: int) -> Column:
    """Return a zero-based index that splits rows into roughly equal batches by quantiles of numeric ``order_col``."""
    if num_batches < 1:
        raise ValueError("There must be at least one batch")
    probabilities = [(index + 1) / num_batches for index in range(num_batches)]
    upper_bounds = df.agg(percentile_approx(order_col, probabilities)).first()[0] or []
    return sum((indicator(order_col > bound) for bound in upper_bounds[:-1]), lit(0))
