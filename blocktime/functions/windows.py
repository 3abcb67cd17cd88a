"""Window frame helpers and trailing aggregates that are cheaper than a full sliding frame."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count_if,
    lag,
    lit,
    rint,
    try_divide,
)

# Doubles sum integers exactly up to 2**53, which allows for 2**33 values of this magnitude.
_MAX_EXACT_VALUE = 2**20


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame over the whole partition that shares its sort with the other frames of ``window``."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def inexact_summands(column: str) -> Column:
    """Return an aggregate that counts values that are fractional or too large to sum without rounding error."""
    value = col(column)
    return count_if((value != rint(value)) | (F.abs(value) > _MAX_EXACT_VALUE))


def trailing_mean(
    column: str, window: WindowSpec, frame_size: int, exact_sums: bool
) -> Column:
    """Return the mean over the preceding ``frame_size`` rows, ignoring nulls; null if there are no values.

    Spark recomputes a sliding frame for every row but updates a running total incrementally. With ``exact_sums``
    (no :func:`inexact_summands`), the frame is therefore computed as the difference of two running totals.
    Otherwise the sliding frame is used, since one extreme outlier would corrupt every subsequent mean.
    """
    if not exact_sums:
        return avg(column).over(window.rowsBetween(-frame_size, -1))
    through_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    before_frame = window.rowsBetween(Window.unboundedPreceding, -frame_size - 1)
    total = F.sum(column).over(through_frame) - coalesce(
        F.sum(column).over(before_frame), lit(0)
    )
    count = F.count(column).over(through_frame) - F.count(column).over(before_frame)
    return try_divide(total, count)


def with_trailing_max(
    df: DataFrame, output_col: str, column: str, window: WindowSpec, frame_size: int
) -> DataFrame:
    """Add ``output_col`` with the maximum of ``column`` over the preceding ``frame_size`` rows.

    The frame is split into small, possibly overlapping blocks, reducing the cost per row to O(sqrt(frame_size)).
    """
    block_size = math.isqrt(frame_size)
    offsets = [
        *range(1, frame_size - block_size + 1, block_size),
        frame_size - block_size + 1,
    ]
    trailing_max = array_max(
        array(*(lag(output_col, offset).over(window) for offset in offsets))
    )
    return df.withColumn(
        output_col, F.max(column).over(window.rowsBetween(1 - block_size, 0))
    ).withColumn(output_col, trailing_max)
