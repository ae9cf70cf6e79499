"""Time-series building blocks: bucketed aggregates and running totals.

Running totals use a window without partition key. That moves rows to one task,
which is only done after aggregation to one row per day or hour, so the window
sees at most a few thousand rows per year of history whatever the ledger size.
Per-key running totals partition by that key instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame,
    order: str,
    columns: dict[str, str],
    partition: list[str] | None = None,
    rows: bool = False,
) -> DataFrame:
    """Add cumulative sums `{new: source}` ordered by `order`.

    The default frame is RANGE from the start to the current row, so rows that
    share an `order` value share one total; `rows=True` gives a ROWS frame.
    """
    w = Window.partitionBy(*(partition or [])).orderBy(order)
    if rows:
        w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({new: F.sum(src).over(w) for new, src in columns.items()})


def conditional_sum(cond: Column, value: Column) -> Column:
    """Sum of value over rows meeting cond; NULL values and other rows add 0."""
    return F.sum(F.when(cond, F.coalesce(value, F.lit(0))).otherwise(F.lit(0)))


def extent(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: the number of rows and the min and max of each column."""
    aggs = [F.count(F.lit(1)).alias("days")]
    for c in columns:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.agg(*aggs)
