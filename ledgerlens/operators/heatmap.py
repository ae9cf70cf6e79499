"""Weekday-by-hour heatmaps normalised by occurrence.

A cell is (weekday, hour of day) in UTC or in a named zone. Its value is the
total over the non-empty hourly buckets that fall in it, divided by how many
such buckets there are (its occurrence) and multiplied by the largest occurrence
of any cell, so that sparsely active cells are comparable with busy ones.

Input is an hourly series (one row per non-empty UTC hour), at most 24 rows a
day, so the one-task window for the largest occurrence is cheap at any scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.time import WEEKDAYS, local_wall_clock, utc_day, utc_hour_of_day


def weekday_hour_cells(hourly: DataFrame, hour_col: str, value: Column, tz: str | None = None) -> DataFrame:
    """Total and occurrence per (weekday 0..6, hour_of_day 0..23) cell.

    With `tz`, each UTC hour start is first converted to that zone's wall clock,
    so the repeated hour of an autumn clock change collects two buckets.
    """
    if tz is None:
        weekday = F.weekday(utc_day(hour_col))
        hod = utc_hour_of_day(hour_col)
    else:
        local = local_wall_clock(hour_col, tz)
        weekday = F.weekday(F.to_date(local))
        hod = F.hour(local)
    cells = hourly.select(
        weekday.alias("weekday"),
        hod.cast("bigint").alias("hour_of_day"),
        value.alias("value"),
    )
    return cells.groupBy("weekday", "hour_of_day").agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("occurrence")
    )


def normalised_pivot(cells: DataFrame, scale: float = 1.0) -> DataFrame:
    """Pivot cells to one row per hour_of_day and one column per weekday.

    value = total / occurrence * max(occurrence) / scale; a missing cell is 0.
    The weekday columns are fixed, so the pivot is a single conditional
    aggregation with no pass to discover values.
    """
    m = F.max("occurrence").over(Window.partitionBy())
    valued = cells.withColumn(
        "value",
        F.col("total").cast("double") / F.col("occurrence") * m / F.lit(scale),
    )
    cols = [
        F.coalesce(F.sum(F.when(F.col("weekday") == i, F.col("value"))), F.lit(0.0)).alias(name)
        for i, name in enumerate(WEEKDAYS)
    ]
    return valued.groupBy("hour_of_day").agg(*cols).orderBy("hour_of_day")
