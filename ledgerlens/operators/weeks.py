"""Friday-to-Thursday reporting weeks and Thursday balance snapshots.

Two numberings are in use and they are not interchangeable:

* the calendar numbering counts whole weeks from the first Friday present in a
  daily series (`week_number = 1 + floor(days / 7)`, days before the anchor in
  week 0, -1, ...), with the launch date forced into week 1;
* snapshot numbering counts Thursday rows of the balance series by position, so
  a Thursday without transfers shifts every later number.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.time import FRIDAY, THURSDAY, as_date


def week_label(n: Column | str) -> Column:
    """'Week ' followed by the number, sign kept; NULL for a NULL number."""
    col = F.col(n) if isinstance(n, str) else n
    return F.concat(F.lit("Week "), col.cast("string"))


def week_label_number(label: Column | str) -> Column:
    """The signed number in a label such as 'Week 10' or 'Week -1' (NULL without one)."""
    col = F.col(label) if isinstance(label, str) else label
    return F.regexp_extract(col, r"(-?[0-9]+)", 1).try_cast("bigint")


def order_by_week_label(df: DataFrame, label: str = "rep_week") -> DataFrame:
    """Rows in week order by their label, so 'Week 2' precedes 'Week 10'."""
    return df.orderBy(week_label_number(label).asc_nulls_last(), F.col(label))


def first_weekday(daily: DataFrame, date_col: str = "date", weekday: int = FRIDAY) -> Column:
    """Earliest date of the series falling on `weekday` (Monday = 0), as a window column.

    Used on a daily series only: the one-task window sees one row per day.
    """
    d = F.col(date_col)
    return F.min(F.when(F.weekday(d) == weekday, d)).over(Window.partitionBy())


def with_reporting_week(
    daily: DataFrame,
    date_col: str = "date",
    launch_date: str | date | None = None,
    week_start: int = FRIDAY,
) -> DataFrame:
    """Add `week_number` (bigint) and `rep_week` to a daily series.

    Without any `week_start` day in the series both are NULL. Division floors,
    so the seven days before the anchor are week 0.
    """
    anchor = first_weekday(daily, date_col, week_start)
    number = (F.lit(1) + F.floor(F.datediff(F.col(date_col), anchor) / F.lit(7))).cast("bigint")
    if launch_date is not None:
        number = F.when(
            anchor.isNotNull() & (F.col(date_col) == F.lit(as_date(launch_date))), F.lit(1).cast("bigint")
        ).otherwise(number)
    return daily.withColumn("week_number", number).withColumn("rep_week", week_label("week_number"))


def thursday_snapshots(
    daily_balance: DataFrame,
    launch_date: str | date | None = None,
    date_col: str = "date",
    value_col: str = "cumulative_balance",
    weekday: int = THURSDAY,
) -> DataFrame:
    """Balance at the close of each Thursday, numbered by position in date order.

    The launch date is dropped after the running balance was computed, so its
    flow still counts in later snapshots.
    """
    df = daily_balance
    if launch_date is not None:
        df = df.filter(F.col(date_col) != F.lit(as_date(launch_date)))
    df = df.filter(F.weekday(F.col(date_col)) == weekday)
    numbered = df.withColumn("week_number", F.row_number().over(Window.orderBy(date_col)).cast("bigint"))
    return numbered.select(
        "week_number",
        week_label("week_number").alias("rep_week"),
        F.col(date_col).alias("date"),
        F.col(value_col).alias("tvl"),
    )


def growth() -> Column:
    """Percentage change from the previous snapshot; 0 on week 1, NULL after a zero balance."""
    prev = F.lag("tvl").over(Window.orderBy("week_number"))
    change = F.try_divide(F.col("tvl") - prev, prev) * F.lit(100.0)
    return F.when(F.col("week_number") == 1, F.lit(0.0)).otherwise(change)
