"""Share portfolios at weekly snapshots, valued at the last price known by then.

A snapshot is the end (24:00 UTC) of a Thursday. Positions and prices only change in
weeks with trades, so both are kept as one row per change; quiet weeks are filled in
at the end, when each position meets its subject's prices.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.time import THURSDAY, as_date, utc_day
from ledgerlens.operators.inputs import contract_trades
from ledgerlens.operators.joins import BROADCAST_MAX_ROWS, fits_broadcast, lookup
from ledgerlens.plans.params import DEFAULTS, ReportParams
from ledgerlens.plans.subjects import CONTRACT_TRADES_SQL
from ledgerlens.sources.storage import written
from ledgerlens.sources.tables import Ledger


def snapshot_of(day: Column) -> Column:
    """The Thursday at whose end a date is first part of a snapshot."""
    return F.date_add(day, F.pmod(F.lit(THURSDAY) - F.weekday(day), F.lit(7)))


def _weeks(first: Column, last: Column) -> Column:
    """Thursdays from first to last, both included; none if last is earlier."""
    return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 7 DAYS")))


def weekly_prices(trades: DataFrame, last: date) -> DataFrame:
    """Per subject its first snapshot and its price at every snapshot from then to `last`.

    One row per subject with an array of at most one price per week of history.
    """
    seq = F.struct("block_timestamp", "block_number", "event_index", "log_id")
    price = F.col("eth_amount_wei").cast("double") / F.col("share_amount").cast("double") / F.lit(1e18)
    changes = trades.groupBy("subject", snapshot_of(utc_day("block_timestamp")).alias("date")).agg(F.max_by(price, seq).alias("price"))
    by_date = Window.partitionBy("subject").orderBy("date")
    until = F.coalesce(F.date_sub(F.lead("date").over(by_date), 7), F.lit(last))
    every = changes.withColumn("until", until).select("subject", F.explode(_weeks(F.col("date"), F.col("until"))).alias("date"), "price")
    sorted_prices = F.sort_array(F.collect_list(F.struct("date", "price")))
    return every.groupBy("subject").agg(F.min("date").alias("priced_from"), sorted_prices["price"].alias("prices"))


def portfolio_value_weekly(trades: DataFrame, launch_date: str | date | None) -> DataFrame:
    """Every trader's portfolio at each weekly snapshot: subjects held, shares and value in ETH.

    Snapshots run from the first trade's date to the last one's, quiet Thursdays
    included, the launch date left out. A position is what a trader bought less what it
    sold of one subject so far; only positions above 0 count, each at the price of the
    subject's last trade by anyone, however old. Later trades change no earlier snapshot.
    Trades without a positive share amount are left out. `trades` is read three times
    and should be a written table.
    """
    sized = trades.filter(F.col("share_amount") > 0)
    day = utc_day("block_timestamp")
    # The last Thursday that is over by the last trade's date; without trades there are no rows to place.
    latest = sized.agg(F.max(day)).first()[0] or date(1970, 1, 1)
    last = latest - timedelta(days=(latest.weekday() - THURSDAY) % 7)
    signed = F.when(F.col("is_buy"), F.col("share_amount")).otherwise(-F.col("share_amount"))
    changes = sized.groupBy("trader", "subject", snapshot_of(day).alias("date")).agg(F.sum(signed).alias("change"))
    by_date = Window.partitionBy("trader", "subject").orderBy("date")
    positions = changes.select(
        "trader",
        "subject",
        "date",
        F.sum("change").over(by_date).cast("decimal(38,0)").alias("position"),
        F.coalesce(F.date_sub(F.lead("date").over(by_date), 7), F.lit(last)).alias("until"),
    ).filter((F.col("position") > 0) & (F.col("date") <= F.lit(last)))
    prices = weekly_prices(sized, last)
    first = sized.agg(F.min(day)).first()[0] or last
    # A subject's row holds 8 bytes a week; the row limit of a broadcast counts rows of 100 bytes.
    weeks = max((last - first).days // 7, 1)
    broadcast = fits_broadcast(prices, BROADCAST_MAX_ROWS // (1 + weeks // 12))
    priced = lookup(positions, prices, "subject", "inner", broadcast)
    held = priced.select("trader", "position", "prices", "priced_from", F.explode(_weeks(F.col("date"), F.col("until"))).alias("date"))
    week = (F.datediff("date", "priced_from") / F.lit(7)).cast("int")
    held = held.select("date", "trader", "position", (F.col("position").cast("double") * F.get("prices", week)).alias("value"))
    if launch_date is not None:
        held = held.filter(F.col("date") != F.lit(as_date(launch_date)))
    return held.groupBy("date", "trader").agg(
        F.count(F.lit(1)).alias("subjects"), F.sum("position").cast("decimal(38,0)").alias("shares"), F.sum("value").alias("value")
    )


def run_portfolio_value_weekly(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger = Ledger.read(spark, folder)
    p = params.resolved(ledger)
    trades = contract_trades(ledger.logs, p.address, p.since, ["share_amount"], ("block_number", "event_index"))
    return portfolio_value_weekly(written(trades, "typed-trades"), p.launch_date)


# The same report as DuckDB SQL, for tests. {launch_date} is an SQL date literal.
PORTFOLIO_VALUE_WEEKLY_SQL = (
    "WITH t AS (SELECT *, CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS day FROM ("
    + CONTRACT_TRADES_SQL
    + """) WHERE share_amount > 0),
snaps AS (
  SELECT CAST(d AS DATE) AS date FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS d FROM t)
  WHERE isodow(d) = 4 AND d <> {launch_date}
),
positions AS (
  SELECT s.date, t.trader, t.subject, sum(CASE WHEN is_buy THEN share_amount ELSE -share_amount END) AS position
  FROM snaps s JOIN t ON t.day <= s.date GROUP BY ALL HAVING position > 0
),
prices AS (
  SELECT s.date, t.subject,
         last(CAST(amount AS DOUBLE) / CAST(share_amount AS DOUBLE) / 1e18
              ORDER BY block_timestamp, block_number, event_index, log_id) AS price
  FROM snaps s JOIN t ON t.day <= s.date GROUP BY ALL
)
SELECT date, trader, count(*) AS subjects, CAST(sum(position) AS DECIMAL(38,0)) AS shares,
       sum(CAST(position AS DOUBLE) * price) AS value
FROM positions JOIN prices USING (date, subject) GROUP BY ALL
"""
)
