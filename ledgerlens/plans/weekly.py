"""Weekly reports on the Friday-to-Thursday reporting calendar.

The calendar numbers weeks from the first Friday among the contract's trading
dates; the Thursday snapshots number the balance's Thursday rows by position.
See ledgerlens.operators.weeks for why the two must not be mixed.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import NET_ETH, eth, fixed2, percent_share, round_half_even, signed_percent2, wei_to_eth
from ledgerlens.functions.time import utc_day
from ledgerlens.operators.inputs import contract_trades
from ledgerlens.operators.series import running_total
from ledgerlens.operators.weeks import first_weekday, growth, order_by_week_label, thursday_snapshots, with_reporting_week
from ledgerlens.plans.balances import daily_flows_exact, tvl_daily
from ledgerlens.plans.params import DEFAULTS, ReportParams
from ledgerlens.plans.subjects import CONTRACT_TRADES_SQL
from ledgerlens.plans.trades import CONTRACT_LOGS_SQL, volume_fees_exact
from ledgerlens.sources.storage import written
from ledgerlens.sources.tables import Ledger


def reporting_week_calendar(
    logs: DataFrame, address: str, since: str | datetime, launch_date: str | date | None
) -> DataFrame:
    """Each trading date of the contract with its reporting week number and label."""
    dates = volume_fees_exact(logs, address, since, "date").select("date")
    return with_reporting_week(dates, "date", launch_date).select("date", "week_number", "rep_week").orderBy("date")


def _week_volume() -> list[Column]:
    """A week's volume and fees from its days' exact wei sums."""

    def total(wei: str) -> Column:
        return round_half_even(wei_to_eth(F.coalesce(F.sum(wei), F.lit(0).cast("decimal(38,0)"))))

    return [total("volume_wei").alias("volume"), total("fees_wei").alias("fees")]


def volume_fees_weekly(
    logs: DataFrame, address: str, since: str | datetime, launch_date: str | date | None
) -> DataFrame:
    """Volume and protocol fees per reporting week, rounded half-even to 2 decimals.

    Weeks add the days' exact wei sums (NULL as 0); the scaling and rounding
    come last. Rows are in week order, so 'Week 2' precedes 'Week 10'.
    """
    daily = with_reporting_week(volume_fees_exact(logs, address, since, "date"), "date", launch_date)
    weekly = daily.groupBy("week_number", "rep_week").agg(*_week_volume())
    return order_by_week_label(weekly.select("rep_week", "volume", "fees"))


def tvl_weekly_snapshot(
    traces: DataFrame, address: str, launch_date: str | date | None, deduplicated: bool = False
) -> DataFrame:
    """Running balance at the close of each Thursday, snapshots numbered by position."""
    return thursday_snapshots(tvl_daily(traces, address, deduplicated), launch_date).orderBy("week_number")


def tvl_weekly_growth(snapshots: DataFrame) -> DataFrame:
    """Percentage change between consecutive snapshots, with a two-line display label.

    The label shows the balance with two decimals and, after week 1 and when the
    change is defined, the signed change on a second line: '30.00\\n(-25.00%)'.
    """
    g = snapshots.withColumn("growth_pct", growth())
    second_line = F.when(
        (F.col("week_number") > 1) & F.col("growth_pct").isNotNull(),
        F.concat(F.lit("\n("), signed_percent2("growth_pct"), F.lit(")")),
    ).otherwise(F.lit(""))
    return g.select(
        "week_number", "rep_week", "date", "tvl", "growth_pct", F.concat(fixed2("tvl"), second_line).alias("label")
    ).orderBy("week_number")


def trader_cohort_retention_weekly(
    logs: DataFrame, address: str, since: str | datetime, launch_date: str | date | None
) -> DataFrame:
    """Traders grouped by their first reporting week, counted in each later week they trade.

    Trades are reduced to distinct (trader, week) pairs first, so a hot trader
    is at most one row per week before the per-trader window that finds its
    cohort. The calendar has one row per trading day; its size is bounded by the
    days of history, so it is broadcast.
    """
    calendar = reporting_week_calendar(logs, address, since, launch_date).select("date", "week_number")
    trades = contract_trades(logs, address, since).select(utc_day("block_timestamp").alias("date"), "trader")
    weeks = trades.join(F.broadcast(calendar), "date").select("trader", "week_number").distinct()
    with_cohort = weeks.withColumn("cohort_week", F.min("week_number").over(Window.partitionBy("trader")))
    counts = with_cohort.groupBy("cohort_week", "week_number").agg(F.count(F.lit(1)).alias("active_traders"))
    size = F.max(F.when(F.col("week_number") == F.col("cohort_week"), F.col("active_traders"))).over(
        Window.partitionBy("cohort_week")
    )
    return counts.withColumn("cohort_size", size).select(
        "cohort_week",
        "week_number",
        "active_traders",
        "cohort_size",
        (F.col("active_traders") / F.col("cohort_size") * F.lit(100.0)).alias("retention_pct"),
    ).orderBy("cohort_week", "week_number")


def weekly_scorecard(
    volume_daily: DataFrame, trades: DataFrame, flows_daily: DataFrame, launch_date: str | date | None
) -> DataFrame:
    """One row per reporting week: volume, fees, traders, new traders, closing balance and its growth.

    `volume_daily` holds the exact volume and fee sums per trading date (volume_fees_exact)
    and is read twice; `flows_daily` the exact net flows per date (daily_flows_exact).
    The closing balance is that at the end of the week's Thursday by the calendar,
    whether or not the day has transfers. Without a Friday among the dates there are no weeks.

    Trades are reduced to one row per trader and day before anything else. The windows
    without a key see one row per day or week of history.
    """
    days = with_reporting_week(volume_daily, "date", launch_date).withColumn("anchor", first_weekday(volume_daily))
    days = days.filter(F.col("week_number").isNotNull())
    weeks = days.groupBy("week_number", "rep_week").agg(*_week_volume(), F.min("anchor").alias("anchor"))

    active = trades.select("trader", utc_day("block_timestamp").alias("date")).distinct()
    active = active.withColumn("is_new", F.col("date") == F.min("date").over(Window.partitionBy("trader")))
    active = active.join(F.broadcast(days.select("date", "week_number")), "date")
    traders = active.groupBy("week_number", "trader").agg(F.max("is_new").alias("is_new")).groupBy("week_number").agg(
        F.count(F.lit(1)).alias("traders"), F.count_if("is_new").alias("new_traders")
    )

    # The weeks' last days take their place among the days with flows, and the running balance passes them all.
    close = F.date_add("anchor", (F.lit(7) * F.col("week_number") - 1).cast("int"))
    closes = weeks.select(close.alias("date"), F.lit(0).cast(NET_ETH).alias("net_inflow"), "week_number")
    series = flows_daily.select("date", F.col("net_inflow").cast(NET_ETH).alias("net_inflow"), F.lit(None).cast("bigint").alias("week_number"))
    balances = running_total(series.unionByName(closes), "date", {"balance": "net_inflow"}).filter("week_number IS NOT NULL")

    previous = F.lag("closing_balance").over(Window.orderBy("week_number"))
    first = F.row_number().over(Window.orderBy("week_number")) == 1
    joined = weeks.join(traders, "week_number", "left").join(balances.select("week_number", "balance"), "week_number")
    return joined.select(
        "week_number",
        "rep_week",
        "volume",
        "fees",
        F.coalesce("traders", F.lit(0)).cast("bigint").alias("traders"),
        F.coalesce("new_traders", F.lit(0)).cast("bigint").alias("new_traders"),
        eth("balance").alias("closing_balance"),
    ).withColumn(
        "balance_growth_pct", F.when(first, F.lit(0.0)).otherwise(percent_share(F.col("closing_balance") - previous, previous))
    ).orderBy("week_number")


# ---- runners over a ledger folder -------------------------------------------------


def _ledger(spark: SparkSession, folder: str, params: ReportParams) -> tuple[Ledger, ReportParams]:
    ledger = Ledger.read(spark, folder)
    return ledger, params.resolved(ledger)


def run_reporting_week_calendar(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger, p = _ledger(spark, folder, params)
    return reporting_week_calendar(ledger.logs, p.address, p.since, p.launch_date)


def run_volume_fees_weekly(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger, p = _ledger(spark, folder, params)
    return volume_fees_weekly(ledger.logs, p.address, p.since, p.launch_date)


def run_tvl_weekly_snapshot(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger, p = _ledger(spark, folder, params)
    return tvl_weekly_snapshot(ledger.traces, p.address, p.launch_date)


def run_tvl_weekly_growth(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger, p = _ledger(spark, folder, params)
    return tvl_weekly_growth(tvl_weekly_snapshot(ledger.traces, p.address, p.launch_date))


def run_trader_cohort_retention_weekly(
    spark: SparkSession, folder: str, params: ReportParams = DEFAULTS
) -> DataFrame:
    ledger, p = _ledger(spark, folder, params)
    return trader_cohort_retention_weekly(ledger.logs, p.address, p.since, p.launch_date)


def run_weekly_scorecard(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger, p = _ledger(spark, folder, params)
    volume = written(volume_fees_exact(ledger.logs, p.address, p.since, "date"), "volume-daily")
    trades = contract_trades(ledger.logs, p.address, p.since)
    return weekly_scorecard(volume, trades, daily_flows_exact(ledger.traces, p.address), p.launch_date)


# ---- the same reports as DuckDB SQL, for tests -------------------------------------
# {launch_date} is an SQL date literal.

REPORTING_WEEK_CALENDAR_SQL = """
WITH d AS (
  SELECT DISTINCT CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS date
  FROM decoded_events WHERE contract_address = {address} AND block_timestamp > {since}
),
a AS (SELECT min(date) FILTER (WHERE isodow(date) = 5) AS anchor FROM d),
w AS (
  SELECT date, CASE WHEN anchor IS NULL THEN NULL WHEN date = {launch_date} THEN 1
                    ELSE CAST(1 + floor(date_diff('day', anchor, date) / 7.0) AS BIGINT) END AS week_number
  FROM d, a
)
SELECT date, CAST(week_number AS BIGINT) AS week_number, 'Week ' || CAST(week_number AS VARCHAR) AS rep_week
FROM w ORDER BY date
"""

TVL_WEEKLY_SNAPSHOT_SQL = """
WITH tvl AS ({tvl_daily}),
th AS (SELECT * FROM tvl WHERE date <> {launch_date} AND isodow(date) = 4)
SELECT CAST(row_number() OVER (ORDER BY date) AS BIGINT) AS week_number,
       'Week ' || CAST(row_number() OVER (ORDER BY date) AS VARCHAR) AS rep_week,
       date, cumulative_balance AS tvl
FROM th ORDER BY date
"""

VOLUME_FEES_WEEKLY_SQL = (
    "WITH l AS (" + CONTRACT_LOGS_SQL + """),
d AS (SELECT CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS date, sum(amount) AS v, sum(fee) AS f FROM l GROUP BY 1),
a AS (SELECT min(date) FILTER (WHERE isodow(date) = 5) AS anchor FROM d),
w AS (
  SELECT d.*, CASE WHEN anchor IS NULL THEN NULL WHEN date = {launch_date} THEN 1
                   ELSE CAST(1 + floor(date_diff('day', anchor, date) / 7.0) AS BIGINT) END AS wk
  FROM d, a
),
g AS (SELECT wk, coalesce(sum(v), 0) AS v, coalesce(sum(f), 0) AS f FROM w GROUP BY wk)
SELECT 'Week ' || CAST(wk AS VARCHAR) AS rep_week,
       round_even(CAST(v AS DOUBLE) / 1e18 * 100, 0) / 100 AS volume,
       round_even(CAST(f AS DOUBLE) / 1e18 * 100, 0) / 100 AS fees
FROM g ORDER BY wk
"""
)

TRADER_COHORT_RETENTION_WEEKLY_SQL = (
    "WITH cal AS (" + REPORTING_WEEK_CALENDAR_SQL + "), t AS (" + CONTRACT_TRADES_SQL + """),
tw AS (
  SELECT DISTINCT t.trader, cal.week_number
  FROM t JOIN cal ON CAST(t.block_timestamp AT TIME ZONE 'UTC' AS DATE) = cal.date
),
c AS (SELECT trader, min(week_number) AS cohort_week FROM tw GROUP BY 1),
a AS (SELECT c.cohort_week, tw.week_number, count(*) AS active FROM tw JOIN c USING (trader) GROUP BY 1, 2),
s AS (SELECT cohort_week, count(*) AS size FROM c GROUP BY 1)
SELECT a.cohort_week, a.week_number, CAST(active AS BIGINT) AS active_traders, CAST(size AS BIGINT) AS cohort_size,
       CAST(active AS DOUBLE) / size * 100 AS retention_pct
FROM a JOIN s USING (cohort_week) ORDER BY 1, 2
"""
)

# {tvl_daily} is the SQL of the daily balance report.
WEEKLY_SCORECARD_SQL = (
    "WITH cal AS (" + REPORTING_WEEK_CALENDAR_SQL + "), vol AS (" + VOLUME_FEES_WEEKLY_SQL + "), t AS ("
    + CONTRACT_TRADES_SQL + """),
tvl AS ({tvl_daily}),
td AS (SELECT trader, CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS date FROM t),
f AS (SELECT trader, min(date) AS first FROM td GROUP BY 1),
act AS (
  SELECT week_number, count(DISTINCT trader) AS traders, count(DISTINCT CASE WHEN date = first THEN trader END) AS new_traders
  FROM td JOIN f USING (trader) JOIN cal USING (date) GROUP BY 1
),
w AS (
  SELECT DISTINCT week_number, rep_week,
         (SELECT min(date) FROM cal WHERE isodow(date) = 5) + CAST(7 * week_number - 1 AS INTEGER) AS close
  FROM cal WHERE week_number IS NOT NULL
),
b AS (
  SELECT w.*, coalesce((SELECT arg_max(cumulative_balance, date) FROM tvl WHERE tvl.date <= w.close), 0) AS balance FROM w
)
SELECT week_number, rep_week, volume, fees, coalesce(traders, 0) AS traders, coalesce(new_traders, 0) AS new_traders,
       balance AS closing_balance,
       CASE WHEN row_number() OVER (ORDER BY week_number) = 1 THEN 0
            ELSE (balance - lag(balance) OVER (ORDER BY week_number))
                 / NULLIF(lag(balance) OVER (ORDER BY week_number), 0) * 100 END AS balance_growth_pct
FROM b JOIN vol USING (rep_week) LEFT JOIN act USING (week_number) ORDER BY week_number
"""
)
