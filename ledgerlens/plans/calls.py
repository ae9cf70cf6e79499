"""Call reports: transactions sent to a contract, by day, status, hour and function.

Every report counts each tx_hash once, with the values of its latest delivery
(ties: the delivery carrying a receipt), failed and pending calls included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import eth
from ledgerlens.functions.time import day_label, utc_day, utc_hour, weekday_name
from ledgerlens.operators.heatmap import normalised_pivot, weekday_hour_cells
from ledgerlens.operators.inputs import contract_calls, current_transactions
from ledgerlens.operators.series import running_total
from ledgerlens.plans.params import DEFAULTS, ReportParams
from ledgerlens.sources.tables import Ledger


def tx_daily_by_status(txs: DataFrame, address: str, deduplicated: bool = False) -> DataFrame:
    """Calls per UTC date and status (NULL is its own group), with a running total.

    The running total orders by date alone over a RANGE frame, so the rows of one
    date share the total over all statuses up to that date.
    """
    calls = contract_calls(txs, address, deduplicated=deduplicated)
    daily = calls.groupBy(utc_day("block_timestamp").alias("date"), "status").agg(
        F.count(F.lit(1)).alias("tx")
    )
    return running_total(daily, "date", {"cumulative_tx": "tx"}).select(
        "date", "status", "tx", F.col("cumulative_tx").cast("bigint").alias("cumulative_tx")
    ).orderBy("date", "status")


def tx_status_pivot(txs: DataFrame, address: str, deduplicated: bool = False) -> DataFrame:
    """One row per date: successful and failed calls (pending in neither) and the weekday name.

    Both count columns always exist, because the pivot values are fixed.
    """
    calls = contract_calls(txs, address, deduplicated=deduplicated)
    daily = calls.groupBy(utc_day("block_timestamp").alias("date")).agg(
        F.count_if(F.col("status") == "SUCCESS").alias("success"),
        F.count_if(F.col("status") == "FAIL").alias("fail"),
    )
    return daily.select("date", "success", "fail", weekday_name("date").alias("day")).orderBy("date")


def date_label(txs: DataFrame, address: str, deduplicated: bool = False) -> DataFrame:
    """Short labels such as '11-Aug' for every date of the daily call report."""
    dates = contract_calls(txs, address, deduplicated=deduplicated).select(
        utc_day("block_timestamp").alias("date")
    ).distinct()
    return dates.select("date", day_label("date").alias("label")).orderBy("date")


def tx_hourly(txs: DataFrame, address: str, deduplicated: bool = False) -> DataFrame:
    """Calls per UTC hour with at least one call; empty hours have no row."""
    calls = contract_calls(txs, address, deduplicated=deduplicated)
    return calls.groupBy(utc_hour("block_timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("tx")).orderBy(
        "hour"
    )


def tx_heatmap(hourly: DataFrame, tz: str | None = None) -> DataFrame:
    """Occurrence-normalised calls by weekday and hour of day, UTC or in zone `tz`."""
    return normalised_pivot(weekday_hour_cells(hourly, "hour", F.col("tx"), tz))


def contract_calls_daily(txs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Daily successful, failed and pending calls received by every recipient, with a running total.

    Partial aggregation per (to_address, date) runs before the shuffle, and the
    per-recipient window then sees at most one row per day.
    """
    current = current_transactions(txs, "to_address", "block_timestamp", deduplicated=deduplicated)
    daily = (
        current.filter(F.col("to_address").isNotNull())
        .groupBy("to_address", utc_day("block_timestamp").alias("date"))
        .agg(
            F.count_if(F.col("status") == "SUCCESS").alias("success"),
            F.count_if(F.col("status") == "FAIL").alias("fail"),
            F.count_if(F.col("status").isNull()).alias("pending"),
            F.count(F.lit(1)).alias("tx"),
        )
    )
    return running_total(daily, "date", {"cumulative_tx": "tx"}, partition=["to_address"]).withColumn(
        "cumulative_tx", F.col("cumulative_tx").cast("bigint")
    )


def caller_gas_fees_daily(txs: DataFrame, address: str, deduplicated: bool = False) -> DataFrame:
    """Daily network fees and gas paid by callers of one contract, split by outcome."""
    calls = contract_calls(txs, address, "from_address", "tx_fee", "gas_used", deduplicated=deduplicated)
    failed = F.col("status") == "FAIL"
    daily = calls.groupBy(utc_day("block_timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("tx"),
        F.count_if(failed).alias("failed"),
        F.coalesce(eth(F.sum("tx_fee")), F.lit(0.0)).alias("fees"),
        F.coalesce(eth(F.sum(F.when(failed, F.col("tx_fee")))), F.lit(0.0)).alias("failed_fees"),
        F.avg("gas_used").alias("avg_gas_used"),
        F.countDistinct("from_address").alias("callers"),
    )
    return daily.orderBy("date")


def function_failure_rates(txs: DataFrame, address: str, deduplicated: bool = False) -> DataFrame:
    """Calls and failure rate of one contract per called function signature."""
    calls = contract_calls(txs, address, "origin_function_signature", deduplicated=deduplicated)
    per_fn = calls.groupBy("origin_function_signature").agg(
        F.count(F.lit(1)).alias("tx"),
        F.count_if(F.col("status") == "FAIL").alias("failed"),
        F.count_if(F.col("status") == "SUCCESS").alias("succeeded"),
        F.min("block_timestamp").alias("first_call"),
        F.max("block_timestamp").alias("last_call"),
    )
    return per_fn.select(
        "origin_function_signature",
        "tx",
        "failed",
        "succeeded",
        F.try_divide(F.col("failed").cast("double"), (F.col("failed") + F.col("succeeded")).cast("double")).alias(
            "fail_rate"
        ),
        "first_call",
        "last_call",
    )


# ---- runners over a ledger folder -------------------------------------------------


def _ledger(spark: SparkSession, folder: str, params: ReportParams) -> tuple[Ledger, ReportParams]:
    ledger = Ledger.read(spark, folder)
    return ledger, params.resolved(ledger)


def run_tx_daily_by_status(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger, p = _ledger(spark, folder, params)
    return tx_daily_by_status(ledger.txs, p.address)


def run_tx_status_pivot(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger, p = _ledger(spark, folder, params)
    return tx_status_pivot(ledger.txs, p.address)


def run_date_label(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger, p = _ledger(spark, folder, params)
    return date_label(ledger.txs, p.address)


def run_tx_hourly(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger, p = _ledger(spark, folder, params)
    return tx_hourly(ledger.txs, p.address)


def run_tx_heatmap(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger, p = _ledger(spark, folder, params)
    return tx_heatmap(tx_hourly(ledger.txs, p.address))


def run_tx_heatmap_local(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger, p = _ledger(spark, folder, params)
    return tx_heatmap(tx_hourly(ledger.txs, p.address), p.tz)


def run_contract_calls_daily(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return contract_calls_daily(Ledger.read(spark, folder).txs)


def run_caller_gas_fees_daily(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger, p = _ledger(spark, folder, params)
    return caller_gas_fees_daily(ledger.txs, p.address)


def run_function_failure_rates(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger, p = _ledger(spark, folder, params)
    return function_failure_rates(ledger.txs, p.address)


# ---- the same reports as DuckDB SQL, for tests -------------------------------------

CURRENT_TRANSACTIONS_SQL = """
SELECT * FROM chain_txs
QUALIFY row_number() OVER (
  PARTITION BY tx_hash ORDER BY inserted_timestamp DESC, (status IS NULL) ASC, input_data ASC) = 1
"""

CONTRACT_CALLS_SQL = "SELECT * FROM (" + CURRENT_TRANSACTIONS_SQL + ") WHERE to_address = {address}"

TX_DAILY_BY_STATUS_SQL = (
    "WITH c AS (" + CONTRACT_CALLS_SQL + """),
d AS (SELECT CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS date, status, count(*) AS tx FROM c GROUP BY 1, 2)
SELECT date, status, CAST(tx AS BIGINT) AS tx,
       CAST(SUM(tx) OVER (ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_tx
FROM d ORDER BY date, status
"""
)

TX_STATUS_PIVOT_SQL = (
    "WITH c AS (" + CONTRACT_CALLS_SQL + """)
SELECT CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS date,
       CAST(count(*) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS success,
       CAST(count(*) FILTER (WHERE status = 'FAIL') AS BIGINT) AS fail,
       dayname(CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE)) AS day
FROM c GROUP BY 1, 4 ORDER BY 1
"""
)

DATE_LABEL_SQL = (
    "WITH c AS (" + CONTRACT_CALLS_SQL + """)
SELECT DISTINCT CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS date,
       strftime(CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE), '%d-%b') AS label
FROM c ORDER BY 1
"""
)

TX_HOURLY_SQL = (
    "WITH c AS (" + CONTRACT_CALLS_SQL + """)
SELECT date_trunc('hour', block_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, CAST(count(*) AS BIGINT) AS tx
FROM c GROUP BY 1 ORDER BY 1
"""
)

HEATMAP_SQL = """
WITH h AS ({hourly}),
cells AS (
  SELECT isodow(CAST({clock} AS DATE)) - 1 AS wd, CAST(hour({clock}) AS BIGINT) AS hour_of_day,
         SUM({value}) AS total, count(*) AS occ
  FROM h GROUP BY 1, 2
),
v AS (SELECT wd, hour_of_day, CAST(total AS DOUBLE) / occ * (SELECT max(occ) FROM cells) / {scale} AS value FROM cells)
SELECT hour_of_day,
  coalesce(sum(value) FILTER (WHERE wd = 0), 0) AS monday,
  coalesce(sum(value) FILTER (WHERE wd = 1), 0) AS tuesday,
  coalesce(sum(value) FILTER (WHERE wd = 2), 0) AS wednesday,
  coalesce(sum(value) FILTER (WHERE wd = 3), 0) AS thursday,
  coalesce(sum(value) FILTER (WHERE wd = 4), 0) AS friday,
  coalesce(sum(value) FILTER (WHERE wd = 5), 0) AS saturday,
  coalesce(sum(value) FILTER (WHERE wd = 6), 0) AS sunday
FROM v GROUP BY 1 ORDER BY 1
"""

UTC_CLOCK = "(hour AT TIME ZONE 'UTC')"
LOCAL_CLOCK = "(hour AT TIME ZONE '{tz}')"

TX_HEATMAP_SQL = HEATMAP_SQL.replace("{hourly}", TX_HOURLY_SQL).replace("{clock}", UTC_CLOCK).replace(
    "{value}", "tx"
).replace("{scale}", "1.0")

TX_HEATMAP_LOCAL_SQL = HEATMAP_SQL.replace("{hourly}", TX_HOURLY_SQL).replace("{clock}", LOCAL_CLOCK).replace(
    "{value}", "tx"
).replace("{scale}", "1.0")

CONTRACT_CALLS_DAILY_SQL = (
    "WITH c AS (" + CURRENT_TRANSACTIONS_SQL + """),
d AS (
  SELECT to_address, CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS date,
         count(*) FILTER (WHERE status = 'SUCCESS') AS success,
         count(*) FILTER (WHERE status = 'FAIL') AS fail,
         count(*) FILTER (WHERE status IS NULL) AS pending,
         count(*) AS tx
  FROM c WHERE to_address IS NOT NULL GROUP BY 1, 2
)
SELECT to_address, date, CAST(success AS BIGINT) AS success, CAST(fail AS BIGINT) AS fail,
       CAST(pending AS BIGINT) AS pending, CAST(tx AS BIGINT) AS tx,
       CAST(SUM(tx) OVER (PARTITION BY to_address ORDER BY date) AS BIGINT) AS cumulative_tx
FROM d
"""
)

CALLER_GAS_FEES_DAILY_SQL = (
    "WITH c AS (" + CONTRACT_CALLS_SQL + """)
SELECT CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS date,
       CAST(count(*) AS BIGINT) AS tx,
       CAST(count(*) FILTER (WHERE status = 'FAIL') AS BIGINT) AS failed,
       coalesce(CAST(sum(tx_fee) AS DOUBLE), 0) AS fees,
       coalesce(CAST(sum(tx_fee) FILTER (WHERE status = 'FAIL') AS DOUBLE), 0) AS failed_fees,
       avg(gas_used) AS avg_gas_used,
       CAST(count(DISTINCT from_address) AS BIGINT) AS callers
FROM c GROUP BY 1 ORDER BY 1
"""
)

FUNCTION_FAILURE_RATES_SQL = (
    "WITH c AS (" + CONTRACT_CALLS_SQL + """),
f AS (
  SELECT origin_function_signature, count(*) AS tx,
         count(*) FILTER (WHERE status = 'FAIL') AS failed,
         count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
         min(block_timestamp) AS first_call, max(block_timestamp) AS last_call
  FROM c GROUP BY 1
)
SELECT origin_function_signature, CAST(tx AS BIGINT) AS tx, CAST(failed AS BIGINT) AS failed,
       CAST(succeeded AS BIGINT) AS succeeded,
       CAST(failed AS DOUBLE) / NULLIF(failed + succeeded, 0) AS fail_rate, first_call, last_call
FROM f
"""
)
