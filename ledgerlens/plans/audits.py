"""Checks that the ledger's tables agree, and how final a day's figures are.

`ledger_integrity_audit` compares transfers and logs with their transactions,
`trade_settlement_audit` compares trades with the ETH that moved, and
`report_restatements_daily` follows a day's figures as late rows arrive. Both audits
write the rows that fail to a table of their own.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import NET_ETH, eth, wei_to_eth
from ledgerlens.functions.time import utc_day
from ledgerlens.operators.inputs import contract_logs, contract_transfers
from ledgerlens.plans.params import DEFAULTS, ReportParams
from ledgerlens.plans.trades import CONTRACT_LOGS_SQL, TRADE_EVENTS_SQL
from ledgerlens.sources.storage import new_work_dir
from ledgerlens.sources.tables import Ledger, distinct_by_id, latest_deliveries, normalize_address

# ---- restatements ---------------------------------------------------------------------


def _wei(value: Column) -> Column:
    return F.coalesce(value, F.lit(0)).cast("decimal(38,0)")


def _eth(value: Column) -> Column:
    return F.coalesce(value, F.lit(0)).cast(NET_ETH)


def _received(address: str) -> Column:
    """A transfer's value received by the address less that sent by it (exact, before the sum)."""
    value = _eth(F.col("eth_value"))
    into = F.when(F.col("to_address") == address, value).otherwise(_eth(F.lit(0)))
    out = F.when(F.col("from_address") == address, value).otherwise(_eth(F.lit(0)))
    return into - out


def report_restatements_daily(logs: DataFrame, traces: DataFrame, address: str, since: str | datetime) -> DataFrame:
    """Each day's volume and net inflow as they were known on every day that rows for it arrived.

    Logs and transfers are those of the daily trade and balance reports. The rows are
    first summed per (date, known_on); the running sums then see one row for each day
    of arrival.
    """
    a = normalize_address(address)
    days = [utc_day("block_timestamp").alias("date"), utc_day("inserted_timestamp").alias("known_on")]
    arrived_logs = contract_logs(logs, a, since, ["eth_amount_wei"], ("inserted_timestamp",)).groupBy(*days).agg(
        F.count(F.lit(1)).alias("new_logs"), _wei(F.sum("eth_amount_wei")).alias("wei")
    )
    arrived_transfers = contract_transfers(traces, a, extra=("inserted_timestamp",)).groupBy(*days).agg(
        F.count(F.lit(1)).alias("new_transfers"), _eth(F.sum(_received(a))).alias("net")
    )
    sums = arrived_logs.unionByName(arrived_transfers, allowMissingColumns=True).groupBy("date", "known_on").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("new_logs", "new_transfers")],
        _wei(F.sum("wei")).alias("wei"),
        _eth(F.sum("net")).alias("net"),
    )
    known = Window.partitionBy("date").orderBy("known_on")
    return sums.select(
        "date",
        "known_on",
        "new_logs",
        "new_transfers",
        wei_to_eth(F.sum("wei").over(known)).alias("volume"),
        eth(F.sum("net").over(known)).alias("net_inflow"),
        F.lead("known_on").over(known).isNull().alias("is_final"),
    )


# ---- settlement of trades -------------------------------------------------------------

EXCEPTION = "exception"
EXCEPTIONS = ("no_trade", "unreadable", "mismatch")
_WEI_PER_ETH = Decimal(10**18)


def trade_settlement_audit(logs: DataFrame, traces: DataFrame, address: str) -> DataFrame:
    """Every transaction's trades against the ETH that the contract got or paid in it.

    expected_eth is what buyers pay less what sellers get, without fees, which only pass
    through the contract; it is null without a trade or if one lacks its side or amount.
    The verdict is 'settled' or 'mismatch' where both sides can be compared, else
    'unreadable', 'no_trade' (ETH moved without a trade) or 'idle' (neither).
    Amounts are compared as exact wei.
    """
    a = normalize_address(address)
    trades = contract_logs(logs, a, None, ["is_buy", "eth_amount_wei"], ("tx_hash", "event_name"))
    trades = trades.filter(F.col("event_name") == "Trade")
    wei = F.when(F.col("is_buy"), F.col("eth_amount_wei")).when(~F.col("is_buy"), -F.col("eth_amount_wei"))
    expected = trades.groupBy("tx_hash").agg(
        F.count(F.lit(1)).alias("trades"), F.count(wei).alias("readable"), F.sum(wei).cast("decimal(38,0)").alias("expected")
    )
    moved = contract_transfers(traces, a, extra=("tx_hash",)).groupBy("tx_hash").agg(_eth(F.sum(_received(a))).alias("actual"))
    both = expected.join(moved, "tx_hash", "full_outer").select(
        "tx_hash",
        F.coalesce("trades", F.lit(0)).cast("bigint").alias("trades"),
        F.when(F.col("readable") == F.col("trades"), F.col("expected")).alias("expected"),
        _eth(F.col("actual")).alias("actual"),
    )
    difference = (F.col("actual") * F.lit(_WEI_PER_ETH)).cast("decimal(38,0)") - F.col("expected")
    verdict = (
        F.when((F.col("trades") == 0) & (F.col("actual") == 0), "idle")
        .when(F.col("trades") == 0, "no_trade")
        .when(F.col("expected").isNull(), "unreadable")
        .when(difference == 0, "settled")
        .otherwise("mismatch")
    )
    return both.select(
        "tx_hash",
        "trades",
        wei_to_eth("expected").alias("expected_eth"),
        eth("actual").alias("actual_eth"),
        wei_to_eth(difference).alias("difference"),
        verdict.alias("verdict"),
    )


def publish_settlement(audit: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the audit once, its exceptions in a folder of their own: table, exceptions.

    Exceptions are the verdicts in EXCEPTIONS. Without any, their folder is not created.
    """
    table = f"{out_dir}/settlement"
    audit.withColumn(EXCEPTION, F.col("verdict").isin(*EXCEPTIONS)).write.partitionBy(EXCEPTION).parquet(table)
    return table, f"{table}/{EXCEPTION}=true"


# ---- agreement of the tables ----------------------------------------------------------

CHECKS = ["trace_has_tx", "trace_same_block", "trace_same_status", "top_value", "log_has_tx", "log_same_block", "log_succeeded"]
VIOLATED = "violated"


def integrity_outcomes(txs: DataFrame, traces: DataFrame, logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Transfers and logs checked against their transactions: check_name, record_id, checked.

    One row for each violation, with the trace_id or log_id, and one for all rows that
    pass a check, whose record_id is null; a task's partial count leaves one row of those.

    Transfers and logs meet their transactions by tx_hash, in one shuffle on either
    side. Repeated deliveries share it, so they are dropped after that shuffle.
    `deduplicated=True` is for tables that hold one row per identifier.
    """
    wanted = ["tx_hash", "block_number", "block_timestamp", "eth_value", "status", "inserted_timestamp", "input_data"]
    current = txs.select(*wanted)
    current = (current if deduplicated else latest_deliveries(current)).select(
        "tx_hash",
        F.col("block_number").alias("tx_block"),
        F.col("block_timestamp").alias("tx_time"),
        F.col("eth_value").alias("tx_value"),
        "status",
        F.lit(True).alias("known"),
    )
    shared = ["tx_hash", "block_number", "block_timestamp"]
    transfers = traces.select(F.lit(True).alias("is_trace"), F.col("trace_id").alias("record_id"), *shared, "trace_index", "tx_status", "eth_value")
    events = logs.select(F.lit(False).alias("is_trace"), F.col("log_id").alias("record_id"), *shared)
    records = transfers.unionByName(events, allowMissingColumns=True).repartition("tx_hash")
    rows = (records if deduplicated else distinct_by_id(records, "record_id")).join(current, "tx_hash", "left")

    trace, log = F.col("is_trace"), ~F.col("is_trace")
    known, finished = F.col("known").isNotNull(), F.col("status").isNotNull()
    same_block = (F.col("block_number") == F.col("tx_block")) & (F.col("block_timestamp") == F.col("tx_time"))
    top = known & (F.col("trace_index") == 0) & F.col("eth_value").isNotNull()
    # Each check: the rows that it applies to, and when they pass.
    checks = {
        "trace_has_tx": (trace, known),
        "trace_same_block": (trace & known, same_block),
        "trace_same_status": (trace & finished, F.col("tx_status") == F.col("status")),
        "top_value": (trace & top, F.col("eth_value") == F.col("tx_value")),
        "log_has_tx": (log, known),
        "log_same_block": (log & known, same_block),
        "log_succeeded": (log & finished, F.col("status") == "SUCCESS"),
    }

    def outcome(name: str, passes: Column) -> Column:
        failed = F.when(~F.coalesce(passes, F.lit(False)), F.col("record_id"))
        return F.struct(F.lit(name).alias("check_name"), failed.alias("record_id"))

    applied = [F.when(applies, outcome(name, passes)) for name, (applies, passes) in checks.items()]
    every = rows.select(F.explode(F.array_compact(F.array(*applied))).alias("outcome")).select("outcome.*")
    return every.groupBy("check_name", "record_id").agg(F.count(F.lit(1)).alias("checked"))


def publish_integrity(outcomes: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the outcomes once, violations (check_name, record_id) in a folder of their own: table, violations.

    Without any violation, their folder is not created.
    """
    table = f"{out_dir}/integrity"
    outcomes.withColumn(VIOLATED, F.col("record_id").isNotNull()).write.partitionBy(VIOLATED).parquet(table)
    return table, f"{table}/{VIOLATED}=true"


def ledger_integrity_audit(outcomes: DataFrame) -> DataFrame:
    """Rows checked and violations for each of the seven checks, also those that applied to no row."""
    names = outcomes.sparkSession.createDataFrame([(name, None, 0) for name in CHECKS], "check_name string, record_id long, checked long")
    violated = F.when(F.col("record_id").isNotNull(), F.col("checked")).otherwise(F.lit(0))
    return outcomes.unionByName(names).groupBy("check_name").agg(F.sum("checked").alias("checked"), F.sum(violated).alias("violations"))


# ---- runners over a ledger folder -----------------------------------------------------


def run_report_restatements_daily(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger = Ledger.read(spark, folder)
    p = params.resolved(ledger)
    return report_restatements_daily(ledger.logs, ledger.traces, p.address, p.since)


def run_trade_settlement_audit(
    spark: SparkSession, folder: str, params: ReportParams = DEFAULTS, out_dir: str | None = None
) -> DataFrame:
    """Write the settlement audit and its exceptions, and return all of it read back."""
    ledger = Ledger.read(spark, folder)
    audit = trade_settlement_audit(ledger.logs, ledger.traces, params.resolved(ledger).address)
    table, _ = publish_settlement(audit, out_dir or new_work_dir(spark, "settlement"))
    return spark.read.schema(audit.schema).parquet(table).select(*audit.columns)


def run_ledger_integrity_audit(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the violations and return the counts of all checks."""
    ledger = Ledger.read(spark, folder)
    outcomes = integrity_outcomes(ledger.txs, ledger.traces, ledger.logs)
    table, _ = publish_integrity(outcomes, out_dir or new_work_dir(spark, "integrity"))
    return ledger_integrity_audit(spark.read.schema(outcomes.schema).parquet(table).select(*outcomes.columns))


# ---- the same reports as DuckDB SQL, for tests ----------------------------------------

_TRANSFERS_SQL = """
SELECT DISTINCT trace_id, tx_hash, block_timestamp, inserted_timestamp,
       coalesce(CASE WHEN to_address = {address} THEN eth_value END, 0)
         - coalesce(CASE WHEN from_address = {address} THEN eth_value END, 0) AS net
FROM value_traces
WHERE tx_status = 'SUCCESS' AND (to_address = {address} OR from_address = {address})
"""

REPORT_RESTATEMENTS_DAILY_SQL = (
    "WITH a AS ("
    + CONTRACT_LOGS_SQL.replace("SELECT DISTINCT", "SELECT DISTINCT inserted_timestamp,")
    + "), b AS ("
    + _TRANSFERS_SQL
    + """),
u AS (
  SELECT block_timestamp, inserted_timestamp, 1 AS l, 0 AS t, amount, NULL AS net FROM a
  UNION ALL SELECT block_timestamp, inserted_timestamp, 0, 1, NULL, net FROM b
),
d AS (
  SELECT CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS date,
         CAST(inserted_timestamp AT TIME ZONE 'UTC' AS DATE) AS known_on,
         sum(l) AS l, sum(t) AS t, coalesce(sum(amount), 0) AS wei, coalesce(sum(net), 0) AS net
  FROM u GROUP BY ALL
)
SELECT date, known_on, CAST(l AS BIGINT) AS new_logs, CAST(t AS BIGINT) AS new_transfers,
       CAST(sum(wei) OVER w AS DOUBLE) / 1e18 AS volume, CAST(sum(net) OVER w AS DOUBLE) AS net_inflow,
       known_on = max(known_on) OVER (PARTITION BY date) AS is_final
FROM d WINDOW w AS (PARTITION BY date ORDER BY known_on)
"""
)

TRADE_SETTLEMENT_AUDIT_SQL = (
    "WITH e AS ("
    + TRADE_EVENTS_SQL
    + "), t AS ("
    + _TRANSFERS_SQL
    + """),
x AS (
  SELECT tx_hash, count(*) AS trades,
         CASE WHEN count(*) = count(CASE WHEN is_buy IS NOT NULL THEN eth_amount_wei END)
              THEN sum(CASE WHEN is_buy THEN eth_amount_wei ELSE -eth_amount_wei END) END AS expected
  FROM e WHERE event_name = 'Trade' GROUP BY 1
),
m AS (SELECT tx_hash, sum(net) AS actual FROM t GROUP BY 1),
b AS (
  SELECT tx_hash, coalesce(trades, 0) AS trades, expected, coalesce(actual, 0) AS actual,
         CAST(replace(CAST(coalesce(actual, 0) AS VARCHAR), '.', '') AS DECIMAL(38,0)) - expected AS difference
  FROM x FULL JOIN m USING (tx_hash)
)
SELECT tx_hash, CAST(trades AS BIGINT) AS trades, CAST(expected AS DOUBLE) / 1e18 AS expected_eth,
       CAST(actual AS DOUBLE) AS actual_eth, CAST(difference AS DOUBLE) / 1e18 AS difference,
       CASE WHEN trades = 0 AND actual = 0 THEN 'idle' WHEN trades = 0 THEN 'no_trade' WHEN expected IS NULL THEN 'unreadable'
            WHEN difference = 0 THEN 'settled' ELSE 'mismatch' END AS verdict
FROM b
"""
)

# {current} is the SQL that gives one current row per transaction.
LEDGER_INTEGRITY_AUDIT_SQL = """
WITH x AS (SELECT tx_hash, block_number AS b, block_timestamp AS s, eth_value AS v, status FROM ({current})),
t AS (
  SELECT t.*, x.tx_hash IS NOT NULL AS known, b, s, v, status
  FROM (SELECT DISTINCT ON (trace_id) * FROM value_traces) t LEFT JOIN x USING (tx_hash)
),
l AS (
  SELECT l.*, x.tx_hash IS NOT NULL AS known, b, s, status
  FROM (SELECT DISTINCT ON (log_id) * FROM decoded_events) l LEFT JOIN x USING (tx_hash)
),
c AS (
  SELECT 'trace_has_tx' AS check_name, true AS applies, known AS passes FROM t
  UNION ALL SELECT 'trace_same_block', known, block_number = b AND block_timestamp = s FROM t
  UNION ALL SELECT 'trace_same_status', status IS NOT NULL, tx_status = status FROM t
  UNION ALL SELECT 'top_value', known AND trace_index = 0 AND eth_value IS NOT NULL, eth_value = v FROM t
  UNION ALL SELECT 'log_has_tx', true, known FROM l
  UNION ALL SELECT 'log_same_block', known, block_number = b AND block_timestamp = s FROM l
  UNION ALL SELECT 'log_succeeded', status IS NOT NULL, status = 'SUCCESS' FROM l
)
SELECT check_name, count(*) FILTER (WHERE applies) AS checked,
       count(*) FILTER (WHERE applies AND NOT coalesce(passes, false)) AS violations
FROM c GROUP BY 1
"""
