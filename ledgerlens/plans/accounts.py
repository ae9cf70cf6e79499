"""Statements of every address that dealt with the contract, one line per transaction."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import NET_ETH, eth
from ledgerlens.operators.chunks import CHUNK, cut_in_order, in_chunk, of_split_groups
from ledgerlens.operators.inputs import contract_calls, contract_trades, contract_transfers
from ledgerlens.plans.calls import CONTRACT_CALLS_SQL
from ledgerlens.plans.params import DEFAULTS, ReportParams
from ledgerlens.plans.subjects import CONTRACT_TRADES_SQL
from ledgerlens.sources.tables import Ledger, normalize_address

ACCOUNT = ["account"]
LINE_ORDER = ["at", "tx_hash"]


def _amount(value: Column | str) -> Column:
    return F.coalesce(F.col(value) if isinstance(value, str) else value, F.lit(0)).cast(NET_ETH)


def account_lines(txs: DataFrame, traces: DataFrame, logs: DataFrame, address: str, since: str | datetime) -> DataFrame:
    """Exact amounts per account and transaction: at, paid, received, network_fee, shares.

    A call belongs to its sender, a transfer to the address on its other side, a trade
    to its trader. `since` limits only the trades. Transfers of the contract to itself
    change nothing and are left out.
    """
    a = normalize_address(address)
    calls = contract_calls(txs, a, "from_address", "tx_fee").select(
        F.lower("from_address").alias("account"), "tx_hash", F.col("block_timestamp").alias("at"), _amount("tx_fee").alias("network_fee")
    )
    paid_in = F.col("to_address") == a
    moves = contract_transfers(traces, a, extra=("tx_hash",)).filter(F.col("from_address") != F.col("to_address")).select(
        F.lower(F.when(paid_in, F.col("from_address")).otherwise(F.col("to_address"))).alias("account"),
        "tx_hash",
        F.col("block_timestamp").alias("at"),
        _amount(F.when(paid_in, F.col("eth_value"))).alias("paid"),
        _amount(F.when(~paid_in, F.col("eth_value"))).alias("received"),
    )
    signed = F.when(F.col("is_buy"), F.col("share_amount")).otherwise(-F.col("share_amount"))
    trades = contract_trades(logs, a, since, ["share_amount"], ("tx_hash",)).filter(F.col("share_amount").isNotNull()).select(
        F.col("trader").alias("account"), "tx_hash", F.col("block_timestamp").alias("at"), signed.alias("shares")
    )
    every = calls.unionByName(moves, allowMissingColumns=True).unionByName(trades, allowMissingColumns=True)
    return every.groupBy("account", "tx_hash").agg(
        F.min("at").alias("at"),
        *[_amount(F.sum(c)).alias(c) for c in ("paid", "received", "network_fee")],
        F.coalesce(F.sum("shares"), F.lit(0)).cast("decimal(38,0)").alias("shares"),
    )


def account_statements(lines: DataFrame, chunks: int | None = None) -> DataFrame:
    """The lines of `account_lines` with each account's running result: received less paid and network fees.

    Lines are ordered by time, then tx_hash. The running sum goes over chunks of the
    ordered lines, so the busiest account is no task's whole input; `chunks` sets
    their number.
    """
    change = F.col("received") - F.col("paid") - F.col("network_fee")
    cut = cut_in_order(lines.withColumn("change", _amount(change)), ACCOUNT, LINE_ORDER, "account-lines", chunks)
    sums = of_split_groups(cut, ACCOUNT).groupBy(*ACCOUNT, CHUNK).agg(_amount(F.sum("change")).alias("change"))
    earlier = Window.partitionBy(*ACCOUNT).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*ACCOUNT, CHUNK, F.sum("change").over(earlier).alias("before"))
    upto = in_chunk(ACCOUNT).orderBy(*LINE_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    running = cut.withColumn("running", F.sum("change").over(upto)).join(F.broadcast(before), [*ACCOUNT, CHUNK], "left")
    return running.select(
        "account",
        "tx_hash",
        "at",
        *[eth(c).alias(c) for c in ("paid", "received", "network_fee")],
        "shares",
        eth(_amount("running") + _amount("before")).alias("result"),
    )


def run_account_statements(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger = Ledger.read(spark, folder)
    p = params.resolved(ledger)
    return account_statements(account_lines(ledger.txs, ledger.traces, ledger.logs, p.address, p.since))


# The same report as DuckDB SQL, for tests.
ACCOUNT_STATEMENTS_SQL = (
    "WITH c AS (" + CONTRACT_CALLS_SQL + "), t AS ("
    + CONTRACT_TRADES_SQL.replace("SELECT DISTINCT", "SELECT DISTINCT tx_hash,")
    + """),
m AS (
  SELECT DISTINCT trace_id, tx_hash, block_timestamp, from_address, to_address, eth_value FROM value_traces
  WHERE tx_status = 'SUCCESS' AND from_address <> to_address AND (to_address = {address} OR from_address = {address})
),
u AS (
  SELECT lower(from_address) AS account, tx_hash, block_timestamp, 0 AS paid, 0 AS received, tx_fee AS fee, 0 AS shares FROM c
  UNION ALL SELECT lower(from_address), tx_hash, block_timestamp, eth_value, 0, 0, 0 FROM m WHERE to_address = {address}
  UNION ALL SELECT lower(to_address), tx_hash, block_timestamp, 0, eth_value, 0, 0 FROM m WHERE from_address = {address}
  UNION ALL SELECT trader, tx_hash, block_timestamp, 0, 0, 0, CASE WHEN is_buy THEN share_amount ELSE -share_amount END
  FROM t WHERE share_amount IS NOT NULL
),
g AS (
  SELECT account, tx_hash, min(block_timestamp) AS first_time, coalesce(sum(paid), 0) AS paid, coalesce(sum(received), 0) AS received,
         coalesce(sum(fee), 0) AS fee, coalesce(sum(shares), 0) AS shares
  FROM u GROUP BY ALL
)
SELECT account, tx_hash, first_time AS "at", CAST(paid AS DOUBLE) AS paid, CAST(received AS DOUBLE) AS received, CAST(fee AS DOUBLE) AS network_fee,
       CAST(shares AS DECIMAL(38,0)) AS shares,
       CAST(sum(received - paid - fee) OVER (PARTITION BY account ORDER BY first_time, tx_hash) AS DOUBLE) AS result
FROM g
"""
)
