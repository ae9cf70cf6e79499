"""Value-flow reports: daily inflow, outflow and running balance (total value locked).

All of them start from successful value transfers, one row per trace_id. Sums
stay exact decimals through the running balance and become doubles at the end.

The *_SQL constants state the same reports in DuckDB SQL over the raw tables;
`{address}` stands for an SQL expression giving the lower-case contract address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import NET_ETH, eth, net
from ledgerlens.functions.time import utc_day
from ledgerlens.operators.inputs import contract_logs, contract_transfers, successful_transfers
from ledgerlens.operators.joins import fits_broadcast, lookup
from ledgerlens.operators.series import conditional_sum, extent, running_total
from ledgerlens.plans.params import DEFAULTS, ReportParams
from ledgerlens.plans.trades import wei_field_sql
from ledgerlens.sources.schemas import ETH
from ledgerlens.sources.tables import Ledger, label_matches, normalize_address


def zero_eth():
    return F.lit(0).cast(ETH)


TVL_COLUMNS = ["date", "inflow", "outflow", "net_inflow", "cumulative_balance"]


def daily_flows_exact(traces: DataFrame, address: str, deduplicated: bool = False) -> DataFrame:
    """Per UTC date: exact inflow, outflow and net flow of one address (decimals)."""
    a = normalize_address(address)
    t = contract_transfers(traces, a, deduplicated)
    daily = t.groupBy(utc_day("block_timestamp").alias("date")).agg(
        conditional_sum(F.col("to_address") == a, F.col("eth_value")).cast(NET_ETH).alias("inflow"),
        conditional_sum(F.col("from_address") == a, F.col("eth_value")).cast(NET_ETH).alias("outflow"),
    )
    return daily.withColumn("net_inflow", net("inflow", "outflow"))


def tvl_daily(traces: DataFrame, address: str, deduplicated: bool = False) -> DataFrame:
    """Daily inflow, outflow, net flow and running balance of one contract.

    A self-transfer counts as both inflow and outflow. The running balance
    spans all history.
    """
    daily = running_total(
        daily_flows_exact(traces, address, deduplicated), "date", {"cumulative_balance": "net_inflow"}
    )
    return daily.select(
        "date",
        eth("inflow").alias("inflow"),
        eth("outflow").alias("outflow"),
        eth("net_inflow").alias("net_inflow"),
        eth("cumulative_balance").alias("cumulative_balance"),
    ).orderBy("date")


def net_inflow_by_sign(traces: DataFrame, address: str, deduplicated: bool = False) -> DataFrame:
    """Days tagged 'positive' or 'negative' by their exact net flow; zero days dropped."""
    daily = daily_flows_exact(traces, address, deduplicated).filter(F.col("net_inflow") != 0)
    return daily.select(
        "date",
        F.when(F.col("net_inflow") > 0, F.lit("positive")).otherwise(F.lit("negative")).alias("direction"),
        eth("net_inflow").alias("net_inflow"),
    ).orderBy("date")


def series_extent(tvl: DataFrame) -> DataFrame:
    """Number of days and the extremes of net flow and balance, for chart limits."""
    return extent(tvl, ["net_inflow", "cumulative_balance"]).select(
        F.col("days").cast("bigint").alias("days"),
        F.col("min_net_inflow"),
        F.col("max_net_inflow"),
        F.col("min_cumulative_balance").alias("min_balance"),
        F.col("max_cumulative_balance").alias("max_balance"),
    )


def contract_balances_daily(traces: DataFrame) -> DataFrame:
    """Daily inflow, outflow and running balance of every address.

    Each transfer becomes two signed rows (received by its recipient, sent by
    its sender). Partial aggregation per (address, date) happens before the
    shuffle, so a hot address costs one partial row per input split and day.
    """
    t = successful_transfers(traces, "block_timestamp", "from_address", "to_address", "eth_value")
    value = F.coalesce(F.col("eth_value"), zero_eth())
    sides = t.select(
        utc_day("block_timestamp").alias("date"),
        F.explode(
            F.array(
                F.struct(F.col("to_address").alias("address"), value.alias("received"), zero_eth().alias("sent")),
                F.struct(F.col("from_address").alias("address"), zero_eth().alias("received"), value.alias("sent")),
            )
        ).alias("s"),
    ).select("date", "s.address", "s.received", "s.sent")
    daily = sides.groupBy("address", "date").agg(
        F.sum("received").cast(NET_ETH).alias("inflow"), F.sum("sent").cast(NET_ETH).alias("outflow")
    )
    daily = daily.withColumn("net_inflow", net("inflow", "outflow"))
    daily = running_total(daily, "date", {"cumulative_balance": "net_inflow"}, partition=["address"])
    return daily.select(
        "address",
        "date",
        eth("inflow").alias("inflow"),
        eth("outflow").alias("outflow"),
        eth("net_inflow").alias("net_inflow"),
        eth("cumulative_balance").alias("cumulative_balance"),
    )


def labelled_flows_daily(traces: DataFrame, labels: DataFrame, broadcast_labels: bool | None = None) -> DataFrame:
    """Daily ETH into and out of labelled contracts, grouped by label type.

    Transfers are first reduced to one row per (day, sender, receiver) with
    their value and count (a map-side partial aggregation, so a hot address is
    one partial row per task and counterpart). Each pair then looks up the
    label type of both ends (operators.joins.lookup: broadcast under a row
    bound, else salted) and counts once for each distinct type among them:
    as inflow when its receiver has the type, as outflow when its sender has
    it. Every transfer is in exactly one pair, so the pair counts add up to
    the distinct transfers of each day and type.
    """
    t = successful_transfers(traces, "block_timestamp", "from_address", "to_address", "eth_value")
    pairs = t.groupBy(utc_day("block_timestamp").alias("date"), "from_address", "to_address").agg(
        F.sum(F.coalesce(F.col("eth_value"), zero_eth())).alias("value"),
        F.count(F.lit(1)).alias("transfers"),
    )
    typed = labels.select("address", "label_type")
    if broadcast_labels is None:
        broadcast_labels = fits_broadcast(typed)
    types = typed.dropDuplicates(["address"])
    receivers = types.select(F.col("address").alias("to_address"), F.col("label_type").alias("to_type"))
    senders = types.select(F.col("address").alias("from_address"), F.col("label_type").alias("from_type"))
    ends = lookup(lookup(pairs, receivers, "to_address", broadcast=broadcast_labels),
                  senders, "from_address", broadcast=broadcast_labels)
    sides = ends.filter(F.col("to_type").isNotNull() | F.col("from_type").isNotNull()).select(
        "date", "value", "transfers", "to_type", "from_type",
        F.explode(F.array_distinct(F.array_compact(F.array("to_type", "from_type")))).alias("label_type"),
    )
    zero = zero_eth()
    daily = sides.groupBy("date", "label_type").agg(
        F.sum(F.when(F.col("to_type") == F.col("label_type"), F.col("value")).otherwise(zero))
        .cast(NET_ETH).alias("inflow"),
        F.sum(F.when(F.col("from_type") == F.col("label_type"), F.col("value")).otherwise(zero))
        .cast(NET_ETH).alias("outflow"),
        F.sum("transfers").alias("transfers"),
    )
    return daily.select(
        "date",
        "label_type",
        eth("inflow").alias("inflow"),
        eth("outflow").alias("outflow"),
        eth(net("inflow", "outflow")).alias("net_inflow"),
        F.col("transfers").cast("bigint").alias("transfers"),
    )


def fee_reconciliation_daily(
    logs: DataFrame, traces: DataFrame, labels: DataFrame, address: str, fee_sink_label: str
) -> DataFrame:
    """Protocol fees reported in trade logs against ETH paid to the fee sink, per day.

    Both sides are aggregated to one row per day before the full outer join,
    so the join handles at most one row per day and side.
    """
    a = normalize_address(address)
    logged = contract_logs(logs, a, None, ["protocol_fee_wei"], extra=("event_name",))
    log_side = logged.groupBy(utc_day("block_timestamp").alias("date")).agg(
        F.sum("protocol_fee_wei").alias("log_fees_wei"),
        F.count_if((F.col("event_name") == "Trade") & F.col("protocol_fee_wei").isNull()).alias("missing_fee_logs"),
    )
    sinks = labels.filter(label_matches(fee_sink_label)).select(F.col("address").alias("to_address")).distinct()
    # Payments are summed per (day, receiver) before the sink lookup, so the join
    # sees one row per receiver and day even though every fee goes to one sink.
    paid = successful_transfers(
        traces.filter(F.col("from_address") == a), "block_timestamp", "to_address", "eth_value"
    ).groupBy(utc_day("block_timestamp").alias("date"), "to_address").agg(F.sum("eth_value").alias("eth_value"))
    # the sinks are a subset of the labels, so the label count bounds their size
    small = fits_broadcast(labels.select("address"))
    trace_side = lookup(paid, sinks, "to_address", "left_semi", broadcast=small).groupBy("date").agg(
        F.sum("eth_value").alias("trace_fees_eth")
    )
    both = log_side.join(trace_side, "date", "full_outer")
    log_fees = F.coalesce(F.col("log_fees_wei").cast("double") / F.lit(1e18), F.lit(0.0))
    trace_fees = F.coalesce(F.col("trace_fees_eth").cast("double"), F.lit(0.0))
    return both.select(
        "date",
        log_fees.alias("log_fees"),
        trace_fees.alias("trace_fees"),
        (log_fees - trace_fees).alias("difference"),
        F.coalesce(F.col("missing_fee_logs"), F.lit(0)).cast("bigint").alias("missing_fee_logs"),
    ).orderBy("date")


# ---- runners over a ledger folder -------------------------------------------------


def _ledger(spark: SparkSession, folder: str, params: ReportParams) -> tuple[Ledger, ReportParams]:
    ledger = Ledger.read(spark, folder)
    return ledger, params.resolved(ledger)


def run_tvl_daily(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger, p = _ledger(spark, folder, params)
    return tvl_daily(ledger.traces, p.address)


def run_net_inflow_by_sign(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger, p = _ledger(spark, folder, params)
    return net_inflow_by_sign(ledger.traces, p.address)


def run_series_extent(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger, p = _ledger(spark, folder, params)
    return series_extent(tvl_daily(ledger.traces, p.address))


def run_contract_balances_daily(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return contract_balances_daily(Ledger.read(spark, folder).traces)


def run_labelled_flows_daily(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger = Ledger.read(spark, folder)
    return labelled_flows_daily(ledger.traces, ledger.labels)


def run_fee_reconciliation_daily(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger, p = _ledger(spark, folder, params)
    return fee_reconciliation_daily(ledger.logs, ledger.traces, ledger.labels, p.address, p.fee_sink_label)


# ---- the same reports as DuckDB SQL, for tests -------------------------------------

TRANSFERS_OF_ADDRESS_SQL = """
SELECT DISTINCT trace_id, block_timestamp, from_address, to_address, eth_value
FROM value_traces
WHERE tx_status = 'SUCCESS' AND (to_address = {address} OR from_address = {address})
"""

TVL_DAILY_SQL = (
    "WITH t AS (" + TRANSFERS_OF_ADDRESS_SQL + """),
d AS (
  SELECT CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS date,
         SUM(CASE WHEN to_address = {address} THEN coalesce(eth_value, 0) ELSE 0 END) AS inflow,
         SUM(CASE WHEN from_address = {address} THEN coalesce(eth_value, 0) ELSE 0 END) AS outflow
  FROM t GROUP BY 1
)
SELECT date, CAST(inflow AS DOUBLE) AS inflow, CAST(outflow AS DOUBLE) AS outflow,
       CAST(inflow - outflow AS DOUBLE) AS net_inflow,
       CAST(SUM(inflow - outflow) OVER (ORDER BY date) AS DOUBLE) AS cumulative_balance
FROM d ORDER BY date
"""
)

NET_INFLOW_BY_SIGN_SQL = (
    "WITH t AS (" + TRANSFERS_OF_ADDRESS_SQL + """),
d AS (
  SELECT CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS date,
         SUM(CASE WHEN to_address = {address} THEN coalesce(eth_value, 0) ELSE 0 END)
       - SUM(CASE WHEN from_address = {address} THEN coalesce(eth_value, 0) ELSE 0 END) AS net
  FROM t GROUP BY 1
)
SELECT date, CASE WHEN net > 0 THEN 'positive' ELSE 'negative' END AS direction,
       CAST(net AS DOUBLE) AS net_inflow
FROM d WHERE net <> 0 ORDER BY date
"""
)

SERIES_EXTENT_SQL = (
    "WITH tvl AS (" + TVL_DAILY_SQL + """)
SELECT CAST(count(*) AS BIGINT) AS days, min(net_inflow) AS min_net_inflow, max(net_inflow) AS max_net_inflow,
       min(cumulative_balance) AS min_balance, max(cumulative_balance) AS max_balance
FROM tvl
"""
)

CONTRACT_BALANCES_DAILY_SQL = """
WITH t AS (
  SELECT DISTINCT trace_id, block_timestamp, from_address, to_address, coalesce(eth_value, 0) AS v
  FROM value_traces WHERE tx_status = 'SUCCESS'
),
s AS (
  SELECT to_address AS address, block_timestamp, v AS received, 0 AS sent FROM t
  UNION ALL
  SELECT from_address AS address, block_timestamp, 0 AS received, v AS sent FROM t
),
d AS (
  SELECT address, CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS date,
         SUM(received) AS inflow, SUM(sent) AS outflow
  FROM s GROUP BY 1, 2
)
SELECT address, date, CAST(inflow AS DOUBLE) AS inflow, CAST(outflow AS DOUBLE) AS outflow,
       CAST(inflow - outflow AS DOUBLE) AS net_inflow,
       CAST(SUM(inflow - outflow) OVER (PARTITION BY address ORDER BY date) AS DOUBLE) AS cumulative_balance
FROM d
"""

LABELLED_FLOWS_DAILY_SQL = """
WITH t AS (
  SELECT DISTINCT trace_id, block_timestamp, from_address, to_address, coalesce(eth_value, 0) AS v
  FROM value_traces WHERE tx_status = 'SUCCESS'
),
s AS (
  SELECT trace_id, to_address AS address, block_timestamp, v AS received, 0 AS sent FROM t
  UNION ALL
  SELECT trace_id, from_address AS address, block_timestamp, 0 AS received, v AS sent FROM t
)
SELECT CAST(s.block_timestamp AT TIME ZONE 'UTC' AS DATE) AS date, l.label_type,
       CAST(SUM(received) AS DOUBLE) AS inflow, CAST(SUM(sent) AS DOUBLE) AS outflow,
       CAST(SUM(received) - SUM(sent) AS DOUBLE) AS net_inflow,
       CAST(count(DISTINCT trace_id) AS BIGINT) AS transfers
FROM s JOIN address_labels l ON l.address = s.address
GROUP BY 1, 2
"""

FEE_RECONCILIATION_DAILY_SQL = """
WITH l AS (
  SELECT DISTINCT log_id, block_timestamp, event_name, {fee} AS fee
  FROM decoded_events WHERE contract_address = {address}
),
ld AS (
  SELECT CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS date, sum(fee) AS f,
         count(*) FILTER (WHERE event_name = 'Trade' AND fee IS NULL) AS missing
  FROM l GROUP BY 1
),
t AS (
  SELECT DISTINCT trace_id, block_timestamp, eth_value FROM value_traces
  WHERE tx_status = 'SUCCESS' AND from_address = {address}
    AND to_address IN (SELECT address FROM address_labels WHERE lower(trim(label)) = 'keys market: fee sink')
),
td AS (SELECT CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS date, sum(eth_value) AS p FROM t GROUP BY 1)
SELECT coalesce(ld.date, td.date) AS date,
       coalesce(CAST(f AS DOUBLE) / 1e18, 0) AS log_fees,
       coalesce(CAST(p AS DOUBLE), 0) AS trace_fees,
       coalesce(CAST(f AS DOUBLE) / 1e18, 0) - coalesce(CAST(p AS DOUBLE), 0) AS difference,
       CAST(coalesce(missing, 0) AS BIGINT) AS missing_fee_logs
FROM ld FULL OUTER JOIN td ON ld.date = td.date ORDER BY 1
""".replace("{fee}", wei_field_sql("protocolEthAmount"))
