"""Trade reports from the tracked contract's event logs: counts, volume, fees, shares.

Logs of the contract after `since` (strict), one per log_id. Amounts are the
payload's integer wei, summed exactly as decimal(38,0) and scaled to ETH once.
`txn` counts every log, whatever its event name; buys and sells are the logs
whose isBuy reads true or false.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import percent_share, wei_to_eth
from ledgerlens.functions.time import utc_day, utc_hour, weekday_name
from ledgerlens.operators.heatmap import normalised_pivot, weekday_hour_cells
from ledgerlens.operators.inputs import contract_logs
from ledgerlens.operators.series import running_total
from ledgerlens.plans.params import DEFAULTS, ReportParams
from ledgerlens.plans.calls import HEATMAP_SQL, LOCAL_CLOCK, UTC_CLOCK
from ledgerlens.sources.tables import Ledger

TRADE_EVENT_COLUMNS = [
    "log_id",
    "tx_hash",
    "event_index",
    "block_timestamp",
    "event_name",
    "trader",
    "subject",
    "is_buy",
    "share_amount",
    "eth_amount_wei",
    "protocol_fee_wei",
    "subject_fee_wei",
    "supply",
    "parse_ok",
]


def trade_events(logs: DataFrame, address: str) -> DataFrame:
    """Typed trade columns of every log of one contract (all times), one per log_id.

    parse_ok is false for payload text that is not a JSON object and NULL for a
    NULL payload; such logs belong in quarantine.
    """
    fields = ["trader", "subject", "is_buy", "share_amount", "eth_amount_wei", "protocol_fee_wei",
              "subject_fee_wei", "supply"]
    parsed = contract_logs(
        logs, address, None, fields, extra=("tx_hash", "event_index", "event_name"), with_parse_ok=True
    )
    return parsed.select(*TRADE_EVENT_COLUMNS)


def trade_sums(trades: DataFrame, grain: str) -> DataFrame:
    """Exact counts and wei sums of typed log rows per UTC `hour` or `date`."""
    bucket = utc_hour("block_timestamp") if grain == "hour" else utc_day("block_timestamp")
    amount = F.col("eth_amount_wei")
    buy, sell = F.col("is_buy") == F.lit(True), F.col("is_buy") == F.lit(False)
    return trades.groupBy(bucket.alias(grain)).agg(
        F.count(F.lit(1)).alias("txn"),
        F.sum(amount).alias("volume_wei"),
        F.count(amount).alias("n_amount"),
        F.sum(F.when(buy, amount)).alias("buy_wei"),
        F.count(F.when(buy, amount)).alias("n_buy_amount"),
        F.count_if(buy).alias("buy_count"),
        F.sum(F.when(sell, amount)).alias("sell_wei"),
        F.count(F.when(sell, amount)).alias("n_sell_amount"),
        F.count_if(sell).alias("sell_count"),
    )


def trade_stats(sums: DataFrame) -> DataFrame:
    """The daily trade statistics from daily trade_sums."""
    return sums.select(
        "date",
        "txn",
        wei_to_eth("volume_wei").alias("volume"),
        F.try_divide(wei_to_eth("volume_wei"), F.col("n_amount")).alias("avg_volume"),
        F.coalesce(wei_to_eth("buy_wei"), F.lit(0.0)).alias("buy_vol"),
        "buy_count",
        F.try_divide(wei_to_eth("buy_wei"), F.col("n_buy_amount")).alias("avg_buy_vol"),
        F.coalesce(wei_to_eth("sell_wei"), F.lit(0.0)).alias("sell_vol"),
        "sell_count",
        F.try_divide(wei_to_eth("sell_wei"), F.col("n_sell_amount")).alias("avg_sell_vol"),
    )


def trade_stats_daily(logs: DataFrame, address: str, since: str | datetime) -> DataFrame:
    """Daily log count, volume and mean trade size: overall, buys and sells."""
    typed = contract_logs(logs, address, since, ["is_buy", "eth_amount_wei"])
    return trade_stats(trade_sums(typed, "date")).orderBy("date")


def trade_count_share(stats: DataFrame) -> DataFrame:
    """Buys and sells as percentages of each day's buys plus sells."""
    total = F.col("buy_count") + F.col("sell_count")
    return stats.select(
        "date",
        total.cast("bigint").alias("total_count"),
        percent_share("buy_count", total).alias("buy_count_pct"),
        percent_share("sell_count", total).alias("sell_count_pct"),
    )


def trade_volume_share(stats: DataFrame) -> DataFrame:
    """Buy and sell volume as percentages of each day's buy plus sell volume."""
    total = F.col("buy_vol") + F.col("sell_vol")
    return stats.select(
        "date",
        total.alias("total_vol"),
        percent_share("buy_vol", total).alias("buy_vol_pct"),
        percent_share("sell_vol", total).alias("sell_vol_pct"),
    )


def volume_sums(trades: DataFrame, grain: str) -> DataFrame:
    """Exact wei volume and fee sums of typed log rows per UTC `hour` or `date`."""
    bucket = utc_hour("block_timestamp") if grain == "hour" else utc_day("block_timestamp")
    return trades.groupBy(bucket.alias(grain)).agg(
        F.sum("eth_amount_wei").alias("volume_wei"), F.sum("protocol_fee_wei").alias("fees_wei")
    )


def volume_fees_exact(logs: DataFrame, address: str, since: str | datetime, grain: str) -> DataFrame:
    """volume_sums of one contract's logs."""
    return volume_sums(contract_logs(logs, address, since, ["eth_amount_wei", "protocol_fee_wei"]), grain)


def with_running_volume(sums: DataFrame, grain: str) -> DataFrame:
    """Volume and fees in ETH per bucket, each with a running total."""
    running = running_total(sums, grain, {"cum_volume_wei": "volume_wei", "cum_fees_wei": "fees_wei"})
    return running.select(
        grain,
        wei_to_eth("volume_wei").alias("volume"),
        wei_to_eth("fees_wei").alias("fees"),
        wei_to_eth("cum_volume_wei").alias("cumulative_volume"),
        wei_to_eth("cum_fees_wei").alias("cumulative_fees"),
    )


def hourly_volume(sums: DataFrame) -> DataFrame:
    """Hourly volume and protocol fees from hourly sums (running totals are NULL until a first value)."""
    return with_running_volume(sums, "hour").orderBy("hour")


def daily_volume(sums: DataFrame) -> DataFrame:
    """Daily volume and protocol fees from daily sums, with the weekday name."""
    return with_running_volume(sums, "date").withColumn("day_of_week", weekday_name("date")).orderBy("date")


def volume_pivot(hourly: DataFrame, tz: str | None = None) -> DataFrame:
    """Occurrence-normalised volume by weekday and hour of day from hourly sums, UTC or in zone `tz`.

    Cells add the hours' exact wei sums (a NULL hour counts 0) and are scaled
    to ETH after normalisation.
    """
    value = F.coalesce(F.col("volume_wei"), F.lit(0).cast("decimal(38,0)"))
    return normalised_pivot(weekday_hour_cells(hourly, "hour", value, tz), scale=1e18)


def volume_fees_hourly(logs: DataFrame, address: str, since: str | datetime) -> DataFrame:
    """hourly_volume of one contract's logs."""
    return hourly_volume(volume_fees_exact(logs, address, since, "hour"))


def volume_fees_daily(logs: DataFrame, address: str, since: str | datetime) -> DataFrame:
    """daily_volume of one contract's logs."""
    return daily_volume(volume_fees_exact(logs, address, since, "date"))


def volume_heatmap(logs: DataFrame, address: str, since: str | datetime, tz: str | None = None) -> DataFrame:
    """volume_pivot of one contract's logs."""
    return volume_pivot(volume_fees_exact(logs, address, since, "hour"), tz)


def payload_quality_daily(logs: DataFrame, address: str) -> DataFrame:
    """Per day, the contract's logs with NULL, broken or incomplete payloads (all times).

    parse_ok is NULL exactly for a NULL payload, so the payload text itself never
    has to travel through the dedup shuffle.
    """
    df = contract_logs(
        logs, address, None, ["is_buy", "eth_amount_wei", "protocol_fee_wei"], extra=("event_name",),
        with_parse_ok=True,
    )
    trade = F.col("event_name") == "Trade"
    valid_trade = trade & (F.col("parse_ok") == F.lit(True))
    daily = df.groupBy(utc_day("block_timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("logs"),
        F.count_if(F.col("parse_ok").isNull()).alias("null_payload"),
        F.count_if(F.col("parse_ok") == F.lit(False)).alias("invalid_json"),
        F.count_if(trade).alias("trades"),
        F.count_if(valid_trade & F.col("eth_amount_wei").isNull()).alias("missing_eth_amount"),
        F.count_if(valid_trade & F.col("is_buy").isNull()).alias("missing_is_buy"),
        F.count_if(valid_trade & F.col("protocol_fee_wei").isNull()).alias("missing_protocol_fee"),
    )
    return daily.orderBy("date")


# ---- runners over a ledger folder -------------------------------------------------


def _ledger(spark: SparkSession, folder: str, params: ReportParams) -> tuple[Ledger, ReportParams]:
    ledger = Ledger.read(spark, folder)
    return ledger, params.resolved(ledger)


def run_trade_events(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger, p = _ledger(spark, folder, params)
    return trade_events(ledger.logs, p.address)


def run_trade_stats_daily(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger, p = _ledger(spark, folder, params)
    return trade_stats_daily(ledger.logs, p.address, p.since)


def run_trade_count_share(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger, p = _ledger(spark, folder, params)
    return trade_count_share(trade_stats_daily(ledger.logs, p.address, p.since))


def run_trade_volume_share(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger, p = _ledger(spark, folder, params)
    return trade_volume_share(trade_stats_daily(ledger.logs, p.address, p.since))


def run_volume_fees_hourly(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger, p = _ledger(spark, folder, params)
    return volume_fees_hourly(ledger.logs, p.address, p.since)


def run_volume_fees_daily(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger, p = _ledger(spark, folder, params)
    return volume_fees_daily(ledger.logs, p.address, p.since)


def run_volume_heatmap(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger, p = _ledger(spark, folder, params)
    return volume_heatmap(ledger.logs, p.address, p.since)


def run_volume_heatmap_local(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger, p = _ledger(spark, folder, params)
    return volume_heatmap(ledger.logs, p.address, p.since, p.tz)


def run_payload_quality_daily(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger, p = _ledger(spark, folder, params)
    return payload_quality_daily(ledger.logs, p.address)


# ---- the same reports as DuckDB SQL, for tests -------------------------------------
# {since} is an SQL timestamptz literal. Payload keys are read only from a valid
# JSON object; amounts must be plain integer text, quoted or bare.

def json_object_sql(expr: str) -> str:
    """expr, evaluated only where decoded_log is a valid JSON object (else NULL)."""
    return (
        "CASE WHEN json_valid(decoded_log) THEN CASE WHEN json_type(decoded_log) = 'OBJECT' "
        f"THEN {expr} END END"
    )


def wei_field_sql(key: str) -> str:
    text = f"json_extract_string(decoded_log, '$.{key}')"
    return json_object_sql(f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS DECIMAL(38,0)) END")


IS_BUY_SQL = json_object_sql(
    "CASE json_extract_string(decoded_log, '$.isBuy') WHEN 'true' THEN true WHEN 'false' THEN false END"
)

CONTRACT_LOGS_SQL = f"""
SELECT DISTINCT log_id, block_timestamp, event_name, decoded_log,
       {wei_field_sql('ethAmount')} AS amount, {wei_field_sql('protocolEthAmount')} AS fee, {IS_BUY_SQL} AS is_buy
FROM decoded_events
WHERE contract_address = {{address}} AND block_timestamp > {{since}}
"""

TRADE_STATS_DAILY_SQL = (
    "WITH l AS (" + CONTRACT_LOGS_SQL + """)
SELECT CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS date,
       CAST(count(*) AS BIGINT) AS txn,
       CAST(sum(amount) AS DOUBLE) / 1e18 AS volume,
       CAST(sum(amount) AS DOUBLE) / 1e18 / NULLIF(count(amount), 0) AS avg_volume,
       coalesce(CAST(sum(amount) FILTER (WHERE is_buy) AS DOUBLE) / 1e18, 0) AS buy_vol,
       CAST(count(*) FILTER (WHERE is_buy) AS BIGINT) AS buy_count,
       CAST(sum(amount) FILTER (WHERE is_buy) AS DOUBLE) / 1e18
         / NULLIF(count(amount) FILTER (WHERE is_buy), 0) AS avg_buy_vol,
       coalesce(CAST(sum(amount) FILTER (WHERE NOT is_buy) AS DOUBLE) / 1e18, 0) AS sell_vol,
       CAST(count(*) FILTER (WHERE NOT is_buy) AS BIGINT) AS sell_count,
       CAST(sum(amount) FILTER (WHERE NOT is_buy) AS DOUBLE) / 1e18
         / NULLIF(count(amount) FILTER (WHERE NOT is_buy), 0) AS avg_sell_vol
FROM l GROUP BY 1 ORDER BY 1
"""
)

TRADE_COUNT_SHARE_SQL = (
    "WITH s AS (" + TRADE_STATS_DAILY_SQL + """)
SELECT date, buy_count + sell_count AS total_count,
       CAST(buy_count AS DOUBLE) / NULLIF(buy_count + sell_count, 0) * 100 AS buy_count_pct,
       CAST(sell_count AS DOUBLE) / NULLIF(buy_count + sell_count, 0) * 100 AS sell_count_pct
FROM s
"""
)

TRADE_VOLUME_SHARE_SQL = (
    "WITH s AS (" + TRADE_STATS_DAILY_SQL + """)
SELECT date, buy_vol + sell_vol AS total_vol,
       buy_vol / NULLIF(buy_vol + sell_vol, 0) * 100 AS buy_vol_pct,
       sell_vol / NULLIF(buy_vol + sell_vol, 0) * 100 AS sell_vol_pct
FROM s
"""
)

VOLUME_FEES_HOURLY_EXACT_SQL = (
    "WITH l AS (" + CONTRACT_LOGS_SQL + """)
SELECT date_trunc('hour', block_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
       sum(amount) AS volume_wei, sum(fee) AS fees_wei
FROM l GROUP BY 1
"""
)

VOLUME_FEES_HOURLY_SQL = (
    "WITH h AS (" + VOLUME_FEES_HOURLY_EXACT_SQL + """)
SELECT hour, CAST(volume_wei AS DOUBLE) / 1e18 AS volume, CAST(fees_wei AS DOUBLE) / 1e18 AS fees,
       CAST(sum(volume_wei) OVER (ORDER BY hour) AS DOUBLE) / 1e18 AS cumulative_volume,
       CAST(sum(fees_wei) OVER (ORDER BY hour) AS DOUBLE) / 1e18 AS cumulative_fees
FROM h ORDER BY hour
"""
)

VOLUME_FEES_DAILY_SQL = (
    "WITH l AS (" + CONTRACT_LOGS_SQL + """),
d AS (SELECT CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS date, sum(amount) AS v, sum(fee) AS f FROM l GROUP BY 1)
SELECT date, CAST(v AS DOUBLE) / 1e18 AS volume, CAST(f AS DOUBLE) / 1e18 AS fees,
       CAST(sum(v) OVER (ORDER BY date) AS DOUBLE) / 1e18 AS cumulative_volume,
       CAST(sum(f) OVER (ORDER BY date) AS DOUBLE) / 1e18 AS cumulative_fees,
       dayname(date) AS day_of_week
FROM d ORDER BY date
"""
)

PAYLOAD_QUALITY_DAILY_SQL = (
    """WITH l AS (
SELECT DISTINCT log_id, block_timestamp, event_name, decoded_log,
       coalesce(""" + json_object_sql("true") + """, false) AS ok,
       """
    + wei_field_sql("ethAmount")
    + " AS amount, "
    + wei_field_sql("protocolEthAmount")
    + " AS fee, "
    + IS_BUY_SQL
    + """ AS is_buy
FROM decoded_events WHERE contract_address = {address})
SELECT CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS date,
       CAST(count(*) AS BIGINT) AS logs,
       CAST(count(*) FILTER (WHERE decoded_log IS NULL) AS BIGINT) AS null_payload,
       CAST(count(*) FILTER (WHERE decoded_log IS NOT NULL AND NOT ok) AS BIGINT) AS invalid_json,
       CAST(count(*) FILTER (WHERE event_name = 'Trade') AS BIGINT) AS trades,
       CAST(count(*) FILTER (WHERE event_name = 'Trade' AND ok AND amount IS NULL) AS BIGINT) AS missing_eth_amount,
       CAST(count(*) FILTER (WHERE event_name = 'Trade' AND ok AND is_buy IS NULL) AS BIGINT) AS missing_is_buy,
       CAST(count(*) FILTER (WHERE event_name = 'Trade' AND ok AND fee IS NULL) AS BIGINT) AS missing_protocol_fee
FROM l GROUP BY 1 ORDER BY 1
"""
)

HEATMAP_VOLUME_SQL = (
    HEATMAP_SQL.replace("{hourly}", VOLUME_FEES_HOURLY_EXACT_SQL)
    .replace("{clock}", UTC_CLOCK)
    .replace("{value}", "coalesce(volume_wei, 0)")
    .replace("{scale}", "1e18")
)

HEATMAP_VOLUME_LOCAL_SQL = (
    HEATMAP_SQL.replace("{hourly}", VOLUME_FEES_HOURLY_EXACT_SQL)
    .replace("{clock}", LOCAL_CLOCK)
    .replace("{value}", "coalesce(volume_wei, 0)")
    .replace("{scale}", "1e18")
)


def _text_field_sql(key: str) -> str:
    return json_object_sql(f"json_extract_string(decoded_log, '$.{key}')")


TRADE_EVENTS_SQL = f"""
SELECT DISTINCT log_id, tx_hash, event_index, block_timestamp, event_name,
       lower({_text_field_sql('trader')}) AS trader, lower({_text_field_sql('subject')}) AS subject,
       {IS_BUY_SQL} AS is_buy,
       {wei_field_sql('shareAmount')} AS share_amount, {wei_field_sql('ethAmount')} AS eth_amount_wei,
       {wei_field_sql('protocolEthAmount')} AS protocol_fee_wei, {wei_field_sql('subjectEthAmount')} AS subject_fee_wei,
       {wei_field_sql('supply')} AS supply,
       CASE WHEN decoded_log IS NOT NULL THEN coalesce({json_object_sql('true')}, false) END AS parse_ok
FROM decoded_events WHERE contract_address = {{address}}
"""
