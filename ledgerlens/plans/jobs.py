"""Jobs that write tables: curation, incremental merges, report sets and SQL.

Every job takes its output location as an argument; the `run_*` variants over a
ledger folder pick a fresh folder under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.inputs import contract_calls, contract_logs, contract_transfers
from ledgerlens.plans import balances, calls, trades, weekly
from ledgerlens.plans.params import DEFAULTS, ReportParams
from ledgerlens.sources.curate import curate_table, merge_new_arrivals
from ledgerlens.sources.sinks import read_report, write_report
from ledgerlens.sources.storage import new_work_dir
from ledgerlens.sources.tables import Ledger, normalize_address, read_table, table_path

# ---- curation ---------------------------------------------------------------------


def run_curate(spark: SparkSession, folder: str, table: str, target: str | None = None) -> DataFrame:
    """Curate one raw table of a ledger folder into `target`, as its new version on a rerun."""
    target = target or new_work_dir(spark, f"curated_{table}")
    return curate_table(spark, table_path(folder, table), table, target)


def run_curate_chain_txs(spark: SparkSession, folder: str) -> DataFrame:
    return run_curate(spark, folder, "chain_txs")


def run_curate_value_traces(spark: SparkSession, folder: str) -> DataFrame:
    return run_curate(spark, folder, "value_traces")


def run_curate_decoded_events(spark: SparkSession, folder: str) -> DataFrame:
    return run_curate(spark, folder, "decoded_events")


def run_incremental_merge(spark: SparkSession, folder: str, table: str, table_dir: str | None = None) -> DataFrame:
    """One run of the incremental merge of a raw table into its curated table."""
    table_dir = table_dir or new_work_dir(spark, f"merged_{table}")
    raw = read_table(spark, table_path(folder, table), table)
    return merge_new_arrivals(spark, raw, table, table_dir)


def run_incremental_merge_chain_txs(spark: SparkSession, folder: str) -> DataFrame:
    return run_incremental_merge(spark, folder, "chain_txs")


def run_incremental_merge_value_traces(spark: SparkSession, folder: str) -> DataFrame:
    return run_incremental_merge(spark, folder, "value_traces")


def run_incremental_merge_decoded_events(spark: SparkSession, folder: str) -> DataFrame:
    return run_incremental_merge(spark, folder, "decoded_events")


# ---- trade events with quarantine -------------------------------------------------


QUARANTINED = "quarantined"


def publish_trade_events(events: DataFrame, out_dir: str) -> tuple[str, str, str]:
    """Write parsed trades and, apart from them, logs whose payload is broken or NULL.

    One write partitioned by a quarantine flag, so the logs are scanned, parsed
    and deduplicated once. Returns the table folder, then the folders of the
    trades (quarantined=false) and of the quarantine (quarantined=true); a
    folder whose part has no rows is not created.
    """
    table = f"{out_dir}/trade_events"
    flag = F.coalesce(F.col("parse_ok") != F.lit(True), F.lit(True))
    events.withColumn(QUARANTINED, flag).write.mode("overwrite").partitionBy(QUARANTINED).parquet(table)
    return table, f"{table}/{QUARANTINED}=false", f"{table}/{QUARANTINED}=true"


def run_trade_events(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    """Parse the contract's logs, write trades and quarantine, and return both read back."""
    ledger = Ledger.read(spark, folder)
    p = params.resolved(ledger)
    events = trades.trade_events(ledger.logs, p.address)
    table, _, _ = publish_trade_events(events, new_work_dir(spark, "trade_events"))
    return spark.read.schema(events.schema).parquet(table).select(*events.columns)


# ---- report sink ------------------------------------------------------------------


def run_write_report(
    spark: SparkSession, folder: str, params: ReportParams = DEFAULTS, fmt: str = "parquet", path: str | None = None
) -> DataFrame:
    """Write the daily balance report in `fmt` and return it read back with its types."""
    ledger = Ledger.read(spark, folder)
    p = params.resolved(ledger)
    report = balances.tvl_daily(ledger.traces, p.address)
    path = path or new_work_dir(spark, f"tvl_daily_{fmt}")
    write_report(report, path, fmt)
    return read_report(spark, path, fmt, report)


# ---- caller SQL -------------------------------------------------------------------

# Daily balance of one contract in Spark SQL, as chained common table expressions.
# The UTC date is computed from epoch microseconds, so it does not follow the session time zone.
DAILY_BALANCE_SQL = """
WITH transfers AS (
  SELECT DISTINCT trace_id, block_timestamp, from_address, to_address, eth_value
  FROM value_traces
  WHERE tx_status = 'SUCCESS' AND (to_address = :address OR from_address = :address)
),
daily AS (
  SELECT date_from_unix_date(CAST(floor(unix_micros(block_timestamp) / 86400000000) AS INT)) AS date,
         CAST(SUM(CASE WHEN to_address = :address THEN coalesce(eth_value, 0) ELSE 0 END) AS DECIMAL(37,18)) AS inflow,
         CAST(SUM(CASE WHEN from_address = :address THEN coalesce(eth_value, 0) ELSE 0 END) AS DECIMAL(37,18)) AS outflow
  FROM transfers GROUP BY 1
),
running AS (
  SELECT date, inflow, outflow, inflow - outflow AS net,
         SUM(inflow - outflow) OVER (ORDER BY date) AS balance
  FROM daily
)
SELECT date, CAST(inflow AS DOUBLE) AS inflow, CAST(outflow AS DOUBLE) AS outflow,
       CAST(net AS DOUBLE) AS net_inflow, CAST(balance AS DOUBLE) AS cumulative_balance
FROM running ORDER BY date
"""


def ledger_sql(spark: SparkSession, ledger: Ledger, text: str, **params: object) -> DataFrame:
    """Run caller SQL (Spark dialect, CTEs allowed) over the ledger tables.

    The tables are visible as chain_txs, value_traces, decoded_events and
    address_labels; `:name` markers in the text take the keyword parameters.
    """
    ledger.txs.createOrReplaceTempView("chain_txs")
    ledger.traces.createOrReplaceTempView("value_traces")
    ledger.logs.createOrReplaceTempView("decoded_events")
    ledger.labels.createOrReplaceTempView("address_labels")
    return spark.sql(text, args=params or None)


def run_ledger_sql(
    spark: SparkSession, folder: str, params: ReportParams = DEFAULTS, text: str = DAILY_BALANCE_SQL
) -> DataFrame:
    """Run SQL over a ledger folder; by default the daily balance of the tracked contract.

    Caller SQL follows Spark SQL's rules, so functions such as to_date use the
    session time zone.
    """
    ledger = Ledger.read(spark, folder)
    p = params.resolved(ledger)
    return ledger_sql(spark, ledger, text, address=normalize_address(p.address))


# ---- report sets ------------------------------------------------------------------

# Reports of one set written at the same time.
REPORT_WRITERS = 8


def _stage(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def _stage_all(inputs: dict[str, DataFrame], out_dir: str, parallel: int = REPORT_WRITERS) -> dict[str, str]:
    """Write independent staged inputs under out_dir/<name> at the same time; return their paths."""
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(_stage, df, f"{out_dir}/{name}") for name, df in inputs.items()}
        return {name: f.result() for name, f in futures.items()}


def _write_all(
    spark: SparkSession, reports: dict[str, DataFrame], out_dir: str, parallel: int = REPORT_WRITERS
) -> DataFrame:
    """Write each report under out_dir/<name> and return (report, rows, path) read back.

    The reports are independent Spark jobs over the staged inputs, so they are
    submitted from a few threads at once and share the cluster's task slots.
    """
    paths = {name: f"{out_dir}/{name}" for name in reports}
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for done in [pool.submit(write_report, df, paths[name], "parquet") for name, df in reports.items()]:
            done.result()
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows", F.lit(path).alias("path")
        )
        for name, path in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def contract_report_job(
    spark: SparkSession, ledger: Ledger, out_dir: str, params: ReportParams = DEFAULTS
) -> DataFrame:
    """The daily, hourly and heatmap report set of one contract, each written as Parquet.

    The raw tables are scanned once. The contract's current calls and successful
    transfers (one row per identifier) and its logs' typed trade columns are staged
    under out_dir/_staging by three writes at the same time. Payloads are parsed
    there and nowhere else, and no report needs a further dedup shuffle.
    """
    p = params.resolved(ledger)
    a = normalize_address(p.address)
    staged = _stage_all(
        {
            "calls": contract_calls(ledger.txs, a, "from_address", "tx_fee", "gas_used", "origin_function_signature"),
            "transfers": contract_transfers(ledger.traces, a).withColumn("tx_status", F.lit("SUCCESS")),
            "trades": contract_logs(ledger.logs, a, p.since, ["is_buy", "eth_amount_wei", "protocol_fee_wei"]),
        },
        f"{out_dir}/_staging",
    )
    txs = spark.read.parquet(staged["calls"])
    traces = spark.read.parquet(staged["transfers"])
    typed = spark.read.parquet(staged["trades"])
    stats = trades.trade_stats(trades.trade_sums(typed, "date")).orderBy("date")
    hourly_sums = trades.volume_sums(typed, "hour")
    hourly_calls = calls.tx_hourly(txs, a, deduplicated=True)
    reports = {
        "tvl_daily": balances.tvl_daily(traces, a, deduplicated=True),
        "net_inflow_by_sign": balances.net_inflow_by_sign(traces, a, deduplicated=True),
        "tx_daily_by_status": calls.tx_daily_by_status(txs, a, deduplicated=True),
        "tx_status_pivot": calls.tx_status_pivot(txs, a, deduplicated=True),
        "tx_hourly": hourly_calls,
        "tx_heatmap": calls.tx_heatmap(hourly_calls),
        "tx_heatmap_local": calls.tx_heatmap(hourly_calls, p.tz),
        "caller_gas_fees_daily": calls.caller_gas_fees_daily(txs, a, deduplicated=True),
        "function_failure_rates": calls.function_failure_rates(txs, a, deduplicated=True),
        "trade_stats_daily": stats,
        "trade_count_share": trades.trade_count_share(stats),
        "trade_volume_share": trades.trade_volume_share(stats),
        "volume_fees_hourly": trades.hourly_volume(hourly_sums),
        "volume_fees_daily": trades.daily_volume(trades.volume_sums(typed, "date")),
        "volume_heatmap": trades.volume_pivot(hourly_sums),
        "volume_heatmap_local": trades.volume_pivot(hourly_sums, p.tz),
    }
    return _write_all(spark, reports, out_dir)


def weekly_report_job(
    spark: SparkSession, ledger: Ledger, out_dir: str, params: ReportParams = DEFAULTS
) -> DataFrame:
    """The Friday-to-Thursday weekly volume, fee, snapshot and growth reports, written as Parquet."""
    p = params.resolved(ledger)
    a = normalize_address(p.address)
    snapshots = weekly.tvl_weekly_snapshot(ledger.traces, a, p.launch_date)
    staged = _stage(snapshots, f"{out_dir}/_staging/snapshots")
    snaps = spark.read.parquet(staged)
    reports = {
        "reporting_week_calendar": weekly.reporting_week_calendar(ledger.logs, a, p.since, p.launch_date),
        "volume_fees_weekly": weekly.volume_fees_weekly(ledger.logs, a, p.since, p.launch_date),
        "tvl_weekly_snapshot": snaps,
        "tvl_weekly_growth": weekly.tvl_weekly_growth(snaps),
    }
    return _write_all(spark, reports, out_dir)


def run_contract_report_job(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return contract_report_job(spark, Ledger.read(spark, folder), new_work_dir(spark, "contract_reports"), params)


def run_weekly_report_job(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return weekly_report_job(spark, Ledger.read(spark, folder), new_work_dir(spark, "weekly_reports"), params)
