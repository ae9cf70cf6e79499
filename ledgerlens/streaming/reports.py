"""Contract reports maintained from the raw tables read as streams.

Rows arrive in arrival order (inserted_timestamp) and may belong to a block days
in the past. Each stream

1. drops repeated deliveries by identifier. Files may be read in any order and a
   backfill may be months old, so identifiers are remembered for good; the
   RocksDB state store keeps them on disk;
2. keeps exact per-bucket sums in a streaming aggregation whose state has one
   row per day or hour, so a late row restates its bucket;
3. in each micro-batch, turns the complete bucket table into the report
   (running totals, ETH doubles) and publishes it as a new committed version.

Progress and state live in the checkpoint folder, so a stopped query resumes
without losing or double-counting rows, and a replayed micro-batch republishes
the same version.

Transactions need more: a later delivery of a tx_hash replaces the earlier one,
moving the call from one (date, status) group to another. A state per tx_hash
gives -1/+1 moves, which each micro-batch adds to the previous version of the
daily counts, giving the version of that batch id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.numeric import NET_ETH, eth, net
from ledgerlens.functions.payload import parse_trade_payload, trade_fields
from ledgerlens.functions.time import utc_day, utc_instant
from ledgerlens.operators.series import conditional_sum, running_total
from ledgerlens.plans.params import DEFAULTS, ReportParams
from ledgerlens.plans.trades import hourly_volume, trade_stats, trade_sums, volume_sums
from ledgerlens.sources.schemas import SCHEMAS
from ledgerlens.sources.storage import commit, new_work_dir, read_committed, version_folder
from ledgerlens.sources.tables import Ledger, normalize_address, table_path


def _schema(first: tuple[str, T.DataType], *rest: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in (first, *rest)])


_D = T.DoubleType()
_L = T.LongType()

# Published report schemas (what the committed versions hold).
TVL_SCHEMA = _schema(
    ("date", T.DateType()), ("inflow", _D), ("outflow", _D), ("net_inflow", _D), ("cumulative_balance", _D)
)
TRADE_STATS_SCHEMA = _schema(
    ("date", T.DateType()), ("txn", _L), ("volume", _D), ("avg_volume", _D), ("buy_vol", _D), ("buy_count", _L),
    ("avg_buy_vol", _D), ("sell_vol", _D), ("sell_count", _L), ("avg_sell_vol", _D),
)
VOLUME_FEES_SCHEMA = _schema(
    ("hour", T.TimestampType()), ("volume", _D), ("fees", _D), ("cumulative_volume", _D), ("cumulative_fees", _D)
)


def arrival_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table read as a stream of files, with its declared schema.

    The last character of the path becomes a one-letter glob so that a single
    Parquet file is accepted as well as a folder of files.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    p = path.rstrip("/")
    return reader.parquet(f"{p[:-1]}[{p[-1]}]")


def _publisher(spark: SparkSession, table_dir: str, finish: Callable[[DataFrame], DataFrame]):
    """foreachBatch function publishing finish(complete bucket table) as version batch_id."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = version_folder(table_dir, batch_id + 1)
        finish(batch).write.mode("overwrite").parquet(out)
        commit(spark, table_dir, batch_id + 1, [out], None)

    return publish


NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def _run(query_df: DataFrame, mode: str, sink, checkpoint: str, available_now: bool = True) -> None:
    """Start one stream into its publisher and wait for it.

    A micro-batch without new rows would only publish the complete bucket table
    again unchanged. Such batches are switched off for this query (a query keeps
    the settings it was started with), and the caller's session setting is put
    back right after the start.
    """
    writer = query_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer
    conf = query_df.sparkSession.conf
    before = conf.get(NO_DATA_BATCHES, None)
    conf.set(NO_DATA_BATCHES, "false")
    try:
        q = writer.start()
    finally:
        if before is None:
            conf.unset(NO_DATA_BATCHES)
        else:
            conf.set(NO_DATA_BATCHES, before)
    q.awaitTermination()


# ---- value flows ------------------------------------------------------------------


def tvl_buckets(stream: DataFrame, address: str) -> DataFrame:
    """Exact daily inflow and outflow of one address from a stream of value transfers."""
    a = normalize_address(address)
    t = stream.filter(
        (F.col("tx_status") == "SUCCESS") & ((F.col("to_address") == a) | (F.col("from_address") == a))
    ).select("trace_id", "block_timestamp", "from_address", "to_address", "eth_value")
    return t.dropDuplicates(["trace_id"]).groupBy(utc_day("block_timestamp").alias("date")).agg(
        conditional_sum(F.col("to_address") == a, F.col("eth_value")).cast(NET_ETH).alias("inflow"),
        conditional_sum(F.col("from_address") == a, F.col("eth_value")).cast(NET_ETH).alias("outflow"),
    )


def finish_tvl(buckets: DataFrame) -> DataFrame:
    daily = buckets.withColumn("net_inflow", net("inflow", "outflow"))
    daily = running_total(daily, "date", {"cumulative_balance": "net_inflow"})
    return daily.select(
        "date", eth("inflow").alias("inflow"), eth("outflow").alias("outflow"),
        eth("net_inflow").alias("net_inflow"), eth("cumulative_balance").alias("cumulative_balance"),
    )


def stream_tvl_daily(spark: SparkSession, source: str, address: str, out_dir: str, **opts) -> DataFrame:
    """Maintain the daily balance report from value transfers read as a stream."""
    stream = arrival_stream(spark, source, "value_traces", opts.get("max_files_per_trigger"))
    _run(tvl_buckets(stream, address), "complete", _publisher(spark, f"{out_dir}/table", finish_tvl),
         f"{out_dir}/checkpoint", opts.get("available_now", True))
    return read_committed(spark, f"{out_dir}/table", TVL_SCHEMA)


# ---- trades -----------------------------------------------------------------------


def _contract_log_stream(stream: DataFrame, address: str, since, fields: list[str]) -> DataFrame:
    """The stream's counterpart of contract_logs: typed log rows, each log_id once."""
    a = normalize_address(address)
    df = stream.filter(F.col("contract_address") == a)
    if since is not None:
        df = df.filter(F.col("block_timestamp") > F.lit(utc_instant(since)))
    parsed = parse_trade_payload(F.col("decoded_log"))
    typed = trade_fields(parsed, fields)
    return df.select("log_id", "block_timestamp", *[c.alias(k) for k, c in typed.items()]).dropDuplicates(["log_id"])


def stream_trade_stats_daily(
    spark: SparkSession, source: str, address: str, since, out_dir: str, **opts
) -> DataFrame:
    """Maintain the daily trade statistics from event logs read as a stream."""
    stream = arrival_stream(spark, source, "decoded_events", opts.get("max_files_per_trigger"))
    typed = _contract_log_stream(stream, address, since, ["is_buy", "eth_amount_wei"])
    _run(trade_sums(typed, "date"), "complete",
         _publisher(spark, f"{out_dir}/table", trade_stats), f"{out_dir}/checkpoint",
         opts.get("available_now", True))
    return read_committed(spark, f"{out_dir}/table", TRADE_STATS_SCHEMA)


def stream_volume_fees_hourly(
    spark: SparkSession, source: str, address: str, since, out_dir: str, **opts
) -> DataFrame:
    """Maintain hourly volume and fees with running totals from event logs read as a stream."""
    stream = arrival_stream(spark, source, "decoded_events", opts.get("max_files_per_trigger"))
    typed = _contract_log_stream(stream, address, since, ["eth_amount_wei", "protocol_fee_wei"])
    _run(volume_sums(typed, "hour"), "complete",
         _publisher(spark, f"{out_dir}/table", hourly_volume), f"{out_dir}/checkpoint",
         opts.get("available_now", True))
    return read_committed(spark, f"{out_dir}/table", VOLUME_FEES_SCHEMA)


# ---- transactions -----------------------------------------------------------------

def tx_status_moves(stream: DataFrame, address: str) -> DataFrame:
    """Per-tx_hash state turning deliveries into moves between (date, status) groups.

    Every delivery enters the state, wherever it goes, because a later delivery of a
    transaction may name another recipient and an older one may be read later. The
    current delivery is the latest arrival, then one with a receipt; remaining ties are
    broken on the values. The state is a streaming aggregate: a transaction's different
    deliveries, each marked with the micro-batch that brought it. The time of a
    micro-batch is logged with it, so a repeated one gets the same mark, and leaving its
    deliveries out gives the group that the transaction was in before.
    """
    a = normalize_address(address)
    delivery = F.struct(
        F.unix_micros("inserted_timestamp").alias("arrival"),
        F.col("status").isNotNull().alias("has_receipt"),
        F.coalesce(F.col("to_address") == a, F.lit(False)).alias("ours"),
        F.unix_date(utc_day("block_timestamp")).alias("day"),
        "status",
    )
    marked = stream.select("tx_hash", delivery.alias("delivery"), F.current_timestamp().alias("batch"))
    known = marked.groupBy("tx_hash").agg(F.collect_set(F.struct("delivery", "batch")).alias("known"))
    known = known.select("known", F.current_timestamp().alias("batch"))
    earlier = F.filter("known", lambda d: d["batch"] != F.col("batch"))
    changed = known.select(
        F.array_max(earlier["delivery"]).alias("was"), F.array_max(F.col("known")["delivery"]).alias("now")
    ).filter(~F.col("was").eqNullSafe(F.col("now")))
    sides = [F.struct(F.col(side).alias("at"), F.lit(delta).cast("long").alias("delta")) for side, delta in (("was", -1), ("now", 1))]
    return changed.select(F.inline(F.array(*sides))).filter("at.ours").select("at.day", "at.status", "delta")


def _tx_publisher(spark: SparkSession, table_dir: str):
    def publish(moves: DataFrame, batch_id: int) -> None:
        # Version n + 1 is version n plus this batch's moves; a replayed batch
        # recomputes the same folder from the same inputs.
        if batch_id == 0:
            previous = spark.createDataFrame([], COUNTS_SCHEMA)
        else:
            previous = spark.read.schema(COUNTS_SCHEMA).parquet(version_folder(table_dir, batch_id))
        delta = moves.groupBy("day", "status").agg(F.sum("delta").alias("tx"))
        merged = previous.unionByName(delta).groupBy("day", "status").agg(F.sum("tx").cast("bigint").alias("tx"))
        out = version_folder(table_dir, batch_id + 1)
        merged.filter(F.col("tx") != 0).write.mode("overwrite").parquet(out)
        commit(spark, table_dir, batch_id + 1, [out], None)

    return publish


COUNTS_SCHEMA = _schema(("day", T.IntegerType()), ("status", T.StringType()), ("tx", _L))


def finish_tx_counts(counts: DataFrame) -> DataFrame:
    daily = counts.select(F.date_from_unix_date("day").alias("date"), "status", "tx")
    return running_total(daily, "date", {"cumulative_tx": "tx"}).select(
        "date", "status", "tx", F.col("cumulative_tx").cast("bigint").alias("cumulative_tx")
    )


def stream_tx_daily_by_status(spark: SparkSession, source: str, address: str, out_dir: str, **opts) -> DataFrame:
    """Maintain daily call counts by status from transaction deliveries read as a stream."""
    stream = arrival_stream(spark, source, "chain_txs", opts.get("max_files_per_trigger"))
    _run(tx_status_moves(stream, address), "update", _tx_publisher(spark, f"{out_dir}/table"),
         f"{out_dir}/checkpoint", opts.get("available_now", True))
    counts = read_committed(spark, f"{out_dir}/table", COUNTS_SCHEMA)
    return finish_tx_counts(counts)


# ---- runners over a ledger folder -------------------------------------------------


def _address(spark: SparkSession, folder: str, params: ReportParams) -> ReportParams:
    return params.resolved(Ledger.read(spark, folder))


def run_stream_tvl_daily(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    p = _address(spark, folder, params)
    return stream_tvl_daily(spark, table_path(folder, "value_traces"), p.address, new_work_dir(spark, "stream_tvl"))


def run_stream_trade_stats_daily(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    p = _address(spark, folder, params)
    return stream_trade_stats_daily(
        spark, table_path(folder, "decoded_events"), p.address, p.since, new_work_dir(spark, "stream_trades")
    )


def run_stream_volume_fees_hourly(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    p = _address(spark, folder, params)
    return stream_volume_fees_hourly(
        spark, table_path(folder, "decoded_events"), p.address, p.since, new_work_dir(spark, "stream_volume")
    )


def run_stream_tx_daily_by_status(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    p = _address(spark, folder, params)
    return stream_tx_daily_by_status(spark, table_path(folder, "chain_txs"), p.address, new_work_dir(spark, "stream_tx"))

