"""One contract's published daily table, kept current by scheduled runs.

What a transfer, call or log adds to its day is one small row, its entry. A run makes the
entries of newly arrived rows, looks up those that they replace, and changes the days by
the difference. So a late row restates only its day, a repeated one changes nothing, and
a transaction that a later delivery moves leaves its old day. No day is computed again.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.numeric import NET_ETH, eth, net, wei_to_eth
from ledgerlens.functions.time import utc_day
from ledgerlens.operators.inputs import contract_logs, contract_transfers, current_transactions
from ledgerlens.operators.joins import fits_broadcast
from ledgerlens.operators.series import running_total
from ledgerlens.plans.params import DEFAULTS, ReportParams
from ledgerlens.sources.storage import Commit, commit, discard, latest_commit, new_work_dir
from ledgerlens.sources.tables import Ledger, normalize_address

WEI = T.DecimalType(38, 0)
# What an entry adds to its day; `rows` tells days without any row from days of zeros.
MEASURES = {
    "rows": T.LongType(), "inflow": NET_ETH, "outflow": NET_ETH, "success": T.LongType(), "fail": T.LongType(),
    "volume_wei": WEI, "fees_wei": WEI,
}
DAYS = T.StructType([T.StructField("date", T.DateType()), *[T.StructField(m, t) for m, t in MEASURES.items()]])
ENTRIES = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("id", T.StringType()), T.StructField("arrived", T.LongType()), *DAYS.fields]
)
REPORT = [
    "date", "inflow", "outflow", "net_inflow", "cumulative_balance", "success", "fail", "volume", "fees", "cumulative_volume",
    "cumulative_fees",
]
# Entry folders of one level that are joined into one of the next level.
JOINED_FOLDERS = 8


def _entries(source: DataFrame, kind: str, key: str, **measures) -> DataFrame:
    """Entries of one table's rows: measures not given are 0, unknown amounts too."""
    values = {"rows": F.lit(1), **measures}
    return source.select(
        F.lit(kind).alias("kind"),
        F.col(key).cast("string").alias("id"),
        F.unix_micros("inserted_timestamp").alias("arrived"),
        utc_day("block_timestamp").alias("date"),
        *[F.coalesce(values.get(m, F.lit(0)).cast(t), F.lit(0).cast(t)).alias(m) for m, t in MEASURES.items()],
    )


def ledger_entries(txs: DataFrame, traces: DataFrame, logs: DataFrame, address: str, since: str | datetime) -> DataFrame:
    """What each transfer, call and log adds to its day, one row per identifier.

    Transactions sent elsewhere are entries of 0 rows: they may replace an earlier
    delivery that went to the contract.
    """
    a = normalize_address(address)
    transfers = contract_transfers(traces, a, extra=("inserted_timestamp",))
    calls = current_transactions(txs, "to_address", "block_timestamp")
    here = F.coalesce(F.col("to_address") == a, F.lit(False))
    events = contract_logs(logs, a, since, ["eth_amount_wei", "protocol_fee_wei"], ("inserted_timestamp",))
    return (
        _entries(
            transfers, "transfer", "trace_id",
            inflow=F.when(F.col("to_address") == a, F.col("eth_value")), outflow=F.when(F.col("from_address") == a, F.col("eth_value")),
        )
        .unionByName(
            _entries(
                calls, "call", "tx_hash", rows=here.cast("int"),
                success=(here & (F.col("status") == "SUCCESS")).cast("int"), fail=(here & (F.col("status") == "FAIL")).cast("int"),
            )
        )
        .unionByName(_entries(events, "log", "log_id", volume_wei=F.col("eth_amount_wei"), fees_wei=F.col("protocol_fee_wei")))
    )


def _latest(entries: DataFrame) -> DataFrame:
    """The entry that counts for each identifier, from folders of several runs."""
    rest = F.struct(*[c for c in ENTRIES.fieldNames() if c not in ("kind", "id")])
    return entries.groupBy("kind", "id").agg(F.max_by(rest, "arrived").alias("e")).select("kind", "id", "e.*")


def _replaced(spark: SparkSession, folders: list[str], fresh: DataFrame) -> DataFrame:
    """The stored entries that the fresh ones replace.

    Copies of a transfer or log keep their day, so for them only the fresh entries' days
    are read. A call can have been on any day.
    """
    if not folders:
        return spark.createDataFrame([], ENTRIES)
    dates = [r[0] for r in fresh.filter("kind <> 'call'").select("date").distinct().collect()]
    stored = spark.read.schema(ENTRIES).parquet(*folders).filter((F.col("kind") == "call") | F.col("date").isin(dates))
    keys = fresh.select("kind", "id")
    return _latest(stored.join(F.broadcast(keys) if fits_broadcast(keys) else keys, ["kind", "id"], "left_semi"))


def _write_entries(entries: DataFrame, table_dir: str, level: int) -> str:
    folder = f"{table_dir}/entries/{uuid.uuid4().hex}-level{level}"
    entries.select(*ENTRIES.fieldNames()).hint("rebalance", "kind", "date").sortWithinPartitions("kind", "date").write.parquet(folder)
    return folder


def _joined(spark: SparkSession, folders: list[str], table_dir: str) -> list[str]:
    """Join the newest folders while enough of them have the same level, so their number grows with the logarithm of the runs."""
    newest = folders[-JOINED_FOLDERS:]
    levels = {int(f.rsplit("-level", 1)[1]) for f in newest}
    if len(newest) < JOINED_FOLDERS or len(levels) > 1:
        return folders
    whole = _write_entries(_latest(spark.read.schema(ENTRIES).parquet(*newest)), table_dir, levels.pop() + 1)
    return _joined(spark, [*folders[:-JOINED_FOLDERS], whole], table_dir)


def _daily_report(days: DataFrame) -> DataFrame:
    """The published columns from exact sums per day, which stay beside them for the next run."""
    exact = F.struct(*DAYS.fieldNames()).alias("exact")
    running = running_total(
        days.withColumn("net_inflow", net("inflow", "outflow")), "date",
        {"balance": "net_inflow", "volume_so_far": "volume_wei", "fees_so_far": "fees_wei"},
    )
    return running.select(
        "date", eth("inflow").alias("inflow"), eth("outflow").alias("outflow"), eth("net_inflow").alias("net_inflow"),
        eth("balance").alias("cumulative_balance"), "success", "fail", wei_to_eth("volume_wei").alias("volume"),
        wei_to_eth("fees_wei").alias("fees"), wei_to_eth("volume_so_far").alias("cumulative_volume"),
        wei_to_eth("fees_so_far").alias("cumulative_fees"), exact,
    )


def read_daily_ledger(spark: SparkSession, table_dir: str) -> DataFrame:
    """The daily table as the newest finished run published it."""
    return spark.read.parquet(latest_commit(spark, table_dir).paths[0]).select(*REPORT).orderBy("date")


def _arrivals(table: DataFrame, after: int | None) -> tuple[DataFrame, int | None]:
    """Rows that arrived after a mark, and the new mark. Rows that come in meanwhile are left to the next run."""
    arrived = F.col("inserted_timestamp")
    new = table if after is None else table.filter(arrived > F.timestamp_micros(F.lit(after)))
    mark = new.agg(F.max(F.unix_micros(arrived))).first()[0]
    return (new, after) if mark is None else (new.filter(arrived <= F.timestamp_micros(F.lit(mark))), mark)


def publish_daily_ledger(
    spark: SparkSession, ledger: Ledger, table_dir: str, address: str, since: str | datetime
) -> DataFrame:
    """One run: take in what arrived since the last one, restate the days it touches, publish.

    `table_dir` belongs to one address and `since`. The commit record names the daily
    table, the entries and the arrival marks together, so readers see all columns change
    at once, and a run that stopped anywhere before is done again as if it had not been.
    """
    last = latest_commit(spark, table_dir) or Commit(0, [], None)
    sources = {"chain_txs": ledger.txs, "value_traces": ledger.traces, "decoded_events": ledger.logs}
    arrivals = {name: _arrivals(table, last.marks.get(name)) for name, table in sources.items()}
    marks = {name: mark for name, (_, mark) in arrivals.items() if mark is not None}
    if last.version and marks == last.marks:
        return read_daily_ledger(spark, table_dir)

    batch = new_work_dir(spark, "daily-ledger-batch")
    ledger_entries(*[rows for rows, _ in arrivals.values()], address, since).write.parquet(f"{batch}/fresh")
    fresh = spark.read.schema(ENTRIES).parquet(f"{batch}/fresh")
    folders = last.paths[1:]
    _replaced(spark, folders, fresh).write.parquet(f"{batch}/replaced")
    replaced = spark.read.schema(ENTRIES).parquet(f"{batch}/replaced")

    days = fresh.select(*DAYS.fieldNames()).unionByName(
        replaced.select("date", *[(-F.col(m)).cast(t).alias(m) for m, t in MEASURES.items()])
    )
    if last.version:
        days = days.unionByName(spark.read.parquet(last.paths[0]).select("exact.*"))
    days = days.groupBy("date").agg(*[F.sum(m).cast(t).alias(m) for m, t in MEASURES.items()]).filter("rows > 0")
    daily = f"{table_dir}/daily/{uuid.uuid4().hex}"
    _daily_report(days).coalesce(1).write.parquet(daily)

    known = replaced.select("kind", "id", F.lit(True).alias("known"))
    # Copies of stored transfers and logs add nothing, nor do calls that never went to the contract.
    news = fresh.join(known, ["kind", "id"], "left").filter("CASE WHEN kind = 'call' THEN rows > 0 OR known ELSE known IS NULL END")
    folders = _joined(spark, [*folders, _write_entries(news, table_dir, 0)], table_dir)
    commit(spark, table_dir, last.version + 1, [daily, *folders], None, marks)
    discard(spark, batch)
    return read_daily_ledger(spark, table_dir)


def run_publish_daily_ledger(
    spark: SparkSession, folder: str, params: ReportParams = DEFAULTS, table_dir: str | None = None
) -> DataFrame:
    """One run over a ledger folder, into `table_dir` or a fresh folder."""
    ledger = Ledger.read(spark, folder)
    p = params.resolved(ledger)
    return publish_daily_ledger(spark, ledger, table_dir or new_work_dir(spark, "daily-ledger"), p.address, p.since)


# The same table from the three daily reports.
DAILY_LEDGER_SQL = """
WITH flows AS ({tvl_daily}), calls AS ({tx_status_pivot}), volumes AS ({volume_fees_daily}),
days AS (SELECT date FROM flows UNION SELECT date FROM calls UNION SELECT date FROM volumes)
SELECT date, coalesce(inflow, 0) AS inflow, coalesce(outflow, 0) AS outflow, coalesce(net_inflow, 0) AS net_inflow,
       sum(coalesce(net_inflow, 0)) OVER (ORDER BY date) AS cumulative_balance,
       coalesce(success, 0) AS success, coalesce(fail, 0) AS fail, coalesce(volume, 0) AS volume, coalesce(fees, 0) AS fees,
       sum(coalesce(volume, 0)) OVER (ORDER BY date) AS cumulative_volume,
       sum(coalesce(fees, 0)) OVER (ORDER BY date) AS cumulative_fees
FROM days LEFT JOIN flows USING (date) LEFT JOIN calls USING (date) LEFT JOIN volumes USING (date) ORDER BY date
"""
