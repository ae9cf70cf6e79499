"""Curated tables: one current row per identifier, written once per run.

Full curation reads a whole raw table and writes a new version of the curated copy. The
incremental merges keep a curated table current from the rows that arrived
since the last successful run, restartable after a stop at any point.
"""

from __future__ import annotations

import uuid
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.time import utc_day
from ledgerlens.sources.schemas import KEYS, SCHEMAS
from ledgerlens.sources.storage import Commit, commit, latest_commit, new_work_dir, read_committed
from ledgerlens.sources.tables import distinct_by_id, latest_deliveries, read_table


def current_rows(raw: DataFrame, table: str) -> DataFrame:
    """One current row per identifier of a raw table, all columns unchanged."""
    if table == "chain_txs":
        return latest_deliveries(raw)
    return distinct_by_id(raw, KEYS[table])


def curate_table(spark: SparkSession, source_path: str, table: str, target_path: str) -> DataFrame:
    """Read a raw table with its declared schema, collapse repeats and make it the target's new version.

    Readers (storage.read_committed) see the version before until this one is
    complete. Returns the curated table as read back.
    """
    last = latest_commit(spark, target_path)
    folder = f"{target_path}/data/{uuid.uuid4().hex}"
    current_rows(read_table(spark, source_path, table), table).write.parquet(folder)
    commit(spark, target_path, (last.version if last is not None else 0) + 1, [folder], None)
    return read_committed(spark, target_path, SCHEMAS[table])


def _new_arrivals(raw: DataFrame, last: Commit | None) -> DataFrame:
    if last is None or last.mark is None:
        return raw
    return raw.filter(F.col("inserted_timestamp") > F.timestamp_micros(F.lit(last.mark)))


def _mark_of(batch: DataFrame) -> int | None:
    """The latest arrival in whole microseconds, which no time zone or file format can change."""
    return batch.agg(F.max(F.unix_micros("inserted_timestamp"))).first()[0]


# Date under which a row is stored: the folder's name, and a column of its files.
PART = "part_date"
STORED_UNDER = "stored_under"
# Folders of one date after which a run joins them into one.
MAX_FOLDERS = 16


def _date_of(path: str) -> str:
    return path.rsplit(f"{PART}=", 1)[1]


def _read_folders(spark: SparkSession, paths: list[str], table: str) -> DataFrame:
    schema = T.StructType([*SCHEMAS[table].fields, T.StructField(STORED_UNDER, T.DateType())])
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_merged(spark: SparkSession, table_dir: str, table: str) -> DataFrame:
    """The incrementally merged table as of the last finished run, with the raw table's columns."""
    last = latest_commit(spark, table_dir)
    return _read_folders(spark, last.paths if last else [], table).select(*SCHEMAS[table].fieldNames())


def _dates(df: DataFrame, column: str | Column) -> list[str]:
    """Distinct dates of a batch: at most one per day of history."""
    column = F.col(column) if isinstance(column, str) else column
    return [r[0] for r in df.select(column.cast("string")).distinct().collect()]


def merge_new_arrivals(spark: SparkSession, raw: DataFrame, table: str, table_dir: str) -> DataFrame:
    """One run of the incremental merge of a raw table into its curated table.

    Every run writes into a folder of its own, with a subfolder per date, and the
    commit record lists the folders that make up the table. Nothing is replaced in
    place: until the record is written, readers see the table as it was, and a run
    that stopped half way is simply done again.

    * traces and logs: rows whose identifier is not yet present are added. Repeats
      are exact copies with the same block time, so only the batch's own block
      dates are checked for known ids.
    * transactions: upsert by tx_hash, the latest delivery winning. A transaction
      stays under the first date it was stored under, even if a later delivery
      names another block. The dates holding the batch's transactions (found by
      reading two columns) are written anew, and their old folders leave the record.
    """
    key, schema = KEYS[table], SCHEMAS[table]
    last = latest_commit(spark, table_dir)
    arrivals = _new_arrivals(raw.select(*schema.fieldNames()), last)
    mark = _mark_of(arrivals)
    if mark is None and last is not None:
        return read_merged(spark, table_dir, table)
    # The batch is fixed to the rows up to the new mark, even if more arrive meanwhile.
    batch = arrivals if mark is None else arrivals.filter(F.col("inserted_timestamp") <= F.timestamp_micros(F.lit(mark)))
    paths = last.paths if last is not None else []
    current = _read_folders(spark, paths, table)
    day = utc_day("block_timestamp")
    if table == "chain_txs":
        placed = latest_deliveries(batch).withColumn(STORED_UNDER, day)
        if paths:
            homes = current.select(key, F.col(STORED_UNDER).alias("home")).join(batch.select(key), key, "left_semi")
            placed = placed.join(homes, key, "left")
            placed = placed.withColumn(STORED_UNDER, F.coalesce("home", STORED_UNDER)).drop("home")
            # Written once, so the table's keys are read once: for the dates and for the rows.
            once = new_work_dir(spark, "merge-batch")
            placed.write.parquet(once)
            placed = spark.read.schema(placed.schema).parquet(once)
        replaced = set(_dates(placed, STORED_UNDER)) if paths else set()
        again = _read_folders(spark, [p for p in paths if _date_of(p) in replaced], table)
        placed = latest_deliveries(again.unionByName(placed))
    else:
        touched = set(_dates(batch, day)) if paths else set()
        placed = distinct_by_id(batch, key).withColumn(STORED_UNDER, day)
        own = [p for p in paths if _date_of(p) in touched]
        placed = placed.join(_read_folders(spark, own, table).select(key), key, "left_anti")
        folders = Counter(map(_date_of, own))
        replaced = {d for d, n in folders.items() if n >= MAX_FOLDERS}
        placed = placed.unionByName(_read_folders(spark, [p for p in own if _date_of(p) in replaced], table))
    folder = f"{table_dir}/data/{uuid.uuid4().hex}"
    # The rebalance hint gives each date a few files of similar size.
    dated = placed.withColumn(PART, F.col(STORED_UNDER)).hint("rebalance", PART)
    dated.write.partitionBy(PART).parquet(folder)
    written = spark.read.schema(T.StructType([T.StructField(PART, T.StringType())])).parquet(folder)
    kept = [p for p in paths if _date_of(p) not in replaced]
    added = [f"{folder}/{PART}={d}" for d in sorted(_dates(written, PART))]
    commit(spark, table_dir, (last.version if last is not None else 0) + 1, kept + added, mark)
    return read_merged(spark, table_dir, table)
