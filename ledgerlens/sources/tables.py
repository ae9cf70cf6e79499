"""Reading the raw ledger tables and collapsing repeated deliveries.

The feed delivers rows more than once: value transfers and event logs arrive as
exact copies, and a transaction may first arrive without its receipt and later
again, complete. Every report therefore starts from one current row per
identifier. The helpers here express that with Spark's own operators so that the
dedup is one hash shuffle on a well-spread key, with map-side reduction of copies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.sources.schemas import SCHEMAS

TRACKED_CONTRACT_LABEL = "keys market: shares v1"
FEE_SINK_LABEL = "keys market: fee sink"


def table_path(folder: str, name: str) -> str:
    """Location of table `name` inside a ledger folder (one Parquet dataset per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference, pushdown intact)."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


@dataclass(frozen=True)
class Ledger:
    """The four raw tables of one ledger folder, read lazily."""

    txs: DataFrame
    traces: DataFrame
    logs: DataFrame
    labels: DataFrame

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str | None = None) -> "Ledger":
        """The four tables from the session catalog, cast to the declared schemas."""

        def table(name: str) -> DataFrame:
            full = f"{database}.{name}" if database else name
            return spark.table(full).select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])

        return cls(
            txs=table("chain_txs"),
            traces=table("value_traces"),
            logs=table("decoded_events"),
            labels=table("address_labels"),
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Ledger":
        return cls(
            txs=read_table(spark, table_path(folder, "chain_txs"), "chain_txs"),
            traces=read_table(spark, table_path(folder, "value_traces"), "value_traces"),
            logs=read_table(spark, table_path(folder, "decoded_events"), "decoded_events"),
            labels=read_table(spark, table_path(folder, "address_labels"), "address_labels"),
        )


def normalize_address(address: str) -> str:
    """Stored addresses are lower-case hex; only the parameter is lower-cased.

    Lower-casing the stored column instead would defeat Parquet predicate pushdown.
    """
    return address.strip().lower()


def label_matches(label: str) -> Column:
    """Case-insensitive match on a trimmed label text."""
    return F.lower(F.trim(F.col("label"))) == label.strip().lower()


def address_for_label(labels: DataFrame, label: str = TRACKED_CONTRACT_LABEL) -> str:
    """Resolve a contract address from its label, as a report parameter.

    Only one short row is fetched, so the resulting literal can be pushed into
    the Parquet scans of the large tables.
    """
    row = (
        labels.filter(label_matches(label))
        .select(F.lower(F.coalesce("display_address", "address")).alias("a"))
        .orderBy("a")
        .first()
    )
    if row is None:
        raise ValueError(f"no address is labelled {label!r}")
    return row["a"]


def distinct_by_id(df: DataFrame, key: str) -> DataFrame:
    """One row per identifier `key`, for tables whose repeats are exact copies.

    Because rows equal in `key` are equal in every column, a distinct over the
    (already pruned) columns is the same as a dedup on the key. It plans as a
    hash aggregate with a map-side partial step, so copies inside one input
    split collapse before the shuffle, and no sort is needed (a dedup on the
    key alone keeps string columns in its buffer and falls back to sorting).
    """
    if key not in df.columns:
        raise ValueError(f"{key} is not a column of the input")
    return df.distinct()


def latest_delivery_order(columns: list[str] | None = None) -> list[Column]:
    """Newest arrival first; on a tie the delivery carrying a receipt wins.

    Deliveries can still tie on both while carrying different call data; the
    smallest input_data then wins. Where whole rows are kept, the remaining columns
    end the order, so the choice never depends on partitioning.
    """
    order = [F.col("inserted_timestamp").desc(), F.col("status").isNull().asc()]
    if columns is None or "input_data" in columns:
        rest = [c for c in columns or [] if c not in ("tx_hash", "inserted_timestamp", "input_data")]
        order += [F.col(c).asc() for c in ["input_data", *rest]]
    return order


def latest_deliveries(txs: DataFrame) -> DataFrame:
    """One current row per tx_hash: the delivery with the latest arrival.

    A row-number filter on a per-key window lets Spark insert a local
    window-group limit before the shuffle, so only one row per tx_hash and input
    split crosses the network.
    """
    w = Window.partitionBy("tx_hash").orderBy(*latest_delivery_order(txs.columns))
    return txs.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
