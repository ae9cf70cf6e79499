"""Who stands behind the traders' wallets: clusters by first funding.

A new wallet needs ETH before it can trade, and the first to send it some is often
its owner's other wallet. Traders that were first funded by one another or by a
common wallet therefore form a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.components import component_of
from ledgerlens.operators.inputs import contract_trades
from ledgerlens.operators.joins import join_counted, lookup
from ledgerlens.plans.params import DEFAULTS, ReportParams
from ledgerlens.sources.storage import written
from ledgerlens.sources.tables import Ledger


def first_funders(trades: DataFrame, traces: DataFrame, labels: DataFrame) -> DataFrame:
    """For every trader the sender of the first ETH it got before its first trade: trader, funder (or null).

    Transfers from the trader itself or from labelled addresses, which hold many
    people's money, don't count. Time comes first in the order of transfers, so an
    address's first transfer of all decides: if that one is not before its first
    trade, none is. Transfers are thus reduced to one row per recipient and task
    before anything is joined, and repeated deliveries change nothing.
    """
    known = labels.select(F.col("address").alias("from_address")).distinct()
    sent = traces.filter(
        (F.col("tx_status") == "SUCCESS") & (F.col("eth_value") > 0) & (F.col("from_address") != F.col("to_address"))
    ).select("to_address", "from_address", "block_timestamp", "block_number", "trace_index", "trace_id")
    order = F.struct("block_timestamp", "block_number", "trace_index", "trace_id", "from_address")
    first = lookup(sent, known, "from_address", "left_anti").groupBy(F.col("to_address").alias("trader")).agg(
        F.min(order).alias("first")
    )
    traders = trades.groupBy("trader").agg(F.min("block_timestamp").alias("first_trade"))
    early = F.col("first.block_timestamp") < F.col("first_trade")
    return traders.join(first, "trader", "left").select("trader", F.when(early, F.col("first.from_address")).alias("funder"))


def trader_funding_clusters(trades: DataFrame, traces: DataFrame, labels: DataFrame) -> DataFrame:
    """Every trader with its first funder and the cluster that funding links it to.

    Links count in both directions and over any number of steps; funders needn't be
    traders. `cluster` is the smallest address of the cluster, the trader itself if it
    has no link; `cluster_size` counts its traders.
    """
    funded = written(first_funders(trades, traces, labels), "first-funders")
    groups = component_of(funded.select(F.col("trader").alias("a"), F.col("funder").alias("b")))
    placed = funded.join(groups.select(F.col("node").alias("trader"), "component"), "trader", "left")
    placed = written(placed.select("trader", "funder", F.coalesce("component", "trader").alias("cluster")), "funding-clusters")
    sizes = placed.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return join_counted(placed, sizes, "cluster", "cluster_size").select("trader", "funder", "cluster", "cluster_size")


def run_trader_funding_clusters(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger = Ledger.read(spark, folder)
    p = params.resolved(ledger)
    return trader_funding_clusters(contract_trades(ledger.logs, p.address, p.since), ledger.traces, ledger.labels)
