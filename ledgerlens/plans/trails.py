"""Where the ETH paid out by one contract went: a trail from wallet to wallet.

A wallet passes on traced money only after it has got some, so what counts for every
address is the earliest moment at which the trail reaches it. That is found in rounds:
wallets reached in one round offer their later transfers to the next. Most trails are a
few steps long, and every round reads only transfers between wallets that both receive
and send.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import eth
from ledgerlens.operators.joins import join_sized, lookup
from ledgerlens.plans.params import DEFAULTS, ReportParams
from ledgerlens.sources.storage import discard, new_work_dir, written
from ledgerlens.sources.tables import Ledger, distinct_by_id, normalize_address

# Place of a transfer in the ledger's order.
PLACE = ["block_timestamp", "block_number", "tx_hash", "trace_index", "trace_id"]


def traceable_transfers(traces: DataFrame, labels: DataFrame, address: str) -> DataFrame:
    """Transfers that can carry the trail on, one per trace_id: place, sender, recipient, eth_value.

    Labelled addresses mix many people's money, so only the contract itself is followed
    among them. Transfers back to the contract lead nowhere new.
    """
    moves = traces.filter(
        (F.col("tx_status") == "SUCCESS")
        & (F.col("eth_value") > 0)
        & (F.col("from_address") != F.col("to_address"))
        & (F.col("to_address") != address)
    )
    ends = labels.filter(F.col("address") != address).select(F.col("address").alias("from_address")).distinct()
    moves = lookup(moves.select("from_address", "to_address", "eth_value", *PLACE), ends, "from_address", "left_anti")
    return distinct_by_id(moves, "trace_id").select(
        F.struct(*PLACE).alias("place"), F.col("from_address").alias("sender"), F.col("to_address").alias("recipient"), "eth_value"
    )


def _relays(moves: DataFrame) -> DataFrame:
    """Wallets that both receive and send, with the number of transfers each way."""
    sides = F.array(
        F.struct(F.col("sender").alias("wallet"), F.lit(1).alias("sent"), F.lit(0).alias("got")),
        F.struct(F.col("recipient").alias("wallet"), F.lit(0).alias("sent"), F.lit(1).alias("got")),
    )
    counts = moves.select(F.inline(sides)).groupBy("wallet").agg(F.sum("sent").alias("sent"), F.sum("got").alias("got"))
    return counts.filter("sent > 0 AND got > 0")


def _followed(moves: DataFrame, reached: DataFrame) -> DataFrame:
    """Transfers sent by reached wallets after the trail got there, with the hops to their recipients."""
    senders = reached.select(
        F.col("wallet").alias("sender"), "since", (F.col("hops") + 1).alias("hops"), F.col("sent").alias("sender_sent")
    )
    after = F.col("since").isNull() | (F.col("place") > F.col("since"))
    return join_sized(moves, senders, "sender", "sender_sent").filter(after)


def reached_relays(moves: DataFrame, address: str) -> DataFrame:
    """The contract and every relaying wallet on its trail: wallet, since (place of arrival), hops, sent.

    A wallet whose arrival moves forward, or whose sender turns out to be more or fewer
    hops away, offers its transfers again; all others are settled. Each round is a written
    table, so a lost executor costs at most the round under way.
    """
    spark = moves.sparkSession
    relays = written(_relays(moves), "trail-relays")
    between = written(
        join_sized(moves, relays.withColumnRenamed("wallet", "recipient"), "recipient", "got").select(
            "place", "sender", "recipient", "sent"
        ),
        "trail-links",
    )
    start = moves.filter(F.col("sender") == address).agg(F.count(F.lit(1)).alias("sent"))
    place = moves.schema["place"].dataType
    state = start.select(
        F.lit(address).alias("wallet"), F.lit(None).cast(place).alias("since"), F.lit(0).cast("bigint").alias("hops"), "sent",
        F.lit(True).alias("moved"),
    )
    before = None
    while True:
        folder = new_work_dir(spark, "trail-round")
        state.write.parquet(folder)
        if before is not None:
            discard(spark, before)
        before, state = folder, spark.read.schema(state.schema).parquet(folder)
        frontier = state.filter("moved")
        if frontier.isEmpty():
            return state.drop("moved")
        offers = _followed(between, frontier).groupBy(F.col("recipient").alias("wallet")).agg(
            F.min("place").alias("new_since"), F.min_by("hops", "place").alias("new_hops"), F.max("sent").alias("new_sent")
        )
        news = F.col("new_since") < F.col("since")
        news = news | ((F.col("new_since") == F.col("since")) & (F.col("new_hops") != F.col("hops")))
        moved = F.col("new_since").isNotNull() & (F.col("hops").isNull() | news)
        state = state.drop("moved").join(offers, "wallet", "full_outer").select(
            "wallet",
            F.when(moved, F.col("new_since")).otherwise(F.col("since")).alias("since"),
            F.when(moved, F.col("new_hops")).otherwise(F.col("hops")).alias("hops"),
            F.coalesce("sent", "new_sent").alias("sent"),
            moved.alias("moved"),
        )


def outflow_trail(traces: DataFrame, labels: DataFrame, address: str) -> DataFrame:
    """Every address that ETH paid out by the contract can have reached, when, through whom and how much.

    `via` sent the first traced transfer, `hops` counts the transfers from the contract
    along those first ones, and `traced_eth` sums all traced transfers to the address.
    """
    address = normalize_address(address)
    moves = written(traceable_transfers(traces, labels, address), "trail-transfers")
    traced = _followed(moves, reached_relays(moves, address))
    found = traced.groupBy(F.col("recipient").alias("address")).agg(
        F.min("place").alias("first"),
        F.min_by(F.struct("sender", "hops"), "place").alias("by"),
        F.sum("eth_value").alias("traced"),
    )
    kinds = labels.select("address", "label_type")
    return lookup(found, kinds, "address").select(
        "address",
        F.col("first.block_timestamp").alias("reached_at"),
        F.col("by.sender").alias("via"),
        F.col("by.hops").alias("hops"),
        eth("traced").alias("traced_eth"),
        "label_type",
    )


def run_outflow_trail(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger = Ledger.read(spark, folder)
    return outflow_trail(ledger.traces, ledger.labels, params.resolved(ledger).address)
