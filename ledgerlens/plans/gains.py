"""Realised gains: share sales matched with the purchases they came from, first in, first out.

For each (trader, subject) pair, purchases are laid end to end on a line of shares
bought. Sales use up that line in order, so a sale and a purchase belong together
where their stretches overlap. Shares sold while none are left come from no known
purchase; they are taken out first, so later purchases never cover earlier sales.

Both steps are running values in trade order. They run over chunks of the ordered
table (operators.chunks), so one pair may hold any share of all trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.chunks import CHUNK, cut_in_order, in_chunk, of_split_groups
from ledgerlens.operators.inputs import contract_trades
from ledgerlens.plans.params import DEFAULTS, ReportParams
from ledgerlens.sources.tables import Ledger

PAIR = ["trader", "subject"]
TRADE_ORDER = ["block_timestamp", "block_number", "event_index", "log_id"]


def _shares(value: Column) -> Column:
    return F.coalesce(value, F.lit(0)).cast("decimal(38,0)")


def _earlier() -> tuple:
    """Windows over a split group's chunks: those before a chunk, and those after it (nearest last)."""
    pair = Window.partitionBy(*PAIR)
    frame = (Window.unboundedPreceding, -1)
    return pair.orderBy(CHUNK).rowsBetween(*frame), pair.orderBy(F.col(CHUNK).desc()).rowsBetween(*frame)


def _balances(trades: DataFrame) -> DataFrame:
    """Shares bought, and bought less sold, up to each trade of a chunk; and the lowest such balance before it."""
    upto = in_chunk(PAIR).orderBy(*TRADE_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    before = in_chunk(PAIR).orderBy(*TRADE_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    buy = F.when(F.col("is_buy"), F.col("share_amount")).otherwise(_shares(F.lit(0)))
    signed = F.when(F.col("is_buy"), F.col("share_amount")).otherwise(-F.col("share_amount"))
    summed = trades.withColumns({"bought": _shares(F.sum(buy).over(upto)), "balance": _shares(F.sum(signed).over(upto))})
    return summed.withColumn("lowest", F.min("balance").over(before))


def _places(cut: DataFrame) -> DataFrame:
    """For every trade the end of its stretch on the line of shares bought, and the shares no purchase covers."""
    earlier, _ = _earlier()
    # What the chunks before add to a chunk's running values.
    pieces = _balances(of_split_groups(cut, PAIR)).groupBy(*PAIR, CHUNK).agg(
        F.max("bought").alias("bought"),
        F.max_by("balance", F.struct(*TRADE_ORDER)).alias("balance"),
        F.min("balance").alias("lowest"),
    )
    offsets = pieces.withColumns(
        {"bought_before": _shares(F.sum("bought").over(earlier)), "balance_before": _shares(F.sum("balance").over(earlier))}
    ).withColumn("lowest_before", F.min(F.col("lowest") + F.col("balance_before")).over(earlier))
    offsets = offsets.select(*PAIR, CHUNK, "bought_before", "balance_before", "lowest_before")
    placed = _balances(cut).join(F.broadcast(offsets), [*PAIR, CHUNK], "left")
    bought = F.col("bought") + _shares(F.col("bought_before"))
    balance = F.col("balance") + _shares(F.col("balance_before"))
    # Shares sold without cover so far are as many as the balance ever fell below zero.
    lowest = F.least(_shares(F.lit(0)), F.col("lowest_before"), F.col("lowest") + _shares(F.col("balance_before")))
    uncovered = F.when(F.col("is_buy"), _shares(F.lit(0))).otherwise(F.greatest(lowest - balance, _shares(F.lit(0))))
    used = bought - balance + F.least(lowest, balance)
    return placed.select(
        *PAIR,
        "is_buy",
        _shares(F.when(F.col("is_buy"), bought).otherwise(used)).alias("place"),
        _shares(uncovered).alias("uncovered"),
        F.struct("log_id", "block_timestamp", "share_amount", "wei").alias("trade"),
    )


def _matched(cut: DataFrame) -> DataFrame:
    """Stretches of the line that one purchase and one sale share: buy, sell, shares."""
    before, after = _earlier()
    buy = F.when(F.col("is_buy"), F.col("trade"))
    sell = F.when(~F.col("is_buy"), F.col("trade"))
    ends = cut.filter(F.col("is_buy") | (F.col("uncovered") < F.col("trade.share_amount")))
    ends = ends.select(*PAIR, CHUNK, "place", buy.alias("buy"), sell.alias("sell"))
    pieces = of_split_groups(ends, PAIR).groupBy(*PAIR, CHUNK).agg(
        F.min_by("buy", F.when(F.col("buy").isNotNull(), F.col("place"))).alias("buy"),
        F.min_by("sell", F.when(F.col("sell").isNotNull(), F.col("place"))).alias("sell"),
        F.max("place").alias("place"),
    )
    neighbours = pieces.select(
        *PAIR,
        CHUNK,
        F.last("buy", ignorenulls=True).over(after).alias("next_buy"),
        F.last("sell", ignorenulls=True).over(after).alias("next_sell"),
        F.max("place").over(before).alias("place_before"),
    )
    # From the far end back, the last purchase and sale met are those whose stretch a place lies in.
    back = in_chunk(PAIR).orderBy(F.col("place").desc())
    met = back.rowsBetween(Window.unboundedPreceding, 0)
    stretches = ends.select(
        *PAIR,
        CHUNK,
        "place",
        F.last("buy", ignorenulls=True).over(met).alias("buy"),
        F.last("sell", ignorenulls=True).over(met).alias("sell"),
        F.lead("place").over(back).alias("start"),
    ).join(F.broadcast(neighbours), [*PAIR, CHUNK], "left")
    return stretches.select(
        *PAIR,
        F.coalesce("buy", "next_buy").alias("buy"),
        F.coalesce("sell", "next_sell").alias("sell"),
        (F.col("place") - _shares(F.coalesce("start", "place_before"))).alias("shares"),
    ).filter((F.col("shares") > 0) & F.col("sell").isNotNull())


def realised_gains_by_lot(trades: DataFrame, chunks: int | None = None) -> DataFrame:
    """One row for each sale and purchase it draws on, with cost, proceeds, gain and holding time.

    Costs hold the fees paid on top of a purchase, proceeds are net of those of the
    sale (missing fees count 0). Shares of a sale that no earlier purchase covers give
    one further row without purchase, cost and gain. Trades without a positive share
    amount are left out. `chunks` sets into how many parts the trades are cut.
    """
    fees = _shares(F.col("protocol_fee_wei")) + _shares(F.col("subject_fee_wei"))
    wei = F.when(F.col("is_buy"), F.col("eth_amount_wei") + fees).otherwise(F.col("eth_amount_wei") - fees)
    sized = trades.filter(F.col("share_amount") > 0).select(*PAIR, *TRADE_ORDER, "is_buy", "share_amount", _shares(wei).alias("wei"))
    cut = cut_in_order(sized, PAIR, TRADE_ORDER, "trades-in-order", chunks)
    line = cut_in_order(_places(cut), PAIR, ["place"], "shares-in-order", chunks)
    uncovered = line.filter(F.col("uncovered") > 0).select(
        *PAIR, F.lit(None).cast(line.schema["trade"].dataType).alias("buy"), F.col("trade").alias("sell"), F.col("uncovered").alias("shares")
    )
    rows = _matched(line).unionByName(uncovered)

    def part(trade: str) -> Column:
        """The ETH of a trade that falls to the shares of the row."""
        amount = F.col(f"{trade}.wei").cast("double") * F.col("shares").cast("double")
        return amount / F.col(f"{trade}.share_amount").cast("double") / F.lit(1e18)

    held = F.unix_micros("sell.block_timestamp") - F.unix_micros("buy.block_timestamp")
    return rows.select(
        *PAIR,
        F.col("sell.log_id").alias("sell_log_id"),
        F.col("buy.log_id").alias("buy_log_id"),
        F.col("shares").cast("decimal(38,0)").alias("shares"),
        part("buy").alias("cost"),
        part("sell").alias("proceeds"),
        (part("sell") - part("buy")).alias("gain"),
        F.floor(held / F.lit(1_000_000)).alias("held_seconds"),
    )


def run_realised_gains_by_lot(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger = Ledger.read(spark, folder)
    p = params.resolved(ledger)
    fields = ["share_amount", "protocol_fee_wei", "subject_fee_wei"]
    return realised_gains_by_lot(contract_trades(ledger.logs, p.address, p.since, fields, ("block_number", "event_index")))
