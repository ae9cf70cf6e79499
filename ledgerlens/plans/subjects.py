"""Per-subject, per-trader and trade-size reports of the tracked contract's trades.

A trade is a log of the contract after `since`, one per log_id, whose payload
gives trader, subject, isBuy and ethAmount (trader and subject lower-cased).
Hot subjects and hot traders are handled by partial aggregation before each
shuffle; no group is ever collected into one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import wei_to_eth
from ledgerlens.functions.time import utc_day
from ledgerlens.operators.inputs import contract_trades
from ledgerlens.operators.series import running_total
from ledgerlens.plans.params import DEFAULTS, ReportParams
from ledgerlens.sources.tables import Ledger

# Theta sketches keep exact counts up to 2^LG_NOMINAL_ENTRIES distinct values and
# a relative standard error of about 1/sqrt(2^LG_NOMINAL_ENTRIES) beyond.
LG_NOMINAL_ENTRIES = 14
# Rank error of the quantile summaries is at most 1/QUANTILE_ACCURACY of the count.
QUANTILE_ACCURACY = 10_000


def _zero_wei():
    return F.lit(0).cast("decimal(38,0)")


def subject_trade_stats_exact(trades: DataFrame) -> DataFrame:
    """Per subject: counts, exact wei sums, distinct traders and first/last trade."""
    return trades.groupBy("subject").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(F.col("is_buy")).alias("buys"),
        F.count_if(~F.col("is_buy")).alias("sells"),
        F.sum("eth_amount_wei").alias("volume_wei"),
        F.coalesce(F.sum("protocol_fee_wei"), _zero_wei()).alias("protocol_fees_wei"),
        F.coalesce(F.sum("subject_fee_wei"), _zero_wei()).alias("subject_fees_wei"),
        F.countDistinct("trader").alias("traders"),
        F.min("block_timestamp").alias("first_trade"),
        F.max("block_timestamp").alias("last_trade"),
    )


def subject_trade_stats(trades: DataFrame) -> DataFrame:
    """Per share subject: trades, buys, sells, volume, fees, distinct traders, first and last trade."""
    s = subject_trade_stats_exact(trades)
    return s.select(
        "subject",
        "trades",
        "buys",
        "sells",
        wei_to_eth("volume_wei").alias("volume"),
        wei_to_eth("protocol_fees_wei").alias("protocol_fees"),
        wei_to_eth("subject_fees_wei").alias("subject_fees"),
        F.col("traders").cast("bigint").alias("traders"),
        "first_trade",
        "last_trade",
    )


def _ranked(df: DataFrame, key: str, k: int) -> DataFrame:
    """Top k rows by exact wei volume, largest first, ties by key; `rank` is 1-based.

    orderBy + limit plans as a per-partition top-k followed by a merge of k rows
    per partition, so nothing but k rows per task moves.
    """
    order = [F.col("volume_wei").desc(), F.col(key).asc()]
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_subjects_by_volume(trades: DataFrame, k: int = 20) -> DataFrame:
    """The k subjects with the largest traded volume."""
    ranked = _ranked(subject_trade_stats_exact(trades), "subject", k)
    return ranked.select(
        "rank", "subject", wei_to_eth("volume_wei").alias("volume"), "trades",
        F.col("traders").cast("bigint").alias("traders"),
    ).orderBy("rank")


def top_traders_by_volume(trades: DataFrame, k: int = 20) -> DataFrame:
    """The k traders with the largest traded volume, with buy and sell split."""
    zero = _zero_wei()
    per_trader = trades.groupBy("trader").agg(
        F.sum("eth_amount_wei").alias("volume_wei"),
        F.coalesce(F.sum(F.when(F.col("is_buy"), F.col("eth_amount_wei"))), zero).alias("buy_wei"),
        F.coalesce(F.sum(F.when(~F.col("is_buy"), F.col("eth_amount_wei"))), zero).alias("sell_wei"),
        F.count(F.lit(1)).alias("trades"),
        F.countDistinct("subject").alias("subjects"),
    )
    ranked = _ranked(per_trader, "trader", k)
    return ranked.select(
        "rank",
        "trader",
        wei_to_eth("volume_wei").alias("volume"),
        wei_to_eth("buy_wei").alias("buy_volume"),
        wei_to_eth("sell_wei").alias("sell_volume"),
        "trades",
        F.col("subjects").cast("bigint").alias("subjects"),
    ).orderBy("rank")


def trader_holdings(trades: DataFrame) -> DataFrame:
    """Net shares and net ETH of each (trader, subject) pair from its buys and sells."""
    zero = _zero_wei()
    held = trades.filter(F.col("share_amount").isNotNull())
    pairs = held.groupBy("trader", "subject").agg(
        F.coalesce(F.sum(F.when(F.col("is_buy"), F.col("share_amount"))), zero).alias("bought"),
        F.coalesce(F.sum(F.when(~F.col("is_buy"), F.col("share_amount"))), zero).alias("sold"),
        F.sum(F.when(F.col("is_buy"), F.col("eth_amount_wei")).otherwise(-F.col("eth_amount_wei"))).alias(
            "net_wei"
        ),
        F.max("block_timestamp").alias("last_trade"),
    )
    return pairs.select(
        "trader",
        "subject",
        F.col("bought").cast("decimal(38,0)").alias("bought"),
        F.col("sold").cast("decimal(38,0)").alias("sold"),
        (F.col("bought") - F.col("sold")).cast("decimal(38,0)").alias("net_shares"),
        wei_to_eth("net_wei").alias("net_eth"),
        "last_trade",
    )


def subject_price_daily(trades: DataFrame) -> DataFrame:
    """Daily open, high, low and close price per share for each subject.

    Open and close are min_by/max_by over the trade order key: each task reduces its
    trades to one row per subject and day before the shuffle. Spark sorts for it,
    as the key is a struct, but no group is ever gathered.
    """
    priced = trades.filter(F.col("share_amount") > 0).select(
        "subject",
        utc_day("block_timestamp").alias("date"),
        (F.col("eth_amount_wei").cast("double") / F.col("share_amount").cast("double") / F.lit(1e18)).alias("price"),
        "share_amount",
        F.struct("block_timestamp", "block_number", "event_index", "log_id").alias("seq"),
    )
    daily = priced.groupBy("subject", "date").agg(
        F.min_by("price", "seq").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "seq").alias("close"),
        F.count(F.lit(1)).alias("trades"),
        F.sum("share_amount").cast("decimal(38,0)").alias("shares"),
    )
    return daily


def daily_active_traders(trades: DataFrame) -> DataFrame:
    """Per day: distinct traders and subjects, first-time traders and the running count.

    The trades are read once and reduced to distinct (role, address, day) rows. The
    window that finds an address's first day then sees one row per day at most.
    """
    roles = F.array(*[F.struct(F.lit(role).alias("role"), F.col(role).alias("address")) for role in ("trader", "subject")])
    seen = trades.select(utc_day("block_timestamp").alias("date"), F.inline(roles)).distinct()
    first = F.min("date").over(Window.partitionBy("role", "address"))
    known = F.col("address").isNotNull()
    trader = known & (F.col("role") == "trader")
    daily = seen.withColumn("first", first).groupBy("date").agg(
        F.count_if(trader).alias("traders"),
        F.count_if(known & (F.col("role") == "subject")).alias("subjects"),
        F.count_if(trader & (F.col("date") == F.col("first"))).alias("new_traders"),
    )
    out = running_total(daily, "date", {"cumulative_traders": "new_traders"})
    return out.select("date", "traders", "subjects", "new_traders", "cumulative_traders").orderBy("date")


def approx_daily_active_traders(trades: DataFrame, lg_nominal_entries: int = LG_NOMINAL_ENTRIES) -> DataFrame:
    """Estimated distinct traders and subjects per day, from mergeable theta sketches.

    Sketches merge across partitions and depend only on the set of values; below
    2^lg_nominal_entries distinct values per day they are exact.
    """
    t = trades.select(utc_day("block_timestamp").alias("date"), "trader", "subject")
    daily = t.groupBy("date").agg(
        F.theta_sketch_agg("trader", lg_nominal_entries).alias("ts"),
        F.theta_sketch_agg("subject", lg_nominal_entries).alias("ss"),
    )
    return daily.select(
        "date",
        F.theta_sketch_estimate("ts").cast("bigint").alias("traders"),
        F.theta_sketch_estimate("ss").cast("bigint").alias("subjects"),
    ).orderBy("date")


def approx_trade_size_quantiles(trades: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile trade size (ETH) per day."""
    sized = trades.select(utc_day("block_timestamp").alias("date"), wei_to_eth("eth_amount_wei").alias("size"))
    daily = sized.groupBy("date").agg(
        F.count(F.lit(1)).alias("trades"),
        F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max("size").alias("max_size"),
    )
    return daily.select(
        "date", "trades", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
        "max_size",
    ).orderBy("date")


def subject_fees_daily(trades: DataFrame) -> DataFrame:
    """Per day: trades and the protocol and subject fees they paid, with running totals.

    Subject fees are what share subjects (creators) earn; protocol fees go to the
    contract's fee sink. Sums stay exact wei until the end.
    """
    zero = _zero_wei()
    daily = trades.groupBy(utc_day("block_timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum("protocol_fee_wei"), zero).alias("protocol_wei"),
        F.coalesce(F.sum("subject_fee_wei"), zero).alias("subject_wei"),
    )
    running = running_total(daily, "date", {"cum_protocol_wei": "protocol_wei", "cum_subject_wei": "subject_wei"})
    return running.select(
        "date",
        "trades",
        wei_to_eth("protocol_wei").alias("protocol_fees"),
        wei_to_eth("subject_wei").alias("subject_fees"),
        wei_to_eth("cum_protocol_wei").alias("cumulative_protocol_fees"),
        wei_to_eth("cum_subject_wei").alias("cumulative_subject_fees"),
    ).orderBy("date")


def share_supply_daily(trades: DataFrame) -> DataFrame:
    """Per subject and day: share supply after the day's last trade, its peak, and trades.

    The closing supply is max_by over the trade order key (block time, block,
    event index, log id), reduced per task before the shuffle by a sort-based aggregate.
    """
    t = trades.filter(F.col("supply").isNotNull()).select(
        "subject",
        utc_day("block_timestamp").alias("date"),
        "supply",
        F.struct("block_timestamp", "block_number", "event_index", "log_id").alias("seq"),
    )
    return t.groupBy("subject", "date").agg(
        F.max_by("supply", "seq").cast("decimal(38,0)").alias("closing_supply"),
        F.max("supply").cast("decimal(38,0)").alias("max_supply"),
        F.count(F.lit(1)).alias("trades"),
    )


def volume_concentration_daily(trades: DataFrame, k: int = 10) -> DataFrame:
    """Per day: traders, volume, and the share of volume made by the day's top k traders.

    Volumes are first reduced to one row per (day, trader). The per-day ranking
    is a row-number filter, for which Spark keeps only k rows per day and input
    split before the shuffle, so a busy day never gathers all its traders in one task.
    """
    per_trader = trades.groupBy(utc_day("block_timestamp").alias("date"), "trader").agg(
        F.sum("eth_amount_wei").alias("wei")
    )
    w = Window.partitionBy("date").orderBy(F.col("wei").desc(), F.col("trader").asc())
    top = (
        per_trader.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .groupBy("date")
        .agg(F.sum("wei").alias("top_wei"))
    )
    totals = per_trader.groupBy("date").agg(F.count(F.lit(1)).alias("traders"), F.sum("wei").alias("total_wei"))
    return totals.join(top, "date").select(
        "date",
        "traders",
        wei_to_eth("total_wei").alias("volume"),
        wei_to_eth("top_wei").alias("top_volume"),
        (F.try_divide(F.col("top_wei").cast("double"), F.col("total_wei").cast("double")) * F.lit(100.0)).alias(
            "top_share_pct"
        ),
    ).orderBy("date")


def trader_net_flows(trades: DataFrame) -> DataFrame:
    """Realised ETH flows of every address that traded or had its shares traded.

    A buyer pays the price plus both fees; a seller receives the price less both
    fees; the subject of a trade earns its subject fee. Each trade becomes two
    rows, one for its trader and one for its subject, and a single aggregation
    per address follows (partial aggregation before the shuffle, so a hot
    trader or subject is one partial row per task); the trades are read once.
    """
    zero = _zero_wei()
    amount = F.col("eth_amount_wei")
    fees = F.coalesce(F.col("protocol_fee_wei"), zero) + F.coalesce(F.col("subject_fee_wei"), zero)
    buy = F.col("is_buy")

    def side(address: str, trader: bool):
        def flag(cond):
            return (cond if trader else F.lit(False)).cast("int")

        def wei(value):
            return (value if trader else zero).cast("decimal(38,0)")

        return F.struct(
            F.col(address).alias("address"),
            flag(F.lit(True)).alias("trades"),
            flag(buy).alias("buys"),
            flag(~buy).alias("sells"),
            wei(F.when(buy, amount + fees).otherwise(zero)).alias("spent"),
            wei(F.when(~buy, amount - fees).otherwise(zero)).alias("received"),
            wei(fees).alias("fees"),
            (zero if trader else F.coalesce(F.col("subject_fee_wei"), zero)).cast("decimal(38,0)").alias("earned"),
        )

    sides = trades.select(F.explode(F.array(side("trader", True), side("subject", False))).alias("s")).select("s.*")
    per = sides.groupBy("address").agg(
        *[F.sum(c).alias(c) for c in ["trades", "buys", "sells", "spent", "received", "fees", "earned"]]
    )
    return per.select(
        "address",
        F.col("trades").cast("bigint").alias("trades"),
        F.col("buys").cast("bigint").alias("buys"),
        F.col("sells").cast("bigint").alias("sells"),
        wei_to_eth("spent").alias("spent"),
        wei_to_eth("received").alias("received"),
        wei_to_eth("fees").alias("fees_paid"),
        wei_to_eth("earned").alias("creator_earnings"),
        wei_to_eth(F.col("received") - F.col("spent") + F.col("earned")).alias("net_eth"),
    )


def subject_holders_daily(trades: DataFrame) -> DataFrame:
    """Per subject and day it traded: holders after the day's trades, and who joined or left.

    A holder of a subject is a trader whose bought shares exceed its sold shares
    over all trades up to the end of the day (trades without a share amount are
    left out). The steps keep every group bounded:

    1. signed shares summed per (subject, trader, day), partial before the shuffle;
    2. a running position per (subject, trader) over its days, at most one row
       per day of history, so a hot subject spreads over its many traders;
    3. each crossing of zero becomes a +1 or -1 move, summed per (subject, day);
    4. a running sum of the moves per subject over its trading days.
    """
    shares = F.col("share_amount")
    pair_days = (
        trades.filter(shares.isNotNull())
        .groupBy("subject", "trader", utc_day("block_timestamp").alias("date"))
        .agg(
            F.sum(F.when(F.col("is_buy"), shares).otherwise(-shares)).alias("delta"),
            F.count(F.lit(1)).alias("trades"),
        )
    )
    position = F.sum("delta").over(
        Window.partitionBy("subject", "trader").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    )
    moves = pair_days.withColumn("position", position).select(
        "subject",
        "date",
        "trades",
        (F.col("position") > 0).alias("holds"),
        (F.col("position") - F.col("delta") > 0).alias("held"),
    )
    daily = moves.groupBy("subject", "date").agg(
        F.sum("trades").alias("trades"),
        F.count_if(F.col("holds") & ~F.col("held")).alias("new_holders"),
        F.count_if(F.col("held") & ~F.col("holds")).alias("exited_holders"),
    )
    holders = F.sum(F.col("new_holders") - F.col("exited_holders")).over(
        Window.partitionBy("subject").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily.select(
        "subject",
        "date",
        F.col("trades").cast("bigint").alias("trades"),
        F.col("new_holders").cast("bigint").alias("new_holders"),
        F.col("exited_holders").cast("bigint").alias("exited_holders"),
        holders.cast("bigint").alias("holders"),
    )

def trade_size_buckets_daily(trades: DataFrame) -> DataFrame:
    """Per day and order of magnitude of trade size: trades, buys, sells and volume.

    A trade of 10^n to 10^(n+1) ETH falls in band n (size_decade), found from the
    digit count of its integer wei amount, so band edges are exact; min_eth is
    10^n. Trades of zero or negative size have no band (null). Each day's bands
    also give their share of the day's trades. The aggregation has a map-side
    partial step; the per-day window sees at most a few dozen bands per day.
    """
    amount = F.col("eth_amount_wei")
    decade = F.when(amount > 0, F.length(amount.cast("string")) - F.lit(19))
    t = trades.select(utc_day("block_timestamp").alias("date"), decade.alias("size_decade"), "is_buy", amount)
    bands = t.groupBy("date", "size_decade").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(F.col("is_buy")).alias("buys"),
        F.count_if(~F.col("is_buy")).alias("sells"),
        F.sum("eth_amount_wei").alias("volume_wei"),
    )
    day_trades = F.sum("trades").over(Window.partitionBy("date"))
    return bands.select(
        "date",
        "size_decade",
        F.when(F.col("size_decade").isNotNull(), F.concat(F.lit("1e"), F.col("size_decade")).cast("double"))
        .otherwise(F.lit(0.0))
        .alias("min_eth"),
        F.col("trades").cast("bigint").alias("trades"),
        F.col("buys").cast("bigint").alias("buys"),
        F.col("sells").cast("bigint").alias("sells"),
        wei_to_eth("volume_wei").alias("volume"),
        (F.col("trades") / day_trades * F.lit(100.0)).alias("trade_share_pct"),
    )

# ---- runners over a ledger folder -------------------------------------------------


def _trades(
    spark: SparkSession, folder: str, params: ReportParams, fields: list[str] | None = None,
    extra: tuple[str, ...] = ("block_number", "event_index"),
) -> DataFrame:
    ledger = Ledger.read(spark, folder)
    p = params.resolved(ledger)
    return contract_trades(ledger.logs, p.address, p.since, fields, extra)


def trades_since(logs: DataFrame, address: str, since: str | datetime) -> DataFrame:
    """All typed trade columns used by the reports in this module."""
    return contract_trades(
        logs, address, since, ["share_amount", "protocol_fee_wei", "subject_fee_wei"], ("block_number", "event_index")
    )


def run_subject_trade_stats(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return subject_trade_stats(_trades(spark, folder, params, ["protocol_fee_wei", "subject_fee_wei"], ()))


def run_top_subjects_by_volume(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return top_subjects_by_volume(_trades(spark, folder, params, ["protocol_fee_wei", "subject_fee_wei"], ()),
                                  params.top_k)


def run_top_traders_by_volume(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return top_traders_by_volume(_trades(spark, folder, params, None, ()), params.top_k)


def run_trader_holdings(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return trader_holdings(_trades(spark, folder, params, ["share_amount"], ()))


def run_subject_price_daily(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return subject_price_daily(_trades(spark, folder, params, ["share_amount"]))


def run_daily_active_traders(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return daily_active_traders(_trades(spark, folder, params, None, ()))


def run_approx_daily_active_traders(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return approx_daily_active_traders(_trades(spark, folder, params, None, ()))


def run_approx_trade_size_quantiles(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return approx_trade_size_quantiles(_trades(spark, folder, params, None, ()))


def run_subject_fees_daily(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return subject_fees_daily(_trades(spark, folder, params, ["protocol_fee_wei", "subject_fee_wei"], ()))


def run_share_supply_daily(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return share_supply_daily(_trades(spark, folder, params, ["supply"]))


def run_volume_concentration_daily(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return volume_concentration_daily(_trades(spark, folder, params, None, ()))


def run_trader_net_flows(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return trader_net_flows(_trades(spark, folder, params, ["protocol_fee_wei", "subject_fee_wei"], ()))


def run_subject_holders_daily(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return subject_holders_daily(_trades(spark, folder, params, ["share_amount"], ()))


def run_trade_size_buckets_daily(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    return trade_size_buckets_daily(_trades(spark, folder, params, None, ()))


# ---- the same reports as DuckDB SQL, for tests -------------------------------------


def _text(key: str) -> str:
    return f"json_extract_string(decoded_log, '$.{key}')"


def _int(key: str) -> str:
    return f"CASE WHEN regexp_full_match({_text(key)}, '-?[0-9]+') THEN TRY_CAST({_text(key)} AS DECIMAL(38,0)) END"


CONTRACT_TRADES_SQL = f"""
SELECT * FROM (
  SELECT DISTINCT log_id, block_timestamp, block_number, event_index,
         lower({_text('trader')}) AS trader, lower({_text('subject')}) AS subject,
         CASE {_text('isBuy')} WHEN 'true' THEN true WHEN 'false' THEN false END AS is_buy,
         {_int('shareAmount')} AS share_amount, {_int('ethAmount')} AS amount,
         {_int('protocolEthAmount')} AS pfee, {_int('subjectEthAmount')} AS sfee
  FROM decoded_events
  WHERE contract_address = {{address}} AND block_timestamp > {{since}}
    AND json_valid(decoded_log) AND json_type(decoded_log) = 'OBJECT'
) WHERE trader IS NOT NULL AND subject IS NOT NULL AND is_buy IS NOT NULL AND amount IS NOT NULL
"""

SUBJECT_TRADE_STATS_SQL = (
    "WITH t AS (" + CONTRACT_TRADES_SQL + """)
SELECT subject, CAST(count(*) AS BIGINT) AS trades,
       CAST(count(*) FILTER (WHERE is_buy) AS BIGINT) AS buys,
       CAST(count(*) FILTER (WHERE NOT is_buy) AS BIGINT) AS sells,
       CAST(sum(amount) AS DOUBLE) / 1e18 AS volume,
       CAST(coalesce(sum(pfee), 0) AS DOUBLE) / 1e18 AS protocol_fees,
       CAST(coalesce(sum(sfee), 0) AS DOUBLE) / 1e18 AS subject_fees,
       CAST(count(DISTINCT trader) AS BIGINT) AS traders,
       min(block_timestamp) AS first_trade, max(block_timestamp) AS last_trade
FROM t GROUP BY subject
"""
)

TOP_SUBJECTS_BY_VOLUME_SQL = (
    "WITH t AS (" + CONTRACT_TRADES_SQL + """),
s AS (SELECT subject, sum(amount) AS v, count(*) AS trades, count(DISTINCT trader) AS traders FROM t GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY v DESC, subject) AS BIGINT) AS rank, subject,
       CAST(v AS DOUBLE) / 1e18 AS volume, CAST(trades AS BIGINT) AS trades, CAST(traders AS BIGINT) AS traders
FROM s ORDER BY v DESC, subject LIMIT {k}
"""
)

TOP_TRADERS_BY_VOLUME_SQL = (
    "WITH t AS (" + CONTRACT_TRADES_SQL + """),
s AS (SELECT trader, sum(amount) AS v,
             coalesce(sum(amount) FILTER (WHERE is_buy), 0) AS b,
             coalesce(sum(amount) FILTER (WHERE NOT is_buy), 0) AS sl,
             count(*) AS trades, count(DISTINCT subject) AS subjects FROM t GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY v DESC, trader) AS BIGINT) AS rank, trader,
       CAST(v AS DOUBLE) / 1e18 AS volume, CAST(b AS DOUBLE) / 1e18 AS buy_volume,
       CAST(sl AS DOUBLE) / 1e18 AS sell_volume, CAST(trades AS BIGINT) AS trades, CAST(subjects AS BIGINT) AS subjects
FROM s ORDER BY v DESC, trader LIMIT {k}
"""
)

TRADER_HOLDINGS_SQL = (
    "WITH t AS (" + CONTRACT_TRADES_SQL + """)
SELECT trader, subject,
       CAST(coalesce(sum(share_amount) FILTER (WHERE is_buy), 0) AS DECIMAL(38,0)) AS bought,
       CAST(coalesce(sum(share_amount) FILTER (WHERE NOT is_buy), 0) AS DECIMAL(38,0)) AS sold,
       CAST(coalesce(sum(share_amount) FILTER (WHERE is_buy), 0)
            - coalesce(sum(share_amount) FILTER (WHERE NOT is_buy), 0) AS DECIMAL(38,0)) AS net_shares,
       CAST(sum(CASE WHEN is_buy THEN amount ELSE -amount END) AS DOUBLE) / 1e18 AS net_eth,
       max(block_timestamp) AS last_trade
FROM t WHERE share_amount IS NOT NULL GROUP BY 1, 2
"""
)

SUBJECT_PRICE_DAILY_SQL = (
    "WITH t AS (" + CONTRACT_TRADES_SQL + """),
p AS (SELECT subject, CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS date,
             CAST(amount AS DOUBLE) / CAST(share_amount AS DOUBLE) / 1e18 AS price, share_amount,
             block_timestamp, block_number, event_index, log_id
      FROM t WHERE share_amount > 0)
SELECT subject, date,
       arg_min(price, (block_timestamp, block_number, event_index, log_id)) AS open,
       max(price) AS high, min(price) AS low,
       arg_max(price, (block_timestamp, block_number, event_index, log_id)) AS close,
       CAST(count(*) AS BIGINT) AS trades, CAST(sum(share_amount) AS DECIMAL(38,0)) AS shares
FROM p GROUP BY 1, 2
"""
)

DAILY_ACTIVE_TRADERS_SQL = (
    "WITH t AS (" + CONTRACT_TRADES_SQL + """),
d AS (SELECT CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS date, trader, subject FROM t),
f AS (SELECT trader, min(date) AS date FROM d GROUP BY 1),
n AS (SELECT date, count(*) AS new_traders FROM f GROUP BY 1),
a AS (SELECT date, count(DISTINCT trader) AS traders, count(DISTINCT subject) AS subjects FROM d GROUP BY 1)
SELECT a.date, CAST(traders AS BIGINT) AS traders, CAST(subjects AS BIGINT) AS subjects,
       CAST(coalesce(new_traders, 0) AS BIGINT) AS new_traders,
       CAST(sum(coalesce(new_traders, 0)) OVER (ORDER BY a.date) AS BIGINT) AS cumulative_traders
FROM a LEFT JOIN n ON a.date = n.date ORDER BY 1
"""
)

SUBJECT_FEES_DAILY_SQL = (
    "WITH t AS (" + CONTRACT_TRADES_SQL + """),
d AS (SELECT CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS trades,
             coalesce(sum(pfee), 0) AS p, coalesce(sum(sfee), 0) AS s FROM t GROUP BY 1)
SELECT date, CAST(trades AS BIGINT) AS trades, CAST(p AS DOUBLE) / 1e18 AS protocol_fees,
       CAST(s AS DOUBLE) / 1e18 AS subject_fees,
       CAST(sum(p) OVER (ORDER BY date) AS DOUBLE) / 1e18 AS cumulative_protocol_fees,
       CAST(sum(s) OVER (ORDER BY date) AS DOUBLE) / 1e18 AS cumulative_subject_fees
FROM d ORDER BY date
"""
)

SHARE_SUPPLY_DAILY_SQL = (
    "WITH t AS (" + CONTRACT_TRADES_SQL.replace("AS sfee", "AS sfee, " + _int("supply") + " AS supply") + """)
SELECT subject, CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS date,
       CAST(arg_max(supply, (block_timestamp, block_number, event_index, log_id)) AS DECIMAL(38,0)) AS closing_supply,
       CAST(max(supply) AS DECIMAL(38,0)) AS max_supply, CAST(count(*) AS BIGINT) AS trades
FROM t WHERE supply IS NOT NULL GROUP BY 1, 2
"""
)

VOLUME_CONCENTRATION_DAILY_SQL = (
    "WITH t AS (" + CONTRACT_TRADES_SQL + """),
p AS (SELECT CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS date, trader, sum(amount) AS wei FROM t GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY wei DESC, trader) AS rk FROM p)
SELECT date, CAST(count(*) AS BIGINT) AS traders, CAST(sum(wei) AS DOUBLE) / 1e18 AS volume,
       CAST(sum(wei) FILTER (WHERE rk <= 10) AS DOUBLE) / 1e18 AS top_volume,
       CAST(sum(wei) FILTER (WHERE rk <= 10) AS DOUBLE) / NULLIF(CAST(sum(wei) AS DOUBLE), 0) * 100 AS top_share_pct
FROM r GROUP BY 1 ORDER BY 1
"""
)

TRADER_NET_FLOWS_SQL = (
    "WITH t AS (" + CONTRACT_TRADES_SQL + """),
f AS (SELECT *, coalesce(pfee, 0) + coalesce(sfee, 0) AS fees FROM t),
a AS (SELECT trader AS address, count(*) AS trades,
             count(*) FILTER (WHERE is_buy) AS buys, count(*) FILTER (WHERE NOT is_buy) AS sells,
             coalesce(sum(amount + fees) FILTER (WHERE is_buy), 0) AS spent,
             coalesce(sum(amount - fees) FILTER (WHERE NOT is_buy), 0) AS received,
             sum(fees) AS fees_paid
      FROM f GROUP BY 1),
s AS (SELECT subject AS address, coalesce(sum(sfee), 0) AS earned FROM f GROUP BY 1)
SELECT coalesce(a.address, s.address) AS address,
       CAST(coalesce(trades, 0) AS BIGINT) AS trades, CAST(coalesce(buys, 0) AS BIGINT) AS buys,
       CAST(coalesce(sells, 0) AS BIGINT) AS sells,
       CAST(coalesce(spent, 0) AS DOUBLE) / 1e18 AS spent,
       CAST(coalesce(received, 0) AS DOUBLE) / 1e18 AS received,
       CAST(coalesce(fees_paid, 0) AS DOUBLE) / 1e18 AS fees_paid,
       CAST(coalesce(earned, 0) AS DOUBLE) / 1e18 AS creator_earnings,
       CAST(coalesce(received, 0) - coalesce(spent, 0) + coalesce(earned, 0) AS DOUBLE) / 1e18 AS net_eth
FROM a FULL OUTER JOIN s ON a.address = s.address
"""
)

SUBJECT_HOLDERS_DAILY_SQL = (
    "WITH t AS (" + CONTRACT_TRADES_SQL + """),
p AS (SELECT subject, trader, CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS date,
             sum(CASE WHEN is_buy THEN share_amount ELSE -share_amount END) AS delta, count(*) AS trades
      FROM t WHERE share_amount IS NOT NULL GROUP BY 1, 2, 3),
q AS (SELECT *, sum(delta) OVER (PARTITION BY subject, trader ORDER BY date) AS pos FROM p),
d AS (SELECT subject, date, sum(trades) AS trades,
             count(*) FILTER (WHERE pos > 0 AND pos - delta <= 0) AS new_holders,
             count(*) FILTER (WHERE pos <= 0 AND pos - delta > 0) AS exited_holders
      FROM q GROUP BY 1, 2)
SELECT subject, date, CAST(trades AS BIGINT) AS trades, CAST(new_holders AS BIGINT) AS new_holders,
       CAST(exited_holders AS BIGINT) AS exited_holders,
       CAST(sum(new_holders - exited_holders) OVER (PARTITION BY subject ORDER BY date) AS BIGINT) AS holders
FROM d
"""
)

TRADE_SIZE_BUCKETS_DAILY_SQL = (
    "WITH t AS (" + CONTRACT_TRADES_SQL + """),
b AS (SELECT CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS date,
             CASE WHEN amount > 0 THEN length(CAST(amount AS VARCHAR)) - 19 END AS size_decade, is_buy, amount
      FROM t),
g AS (SELECT date, size_decade, count(*) AS trades, count(*) FILTER (WHERE is_buy) AS buys,
             count(*) FILTER (WHERE NOT is_buy) AS sells, sum(amount) AS v
      FROM b GROUP BY 1, 2)
SELECT date, CAST(size_decade AS INTEGER) AS size_decade,
       CASE WHEN size_decade IS NOT NULL THEN CAST('1e' || CAST(size_decade AS VARCHAR) AS DOUBLE) ELSE 0.0 END
         AS min_eth,
       CAST(trades AS BIGINT) AS trades, CAST(buys AS BIGINT) AS buys, CAST(sells AS BIGINT) AS sells,
       CAST(v AS DOUBLE) / 1e18 AS volume,
       CAST(trades AS DOUBLE) / sum(trades) OVER (PARTITION BY date) * 100 AS trade_share_pct
FROM g
"""
)
