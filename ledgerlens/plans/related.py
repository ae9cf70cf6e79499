"""Which share subjects have holders in common, for suggestions and communities.

Common holders are counted by pairing the subjects within each trader's holdings. That
is cheap for people, who hold a few subjects, but a bot may hold a large part of all of
them, and its pairs would outnumber everything else. The few traders with the most
holdings ("collectors") are therefore never paired: each subject carries a number whose
bits say which of them hold it, and subjects with the same number are ranked as one set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import percent_share
from ledgerlens.operators.inputs import contract_trades
from ledgerlens.operators.joins import join_sized
from ledgerlens.plans.params import DEFAULTS, ReportParams
from ledgerlens.plans.subjects import trader_holdings
from ledgerlens.sources.storage import written
from ledgerlens.sources.tables import Ledger

# Subjects listed for each subject.
RELATED = 10
# Subjects that a trader may hold before it can be a collector.
COLLECTOR_HOLDINGS = 500
# Collectors at most; others with as many holdings are paired like everybody else.
# Subjects then fall into fewer than 2^12 sets, whose pairs number less than 17 million.
COLLECTORS = 12


def _best(df: DataFrame, key: str, k: int) -> DataFrame:
    """The k first rows of each key: most common holders, fewest holders in total, then name."""
    order = [F.col("shared").desc(), F.col("related_holders").asc(), F.col("related").asc()]
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))).filter(F.col("rank") <= k)


def _collectors(held: DataFrame, holdings: int) -> DataFrame:
    """The traders with the most subjects, if above `holdings`: trader, place (from 0)."""
    order = [F.col("n").desc(), F.col("trader").asc()]
    top = held.groupBy("trader").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > holdings)
    top = top.orderBy(*order).limit(COLLECTORS)
    return top.select("trader", (F.row_number().over(Window.orderBy(*order)) - 1).alias("place"))


def _through_people(held: DataFrame, subjects: DataFrame) -> DataFrame:
    """Subjects with a common holder other than the collectors, both ways, with all their common holders."""
    mine = join_sized(held.filter("place IS NULL").select("trader", "subject"), subjects, "subject", "holders")
    mine = mine.select("trader", F.struct("subject", "holders", "bits").alias("one"))
    pairs = mine.join(mine.withColumnRenamed("one", "other"), "trader").filter("one.subject < other.subject")
    counted = pairs.groupBy("one", "other").agg(F.count(F.lit(1)).alias("people"))
    both = F.array(F.struct("one", "other"), F.struct(F.col("other").alias("one"), F.col("one").alias("other")))
    common = F.bit_count(F.col("one.bits").bitwiseAND(F.col("other.bits")))
    return counted.select((F.col("people") + common).alias("shared"), F.inline(both)).select(
        F.col("one.subject").alias("subject"),
        F.col("other.subject").alias("related"),
        "shared",
        F.col("other.holders").alias("related_holders"),
    )


def _through_collectors(subjects: DataFrame, k: int) -> DataFrame:
    """For each subject that collectors hold, the k others with the most collectors in common, or k + 1.

    All subjects of a set have the same neighbours, so each set offers only its k + 1 best
    subjects and keeps the k + 1 best offers: one more than k, as a subject is no
    neighbour of its own.
    """
    held = subjects.filter("bits <> 0")
    members = held.select(
        "bits", F.col("subject").alias("related"), F.col("holders").alias("related_holders"), F.lit(0).alias("shared")
    )
    leaders = written(_best(members, "bits", k + 1).select("bits", "related", "related_holders"), "subject-sets")
    places = F.explode(F.sequence(F.lit(0), F.lit(COLLECTORS - 1)))
    by_place = leaders.select("bits").distinct().select("bits", places.alias("place")).filter("getbit(bits, place) = 1")
    touching = by_place.join(by_place.withColumnRenamed("bits", "other"), "place").select("bits", "other").distinct()
    offers = touching.join(leaders.withColumnRenamed("bits", "other"), "other").withColumn(
        "shared", F.bit_count(F.col("bits").bitwiseAND(F.col("other")))
    )
    best = _best(offers, "bits", k + 1).groupBy("bits").agg(
        F.collect_list(F.struct("related", "shared", "related_holders")).alias("best")
    )
    # At most one short list for each of fewer than 2^COLLECTORS sets.
    return held.join(F.broadcast(best), "bits").select("subject", F.inline("best")).filter("subject <> related")


def related_subjects(holdings: DataFrame, k: int = RELATED, collector_holdings: int = COLLECTOR_HOLDINGS) -> DataFrame:
    """For every subject the k others that most of its holders also hold, ranked from 1.

    `holdings` has net_shares for each trader and subject; a positive number makes a
    holder. Ties go to the subject with fewer holders, then to the smaller address.
    Subjects whose holders hold nothing else have no row.
    """
    held = written(holdings.filter("net_shares > 0").select("trader", "subject"), "holders")
    held = held.join(F.broadcast(_collectors(held, collector_holdings)), "trader", "left")
    bit = F.when(F.col("place").isNotNull(), F.pow(F.lit(2), F.col("place"))).otherwise(0)
    subjects = held.groupBy("subject").agg(F.count(F.lit(1)).alias("holders"), F.sum(bit).cast("bigint").alias("bits"))
    subjects = written(subjects, "held-subjects")
    # Found both ways, a pair's count through collectors alone is the smaller one.
    found = _through_people(held, subjects).unionByName(_through_collectors(subjects, k))
    found = found.groupBy("subject", "related", "related_holders").agg(F.max("shared").alias("shared"))
    return _best(found, "subject", k).join(subjects, "subject").select(
        "subject",
        F.col("rank").cast("bigint").alias("rank"),
        "related",
        F.col("shared").cast("bigint").alias("shared_holders"),
        "holders",
        percent_share("shared", "holders").alias("shared_pct"),
    )


def run_related_subjects(spark: SparkSession, folder: str, params: ReportParams = DEFAULTS) -> DataFrame:
    ledger = Ledger.read(spark, folder)
    p = params.resolved(ledger)
    return related_subjects(trader_holdings(contract_trades(ledger.logs, p.address, p.since, ["share_amount"])))


# For each subject the 10 others with the most common holders.
RELATED_SUBJECTS_SQL = """
WITH held AS (SELECT trader, subject FROM ({trader_holdings}) WHERE net_shares > 0),
sizes AS (SELECT subject, count(*) AS holders FROM held GROUP BY 1),
pairs AS (
  SELECT a.subject, b.subject AS related, count(*) AS shared
  FROM held a JOIN held b ON a.trader = b.trader AND a.subject <> b.subject GROUP BY 1, 2
),
ranked AS (
  SELECT p.subject, row_number() OVER (PARTITION BY p.subject ORDER BY shared DESC, r.holders, related) AS rank,
         related, shared AS shared_holders, s.holders, shared / s.holders * 100 AS shared_pct
  FROM pairs p JOIN sizes s ON s.subject = p.subject JOIN sizes r ON r.subject = p.related
)
SELECT * FROM ranked WHERE rank <= 10
"""
