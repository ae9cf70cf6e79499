"""Mixing sources to target weights by weighted fair queueing.

Every source gets a share of a word budget by its weight, at most twice its own
size. Its documents stand in a shuffled queue, twice over, and each copy has a
virtual finish time: the source's words up to and including it, divided by the
source's share. Ordered by finish time over all sources, the copies are taken
until the budget is spent, so every source is served in proportion to its share
and ends within about one document of it.

Running sums over a whole source or the whole corpus would gather them in one
task. They are taken in two steps instead: sums per short stretch of the order,
then inside each stretch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.joins import fits_broadcast, lookup
from ledgerlens.sources.storage import new_work_dir, written
from ledgerlens.sources.tables import table_path

# Weights of the sources in code-point order, repeated.
WEIGHTS = (5, 2, 1)
# Words of the mix as a share of the words of all documents.
BUDGET_SHARE = 1.5
MAX_COPIES = 2
# Documents in one stretch of a queue, on average.
STRETCH_DOCUMENTS = 20_000
SHUFFLE_SEED = 20240501

_PLACES = 1 << 40


def word_count(text: str | Column) -> Column:
    """Number of words in a text: runs without space, tab, line feed, VT, FF or CR; 0 for null."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE) -> DataFrame:
    """Words to take from each source, from rows (source, size): source, source_size, docs, target.

    Shares follow the weights; a source never gets more than MAX_COPIES times its
    size, and what it leaves is shared among the others by weight again. The
    sources that hit that limit are those with the least size for their weight, so
    with the sources in that order one running sum finds them. The first source below
    its limit sets the level for all after it; levels computed further on are lower.
    Windows here see one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    most = F.col("source_size") * MAX_COPIES
    everything = Window.partitionBy(F.lit(0))
    by_need = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * budget_share - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum(
        "weight"
    ).over(onwards)
    return (
        totals.withColumn("weight", weight)
        .withColumn("most", most)
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") < F.col("most"), F.col("level"))).over(everything))
        .withColumn("target", F.least(F.coalesce(F.col("level") * F.col("weight"), "most"), "most").cast("double"))
        .select("source", "source_size", "docs", "target")
    )


def finish_times(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Rows (doc_id, source, size) with source_size, target and `finish`, the first copy's finish time.

    The second copy of a document finishes source_size / target later. A source
    without words has no finish times.
    """
    named = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    facts = targets.withColumn("name", named).drop("source")
    placed = (
        lookup(sizes.withColumn("name", named), facts, "name")
        .withColumn("place", F.pmod(F.xxhash64("doc_id", F.lit(SHUFFLE_SEED)), F.lit(_PLACES)))
        .withColumn("stretch", F.floor(F.col("place") * F.ceil(F.col("docs") / STRETCH_DOCUMENTS) / _PLACES))
    )
    ahead = Window.partitionBy("name").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (
        placed.groupBy("name", "stretch")
        .agg(F.sum("size").alias("words"))
        .select("name", "stretch", F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("ahead"))
    )
    inside = Window.partitionBy("name", "stretch").orderBy("place", "doc_id", "size")
    served = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + F.col("ahead")
    return (
        placed.join(stretches, ["name", "stretch"])
        .withColumn("finish", F.when(F.col("target") > 0, served / F.col("target")))
        .select("doc_id", "source", "size", "source_size", "target", "finish")
    )


def _last_finish(copies: DataFrame, budget: float) -> float:
    """The latest finish time up to which the copies (size, finish) fit into the budget.

    Time is cut into stretches; only the one in which the budget runs out is
    ordered row by row. At time 1 every source has at most its target, so the
    budget lasts until then; by time 2 it is spent or the queues are empty.
    """
    spent = copies.filter("finish <= 1").agg(F.sum("size"), F.count("*")).first()
    left = budget - (spent[0] or 0) + 0.5
    width = 1 / max(spent[1] // STRETCH_DOCUMENTS, 1)
    later = copies.filter("finish > 1 AND finish <= 2").withColumn("stretch", F.ceil((F.col("finish") - 1) / width))
    sums = later.groupBy("stretch").agg(F.sum("size").alias("words"))
    running = sums.withColumn("after", F.sum("words").over(Window.orderBy("stretch")))
    edge = running.filter(F.col("after") > left).orderBy("stretch").first()
    if edge is None:
        return 2.0
    left -= edge["after"] - edge["words"]
    within = later.filter(F.col("stretch") == edge["stretch"])
    fits = within.withColumn("after", F.sum("size").over(Window.orderBy("finish"))).filter(F.col("after") <= left)
    return fits.agg(F.max("finish")).first()[0] or 1 + (edge["stretch"] - 1) * width


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies.

    The same documents give the same plan, however they are partitioned. Null text
    has size 0; a null source is a source of its own. Documents without words are
    taken once, as they cost nothing.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "source-mix")
    docs.select("doc_id", "source", word_count("text").alias("size")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    source_targets(sizes, weights, budget_share).write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")
    finish_times(sizes, targets).write.parquet(f"{folder}/finish")
    queued = spark.read.parquet(f"{folder}/finish")
    again = [F.col("finish") + F.col("source_size") * k / F.col("target") for k in range(MAX_COPIES)]
    copies = queued.filter("size > 0").select("size", F.explode(F.array(*again)).alias("finish"))
    end = _last_finish(copies, targets.agg(F.sum("target")).first()[0] or 0.0)
    taken = sum((F.when(f <= end, 1).otherwise(0) for f in again), F.lit(0))
    return queued.select(
        "doc_id", "source", "size", "source_size", "target", F.when(F.col("size") > 0, taken).otherwise(1).alias("copies")
    )


def mixed(docs: DataFrame) -> DataFrame:
    """The documents of the mix with all their columns, a row for every copy taken.

    Rows that share a doc_id are taken equally often; rows without one are left out.
    """
    # Longer than every column's name, so the plan's own columns differ from all of them.
    taken = "taken_" + "_" * max(map(len, docs.columns))
    plan = mix_plan(docs).groupBy(F.col("doc_id").alias(taken)).agg(F.max("copies").alias(f"{taken}copies"))
    plan = written(plan.filter(F.col(f"{taken}copies") > 0), "mix-copies")
    # Up to the limit of a broadcast, documents get their copies where they lie.
    known = F.broadcast(plan) if fits_broadcast(plan) else plan
    copies = F.explode(F.sequence(F.lit(1), F.col(f"{taken}copies"))).alias(f"{taken}copy")
    return docs.join(known, docs["doc_id"] == plan[taken]).select("*", copies).drop(taken, f"{taken}copies", f"{taken}copy")


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document of a folder."""
    plan = mix_plan(spark.read.parquet(table_path(folder, "documents")))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
