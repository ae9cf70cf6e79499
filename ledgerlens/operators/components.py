"""Connected components of a link table too large for one machine.

Alternates two steps until nothing changes: every node's larger neighbours are
linked to the smallest node next to it, then the same for its smaller ones. Each
round roughly halves the distance to a component's smallest node, so long chains
take few rounds. A node with very many links is reduced to its smallest neighbour by
a partial aggregation, and its links then get that neighbour where they lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.joins import HOT_ROWS, join_counted
from ledgerlens.sources.storage import new_work_dir


def _towards_minimum(links: DataFrame, larger: bool, hub_links: int) -> DataFrame:
    """links has a > b. Re-link each node's larger (or smaller) neighbours to its smallest one."""
    ends = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger:
        ends = ends.union(links.select("b", "a"))
    least = ends.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
    least = least.withColumn("m", F.least("u", "m"))
    moved = join_counted(ends, least, "u", "n", hub_links)
    if larger:
        out = moved.filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        out = moved.select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))
    return out.filter("a <> b").distinct()


def component_of(links: DataFrame, max_rounds: int = 60, hub_links: int = HOT_ROWS) -> DataFrame:
    """For every node of `links` (a, b): node, component, its smallest reachable node.

    Nodes are numbers or texts (smallest in byte order). Self-links, repeated links
    and both directions are allowed; links with a null end are ignored. Each round is
    a written table, so a lost executor costs at most the round under way. Partitions
    are left to adaptive execution: a task that is handed several of them by coalesce()
    keeps the sort and hash memory of each until its end.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")
    links.filter("a IS NOT NULL AND b IS NOT NULL AND a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).write.parquet(f"{folder}/0")
    state = spark.read.parquet(f"{folder}/0")
    before = None
    for step in range(1, max_rounds + 1):
        larger = _towards_minimum(state, True, hub_links)
        _towards_minimum(larger, False, hub_links).write.parquet(f"{folder}/{step}")
        state = spark.read.parquet(f"{folder}/{step}")
        # The number of links and their order-free checksum: equal ones mean an unchanged table.
        now = state.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    leaves = state.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.union(leaves.select(F.col("component").alias("node"), "component").distinct())
