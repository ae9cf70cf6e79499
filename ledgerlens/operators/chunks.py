"""Ordered groups cut into chunks, for running values over groups of any size.

A window over one busy group runs in one task. Here the table is first put in order
and cut into chunks of similar size, wherever a group's limits lie. Windows then run
inside the chunks, and what a chunk needs to know of its neighbours is worked out
from one summary row per chunk and group. Only a chunk's first and last group can
reach into a neighbour, so there are at most two such rows per chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from ledgerlens.sources.storage import written

CHUNK = "chunk"


def cut_in_order(df: DataFrame, keys: list[str], order: list[str], name: str, chunks: int | None = None) -> DataFrame:
    """`df` as a written table in the order of keys and order, with the number of each row's chunk.

    Rows equal in all these columns share a chunk. Chunks are numbered in order; by
    default Spark chooses their number from the size of the data.
    """
    columns = [*keys, *order]
    ranged = df.repartitionByRange(chunks, *columns) if chunks else df.repartitionByRange(*columns)
    return written(ranged.withColumn(CHUNK, F.spark_partition_id()), name)


def in_chunk(keys: list[str]) -> WindowSpec:
    """A window over the rows of one group in one chunk."""
    return Window.partitionBy(CHUNK, *keys)


def of_split_groups(cut: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of groups that lie in more than one chunk."""
    ends = cut.groupBy(CHUNK).agg(F.min(F.struct(*keys)).alias("first"), F.max(F.struct(*keys)).alias("last"))
    pieces = ends.select(CHUNK, F.explode(F.array_distinct(F.array("first", "last"))).alias("group"))
    split = pieces.groupBy("group").agg(F.count(F.lit(1)).alias("pieces")).filter("pieces > 1").select("group.*")
    return cut.join(F.broadcast(split), keys, "left_semi")
