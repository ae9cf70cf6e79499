"""Joins of a large table to a table holding one row per key, whatever the share of its hottest key.

A lookup table (address labels, fee sinks) is small next to the ledger, but a
join key on the large side can be very hot: the tracked contract is an
endpoint of about a third of all transfers. A plain shuffle join would send
all of that key's rows to one task, so the lookup is either broadcast, when
its row count is under a fixed bound, or joined on (key, salt) with the hot
key's rows spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table broadcast to every executor: about 100 bytes a row
# (an address and a short label), so at most about 100 MB.
BROADCAST_MAX_ROWS = 1_000_000
# Tasks a single key's rows are spread over when the lookup table is too large
# to broadcast; each lookup row is repeated this many times.
SALT_BUCKETS = 64


def fits_broadcast(table: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether a lookup table is small enough to broadcast (one counting job).

    The count is a partial count per task; for a plain column selection of a
    Parquet table Spark takes it from the row-group metadata without reading values.
    """
    return table.count() <= max_rows


def lookup(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    broadcast: bool | None = None,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Attach the columns of `table` (one row per `key`) to each row of `df`.

    `how` is "left" (rows without a match keep nulls), "inner" or "left_semi".
    With `broadcast` unset, the table's size decides (fits_broadcast). A
    broadcast lookup leaves `df` unshuffled. Otherwise each row of `df` gets a
    salt from a hash of its own values, and the table is repeated once per
    salt, so the rows of one key are shared by salt_buckets tasks. The salt is
    a hash rather than a random number, so a task that is run again after a
    lost executor sends every row to the same place as before.
    """
    if broadcast is None:
        broadcast = fits_broadcast(table)
    if broadcast:
        return df.join(F.broadcast(table), key, how)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets)).cast("int")
    salted = df.withColumn("_salt", salt)
    repeated = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted.join(repeated, [key, "_salt"], how).drop("_salt")


# Rows of one key from which on they are joined where they lie.
HOT_ROWS = 1_000_000


def join_counted(df: DataFrame, table: DataFrame, key: str, rows: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Inner join of `df` with `table`: one row per `key`, and in `rows` how many rows of `df` hold it.

    For tables too large to broadcast or repeat. Keys with more than `hot_rows` rows
    are broadcast, at most one for every hot_rows rows of `df`, so their rows are not
    moved; all others meet in a shuffle join.
    """
    hot = table.filter(F.col(rows) > hot_rows)
    rest = df.join(F.broadcast(hot.select(key)), key, "left_anti").join(table.filter(F.col(rows) <= hot_rows), key)
    return df.join(F.broadcast(hot), key).unionByName(rest)


def join_sized(df: DataFrame, table: DataFrame, key: str, rows: str) -> DataFrame:
    """join_counted, but a `table` small enough for it is broadcast, so `df` is not shuffled at all."""
    if fits_broadcast(table):
        return df.join(F.broadcast(table), key)
    return join_counted(df, table, key, rows)
