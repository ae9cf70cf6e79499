"""The per-contract inputs every report starts from.

Transfers and logs are filtered first (the address, status and time literals
reach the Parquet scan), pruned to the columns a report needs, and only then
collapsed to one row per identifier, so the dedup shuffle carries a few narrow
columns. Transactions are collapsed to their latest delivery before any filter
on their own fields, because a later delivery may change them; that dedup is
still pruned to the needed columns.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.payload import parse_trade_payload, payload_is_object, trade_fields
from ledgerlens.functions.time import utc_instant
from ledgerlens.sources.tables import distinct_by_id, latest_deliveries, normalize_address


def successful_transfers(traces: DataFrame, *cols: str) -> DataFrame:
    """Successful value transfers, one row per trace_id, with the given columns."""
    keep = ["trace_id", *[c for c in cols if c != "trace_id"]]
    return distinct_by_id(traces.filter(F.col("tx_status") == "SUCCESS").select(*keep), "trace_id")


def contract_transfers(
    traces: DataFrame, address: str, deduplicated: bool = False, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Successful transfers into or out of one address, one row per trace_id, with the `extra` columns.

    Copies of a trace_id are exact, so filtering before the dedup is safe.
    `deduplicated=True` skips the dedup for input already holding one row per trace_id.
    """
    a = normalize_address(address)
    touching = traces.filter((F.col("to_address") == a) | (F.col("from_address") == a))
    cols = ["block_timestamp", "from_address", "to_address", "eth_value", *extra]
    if deduplicated:
        return touching.filter(F.col("tx_status") == "SUCCESS").select("trace_id", *cols)
    return successful_transfers(touching, *cols)


def current_transactions(txs: DataFrame, *cols: str, deduplicated: bool = False) -> DataFrame:
    """One current row per tx_hash (latest delivery), pruned to the given columns.

    The dedup must come before any filter on the transaction's own fields: a
    later delivery may differ from an earlier one. Pass `deduplicated=True` for a
    table already curated to one row per tx_hash.
    """
    keep = list(dict.fromkeys(["tx_hash", "inserted_timestamp", "status", *cols]))
    pruned = txs.select(*keep)
    return pruned if deduplicated else latest_deliveries(pruned)


def contract_calls(txs: DataFrame, address: str, *cols: str, deduplicated: bool = False) -> DataFrame:
    """Current transactions sent to one address, failed and pending ones included."""
    a = normalize_address(address)
    current = current_transactions(txs, "to_address", "block_timestamp", *cols, deduplicated=deduplicated)
    return current.filter(F.col("to_address") == a)


def contract_logs(
    logs: DataFrame,
    address: str,
    since: str | datetime | None = None,
    fields: list[str] | None = None,
    extra: tuple[str, ...] = (),
    where: Column | None = None,
    with_parse_ok: bool = False,
) -> DataFrame:
    """Event logs of one contract, one row per log_id, with typed payload fields.

    The payload is parsed before the dedup and only the requested typed fields
    are kept, so the shuffle carries small decimals instead of the JSON text.
    `since` is a strict lower bound on block_timestamp; `where` filters on the
    typed fields before the dedup (copies of a log_id are exact, so it is safe).
    `with_parse_ok` adds whether the payload is a JSON object (NULL for none).
    """
    a = normalize_address(address)
    df = logs.filter(F.col("contract_address") == a)
    if since is not None:
        df = df.filter(F.col("block_timestamp") > F.lit(utc_instant(since)))
    parsed = parse_trade_payload(F.col("decoded_log"))
    typed = trade_fields(parsed, fields or [])
    cols = [F.col("log_id"), F.col("block_timestamp"), *[F.col(c) for c in extra]]
    cols += [c.alias(name) for name, c in typed.items()]
    if with_parse_ok:
        cols.append(payload_is_object(parsed, F.col("decoded_log")).alias("parse_ok"))
    out = df.select(*cols)
    if where is not None:
        out = out.filter(where)
    return distinct_by_id(out, "log_id")


def contract_trades(
    logs: DataFrame,
    address: str,
    since: str | datetime | None,
    fields: list[str] | None = None,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Trades of one contract: logs whose payload gives trader, subject, isBuy and ethAmount."""
    need = ["trader", "subject", "is_buy", "eth_amount_wei"]
    wanted = list(dict.fromkeys(need + (fields or [])))
    cond = F.lit(True)
    for c in need:
        cond = cond & F.col(c).isNotNull()
    return contract_logs(logs, address, since, wanted, extra, where=cond)
