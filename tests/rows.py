"""Small hand-made ledger rows for edge-case tests.

All addresses, hashes and payloads here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.schemas import CHAIN_TXS, DECODED_EVENTS, VALUE_TRACES

TRACKED = "0x" + "a" * 40
TRACKED_MIXED = "0x" + "A" * 40
OTHER = "0x" + "b" * 40
WALLET = "0x" + "c" * 40
WALLET2 = "0x" + "d" * 40
SUBJECT = "0x" + "e" * 40
SUBJECT2 = "0x" + "f" * 40
WEI = 10**18


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def traces(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (trace_id, block time, from, to, eth or None, tx_status)."""
    full = [
        (tid, f"0x{tid:064x}", 0, 1, ts(t), f, to, None if v is None else Decimal(str(v)), "CALL", "CALL_0",
         status, "SUCCESS", ts(t))
        for tid, t, f, to, v, status in rows
    ]
    return spark.createDataFrame(full, VALUE_TRACES)


def txs(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (tx_hash, block time, to, status or None, inserted time, fee eth, gas, signature)."""
    full = [
        (h, 1, ts(t), WALLET, to, Decimal("0"), status, None if fee is None else Decimal(str(fee)), gas, 0, sig, "0x",
         ts(ins))
        for h, t, to, status, ins, fee, gas, sig in rows
    ]
    return spark.createDataFrame(full, CHAIN_TXS)


def trade_payload(trader=WALLET, subject=SUBJECT, is_buy=True, eth=1.0, fee=None, shares=1, quoted=True,
                  drop=(), rename=None) -> str:
    """A Trade payload; amounts in ETH become integer wei text (or bare numbers)."""
    wei = int(Decimal(str(eth)) * WEI)
    fee_wei = int(Decimal(str(fee if fee is not None else eth * 0.05)) * WEI)
    body = {
        "trader": trader,
        "subject": subject,
        "isBuy": is_buy,
        "shareAmount": str(shares),
        "ethAmount": str(wei) if quoted else wei,
        "protocolEthAmount": str(fee_wei),
        "subjectEthAmount": str(fee_wei),
        "supply": "10",
    }
    for k in drop:
        body.pop(k)
    if rename:
        body[rename[1]] = body.pop(rename[0])
    return json.dumps(body)


def logs(spark: SparkSession, rows: list[tuple], contract: str = TRACKED) -> DataFrame:
    """rows: (log_id, block time, event_name, payload or None[, event_index])."""
    full = []
    for r in rows:
        lid, t, name, payload = r[:4]
        idx = r[4] if len(r) > 4 else 0
        full.append((lid, f"0x{lid:064x}", idx, 1, ts(t), contract, WALLET, name, payload, ts(t)))
    return spark.createDataFrame(full, DECODED_EVENTS)
