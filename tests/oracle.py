"""Comparing a report with its SQL statement run by DuckDB over the same Parquet files."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb

from ledgerlens.plans import balances, calls, subjects, trades
from ledgerlens.plans.sqltext import TRACKED_ADDRESS_SQL, fill

TABLES = ["chain_txs", "value_traces", "decoded_events", "address_labels"]

PARAMS = {
    "address": TRACKED_ADDRESS_SQL,
    "since": "TIMESTAMPTZ '2023-08-05 00:00:00+00'",
    "launch_date": "DATE '2023-08-10'",
    "tz": "US/Eastern",
    "k": 20,
}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def render(sql: str) -> str:
    p = dict(PARAMS)
    p["tvl_daily"] = fill(balances.TVL_DAILY_SQL, **p)
    p["current"] = calls.CURRENT_TRANSACTIONS_SQL
    p["trader_holdings"] = fill(subjects.TRADER_HOLDINGS_SQL, **p)
    p["tx_status_pivot"] = fill(calls.TX_STATUS_PIVOT_SQL, **p)
    p["volume_fees_daily"] = fill(trades.VOLUME_FEES_DAILY_SQL, **p)
    return fill(sql, **p)


def _norm(v):
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return v
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, date):
        return v
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(got_rows, got_cols, exp_rows, exp_cols, ordered: bool = False) -> None:
    assert got_cols == exp_cols
    got = [tuple(_norm(v) for v in r) for r in got_rows]
    exp = [tuple(_norm(v) for v in r) for r in exp_rows]
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        assert all(_close(a, b) for a, b in zip(g, e)), (g, e)


def compare(df, folder: str, sql: str, ordered: bool = False) -> int:
    rows = df.collect()
    res = duck(folder).execute(render(sql))
    exp_cols = [d[0] for d in res.description]
    assert_same_rows(rows, df.columns, res.fetchall(), exp_cols, ordered)
    return len(rows)
