"""Declared schemas of the raw ledger tables.

Reading with a declared schema avoids schema inference on every run and makes a
drifting upstream file fail loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

ETH = T.DecimalType(38, 18)
WEI = T.DecimalType(38, 0)

CHAIN_TXS = T.StructType(
    [
        T.StructField("tx_hash", T.StringType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("block_timestamp", T.TimestampType()),
        T.StructField("from_address", T.StringType()),
        T.StructField("to_address", T.StringType()),
        T.StructField("eth_value", ETH),
        T.StructField("status", T.StringType()),
        T.StructField("tx_fee", ETH),
        T.StructField("gas_used", T.LongType()),
        T.StructField("nonce", T.LongType()),
        T.StructField("origin_function_signature", T.StringType()),
        T.StructField("input_data", T.StringType()),
        T.StructField("inserted_timestamp", T.TimestampType()),
    ]
)

VALUE_TRACES = T.StructType(
    [
        T.StructField("trace_id", T.LongType()),
        T.StructField("tx_hash", T.StringType()),
        T.StructField("trace_index", T.IntegerType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("block_timestamp", T.TimestampType()),
        T.StructField("from_address", T.StringType()),
        T.StructField("to_address", T.StringType()),
        T.StructField("eth_value", ETH),
        T.StructField("trace_type", T.StringType()),
        T.StructField("identifier", T.StringType()),
        T.StructField("tx_status", T.StringType()),
        T.StructField("trace_status", T.StringType()),
        T.StructField("inserted_timestamp", T.TimestampType()),
    ]
)

DECODED_EVENTS = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("tx_hash", T.StringType()),
        T.StructField("event_index", T.IntegerType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("block_timestamp", T.TimestampType()),
        T.StructField("contract_address", T.StringType()),
        T.StructField("origin_from_address", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("decoded_log", T.StringType()),
        T.StructField("inserted_timestamp", T.TimestampType()),
    ]
)

ADDRESS_LABELS = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("display_address", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("label_type", T.StringType()),
        T.StructField("project_name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "chain_txs": CHAIN_TXS,
    "value_traces": VALUE_TRACES,
    "decoded_events": DECODED_EVENTS,
    "address_labels": ADDRESS_LABELS,
}

# Identifier of one row in each raw table; repeated deliveries share it.
KEYS = {
    "chain_txs": "tx_hash",
    "value_traces": "trace_id",
    "decoded_events": "log_id",
    "address_labels": "address",
}
