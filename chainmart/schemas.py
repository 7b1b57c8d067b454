"""Explicit schemas of the landing and raw tables.

Every read of a landing or raw table goes through one of these, so a drifting file
fails loudly at the scan instead of changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COIN_REGISTRY = _struct(("symbol", _S), ("full_name", _S), ("project_website", _S))

CHAIN_RESPONSES = _struct(
    ("endpoint", _S),
    ("coin", _S),
    ("request_date", _D),
    ("batch_seq", _L),
    ("loaded_at", _TS),
    ("body", _S),
    ("error", _S),
)

# Chain responses with the file that each landed in.
LANDING_FILES = _struct(("landing_file", _S), *((f.name, f.dataType) for f in CHAIN_RESPONSES.fields))

MARKET_RESPONSES = _struct(
    ("coin_id", _S),
    ("request_date", _D),
    ("batch_seq", _L),
    ("loaded_at", _TS),
    ("body", _S),
    ("error", _S),
)

# The 22 value columns of a transaction dump file, in file order.
DUMP_VALUE_COLUMNS = (
    "block_id", "hash", "time", "size", "weight", "version", "lock_time", "is_coinbase",
    "has_witness", "input_count", "output_count", "input_total", "input_total_usd",
    "output_total", "output_total_usd", "fee", "fee_usd", "fee_per_kb", "fee_per_kb_usd",
    "fee_per_kwu", "fee_per_kwu_usd", "cdd_total",
)

TX_DUMP_ROWS = _struct(
    ("source_file", _S), ("line_number", _I), *((c, _S) for c in DUMP_VALUE_COLUMNS)
)

# A dump file as a text reader sees it: a header line and 22 tab-separated strings.
TX_DUMP_FILE = _struct(*((c, _S) for c in DUMP_VALUE_COLUMNS))

CHAIN_BLOCKS = _struct(
    ("block_id", _L),
    ("coin_symbol", _S),
    ("hash", _S),
    ("time_utc", _TS),
    ("guessed_miner", _S),
    ("transaction_count", _I),
    ("output_btc", T.DecimalType(20, 8)),
    ("output_usd", T.DecimalType(20, 2)),
    ("fee_btc", T.DecimalType(20, 8)),
    ("fee_usd", T.DecimalType(20, 2)),
    ("size_kb", T.DecimalType(10, 3)),
    ("size_bytes", _L),
    ("difficulty", T.DecimalType(38, 8)),
)

CHAIN_TRANSACTIONS = _struct(
    ("id", _L),
    ("coin_symbol", _S),
    ("transaction_hash", _S),
    ("block_height", _L),
    ("input_count", _I),
    ("output_count", _I),
    ("time_utc", _TS),
    ("output_btc", T.DecimalType(20, 8)),
    ("output_usd", T.DecimalType(20, 2)),
    ("transaction_fee_usd", T.DecimalType(20, 2)),
    ("is_coinbase", T.BooleanType()),
    ("size_bytes", _L),
)

MARKET_PRICES = _struct(
    ("coin_symbol", _S),
    ("price_date", _D),
    ("price_usd", T.DecimalType(38, 18)),
    ("volume_usd", T.DecimalType(38, 18)),
    ("market_cap_usd", T.DecimalType(38, 18)),
)

RAW_TABLES = {
    "coin_registry": COIN_REGISTRY,
    "chain_responses": CHAIN_RESPONSES,
    "landing_files": LANDING_FILES,
    "market_responses": MARKET_RESPONSES,
    "tx_dump_rows": TX_DUMP_ROWS,
    "chain_blocks": CHAIN_BLOCKS,
    "chain_transactions": CHAIN_TRANSACTIONS,
    "market_prices": MARKET_PRICES,
}


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
