"""Fixed settings shared by the jobs: tracked coins, calendar bounds and column limits."""

from __future__ import annotations

import datetime as dt

# Tracked coins: ticker symbol, display name, and the lower-case name both APIs use.
COINS = (
    ("BTC", "Bitcoin", "bitcoin"),
    ("ETH", "Ethereum", "ethereum"),
    ("DOGE", "Dogecoin", "dogecoin"),
)

# API coin name (lower case) -> ticker symbol.
COIN_NAME_TO_SYMBOL = {name: symbol for symbol, _, name in COINS}
# Ticker symbol -> market API coin id.
SYMBOL_TO_COIN_ID = {symbol: name for symbol, _, name in COINS}
ACCEPTED_SYMBOLS = tuple(symbol for symbol, _, _ in COINS)

# First day of the calendar dimension; the spine runs to as_of plus this many months.
CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_MONTHS_AHEAD = 60

# Default first day of a backfill request plan.
BACKFILL_START = dt.date(2024, 1, 1)

# Base units per coin: every chain amount is divided by 10^8.
BASE_UNIT_EXPONENT = 8

# Column bounds of the raw tables (exclusive upper limits on absolute values).
COIN_AMOUNT_LIMIT = 10**12  # decimal(20,8)
USD_AMOUNT_LIMIT = 10**18  # decimal(20,2)
SIZE_KB_LIMIT = 10**7  # decimal(10,3)
BLOCK_HASH_MAX_LEN = 300
TX_HASH_MAX_LEN = 66

# Freshness thresholds in hours.
FRESHNESS_WARN_HOURS = 24
FRESHNESS_ERROR_HOURS = 48

# Marker dbt-style surrogate keys put in place of NULL fields.
SURROGATE_NULL_MARKER = "_dbt_utils_surrogate_key_null_"

# Raw chain timestamps are written like 2024-01-25 21:35:49.
CHAIN_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
