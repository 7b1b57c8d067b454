"""Coin name and symbol mappings as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainmart.config import COIN_NAME_TO_SYMBOL, SYMBOL_TO_COIN_ID


def _literal_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in sorted(mapping.items()) for x in kv])


def coin_symbol(coin_name: Column) -> Column:
    """API coin name in any case to its ticker (bitcoin -> BTC); other names upper-cased."""
    return F.coalesce(F.try_element_at(_literal_map(COIN_NAME_TO_SYMBOL), F.lower(coin_name)), F.upper(coin_name))


def tracked_symbol(coin_name: Column) -> Column:
    """API coin name in any case to its ticker, NULL for coins that are not tracked."""
    return F.try_element_at(_literal_map(COIN_NAME_TO_SYMBOL), F.lower(coin_name))


def market_coin_id(symbol: Column) -> Column:
    """Ticker (exact case) to the market API coin id; NULL for other symbols."""
    return F.try_element_at(_literal_map(SYMBOL_TO_COIN_ID), symbol)
