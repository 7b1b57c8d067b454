"""Source projections and staging views over the raw tables.

``conform_*`` projects a raw table to the column names the dimensional models read;
``stg_*`` are the staging views on top. All are lazy projections: Catalyst folds them into
the scans of whatever reads them, so only the columns a mart needs leave the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.functions import coins


def conform_blocks(chain_blocks: DataFrame) -> DataFrame:
    return chain_blocks.select(
        "block_id",
        "coin_symbol",
        F.col("hash").alias("block_hash"),
        F.col("time_utc").alias("block_time"),
        "transaction_count",
        "size_bytes",
        "difficulty",
    )


def conform_transactions(chain_transactions: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Transaction source projection; ``carry`` names raw columns passed through unchanged."""
    return chain_transactions.select(
        *carry,
        F.col("transaction_hash").alias("tx_hash"),
        "coin_symbol",
        F.col("block_height").alias("block_id"),
        F.col("time_utc").alias("tx_time"),
        F.col("transaction_fee_usd").alias("fee_usd"),
        F.col("output_usd").alias("output_total_usd"),
        "input_count",
        "output_count",
        "size_bytes",
        "is_coinbase",
    )


def conform_market(market_prices: DataFrame) -> DataFrame:
    """Market rows keyed by the market API's coin id instead of the ticker."""
    return market_prices.select(
        coins.market_coin_id(F.col("coin_symbol")).alias("coin_id"),
        "price_date",
        "price_usd",
        "volume_usd",
        "market_cap_usd",
    )


def stg_blocks(conformed_blocks: DataFrame) -> DataFrame:
    return conformed_blocks.select(
        "block_id",
        "coin_symbol",
        "block_hash",
        F.col("block_time").alias("block_timestamp_utc"),
        F.to_date("block_time").alias("block_date"),
        "transaction_count",
        "size_bytes",
        "difficulty",
    )


def stg_transactions(conformed_transactions: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return conformed_transactions.select(
        *carry,
        "tx_hash",
        "coin_symbol",
        "block_id",
        F.col("tx_time").alias("tx_timestamp_utc"),
        F.to_date("tx_time").alias("tx_date"),
        "fee_usd",
        "output_total_usd",
        "input_count",
        "output_count",
        F.col("size_bytes").alias("tx_size_bytes"),
        "is_coinbase",
    )


def stg_prices_volumes(conformed_market: DataFrame) -> DataFrame:
    return conformed_market.select("coin_id", "price_date", "price_usd", "volume_usd", "market_cap_usd")
