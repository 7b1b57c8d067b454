"""Calendar, coin and block dimensions and the transaction and market facts (a star schema).

Join strategy, chosen for data far larger than memory:

* The calendar is bounded by its date range (about 7,500 days), never by data volume, so it
  is always broadcast.
* The coin dimension is a seed; it is broadcast only after its row count is checked
  (:func:`chainmart.sources.seeds.bounded`), otherwise it joins like any table.
* Block keys grow with the chain, so the transaction fact reaches them through a shuffle
  join on (coin, block). Transactions are heavily skewed by block (one block may hold a large
  share of all rows); adaptive execution splits such partitions (``skewJoin``), and the block
  side is reduced to distinct keys first so a hot key meets exactly one row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.config import CALENDAR_MONTHS_AHEAD, CALENDAR_START
from chainmart.functions import calendar, keys
from chainmart.sources.seeds import bounded

# Largest set of referenced blocks shipped to every executor; beyond it the fact joins the
# blocks by shuffle, with adaptive skew-join splitting of hot blocks.
BLOCK_REF_BROADCAST_ROWS = 2_000_000


def as_of_from_market_landing(market_responses: DataFrame) -> DataFrame:
    """One row, ``as_of``: the run day of the last daily load (day after the latest request)."""
    return market_responses.agg(F.date_add(F.max("request_date"), 1).alias("as_of"))


def as_of_literal(spark: SparkSession, as_of: dt.date) -> DataFrame:
    """One row, ``as_of``, from an explicit run day."""
    return spark.range(1).select(F.lit(as_of).alias("as_of"))


def date_spine(as_of: DataFrame, start: dt.date = CALENDAR_START, months_ahead: int = CALENDAR_MONTHS_AHEAD) -> DataFrame:
    """One row per day from ``start`` to ``as_of`` plus ``months_ahead`` months, both included.

    ``as_of`` is a one-row DataFrame, so the spine stays lazy and needs no driver round trip.
    """
    end = F.add_months(F.col("as_of"), months_ahead)
    return as_of.select(F.explode(F.sequence(F.lit(start), end)).alias("full_date"))


def dim_date(spine: DataFrame) -> DataFrame:
    return spine.select("full_date", *calendar.date_parts(F.col("full_date")))


def dim_date_keyed(calendar_dim: DataFrame) -> DataFrame:
    return calendar_dim.select(
        keys.date_key(F.col("full_date")).alias("date_key"),
        *calendar_dim.columns,
        F.col("day_of_week_number").isin(0, 6).alias("is_weekend"),
    )


def dim_cryptocurrency(coin_seed: DataFrame) -> DataFrame:
    name = F.lower(F.col("full_name"))
    return coin_seed.select(
        F.md5(F.col("symbol")).alias("crypto_key"),
        "symbol",
        "full_name",
        "project_website",
        name.alias("blockchair_coin_name"),
        name.alias("coingecko_coin_id"),
    )


def _calendar_keys(spine: DataFrame, day_name: str, key_name: str) -> DataFrame:
    return F.broadcast(spine.select(F.col("full_date").alias(day_name), keys.date_key(F.col("full_date")).alias(key_name)))


def dim_block(staged_blocks: DataFrame, spine: DataFrame) -> DataFrame:
    """One row per staged block (repeats kept) with hashed keys and its calendar key."""
    return staged_blocks.join(_calendar_keys(spine, "block_date", "block_date_key"), "block_date", "left").select(
        keys.surrogate_key(F.col("block_id"), F.col("coin_symbol")).alias("block_pk"),
        "block_id",
        "block_hash",
        "coin_symbol",
        "block_timestamp_utc",
        "block_date_key",
        F.col("transaction_count").alias("transaction_count_in_block"),
        F.col("size_bytes").alias("block_size_bytes"),
        "difficulty",
    )


FCT_TRANSACTIONS_COLUMNS = (
    "tx_hash", "coin_symbol", "block_id", "tx_timestamp_utc", "tx_date", "tx_year", "tx_month",
    "tx_day_of_month", "fee_usd", "output_total_usd", "input_count", "output_count", "tx_size_bytes",
    "is_coinbase",
)


def fct_transactions(staged_transactions: DataFrame, spine: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every staged transaction with calendar year, month and day; NULL parts off-calendar.

    ``carry`` names extra staged columns kept after the fact's own columns.
    """
    parts = F.broadcast(
        spine.select(
            F.col("full_date").alias("tx_date"),
            F.year("full_date").cast("int").alias("tx_year"),
            F.month("full_date").cast("int").alias("tx_month"),
            F.dayofmonth("full_date").cast("int").alias("tx_day_of_month"),
        )
    )
    return staged_transactions.join(parts, "tx_date", "left").select(*FCT_TRANSACTIONS_COLUMNS, *carry)


def fct_transactions_star(fact: DataFrame, spine: DataFrame, coin_seed: DataFrame, staged_blocks: DataFrame) -> DataFrame:
    """The transaction fact with surrogate keys to date, coin and block, and a 0/1 coinbase flag.

    Each dimension side is reduced to distinct keys before joining, so no fact row is ever
    multiplied by repeated dimension rows.
    """
    coins_known = bounded(coin_seed.select(F.col("symbol").alias("coin_symbol")).distinct(), 10_000).withColumn(
        "crypto_key", F.md5(F.col("coin_symbol"))
    )
    # Block references are reduced to distinct (block, coin) pairs before meeting the block
    # keys, so the hot block's rows are counted once; the found pairs (at most one per
    # stored block) go back to the fact by broadcast when their size check passes.
    refs = fact.select("block_id", "coin_symbol").dropna().distinct()
    found = refs.join(staged_blocks.select("block_id", "coin_symbol").dropna().distinct(), ["block_id", "coin_symbol"], "left_semi")
    blocks_known = bounded(found.withColumn("_block_found", F.lit(True)), BLOCK_REF_BROADCAST_ROWS)
    joined = fact.join(coins_known, "coin_symbol", "left").join(blocks_known, ["block_id", "coin_symbol"], "left")
    # The fact already carries the calendar's year for days on the calendar (NULL off it),
    # so the date key needs no second calendar join.
    on_calendar = F.col("tx_year").isNotNull()
    return joined.select(
        keys.surrogate_key(F.col("tx_hash"), F.col("coin_symbol")).alias("transaction_pk"),
        "tx_hash",
        "coin_symbol",
        "block_id",
        F.when(on_calendar, keys.date_key(F.col("tx_date"))).alias("transaction_date_key"),
        "crypto_key",
        F.when(F.col("_block_found"), keys.surrogate_key(F.col("block_id"), F.col("coin_symbol"))).alias("block_pk"),
        "tx_timestamp_utc",
        "fee_usd",
        "output_total_usd",
        "input_count",
        "output_count",
        "tx_size_bytes",
        F.col("is_coinbase").cast("int").alias("is_coinbase_flag"),
    )


def fct_daily_market_summary(staged_market: DataFrame, spine: DataFrame, coins_dim: DataFrame) -> DataFrame:
    """Daily market rows on calendar days with a tracked coin id (case-insensitive); others drop."""
    coin_ids = bounded(
        coins_dim.select(F.lower("coingecko_coin_id").alias("_coin_id"), "crypto_key", F.col("symbol").alias("crypto_symbol")),
        10_000,
    )
    days = _calendar_keys(spine, "price_date", "price_date_key")
    joined = staged_market.join(days, "price_date", "inner").join(
        coin_ids, F.lower(staged_market["coin_id"]) == coin_ids["_coin_id"], "inner"
    )
    return joined.select(
        keys.surrogate_key(F.col("price_date"), F.col("crypto_key")).alias("daily_market_summary_pk"),
        "price_date_key",
        "crypto_key",
        "price_date",
        "crypto_symbol",
        "price_usd",
        "volume_usd",
        "market_cap_usd",
    )


def fct_daily_block_summary(chain_blocks: DataFrame, spine: DataFrame, coin_seed: DataFrame) -> DataFrame:
    """Per coin and day: blocks, their transactions, mean difficulty and USD fees, with keys.

    Aggregates first (map-side partial aggregation, so a hot coin-day never lands whole in one
    task), then attaches the two dimension keys to the small per-day result.
    """
    daily = chain_blocks.groupBy("coin_symbol", F.to_date("time_utc").alias("block_date")).agg(
        F.count(F.lit(1)).alias("total_blocks_mined_on_day"),
        F.sum(F.col("transaction_count").cast("bigint")).alias("total_transactions_in_blocks_on_day"),
        F.avg("difficulty").cast("double").alias("average_difficulty_on_day"),
        F.sum("fee_usd").cast("decimal(30,2)").alias("total_fees_collected_on_day_usd"),
    )
    coins_known = bounded(coin_seed.select(F.col("symbol").alias("coin_symbol")).distinct(), 10_000).withColumn(
        "crypto_key", F.md5(F.col("coin_symbol"))
    )
    return (
        daily.join(_calendar_keys(spine, "block_date", "summary_date_key"), "block_date", "left")
        .join(coins_known, "coin_symbol", "left")
        .select(
            "coin_symbol",
            "block_date",
            "summary_date_key",
            "crypto_key",
            "total_blocks_mined_on_day",
            "total_transactions_in_blocks_on_day",
            "average_difficulty_on_day",
            "total_fees_collected_on_day_usd",
        )
    )

