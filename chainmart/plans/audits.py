"""Runnable audits over a folder of tables: partial days, missing heights, prices, past states, dump files, restated figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart import schemas
from chainmart.models import audits, metrics
from chainmart.operators.normalize import normalize_transactions
from chainmart.operators.loads import BLOCKS, MARKET, TRANSACTIONS, chain_load, market_load
from chainmart.plans.context import Sources
from chainmart.plans.loads import open_warehouse
from chainmart.plans.models import day_overview
from chainmart.sinks.warehouse import TableLayout

# When the daily figures were published.
PUBLISHED_AT = dt.datetime(2025, 5, 1)


def block_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared, stored and missing transactions of each stored block."""
    src = Sources(spark, source_dir)
    return audits.block_completeness(src.chain_blocks, src.chain_transactions)


def implied_price_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The price implied by each coin-day's transactions beside the market price."""
    src = Sources(spark, source_dir)
    return audits.implied_price_daily(src.chain_transactions, src.market_prices)


def missing_height_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps in each coin's stored heights and the days to fetch again."""
    return audits.missing_height_ranges(Sources(spark, source_dir).chain_blocks)


def transaction_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every state of each landed transaction as a table and return it."""
    responses = Sources(spark, source_dir).chain_responses
    loaded = responses.select("batch_seq", "loaded_at").distinct()
    history = audits.transaction_history(normalize_transactions(responses).join(loaded, "batch_seq"))
    wh = open_warehouse(spark, "transaction-history")
    layout = TableLayout("transaction_history", history.schema)
    wh.overwrite(layout, history)
    return wh.read(layout)


def reconcile_dump_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions that the dump files and the stored table do not hold alike."""
    src = Sources(spark, source_dir)
    return audits.reconcile_dumps(src.tx_dump_rows, src.chain_transactions)


def price_activity_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether a coin's daily transactions move before or after its price."""
    src = Sources(spark, source_dir)
    return metrics.price_activity_correlation(src.chain_transactions, src.market_prices)


def restated_figures(spark: SparkSession, source_dir: str, published_at: dt.datetime = PUBLISHED_AT) -> DataFrame:
    """Daily figures as published from what had landed before ``published_at``, where all landed responses now give others.

    Both sides are loaded from landed responses into empty raw tables.
    """
    src = Sources(spark, source_dir)

    def figures(purpose: str, landed: str) -> DataFrame:
        wh = open_warehouse(spark, purpose)
        chain_load(wh, src.table("landing_files").where(landed).select(*schemas.CHAIN_RESPONSES.names), src.coin_registry)
        market_load(wh, src.market_responses.where(landed), src.coin_registry)
        wh.drop_staging()
        overview = day_overview(Sources(spark, source_dir, coin_registry=src.coin_registry, chain_blocks=wh.read(BLOCKS),
                                        chain_transactions=wh.read(TRANSACTIONS), market_prices=wh.read(MARKET)))
        layout = TableLayout("coin_day_overview", overview.schema)
        wh.overwrite(layout, overview)
        return wh.read(layout)

    return metrics.restated(figures("published", f"loaded_at < TIMESTAMP_NTZ '{published_at}'"), figures("current", "true"))


BLOCK_COMPLETENESS_SQL = """
SELECT coin_symbol, block_id, block_date, declared, coalesce(n, 0) AS stored, greatest(declared - coalesce(n, 0), 0) AS missing
FROM (SELECT coin_symbol, block_id, CAST(max(time_utc) AS DATE) AS block_date, max(transaction_count)::BIGINT AS declared
      FROM chain_blocks GROUP BY ALL)
LEFT JOIN (SELECT coin_symbol, block_height AS block_id, count(DISTINCT transaction_hash) AS n
           FROM chain_transactions GROUP BY ALL) USING (coin_symbol, block_id)"""

IMPLIED_PRICE_DAILY_SQL = """
SELECT coin_symbol, day, implied_price_usd, market_price_usd, implied_price_usd / nullif(market_price_usd, 0) AS ratio
FROM (SELECT coin_symbol, CAST(time_utc AS DATE) AS day,
             sum(output_usd)::DOUBLE / nullif(sum(output_btc), 0)::DOUBLE AS implied_price_usd
      FROM chain_transactions GROUP BY ALL)
LEFT JOIN (SELECT coin_symbol, price_date AS day, avg(price_usd::DOUBLE) AS market_price_usd
           FROM market_prices GROUP BY ALL) USING (coin_symbol, day)"""

MISSING_HEIGHT_RANGES_SQL = """
SELECT coin_symbol, block_id + 1 AS first_missing, next_id - 1 AS last_missing, next_id - block_id - 1 AS missing, from_day, to_day
FROM (SELECT coin_symbol, block_id, CAST(min(time_utc) AS DATE) AS from_day, lead(block_id) OVER w AS next_id,
             lead(CAST(max(time_utc) AS DATE)) OVER w AS to_day
      FROM chain_blocks WHERE block_id >= 1 GROUP BY coin_symbol, block_id
      WINDOW w AS (PARTITION BY coin_symbol ORDER BY block_id))
WHERE next_id > block_id + 1"""

PRICE_ACTIVITY_CORRELATION_SQL = """
WITH activity AS (
  SELECT coin_symbol, CAST(time_utc AS DATE) AS day, CAST(count(*) AS DOUBLE) AS v FROM chain_transactions GROUP BY ALL
), price AS (
  SELECT coin_symbol, price_date AS day, avg(CAST(price_usd AS DOUBLE)) AS v FROM market_prices GROUP BY ALL
), moves AS (
  SELECT b.coin_symbol, b.day, b.v / a.v - 1 AS change FROM price a JOIN price b ON a.coin_symbol = b.coin_symbol AND b.day = a.day + 1 WHERE a.v <> 0
), acts AS (
  SELECT b.coin_symbol, b.day, b.v / a.v - 1 AS change FROM activity a JOIN activity b ON a.coin_symbol = b.coin_symbol AND b.day = a.day + 1
), lags AS (
  SELECT coin_symbol, CAST(l AS INTEGER) AS lag_days
  FROM (SELECT coin_symbol FROM activity INTERSECT SELECT coin_symbol FROM price), range(-7, 8) r(l)
)
SELECT lags.coin_symbol, lag_days, count(acts.change) AS pairs,
  CASE WHEN min(moves.change) FILTER (acts.change IS NOT NULL) < max(moves.change) FILTER (acts.change IS NOT NULL)
            AND min(acts.change) < max(acts.change) THEN corr(moves.change, acts.change) END AS correlation
FROM lags LEFT JOIN moves ON moves.coin_symbol = lags.coin_symbol
  LEFT JOIN acts ON acts.coin_symbol = lags.coin_symbol AND acts.day = moves.day - lag_days
GROUP BY ALL
"""
