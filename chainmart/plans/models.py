"""Runnable model, mart and dashboard plans: ``plan(spark, source_dir) -> DataFrame``.

Each plan reads the tables it needs from ``source_dir`` and returns a lazy DataFrame; the
caller decides whether to collect, write or display it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.config import BACKFILL_START
from chainmart.models import marts, metrics, staging
from chainmart.plans.context import Sources
from chainmart.sources import requests, seeds


def conform_blocks(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.conform_blocks(Sources(spark, source_dir).chain_blocks)


def conform_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.conform_transactions(Sources(spark, source_dir).chain_transactions)


def conform_market(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.conform_market(Sources(spark, source_dir).market_prices)


def stg_blocks(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).stg_blocks


def stg_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).stg_transactions


def stg_prices_volumes(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).stg_prices_volumes


def seed_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).coin_seed


def seed_coins(spark: SparkSession, source_dir: str) -> DataFrame:
    """The coin table after making sure the three tracked coins are present."""
    return seeds.seed_coins(Sources(spark, source_dir).coin_registry, seeds.tracked_coins(spark))


def date_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).spine


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the calendar, write it as a table (replacing the old one), return it in day order."""
    from chainmart.plans.loads import open_warehouse
    from chainmart.sinks.warehouse import TableLayout

    calendar = Sources(spark, source_dir).dim_date
    wh = open_warehouse(spark, "dim-date")
    layout = TableLayout("dim_date", calendar.schema)
    wh.overwrite(layout, calendar.orderBy("full_date"))
    return wh.read(layout).orderBy("full_date")


def dim_date_keyed(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.dim_date_keyed(Sources(spark, source_dir).dim_date)


def dim_cryptocurrency(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).dim_cryptocurrency


def dim_block(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).dim_block


def fct_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the transaction fact, write it as a table partitioned by day, return it."""
    from chainmart.plans.jobs import fact_layout
    from chainmart.plans.loads import open_warehouse

    fact = Sources(spark, source_dir).fct_transactions
    wh = open_warehouse(spark, "fct-transactions")
    layout = fact_layout(fact)
    wh.overwrite(layout, fact)
    return wh.read(layout)


def fct_transactions_star(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).fct_transactions_star


def fct_daily_market_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).fct_daily_market_summary


def fct_daily_block_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).fct_daily_block_summary


def total_transaction_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.total_transaction_value(Sources(spark, source_dir).fct_transactions)


def transaction_volume_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.transaction_volume_daily(Sources(spark, source_dir).stg_transactions)


def avg_fee_by_coin(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.avg_fee_by_coin(Sources(spark, source_dir).stg_transactions)


def price_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.price_trend(Sources(spark, source_dir).fct_daily_market_summary)


def blocks_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return metrics.blocks_per_day(src.dim_block, marts.dim_date_keyed(src.dim_date))


def coin_day_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return day_overview(Sources(spark, source_dir))


def day_overview(src: Sources) -> DataFrame:
    """Blocks, fees, transactions and price of each coin and day in the tables of ``src``."""
    return metrics.coin_day_overview(
        src.fct_daily_block_summary,
        metrics.transaction_volume_daily(src.stg_transactions),
        metrics.price_trend(src.fct_daily_market_summary),
    )


def miner_share_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blocks and fees per guessed miner, coin and day, and the miner's share of the day."""
    return metrics.miner_share_daily(Sources(spark, source_dir).chain_blocks)


def request_plan(spark: SparkSession, source_dir: str, start: dt.date = BACKFILL_START, end: dt.date | None = None) -> DataFrame:
    """Every (coin, endpoint, day) request unit from ``start`` to ``end`` (default: the last load day)."""
    src = Sources(spark, source_dir)
    end_col = F.lit(end) if end is not None else None
    return requests.request_plan(src.coin_registry, start, end_col, src.as_of)


def refetch_plan(spark: SparkSession, source_dir: str, start: dt.date = BACKFILL_START, end: dt.date | None = None) -> DataFrame:
    """Request units in the span with no usable landed response yet."""
    src = Sources(spark, source_dir)
    plan = request_plan(spark, source_dir, start, end)
    return requests.refetch_plan(plan, src.chain_responses, src.market_responses)


# The same results stated in DuckDB SQL (tables registered as views under their names);
# the tests compare each plan above with its statement.

_CALENDAR_CTE = """
WITH run AS (SELECT CAST(max(request_date) + INTERVAL 1 DAY AS DATE) AS as_of FROM market_responses),
spine AS (
  SELECT CAST(d AS DATE) AS full_date
  FROM run, generate_series(DATE '2010-01-01', CAST(as_of + INTERVAL 60 MONTH AS DATE), INTERVAL 1 DAY) t(d)
)"""

CONFORM_BLOCKS_SQL = """
SELECT block_id, coin_symbol, hash AS block_hash, time_utc AS block_time, transaction_count, size_bytes, difficulty
FROM chain_blocks"""

CONFORM_TRANSACTIONS_SQL = """
SELECT transaction_hash AS tx_hash, coin_symbol, block_height AS block_id, time_utc AS tx_time,
       transaction_fee_usd AS fee_usd, output_usd AS output_total_usd, input_count, output_count, size_bytes, is_coinbase
FROM chain_transactions"""

CONFORM_MARKET_SQL = """
SELECT CASE coin_symbol WHEN 'BTC' THEN 'bitcoin' WHEN 'ETH' THEN 'ethereum' WHEN 'DOGE' THEN 'dogecoin' END AS coin_id,
       price_date, price_usd, volume_usd, market_cap_usd
FROM market_prices"""

STG_BLOCKS_SQL = """
SELECT block_id, coin_symbol, hash AS block_hash, time_utc AS block_timestamp_utc, CAST(time_utc AS DATE) AS block_date,
       transaction_count, size_bytes, difficulty
FROM chain_blocks"""

STG_TRANSACTIONS_SQL = """
SELECT transaction_hash AS tx_hash, coin_symbol, block_height AS block_id, time_utc AS tx_timestamp_utc,
       CAST(time_utc AS DATE) AS tx_date, transaction_fee_usd AS fee_usd, output_usd AS output_total_usd,
       input_count, output_count, size_bytes AS tx_size_bytes, is_coinbase
FROM chain_transactions"""

STG_PRICES_VOLUMES_SQL = CONFORM_MARKET_SQL

SEED_CSV_SQL = "SELECT symbol, full_name, project_website FROM coin_registry"

SEED_COINS_SQL = """
SELECT symbol, full_name, project_website FROM coin_registry
UNION ALL
SELECT s.symbol, s.full_name, CAST(NULL AS VARCHAR)
FROM (VALUES ('BTC', 'Bitcoin'), ('ETH', 'Ethereum'), ('DOGE', 'Dogecoin')) s(symbol, full_name)
WHERE s.symbol NOT IN (SELECT symbol FROM coin_registry WHERE symbol IS NOT NULL)"""

DATE_SPINE_SQL = _CALENDAR_CTE + "\nSELECT full_date FROM spine"

DIM_DATE_SQL = _CALENDAR_CTE + """
SELECT full_date, CAST(year(full_date) AS INT) AS year, CAST(month(full_date) AS INT) AS month,
       rpad(monthname(full_date), 9, ' ') AS month_name, CAST(day(full_date) AS INT) AS day_of_month,
       CAST(dayofweek(full_date) AS INT) AS day_of_week_number, rpad(dayname(full_date), 9, ' ') AS day_of_week_name,
       CAST(quarter(full_date) AS INT) AS quarter_of_year, CAST(weekofyear(full_date) AS INT) AS week_of_year,
       CAST(dayofyear(full_date) AS INT) AS day_of_year
FROM spine"""

DIM_DATE_KEYED_SQL = f"""
SELECT md5(strftime(full_date, '%Y-%m-%d')) AS date_key, d.*, day_of_week_number IN (0, 6) AS is_weekend
FROM ({DIM_DATE_SQL}) d"""

DIM_CRYPTOCURRENCY_SQL = """
SELECT md5(symbol) AS crypto_key, symbol, full_name, project_website,
       lower(full_name) AS blockchair_coin_name, lower(full_name) AS coingecko_coin_id
FROM coin_registry"""

DIM_BLOCK_SQL = _CALENDAR_CTE + """
SELECT md5(CAST(b.block_id AS VARCHAR) || '-' || b.coin_symbol) AS block_pk, b.block_id, b.hash AS block_hash,
       b.coin_symbol, b.time_utc AS block_timestamp_utc,
       CASE WHEN s.full_date IS NOT NULL THEN md5(strftime(CAST(b.time_utc AS DATE), '%Y-%m-%d')) END AS block_date_key,
       b.transaction_count AS transaction_count_in_block, b.size_bytes AS block_size_bytes, b.difficulty
FROM chain_blocks b LEFT JOIN spine s ON CAST(b.time_utc AS DATE) = s.full_date"""

FCT_TRANSACTIONS_SQL = _CALENDAR_CTE + """
SELECT t.transaction_hash AS tx_hash, t.coin_symbol, t.block_height AS block_id, t.time_utc AS tx_timestamp_utc,
       CAST(t.time_utc AS DATE) AS tx_date,
       CAST(year(s.full_date) AS INT) AS tx_year, CAST(month(s.full_date) AS INT) AS tx_month,
       CAST(day(s.full_date) AS INT) AS tx_day_of_month,
       t.transaction_fee_usd AS fee_usd, t.output_usd AS output_total_usd, t.input_count, t.output_count,
       t.size_bytes AS tx_size_bytes, t.is_coinbase
FROM chain_transactions t LEFT JOIN spine s ON CAST(t.time_utc AS DATE) = s.full_date"""

FCT_TRANSACTIONS_STAR_SQL = _CALENDAR_CTE + """
SELECT md5(t.transaction_hash || '-' || t.coin_symbol) AS transaction_pk, t.transaction_hash AS tx_hash, t.coin_symbol,
       t.block_height AS block_id,
       CASE WHEN s.full_date IS NOT NULL THEN md5(strftime(CAST(t.time_utc AS DATE), '%Y-%m-%d')) END AS transaction_date_key,
       CASE WHEN t.coin_symbol IN (SELECT symbol FROM coin_registry) THEN md5(t.coin_symbol) END AS crypto_key,
       CASE WHEN EXISTS (SELECT 1 FROM chain_blocks b WHERE b.block_id = t.block_height AND b.coin_symbol = t.coin_symbol)
            THEN md5(CAST(t.block_height AS VARCHAR) || '-' || t.coin_symbol) END AS block_pk,
       t.time_utc AS tx_timestamp_utc, t.transaction_fee_usd AS fee_usd, t.output_usd AS output_total_usd,
       t.input_count, t.output_count, t.size_bytes AS tx_size_bytes, CAST(t.is_coinbase AS INT) AS is_coinbase_flag
FROM chain_transactions t LEFT JOIN spine s ON CAST(t.time_utc AS DATE) = s.full_date"""

FCT_DAILY_MARKET_SUMMARY_SQL = _CALENDAR_CTE + """,
market AS (""" + CONFORM_MARKET_SQL + """)
SELECT md5(strftime(m.price_date, '%Y-%m-%d') || '-' || md5(c.symbol)) AS daily_market_summary_pk,
       md5(strftime(m.price_date, '%Y-%m-%d')) AS price_date_key, md5(c.symbol) AS crypto_key, m.price_date,
       c.symbol AS crypto_symbol, m.price_usd, m.volume_usd, m.market_cap_usd
FROM market m JOIN spine s ON m.price_date = s.full_date
JOIN coin_registry c ON lower(m.coin_id) = lower(lower(c.full_name))"""

FCT_DAILY_BLOCK_SUMMARY_SQL = _CALENDAR_CTE + """
SELECT b.coin_symbol, CAST(b.time_utc AS DATE) AS block_date,
       CASE WHEN any_value(s.full_date) IS NOT NULL THEN md5(strftime(CAST(b.time_utc AS DATE), '%Y-%m-%d')) END AS summary_date_key,
       CASE WHEN b.coin_symbol IN (SELECT symbol FROM coin_registry) THEN md5(b.coin_symbol) END AS crypto_key,
       count(*) AS total_blocks_mined_on_day, CAST(sum(b.transaction_count) AS BIGINT) AS total_transactions_in_blocks_on_day,
       avg(CAST(b.difficulty AS DOUBLE)) AS average_difficulty_on_day,
       CAST(sum(b.fee_usd) AS DECIMAL(30,2)) AS total_fees_collected_on_day_usd
FROM chain_blocks b LEFT JOIN spine s ON CAST(b.time_utc AS DATE) = s.full_date
GROUP BY b.coin_symbol, CAST(b.time_utc AS DATE)"""

TOTAL_TRANSACTION_VALUE_SQL = f"""
SELECT coin_symbol, tx_year, tx_month, count(*) AS tx_count, CAST(sum(output_total_usd) AS DECIMAL(30,2)) AS total_output_usd
FROM ({FCT_TRANSACTIONS_SQL}) f GROUP BY coin_symbol, tx_year, tx_month"""

TRANSACTION_VOLUME_DAILY_SQL = """
SELECT CAST(time_utc AS DATE) AS tx_date, coin_symbol, count(*) AS tx_count,
       CAST(sum(output_usd) AS DECIMAL(30,2)) AS output_total_usd
FROM chain_transactions GROUP BY CAST(time_utc AS DATE), coin_symbol"""

AVG_FEE_BY_COIN_SQL = """
SELECT coin_symbol, count(*) AS tx_count,
       CAST(sum(transaction_fee_usd) AS DOUBLE) / count(transaction_fee_usd) AS avg_fee_usd
FROM chain_transactions GROUP BY coin_symbol"""

PRICE_TREND_SQL = f"""
SELECT price_date, crypto_symbol, avg(CAST(price_usd AS DOUBLE)) AS avg_price_usd
FROM ({FCT_DAILY_MARKET_SUMMARY_SQL}) f GROUP BY price_date, crypto_symbol"""

BLOCKS_PER_DAY_SQL = _CALENDAR_CTE + """
SELECT s.full_date, count(*) AS blocks_mined
FROM chain_blocks b JOIN spine s ON CAST(b.time_utc AS DATE) = s.full_date
GROUP BY s.full_date"""

COIN_DAY_OVERVIEW_SQL = f"""
WITH blocks AS ({FCT_DAILY_BLOCK_SUMMARY_SQL}),
volume AS ({TRANSACTION_VOLUME_DAILY_SQL}),
prices AS ({PRICE_TREND_SQL}),
keys AS (
  SELECT coin_symbol, block_date AS day FROM blocks
  UNION SELECT coin_symbol, tx_date FROM volume
  UNION SELECT crypto_symbol, price_date FROM prices
)
SELECT k.coin_symbol, k.day, b.total_blocks_mined_on_day AS blocks_mined, b.total_fees_collected_on_day_usd AS block_fees_usd,
       v.tx_count, v.output_total_usd AS tx_output_usd, p.avg_price_usd
FROM keys k
LEFT JOIN blocks b ON b.coin_symbol = k.coin_symbol AND b.block_date = k.day
LEFT JOIN volume v ON v.coin_symbol = k.coin_symbol AND v.tx_date = k.day
LEFT JOIN prices p ON p.crypto_symbol = k.coin_symbol AND p.price_date = k.day"""

REQUEST_PLAN_SQL = """
WITH run AS (SELECT CAST(max(request_date) AS DATE) AS last_day FROM market_responses),
days AS (SELECT CAST(d AS DATE) AS request_date FROM run, generate_series(DATE '2024-01-01', last_day, INTERVAL 1 DAY) t(d)),
endpoints AS (SELECT * FROM (VALUES ('chain', 'blocks'), ('chain', 'transactions'), ('market', 'history')) e(source, endpoint))
SELECT e.source, lower(c.full_name) AS coin, c.symbol AS coin_symbol, e.endpoint, d.request_date,
       CASE WHEN e.source = 'chain' THEN strftime(d.request_date, '%Y-%m-%d') ELSE strftime(d.request_date, '%d-%m-%Y') END AS date_param
FROM coin_registry c, endpoints e, days d"""

MINER_SHARE_DAILY_SQL = """
SELECT coin_symbol, block_date, guessed_miner, blocks_mined, fees_usd,
       blocks_mined / sum(blocks_mined) OVER (PARTITION BY coin_symbol, block_date) AS share_of_day
FROM (
  SELECT coin_symbol, CAST(time_utc AS DATE) AS block_date, guessed_miner, count(*) AS blocks_mined,
         CAST(sum(fee_usd) AS DECIMAL(30,2)) AS fees_usd
  FROM chain_blocks GROUP BY coin_symbol, CAST(time_utc AS DATE), guessed_miner
)"""
