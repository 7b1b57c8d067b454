"""Runnable data tests: each returns its violations (an empty result passes)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.config import ACCEPTED_SYMBOLS
from chainmart.functions import keys
from chainmart.models import marts
from chainmart.models.staging import conform_market, conform_transactions
from chainmart.operators import dumps, normalize, quality
from chainmart.plans.context import Sources
from chainmart.sources.seeds import bounded

REQUIRED_TRANSACTION_COLUMNS = (
    "coin_symbol", "transaction_hash", "block_height", "input_count", "output_count", "time_utc",
    "output_btc", "output_usd", "transaction_fee_usd", "is_coinbase",
)
PLACEHOLDER_MINERS = ("Unknown",)


def check_unique_block_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicates(Sources(spark, source_dir).chain_blocks, ["hash"], ignore_nulls=True)


def check_unique_tx_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    conformed = conform_transactions(Sources(spark, source_dir).chain_transactions)
    return quality.duplicates(conformed, ["tx_hash"], ignore_nulls=True)


def check_unique_key_blocks(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicates(Sources(spark, source_dir).chain_blocks, ["block_id", "coin_symbol"])


def check_unique_key_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicates(
        Sources(spark, source_dir).chain_transactions, ["coin_symbol", "transaction_hash"],
        min_id=F.min("id"), max_id=F.max("id"),
    )


def check_unique_key_market(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicates(Sources(spark, source_dir).market_prices, ["coin_symbol", "price_date"])


def check_not_null_transactions_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    batch = normalize.normalize_transactions(Sources(spark, source_dir).chain_responses)
    return quality.not_null_violations(batch, REQUIRED_TRANSACTION_COLUMNS, ["batch_seq", "pos"])


def check_relationships_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return quality.orphans(
        src.chain_transactions, src.chain_blocks, ["block_height", "coin_symbol"], ["block_id", "coin_symbol"]
    ).select("id", "coin_symbol", "block_height")


def check_relationships_coins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coin symbols in raw tables and landed batches that the coin table does not hold.

    Each source is first reduced to per-symbol counts (a handful of rows), so the anti join
    against the registry never touches row-level data.
    """
    src = Sources(spark, source_dir)
    sources = {
        "chain_blocks": src.chain_blocks,
        "chain_transactions": src.chain_transactions,
        "market_prices": src.market_prices,
        "normalize_blocks": normalize.normalize_blocks(src.chain_responses),
        "normalize_transactions": normalize.normalize_transactions(src.chain_responses),
    }
    known = bounded(src.coin_registry.select(F.col("symbol").alias("coin_symbol")).dropna().distinct(), 100_000)
    out = None
    for name, df in sources.items():
        counts = (
            df.where(F.col("coin_symbol").isNotNull()).groupBy("coin_symbol").agg(F.count(F.lit(1)).alias("n"))
            .join(known, "coin_symbol", "left_anti")
            .select(F.lit(name).alias("table_name"), "coin_symbol", "n")
        )
        out = counts if out is None else out.unionByName(counts)
    return out


def check_type_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    responses = Sources(spark, source_dir).chain_responses
    return quality.type_bound_violations(
        normalize.normalize_blocks(responses, with_time_flag=True),
        normalize.normalize_transactions(responses, with_time_flag=True),
    )


def check_dump_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return dumps.unreadable_values(Sources(spark, source_dir).tx_dump_rows)


def check_accepted_values_coin(spark: SparkSession, source_dir: str) -> DataFrame:
    responses = Sources(spark, source_dir).chain_responses
    symbols = normalize.normalize_blocks(responses).select("coin_symbol").unionByName(
        normalize.normalize_transactions(responses).select("coin_symbol")
    )
    return quality.accepted_values(symbols, "coin_symbol", ACCEPTED_SYMBOLS)


def check_not_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    blocks = Sources(spark, source_dir).chain_blocks
    return quality.forbidden_values(blocks, "guessed_miner", PLACEHOLDER_MINERS).select(
        "block_id", "coin_symbol", "guessed_miner"
    )


def check_fee_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction fact rows where ``fee_usd >= 0`` is false.

    The fact holds exactly the staged rows, and these columns are staged ones, so the
    check reads the staging view and skips the calendar join.
    """
    staged = Sources(spark, source_dir).stg_transactions
    return quality.expression_violations(staged, F.col("fee_usd") >= 0).select(
        "tx_hash", "coin_symbol", "tx_timestamp_utc", "fee_usd"
    )


def check_negative_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    blocks = Sources(spark, source_dir).chain_blocks
    amounts = ("output_btc", "output_usd", "fee_btc", "fee_usd")
    negative = F.lit(False)
    for c in amounts:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    return blocks.where(negative).select("block_id", "coin_symbol", "hash", *amounts)


def check_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return quality.row_count_comparison(spark, src.stg_transactions, "stg_transactions", src.fct_transactions,
                                        "fct_transactions")


#: When the landed data at hand was handed over; daily checks pass their own time.
SNAPSHOT_TIME = dt.datetime(2025, 7, 1)


def check_freshness(spark: SparkSession, source_dir: str, as_of: dt.datetime = SNAPSHOT_TIME) -> DataFrame:
    """Freshness of the newest landed data per source, graded at ``as_of``.

    The time never comes from the data, so a feed that has stopped is seen to age.
    """
    src = Sources(spark, source_dir)
    chain = src.chain_responses.select("endpoint", "loaded_at")
    return quality.freshness(
        {
            "blocks": chain.where(F.col("endpoint") == "blocks"),
            "transactions": chain.where(F.col("endpoint") == "transactions"),
            "market": src.market_responses.select("loaded_at"),
        },
        "loaded_at",
        as_of,
    )


def check_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return quality.source_test_suite(
        src.chain_blocks, conform_transactions(src.chain_transactions), src.market_prices,
        conform_market(src.market_prices),
    )


def check_fact_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null or dangling date and coin keys in the transaction fact, counted in one pass."""
    src = Sources(spark, source_dir)
    star = src.fct_transactions_star
    date_keys = F.broadcast(
        marts.dim_date_keyed(src.dim_date).select(F.col("date_key").alias("transaction_date_key"),
                                                  F.lit(True).alias("_date_ok"))
    )
    crypto_keys = bounded(
        src.dim_cryptocurrency.select("crypto_key").distinct().withColumn("_crypto_ok", F.lit(True)), 100_000
    )
    flagged = star.select("transaction_date_key", "crypto_key").join(date_keys, "transaction_date_key", "left").join(
        crypto_keys, "crypto_key", "left"
    )
    counts = flagged.agg(
        F.count_if(F.col("transaction_date_key").isNull()).alias("date_null"),
        F.count_if(F.col("transaction_date_key").isNotNull() & F.col("_date_ok").isNull()).alias("date_rel"),
        F.count_if(F.col("crypto_key").isNull()).alias("crypto_null"),
        F.count_if(F.col("crypto_key").isNotNull() & F.col("_crypto_ok").isNull()).alias("crypto_rel"),
    )
    rows = F.array(
        F.struct(F.lit("transaction_date_key").alias("column_name"), F.lit("not_null").alias("test"), F.col("date_null").alias("n")),
        F.struct(F.lit("transaction_date_key").alias("column_name"), F.lit("relationships").alias("test"), F.col("date_rel").alias("n")),
        F.struct(F.lit("crypto_key").alias("column_name"), F.lit("not_null").alias("test"), F.col("crypto_null").alias("n")),
        F.struct(F.lit("crypto_key").alias("column_name"), F.lit("relationships").alias("test"), F.col("crypto_rel").alias("n")),
    )
    return counts.select(F.explode(rows).alias("r")).select("r.column_name", "r.test", "r.n").where(F.col("n") > 0)


def check_unique_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated surrogate primary keys of the block dimension and the two facts.

    The block dimension and the transaction fact hold exactly one row per staged row, so
    their keys are hashed straight from the staging views, skipping the dimension joins.
    """
    src = Sources(spark, source_dir)
    models = {
        "dim_block": (src.stg_blocks.select(keys.surrogate_key(F.col("block_id"), F.col("coin_symbol")).alias("k")), "k"),
        "fct_transactions_star": (
            src.stg_transactions.select(keys.surrogate_key(F.col("tx_hash"), F.col("coin_symbol")).alias("k")), "k"),
        "fct_daily_market_summary": (src.fct_daily_market_summary, "daily_market_summary_pk"),
    }
    out = None
    for name, (df, key) in models.items():
        dup = quality.duplicates(df.select(F.col(key).alias("key_value")), ["key_value"], ignore_nulls=True).select(
            F.lit(name).alias("model_name"), "key_value", "n"
        )
        out = dup if out is None else out.unionByName(dup)
    return out


# The same results stated in DuckDB SQL (tables registered as views under their names);
# the tests compare each check above with its statement.

CHECK_UNIQUE_BLOCK_HASH_SQL = """
SELECT hash, count(*) AS n FROM chain_blocks WHERE hash IS NOT NULL GROUP BY hash HAVING count(*) > 1"""

CHECK_UNIQUE_TX_HASH_SQL = """
SELECT transaction_hash AS tx_hash, count(*) AS n FROM chain_transactions
WHERE transaction_hash IS NOT NULL GROUP BY transaction_hash HAVING count(*) > 1"""

CHECK_UNIQUE_KEY_BLOCKS_SQL = """
SELECT block_id, coin_symbol, count(*) AS n FROM chain_blocks GROUP BY block_id, coin_symbol HAVING count(*) > 1"""

CHECK_UNIQUE_KEY_TRANSACTIONS_SQL = """
SELECT coin_symbol, transaction_hash, count(*) AS n, min(id) AS min_id, max(id) AS max_id
FROM chain_transactions GROUP BY coin_symbol, transaction_hash HAVING count(*) > 1"""

CHECK_UNIQUE_KEY_MARKET_SQL = """
SELECT coin_symbol, price_date, count(*) AS n FROM market_prices GROUP BY coin_symbol, price_date HAVING count(*) > 1"""

CHECK_RELATIONSHIPS_TRANSACTIONS_SQL = """
SELECT t.id, t.coin_symbol, t.block_height FROM chain_transactions t
WHERE t.block_height IS NOT NULL AND t.coin_symbol IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM chain_blocks b WHERE b.block_id = t.block_height AND b.coin_symbol = t.coin_symbol)"""

CHECK_NOT_ACCEPTED_VALUES_SQL = """
SELECT block_id, coin_symbol, guessed_miner FROM chain_blocks WHERE guessed_miner IN ('Unknown')"""

CHECK_FEE_NON_NEGATIVE_SQL = """
SELECT transaction_hash AS tx_hash, coin_symbol, time_utc AS tx_timestamp_utc, transaction_fee_usd AS fee_usd
FROM chain_transactions WHERE transaction_fee_usd < 0"""

CHECK_NEGATIVE_AMOUNTS_SQL = """
SELECT block_id, coin_symbol, hash, output_btc, output_usd, fee_btc, fee_usd FROM chain_blocks
WHERE output_btc < 0 OR output_usd < 0 OR fee_btc < 0 OR fee_usd < 0"""

CHECK_ROW_COUNTS_SQL = """
SELECT 'stg_transactions' AS left_name, 'fct_transactions' AS right_name, n AS left_count, n AS right_count, true AS passed
FROM (SELECT count(*) AS n FROM chain_transactions)"""

CHECK_FRESHNESS_SQL = """
WITH grade_at AS (SELECT TIMESTAMP '2025-07-01 00:00:00' AS t),
src AS (
  SELECT 'blocks' AS source, (SELECT max(loaded_at) FROM chain_responses, grade_at WHERE endpoint = 'blocks' AND loaded_at <= grade_at.t) AS m
  UNION ALL SELECT 'transactions', (SELECT max(loaded_at) FROM chain_responses, grade_at WHERE endpoint = 'transactions' AND loaded_at <= grade_at.t)
  UNION ALL SELECT 'market', (SELECT max(loaded_at) FROM market_responses, grade_at WHERE loaded_at <= grade_at.t)
)
SELECT source, m AS max_loaded_at, epoch_us(grade_at.t - m) / 3600000000.0 AS age_hours,
       CASE WHEN epoch_us(grade_at.t - m) / 3600000000.0 <= 24 THEN 'pass'
            WHEN epoch_us(grade_at.t - m) / 3600000000.0 <= 48 THEN 'warn' ELSE 'error' END AS status
FROM src, grade_at"""

CHECK_SUITE_SQL = """
SELECT 'not_null_block_id' AS check_name, count(*) FILTER (WHERE block_id IS NULL) AS violations FROM chain_blocks
UNION ALL SELECT 'unique_key_blocks', count(*) FROM (
  SELECT 1 FROM chain_blocks GROUP BY block_id, coin_symbol HAVING count(*) > 1)
UNION ALL SELECT 'not_null_tx_hash', count(*) FILTER (WHERE transaction_hash IS NULL) FROM chain_transactions
UNION ALL SELECT 'unique_tx_hash', count(*) FROM (
  SELECT 1 FROM chain_transactions WHERE transaction_hash IS NOT NULL GROUP BY transaction_hash HAVING count(*) > 1)
UNION ALL SELECT 'not_null_coin_id', count(*) FILTER (WHERE coin_symbol IS NULL OR coin_symbol NOT IN ('BTC', 'ETH', 'DOGE'))
  FROM market_prices
UNION ALL SELECT 'not_null_price_date', count(*) FILTER (WHERE price_date IS NULL) FROM market_prices"""

CHECK_SUITE_STATUS_SQL = f"""
SELECT check_name, CAST(violations AS BIGINT) AS violations, CASE WHEN violations = 0 THEN 'pass' ELSE 'fail' END AS status
FROM ({CHECK_SUITE_SQL})"""
