"""Each plan that SQL can state is compared with its DuckDB statement over the same tables."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from chainmart.plans import checks, models

TABLES = ("coin_registry", "chain_responses", "market_responses", "tx_dump_rows", "chain_blocks",
          "chain_transactions", "market_prices")

CASES = {
    "conform_blocks": (models.conform_blocks, models.CONFORM_BLOCKS_SQL),
    "conform_transactions": (models.conform_transactions, models.CONFORM_TRANSACTIONS_SQL),
    "conform_market": (models.conform_market, models.CONFORM_MARKET_SQL),
    "stg_blocks": (models.stg_blocks, models.STG_BLOCKS_SQL),
    "stg_transactions": (models.stg_transactions, models.STG_TRANSACTIONS_SQL),
    "stg_prices_volumes": (models.stg_prices_volumes, models.STG_PRICES_VOLUMES_SQL),
    "seed_csv": (models.seed_csv, models.SEED_CSV_SQL),
    "seed_coins": (models.seed_coins, models.SEED_COINS_SQL),
    "date_spine": (models.date_spine, models.DATE_SPINE_SQL),
    "dim_date": (models.dim_date, models.DIM_DATE_SQL),
    "dim_date_keyed": (models.dim_date_keyed, models.DIM_DATE_KEYED_SQL),
    "dim_cryptocurrency": (models.dim_cryptocurrency, models.DIM_CRYPTOCURRENCY_SQL),
    "dim_block": (models.dim_block, models.DIM_BLOCK_SQL),
    "fct_transactions": (models.fct_transactions, models.FCT_TRANSACTIONS_SQL),
    "fct_transactions_star": (models.fct_transactions_star, models.FCT_TRANSACTIONS_STAR_SQL),
    "fct_daily_market_summary": (models.fct_daily_market_summary, models.FCT_DAILY_MARKET_SUMMARY_SQL),
    "fct_daily_block_summary": (models.fct_daily_block_summary, models.FCT_DAILY_BLOCK_SUMMARY_SQL),
    "total_transaction_value": (models.total_transaction_value, models.TOTAL_TRANSACTION_VALUE_SQL),
    "transaction_volume_daily": (models.transaction_volume_daily, models.TRANSACTION_VOLUME_DAILY_SQL),
    "avg_fee_by_coin": (models.avg_fee_by_coin, models.AVG_FEE_BY_COIN_SQL),
    "price_trend": (models.price_trend, models.PRICE_TREND_SQL),
    "blocks_per_day": (models.blocks_per_day, models.BLOCKS_PER_DAY_SQL),
    "coin_day_overview": (models.coin_day_overview, models.COIN_DAY_OVERVIEW_SQL),
    "request_plan": (models.request_plan, models.REQUEST_PLAN_SQL),
    "miner_share_daily": (models.miner_share_daily, models.MINER_SHARE_DAILY_SQL),
    "check_unique_block_hash": (checks.check_unique_block_hash, checks.CHECK_UNIQUE_BLOCK_HASH_SQL),
    "check_unique_tx_hash": (checks.check_unique_tx_hash, checks.CHECK_UNIQUE_TX_HASH_SQL),
    "check_unique_key_blocks": (checks.check_unique_key_blocks, checks.CHECK_UNIQUE_KEY_BLOCKS_SQL),
    "check_unique_key_transactions": (checks.check_unique_key_transactions, checks.CHECK_UNIQUE_KEY_TRANSACTIONS_SQL),
    "check_unique_key_market": (checks.check_unique_key_market, checks.CHECK_UNIQUE_KEY_MARKET_SQL),
    "check_relationships_transactions": (checks.check_relationships_transactions, checks.CHECK_RELATIONSHIPS_TRANSACTIONS_SQL),
    "check_not_accepted_values": (checks.check_not_accepted_values, checks.CHECK_NOT_ACCEPTED_VALUES_SQL),
    "check_fee_non_negative": (checks.check_fee_non_negative, checks.CHECK_FEE_NON_NEGATIVE_SQL),
    "check_negative_amounts": (checks.check_negative_amounts, checks.CHECK_NEGATIVE_AMOUNTS_SQL),
    "check_row_counts": (checks.check_row_counts, checks.CHECK_ROW_COUNTS_SQL),
    "check_freshness": (checks.check_freshness, checks.CHECK_FRESHNESS_SQL),
    "check_suite": (checks.check_suite, checks.CHECK_SUITE_STATUS_SQL),
}


def canonical(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_plan_matches_its_sql_statement(spark, data_root, folder_name, name):
    folder = str(data_root / folder_name)
    plan, sql = CASES[name]
    got_df = plan(spark, folder)
    got = Counter(tuple(canonical(v) for v in r) for r in got_df.collect())
    cur = duck(folder).execute(sql)
    expected_cols = [d[0] for d in cur.description]
    assert expected_cols == got_df.columns
    expected = Counter(tuple(canonical(v) for v in r) for r in cur.fetchall())
    assert got == expected
