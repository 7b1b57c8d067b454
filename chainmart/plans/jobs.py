"""Runnable end-to-end jobs: build the marts, refresh them incrementally, stream landings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.models import marts, staging
from chainmart.operators import incremental, merge, normalize, quality
from chainmart.operators.gate import with_registry_flag
from chainmart.operators.loads import BLOCKS, MARKET, MARKET_KEY, TRANSACTIONS, chain_load, market_load, merge_into
from chainmart.plans.context import Sources
from chainmart.plans.loads import open_warehouse, record_chain_audit, stage_raw_tables
from chainmart.plans.models import day_overview
from chainmart.runtime import path_join
from chainmart.sinks.warehouse import TableLayout, Warehouse
from chainmart.sources import seeds
from chainmart.streaming import landing

FACT_KEY = ("tx_hash", "coin_symbol")
MARKET_FACT_KEY = ("daily_market_summary_pk",)


def mart_layout(name: str, df: DataFrame, day_column: str | None = None, day_source: str | None = None) -> TableLayout:
    return TableLayout(name, df.schema, day_column, day_source)


def fact_layout(df: DataFrame) -> TableLayout:
    """The transaction fact is partitioned by transaction day, like the raw table."""
    return mart_layout("fct_transactions", df, "part_date", "tx_timestamp_utc")


def write_marts(wh: Warehouse, src: Sources) -> DataFrame:
    """Write every mart in full, replacing earlier versions, then run the source test suite on the raw tables.

    Marts are written even when checks fail; the suite's rows are returned.
    """
    src.coin_seed.createOrReplaceTempView("seed_coins")
    src.stg_blocks.createOrReplaceTempView("stg_blocks")
    src.stg_transactions.createOrReplaceTempView("stg_transactions")
    src.stg_prices_volumes.createOrReplaceTempView("stg_prices_volumes")
    fact = src.fct_transactions
    wh.overwrite(fact_layout(fact), fact)
    stored = wh.read(fact_layout(fact))
    built = {
        "dim_date": src.dim_date,
        "dim_date_keyed": marts.dim_date_keyed(src.dim_date),
        "dim_cryptocurrency": src.dim_cryptocurrency,
        "dim_block": src.dim_block,
        "fct_transactions_star": marts.fct_transactions_star(stored, src.spine, src.coin_seed, src.stg_blocks),
        "fct_daily_market_summary": src.fct_daily_market_summary,
        "fct_daily_block_summary": src.fct_daily_block_summary,
    }
    for name, df in built.items():
        days = ("part_date", "tx_timestamp_utc") if name == "fct_transactions_star" else ()
        wh.overwrite(mart_layout(name, df, *days), df)
    suite = quality.source_test_suite(
        src.chain_blocks, staging.conform_transactions(src.chain_transactions), src.market_prices,
        staging.conform_market(src.market_prices),
    )
    wh.overwrite(mart_layout("check_results", suite), suite)
    return wh.read_named("check_results", None)


def build_marts(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Seed, stage, build every mart in full, then run the source test suite.

    Staging models are published as temporary views; marts are written as tables.
    """
    return write_marts(open_warehouse(spark, "build-marts"), Sources(spark, source_dir, as_of))


def first_load(spark: SparkSession, source_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Set up a warehouse from landed responses alone: coins, raw tables and marts.

    Raw tables begin empty. Each step reads only what earlier ones stored. Returns the day overview of the
    loaded tables; given the same warehouse again, nothing changes.
    """
    src = Sources(spark, source_dir)
    wh = wh or open_warehouse(spark, "first-load")
    for layout in (BLOCKS, TRANSACTIONS, MARKET):
        if not wh.is_stored(layout):
            wh.overwrite(layout, spark.createDataFrame([], layout.schema))
    coins = seeds.seed_coins(src.coin_registry, seeds.tracked_coins(spark))
    wh.overwrite(mart_layout("coin_registry", coins), coins)
    registry = wh.read_named("coin_registry", None)
    record_chain_audit(wh, src.chain_responses, chain_load(wh, src.chain_responses, registry))
    market_load(wh, src.market_responses, registry)
    loaded = Sources(spark, source_dir, coin_registry=registry, chain_blocks=wh.read(BLOCKS), chain_transactions=wh.read(TRANSACTIONS),
                     market_prices=wh.read(MARKET))
    write_marts(wh, loaded)
    wh.drop_staging()
    return day_overview(loaded)


def incremental_append_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append landed market rows dated after the stored table's latest day."""
    src = Sources(spark, source_dir)
    return incremental.append_after_mark(
        src.market_prices, normalize.normalize_market(src.market_responses), "price_date", MARKET_KEY,
        [F.col("batch_seq")],
    )


def upserted_market(src: Sources) -> DataFrame:
    """The market table after upserting every landed market row (computed, not stored)."""
    batch = with_registry_flag(normalize.normalize_market(src.market_responses), src.coin_registry).where("_known_coin")
    winners = merge.latest_per_key(batch, MARKET_KEY, [F.col("batch_seq")]).select(*MARKET.columns)
    return merge.upsert(src.market_prices, winners, MARKET_KEY)


def market_summary_increment(target: DataFrame, market_rows: DataFrame, spine: DataFrame, coins_dim: DataFrame) -> DataFrame:
    """Market fact rows built from source days after the target's latest day."""
    new_rows = incremental.past_mark(market_rows, target, "price_date", inclusive=False)
    return marts.fct_daily_market_summary(staging.stg_prices_volumes(staging.conform_market(new_rows)), spine, coins_dim)


def incremental_merge_market_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extend the daily market fact with days after its latest, merging on its surrogate key."""
    src = Sources(spark, source_dir)
    target = src.fct_daily_market_summary
    batch = market_summary_increment(target, upserted_market(src), src.spine, src.dim_cryptocurrency)
    return incremental.merge_on_key(target, batch, MARKET_FACT_KEY)


def fact_with_raw_id(chain_transactions: DataFrame, spine: DataFrame) -> DataFrame:
    """Transaction fact rows that also carry the raw row's ``id`` (the latest version wins)."""
    staged = staging.stg_transactions(staging.conform_transactions(chain_transactions, ("id",)), ("id",))
    return marts.fct_transactions(staged, spine, ("id",))


def transactions_increment(target_fact: DataFrame, chain_transactions: DataFrame, spine: DataFrame) -> DataFrame:
    """One fact row per key among raw rows at or after the fact's latest timestamp (highest id wins)."""
    batch = incremental.past_mark(fact_with_raw_id(chain_transactions, spine), target_fact, "tx_timestamp_utc", inclusive=True)
    return merge.latest_per_key(batch, FACT_KEY, [F.col("id")]).drop("id")


def refresh_marts(wh: Warehouse, chain_transactions: DataFrame, market_rows: DataFrame, spine: DataFrame,
                  coins_dim: DataFrame) -> DataFrame:
    """Refresh the stored transaction and market facts from the raw tables, incrementally.

    Transactions at or after the stored fact's latest timestamp are merged on
    (tx_hash, coin_symbol), rewriting only the touched day partitions. Market rows after
    the market fact's latest day are appended. Returns the refreshed transaction fact.
    """
    fact = wh.read_named("fct_transactions")
    layout = fact_layout(fact)
    increment = wh.checkpoint(transactions_increment(fact, chain_transactions, spine))
    merge_into(wh, layout, increment, FACT_KEY)

    market_fact = wh.read_named("fct_daily_market_summary")
    new_market = market_summary_increment(market_fact, market_rows, spine, coins_dim)
    wh.overwrite(mart_layout("fct_daily_market_summary", market_fact), market_fact.unionByName(new_market))
    wh.drop_staging()
    return wh.read(layout)


def stream_chain_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed chain responses into the raw tables; returns the final transactions."""
    src = Sources(spark, source_dir)
    wh = open_warehouse(spark, "chain-stream")
    stage_raw_tables(wh, src, BLOCKS, TRANSACTIONS)
    query = landing.stream_chain_landing(
        spark, source_dir, wh, src.coin_registry, path_join(wh.root, "_stream_checkpoint"),
        file_glob="chain_responses.parquet",
    )
    query.awaitTermination()
    return wh.read(TRANSACTIONS)


def stream_market_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed market responses into the market table; returns the final table."""
    src = Sources(spark, source_dir)
    wh = open_warehouse(spark, "market-stream")
    stage_raw_tables(wh, src, MARKET)
    query = landing.stream_market_landing(
        spark, source_dir, wh, src.coin_registry, path_join(wh.root, "_stream_checkpoint"),
        file_glob="market_responses.parquet",
    )
    query.awaitTermination()
    return wh.read(MARKET)
