"""Dump files beside stored rows, restated figures and lagged correlations against plain-Python versions."""

import datetime as dt

import brute
import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chainmart.models import metrics
from chainmart.operators.loads import BLOCKS, MARKET, TRANSACTIONS
from chainmart.plans import audits as plans
from chainmart.plans import models


def test_activity_that_leads_the_price_shows_at_a_positive_lag(spark):
    counts = [3, 5, 2, 8, 4, 6, 1, 7, 3, 9]
    start = dt.datetime(2024, 1, 1)
    transactions = spark.createDataFrame([("BTC", start + dt.timedelta(days=i)) for i, n in enumerate(counts) for _ in range(n)]
                                         + [("ETH", start), ("DOGE", start)], "coin_symbol string, time_utc timestamp_ntz")
    prices = [("BTC", (start + dt.timedelta(days=i + 2)).date(), float(n)) for i, n in enumerate(counts)] + [("ETH", start.date(), 1.0)]

    def lags(factor):
        market = spark.createDataFrame([(c, d, p * factor) for c, d, p in prices], "coin_symbol string, price_date date, price_usd double")
        return {(r.coin_symbol, r.lag_days): (r.pairs, r.correlation) for r in metrics.price_activity_correlation(transactions, market).collect()}

    found = lags(1)
    assert set(found) == {(coin, lag) for coin in ("BTC", "ETH") for lag in range(-7, 8)}
    assert found["BTC", 2] == (9, pytest.approx(1))
    assert found["ETH", 0] == (0, None)
    assert found["BTC", -6] == (1, None)
    assert {k: v[1] for k, v in lags(8).items()} == {k: v[1] and pytest.approx(v[1]) for k, v in found.items()}


def test_restated_figures_match_two_separate_loads(spark, tiny):
    registry = pq.read_table(f"{tiny}/coin_registry.parquet")
    symbols = {r["symbol"] for r in registry.to_pylist()}
    landed = pq.read_table(f"{tiny}/landing_files.parquet").to_pylist()
    market_responses = pq.read_table(f"{tiny}/market_responses.parquet")

    def overview(before):
        responses = [r for r in landed if r["loaded_at"] < before]
        tables = {
            BLOCKS: brute.daily_block_load([], brute.normalize_blocks(responses), symbols),
            TRANSACTIONS: brute.chain_daily_load([], [], responses, symbols),
            MARKET: brute.market_daily_load([], [r for r in market_responses.to_pylist() if r["loaded_at"] < before], symbols),
        }
        con = duckdb.connect()
        con.register("coin_registry", registry)
        con.register("market_responses", market_responses)
        for layout, rows in tables.items():
            schema = pa.schema(pq.read_schema(f"{tiny}/{layout.name}.parquet"))
            con.register(layout.name, pa.Table.from_pylist([{c: r.get(c) for c in schema.names} for r in rows], schema=schema))
        return con.execute(models.COIN_DAY_OVERVIEW_SQL).to_arrow_table().to_pylist()

    now = {(r["coin_symbol"], r["day"]): r for r in overview(dt.datetime.max)}
    expected = {}
    for r in overview(plans.PUBLISHED_AT):
        for figure in ("blocks_mined", "block_fees_usd", "tx_count", "tx_output_usd", "avg_price_usd"):
            current = now.get((r["coin_symbol"], r["day"]), {}).get(figure)
            if r[figure] is not None and r[figure] != current:
                expected[r["coin_symbol"], r["day"], figure] = (float(r[figure]), None if current is None else float(current))
    found = {tuple(r[:3]): tuple(r[3:]) for r in plans.restated_figures(spark, tiny).collect()}
    assert expected and found == expected
