"""Marts refreshed by changed days equal a full build, and the changed days are those that differ."""

import datetime as dt
from collections import Counter


from chainmart import schemas
from chainmart.operators.loads import BLOCK_KEY, BLOCKS, chain_load, market_load, merge_into
from chainmart.plans import loads, refresh
from chainmart.plans.context import Sources
from chainmart.plans.models import day_overview


def by_coin_day(rows, day, cols):
    held = {}
    for r in rows:
        held.setdefault((r["coin_symbol"], day(r)), Counter())[tuple(r[c] for c in cols)] += 1
    return held


def test_refresh_equals_a_full_build(spark, tiny):
    src = Sources(spark, tiny)
    wh = loads.open_warehouse(spark, "test-refresh")
    loads.stage_raw_tables(wh, src, *refresh.RAW_TABLES)
    before = {t.name: [r.asDict() for r in wh.read(t).collect()] for t in refresh.RAW_TABLES}
    refresh.build_daily_marts(wh, src)
    landed = spark.read.parquet(f"{tiny}/landing_files.parquet").select(*schemas.CHAIN_RESPONSES.names)
    for share in ("batch_seq < 5e12", "batch_seq >= 5e12"):
        chain_load(wh, landed.where(share), src.coin_registry)
        market_load(wh, src.market_responses, src.coin_registry)
        found = {(r.coin_symbol, r.day): r for r in refresh.refresh_changed_days(wh, src).collect()}
        full = day_overview(Sources(spark, tiny, **{t.name: wh.read(t) for t in refresh.RAW_TABLES}))
        assert Counter(tuple(r)[:-1] for r in found.values()) == Counter(tuple(r) for r in full.collect())
        changed = set()
        for t in refresh.RAW_TABLES:
            after = [r.asDict() for r in wh.read(t).collect()]
            cols = [c for c in t.columns if c != "id"]
            a, b = (by_coin_day(x, lambda r: r.get("price_date") or r["time_utc"].date(), cols) for x in (before[t.name], after))
            changed |= {k for k in a.keys() | b.keys() if a.get(k) != b.get(k)}
            before[t.name] = after
        assert changed and {k for k, r in found.items() if r.changed} == changed & found.keys()
    states = [wh.state(n) for n in ("fct_transactions", "fct_daily_market_summary", "fct_daily_block_summary")]
    assert refresh.refresh_changed_days(wh, src).where("changed").isEmpty()
    assert states == [wh.state(n) for n in ("fct_transactions", "fct_daily_market_summary", "fct_daily_block_summary")]


def block_rows(spark, *rows):
    """Blocks (height, day of January 2025, miner) with equal values otherwise."""
    made = [(height, "BTC", f"h{height}", dt.datetime(2025, 1, day, 9), miner, 1, *[None] * 7) for height, day, miner in rows]
    return spark.createDataFrame(made, BLOCKS.schema)


def test_days_that_a_load_left_alone_are_not_compared(spark):
    wh = loads.open_warehouse(spark, "test-untouched-days")
    wh.adopt(BLOCKS, block_rows(spark, (1, 1, "a"), (2, 2, "a"), (3, 3, "a"), (4, 4, "a"), (4, 4, "b")))
    corrected = block_rows(spark, (2, 3, "a"), (5, 5, "a")).selectExpr("*", "1L AS batch_seq", "0 AS pos")
    merge_into(wh, BLOCKS, corrected, BLOCK_KEY)
    held = Counter((r.block_id, r.time_utc.day, r.guessed_miner) for r in wh.read(BLOCKS).collect())
    assert held == Counter([(1, 1, "a"), (2, 3, "a"), (3, 3, "a"), (4, 4, "a"), (4, 4, "b"), (5, 5, "a")])
    assert wh.unchanged_days(BLOCKS, None) == ["2025-01-01", "2025-01-04"]
    assert {r.day.day for r in refresh.changed_coin_days(wh, BLOCKS, None).collect()} == {2, 3, 5}


def test_repeated_rows_count_when_days_are_compared(spark):
    wh = loads.open_warehouse(spark, "test-repeats")
    wh.overwrite(BLOCKS, block_rows(spark, (1, 1, "a"), (1, 1, "a"), (2, 2, "a"), (2, 2, "b"), (3, 3, "a")))
    before = wh.state(BLOCKS.name)
    wh.overwrite(BLOCKS, block_rows(spark, (1, 1, "b"), (1, 1, "b"), (2, 2, "b"), (2, 2, "a"), (3, 3, "a"), (3, 3, "a"), (3, 3, "a")))
    assert {r.day.day for r in refresh.changed_coin_days(wh, BLOCKS, before).collect()} == {1, 3}
