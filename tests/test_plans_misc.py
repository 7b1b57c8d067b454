"""Request planning, market increments and the JDBC export, against plain-Python expectations."""

from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

import brute
from chainmart.plans import jobs, models


def table(path):
    return pq.read_table(path).to_pylist()


def test_refetch_plan_matches_brute_force(spark, sf001):
    plan = [r.asDict() for r in models.request_plan(spark, sf001).collect()]
    usable, attempts = set(), {}
    for r in table(f"{sf001}/chain_responses.parquet"):
        unit = (r["coin"].lower(), r["endpoint"], r["request_date"])
        attempts.setdefault(unit, set()).add(r["batch_seq"])
        doc = brute.parse(r["body"]) if r["body"] is not None else brute.ABSENT
        if r["error"] is None and isinstance(doc, dict) and isinstance(doc.get("data", brute.ABSENT), list):
            usable.add(unit)
    for r in table(f"{sf001}/market_responses.parquet"):
        unit = (r["coin_id"].lower(), "history", r["request_date"])
        attempts.setdefault(unit, set()).add(r["batch_seq"])
        doc = brute.parse(r["body"]) if r["body"] is not None else brute.ABSENT
        if r["error"] is None and isinstance(doc, dict) and isinstance(doc.get("market_data"), dict):
            usable.add(unit)
    expected = Counter((p["source"], p["coin"], p["endpoint"], p["request_date"],
                        len(attempts.get((p["coin"], p["endpoint"], p["request_date"]), ())))
                       for p in plan if (p["coin"], p["endpoint"], p["request_date"]) not in usable)
    got = Counter(tuple(r) for r in models.refetch_plan(spark, sf001).collect())
    assert got == expected and got


MARKET_COLS = ("coin_symbol", "price_date", "price_usd", "volume_usd", "market_cap_usd")


def test_incremental_append_market_matches_brute_force(spark, sf001):
    stored = table(f"{sf001}/market_prices.parquet")
    mark = max(r["price_date"] for r in stored)
    new = {}
    for r in sorted(brute.normalize_market(table(f"{sf001}/market_responses.parquet")), key=lambda r: r["batch_seq"]):
        if r["price_date"] > mark:
            new[(r["coin_symbol"], r["price_date"])] = r
    expected = Counter(tuple(r[c] for c in MARKET_COLS) for r in stored + list(new.values()))
    got = Counter(tuple(Decimal(v) if isinstance(v, Decimal) else v for v in r)
                  for r in jobs.incremental_append_market(spark, sf001).collect())
    assert got == expected


def test_incremental_market_summary_equals_full_build_past_the_mark(spark, sf001):
    merged = jobs.incremental_merge_market_summary(spark, sf001)
    full_target = models.fct_daily_market_summary(spark, sf001).collect()
    mark = max(r.price_date for r in full_target)
    merged_rows = merged.collect()
    assert Counter(tuple(r) for r in merged_rows if r.price_date <= mark) == Counter(tuple(r) for r in full_target)
    later = [r for r in merged_rows if r.price_date > mark]
    assert later and len({r.daily_market_summary_pk for r in later}) == len(later)


DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_a_stalled_feed_is_graded_by_the_given_time(spark, tiny):
    import datetime as dt

    from chainmart.plans import checks

    late = checks.check_freshness(spark, tiny, dt.datetime(2025, 9, 1)).collect()
    assert {r.status for r in late} == {"error"} and all(r.age_hours > 48 for r in late)
