"""Audits of stored tables against SQL statements and a plain-Python replay."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from test_sql_statements import canonical, duck

from chainmart.models import audits
from chainmart.models.audits import TRACKED
from chainmart.operators.normalize import normalize_transactions
from chainmart.plans import audits as plans

CASES = {
    "block_completeness": (plans.block_completeness, plans.BLOCK_COMPLETENESS_SQL),
    "implied_price_daily": (plans.implied_price_daily, plans.IMPLIED_PRICE_DAILY_SQL),
    "missing_height_ranges": (plans.missing_height_ranges, plans.MISSING_HEIGHT_RANGES_SQL),
    "price_activity_correlation": (plans.price_activity_correlation, plans.PRICE_ACTIVITY_CORRELATION_SQL),
}


def rows(df):
    # Quotients are compared to nine significant digits.
    return Counter(tuple(f"{v:.9g}" if isinstance(v, float) else canonical(v) for v in r) for r in df)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_audit_matches_its_sql_statement(spark, data_root, folder, name):
    plan, sql = CASES[name]
    found = plan(spark, str(data_root / folder))
    cursor = duck(data_root / folder).execute(sql)
    assert found.columns == [d[0] for d in cursor.description]
    assert rows(found.collect()) == rows(cursor.fetchall())


def test_gaps_are_found_within_and_across_ranges(spark):
    day = dt.datetime(2024, 1, 1)
    blocks = spark.createDataFrame([("BTC", h, day) for h in (0, 3, 4, 9, 10, 31, 32)], "coin_symbol string, block_id long, time_utc timestamp_ntz")
    gaps = {(r.first_missing, r.last_missing, r.missing) for r in audits.missing_height_ranges(blocks, range_heights=5).collect()}
    assert gaps == {(5, 8, 4), (11, 30, 20)}
    assert audits.missing_height_ranges(blocks.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_replays_every_arrival(spark, data_root, folder):
    source = str(data_root / folder)
    responses = spark.read.parquet(f"{source}/chain_responses.parquet")
    loaded = {r.batch_seq: r.loaded_at for r in responses.select("batch_seq", "loaded_at").collect()}
    arrivals = defaultdict(list)
    for r in normalize_transactions(responses).collect():
        if r.transaction_hash is not None:
            arrivals[r.coin_symbol, r.transaction_hash].append((r.batch_seq, r.pos, tuple(r[c] for c in TRACKED)))
    expected = Counter()
    for key, seen in arrivals.items():
        versions = []
        for batch_seq, _, state in sorted(seen, key=lambda a: a[:2]):
            if versions and versions[-1][2] == state:
                versions[-1][1] += 1
            else:
                versions.append([loaded[batch_seq], 1, state])
        ends = [v[0] for v in versions[1:]] + [None]
        expected.update((*key, i + 1, v[0], end, v[1], *v[2]) for i, (v, end) in enumerate(zip(versions, ends)))
    assert Counter(map(tuple, plans.transaction_history(spark, source).collect())) == expected
