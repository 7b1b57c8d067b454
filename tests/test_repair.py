"""The repair of the raw tables against a plain-Python version of its rules."""

from collections import Counter, defaultdict

import brute
import pyarrow.parquet as pq
import pytest

from chainmart.operators.loads import BLOCKS, MARKET, TRANSACTIONS
from chainmart.plans import loads


def repaired_transactions(blocks, transactions, registry):
    fitting = [b for b in blocks if brute.block_fits(b, registry)]
    holders = defaultdict(set)
    for b in fitting:
        holders[b["hash"]].add((b["block_id"], b["coin_symbol"]))
    kept_blocks = {(b["block_id"], b["coin_symbol"]) for b in fitting if len(holders[b["hash"]]) == 1}
    last = {}
    for t in sorted((t for t in transactions if brute.tx_fits(t, registry)), key=lambda t: t["id"]):
        last[t["coin_symbol"], t["transaction_hash"]] = t
    kept = sorted((t for t in last.values() if (t["block_height"], t["coin_symbol"]) in kept_blocks), key=lambda t: t["id"])
    return kept_blocks, [(i + 1, *(t[c] for c in TRANSACTIONS.columns)) for i, t in enumerate(kept)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repair_keeps_what_the_constraints_allow_and_a_second_one_changes_nothing(spark, data_root, folder):
    source = str(data_root / folder)
    stored = {t.name: pq.read_table(f"{source}/{t.name}.parquet").to_pylist() for t in (BLOCKS, TRANSACTIONS, MARKET)}
    registry = {r["symbol"] for r in pq.read_table(f"{source}/coin_registry.parquet").to_pylist()}
    kept_blocks, expected = repaired_transactions(stored[BLOCKS.name], stored[TRANSACTIONS.name], registry)
    wh = loads.open_warehouse(spark, "repair-test")

    first = Counter(map(tuple, loads.repair_raw_tables(spark, source, wh).collect()))
    assert first == Counter(expected)
    assert Counter((b.block_id, b.coin_symbol) for b in wh.read(BLOCKS).collect()) == Counter(kept_blocks)
    prices = {(p["coin_symbol"], p["price_date"]) for p in stored[MARKET.name] if p["coin_symbol"] in registry and p["price_date"]}
    assert Counter((p.coin_symbol, p.price_date) for p in wh.read(MARKET).collect()) == Counter(prices)
    for table in (BLOCKS, TRANSACTIONS, MARKET):
        aside = wh.read_named(f"set_aside_{table.name}", None)
        assert wh.read(table).count() + aside.count() == len(stored[table.name])
        assert aside.where("reason IS NULL").count() == 0

    again = loads.repair_raw_tables(spark, source, wh).collect()
    assert Counter((r.id, *r[2:]) for r in again) == Counter((r[0], *r[2:]) for r in first)
    assert all(r.id == r.old_id for r in again)
    assert all(wh.read_named(f"set_aside_{t.name}", None).count() == 0 for t in (BLOCKS, TRANSACTIONS, MARKET))
