"""Whole daily loads against plain-Python versions of the same rules (ids left out: they are
only required to be distinct and above the stored ones)."""

from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

import brute
from chainmart.plans import loads


def table(path):
    return pq.read_table(path).to_pylist()


def counter(rows, cols):
    return Counter(tuple(Decimal(r[c]) if isinstance(r[c], Decimal) else r[c] for c in cols) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chain_daily_load_matches_brute_force(spark, data_root, folder):
    src = str(data_root / folder)
    registry = {r["symbol"] for r in table(f"{src}/coin_registry.parquet")}
    expected = brute.chain_daily_load(table(f"{src}/chain_blocks.parquet"), table(f"{src}/chain_transactions.parquet"),
                                      table(f"{src}/chain_responses.parquet"), registry)
    got = [r.asDict() for r in loads.chain_daily_load(spark, src).collect()]
    assert counter(got, brute.TX_COLS) == counter(expected, brute.TX_COLS)


def test_market_daily_load_matches_brute_force(spark, sf001):
    registry = {r["symbol"] for r in table(f"{sf001}/coin_registry.parquet")}
    expected = brute.market_daily_load(table(f"{sf001}/market_prices.parquet"),
                                       table(f"{sf001}/market_responses.parquet"), registry)
    got = [r.asDict() for r in loads.market_daily_load(spark, sf001).collect()]
    cols = ("coin_symbol", "price_date", "price_usd", "volume_usd", "market_cap_usd")
    assert counter(got, cols) == counter(expected, cols)


def test_dump_file_load_matches_brute_force(spark, sf001):
    import os

    registry = {r["symbol"] for r in table(f"{sf001}/coin_registry.parquet")}
    known = {(b["block_id"], b["coin_symbol"]) for b in table(f"{sf001}/chain_blocks.parquet")}
    seen, rows = set(), []
    for r in table(f"{sf001}/tx_dump_rows.parquet"):
        if (r["source_file"], r["line_number"]) in seen or (r["block_id"] or "").strip() == "":
            continue
        seen.add((r["source_file"], r["line_number"]))
        t = {c: (r[c] or "").strip() for c in ("block_id", "hash", "time", "input_count", "output_count",
                                                "output_total", "output_total_usd", "fee_usd", "is_coinbase", "size")}
        name = os.path.basename(r["source_file"])
        rows.append({
            "source_file": r["source_file"], "line_number": r["line_number"], "file_day": name[-12:-4],
            "coin_symbol": brute.symbol(name.split("_", 1)[1].split("_transactions_", 1)[0]),
            "transaction_hash": None if r["hash"] is None else t["hash"],
            "block_height": brute.int_rule(t["block_id"]), "input_count": brute.int_rule(t["input_count"]),
            "output_count": brute.int_rule(t["output_count"]), "time_utc": brute.chain_time(t["time"]),
            "output_btc": brute.number(t["output_total"], 8, 10**8), "output_usd": brute.number(t["output_total_usd"], 2),
            "transaction_fee_usd": brute.number(t["fee_usd"], 2), "is_coinbase": t["is_coinbase"] == "1",
            "size_bytes": None if t["size"] == "" else brute.int_rule(t["size"]),
        })
    expected = brute.unit_gate_upsert(table(f"{sf001}/chain_transactions.parquet"), rows, lambda t: t["source_file"],
                                      lambda t: (t["file_day"], t["source_file"], t["line_number"]), known, registry)
    got = [r.asDict() for r in loads.dump_file_load(spark, sf001).collect()]
    assert counter(got, brute.TX_COLS) == counter(expected, brute.TX_COLS)
