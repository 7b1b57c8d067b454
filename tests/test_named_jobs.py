"""Jobs that check, upsert and build, against plain-Python versions of their rules on whole tables."""

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest

import brute
from chainmart import schemas
from chainmart.plans import checks, jobs, loads


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_root):
    return str(data_root / request.param)


def table(source, name):
    return pq.read_table(f"{source}/{name}.parquet").to_pylist()


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_missing_values_of_landed_transactions(spark, source):
    required = ("coin_symbol", "transaction_hash", "block_height", "input_count", "output_count", "time_utc", "output_btc", "output_usd",
                "transaction_fee_usd", "is_coinbase")
    want = Counter((t["batch_seq"], t["pos"], c) for t in brute.normalize_transactions(table(source, "chain_responses")) for c in required if t[c] is None)
    assert rows(checks.check_not_null_transactions_batch(spark, source).select("batch_seq", "pos", "column_name")) == want and want


def test_dump_values_that_cannot_be_read(spark, source):
    found = checks.check_dump_values(spark, source).collect()
    held = {(r["source_file"], r["line_number"]): r for r in table(source, "tx_dump_rows")}
    assert len({tuple(r)[:3] for r in found}) == len(found) > 0
    assert all((held[r.source_file, r.line_number][r.column_name] or "").strip() == r.value != "" for r in found)
    integers = {(k[0], k[1], c) for k, r in held.items() for c in ("size", "input_count", "output_count", "block_id")
                if (r[c] or "").strip() and not brute.INT_RE.fullmatch(r[c].strip())}
    assert integers <= {tuple(r)[:3] for r in found}


def test_keys_of_the_facts(spark, source):
    transactions, registry = table(source, "chain_transactions"), {r["symbol"] for r in table(source, "coin_registry")}
    early = sum(t["time_utc"].date() < dt.date(2010, 1, 1) for t in transactions)
    unknown = sum(t["coin_symbol"] not in registry for t in transactions)
    want = {k: n for k, n in ((("transaction_date_key", "not_null"), early), (("crypto_key", "not_null"), unknown)) if n}
    assert {(r.column_name, r.test): r.n for r in checks.check_fact_foreign_keys(spark, source).collect()} == want
    blocks = Counter((b["block_id"], b["coin_symbol"]) for b in table(source, "chain_blocks"))
    keys = Counter((t["transaction_hash"], t["coin_symbol"]) for t in transactions)
    found = Counter(r[0] for r in checks.check_unique_surrogate_keys(spark, source).collect())
    assert found["dim_block"] == sum(n > 1 for n in blocks.values()) and found["fct_transactions_star"] == sum(n > 1 for n in keys.values())


def test_market_upsert_and_new_blocks(spark, source):
    registry = {r["symbol"] for r in table(source, "coin_registry")}
    cols = schemas.MARKET_PRICES.names
    batch = [r for r in brute.normalize_market(table(source, "market_responses")) if r["coin_symbol"] in registry]
    want = brute.upsert(table(source, "market_prices"), batch, lambda r: (r["coin_symbol"], r["price_date"]), lambda r: r["batch_seq"], cols)
    assert rows(loads.upsert_market(spark, source)) == Counter(tuple(r[c] for c in cols) for r in want)
    stored = table(source, "chain_blocks")
    held, new = {(b["block_id"], b["coin_symbol"]) for b in stored}, {}
    for b in sorted(brute.normalize_blocks(table(source, "chain_responses")), key=lambda r: (r["batch_seq"], r["pos"])):
        if brute.block_fits(b, registry) and (b["block_id"], b["coin_symbol"]) not in held:
            new.setdefault((b["block_id"], b["coin_symbol"]), b)
    assert rows(loads.insert_new_blocks(spark, source)) == Counter(tuple(r[c] for c in brute.BLOCK_COLS) for r in [*stored, *new.values()])


def test_marts_are_built_and_checked(spark, source):
    suite = {r.check_name: (r.violations, r.status) for r in jobs.build_marts(spark, source).collect()}
    blocks = Counter((b["block_id"], b["coin_symbol"]) for b in table(source, "chain_blocks"))
    assert suite["unique_key_blocks"][0] == sum(n > 1 for n in blocks.values()) and all((v == 0) == (s == "pass") for v, s in suite.values())
