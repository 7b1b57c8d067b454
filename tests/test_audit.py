import pyarrow.parquet as pq
import pytest

import brute
from chainmart import schemas
from chainmart.operators import normalize, quality
from chainmart.plans import loads


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_type_bounds_match_brute_force(spark, data_root, folder):
    path = str(data_root / folder / "chain_responses.parquet")
    df = spark.read.schema(schemas.CHAIN_RESPONSES).parquet(path)
    got = {tuple(r) for r in quality.type_bound_violations(
        normalize.normalize_blocks(df, with_time_flag=True), normalize.normalize_transactions(df, with_time_flag=True)
    ).collect()}
    expected = brute.type_bound_violations(pq.read_table(path).to_pylist())
    assert got == expected and got


def test_transaction_unit_decisions_match_brute_force(spark, sf001):
    rows = pq.read_table(f"{sf001}/chain_responses.parquet").to_pylist()
    registry = {r["symbol"] for r in pq.read_table(f"{sf001}/coin_registry.parquet").to_pylist()}
    stored = pq.read_table(f"{sf001}/chain_blocks.parquet").to_pylist()
    _, block_units = brute.chain_block_load(stored, brute.normalize_blocks(rows), registry)
    accepted = {(b["block_id"], b["coin_symbol"]) for b in brute.normalize_blocks(rows)
                if block_units[(b["coin_symbol"], b["request_date"])][1] == 0}
    known = {(b["block_id"], b["coin_symbol"]) for b in stored} | accepted
    units = {}
    for t in brute.normalize_transactions(rows):
        bad = not brute.tx_fits(t, registry) or (t["block_height"], t["coin_symbol"]) not in known
        u = units.setdefault((t["coin_symbol"], t["request_date"]), [0, 0])
        u[0] += 1
        u[1] += int(bad)
    got = {(r.coin_symbol, r.request_date): (r.rows, r.bad_rows, r.accepted)
           for r in loads.constraint_gate(spark, sf001).where("endpoint = 'transactions'").collect()}
    assert got == {k: (v[0], v[1], v[1] == 0) for k, v in units.items()}
