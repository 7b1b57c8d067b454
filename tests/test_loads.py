import datetime as dt
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import brute
from chainmart import schemas
from chainmart.operators import merge
from chainmart.operators.loads import BLOCK_KEY, BLOCKS, TRANSACTIONS, chain_load, merge_into
from chainmart.plans import loads


def table(path):
    return pq.read_table(path).to_pylist()


def as_counter(rows, cols):
    return Counter(tuple((Decimal(r[c]) if isinstance(r[c], Decimal) else r[c]) for c in cols) for r in rows)


def test_upsert_blocks_matches_brute_force(spark, sf001):
    result = loads.upsert_blocks(spark, sf001).collect()
    registry = {r["symbol"] for r in table(f"{sf001}/coin_registry.parquet")}
    batch = [b for b in brute.normalize_blocks(table(f"{sf001}/chain_responses.parquet")) if brute.block_fits(b, registry)]
    expected = brute.upsert(table(f"{sf001}/chain_blocks.parquet"), batch,
                            lambda r: (r["block_id"], r["coin_symbol"]), lambda r: (r["batch_seq"], r["pos"]),
                            brute.BLOCK_COLS)
    assert as_counter([r.asDict() for r in result], brute.BLOCK_COLS) == as_counter(expected, brute.BLOCK_COLS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rebuild_from_landing_matches_brute_force(spark, data_root, folder):
    src = str(data_root / folder)
    result = loads.rebuild_raw_from_landing(spark, src).collect()
    registry = {r["symbol"] for r in table(f"{src}/coin_registry.parquet")}
    blocks = brute.normalize_blocks(table(f"{src}/chain_responses.parquet"))
    expected = brute.daily_block_load([], blocks, registry)
    assert as_counter([r.asDict() for r in result], brute.BLOCK_COLS) == as_counter(expected, brute.BLOCK_COLS)


def test_block_unit_decisions_match_brute_force(spark, sf001):
    gate = loads.constraint_gate(spark, sf001).where("endpoint = 'blocks'").collect()
    registry = {r["symbol"] for r in table(f"{sf001}/coin_registry.parquet")}
    blocks = brute.normalize_blocks(table(f"{sf001}/chain_responses.parquet"))
    _, units = brute.chain_block_load(table(f"{sf001}/chain_blocks.parquet"), blocks, registry)
    got = {(r.coin_symbol, r.request_date): (r.rows, r.bad_rows, r.accepted) for r in gate}
    assert got == {k: (v[0], v[1], v[1] == 0) for k, v in units.items()}


def _block(block_id, time_utc, hash_="h", fee="1.00"):
    return (block_id, "BTC", hash_ + str(block_id), time_utc, "m", 1, Decimal("1.00000000"), Decimal("2.00"),
            Decimal("0.10000000"), Decimal(fee), Decimal("1.000"), 1024, None)


def rows_under(wh, layout, day):
    return wh.read_with_day(layout).where(F.col(layout.day_column) == day).count()


def test_moved_row_lives_under_new_day_only_and_reapply_changes_nothing(spark):
    wh = loads.open_warehouse(spark, "test-move")
    d1, d2 = dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 2, 3)
    target = spark.createDataFrame([_block(1, d1), _block(2, d1), _block(3, d2)], schemas.CHAIN_BLOCKS)
    wh.overwrite(BLOCKS, target)
    # block 1 moves to the next day; block 2 is corrected in place; block 4 is new; repeats of 3 stay.
    batch = spark.createDataFrame([_block(1, d2, fee="9.99"), _block(2, d1, fee="5.00"), _block(4, d2)], schemas.CHAIN_BLOCKS)
    merge_into(wh, BLOCKS, batch, BLOCK_KEY)
    first = sorted(tuple(r) for r in wh.read(BLOCKS).collect())
    assert [(r[0], r[3].date(), r[9]) for r in first] == [
        (1, dt.date(2024, 1, 2), Decimal("9.99")), (2, dt.date(2024, 1, 1), Decimal("5.00")),
        (3, dt.date(2024, 1, 2), Decimal("1.00")), (4, dt.date(2024, 1, 2), Decimal("1.00")),
    ]
    assert rows_under(wh, BLOCKS, "2024-01-01") == 1
    merge_into(wh, BLOCKS, batch, BLOCK_KEY)
    assert sorted(tuple(r) for r in wh.read(BLOCKS).collect()) == first
    # Moving the only row of a day away leaves that day empty.
    merge_into(wh, BLOCKS, spark.createDataFrame([_block(2, d2)], schemas.CHAIN_BLOCKS), BLOCK_KEY)
    assert rows_under(wh, BLOCKS, "2024-01-01") == 0
    assert wh.read(BLOCKS).count() == 4


def test_two_batches_equal_their_concatenation(spark):
    d1, d2 = dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 2, 3)
    target = spark.createDataFrame([_block(1, d1), _block(1, d1, fee="7.00"), _block(2, d1)], schemas.CHAIN_BLOCKS)
    b1 = [(*_block(1, d2, fee="3.00"), 10, 0), (*_block(5, d1), 10, 1)]
    b2 = [(*_block(1, d1, fee="4.00"), 11, 0), (*_block(6, d2), 11, 1)]
    schema = T.StructType(schemas.CHAIN_BLOCKS.fields + [T.StructField("batch_seq", T.LongType()), T.StructField("pos", T.IntegerType())])
    order = [F.col("batch_seq"), F.col("pos")]

    def apply(t, rows):
        w = merge.latest_per_key(spark.createDataFrame(rows, schema), BLOCK_KEY, order).drop("batch_seq", "pos")
        return merge.upsert(t, w, BLOCK_KEY)

    stepwise = sorted(tuple(r) for r in apply(apply(target, b1), b2).collect())
    together = sorted(tuple(r) for r in apply(target, b1 + b2).collect())
    assert stepwise == together
    assert [r[9] for r in stepwise if r[0] == 1] == [Decimal("4.00")]


def test_transaction_ids_follow_the_id_laws(spark, sf001):
    result = loads.upsert_transactions(spark, sf001)
    rows = result.collect()
    stored = table(f"{sf001}/chain_transactions.parquet")
    max_stored = max(r["id"] for r in stored)
    ids = [r.id for r in rows]
    assert None not in ids
    min_stored = {}
    for r in stored:
        k = (r["coin_symbol"], r["transaction_hash"])
        min_stored[k] = min(min_stored.get(k, r["id"]), r["id"])
    new_rows = [r for r in rows if (r.coin_symbol, r.transaction_hash) not in min_stored]
    assert new_rows and all(r.id > max_stored for r in new_rows)
    assert len({r.id for r in new_rows}) == len(new_rows)
    for r in rows:
        k = (r.coin_symbol, r.transaction_hash)
        if k in min_stored:
            assert r.id <= min_stored[k] or r.id in {s["id"] for s in stored}


def test_serial_ids_are_stable_and_ordered_by_arrival(spark, sf001):
    a = {(r.coin_symbol, r.transaction_hash): r.id for r in loads.assign_serial_ids(spark, sf001).collect()}
    b = {(r.coin_symbol, r.transaction_hash): r.id for r in loads.assign_serial_ids(spark, sf001).collect()}
    assert a == b and len(set(a.values())) == len(a)
    landed = brute.normalize_transactions(table(f"{sf001}/chain_responses.parquet"))
    first = {}
    for t in sorted(landed, key=lambda t: (t["batch_seq"], t["pos"])):
        first.setdefault((t["coin_symbol"], t["transaction_hash"]), (t["request_date"], t["batch_seq"], t["pos"]))
    by_group = {}
    for k, (day, seq, pos) in first.items():
        if k in a:
            by_group.setdefault((k[0], day), []).append(((seq, pos), a[k]))
    for items in by_group.values():
        ordered = [i for _, i in sorted(items)]
        assert ordered == sorted(ordered)


def test_chain_load_is_idempotent(spark, sf001):
    from chainmart.plans.context import Sources

    src = Sources(spark, sf001)
    wh = loads.open_warehouse(spark, "test-idem")
    loads.stage_raw_tables(wh, src, BLOCKS, TRANSACTIONS)
    chain_load(wh, src.chain_responses, src.coin_registry)
    once = sorted(tuple(r) for r in wh.read(TRANSACTIONS).collect())
    blocks_once = sorted(tuple(r) for r in wh.read(BLOCKS).collect())
    chain_load(wh, src.chain_responses, src.coin_registry)
    assert sorted(tuple(r) for r in wh.read(TRANSACTIONS).collect()) == once
    assert sorted(tuple(r) for r in wh.read(BLOCKS).collect()) == blocks_once
    keys = Counter((r[1], r[2]) for r in once)
    landed = brute.normalize_transactions(table(f"{sf001}/chain_responses.parquet"))
    assert any(keys[(t["coin_symbol"], t["transaction_hash"])] == 1 for t in landed)


def test_merge_rewrites_only_touched_days(spark):
    wh = loads.open_warehouse(spark, "test-touched")
    days = [dt.datetime(2024, 1, d, 12) for d in (1, 2, 3, 4)]
    wh.overwrite(BLOCKS, spark.createDataFrame([_block(i, t) for i, t in enumerate(days, start=1)], schemas.CHAIN_BLOCKS))
    before = wh.state(BLOCKS.name)
    # Block 2 moves from Jan 2 to Jan 3: only those two days may be rewritten.
    merge_into(wh, BLOCKS, spark.createDataFrame([_block(2, days[2], fee="8.00")], schemas.CHAIN_BLOCKS), BLOCK_KEY)
    after = wh.state(BLOCKS.name)
    assert after["block_date=2024-01-01"] == before["block_date=2024-01-01"]
    assert after["block_date=2024-01-04"] == before["block_date=2024-01-04"]
    assert after["block_date=2024-01-03"] != before["block_date=2024-01-03"]
    assert rows_under(wh, BLOCKS, "2024-01-02") == 0 and rows_under(wh, BLOCKS, "2024-01-03") == 2


def test_a_failed_write_leaves_the_table_and_an_empty_batch_writes_nothing(spark):
    wh = loads.open_warehouse(spark, "test-failure")
    day = dt.datetime(2024, 1, 1, 12)
    rows = spark.createDataFrame([_block(1, day), _block(2, day)], schemas.CHAIN_BLOCKS)
    merge_into(wh, BLOCKS, rows, BLOCK_KEY)
    state, stored = wh.state(BLOCKS.name), wh.read(BLOCKS).collect()
    broken = rows.withColumn("guessed_miner", F.when(F.col("block_id") == 2, F.raise_error(F.lit("stopped"))).otherwise("x"))
    with pytest.raises(Exception, match="stopped"):
        wh.overwrite(BLOCKS, broken)
    with pytest.raises(Exception, match="stopped"):
        wh.replace_partitions(BLOCKS, broken, [day.date()])
    merge_into(wh, BLOCKS, rows.limit(0), BLOCK_KEY)
    assert wh.state(BLOCKS.name) == state and Counter(wh.read(BLOCKS).collect()) == Counter(stored)


def test_a_hash_conflicts_only_as_merged(spark):
    """A wrong height that a later arrival corrects does no harm; one that stays refuses its unit."""
    from chainmart.operators import gate

    day = dt.datetime(2024, 1, 1, 12)
    names = [*schemas.CHAIN_BLOCKS.names, "request_date", "batch_seq", "pos", "fits", "hash_conflict", "bad", "reason"]

    def landed(block_id, hash_, request_day, seq):
        row = dict(zip(schemas.CHAIN_BLOCKS.names, _block(block_id, day))) | {"hash": hash_}
        return (*row.values(), dt.date(2024, 1, request_day), seq, 0, True, True, True, gate.HASH_REASON)

    schema = T.StructType([*schemas.CHAIN_BLOCKS.fields, *(T.StructField(n, t) for n, t in zip(names[len(schemas.CHAIN_BLOCKS):], (
        T.DateType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.BooleanType(), T.BooleanType(), T.StringType())))])
    rows = [landed(1, "a", 1, 1), landed(9, "a", 2, 2), landed(9, "b", 3, 3), landed(4, "c", 4, 4), landed(5, "c", 5, 5)]
    stored = spark.createDataFrame([_block(9, day)], schemas.CHAIN_BLOCKS)
    found = gate.settle_hash_conflicts(spark.createDataFrame(rows, schema), stored, BLOCK_KEY, ("batch_seq", "pos"), lambda df: df.checkpoint())
    assert {(r.block_id, r.hash): r.bad for r in found.collect()} == {(1, "a"): False, (9, "a"): False, (9, "b"): False, (4, "c"): True, (5, "c"): True}
