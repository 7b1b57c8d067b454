import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

import brute
from chainmart import schemas
from chainmart.operators import normalize

# Hand-made landing rows covering the odd shapes the loaders must accept (made up for the test).
D = dt.date(2024, 5, 1)
T = dt.datetime(2024, 5, 2, 1, 0, 0)
ODD_ROWS = [
    ("blocks", "Bitcoin", D, 1, T, '{"data": [{"id": 7, "hash": "h1", "time": "2024-05-01 10:00:00", '
     '"transaction_count": "12", "output_total": 120074107440000000000, "output_total_usd": 1.005, '
     '"fee_total": "3.7", "fee_total_usd": "-0.125", "size": 1536, "difficulty": 12.123456785}, '
     '5, "x", null, [1], {"id": "junk", "hash": null, "time": "2024-05-01T10:00:00Z", "transaction_count": 3.7, '
     '"guessed_miner": null, "output_total": true, "difficulty": null}, {"id": 8.9, "transaction_count": true, '
     '"fee_total_usd": " 2.5 ", "size": "12"}]}', None),
    ("blocks", "LITECOIN", D, 2, T, '{"data": {"id": 1}}', None),
    ("blocks", "bitcoin", D, 3, T, '{"data": [1, 2', None),
    ("blocks", "bitcoin", D, 4, T, None, "HTTP 503"),
    ("blocks", "bitcoin", D, 5, T, '{"data": null}', None),
    ("blocks", "bitcoin", D, 6, T, '{"context": {}}', None),
    ("transactions", "ethereum", D, 7, T, '{"data": [{"block_id": 5, "hash": "0xabc", "time": "2024-05-01 00:00:01", '
     '"input_count": "-2", "output_count": "3.7", "output_total": 15, "output_total_usd": 0.005, "fee_usd": -0.015, '
     '"is_coinbase": true, "size": 3.2}, {"block_id": null, "hash": "dropped"}, {"hash": "dropped too"}, '
     '{"block_id": "junk", "hash": "zero", "is_coinbase": null}, {"block_id": "9", "hash": "s", "is_coinbase": "true"}]}', None),
    ("transactions", "ethereum", D, 7, T, '{"data": [{"block_id": 5, "hash": "0xabc", "time": "2024-05-01 00:00:01", '
     '"input_count": "-2", "output_count": "3.7", "output_total": 15, "output_total_usd": 0.005, "fee_usd": -0.015, '
     '"is_coinbase": true, "size": 3.2}, {"block_id": null, "hash": "dropped"}, {"hash": "dropped too"}, '
     '{"block_id": "junk", "hash": "zero", "is_coinbase": null}, {"block_id": "9", "hash": "s", "is_coinbase": "true"}]}', None),
]


def as_dicts(rows, cols):
    return [dict(zip(cols, r)) for r in rows]


def spark_rows(df):
    return sorted((r.asDict() for r in df.collect()), key=lambda r: (r["batch_seq"], r.get("pos", 0)))


def normalise_values(rows):
    out = []
    for r in rows:
        out.append({k: (Decimal(v) if isinstance(v, Decimal) else v) for k, v in r.items()})
    return sorted(out, key=lambda r: (r["batch_seq"], r.get("pos", 0)))


def test_odd_rows_blocks_and_transactions(spark):
    df = spark.createDataFrame(ODD_ROWS, schemas.CHAIN_RESPONSES)
    cols = schemas.column_names(schemas.CHAIN_RESPONSES)
    landed = as_dicts(ODD_ROWS, cols)
    assert spark_rows(normalize.normalize_blocks(df)) == normalise_values(brute.normalize_blocks(landed))
    assert spark_rows(normalize.normalize_transactions(df)) == normalise_values(brute.normalize_transactions(landed))


def test_odd_rows_specific_values(spark):
    df = spark.createDataFrame(ODD_ROWS, schemas.CHAIN_RESPONSES)
    blocks = spark_rows(normalize.normalize_blocks(df))
    first = blocks[0]
    assert first["output_btc"] == Decimal("1200741074400.00000000")  # exact 21-digit ETH-style amount
    assert first["output_usd"] == Decimal("1.01")  # half away from zero
    assert first["fee_btc"] == Decimal("0.00000004")  # the text "3.7" in base units: 0.000000037 rounds up
    assert first["fee_usd"] == Decimal("-0.13")
    assert first["size_kb"] == Decimal("1.500")
    assert first["difficulty"] == Decimal("12.12345679")
    second = blocks[1]
    assert second["block_id"] == 0 and second["transaction_count"] == 3 and second["time_utc"] is None
    assert second["guessed_miner"] is None and second["output_btc"] == Decimal("1E-8")
    third = blocks[2]
    assert third["block_id"] == 8 and third["transaction_count"] == 1 and third["guessed_miner"] == "Unknown"
    assert third["fee_usd"] == Decimal("2.50") and third["size_bytes"] == 12 and third["difficulty"] is None
    txs = spark_rows(normalize.normalize_transactions(df))
    assert [t["transaction_hash"] for t in txs] == ["0xabc", "zero", "s"]
    assert txs[0]["input_count"] == -2 and txs[0]["output_count"] == 0 and txs[0]["size_bytes"] == 3
    assert txs[0]["output_usd"] == Decimal("0.01") and txs[0]["transaction_fee_usd"] == Decimal("-0.02")
    assert txs[1]["block_height"] == 0 and txs[1]["is_coinbase"] is None
    assert txs[2]["block_height"] == 9 and txs[2]["is_coinbase"] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landing_tables_match_brute_force(spark, data_root, folder):
    path = str(data_root / folder / "chain_responses.parquet")
    landed = pq.read_table(path).to_pylist()
    df = spark.read.schema(schemas.CHAIN_RESPONSES).parquet(path)
    assert spark_rows(normalize.normalize_blocks(df)) == normalise_values(brute.normalize_blocks(landed))
    assert spark_rows(normalize.normalize_transactions(df)) == normalise_values(brute.normalize_transactions(landed))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_market_matches_brute_force(spark, data_root, folder):
    path = str(data_root / folder / "market_responses.parquet")
    landed = pq.read_table(path).to_pylist()
    df = spark.read.schema(schemas.MARKET_RESPONSES).parquet(path)
    assert spark_rows(normalize.normalize_market(df)) == normalise_values(brute.normalize_market(landed))


def test_explode_payload_positions_and_copies(spark):
    df = spark.createDataFrame(ODD_ROWS, schemas.CHAIN_RESPONSES)
    rows = normalize.explode_payload(df).select("batch_seq", "pos").collect()
    assert sorted((r.batch_seq, r.pos) for r in rows) == [
        (1, 0), (1, 5), (1, 6), (7, 0), (7, 1), (7, 2), (7, 3), (7, 4)
    ]


def test_numbers_too_large_are_never_stored_as_zero(spark, tiny):
    """Made-up records with readable numbers that no column can hold; only the last one is fit to store."""
    import datetime as dt
    import json
    from decimal import Decimal

    from chainmart import schemas
    from chainmart.operators import gate
    from chainmart.operators.normalize import normalize_blocks

    good = {"id": 1, "hash": "h", "time": "2024-01-01 00:00:00", "transaction_count": 1, "output_total": 5, "fee_total": "7", "size": 1024}
    odd = [{"output_total_usd": 10**40}, {"fee_total_usd": "-1e60"}, {"output_total": 10**50}, {"id": 10**25}, {"transaction_count": "99999999999"},
           {"size": 10**30}, {"size": 10**37}, {"output_total_usd": "1e-99"}]
    body = json.dumps({"data": [good | o for o in odd]})
    day = dt.date(2024, 1, 1)
    landed = spark.createDataFrame([("blocks", "bitcoin", day, 1, dt.datetime(2024, 1, 2), body, None)], schemas.CHAIN_RESPONSES)
    registry = spark.read.schema(schemas.COIN_REGISTRY).parquet(f"{tiny}/coin_registry.parquet")
    rows = gate.flag_fitting_blocks(normalize_blocks(landed), registry).orderBy("pos").collect()
    assert [r.fits for r in rows] == [False] * 7 + [True]
    assert rows[0].output_usd > 10**25 and rows[1].fee_usd < -(10**25) and rows[3].block_id is None and rows[7].output_usd == 0
    assert rows[5].size_kb == (Decimal(10**30) / 1024).quantize(Decimal("0.001"))
