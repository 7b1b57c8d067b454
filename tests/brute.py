"""Plain-Python versions of the loaders' rules, written straight from their definitions.

They run row by row over pandas/pyarrow data, slowly and independently of Spark, so the
Spark jobs can be compared against them on small inputs.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import decimal
from decimal import ROUND_HALF_UP, Decimal

# Exact arithmetic for 38-digit decimals.
decimal.getcontext().prec = 80

COIN_MAP = {"bitcoin": "BTC", "ethereum": "ETH", "dogecoin": "DOGE"}
NUMBER_RE = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
INT_RE = re.compile(r"[+-]?\d+")
TIME_RE = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")
ABSENT = object()


def parse(text):
    try:
        return json.loads(text, parse_float=Decimal, parse_int=int)
    except (TypeError, ValueError):
        return ABSENT


def symbol(coin: str) -> str:
    return COIN_MAP.get(coin.lower(), coin.upper())


def int_rule(v) -> int:
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, Decimal):
        return int(v)  # truncates toward zero
    if isinstance(v, str) and INT_RE.fullmatch(v.strip()):
        return int(v.strip())
    return 0


def number_rule(v):
    """Exact value, or None where the rule falls back to its default."""
    if isinstance(v, bool):
        return Decimal(int(v))
    if isinstance(v, (int, Decimal)):
        return Decimal(v)
    if isinstance(v, str) and NUMBER_RE.fullmatch(v.strip()):
        return Decimal(v.strip())
    return None


def q(x: Decimal | None, places: int) -> Decimal | None:
    if x is None:
        return None
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def number(v, places: int, divide_by: int = 1) -> Decimal:
    x = number_rule(v)
    return q((x if x is not None else Decimal(0)) / Decimal(divide_by), places)


def chain_time(v):
    if isinstance(v, str) and TIME_RE.fullmatch(v):
        try:
            return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    return None


def text(v):
    if v is None or v is ABSENT:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def landed_records(responses: list[dict]):
    """(landing row, pos, record) per object in each response's data array; copies once."""
    seen = set()
    for r in responses:
        if r["batch_seq"] in seen:
            continue
        seen.add(r["batch_seq"])
        doc = parse(r["body"]) if r["body"] is not None else ABSENT
        if not isinstance(doc, dict) or not isinstance(doc.get("data", ABSENT), list):
            continue
        for pos, el in enumerate(doc["data"]):
            if isinstance(el, dict):
                yield r, pos, el


def normalize_blocks(responses: list[dict]) -> list[dict]:
    out = []
    for r, pos, rec in landed_records([x for x in responses if x["endpoint"] == "blocks"]):
        size = rec.get("size", ABSENT)
        diff = rec.get("difficulty", ABSENT)
        diff_num = number_rule(diff) if diff is not ABSENT else None
        out.append({
            "batch_seq": r["batch_seq"], "pos": pos, "request_date": r["request_date"],
            "block_id": int_rule(rec.get("id")), "coin_symbol": symbol(r["coin"]),
            "hash": text(rec.get("hash")), "time_utc": chain_time(rec.get("time")),
            "guessed_miner": "Unknown" if "guessed_miner" not in rec else text(rec["guessed_miner"]),
            "transaction_count": int_rule(rec.get("transaction_count")),
            "output_btc": number(rec.get("output_total"), 8, 10**8),
            "output_usd": number(rec.get("output_total_usd"), 2),
            "fee_btc": number(rec.get("fee_total"), 8, 10**8),
            "fee_usd": number(rec.get("fee_total_usd"), 2),
            "size_kb": number(size if size is not ABSENT else None, 3, 1024),
            "size_bytes": None if size is ABSENT else int_rule(size),
            "difficulty": q(diff_num, 8),
        })
    return out


def normalize_transactions(responses: list[dict]) -> list[dict]:
    out = []
    for r, pos, rec in landed_records([x for x in responses if x["endpoint"] == "transactions"]):
        if rec.get("block_id") is None:
            continue
        size = rec.get("size", ABSENT)
        cb = rec.get("is_coinbase", ABSENT)
        out.append({
            "batch_seq": r["batch_seq"], "pos": pos, "request_date": r["request_date"],
            "coin_symbol": symbol(r["coin"]), "transaction_hash": text(rec.get("hash")),
            "block_height": int_rule(rec.get("block_id")),
            "input_count": int_rule(rec.get("input_count")), "output_count": int_rule(rec.get("output_count")),
            "time_utc": chain_time(rec.get("time")),
            "output_btc": number(rec.get("output_total"), 8, 10**8),
            "output_usd": number(rec.get("output_total_usd"), 2),
            "transaction_fee_usd": number(rec.get("fee_usd"), 2),
            "is_coinbase": False if cb is ABSENT else (cb if isinstance(cb, bool) else None),
            "size_bytes": None if size is ABSENT else int_rule(size),
        })
    return out


def normalize_market(responses: list[dict]) -> list[dict]:
    out = []
    for r in responses:
        sym = COIN_MAP.get(r["coin_id"].lower())
        doc = parse(r["body"]) if r["body"] is not None else ABSENT
        if sym is None or not isinstance(doc, dict):
            continue
        md = doc.get("market_data")
        if not isinstance(md, dict):
            continue
        vals = []
        for k in ("current_price", "total_volume", "market_cap"):
            obj = md.get(k)
            v = obj.get("usd") if isinstance(obj, dict) else None
            if isinstance(v, bool) or not isinstance(v, (int, Decimal)):
                vals = None
                break
            vals.append(q(Decimal(v), 18))
        if vals is None:
            continue
        out.append({"batch_seq": r["batch_seq"], "coin_symbol": sym, "price_date": r["request_date"],
                    "price_usd": vals[0], "volume_usd": vals[1], "market_cap_usd": vals[2]})
    return out


def block_fits(b: dict, registry: set[str]) -> bool:
    required = ("block_id", "coin_symbol", "hash", "time_utc", "transaction_count", "output_btc",
                "output_usd", "fee_btc", "fee_usd", "size_kb")
    if any(b[c] is None for c in required):
        return False
    return (abs(b["output_btc"]) < 10**12 and abs(b["fee_btc"]) < 10**12 and abs(b["output_usd"]) < 10**18
            and abs(b["fee_usd"]) < 10**18 and abs(b["size_kb"]) < 10**7 and len(b["hash"]) <= 300
            and b["coin_symbol"] in registry)


def tx_fits(t: dict, registry: set[str]) -> bool:
    required = ("coin_symbol", "transaction_hash", "block_height", "input_count", "output_count", "time_utc",
                "output_btc", "output_usd", "transaction_fee_usd", "is_coinbase")
    if any(t[c] is None for c in required):
        return False
    return (abs(t["output_btc"]) < 10**12 and abs(t["output_usd"]) < 10**18
            and abs(t["transaction_fee_usd"]) < 10**18 and len(t["transaction_hash"]) <= 66
            and t["coin_symbol"] in registry)


BLOCK_COLS = ("block_id", "coin_symbol", "hash", "time_utc", "guessed_miner", "transaction_count", "output_btc",
              "output_usd", "fee_btc", "fee_usd", "size_kb", "size_bytes", "difficulty")


def upsert(target: list[dict], batch: list[dict], key, order, cols) -> list[dict]:
    """Last batch row per key (by ``order``) replaces every target row with that key."""
    winners = {}
    for row in sorted(batch, key=order):
        winners[key(row)] = {c: row[c] for c in cols}
    kept = [t for t in target if key(t) not in winners]
    return kept + list(winners.values())


def chain_block_load(stored: list[dict], blocks: list[dict], registry: set[str]):
    """Block units gated and upserted as the daily load does; returns (table, unit decisions)."""
    fitting = [b for b in blocks if block_fits(b, registry)]
    holders: dict[str, set] = {}
    for row in fitting + stored:
        if row["hash"] is not None:
            holders.setdefault(row["hash"], set()).add((row["block_id"], row["coin_symbol"]))
    units: dict = {}
    for b in blocks:
        bad = not block_fits(b, registry) or len(holders.get(b["hash"], ())) > 1
        u = units.setdefault((b["coin_symbol"], b["request_date"]), [0, 0])
        u[0] += 1
        u[1] += int(bad)
    accepted = [b for b in blocks if units[(b["coin_symbol"], b["request_date"])][1] == 0]
    table = upsert(stored, accepted, lambda r: (r["block_id"], r["coin_symbol"]),
                   lambda r: (r["batch_seq"], r["pos"]), BLOCK_COLS)
    return table, units


def daily_block_load(stored: list[dict], blocks: list[dict], registry: set[str]) -> list[dict]:
    """The block table after a daily load: a unit goes if a row does not fit, or if one of its winning
    rows shares its hash with another key of the merged table; repeated until none goes."""
    def unit(row):
        return row["coin_symbol"], row["request_date"]

    def key(row):
        return row["block_id"], row["coin_symbol"]

    refused = {unit(b) for b in blocks if not block_fits(b, registry)}
    while True:
        winners = {}
        for row in sorted((b for b in blocks if unit(b) not in refused), key=lambda r: (r["batch_seq"], r["pos"])):
            winners[key(row)] = row
        merged = [r for r in stored if key(r) not in winners] + list(winners.values())
        holders: dict[str, set] = {}
        for row in merged:
            holders.setdefault(row["hash"], set()).add(key(row))
        more = {unit(w) for w in winners.values() if w["hash"] is not None and len(holders[w["hash"]]) > 1}
        if not more:
            return [{c: r[c] for c in BLOCK_COLS} for r in merged]
        refused |= more


def load_audit(responses: list[dict]) -> dict:
    """Per (endpoint, coin_symbol, request_date): responses, failed, records, skipped, dropped, zero ids."""
    out: dict = {}
    seen = set()
    for r in responses:
        if r["batch_seq"] in seen:
            continue
        seen.add(r["batch_seq"])
        unit = (r["endpoint"], symbol(r["coin"]), r["request_date"])
        u = out.setdefault(unit, [0, 0, 0, 0, 0, 0])
        u[0] += 1
        doc = parse(r["body"]) if r["body"] is not None else ABSENT
        data = doc.get("data", ABSENT) if isinstance(doc, dict) else ABSENT
        if r["error"] is not None or not isinstance(data, list):
            u[1] += 1
        if not isinstance(data, list):
            continue
        for el in data:
            if not isinstance(el, dict):
                u[3] += 1
                continue
            u[2] += 1
            if r["endpoint"] == "transactions":
                if el.get("block_id") is None:
                    u[4] += 1
                elif int_rule(el.get("block_id")) == 0:
                    u[5] += 1
            elif int_rule(el.get("id")) == 0:
                u[5] += 1
    return {k: tuple(v) for k, v in out.items()}


def type_bound_violations(responses: list[dict]) -> set:
    out = set()
    raw_time = {}
    for r, pos, rec in landed_records(responses):
        raw_time[(r["batch_seq"], pos)] = rec.get("time")
    for b in normalize_blocks(responses):
        k = (b["batch_seq"], b["pos"])
        for c in ("output_btc", "fee_btc"):
            if abs(b[c]) >= 10**12:
                out.add(("blocks", *k, c))
        for c in ("output_usd", "fee_usd"):
            if abs(b[c]) >= 10**18:
                out.add(("blocks", *k, c))
        if abs(b["size_kb"]) >= 10**7:
            out.add(("blocks", *k, "size_kb"))
        if b["hash"] is not None and len(b["hash"]) > 300:
            out.add(("blocks", *k, "hash"))
        if b["time_utc"] is None and raw_time.get(k) is not None:
            out.add(("blocks", *k, "time_utc"))
    for t in normalize_transactions(responses):
        k = (t["batch_seq"], t["pos"])
        if abs(t["output_btc"]) >= 10**12:
            out.add(("transactions", *k, "output_btc"))
        for c in ("output_usd", "transaction_fee_usd"):
            if abs(t[c]) >= 10**18:
                out.add(("transactions", *k, c))
        if t["transaction_hash"] is not None and len(t["transaction_hash"]) > 66:
            out.add(("transactions", *k, "transaction_hash"))
        if t["time_utc"] is None and raw_time.get(k) is not None:
            out.add(("transactions", *k, "time_utc"))
    return out


TX_COLS = ("coin_symbol", "transaction_hash", "block_height", "input_count", "output_count", "time_utc",
           "output_btc", "output_usd", "transaction_fee_usd", "is_coinbase", "size_bytes")


def unit_gate_upsert(stored_tx: list[dict], rows: list[dict], unit, order, known_blocks: set, registry: set) -> list[dict]:
    """Refuse whole units with a bad row, then upsert the rest on (coin, hash); last by ``order`` wins."""
    bad_units = {unit(t) for t in rows
                 if not tx_fits(t, registry) or (t["block_height"], t["coin_symbol"]) not in known_blocks}
    accepted = [t for t in rows if unit(t) not in bad_units]
    return upsert(stored_tx, accepted, lambda r: (r["coin_symbol"], r["transaction_hash"]), order, TX_COLS)


def chain_daily_load(stored_blocks: list[dict], stored_tx: list[dict], responses: list[dict], registry: set):
    blocks_table = daily_block_load(stored_blocks, normalize_blocks(responses), registry)
    known = {(b["block_id"], b["coin_symbol"]) for b in blocks_table}
    return unit_gate_upsert(stored_tx, normalize_transactions(responses), lambda t: (t["coin_symbol"], t["request_date"]),
                            lambda t: (t["batch_seq"], t["pos"]), known, registry)


def market_daily_load(stored: list[dict], responses: list[dict], registry: set) -> list[dict]:
    rows = normalize_market(responses)
    bad_days = {r["price_date"] for r in rows if r["coin_symbol"] not in registry}
    accepted = [r for r in rows if r["price_date"] not in bad_days]
    cols = ("coin_symbol", "price_date", "price_usd", "volume_usd", "market_cap_usd")
    return upsert(stored, accepted, lambda r: (r["coin_symbol"], r["price_date"]), lambda r: r["batch_seq"], cols)


def stream_loads(stored_blocks: list[dict], stored_tx: list[dict], batches: list[list[dict]], registry: set):
    """Both tables after loading ``batches`` one by one: refused units wait and are judged again each time,
    and a row gives way to a later arrival that is stored already."""
    def unit(row):
        return row["coin_symbol"], row["request_date"]

    def arrival(row):
        return row["batch_seq"], row["pos"]

    def merge(table, rows, key):
        """Rows by key after the last arrivals of ``rows``; also those that took effect."""
        winners = {}
        for row in sorted(rows, key=arrival):
            held = [arrival(r) for r in table.get(key(row), []) if "batch_seq" in r]
            if not held or arrival(row) >= max(held):
                winners[key(row)] = row
        return {**table, **{k: [w] for k, w in winners.items()}}, winners

    def by_key(rows, key):
        table = {}
        for row in rows:
            table.setdefault(key(row), []).append(row)
        return table

    def block_key(r):
        return r["block_id"], r["coin_symbol"]

    def tx_key(r):
        return r["coin_symbol"], r["transaction_hash"]

    blocks, transactions, waiting = by_key(stored_blocks, block_key), by_key(stored_tx, tx_key), ([], [])
    for batch in batches:
        rows = normalize_blocks(batch) + waiting[0]
        refused = {unit(b) for b in rows if not block_fits(b, registry)}
        while True:
            merged, winners = merge(blocks, [b for b in rows if unit(b) not in refused], block_key)
            holders = {}
            for k, held in merged.items():
                for r in held:
                    holders.setdefault(r["hash"], set()).add(k)
            more = {unit(w) for w in winners.values() if len(holders[w["hash"]]) > 1}
            if not more:
                break
            refused |= more
        blocks, left = merged, [b for b in rows if unit(b) in refused]
        rows = normalize_transactions(batch) + waiting[1]
        refused = {unit(t) for t in rows if not tx_fits(t, registry) or (t["block_height"], t["coin_symbol"]) not in blocks}
        transactions, _ = merge(transactions, [t for t in rows if unit(t) not in refused], tx_key)
        waiting = left, [t for t in rows if unit(t) in refused]
    return [r for held in blocks.values() for r in held], [r for held in transactions.values() for r in held]
