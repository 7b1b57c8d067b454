"""Loads into the raw tables: gate each unit, then upsert what was accepted.

The order mirrors the daily job: block units are gated and upserted first, then transaction
units are gated against the blocks stored after that, then upserted. Refused units write
nothing to the raw tables. Their rows wait in a table of their own, with the reason, and every later
load judges them again together with its own rows: a block may land after its transactions.

Stored rows remember when they arrived or which file line they came from, so a row that waited
never replaces one that arrived after it. A rewrite never touches the files it reads: each write is a
new version of the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainmart import schemas
from chainmart.operators import gate, merge, normalize
from chainmart.sinks.warehouse import TableLayout, Warehouse
from chainmart.sources.seeds import bounded, release_bounded

ARRIVAL = ("batch_seq", "pos")
FILE_ARRIVAL = ("file_date", "source_file", "line_number")
_ARRIVED = T.StructType().add("batch_seq", "long").add("pos", "integer")
_ORIGIN = T.StructType(_ARRIVED.fields).add("source_file", "string").add("line_number", "long")

BLOCKS = TableLayout("chain_blocks", schemas.CHAIN_BLOCKS, "block_date", "time_utc", _ARRIVED)
TRANSACTIONS = TableLayout("chain_transactions", schemas.CHAIN_TRANSACTIONS, "tx_date", "time_utc", _ORIGIN)
MARKET = TableLayout("market_prices", schemas.MARKET_PRICES)

BLOCK_KEY = ("block_id", "coin_symbol")
TX_KEY = ("coin_symbol", "transaction_hash")
MARKET_KEY = ("coin_symbol", "price_date")
# Rows of refused units, waiting for another load.
REFUSED_BLOCKS, REFUSED_TRANSACTIONS, REFUSED_DUMP_ROWS = "refused_blocks", "refused_transactions", "refused_dump_rows"
CHAIN_TABLES = (BLOCKS.name, TRANSACTIONS.name, REFUSED_BLOCKS, REFUSED_TRANSACTIONS)
# Lists of files are broadcast up to this size.
FILES_BROADCAST_ROWS = 1_000_000


def merge_into(wh: Warehouse, layout: TableLayout, winners: DataFrame, keys: Sequence[str], id_col: str | None = None) -> None:
    """Upsert one winner row per key into a table, rewriting only touched partitions.

    With ``id_col``, replaced keys keep their smallest stored id, and new keys get the next ones in the order
    of the winners' ``first_arrival``. A winner that arrived before the row stored for its key is left out. An empty
    batch writes nothing. A table that is not stored yet is written whole, once. The stored keys are
    scanned once, the touched days a second time to be written. Rows of other days never meet the batch again.
    """
    keys, day = list(keys), layout.day_column
    winners = wh.checkpoint(winners)
    if winners.isEmpty():
        return
    target = wh.read_with_day(layout)
    arrival = [c for c in ARRIVAL if c in layout.origin.names and c in winners.columns]
    kept_columns = [*keys, *([id_col] if id_col else []), *([day] if day else []), *arrival]
    hit = wh.checkpoint(target.select(*kept_columns).join(winners.select(*keys), keys, "left_semi"))
    if id_col or arrival:
        known = [F.min(id_col).alias("_id")] if id_col else []
        known += [F.max(F.struct(*arrival)).alias("_stored")] if arrival else []
        winners = winners.join(hit.groupBy(*keys).agg(*known), keys, "left")
    if arrival:
        late = F.col("_stored.batch_seq").isNotNull() & (F.struct(*arrival) < F.col("_stored"))
        winners = winners.where(~F.coalesce(late, F.lit(False))).drop("_stored")
    if id_col:
        winners = wh.checkpoint(winners)
        new = merge.numbered(winners.where(F.col("_id").isNull()), "first_arrival", wh.checkpoint)
        new = new.withColumn("_id", merge.max_id(target, id_col).scalar() + F.col("number")).drop("number")
        winners = winners.where(F.col("_id").isNotNull()).unionByName(new).withColumn(id_col, F.col("_id")).drop("_id")
    if id_col or arrival:
        winners = wh.checkpoint(winners)
    batch_keys = winners.select(*keys)
    rows = wh.conform(layout, winners)
    stored = wh.is_stored(layout)
    if day is None or not (stored or wh.is_adopted(layout)):
        wh.overwrite(layout, target.join(batch_keys, keys, "left_anti").select(*rows.columns).unionByName(rows))
        return
    # The touched days are partition names (at most one per calendar day), so the list is
    # small whatever the row count; as a literal filter it prunes partitions at planning.
    touched = sorted(
        r[0] for r in rows.select(F.to_date(layout.day_source).alias(day)).unionByName(hit.select(day)).distinct().collect()
        if r[0] is not None
    )
    if stored and rows.isEmpty():
        return
    # Adopted rows without a day may be replaced too.
    on_touched_day = F.coalesce(F.col(day).isin(touched), F.lit(not stored))
    merged = target.where(on_touched_day).join(batch_keys, keys, "left_anti").select(*rows.columns).unionByName(rows)
    if stored:
        wh.replace_partitions(layout, merged, touched)
    else:
        wh.store_adopted(layout, target.where(~on_touched_day), merged)


@dataclass
class ChainLoadResult:
    block_units: DataFrame
    transaction_units: DataFrame


def with_waiting(wh: Warehouse, name: str, rows: DataFrame, responses: DataFrame) -> DataFrame:
    """The typed ``rows`` of ``responses`` and those that earlier loads refused, each arrival once."""
    if wh.state(name):
        waiting = wh.read_named(name, None).select(*rows.columns)
        rows = rows.unionByName(waiting.join(responses.select("batch_seq"), "batch_seq", "left_anti").select(*rows.columns))
    return wh.checkpoint(rows)


def keep_refused(wh: Warehouse, name: str, refused: DataFrame, other: DataFrame | None = None) -> None:
    """Replace the table of refused rows; each has a reason, its own or that another row of its unit has one."""
    rows = refused.withColumn("reason", F.coalesce("reason", F.lit("unit refused for another row")))
    rows = rows if other is None else rows.unionByName(other)
    wh.overwrite(TableLayout(name, rows.schema), rows)


def chain_load(wh: Warehouse, responses: DataFrame, coin_registry: DataFrame) -> ChainLoadResult:
    """Load landed chain responses into the stored block and transaction tables, unit by unit."""
    # Typed landed rows are staged once; later filters then read plain columns instead of
    # re-deriving every lenient rule inside their own predicates.
    blocks = with_waiting(wh, REFUSED_BLOCKS, normalize.normalize_blocks(responses), responses)
    flagged_blocks = gate.flag_fitting_blocks(blocks, coin_registry)
    flagged_blocks = gate.settle_hash_conflicts(flagged_blocks, wh.read_with_day(BLOCKS), BLOCK_KEY, ARRIVAL, wh.checkpoint)
    block_units = wh.checkpoint(gate.unit_decisions(flagged_blocks, "blocks"))
    accepted_blocks = gate.accepted_rows(flagged_blocks, block_units)
    merge_into(wh, BLOCKS, merge.latest_per_key(accepted_blocks, BLOCK_KEY, ARRIVAL), BLOCK_KEY)
    keep_refused(wh, REFUSED_BLOCKS, gate.refused_rows(flagged_blocks, block_units).select(*blocks.columns, "reason"))

    transactions = with_waiting(wh, REFUSED_TRANSACTIONS, normalize.normalize_transactions(responses), responses)
    flagged_tx = gate.flag_transactions(transactions, wh.read(BLOCKS), coin_registry, materialize=wh.checkpoint)
    tx_units = wh.checkpoint(gate.unit_decisions(flagged_tx, "transactions"))
    accepted_tx = gate.accepted_rows(flagged_tx, tx_units)
    merge_into(wh, TRANSACTIONS, merge.last_arrivals(accepted_tx, TX_KEY, ARRIVAL), TX_KEY, id_col="id")
    keep_refused(wh, REFUSED_TRANSACTIONS, gate.refused_rows(flagged_tx, tx_units).select(*transactions.columns, "reason"))
    release_bounded()
    return ChainLoadResult(block_units, tx_units)


def market_load(wh: Warehouse, responses: DataFrame, coin_registry: DataFrame) -> DataFrame:
    """Load landed market responses into the stored market table, one unit per request day.

    Returns per-day counts of landed responses, loaded rows and skipped responses.
    """
    from chainmart.operators.audit import market_load_counts

    rows = normalize.normalize_market(responses)
    flagged = gate.with_registry_flag(rows, coin_registry)
    days = flagged.groupBy("price_date").agg(F.count_if(~F.col("_known_coin")).alias("_bad"))
    # One row per request day: bounded by the calendar, never by data volume.
    ok_days = F.broadcast(days.where(F.col("_bad") == 0).select("price_date"))
    accepted = flagged.join(ok_days, "price_date", "left_semi").drop("_known_coin")
    winners = merge.latest_per_key(accepted, MARKET_KEY, [F.col("batch_seq")]).select(*MARKET.columns)
    merge_into(wh, MARKET, winners, MARKET_KEY)
    release_bounded()
    return market_load_counts(responses, rows)


def dump_load(wh: Warehouse, dump_rows: DataFrame, coin_registry: DataFrame) -> DataFrame:
    """Load dump files into the stored transaction table, one unit per file.

    Returns per-file decisions (rows, bad_rows, accepted).
    """
    from chainmart.operators import dumps

    unique_rows = dump_rows.dropDuplicates(["source_file", "line_number"])
    rows = wh.checkpoint(
        dumps.normalize_dump_transactions(unique_rows).withColumn("file_date", dumps.file_day(F.col("source_file")))
    )
    flagged = wh.checkpoint(gate.flag_transactions(rows, wh.read(BLOCKS), coin_registry, materialize=wh.checkpoint))
    files = wh.checkpoint(
        flagged.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("bad").alias("bad_rows"))
        .withColumn("accepted", F.col("bad_rows") == 0)
    )
    accepted = flagged.join(bounded(files.where("accepted").select("source_file"), FILES_BROADCAST_ROWS), "source_file", "left_semi")
    refused = flagged.join(files.where(~F.col("accepted")).select("source_file"), "source_file", "left_semi").select(*rows.columns, "reason")
    merge_into(wh, TRANSACTIONS, merge.last_arrivals(accepted, TX_KEY, FILE_ARRIVAL), TX_KEY, id_col="id")
    earlier = None
    if wh.state(REFUSED_DUMP_ROWS):
        earlier = wh.read_named(REFUSED_DUMP_ROWS, None).select(*refused.columns).join(files.select("source_file"), "source_file", "left_anti")
    keep_refused(wh, REFUSED_DUMP_ROWS, refused, earlier)
    release_bounded()
    return files
