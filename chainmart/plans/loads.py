"""Runnable load jobs: keyed upserts and the daily chain, market and dump loads.

Each job writes into a fresh warehouse folder under the shared checkpoint root. It reads the current
raw tables in place from ``source_dir``, writes the merged tables once, and returns the resulting table
as read back from storage.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainmart.operators import audit, gate, merge, normalize, repair
from chainmart.operators.loads import (
    ARRIVAL,
    BLOCK_KEY,
    BLOCKS,
    MARKET,
    MARKET_KEY,
    REFUSED_BLOCKS,
    REFUSED_TRANSACTIONS,
    TRANSACTIONS,
    TX_KEY,
    chain_load,
    dump_load,
    keep_refused,
    market_load,
    merge_into,
)
from chainmart.operators.quality import block_fit_failures, transaction_fit_failures
from chainmart.plans.context import Sources
from chainmart.runtime import new_run_folder
from chainmart.sinks.warehouse import TableLayout, Warehouse
from chainmart.sources.dumps import read_dump_folder
from chainmart.sources.seeds import release_bounded

# The transaction table with the ids that its rows had before a repair.
REPAIRED_TRANSACTIONS = replace(TRANSACTIONS, origin=T.StructType(TRANSACTIONS.origin.fields).add("old_id", "long"))


def open_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, new_run_folder(spark, purpose))


def stage_raw_tables(wh: Warehouse, src: Sources, *layouts: TableLayout) -> None:
    """Begin the warehouse's tables from the current raw tables, read in place."""
    for layout in layouts:
        wh.adopt(layout, src.table(layout.name))


def fitting_blocks(blocks: DataFrame, coin_registry: DataFrame) -> DataFrame:
    """Normalised block rows that fit the raw block table and name a registered coin."""
    return gate.with_registry_flag(blocks, coin_registry).where(~block_fit_failures() & F.col("_known_coin")).drop("_known_coin")


def fitting_transactions(transactions: DataFrame, coin_registry: DataFrame) -> DataFrame:
    """Normalised transaction rows that fit the raw transaction table and name a registered coin."""
    return (
        gate.with_registry_flag(transactions, coin_registry)
        .where(~transaction_fit_failures() & F.col("_known_coin"))
        .drop("_known_coin")
    )


def upsert_blocks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert every fitting landed block record into the block table; last arrival wins."""
    src = Sources(spark, source_dir)
    wh = open_warehouse(spark, "upsert-blocks")
    stage_raw_tables(wh, src, BLOCKS)
    batch = fitting_blocks(wh.checkpoint(normalize.normalize_blocks(src.chain_responses)), src.coin_registry)
    merge_into(wh, BLOCKS, merge.latest_per_key(batch, BLOCK_KEY, ARRIVAL), BLOCK_KEY)
    wh.drop_staging()
    return wh.read(BLOCKS)


def upsert_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert every fitting landed transaction record; existing keys keep their smallest id."""
    src = Sources(spark, source_dir)
    wh = open_warehouse(spark, "upsert-transactions")
    stage_raw_tables(wh, src, TRANSACTIONS)
    staged = wh.checkpoint(normalize.normalize_transactions(src.chain_responses))
    batch = wh.checkpoint(fitting_transactions(staged, src.coin_registry))
    merge_into(wh, TRANSACTIONS, merge.last_arrivals(batch, TX_KEY, ARRIVAL), TX_KEY, id_col="id")
    wh.drop_staging()
    return wh.read(TRANSACTIONS)


def upsert_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert landed market rows of registered coins; the highest batch_seq wins per day."""
    src = Sources(spark, source_dir)
    wh = open_warehouse(spark, "upsert-market")
    stage_raw_tables(wh, src, MARKET)
    batch = gate.with_registry_flag(normalize.normalize_market(src.market_responses), src.coin_registry).where(
        "_known_coin"
    )
    winners = merge.latest_per_key(batch, MARKET_KEY, [F.col("batch_seq")]).select(*MARKET.columns)
    merge_into(wh, MARKET, winners, MARKET_KEY)
    wh.drop_staging()
    return wh.read(MARKET)


def insert_new_blocks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored blocks plus the first arrival of every fitting landed block key not yet stored."""
    src = Sources(spark, source_dir)
    wh = open_warehouse(spark, "insert-new-blocks")
    batch = fitting_blocks(wh.checkpoint(normalize.normalize_blocks(src.chain_responses)), src.coin_registry)
    return merge.insert_if_absent(src.chain_blocks, batch.select(*BLOCKS.columns, "batch_seq", "pos"), BLOCK_KEY, ARRIVAL)


def assign_serial_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids for landed transaction keys that no stored transaction holds."""
    src = Sources(spark, source_dir)
    wh = open_warehouse(spark, "serial-ids")
    arrivals = normalize.normalize_transactions(src.chain_responses)
    return merge.assign_serial_ids(src.chain_transactions, arrivals, TX_KEY, ARRIVAL, wh.checkpoint)


def chain_daily_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all landed chain responses unit by unit; returns the resulting transaction table."""
    src = Sources(spark, source_dir)
    wh = open_warehouse(spark, "chain-load")
    stage_raw_tables(wh, src, BLOCKS, TRANSACTIONS)
    result = chain_load(wh, src.chain_responses, src.coin_registry)
    record_chain_audit(wh, src.chain_responses, result)
    wh.drop_staging()
    return wh.read(TRANSACTIONS)


def record_chain_audit(wh: Warehouse, responses: DataFrame, result) -> None:
    """Write per-unit landing counts and gate decisions of the latest load next to the loaded tables."""
    units = result.block_units.unionByName(result.transaction_units)
    for name, rows in (("load_audit", audit.load_audit(responses)), ("load_units", units)):
        wh.overwrite(TableLayout(name, rows.schema), rows)


def rebuild_raw_from_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the raw tables from empty by replaying every landed chain response."""
    src = Sources(spark, source_dir)
    wh = open_warehouse(spark, "rebuild-raw")
    result = chain_load(wh, src.chain_responses, src.coin_registry)
    record_chain_audit(wh, src.chain_responses, result)
    wh.drop_staging()
    return wh.read(BLOCKS)


def market_daily_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all landed market responses, one unit per request day; returns the market table."""
    src = Sources(spark, source_dir)
    wh = open_warehouse(spark, "market-load")
    stage_raw_tables(wh, src, MARKET)
    counts = market_load(wh, src.market_responses, src.coin_registry)
    wh.overwrite(TableLayout("market_load_counts", counts.schema), counts)
    wh.drop_staging()
    return wh.read(MARKET)


def dump_file_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load transaction dump rows, one unit per file; returns the transaction table."""
    src = Sources(spark, source_dir)
    wh = open_warehouse(spark, "dump-load")
    stage_raw_tables(wh, src, BLOCKS, TRANSACTIONS)
    files = dump_load(wh, src.tx_dump_rows, src.coin_registry)
    wh.overwrite(TableLayout("dump_files", files.schema), files)
    wh.drop_staging()
    return wh.read(TRANSACTIONS)


def load_dump_folder(spark: SparkSession, source_dir: str, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """Load all dump files in ``folder``, at any depth, into the transaction table of ``source_dir``.

    Returns the table with ``source_file`` and ``line_number``, the line whose values a row holds; they are null
    for rows that no file wrote. Given a warehouse, the load goes on from its tables.
    """
    src = Sources(spark, source_dir)
    wh = wh or open_warehouse(spark, "dump-folder")
    stage_raw_tables(wh, src, BLOCKS, TRANSACTIONS)
    files = dump_load(wh, read_dump_folder(spark, folder, wh.checkpoint), src.coin_registry)
    wh.overwrite(TableLayout("dump_files", files.schema), files)
    wh.drop_staging()
    return wh.read_with_day(TRANSACTIONS).select(*TRANSACTIONS.columns, "source_file", "line_number")


def constraint_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accept or refuse each landed chain unit; refused units' rows go to a quarantine."""
    src = Sources(spark, source_dir)
    wh = open_warehouse(spark, "constraint-gate")
    blocks = wh.checkpoint(normalize.normalize_blocks(src.chain_responses))
    flagged_blocks = wh.checkpoint(gate.flag_blocks(blocks, src.chain_blocks, src.coin_registry))
    block_units = wh.checkpoint(gate.unit_decisions(flagged_blocks, "blocks"))
    accepted_keys = gate.accepted_rows(flagged_blocks, block_units).select(*BLOCK_KEY)
    known = src.chain_blocks.select(*BLOCK_KEY).unionByName(accepted_keys)
    flagged_tx = wh.checkpoint(
        gate.flag_transactions(wh.checkpoint(normalize.normalize_transactions(src.chain_responses)), known, src.coin_registry,
                               materialize=wh.checkpoint)
    )
    tx_units = gate.unit_decisions(flagged_tx, "transactions")
    keep_refused(wh, REFUSED_BLOCKS, gate.refused_rows(flagged_blocks, block_units))
    keep_refused(wh, REFUSED_TRANSACTIONS, gate.refused_rows(flagged_tx, tx_units))
    return block_units.unionByName(tx_units)


def repair_raw_tables(spark: SparkSession, source_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Bring the three raw tables into the state that their constraints demand; returns the kept transactions.

    Rows that break a constraint go to ``set_aside_<table>`` with the reason. Transactions get dense ids in the
    order of their old ones. Given the warehouse of an earlier repair, its tables are repaired again,
    which changes nothing.
    """
    src = Sources(spark, source_dir)
    wh = wh or open_warehouse(spark, "repair")
    stage_raw_tables(wh, src, BLOCKS, TRANSACTIONS, MARKET)

    def store(layout: TableLayout, judged: DataFrame) -> DataFrame:
        judged = wh.checkpoint(judged)
        aside = judged.where(F.col("reason").isNotNull())
        wh.overwrite(TableLayout(f"set_aside_{layout.name}", aside.schema), aside)
        kept = judged.where(F.col("reason").isNull()).drop("reason")
        wh.overwrite(layout, repair.renumbered(kept, wh.checkpoint) if layout is REPAIRED_TRANSACTIONS else kept)
        return wh.read(layout)

    blocks = store(BLOCKS, repair.judged_blocks(wh.read(BLOCKS), src.coin_registry, BLOCK_KEY, wh.checkpoint))
    store(REPAIRED_TRANSACTIONS, repair.judged_transactions(wh.read(TRANSACTIONS), blocks, src.coin_registry, TX_KEY, wh.checkpoint))
    store(MARKET, repair.judged_market(wh.read(MARKET), src.coin_registry, MARKET_KEY, wh.checkpoint))
    release_bounded()
    wh.drop_staging()
    return wh.read_with_day(REPAIRED_TRANSACTIONS).select("id", "old_id", *TRANSACTIONS.columns[1:])
