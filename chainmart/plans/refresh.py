"""Daily marts that follow the raw tables: only coin days whose raw rows changed are built again.

A load can correct days long past, so a time mark would miss changes. Instead, the versions of the raw
tables that the marts were built from are remembered and compared with the present ones. Days whose
partition is still the same version are not even read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.models import marts, metrics, staging
from chainmart.operators.loads import BLOCKS, MARKET, TRANSACTIONS
from chainmart.plans.context import Sources
from chainmart.sinks.warehouse import TableLayout, Warehouse

RAW_TABLES = (BLOCKS, TRANSACTIONS, MARKET)
#: Name of the note on the raw versions that the marts show.
BUILT_FROM = "daily_marts"


def daily_facts(src: Sources, blocks: DataFrame, transactions: DataFrame, market: DataFrame) -> list[tuple[TableLayout, DataFrame, str]]:
    """The three facts over the given raw rows: layout by day, rows and the column that names the coin."""
    facts = (
        ("fct_transactions", marts.fct_transactions(staging.stg_transactions(staging.conform_transactions(transactions)), src.spine), "tx_timestamp_utc", "coin_symbol"),
        ("fct_daily_market_summary", marts.fct_daily_market_summary(staging.stg_prices_volumes(staging.conform_market(market)), src.spine, src.dim_cryptocurrency),
         "price_date", "crypto_symbol"),
        ("fct_daily_block_summary", marts.fct_daily_block_summary(blocks, src.spine, src.coin_seed), "block_date", "coin_symbol"),
    )
    return [(TableLayout(name, rows.schema, "part_date", day), rows, coin) for name, rows, day, coin in facts]


def build_daily_marts(wh: Warehouse, src: Sources) -> None:
    """Build the three facts in full from the warehouse's raw tables."""
    for layout, rows, _ in daily_facts(src, *(wh.read(t) for t in RAW_TABLES)):
        wh.overwrite(layout, rows)
    wh.remember(BUILT_FROM, [t.name for t in RAW_TABLES])


def changed_coin_days(wh: Warehouse, layout: TableLayout, before: dict[str, str] | None) -> DataFrame:
    """``coin_symbol`` and ``day`` of all rows that the table holds more or less often than in the state ``before``.

    Rows are compared in all declared columns but ``id``. If a coin day holds the same rows before and now, every
    row's hash occurs an even number of times in both together, and their exclusive or is zero. Any other value
    proves a change, so rows are only matched with each other, which shuffles them, on the coin days with zero.
    """
    values = [c for c in layout.columns if c != "id"]
    same = wh.unchanged_days(layout, before) if layout.day_column else []
    both = None
    for state, sign in ((before, -1), (wh.state(layout.name), 1)):
        rows = wh.read_with_day(layout, state)
        if same:
            rows = rows.where(F.coalesce(~F.col(layout.day_column).cast("string").isin(same), F.lit(True)))
        rows = rows.select(*values, F.to_date(layout.day_source or "price_date").alias("_day"), F.lit(sign).alias("_sign"))
        both = rows if both is None else both.unionByName(rows)
    days = wh.checkpoint(both.groupBy("coin_symbol", F.col("_day").alias("day")).agg(
        ((F.sum("_sign") != 0) | (F.bit_xor(F.xxhash64(*values)) != 0)).alias("differs")))
    # At most one row for each coin and calendar day.
    alike = F.broadcast(days.where("NOT differs").select(F.col("coin_symbol").alias("_coin"), "day"))
    matched = both.join(alike, F.col("coin_symbol").eqNullSafe(F.col("_coin")) & F.col("_day").eqNullSafe(F.col("day")), "left_semi")
    different = matched.groupBy(*values, "_day").agg(F.sum("_sign").alias("_more")).where("_more != 0")
    return days.where("differs").select("coin_symbol", "day").unionByName(different.select("coin_symbol", F.col("_day").alias("day")).distinct())


def refresh_changed_days(wh: Warehouse, src: Sources) -> DataFrame:
    """Rebuild the coin days of the three facts whose raw rows changed since they were built.

    Returns the day overview of the facts, with ``changed``. Without changes nothing is written.
    """
    before = wh.remembered(BUILT_FROM)
    changed = None
    for layout in RAW_TABLES:
        found = changed_coin_days(wh, layout, before[layout.name])
        changed = found if changed is None else changed.unionByName(found)
    changed = wh.checkpoint(changed.distinct())
    # At most one row for each coin and calendar day, so both lists are small whatever the tables hold.
    days = sorted(r[0] for r in changed.select("day").distinct().collect())

    def of_changed_days(layout: TableLayout) -> DataFrame:
        rows = wh.read_with_day(layout).withColumn("day", F.to_date(layout.day_source or "price_date"))
        rows = rows.where(F.col(layout.day_column).isin(days)) if layout.day_column else rows
        return rows.join(F.broadcast(changed), ["coin_symbol", "day"], "left_semi").select(*layout.columns)

    facts = daily_facts(src, *(of_changed_days(t) for t in RAW_TABLES))
    if days:
        for layout, rows, coin in facts:
            gone = F.broadcast(changed.select(F.col("coin_symbol").alias(coin), F.col("day").alias(layout.day_column)))
            kept = wh.read_with_day(layout).where(F.col(layout.day_column).isin(days)).join(gone, [coin, layout.day_column], "left_anti")
            wh.replace_partitions(layout, kept.select(*layout.columns).unionByName(rows), days)
        wh.remember(BUILT_FROM, [t.name for t in RAW_TABLES])
    transactions, market, blocks = (wh.read(layout) for layout, _, _ in facts)
    overview = metrics.coin_day_overview(blocks, metrics.transaction_volume_daily(transactions), metrics.price_trend(market))
    marks = F.broadcast(changed.withColumn("changed", F.lit(True)))
    return overview.join(marks, ["coin_symbol", "day"], "left").withColumn("changed", F.coalesce("changed", F.lit(False)))
