"""Unit-level constraint gate for landed chain records.

A unit is (endpoint, coin_symbol, request_date). A unit is written whole or not at all:

* a block row is bad when it does not fit the raw block table, or when its hash is held -
  in the stored blocks or by another fitting block row - under a different
  (block_id, coin_symbol);
* a transaction row is bad when it does not fit the raw transaction table, or when its
  (block_height, coin_symbol) is in neither the stored blocks nor an accepted block unit.

Skew: transactions concentrate on a few blocks, so block references are first reduced to
distinct (coin, block) pairs (partial aggregation), checked against known blocks, and only
the small set of missing references is joined back - broadcast when its size allows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.operators import quality
from chainmart.operators.merge import latest_per_key
from chainmart.sources.seeds import bounded

# Bounds below which a lookup side is broadcast instead of shuffled.
UNIT_BROADCAST_ROWS = 1_000_000
MISSING_REF_BROADCAST_ROWS = 1_000_000
HASH_REASON = "hash held under another block key"


def with_registry_flag(rows: DataFrame, coin_registry: DataFrame) -> DataFrame:
    """Adds ``_known_coin``: the row's coin_symbol is a registry symbol (exact match)."""
    symbols = bounded(coin_registry.select(F.col("symbol").alias("coin_symbol")).dropna().distinct(), 100_000)
    return rows.join(symbols.withColumn("_known_coin", F.lit(True)), "coin_symbol", "left").withColumn(
        "_known_coin", F.coalesce(F.col("_known_coin"), F.lit(False))
    )


def flag_fitting_blocks(blocks: DataFrame, coin_registry: DataFrame) -> DataFrame:
    """Block rows with ``fits`` and a text ``reason`` for those that do not."""
    return (
        with_registry_flag(blocks, coin_registry)
        .withColumn("fits", ~quality.block_fit_failures() & F.col("_known_coin"))
        .withColumn("reason", F.when(~F.col("_known_coin"), "unknown coin").when(~F.col("fits"), "does not fit the block table"))
        .drop("_known_coin")
    )


def flag_blocks(blocks: DataFrame, stored_blocks: DataFrame, coin_registry: DataFrame) -> DataFrame:
    """Block rows with ``fits``, ``hash_conflict`` and ``bad`` flags and a text ``reason``."""
    flagged = flag_fitting_blocks(blocks, coin_registry)
    holders = (
        flagged.where("fits").select("hash", "block_id", "coin_symbol")
        .unionByName(stored_blocks.select("hash", "block_id", "coin_symbol"))
        .where(F.col("hash").isNotNull())
    )
    conflicted = (
        holders.groupBy("hash")
        .agg(
            ((F.min("block_id") != F.max("block_id")) | (F.min("coin_symbol") != F.max("coin_symbol"))).alias("_multi")
        )
        .where("_multi")
        .select("hash", F.lit(True).alias("hash_conflict"))
    )
    out = flagged.join(conflicted, "hash", "left").withColumn("hash_conflict", F.coalesce(F.col("hash_conflict"), F.lit(False)))
    return out.withColumn("bad", ~F.col("fits") | F.col("hash_conflict")).withColumn(
        "reason", F.coalesce("reason", F.when(F.col("hash_conflict"), HASH_REASON))
    )


def settle_hash_conflicts(flagged: DataFrame, stored_blocks: DataFrame, key: Sequence[str], arrival: Sequence[str],
                          materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``flagged`` with ``hash_conflict`` as it stands after merging: true for rows that stay in conflict.

    A row conflicts only if it would be stored and its hash would then stand under two keys; rows that
    a later arrival replaces, stored or landed, do no harm. Refusing a unit can bring an earlier row
    back, so this is repeated until no further unit is refused. Of the stored rows, one scan picks those
    that share a key or hash with a landed one; where they have ``arrival`` columns, earlier landed rows
    give way to them.
    """
    unit, key, arrival = ["coin_symbol", "request_date"], list(key), list(arrival)
    unfit = flagged.where(~F.col("fits")).select(*unit).distinct()
    landed = materialize(flagged.where("fits").join(unfit, unit, "left_anti").select(*key, "hash", "request_date", *arrival))
    came = F.struct(*(F.col(c) if c in stored_blocks.columns else F.lit(None).cast("bigint").alias(c) for c in arrival))
    same_key = landed.select(*key).distinct().withColumn("_same_key", F.lit(True))
    same_hash = landed.select("hash").dropna().distinct().withColumn("_same_hash", F.lit(True))
    stored = materialize(
        stored_blocks.select(*key, "hash", came.alias("_stored")).join(same_key, key, "left").join(same_hash, "hash", "left")
        .where(F.col("_same_key").isNotNull() | F.col("_same_hash").isNotNull()).select(*key, "hash", "_stored")
    )
    newest = stored.groupBy(*key).agg(F.max("_stored").alias("_stored"))
    late = F.col(f"_stored.{arrival[0]}").isNotNull() & (F.struct(*arrival) < F.col("_stored"))
    landed = landed.join(newest, key, "left").where(~F.coalesce(late, F.lit(False))).drop("_stored")
    rows = landed.select(*key, "hash").unionByName(stored.select(*key, "hash"))
    doubled = rows.dropna(subset=["hash"]).groupBy("hash").agg(F.count_distinct(F.struct(*key)).alias("n")).where("n > 1")
    suspects = materialize(rows.join(doubled, "hash", "left_semi").select(*key).distinct())
    landed = materialize(landed.join(suspects, key, "left_semi"))
    refused = None
    while not landed.isEmpty():
        left = landed if refused is None else landed.join(refused, unit, "left_anti")
        winners = latest_per_key(left, key, arrival)
        merged = stored.join(winners, key, "left_anti").select(*key, "hash").unionByName(winners.select(*key, "hash"))
        doubled = merged.dropna(subset=["hash"]).groupBy("hash").agg(F.count_distinct(F.struct(*key)).alias("n")).where("n > 1")
        more = materialize(winners.join(doubled, "hash", "left_semi").select(*unit, "block_id", "hash"))
        if more.isEmpty():
            break
        refused = more if refused is None else materialize(refused.unionByName(more))
    if refused is None:
        out = flagged.withColumn("hash_conflict", F.lit(False))
    else:
        held = refused.distinct().withColumn("_held", F.lit(True))
        out = flagged.join(held, [*unit, "block_id", "hash"], "left").withColumn("hash_conflict", F.coalesce("_held", F.lit(False))).drop("_held")
    reason = F.when(F.col("reason") != HASH_REASON, F.col("reason"))
    return out.withColumn("bad", ~F.col("fits") | F.col("hash_conflict")).withColumn(
        "reason", F.coalesce(reason, F.when(F.col("hash_conflict"), HASH_REASON)))


def unit_decisions(flagged: DataFrame, endpoint: str) -> DataFrame:
    """One row per unit: rows, bad_rows, accepted."""
    return (
        flagged.groupBy("coin_symbol", "request_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("bad").alias("bad_rows"))
        .select(F.lit(endpoint).alias("endpoint"), "coin_symbol", "request_date", "rows", "bad_rows",
                (F.col("bad_rows") == 0).alias("accepted"))
    )


def _refused_units(decisions: DataFrame) -> DataFrame:
    return bounded(decisions.where(~F.col("accepted")).select("coin_symbol", "request_date"), UNIT_BROADCAST_ROWS)


def accepted_rows(flagged: DataFrame, decisions: DataFrame) -> DataFrame:
    """Rows of accepted units (decisions are per unit, a small table, broadcast when bounded)."""
    return flagged.where(~F.col("bad")).join(_refused_units(decisions), ["coin_symbol", "request_date"], "left_anti")


def refused_rows(flagged: DataFrame, decisions: DataFrame) -> DataFrame:
    return flagged.join(_refused_units(decisions), ["coin_symbol", "request_date"], "left_semi")


def flag_transactions(transactions: DataFrame, known_blocks: DataFrame, coin_registry: DataFrame,
                      materialize: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Transaction rows with ``fits``, ``missing_block`` and ``bad`` flags and a ``reason``.

    ``known_blocks`` holds (block_id, coin_symbol) of stored blocks and accepted block rows.
    ``materialize`` (for example a checkpoint) is applied to the flagged rows, which are read several times.
    """
    flagged = materialize(
        with_registry_flag(transactions, coin_registry).withColumn(
            "fits", ~quality.transaction_fit_failures() & F.col("_known_coin")
        )
    )
    refs = flagged.select(F.col("block_height").alias("block_id"), "coin_symbol").dropna().distinct()
    # The references are few next to the stored blocks, which need no shuffle when these are small.
    known = known_blocks.select("block_id", "coin_symbol").join(refs, ["block_id", "coin_symbol"], "left_semi")
    missing = bounded(
        refs.join(known, ["block_id", "coin_symbol"], "left_anti")
        .select(F.col("block_id").alias("block_height"), "coin_symbol", F.lit(True).alias("missing_block")),
        MISSING_REF_BROADCAST_ROWS,
    )
    out = flagged.join(missing, ["block_height", "coin_symbol"], "left").withColumn(
        "missing_block", F.coalesce(F.col("missing_block"), F.col("block_height").isNull() | F.col("coin_symbol").isNull())
    )
    return out.withColumn("bad", ~F.col("fits") | F.col("missing_block")).withColumn(
        "reason",
        F.when(~F.col("_known_coin"), "unknown coin")
        .when(~F.col("fits"), "does not fit the transaction table")
        .when(F.col("missing_block"), "names a block that is not stored"),
    ).drop("_known_coin")
