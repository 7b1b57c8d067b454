"""Balanced shards through fixed virtual slots and a stored, versioned slot map.

Records are hashed into thousands of slots, which never change. A small map says which shard holds
each slot. When sizes shift or the number of shards changes, the map is edited and stored as a new
version; only the records of slots that move go elsewhere.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainmart.llm.tables import stage

SLOTS = 8192


def with_slots(records: DataFrame, *keys: str, slots: int = SLOTS) -> DataFrame:
    """Add ``virtual_slot``, a hash of ``keys``. Rows equal in all keys, nulls included, share a slot."""
    return records.withColumn("virtual_slot", F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int"))


def slot_sizes(records: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and rows of each slot that has any: at most as many entries as there are slots."""
    sizes = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    return {r["virtual_slot"]: (r["bytes"] or 0, r["n"]) for r in sizes.collect()}


def balance(sizes: dict[int, tuple[int, int]], shards: int, slots: int = SLOTS, current: list[int] | None = None, slack: float = 0.01) -> list[int]:
    """The shard of each slot, with bytes nearly equal.

    Without a ``current`` map, slots go from the largest down to the shard with the fewest bytes.
    With one, slots stay where they are, but for those of shards that no longer exist and as many as
    it takes to bring every shard within ``slack`` of the mean or to where no single move helps.
    """
    def weight(slot: int) -> tuple[int, int]:
        return sizes.get(slot, (0, 0))

    placed = [s if s < shards else -1 for s in current] if current else [-1] * slots
    load = [[0, 0] for _ in range(shards)]

    def put(slot: int, shard: int, sign: int = 1) -> None:
        for i, x in enumerate(weight(slot)):
            load[shard][i] += sign * x

    for slot, shard in enumerate(placed):
        if shard >= 0:
            put(slot, shard)
    for slot in sorted((s for s in range(slots) if placed[s] < 0), key=lambda s: (weight(s), s), reverse=True):
        placed[slot] = min(range(shards), key=lambda s: (load[s], s))
        put(slot, placed[slot])
    if current:
        mean = sum(x for x, _ in load) / shards
        for _ in range(slots):
            full, low = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
            gap = load[full][0] - load[low][0]
            moves = [s for s in range(slots) if placed[s] == full and 0 < weight(s)[0] < gap]
            if load[full][0] <= mean * (1 + slack) and load[low][0] >= mean * (1 - slack) or not moves:
                break
            slot = min(moves, key=lambda s: (abs(gap / 2 - weight(s)[0]), s))
            put(slot, full, -1)
            put(slot, low)
            placed[slot] = low
    return placed


def store_map(spark: SparkSession, folder: str, version: int, placed: list[int], sizes: dict[int, tuple[int, int]]) -> None:
    """Store a new version of the map, with the first row number that each slot has in its shard."""
    rows, first = [0] * (max(placed) + 1), []
    for slot, shard in enumerate(placed):
        first.append(rows[shard])
        rows[shard] += sizes.get(slot, (0, 0))[1]
    spark.sql(
        "SELECT pos AS virtual_slot, col.shard, col.first FROM (SELECT posexplode(from_json(:map, 'array<struct<shard int, first bigint>>')))",
        args={"map": json.dumps([{"shard": s, "first": f} for s, f in zip(placed, first)])},
    ).coalesce(1).write.parquet(f"{folder}/version={version}")


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int, first long").parquet(f"{folder}/version={version}")


def shard_records(records: DataFrame, shards: int, folder: str, *keys: str, version: int = 1, slots: int = SLOTS) -> DataFrame:
    """Deal ``records`` (with ``size``, bytes; null is none) into ``shards`` of nearly equal bytes.

    Adds ``virtual_slot``, ``shard`` and ``position``, which runs from 0 without gaps in each shard.
    From version 2 on, the map stored before in ``folder`` is edited instead of made anew.
    """
    spark = records.sparkSession
    held = stage(with_slots(records, *keys, slots=slots), "slotted_records")
    sizes = slot_sizes(held)
    current = None
    if version > 1:
        current = [r["shard"] for r in read_map(spark, folder, version - 1).orderBy("virtual_slot").collect()]
    store_map(spark, folder, version, balance(sizes, shards, slots, current), sizes)
    order = Window.partitionBy("virtual_slot").orderBy(*keys)
    return (
        held.withColumn("rank", F.row_number().over(order) - 1)
        .join(F.broadcast(read_map(spark, folder, version)), "virtual_slot")
        .withColumn("position", F.col("first") + F.col("rank"))
        .drop("rank", "first")
    )


def write_shards(placed: DataFrame, folder: str, rows_per_file: int = 100_000) -> None:
    """Write records that have ``shard`` and ``position`` as one folder for each shard, in files of equal rows."""
    part = F.floor(F.col("position") / rows_per_file)
    placed.repartition("shard", part).sortWithinPartitions("shard", "position").write.partitionBy("shard").parquet(folder)
