"""Keyed writes: last-arrival-wins upserts, insert-if-absent, and serial ids for new keys.

Semantics (the same for every table):

* In a batch, the last row to arrive for a key wins, by explicit arrival columns; Spark has
  no row order, so ``dropDuplicates`` (which keeps an arbitrary row) is never used for it.
* Every target row holding a batch key is replaced by one row with the winner's values,
  NULLs included. Target rows with other keys are untouched, repeats included.
* Applying a batch twice changes nothing; two batches in turn equal their concatenation.

The winner per key is a ``row_number() = 1`` filter, which Spark plans as a
``WindowGroupLimit`` and pre-limits before the shuffle. The replace step is an anti join
on the key followed by a union, so no step ever holds a whole table or group in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Records of one response, or lines of one file, that are numbered together.
PIECE_BITS = 16


def _columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def latest_per_key(batch: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row that sorts last by ``order`` (later arrival wins)."""
    w = Window.partitionBy(*keys).orderBy(*[o.desc() for o in _columns(order)])
    return batch.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def earliest_per_key(batch: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (first arrival wins)."""
    w = Window.partitionBy(*keys).orderBy(*[o.asc() for o in _columns(order)])
    return batch.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def upsert(target: DataFrame, winners: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows without a batch key, plus one winner row per batch key."""
    untouched = target.join(winners.select(*keys), list(keys), "left_anti")
    return untouched.unionByName(winners.select(*target.columns))


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Append the first-arriving batch row of every key the target does not hold yet."""
    first = earliest_per_key(batch, keys, order)
    new = first.join(target.select(*keys).distinct(), list(keys), "left_anti")
    return target.unionByName(new.select(*target.columns))


def max_id(target: DataFrame, id_col: str = "id") -> DataFrame:
    """One row, ``base_id``: the target's largest id, 0 when it is empty."""
    return target.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("base_id"))


def last_arrivals(batch: DataFrame, keys: Sequence[str], arrival: Sequence[str]) -> DataFrame:
    """One row per key: its last row by ``arrival``, and ``first_arrival``, the arrival of its first.

    Rows of a key are combined before the shuffle, so a hot key costs no more than others.
    """
    order = F.struct(*arrival)
    rest = [c for c in batch.columns if c not in keys]
    found = batch.groupBy(*keys).agg(F.max_by(F.struct(*rest), order).alias("_last"), F.min(order).alias("first_arrival"))
    return found.select(*keys, "_last.*", "first_arrival")


def numbered(rows: DataFrame, order: str, materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``rows`` with ``number``: 1, 2, 3 and so on by the struct column ``order``, without a gap.

    ``order`` is an arrival: a response or file, then a place in it. Places are cut into pieces of
    2^16. Pieces are counted, the counts are added up within ranges of pieces and then over the ranges,
    and each row adds its own rank in its piece. So no task orders more than a piece or a range of counts.
    """
    *coarse, fine = rows.schema[order].dataType.names
    piece = F.struct(*(F.col(f"{order}.{c}").alias(c) for c in coarse), F.shiftright(f"{order}.{fine}", PIECE_BITS).alias("part"))
    rows = materialize(rows.withColumn("_piece", piece))
    counts = rows.groupBy("_piece").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts.repartitionByRange("_piece").withColumn("_range", F.spark_partition_id()))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition of the counts.
    ranges = counts.groupBy("_range").agg(F.sum("n").alias("n")).select(
        "_range", F.coalesce(F.sum("n").over(before.orderBy("_range")), F.lit(0)).alias("_earlier"))
    offsets = counts.join(F.broadcast(ranges), "_range").select(
        "_piece", (F.col("_earlier") + F.coalesce(F.sum("n").over(before.partitionBy("_range").orderBy("_piece")), F.lit(0))).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("_piece").orderBy(order))
    return rows.withColumn("_rank", rank).join(offsets, "_piece").withColumn("number", F.col("_before") + F.col("_rank")).drop("_piece", "_rank", "_before")


def assign_serial_ids(target: DataFrame, arrivals: DataFrame, keys: Sequence[str], arrival: Sequence[str],
                      materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Ids for the keys of ``arrivals`` that ``target`` does not hold.

    Ids follow the target's largest one without a gap, in the order of the keys' first arrivals, and are
    the same on every run.
    """
    firsts = arrivals.groupBy(*keys).agg(F.min(F.struct(*arrival)).alias("first_arrival"))
    new = numbered(firsts.join(target.select(*keys), list(keys), "left_anti"), "first_arrival", materialize)
    return new.select(*keys, (max_id(target).scalar() + F.col("number")).alias("id"))
