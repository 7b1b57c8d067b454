"""Repair of stored raw tables: every row that breaks a table constraint is set aside with the reason.

The constraints are those that the load gate applies to new rows, and one row per key. Each function
returns all of its input rows with ``reason``, which is null for the rows to keep, so kept rows and rows
set aside always add up to the input. Repeated keys are looked for by partial aggregation; only the few
that are found meet the rows again, so a key that holds a large part of the table needs no sort.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.operators import gate, merge
from chainmart.sources.seeds import bounded

REPEATED_KEY = "another row of its key is kept"
# Keys with several rows are broadcast up to this number.
REPEATS_BROADCAST_ROWS = 1_000_000


def with_row_number(rows: DataFrame, materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``rows`` with ``_row``, which tells equal rows apart; stored, so that it stays the same in every later read."""
    return materialize(rows.withColumn("_row", F.monotonically_increasing_id()))


def one_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str], among: str) -> DataFrame:
    """``rows`` with ``_repeat``: true unless the row is the last of its key by ``order``, of those where ``among`` holds."""
    place = F.struct(*order)
    repeated = rows.where(among).groupBy(*keys).agg(F.max(place).alias("_last"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    found = rows.join(bounded(repeated.drop("_n"), REPEATS_BROADCAST_ROWS), list(keys), "left")
    return found.withColumn("_repeat", F.coalesce(place < F.col("_last"), F.lit(False))).drop("_last")


def judged_blocks(blocks: DataFrame, coin_registry: DataFrame, key: Sequence[str], materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Blocks that do not fit the table, then those whose hash stands under several keys, then repeats of a key are set aside."""
    rows = with_row_number(blocks, materialize)
    flagged = materialize(gate.flag_blocks(rows, rows.limit(0), coin_registry))
    found = one_per_key(flagged, key, ["_row"], "NOT bad")
    return found.select(*blocks.columns, F.coalesce("reason", F.when(F.col("_repeat"), REPEATED_KEY)).alias("reason"))


def judged_transactions(transactions: DataFrame, kept_blocks: DataFrame, coin_registry: DataFrame, key: Sequence[str],
                        materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Transactions that do not fit, all but the highest id of a key, and those that name no kept block are set aside.

    A key whose highest id names no kept block loses all its rows: an older state does not come back.
    """
    rows = with_row_number(transactions, materialize)
    flagged = materialize(gate.flag_transactions(rows, kept_blocks, coin_registry))
    found = one_per_key(flagged, key, ["id", "_row"], "fits")
    reason = F.when(F.col("fits") & F.col("_repeat"), REPEATED_KEY).otherwise(F.col("reason"))
    return found.select(*transactions.columns, reason.alias("reason"))


def judged_market(prices: DataFrame, coin_registry: DataFrame, key: Sequence[str], materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Prices without a registered coin or a day, then repeats of a key are set aside."""
    rows = gate.with_registry_flag(with_row_number(prices, materialize), coin_registry).withColumn(
        "reason", F.when(~F.col("_known_coin"), "unknown coin").when(F.col("price_date").isNull(), "has no day"))
    found = one_per_key(rows, key, ["_row"], "reason IS NULL")
    return found.select(*prices.columns, F.coalesce("reason", F.when(F.col("_repeat"), REPEATED_KEY)).alias("reason"))


def renumbered(transactions: DataFrame, materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``transactions`` with ids 1, 2, 3 and so on in the order of their present ids, which stay as ``old_id``."""
    numbered = merge.numbered(transactions.withColumn("_order", F.struct("id")), "_order", materialize)
    return numbered.withColumnRenamed("id", "old_id").withColumnRenamed("number", "id").drop("_order")
