"""Incremental builds of the marts: append past a high-water mark, merge, or delete+insert.

The high-water mark is a scalar subquery (``max`` of the target's mark column), so the
filter on the source is planned into the same query with no driver round trip. An empty
target has no mark, and then the whole source is new.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmart.operators import merge


def high_water_mark(target: DataFrame, column: str) -> Column:
    return target.agg(F.max(column)).scalar()


def past_mark(source: DataFrame, target: DataFrame, column: str, inclusive: bool) -> DataFrame:
    """Source rows at (``inclusive``) or after the target's mark; all rows when it has none."""
    mark = high_water_mark(target, column)
    after = F.col(column) >= mark if inclusive else F.col(column) > mark
    return source.where(F.coalesce(after, mark.isNull()))


def append_after_mark(target: DataFrame, source: DataFrame, column: str, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Target rows unchanged plus, per key, the last-arriving source row strictly after the mark."""
    new = merge.latest_per_key(past_mark(source, target, column, inclusive=False), keys, order)
    return target.unionByName(new.select(*target.columns))


def merge_on_key(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each batch row replaces every target row with its key; new keys are added."""
    return merge.upsert(target, batch, keys)


def delete_insert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete target rows whose key occurs in the batch, then insert the whole batch."""
    batch_keys = batch.select(*keys).distinct()
    return target.join(batch_keys, list(keys), "left_anti").unionByName(batch.select(*target.columns))
