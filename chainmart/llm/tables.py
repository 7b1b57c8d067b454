"""Written intermediate tables and bounded comparisons shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.runtime import new_run_folder

#: Rows of a block; two blocks are compared at a time, which bounds a task's memory.
BLOCK_ROWS = 128


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The result no longer depends on the steps before it, so a lost executor never repeats them.
    """
    path = f"{new_run_folder(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def any_repeated(rows: DataFrame, *keys: str) -> bool:
    """True if two rows are equal in ``keys``. Where none are, texts need no shuffle to single them out."""
    return not rows.groupBy(*keys).count().filter("count > 1").isEmpty()


def in_blocks(rows: DataFrame, group: list[str], row_id: str) -> DataFrame:
    """Deal the rows of each group into units that hold every pair of the group's rows.

    A group is cut into blocks of about ``BLOCK_ROWS`` rows and each pair of blocks is a unit, so
    that a group of any size is compared by many small tasks. Groups of one row vanish. Adds
    ``unit`` (long), ``block`` (the row's own) and ``apart`` (true if the unit pairs two blocks).
    """
    shared = stage(
        rows.groupBy(*group).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"), F.count("*").alias("n"))
        .filter("n > 1").drop("n"),
        "groups",
    )
    dealt = (
        rows.join(shared, group)
        .withColumn("block", F.pmod(F.xxhash64(row_id), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    unit = F.xxhash64(*group, F.least("block", "other"), F.greatest("block", "other"))
    dealt = dealt.withColumn("unit", unit).withColumn("apart", F.col("block") != F.col("other"))
    # The diagonal unit of a block and the units with other blocks each hold the row once.
    return dealt.drop("blocks", "other").repartition("unit").sortWithinPartitions("unit")


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of ``key``, in batches sorted by it."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
        keys = table[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1)]
        for start, end in zip(cuts, cuts[1:]):
            yield table.slice(start, end - start)
        rest = table.slice(cuts[-1])
    if rest is not None and rest.num_rows:
        yield rest


def lowest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest row index that it reaches."""
    low = np.arange(len(linked))
    while True:
        least = np.minimum(low, np.where(linked, low, len(low)).min(axis=1, initial=len(low)))
        least = least[least]
        if (least == low).all():
            return low
        low = least
