"""Static lookups: the coin seed, as a CSV file or as the coin registry table.

Seeds are small by construction, and joins broadcast them, but only after checking: a seed
that has grown past its bound joins as an ordinary table instead of being shipped to
every executor.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart import schemas
from chainmart.config import COINS

# Checked sets that are still cached.
_cached: list[DataFrame] = []


def bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, else unchanged.

    The count reads only as many rows as the bound allows, so the check stays cheap even
    when the input is unexpectedly large. ``df`` is persisted first, so the join that follows
    reuses what the check computed instead of deriving it again (blocks lost with an executor
    are recomputed from lineage). It is dealt out to one partition for each core: adaptive execution does
    not merge the last partitions of a cached set, so every use would run a task for each empty one.
    """
    df = df.repartition(df.sparkSession.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
    _cached.append(df)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def release_bounded() -> None:
    """Drop the sets that ``bounded`` has cached. Whatever still uses one derives it again."""
    while _cached:
        _cached.pop().unpersist()


def read_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Coin metadata seed from a header CSV (symbol, full_name, project_website), typed explicitly."""
    return spark.read.csv(path, header=True, schema=schemas.COIN_REGISTRY, mode="FAILFAST")


def seed_csv(coin_registry: DataFrame) -> DataFrame:
    """The coin seed as the dimension models read it: symbol, full_name, project_website."""
    return coin_registry.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.COIN_REGISTRY.fields]
    )


def tracked_coins(spark: SparkSession) -> DataFrame:
    """The three tracked coins as seed rows; no website is known for them up front."""
    return spark.createDataFrame(
        [(symbol, full_name, None) for symbol, full_name, _ in COINS], schema=schemas.COIN_REGISTRY
    )


def seed_coins(coin_table: DataFrame, seed: DataFrame) -> DataFrame:
    """Add seed coins whose symbol is missing from the coin table; present rows never change.

    Matching is exact and case-sensitive. Running it again on its own output changes nothing.
    """
    missing = seed.join(coin_table.select("symbol"), "symbol", "left_anti")
    return coin_table.unionByName(missing)
