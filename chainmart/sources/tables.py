"""Scans of landing and raw tables by logical name.

A source folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``. Reads use
the explicit schemas of :mod:`chainmart.schemas`, so column pruning and filter pushdown reach
the Parquet scan and a drifting file cannot change types silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainmart import schemas


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the raw or landing table ``name`` from ``source_dir`` with its declared schema."""
    schema = schemas.RAW_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(source_dir, name))


def coin_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "coin_registry")


def chain_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "chain_responses")


def market_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "market_responses")


def tx_dump_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "tx_dump_rows")


def chain_blocks(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "chain_blocks")


def chain_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "chain_transactions")


def market_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "market_prices")
