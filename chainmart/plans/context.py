"""Shared inputs of the runnable plans: the source tables and the calendar of a run."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chainmart.models import marts, staging
from chainmart.sources import seeds, tables


class Sources:
    """Lazily read source tables of one folder, each read at most once per plan."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.date | None = None, **held: DataFrame):
        """``held`` names tables that stand in for those of the folder, such as loaded ones."""
        self.spark = spark
        self.source_dir = source_dir
        self._as_of = as_of
        self._held = held

    def table(self, name: str) -> DataFrame:
        return self._held[name] if name in self._held else tables.read_table(self.spark, self.source_dir, name)

    @cached_property
    def coin_registry(self) -> DataFrame:
        return self.table("coin_registry")

    @cached_property
    def chain_responses(self) -> DataFrame:
        return self.table("chain_responses")

    @cached_property
    def market_responses(self) -> DataFrame:
        return self.table("market_responses")

    @cached_property
    def tx_dump_rows(self) -> DataFrame:
        return self.table("tx_dump_rows")

    @cached_property
    def chain_blocks(self) -> DataFrame:
        return self.table("chain_blocks")

    @cached_property
    def chain_transactions(self) -> DataFrame:
        return self.table("chain_transactions")

    @cached_property
    def market_prices(self) -> DataFrame:
        return self.table("market_prices")

    # Calendar and models -------------------------------------------------------------

    @cached_property
    def as_of(self) -> DataFrame:
        """The run day: given explicitly, else the day after the latest market request."""
        if self._as_of is not None:
            return marts.as_of_literal(self.spark, self._as_of)
        return marts.as_of_from_market_landing(self.market_responses)

    @cached_property
    def spine(self) -> DataFrame:
        return marts.date_spine(self.as_of)

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.spine)

    @cached_property
    def coin_seed(self) -> DataFrame:
        return seeds.seed_csv(self.coin_registry)

    @cached_property
    def dim_cryptocurrency(self) -> DataFrame:
        return marts.dim_cryptocurrency(self.coin_seed)

    @cached_property
    def stg_blocks(self) -> DataFrame:
        return staging.stg_blocks(staging.conform_blocks(self.chain_blocks))

    @cached_property
    def stg_transactions(self) -> DataFrame:
        return staging.stg_transactions(staging.conform_transactions(self.chain_transactions))

    @cached_property
    def stg_prices_volumes(self) -> DataFrame:
        return staging.stg_prices_volumes(staging.conform_market(self.market_prices))

    @cached_property
    def fct_transactions(self) -> DataFrame:
        return marts.fct_transactions(self.stg_transactions, self.spine)

    @cached_property
    def fct_daily_market_summary(self) -> DataFrame:
        return marts.fct_daily_market_summary(self.stg_prices_volumes, self.spine, self.dim_cryptocurrency)

    @cached_property
    def dim_block(self) -> DataFrame:
        return marts.dim_block(self.stg_blocks, self.spine)

    @cached_property
    def fct_transactions_star(self) -> DataFrame:
        return marts.fct_transactions_star(self.fct_transactions, self.spine, self.coin_seed, self.stg_blocks)

    @cached_property
    def fct_daily_block_summary(self) -> DataFrame:
        return marts.fct_daily_block_summary(self.chain_blocks, self.spine, self.coin_seed)
