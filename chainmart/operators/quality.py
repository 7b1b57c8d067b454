"""Data tests: each returns a DataFrame of violations, and an empty result passes.

Checks are set-based Spark queries. Key checks aggregate with map-side partial counts, so
a hot key is counted in pieces before any shuffle; relationship checks are anti joins
against de-duplicated parent keys. Nothing is collected unless a caller asks for counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.config import (
    BLOCK_HASH_MAX_LEN,
    COIN_AMOUNT_LIMIT,
    FRESHNESS_ERROR_HOURS,
    FRESHNESS_WARN_HOURS,
    SIZE_KB_LIMIT,
    TX_HASH_MAX_LEN,
    USD_AMOUNT_LIMIT,
)
from chainmart.sources.seeds import bounded


def duplicates(df: DataFrame, cols: Sequence[str], ignore_nulls: bool = False, **extra: Column) -> DataFrame:
    """Values of ``cols`` found in more than one row, with ``n`` = their row count."""
    if ignore_nulls:
        df = df.dropna(subset=list(cols))
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n"), *[c.alias(name) for name, c in extra.items()])
        .where(F.col("n") > 1)
    )


def not_null_violations(df: DataFrame, cols: Sequence[str], key_cols: Sequence[str]) -> DataFrame:
    """One row per (row, required column) that is NULL: the row's key columns and column_name."""
    checks = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return (
        df.select(*key_cols, F.explode(checks).alias("column_name"))
        .where(F.col("column_name").isNotNull())
    )


def orphans(child: DataFrame, parent: DataFrame, child_keys: Sequence[str], parent_keys: Sequence[str],
            broadcast_rows: int = 2_000_000) -> DataFrame:
    """Child rows whose non-null key matches no parent key; rows with a NULL key pass.

    Child keys are skewed (many transactions name one block), so the child is first reduced
    to its distinct keys, those are checked against the parent, and only the dangling keys -
    broadcast when their size check passes - are joined back to the child rows.
    """
    keys = list(child_keys)
    parent_set = parent.select(*[F.col(p).alias(c) for c, p in zip(child_keys, parent_keys)]).dropna().distinct()
    present = child.dropna(subset=keys)
    dangling = present.select(*keys).distinct().join(parent_set, keys, "left_anti")
    return present.join(bounded(dangling, broadcast_rows), keys, "left_semi")


def accepted_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Values outside the accepted list with their row counts; NULL passes."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def forbidden_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Rows whose value is in the forbidden list (exact match); NULL passes."""
    return df.where(F.col(col).isin(*values))


def expression_violations(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false; a NULL result passes, as in SQL."""
    return df.where(F.coalesce(~predicate, F.lit(False)))


def row_count_comparison(spark: SparkSession, left: DataFrame, left_name: str, right: DataFrame, right_name: str) -> DataFrame:
    """One row comparing two tables' row counts; ``passed`` when they are equal."""
    l_count = left.agg(F.count(F.lit(1))).scalar()
    r_count = right.agg(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        F.lit(left_name).alias("left_name"),
        F.lit(right_name).alias("right_name"),
        l_count.alias("left_count"),
        r_count.alias("right_count"),
    ).withColumn("passed", F.col("left_count") == F.col("right_count"))


def freshness(sources: dict[str, DataFrame], loaded_at: str, as_of: dt.datetime | Column,
              warn_hours: float = FRESHNESS_WARN_HOURS, error_hours: float = FRESHNESS_ERROR_HOURS) -> DataFrame:
    """Grade each source by the age of its newest load at ``as_of``: pass, warn or error.

    ``as_of`` is a timestamp or a column (such as a scalar subquery). Only loads at or before
    ``as_of`` count; a source with none is graded error.
    """
    as_of_lit = (as_of if isinstance(as_of, Column) else F.lit(as_of)).cast("timestamp_ntz")
    graded = []
    for name, df in sources.items():
        newest = df.where(F.col(loaded_at) <= as_of_lit).agg(F.max(loaded_at).alias("max_loaded_at"))
        graded.append(newest.select(F.lit(name).alias("source"), "max_loaded_at"))
    out = graded[0]
    for g in graded[1:]:
        out = out.unionByName(g)
    age = (
        F.unix_micros(as_of_lit.cast("timestamp")) - F.unix_micros(F.col("max_loaded_at").cast("timestamp"))
    ) / F.lit(3_600_000_000.0)
    return out.select(
        "source",
        "max_loaded_at",
        age.alias("age_hours"),
        F.when(age <= warn_hours, "pass").when(age <= error_hours, "warn").otherwise("error").alias("status"),
    )


def block_fit_failures() -> Column:
    """Boolean column: a normalised block row that would not fit the raw block table."""
    required = ("block_id", "coin_symbol", "hash", "time_utc", "transaction_count", "output_btc",
                "output_usd", "fee_btc", "fee_usd", "size_kb")
    bad = F.lit(False)
    for c in required:
        bad = bad | F.col(c).isNull()
    bad = (
        bad
        | (F.abs("output_btc") >= COIN_AMOUNT_LIMIT)
        | (F.abs("fee_btc") >= COIN_AMOUNT_LIMIT)
        | (F.abs("output_usd") >= USD_AMOUNT_LIMIT)
        | (F.abs("fee_usd") >= USD_AMOUNT_LIMIT)
        | (F.abs("size_kb") >= SIZE_KB_LIMIT)
        | (F.char_length("hash") > BLOCK_HASH_MAX_LEN)
    )
    return F.coalesce(bad, F.lit(True))


def transaction_fit_failures() -> Column:
    """Boolean column: a normalised transaction row that would not fit the raw transaction table."""
    required = ("coin_symbol", "transaction_hash", "block_height", "input_count", "output_count",
                "time_utc", "output_btc", "output_usd", "transaction_fee_usd", "is_coinbase")
    bad = F.lit(False)
    for c in required:
        bad = bad | F.col(c).isNull()
    bad = (
        bad
        | (F.abs("output_btc") >= COIN_AMOUNT_LIMIT)
        | (F.abs("output_usd") >= USD_AMOUNT_LIMIT)
        | (F.abs("transaction_fee_usd") >= USD_AMOUNT_LIMIT)
        | (F.char_length("transaction_hash") > TX_HASH_MAX_LEN)
    )
    return F.coalesce(bad, F.lit(True))


def type_bound_violations(blocks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Normalised landed values that would not fit the raw tables' column types.

    ``blocks`` and ``transactions`` are normalised rows that still carry ``time_present``
    (the record's time key held a non-null value).
    """
    def stack(df: DataFrame, source: str, rules: list[tuple[str, Column]]) -> DataFrame:
        arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
        return (
            df.select(F.lit(source).alias("source"), "batch_seq", "pos", F.explode(arr).alias("column_name"))
            .where(F.col("column_name").isNotNull())
        )

    time_rule = ("time_utc", F.col("time_utc").isNull() & F.col("time_present"))
    block_rules = [
        ("output_btc", F.abs("output_btc") >= COIN_AMOUNT_LIMIT),
        ("fee_btc", F.abs("fee_btc") >= COIN_AMOUNT_LIMIT),
        ("output_usd", F.abs("output_usd") >= USD_AMOUNT_LIMIT),
        ("fee_usd", F.abs("fee_usd") >= USD_AMOUNT_LIMIT),
        ("size_kb", F.abs("size_kb") >= SIZE_KB_LIMIT),
        ("hash", F.char_length("hash") > BLOCK_HASH_MAX_LEN),
        time_rule,
    ]
    tx_rules = [
        ("output_btc", F.abs("output_btc") >= COIN_AMOUNT_LIMIT),
        ("output_usd", F.abs("output_usd") >= USD_AMOUNT_LIMIT),
        ("transaction_fee_usd", F.abs("transaction_fee_usd") >= USD_AMOUNT_LIMIT),
        ("transaction_hash", F.char_length("transaction_hash") > TX_HASH_MAX_LEN),
        time_rule,
    ]
    return stack(blocks, "blocks", block_rules).unionByName(stack(transactions, "transactions", tx_rules))


def suite_status(counts: DataFrame) -> DataFrame:
    """check_name, violations -> plus status 'pass' when there are none, else 'fail'."""
    return counts.select(
        "check_name",
        F.col("violations").cast("bigint").alias("violations"),
        F.when(F.col("violations") == 0, "pass").otherwise("fail").alias("status"),
    )


def count_rows(df: DataFrame, check_name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(check_name).alias("check_name"), "violations")


def source_test_suite(chain_blocks: DataFrame, conformed_transactions: DataFrame, market_prices: DataFrame,
                      conformed_market: DataFrame) -> DataFrame:
    """The default source tests, one status row per check.

    Not-null tests over one table share a single aggregate (one scan, ``count_if`` each).
    """
    block_nulls = chain_blocks.agg(F.count_if(F.col("block_id").isNull()).alias("violations")).select(
        F.lit("not_null_block_id").alias("check_name"), "violations")
    tx_nulls = conformed_transactions.agg(F.count_if(F.col("tx_hash").isNull()).alias("violations")).select(
        F.lit("not_null_tx_hash").alias("check_name"), "violations")
    market_nulls = conformed_market.agg(F.count_if(F.col("coin_id").isNull()).alias("violations")).select(
        F.lit("not_null_coin_id").alias("check_name"), "violations")
    price_date_nulls = market_prices.agg(F.count_if(F.col("price_date").isNull()).alias("violations")).select(
        F.lit("not_null_price_date").alias("check_name"), "violations")
    unique_blocks = count_rows(duplicates(chain_blocks, ["block_id", "coin_symbol"]), "unique_key_blocks")
    unique_tx = count_rows(duplicates(conformed_transactions, ["tx_hash"], ignore_nulls=True), "unique_tx_hash")
    parts = [block_nulls, unique_blocks, tx_nulls, unique_tx, market_nulls, price_date_nulls]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return suite_status(out)
