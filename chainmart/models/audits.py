"""Audits of the stored tables: blocks loaded in part, missing heights, implied prices, past states, dump files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmart.functions.coins import coin_symbol
from chainmart.operators.dumps import file_coin, file_day, normalize_dump_transactions
from chainmart.operators.merge import last_arrivals
from chainmart.sources.seeds import bounded

# Pairs of coin and day that have a dump file are broadcast up to this number.
FILE_DAYS_BROADCAST_ROWS = 1_000_000
# Compared values of a dumped and a stored transaction, in the order of the report.
COMPARED = ("block_height", "input_count", "output_count", "time_utc", "output_btc", "output_usd",
            "transaction_fee_usd", "is_coinbase", "size_bytes")
TRACKED = ("block_height", "time_utc", "input_count", "output_count", "output_btc", "output_usd",
           "transaction_fee_usd", "is_coinbase", "size_bytes")


def block_completeness(chain_blocks: DataFrame, chain_transactions: DataFrame) -> DataFrame:
    """Declared and stored transactions of each block; ``missing`` shows days that were loaded only in part.

    Repeats are removed by hash before transactions are counted per block, so a block that holds a large
    part of all transactions is spread over many tasks.
    """
    blocks = chain_blocks.groupBy("coin_symbol", "block_id").agg(
        F.to_date(F.max("time_utc")).alias("block_date"), F.max("transaction_count").cast("bigint").alias("declared")
    )
    stored = (
        chain_transactions.select("coin_symbol", F.col("block_height").alias("block_id"), "transaction_hash").distinct()
        .groupBy("coin_symbol", "block_id").agg(F.count("transaction_hash").alias("stored"))
    )
    found = blocks.join(stored, ["coin_symbol", "block_id"], "left").withColumn("stored", F.coalesce("stored", F.lit(0).cast("bigint")))
    return found.select("coin_symbol", "block_id", "block_date", "declared", "stored",
                        F.greatest(F.col("declared") - F.col("stored"), F.lit(0)).cast("bigint").alias("missing"))


def implied_price_daily(chain_transactions: DataFrame, market_prices: DataFrame) -> DataFrame:
    """The coin price that a day's transactions imply beside the market's; a ratio far from 1 tells of wrong units."""
    traded = chain_transactions.groupBy("coin_symbol", F.to_date("time_utc").alias("day")).agg(
        F.sum("output_usd").cast("double").alias("usd"), F.sum("output_btc").cast("double").alias("coins")
    )
    market = market_prices.groupBy("coin_symbol", F.col("price_date").alias("day")).agg(
        F.avg(F.col("price_usd").cast("double")).alias("market_price_usd")
    )
    priced = traded.join(market, ["coin_symbol", "day"], "left").withColumn("implied_price_usd", F.try_divide("usd", "coins"))
    return priced.select("coin_symbol", "day", "implied_price_usd", "market_price_usd",
                         F.try_divide("implied_price_usd", "market_price_usd").alias("ratio"))


def missing_height_ranges(chain_blocks: DataFrame, range_heights: int = 1_000_000) -> DataFrame:
    """Gaps between the stored heights of each coin, with the days to fetch again to fill them.

    Heights below 1 stand for unreadable ids and are left out. Each height is compared with the next one
    within a range of ``range_heights``; the ends of the ranges, a few rows for each, are then compared
    with each other, so that no task sorts a whole chain.
    """
    heights = chain_blocks.where("block_id >= 1").groupBy("coin_symbol", "block_id").agg(
        F.to_date(F.min("time_utc")).alias("from_day"), F.to_date(F.max("time_utc")).alias("to_day")
    )
    parts = heights.withColumn("part", F.floor(F.col("block_id") / range_heights))
    end = F.struct("block_id", "from_day", "to_day")
    ends = parts.groupBy("coin_symbol", "part").agg(F.min(end).alias("low"), F.max(end).alias("high"))
    following = Window.partitionBy("coin_symbol", "part").orderBy("block_id")
    within = parts.select("coin_symbol", end.alias("before"), F.lead(end).over(following).alias("after"))
    across = ends.select("coin_symbol", F.col("high").alias("before"),
                         F.lead("low").over(Window.partitionBy("coin_symbol").orderBy("part")).alias("after"))
    return within.unionByName(across).where("after.block_id > before.block_id + 1").select(
        "coin_symbol", (F.col("before.block_id") + 1).alias("first_missing"), (F.col("after.block_id") - 1).alias("last_missing"),
        (F.col("after.block_id") - F.col("before.block_id") - 1).alias("missing"), "before.from_day", "after.to_day",
    )


def transaction_history(arrivals: DataFrame) -> DataFrame:
    """Every state that a landed transaction has had, with the time for which it held.

    ``arrivals`` are normalised transactions with ``loaded_at``. An arrival that differs from the one before
    it in any tracked value starts the next version; a return to an earlier state is a new version too.
    """
    key = ["coin_symbol", "transaction_hash"]
    in_order = Window.partitionBy(*key).orderBy("batch_seq", "pos")
    state = F.struct(*TRACKED)
    changed = F.lag(F.lit(True)).over(in_order).isNull() | ~F.lag(state).over(in_order).eqNullSafe(state)
    versions = (
        arrivals.where(F.col("transaction_hash").isNotNull())
        .withColumn("changed", changed.cast("int"))
        .withColumn("version", F.sum("changed").over(in_order).cast("int"))
        .groupBy(*key, "version")
        .agg(F.min_by("loaded_at", F.struct("batch_seq", "pos")).alias("valid_from"), F.count("*").alias("arrivals"),
             F.first(state).alias("state"))
    )
    until = F.lead("valid_from").over(Window.partitionBy(*key).orderBy("version"))
    return versions.select(*key, "version", "valid_from", until.alias("valid_to"), "arrivals", "state.*")


def reconcile_dumps(dump_rows: DataFrame, chain_transactions: DataFrame) -> DataFrame:
    """Transactions that the provider's dump files and the stored table do not hold alike.

    ``missing`` ones stand only in the dumps, and ``differs`` names the unequal values. Stored ones that no dump
    holds are ``extra`` only on days for which their coin has a file. Of repeats, the last dumped line and the
    highest stored id count; they are combined before the shuffle, which both sides share with the join.
    """
    key = ["coin_symbol", "transaction_hash"]
    dumped = normalize_dump_transactions(dump_rows).where("transaction_hash != ''").withColumn("file_day", file_day(F.col("source_file")))
    dumped = last_arrivals(dumped, key, ("file_day", "source_file", "line_number"))
    stored = last_arrivals(chain_transactions, key, ("id",))
    both = dumped.select(*key, F.struct(*COMPARED).alias("dumped")).join(
        stored.select(*key, F.struct(*COMPARED).alias("stored")), key, "full_outer")
    unequal = F.filter(F.array(*(F.when(~F.col(f"dumped.{c}").eqNullSafe(F.col(f"stored.{c}")), F.lit(c)) for c in COMPARED)), F.isnotnull)
    status = F.when(F.col("stored").isNull(), "missing").when(F.col("dumped").isNull(), "extra").when(F.size(unequal) > 0, "differs")
    found = both.withColumn("status", status).where(F.col("status").isNotNull()).select(
        *key, "status", F.when(F.col("status") == "differs", unequal).alias("differing"), F.to_date("stored.time_utc").alias("day"))
    file_days = dump_rows.select("source_file").distinct().select(
        coin_symbol(file_coin(F.col("source_file"))).alias("coin_symbol"), file_day(F.col("source_file")).alias("day")).distinct()
    covered = bounded(file_days.withColumn("covered", F.lit(True)), FILE_DAYS_BROADCAST_ROWS)
    return found.join(covered, ["coin_symbol", "day"], "left").where("status != 'extra' OR covered").select(*key, "status", "differing")
