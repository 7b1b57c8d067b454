"""Dashboard measures over the marts: volume, value, fees, prices and blocks per day.

All are plain aggregations: Spark combines partial aggregates on the map side before the
shuffle, so a hot coin or day never reaches one task whole, and only the small per-group
results cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def total_transaction_value(fact: DataFrame) -> DataFrame:
    """Total USD output per coin and calendar month; off-calendar rows form a NULL month."""
    return fact.groupBy("coin_symbol", "tx_year", "tx_month").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("output_total_usd").cast("decimal(30,2)").alias("total_output_usd"),
    )


def transaction_volume_daily(staged_transactions: DataFrame) -> DataFrame:
    """Transactions and their USD output per day and coin (every staged row is a fact row)."""
    return staged_transactions.groupBy("tx_date", "coin_symbol").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("output_total_usd").cast("decimal(30,2)").alias("output_total_usd"),
    )


def avg_fee_by_coin(staged_transactions: DataFrame) -> DataFrame:
    """Mean USD fee per coin over non-null fees, coinbase included, as a double."""
    return staged_transactions.groupBy("coin_symbol").agg(
        F.count(F.lit(1)).alias("tx_count"),
        (F.sum("fee_usd").cast("double") / F.count("fee_usd")).alias("avg_fee_usd"),
    )


def price_trend(market_fact: DataFrame) -> DataFrame:
    """Mean USD price per day and coin, as a double."""
    return market_fact.groupBy("price_date", "crypto_symbol").agg(
        F.avg("price_usd").cast("double").alias("avg_price_usd")
    )


def blocks_per_day(block_dim: DataFrame, calendar_keyed: DataFrame) -> DataFrame:
    """Blocks per calendar day over all coins; blocks dated off the calendar drop out.

    Counts per date key first, then maps the (small) counts to days through the calendar.
    """
    counts = block_dim.where(F.col("block_date_key").isNotNull()).groupBy("block_date_key").agg(
        F.count(F.lit(1)).alias("blocks_mined")
    )
    days = F.broadcast(calendar_keyed.select(F.col("date_key").alias("block_date_key"), "full_date"))
    return counts.join(days, "block_date_key", "inner").select("full_date", "blocks_mined")


def coin_day_overview(block_summary: DataFrame, volume_daily: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per coin and day found in any of the three daily results, side by side."""
    blocks = block_summary.select(
        "coin_symbol",
        F.col("block_date").alias("day"),
        F.col("total_blocks_mined_on_day").alias("blocks_mined"),
        F.col("total_fees_collected_on_day_usd").alias("block_fees_usd"),
    )
    volume = volume_daily.select(
        "coin_symbol", F.col("tx_date").alias("day"), "tx_count", F.col("output_total_usd").alias("tx_output_usd")
    )
    price = prices.select(F.col("crypto_symbol").alias("coin_symbol"), F.col("price_date").alias("day"), "avg_price_usd")
    return (
        blocks.join(volume, ["coin_symbol", "day"], "full_outer")
        .join(price, ["coin_symbol", "day"], "full_outer")
        .select("coin_symbol", "day", "blocks_mined", "block_fees_usd", "tx_count", "tx_output_usd", "avg_price_usd")
    )


def miner_share_daily(chain_blocks: DataFrame) -> DataFrame:
    """Blocks and fees per guessed miner, coin and day, with the miner's share of the day's blocks.

    Miners are heavily skewed (a few pools find most blocks), so counts are aggregated first
    with map-side partial aggregation; the share is a window over the small per-miner result,
    whose groups hold one row per miner of a coin-day.
    """
    per_miner = chain_blocks.groupBy(
        "coin_symbol", F.to_date("time_utc").alias("block_date"), "guessed_miner"
    ).agg(
        F.count(F.lit(1)).alias("blocks_mined"),
        F.sum("fee_usd").cast("decimal(30,2)").alias("fees_usd"),
    )
    day = Window.partitionBy("coin_symbol", "block_date")
    return per_miner.withColumn(
        "share_of_day", F.col("blocks_mined") / F.sum("blocks_mined").over(day)
    )


def daily_changes(values: DataFrame, name: str) -> DataFrame:
    """Relative change ``name`` of each coin's ``value`` against the day before, where both days have one.

    The window holds one row for each calendar day of a coin.
    """
    days = Window.partitionBy("coin_symbol").orderBy("day")
    previous = F.when(F.lag("day").over(days) == F.date_sub("day", 1), F.lag("value").over(days))
    return values.withColumn(name, F.try_divide("value", previous) - 1).where(F.col(name).isNotNull()).select("coin_symbol", "day", name)


def price_activity_correlation(chain_transactions: DataFrame, market_prices: DataFrame, max_lag: int = 7) -> DataFrame:
    """Correlation of daily changes in price and in the number of transactions, per coin and lag in days.

    With a positive lag, activity is taken that many days before the price. ``correlation`` is null with fewer than two
    pairs of changes, or if one side does not vary. Coins found in only one table have no row.
    """
    activity = chain_transactions.groupBy("coin_symbol", F.to_date("time_utc").alias("day")).agg(
        F.count(F.lit(1)).cast("double").alias("value"))
    price = market_prices.groupBy("coin_symbol", F.col("price_date").alias("day")).agg(
        F.avg(F.col("price_usd").cast("double")).alias("value"))
    lags = F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))).alias("lag_days")
    coins = activity.select("coin_symbol").distinct().join(price.select("coin_symbol").distinct(), "coin_symbol")
    moves = daily_changes(price, "price").select("coin_symbol", "day", "price", lags).withColumn("day", F.date_sub("day", F.col("lag_days")))
    pairs = moves.join(daily_changes(activity, "activity"), ["coin_symbol", "day"])
    varies = (F.min("price") < F.max("price")) & (F.min("activity") < F.max("activity"))
    spread = F.stddev_pop("price") * F.stddev_pop("activity")
    found = pairs.groupBy("coin_symbol", "lag_days").agg(
        F.count(F.lit(1)).alias("pairs"), F.when(varies, F.try_divide(F.covar_pop("price", "activity"), spread)).alias("correlation"))
    return coins.select("coin_symbol", lags).join(found, ["coin_symbol", "lag_days"], "left").select(
        "coin_symbol", "lag_days", F.coalesce("pairs", F.lit(0).cast("bigint")).alias("pairs"), "correlation")


def restated(published: DataFrame, current: DataFrame) -> DataFrame:
    """Figures of ``published``, an earlier day overview, that the ``current`` one gives differently or no longer."""
    key = ["coin_symbol", "day"]
    figures = [c for c in published.columns if c not in key]
    was, now = (df.select(*key, F.struct(*figures).alias(side)) for df, side in ((published, "was"), (current, "now")))
    values = F.array(*(
        F.struct(F.lit(c).alias("figure"), F.col(f"was.{c}").cast("double").alias("published"), F.col(f"now.{c}").cast("double").alias("current"),
                 F.col(f"was.{c}").eqNullSafe(F.col(f"now.{c}")).alias("same"))
        for c in figures))
    return was.join(now, key, "left").select(*key, F.inline(values)).where("published IS NOT NULL AND NOT same").drop("same")
