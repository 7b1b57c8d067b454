"""Physical plan properties the jobs rely on at scale: pruned scans, broadcast dimensions,
pushed filters, and no Python evaluation in the models and checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chainmart.plans import checks, loads, models
from chainmart.sinks.warehouse import TableLayout
from chainmart.sources import seeds


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_volume_scan_reads_only_needed_columns(spark, tiny):
    plan = physical(models.transaction_volume_daily(spark, tiny))
    scan = next(line for line in plan.splitlines() if "chain_transactions.parquet" in line)
    assert "ReadSchema: struct<coin_symbol:string,time_utc:timestamp_ntz,output_usd:decimal(20,2)>" in scan
    assert "partial_count" in plan  # map-side partial aggregation before the shuffle


def test_calendar_and_coins_are_broadcast_into_the_star_fact(spark, tiny):
    plan = physical(models.fct_transactions_star(spark, tiny))
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan


def test_a_checked_set_is_read_with_one_task_a_core(spark):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        few = seeds.bounded(spark.range(20).groupBy((F.col("id") % 5).alias("k")).count(), 10)
        assert few.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
        assert sorted(tuple(r) for r in few.collect()) == [(k, 4) for k in range(5)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        seeds.release_bounded()


def test_files_of_a_stored_table_are_listed_once_for_each_state(spark, monkeypatch):
    wh = loads.open_warehouse(spark, "test-listing")
    rows = spark.sql("SELECT id, date_add(DATE'2025-01-01', CAST(id AS int)) AS day FROM range(3)")
    layout = TableLayout("days", rows.schema, "part_date", "day")
    listed = []
    reader = wh._reader
    monkeypatch.setattr(wh, "_reader", lambda name: listed.append(name) or reader(name))
    wh.overwrite(layout, rows)
    earlier = wh.read(layout)
    assert earlier.join(wh.read(layout), "id").count() == 3 and len(listed) == 1
    wh.replace_partitions(layout, rows.where("id = 1").withColumn("id", F.col("id") + 10), [dt.date(2025, 1, 2)])
    assert sorted(r.id for r in wh.read(layout).collect()) == [0, 2, 11] and len(listed) == 2
    assert sorted(r.id for r in earlier.collect()) == [0, 1, 2]
