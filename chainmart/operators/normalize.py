"""From landed API responses and dump rows to typed rows shaped like the raw tables.

Each function is a narrow ``DataFrame -> DataFrame`` transform: one pass of native column
expressions with no shuffle, except where a function's output must count exact landing
copies once (those drop duplicates on the narrowest key available).

Arrival order travels with every row as ``(batch_seq, pos)``: Spark rows have no order, so
"last arrival wins" downstream is decided by these two columns, never by row position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmart.functions import coins
from chainmart.functions import lenient as L
from chainmart.sources.seeds import bounded

LANDING_COLUMNS = ("endpoint", "coin", "request_date", "batch_seq", "loaded_at")
# Largest set of repeated responses broadcast to the landing scan.
REPEATED_BROADCAST_ROWS = 1_000_000


def parsed_data_array(body: Column) -> Column:
    """The top-level ``data`` array of a JSON body as ``array<variant>``.

    NULL for a null body, invalid JSON, a missing or null ``data``, or a ``data`` that is
    not an array (an object, a number...).
    """
    return F.try_variant_get(F.try_parse_json(body), "$.data", "array<variant>")


def exploded_elements(responses: DataFrame) -> DataFrame:
    """Every element of every response's data array with its 0-based position.

    Keeps non-object elements (flagged by ``is_object``) so that audits can count them;
    repeated landing rows are not removed here.
    """
    return (
        responses.select(*LANDING_COLUMNS, F.posexplode(parsed_data_array(F.col("body"))).alias("pos", "element"))
        .withColumn("is_object", L.json_kind(F.col("element")).startswith("OBJECT"))
    )


def unique_responses(responses: DataFrame) -> DataFrame:
    """Landing rows with exact copies (same ``batch_seq``) reduced to one.

    Only ``batch_seq`` is shuffled to find repeated responses; rows whose ``batch_seq`` is
    unique - nearly all of them - are kept where they are, and only the repeated ones are
    de-duplicated. The repeated set is broadcast when its size check passes, so the landing
    bodies never cross the network unless copies are themselves a large share of the data.
    """
    repeated = bounded(
        responses.groupBy("batch_seq").agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1").select("batch_seq"),
        REPEATED_BROADCAST_ROWS,
    )
    singles = responses.join(repeated, "batch_seq", "left_anti")
    copies = responses.join(repeated, "batch_seq", "left_semi").dropDuplicates(["batch_seq"])
    return singles.unionByName(copies)


def landed_records(responses: DataFrame) -> DataFrame:
    """One row per JSON object inside a response's data array: landing columns, pos, record.

    ``record`` is a variant; non-object elements give no row; exact landing copies count once.
    """
    return (
        exploded_elements(unique_responses(responses))
        .where(F.col("is_object"))
        .select(*LANDING_COLUMNS, F.col("pos").cast("int").alias("pos"), F.col("element").alias("record"))
    )


def explode_payload(responses: DataFrame) -> DataFrame:
    """Unwrap each landed chain response into one row per object in its data array.

    Exact landing copies (same ``batch_seq``) count once. ``record`` is the object's JSON text.
    """
    return landed_records(responses).select(*LANDING_COLUMNS, "pos", F.to_json("record").alias("record"))


# Record fields read by the block and transaction loaders: (key, int rule applies, int type).
BLOCK_FIELDS = (
    ("id", True, "bigint"), ("hash", False, None), ("time", False, None), ("guessed_miner", False, None),
    ("transaction_count", True, "int"), ("output_total", False, None), ("fee_total", False, None),
    ("output_total_usd", False, None), ("fee_total_usd", False, None), ("size", True, "bigint"),
    ("difficulty", False, None),
)
TRANSACTION_FIELDS = (
    ("block_id", True, "bigint"), ("hash", False, None), ("time", False, None), ("input_count", True, "int"),
    ("output_count", True, "int"), ("output_total", False, None), ("output_total_usd", False, None),
    ("fee_usd", False, None), ("is_coinbase", False, None), ("size", True, "bigint"),
)


def record_parts(records: DataFrame, fields) -> DataFrame:
    """First projection: each field's JSON kind and text (and int value) as plain columns."""
    parts = [p for key, with_int, int_type in fields for p in L.field_parts(F.col("record"), key, with_int, int_type or "bigint")]
    return records.select("batch_seq", "pos", "request_date", "coin", *parts)


def block_columns() -> list[Column]:
    """Typed raw block columns from extracted record parts, under the lenient rules."""
    return [
        L.part_int("id").alias("block_id"),
        coins.coin_symbol(F.col("coin")).alias("coin_symbol"),
        L.part_text("hash").alias("hash"),
        L.parse_chain_time(L.part_text("time")).alias("time_utc"),
        F.when(L.part_absent("guessed_miner"), F.lit("Unknown")).otherwise(L.part_text("guessed_miner")).alias("guessed_miner"),
        L.part_int("transaction_count", "int").alias("transaction_count"),
        L.base_units_to_coins(L.part_number_text("output_total")).alias("output_btc"),
        L.part_decimal("output_total_usd", 2).alias("output_usd"),
        L.base_units_to_coins(L.part_number_text("fee_total")).alias("fee_btc"),
        L.part_decimal("fee_total_usd", 2).alias("fee_usd"),
        L.bytes_to_kib(L.part_number_text("size")).alias("size_kb"),
        F.when(~L.part_absent("size"), L.part_int("size")).alias("size_bytes"),
        L.decimal_from_text(L.part_number_text("difficulty"), 8).alias("difficulty"),
    ]


def normalize_blocks(responses: DataFrame, with_time_flag: bool = False) -> DataFrame:
    """Typed block rows, one per landed block record, keyed by arrival ``(batch_seq, pos)``.

    ``with_time_flag`` adds ``time_present`` (the record's time key held a non-null value)
    for the type-bound checks.
    """
    recs = landed_records(responses.where(F.col("endpoint") == "blocks"))
    extra = [L.part_present("time").alias("time_present")] if with_time_flag else []
    return record_parts(recs, BLOCK_FIELDS).select("batch_seq", "pos", "request_date", *block_columns(), *extra)


def transaction_columns() -> list[Column]:
    """Typed raw transaction columns from extracted record parts, under the lenient rules."""
    coinbase_kind = F.col("is_coinbase__kind")
    return [
        coins.coin_symbol(F.col("coin")).alias("coin_symbol"),
        L.part_text("hash").alias("transaction_hash"),
        L.part_int("block_id").alias("block_height"),
        L.part_int("input_count", "int").alias("input_count"),
        L.part_int("output_count", "int").alias("output_count"),
        L.parse_chain_time(L.part_text("time")).alias("time_utc"),
        L.base_units_to_coins(L.part_number_text("output_total")).alias("output_btc"),
        L.part_decimal("output_total_usd", 2).alias("output_usd"),
        L.part_decimal("fee_usd", 2).alias("transaction_fee_usd"),
        F.when(L.part_absent("is_coinbase"), F.lit(False))
        .when(coinbase_kind == "BOOLEAN", L.part_text("is_coinbase") == "true")
        .alias("is_coinbase"),
        F.when(~L.part_absent("size"), L.part_int("size")).alias("size_bytes"),
    ]


def has_block_reference(record: Column) -> Column:
    """True when a transaction record names a block: ``block_id`` present and not JSON null."""
    ref = L.field(record, "block_id")
    return ref.isNotNull() & ~F.is_variant_null(ref)


def normalize_transactions(responses: DataFrame, with_time_flag: bool = False) -> DataFrame:
    """Typed transaction rows, one per landed record that names a block."""
    recs = landed_records(responses.where(F.col("endpoint") == "transactions"))
    extra = [L.part_present("time").alias("time_present")] if with_time_flag else []
    return (
        record_parts(recs, TRANSACTION_FIELDS)
        .where(L.part_present("block_id"))
        .select("batch_seq", "pos", "request_date", *transaction_columns(), *extra)
    )


def market_columns(body: Column) -> dict[str, Column]:
    doc = F.try_parse_json(body)
    return {
        name: F.variant_get(doc, f"$.market_data.{path}.usd", "variant")
        for name, path in (("price_usd", "current_price"), ("volume_usd", "total_volume"),
                           ("market_cap_usd", "market_cap"))
    }


def normalize_market(responses: DataFrame) -> DataFrame:
    """USD price, volume and market cap of each landed market response with all three numbers.

    Zero is kept; a missing, null or non-numeric measure drops the row, as does a coin id
    that is not tracked. Measures are exact, rounded half away from zero to 18 places.
    """
    measures = market_columns(F.col("body"))
    numeric = [L.json_kind(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
               | L.json_kind(v).startswith("DECIMAL") for v in measures.values()]
    out = responses.select(
        "batch_seq",
        coins.tracked_symbol(F.col("coin_id")).alias("coin_symbol"),
        F.col("request_date").alias("price_date"),
        *[F.when(ok, L.decimal_from_text(L.variant_text(v), 18)).alias(name)
          for (name, v), ok in zip(measures.items(), numeric)],
        *[ok.alias(f"_ok{i}") for i, ok in enumerate(numeric)],
    )
    ok_all = F.col("_ok0") & F.col("_ok1") & F.col("_ok2")
    return (
        out.where(F.col("coin_symbol").isNotNull() & F.coalesce(ok_all, F.lit(False)))
        .drop("_ok0", "_ok1", "_ok2")
        .dropDuplicates(["batch_seq"])
    )
