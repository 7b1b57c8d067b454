"""Near-duplicate texts by SimHash fingerprints, found with covering locality-sensitive hashing.

The masks come from a covering family: each bit position gets a non-zero code of ``distance + 1``
bits, and each non-zero selector keeps the bits whose code has an odd overlap with it. For up to
``distance`` differing bits there is always a selector that drops them all, so every pair within
the distance agrees under at least one mask. No pair can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.llm.components import components
from chainmart.llm.tables import any_repeated, in_blocks, lowest_reachable, runs, stage

FINGERPRINT_BITS = 64
#: Shingles whose bits are counted at once.
PIECE = 1 << 16

shingle_hash = partial(xxhash.xxh64_intdigest, seed=42)


def covering_masks(distance: int) -> list[int]:
    """Masks of kept bits; any two fingerprints within ``distance`` bits agree under one of them."""
    selectors = range(1, 1 << (distance + 1))
    codes = [1 + i % len(selectors) for i in range(FINGERPRINT_BITS)]
    return [sum(1 << i for i, code in enumerate(codes) if (code & s).bit_count() % 2) for s in selectors]


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the text's word shingles: each bit as in more than half of their XXH64 hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(shingle_hash, shingles), np.uint64, len(words) - size + 1)
    ones = np.zeros(FINGERPRINT_BITS, np.int64)
    for at in range(0, len(hashes), PIECE):
        piece = hashes[at : at + PIECE].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(piece, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text_hash`` and ``bits`` (the fingerprint as a signed long) of every row of ``docs``."""

    def mark(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch[2]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch[0], batch[1], pa.array(found)], ["doc_id", "text_hash", "bits"])

    named = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    return named.mapInArrow(mark, "doc_id long, text_hash long, bits long")


def near_fingerprints(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints ``bits`` within ``distance`` bits, directly or by steps.

    Within a bucket each fingerprint is linked to the smallest it reaches, so a bucket of n
    fingerprints gives less than n links, never all its pairs.
    """
    masks = F.array(*(F.struct(F.lit(i).alias("mask"), F.lit(m - (1 << 64) if m >> 63 else m).cast("long").alias("kept")) for i, m in enumerate(covering_masks(distance))))
    hashed = distinct.select("bits", F.explode(masks).alias("m")).select(
        "bits", F.col("m.mask").alias("mask"), F.col("bits").bitwiseAND(F.col("m.kept")).alias("key")
    )

    def compare(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in runs(rows, "unit"):
            bits = np.unique(unit["bits"].to_numpy())
            low = bits[lowest_reachable(np.bitwise_count(bits[:, None] ^ bits) <= distance)]
            moved = low != bits
            if moved.any():
                yield pa.RecordBatch.from_arrays([pa.array(bits[moved]), pa.array(low[moved])], ["a", "b"])

    return in_blocks(hashed, ["mask", "key"], "bits").select("unit", "bits").mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``distance`` bits, directly or by steps.

    Returns ``doc_id``, ``text_hash``, ``bits`` and ``component_id``, the smallest doc_id reachable. Texts without
    words, nulls included, have fingerprint zero and are linked like any other. A null doc_id is kept
    and is never a component's id unless the group has no other. Repeated rows stay repeated.
    """
    marked = stage(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = stage(marked.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    linked = components(near_fingerprints(distinct.select("bits"), distance)).withColumnRenamed("node", "bits")
    grouped = distinct.join(linked, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    lowest = stage(grouped.groupBy("component").agg(F.min("first").alias("component_id")), "lowest")
    classes = stage(grouped.join(lowest, "component").select("bits", "component_id"), "classes")
    return marked.join(classes, "bits").select("doc_id", "text_hash", "bits", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with the smallest id of their near-duplicate group, once each.

    Of rows without an id whose group has no other, one of each text stays.
    """
    found = near_duplicates(docs, shingle_words, distance, id_col, text_col)
    kept = stage(found.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.struct("doc_id", "text_hash").alias("_kept_row")), "kept_rows")
    rows = docs.withColumn("_kept_row", F.struct(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash")))
    rows = rows.join(kept, "_kept_row", "left_semi")
    if any_repeated(kept, "_kept_row"):
        rows = rows.dropDuplicates(["_kept_row"])
    return rows.select(docs.columns)
