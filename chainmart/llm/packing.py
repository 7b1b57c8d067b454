"""Pack documents into training sequences of fixed length: best fit under source and duplicate conflicts.

Bins are kept by the room they have left. Each carries a bitmap of its sources and one of its
duplicate clusters. A piece goes to the bin with the least sufficient room; if a bitmap shows a
conflict there, the search goes on to the next bin in that order until one is compatible.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.llm.tables import any_repeated, stage
from chainmart.llm.texts import chunks, words

CAPACITY = 2048
#: Texts of a source that a bin may hold: each source has so many bits in a bin's bitmap, each for a part of its texts.
SOURCE_TEXTS = 4
#: Pieces packed together in one task; more fill bins slightly better.
PACK_ROWS = 4096


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[int]:
    """The bin of each piece. No bin holds more than ``capacity``, nor a source or cluster number twice.

    The numbers stand for bits: small integers, negative for none.
    """
    bins: list[list[int]] = []  # bitmaps of sources and of clusters
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set if a bin has room r
    placed = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size, source, cluster = sizes[i], 1 << sources[i] if sources[i] >= 0 else 0, 1 << clusters[i] if clusters[i] >= 0 else 0
        later = rooms >> size
        room, chosen = size, -1
        while later and chosen < 0:
            step = (later & -later).bit_length() - 1
            room += step
            later >>= step + 1
            chosen = next((b for b in by_room[room] if not (bins[b][0] & source or bins[b][1] & cluster)), -1)
            room += chosen < 0
        if chosen < 0:
            chosen, room = len(bins), capacity
            bins.append([0, 0])
        else:
            by_room[room].remove(chosen)
            if not by_room[room]:
                rooms &= ~(1 << room)
        bins[chosen][0] |= source
        bins[chosen][1] |= cluster
        by_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
        placed[i] = chosen
    return placed


def cut_pieces(docs: DataFrame, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` words of each text: ``start`` and ``length`` in characters, ``n_words``.

    The pieces of a text joined in order give the text back. A text without words is one piece of 0 words.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in chunks(batches, "text"):
            starts, _, bounds = words(data, offsets)
            counts = np.diff(bounds)
            pieces = np.maximum(1, -(-counts // capacity))
            text = np.repeat(np.arange(len(counts)), pieces)
            number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            characters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
            first = np.where(number == 0, offsets[text], np.append(starts, 0)[bounds[text] + number * capacity * (number > 0)])
            last = np.append(first[1:], offsets[-1])
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(pa.array(text)) for c in ("_row", "source", "cluster")), pa.array(number), pa.array(characters[first] - characters[offsets[text]]),
                 pa.array(characters[last] - characters[first]), pa.array(np.minimum(capacity, counts[text] - number * capacity))],
                ["_row", "source", "cluster", "piece", "start", "length", "n_words"],
            )

    return docs.mapInArrow(cut, "_row struct<id:long,text:long>, source long, cluster long, piece long, start long, length long, n_words long")


def pack_documents(
    docs: DataFrame, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", cluster_col: str | None = None,
    near: DataFrame | None = None, source_texts: int = SOURCE_TEXTS,
) -> DataFrame:
    """Pack whole texts into bins of at most ``capacity`` words.

    Returns one row per piece: ``bin_id``, ``position`` in the bin, ``doc_id``, ``piece``, ``start``
    (characters), ``n_words`` and ``text``. A text of more than ``capacity`` words is cut between
    words. A bin never holds two texts of a duplicate cluster (``cluster_col``, or equal texts; or the
    groups in ``near``, as ``near_duplicates`` returns them), nor more than ``source_texts`` of a source. Null sources and clusters conflict with nothing. Null and empty texts are
    packed as empty pieces. Rows equal in id and text stay as many as they are.
    """
    row = F.struct(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text"))
    text = F.col(text_col)
    cluster = F.xxhash64(cluster_col) if cluster_col else F.xxhash64(text_col)
    cluster = F.when(F.col(cluster_col).isNotNull() if cluster_col else F.length(text) > 0, cluster)
    source = F.when(F.col(source_col).isNotNull(), F.xxhash64(source_col))
    named = docs.select(row.alias("_row"), source.alias("source"), cluster.alias("cluster"), text.alias("text"))
    filled = {c: F.when(F.col("n_words") > 0, F.col(c)) for c in ("source", "cluster")}
    cut = cut_pieces(named, capacity)
    if near is not None:  # joined to the pieces, which carry no text
        groups = near.select(F.struct(F.col("doc_id").alias("id"), F.col("text_hash").alias("text")).alias("_row"), "component_id").distinct()
        group = F.when(F.col("component_id").isNotNull(), F.xxhash64("component_id")).otherwise(F.col("cluster"))
        cut = cut.join(groups, "_row", "left").withColumn("cluster", group).drop("component_id")
    pieces = stage(cut.withColumns(filled), "pieces")
    packs = max(1, math.ceil(pieces.count() / PACK_ROWS))
    dealt = (
        pieces.withColumn("part", F.pmod(F.xxhash64("_row", "piece"), F.lit(source_texts)))
        .withColumn("pack", F.pmod(F.xxhash64("_row", "piece", F.lit("pack")), F.lit(packs)))
    )

    def fill(key: tuple, held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values(["id", "text_hash", "piece"], kind="stable", na_position="last").reset_index(drop=True)
        codes = held.groupby(["source", "part"], dropna=True).ngroup()
        same = held.groupby("cluster", dropna=True)["piece"].transform("size")
        clusters = held["cluster"].where(same > 1).factorize()[0]
        placed = best_fit(held["n_words"].tolist(), codes.fillna(-1).astype(int).tolist(), clusters.tolist(), capacity)
        held["bin_id"] = key[0] * (1 << 32) + np.array(placed, np.int64)
        held["position"] = held.groupby("bin_id").cumcount()
        return held[["bin_id", "position", "id", "text_hash", "piece", "start", "length", "n_words"]]

    packed = stage(
        dealt.select("pack", "_row.id", F.col("_row.text").alias("text_hash"), "source", "part", "cluster", "piece", "start", "length", "n_words")
        .groupBy("pack").applyInPandas(fill, "bin_id long, position long, id long, text_hash long, piece long, start long, length long, n_words long"),
        "packed",
    )
    texts = docs.select(row.alias("_row"), text.alias("text"))
    if any_repeated(pieces, "_row", "piece"):  # equal rows share an id and text: each piece takes the text once
        texts = texts.dropDuplicates(["_row"])
    found = packed.withColumn("_row", F.struct("id", F.col("text_hash").alias("text"))).join(texts, "_row")
    return found.select(
        "bin_id", "position", F.col("id").alias("doc_id"), "piece", "start", "n_words",
        F.substring("text", F.col("start").cast("int") + 1, F.col("length").cast("int")).alias("text"),
    )
