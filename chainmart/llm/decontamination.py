"""Find benchmark passages in documents by spaced-seed hashing, tolerating replaced words.

A seed hashes the words at fixed places of a short span and ignores those between. Two masks together
hit every 13-word overlap in which at most one word in five was replaced. Around each hit, benchmark
item and document are laid side by side and compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.llm.texts import LOWER, chunks, mixed, word_hashes, words

#: Word places that a seed reads.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5))
MIN_WORDS = 13
#: Items of fewer than ``MIN_WORDS`` words are cut into parts, one of which no replaced word hits: each is a seed of 1 to 4 words.
SHORT_MASKS = tuple(tuple(range(size)) for size in range(1, 5))
MIN_SIMILARITY = 0.8
#: Benchmark bytes held in memory at a time; a larger benchmark is compared block by block.
BLOCK_BYTES = 4 << 20
#: Bits of a seed hash that index the table of seeds that exist, which answers for most of the text.
TABLE_BITS = 22


def seed_hashes(hashes: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """The seed that starts at each word, as far as the span fits."""
    size = max(0, len(hashes) - mask[-1])
    total = np.full(size, len(mask) + mask[-1], np.uint64)
    for place in mask:
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[place : place + size]
    return mixed(total)


def longest_overlap(same: np.ndarray, similarity: float) -> tuple[int, int]:
    """Start and end of the longest stretch of ``same`` with at least ``similarity`` of true values, true at both ends."""
    hits = np.flatnonzero(same)
    if not len(hits):
        return 0, 0
    sums = np.concatenate([[0.0], np.cumsum(same - similarity)])
    low = np.minimum.accumulate(sums[hits])
    first = hits[np.searchsorted(-low, -(sums[hits + 1] + 1e-9), "left").clip(max=len(hits) - 1)]
    best = int((hits + 1 - first).argmax())
    return int(first[best]), int(hits[best]) + 1


@dataclass
class Benchmark:
    """Seeds of a block of benchmark items, sorted by hash."""

    hashes: np.ndarray
    bounds: np.ndarray
    seeds: list[tuple[np.ndarray, np.ndarray]]
    tables: list[np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array) -> Benchmark:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts, bounds = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for _, data, offsets in chunks(iter([batch]), "text"):
            data = LOWER[data]
            starts, ends, ends_of = words(data, offsets)
            bounds.append(ends_of[1:] + bounds[-1][-1])
            parts.append(word_hashes(data, starts, ends))
        hashes, bounds = np.concatenate(parts), np.concatenate(bounds)
        seeds, tables = [], []
        for mask in MASKS:
            found = seed_hashes(hashes, mask)
            item_end = bounds[np.searchsorted(bounds, np.arange(len(found)), "right")]
            at = np.flatnonzero(np.arange(len(found)) + mask[-1] < item_end)
            order = at[np.argsort(found[at], kind="stable")]
            table = np.zeros(1 << TABLE_BITS, bool)
            table[found[order] >> np.uint64(64 - TABLE_BITS)] = True
            seeds.append((found[order], order))
            tables.append(table)
        sizes = np.diff(bounds)
        parts = (sizes * (1 - MIN_SIMILARITY) + 1e-9).astype(np.int64) + 1
        item = np.repeat(np.arange(len(sizes)), sizes)
        inner = np.arange(len(item)) - bounds[item]
        size = (sizes // parts)[item]
        for mask in SHORT_MASKS:
            at = np.flatnonzero((sizes[item] < MIN_WORDS) & (size == len(mask)) & (inner % len(mask) == 0) & (inner // len(mask) < parts[item]))
            found = seed_hashes(hashes, mask)[at]
            order = np.argsort(found, kind="stable")
            table = np.zeros(1 << TABLE_BITS if len(at) else 0, bool)
            table[found >> np.uint64(64 - TABLE_BITS)] = True
            seeds.append((found[order], at[order]))
            tables.append(table)
        return cls(hashes, bounds, seeds, tables)

    def overlaps(self, hashes: np.ndarray, bounds: np.ndarray, min_words: int, similarity: float) -> Iterator[tuple[int, int, int, int, int]]:
        """Text, item, first word in the text, words and equal words of each overlap that is long and similar enough."""
        aligned = []
        for mask, (known, places), table in zip(MASKS + SHORT_MASKS, self.seeds, self.tables):
            if not len(known):
                continue
            found = seed_hashes(hashes, mask)
            at = np.flatnonzero(table[found >> np.uint64(64 - TABLE_BITS)])
            low, high = np.searchsorted(known, found[at], "left"), np.searchsorted(known, found[at], "right")
            count = high - low
            at = np.repeat(at, count)
            inner = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
            place = places[np.repeat(low, count) + inner]
            text, item = np.searchsorted(bounds, at, "right") - 1, np.searchsorted(self.bounds, place, "right") - 1
            inside = at + mask[-1] < bounds[text + 1]
            aligned.append(np.stack([text, item, at - place], 1)[inside])
        for text, item, shift in np.unique(np.concatenate(aligned), axis=0).tolist() if aligned else ():
            start = max(int(self.bounds[item]), int(bounds[text]) - shift)
            end = min(int(self.bounds[item + 1]), int(bounds[text + 1]) - shift)
            same = self.hashes[start:end] == hashes[start + shift : end + shift]
            first, last = longest_overlap(same, similarity)
            if last - first >= min(min_words, int(self.bounds[item + 1] - self.bounds[item])):
                yield text, item, start + first + shift - int(bounds[text]), last - first, int(same[first:last].sum())


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_WORDS,
    similarity: float = MIN_SIMILARITY,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Overlaps of ``docs`` with ``benchmark`` of ``min_words`` words or more, of which ``similarity`` are equal.

    Words are runs of non-space characters, compared without regard to the case of A-Z. Returns one
    row per document, item and alignment: ``doc_id``, ``item_id``, ``first_word`` (in the document,
    from 0), ``n_words``, ``n_equal``. An item of fewer words counts where all of it
    overlaps. Clean documents, and null or empty texts, give no row. Repeated rows give repeated results.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    types = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}"
    schema = f"{types}, first_word long, n_words long, n_equal long"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        held = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if held.num_rows:
            ids = held["item_id"].combine_chunks()
            known = spark.sparkContext.broadcast((ids, Benchmark.of(held["text"].combine_chunks())))
            found = found.unionByName(rows.mapInArrow(_search(known, min_words, similarity), schema))
    return found


def _search(known, min_words: int, similarity: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, items = known.value
        for batch, data, offsets in chunks(batches, "text"):
            data = LOWER[data]
            starts, ends, bounds = words(data, offsets)
            overlaps = list(items.overlaps(word_hashes(data, starts, ends), bounds, min_words, similarity))
            if overlaps:
                text, item, *rest = map(pa.array, zip(*overlaps))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(text), ids.take(item), *rest], ["doc_id", "item_id", "first_word", "n_words", "n_equal"]
                )

    return search
