"""Delete runs of lines that stand earlier in the corpus, found by winnowing over line hashes.

A window is a shortest run of whole lines with at least ``min_words`` words. The line with the
smallest hash in each window is its fingerprint. A repeated run holds the same windows wherever it
stands, so it has the same fingerprints: none is missed, and most windows of new text are dropped as
soon as their fingerprint proves unique. Around fingerprints that occur again, all windows are
matched, which extends each match both ways as far as the text agrees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.llm.tables import stage
from chainmart.llm.texts import chunks, mixed, powers, word_hashes, words

#: Short enough that one repeated line of a few words goes by itself.
MIN_WORDS = 5
#: Low bits of a line's hash that give way to its place, so that a minimum also tells where it stands.
PLACE_BITS = 23
LAST_ID = (1 << 63) - 1


def line_windows(data: np.ndarray, offsets: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """All windows of the texts: text, first and last line, hash, fingerprint, and if it is new in its text.

    Lines are compared without the space around them; lines without words are skipped.
    """
    starts, ends, bounds = words(data, offsets)
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    line_of = breaks[starts] - breaks[offsets[text_of]]
    new = np.concatenate([[True], (text_of[1:] != text_of[:-1]) | (line_of[1:] != line_of[:-1])])
    first_word = np.flatnonzero(new)
    last_word = np.append(first_word[1:], len(starts))
    text, line = text_of[first_word], line_of[first_word]
    hashes = word_hashes(data, starts[first_word], ends[last_word - 1])
    # Windows that start at each line, and windows that end at each line.
    lines, text_end = np.arange(len(line)), np.searchsorted(text, text, "right")
    text_start = np.searchsorted(text, text, "left")
    until = np.searchsorted(last_word, first_word + min_words)
    since = np.searchsorted(first_word, last_word - min_words, "right") - 1
    ahead, back = until < text_end, (since >= text_start) & (last_word >= min_words)
    pairs = np.unique(np.concatenate([lines[ahead] << 32 | until[ahead], since[back] << 32 | lines[back]]))
    first, last = pairs >> 32, pairs & 0xFFFFFFFF
    if not len(first):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    rising, falling = powers(len(line))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * rising)])
    window = mixed((sums[last + 1] - sums[first]) * falling[first])
    placed = np.append(hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | lines.astype(np.uint64) % np.uint64(1 << PLACE_BITS), np.uint64(2**64 - 1))
    least = np.minimum.reduceat(placed, np.stack([first, last + 1], 1).ravel())[::2]
    fresh = np.zeros(len(least), bool)
    fresh[np.unique(least, return_index=True)[1]] = True
    return text[first], line[first], line[last], window.view(np.int64), (least >> np.uint64(PLACE_BITS)).view(np.int64), fresh


def delete_repeated_lines(
    docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with every run of whole lines deleted that has ``min_words`` words and stands earlier.

    Earlier means a smaller id, or a line further up in the same text; null ids come last. A line
    that goes always still stands earlier in the corpus. All rows stay: a text that is repeated
    whole becomes empty, a null text stays null. Rows equal in id and text count as one. Adds
    ``lines_deleted`` (int).
    """
    key = {"_row_id": F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)), "_row_text": F.xxhash64(F.col(text_col))}
    columns = ["_row_id", "_row_text", "first", "last", "window", "fingerprint", "fresh"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in chunks(batches, "text"):
            text, *found = line_windows(data, offsets, min_words)
            yield pa.RecordBatch.from_arrays(
                [batch["_row_id"].take(pa.array(text)), batch["_row_text"].take(pa.array(text)), *map(pa.array, found)], columns
            )

    windows = stage(
        docs.select(*(c.alias(n) for n, c in key.items()), F.col(text_col).alias("text"))
        .mapInArrow(find, "_row_id long, _row_text long, first long, last long, window long, fingerprint long, fresh boolean"),
        "line_windows",
    )
    again = stage(windows.filter("fresh").groupBy("fingerprint").count().filter("count > 1").select("fingerprint"), "fingerprints")
    candidates = stage(windows.join(again, "fingerprint", "left_semi").select("_row_id", "_row_text", "first", "last", "window"), "candidates")
    place = F.struct("_row_id", "_row_text", "first")
    earliest = stage(
        candidates.groupBy("window").agg(F.min(place).alias("kept"), F.max(place).alias("latest"))
        .filter("kept != latest").select("window", "kept"),
        "earliest",
    )
    runs = (
        candidates.join(earliest, "window").filter(place != F.col("kept"))
        .groupBy("_row_id", "_row_text").agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("_runs"))
    )
    runs = stage(runs.select("_row_id", "_row_text", _merged("_runs").alias("_runs")), "repeated_runs")
    lines = F.split(F.col(text_col), "\n", -1)
    kept = F.filter(lines, lambda _, i: ~F.exists("_runs", lambda r: i.between(r["first"], r["last"])))
    marked = docs.withColumns(key).join(runs, ["_row_id", "_row_text"], "left")
    cut = marked.withColumn("_kept_lines", F.when(F.col("_runs").isNotNull(), kept))
    gone = F.when(F.col("_runs").isNotNull(), F.size(lines) - F.size("_kept_lines")).otherwise(0).cast("int")
    text = F.when(F.col("_runs").isNotNull(), F.array_join("_kept_lines", "\n")).otherwise(F.col(text_col))
    return cut.withColumns({"lines_deleted": gone, text_col: text}).select(*(c for c in docs.columns if c != "lines_deleted"), "lines_deleted")


def _merged(runs: str) -> F.Column:
    """Sorted runs of lines, joined where they touch or overlap."""
    kind = "array<struct<first:bigint,last:bigint>>"

    def add(done: F.Column, run: F.Column) -> F.Column:
        before = F.get(done, F.size(done) - 1)
        joined = F.struct(before["first"].alias("first"), F.greatest(before["last"], run["last"]).alias("last"))
        return F.when(
            before["last"] + 1 >= run["first"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))
        ).otherwise(F.concat(done, F.array(run))).cast(kind)

    return F.aggregate(runs, F.array().cast(kind), add)
