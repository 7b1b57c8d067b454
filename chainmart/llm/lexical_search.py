"""Ranked search for many queries at once, with a sketch of maxima for each document.

What a term adds to a document's score is its impact there. Terms are hashed to the places of a short
sketch, and each place keeps the greatest impact. Looking up a query's terms gives a score that the
document cannot exceed. Documents are scored exactly from the highest of these bounds down, until the next
bound cannot reach the best scores found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmart.llm.tables import stage
from chainmart.llm.texts import LOWER, chunks, word_hashes, words

#: Places of a document's sketch.
SKETCH = 512
#: Queries answered in one pass over the documents: at most so many, with about so many bytes of text.
PASS_QUERIES, PASS_BYTES = 2048, 1 << 20
#: Documents whose bounds are looked up together.
BOUND_ROWS = 2048
#: Documents scored exactly at a time, from the highest bound down.
SCORED_ROWS = 32

#: Bytes between terms: terms are runs of ASCII letters and digits and of all other characters.
GAPS = np.ones(256, bool)
GAPS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each term, A-Z in lower case, and the n + 1 bounds of the texts."""
    starts, ends, bounds = words(data, offsets, GAPS)
    return word_hashes(LOWER[data], starts, ends).view(np.int64), bounds


def spans(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers ``first[i]`` to ``first[i] + size[i] - 1``, one run after the other."""
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


def index_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, ``n`` (terms with repeats) and, for the sorted ``vocabulary``, ``terms`` (places in it) and ``tf``."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in chunks(batches, "text"):
            hashes, bounds = term_hashes(data, offsets)
            place = np.minimum(np.searchsorted(known.value, hashes), len(known.value) - 1)
            asked = known.value[place] == hashes
            text = np.repeat(np.arange(len(batch)), np.diff(bounds))[asked]
            pairs, times = np.unique(text * len(known.value) + place[asked], return_counts=True)
            text, place = np.divmod(pairs, len(known.value))
            cuts = pa.array(np.searchsorted(text, np.arange(len(batch) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(cuts, pa.array(x.astype(np.int32))) for x in (place, times)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(bounds)), *lists], ["doc_id", "n", "terms", "tf"])

    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, tf array<int>")


class Ranking:
    """The best documents for each query so far; ``asked`` holds each query's terms and how often it names them."""

    def __init__(self, asked: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, docs: int, terms: int, most: int):
        self.asked, self.weights, self.docs, self.terms, self.most = asked, weights, docs, terms, most
        self.place = np.arange(len(weights)) % SKETCH
        self.lookup = np.zeros((SKETCH, len(asked)))
        for query, (term, times) in enumerate(asked):
            np.add.at(self.lookup[:, query], self.place[term], times)
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)

    def add(self, ids: np.ndarray, n: np.ndarray, cuts: np.ndarray, term: np.ndarray, tf: np.ndarray) -> None:
        """Rank further documents; their terms stand one document after the other, ending at ``cuts``."""
        size = np.diff(cuts)
        length = 25 + 75 * n * self.docs // self.terms
        impact = self.weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(length, size)))
        rising = np.argsort(impact, kind="stable")  # of several values for a place, the last one stays
        sketch = np.zeros((len(ids), SKETCH))
        sketch[np.repeat(np.arange(len(ids)), size)[rising], self.place[term[rising]]] = impact[rising]
        bounds = (sketch @ self.lookup).T  # whole numbers below 2^53, so exact
        times = np.zeros(len(self.weights), np.int64)
        for query, (named, repeats) in enumerate(self.asked):
            scores, found = self.best[query]
            least = scores[-1] if len(scores) == self.most else 1
            open_rows = np.flatnonzero(bounds[query] >= least)
            if not len(open_rows):
                continue
            times[named] = repeats
            open_rows = open_rows[np.lexsort((ids[open_rows], -bounds[query][open_rows]))]
            for start in range(0, len(open_rows), SCORED_ROWS):
                rows = open_rows[start : start + SCORED_ROWS]
                if len(scores) == self.most and bounds[query][rows[0]] < scores[-1]:
                    break
                at = spans(cuts[rows], size[rows])
                sums = np.concatenate([[0], np.cumsum(impact[at] * times[term[at]])])
                ends = np.cumsum(size[rows])
                exact = sums[ends] - sums[ends - size[rows]]
                scores, found = np.append(scores, exact[exact > 0]), np.append(found, ids[rows][exact > 0])
                order = np.lexsort((found, -scores))[: self.most]
                scores, found = scores[order], found[order]
            self.best[query] = scores, found
            times[named] = 0


def _answered(docs: DataFrame, queries: pa.Table, most: int) -> DataFrame:
    """``item``, ``doc_id`` and ``score``: for each of the queries, the best documents of every task."""
    parts = [(batch["item"].to_numpy(), *term_hashes(data, offsets)) for batch, data, offsets in chunks(iter(queries.to_batches()), "text")]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.int64), *(hashes for _, hashes, _ in parts)]))
    items, asked = [], []
    for numbers, hashes, bounds in parts:
        for item, start, end in zip(numbers, bounds, bounds[1:]):
            if end > start:
                items.append(item)
                asked.append(np.unique(np.searchsorted(vocabulary, hashes[start:end]), return_counts=True))
    schema = "item long, doc_id long, score long"
    if not items:
        return docs.sparkSession.createDataFrame([], schema)
    index = stage(index_terms(docs, vocabulary), "term_index")
    totals = index.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    n, terms = totals["docs"], max(1, totals["terms"] or 0)
    holding = index.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()  # one row for each term asked for
    weights = np.zeros(len(vocabulary), np.int64)
    weights[holding["term"].to_numpy()] = [math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in holding["count"].to_pylist()]
    shared = docs.sparkSession.sparkContext.broadcast((asked, weights))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(*shared.value, n, terms, most)
        for batch in batches:
            for start in range(0, len(batch), BOUND_ROWS):
                piece = batch.slice(start, BOUND_ROWS)
                cuts = np.concatenate([[0], np.cumsum(piece["terms"].value_lengths().to_numpy())])
                ranking.add(piece["doc_id"].to_numpy(), piece["n"].to_numpy(), cuts, *(piece[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "tf")))
        for item, (scores, found) in zip(items, ranking.best):
            if len(scores):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(scores), item)), pa.array(found), pa.array(scores)], ["item", "doc_id", "score"])

    return index.mapInArrow(rank, schema)


def search(docs: DataFrame, queries: DataFrame, most: int = 10, id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``most`` best documents of ``docs`` for each row of ``queries``.

    Returns the query's id, ``rank`` (from 1), ``doc_id`` and ``score``; of equal scores the smaller id comes
    first. Scores weigh rare terms, frequent in the document, against its length. Queries and documents
    that are null or hold no term find nothing and are not found. Rows of ``docs`` equal in id are documents of
    their own, and so are rows of ``queries``. Terms are told apart by 64-bit hashes.
    """
    named = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    asked = stage(queries.select(F.monotonically_increasing_id().alias("item"), F.col(query_col).alias("_id"), F.col(query_text).alias("text")), "queries")
    size = asked.agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    passes = max(1, math.ceil(size["n"] / PASS_QUERIES), math.ceil((size["bytes"] or 0) / PASS_BYTES))
    found = None
    for number in range(passes):
        block = asked.filter(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).select("item", "text").toArrow()
        part = stage(_answered(named, block, most), "found")
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return best.join(asked.select("item", "_id"), "item").select(F.col("_id").alias(query_col), "rank", "doc_id", "score")
