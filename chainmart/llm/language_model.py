"""Text scores from a byte-level language model by context-tree weighting.

Each byte is eight binary decisions. Every context, the bytes just before, counts the decisions made
after it, and the Krichevsky-Trofimov rule turns counts into a probability. Weighting mixes the
contexts of all lengths by how well each would have predicted the training text. A text ends with a byte
that no UTF-8 text holds, so the probabilities of all texts add up to one. All contexts of the
training text count, however rare. They are a table: contexts with the same last bytes are weighed
together in one task, and only the few shortest ones are weighed in one place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.llm.tables import stage
from chainmart.llm.texts import LOWER, chunks, word_hashes, words

#: Bytes of the longest context.
DEPTH = 5
#: Contexts that agree in so many last bytes are weighed together; shorter ones are few in any corpus.
SHARED = 3
#: Contexts are weighed in groups of at least so many grams at a time.
GROUP_GRAMS = 1 << 16
#: Grams whose probability every task holds; rarer ones are looked up by a join.
FREQUENT_GRAMS = 2_000_000
#: Words whose counts every task holds; rarer ones are looked up by a join.
FREQUENT_WORDS = 1_000_000
#: Bytes of text that are scored at a time, at some hundred bytes of memory each.
SCORED_BYTES = 1 << 20
#: Different keys that a task counts before it passes them on.
HELD_KEYS = 1_500_000


#: Stands after the last byte of each text.
END = 0xFF


def ended(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with ``END`` after each, and their offsets."""
    return np.insert(data, offsets[1:], END), offsets + np.arange(len(offsets))


def grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """At each byte, the ``DEPTH`` bytes before it and itself as one number; before a text stand zeros."""
    codes = np.zeros(len(data), np.uint64)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(DEPTH + 1):
        shifted = data[: len(data) - back].astype(np.uint64) << np.uint64(8 * back)
        codes[back:] |= np.where(place[back:] >= back, shifted, np.uint64(0))
    return codes


def log_evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov rule gives to a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after moving small arguments up by eight."""
    shift = np.zeros_like(x)
    small = x < 8
    for i in range(8):
        shift = np.where(small, shift + np.log(x + i), shift)
    y = np.where(small, x + 8, x)
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - 1 / (1680 * y**7) - shift


def binary_nodes(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Nodes (context, bits of the next byte so far) of sorted grams: zeros and ones after each, and the eight nodes of each gram."""
    parts, places, size = [], [], 0
    for bit in range(8):  # grams that agree up to this bit stand together
        upper = codes >> np.uint64(8 - bit)
        new = np.ones(len(codes), bool)
        new[1:] = upper[1:] != upper[:-1]
        first, at = np.flatnonzero(new), np.cumsum(new) - 1
        node = codes[first] >> np.uint64(8) << np.uint64(8) | np.uint64(1 << bit) | (codes[first] & np.uint64(255)) >> np.uint64(8 - bit)
        ones = np.bincount(at, counts * (codes >> np.uint64(7 - bit) & np.uint64(1)), len(first))
        parts.append((node, np.bincount(at, counts, len(first)) - ones, ones))
        places.append(at + size)
        size += len(first)
    return *map(np.concatenate, zip(*parts)), np.stack(places)


def weigh(node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, split: np.ndarray | None, longest: int, shortest: int) -> tuple[list, tuple]:
    """From contexts of ``longest`` bytes up to ``shortest``: how far each node is trusted against longer contexts.

    ``split`` is the evidence of the contexts one byte longer, if there are any. Returns the levels
    (node, zeros, ones, trust), longest first, and the sums for the nodes one byte shorter.
    """
    levels = []
    for depth in range(longest, shortest - 1, -1):
        alone = log_evidence(zeros, ones)
        if split is None:
            trust, weighted = np.ones(len(node)), alone
        else:
            trust = 1 / (1 + np.exp(np.clip(split - alone, -700, 700)))
            weighted = np.logaddexp(alone, split) - math.log(2)
        levels.append((node, zeros, ones, trust))
        node, at = np.unique(_shorter(node, depth - 1), return_inverse=True)
        zeros, ones, split = (np.bincount(at, x, len(node)) for x in (zeros, ones, weighted))
    return levels, (node, zeros, ones, split)


def mix(levels: list, shortest: int, above: tuple | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """From the shortest contexts down: P(next bit is 1), as far as the contexts so far decide it.

    Each context takes its trust of the weight that the shorter ones have left, and passes the rest on. ``above``
    and the result are nodes with the sum so far and the weight left; the longest contexts leave none.
    """
    for depth, (node, zeros, ones, trust) in enumerate(reversed(levels), shortest):
        chance, left = np.zeros(len(node)), np.ones(len(node))
        if above is not None:
            at = np.searchsorted(above[0], _shorter(node, depth - 1))
            chance, left = above[1][at], above[2][at]
        above = node, chance + left * trust * (ones + 0.5) / (zeros + ones + 1), left * (1 - trust)
    return above


def log_probability(codes: np.ndarray, places: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Log10 probability of the last byte of each gram after the others."""
    total = np.zeros(len(codes))
    for bit in range(8):
        one = chance[places[bit]]
        total += np.log10(np.where(codes >> np.uint64(7 - bit) & np.uint64(1) == 1, one, 1 - one))
    return total


def _shorter(nodes: np.ndarray, depth: int) -> np.ndarray:
    """The nodes with the last ``depth`` bytes of their contexts."""
    return nodes & np.uint64((1 << 8 * (depth + 1)) - 1)


def count_keys(docs: DataFrame) -> DataFrame:
    """Grams and lower-case words of the texts: ``word`` (boolean), ``key``, ``n`` and ``uses``.

    ``n`` counts the texts where ``training`` is true, ``uses`` all. Words are counted in training texts only.
    """
    taught = np.uint64(1 << 8 * (DEPTH + 1))  # marks grams of training texts

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, list[tuple[np.ndarray, np.ndarray]]] = {False: [], True: []}

        def flush() -> Iterator[pa.RecordBatch]:
            for word, parts in held.items():
                if parts:
                    keys, uses = _summed(parts)
                    parts.clear()
                    n = uses if word else np.where(keys & taught, uses, 0)
                    keys = keys if word else keys & (taught - np.uint64(1))
                    for at in range(0, len(keys), 1 << 16):
                        piece = slice(at, at + (1 << 16))
                        columns = [np.full(len(keys[piece]), word), keys[piece].view(np.int64), n[piece], uses[piece]]
                        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["word", "key", "n", "uses"])

        for batch, data, offsets in chunks(batches, "text"):
            training = batch["training"].to_numpy(zero_copy_only=False).astype(bool)
            starts, ends, bounds = words(data, offsets)
            whole = ended(data, offsets)
            marked = grams(*whole) | np.repeat(training, np.diff(whole[1])) * taught
            held[False].append(np.unique(marked, return_counts=True))
            learned = np.repeat(training, np.diff(bounds))
            held[True].append(np.unique(word_hashes(LOWER[data], starts[learned], ends[learned]), return_counts=True))
            for word, parts in held.items():
                if len(parts) > 4:
                    held[word] = [_summed(parts)]
            if sum(len(k) for parts in held.values() for k, _ in parts) > HELD_KEYS:
                yield from flush()
        yield from flush()

    counted = docs.mapInArrow(count, "word boolean, key long, n long, uses long")
    return counted.groupBy("word", "key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def largest(rows: DataFrame, count: str, most: int, weight: str = "1") -> DataFrame:
    """The rows with the greatest ``count``: down to the level where their ``weight`` still adds up to at most ``most``.

    Levels lie a tenth apart, so equal counts stay together and nothing has to be sorted.
    """
    level = F.floor(F.log(count) * 10).cast("int")
    total, least = 0, None
    for row in rows.groupBy(level.alias("level")).agg(F.sum(F.expr(weight)).alias("size")).orderBy(F.desc("level")).collect():
        total += row["size"]
        if total > most:
            break
        least = row["level"]
    return rows.filter(level >= least if least is not None else F.lit(False))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, least: int) -> Iterator[pa.Table]:
    """Batches sorted by ``key`` as tables of about ``least`` rows or more that never part rows of one key."""
    held, rows, wanted = [], 0, least
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        rows += len(batch)
        if rows >= wanted:
            table = pa.concat_tables(held).combine_chunks()
            keys = table[key].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield table.slice(0, cut)
            held, rows = [table.slice(cut)], len(table) - cut
            wanted = max(least, 2 * rows)
    if rows:
        yield pa.concat_tables(held).combine_chunks()


def gram_values(counts: DataFrame) -> DataFrame:
    """``key``, ``uses`` and ``value`` (log10 probability of the last byte after the others) of all grams in ``counts``."""
    context = F.shiftright("key", 8).bitwiseAND((1 << 8 * SHARED) - 1)
    grouped = counts.select(context.alias("context"), "key", "n", "uses").repartition("context").sortWithinPartitions("context")

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for table in whole_groups(batches, "context", GROUP_GRAMS):
            codes, n, uses = (table[c].to_numpy() for c in ("key", "n", "uses"))
            order = np.argsort(codes)
            codes = codes[order].view(np.uint64)
            *nodes, places = binary_nodes(codes, n[order].astype(float))
            yield codes, uses[order], places, *weigh(*nodes, None, DEPTH, SHARED)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, (node, *sums) in weighed(batches):
            yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), *map(pa.array, sums)], ["node", "zeros", "ones", "split"])

    sums = grouped.mapInArrow(add_up, "node long, zeros double, ones double, split double")
    short = sums.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "split"))).toArrow().sort_by("node")
    node, *rest = (short[c].to_numpy() for c in ("node", "zeros", "ones", "split"))
    levels, _ = weigh(node.view(np.uint64), *rest, SHARED - 1, 0)
    above = counts.sparkSession.sparkContext.broadcast(mix(levels, 0, None))

    def value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, uses, places, levels, _ in weighed(batches):
            _, chance, _ = mix(levels, SHARED, above.value)
            found = log_probability(codes, places, chance)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(uses), pa.array(found)], ["key", "uses", "value"])

    return grouped.mapInArrow(value, "key long, uses long, value double")


def _held(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of each wanted key, or 0, and if it is among the sorted ``keys``."""
    if not len(keys):
        return np.zeros(len(wanted)), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    hit = keys[at] == wanted
    return np.where(hit, values[at], 0.0), hit


def _listed(text: np.ndarray, place: np.ndarray, keys: np.ndarray, texts: int) -> pa.ListArray:
    """For each text, the keys at its places and how often each stands there."""
    pairs, times = np.unique(text * max(1, len(keys)) + place, return_counts=True)
    text, place = np.divmod(pairs, max(1, len(keys)))
    items = pa.StructArray.from_arrays([pa.array(keys[place]), pa.array(times.astype(np.int32))], ["key", "n"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(texts + 1)), pa.int32()), items)


def score_texts(docs: DataFrame, training: F.Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score all whole texts of ``docs`` with a model of those rows where ``training`` is true.

    Returns ``doc_id``, ``n_bytes``, ``score`` (log10 probability of the text), ``code_length``
    (bits per byte; null without bytes), and for comparison a model of single words with one added to
    each count: ``n_tokens`` (words and one end), ``n_known`` (of those seen in training),
    ``train_tokens`` and ``base_score``. Null texts are read as empty. Repeated rows stay repeated.
    """
    spark = docs.sparkSession
    doc = F.col(id_col).cast("long").alias("doc_id")
    named = docs.select(doc, F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    counts = stage(count_keys(named.select("text", "training")), "counts")
    likely = stage(gram_values(counts.filter("not word")), "gram_values")
    vocabulary = counts.filter("word").select("key", "n", F.log10(F.col("n") + 1).alias("value"))
    texts = named.filter("training").count()
    sums = vocabulary.agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).first()
    total, distinct = (sums["n"] or 0) + texts, sums["distinct"] + (texts > 0)
    frequent = [
        tuple(table[c].to_numpy() for c in ("key", "value"))
        for rows in (largest(likely, "uses", FREQUENT_GRAMS), largest(vocabulary, "n", FREQUENT_WORDS))
        for table in [rows.select("key", "value").toArrow().sort_by("key")]
    ]
    vocabulary_size = sums["distinct"]
    model = spark.sparkContext.broadcast(frequent)
    rare = "array<struct<key:long,n:int>>"
    schema = f"doc_id long, n_bytes long, score double, n_tokens long, n_known long, logs double, rare_grams {rare}, rare_words {rare}"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_grams, known_words = model.value
        for batch, data, offsets in chunks(batches, "text", SCORED_BYTES):
            whole = ended(data, offsets)
            codes, place = np.unique(grams(*whole).view(np.int64), return_inverse=True)
            value, hit = _held(*known_grams, codes)
            sums = np.concatenate([[0.0], np.cumsum(value[place])])
            left = np.flatnonzero(~hit[place])
            rare_grams = _listed(np.searchsorted(whole[1], left, "right") - 1, place[left], codes, len(batch))
            starts, ends, bounds = words(data, offsets)
            hashes, where = np.unique(word_hashes(LOWER[data], starts, ends).view(np.int64), return_inverse=True)
            text = np.repeat(np.arange(len(batch)), np.diff(bounds))
            value, hit = _held(*known_words, hashes)
            seen = hit[where]
            # With the whole vocabulary at hand, other words are in no training text.
            left = np.flatnonzero(~seen) if len(known_words[0]) < vocabulary_size else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(offsets)), pa.array(np.diff(sums[whole[1]])), pa.array(np.diff(bounds) + 1),
                 pa.array(np.bincount(text, seen, len(batch)).astype(np.int64)), pa.array(np.bincount(text, value[where], len(batch))),
                 rare_grams, _listed(text[left], where[left], hashes, len(batch))],
                ["doc_id", "n_bytes", "score", "n_tokens", "n_known", "logs", "rare_grams", "rare_words"],
            )

    scored = named.select("doc_id", "text").mapInArrow(score, schema)
    scored = stage(scored.withColumn("row", F.monotonically_increasing_id()), "scored")

    def looked_up(column: str, table: DataFrame) -> DataFrame:
        """Keys that tasks do not hold: their values go back to the rows that have them."""
        wanted = scored.select("row", F.explode(column).alias("r")).select("row", "r.key", F.col("r.n").alias("times"))
        found = wanted.join(table.select("key", "value"), "key").groupBy("row")
        return found.agg(F.sum("times").alias(f"{column}_n"), F.sum(F.col("times") * F.col("value")).alias(f"{column}_value"))

    joined = scored.drop("rare_grams", "rare_words")
    joined = joined.join(looked_up("rare_grams", likely), "row", "left").join(looked_up("rare_words", vocabulary), "row", "left")
    joined = joined.withColumn("score", F.col("score") + F.coalesce("rare_grams_value", F.lit(0.0)))
    one_each = F.log10(F.lit(float(total + distinct + 1)))
    return joined.select(
        "doc_id", "n_bytes", "score",
        F.when(F.col("n_bytes") > 0, -F.col("score") / math.log10(2) / F.col("n_bytes")).alias("code_length"), "n_tokens",
        (F.col("n_known") + F.coalesce("rare_words_n", F.lit(0)) + int(texts > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_words_value", F.lit(0.0)) + math.log10(texts + 1) - F.col("n_tokens") * one_each).alias("base_score"),
    )
