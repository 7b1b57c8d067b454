"""Language identification by cross-parsing texts against suffix automata of labelled text.

A text is cut into phrases, each the longest stretch that stands somewhere in a language's sample.
Text of that language needs few phrases. The count times the bits that point at a place in the sample
is the code length; the language with the shortest code wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmart.llm.texts import chunks

UNKNOWN = "und"
#: The sample of a language: so many characters at most, from so many texts at most.
SAMPLE_CHARACTERS = 24_000
SAMPLE_TEXTS = 200
#: Texts are parsed as UTF-8, so that any script fits a small table, in pieces of this many bytes, thousands of pieces abreast.
PIECE = 512
#: The symbol of any byte that no sample has.
UNSEEN = 0

NO_LETTERS = re.compile(r"[\W\d_]+")


def normalised(text: str) -> str:
    """Lower-case letters, with one space for whatever stands between words."""
    return NO_LETTERS.sub(" ", text.lower()).strip()


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every stretch of ``symbols``; state 0 is the start."""
    steps, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new = len(steps)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = steps[at][symbol]
            if length[at] + 1 == length[target]:
                link[new] = target
            else:
                copy = len(steps)
                steps.append(dict(steps[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and steps[at].get(symbol) == target:
                    steps[at][symbol] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return steps


@dataclass
class Parser:
    """The automata of all languages as one table: next state times two, plus one where a phrase ends."""

    languages: list[str]
    alphabet: np.ndarray
    symbols: int
    table: np.ndarray
    starts: np.ndarray
    bits: np.ndarray

    @classmethod
    def learn(cls, samples: dict[str, list[str]]) -> Parser:
        sampled = {k: "".join(f"{t} " for t in texts).encode("utf-8", "surrogatepass") for k, texts in samples.items()}
        alphabet = np.zeros(256, np.uint8)  # UTF-8 never uses all values of a byte, so one is left for UNSEEN
        known = sorted(set(b"".join(sampled.values())))
        alphabet[known] = np.arange(1, len(known) + 1)
        width, tables, starts, bits, at = len(known) + 1, [], [], [], 0
        for data in sampled.values():
            codes = alphabet[np.frombuffer(data, np.uint8)].tolist()
            steps = suffix_automaton(codes)
            lost = len(steps)  # the state after a byte that the sample lacks: the next byte starts a phrase
            table = np.full((lost + 1, width), -1, np.int64)
            for state, moves in enumerate(steps):
                for symbol, target in moves.items():
                    table[state, symbol] = 2 * target
            table[:, UNSEEN] = -1
            start = np.where(table[0] >= 0, table[0], 2 * lost) + 1
            table = np.where(table >= 0, table, start) + 2 * at
            tables.append(table.astype(np.int32))
            starts.append(at)
            bits.append(np.log2(max(2, len(codes))))
            at += lost + 1
        return cls(list(samples), alphabet, width, np.concatenate(tables).ravel() if tables else np.zeros(0, np.int32), np.array(starts, np.int32), np.array(bits))

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits that each text takes in each language."""
        encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
        codes = self.alphabet[np.frombuffer(b"".join(encoded), np.uint8)]
        sizes = np.fromiter(map(len, encoded), np.int64, len(texts))
        pieces = -(-sizes // PIECE)
        text_of = np.repeat(np.arange(len(texts)), pieces)
        number = np.arange(len(text_of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first = (np.cumsum(sizes) - sizes)[text_of] + number * PIECE
        length = np.minimum(PIECE, sizes[text_of] - number * PIECE)
        order = np.argsort(-length, kind="stable")
        first, length = first[order], length[order]
        state = np.repeat(self.starts[:, None], len(first), axis=1)
        phrases = np.ones(state.shape, np.int32)
        active = np.searchsorted(-length, -np.arange(PIECE), "left")
        for step in range(int(length.max(initial=0))):
            n = active[step]  # pieces longer than this step
            moved = self.table[state[:, :n] * self.symbols + codes[first[:n] + step]]
            phrases[:, :n] += moved & 1
            state[:, :n] = moved >> 1
        total = np.stack([np.bincount(text_of[order], row, len(texts)) for row in phrases], 1)
        return total * self.bits

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and certainty of each text."""
        clean = [normalised(t) for t in texts]
        lengths = self.code_lengths(clean) if self.languages else np.zeros((len(texts), 0))
        named = [bool(self.languages) and any(map(str.isalpha, t)) for t in clean]
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = lengths.argmin(1)
        certainty = 1 / np.exp2(lengths.min(1, keepdims=True) - lengths).sum(1)
        return [self.languages[b] if n else UNKNOWN for b, n in zip(best, named)], certainty * named


def learn_languages(labelled: DataFrame, text_col: str = "text", label_col: str = "lang") -> Parser:
    """Learn from a bounded sample of different texts of each language in ``labelled``; rows with a null text or label teach nothing."""
    rows = labelled.filter(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
    rows = rows.select(F.col(label_col).cast("string").alias("label"), F.substring(text_col, 1, SAMPLE_CHARACTERS).alias("text"))
    rows = rows.withColumn("hash", F.xxhash64("text"))
    # Copies count once; hashes are ranked alone, so only chosen texts are moved.
    order = Window.partitionBy("label").orderBy("hash")
    chosen = rows.select("label", "hash").distinct().withColumn("place", F.row_number().over(order)).filter(F.col("place") <= SAMPLE_TEXTS)
    sample = rows.join(F.broadcast(chosen), ["label", "hash"]).groupBy("label", "place").agg(F.min("text").alias("text"))
    samples: dict[str, list[str]] = {}
    for row in sample.orderBy("label", "place").toLocalIterator():
        texts = samples.setdefault(row["label"], [])
        room = SAMPLE_CHARACTERS - sum(map(len, texts))
        text = normalised(row["text"])[: min(room, SAMPLE_CHARACTERS // 20)]
        if text:
            texts.append(text)
    return Parser.learn({k: v for k, v in samples.items() if v})


def identify(docs: DataFrame, parser: Parser, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1), from the whole text.

    Texts that are null or have no letter get ``und`` and 0, and so does every text if no language was
    learned. Columns of these names are replaced; equal texts get equal results.
    """
    known = docs.sparkSession.sparkContext.broadcast(parser)
    columns = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    schema = docs.select(columns).schema.add("lang_pred", "string").add("lang_score", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, *_ in chunks(batches, text_col):
            found, score = known.value.predict([t or "" for t in batch[text_col].to_pylist()])
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(found), pa.array(score)], schema.names)

    return docs.select(columns).mapInArrow(predict, schema)
