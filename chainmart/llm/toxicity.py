"""Toxicity by a support vector machine with a gap-weighted subsequence kernel and Nyström landmarks.

The kernel compares two sentences by all pairs of their words: it counts the runs of four letters that two
words share, also with another character in between, which lowers a run's weight. So ``idxiot`` or
``i-d-i-o-t`` still resembles ``idiot``. A word's start counts as a letter, since a stem tells more there
than inside a word. Landmark words span the feature space. The machine is trained on sentences that take the
label of their text; since most sentences of a toxic text are harmless, it then keeps those that it finds
toxic, and at least one of each text, and is trained again. It is a sum over runs of letters, so every word
of a text is scored with a few table reads. All words decide on the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.llm.texts import chunks

#: Labelled texts that are learned from at most, drawn at random from all of them.
SAMPLE_TEXTS = 5000
#: Sentences of clean texts among them that are learned from, drawn at random.
CLEAN_SENTENCES = 12_000
LANDMARKS = 400
#: How many times as often as in clean texts a cue stands in toxic ones, at least.
CUE_SHARE = 20
DECAY = 0.85
#: Characters that a run of four letters may span.
SPAN = 6
#: What a word's score must exceed to count.
LEAST_SCORE = 0.3
#: Letters of the longest words that are learned from.
LONGEST = 29
#: Letter codes: 0 is no letter, 1 to 27 are letters and ``START`` stands before each word.
LETTERS = 29
START = 28
BLOCK = 1 << 15
WORD = re.compile(r"[^\W\d_]+")
SENTENCE_END = re.compile(r"[.!?]\s|\n")
#: The places of the letters of a run, one shape for each way to leave letters out.
SHAPES = [(0, *places) for places in combinations(range(1, SPAN), 3)]


def _alphabet() -> np.ndarray:
    """Latin letters without their accents as 1 to 26, other letters as 27, all else as 0."""
    codes = np.zeros(0x110000, np.uint8)
    codes[[i for i in range(128, 0x3000) if chr(i).isalpha()]] = 27
    codes[0x3000:] = 27
    for plain, accented in {"a": "àáâãäå", "c": "ç", "e": "èéêë", "i": "ìíîï", "n": "ñ", "o": "òóôõöø", "u": "ùúûü", "y": "ýÿ"}.items():
        codes[[ord(x) for c in accented for x in (c, c.upper()) if len(x) == 1]] = ord(plain) - 96
    for first in (65, 97):
        codes[first : first + 26] = np.arange(1, 27)
    return codes


CODES = _alphabet()


def letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of all texts, and the n + 1 bounds; words have ``START`` before and a zero or ``START`` after them.

    Left out are a single sign between two letters, unless it is a space, and whatever stands between
    two single letters: ``id-iot`` and ``i d i o t`` read as ``idiot``.
    """
    joined = "\n" + ("\n" * SPAN).join([*texts, ""])
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = CODES[points]
    letter = np.concatenate([[False], codes > 0, [False]])
    single = letter[1:-1] & ~letter[:-2] & ~letter[2:]
    keep = np.ones(len(codes), bool)
    sign = (codes[1:-1] == 0) & (points[1:-1] > 32)
    keep[1:-1] = (codes[1:-1] > 0) | ~(single[:-2] & single[2:] | sign & letter[1:-3] & letter[3:-1])
    ends = 1 + np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + SPAN)
    bounds = np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], ends])]
    codes = codes[keep]
    codes[:-1][(codes[:-1] == 0) & (codes[1:] > 0)] = START
    return codes, bounds


def runs(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each shape of a run, the run's number at every place, and its weight.

    The number is 0 where the run would leave its word.
    """
    size = len(codes)
    ahead = np.append(codes, np.zeros(SPAN, np.uint8)).astype(np.int32)
    letter = (ahead > 0) & (ahead < START)
    within = [ahead[:size] > 0]
    for place in range(1, SPAN):
        within.append(within[-1] & letter[place : place + size])
    for shape in SHAPES:
        number = np.zeros(size, np.int32)
        for place in shape:
            number = number * LETTERS + ahead[place : place + size]
        yield number * within[shape[-1]], DECAY ** (shape[-1] + 1)


def stems(text: str) -> set[str]:
    """The words of a text and their beginnings, from four letters on."""
    words = {w for w in WORD.findall(text.lower()) if 3 <= len(w) <= 15}
    return words | {w[:size] for w in words for size in range(4, len(w))}


#: Length of the feature vector of a word without repeated runs, by its number of letters.
NORMS = np.sqrt([sum(max(0, n + 1 - shape[-1]) * DECAY ** (2 * shape[-1] + 2) for shape in SHAPES) or 1 for n in range(LONGEST + 1)])


def word_runs(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, number and weight of all runs in the words."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0))]
    for row, word in enumerate(words):
        for number, weight in runs(np.append(np.uint8(START), CODES[[ord(c) for c in word]])):
            number = number[number > 0]
            found.append((np.full(len(number), row), number, np.full(len(number), weight / NORMS[min(len(word), LONGEST)])))
    return tuple(map(np.concatenate, zip(*found)))


def features(words: list[str], known: np.ndarray) -> np.ndarray:
    """Weights of the ``known`` runs in each word, over the length that such a word's vector has."""
    row, number, weight = word_runs(words)
    at = np.searchsorted(known, number).clip(max=len(known) - 1)
    hit = known[at] == number
    found = np.zeros((len(words), len(known)), np.float32)
    np.add.at(found, (row[hit], at[hit]), weight[hit])
    return found


def support_vector_machine(rows: np.ndarray, positive: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights and, last, offset that minimise the squared hinge loss. Both classes weigh alike."""
    x = np.hstack([rows, np.ones((len(rows), 1))])
    y = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))
    weights = np.zeros(x.shape[1])
    for _ in range(20):
        inside = y * (x @ weights) < 1
        scaled = x[inside] * share[inside, None]
        new = np.linalg.solve(scaled.T @ x[inside] + penalty * np.eye(x.shape[1]), scaled.T @ y[inside])
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


def logistic_regression(rows: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Weights and, last, offset of the log-odds, by Newton steps."""
    x = np.hstack([rows, np.ones((len(rows), 1))])
    line = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        line += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(line)), x.T @ (positive - p) - 0.1 * line)
    return line


def cue_words(texts: list[str], toxic: np.ndarray) -> list[str]:
    """Stems many times as frequent in toxic texts as in clean ones, the most frequent first."""
    cues, clean = Counter(), Counter()
    for text in (t for t, label in zip(texts, toxic) if label):
        cues.update(stems(text))
    least = max(3, toxic.sum() // 60)
    cues = {s: c for s, c in cues.items() if c >= least} or dict(cues.most_common(LANDMARKS))
    for text in (t for t, label in zip(texts, toxic) if not label):
        clean.update(stems(text) & cues.keys())
    share = {s: (c / toxic.sum()) / ((clean[s] + 1) / (~toxic).sum()) for s, c in cues.items()}
    found = sorted((s for s in share if share[s] >= CUE_SHARE), key=lambda s: (-cues[s], s))
    return found[: LANDMARKS // 2] or sorted(share, key=lambda s: (-share[s], s))[:10]


def labelled_sentences(texts: list[str], toxic: np.ndarray) -> tuple[list[list[str]], np.ndarray]:
    """The different words of each sentence and the text it is from: all of toxic texts, a bounded sample of the others."""
    found: tuple[list, list] = ([], [])
    for number, (text, label) in enumerate(zip(texts, toxic)):
        for sentence in SENTENCE_END.split(text.lower()):
            words = sorted({w for w in WORD.findall(sentence) if 3 <= len(w) <= LONGEST})
            if words:
                found[int(label)].append((words, number))
    chosen = np.random.default_rng(1).permutation(len(found[0]))[:CLEAN_SENTENCES]
    kept = found[1] + [found[0][i] for i in chosen]
    return [words for words, _ in kept], np.array([number for _, number in kept], np.int64)


@dataclass
class Machine:
    """Weight of each run of letters, and the log-odds of a text by the scores of its words."""

    weights: np.ndarray
    line: np.ndarray

    def evidence(self, texts: list[str]) -> np.ndarray:
        """Of each text's words above ``LEAST_SCORE``: the greatest score, its square, and sums of all scores and of their cubes."""
        codes, bounds = letters(texts)
        values = np.zeros(len(codes), np.float32)
        for start in range(0, len(codes), BLOCK):  # blocks that stay in the processor's cache
            block = codes[start : start + BLOCK + SPAN]
            part = values[start : start + BLOCK]
            for number, weight in runs(block):
                part += self.weights.take(number[: len(part)]) * np.float32(weight)
        sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
        edges = np.flatnonzero(np.diff(np.concatenate([[False], (codes > 0) & (codes < START), [False]])))
        starts, ends = edges[::2], edges[1::2]
        scores = (sums[ends] - sums[starts - 1]) / NORMS[np.minimum(ends - starts, LONGEST)] - LEAST_SCORE
        high = np.flatnonzero(scores > 0)
        text, score = np.searchsorted(bounds, starts[high], "right") - 1, scores[high]
        top = np.zeros(len(texts))
        np.maximum.at(top, text, score)
        return np.stack([top, top**2, *(np.log1p(np.bincount(text, score**power, len(texts))) for power in (1, 3))], axis=1)

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts) @ self.line[:-1] + self.line[-1], -30, 30)))

    @classmethod
    def learn(cls, texts: list[str], toxic: np.ndarray) -> Machine:
        """Learn the machine from labelled sentences, then how the scores of a text's words decide."""
        blank = np.zeros(LETTERS**4, np.float32)
        if not toxic.any() or toxic.all():
            return cls(blank, np.append(np.zeros(4), 10.0 if len(texts) and toxic.all() else -10.0))
        sentences, source = labelled_sentences(texts, toxic)
        positive = toxic[source]
        if not positive.any() or positive.all():
            return cls(blank, np.append(np.zeros(4), -10.0))
        cues = cue_words(texts, toxic)
        common = Counter(w for words, label in zip(sentences, positive) if not label for w in words).most_common(LANDMARKS)
        marks = cues + [w for w, _ in common if w not in set(cues)][: LANDMARKS - len(cues)]
        known = np.unique(word_runs(marks)[1])
        landmarks = features(marks, known)
        values, vectors = np.linalg.eigh(landmarks @ landmarks.T)
        scale = (vectors / np.sqrt(np.maximum(values, 1e-2))).astype(np.float32)
        vocabulary = {w: i for i, w in enumerate(sorted({w for words in sentences for w in words}))}
        listed = list(vocabulary)
        mapped = np.empty((len(listed), len(marks)), np.float32)
        for i in range(0, len(listed), 500):
            mapped[i : i + 500] = features(listed[i : i + 500], known) @ landmarks.T @ scale
        rows = np.stack([mapped[[vocabulary[w] for w in words]].sum(axis=0) for words in sentences])
        del mapped
        used = np.ones(len(rows), bool)
        for _ in range(3):
            trained = support_vector_machine(rows[used], positive[used])
            score = rows @ trained[:-1] + trained[-1]
            best = np.full(len(texts), -np.inf)
            np.maximum.at(best, source, score)
            used = ~positive | (score > 0) | (score >= best[source])
        blank[known] = landmarks.T @ (scale @ trained[:-1])
        machine = cls(blank, np.zeros(5))
        machine.line = logistic_regression(np.concatenate([machine.evidence(texts[i : i + 100]) for i in range(0, len(texts), 100)]), toxic)
        return machine


def learn_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> Machine:
    """Learn from a bounded random sample of ``labelled``; rows without text or label teach nothing."""
    rows = labelled.filter(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
    share = min(1.0, SAMPLE_TEXTS / max(1, rows.count()))
    # Rows are drawn by a hash of their text, so the sample does not depend on how they are stored.
    drawn = rows.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")).filter(
        F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20))
    )
    sample = drawn.limit(2 * SAMPLE_TEXTS).toArrow().sort_by("text")
    return Machine.learn(sample["text"].to_pylist(), sample["toxic"].to_numpy() == 1)


def score_toxicity(docs: DataFrame, machine: Machine, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) from the whole text in place of the text.

    Null and empty texts are scored as texts without any toxic word. Equal texts get equal scores.
    """
    known = docs.sparkSession.sparkContext.broadcast(machine)
    columns = [c for c in docs.columns if c not in (text_col, "toxicity")]
    schema = docs.select(columns).schema.add("toxicity", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, *_ in chunks(batches, text_col):
            found = known.value.scores([t or "" for t in batch[text_col].to_pylist()])
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(found, pa.float64())], schema.names)

    return docs.select(*columns, text_col).mapInArrow(score, schema)
