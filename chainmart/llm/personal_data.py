"""Personal data in text: fixed formats, and further identifiers found by bootstrapped contexts.

Formats find addresses, card and phone numbers. These and quoted keys seed a search for identifiers of
unknown form: the words around seeds become patterns, patterns vouch for what else stands in them, and
what is vouched for vouches for more patterns. A few rounds over the graph of patterns and instances
leave patterns that hold identifiers almost only; whatever stands in them is reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.llm.tables import stage
from chainmart.llm.texts import chunks

KINDS = ("email", "ip", "card", "phone", "id")
ROUNDS = 3
#: A pattern is trusted if at least this share of its different instances is, and it has so many.
MIN_CONFIDENCE, MIN_INSTANCES = 0.6, 5

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Identifier-like: eight or more letters, digits and joining signs, with at least three digits.
CANDIDATE = re.compile(r"(?<![\w+@.-])(?=[A-Za-z_+-]*[0-9][A-Za-z_+-]*[0-9][A-Za-z_+-]*[0-9])[A-Za-z0-9+][A-Za-z0-9_+-]{6,}[A-Za-z0-9](?![\w@])")
#: Keys and digests: a seed of the search beside the formats.
KEY = re.compile(r"(?=[0-9a-f]*[a-f])(?=[0-9a-f]*[0-9])[0-9a-f]{32,}")
BEFORE = re.compile(r"([^\W\d_]*)([^\w\n]{0,4})\Z")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of addresses: the longest run of name characters before an ``@``, and a domain with a dot."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def formats(text: str) -> list[tuple[int, int, int]]:
    """Kind (a place in ``KINDS``), start and end of all data of known format, sorted."""
    found = [(0, *span) for span in emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[dict]:
    """Seeds and identifier-like strings, each with the word and signs before it as its pattern."""
    taken = sorted((start, end, True) for _, start, end in known)
    spans, at = list(taken), 0
    for m in CANDIDATE.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at == len(taken) or taken[at][0] >= m.end():
            spans.append((*m.span(), False))
    found = []
    for start, end, seed in spans:
        word, signs = BEFORE.search(text, max(0, start - 24), start).groups()
        if word:
            value = text[start:end]
            found.append({"start": start, "end": end, "pattern": f"{word.lower()}{signs}", "value": value, "known": seed, "seed": seed or bool(KEY.fullmatch(value))})
    return found


def trusted_patterns(seen: DataFrame) -> DataFrame:
    """Patterns of ``seen`` (``pattern``, ``value``, ``seed``) that hold identifiers almost only.

    A value is trusted as far as its best pattern, seeds fully; a pattern as far as its different values
    on average. Counts of repeated pairs do not matter, so a common value cannot carry a pattern.
    """
    pairs = stage(seen.groupBy("pattern", F.xxhash64("value").alias("value")).agg(F.max(F.col("seed").cast("double")).alias("seed")), "pattern_instances")
    trust = pairs.withColumn("trust", F.col("seed"))
    for _ in range(ROUNDS):
        patterns = stage(
            trust.groupBy("pattern").agg(F.sum("trust").alias("sum"), F.count("*").alias("instances"))
            .select("pattern", "instances", (F.col("sum") / (F.col("instances") + 1)).alias("confidence")),
            "patterns",
        )
        values = stage(
            pairs.join(patterns.filter(F.col("instances") >= MIN_INSTANCES), "pattern")
            .groupBy("value").agg(F.max("confidence").alias("best")),
            "instances",
        )
        trust = pairs.join(values, "value", "left").withColumn("trust", F.greatest("seed", F.coalesce("best", F.lit(0.0)))).drop("best")
    return patterns.filter((F.col("instances") >= MIN_INSTANCES) & (F.col("confidence") >= MIN_CONFIDENCE)).select("pattern")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in the whole text of each row of ``docs``.

    Returns ``doc_id`` and ``spans``, an array of ``kind`` (a place in ``KINDS``), ``start`` and ``end``
    (code points, end exclusive), sorted. Spans of a known format are always there; identifiers found
    by context never overlap them. Null and empty texts have none. Repeated rows stay repeated.
    """
    span, seen = "struct<kind:int,start:int,end:int>", "struct<start:int,end:int,pattern:string,value:string,known:boolean,seed:boolean>"
    row = F.struct(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text"))
    names = ["doc", "known", "seen"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, *_ in chunks(batches, "text"):
            known = [formats(t) if t else [] for t in batch["text"].to_pylist()]
            near = [candidates(t, k) if t else [] for t, k in zip(batch["text"].to_pylist(), known)]
            spans = [[{"kind": k, "start": s, "end": e} for k, s, e in x] for x in known]
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(spans, types[0]), pa.array(near, types[1])], names)

    types = [
        pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])),
        pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.string()), ("value", pa.string()), ("known", pa.bool_()), ("seed", pa.bool_())])),
    ]
    found = stage(
        docs.select(row.alias("doc"), F.col(text_col).alias("text")).mapInArrow(scan, f"doc struct<id:long,text:long>, known array<{span}>, seen array<{seen}>"),
        "personal_data",
    )
    near = found.select("doc", F.explode("seen").alias("s")).select("doc", "s.*")
    trusted = stage(trusted_patterns(near), "trusted_patterns")
    added = (
        near.filter(~F.col("known")).join(trusted, "pattern")
        .groupBy("doc").agg(F.array_sort(F.collect_set(F.struct(F.lit(len(KINDS) - 1).alias("kind"), "start", "end"))).alias("added"))
    )
    joined = found.select("doc", "known").join(added, "doc", "left")
    return joined.select(F.col("doc.id").alias("doc_id"), F.concat("known", F.coalesce("added", F.array().cast(f"array<{span}>"))).alias("spans"))
