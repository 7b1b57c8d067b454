"""The runnable jobs against plain-Python versions, over a small made-up folder of tables with odd rows in it."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from chainmart.llm import lexical_search, queries, url_filters

WORDS = "the cat sat Ämne on 12 mat of-course über x9 naïve dog ran home sun".split()
# Made up for the test: none of these addresses, numbers and keys belongs to anyone.
PERSONAL = [
    "mail a.b@c.de, x@y.example.org@z.com or @none", "hosts 10.0.0.1 10.0.0.2 1.2.3.4.5.6.7.8 999.1.1.1 and 255.255.255.0255",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, phone +49 (30) 1234-567 and +1 2", "id: 0", "\u00e9 8.8.8.8 +44 20 7946 0958",
]


def share(number, parts):
    return zlib.crc32(str(number).encode()) % parts


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """The folder and, as Python lists, its tables."""
    rng, folder = random.Random(8), tmp_path_factory.mktemp("tables")
    texts = [" ".join(rng.choices(WORDS, weights=range(1, 16), k=rng.randint(1, 60))) for _ in range(80)]
    texts += [*PERSONAL, None, "", " \n ", "--", texts[3], texts[3], "sun " * 5000, "1" * 100_000]
    docs = [(7 * i, t, "xx" if i % 2 else None, "s", len(t or "")) for i, t in enumerate(texts)]
    items = [(i, " ".join(rng.choices(WORDS, k=6))) for i in range(12)] + [(50, None), (51, "?"), (52, "unheard"), (None, "cat cat CAT"), (3, "dog")]
    urls = ["http://Example.NET/en/1?a=/de/#x", "https://a.example.net/en", "http://example.com/de/", "http://b.example.com/de/x", "http://notexample.com/de/x",
            "http://x.org/fr/1", "http://org/fr/", "http://x.org/frx", "http://net", "http://spam-farm.example.com/q", "http://www.bets.org", "http://wetspam.com/",
            "no address", "", None, "http://", "x://y://z/p", "http://\u00c4.COM/\u00c4", "http://x.org/fr/1", "http://a.com?x://b.com/c"]
    pages = [(i, u, "h") for i, u in enumerate(urls * 3)]
    vectors = [(i, [rng.gauss(c, 0.3) for c in [i % 5 - 2.0] * 64], i % 3) for i in range(120)]
    vectors += [(500, vectors[3][1], 1), (501, None, 1), (502, [1.0] * 63, 0), (503, [math.nan] + [0.0] * 63, 0), (504, [math.inf] * 64, None), (505, [None] + [0.0] * 63, 0), (506, [0.0] * 64, 2)]
    for name, rows, schema in (
        ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"), ("benchmark", items, "item_id long, text string"),
        ("pages", pages, "page_id long, url string, html string"), ("embeddings", vectors, "vec_id long, embedding array<double>, label int"),
    ):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder), {"documents": docs, "benchmark": items, "pages": pages, "embeddings": vectors}


def plain_personal_data(text):
    """Spans of the fixed formats by kind, each searched from the left without overlaps."""
    found = [[m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]]
    found.append([m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text[:50_000]) if all(int(p) <= 255 for p in m[0].split("."))] if "." in text else [])

    def luhn(digits):
        return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0

    digits = [(m.span(), re.sub("[^0-9]", "", m[0])) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)]
    found.append([s for s, d in digits if 13 <= len(d) <= 19 and luhn(d)])
    found.append([m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15])
    return found


def test_personal_data_counts_and_digest(spark, tables):
    found = {r.doc_id: r for r in queries.document_personal_data(spark, tables[0]).collect()}
    assert len(found) == len(tables[1]["documents"])
    for number, text, *_ in tables[1]["documents"]:
        spans = plain_personal_data(text or "")
        row = found[number]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [len(s) for s in spans]
        listed = ",".join(f"{kind}:{a}:{b}" for kind, held in zip(("email", "ip", "card", "phone"), spans) for a, b in held)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and row.spans.startswith(listed)
    assert sum(r.n_ip for r in found.values()) >= 5 and sum(r.n_card for r in found.values()) >= 1


def plain_search(docs, items, most=10):
    terms = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
    counts = [(number, Counter(terms.findall(lower(text)))) for number, text, *_ in docs]
    n, size = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    for item, text in items:
        ranked = []
        for number, c in counts:
            length = 25 + 75 * sum(c.values()) * n // size
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in terms.findall(lower(text)) if c[t])
            ranked += [(-score, number)] if score > 0 else []
        yield from ((item, rank, number, -score) for rank, (score, number) in enumerate(sorted(ranked)[:most], 1))


@pytest.mark.parametrize("settings", [{}, {"SKETCH": 4, "BOUND_ROWS": 7, "SCORED_ROWS": 2}, {"PASS_QUERIES": 3}])
def test_search_matches_scoring_all_documents(spark, tables, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(lexical_search, name, value)
    found = Counter(tuple(r) for r in queries.benchmark_search(spark, tables[0]).collect())
    assert found == Counter(plain_search(tables[1]["documents"], tables[1]["benchmark"]))


def test_search_of_nothing(spark, tables):
    docs, items = (spark.read.parquet(f"{tables[0]}/{t}.parquet") for t in ("documents", "benchmark"))
    assert lexical_search.search(docs.limit(0), items).count() == lexical_search.search(docs, items.limit(0)).count() == 0


def test_clusters_match_plain_rounds(spark, tables):
    usable = {i: [math.floor(64 * x) for x in v] for i, v, _ in tables[1]["embeddings"] if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    centroids = [usable[i] for i in sorted(usable, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]]
    for last in (False, False, False, True):
        near = {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for i, v in usable.items()}
        groups = defaultdict(list)
        for i, (_, k) in near.items():
            groups[k].append(usable[i])
        if not last:
            centroids = [[sum(x) // len(x) for x in zip(*groups[k])] if k in groups else c for k, c in enumerate(centroids)]
    sums = Counter()
    for distance, k in near.values():
        sums[k] += distance
    want = {(i, k, d, sums[k], sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for i, (d, k) in near.items()}
    assert {tuple(r) for r in queries.vector_clusters(spark, tables[0]).collect()} == want


def test_clusters_of_few_and_no_vectors(spark):
    from chainmart.llm.centroid_clusters import cluster_vectors

    few = spark.createDataFrame([(1, [0.5, 1.0], "c"), (1, [0.5, 1.0], "c"), (2, [3.0, 3.0], None)], "vec_id long, embedding array<double>, cluster string")
    assert sorted((r.vec_id, r.distance) for r in cluster_vectors(few, size=2).collect()) == [(1, 0), (1, 0), (2, 0)]
    assert cluster_vectors(few, size=3).count() == 0


def plain_verdict(url, listed):
    place = (url or "").split("://", 1)
    host, path = re.match("([^/?#]*)([^?#]*)", place[1]).groups() if len(place) == 2 else ("", "")
    host = lower(host)
    rules = [("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("net", "/", "block")]
    for ruled, section, verdict in rules:
        if (host == ruled or host.endswith("." + ruled)) and path.startswith(section):
            return host, path, ruled + section, verdict
    return host, path, None, "block" if host in listed else "allow"


def test_addresses_are_judged_by_rule_or_list(spark, tables):
    found = {r.page_id: tuple(r)[1:] for r in queries.page_verdicts(spark, tables[0]).collect()}
    listed = {"spam-farm.example.com", "www.bets.org"}
    assert found == {i: plain_verdict(u, listed) for i, u, _ in tables[1]["pages"]}


@pytest.mark.parametrize("cascade_keys", [url_filters.CASCADE_KEYS, 900])
def test_a_cascade_is_exact_for_all_keys(spark, cascade_keys):
    rows = spark.range(4000).selectExpr("concat('h', id % 3000) AS host", "id AS listed", "'x' AS key").unionByName(spark.sql("SELECT null AS host, -1L AS listed, 'x' AS key"))
    listed = spark.range(0, 9000, 3).selectExpr("concat('h', id) AS host")
    marked = url_filters.mark_listed(rows, listed, "host", cascade_keys)
    assert marked.count() == 4001
    assert marked.filter("is_listed").count() == sum(i % 3000 % 3 == 0 for i in range(4000))
    assert marked.filter("is_listed AND (host IS NULL OR substr(host, 2) % 3 != 0)").isEmpty()
    assert url_filters.mark_listed(rows, listed.limit(0), "host").filter("is_listed").isEmpty()
