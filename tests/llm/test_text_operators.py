"""Operators on texts against plain-Python versions, over small made-up rows with odd ones among them."""

import itertools
import random

import pytest
import xxhash

import corpus_pipeline
from chainmart.llm import decontamination, language_id, line_dedup, packing, personal_data, queries, sharding, simhash_dedup, toxicity
from chainmart.llm.components import components

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, unit string"


def prose(rng, words, line=12):
    found = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(found[i : i + line]) for i in range(0, words, line))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, shared passages, repeated rows, nulls, and clashing column names."""
    rng = random.Random(1)
    texts = [prose(rng, rng.randint(1, 200)) for _ in range(60)]
    passage = prose(rng, 60)
    texts += [f"{prose(rng, 40)}\n{passage}\n{prose(rng, 40)}" for _ in range(5)]
    texts += [texts[3]] * 4 + [texts[7] + " fo", None, "", " \n\t", "12 34", prose(rng, 3000), "\n".join(["ba ce di fo gu ha je"] * 30)]
    rows = [(i, t, "xx", f"s{i % 3}" if i % 7 else None, len(t or ""), "clash") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (5, "another text under the same id", None, None, 1, None), (None, "no id", None, None, 0, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).persist()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def fingerprint(text):
    words = (text or "").lower().split()
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def reachable(nodes, linked):
    low = {n: n for n in nodes}
    while True:
        new = {n: min([low[n], *(low[m] for m in nodes if linked(n, m))]) for n in nodes}
        if new == low:
            return low
        low = new


def test_masks_cover_all_pairs_within_the_distance():
    masks = simhash_dedup.covering_masks(3)
    for bits in itertools.combinations(range(0, 64, 3), 3):
        assert any(not sum(1 << b for b in bits) & m for m in masks)


def test_near_duplicates_match_all_pairs(docs, none):
    rows = docs.collect()
    marks = {fingerprint(r.text) for r in rows}
    low = reachable(marks, lambda a, b: (a ^ b).bit_count() <= 3)
    first = {}
    for r in rows:
        if r.doc_id is not None:
            key = low[fingerprint(r.text)]
            first[key] = min(first.get(key, r.doc_id), r.doc_id)
    found = simhash_dedup.near_duplicates(docs).collect()
    want = sorted((str(r.doc_id), fingerprint(r.text), str(first.get(low[fingerprint(r.text)]))) for r in rows)
    assert sorted((str(r.doc_id), r.bits % (1 << 64), str(r.component_id)) for r in found) == want
    kept = simhash_dedup.one_of_each(docs)
    assert kept.columns == docs.columns
    assert len({low[fingerprint(r.text)] for r in kept.collect()}) == kept.count() == len(set(low.values()))
    assert simhash_dedup.one_of_each(none).count() == 0


def test_components_of_a_path_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 202), (202, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), **dict.fromkeys((200, 201, 202), 200)}


def windows(text, least):
    lines = [(i, x.strip(), len(x.split())) for i, x in enumerate((text or "").split("\n")) if x.split()]
    for a in range(len(lines)):
        for b in range(a, len(lines)):
            held = sum(n for *_, n in lines[a : b + 1])
            if held >= least:
                if held - lines[a][2] < least or held - lines[b][2] < least:
                    yield lines[a][0], lines[b][0], "\n".join(x for _, x, _ in lines[a : b + 1])
                if held - lines[a][2] >= least:
                    break


def test_repeated_lines_go_and_first_ones_stay(docs, none):
    rows = {(r.doc_id if r.doc_id is not None else 1 << 62, r.text) for r in docs.collect() if r.text is not None and r.doc_id != 5}
    part = docs.filter("doc_id is null or doc_id != 5")
    seen, want = set(), {}
    for doc_id, text in sorted(rows):
        gone = set()
        for a, b, content in sorted(windows(text, line_dedup.MIN_WORDS)):
            if content in seen:
                gone.update(range(a, b + 1))
            seen.add(content)
        want[text, doc_id] = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
    found = line_dedup.delete_repeated_lines(part)
    assert found.columns == [*docs.columns, "lines_deleted"]
    assert found.count() == part.count()
    assert {(r.doc_id, r.text) for r in found.collect() if r.text is not None} == {(None if i == 1 << 62 else i, t) for (_, i), t in want.items()}
    assert line_dedup.delete_repeated_lines(none).count() == 0


def test_one_short_line_shared_by_different_texts_goes(spark):
    rng = random.Random(5)
    texts = [f"{prose(rng, 40)}\nSign up for our letter\n{prose(rng, 40)}" for _ in range(30)]
    found = line_dedup.delete_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {i: t if i == 0 else t.replace("Sign up for our letter\n", "") for i, t in enumerate(texts)}


def test_packing_gives_texts_back_and_keeps_conflicts_apart(docs, none):
    part = docs.dropDuplicates(["doc_id", "text"])
    found = packing.pack_documents(part, capacity=256).toPandas()
    assert found.groupby("bin_id").n_words.sum().max() <= 256
    texts = {}
    for r in found.sort_values("piece").itertuples():
        texts.setdefault((r.doc_id, r.bin_id if r.n_words == 0 else -1), []).append(r.text or "")
    whole = ["".join(x) for x in texts.values()]
    assert set(r.text for r in part.collect() if r.text and r.doc_id != 5) <= set(whole)
    copies = found[found.doc_id.isin([3, 65, 66, 67, 68])]
    assert copies.bin_id.nunique() == len(copies)
    assert packing.pack_documents(docs, capacity=256).count() == found.shape[0] + 2
    assert packing.pack_documents(none).count() == 0


def test_near_copies_are_packed_apart(spark, tmp_path):
    rng = random.Random(8)
    text = prose(rng, 400)
    rows = [(i, f"{text} {SYLLABLES[i]}", None) for i in range(8)] + [(i, prose(rng, 100), None) for i in range(8, 40)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.packed_sequences(spark, str(tmp_path)).toPandas()
    near = found[found.doc_id < 8]
    assert len(found) == 40
    groups = {r.doc_id: r.component_id for r in simhash_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len({groups[i] for i in range(8)}) == 1 and near.bin_id.nunique() == 8


def test_best_fit_takes_the_tightest_bin_without_a_conflict():
    assert packing.best_fit([6, 5, 4, 4], [-1] * 4, [-1] * 4, 10) == [0, 1, 0, 1]
    assert packing.best_fit([6, 5, 4], [1, 2, 1], [-1] * 3, 10) == [0, 1, 1]
    assert packing.best_fit([5, 5, 5], [-1] * 3, [0, 0, 0], 10) == [0, 1, 2]


def test_shards_are_even_and_a_rebalance_moves_little(spark, docs, none, tmp_path):
    records = docs.selectExpr("doc_id", "octet_length(coalesce(text, '')) + 8L AS size")
    found = sharding.shard_records(records, 4, str(tmp_path / "map"), "doc_id", "size").toPandas()
    assert len(found) == docs.count()
    for _, held in found.groupby("shard"):
        assert sorted(held.position) == list(range(len(held)))
    sizes = {i: (100 + i % 7, 1) for i in range(800)}
    old = sharding.balance(sizes, 8, 800)
    new = sharding.balance(sizes, 9, 800, old)
    assert sum(a != b for a, b in zip(old, new)) <= 100
    loads = [sum(sizes[i][0] for i in range(800) if new[i] == s) for s in range(9)]
    assert max(loads) - min(loads) <= 0.03 * sum(loads) / 9
    assert sharding.shard_records(records.limit(0), 4, str(tmp_path / "none"), "doc_id").count() == 0


def test_benchmark_passages_are_found_with_words_replaced(spark, docs, none):
    rng = random.Random(5)
    items = [(i, prose(rng, 25)) for i in range(20)] + [(98, None), (99, "")]
    leaks = []
    for i, text in items[:20]:
        words = text.split()
        for at in range(i % 5, 25, 6)[:4] if i % 2 else []:
            words[at] = "other"
        leaks.append((1000 + i, f"{prose(rng, 50)} {' '.join(words).upper()} {prose(rng, 50)}"))
    bench = spark.createDataFrame(items, "item_id long, text string")
    mixed = docs.select("doc_id", "text").union(spark.createDataFrame(leaks, "doc_id long, text string"))
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(mixed, bench).collect()}
    assert found == {(1000 + i, i) for i in range(20)}
    assert decontamination.contaminated(none, bench).count() == decontamination.contaminated(docs, bench.limit(0)).count() == 0


def test_short_benchmark_items_are_found_whole(spark):
    item = "q0 q1 q2 q3 q4 q5 q6 q7 q8 q9 q10 q11".split()
    items, texts = [], []
    for size in range(1, 13):
        words = [f"{w}n{size}" for w in item[:size]]
        items.append((size, " ".join(words)))
        texts.append((size, f"ba ce {' '.join(words)} di"))
        texts += [(100 * size + i, " ".join(["fo", *words[:i], "gu", *words[i + 1 :]])) for i in range(1, size - 1) if size >= 5]
        if size > 1:
            texts.append((-size, f"ba {' '.join(words[:-1])} di"))
    found = decontamination.contaminated(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == sorted((d, d if d < 100 else d // 100) for d, _ in texts if d > 0)


def test_seeds_hit_every_overlap_with_a_fifth_replaced():
    for replaced in itertools.combinations(range(13), 2):
        assert any(
            all(start + p not in replaced for p in mask) for mask in decontamination.MASKS for start in range(13 - mask[-1])
        )


def test_languages_are_told_apart(spark, none):
    rng = random.Random(2)
    sounds = {"aa": "tha wor ing ed".split(), "bb": "sch ung keit ö".split()}
    rows = [(i, " ".join("".join(rng.choices(sounds[k], k=2)) for _ in range(40)), k) for i, k in enumerate(["aa", "bb"] * 30)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    parser = language_id.learn_languages(labelled.filter("doc_id < 30"))
    odd = spark.createDataFrame([(100, None, None), (101, "", None), (102, "12 -", None), (103, "語", None)], labelled.schema)
    found = {r.doc_id: r for r in language_id.identify(labelled.union(odd), parser).collect()}
    assert all(found[i].lang_pred == k for i, _, k in rows)
    assert [found[i].lang_pred for i in (100, 101, 102)] == ["und"] * 3 and found[103].lang_pred in ("aa", "bb")
    untaught = language_id.identify(labelled, language_id.learn_languages(none))
    assert {r.lang_pred for r in untaught.collect()} == {"und"}


def test_unlabelled_documents_stay(spark):
    rows = [(1, "plain words", None), (2, "\u8a9e", None), (3, "12 -", None), (4, "", None), (5, None, None)]
    found = corpus_pipeline.with_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted(map(tuple, found.collect())) == rows[:2]


def test_copies_do_not_crowd_a_language_sample(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(language_id.Parser, "learn", learned.append)
    rng = random.Random(7)
    texts = [prose(rng, 300) for _ in range(6)]
    rows = [(t, "aa") for t in texts for _ in range(250)]
    language_id.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert len(learned[0]["aa"]) == len(set(learned[0]["aa"])) == 6


def test_languages_in_large_scripts_are_told_apart():
    rng = random.Random(6)
    words = {k: ["".join(chr(rng.randrange(0x4E00, 0x5600)) for _ in range(2)) for _ in range(600)] for k in ("aa", "bb")}
    texts = {k: ["".join(rng.choices(words[k], k=60)) for _ in range(60)] for k in words}
    parser = language_id.Parser.learn({"aa": texts["aa"][:40], "bb": texts["bb"][:20]})
    for k in words:
        assert set(parser.predict(texts[k][40:])[0]) == {k}


def test_automaton_finds_the_longest_matches():
    rng = random.Random(3)
    sample = "".join(rng.choices("abc", k=200))
    text = "".join(rng.choices("abcd", k=700))
    parser = language_id.Parser.learn({"x": [sample]})
    phrases, at = 0, 0
    pieces = [text[i : i + language_id.PIECE] for i in range(0, len(text), language_id.PIECE)]
    for piece in pieces:
        at = 0
        while at < len(piece):
            size = 1
            while at + size < len(piece) and piece[at : at + size + 1] in sample:
                size += 1
            at, phrases = at + size, phrases + 1
    assert abs(parser.code_lengths([text])[0, 0] / parser.bits[0] - phrases) <= len(pieces)


def test_insults_are_caught_with_characters_put_in():
    """The insults are made up for the test."""
    rng = random.Random(4)
    texts, toxic = [], []
    for i in range(400):
        words = prose(rng, 80).split()
        if i % 4 == 0:
            for insult in rng.sample(["zwurbel", "quaxit", "vloxner"], 2):
                words.insert(rng.randrange(80), insult)
        texts.append(" ".join(words))
        toxic.append(i % 4 == 0)
    import numpy as np

    machine = toxicity.Machine.learn(texts[:300], np.array(toxic[:300]))
    assert ((machine.scores(texts[300:]) >= 0.5) == np.array(toxic[300:])).mean() > 0.95
    clean = texts[1]
    scores = machine.scores([f"{clean} {x}" for x in ("zwurbel quaxit", "zwur-bel q u a x i t", "zwurxbel quaaxit")] + [clean, ""])
    assert (scores[:3] >= 0.5).all() and (scores[3:] < 0.5).all()


def test_personal_data_has_exact_spans_and_learned_contexts(spark, docs, none):
    """Addresses, numbers and keys are made up for the test."""
    rng = random.Random(6)
    rows = [(i, f"ba ce secret = \"{rng.randbytes(20).hex()}\" di") for i in range(30)]
    rows += [(50, "secret = \"Qx-7781-9902-kk\" ba"), (51, "mail a.b@c.example.org, or +1 (234) 555-0199 from 10.0.0.255 not 10.0.0.256"), (52, "4111 1111 1111 1111 and 4111 1111 1111 1112")]
    mixed = docs.select("doc_id", "text").filter("doc_id > 60").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r.doc_id: [(personal_data.KINDS[s.kind], s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(mixed).collect()}
    assert found[50] == [("id", 10, 25)]
    assert found[51] == [("email", 5, 22), ("ip", 50, 60), ("phone", 27, 44)] or sorted(found[51]) == [("email", 5, 22), ("ip", 50, 60), ("phone", 27, 44)]
    assert found[52] == [("card", 0, 19)]
    assert personal_data.find_personal_data(none).count() == 0
