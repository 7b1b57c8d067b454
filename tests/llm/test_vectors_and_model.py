"""Near-duplicate vectors against all pairs, and properties of the language model, over made-up rows."""

import math
import random

import numpy as np

from chainmart.llm import embedding_dedup, language_model
from chainmart.llm.tables import lowest_reachable


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((20, 16))
    vectors = np.concatenate([rng.standard_normal((200, 16)), *(c + 0.05 * rng.standard_normal((30, 16)) for c in centres), centres, centres])
    labels = rng.integers(0, 3, len(vectors))
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, labels))]
    odd = [(5000, None, 1), (5001, [0.0] * 16, 1), (5002, [math.nan] * 16, 1), (5003, rows[0][1], None), (5004, [], 1), (5005, [math.inf] * 16, 1), (5006, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in embedding_dedup.near_vectors(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    low = lowest_reachable(near)
    assert [found[i].n_links for i in range(len(rows))] == near.sum(axis=1).tolist()
    assert [found[i].component_id for i in range(len(rows))] == low.tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in range(5000, 5007))
    assert embedding_dedup.near_vectors(table.limit(0)).count() == 0


def log_probabilities(text, wanted):
    """Of the wanted grams after training on ``text``, with all contexts weighed at once."""
    text = np.frombuffer(text, np.uint8)
    grams, n = np.unique(language_model.grams(text, np.array([0, len(text)])), return_counts=True)
    codes, place = np.unique(np.concatenate([grams, wanted]), return_inverse=True)
    counts = np.bincount(place, np.concatenate([n, np.zeros(len(wanted))]))
    *nodes, places = language_model.binary_nodes(codes, counts)
    levels, _ = language_model.weigh(*nodes, None, language_model.DEPTH, 0)
    return language_model.log_probability(codes, places, language_model.mix(levels, 0, None)[1])[place[len(grams) :]]


def test_next_byte_probabilities_add_up_to_one():
    text = b"the cat sat on the mat and the rat ran " * 20
    for context in (b"n the", b"zz th", b"\0\0\0\0\0"):
        codes = np.uint64(int.from_bytes(context, "big") << 8) | np.arange(256, dtype=np.uint64)
        assert abs((10 ** log_probabilities(text, codes)).sum() - 1) < 1e-9
    likely, unlikely = (np.uint64(int.from_bytes(x, "big")) for x in (b"n the ", b"n thex"))
    assert np.diff(log_probabilities(text, np.array([unlikely, likely])))[0] > 1


def test_predictions_are_ratios_of_the_trees_evidence():
    """The chance of a further byte is what it does to the evidence of the whole tree."""
    text = b"the cat sat on the mat and the rat ran " * 3

    def evidence(*more):
        data = np.frombuffer(text, np.uint8)
        codes, n = np.unique(np.append(language_model.grams(data, np.array([0, len(text)])), np.array(more, np.uint64)), return_counts=True)
        *nodes, _ = language_model.binary_nodes(codes, n.astype(float))
        return language_model.weigh(*nodes, None, language_model.DEPTH, 0)[1][3][0]

    for gram in (b"n the ", b"n thex", b"zzzzza", b"\0\0\0\0\0t", b"he cat"):
        code = np.uint64(int.from_bytes(gram, "big"))
        assert abs(log_probabilities(text, np.array([code]))[0] - (evidence(code) - evidence()) / math.log(10)) < 1e-6


def test_scores_match_contexts_weighed_at_once(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_GRAMS", 50)
    monkeypatch.setattr(language_model, "GROUP_GRAMS", 20)
    rng = random.Random(3)
    texts = ["".join(rng.choices("abc de\u00e9", k=400)) for _ in range(2)]
    docs = spark.createDataFrame([(0, texts[0]), (1, texts[1]), (1, texts[1])], "doc_id long, text string")
    found = language_model.score_texts(docs, docs["doc_id"] == 0).orderBy("doc_id").collect()
    for row, text in zip(found, (texts[0], texts[1], texts[1]), strict=True):
        data = np.frombuffer(text.encode() + b"\xff", np.uint8)
        want = log_probabilities(texts[0].encode() + b"\xff", language_model.grams(data, np.array([0, len(data)]))).sum()
        assert abs(row.score - want) < 1e-6


def test_rare_contexts_count_in_a_large_corpus(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=1000)) for _ in range(600)]
    docs = spark.createDataFrame([(i, texts[i % 600]) for i in range(2400)], "doc_id long, text string")
    found = language_model.score_texts(docs, docs["doc_id"] >= 0).agg({"code_length": "max"}).first()[0]
    assert found < 3  # letters drawn at random take 4.7 bits each unless their contexts are known


def test_scores_of_words_and_odd_texts(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("Aa bb cc dd ee".split(), k=rng.randint(1, 30))) for _ in range(40)] + [None, "", "zz yy"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_texts(docs, docs["doc_id"] < 30).collect()}
    tokens = [(t or "").lower().split() + ["END"] for t in texts]
    known = [w for t in tokens[:30] for w in t]
    for i, words in enumerate(tokens):
        base = sum(math.log10((known.count(w) + 1) / (len(known) + len(set(known)) + 1)) for w in words)
        assert abs(found[i].base_score - base) < 1e-9
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(words), sum(w in known for w in words), len(known))
    assert found[40].score == found[41].score < 0 and found[42].code_length > found[35].code_length
    assert language_model.score_texts(docs.limit(0), docs["doc_id"] < 30).count() == 0
    untaught = language_model.score_texts(docs, docs["doc_id"] < 0).collect()
    assert len(untaught) == len(texts) and all(r.n_known == 0 for r in untaught)


def test_rare_words_are_looked_up_by_a_join(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"common common word{i % 7} rare{i}") for i in range(60)], "doc_id long, text string")
    want = sorted((r.doc_id, r.n_known, round(r.base_score, 9)) for r in language_model.score_texts(docs, docs["doc_id"] < 40).collect())
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 5)
    assert sorted((r.doc_id, r.n_known, round(r.base_score, 9)) for r in language_model.score_texts(docs, docs["doc_id"] < 40).collect()) == want


def test_log_evidence_matches_the_rule_step_by_step():
    total = sum(math.log(x) for x in (0.5 / 1, 1.5 / 2, 0.5 / 3))  # one, one, zero
    assert abs(language_model.log_evidence(np.array([1.0]), np.array([2.0]))[0] - total) < 1e-6
