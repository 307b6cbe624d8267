"""Fingerprints of edited texts, and the learned operators on held-out rows. All texts are made up."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa

from corpora import SCHEMA, corpus, odd_rows, sentence, texts
from zonepulse.llm import language, order_minhash, toxicity


def test_edited_texts_and_neighbours(spark):
    values = texts()
    ids = sorted(range(len(values)), reverse=True)
    want = {}
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, following = values[i] or "", values[after] or ""
        half = len(text) // 2
        want[i] = (len(text), hashlib.sha256((text[: len(text) - half] + following[:half]).encode()).hexdigest())
    rows = order_minhash.compare_with_edits(corpus(spark)).collect()
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in rows} == want and len(rows) == len(values)
    prints = {r.doc_id: r.fingerprint for r in rows}
    alike = lambda a, b: np.mean([a[i : i + 4] == b[i : i + 4] for i in range(0, len(a), 4)])
    for r, after in zip(sorted(rows, key=lambda r: -r.doc_id), ids[1:] + ids[:1]):
        assert r.near_next == alike(r.fingerprint, prints[after]) and r.near_edited == alike(r.fingerprint, r.edited_fingerprint)
    assert {r.doc_id: r.fingerprint for r in order_minhash.fingerprints(corpus(spark)).collect()} == prints
    by_text = {}
    assert all(by_text.setdefault(values[i] or "", f) == f for i, f in prints.items())


def test_fingerprints_feel_order():
    rng = random.Random(1)
    words = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    few_edits = words[:200] + ["new"] + words[201:]
    swapped = words[200:] + words[:200]
    own, near, moved, other = order_minhash.signatures(
        pa.array([" ".join(w) for w in (words, few_edits, swapped, [w + "x" for w in words])])
    )
    assert (own == near).mean() > 0.9 > 0.75 > (own == moved).mean() > (own == other).mean() == 0


def toxic_corpus(spark, n=600):
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(n):
        bad = i % 5 == 0
        text = sentence(rng, 60) + (f" you {rng.choice(['blarg', 'snurf', 'vopple'])} " if bad else " you ") + sentence(rng, 30)
        docs.append((i, text, "en", "s", len(text)))
        labels.append((i, 1, int(bad)))
    return spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_toxicity_on_held_out_rows(spark):
    docs, labels = toxic_corpus(spark)
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).collect()}
    held = [i for i in scores if zlib.crc32(str(i).encode()) % 5 == 0]
    assert len(held) > 80 and all((scores[i] >= 0.5) == (i % 5 == 0) for i in held)
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [i for i in range(600) if i % 5]


def test_toxicity_of_odd_tables(spark):
    _, labels = toxic_corpus(spark, 10)
    odd = odd_rows(spark)
    kept = toxicity.drop_toxic(odd, labels)
    assert kept.columns == odd.columns and {r.toxicity for r in kept.collect()} == {"own"}
    assert toxicity.drop_toxic(odd, labels.limit(0)).count() == 7
    assert toxicity.drop_toxic(odd.limit(0), labels).count() == 0


def language_rows(n=300):
    rng = random.Random(6)
    endings = {"aa": ["ung", "heit", "ßen"], "bb": ["eaux", "ère", "ment"], "cc": ["ción", "ado", "ñar"]}
    word = lambda lang: "".join(rng.choices("bdfgklmnprst", k=2)) + rng.choice("aeiou") + rng.choice(endings[lang])
    make = lambda lang, k: " ".join(word(lang) for _ in range(k))
    rows = [(i, make(lang := rng.choice(list(endings)), rng.randint(5, 90)), lang, "s", 0) for i in range(n)]
    return rows, make


def test_language_of_held_out_and_mixed_texts(spark):
    rows, make = language_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language.train_language_field(docs)
    found = {r.doc_id: r for r in language.predict_language(docs, model).collect()}
    held = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 5 == 0]
    assert len(held) > 40 and np.mean([found[r[0]].lang_pred == r[2] for r in held]) > 0.97
    mixed = model.label_texts(pa.array([make("aa", 70) + " " + make("bb", 30)]))[0]
    assert np.allclose(mixed, [0.7, 0.3, 0], atol=0.08)


def test_marginals_equal_plain_forward_backward():
    rng = np.random.default_rng(3)
    field = language.LanguageField(["a", "b", "c"], {}, np.zeros((1, 3)), np.zeros((4, 3)), rng.normal(size=(3, 3)))
    bounds = np.array([0, 0, 1, 64, 129, 500])
    evidence = rng.random((500, 3)) + 0.01
    step, want = np.exp(field.turns), []
    for a, b in zip(bounds, bounds[1:]):
        forward, backward = [np.ones(3)], [np.ones(3)]
        for e in evidence[a:b]:
            forward.append(forward[-1] @ step * e)
            forward[-1] /= forward[-1].sum()
        for e in evidence[a:b][::-1]:
            backward.append(step @ (e * backward[-1]))
            backward[-1] /= backward[-1].sum()
        want += [f * g / (f @ g) for f, g in zip(forward[1:], backward[-2::-1])]
    assert np.allclose(field.marginals(evidence, bounds), want)


def test_language_of_texts_without_letters_or_models(spark):
    docs = corpus(spark, [None, "", "123 !?", " —", "hello world"])
    model = language.train_language_field(spark.createDataFrame(language_rows(60)[0], SCHEMA))
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.predict_language(docs, model).collect()}
    assert all(found[i] == ("und", 0) for i in range(4)) and found[4][0] != "und"
    assert {r.lang_pred for r in language.predict_language(docs, None).collect()} == {"und"}
    assert language.predict_language(odd_rows(spark), model).count() == 7
    assert language.train_language_field(docs.limit(0)) is None
