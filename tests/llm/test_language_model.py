"""Text probabilities against plain counting, and the model on held-out texts. All texts are made up."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from corpora import SCHEMA, corpus, fold, odd_rows, texts
from zonepulse.llm import language_model as lm

SPACE = " \t\n\x0b\x0c\r"


def tokens(text):
    words = fold(text)
    for c in SPACE:
        words = words.replace(c, " ")
    return [w for w in words.split(" ") if w] + [""]


def held_out(i):
    return zlib.crc32(str(i).encode()) % 7 == 2


@pytest.mark.parametrize("sent", [100_000, 5])
def test_base_scores_equal_plain_counts(spark, sent, monkeypatch):
    monkeypatch.setattr(lm.read_vocabulary, "__defaults__", (sent,))
    values = texts()
    counts = Counter(w for i, t in enumerate(values) if not held_out(i) for w in tokens(t))
    total = counts.total()
    rows = {r.doc_id: r for r in lm.score_texts(corpus(spark, values)).collect()}
    assert len(rows) == len(values)
    for i, t in enumerate(values):
        want = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens(t))
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known) == (held_out(i), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)))
        assert r.train_tokens == total and math.isclose(r.base_score, want, rel_tol=1e-9) and r.score < 0


def chained_texts(n=900):
    """Texts whose words mostly follow from the word before."""
    rng = random.Random(8)
    words = [f"{rng.choice('bdfgklm')}{rng.choice('aeiou')}{i}" for i in range(60)]
    found = []
    for i in range(n):
        at, text = rng.randrange(60), []
        for _ in range(60):
            at = (at * 7 + 3) % 60 if rng.random() < 0.8 else rng.randrange(60)
            text.append(words[at])
        found.append((i, " ".join(text), "en", "s", 0))
    return found


def test_the_model_learns_what_follows_what(spark):
    rows = [r for r in lm.score_texts(spark.createDataFrame(chained_texts(), SCHEMA).repartition(3)).collect() if r.held_out]
    gain = np.mean([(r.score - r.base_score) / r.n_tokens for r in rows])
    assert len(rows) > 80 and gain > 0.3


def test_slopes_equal_differences_of_the_loss():
    rng = np.random.default_rng(3)
    shares = np.full(lm.UNITS, 1 / lm.UNITS)
    model = lm.LogBilinear(rng.normal(0, 0.3, len(lm.LogBilinear.untrained(shares).parameters)))
    last, before, unit = rng.integers(0, 6, (3, 9))
    noise, log_shares = rng.integers(0, 6, 5), np.log(shares)

    def loss(parameters):
        m = lm.LogBilinear(parameters)
        h = m.expected(last, before)
        score = h @ m.wanted.T + m.bias[:, 0] - log_shares - math.log(len(noise))
        hit = 1 / (1 + np.exp(-score[np.arange(9), unit]))
        return -(np.log(hit) + np.log(1 - 1 / (1 + np.exp(-score[:, noise]))).sum(axis=1)).mean()

    slope = model.nce_slope(last, before, unit, noise, log_shares)
    used = np.flatnonzero(np.abs(slope) > 1e-3)
    for i in rng.choice(used, 40):
        step = np.zeros(len(model.parameters))
        step[i] = 1e-5
        assert abs((loss(model.parameters + step) - loss(model.parameters - step)) / 2e-5 - slope[i]) < 1e-4


def test_probabilities_of_all_next_units_add_up():
    rng = np.random.default_rng(4)
    model = lm.LogBilinear(rng.normal(0, 0.3, len(lm.LogBilinear.untrained(np.ones(lm.UNITS)).parameters)).astype(np.float32))
    total = sum(10 ** model.log10_probabilities(np.array([5, 9, u]))[-1] for u in range(lm.UNITS))
    assert abs(total - 1) < 1e-4


def test_odd_rows_and_empty_tables(spark):
    odd = odd_rows(spark)
    rows = lm.score_texts(odd).collect()
    assert sorted(r.n_tokens for r in rows) == [1, 1, 1, 3, 6, 6, 6]
    assert lm.score_texts(odd.limit(0)).count() == 0
    unseen = next(i for i in range(100) if held_out(i))
    (row,) = lm.score_texts(spark.createDataFrame([(unseen, "a b")], "doc_id long, text string")).collect()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0) and row.score < 0
