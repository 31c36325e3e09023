"""The language model against a dictionary-based one on small made-up texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from starforge.llm import ngram_lm


def discounts(counts):
    n = Counter(counts)
    if not all(n[k] for k in (1, 2, 3, 4)):
        return 0.0, 0.5, 1.0, 1.5
    y = n[1] / (n[1] + 2 * n[2])
    raw = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
    return 0.0, *(min(max(d, 0.1), k) for k, d in enumerate(raw, 1))


def split(text):
    return (text or "").encode().lower().decode().split()


class Plain:
    """Interpolated modified Kneser-Ney smoothing, written word by word."""

    def __init__(self, rows, order):
        self.order = order
        runs = [[*["<s>"] * (order - 1), *split(r), None] for r in rows]
        grams = [tuple(run[i - order + 1 : i + 1]) for run in runs for i in range(order - 1, len(run))]
        self.words = Counter(g[-1] for g in grams)
        self.counts = {order: Counter(grams)}
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(g[1:] for g in self.counts[n + 1])
        self.taken = {n: discounts(c.values()) for n, c in self.counts.items()}

    def word(self, context, w):
        n = len(context) + 1
        after = {g[-1]: c for g, c in self.counts[n].items() if g[:-1] == context}
        lower = self.word(context[1:], w) if context else 1 / (len(self.words) + 1)
        if not after:
            return lower
        c = after.get(w, 0)
        rest = sum(self.taken[n][min(c, 3)] for c in after.values())
        return (c - self.taken[n][min(c, 3)] + rest * lower) / sum(after.values())

    def text(self, text):
        run = [*["<s>"] * (self.order - 1), *split(text), None]
        places = range(self.order - 1, len(run))
        return sum(math.log10(self.word(tuple(run[i - self.order + 1 : i]), run[i])) for i in places)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_plain_model(spark, monkeypatch, order):
    monkeypatch.setattr(ngram_lm, "RANGE_BYTES", 500)
    monkeypatch.setattr(ngram_lm, "BUFFER", 100)
    rnd = random.Random(3)
    rows = [" ".join(rnd.choice("aabbbcdefgh") * rnd.choice([1, 1, 2]) for _ in range(rnd.randint(0, 60))) for _ in range(40)]
    rows += [None, "", "Upper CASE upper", "É é", "same same same", "same same same"]
    model = ngram_lm.train(spark.createDataFrame([(r, 1) for r in rows], "text string, count int"), order=order)
    plain = Plain(rows, order)
    assert model.bits > 2
    assert (model.tokens, model.vocabulary) == (sum(plain.words.values()), len(plain.words))
    total = sum(plain.word(("aa",) * (order - 1), w) for w in [*plain.words, "never seen"])
    assert total == pytest.approx(1)
    asked = [*rows, "never seen before", "aa never aa"]
    df = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    n, v = model.tokens, len(plain.words)
    for r in ngram_lm.score(df, model).collect():
        words = [*split(asked[r.doc_id]), None]
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in plain.words for w in words))
        assert r.base_score == pytest.approx(sum(math.log10((plain.words[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words))
        assert r.score == pytest.approx(plain.text(asked[r.doc_id]), rel=1e-4)


def test_hashes_that_share_their_first_half_are_told_apart(spark):
    model = ngram_lm.train(spark.createDataFrame([("a b",)], "text string"))
    grams = ngram_lm._Grams(model, model.order)
    keys = np.array([5 << 16 | 1, 5 << 16 | 3, 5 << 16 | 4, 9 << 16], np.uint64)
    grams.open[0] = [*ngram_lm._halves(keys), np.arange(4), np.array([[10.0, 20.0, 30.0, 40.0]])]
    asked = np.array([5 << 16 | 4, 9 << 16 | 1, 5 << 16 | 1, 5 << 16 | 2, 5 << 16 | 3, 9 << 16, 7 << 16], np.uint64)
    found = grams.find(asked << np.uint64(16 - model.bits))
    assert found.tolist() == [[30, 0, 10, 0, 20, 40, 0]]


def test_longer_context_predicts_held_out_texts_better(spark):
    rnd = random.Random(8)

    def text():
        words = [rnd.randrange(12), rnd.randrange(12)]
        for _ in range(60):  # most words follow from the two before them
            words.append((words[-1] * 5 + words[-2] * 7) % 12 if rnd.random() < 0.8 else rnd.randrange(12))
        return " ".join(f"w{w}" for w in words)

    df = spark.createDataFrame([(i, text()) for i in range(300)], "doc_id long, text string")
    learned, held_out = df.filter("doc_id % 5 != 1"), df.filter("doc_id % 5 = 1")
    total = {n: ngram_lm.score(held_out, ngram_lm.train(learned, order=n)).groupBy().sum("score").first()[0] for n in (2, 3)}
    assert total[3] > 0.7 * total[2]


def test_no_training_texts(spark):
    df = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert ngram_lm.score(df, ngram_lm.train(df.limit(0))).first().n_known == 0
