"""Near words and usual forms against comparing all pairs of words."""

import random
from collections import Counter

import numpy as np
import pytest

from starforge.llm import spelling


def one_edit_away(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_forms(words, shortest, least):
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= shortest).items() if c >= least}
    near = {w: [o for o in n if one_edit_away(w, o)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda o: (-n[o], o), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), form[w] and n[form[w]]))
    return out


@pytest.mark.parametrize("letters", ["ab", "abcdé", "etaoinshrdlu"])
def test_forms_match_brute_force(spark, letters):
    rnd = random.Random(letters)
    words = ["a" * 5, "a" * 6, "a" * 300, "a" * 301, "a" * 302] * 3 + [None, "", "abc"] * 5
    for _ in range(60):
        word = "".join(rnd.choice(letters) for _ in range(rnd.randint(4, 9)))
        times = rnd.choice([2, 3, 6, 6, 20, 50])
        while times and word:
            words += [word] * times
            at = rnd.randrange(len(word))
            word = word[:at] + rnd.choice(["", rnd.choice(letters), rnd.choice(letters) + word[at]]) + word[at + 1 :]
            times //= 2
    df = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, root string").repartition(5)
    got = spelling.variant_forms(df)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute_forms(words, 5, 3)


def test_pivots_do_not_overlap_and_cost_least():
    rnd = random.Random(3)
    count = np.random.default_rng(3).integers(1, 9, spelling.SLOTS)
    for _ in range(500):
        word = "".join(rnd.choice("abc") for _ in range(rnd.randint(4, 8)))
        prefix, pivots = spelling.prefix_and_pivots(word, count)
        cost = {i: count[spelling._slot(g)] for g, i in prefix}
        best = min(cost[i] + cost[j] for i in cost for j in cost if j >= i + 2)
        (a, i), (b, j) = pivots
        assert j >= i + 2 and cost[i] + cost[j] == best and set(pivots) <= set(prefix)


def test_letter_runs_and_empty_table(spark):
    df = spark.createDataFrame([(1, "Ab ÀÉx9Ÿz×-ÿ"), (2, None), (3, "")], "doc_id long, text string")
    runs = spelling.letter_runs(df)
    assert [tuple(r) for r in runs.collect()] == [(1, "ab"), (1, "ÀÉx"), (1, "z×"), (1, "ÿ")]
    assert spelling.variant_forms(runs.limit(0)).count() == 0
