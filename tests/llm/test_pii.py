"""Personal data: patterns against regular expressions, and the model against enumeration. All
addresses and numbers are made up for the tests."""

import itertools
import math
import random
import re

import numpy as np
import pytest

from starforge.llm import pii


def plain_spans(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        found += [("ip", *m.span())] if all(int(p) <= 255 for p in m[0].split(".")) else []
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()][::-1]
        check = sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])
        found += [("card", *m.span())] if 16 <= len(d) <= 19 and check % 10 == 0 else []
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        found += [("phone", *m.span())] if 8 <= len(re.sub(r"\D", "", m[0])) <= 15 else []
    return found


def card(rnd):
    digits = "".join(str(rnd.randint(0, 9)) for _ in range(15))
    return next(digits + c for c in "0123456789" if pii.luhn(digits + c))


def mention(rnd):
    return rnd.choice([
        lambda: f"user{rnd.randint(1, 99)}.x@mail{rnd.randint(1, 9)}.example.com",
        lambda: ".".join(str(rnd.randint(0, 255)) for _ in range(4)),
        lambda: card(rnd),
        lambda: f"+1 ({rnd.randint(200, 999)}) 555-{rnd.randint(1000, 9999)}",
        lambda: str(rnd.randint(1, 10**9)),
        lambda: f"{rnd.getrandbits(100):x}",
    ])()


def test_patterns_match_regular_expressions():
    rnd = random.Random(1)
    alphabet = ["1", "2", "55", "0", ".", "@", "-", "+", " ", "(", ")", "a", "b.c", "_", "é", "\n", card(rnd), "1.2.3.4"]
    for _ in range(4000):
        text = "".join(rnd.choices(alphabet, k=rnd.randint(0, 25)))
        assert pii.pattern_spans(text) == plain_spans(text)
    assert pii.pattern_spans("a" * 300_000 + "@" * 1000 + "9" * 300_000 + ".1") == []


def test_field_matches_enumeration():
    rnd = np.random.default_rng(3)
    cut = pii.lattice("+1 555 0199 8 or a@b.cd", 0, 23)
    cut = pii.Lattice(cut.edges[:10], [s for s in cut.spans if s[1] < 10])
    model = pii.Model(rnd.normal(size=(4, len(cut.spans[0][2]))), rnd.normal(size=(5, 5)))
    scores, best = [], (-math.inf, None)
    for chosen in itertools.chain.from_iterable(itertools.combinations(cut.spans, k) for k in range(4)):
        if all(a[1] <= b[0] for a, b in zip(chosen, chosen[1:])):
            for kinds in itertools.product(range(1, 5), repeat=len(chosen)):
                entities = [(k, i, j) for k, (i, j, _) in zip(kinds, chosen)]
                features, after = pii._observed(cut, entities, model.weights.shape)
                scores.append((features * model.weights).sum() + (after * model.after).sum())
                best = max(best, (scores[-1], entities))
    assert model.best(cut) == best[1]
    assert model.expected(cut)[0] == pytest.approx(np.logaddexp.reduce(scores))


def test_held_out_regions_and_documents(spark):
    rnd = random.Random(5)
    texts = [" ".join(w for _ in range(6) for w in ("some words", mention(rnd))) for _ in range(120)]
    odd = [None, "", "no data", "é 語 a@b.co", "call 555 0199", "card 4111.1111.1111.1111 here"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts + odd)], "doc_id long, text string, base string")
    model = pii.fit(pii.sample_regions(df))
    fresh = [mention(rnd) for _ in range(400)]
    right = sum(model.best(cut) == entities for cut, entities in map(pii.labelled, fresh))
    assert right >= 0.95 * len(fresh)
    for r in pii.personal_data(df, model).collect():
        text = (texts + odd)[r.doc_id] or ""
        base, spans = ([tuple(s) for s in side] for side in (r.base, r.spans))
        assert base == plain_spans(text)
        assert set(base) <= set(spans) and spans == sorted(spans, key=lambda s: (pii.KINDS.index(s[0]), s[1]))
    assert pii.personal_data(df.limit(0), pii.fit([])).count() == 0


def test_model_spans_keep_clear_of_all_pattern_spans(spark):
    class Eager:
        """Takes the first candidate of every region for a phone number."""

        def best(self, cut):
            return [(4, *cut.spans[0][:2])]

    rnd = random.Random(8)
    texts = [" ".join(w for _ in range(30) for w in (mention(rnd), rnd.choice(["and", "7"]))) for _ in range(40)]
    texts.append("a@b.cd and 555 0199 and " * 20_000)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in pii.personal_data(df, Eager()).collect():
        base = [tuple(s) for s in r.base]
        added = {tuple(s) for s in r.spans} - set(base)
        if r.doc_id == 40:
            assert len(base) == len(added) == 20_000
            continue
        offered = []
        for m in pii._REGION.finditer(texts[r.doc_id]):
            cut = pii.lattice(texts[r.doc_id], *m.span())
            if cut.spans:
                i, j = cut.spans[0][:2]
                offered.append(("phone", cut.edges[i], cut.edges[j]))
        assert added == {s for s in offered if all(end <= s[1] or s[2] <= start for _, start, end in base)}
