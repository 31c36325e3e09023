"""Quality counts against plain Python, and verdicts on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from starforge.llm import quality


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(3)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, again, len(repeated)


def test_counts_and_verdicts(spark):
    rnd = random.Random(5)

    def prose(n, lang="en"):
        return " ".join(rnd.choice(quality.COMMON_WORDS[lang] + ["Écrit,", "stone.", "river", "Walks"]) for _ in range(n))

    good = [prose(rnd.randint(80, 200)) for _ in range(40)]
    odd = [None, "", " \n\t", "a b", "same line here\nsame line here\n \nsame line here", "x y z " * 40, "é#|語 <b>\r\n" * 3]
    junk = [" | ".join(prose(100).split()), re.sub(" ", "!! ", prose(90)).upper(), re.sub(" ", "### ", prose(90))]
    rows = [(i, t, "en") for i, t in enumerate(good + odd + junk)]
    rows += [(i, prose(100, "de"), "de") for i in range(800, 805)]
    rows += [(900, prose(90), None), (901, prose(90, "de"), "xx"), (902, junk[0], None)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, n_words string")
    got = {r.doc_id: r for r in quality.judged(df).collect()}
    for i, text, _ in rows:
        r, want = got[i], counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    assert all(got[i].kept for i in [*range(40), 900, 901])
    assert not any(got[i].kept for i in [*range(40, 50), 902])
    kept = quality.good_documents(df)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == {*range(40), *range(800, 805), 900, 901}
    assert quality.good_documents(df.limit(0)).count() == 0


def test_distance():
    same, apart = np.array([[0.5, 0.5, 0]]), np.array([0, 0, 1.0])
    assert quality.distance(same, same[0])[0] == pytest.approx(0)
    assert quality.distance(same, apart)[0] == pytest.approx(1)


def test_languages_without_common_words(spark):
    rnd = random.Random(6)

    def prose(n, letters):
        """Made-up words, every tenth of them before a comma."""
        return " ".join("".join(rnd.choices(letters, k=5)) + "," * (i % 10 == 0) for i in range(n))

    russian, greek = "абвгдежзиклмнопрст", "αβγδεζηθικλμνξοπρστ"
    rows = [(i, prose(90, russian), "ru") for i in range(20)] + [(i, prose(90, greek), "el") for i in range(20, 40)]
    rows += [(i, " ".join(rnd.choices(quality.COMMON_WORDS["en"], k=90)), "en") for i in range(40, 50)]
    rows += [(50, prose(90, russian), None), (60, prose(90, russian).replace(" ", " | "), "ru"), (61, prose(90, "XQZVKJ"), "ru")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in quality.judged(df).collect()}
    assert {i for i, r in got.items() if r.kept} == set(range(51))
    assert got[0].word_distance is None and got[40].word_distance is not None
