"""Benchmark hits against a search of every window, on small made-up texts."""

import random
import re

from starforge.llm import winnowing


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute(text, items):
    own, hit, found = words(text), set(), set()
    for item, other in items:
        w = words(other)
        size = min(len(w), 10)
        wanted = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set()
        for i in range(len(own) - size + 1):
            if size and tuple(own[i : i + size]) in wanted:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(own), len(hit), sorted(found), bool(hit)


def test_hits_match_brute_force(spark):
    rnd = random.Random(2)

    def draw(n, letters="abcdefgh"):
        return [rnd.choice(letters) for _ in range(n)]

    items = [(i, " ".join(draw(rnd.choice([10, 11, 25, 40])))) for i in range(12)]
    items += [(20, "Rare phrase"), (21, "single"), (22, None), (23, ""), (24, "one two three four five six seven eight nine")]
    items += [(25, items[0][1]), (25, "same id twice " * 5), (26, "z " * 30)]
    docs = [None, "", "...", "a rare, PHRASE here", "Single", "z " * 300, "no hits at all in this one"]
    for _ in range(60):
        parts = []
        for _ in range(rnd.randint(1, 5)):
            source = words(rnd.choice(items)[1])
            a = rnd.randint(0, max(0, len(source) - 1))
            parts += draw(rnd.randint(0, 15)) + source[a : a + rnd.choice([8, 9, 10, 12, 30])]
        docs.append(rnd.choice([" ", ", ", "\n"]).join(parts))
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(docs)], "doc_id long, text string, n_words int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in winnowing.contamination(df, bench).collect()}
    want = {i: brute(t, items) for i, t in enumerate(docs)}
    assert got == want
    clean = winnowing.without_benchmark(df, bench)
    assert clean.columns == df.columns
    assert sorted(r.doc_id for r in clean.collect()) == [i for i in want if not want[i][3]]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert sorted(r.n_words for r in winnowing.contamination(docs, none).collect()) == [1, 2]
    assert winnowing.contamination(docs.limit(0), none).count() == 0


def test_repeated_words_on_both_sides(spark):
    docs = spark.createDataFrame([(1, "la " * 20_000), (2, "la " * 9)], "doc_id long, text string")
    song = spark.createDataFrame([(7, "la " * 20_000)], "item_id long, text string")
    found = winnowing.contamination(docs, song).select("doc_id", "n_hit", "items").collect()
    assert sorted(map(tuple, found)) == [(1, 20_000, ["7"]), (2, 0, [])]
