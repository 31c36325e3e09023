"""The most similar text for each text, against a comparison of all pairs. The texts are made up."""

import random

from starforge.plans.crosswalk import violation_crosswalk


def test_best_match_equals_comparing_all_pairs(spark):
    rnd = random.Random(4)
    letters = "aaaabbbccdefghijk"

    def text():
        return rnd.choice([" ", ", ", "-"]).join(rnd.choices(letters, k=rnd.randint(1, 7)))

    texts = sorted({text() for _ in range(150)} | {"", "...", "É b2", "unknown", "A a"})
    codes = [(str(rnd.randrange(30)), text()) for _ in range(80)] + [("5", "é B2"), (None, "unknown"), ("6", None), ("7", "")]

    def words(t):
        return set("".join(c if c.isalnum() else " " for c in t.lower()).split())

    def best(t):
        scored = [(-len(words(t) & words(d)) / len(words(t) | words(d)), c, d) for c, d in codes if c and d and words(t) & words(d)]
        return min(scored, default=(0, None, None))

    want = {(t, best(t)[1], best(t)[2], -best(t)[0]) for t in texts}
    rows = spark.createDataFrame([(t,) for t in texts], "violation_desc string")
    targets = spark.createDataFrame(codes, "violation_code string, violation_description string")
    got = violation_crosswalk(rows, targets).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(texts)
    assert violation_crosswalk(rows, targets.limit(0)).filter("similarity > 0").count() == 0
