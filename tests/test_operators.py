"""Operators without a SQL statement of their result, checked against brute force on small
made-up inputs."""

import itertools
import random
import re

from pyspark.sql import functions as F

from starforge.functions import any_slot_matches, hash_key_composite, hash_key_filled, result_to_score
from starforge.operators.cleaning import distinct_rows
from starforge.operators.dimensional import repeat_rows
from starforge.operators.graph import connected_components, group_edges
from starforge.operators.sequence import previous_in_order
from starforge.operators.similarity import near_duplicate_pairs


def homes_per_partition(df):
    """The most values of ``home`` that meet in one partition."""
    return df.groupBy(F.spark_partition_id()).agg(F.count_distinct("home").alias("n")).agg(F.max("n")).first()[0]


def test_distinct_rows_shuffles_only_rows_that_repeat(spark):
    once = spark.range(0, 4000, 1, 4).select("id", F.floor(F.col("id") / 1000).alias("home"))
    copies = F.explode(F.array_repeat(F.lit(0), F.when(F.col("id") % 100 == 0, 3).otherwise(1)))
    found = distinct_rows(once.select("*", copies.alias("copy")))
    assert found.count() == found.distinct().count() == 4000
    assert homes_per_partition(found.filter(F.col("id") % 100 != 0)) == 1


def test_distinct_rows_tells_nulls_apart_by_column(spark):
    rows = [("a", None, 0.0), (None, "a", 0.0), ("a", None, -0.0), (None, None, float("nan")), (None, None, float("nan"))]
    found = distinct_rows(spark.createDataFrame(rows, "`x.y` string, row_hash string, z double"))
    assert sorted(map(str, found.select("`x.y`", "row_hash").collect())) == [
        "Row(x.y='a', row_hash=None)", "Row(x.y=None, row_hash='a')", "Row(x.y=None, row_hash=None)",
    ]


def test_repeated_rows_stay_where_they_are(spark):
    df = spark.range(0, 400, 1, 4).select(F.floor(F.col("id") / 100).alias("home"), F.lit(3).alias("n"))
    found = repeat_rows(df, "n")
    assert found.count() == 1200 and homes_per_partition(found) == 1


def test_previous_in_order_matches_sorting(spark):
    rnd = random.Random(3)
    rows = set()
    for _ in range(400):
        lic = rnd.choice(["hot"] * 6 + ["a", "b"])
        rows.add((lic, rnd.randint(1, 60), rnd.randint(1, 15)))
    rows = sorted(rows, key=lambda r: (r[0], r[2], r[1]))
    df = spark.createDataFrame(rows, "license string, id int, day int")
    got = previous_in_order(df, "license", "day", ["id"], ["id"]).collect()
    got = {(r.license, r.id, r.day): (r.previous_id, r.previous_day) for r in got}
    want = {}
    for lic, grp in itertools.groupby(rows, key=lambda r: r[0]):
        prev = (None, None)
        for _, i, d in grp:
            want[(lic, i, d)] = prev
            prev = (i, d)
    assert got == want


def test_connected_components_matches_union_find(spark):
    rnd = random.Random(5)
    members = [(rnd.randint(0, 30), f"k{rnd.randint(0, 80):02d}") for _ in range(120)]
    df = spark.createDataFrame(members, "g int, node string")
    nodes = df.select(F.col("node").alias("id")).distinct()
    got = {r.id: r.component for r in connected_components(nodes, group_edges(df, "g", "node")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for g, grp in itertools.groupby(sorted(members), key=lambda m: m[0]):
        names = [n for _, n in grp]
        for n in names[1:]:
            a, b = find(names[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in {m[1] for m in members}:
        comps.setdefault(find(n), []).append(n)
    want = {n: min(ns) for ns in comps.values() for n in ns}
    assert got == want


def test_connected_components_follow_long_chains(spark):
    order = list(range(300))
    random.Random(7).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src int, dst int")
    nodes = spark.createDataFrame([(i,) for i in range(-2, 300)], "id int")
    got = {r.id: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {i: min(i, 0) for i in range(-2, 300)}


def test_near_duplicate_pairs_match_brute_force(spark):
    rnd = random.Random(9)
    vocab = [f"w{i}" for i in range(40)]
    base = [rnd.sample(vocab, 12) for _ in range(15)]
    texts = set()
    for b in base:
        texts.add(" ".join(b))
        for _ in range(3):
            v = list(b)
            v[rnd.randrange(len(v))] = rnd.choice(vocab)
            texts.add(", ".join(v).upper())
    texts = sorted(texts)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {(r.text_a, r.text_b): r.similarity for r in near_duplicate_pairs(df, "t", 0.8).collect()}

    def words(t):
        return {w for w in re.split(r"[^0-9a-z]+", t.lower()) if w}

    want = {}
    for a, b in itertools.combinations(texts, 2):
        wa, wb = words(a), words(b)
        j = len(wa & wb) / len(wa | wb)
        if j >= 0.8:
            want[(min(a, b), max(a, b))] = j
    assert set(got) <= set(want)
    assert len(got) >= 0.9 * len(want)
    for k, v in got.items():
        assert abs(v - want[k]) < 1e-9


def test_keys_and_labels(spark):
    df = spark.createDataFrame([(None, "b"), ("NA", "b"), ("a", "b")], "x string, y string")
    keys = [r[0] for r in df.select(hash_key_filled([F.col("x"), F.col("y")])).collect()]
    assert keys[0] == keys[1]
    assert keys[2] == "23360994fdaa608ee91c88e2901c2e83d5322dc145fafebe06e4d9036d5d1e28"
    assert df.select(hash_key_composite([F.col("x"), F.col("y")])).first()[0] is None
    results = spark.createDataFrame(
        [("pass",), ("Pass w/ Conditions",), ("PASS W/CONDITIONS",), ("Fail",), ("No Entry",), ("Not Ready",), ("Pass ",)],
        "r string",
    )
    assert [r[0] for r in results.select(result_to_score(F.col("r"))).collect()] == [90, 80, 80, 70, 0, None, None]


def test_any_slot_matches_three_valued(spark):
    df = spark.createDataFrame(
        [("non-critical", None), ("a", "b"), ("a", None)], "s1 string, s2 string"
    )
    got = [r[0] for r in df.select(any_slot_matches([F.col("s1"), F.col("s2")], "(?i)urgent|critical")).collect()]
    assert got == [True, False, None]
