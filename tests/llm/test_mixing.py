"""Shares of sources in a mixture of small made-up documents."""

import random

import pytest

from starforge.llm import mixing


def test_targets_respect_limit_and_keep_total():
    assert mixing.source_targets([100, 100], [1, 3]) == [50, 150]
    assert mixing.source_targets([10, 100, 100], [8, 1, 1]) == [30, 90, 90]
    assert mixing.source_targets([0, 5], [1, 1]) == [0, 5]
    assert mixing.source_targets([], []) == []


def test_mixture_hits_targets_and_repeats(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_ROWS", 40)
    monkeypatch.setattr(mixing, "FAN_IN", 3)
    rnd = random.Random(2)
    rows = [(i, "w " * rnd.randint(0, 50), rnd.choice(["a"] * 8 + ["b", "é", None]), i) for i in range(900)]
    rows += [(900, None, "b", 0), (901, "", None, 0), (902, "w " * 4000, "a", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    weights = mixing.cycled_weights(df)
    assert weights == {"a": 1, "b": 2, "é": 3, None: 1}
    got = mixing.mixture(df, weights).collect()
    again = mixing.mixture(df.repartition(7), weights).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again)) and len(got) == len(rows)
    source = {r[0]: r[2] for r in rows}
    for name in weights:
        own = [r for r in got if source[r.doc_id] == name]
        taken = sum(r["copies"] * r["size"] for r in own)
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(taken - own[0].target) <= max(r["size"] for r in own)
        assert max(r["copies"] for r in own) <= 3 and own[0].target <= 3 * own[0].source_size + 1e-6
        if name != "a":
            assert taken == pytest.approx(own[0].target, abs=50)
    copies = {r.doc_id: r["copies"] for r in got}
    out = mixing.mixed(df, weights)
    assert out.columns == df.columns
    counted = {r.doc_id: r["count"] for r in out.groupBy("doc_id").count().collect()}
    assert counted == {i: c for i, c in copies.items() if c}


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mixture(df, mixing.cycled_weights(df)).count() == 0


def test_repeated_rows_are_taken_as_often_as_the_mixture_says(spark):
    rows = [(i % 40, "w " * (i % 40 + 1), "ab"[i % 2], i % 40) for i in range(120)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    weights = mixing.cycled_weights(df)
    want = mixing.mixture(df, weights).groupBy("doc_id").sum("copies").collect()
    got = {r.doc_id: r["count"] for r in mixing.mixed(df, weights).groupBy("doc_id").count().collect()}
    assert got == {i: n for i, n in want if n}
