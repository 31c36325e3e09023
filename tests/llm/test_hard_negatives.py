"""Hard negatives against scoring every row."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starforge.llm import hard_negatives


def brute(rows, is_anchor):
    usable = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, v, label in rows if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for anchor, label, vector in usable:
        if not is_anchor(anchor):
            continue
        scored = [(-sum(a * b for a, b in zip(vector, v)), i, la) for i, la, v in usable if i != anchor]
        for p, positive, _ in sorted(s for s in scored if s[2] == label)[:5]:
            inside = sorted(s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p)
            out |= {(anchor, positive, r, n, -p, -s) for r, (s, n, _) in enumerate(inside[:10], 1)}
    return out


@pytest.mark.parametrize("block", [50, 4096])
def test_negatives_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    rnd = random.Random(block)
    rows = []
    for i in range(700):
        label = rnd.randrange(4)
        rows.append((i, [rnd.gauss(0.3 * (d == label), 0.2) for d in range(12)], label))
    rows += [(i, rows[7][1], i % 4) for i in range(700, 800)]  # many equal vectors tie
    rows += [(800, None, 1), (801, [0.1] * 12, None), (802, [None] * 12, 1), (803, [float("nan")] * 12, 1)]
    rows += [(804, [float("inf")] * 12, 1), (805, [0.0] * 12, 2), (820, [0.5] * 5, 2), (840, [], 3), (None, [0.1] * 12, 1)]
    df = spark.createDataFrame(rows + rows[:30], "vec_id long, embedding array<double>, label int")
    df = df.withColumn("id", F.lit("x")).withColumn("is_anchor", F.lit(1)).repartition(5)
    got = [tuple(r) for r in hard_negatives.hard_negatives(df, F.col("vec_id") % 20 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == brute(rows, lambda i: i % 20 == 0)


def test_search_stops_before_reading_every_row():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-50, 50, (4000, 3))
    read = pa.table({"id": np.arange(4000), "label": ["a"] * 4000, "vector": pa.array(vectors.tolist())})
    block = hard_negatives.Block(read)
    scored = []
    block.floats = type("Counted", (), {"__getitem__": lambda self, rows: scored.extend(rows) or vectors[rows].astype(float)})()
    (best,) = block.best(np.array([9, -4, 1]), np.ones(4000, bool), [(-(10**9), 10**9)], 5)
    score = vectors @ [9, -4, 1]
    order = np.lexsort((np.arange(4000), -score))[:5]
    assert best.tolist() == np.column_stack((order, score[order])).tolist()
    assert len(scored) < 2000


def test_very_large_components_stay_exact():
    read = pa.table({"id": [1, 2], "label": ["a", "a"], "vector": [[2**40 + 1, 1], [2**40, 1]]})
    (best,) = hard_negatives.Block(read).best(np.array([2**20, 1]), np.ones(2, bool), [(0, 2**63 - 1)], 2)
    assert best.tolist() == [[1, 2**60 + 2**20 + 1], [2, 2**60 + 1]]


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(df, F.lit(True)).count() == 0
