"""Row numbers equal those of a sorted list, however the rows are spread."""

import pytest
from pyspark.sql import functions as F

from starforge.operators.dimensional import sequential_key
from starforge.operators.numbering import numbered


@pytest.mark.parametrize("rows", [0, 1, 5000])
def test_numbers_follow_the_order(spark, rows):
    df = spark.range(rows, numPartitions=7).select(
        F.pmod(F.xxhash64("id"), F.lit(40)).alias("row_at"), F.col("id").alias("Rows_Before")
    )
    got = numbered(df, ["row_at", F.col("Rows_Before").desc()], "n", first=3)
    assert got.columns == ["row_at", "Rows_Before", "n"]
    want = sorted(df.collect(), key=lambda r: (r[0], -r[1]))
    assert sorted(got.collect(), key=lambda r: r.n) == [(*r, i + 3) for i, r in enumerate(want)]


def test_keys_of_distinct_values_start_at_one(spark):
    df = spark.createDataFrame([("b",), (None,), ("B",), ("é",)], "kind string")
    got = sequential_key(df, "kind", "key")
    assert got.columns == ["key", "kind"] and got.schema["key"].dataType.simpleString() == "int"
    assert sorted(map(tuple, got.collect())) == [(1, None), (2, "B"), (3, "b"), (4, "é")]
