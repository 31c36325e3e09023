"""Landed files that arrive late, change or have odd names, and tables that are not the store's.

All file contents are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from starforge.operators.dimensional import repeat_rows, split_counts
from starforge.plans.long_star import long_dim_inspection_type
from starforge.sources.raw import LONG_HEADER
from starforge.sources.tables import TableStore

DAY = 86_400


def land(folder, name, ids, day, note="x"):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    row = [note if h == "Violations" else "" for h in LONG_HEADER]
    lines = [",".join(f'"{h}"' for h in LONG_HEADER)]
    lines += [",".join([str(i), *row[1:]]) for i in ids]
    path.write_text("\n".join(lines) + "\n")
    os.utime(path, (day * DAY, day * DAY))


def test_store_replaces_only_its_own_tables(spark, tmp_path):
    name = "someone_elses_table"
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{tmp_path}/other' AS SELECT 1 AS x")
    store = TableStore(spark, str(tmp_path / "store"))
    with pytest.raises(ValueError):
        store.register(name, str(tmp_path / "other"), "gold")
    assert spark.table(name).count() == 1
    for n in (2, 3):
        store.replace(spark.range(n), "own_table", "gold")
        assert spark.table("own_table").count() == n
    assert all(f.endswith(".zstd.parquet") for f in spark.table("own_table").inputFiles())


def test_counts_of_any_size_are_split(spark):
    big = 3_000_000_000
    df = spark.createDataFrame([("a", big), ("b", 3), ("c", 0)], "k string, n long")
    parts = split_counts(df, "n").groupBy("k").agg(F.sum("n"), F.max("n")).collect()
    assert sorted(map(tuple, parts)) == [("a", big, 100_000), ("b", 3, 3)]
    small = df.filter("k <> 'a'")
    assert [tuple(r) for r in repeat_rows(small, "n").collect()] == [("b",)] * 3


def test_inspection_types_are_numbered_and_grouped(spark):
    types = ["License Re-Inspection", None, "Canvass", "Short Form Complaint", "canvass", "Canvass"]
    df = spark.createDataFrame([(t,) for t in types], "inspection_type string")
    assert sorted(map(tuple, long_dim_inspection_type(df).collect())) == [
        (1, None, "Other"),
        (2, "Canvass", "Canvass"),
        (3, "License Re-Inspection", "License"),
        (4, "Short Form Complaint", "Complaint"),
        (5, "canvass", "Other"),
    ]
