"""Reports on small made-up tables whose results were worked out by hand."""

import random

import pytest
from pyspark.sql import functions as F

from starforge import jobs
from starforge.plans import landing, reports
from starforge.sources.raw import LONG_HEADER


def test_names_that_differ_in_case_form_and_space(spark):
    long = spark.createDataFrame([("Café  Uno",), ("CAFÉ UNO ",), ("Café uno",), ("Solo",), (None,)], "dba_name string")
    wide = spark.createDataFrame([("café uno",), ("Grill",), ("Grill",), ("GRILL",)], "restaurant_name string")
    got = {(r.feed, r.normalized_name): (r.spellings, r.variants) for r in reports.normalized_name_groups(long, wide).collect()}
    assert got == {
        ("long", "café uno"): (3, ["CAFÉ UNO ", "Café uno", "Café  Uno"]),
        ("wide", "grill"): (2, ["GRILL", "Grill"]),
    }


def test_score_quantiles_are_ranks_of_the_sorted_scores(spark):
    rows = [("1", s) for s in range(1, 101)] + [("2", 70), ("2", 90), (None, 50)]
    got = reports.approx_score_quantiles_by_zip(spark.createDataFrame(rows, "zip string, inspection_score int")).collect()
    assert {tuple(r) for r in got} == {("1", 100, 50, 90), ("2", 2, 70, 90), (None, 1, 50, 50)}


def test_frequent_texts_of_all_slots(spark):
    slots = ", ".join(f"violation_desc_{i} string" for i in range(1, 26))
    rows = [["dirty floor", None, "mice"] + [None] * 22] * 99 + [[None, "rare", *[None] * 22, "mice"]]
    got = reports.approx_frequent_violation_texts(spark.createDataFrame(rows, slots)).collect()
    assert {tuple(r) for r in got} == {("dirty floor", 99), ("mice", 100)}


def test_landed_files_give_reasons_and_types(spark):
    header = ",".join(LONG_HEADER)
    at = {h: i for i, h in enumerate(LONG_HEADER)}

    def record(**values):
        fields = [""] * len(LONG_HEADER)
        for name, value in values.items():
            fields[at[name]] = value
        return ",".join(fields)

    good = record(Inspection_ID="5000000000", Zip="01234", License="7", Latitude="41.5", Inspection_Date="2024-01-02", Violation_Count="3")
    lines = [header, good, "short", record(Inspection_Date="2024-02-30", Latitude="x"), record(Violation_Count="many"), good]
    rows = [("/a.csv", "long", "\n".join(lines)), ("/b.csv", "long", "Zip\n1")]
    files = spark.createDataFrame(rows, "file_path string, feed string, body string")
    odd = {tuple(r) for r in landing.csv_malformed_records(files).collect()}
    assert odd == {("/a.csv", 2, "field_count"), ("/a.csv", 3, "bad_date"), ("/a.csv", 4, "bad_number")}
    clean = files.withColumn("body", F.lit("\n".join([header, good])))
    types = {r.column_name: r.data_type for r in landing.csv_schema_inference(clean).filter("feed = 'long'").collect()}
    assert [types[c] for c in ("Inspection_ID", "Zip", "License", "Latitude", "Inspection_Date", "Violation_Count", "City")] == [
        "bigint", "string", "string", "double", "date", "int", "string",
    ]


@pytest.mark.parametrize("feed", ["long", "wide"])
def test_refreshed_tables_refer_to_each_other(spark, data_dir, feed):
    folder = f"{data_dir}/sf0.001"
    counts = {r.table_name: r.row_count for r in getattr(jobs, f"refresh_{feed}_star")(spark, folder).collect()}
    assert len(counts) == 7
    for name, rows in counts.items():
        assert spark.table(name).count() == rows > 0
    if feed == "wide":
        checks = jobs.star_key_integrity(spark, folder).collect()
        assert len(checks) == 10 and all(r.orphan_rows == 0 for r in checks)
