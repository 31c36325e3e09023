"""Increments of the cleaned long table, repeated and interrupted. All rows are made up."""

from datetime import date, datetime

from starforge.plans.incremental import IncrementalLongSilver
from starforge.sources.raw import LONG_COLUMNS, LONG_TYPES


def raw_rows(spark, month, ids):
    schema = ", ".join(f"{c} {t}" for c, t in zip(LONG_COLUMNS, LONG_TYPES))
    schema += ", load_dt timestamp, source_file_path string, source_file_name string"
    row = {
        "dba_name": "A", "inspection_date": date(2024, 1, 1), "inspection_type": "Visit", "zip": "60601",
        "valid_zip": "Valid", "results": "Pass", "load_dt": datetime(2024, month, 1),
        "source_file_path": f"/in/{month}", "source_file_name": "x",
    }
    names = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple((row | {"inspection_id": i}).get(n) for n in names) for i in ids], schema)


def test_new_loads_are_not_compared_with_old_rows(spark, tmp_path, monkeypatch):
    table = IncrementalLongSilver(spark, str(tmp_path))
    table.apply(raw_rows(spark, 1, [1, 2, 2]), "1")
    frame, kinds = type(table.rows()), []
    join = frame.join

    def noted(left, right, on=None, how=None):
        kinds.append((how, len(right.columns)))
        return join(left, right, on, how)

    monkeypatch.setattr(frame, "join", noted)
    table.apply(raw_rows(spark, 2, [1, 3]), "2")
    assert [columns for how, columns in kinds if how == "left_anti"] == [1]  # the load times only
    assert sorted(r.inspection_id for r in table.rows().collect()) == [1, 1, 2, 3]


def test_an_interrupted_load_adds_only_what_is_missing(spark, tmp_path):
    table = IncrementalLongSilver(spark, str(tmp_path / "whole"))
    table.apply(raw_rows(spark, 1, [1, 2]), "1")
    cut = IncrementalLongSilver(spark, str(tmp_path / "cut"))
    table.rows().filter("inspection_id = 1").write.parquet(f"{cut.root}/rows/increment=1-cut")
    for _ in range(2):
        cut.apply(raw_rows(spark, 1, [1, 2]), "1")
    assert sorted(r.inspection_id for r in cut.rows().collect()) == [1, 2]
