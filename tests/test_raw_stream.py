"""Streaming jobs over a few small files, stopped and restarted half way. All rows are made up."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest

from starforge.sources.raw import LONG_COLUMNS, LONG_TYPES
from starforge.streaming import raw_stream

SCHEMA = ", ".join(f"{c} {t}" for c, t in zip(LONG_COLUMNS, LONG_TYPES)) + ", load_dt timestamp, source_file_path string, source_file_name string"


@pytest.fixture
def stream(spark, tmp_path):
    """Deliver files one by one and run a job after each two; gives its output folder."""

    def run(job, files):
        source, out, checkpoint = (str(tmp_path / name) for name in ("source", "out", "checkpoint"))
        for i, rows in enumerate(files):
            lineage = {"load_dt": datetime(2024, 1, 1 + i), "source_file_path": f"/in/{9 - i}", "source_file_name": "x"}
            data = [tuple((row | lineage).get(c.split()[0]) for c in SCHEMA.split(", ")) for row in rows]
            spark.createDataFrame(data, SCHEMA).coalesce(1).write.parquet(f"{source}/{i}")
            for file in Path(source, str(i)).glob("*.parquet"):
                os.utime(file, (1_600_000_000 + i,) * 2)
            if i % 2 or i == len(files) - 1:
                schema = spark.createDataFrame([], SCHEMA).schema
                job(raw_stream.raw_file_stream(spark, source, schema), out, checkpoint)
        return out

    run.offsets = tmp_path / "checkpoint" / "offsets"
    return run


def keeps_state_on_disk(offsets):
    return all("RocksDBStateStoreProvider" in f.read_text() for f in offsets.glob("[0-9]*"))


def test_daily_counts_keep_their_state_on_disk(spark, stream):
    day = date(2024, 1, 1)
    visit = {"inspection_date": day, "results": "Pass", "inspection_id": 1}
    other = visit | {"inspection_id": 2, "results": " pass"}
    unknown = {"inspection_id": 3}
    out = stream(raw_stream.run_daily_result_counts, [[visit, visit], [other, unknown], [visit, unknown]])
    got = {tuple(r) for r in raw_stream.read_daily_result_counts(spark, out).collect()}
    assert got == {(day, "PASS", 2, 4), (None, None, 1, 2)}
    assert keeps_state_on_disk(stream.offsets)


def test_first_copies_are_told_apart_by_where_nulls_are(spark, stream):
    one = {"inspection_id": 1, "dba_name": "a"}
    two = {"inspection_id": 1, "new_dba_name": "a"}
    empty = {"inspection_id": 1, "dba_name": "a", "zip": ""}
    out = stream(raw_stream.run_first_copies, [[one, one], [two, one], [empty, two, one]])
    got = sorted((r.load_dt.day, r.dba_name, r.new_dba_name, r.zip) for r in spark.read.parquet(out).collect())
    assert got == [(1, "a", None, None), (2, None, "a", None), (3, "a", None, "")]
    assert keeps_state_on_disk(stream.offsets)


def test_an_inspection_is_alerted_once(spark, stream):
    fail = {"inspection_id": 1, "results": "fail ", "license": "7", "dba_name": "b"}
    renamed = fail | {"license": None, "new_dba_name": "c", "inspection_date": date(2024, 1, 1)}
    late = {"inspection_id": 2, "results": "Pass"}
    files = [[fail, renamed, late], [fail | {"license": "9"}], [fail, late | {"results": "FAIL"}]]
    out = stream(raw_stream.run_fail_alerts, files)
    got = sorted(tuple(r)[:5] for r in spark.read.parquet(out).collect())
    assert got == [(1, datetime(2024, 1, 1), "7", "c", date(2024, 1, 1)), (2, datetime(2024, 1, 3), None, None, None)]
    assert keeps_state_on_disk(stream.offsets)


def test_the_watermark_outlives_a_restart_and_files_without_dates(spark, stream):
    def dated(*days):
        return [{"inspection_id": 1, "inspection_date": d} for d in days]

    old, new = date(2023, 1, 5), date(2024, 1, 5)
    files = [dated(old, new), dated(None), dated(old), dated(new, old), dated(old)]
    out = stream(raw_stream.run_monthly_counts_with_lateness, files)
    got = {tuple(r) for r in raw_stream.read_monthly_counts(spark, out).collect()}
    assert got == {(2023, 1, 1, 3), (2024, 1, 2, 0)}
    assert len(list(Path(out).glob("batch=*"))) == len(files)  # one table per file
