"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables, as bags."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["insp_long", "insp_wide", "landing_files"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def bag(records) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in records)


def assert_same_bag_large(spark_df, folder: str, sql: str, scratch: str) -> None:
    """Bag equality checked inside DuckDB: the Spark result is written to Parquet and compared
    with ``EXCEPT ALL`` both ways, so large results never pass through Python."""
    out = f"{scratch}/result"
    spark_df.write.mode("overwrite").parquet(out)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    con.execute(f"CREATE VIEW got AS SELECT * FROM read_parquet('{out}/*.parquet')")
    con.execute(f"CREATE VIEW want AS {sql}")
    cols = [d[0] for d in con.execute("SELECT * FROM want LIMIT 0").description]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    n_got = con.execute("SELECT count(*) FROM got").fetchall()[0][0]
    n_want = con.execute("SELECT count(*) FROM want").fetchall()[0][0]
    diff = con.execute(
        "SELECT (SELECT count(*) FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want)),"
        " (SELECT count(*) FROM (SELECT * FROM want EXCEPT ALL SELECT * FROM got))"
    ).fetchall()[0]
    assert diff == (0, 0) and n_got == n_want, (n_got, n_want, diff)


def assert_same_bag(spark_df, expected: tuple[list[str], list[tuple]]) -> None:
    cols, want = expected
    assert spark_df.columns == cols, (spark_df.columns, cols)
    a, b = bag(spark_df.collect()), bag(want)
    if a != b:
        only_a = list((a - b).items())[:3]
        only_b = list((b - a).items())[:3]
        raise AssertionError(
            f"rows differ: spark {sum(a.values())} vs reference {sum(b.values())}\n"
            f"only in spark: {only_a}\nonly in reference: {only_b}"
        )
