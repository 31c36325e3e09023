"""Incremental maintenance of the cleaned long table from newly loaded raw rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans.long_star import SILVER_LONG_COLUMNS, clean_long_silver
from starforge.sources.tables import read_if_written


class IncrementalLongSilver:
    """The cleaned long table kept up to date one load increment at a time.

    Rows live under ``<root>/rows/increment=<id>-<unique>``, one part per application; the
    load times already applied live under ``<root>/applied_loads``. Applying an increment
    cleans only its raw rows whose load time is not yet recorded, inserts those not already in
    the table (equal on the 28 cleaned values, NULLs equal), then records the load times.
    Re-applying an increment is a no-op, and an application interrupted between writing rows
    and recording loads inserts only the missing rows when repeated.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, sub: str, schema: str) -> DataFrame:
        return read_if_written(self.spark, f"{self.root}/{sub}", schema)

    def applied_loads(self) -> DataFrame:
        return self._read("applied_loads", "load_dt timestamp")

    def rows(self) -> DataFrame:
        schema = self._silver_schema
        return self._read("rows", schema).select(*SILVER_LONG_COLUMNS)

    @property
    def _silver_schema(self) -> str:
        types = {
            "inspection_id": "bigint", "inspection_date": "date", "latitude": "double",
            "longitude": "double", "violation_count": "int", "load_dt": "timestamp",
            "violation_score_chicago": "int",
        }
        return ", ".join(f"{c} {types.get(c, 'string')}" for c in SILVER_LONG_COLUMNS)

    def apply(self, raw_increment: DataFrame, increment_id: str) -> None:
        # Load times are few (one per file), so they go to the rows and not the rows to them.
        fresh = raw_increment.join(F.broadcast(self.applied_loads()), "load_dt", "left_anti")
        new_rows = clean_long_silver(fresh)
        # The load time is part of a row, so only rows of these loads can be in the table already:
        # those of an application that was interrupted before it recorded its loads.
        loads = fresh.select(F.col("load_dt").alias("_load")).distinct()
        existing = self.rows()
        existing = existing.join(F.broadcast(loads), existing["load_dt"].eqNullSafe(F.col("_load")), "left_semi")
        if not existing.isEmpty():
            keys = [c for c in SILVER_LONG_COLUMNS if c != "violation_score_chicago"]
            same = [new_rows[c].eqNullSafe(existing[c]) for c in keys]
            new_rows = new_rows.join(existing, same, "left_anti")
        part = f"{increment_id}-{uuid.uuid4().hex[:12]}"
        new_rows.write.mode("overwrite").parquet(f"{self.root}/rows/increment={part}")
        fresh.select("load_dt").distinct().write.mode("append").parquet(f"{self.root}/applied_loads")


def load_increments(raw: DataFrame, parts: int = 3) -> list[DataFrame]:
    """Split raw rows into ``parts`` increments of ascending load time, at approximate
    quantiles of ``load_dt`` (only the cut points reach the driver)."""
    timed = raw.withColumn("_t", F.unix_micros("load_dt").cast("double"))
    cuts = timed.approxQuantile("_t", [i / parts for i in range(1, parts)], 0.001)
    bounds = [float("-inf")] + sorted(cuts) + [float("inf")]
    return [
        timed.filter((F.col("_t") > lo) & (F.col("_t") <= hi)).drop("_t")
        for lo, hi in zip(bounds[:-1], bounds[1:])
    ]
