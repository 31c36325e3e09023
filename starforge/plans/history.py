"""The restaurant history kept as a stored table to which each load adds what it changes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.text import utc_date
from starforge.plans.visits import restaurant_history_scd2
from starforge.session import stored
from starforge.sources.tables import read_if_written

ATTRIBUTES = ["dba_name", "facility_name", "risk", "address", "zip"]
ENTRY = ["license", "inspection_date", "inspection_id", *ATTRIBUTES]
_TEXTS = ", ".join(f"{a} string" for a in ATTRIBUTES)
ENTRY_SCHEMA = f"license string, inspection_date date, inspection_id bigint, {_TEXTS}"
CHANGE_SCHEMA = (
    f"load_year int, license string, version int, change string, {_TEXTS}, "
    "valid_from date, valid_to date, is_current boolean"
)


class RestaurantHistory:
    """Versions of each licence's attributes, maintained load by load.

    ``<root>/entries`` holds the distinct inspections seen, ``<root>/changes`` the versions that
    each load inserted or changed; nothing is ever rewritten. A load is compared only with the
    licences it mentions. Changes are written before entries, so a load that was interrupted or
    is repeated adds only what is still missing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _entries(self) -> DataFrame:
        return read_if_written(self.spark, f"{self.root}/entries", ENTRY_SCHEMA).select(*ENTRY)

    def changes(self) -> DataFrame:
        """Every inserted or changed version, by ``load_year``."""
        columns = [c.split()[0] for c in CHANGE_SCHEMA.split(", ")]
        return read_if_written(self.spark, f"{self.root}/changes", CHANGE_SCHEMA).select(*columns)

    def current(self) -> DataFrame:
        """The history as it stands: each version as the last load that touched it left it."""
        log = self.changes()
        row = F.struct(*[c for c in log.columns if c not in ("license", "version", "change")])
        latest = log.groupBy("license", "version").agg(F.max_by(row, "load_year").alias("row"))
        return latest.select("license", "version", "row.*").drop("load_year")

    def apply(self, ls: DataFrame, load_year: int) -> None:
        """Merge newly loaded cleaned rows. Loads come in ascending ``load_year``."""
        rows = ls.filter(F.col("license").isNotNull()).select(*ENTRY).distinct().alias("n")
        same = [F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in ENTRY]
        fresh = stored(rows.join(self._entries().alias("o"), same, "left_anti"), "history-entries")
        if fresh.isEmpty():
            return
        touched = fresh.select("license").distinct()
        known = self._entries().join(touched, "license", "left_semi").select(*ENTRY)
        versions = restaurant_history_scd2(known.unionByName(fresh)).alias("v")
        before = self.current().join(touched, "license", "left_semi").alias("b")
        joined = versions.join(before, ["license", "version"], "left")
        values = [*ATTRIBUTES, "valid_from", "valid_to", "is_current"]
        equal = F.lit(True)
        for c in values:
            equal &= F.col(f"v.{c}").eqNullSafe(F.col(f"b.{c}"))
        is_new = F.col("b.valid_from").isNull()
        changed = joined.filter(is_new | ~equal).select(
            F.lit(load_year).alias("load_year"),
            "license",
            "version",
            F.when(is_new, "insert").otherwise("update").alias("change"),
            *[F.col(f"v.{c}").alias(c) for c in values],
        )
        part = f"load={load_year}-{uuid.uuid4().hex[:12]}"
        changed.write.parquet(f"{self.root}/changes/{part}")
        fresh.write.parquet(f"{self.root}/entries/{part}")


def merge_by_year(ls: DataFrame, root: str) -> RestaurantHistory:
    """Apply cleaned rows one UTC calendar year of loading after the other."""
    history = RestaurantHistory(ls.sparkSession, root)
    year = F.year(utc_date(F.col("load_dt")))
    years = [r[0] for r in ls.select(year).distinct().collect()]
    for each in sorted(years):
        history.apply(ls.filter(year == each), each)
    return history
