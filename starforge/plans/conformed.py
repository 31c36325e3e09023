"""One star schema over both feeds, in which every inspection and restaurant counts once.

The star of each feed keeps its repeats: a redelivered inspection has several fact rows, and a
restaurant written in two ways has two keys. Sums over those tables count such cases twice. Here
``feed`` and ``inspection_key`` identify one fact row, and long restaurant keys that belong
together share one ``restaurant_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import (
    calendar_attributes,
    date_key,
    hash_key_composite,
    inspection_category,
    severity_level,
)
from starforge.plans.integrity import orphan_rows
from starforge.plans.long_star import long_restaurant_key
from starforge.plans.wide_star import SLOTS, slot_texts, wide_restaurant_key
from starforge.sources.tables import TableStore

INSPECTION = ["feed", "inspection_key"]
PLACE = ["restaurant_name", "address", "zip"]
#: Child table, key columns and parent table of every reference in the star.
REFERENCES = [
    ("conformed_fact", ["feed", "restaurant_id"], "conformed_restaurant"),
    ("conformed_fact", ["date_key"], "conformed_date"),
    ("conformed_fact", ["inspection_type"], "conformed_inspection_type"),
    ("conformed_bridge", INSPECTION, "conformed_fact"),
    ("conformed_bridge", ["feed", "violation"], "conformed_violation"),
]


def key_text(name: str) -> Column:
    """A restaurant key as text. Until a table is written, keys are kept as bytes, half as long."""
    return F.lower(F.hex(name)).alias(name)


def long_rows(ls: DataFrame) -> DataFrame:
    """Cleaned long rows in the common shape, each with the violation it cites, if any."""
    key = long_restaurant_key(F.col("license"), F.col("dba_name"), F.col("address"), F.col("zip"))
    return ls.select(
        F.lit("long").alias("feed"),
        F.col("inspection_id").cast("string").alias("inspection_key"),
        F.unhex(key).alias("restaurant_key"),
        F.col("dba_name").alias("restaurant_name"),
        "address",
        "zip",
        "inspection_date",
        "inspection_type",
        F.col("violation_score_chicago").alias("score"),
        "load_dt",
        F.array_compact(F.array("violation_code")).alias("violations"),
    )


def wide_rows(ws: DataFrame) -> DataFrame:
    """Cleaned wide rows in the common shape, each with the texts of its filled slots."""
    restaurant = wide_restaurant_key(F.col("restaurant_name"), F.col("street_address"), F.col("zip"))
    kind = F.coalesce("inspection_type", F.lit("NA"))
    return ws.withColumn("restaurant_key", restaurant).select(
        F.lit("wide").alias("feed"),
        hash_key_composite(["restaurant_key", date_key("inspection_date"), kind], "|").alias("inspection_key"),
        F.unhex("restaurant_key").alias("restaurant_key"),
        "restaurant_name",
        F.col("street_address").alias("address"),
        "zip",
        "inspection_date",
        "inspection_type",
        F.col("inspection_score").alias("score"),
        "load_dt",
        F.array_compact(F.array(*SLOTS)).alias("violations"),
    )


def with_restaurant_id(keyed: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows with the ``restaurant_id`` that ``ids`` gives their key; other keys are ids themselves."""
    found = keyed.join(ids, ["feed", "restaurant_key"], "left")
    return found.withColumn("restaurant_id", F.coalesce("restaurant_id", "restaurant_key"))


def restaurants(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per restaurant, with the name and address that were loaded last. Rows are reduced to
    one per key before they are matched with ``ids``."""
    last = F.max(F.struct("load_dt", *PLACE)).alias("last")
    keys = with_restaurant_id(rows.groupBy("feed", "restaurant_key").agg(last), ids)
    return keys.groupBy("feed", "restaurant_id").agg(F.max("last").alias("last")).select(
        "feed", key_text("restaurant_id"), *[f"last.{c}" for c in PLACE]
    )


def violations(ls: DataFrame, ws: DataFrame) -> DataFrame:
    """One row per violation, with its smallest description."""
    codes = ls.filter("violation_code IS NOT NULL").select(
        F.lit("long").alias("feed"), F.col("violation_code").alias("violation"), "violation_description"
    )
    texts = slot_texts(ws).select(
        F.lit("wide").alias("feed"), F.col("violation_desc").alias("violation"),
        F.col("violation_desc").alias("violation_description"),
    )
    described = codes.unionByName(texts).groupBy("feed", "violation").agg(
        F.min("violation_description").alias("violation_description")
    )
    return described.withColumn("severity_level", severity_level(F.col("violation_description")))


def inspections(rows: DataFrame) -> DataFrame:
    """One row per inspection, with its distinct violations and restaurant keys. Where its rows
    disagree, each other column takes its smallest value among the rows loaded last."""
    values = ["restaurant_key", "date_key", "inspection_type", "score"]
    versions = F.collect_set(F.struct("load_dt", *values)).alias("versions")
    violations = F.array_distinct(F.flatten(F.collect_set("violations"))).alias("violations")
    merged = rows.withColumn("date_key", date_key("inspection_date")).groupBy(*INSPECTION).agg(versions, violations)
    newest = F.array_max("versions")["load_dt"]
    last = merged.withColumn("last", F.filter("versions", lambda v: v["load_dt"] == newest))
    return last.select(
        *INSPECTION,
        F.array_distinct(F.col("last.restaurant_key")).alias("restaurant_keys"),
        *[F.array_min(F.col(f"last.{c}")).alias(c) for c in values[1:]],
        "violations",
    )


def facts(merged: DataFrame, ids: DataFrame) -> DataFrame:
    """Merged inspections with the smallest ``restaurant_id`` of their restaurant keys."""
    values = ["date_key", "inspection_type", "score", "violations"]
    keyed = merged.withColumn("violations", F.size("violations").cast("bigint")).select(
        *INSPECTION, F.explode("restaurant_keys").alias("restaurant_key"), *values
    )
    return with_restaurant_id(keyed, ids).groupBy(*INSPECTION).agg(
        F.min("restaurant_id").alias("restaurant_id"), *[F.first(c).alias(c) for c in values]
    ).withColumn("restaurant_id", key_text("restaurant_id"))


def missing_keys(store: TableStore) -> dict[str, int]:
    """For every reference of the star, how many child rows have no parent."""
    return {
        f"{child} -> {parent}": orphan_rows(store.read(child), store.read(parent), *keys).first()[0]
        for child, keys, parent in REFERENCES
    }


def refresh_conformed_star(ls: DataFrame, entities: DataFrame, ws: DataFrame, store: TableStore) -> DataFrame:
    """Write four dimensions, the bridge and the fact table, and return the last. ``entities`` gives
    the ``entity_id`` of every ``restaurant_key`` of the long feed.

    Rows are merged by inspection once, and the bridge and the fact table are both made from that.
    Raises ``ValueError`` if a key of the fact or bridge table is missing in its dimension.
    """
    rows = long_rows(ls).unionByName(wide_rows(ws))
    ids = entities.select(
        F.lit("long").alias("feed"),
        F.unhex("restaurant_key").alias("restaurant_key"),
        F.unhex("entity_id").alias("restaurant_id"),
    )

    dates = rows.select("inspection_date").distinct()
    calendar = [c.alias(name) for name, c in calendar_attributes("inspection_date").items()]
    store.replace(dates.select(*calendar), "conformed_date", "gold")
    kinds = rows.select("inspection_type").distinct()
    category = inspection_category(F.col("inspection_type"))
    store.replace(kinds.withColumn("inspection_category", category), "conformed_inspection_type", "gold")
    store.replace(restaurants(rows, ids), "conformed_restaurant", "gold")
    store.replace(violations(ls, ws), "conformed_violation", "gold")

    merged = store.replace(inspections(rows), "conformed_rows", "silver")
    links = merged.select(*INSPECTION, F.explode("violations").alias("violation"))
    store.replace(links, "conformed_bridge", "gold")
    fact = store.replace(facts(merged, ids), "conformed_fact", "gold")
    orphans = {reference: n for reference, n in missing_keys(store).items() if n}
    if orphans:
        raise ValueError(f"rows without a parent: {orphans}")
    return fact
