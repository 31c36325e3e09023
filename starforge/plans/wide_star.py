"""The wide feed (one row per inspection, 25 violation slots): cleaned table and star schema.

Dependency order: raw wide rows -> ``clean_wide_silver`` -> four dimensions -> fact -> bridge.
Each table is a pure DataFrame function; :func:`refresh_wide_star` writes them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import (
    any_slot_matches,
    calendar_attributes,
    count_filled_slots,
    hash_key_composite,
    hash_key_filled,
    hash_key_single,
)
from starforge.operators.cleaning import cross_field_ok, unpivot_slots
from starforge.operators.dimensional import lookup_join, repeat_rows, sequential_key
from starforge.operators.quality import Rule, expect_all_or_drop, expectation_counts, quarantine
from starforge.plans.long_star import long_dim_date
from starforge.sources.tables import TableStore

SLOTS: list[str] = [f"violation_desc_{i}" for i in range(1, 26)]

# Raw wide column -> cleaned column (in order), with the cleaned column's type.
_RENAMES: list[tuple[str, str, str]] = (
    [
        ("restaurant_name", "restaurant_name", "string"),
        ("street_number", "street_number", "int"),
        ("street_name", "street_name", "string"),
        ("street_direction", "street_direction", "string"),
        ("street_type", "street_type", "string"),
        ("street_unit", "street_unit", "string"),
        ("street_address", "street_address", "string"),
        ("zip_code", "zip", "string"),
        ("inspection_date", "inspection_date", "date"),
        ("inspection_type", "inspection_type", "string"),
        ("inspection_score", "inspection_score", "int"),
        ("inspection_year", "inspection_year", "int"),
        ("inspection_month", "inspection_month", "int"),
    ]
    + [(f"violation_description_{i}", f"violation_desc_{i}", "string") for i in range(1, 26)]
    + [
        ("lat_long_location", "lat_long_location", "string"),
        ("has_critical", "has_critical_flag_original", "boolean"),
        ("latitude", "latitude", "double"),
        ("longitude", "longitude", "double"),
        ("filename", "filename", "string"),
        ("load_dt", "load_dt", "timestamp"),
        ("source_file_path", "source_file_path", "string"),
        ("source_file_name", "source_file_name", "string"),
    ]
)

SILVER_WIDE_COLUMNS: list[str] = [d for _, d, _ in _RENAMES] + ["violation_count", "has_critical_any"]

# Zip: exactly five ASCII digits, optionally followed by one final line break.
ZIP_PATTERN = r"^[0-9]{5}\n?\z"
CRITICAL_PATTERN = "(?i)urgent|critical"

def wide_rules() -> list[Rule]:
    """Named rules of the cleaned wide table; a row failing any of them is dropped."""
    return [
        ("dallas_restaurant_not_null", F.col("restaurant_name").isNotNull()),
        ("dallas_inspection_date_not_null", F.col("inspection_date").isNotNull()),
        ("dallas_inspection_type_not_null", F.col("inspection_type").isNotNull()),
        ("dallas_zip_not_null", F.col("zip").isNotNull()),
        ("dallas_zip_valid", F.col("zip").rlike(ZIP_PATTERN)),
        ("dallas_score_le_100", F.col("inspection_score") <= F.lit(100)),
    ]


def score_check() -> Rule:
    """The plausibility filter applied before the rules: a high score with many violations."""
    return (
        "score_ge_90_max_3_violations",
        cross_field_ok("inspection_score", "violation_count", 90, 3),
    )


def wide_silver_projection(raw: DataFrame) -> DataFrame:
    return raw.select(*[F.col(s).cast(t).alias(d) for s, d, t in _RENAMES])


def with_slot_flags(df: DataFrame) -> DataFrame:
    slots = [F.col(s) for s in SLOTS]
    return df.withColumns(
        {
            "violation_count": count_filled_slots(slots),
            "has_critical_any": any_slot_matches(slots, CRITICAL_PATTERN),
        }
    )


def wide_silver_derived(raw: DataFrame) -> DataFrame:
    """Renamed, deduplicated over all 46 values (NULLs equal) and derived.

    A plain distinct: the join in ``distinct_rows`` makes Spark derive filters from the checks on
    25 renamed slots, which takes more memory than planning has.
    """
    return with_slot_flags(wide_silver_projection(raw).distinct())


def clean_wide_silver(raw: DataFrame) -> DataFrame:
    """The cleaned wide table: derived rows past the score filter and every rule."""
    return expect_all_or_drop(wide_silver_derived(raw), [score_check()] + wide_rules())


def wide_silver_set(raw: DataFrame) -> DataFrame:
    """The rows of the cleaned wide table as a set (exact repeats may remain); for consumers
    that only look at distinct values."""
    return expect_all_or_drop(
        with_slot_flags(wide_silver_projection(raw)), [score_check()] + wide_rules()
    )


def quarantine_wide_rejects(raw: DataFrame) -> DataFrame:
    """Deduplicated, derived rows the cleaned table drops, with every failed check named."""
    return quarantine(wide_silver_derived(raw), [score_check()] + wide_rules())


def expectation_report_wide(raw: DataFrame) -> DataFrame:
    """Pass and fail counts of the six rules over rows past the score filter."""
    past_filter = expect_all_or_drop(wide_silver_derived(raw), [score_check()])
    return expectation_counts(past_filter, wide_rules())


def wide_dim_date(ws: DataFrame) -> DataFrame:
    return long_dim_date(ws)


def wide_dim_inspection_type(ws: DataFrame) -> DataFrame:
    types = ws.select("inspection_type").distinct()
    numbered = sequential_key(types, "inspection_type", "inspection_type_sk")
    return numbered.select(
        "inspection_type_sk", F.col("inspection_type").alias("inspection_type_name")
    )


_RESTAURANT_ATTRS = [
    "restaurant_name", "street_number", "street_name", "street_direction", "street_type",
    "street_unit", "street_address", "zip", "latitude", "longitude",
]


def wide_restaurant_key(name_col, address_col, zip_col):
    """Restaurant key of the wide feed: name, street address and zip, NULLs as ``NA``."""
    return hash_key_filled([name_col, address_col, zip_col], "||", "NA")


def wide_dim_restaurant(ws: DataFrame) -> DataFrame:
    attrs = ws.select(*_RESTAURANT_ATTRS).distinct()
    key = wide_restaurant_key(F.col("restaurant_name"), F.col("street_address"), F.col("zip"))
    return attrs.select(key.alias("restaurant_key"), *_RESTAURANT_ATTRS)


def slot_texts(ws: DataFrame, keep: list[str] | None = None, position: str | None = None) -> DataFrame:
    """One row per filled slot (repeats kept), NULL slots dropped before the explode."""
    return unpivot_slots(ws, keep or [], SLOTS, "violation_desc", position, drop_nulls=True)


def wide_dim_violation(ws: DataFrame) -> DataFrame:
    texts = slot_texts(ws).distinct()
    return texts.select(
        hash_key_single(F.col("violation_desc")).alias("violation_key"), "violation_desc"
    )


def wide_fact_inspection(
    ws: DataFrame,
    dim_restaurant: DataFrame,
    dim_date: DataFrame,
    dim_type: DataFrame,
) -> DataFrame:
    """Every cleaned row with its restaurant, date and type keys; repeats and fan-out kept."""
    base = ws.select(
        "restaurant_name", "street_address", "zip", "inspection_date", "inspection_type",
        "inspection_year", "inspection_month", "inspection_score", "violation_count",
        "has_critical_any", "filename", "load_dt",
    )
    r = dim_restaurant.select("restaurant_name", "street_address", "zip", "restaurant_key")
    j = lookup_join(
        base, r,
        [("restaurant_name", "restaurant_name"), ("street_address", "street_address"), ("zip", "zip")],
    ).select("_r.*", "_d.restaurant_key")
    d = dim_date.select("full_date", "date_key")
    j = lookup_join(j, d, [("inspection_date", "full_date")]).select(
        "_r.*", "_d.date_key"
    )
    t = dim_type.select("inspection_type_name", "inspection_type_sk")
    j = lookup_join(j, t, [("inspection_type", "inspection_type_name")]).select(
        "_r.*", "_d.inspection_type_sk"
    )
    fact_key = hash_key_composite(
        [
            F.col("restaurant_key"),
            F.col("date_key"),
            F.coalesce(F.col("inspection_type"), F.lit("NA")),
        ],
        "|",
    )
    return j.select(
        fact_key.alias("inspection_fact_key"),
        "restaurant_key",
        "date_key",
        "inspection_year",
        "inspection_month",
        "inspection_type_sk",
        "inspection_score",
        "violation_count",
        "has_critical_any",
        F.col("filename").alias("source_file_name"),
        F.col("load_dt").alias("load_timestamp"),
    )


def wide_bridge_inspection_violation(ws: DataFrame, fact: DataFrame) -> DataFrame:
    """Each cleaned row's filled slots paired with every fact row of the same restaurant, year
    and month (month, not day); one row per (row, fact row, slot), repeats kept.

    NULL slots are removed before the join, and both sides are collapsed to counted distinct
    tuples so the shuffle on (restaurant, year, month) carries each tuple once; the product of
    the counts is expanded after the join. The violation key is the hash of the slot text,
    which is exactly the key the violation dimension holds for that text (the dimension is
    built from the same cleaned rows, one row per distinct text).
    """
    keyed = ws.select(
        wide_restaurant_key(F.col("restaurant_name"), F.col("street_address"), F.col("zip")).alias(
            "restaurant_key"
        ),
        F.year("inspection_date").alias("_y"),
        F.month("inspection_date").alias("_m"),
        *SLOTS,
    )
    s = (
        slot_texts(keyed, ["restaurant_key", "_y", "_m"])
        .groupBy("restaurant_key", "_y", "_m", "violation_desc")
        .agg(F.count(F.lit(1)).alias("_ns"))
    )
    f = fact.groupBy(
        "restaurant_key",
        F.col("inspection_year").alias("_y"),
        F.col("inspection_month").alias("_m"),
        "inspection_fact_key",
    ).agg(F.count(F.lit(1)).alias("_nf"))
    j = s.join(f, ["restaurant_key", "_y", "_m"])
    vkey = hash_key_single(F.col("violation_desc"))
    keyed = j.select(
        "inspection_fact_key",
        vkey.alias("violation_key"),
        "violation_desc",
        (F.col("_ns") * F.col("_nf")).alias("_n"),
    ).select(
        hash_key_composite([F.col("inspection_fact_key"), F.col("violation_key")], "||").alias(
            "inspection_violation_key"
        ),
        "*",
    )
    return repeat_rows(keyed, "_n")


WIDE_STAR_TABLES = [
    "clean_wide_silver",
    "wide_dim_date",
    "wide_dim_inspection_type",
    "wide_dim_restaurant",
    "wide_dim_violation",
    "wide_fact_inspection",
    "wide_bridge_inspection_violation",
]


def refresh_wide_star(raw: DataFrame, store: TableStore, upto: str | None = None) -> list[tuple[str, int]]:
    """Rebuild the cleaned wide table and its star schema in dependency order; returns
    ``(table, rows)`` pairs. ``upto`` stops after the named table."""
    counts: list[tuple[str, int]] = []

    def write(df: DataFrame, name: str, tier: str) -> DataFrame:
        out = store.replace(df, name, tier)
        counts.append((name, out.count()))
        return out

    ws = write(clean_wide_silver(raw), "clean_wide_silver", "silver")
    if upto == "clean_wide_silver":
        return counts
    d_date = write(wide_dim_date(ws), "wide_dim_date", "gold")
    d_type = write(wide_dim_inspection_type(ws), "wide_dim_inspection_type", "gold")
    d_rest = write(wide_dim_restaurant(ws), "wide_dim_restaurant", "gold")
    write(wide_dim_violation(ws), "wide_dim_violation", "gold")
    if upto in WIDE_STAR_TABLES[1:5]:
        return counts
    fact = write(
        wide_fact_inspection(ws, d_rest, d_date, d_type),
        "wide_fact_inspection",
        "gold",
    )
    if upto == "wide_fact_inspection":
        return counts
    write(wide_bridge_inspection_violation(ws, fact), "wide_bridge_inspection_violation", "gold")
    return counts
