"""The long feed (one row per inspection and violation): cleaned table and star schema.

Dependency order: raw long rows -> ``clean_long_silver`` -> four dimensions -> fact -> bridge.
Each table is a pure DataFrame function; :func:`refresh_long_star` writes them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import (
    calendar_attributes,
    hash_key_composite,
    hash_key_filled,
    hash_key_single,
    inspection_category,
    result_to_score,
    severity_level,
)
from starforge.operators.cleaning import distinct_rows, prefer_cleaned
from starforge.operators.dimensional import lookup_join, repeat_rows, sequential_key
from starforge.operators.quality import (
    Rule,
    expect_all_or_drop,
    expectation_counts,
    quarantine,
)
from starforge.sources.tables import TableStore

def long_rules() -> list[Rule]:
    """Named rules of the cleaned long table; a row failing any of them is dropped."""
    return [
        ("dba_name_not_null", F.col("dba_name").isNotNull()),
        ("inspection_date_not_null", F.col("inspection_date").isNotNull()),
        ("inspection_type_not_null", F.col("inspection_type").isNotNull()),
        ("zip_not_null", F.col("zip").isNotNull()),
        ("zip_valid_flag", F.col("valid_zip") == F.lit("Valid")),
        ("results_not_null", F.col("results").isNotNull()),
    ]

# (output column, raw column or (cleaned, raw) pair, type) for the 28 deduplicated values.
_STEP1: list[tuple[str, object, str]] = [
    ("inspection_id", "inspection_id", "bigint"),
    ("dba_name", ("new_dba_name", "dba_name"), "string"),
    ("aka_name", ("new_aka_name", "aka_name"), "string"),
    ("address", ("new_address", "address"), "string"),
    ("city", ("new_city", "city"), "string"),
    ("license", "license", "string"),
    ("facility_name", "facility_name", "string"),
    ("risk", "risk", "string"),
    ("state", "state", "string"),
    ("zip", "zip", "string"),
    ("zip_str", "zip", "string"),
    ("inspection_date", "inspection_date", "date"),
    ("inspection_type", "inspection_type", "string"),
    ("results", "results", "string"),
    ("violations", "violations", "string"),
    ("latitude", "latitude", "double"),
    ("longitude", "longitude", "double"),
    ("location", "location", "string"),
    ("filename", "filename", "string"),
    ("violation_count", "violation_count", "int"),
    ("valid_coordinates", "valid_coordinates", "string"),
    ("valid_zip", "valid_zip", "string"),
    ("violation_code", "violation_code", "string"),
    ("violation_code2", "violation_code2", "string"),
    ("violation_description", "violation_description", "string"),
    ("load_dt", "load_dt", "timestamp"),
    ("source_file_path", "source_file_path", "string"),
    ("source_file_name", "source_file_name", "string"),
]

SILVER_LONG_COLUMNS: list[str] = [c for c, _, _ in _STEP1] + ["violation_score_chicago"]


def long_silver_projection(raw: DataFrame) -> DataFrame:
    """Step 1 without deduplication: cleaned values preferred, zip also kept as text."""
    cols = []
    for name, expr, typ in _STEP1:
        c = F.col(expr) if isinstance(expr, str) else prefer_cleaned(*expr)
        cols.append(c.cast(typ).alias(name))
    return raw.select(*cols)


def with_score(df: DataFrame) -> DataFrame:
    return df.withColumn("violation_score_chicago", result_to_score(F.col("results")))


def long_silver_scored(raw: DataFrame) -> DataFrame:
    """Steps 1 and 2: deduplicated over the 28 values (lineage included) and scored."""
    return with_score(distinct_rows(long_silver_projection(raw)))


def clean_long_silver(raw: DataFrame) -> DataFrame:
    """The cleaned long table: deduplicated, scored, and only rows passing every rule."""
    return expect_all_or_drop(long_silver_scored(raw), long_rules())


def long_silver_set(raw: DataFrame) -> DataFrame:
    """The rows of the cleaned long table as a set (exact repeats may remain).

    Consumers that only look at distinct values (dimensions, distinct counts, visits) get the
    same answer from this as from :func:`clean_long_silver`, without the full-row shuffle that
    removing exact repeats costs; Catalyst then prunes the scan to the columns they use.
    """
    return with_score(expect_all_or_drop(long_silver_projection(raw), long_rules()))


def quarantine_long_rejects(raw: DataFrame) -> DataFrame:
    """Deduplicated, scored rows that fail at least one rule, with the failed rule names."""
    return quarantine(long_silver_scored(raw), long_rules())


def expectation_report_long(raw: DataFrame) -> DataFrame:
    """Pass and fail counts of each rule over the deduplicated, scored rows."""
    return expectation_counts(long_silver_scored(raw), long_rules())


def long_dim_date(ls: DataFrame) -> DataFrame:
    dates = ls.select(F.col("inspection_date").cast("date").alias("d")).distinct()
    return dates.select(*[c.alias(n) for n, c in calendar_attributes(F.col("d")).items()])


def long_dim_inspection_type(ls: DataFrame) -> DataFrame:
    types = ls.select("inspection_type").distinct()
    numbered = sequential_key(types, "inspection_type", "inspection_type_sk")
    return numbered.select(
        "inspection_type_sk",
        F.col("inspection_type").alias("inspection_type_name"),
        inspection_category(F.col("inspection_type")).alias("inspection_category"),
    )


_RESTAURANT_ATTRS = [
    ("license", "license_number"),
    ("dba_name", "dba_name"),
    ("aka_name", "aka_name"),
    ("facility_name", "facility_name"),
    ("risk", "risk_category"),
    ("address", "address"),
    ("city", "city"),
    ("state", "state"),
    ("zip", "zip_code"),
    ("latitude", "latitude"),
    ("longitude", "longitude"),
]


def long_restaurant_key(license_col, name_col, address_col, zip_col):
    """Restaurant key of the long feed: licence, name, address and zip, NULLs as ``NA``."""
    return hash_key_filled([license_col, name_col, address_col, zip_col], "||", "NA")


def long_dim_restaurant(ls: DataFrame) -> DataFrame:
    """One row per distinct attribute tuple; the key is hashed after deduplication."""
    attrs = ls.select(*[F.col(s).alias(d) for s, d in _RESTAURANT_ATTRS]).distinct()
    key = long_restaurant_key(
        F.col("license_number"), F.col("dba_name"), F.col("address"), F.col("zip_code")
    )
    return attrs.select(key.alias("restaurant_key"), *[d for _, d in _RESTAURANT_ATTRS])


def long_dim_violation(ls: DataFrame) -> DataFrame:
    pairs = (
        ls.filter(F.col("violation_code").isNotNull())
        .select("violation_code", "violation_description")
        .distinct()
    )
    return pairs.select(
        hash_key_single(F.col("violation_code")).alias("violation_key"),
        "violation_code",
        "violation_description",
        severity_level(F.col("violation_description")).alias("severity_level"),
    )


def long_fact_inspection(
    ls: DataFrame,
    dim_restaurant: DataFrame,
    dim_date: DataFrame,
    dim_type: DataFrame,
) -> DataFrame:
    """Every cleaned row with its restaurant, date and type keys; repeats and fan-out kept.

    Spark chooses how to join from the sizes of the dimensions, also at run time.
    """
    base = ls.select(
        "inspection_id", "license", "address", "zip", "inspection_date",
        "inspection_type", "results", "risk", "load_dt",
    )
    r = dim_restaurant.select("license_number", "address", "zip_code", "restaurant_key")
    j = lookup_join(
        base, r, [("license", "license_number"), ("address", "address"), ("zip", "zip_code")],
    ).select("_r.*", "_d.restaurant_key")
    d = dim_date.select("full_date", "date_key")
    j = lookup_join(j, d, [("inspection_date", "full_date")]).select(
        "_r.*", "_d.date_key"
    )
    t = dim_type.select("inspection_type_name", "inspection_type_sk")
    j = lookup_join(j, t, [("inspection_type", "inspection_type_name")]).select(
        "_r.*", "_d.inspection_type_sk"
    )
    return j.select(
        hash_key_composite([F.col("inspection_id"), F.col("date_key")], "|").alias(
            "inspection_fact_key"
        ),
        "restaurant_key",
        "date_key",
        "inspection_id",
        "inspection_date",
        "inspection_type_sk",
        F.col("results").alias("inspection_result"),
        F.col("risk").alias("risk_category"),
        F.col("zip").alias("zip_code"),
        "address",
        F.col("load_dt").alias("load_timestamp"),
    )


def long_bridge_inspection_violation(
    ls: DataFrame,
    fact: DataFrame,
    dim_violation: DataFrame,
) -> DataFrame:
    """Each cleaned row paired with every fact row of its inspection and every dimension row
    of its code: n rows times m fact rows per inspection, all repeats kept.

    All three sides are collapsed to counted distinct tuples before the shuffle on
    ``inspection_id``, then the product of the counts is expanded after the join, so the
    shuffle carries distinct tuples only while the output keeps every repeat.
    """
    s = (
        ls.filter(F.col("violation_code").isNotNull())
        .groupBy("inspection_id", "violation_code", "violation_description")
        .agg(F.count(F.lit(1)).alias("_ns"))
    )
    v = dim_violation.groupBy("violation_code", "violation_key").agg(F.count(F.lit(1)).alias("_nv"))
    sv = lookup_join(s, v, [("violation_code", "violation_code")]).select(
        "_r.*", "_d.violation_key", "_d._nv"
    )
    f = fact.groupBy("inspection_id", "inspection_fact_key").agg(F.count(F.lit(1)).alias("_nf"))
    j = sv.join(f, "inspection_id")
    keyed = j.select(
        hash_key_composite([F.col("inspection_fact_key"), F.col("violation_key")], "||").alias(
            "inspection_violation_key"
        ),
        "inspection_fact_key",
        "violation_key",
        "violation_code",
        "violation_description",
        (F.col("_ns") * F.col("_nf") * F.col("_nv")).alias("_n"),
    )
    return repeat_rows(keyed, "_n")


LONG_STAR_TABLES = [
    "clean_long_silver",
    "long_dim_date",
    "long_dim_inspection_type",
    "long_dim_restaurant",
    "long_dim_violation",
    "long_fact_inspection",
    "long_bridge_inspection_violation",
]


def refresh_long_star(raw: DataFrame, store: TableStore, upto: str | None = None) -> list[tuple[str, int]]:
    """Rebuild the cleaned long table and its star schema in dependency order.

    Every table is written (replacing its rows) and read back before the next stage uses it:
    dimensions before the fact, the fact before the bridge. Returns ``(table, rows)`` pairs.
    ``upto`` stops after the named table.
    """
    counts: list[tuple[str, int]] = []

    def write(df: DataFrame, name: str, tier: str) -> DataFrame:
        out = store.replace(df, name, tier)
        counts.append((name, out.count()))
        return out

    ls = write(clean_long_silver(raw), "clean_long_silver", "silver")
    if upto == "clean_long_silver":
        return counts
    d_date = write(long_dim_date(ls), "long_dim_date", "gold")
    d_type = write(long_dim_inspection_type(ls), "long_dim_inspection_type", "gold")
    d_rest = write(long_dim_restaurant(ls), "long_dim_restaurant", "gold")
    d_viol = write(long_dim_violation(ls), "long_dim_violation", "gold")
    if upto in LONG_STAR_TABLES[1:5]:
        return counts
    fact = write(
        long_fact_inspection(ls, d_rest, d_date, d_type),
        "long_fact_inspection",
        "gold",
    )
    if upto == "long_fact_inspection":
        return counts
    write(
        long_bridge_inspection_violation(ls, fact, d_viol),
        "long_bridge_inspection_violation",
        "gold",
    )
    return counts
