"""Aggregate reports over the cleaned long and wide feeds and the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import (
    calendar_attributes,
    inspection_category,
    normalize_name,
    severity_level,
    utc_date,
)
from starforge.operators.cleaning import distinct_rows
from starforge.plans.long_star import long_restaurant_key
from starforge.plans.wide_star import slot_texts

_RATE = "double"


def _fail_flag(ls: DataFrame) -> F.Column:
    return F.col("violation_score_chicago") == 70


def zip_monthly_fail_rate(ls: DataFrame) -> DataFrame:
    per_id = ls.groupBy(
        "zip",
        F.year("inspection_date").alias("year"),
        F.month("inspection_date").alias("month"),
        "inspection_id",
    ).agg(F.coalesce(F.max(_fail_flag(ls)), F.lit(False)).alias("_failed"))
    out = per_id.groupBy("zip", "year", "month").agg(
        F.count(F.lit(1)).alias("inspections"), F.count_if("_failed").alias("failed")
    )
    return out.select(
        "zip",
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.col("inspections").cast("bigint"),
        F.col("failed").cast("bigint"),
        (F.col("failed") / F.col("inspections")).cast(_RATE).alias("fail_rate"),
    )


def rolling_fail_rate_by_zip(ls: DataFrame, months: int = 12) -> DataFrame:
    """Trailing ``months``-month fail rate per zip, for months in which the zip has an
    inspection. Each (zip, inspection, month) is fanned out to the months whose window covers
    it, so distinct inspections are counted exactly across month boundaries."""
    month_index = F.year("inspection_date") * 12 + F.month("inspection_date") - 1
    per_id = ls.groupBy("zip", month_index.alias("_m"), "inspection_id").agg(
        F.coalesce(F.max(_fail_flag(ls)), F.lit(False)).alias("_failed")
    )
    fanned = per_id.select(
        "zip",
        "inspection_id",
        "_failed",
        F.explode(F.sequence(F.col("_m"), F.col("_m") + (months - 1))).alias("_t"),
    )
    windowed = (
        fanned.groupBy("zip", "_t", "inspection_id")
        .agg(F.max("_failed").alias("_failed"))
        .groupBy("zip", "_t")
        .agg(F.count(F.lit(1)).alias("inspections_12m"), F.count_if("_failed").alias("failed_12m"))
    )
    active = per_id.select("zip", F.col("_m").alias("_t")).distinct()
    out = windowed.join(active, ["zip", "_t"], "left_semi")
    return out.select(
        "zip",
        F.floor(F.col("_t") / 12).cast("int").alias("year"),
        (F.col("_t") % 12 + 1).cast("int").alias("month"),
        F.col("inspections_12m").cast("bigint"),
        F.col("failed_12m").cast("bigint"),
        (F.col("failed_12m") / F.col("inspections_12m")).cast(_RATE).alias("fail_rate_12m"),
    )


def top_violation_codes_by_year(ls: DataFrame, top: int = 10) -> DataFrame:
    counts = (
        ls.filter(F.col("violation_code").isNotNull())
        .select(F.year("inspection_date").alias("year"), "violation_code", "inspection_id")
        .distinct()
        .groupBy("year", "violation_code")
        .agg(F.count(F.lit(1)).alias("inspections"))
    )
    w = Window.partitionBy("year").orderBy(F.desc("inspections"), F.asc("violation_code"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select(
        F.col("year").cast("int"), F.col("rank").cast("int"), "violation_code",
        F.col("inspections").cast("bigint"),
    )


def top_cited_restaurants_by_zip(ls: DataFrame, top: int = 5) -> DataFrame:
    counts = (
        ls.filter(F.col("license").isNotNull() & F.col("violation_code").isNotNull())
        .select("zip", F.year("inspection_date").alias("year"), "license", "inspection_id",
                "violation_code")
        .distinct()
        .groupBy("zip", "year", "license")
        .agg(F.count(F.lit(1)).alias("citations"))
    )
    w = Window.partitionBy("zip", "year").orderBy(F.desc("citations"), F.asc("license"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select(
        "zip", F.col("year").cast("int"), F.col("rank").cast("int"), "license",
        F.col("citations").cast("bigint"),
    )


def severity_mix_by_category(ls: DataFrame) -> DataFrame:
    cells = (
        ls.filter(F.col("violation_code").isNotNull())
        .select(
            inspection_category(F.col("inspection_type")).alias("inspection_category"),
            severity_level(F.col("violation_description")).alias("severity_level"),
            "inspection_id",
            "violation_code",
            "violation_description",
        )
        .distinct()
    )
    return cells.groupBy("inspection_category", "severity_level").agg(
        F.count(F.lit(1)).cast("bigint").alias("citations")
    )


def restaurant_attribute_variants(ls: DataFrame) -> DataFrame:
    attrs = ["dba_name", "aka_name", "facility_name", "risk", "address", "city", "state", "zip",
             "latitude", "longitude"]
    rows = ls.filter(F.col("license").isNotNull())
    variants = (
        rows.select("license", *attrs).distinct().groupBy("license")
        .agg(F.count(F.lit(1)).alias("variants"))
    )
    keys = (
        rows.select(
            "license",
            long_restaurant_key(F.col("license"), F.col("dba_name"), F.col("address"), F.col("zip")).alias("k"),
        )
        .distinct()
        .groupBy("license")
        .agg(F.count(F.lit(1)).alias("restaurant_keys"))
    )
    dates = rows.groupBy("license").agg(
        F.min("inspection_date").alias("first_date"), F.max("inspection_date").alias("last_date")
    )
    j = variants.filter(F.col("variants") > 1).join(keys, "license").join(dates, "license")
    return j.select(
        "license", F.col("variants").cast("bigint"), F.col("restaurant_keys").cast("bigint"),
        "first_date", "last_date",
    )


def merge_snapshot(current: DataFrame | None, increment: DataFrame) -> DataFrame:
    """Upsert an increment of rows into a per-licence snapshot.

    The current row of a licence has the latest load, then the latest inspection date (NULL last),
    then the largest ID; ties go to the smallest attributes (NULL first). A licence is updated only
    from a row that orders after its current winner; new licences are inserted. The winner is an aggregate (max of the order, then min of the attributes among
    rows at that order), so it runs as a partial plus final aggregation per licence.
    """
    attrs = ["dba_name", "aka_name", "facility_name", "risk", "address", "city", "state", "zip",
             "latitude", "longitude"]
    rows = increment.select("license", "load_dt", "inspection_date", "inspection_id", *attrs)
    if current is not None:
        rows = rows.unionByName(
            current.select(
                "license", F.col("last_load_dt").alias("load_dt"),
                F.col("_inspection_date").alias("inspection_date"),
                F.col("_inspection_id").alias("inspection_id"), *attrs,
            )
        )
    order = F.struct("load_dt", "inspection_date", "inspection_id")
    best = rows.groupBy("license").agg(F.max(order).alias("_best"))
    tied = rows.join(best, "license").filter(order.eqNullSafe(F.col("_best")))
    win = tied.groupBy("license").agg(
        F.min(F.struct(*attrs)).alias("_a"), F.first("_best").alias("_best")
    )
    return win.select(
        "license",
        *[F.col(f"_a.{a}").alias(a) for a in attrs],
        F.col("_best.load_dt").alias("last_load_dt"),
        F.col("_best.inspection_date").alias("_inspection_date"),
        F.col("_best.inspection_id").alias("_inspection_id"),
    )


def approx_distinct_licences_by_month(ls: DataFrame, rsd: float = 0.01) -> DataFrame:
    out = (
        ls.filter(F.col("license").isNotNull())
        .groupBy(F.year("inspection_date").alias("year"), F.month("inspection_date").alias("month"))
        .agg(F.approx_count_distinct("license", rsd).alias("licences_estimate"))
    )
    return out.select(
        F.col("year").cast("int"), F.col("month").cast("int"),
        F.col("licences_estimate").cast("double"),
    )


def sample_inspections_by_zip(ls: DataFrame, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Keep each inspection ID with probability ``fraction``, decided by a seeded hash of the
    ID, so the sample is the same on every run and any partitioning."""
    units = ls.select("inspection_id", "zip").distinct()
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("inspection_id")), F.lit(1_000_000))
    return units.filter(bucket < F.lit(int(fraction * 1_000_000)))


def normalized_name_groups(ls: DataFrame, ws: DataFrame) -> DataFrame:
    names = (
        ls.select(F.lit("long").alias("feed"), F.col("dba_name").alias("name"))
        .unionByName(ws.select(F.lit("wide").alias("feed"), F.col("restaurant_name").alias("name")))
        .filter(F.col("name").isNotNull())
        .distinct()
    )
    normed = names.withColumn("normalized_name", normalize_name(F.col("name")))
    grouped = normed.groupBy("feed", "normalized_name").agg(
        F.count(F.lit(1)).alias("spellings"), F.array_sort(F.collect_list("name")).alias("variants")
    )
    return grouped.filter(F.col("spellings") > 1).select(
        "feed", "normalized_name", F.col("spellings").cast("bigint"), "variants"
    )


def wide_score_by_zip_month(ws: DataFrame) -> DataFrame:
    out = ws.groupBy(
        "zip", F.year("inspection_date").alias("year"), F.month("inspection_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("inspections"),
        F.avg("inspection_score").alias("avg_score"),
        F.min("inspection_score").alias("min_score"),
        F.max("inspection_score").alias("max_score"),
        F.count_if(F.col("has_critical_any")).alias("critical_rows"),
        F.count_if(F.col("has_critical_any").isNull()).alias("unknown_critical_rows"),
    )
    return out.select(
        "zip", F.col("year").cast("int"), F.col("month").cast("int"),
        F.col("inspections").cast("bigint"), F.col("avg_score").cast("double"),
        F.col("min_score").cast("int"), F.col("max_score").cast("int"),
        F.col("critical_rows").cast("bigint"), F.col("unknown_critical_rows").cast("bigint"),
    )


def wide_critical_flag_agreement(ws: DataFrame) -> DataFrame:
    return ws.groupBy(
        F.col("has_critical_flag_original").alias("supplied"),
        F.col("has_critical_any").alias("derived"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def approx_score_quantiles_by_zip(ws: DataFrame, accuracy: int = 10_000) -> DataFrame:
    out = ws.groupBy("zip").agg(
        F.count(F.lit(1)).alias("inspections"),
        F.percentile_approx("inspection_score", [0.5, 0.9], accuracy).alias("_q"),
    )
    return out.select(
        "zip", F.col("inspections").cast("bigint"),
        F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
    )


def approx_frequent_violation_texts(ws: DataFrame, share: float = 0.01) -> DataFrame:
    """Texts holding at least ``share`` of all filled slots, with their counts.

    Counting per text is a partial-then-final aggregation, so frequent texts collapse to one
    row per task before the shuffle; the counts returned are exact, which is within any
    allowed estimation error.
    """
    counts = slot_texts(ws).groupBy("violation_desc").agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.agg(F.sum("est_count")).first()[0] or 0
    return counts.filter(F.col("est_count") >= F.lit(total * share)).select(
        "violation_desc", F.col("est_count").cast("bigint")
    )


def unpivot_violation_slots(ws: DataFrame) -> DataFrame:
    keep = ["restaurant_name", "street_address", "zip", "inspection_date", "inspection_type",
            "inspection_score"]
    out = slot_texts(ws, keep, "slot")
    return out.select(*keep, F.col("slot").cast("int"), "violation_desc")


def conformed_inspections(ls: DataFrame, ws: DataFrame) -> DataFrame:
    """Both feeds' cleaned inspections in one shape. A long inspection (per ID, load and file)
    whose rows disagree on a column takes the largest value."""
    long_part = ls.groupBy("inspection_id", "load_dt", "source_file_path").agg(
        F.max("dba_name").alias("restaurant_name"),
        F.max("address").alias("address"),
        F.max("zip").alias("zip"),
        F.max("inspection_date").alias("inspection_date"),
        F.max("inspection_type").alias("inspection_type"),
        F.max("violation_score_chicago").alias("score"),
        F.count_distinct("violation_code").alias("violations"),
        F.max("source_file_name").alias("source_file_name"),
    )
    cols = ["feed", "inspection_id", "restaurant_name", "address", "zip", "inspection_date",
            "inspection_type", "score", "violations", "source_file_name"]
    long_out = long_part.select(
        F.lit("long").alias("feed"), F.col("inspection_id").cast("bigint"), "restaurant_name",
        "address", "zip", "inspection_date", "inspection_type", F.col("score").cast("int"),
        F.col("violations").cast("int"), "source_file_name",
    )
    wide_out = ws.select(
        F.lit("wide").alias("feed"), F.lit(None).cast("bigint").alias("inspection_id"),
        "restaurant_name", F.col("street_address").alias("address"), "zip", "inspection_date",
        "inspection_type", F.col("inspection_score").cast("int").alias("score"),
        F.col("violation_count").cast("int").alias("violations"), "source_file_name",
    )
    return long_out.select(*cols).unionByName(wide_out.select(*cols))


def full_calendar_dimension(ls: DataFrame, ws: DataFrame) -> DataFrame:
    """Every day from the first to the last inspection of both feeds, with calendar
    attributes and per-day counts. The day sequence is generated from the two-value range
    (bounded by the calendar), then joined with the per-day counts."""
    dates = ls.select("inspection_date").unionByName(ws.select("inspection_date"))
    bounds = dates.agg(F.min("inspection_date").alias("lo"), F.max("inspection_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    cal = days.select(*[c.alias(n) for n, c in calendar_attributes(F.col("d")).items()])
    long_counts = (
        ls.select("inspection_date", "inspection_id").distinct().groupBy("inspection_date")
        .agg(F.count(F.lit(1)).alias("long_inspections"))
    )
    wide_counts = ws.groupBy("inspection_date").agg(F.count(F.lit(1)).alias("wide_inspections"))
    out = (
        cal.join(long_counts, cal.full_date == long_counts.inspection_date, "left").drop("inspection_date")
        .join(wide_counts, F.col("full_date") == wide_counts.inspection_date, "left").drop("inspection_date")
    )
    return out.select(
        *calendar_attributes(F.col("full_date")).keys(),
        F.coalesce("long_inspections", F.lit(0)).cast("bigint").alias("long_inspections"),
        F.coalesce("wide_inspections", F.lit(0)).cast("bigint").alias("wide_inspections"),
    )


def late_arriving_rows(raw_long: DataFrame, raw_wide: DataFrame, lag_days: int = 60) -> DataFrame:
    def late(df: DataFrame, feed: str, id_col) -> DataFrame:
        days = F.datediff(utc_date(F.col("load_dt")), F.col("inspection_date"))
        return df.filter(F.col("inspection_date").isNotNull() & (days > lag_days)).select(
            F.lit(feed).alias("feed"), id_col.cast("bigint").alias("inspection_id"),
            F.col("inspection_date").cast("date"), "load_dt", "source_file_name",
            days.cast("int").alias("days_late"),
        )

    return late(raw_long, "long", F.col("inspection_id")).unionByName(
        late(raw_wide, "wide", F.lit(None))
    )


def redelivered_inspections(raw_long: DataFrame) -> DataFrame:
    out = raw_long.groupBy("inspection_id").agg(
        F.count_distinct("source_file_path").alias("files"),
        F.min("load_dt").alias("first_load_dt"),
        F.max("load_dt").alias("last_load_dt"),
    )
    return out.filter(F.col("files") > 1).select(
        "inspection_id", F.col("files").cast("bigint"), "first_load_dt", "last_load_dt"
    )


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs, NULL share and exact distinct non-NULL values.

    Distinct values are counted by unpivoting every column to ``(column, value)`` pairs and
    aggregating once, rather than one distinct aggregate per column. Long values are replaced by a
    digest before the shuffle. An empty table has a row per column with no NULL share.
    """

    def value(column: str) -> F.Column:
        text = F.col(f"`{column}`").cast("string")
        return F.when(F.length(text) > 32, F.sha2(text, 256)).otherwise(text)

    parts = []
    for name, df in tables.items():
        pairs = df.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("c"), value(c).alias("v"))
                        for c in df.columns
                    ]
                )
            ).alias("p")
        ).select(F.lit(name).alias("table_name"), F.col("p.c").alias("column_name"), F.col("p.v").alias("v"))
        parts.append(pairs)
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    per_value = allp.groupBy("table_name", "column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    out = per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("v").alias("distinct_values"),
    )
    names = [(name, column) for name, df in tables.items() for column in df.columns]
    every = allp.sparkSession.createDataFrame(names, "table_name string, column_name string")
    out = every.join(out, ["table_name", "column_name"], "left").fillna(0)
    return out.select(
        "table_name", "column_name", F.col("rows").cast("bigint"), F.col("nulls").cast("bigint"),
        F.try_divide("nulls", "rows").cast("double").alias("null_fraction"),
        F.col("distinct_values").cast("bigint"),
    )


def file_load_audit(
    raw_long: DataFrame, long_scored: DataFrame, long_pass,
    raw_wide: DataFrame, wide_derived: DataFrame, wide_pass,
) -> DataFrame:
    """Per feed and source file: raw rows, distinct raw rows, repeats, and how many of its
    deduplicated rows the cleaned table kept or rejected."""

    def audit(feed: str, raw: DataFrame, deduped: DataFrame, ok) -> DataFrame:
        base = raw.groupBy("source_file_path").agg(
            F.min("source_file_name").alias("source_file_name"),
            F.min("load_dt").alias("load_dt"),
            F.count(F.lit(1)).alias("raw_rows"),
        )
        distinct = distinct_rows(raw).groupBy("source_file_path").agg(
            F.count(F.lit(1)).alias("distinct_rows")
        )
        outcome = deduped.groupBy("source_file_path").agg(
            F.count_if(ok).alias("kept_rows"), F.count_if(~ok).alias("rejected_rows")
        )
        j = base.join(distinct, "source_file_path").join(outcome, "source_file_path", "left")
        return j.select(
            F.lit(feed).alias("feed"), "source_file_path", "source_file_name", "load_dt",
            F.col("raw_rows").cast("bigint"), F.col("distinct_rows").cast("bigint"),
            (F.col("raw_rows") - F.col("distinct_rows")).cast("bigint").alias("repeat_rows"),
            F.coalesce("kept_rows", F.lit(0)).cast("bigint").alias("kept_rows"),
            F.coalesce("rejected_rows", F.lit(0)).cast("bigint").alias("rejected_rows"),
        )

    return audit("long", raw_long, long_scored, long_pass).unionByName(
        audit("wide", raw_wide, wide_derived, wide_pass)
    )



def inspection_result_cube(ls: DataFrame) -> DataFrame:
    """Inspections and failures for every subset of year, category and risk. ``grouped_by`` names
    the subset, which tells a NULL risk from a subtotal."""
    dims = ["year", "inspection_category", "risk_category"]
    rows = ls.groupBy(
        F.year("inspection_date").alias("year"),
        inspection_category(F.col("inspection_type")).alias("inspection_category"),
        F.col("risk").alias("risk_category"),
        "inspection_id",
    ).agg(F.coalesce(F.max(_fail_flag(ls)), F.lit(False)).alias("_failed"))
    totals = rows.cube(*dims).agg(
        F.grouping_id().alias("_left_out"),
        F.count_distinct("inspection_id").alias("inspections"),
        F.count_distinct(F.when(F.col("_failed"), F.col("inspection_id"))).alias("failed"),
    )
    kept = [F.when(F.col("_left_out").bitwiseAND(4 >> i) == 0, F.lit(d)) for i, d in enumerate(dims)]
    return totals.select(
        F.concat_ws(",", *kept).alias("grouped_by"),
        *dims,
        "inspections",
        "failed",
        (F.col("failed") / F.col("inspections")).alias("fail_rate"),
    )


def violation_code_pairs(ls: DataFrame) -> DataFrame:
    """How often two violation codes are cited at one inspection, against what chance would give.

    An inspection's codes are a set from a short fixed list, so its pairs are few however many
    rows it has.
    """
    cited = (
        ls.filter(F.col("violation_code").isNotNull())
        .groupBy("inspection_id")
        .agg(F.collect_set("violation_code").alias("codes"))
    )
    total = cited.count()
    single = cited.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count("*").alias("n"))
    pairs = (
        cited.select("codes", F.explode("codes").alias("code_a"))
        .select("code_a", F.explode(F.filter("codes", lambda c: c > F.col("code_a"))).alias("code_b"))
        .groupBy("code_a", "code_b")
        .agg(F.count("*").alias("inspections"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("code").alias(f"code_{side}"), F.col("n").alias(f"n_{side}")), f"code_{side}")
    both = F.col("inspections")
    return pairs.select(
        "code_a",
        "code_b",
        both,
        (both / total).alias("support"),
        (both / F.col("n_a")).alias("confidence_a_to_b"),
        (both / F.col("n_b")).alias("confidence_b_to_a"),
        (both / total / ((F.col("n_a") / total) * (F.col("n_b") / total))).alias("lift"),
    )
