"""Checks over landed CSV files held as a table of file bodies (one row per file)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.sources.csv_files import (
    PINNED_STRING_NAMES,
    expected_array,
    header_check,
    header_fields,
    infer_column_types,
    malformed_reason,
    split_records,
)
from starforge.streaming.file_ingest import LONG_FEED, WIDE_FEED, FeedSpec

FEEDS: dict[str, FeedSpec] = {"long": LONG_FEED, "wide": WIDE_FEED}


def _expected_for_feed(feed_col: str = "feed"):
    expr = None
    for name, spec in FEEDS.items():
        arr = expected_array(spec.header)
        expr = F.when(F.col(feed_col) == name, arr) if expr is None else expr.when(F.col(feed_col) == name, arr)
    return expr


def csv_header_check(landing: DataFrame) -> DataFrame:
    files = landing.select("file_path", "feed", header_fields(F.col("body")).alias("_h"))
    checks = header_check(F.col("_h"), _expected_for_feed())
    return files.select(
        "file_path",
        "feed",
        checks["header_ok"].alias("header_ok"),
        checks["missing_columns"].alias("missing_columns"),
        checks["extra_columns"].alias("extra_columns"),
        checks["reordered"].alias("reordered"),
    )


def _accepted_records(landing: DataFrame, spec: FeedSpec) -> DataFrame:
    files = landing.filter(F.col("feed") == spec.name)
    recs = split_records(files, expected_header=spec.header)
    return recs.filter(F.col("header_ok") & (F.col("record_number") > 0))


def csv_malformed_records(landing: DataFrame) -> DataFrame:
    parts = []
    for spec in FEEDS.values():
        recs = _accepted_records(landing, spec)
        reason = malformed_reason(F.col("fields"), spec.header, spec.types)
        parts.append(
            recs.select("file_path", F.col("record_number").cast("int"), reason.alias("reason"))
            .filter(F.col("reason").isNotNull())
        )
    return parts[0].unionByName(parts[1])


def csv_schema_inference(landing: DataFrame) -> DataFrame:
    parts = []
    for spec in FEEDS.values():
        recs = _accepted_records(landing, spec).select(F.lit(spec.name).alias("feed"), "fields")
        parts.append(recs)
    types = infer_column_types(parts[0].unionByName(parts[1]))
    names = landing.sparkSession.createDataFrame(
        [(f, i, n) for f, spec in FEEDS.items() for i, n in enumerate(spec.header)],
        "feed string, pos int, column_name string",
    )
    pinned = None
    for sub in PINNED_STRING_NAMES:
        c = F.col("column_name").contains(sub)
        pinned = c if pinned is None else pinned | c
    j = names.join(types, ["feed", "pos"], "left")
    return j.select(
        "feed",
        (F.col("pos") + 1).cast("int").alias("position"),
        "column_name",
        F.when(pinned, F.lit("string")).otherwise(F.coalesce("data_type", F.lit("string"))).alias("data_type"),
    )
