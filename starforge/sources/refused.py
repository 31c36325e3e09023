"""Recover landed files that were refused only for the order or number of their columns."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.numbering import spare_name
from starforge.session import stored
from starforge.sources.csv_files import read_options, typed_columns
from starforge.streaming.file_ingest import FeedSpec, read_refused

RECOVERED_SCHEMA = (
    "file_path string, record_number int, feed string, known_values array<string>, "
    "added_columns array<string>, added_values array<string>"
)


def _read(spark: SparkSession, files: dict[str, str], width: int) -> DataFrame:
    """Records after the header of files with ``width`` columns. ``files`` maps URIs to paths."""
    names = [f"c{i}" for i in range(width)]
    schema = ", ".join(f"{n} string" for n in [*names, "odd_record"])
    paths = [re.sub(r"([\\{}\[\]*?])", r"\\\1", p) for p in files.values()]
    records = spark.read.options(**read_options()).schema(schema).csv(paths)
    records = records.select(
        F.col("_metadata.file_path").alias("uri"), F.array(*names).alias("fields"), "odd_record",
        F.monotonically_increasing_id().alias("at"),
    )
    headers = records.groupBy("uri").agg(F.min("at").alias("header_at"))
    data = records.join(headers, "uri").filter("at > header_at")
    return data.withColumn("record_number", (F.col("at") - F.col("header_at")).cast("int"))


def recover_refused(spark: SparkSession, spec: FeedSpec, table_root: str, root: str) -> DataFrame:
    """Records of the refused files below ``table_root`` whose header has each of the feed's names
    exactly once, in any order and possibly among others.

    Each file is parsed once, together with those of the same header. Two kinds of tables are
    written below ``root``: ``rows`` is typed like the raw table, with added columns under their
    own names, and ``quarantine`` holds records whose field count differs from their header's.
    Returns one row per recovered record: ``file_path``, ``record_number`` (from 1, quarantined
    records counted), ``feed``, ``known_values`` in the feed's order, ``added_columns`` and
    ``added_values``, all as text.
    """
    once = F.forall(F.array(*map(F.lit, spec.header)), lambda name: F.size(F.filter("header", lambda h: h == name)) == 1)
    plain = F.url_decode(F.regexp_replace("uri", r"\+", "%2B"))
    groups = read_refused(spark, table_root).filter(once).groupBy("header").agg(
        F.collect_list(F.struct("uri", plain.alias("path"), "file_path")).alias("files")
    )
    found = spark.createDataFrame([], RECOVERED_SCHEMA)
    for number, (header, files) in enumerate(sorted(groups.collect())):
        added = [i for i, name in enumerate(header) if name not in spec.header]
        records = _read(spark, {f.uri: f.path for f in files}, len(header))
        names = spark.createDataFrame([(f.uri, f.file_path) for f in files], "uri string, file_path string")
        records = stored(records.join(names, "uri"), "refused-records")
        tag = f"header={number:04d}"
        records.filter("odd_record IS NOT NULL").select(
            "file_path", "record_number", F.lit("field_count").alias("reason"), F.col("odd_record").alias("record")
        ).write.mode("overwrite").parquet(f"{root}/quarantine/{tag}")
        whole = records.filter("odd_record IS NULL").select(
            "file_path",
            "record_number",
            F.lit(spec.name).alias("feed"),
            F.array(*[F.col("fields")[header.index(name)] for name in spec.header]).alias("known_values"),
            F.array(*[F.lit(header[i]) for i in added]).cast("array<string>").alias("added_columns"),
            F.array(*[F.col("fields")[i] for i in added]).cast("array<string>").alias("added_values"),
        )
        typed = whole.select(
            *typed_columns(F.col("known_values"), spec.header, spec.types),
            F.current_timestamp().alias("load_dt"),
            F.col("file_path").alias("source_file_path"),
            F.regexp_extract("file_path", "[^/]*$", 0).alias("source_file_name"),
            "added_values",
        )
        for place, i in enumerate(added):
            typed = typed.withColumn(spare_name(typed, header[i] or "column"), F.col("added_values")[place])
        typed.drop("added_values").write.mode("overwrite").parquet(f"{root}/rows/{tag}")
        found = found.unionByName(whole)
    return found
