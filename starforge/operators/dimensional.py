"""Dimension extraction, sequential keys and key lookups for star schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.numbering import numbered

# Most copies of one row that a task expands in one go.
REPEAT_CHUNK = 100_000


def distinct_dimension(df: DataFrame, cols: Sequence[Column | str]) -> DataFrame:
    """The distinct attribute tuples of a dimension (NULLs compare equal)."""
    return df.select(*cols).distinct()


def sequential_key(df: DataFrame, order_col: str, key_name: str) -> DataFrame:
    """Number the distinct values of ``order_col`` 1..n in ascending binary (UTF-8 byte) order,
    NULL first."""
    keyed = numbered(df, [F.col(order_col).asc_nulls_first()], key_name, first=1)
    return keyed.select(F.col(key_name).cast("int").alias(key_name), *df.columns)


def lookup_join(
    rows: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[str, str]],
) -> DataFrame:
    """Inner equi-join of ``rows`` to ``dim`` on ``(row_col, dim_col)`` pairs; NULL never matches.

    How to join is left to Spark, which broadcasts a side only if its size in bytes allows it and
    otherwise splits skewed keys at run time.
    """
    r = rows.alias("_r")
    d = dim.alias("_d")
    cond = None
    for rc, dc in on:
        c = F.col(f"_r.`{rc}`") == F.col(f"_d.`{dc}`")
        cond = c if cond is None else cond & c
    return r.join(d, cond, "inner")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Emit each row ``count_col`` times and drop the count column.

    Joins over pre-aggregated ``(tuple, count)`` inputs use this to restore the multiplicity
    of the row-level join after the shuffle; the repeated columns are computed once per tuple.
    Rows are expanded where they are, so copies lie side by side and compress well. Only a count
    above ``REPEAT_CHUNK`` is cut into chunks that are dealt out evenly before they are expanded.
    """
    count = F.col(f"`{count_col}`")
    keep = [F.col(f"`{c}`") for c in df.columns if c != count_col]
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = split_counts(df.filter(count > REPEAT_CHUNK), count_col).repartition(partitions)

    def expanded(rows: DataFrame) -> DataFrame:
        rep = F.explode(F.array_repeat(F.lit(True), count.cast("int")))
        return rows.select(*keep, rep.alias("_rep")).drop("_rep")

    return expanded(df.filter(count <= REPEAT_CHUNK)).union(expanded(large))


def split_counts(df: DataFrame, count_col: str, chunk: int = REPEAT_CHUNK) -> DataFrame:
    """Rows whose counts are ``chunk`` at most and add up to the count of each row of ``df``;
    counts below 1 give no row."""
    count = F.col(f"`{count_col}`").cast("long")
    starts = F.when(count > 0, F.sequence(F.lit(0).cast("long"), count - 1, F.lit(chunk).cast("long")))
    out = df.withColumn("_start", F.explode(starts))
    return out.withColumn(count_col, F.least(count - F.col("_start"), F.lit(chunk))).drop("_start")
