"""Consecutive row numbers over a whole table, without one task that sees every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import stored

#: ``monotonically_increasing_id`` holds the partition above this many bits and the row below.
_ROW_BITS = 33


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame, order: Sequence[Column | str], name: str, first: int = 0) -> DataFrame:
    """``df`` with a column ``name`` that counts its rows from ``first`` in the given order.

    Rows are sorted by range over all tasks and written once. Each row's number is then its place
    in its range plus the number of rows in earlier ranges, a table of one row per range. Rows
    that tie get consecutive numbers in any order.
    """
    at, part, before = (spare_name(df, c) for c in ("row_at", "row_part", "rows_before"))
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(ranges.withColumn(at, F.monotonically_increasing_id()), "numbered-rows")
    sizes = rows.groupBy(F.shiftright(at, _ROW_BITS).alias(part)).agg(F.count("*").alias("n"))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(part, (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + first).alias(before))
    place = F.col(at).bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    found = rows.join(F.broadcast(starts), F.shiftright(at, _ROW_BITS) == F.col(part))
    return found.select(*[F.col(f"`{c}`") for c in df.columns], (F.col(before) + place).alias(name))
