"""Ordered sequences per entity (a licence's visits) without one task per entity.

A window partitioned by the entity alone puts all of a hot entity's rows into one task. These
operators split the order into two levels instead:

* within one day: a window partitioned by ``(entity, day)``;
* across days: a window over a per-day summary partitioned by the entity, whose size is bounded
  by the calendar (at most 366 rows per entity and year), however many rows the entity has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_order(
    df: DataFrame,
    entity: str,
    day: str,
    order: Sequence[str],
    carry: Sequence[str],
    prefix: str = "previous_",
) -> DataFrame:
    """Attach, for every row, the ``carry`` columns and ``day`` of the row just before it in the
    entity's order ``(day, *order)``; NULL for the entity's first row.

    The order must be total within an entity (rows distinct on ``(day, *order)``), and
    ``entity`` and ``day`` must not be NULL (callers filter such rows first).
    """
    within = Window.partitionBy(entity, day).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    rows = df.select(
        "*",
        *[F.lag(F.col(c)).over(within).alias(f"_in_{c}") for c in carry],
        F.row_number().over(within).alias("_pos"),
    )
    last_key = F.struct(*[F.col(c) for c in order])
    days = df.groupBy(entity, day).agg(
        F.max(F.struct(last_key.alias("k"), F.struct(*[F.col(c) for c in carry]).alias("v"))).alias(
            "_last"
        )
    )
    across = Window.partitionBy(entity).orderBy(F.col(day))
    days = days.select(
        entity,
        day,
        F.lag(F.col(day)).over(across).alias("_prev_day"),
        F.lag(F.col("_last.v")).over(across).alias("_prev_last"),
    )
    j = rows.join(days, [entity, day])
    first_in_day = F.col("_pos") == 1
    out = j.select(
        *[F.col(f"`{c}`") for c in df.columns],
        *[
            F.when(first_in_day, F.col(f"_prev_last.{c}")).otherwise(F.col(f"_in_{c}")).alias(
                f"{prefix}{c}"
            )
            for c in carry
        ],
        F.when(first_in_day, F.col("_prev_day")).otherwise(F.col(day)).alias(f"{prefix}{day}"),
    )
    return out


def next_day_summary(days: DataFrame, entity: str, day: str, carry: Sequence[str]) -> DataFrame:
    """For a per-day table (one row per entity and day), the next day's ``day`` and ``carry``
    values within the entity (NULL for the last day)."""
    w = Window.partitionBy(entity).orderBy(F.col(day))
    return days.select(
        "*",
        F.lead(F.col(day)).over(w).alias(f"next_{day}"),
        *[F.lead(F.col(c)).over(w).alias(f"next_{c}") for c in carry],
    )


def runs_from_flags(
    df: DataFrame, entity: str, day: str, order: Sequence[str], flag: Column, name: str
) -> DataFrame:
    """Number runs 1, 2, ... per entity, a new run starting where ``flag`` is TRUE.

    The running count of flags is split in two: a prefix over the per-day flag totals (window
    over the bounded per-day table) plus a running count inside the day.
    """
    flagged = df.withColumn("_f", flag.cast("int"))
    within = (
        Window.partitionBy(entity, day)
        .orderBy(*[F.col(c).asc_nulls_first() for c in order])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    flagged = flagged.withColumn("_in", F.sum("_f").over(within))
    per_day = flagged.groupBy(entity, day).agg(F.sum("_f").alias("_day_f"))
    before = Window.partitionBy(entity).orderBy(F.col(day)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_day = per_day.select(
        entity, day, F.coalesce(F.sum("_day_f").over(before), F.lit(0)).alias("_offset")
    )
    out = flagged.join(per_day, [entity, day])
    return out.withColumn(name, (F.col("_offset") + F.col("_in")).cast("int")).drop(
        "_f", "_in", "_offset"
    )
