"""Row-wise cleaning, deduplication and reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.numbering import spare_name

# Hashes that occur again are marked in at most this many words of 64 bits (a power of two).
MARK_WORDS = 1 << 20


def prefer_cleaned(cleaned: Column | str, raw: Column | str) -> Column:
    """The cleaned value when present, else the raw one."""
    c = F.col(cleaned) if isinstance(cleaned, str) else cleaned
    r = F.col(raw) if isinstance(raw, str) else raw
    return F.coalesce(c, r)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact duplicates removed over every column (NULLs compare equal).

    Only rows that may occur again are shuffled whole. A first pass counts the hashes of all rows
    and marks those found more than once in a bitmap of bounded size. Rows without a mark are
    unique and stay where they are; the others are compared in full, so a hash that two different
    rows share costs a little work and never a row. ``df`` is read more than once and must give
    the same rows each time.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    row_hash, word, marks = (spare_name(df, c) for c in ("row_hash", "hash_word", "hash_marks"))
    hashed = df.withColumn(row_hash, F.xxhash64(*columns))
    word_of = F.shiftright(row_hash, 6).bitwiseAND(F.lit(MARK_WORDS - 1))
    bit = F.col(row_hash).bitwiseAND(F.lit(63)).cast("int")
    again = hashed.groupBy(row_hash).agg(F.count("*").alias("n")).filter("n > 1")
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bitmap = again.groupBy(word_of.alias(word)).agg(F.bit_or(mark).alias(marks))
    looked_up = hashed.join(F.broadcast(bitmap), word_of == F.col(word), "left")
    marked = F.coalesce(F.getbit(marks, bit), F.lit(0)) == 1
    return looked_up.filter(~marked).select(*columns).union(looked_up.filter(marked).select(*columns).distinct())


def filter_cross_field(
    df: DataFrame, score: str, count: str, min_score: int, max_count: int
) -> DataFrame:
    """Drop rows that score ``min_score`` or more yet list more than ``max_count`` violations.

    A NULL score is kept only while the count is within ``max_count`` (the condition is
    "not FALSE" for a drop).
    """
    return df.filter(cross_field_ok(score, count, min_score, max_count))


def cross_field_ok(score: str, count: str, min_score: int, max_count: int) -> Column:
    """``NOT (score >= min_score AND count > max_count)``; NULL when the score is unknown and
    the count is over the limit, which a filter treats as a drop."""
    return ~((F.col(score) >= min_score) & (F.col(count) > max_count))


def unpivot_slots(
    df: DataFrame,
    keep: Sequence[str],
    slots: Sequence[str],
    value_name: str,
    position_name: str | None = None,
    drop_nulls: bool = False,
) -> DataFrame:
    """Turn repeated slot columns into rows, one per slot, repeats kept.

    With ``position_name`` the 1-based slot number is kept; with ``drop_nulls`` empty slots give
    no row. The array is built and exploded inside one projection, so no shuffle is involved.
    """
    packed = F.array(
        *[
            F.struct(F.lit(i + 1).alias("pos"), F.col(f"`{s}`").cast("string").alias("val"))
            for i, s in enumerate(slots)
        ]
    )
    if drop_nulls:
        packed = F.filter(packed, lambda x: x["val"].isNotNull())
    out = df.select(*[F.col(f"`{k}`") for k in keep], F.explode(packed).alias("_slot"))
    cols = [F.col(f"`{k}`") for k in keep]
    if position_name:
        cols.append(F.col("_slot.pos").alias(position_name))
    cols.append(F.col("_slot.val").alias(value_name))
    return out.select(*cols)
