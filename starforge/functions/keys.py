"""Surrogate keys and calendar attributes.

Every key is the lower-case hex SHA-256 of a delimited text. Parts are cast to string before
hashing so that the key depends on the text form of a value, never on an inferred type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _interleave(parts: Sequence[Column], sep: str) -> list[Column]:
    out: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            out.append(F.lit(sep))
        out.append(p)
    return out


def hash_key_filled(cols: Sequence[Column | str], sep: str = "||", fill: str = "NA") -> Column:
    """SHA-256 of the parts joined by ``sep``, each NULL part replaced by ``fill``.

    NULL and the literal fill text give the same key; nothing is trimmed or case-folded.
    """
    parts = [F.coalesce(_as_col(c).cast("string"), F.lit(fill)) for c in cols]
    return F.sha2(F.concat(*_interleave(parts, sep)), 256)


def hash_key_single(col: Column | str) -> Column:
    """SHA-256 of one value's text; NULL stays NULL."""
    return F.sha2(_as_col(col).cast("string"), 256)


def hash_key_composite(cols: Sequence[Column | str], sep: str = "|") -> Column:
    """SHA-256 of the parts joined by ``sep``; NULL if any part is NULL (``concat`` semantics)."""
    parts = [_as_col(c).cast("string") for c in cols]
    return F.sha2(F.concat(*_interleave(parts, sep)), 256)


def date_key(date: Column | str) -> Column:
    """The date as a ``yyyyMMdd`` integer."""
    return F.date_format(_as_col(date), "yyyyMMdd").cast("int")


def calendar_attributes(date: Column | str) -> dict[str, Column]:
    """The eight date-dimension columns, in order.

    ``week_of_year`` is the ISO-8601 week paired with the calendar year, so 2021-01-01 has year
    2021 and week 53.
    """
    d = _as_col(date).cast("date")
    return {
        "date_key": date_key(d),
        "full_date": d,
        "year": F.year(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "quarter": F.quarter(d),
        "week_of_year": F.weekofyear(d),
        "day_of_month": F.dayofmonth(d),
    }
