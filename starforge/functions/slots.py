"""Logic across the repeated violation slots of a wide row."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_filled_slots(cols: Sequence[Column]) -> Column:
    """Number of non-NULL values among ``cols``; never NULL."""
    return reduce(lambda a, b: a + b, [c.isNotNull().cast("int") for c in cols]).cast("int")


def any_slot_matches(cols: Sequence[Column], pattern: str) -> Column:
    """Three-valued OR of ``rlike`` over the slots.

    TRUE if any slot matches, FALSE only if every slot is filled and none matches, NULL otherwise.
    """
    return reduce(lambda a, b: a | b, [c.rlike(pattern) for c in cols])
