"""Named data-quality rules ("expectations") that drop, report or quarantine rows.

A rule is a ``(name, predicate)`` pair evaluated on a table's output rows. A predicate that
evaluates to NULL counts as a failure, as a SQL ``WHERE`` would treat it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def passes(predicate: Column) -> Column:
    """TRUE when the predicate holds; NULL becomes FALSE."""
    return F.coalesce(predicate, F.lit(False))


def all_pass(rules: Sequence[Rule]) -> Column:
    return reduce(lambda a, b: a & b, [passes(p) for _, p in rules])


def expect_all_or_drop(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep the rows that satisfy every rule (one filter on the conjunction)."""
    return df.filter(all_pass(rules))


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Array of the names of the rules a row fails, in rule order; empty when none fails."""
    flagged = F.array(*[F.when(~passes(p), F.lit(name)) for name, p in rules])
    return F.filter(flagged, lambda x: x.isNotNull())


def quarantine(df: DataFrame, rules: Sequence[Rule], column: str = "failed_rules") -> DataFrame:
    """The rows that fail at least one rule, with the names of every failed rule."""
    return df.filter(~all_pass(rules)).withColumn(column, failed_rules(rules))


def expectation_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Pass and fail counts per rule, computed in a single aggregation pass.

    Each rule is counted on its own, so ``passed + failed`` is the row count for every rule.
    """
    aggs = []
    for i, (_, p) in enumerate(rules):
        aggs.append(F.count_if(passes(p)).alias(f"p{i}"))
        aggs.append(F.count_if(~passes(p)).alias(f"f{i}"))
    wide = df.agg(*aggs)
    per_rule = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("rule"),
                    F.col(f"p{i}").cast("bigint").alias("passed"),
                    F.col(f"f{i}").cast("bigint").alias("failed"),
                )
                for i, (name, _) in enumerate(rules)
            ]
        )
    )
    return wide.select(per_rule.alias("r")).select("r.*")
