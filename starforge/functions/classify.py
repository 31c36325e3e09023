"""Label and score mapping written as chained ``CASE WHEN`` expressions (first match wins)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Result labels (compared after upper-casing, never trimmed) and the score each one maps to.
RESULT_SCORES: dict[tuple[str, ...], int] = {
    ("PASS",): 90,
    ("PASS W/ CONDITIONS", "PASS W/ CONDITION", "PASS W/CONDITIONS"): 80,
    ("FAIL",): 70,
    ("NO ENTRY",): 0,
}

# Inspection categories: first case-sensitive substring found wins, else "Other".
TYPE_CATEGORIES: list[tuple[str, str]] = [
    ("Complaint", "Complaint"),
    ("Canvass", "Canvass"),
    ("License", "License"),
]

# Violation severities: first case-insensitive regex found wins, else "Minor".
SEVERITY_PATTERNS: list[tuple[str, str]] = [
    ("(?i)critical|priority", "Critical"),
    ("(?i)serious", "Serious"),
]


def result_to_score(col: Column, table: Mapping[Sequence[str], int] = RESULT_SCORES) -> Column:
    """Map a result text to an integer score; unknown labels and NULL give NULL."""
    up = F.upper(col)
    expr = None
    for labels, score in table.items():
        cond = up.isin(*labels)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(None).cast("int")).cast("int")


def classify_substring(col: Column, rules: Sequence[tuple[str, str]], default: str) -> Column:
    """Label by the first case-sensitive substring contained in ``col``; NULL gets ``default``."""
    expr = None
    for text, label in rules:
        cond = col.contains(text)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def classify_regex(col: Column, rules: Sequence[tuple[str, str]], default: str) -> Column:
    """Label by the first regex that finds a match in ``col``; NULL gets ``default``."""
    expr = None
    for pattern, label in rules:
        cond = col.rlike(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def inspection_category(col: Column) -> Column:
    return classify_substring(col, TYPE_CATEGORIES, "Other")


def severity_level(col: Column) -> Column:
    return classify_regex(col, SEVERITY_PATTERNS, "Minor")
