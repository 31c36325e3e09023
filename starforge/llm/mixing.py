"""Sampling of documents so that every source gives a wanted share of all words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.dimensional import repeat_rows
from starforge.session import stored

#: Documents rounded in one task, and groups whose remainders meet in one task of the next level.
GROUP_ROWS = 50_000
FAN_IN = 64


def source_targets(sizes: list[float], weights: list[float], limit: float = 3.0) -> list[float]:
    """Split the sum of ``sizes`` by weight, no source above ``limit`` times its own size; what is
    cut off goes to the others by weight, until none is above."""
    targets = [0.0] * len(sizes)
    free, rest = set(range(len(sizes))), float(sum(sizes))
    while free:
        total = sum(weights[i] for i in free)
        over = {i for i in free if rest * weights[i] / total > limit * sizes[i]}
        for i in over or free:
            targets[i] = limit * sizes[i] if over else rest * weights[i] / total
        if not over:
            break
        rest -= sum(targets[i] for i in over)
        free -= over
    return targets


def _pivot(size: np.ndarray, part: np.ndarray, chance: np.ndarray) -> int:
    """Round the fractions in ``part`` to 0 or 1 in place, two at a time.

    Words move from one document's fraction to the other's until one of them is 0 or 1. The
    direction is drawn so that each fraction stays right on average, and the words taken in
    total do not change. Returns the index of the document whose fraction is left, or -1.
    """
    left = -1
    for i in range(len(part)):
        if not 0 < part[i] < 1:
            continue
        if left < 0:
            left = i
            continue
        a, b = size[left], size[i]
        gain = min(a * (1 - part[left]), b * part[i])
        loss = min(a * part[left], b * (1 - part[i]))
        moved = gain if chance[i] * (gain + loss) < loss else -loss
        part[left] = _whole(part[left] + moved / a)
        part[i] = _whole(part[i] - moved / b)
        open_ones = [k for k in (left, i) if 0 < part[k] < 1]
        left = open_ones[0] if open_ones else -1
    return left


def _whole(x: float) -> float:
    return round(x) if abs(x - round(x)) < 1e-9 else x


def _rounded(rows: DataFrame, level: int, last: bool, seed: int) -> DataFrame:
    """One level of the reduction tree: documents are settled but for one per group and source."""

    def settle(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("source_no", "ascending"), ("size", "ascending"), ("tie", "ascending")])
        source, size, part = (table[c].to_numpy() for c in ("source_no", "size", "part"))
        part = part.copy()
        chance = np.random.default_rng([seed, level, key[0].as_py()]).random(len(part))
        edge = np.flatnonzero(np.concatenate(([True], source[1:] != source[:-1], [True])))
        for a, b in zip(edge, edge[1:]):
            left = _pivot(size[a:b], part[a:b], chance[a:b])
            if last and left >= 0:
                part[a + left] = float(chance[a + left] < part[a + left])
        return table.set_column(table.schema.get_field_index("part"), "part", pa.array(part))

    return rows.groupBy("bucket").applyInArrow(settle, rows.schema)


def mixture(
    docs: DataFrame,
    weights: dict[str | None, float],
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    limit: float = 3.0,
    seed: int = 7,
) -> DataFrame:
    """How often to take each document: ``id_col``, ``version`` (a hash of the text), ``size`` in
    words, its source's ``source_size`` and ``target`` in words, and ``copies``.

    ``weights`` holds each source's share of the words of all documents; sources that it lacks
    get none. A source's target over its size is the mean number of copies of its documents. The
    whole part is fixed; the fractions are rounded by pivotal sampling, first among
    ``GROUP_ROWS`` documents per task, then among the remainders of ``FAN_IN`` tasks at a time.
    So a source misses its target by less than one document. NULL is a source like any other, and
    a NULL text has no words. Results depend on the rows and ``seed``, not on their partitions.
    """
    spark = docs.sparkSession
    measured = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("version"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
    )
    measured = stored(measured, "sizes")
    totals = measured.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    totals.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    given = [weights.get(r["source"], 0.0) for r in totals]
    targets = source_targets([r["size"] for r in totals], given, limit) if sum(given) else [0.0] * len(totals)
    plan = [
        (r["source"], i, r["size"], float(t), t / r["size"] if r["size"] else 0.0)
        for i, (r, t) in enumerate(zip(totals, targets))
    ]
    kinds = "p_source string, source_no int, source_size long, target double, ratio double"
    sources = spark.createDataFrame(plan, kinds)
    groups = max(1, -(-sum(r["rows"] for r in totals) // GROUP_ROWS))
    tie = F.xxhash64("id", "version")
    level_rows = measured.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("p_source"))).select(
        "id", "version", "source_no", "size", "source_size", "target", tie.alias("tie"),
        F.floor("ratio").cast("int").alias("whole"),
        F.when(F.col("size") > 0, F.col("ratio") - F.floor("ratio")).otherwise(0.0).alias("part"),
        F.pmod(tie, F.lit(groups)).cast("long").alias("bucket"),
    )
    settled, level = [], 0
    while True:
        level_rows = stored(_rounded(level_rows, level, groups == 1, seed), "mixture")
        is_open = (F.col("part") > 0) & (F.col("part") < 1)
        settled.append(level_rows.filter(~is_open))
        if groups == 1:
            break
        level_rows = level_rows.filter(is_open).withColumn("bucket", F.floor(F.col("bucket") / FAN_IN))
        groups, level = -(-groups // FAN_IN), level + 1
    rows = settled[0]
    for more in settled[1:]:
        rows = rows.unionByName(more)
    copies = (F.col("whole") + F.col("part")).cast("long")
    return rows.select(F.col("id").alias(id_col), "version", "size", "source_size", "target", copies.alias("copies"))


def mixed(
    docs: DataFrame, weights: dict[str | None, float], id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """The documents themselves, each as often as ``mixture`` takes it.

    Rows without an id are left out. Rows with the same id and text are one document: one of them
    is taken as often as ``mixture`` takes them together. A text without words counts for no
    target; it is taken as often as the whole part of its source's mean number of copies says.
    """
    taken = mixture(docs, weights, id_col, text_col, **options).groupBy(F.col(id_col).alias("id"), "version")
    taken = taken.agg(F.count("*").alias("rows"), F.sum("copies").alias("copies")).filter("copies > 0")

    def rows_of(some: DataFrame) -> DataFrame:
        same = (docs[id_col] == some["id"]) & (F.xxhash64(docs[text_col]) == some["version"])
        row = F.struct(*(docs[c] for c in docs.columns)).alias("row")
        return docs.join(some, same).select(row, some["id"], some["version"], some["copies"])

    once = rows_of(taken.filter("rows = 1"))
    once = once.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("row.*")
    again = rows_of(taken.filter("rows > 1")).groupBy("id", "version")
    again = again.agg(F.first("row").alias("row"), F.first("copies").alias("copies")).select("row", "copies")
    return once.union(repeat_rows(again, "copies").select("row.*"))


def cycled_weights(docs: DataFrame, source_col: str = "source", cycle: tuple[float, ...] = (1, 2, 3)) -> dict:
    """Weights that repeat ``cycle`` over the sources in code-point order, NULL last."""
    names = [r[0] for r in docs.select(source_col).distinct().collect()]
    names.sort(key=lambda s: (s is None, (s or "").encode()))
    return {name: cycle[i % len(cycle)] for i, name in enumerate(names)}
