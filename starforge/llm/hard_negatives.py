"""Hard negatives for contrastive training: rows of another label that are close to an anchor, but
not as close as its positives.

Every anchor is held against all rows, in blocks of bounded size. Within a block the threshold
algorithm finds the best rows: one list of the rows per dimension, sorted by that component, is
read from the end that the anchor's sign prefers. A row is scored in full when any list reaches
it. No unread row can score more than the components now reached in all lists together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import stored

#: Rows in a block and anchors held against it at a time, on average.
BLOCK_ROWS = 4096
#: Entries read from each list at first; each further step reads twice as many.
FIRST_READ = 16

_ROW = "id long, label string, vector array<long>"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; missing components of shorter ones are 0."""
    lists = column.combine_chunks()
    size = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(size), size.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < size[:, None]] = lists.flatten().to_numpy()
    return out


class Block:
    """Rows with a sorted list of them per dimension."""

    def __init__(self, rows: pa.Table):
        self.ids, labels = rows["id"].to_numpy(), rows["label"].to_pylist()
        self.labels = np.array(labels, object)
        self.vectors = _matrix(rows["vector"])
        self.up = np.argsort(self.vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.vectors, self.up, axis=0)
        #: Float sums of products are exact, and faster, while they stay below this.
        self.exact = 2**53 / max(1, self.vectors.shape[1] * int(np.abs(self.vectors).max(initial=1)))
        self.floats = self.vectors.astype(np.float64)

    def best(self, anchor: np.ndarray, usable: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[np.ndarray]:
        """For each window of scores the first ``k`` usable rows in it, by score and then by id."""
        width = min(len(anchor), self.vectors.shape[1])
        used = np.flatnonzero(anchor[:width])
        weight = anchor[used]
        down = weight > 0
        as_float = np.abs(weight).max(initial=0) < self.exact
        vectors, factor = (self.floats, weight.astype(np.float64)) if as_float else (self.vectors, weight)
        n = len(self.ids)
        seen = np.zeros(n, bool)
        rows, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        depth, step = 0, FIRST_READ
        while depth < n and not seen.all():
            end = min(n, depth + step)
            read = np.zeros(n, bool)
            read[self.up[n - end : n - depth, used[down]]] = True
            read[self.up[depth:end, used[~down]]] = True
            if not len(used):
                read[:] = True
            new = np.flatnonzero(read & ~seen & usable)
            seen |= read
            rows = np.concatenate((rows, new))
            scores = np.concatenate((scores, (vectors[new][:, used] @ factor).astype(np.int64)))
            reached = np.where(down, self.sorted[n - end, used], self.sorted[end - 1, used])
            threshold = int(reached @ weight)
            depth, step = end, step * 2
            above = scores[scores > threshold]  # no unread row comes before these
            if all(low > threshold or np.count_nonzero((above >= low) & (above <= high)) >= k for low, high in windows):
                break
        order = np.lexsort((self.ids[rows], -scores))
        rows, scores = rows[order], scores[order]
        falling = -scores
        first = [int(np.searchsorted(falling, -high, "left")) for _, high in windows]
        last = [int(np.searchsorted(falling, -low, "right")) for low, _ in windows]
        found = [slice(a, min(a + k, b)) for a, b in zip(first, last)]
        return [np.column_stack((self.ids[rows[f]], scores[f])) for f in found]


def best_in_windows(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For each anchor and each of its ``windows`` (array of ``low`` and ``high`` scores) the first
    ``k`` rows whose score lies in it, from ``rank`` 1: higher scores first, then smaller ids.

    Only rows with the anchor's label count, or with ``same_label`` false only those with another;
    never the anchor itself. Returns ``anchor``, ``window`` (from 0), ``rank``, ``id`` and
    ``score``.
    """
    # Every block meets every group of anchors. Both sides are dealt out by a hash of the row.
    n_blocks, n_groups = (-(-max(1, df.count()) // BLOCK_ROWS) for df in (rows, anchors))

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("id", "label", "vector"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    blocks = rows.select("*", part(n_blocks).alias("block")).select("*", every(n_groups).alias("group"))
    groups = anchors.select("*", part(n_groups).alias("group")).select("*", every(n_blocks).alias("block"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.empty((0, 4), np.int64)]
        if left.num_rows and right.num_rows:
            block = Block(right)
            vectors = _matrix(left["vector"])
            for i, (anchor, label, windows) in enumerate(zip(*(left[c].to_pylist() for c in ("id", "label", "windows")))):
                usable = ((block.labels == label) == same_label) & (block.ids != anchor)
                best = block.best(vectors[i], usable, [(w["low"], w["high"]) for w in windows], k)
                found += [np.column_stack((np.full((len(b), 2), (anchor, w)), b)) for w, b in enumerate(best)]
        columns = np.concatenate(found).T
        return pa.table([pa.array(np.ascontiguousarray(c)) for c in columns], ["anchor", "window", "id", "score"])

    pairs = groups.groupBy("block", "group").cogroup(blocks.groupBy("block", "group"))
    found = pairs.applyInArrow(search, "anchor long, window long, id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
) -> DataFrame:
    """For each anchor and each of its closest rows of the same label, the closest rows of other
    labels that score from ``low`` to ``high`` percent of that positive's score.

    Scores are inner products of vectors whose components are multiplied by ``scale`` and rounded
    down, so they are exact; they must fit a ``long``. Ties go to the smaller id. Rows without
    id or label, without a vector, or with a NULL or infinite component or one that is no number
    take no part. Rows repeated exactly count once. Missing components of shorter vectors are 0.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``. A positive without such rows gives none.
    """

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    vector = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.forall(vector_col, finite)
    clean = rows.filter(usable).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("string").alias("label"),
        vector.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    clean = stored(clean.distinct(), "negative-rows")
    anchors, rows = clean.filter("is_anchor").drop("is_anchor"), clean.drop("is_anchor")

    def window(lowest: Column, highest: Column) -> Column:
        return F.struct(lowest.cast("long").alias("low"), highest.cast("long").alias("high"))

    whole = window(F.lit(1 - 2**63), F.lit(2**63 - 1))
    closest = best_in_windows(anchors.withColumn("windows", F.array(whole)), rows, positives, same_label=True)
    score = F.col("score")
    # Rounded inwards: the window holds whole scores only.
    inner = window(-F.floor(-score * low / 100), F.floor(score * high / 100))
    positive = F.struct("rank", F.col("id").alias("positive_id"), score.alias("positive_score"), inner.alias("inside"))
    per_anchor = closest.groupBy(F.col("anchor").alias("id")).agg(F.array_sort(F.collect_list(positive)).alias("positives"))
    per_anchor = stored(anchors.join(per_anchor, "id"), "negative-anchors")
    searched = per_anchor.select("id", "label", "vector", F.col("positives.inside").alias("windows"))
    found = best_in_windows(searched, rows, negatives, same_label=False)
    place = F.posexplode("positives").alias("window", "positive")
    of = per_anchor.select(F.col("id").alias("anchor"), place)
    return found.join(of, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"),
        "positive.positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive.positive_score",
        F.col("score").alias("negative_score"),
    )
