"""Near-duplicate texts by word-set Jaccard similarity, with banded MinHash candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words: maximal runs of letters or digits, lower-cased.
WORD_SPLIT = r"[^\p{L}\p{N}]+"


def word_sets(texts: DataFrame, text_col: str) -> DataFrame:
    words = F.array_distinct(F.split(F.lower(F.col(text_col)), WORD_SPLIT))
    return texts.select(
        F.col(text_col).alias("text"), F.filter(words, lambda w: w != "").alias("words")
    ).filter(F.size("words") > 0)


def jaccard(a, b):
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return (inter / union).cast("double")


def near_duplicate_pairs(
    texts: DataFrame, text_col: str, threshold: float = 0.8, bands: int = 10, rows: int = 4, seed: int = 7
) -> DataFrame:
    """Pairs of distinct texts (``text_a < text_b``) whose word sets have Jaccard similarity at
    least ``threshold``, with the exact similarity.

    Texts are keyed by a 128-bit hash so the shuffles carry ids, not long texts. Each text gets
    ``bands * rows`` MinHash values (one aggregate pass over its words, seeded ``xxhash64``);
    texts sharing all ``rows`` values of some band become candidates, and every candidate is
    verified exactly, so no returned pair is below the threshold. With the defaults a pair at
    0.8 becomes a candidate with probability above 0.99.
    """
    sets = word_sets(texts.select(text_col).distinct(), text_col).select(
        F.xxhash64(F.lit(0), "text").alias("id1"), F.xxhash64(F.lit(1), "text").alias("id2"),
        "text", "words",
    )
    k = bands * rows
    exploded = sets.select("id1", "id2", F.explode("words").alias("w"))
    sig = exploded.groupBy("id1", "id2").agg(
        *[F.min(F.xxhash64(F.lit(seed * 1_000_003 + i), F.col("w"))).alias(f"h{i}") for i in range(k)]
    )
    buckets = sig.select(
        "id1", "id2",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(b).alias("band"),
                        F.xxhash64(*[F.col(f"h{b * rows + j}") for j in range(rows)]).alias("bucket"),
                    )
                    for b in range(bands)
                ]
            )
        ).alias("bb"),
    ).select("id1", "id2", "bb.band", "bb.bucket")
    a = buckets.alias("a")
    b = buckets.alias("b")
    a_key = F.struct(F.col("a.id1"), F.col("a.id2"))
    b_key = F.struct(F.col("b.id1"), F.col("b.id2"))
    cand = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket")))
        .filter(a_key < b_key)
        .select(
            F.col("a.id1").alias("a1"), F.col("a.id2").alias("a2"),
            F.col("b.id1").alias("b1"), F.col("b.id2").alias("b2"),
        )
        .distinct()
    )
    sa = sets.select(F.col("id1").alias("a1"), F.col("id2").alias("a2"), F.col("text").alias("ta"), F.col("words").alias("wa"))
    sb = sets.select(F.col("id1").alias("b1"), F.col("id2").alias("b2"), F.col("text").alias("tb"), F.col("words").alias("wb"))
    scored = cand.join(sa, ["a1", "a2"]).join(sb, ["b1", "b2"]).select(
        "ta", "tb", jaccard(F.col("wa"), F.col("wb")).alias("similarity")
    ).filter(F.col("similarity") >= threshold)
    return scored.select(
        F.least("ta", "tb").alias("text_a"), F.greatest("ta", "tb").alias("text_b"), "similarity"
    )
