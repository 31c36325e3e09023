"""Benchmark text inside documents, found by winnowed fingerprints."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.texts import (
    NOT_ALPHANUMERIC,
    Words,
    chunks,
    hash_filter,
    lists,
    maybe_in,
    mix,
    signed,
    split_words,
)
from starforge.session import stored

#: Words of the grams whose hashes are fingerprints.
GRAM = 5

_HIT = "array<struct<gram: bigint, start: int, length: int, windows: array<bigint>>>"


def _selected(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The winnowed grams: hash, first word, and the hashes of the windows that hold the gram.

    Each run of ``window`` words selects the smallest hash among its grams (the last one on a
    tie). So a run of words that occurs in two texts selects the same gram in both. The windows
    are those that start ``window - GRAM`` words before the gram up to the one it begins; 0
    stands for one that would leave the text.
    """
    at, grams = words.grams(hashes, GRAM)
    first, whole = words.grams(hashes, window)
    of_word = np.zeros(len(hashes) + 1, np.uint64)
    of_word[at] = grams
    best = first.copy()
    for k in range(1, window - GRAM + 1):
        best = np.where(of_word[first + k] <= of_word[best], first + k, best)
    best = np.unique(best)
    spread = window - GRAM
    padded = np.zeros(len(hashes) + spread, np.uint64)
    padded[first + spread] = whole
    around = padded[best[:, None] + np.arange(spread + 1)]
    # A window that starts in the text before cannot reach into this one.
    around[words.text[np.maximum(best[:, None] + np.arange(-spread, 1), 0)] != words.text[best][:, None]] = 0
    return of_word[best], best, around


def _fingerprints(texts: pa.Array, window: int, short: list[int], keep) -> dict[str, pa.Array]:
    words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
    hashes, count = words.hashes(), words.per_text()
    grams, at, around = _selected(words, hashes, window)
    found = [(grams, at, at - (window - GRAM), np.full(len(at), window), around)]
    for n in short:
        at, grams = words.grams(hashes, n)
        found.append((mix(grams + np.uint64(n)), at, at, np.full(len(at), n), grams[:, None]))
    kept = [tuple(column[keep(rows[0], words, count, rows[1], rows[3])] for column in rows) for rows in found]
    text = np.concatenate([words.text[rows[1]] for rows in kept])
    order = np.argsort(text, kind="stable")
    begins = np.cumsum(count) - count
    start = np.concatenate([rows[2] for rows in kept])[order] - begins[text[order]]
    widths = np.concatenate([np.full(len(rows[0]), rows[4].shape[1]) for rows in kept])
    windows = lists(pa.array(signed(np.concatenate([rows[4].ravel() for rows in kept]))), widths)
    hits = pa.StructArray.from_arrays(
        [
            pa.array(signed(np.concatenate([rows[0] for rows in kept])[order])),
            pa.array(start.astype(np.int32)),
            pa.array(np.concatenate([rows[3] for rows in kept])[order].astype(np.int32)),
            windows.take(pa.array(order)),
        ],
        ["gram", "start", "length", "windows"],
    )
    return {"n_words": pa.array(count), "grams": lists(hits, np.bincount(text, minlength=len(count)))}


def _scan(rows: DataFrame, window: int, short: list[int], keep) -> DataFrame:
    """``id``, ``n_words`` and the fingerprints of each text for which ``keep`` is true."""

    def run(batches):
        for batch in chunks(batches, "text"):
            columns = {"id": batch["id"], **_fingerprints(batch["text"], window, short, keep)}
            yield pa.RecordBatch.from_pydict(columns)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_words long, grams {_HIT}")


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
) -> tuple[DataFrame, DataFrame]:
    """Documents (``id``, ``n_words``) and where benchmark text occurs in them (``id``,
    ``item_id``, ``start``, ``end`` in words, end exclusive).

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased. A hit is a run
    of ``window`` words that an item has too; an item of fewer words is searched as a whole.
    Both sides are winnowed: they keep the smallest gram hash of every window, so each shared
    window has a fingerprint in common. Document fingerprints that an item may have are extended
    to the windows around them, and count only where a whole window agrees. NULL and empty texts
    have no words.
    """
    items = benchmark.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text"))
    lengths = range(1, window)

    def own(grams, words, count, at, length):
        return (length == window) | (count[words.text[at]] == length)

    items = stored(_scan(items, window, list(lengths), own), "benchmark-grams")
    short = [r[0] for r in items.filter(F.col("n_words").between(1, window - 1)).select("n_words").distinct().collect()]
    grams = items.select(F.col("id").alias("item_id"), F.explode("grams").alias("i"))
    known = hash_filter(grams.select("i.gram"), "gram")

    def seen(grams, words, count, at, length):
        return maybe_in(known, grams)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scanned = stored(_scan(rows, window, sorted(short), seen), "document-grams")
    # Each window of an item counts once, however often the item repeats it.
    wanted = grams.select("item_id", "i.length", F.explode("i.windows").alias("words")).distinct()
    around = scanned.select("id", F.explode("grams").alias("d")).select(
        "id", "d.start", "d.length", F.posexplode("d.windows").alias("shift", "words")
    )
    start = F.col("start") + F.col("shift")
    hits = (
        around.filter("words <> 0")
        .join(wanted, ["length", "words"])
        .select("id", "item_id", start.alias("start"), (start + F.col("length")).alias("end"))
        .distinct()
    )
    return scanned.select("id", "n_words"), hits


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Per document: ``id_col``, ``n_words``, ``n_hit`` (words inside benchmark text), ``items``
    (sorted ids of the items found, as strings) and ``contaminated``.

    Takes the options of ``benchmark_hits``. Rows that repeat an id each count the hits of all of
    them; a row without an id has none. An item without an id counts for ``n_hit`` only.
    """
    words, hits = benchmark_hits(docs, benchmark, id_col, **options)
    hits = stored(hits.filter("id IS NOT NULL"), "benchmark-hits")
    before = Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    n_hit = (
        hits.select("id", "start", "end").distinct()
        .select("id", F.greatest(F.col("end") - covered, F.lit(0)).alias("new"))
        .groupBy("id").agg(F.sum("new").alias("n_hit"))
    )
    items = hits.groupBy("id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return (
        words.join(n_hit, "id", "left")
        .join(items, "id", "left")
        .select(
            F.col("id").alias(id_col),
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that hold no benchmark text; a row without an id is kept."""
    _, hits = benchmark_hits(docs, benchmark, id_col, **options)
    found = hits.select(F.col("id").alias("_found")).distinct()
    return docs.join(found, docs[id_col] == F.col("_found"), "left_anti")
