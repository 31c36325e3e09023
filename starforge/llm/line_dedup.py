"""Removal of passages of whole lines that occur in more than one place of a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starforge.llm.texts import (
    LINE_BREAK,
    WHITE_SPACE,
    Words,
    chunks,
    hash_filter,
    maybe_in,
    mix,
    signed,
    split_words,
)
from starforge.session import stored

#: A run of lines with more words than this is never left in twice, however it lies in its text.
PASSAGE_WORDS = 50


def _content_chunks(lines: Words) -> tuple[np.ndarray, np.ndarray]:
    """First and last line of chunks of two lines or more that cut all texts at places chosen by
    content."""
    if not len(lines.start):
        return lines.start, lines.start
    hashes = lines.hashes()
    new = np.concatenate(([True], lines.text[1:] != lines.text[:-1], [True]))
    gap = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
    # The gap before line i; a text's own edges rank lowest, so no cut lies next to them.
    rank = np.concatenate(([0], gap, [0])).astype(np.uint64)
    rank[new] = 0
    opens = new[:-1].copy()
    opens[1:] |= (rank[1:-1] < rank[:-2]) & (rank[1:-1] <= rank[2:])
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(opens)) - 1
    several = last > first
    return first[several], last[several]


def _long_runs(lines: Words) -> tuple[np.ndarray, np.ndarray]:
    """From each line on, the shortest run of lines with more than ``PASSAGE_WORDS`` words."""
    inside = ~WHITE_SPACE[lines.data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[lines.start] = inside[lines.start]
    before = np.concatenate(([0], np.cumsum(opens)))[np.append(lines.start, len(opens))]
    last = np.searchsorted(before, before[:-1] + PASSAGE_WORDS, "right") - 1
    first = np.flatnonzero(last < len(lines.start))
    first = first[lines.text[last[first]] == lines.text[first]]
    return first, last[first]


def _spans(lines: Words, first: np.ndarray, last: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    found = Words(lines.data, lines.bounds, lines.start[first], lines.end[last], lines.text[first])
    breaks = np.concatenate(([0], np.cumsum(lines.data == 0x0A)))
    before = breaks[lines.bounds[found.text]]
    return found, breaks[found.start] - before, breaks[found.end] - before


def line_chunks(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Cut texts into chunks of two lines or more: their bytes, and the first and last line's
    number within the text.

    A rolling hash over two neighbouring lines stands for the gap between them. Texts are cut at
    gaps whose hash is lower than those of the gaps around, so the cuts depend on the lines close
    by and not on what comes before a passage. Empty lines do not count; texts of one line have
    no chunk.
    """
    lines = split_words(texts, LINE_BREAK)
    return _spans(lines, *_content_chunks(lines))


def _candidates(texts: pa.Array) -> list[tuple[Words, np.ndarray, np.ndarray]]:
    """The chunks of ``line_chunks``, and the runs of lines just above ``PASSAGE_WORDS`` words.

    A passage of few lines may lie across two chunks, whose other lines differ from text to text.
    The runs find it all the same. Those that are a chunk already are left out.
    """
    lines = split_words(texts, LINE_BREAK)
    first, last = _content_chunks(lines)
    chunk_end = np.full(len(lines.start), -1)
    chunk_end[first] = last
    run_first, run_last = _long_runs(lines)
    other = chunk_end[run_first] != run_last
    return [_spans(lines, first, last), _spans(lines, run_first[other], run_last[other])]


def _chunk_hashes(rows: DataFrame) -> DataFrame:
    def run(batches):
        for batch in chunks(batches, "text"):
            for found, _, _ in _candidates(batch["text"]):
                yield pa.RecordBatch.from_pydict({"hash": signed(found.hashes())})

    return rows.select("text").mapInArrow(run, "hash long")


def _repeated_chunks(rows: DataFrame, repeated: np.ndarray) -> DataFrame:
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches):
        for batch in chunks(batches, "text"):
            for found, first, last in _candidates(batch["text"]):
                hashes = found.hashes()
                kept = np.flatnonzero(maybe_in(repeated, hashes))
                of_text = pa.array(found.text[kept])
                texts = [found.data[a:b].tobytes() for a, b in zip(found.start[kept], found.end[kept])]
                columns = {
                    "id": batch["id"].take(of_text),
                    "version": batch["version"].take(of_text),
                    "first": first[kept],
                    "last": last[kept],
                    "hash": signed(hashes[kept]),
                    "chunk": pa.array(texts, pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(run, f"id {kind}, version long, first long, last long, hash long, chunk binary")


@F.arrow_udf(StringType())
def _without_lines(texts: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
    """Each text without the lines from any ``first`` to its ``last``; NULL stays NULL."""
    out = []
    for text, begins, ends in zip(texts, first, last):
        if not text.is_valid:
            out.append(None)
            continue
        lines = text.as_py().split("\n")
        inside = np.zeros(len(lines) + 1, np.int64)
        np.add.at(inside, begins.values.to_numpy(), 1)
        np.add.at(inside, ends.values.to_numpy() + 1, -1)
        out.append("\n".join([line for line, n in zip(lines, np.cumsum(inside).tolist()) if not n]))
    return pa.array(out, pa.string())


def without_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same rows and columns, with every repeated passage left only where it occurs first, by
    document id and then by line.

    Passages are the chunks of ``line_chunks`` and all runs of whole lines, or single lines, with
    more than ``PASSAGE_WORDS`` words. Those whose hash occurs more than once are compared byte by
    byte before anything is removed. The first occurrence of each line always stays. A text may
    end up empty. Shorter single lines, NULL texts and rows without an id stay as they are;
    identical rows count as one document.
    """
    rows = docs.filter(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text")
    )
    repeated = stored(_chunk_hashes(rows).groupBy("hash").count().filter("count > 1").select("hash"), "chunk-hashes")
    found = stored(_repeated_chunks(rows, hash_filter(repeated, "hash")), "repeated-chunks")
    place = F.struct("id", "version", "first")
    # Written out, so that Spark can split a passage that very many documents have in the join.
    kept = stored(found.groupBy("hash", "chunk").agg(F.min(place).alias("kept")), "kept-chunks")
    removed = (
        found.join(kept, ["hash", "chunk"])
        .filter(place != F.col("kept"))
        .groupBy(F.col("id").alias("_id"), F.col("version").alias("_version"))
        .agg(F.collect_set(F.struct("first", "last")).alias("_removed"))
    )
    changed = F.col("_removed").isNotNull()
    cut = _without_lines(F.when(changed, F.col(text_col)), F.col("_removed.first"), F.col("_removed.last"))
    text = F.when(changed, cut).otherwise(F.col(text_col))
    same = (docs[id_col] == F.col("_id")) & (F.xxhash64(docs[text_col]) == F.col("_version"))
    return docs.join(removed, same, "left").withColumn(text_col, text).select(*docs.columns)
