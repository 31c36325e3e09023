"""Group spelling variants: words one inserted, deleted or replaced letter apart.

Comparing all words with each other is out of the question, so an index of two-letter grams finds
the pairs worth comparing. Grams are ordered from rare to frequent. Each word is filed under its
rarest grams (its prefix) and looked up by two of them that do not overlap (its pivots). One edit
can spoil only one of two such grams, so of two near words one has a pivot in the other's prefix.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import stored

#: Counts of grams are kept in so many slots, so their table has a fixed size in any alphabet.
SLOTS = 1 << 16
#: Shortest words whose three rarest grams always include two that do not overlap.
SHORTEST = 4

LETTERS = "[A-Za-z\u00C0-\u00FF]+"


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``word`` for each run of Latin letters in each text, A-Z lower-cased."""
    upper = "".join(map(chr, range(65, 91)))
    text = F.translate(text_col, upper, upper.lower())
    return docs.select(id_col, F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def _slot(gram: str) -> int:
    return zlib.crc32(gram.encode()) % SLOTS


def _gram_counts(words: DataFrame) -> np.ndarray:
    """How many grams of all words fall into each slot."""

    def run(batches):
        count = np.zeros(SLOTS, np.int64)
        for batch in batches:
            grams: dict[str, int] = {}
            for word in batch["word"].to_pylist():
                for i in range(len(word) - 1):
                    grams[word[i : i + 2]] = grams.get(word[i : i + 2], 0) + 1
            for gram, n in grams.items():
                count[_slot(gram)] += n
        slot = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict({"slot": slot, "n": count[slot]})

    found = words.select("word").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    count = np.zeros(SLOTS, np.int64)
    count[found["slot"].to_numpy()] = found["n"].to_numpy()
    return count


def prefix_and_pivots(word: str, count: np.ndarray) -> tuple[list[tuple[str, int]], list[tuple[str, int]]]:
    """Grams to file a word under and grams to look it up by, each with its position.

    The prefix holds the three rarest grams and all others that rank the same as the third. The
    pivots are the two of them with the smallest counts in total that do not overlap, found from
    left to right: the best pair so far, and the best single gram that ends before the next.
    """
    ranked = sorted((int(count[_slot(g)]), g, i) for i in range(len(word) - 1) for g in [word[i : i + 2]])
    last = ranked[2][:2]
    prefix = [r for r in ranked if r[:2] <= last]
    pair, single, waiting = None, None, []
    for gram in sorted(prefix, key=lambda r: r[2]):
        while waiting and waiting[0][2] + 2 <= gram[2]:
            before = waiting.pop(0)
            single = before if single is None or before[0] < single[0] else single
        if single and (pair is None or single[0] + gram[0] < pair[0][0] + pair[1][0]):
            pair = (single, gram)
        waiting.append(gram)
    return [r[1:] for r in prefix], [r[1:] for r in pair]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words, each in both directions: ``word``, ``n``, ``near`` and ``near_n``.

    ``words`` holds distinct ``word`` of at least ``SHORTEST`` letters and a number ``n``. An edit
    lies before or after a gram that it left alone, so the gram keeps its place from the end or
    from the start of the word, and so do all letters on that side. Words meet only under a gram
    together with one of its sides.
    """
    count = _gram_counts(words)

    def run(batches):
        for batch in batches:
            for part in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000)):
                row, key, is_pivot, letters = [], [], [], []
                for r, word in enumerate(part["word"].to_pylist()):
                    prefix, pivots = prefix_and_pivots(word, count)
                    held = sum({1 << ord(c) % 63 for c in word})
                    for gram in prefix:
                        at = gram[1]
                        key += [word[: at + 2] + ">", "<" + word[at:]]
                        row += [r, r]
                        is_pivot += [gram in pivots] * 2
                        letters += [held, held]
                keyed = part.take(pa.array(row, pa.int64()))
                columns = [*keyed.columns, pa.array(key, pa.string()), pa.array(is_pivot, pa.bool_()), pa.array(letters, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["word", "n", "key", "is_pivot", "letters"])

    index = words.select("word", "n").mapInArrow(run, "word string, n long, key string, is_pivot boolean, letters long")
    index = stored(index.withColumn("size", F.length("word")), "spelling-index")
    filed = index.select("key", *[F.col(c).alias(f"near_{c}") for c in ("word", "n", "letters", "size")])
    # One edit changes the length by one at most, and takes and adds one letter at most.
    alike = (F.abs(F.col("size") - F.col("near_size")) <= 1) & (
        F.bit_count(F.col("letters").bitwiseXOR(F.col("near_letters"))) <= 2
    )
    met = index.filter("is_pivot").join(filed, "key").filter(alike)
    near = met.filter(F.levenshtein("word", "near_word", 1) == 1)
    ends = [F.struct("word", "n"), F.struct(F.col("near_word").alias("word"), F.col("near_n").alias("n"))]
    pairs = near.select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).distinct()
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")
    return pairs.select(both).select(
        "p.a.word", "p.a.n", F.col("p.b.word").alias("near"), F.col("p.b.n").alias("near_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` to the last one (``root``), twice as far in each round.

    A form is at least twice as frequent as its word, so a chain is short and never closes."""
    table = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = table.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = table.join(ahead, "root", "left")
        moved = stored(joined.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if moved.filter("moved").isEmpty():
            return table
        table = moved.drop("moved")


def variant_forms(words: DataFrame, word_col: str = "word", shortest: int = 5, least: int = 3) -> DataFrame:
    """The usual spelling of each word that occurs ``least`` times or more.

    ``words`` has a row per occurrence. Returns each distinct word of ``shortest`` letters or more
    with ``n`` (occurrences) and ``n_near`` (words one edit away). ``form`` is the most frequent
    of those (``form_n`` times; ties: the first in code-point order) if it is at least twice as
    frequent as the word, else NULL. ``root`` is where following the forms ends: the word itself if
    it has none. NULL words are left out.
    """
    if shortest < SHORTEST:
        raise ValueError(f"words must have at least {SHORTEST} letters")
    counted = words.select(F.col(word_col).alias("word")).filter(F.length("word") >= shortest).groupBy("word").count()
    counted = stored(counted.filter(F.col("count") >= least).withColumnRenamed("count", "n"), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    chosen = near_words(counted).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= 2 * F.col("n")
    chosen = stored(
        chosen.select(
            "word", "n_near", F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")
        ),
        "spelling-forms",
    )
    found = counted.join(chosen, "word", "left").join(_roots(chosen.filter("form IS NOT NULL")), "word", "left")
    return found.select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
