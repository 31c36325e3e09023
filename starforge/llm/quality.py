"""Quality rules that compare a document's characters and common words with its language's."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.texts import (
    LINE_BREAK,
    NOT_ALPHANUMERIC,
    WHITE_SPACE,
    Words,
    chunks,
    lists,
    mix,
    split_words,
)
from starforge.session import stored

#: Common function words per language code.
COMMON_WORDS = {
    "en": "the of and to in a is that it for on was as with be by at from this are or an not have".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an".split(),
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ce il".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más".split(),
}

#: Words a text must have before its distributions are judged.
MIN_WORDS = 50
#: Jensen-Shannon distances (0 to 1) to the language reference above which a text is rejected.
MAX_CHARACTER_DISTANCE = 0.17
MAX_WORD_DISTANCE = 0.6

CLASSES = 6
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_WORDS = sorted({word for words in COMMON_WORDS.values() for word in words})


def _character_classes() -> np.ndarray:
    """The class of each byte: lower case or digit, upper case, white space, full stop or comma,
    other ASCII, first byte of a non-ASCII character, and ``CLASSES`` for bytes that follow it.

    Numbers and codes are no fault of a text, so digits have no class of their own."""
    classes = np.full(256, 4)
    classes[ord("a") : ord("z") + 1] = 0
    classes[ord("0") : ord("9") + 1] = 0
    classes[ord("A") : ord("Z") + 1] = 1
    classes[WHITE_SPACE] = 2
    classes[[ord("."), ord(",")]] = 3
    classes[0xC0:] = 5
    classes[0x80:0xC0] = CLASSES
    return classes


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key whether it occurs twice or more, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, several = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = same
    several[order[1:]] |= same
    several[order[:-1]] |= same
    return several, again


def _measures(texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
    words = split_words(texts, WHITE_SPACE)
    count = words.per_text()
    n, salt = len(count), mix(np.arange(len(count)))
    follows = (words.data & 0xC0) == 0x80
    word_bytes = ~WHITE_SPACE[words.data]
    of_byte = np.repeat(np.arange(n), np.diff(words.bounds))

    first, grams = words.grams(words.hashes(), 3)
    first = first[_repeated(grams ^ salt[words.text[first]])[0]]
    repeats = np.zeros(len(words.text), bool)
    for k in range(3):
        repeats[first + k] = True

    lines = split_words(texts, LINE_BREAK)
    filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    lines = Words(lines.data, lines.bounds, lines.start[filled], lines.end[filled], lines.text[filled])
    again = _repeated(lines.hashes() ^ salt[lines.text])[1]

    width = CLASSES + 1
    characters = np.bincount(of_byte * width + _character_classes()[words.data], minlength=n * width)
    characters = characters.reshape(n, width)[:, :CLASSES]
    plain = split_words(texts, NOT_ALPHANUMERIC, lower=True)
    known = split_words(pa.array(_WORDS), NOT_ALPHANUMERIC).hashes()
    order = np.argsort(known)
    hashes = plain.hashes()
    place = np.minimum(np.searchsorted(known[order], hashes), len(known) - 1)
    column = np.where(known[order][place] == hashes, order[place], len(known))
    width = len(known) + 1
    common = np.bincount(plain.text * width + column, minlength=n * width).reshape(n, width)
    return {
        "n_words": count,
        "word_chars": np.bincount(of_byte, word_bytes & ~follows, n).astype(np.int64),
        "n_symbols": np.bincount(of_byte, _SYMBOLS[words.data], n).astype(np.int64),
        "n_dup_lines": lines.per_text(again),
        "n_repeat_words": words.per_text(repeats),
        "characters": lists(pa.array(characters.ravel()), np.full(n, CLASSES)),
        "common": lists(pa.array(common.ravel()), np.full(n, width)),
    }


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts per document (``id``, ``lang`` and those below) from one pass over its whole text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that repeat an earlier line), ``n_repeat_words`` (words in
    runs of three that occur twice or more), and the histograms ``characters`` and ``common``.
    Words are split at white space. NULL counts as an empty text.
    """

    def run(batches):
        for batch in chunks(batches, "text"):
            columns = {"id": batch["id"], "lang": batch["lang"], **_measures(batch["text"])}
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    return rows.mapInArrow(
        run,
        f"id {rows.schema['id'].dataType.simpleString()}, lang string, n_words long, word_chars long, "
        "n_symbols long, n_dup_lines long, n_repeat_words long, characters array<long>, common array<long>",
    )


def _fails_counts():
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _share(histogram: str, i: int):
    return F.try_divide(F.col(histogram)[i], F.aggregate(histogram, F.lit(0).cast("long"), lambda a, x: a + x))


def _has_common_words(lang: str) -> bool:
    """Whether ``COMMON_WORDS`` has the language, also of a code with a region such as ``en-US``."""
    return lang.replace("_", "-").split("-")[0].lower() in COMMON_WORDS


def _references(measured: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray | None]]:
    """Per language the usual share of each character class and common word, over all documents
    that pass the counting rules. Characters take the median, which odd documents don't move, and
    words, most of which many documents lack, the mean. Every language has the characters, and
    those in ``COMMON_WORDS`` also the words."""
    sound = measured.filter(F.col("lang").isNotNull() & ~_fails_counts())
    characters = [F.percentile_approx(_share("characters", i), 0.5) for i in range(CLASSES)]
    common = [F.avg(_share("common", i)) for i in range(len(_WORDS) + 1)]
    rows = sound.groupBy("lang").agg(*characters, *common).collect()
    usual = {r[0]: (np.array(r[1 : CLASSES + 1], float), np.array(r[CLASSES + 1 :], float)) for r in rows}
    return {
        lang: (characters / characters.sum(), common if _has_common_words(lang) else None)
        for lang, (characters, common) in usual.items()
    }


def distance(shares: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row to the reference: 0 for equal, 1 for disjoint."""
    middle = (shares + reference) / 2

    def divergence(p: np.ndarray) -> np.ndarray:
        ratio = np.divide(p, middle, out=np.ones_like(middle), where=(p > 0) & (middle > 0))
        return (p * np.log2(ratio)).sum(axis=1)

    return np.sqrt(np.clip((divergence(shares) + divergence(np.broadcast_to(reference, shares.shape))) / 2, 0, 1))


def judged(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The counts of ``measures`` and the verdict on each document: ``id_col``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``character_distance``, ``word_distance`` and ``kept``.

    A document fails at once if it has fewer than ``MIN_WORDS`` words or if over half of them are
    in repeated runs. Otherwise it is kept unless its characters or common words are distributed
    unlike those of its language. A language without common words is judged by characters alone,
    and its ``word_distance`` is NULL. A document without a language is held against the closest.
    If there is no reference at all, the distances are NULL and the counts decide alone.
    """
    measured = stored(measures(docs, id_col, text_col, lang_col), "quality-measures")
    references = _references(measured)

    def run(batches):
        for batch in batches:
            shares = []
            for name in ("characters", "common"):
                table = batch[name].flatten().to_numpy().reshape(batch.num_rows, -1)
                shares.append(table / np.maximum(table.sum(axis=1, keepdims=True), 1))
            lang = np.array(batch["lang"].to_pylist(), object)
            unknown = np.array([name not in references for name in lang], bool)
            best, least = np.full((2, batch.num_rows), np.nan), np.full(batch.num_rows, np.inf)
            for name, reference in references.items():
                rows = np.flatnonzero((lang == name) | unknown)
                found = np.full((2, len(rows)), np.nan)
                for i, usual in enumerate(reference):
                    if usual is not None:
                        found[i] = distance(shares[i][rows], usual)
                # Where common words are not known, they count as just close enough.
                total = found[0] + np.where(np.isnan(found[1]), MAX_WORD_DISTANCE, found[1])
                closer = total < least[rows]
                best[:, rows[closer]], least[rows[closer]] = found[:, closer], total[closer]
            columns = {c: batch[c] for c in batch.schema.names if c not in ("lang", "characters", "common")}
            columns["character_distance"] = pa.array(best[0], from_pandas=True)
            columns["word_distance"] = pa.array(best[1], from_pandas=True)
            yield pa.RecordBatch.from_pydict(columns)

    counts = measured.drop("lang", "characters", "common")
    kind = counts.schema["id"].dataType.simpleString()
    names = [f"{c} long" for c in counts.columns[1:]]
    rows = measured.mapInArrow(run, f"id {kind}, {', '.join(names)}, character_distance double, word_distance double")
    unlike = (F.col("character_distance") > MAX_CHARACTER_DISTANCE) | (F.col("word_distance") > MAX_WORD_DISTANCE)
    return rows.select(
        F.col("id").alias(id_col),
        *counts.columns[1:],
        _fails_counts().alias("base_failed"),
        "character_distance",
        "word_distance",
        (~_fails_counts() & ~F.coalesce(unlike, F.lit(False))).alias("kept"),
    )


def good_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that ``judged`` keeps; a row without an id is dropped, and of rows that share
    an id all go if one does."""
    bad = judged(docs, id_col, **options).filter(~F.col("kept")).select(F.col(id_col).alias("_bad")).distinct()
    return docs.filter(F.col(id_col).isNotNull()).join(bad, docs[id_col] == F.col("_bad"), "left_anti")
