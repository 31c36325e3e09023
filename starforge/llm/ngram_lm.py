"""An n-gram language model with interpolated modified Kneser-Ney smoothing, counted by Spark and
memory-mapped by its workers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.arrays import mapped, save
from starforge.llm.texts import WHITE_SPACE, chunks, mix, split_words
from starforge.session import new_run_dir

#: Stand after the last word of a text, and before its first one.
END, START = mix(np.array([0xE0D, 0x57A27]))
#: Grams that a task counts before it hands on their totals.
BUFFER = 1 << 22
#: Bytes of text whose grams make up one range of the hash space, at most and on average.
RANGE_BYTES = 1 << 25

_STEP = np.uint64(0xD6E8FEB86659FD93)
_PART = "shard int, size int, keys binary, sums binary"
_SUMMARY = "size long, vocabulary long, tokens double, total double, ones long, twos long, threes long, fours long"


@dataclass(frozen=True)
class Level:
    """Totals over all grams of one length, and what smoothing takes from counts of 0, 1, 2 and more."""

    total: float
    rest: float
    discounts: tuple[float, ...]


@dataclass(frozen=True)
class Model:
    """Where the arrays lie and the few totals needed to use them.

    For each length, the sorted hashes of its grams lie in one set of arrays per value of their
    first ``bits`` bits. ``levels[n]`` describes the grams of ``n`` words.
    """

    root: str
    bits: int
    order: int
    tokens: int = 0
    vocabulary: int = 0
    levels: tuple[Level | None, ...] = ()


class _Tokens:
    """The tokens of several texts in a row: each text's words, then ``END``."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts, WHITE_SPACE, lower=True)
        self.size = words.per_text() + 1
        self.first = np.cumsum(self.size) - self.size
        self.words = np.full(int(self.size.sum()), END)
        self.words[np.arange(len(words.text)) + words.text] = words.hashes()

    def after(self, of_gram: np.ndarray, of_start: np.ndarray) -> np.ndarray:
        """For each token the value of the gram that ends right before it; ``of_start`` is that
        of the gram before a text's first token."""
        out = np.empty_like(of_gram)
        out[1:] = of_gram[:-1]
        out[self.first] = of_start
        return out

    def grams(self, order: int) -> list[tuple[np.ndarray, np.uint64]]:
        """For each length up to ``order``: the hash of the gram that ends at each token, and that
        of the gram before a text's first token."""
        out = [(self.words, START)]
        for _ in range(order - 1):
            grams, start = out[-1]
            longer = mix(self.after(grams, start) * _STEP + self.words)
            out.append((longer, mix(np.array([start]) * _STEP + START)[0]))
        return out


def _ranges(hashes: np.ndarray, bits: int) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Split sorted hashes by their first ``bits`` bits: that number, where its hashes begin and
    end, and their next 48 bits.

    A range holds some millions of grams at any size of the corpus, so the bits left out would
    tell two grams apart about once in 50 million look-ups.
    """
    shard = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    names, at = np.unique(shard, return_index=True)
    keys = hashes << np.uint64(bits) >> np.uint64(16)
    for name, a, b in zip(names.tolist(), at.tolist(), [*at[1:].tolist(), len(hashes)]):
        yield name, a, b, keys[a:b]


def _halves(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first 32 and the last 16 of 48 bits."""
    return (keys >> np.uint64(16)).astype(np.uint32), keys.astype(np.uint16)


def _summed(keys: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, and the sum of each row of ``sums`` over equal keys."""
    if not len(keys):
        return keys, sums
    order = np.argsort(keys)
    keys = keys[order]
    at = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[at], np.stack([np.add.reduceat(row[order], at, dtype=np.float64) for row in sums])


def _squeezed(values: np.ndarray) -> bytes:
    """Compress numbers byte place by byte place. Sorted hashes share their high bytes with their
    neighbours, and most sums are the same few, so this halves what is shuffled."""
    places = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)
    return pa.compress(places.T.tobytes(), "zstd", asbytes=True)


def _restored(data: pa.Scalar, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    places = np.frombuffer(pa.decompress(data.as_buffer(), size * width, "zstd"), np.uint8)
    return np.ascontiguousarray(places.reshape(width, size).T).view(kind).ravel()


def _packed(hashes: np.ndarray, sums: np.ndarray, bits: int) -> pa.RecordBatch:
    """One row per range of hashes with its keys and sums as bytes."""
    rows = [
        {"shard": shard, "size": b - a, "keys": _squeezed(keys), "sums": _squeezed(sums[:, a:b].astype(np.float32))}
        for shard, a, b, keys in _ranges(hashes, bits)
    ]
    kinds = {"shard": pa.int32(), "size": pa.int32(), "keys": pa.binary(), "sums": pa.binary()}
    return pa.RecordBatch.from_pylist(rows, pa.schema(kinds))


def _unpacked(part: pa.Table, columns: int) -> tuple[np.ndarray, np.ndarray]:
    held = [(np.empty(0, np.uint64), np.empty((columns, 0), np.float32))]
    for size, keys, sums in zip(part["size"].to_pylist(), part["keys"], part["sums"]):
        if size:
            held.append((_restored(keys, size, np.uint64), _restored(sums, size * columns, np.float32).reshape(columns, size)))
    return _joined(held)


class _Grams:
    """The mapped arrays of all grams of one length; a shard is opened when it is first used."""

    def __init__(self, model: Model, length: int):
        self.model, self.length, self.open = model, length, {}
        self.columns = 1 if length == model.order else 4

    def _arrays(self, shard: int) -> list[np.ndarray]:
        if shard not in self.open:
            base = f"{self.model.root}/{self.length}-{shard}"
            self.open[shard] = [mapped(f"{base}-{name}.npy") for name in ("high", "low", "which", "values")]
        return self.open[shard]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """A row per value and a column per hash, 0 for grams never seen. The rows are ``seen``
        and, but for the longest grams, ``before``, ``total`` and ``taken`` (see ``_count``)."""
        order = np.argsort(hashes)
        out = np.zeros((self.columns, len(hashes)))
        for shard, a, _, keys in _ranges(hashes[order], self.model.bits):
            high, low, which, values = self._arrays(shard)
            first, last = _halves(keys)
            place = np.searchsorted(high, first)
            left = np.arange(len(keys))
            while len(left):  # again only for the few keys whose first half others share
                left = left[place[left] < len(high)]
                left = left[high[place[left]] == first[left]]
                found = low[place[left]] == last[left]
                known = left[found]
                out[:, order[a + known]] = values[:, which[place[known]]]
                left = left[~found]
                place[left] += 1
        return out


def _count(texts: DataFrame, model: Model, length: int) -> Model:
    """Count all grams of ``length`` words and write them as sorted arrays.

    The longest grams have one value: how often they were ``seen``. Shorter ones also have the
    number of different words ``before`` them, the ``total`` count of the grams that continue
    them, and how much the discounts have ``taken`` from those. All three are sums over distinct
    longer grams. Each place where a longer gram stands adds an equal share of it, so the texts
    can be read in any order and no list of the longer grams is shuffled again.
    """
    bits, columns = model.bits, 1 if length == model.order else 4

    def shares(tokens: _Tokens, longer: _Grams) -> tuple[np.ndarray, np.ndarray]:
        grams = tokens.grams(length + 1)
        keys, start = grams[length - 1]
        found = longer.find(grams[length][0])
        count = found[min(1, len(found) - 1)]
        taken = np.array(model.levels[length + 1].discounts)[np.minimum(count, 3).astype(int)]
        # A gram's continuation ends one token later; that of a text's start, at its first token.
        following = np.stack((count, taken)) / found[0]
        sums = np.zeros((4, len(keys) + len(tokens.first)))
        sums[0, : len(keys)] = 1
        sums[1, : len(keys)] = 1 / found[0]
        sums[2:, : len(keys) - 1] = following[:, 1:]
        sums[2:, tokens.first + tokens.size - 1] = 0
        sums[2:, len(keys) :] = following[:, tokens.first]
        return np.append(keys, np.full(len(tokens.first), start)), sums

    def run(batches) -> Iterator[pa.RecordBatch]:
        longer = _Grams(model, length + 1)
        held, size = [], 0
        for batch in chunks(batches, "text"):
            tokens = _Tokens(batch["text"])
            if length == model.order:
                keys = tokens.grams(length)[-1][0]
                held.append(_summed(keys, np.ones((1, len(keys)))))
            else:
                held.append(_summed(*shares(tokens, longer)))
            size += len(held[-1][0])
            if size >= BUFFER:
                yield _packed(*_summed(*_joined(held)), bits)
                held, size = [], 0
        if held:
            yield _packed(*_summed(*_joined(held)), bits)

    def merge(part: pa.Table) -> pa.Table:
        keys, sums = _summed(*_unpacked(part, columns))
        sums[:3] = np.rint(sums[:3])
        sums[3:] = np.round(sums[3:], 4)
        which, values = _distinct(sums)
        base = f"{model.root}/{length}-{part['shard'][0].as_py()}"
        high, low = _halves(keys)
        for name, array in (("high", high), ("low", low), ("which", which), ("values", values)):
            save(f"{base}-{name}.npy", array)
        count = sums[min(1, columns - 1)]
        small = [int((count == n).sum()) for n in (1, 2, 3, 4)]
        row = [int((count > 0).sum()), int((sums[0] > 0).sum()), float(sums[0].sum()), float(count.sum()), *small]
        return pa.table({name.split()[0]: [x] for name, x in zip(_SUMMARY.split(", "), row)})

    # A row without grams for every range, so that each has its arrays.
    none = texts.sparkSession.range(1 << bits).select(
        F.col("id").cast("int").alias("shard"), F.lit(0).alias("size"), F.lit(b"").alias("keys"), F.lit(b"").alias("sums")
    )
    parts = texts.mapInArrow(run, _PART).unionByName(none).groupBy("shard").applyInArrow(merge, _SUMMARY)
    s = parts.agg(*(F.sum(name).alias(name) for name in parts.columns)).first()
    discounts = _discounts(s["ones"], s["twos"], s["threes"], s["fours"])
    more = s["size"] - s["ones"] - s["twos"]
    rest = discounts[1] * s["ones"] + discounts[2] * s["twos"] + discounts[3] * more
    level = Level(s["total"], rest / (s["total"] or 1), discounts)
    levels = (*model.levels[:length], level, *model.levels[length + 1 :])
    return Model(model.root, bits, model.order, int(s["tokens"]), s["vocabulary"], levels)


def _joined(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, sums = zip(*held)
    return np.concatenate(keys), np.concatenate(sums, axis=1)


def _distinct(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct columns of ``sums``, and which of them each column is. Most grams are rare and
    share their few values with many others, so this takes a fraction of the room."""
    code = np.zeros(sums.shape[1], np.uint64)
    for row in sums:
        code = mix(code * _STEP + row.view(np.uint64))
    _, at, which = np.unique(code, return_index=True, return_inverse=True)
    return which.astype(np.min_scalar_type(len(at))), sums[:, at]


def _discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """What modified Kneser-Ney smoothing takes from counts of 0, 1, 2 and more, from how many
    grams were seen once to four times. Few data fall back on fixed values."""
    if not min(n1, n2, n3, n4):
        return (0.0, 0.5, 1.0, 1.5)
    y = n1 / (n1 + 2 * n2)
    raw = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return (0.0, *(min(max(d, 0.1), k) for k, d in enumerate(raw, 1)))


def train(docs: DataFrame, text_col: str = "text", order: int = 3) -> Model:
    """Count the grams of up to ``order`` words (at least 2) of all texts and write the model under
    the session's checkpoint folder.

    Tokens are words split at white space, A-Z lower-cased, and an end after each text; NULL and
    empty texts have only the end. Grams are known by 64-bit hashes, whatever their number. The
    texts are read once per length, the longest first. Counts are summed within each task and then
    by ranges of the hash space, whose number follows the size of the texts, so a frequent gram
    costs no more than a rare one. The driver sees a few totals per length.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    texts = docs.select(F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(1, (size // RANGE_BYTES).bit_length())
    model = Model(new_run_dir(docs.sparkSession, "ngram-model"), bits, order, levels=(None,) * (order + 1))
    for length in range(order, 0, -1):
        model = _count(texts, model, length)
    return model


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log probability of every text: ``id_col``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``base_score`` (single words, each count raised by a half) and ``score`` (the
    model), both the log10 of the whole text's probability.

    The perplexity of a text is ``10 ** (-score / n_tokens)``. A word never seen gets an equal
    share of what the discounts leave over. A NULL text is an empty one: just the end.
    """

    def minus_discount(count: np.ndarray, level: Level) -> np.ndarray:
        return count - np.array(level.discounts)[np.minimum(count, 3).astype(int)]

    def probabilities(tokens: _Tokens, grams: list[_Grams]) -> tuple[np.ndarray, ...]:
        hashes = tokens.grams(model.order)
        found = [of.find(np.append(*pair)) for of, pair in zip(grams, hashes)]
        seen = found[0][0, :-1]
        base = (seen + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1))
        if not model.tokens:
            return seen, base, np.ones(len(seen))
        level = model.levels[1]
        full = minus_discount(found[0][1, :-1], level) / level.total + level.rest / (model.vocabulary + 1)
        for shorter, longer, level in zip(found, found[1:], model.levels[2:]):
            total, taken = (tokens.after(row[:-1], row[-1]) for row in shorter[2:])
            count = longer[min(1, len(longer) - 1), :-1]
            known = total > 0
            mixed = (minus_discount(count, level) + taken * full) / np.where(known, total, 1)
            full = np.where(known, mixed, full)
        return seen, base, full

    def run(batches):
        grams = [_Grams(model, n) for n in range(1, model.order + 1)]
        for batch in chunks(batches, "text"):
            tokens = _Tokens(batch["text"])
            seen, base, full = probabilities(tokens, grams)
            columns = {
                "id": batch["id"],
                "n_tokens": tokens.size,
                "n_known": np.add.reduceat(seen > 0, tokens.first, dtype=np.int64),
                "base_score": np.add.reduceat(np.log10(base), tokens.first),
                "score": np.add.reduceat(np.log10(full), tokens.first),
            }
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    scored = rows.mapInArrow(run, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumnRenamed("id", id_col)
