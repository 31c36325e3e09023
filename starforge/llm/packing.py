"""Pack tokenised documents into training sequences of a fixed length, as few as possible.

How often each length occurs is a table of at most ``capacity`` rows, whatever the corpus. The
packing is planned on it alone: patterns of few documents that fill a sequence exactly get repeat
counts by non-negative least squares, and best fit packs what rounding leaves. The plan says which
lengths each sequence holds. Documents are then numbered in order of length, and the number tells
each one its place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.tokens import Encoder, read_ranks
from starforge.operators.numbering import numbered, spare_name
from starforge.session import stored

#: Patterns that one round of the fit adds.
ADDED = 64
#: The fit ends when the counts it misses are this share of all, or after as many rounds in which
#: it gets no better.
CLOSE_ENOUGH, PATIENCE = 1e-3, 5


def token_pieces(
    docs: DataFrame, vocabulary: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's token ids and a closing ``end_id``, in pieces of at most ``capacity``.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (ids before the piece), ``length`` and
    ``ids`` (little-endian unsigned 32-bit numbers). Only a document that is longer than
    ``capacity`` is cut; then all pieces but the first are full. ``vocabulary`` is the path of a
    file of ranked tokens. NULL counts as an empty text, whose only id is ``end_id``.
    """
    ranks = read_ranks(vocabulary)

    def run(batches):
        encoder = Encoder(ranks)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                rows = []
                for at, text in enumerate(part["text"].to_pylist()):
                    ids = np.append(encoder.encode(text or ""), np.uint32(end_id)).astype("<u4")
                    starts = [0, *range((len(ids) - 1) % capacity + 1, len(ids), capacity)]
                    for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                        rows.append((at, piece, a, b - a, ids[a:b].tobytes()))
                at, piece, start, length, ids = zip(*rows)
                columns = [
                    part["id"].take(pa.array(at)),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(ids, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids binary")
    return found.withColumnRenamed("id", id_col)


def _patterns(present: np.ndarray, capacity: int) -> np.ndarray:
    """All sets of up to three of the lengths that add up to ``capacity``, 0 for no document."""
    usable = np.zeros(capacity + 1, bool)
    usable[present] = usable[0] = True
    found = []
    for a in np.flatnonzero(usable[: capacity // 3 + 1]):
        b = np.arange(a, (capacity - a) // 2 + 1)
        c = capacity - a - b
        both = usable[b] & usable[c]
        found.append(np.column_stack((np.full(both.sum(), a), b[both], c[both])))
    return np.concatenate(found)


def _fit(patterns: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and how often to use each, so that the lengths used are closest to ``count`` in
    the sense of least squares and no pattern is used less than never.

    Each round adds patterns whose lengths are short the most, solves for all patterns in use and
    drops those that come out negative.
    """
    chosen, repeats = np.empty(0, np.int64), np.empty(0)
    uses, products = np.zeros((0, len(count))), np.zeros((0, 0))
    best, since = (np.inf, chosen, repeats), 0
    while since < PATIENCE:
        missing = count - repeats @ uses
        error = missing @ missing
        since = 0 if error < best[0] else since + 1
        best = min(best, (error, chosen, repeats), key=lambda x: x[0])
        if np.abs(missing).sum() <= CLOSE_ENOUGH * count.sum():
            break
        gain = missing[patterns].sum(1)
        gain[chosen] = 0
        taken, new = np.zeros(len(count), bool), []
        for p in np.argsort(-gain, kind="stable")[: 16 * ADDED]:
            lengths = patterns[p][patterns[p] > 0]
            if gain[p] > 1e-6 and len(new) < ADDED and not taken[lengths].any():
                taken[lengths] = True
                new.append(p)
        if not new:
            break
        rows = np.zeros((len(new), len(count)))
        np.add.at(rows, (np.arange(len(new))[:, None], patterns[new]), 1.0)
        rows[:, 0] = 0
        cross = rows @ uses.T
        products = np.block([[products, cross.T], [cross, rows @ rows.T]])
        uses, chosen = np.concatenate((uses, rows)), np.concatenate((chosen, new))
        while True:
            repeats = np.linalg.solve(products + 1e-9 * np.eye(len(products)), uses @ count)
            kept = repeats > 0
            if kept.all():
                break
            uses, chosen, products = uses[kept], chosen[kept], products[np.ix_(kept, kept)]
    return best[1], best[2]


def _best_fit(count: np.ndarray, capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Sequences for ``count`` documents of each length, longest first, each put where it leaves
    the least room. Equal sequences are one entry: their number, and ``(length, documents)``."""
    groups: dict[int, list] = {}  # by the room left
    full = []

    def put(room: int, number: int, held: list) -> None:
        if number and room:
            groups.setdefault(room, []).append((number, held))
        elif number:
            full.append((number, held))

    for length in np.flatnonzero(count)[::-1].tolist():
        left = int(count[length])
        while left:
            room = min((r for r in groups if r >= length), default=None)
            if room is None:
                room, held = capacity, []
                number = -(-left // (capacity // length))
            else:
                number, held = groups[room].pop()
                if not groups[room]:
                    del groups[room]
            most = room // length
            filled = min(number, left // most)
            rest = left - filled * most if filled < number else 0
            put(room - most * length, filled, [*held, (length, most)])
            put(room - rest * length, 1 if rest else 0, [*held, (length, rest)])
            put(room, number - filled - (rest > 0), held)
            left -= filled * most + rest
    return full + [group for same in groups.values() for group in same]


def plan(count: np.ndarray, capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Sequences that hold ``count[n]`` documents of each length ``n``: how many there are of each
    kind, and the ``(length, documents)`` that such a sequence holds."""
    left = count.astype(np.int64)
    planned = []
    if left.any():
        patterns = _patterns(np.flatnonzero(count), capacity)
        chosen, repeats = _fit(patterns, count.astype(float)) if len(patterns) else ([], np.empty(0))
        for p, times in zip(patterns[chosen], np.floor(repeats + 1e-6).astype(np.int64)):
            lengths, each = np.unique(p[p > 0], return_counts=True)
            times = min(int(times), *(left[lengths] // each).tolist())
            if times:
                left[lengths] -= times * each
                planned.append((times, list(zip(lengths.tolist(), each.tolist()))))
    return planned + _best_fit(left, capacity)


def _slots(planned: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """The plan by document: runs of documents, in order of length, that fill the same kind of
    place. Columns: first document, documents per sequence, first sequence, first offset, length."""
    rows, sequence = [], 0
    for number, held in planned:
        offset = 0
        for length, each in held:
            rows.append((number * each, each, sequence, offset, length))
            offset += length * each
        sequence += number
    slots = np.array(rows, np.int64).reshape(-1, 5)
    slots = slots[np.argsort(slots[:, 4], kind="stable")]
    slots[:, 0] = np.cumsum(slots[:, 0]) - slots[:, 0]
    return slots


def packed(pieces: DataFrame, capacity: int, length_col: str = "length", tie_cols: tuple[str, ...] = ()) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece goes so that sequences of
    ``capacity`` tokens are as few as can be. Places in a sequence follow on without gaps from 0.

    Lengths must be from 1 to ``capacity``; rows with another length or none are an error. Equal
    rows are packed one by one. Among pieces of one length any may get any place; ``tie_cols``
    fix their order, so that a later run gives the same result, and deal out a frequent length
    among tasks.
    """
    sizes = pieces.groupBy(F.col(length_col).alias("length")).count().toArrow()
    lengths = sizes["length"].to_pylist()
    if any(n is None or not 1 <= n <= capacity for n in lengths):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    count = np.zeros(capacity + 1, np.int64)
    count[lengths] = sizes["count"].to_numpy()
    slots = _slots(plan(count, capacity))

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(number: pd.Series) -> pd.DataFrame:
        number = number.to_numpy()
        first, each, sequence, offset, length = slots[np.searchsorted(slots[:, 0], number, "right") - 1].T
        turn, seat = np.divmod(number - first, each)
        return pd.DataFrame({"sequence_id": sequence + turn, "offset": offset + seat * length})

    at = spare_name(pieces, "at")
    rows = numbered(pieces, [length_col, *tie_cols], at)
    return rows.withColumn(at, place(at)).select(*[F.col(f"`{c}`") for c in pieces.columns], f"{at}.*")


def packed_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id") -> DataFrame:
    """All documents as token pieces with their places, and ``ids_crc32``, a checksum of each
    piece's ids. The ids themselves are left to ``token_pieces``, which gives the same pieces."""
    pieces = token_pieces(docs, vocabulary, capacity, end_id, id_col)
    pieces = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-pieces")
    return packed(pieces, capacity, tie_cols=(id_col, "piece", "ids_crc32"))
