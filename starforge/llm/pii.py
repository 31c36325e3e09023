"""Personal data in texts: fixed patterns, and spans found by a semi-Markov random field."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.texts import chunks

KINDS = ("email", "ip", "card", "phone")

#: Tokens that one entity can have.
MAX_TOKENS = 16
#: Regions of each sort that the model is fitted on.
SAMPLE = 120

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"[^\W_]+|\s+|.", re.DOTALL)
#: Neighbouring words with a digit or ``@`` in each.
_REGION = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*(?:\s[^\s0-9@]*+[0-9@]\S*)*")


def luhn(digits: str) -> bool:
    """Whether the last digit is right by the checksum that card numbers carry."""
    doubled = "".join(str(2 * int(d)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(map(int, doubled))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = len(before.rstrip(_LOCAL)) + free
        domain = _DOMAIN.match(text, at + 1)
        free = at + 1
        if start < at and domain:
            free = domain.end()
            yield start, free
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Emails, IP addresses, card and phone numbers: kind, start and end in characters, sorted by
    kind in the order of ``KINDS`` and by start. Matches of one kind do not overlap."""
    found = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


@dataclass
class Lattice:
    """Ways to cut a region: into single tokens that are no entity, and ``spans`` (start and end
    token, features) that may be one. ``edges`` are the tokens' places in the text."""

    edges: list[int]
    spans: list[tuple[int, int, np.ndarray]]


def lattice(text: str, start: int, end: int) -> Lattice:
    edges = [start, *(m.end() for m in _TOKEN.finditer(text, start, end))]
    spans = []
    for i, a in enumerate(edges[:-1]):
        if not (text[a].isalnum() or text[a] in "+("):
            continue
        for j in range(i + 1, min(i + MAX_TOKENS, len(edges) - 1) + 1):
            b = edges[j]
            if text[b - 1].isalnum() and ("@" in text[a:b] or sum(c.isdigit() for c in text[a:b]) >= 4):
                spans.append((i, j, _features(text, a, b)))
    return Lattice(edges, spans)


def _features(text: str, start: int, end: int) -> np.ndarray:
    """What the model sees of a whole candidate span and of the characters beside it."""
    span = text[start:end]
    digits = re.sub("[^0-9]", "", span)
    parts = span.split(".")
    letters = any(c.isalpha() for c in span)
    local, _, domain = span.partition("@")
    return np.array([
        1,
        span.count("@") == 1,
        bool(local and "." in domain and domain[-1].isalnum()),
        letters,
        span[0] == "+",
        len(parts) == 4 and all(p.isdecimal() and len(p) <= 3 and int(p) <= 255 for p in parts),
        13 <= len(digits) <= 19,
        8 <= len(digits) <= 15,
        13 <= len(digits) <= 19 and luhn(digits),
        not letters and bool(re.fullmatch(r"[0-9]+(?:[ -][0-9]+)*", span)),
        not letters and bool(re.search(r"[()]", span)),
        start > 0 and text[start - 1] in "+.@-_%",
        end < len(text) and text[end] == "@",
        end + 1 < len(text) and text[end] in ".-" and text[end + 1].isalnum(),
        min(len(span), 40) / 40,
    ], float)


@dataclass
class Model:
    """Weights of the features for each kind, and of each kind after each other (0: no entity)."""

    weights: np.ndarray
    after: np.ndarray

    def _incoming(self, cut: Lattice) -> list[list[tuple[int, int, float, int]]]:
        """For each place the segments that end there: start, kind, score and number of the span."""
        incoming = [[(j - 1, 0, 0.0, -1)] if j else [] for j in range(len(cut.edges))]
        for number, (i, j, features) in enumerate(cut.spans):
            for kind, score in enumerate((self.weights @ features).tolist(), 1):
                incoming[j].append((i, kind, score, number))
        return incoming

    def best(self, cut: Lattice) -> list[tuple[int, int, int]]:
        """The entities of the most probable segmentation: kind, start and end token."""
        after = self.after.tolist()
        score = [[(0.0 if k == 0 else -math.inf, None) for k in range(5)]]
        for j, segments in enumerate(self._incoming(cut)[1:], 1):
            row = [(-math.inf, None)] * 5
            for i, kind, value, _ in segments:
                for k, (before, _) in enumerate(score[i]):
                    total = before + after[k][kind] + value
                    if total > row[kind][0]:
                        row[kind] = (total, (i, k))
            score.append(row)
        found, j = [], len(score) - 1
        kind = max(range(5), key=lambda k: score[j][k][0])
        while j:
            i, before = score[j][kind][1]
            if kind:
                found.append((kind, i, j))
            j, kind = i, before
        return found[::-1]

    def expected(self, cut: Lattice) -> tuple[float, np.ndarray, np.ndarray]:
        """Log of the summed weight of all segmentations, and the mean features and successions."""
        incoming, n = self._incoming(cut), len(cut.edges)
        ahead, back = np.full((n, 5), -np.inf), np.full((n, 5), -np.inf)
        ahead[0, 0], back[-1] = 0, 0
        for j in range(1, n):
            for i, kind, score, _ in incoming[j]:
                total = np.logaddexp.reduce(ahead[i] + self.after[:, kind]) + score
                ahead[j, kind] = np.logaddexp(ahead[j, kind], total)
        whole = np.logaddexp.reduce(ahead[-1])
        features, after = np.zeros_like(self.weights), np.zeros_like(self.after)
        for j in range(n - 1, 0, -1):
            for i, kind, score, number in incoming[j]:
                rest = self.after[:, kind] + score + back[j, kind]
                back[i] = np.logaddexp(back[i], rest)
                share = np.exp(ahead[i] + rest - whole)
                after[:, kind] += share
                if kind:
                    features[kind - 1] += share.sum() * cut.spans[number][2]
        return whole, features, after


def _observed(cut: Lattice, entities: list[tuple[int, int, int]], shape: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Features and successions of one given segmentation."""
    spans = {(i, j): f for i, j, f in cut.spans}
    features, after, before, place = np.zeros(shape), np.zeros((5, 5)), 0, 0
    for kind, i, j in [*entities, (0, len(cut.edges) - 1, len(cut.edges) - 1)]:
        for _ in range(place, i):
            after[before, 0] += 1
            before = 0
        if kind:
            features[kind - 1] += spans[i, j]
            after[before, kind] += 1
            before, place = kind, j
    return features, after


def labelled(text: str) -> tuple[Lattice, list[tuple[int, int, int]]]:
    """The segmentation of a region that the fixed patterns give."""
    cut = lattice(text, 0, len(text))
    place, known = {e: i for i, e in enumerate(cut.edges)}, {(i, j) for i, j, _ in cut.spans}
    entities, free = [], 0
    for kind, a, b in sorted(pattern_spans(text), key=lambda s: s[1]):
        span = place.get(a, -1), place.get(b, -1)
        if span in known and span[0] >= free:
            entities.append((KINDS.index(kind) + 1, *span))
            free = span[1]
    return cut, entities


def fit(samples: list[str], rounds: int = 40, rate: float = 0.5, decay: float = 1e-3) -> Model:
    """Fit the model to what the fixed patterns find in sample regions, by maximum likelihood."""
    data = [labelled(text) for text in samples]
    width = len(_features("0", 0, 1))
    model = Model(np.zeros((4, width)), np.zeros((5, 5)))
    given = [_observed(cut, entities, model.weights.shape) for cut, entities in data]
    squares = [np.full_like(model.weights, 1e-6), np.full_like(model.after, 1e-6)]
    for _ in range(rounds if data else 0):
        slopes = [-decay * model.weights, -decay * model.after]
        for (cut, _), seen in zip(data, given):
            for slope, have, mean in zip(slopes, seen, model.expected(cut)[1:]):
                slope += (have - mean) / len(data)
        for values, slope, square in zip((model.weights, model.after), slopes, squares):
            square += slope**2
            values += rate * slope / np.sqrt(square)
    return model


def sample_regions(docs: DataFrame, text_col: str = "text") -> list[str]:
    """Up to ``SAMPLE`` different regions of at most 200 characters for each set of kinds that the
    patterns find in them, chosen by hash from all texts."""

    def run(batches):
        for batch in chunks(batches, "text"):
            found = {m[0] for text in batch["text"].to_pylist() for m in _REGION.finditer(text or "") if len(m[0]) <= 200}
            kinds = [",".join(sorted({span[0] for span in pattern_spans(region)})) for region in found]
            columns = [pa.array(list(found), pa.string()), pa.array(kinds, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["region", "kinds"])

    rows = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "region string, kinds string")
    order = Window.partitionBy("kinds").orderBy(F.xxhash64("region"), "region")
    chosen = rows.withColumn("n", F.dense_rank().over(order)).filter(F.col("n") <= SAMPLE).select("region").distinct()
    return sorted(r[0] for r in chosen.collect())


def personal_data(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in whole texts: ``id_col``, ``base`` (what the fixed patterns find) and
    ``spans`` (also what the model finds where no pattern matches).

    Both are arrays of ``kind``, ``start`` and ``end`` in characters, by kind as in ``KINDS`` and
    then by start. The model sees neighbouring words with a digit or ``@`` and chooses kinds and
    boundaries together. NULL and empty texts have no spans; each row gives one row.
    """

    def spans(text: str) -> tuple[list, list]:
        base = pattern_spans(text)
        ordered = sorted((start, end) for _, start, end in base)
        starts, reach = [start for start, _ in ordered], list(accumulate((end for _, end in ordered), max))
        more = []
        for m in _REGION.finditer(text):
            cut = lattice(text, *m.span())
            for kind, i, j in model.best(cut) if cut.spans else ():
                a, b = cut.edges[i], cut.edges[j]
                before = bisect_left(starts, b)
                if not before or reach[before - 1] <= a:
                    more.append((KINDS[kind - 1], a, b))
        return base, sorted(base + more, key=lambda s: (KINDS.index(s[0]), s[1]))

    def run(batches):
        for batch in chunks(batches, "text"):
            both = [spans(text or "") for text in batch["text"].to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            columns = [
                pa.array([[dict(zip(("kind", "start", "end"), s)) for s in found] for found in side], kind)
                for side in zip(*both)
            ]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], ["id", "base", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = "array<struct<kind: string, start: int, end: int>>"
    found = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, base {kind}, spans {kind}")
    return found.withColumnRenamed("id", id_col)
