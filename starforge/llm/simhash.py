"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index."""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.texts import WHITE_SPACE, chunks, lists, signed, split_words
from starforge.operators.graph import connected_components
from starforge.session import stored

#: Fingerprints below one upper node of the index.
NODE_SIZE = 512
#: Fingerprints that share one key on average, above which keys of more bits are used.
KEY_ROWS = 2048


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = 4) -> DataFrame:
    """``id`` and 64-bit ``fingerprint`` of each document.

    Shingles are runs of ``shingle`` words (split at white space, A-Z lower-cased, joined by one
    space); repeats count. A bit of the fingerprint is set if it is set in over half of the
    shingles' XXH64 hashes. A text with fewer words is one shingle; one without words, or NULL,
    gets fingerprint 0.
    """

    def run(batches):
        for batch in chunks(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(signed(_simhash(batch["text"], shingle)))], ["id", "fingerprint"]
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _simhash(texts: pa.Array, shingle: int) -> np.ndarray:
    words = split_words(texts, WHITE_SPACE, lower=True)
    # Copy the words to a buffer where one space follows each, so that a shingle is one slice.
    size = words.end - words.start + 1
    new_start = np.cumsum(size) - size
    joined = np.full(int(size.sum()), 0x20, np.uint8)
    kept = np.ones(len(joined), bool)
    kept[new_start + size - 1] = False
    joined[kept] = words.data[~WHITE_SPACE[words.data]]
    data = joined.tobytes()

    count = words.per_text()
    first_word = np.cumsum(count) - count
    shingles = np.where(count >= shingle, count - shingle + 1, np.minimum(count, 1))
    text = np.repeat(np.arange(len(count)), shingles)
    first = np.arange(len(text)) - np.repeat(np.cumsum(shingles) - shingles - first_word, shingles)
    last = first + np.minimum(count, shingle)[text] - 1

    votes = np.zeros((len(count), 64), np.int64)
    for i in range(0, len(text), 1 << 16):
        part = slice(i, i + (1 << 16))
        begin, end = new_start[first[part]], new_start[last[part]] + size[last[part]] - 1
        hashes = [xxhash.xxh64_intdigest(data[a:b], 42) for a, b in zip(begin.tolist(), end.tolist())]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        seen, at = np.unique(text[part], return_index=True)
        for i_text, a, b in zip(seen.tolist(), at.tolist(), [*at[1:].tolist(), len(bits)]):
            votes[i_text] += bits[a:b].sum(0, dtype=np.int64)
    bits = votes * 2 > shingles[:, None]
    return np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel().astype(np.uint64)


def _gray_rank(code: np.ndarray) -> np.ndarray:
    """Position of a code in the Gray sequence, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code ^ (code >> np.uint64(shift))
    return code


def _keys(rows: int, distance: int) -> list[int]:
    """Bit masks such that two fingerprints within ``distance`` bits agree on at least one whole mask.

    The 64 bits are cut into blocks of which ``distance`` at most can differ; each choice of the
    others is a mask. More blocks give masks of more bits, which many fingerprints rarely share.
    """
    blocks = distance + 1
    while rows > KEY_ROWS << (64 * (blocks - distance) // blocks) and comb(blocks + 1, distance) <= 100:
        blocks += 1
    edge = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << edge[i + 1]) - (1 << edge[i]) for i in range(blocks)]
    return [sum(chosen) for chosen in combinations(parts, blocks - distance)]


def _index(codes: DataFrame, masks: list[int]) -> DataFrame:
    """Upper nodes over the fingerprints in ``code``: for each mask, fingerprints sorted by the
    masked bits and then by Gray rank, cut into runs. A node holds the bits that all its
    fingerprints share (``shared``), their values (``pattern``) and the fingerprints."""

    def ranked(batches):
        for batch in batches:
            code = batch["code"].to_numpy().view(np.uint64)
            for k, mask in enumerate(masks):
                rest = _gray_rank(code & np.uint64(~mask & (2**64 - 1)))
                columns = {
                    "mask": np.full(len(code), k, np.int32),
                    "key": signed(code & np.uint64(mask)),
                    "rank": signed(rest ^ np.uint64(1 << 63)),  # keeps the order as signed values
                    "code": signed(code),
                }
                yield pa.RecordBatch.from_pydict(columns)

    def cut(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            mask, key, code = (batch[c].to_numpy() for c in ("mask", "key", "code"))
            new = np.concatenate(([True], (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])))
            place = np.arange(len(new))
            at = np.flatnonzero((place - np.maximum.accumulate(np.where(new, place, 0))) % NODE_SIZE == 0)
            common = np.bitwise_and.reduceat(code, at)
            shared = ~(np.bitwise_or.reduceat(code, at) ^ common)
            columns = {
                "mask": mask[at],
                "key": key[at],
                "first": code[at],
                "shared": shared,
                "pattern": common & shared,
                "codes": lists(batch["code"], np.diff(np.append(at, len(new)))),
            }
            yield pa.RecordBatch.from_pydict(columns)

    rows = codes.mapInArrow(ranked, "mask int, key long, rank long, code long")
    rows = rows.repartitionByRange("mask", "key", "rank").sortWithinPartitions("mask", "key", "rank")
    return rows.mapInArrow(
        cut, "mask int, key long, first long, shared long, pattern long, codes array<long>"
    )


def _links(codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all pairs within ``distance``, one each at most."""
    bits = codes.view(np.uint64)
    row, col = np.nonzero(np.bitwise_count(bits[:, None] ^ bits[None, :]) <= distance)
    label = np.arange(len(codes))
    if len(row) > len(codes):
        at = np.searchsorted(row, label)
        while True:
            lower = np.minimum.reduceat(label[col], at)
            lower = lower[lower]
            if np.array_equal(lower, label):
                break
            label = lower
    moved = label != np.arange(len(codes))
    return codes[moved], codes[label[moved]]


def near_links(codes: DataFrame, distance: int) -> DataFrame:
    """Links (``src``, ``dst``) that connect the same fingerprints (column ``code``, distinct) as
    all pairs that differ in at most ``distance`` bits.

    Nodes of the index meet if they have the same key. A pair of nodes is dropped as a whole if
    the bits that both share already differ too often. Only the remaining ones are compared
    fingerprint by fingerprint, ``2 * NODE_SIZE`` at a time, so a large group of close
    fingerprints becomes many tasks' work.
    """
    index = stored(_index(codes, _keys(codes.count(), distance)), "gray-index")
    other = index.select("mask", "key", *[F.col(c).alias(f"o_{c}") for c in index.columns[2:]])
    both_share = F.col("shared").bitwiseAND(F.col("o_shared"))
    differing = F.bit_count(F.col("pattern").bitwiseXOR(F.col("o_pattern")).bitwiseAND(both_share))
    same = F.col("first") == F.col("o_first")
    pairs = (
        index.join(other, ["mask", "key"])
        .filter((F.col("first") < F.col("o_first")) | (same & (F.size("codes") > 1)))
        .filter(differing <= distance)
        .select("codes", F.when(~same, F.col("o_codes")).alias("o_codes"))
    )

    def compare(batches):
        for batch in batches:
            found = [_links(np.empty(0, np.int64), distance)]
            for codes, others in zip(batch["codes"], batch["o_codes"]):
                block = codes.values.to_numpy()
                if others.is_valid:
                    block = np.concatenate((block, others.values.to_numpy()))
                found.append(_links(block, distance))
            src, dst = (np.concatenate(side) for side in zip(*found))
            yield pa.RecordBatch.from_pydict({"src": src, "dst": dst})

    return pairs.mapInArrow(compare, "src long, dst long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """Group documents whose fingerprints are linked: ``id_col``, ``fingerprint`` (long) and
    ``component_id``, the smallest id reachable over links of at most ``distance`` differing bits.

    Equal fingerprints are one node of the graph, however many documents have them. Documents
    without words all have fingerprint 0 and are linked like any other. A row that repeats an id
    gives a row of its own; rows without an id are left out.
    """
    prints = stored(fingerprints(docs.filter(F.col(id_col).isNotNull()), id_col, text_col, shingle), "simhash")
    codes = stored(
        prints.groupBy(F.col("fingerprint").alias("code")).agg(F.min("id").alias("low")), "simhash-codes"
    )
    groups = connected_components(codes.select(F.col("code").alias("id")), near_links(codes.select("code"), distance))
    placed = stored(codes.join(groups, codes["code"] == groups["id"]).select("code", "low", "component"), "simhash-groups")
    lowest = placed.groupBy("component").agg(F.min("low").alias("component_id"))
    by_code = placed.join(lowest, "component").select(F.col("code").alias("fingerprint"), "component_id")
    return prints.join(by_code, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents, of each group of near duplicates only the one with the smallest id.

    Rows without an id are kept. Rows that share an id are one document: it stays if any of them
    stands for its group, with the row whose text comes first (NULL last; of rows with equal
    texts, any). ``options`` are those of ``near_duplicates``.
    """
    groups = near_duplicates(docs, id_col, text_col, **options)
    by_id = groups.groupBy(F.col(id_col).alias("id")).agg(
        F.count("*").alias("rows"), F.max(F.col(id_col) == F.col("component_id")).alias("stays")
    )
    changed = stored(by_id.filter("rows > 1 or not stays"), "near-duplicate-rows")
    others = docs.join(changed, docs[id_col] == changed["id"], "left_anti")
    again = changed.filter("stays")
    rows = docs.join(again, docs[id_col] == again["id"], "left_semi")
    first = F.min_by(F.struct(*(rows[c] for c in docs.columns)), F.struct(rows[text_col].isNull(), rows[text_col]))
    return others.union(rows.groupBy(rows[id_col].alias("id")).agg(first.alias("row")).select("row.*"))
