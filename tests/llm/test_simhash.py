"""SimHash groups against brute force on small made-up texts."""

import random
import re

import pytest
import xxhash

from starforge.llm import simhash


def brute_print(text, shingle):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i : i + shingle] for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, distance):
    group = {i: i for i in prints}
    for i in sorted(prints):
        for j in sorted(prints):
            if (prints[i] ^ prints[j]).bit_count() <= distance and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if v == old else v for k, v in group.items()}
    return group


def test_groups_match_brute_force(spark):
    rnd = random.Random(4)
    texts = [None, "", " \n", "One", "one two\tTHREE", "Été É a b c d", "word " * 3000]
    for _ in range(12):
        words = [rnd.choice("abcdefghij") * rnd.randint(1, 4) for _ in range(rnd.randint(20, 200))]
        for _ in range(6):
            copy = list(words)
            copy[rnd.randrange(len(copy))] = "changed"
            texts.append(rnd.choice([" ", "\n"]).join(copy))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows + [(None, "no id", "x")], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(df).collect()}
    prints = {i: brute_print(t, 4) for i, t, _ in rows}
    groups = brute_groups(prints, 4)
    assert got == {i: (prints[i], groups[i]) for i in prints}
    kept = simhash.one_per_group(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(groups.values()))


@pytest.mark.parametrize("blocks_for", [1, 10**6, 10**9])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, blocks_for):
    monkeypatch.setattr(simhash, "NODE_SIZE", 16)
    rnd = random.Random(8)
    codes = {rnd.getrandbits(64) for _ in range(60)}
    for center in list(codes)[:6]:
        codes |= {center ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 6))) for _ in range(40)}
    df = spark.createDataFrame([(c - (c >> 63 << 64),) for c in codes], "code long")
    masks = simhash._keys(blocks_for, 4)
    monkeypatch.setattr(simhash, "_keys", lambda rows, distance: masks)
    links = [(r.src % 2**64, r.dst % 2**64) for r in simhash.near_links(df, 4).collect()]
    group = {c: c for c in codes}
    for a, b in links:
        assert a in codes and b in codes
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {k: new if v == old else v for k, v in group.items()}
    assert group == brute_groups({c: c for c in codes}, 4)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(df).count() == 0 and simhash.one_per_group(df).count() == 0


def test_rows_that_share_an_id_are_one_document(spark):
    far = "nothing here is like any of the others at all"
    rows = [(1, "a b c d e", 1), (1, "a b c d e", 1), (1, None, 2), (2, "a b c d e", 3), (2, "a b c d e", 3), (3, far, 4)]
    df = spark.createDataFrame([*rows, (None, far, 5), (None, far, 5)], "doc_id long, text string, rows int")
    kept = simhash.one_per_group(df)
    assert kept.columns == df.columns
    got = sorted(map(tuple, kept.collect()), key=str)
    assert got == sorted([rows[0], rows[5], (None, far, 5), (None, far, 5)], key=str)
