"""Token ids against the reference tokenizer, and packings against their own rules."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starforge.llm import packing, tokens


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_long_and_odd_texts_have_the_ids_of_the_whole(monkeypatch, vocabulary, reference):
    rnd = random.Random(2)
    encoder = tokens.Encoder(tokens.read_ranks(vocabulary))
    texts = ["", "<|endoftext|> a", " " * 200_000, "a" + "\n" * 150_000 + "b", " \t" * 3000, "x" * 50_000]
    texts += ["".join(rnd.choice("ab1' \n\t.é  語sl\x85") for _ in range(rnd.randint(1, 3000))) for _ in range(300)]
    texts.append("é two  words. " * 2000)
    monkeypatch.setattr(tokens, "BLOCK", 50)
    for text in texts:
        assert encoder.encode(text).tolist() == reference(text)


def check_packing(rows, capacity):
    """Places follow on from 0 in every sequence; returns the number of sequences."""
    held = defaultdict(list)
    for sequence, offset, length in rows:
        held[sequence].append((offset, length))
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(held)


@pytest.mark.parametrize("kind", ["many short", "over half", "one length", "mixed"])
def test_packing_needs_hardly_more_than_the_least(spark, kind):
    rnd = random.Random(kind)
    draw = {
        "many short": lambda: rnd.choice([1, 1, 2, 3, 5, 8]),
        "over half": lambda: rnd.randint(33, 64),
        "one length": lambda: 20,
        "mixed": lambda: min(64, 1 + int(rnd.expovariate(1 / 20))),
    }[kind]
    lengths = [draw() for _ in range(3000)]
    df = spark.createDataFrame([(n, "x", 0) for n in lengths], "length int, AT string, offset_ int").repartition(7)
    got = packing.packed(df, 64).collect()
    assert sorted(r.length for r in got) == sorted(lengths)
    used = check_packing([(r.sequence_id, r.offset, r.length) for r in got], 64)
    least = {"over half": 3000, "one length": 1000}.get(kind, -(-sum(lengths) // 64))
    assert least <= used <= least * 1.01 + 1


def test_plan_covers_random_counts():
    rnd = np.random.default_rng(5)
    for capacity in (1, 2, 7, 30):
        for _ in range(30):
            count = rnd.integers(0, rnd.integers(1, 50), capacity + 1) * (rnd.random(capacity + 1) < 0.5)
            count[0] = 0
            seen = np.zeros_like(count)
            for number, held in packing.plan(count, capacity):
                assert number > 0 and sum(n * each for n, each in held) <= capacity
                for n, each in held:
                    seen[n] += number * each
            assert (seen == count).all()


def test_documents_round_trip(spark, vocabulary, reference):
    texts = {1: None, 2: "", 3: "One two three.", 4: "One two three.", 5: "word " * 100, 6: "w " * 63, 7: "é" * 500}
    df = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(3, texts[3], "x")], "doc_id long, text string, at string")
    whole = {i: [*reference(t or ""), 2] for i, t in texts.items()}
    pieces = packing.token_pieces(df, vocabulary, 64, 2).collect()
    joined = defaultdict(list)
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        if r.doc_id != 3:
            assert r.start == len(joined[r.doc_id]) and (r.length == 64 or r.piece == 0)
            joined[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert joined == {i: ids for i, ids in whole.items() if i != 3}
    got = packing.packed_documents(df, vocabulary, 64).collect()
    check_packing([(r.sequence_id, r.offset, r.length) for r in got], 64)
    assert sorted((r.doc_id, r.piece, r.ids_crc32) for r in got) == sorted(
        (r.doc_id, r.piece, zlib.crc32(r.ids)) for r in pieces
    )


def test_empty_table_and_bad_lengths(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed_documents(docs, vocabulary).count() == 0
    with pytest.raises(ValueError):
        packing.packed(spark.createDataFrame([(9,), (None,)], "length int"), 8)
