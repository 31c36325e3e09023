"""The vectorised word helpers against plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starforge.llm import texts

ODD = st.lists(st.none() | st.text(alphabet="aAbZ09 \n\t.é語\x00", max_size=30), max_size=8)


@settings(max_examples=200, deadline=None)
@given(ODD)
def test_words_match_regular_expressions(rows):
    for between, pattern, lower in (
        (texts.WHITE_SPACE, r"[^\x20\x09-\x0D]+", False),
        (texts.NOT_ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", True),
    ):
        words = texts.split_words(pa.array(rows, pa.string()), between, lower)
        got = [(t, words.data[a:b].tobytes()) for t, a, b in zip(words.text, words.start, words.end)]
        cased = [re.sub("[A-Z]+", lambda m: m[0].lower(), r or "") if lower else r or "" for r in rows]
        assert got == [(i, w.encode()) for i, r in enumerate(cased) for w in re.findall(pattern, r)]
        hashes = words.hashes()
        assert len(set(hashes.tolist())) == len({w for _, w in got})


def test_hashes_do_not_depend_on_position_or_chunk():
    long = "x" * (texts.CHUNK_BYTES + 5)
    rows = ["alpha beta", "beta " * 300_000 + "alpha", long + " beta " + long]
    words = texts.split_words(pa.array(rows), texts.WHITE_SPACE)
    by_word = {}
    for a, b, h in zip(words.start, words.end, words.hashes()):
        by_word.setdefault(words.data[a:b].tobytes(), set()).add(int(h))
    assert {len(v) for v in by_word.values()} == {1} and len(by_word) == 3


def test_filter_keeps_every_member(spark):
    rows = np.random.default_rng(1).integers(-(2**63), 2**63, 500)
    df = spark.createDataFrame([(int(x),) for x in rows], "h long")
    table = texts.hash_filter(df, "h", 16)
    assert texts.maybe_in(table, rows).all()
    assert texts.maybe_in(table, texts.mix(np.arange(10_000))).mean() < 0.02
