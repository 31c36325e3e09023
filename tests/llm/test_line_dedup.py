"""Removal of repeated passages, on small made-up texts."""

import random

import pyarrow as pa

from starforge.llm.line_dedup import line_chunks, without_repeated_chunks


def spans(text):
    _, first, last = line_chunks(pa.array([text]))
    return list(zip(first.tolist(), last.tolist()))


def long_runs(lines):
    """From each line with a character on, the shortest run of lines with over 50 words."""
    for a in (n for n, line in enumerate(lines) if line):
        for b in range(a, len(lines)):
            if len(" ".join(lines[a : b + 1]).split()) > 50:
                yield a, b
                break


def expected(docs):
    """The same rule written as loops: a passage stays where it is first met."""
    seen, out = set(), {}
    for i, text in sorted(docs.items()):
        lines = (text or "").split("\n")
        gone = set()
        for a, b in sorted({*(spans(text) if text else []), *long_runs(lines)}):
            chunk = "\n".join(lines[a : b + 1])
            if chunk in seen:
                gone |= set(range(a, b + 1))
            seen.add(chunk)
        out[i] = None if text is None else "\n".join(x for n, x in enumerate(lines) if n not in gone)
    return out


def test_chunks_cover_texts_and_survive_shifts():
    rnd = random.Random(1)
    passage = [f"line {rnd.random()}" for _ in range(30)]
    for before in range(1, 6):
        text = "\n".join([f"other {rnd.random()}" for _ in range(before)] + passage)
        got = spans(text)
        assert got[0][0] == 0 and got[-1][1] == before + 29
        assert all(b + 1 == c and b > a for (a, b), (c, _) in zip(got, got[1:]))
        inner = {(a - before, b - before) for a, b in got if a >= before + 3}
        assert inner and inner <= set(spans("\n".join(passage))) | inner and len(inner) >= 5
        assert len(inner & set(spans("\n".join(passage)))) >= len(inner) - 1
    assert spans("one line") == [] and spans("") == [] and spans("a\n\nb") == [(0, 2)]


def test_repeats_go_and_first_copies_stay(spark):
    rnd = random.Random(6)
    passages = [[f"{rnd.random()} é" for _ in range(12)] for _ in range(5)]
    docs = {0: None, 1: "", 2: "single", 3: "single", 4: "\n\n", 5: "x\ny", 6: "x\ny", 7: "a\r\nb\n", 8: "x\n\ny"}
    for i in range(10, 60):
        lines = [str(rnd.random()) for _ in range(rnd.randint(0, 5))] + rnd.choice(passages) + ["", "end"]
        docs[i] = "\n".join(lines * rnd.choice([1, 1, 3]))
    rows = [(i, t, i) for i, t in docs.items()] + [(None, docs[10], 0), (10, docs[10], 10)]
    df = spark.createDataFrame(rows, "doc_id long, text string, hash long")
    out = without_repeated_chunks(df)
    assert out.columns == df.columns
    got = out.collect()
    assert len(got) == len(rows)
    want = expected(docs) | {None: docs[10]}
    assert all(r.text == want[r.doc_id] for r in got)
    assert sum(len(t or "") for t in want.values()) < 0.6 * sum(len(t or "") for t in docs.values())
    assert without_repeated_chunks(df.limit(0)).count() == 0


def test_passages_of_few_lines_are_found_between_any_neighbours(spark):
    rnd = random.Random(3)

    def line(words):
        return " ".join(f"w{rnd.randrange(10**6)}" for _ in range(words))

    passages = [[line(60)], [line(26), line(27)], [line(20), line(20), line(20)]]
    docs = {i: "\n".join([line(9), line(9), *passages[i % 3], line(9)]) for i in range(30)}
    docs[30] = passages[0][0]
    out = without_repeated_chunks(spark.createDataFrame(list(docs.items()), "doc_id long, text string"))
    got = {r.doc_id: r.text for r in out.collect()}
    for i, text in docs.items():
        own = [x for x in text.split("\n") if not any(x in p for p in passages)]
        assert got[i] == (text if i < 3 else "\n".join(own))
