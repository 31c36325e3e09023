"""Licence phrases and notices against plain Python, on small made-up texts."""

import random
import re

from starforge.llm import licences


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def joined(text):
    """Words of which those of a Creative Commons name count as one."""
    return re.sub(r"(?:\bcc )?\bby\b(?: (?:nc|nd|sa)\b)*", lambda m: m[0].replace(" ", "-"), " ".join(words(text))).split()


def expected(text):
    own, places, base = words(text), [], set()
    for phrase, label in licences.PHRASES.items():
        p = phrase.split()
        found = [i for i in range(len(own)) if own[i : i + len(p)] == p]
        places += found
        base |= {label} if found else set()
    labels, best = set(base), 0.0
    run = joined(text)
    for label, notice in licences.NOTICES:
        wanted, reach = set(joined(notice)), 2 * len(joined(notice))
        for has in (set(run[i : i + reach]) for i in range(len(run))):
            share = len(wanted & has) / len(wanted)
            if share >= 0.8 and wanted & licences.NAMES <= has:
                labels.add(label)
                best = max(best, share)
    edge = (min(places), max(places)) if places else (None, None)
    both = ",".join(sorted(base)), ",".join(sorted(labels))
    return len(own), len(places), *edge, *both, 1.0 if places else best


def test_labels_match_plain_search(spark):
    rnd = random.Random(11)
    texts = [None, "", "\n", "MIT License mit license", "the mit-license", "mit licenses", "permit license", "Mit\nLicense é"]
    pool = [w for _, n in licences.NOTICES for w in n.split()] + ["other", "é", "MIT", "License"]
    for _ in range(150):
        lines = []
        for _ in range(rnd.randint(1, 4)):
            notice = rnd.choice(licences.NOTICES)[1].split()
            for _ in range(rnd.randint(0, 3)):
                notice[rnd.randrange(len(notice))] = rnd.choice(pool)
            rnd.shuffle(notice) if rnd.random() < 0.3 else None
            lines.append(rnd.choice([" ", ", "]).join(notice + rnd.choices(pool, k=rnd.randint(0, 5))))
        texts.append("\n".join(lines))
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    got = {r.doc_id: tuple(r)[1:] for r in licences.licence_labels(df).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}
    assert licences.licence_labels(df.limit(0)).count() == 0


def labels(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.labels for r in licences.licence_labels(df).orderBy("doc_id").collect()]


def test_similar_notices_are_told_apart(spark):
    cases = {
        "Licensed under CC BY 4.0": "cc-by",
        "Licensed under CC BY-NC 4.0 by the author": "cc-by-nc",
        "Licensed under CC BY-SA 4.0": "cc-by-sa",
        "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa",
        "Text licensed under CC BY 4.0, images under CC BY-NC 4.0": "cc-by,cc-by-nc",
        "Released under the BSD License": "",
        "Released under the MIT Licence": "mit",
        "This work is licensed under the Mozilla Public License, version 3": "",
    }
    assert labels(spark, cases) == list(cases.values())


def test_notices_over_line_breaks_and_scattered_words(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\n# modification, are permitted"
    filler = " word" * 40
    cases = {
        bsd: "bsd",
        f"{filler} {bsd} {filler}": "bsd",
        "Licensed under\nCC BY-\nNC 4.0": "cc-by-nc",
        filler.join(["Released", "under", "the", "MIT", "rules and a license"]): "",
        **{f"{' word' * n} {bsd}": "bsd" for n in range(25, 75, 7)},
    }
    assert labels(spark, cases) == list(cases.values())
