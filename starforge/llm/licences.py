"""Licence notices in texts: exact phrases, and text blocks that hold most words of a notice."""

from __future__ import annotations

import re
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import stored

#: Words that name a licence when they stand in a row.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Usual notices per label.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0"),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0"),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0"),
]

#: Words that tell a notice from those of other licences. A text must have them, whatever else it has.
NAMES = {"mit", "apache", "gnu", "mozilla"} | {label for label, _ in NOTICES if label.startswith("cc-")}

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The spaces within names such as ``cc by nc``, which count as one word: ``cc-by-nc``.
_WITHIN_NAME = r"(?<= cc) (?=by )|(?<= by| nc| nd| sa) (?=(?:nc|nd|sa) )"


def _words(text: Column) -> Column:
    """Lower-case words in one string, one space before, between and after them."""
    return F.lower(F.concat(F.lit(" "), F.regexp_replace(text, _SEPARATORS, " "), F.lit(" ")))


def _joined(words: Column) -> Column:
    """The words as an array in which a name of several words is one."""
    return F.split(F.trim(F.regexp_replace(words, _WITHIN_NAME, "-")), " ")


def _places(words: Column, phrase: str) -> Column:
    """Number of places where the phrase's words stand in a row, and the word index of the first
    and the last one."""
    pieces = F.split(words, f" {phrase}(?= )", -1)
    count = F.size(pieces) - 1

    def size(piece: Column) -> Column:
        return F.size(F.filter(F.split(piece, " "), lambda w: w != ""))

    between = F.aggregate(F.slice(pieces, 1, count), F.lit(0), lambda total, piece: total + size(piece))
    last = between + (count - 1) * len(phrase.split())
    return F.struct(count.alias("n"), size(pieces[0]).alias("first"), last.alias("last"))


def _notice_words(notices: list[tuple[str, str]], containment: float) -> list[dict]:
    """Each notice's distinct words, how many of them a text must have and which ones (``names``),
    within how many words in a row (``reach``), and ``signs``: words of which any match has one."""
    out = []
    for label, text in notices:
        spaced = "".join(c if c.isalnum() else " " for c in text).lower()
        own = re.sub(_WITHIN_NAME, "-", f" {' '.join(spaced.split())} ").split()
        words = sorted(set(own), key=lambda w: (-len(w), w))
        needed = ceil(containment * len(words) - 1e-9)
        names = [w for w in words if w in NAMES]
        signs = names[:1] or words[: len(words) - needed + 1]
        out.append(
            {"label": label, "words": words, "needed": needed, "names": names, "reach": 2 * len(own), "signs": signs}
        )
    return out


def _blocks(words: Column, notices: list[dict]) -> Column:
    """Overlapping blocks of an array of words, such that each run of words that may hold a notice
    lies whole in one. Blocks that cannot hold any are left out."""
    reach, least = max(n["reach"] for n in notices), min(n["needed"] for n in notices)
    vocabulary, signs = (
        F.array(*[F.lit(w) for w in sorted({w for n in notices for w in n[kind]})]) for kind in ("words", "signs")
    )
    starts = F.sequence(F.lit(0), (F.size(words) / reach).cast("int"))
    return F.filter(
        F.transform(starts, lambda i: F.slice(words, i * reach + 1, 2 * reach)),
        lambda b: F.arrays_overlap(b, signs) & (F.size(F.array_intersect(b, vocabulary)) >= least),
    )


def _matches(blocks: DataFrame, notices: list[dict]) -> DataFrame:
    """Exact set-similarity join of text blocks (``id``, ``words``, and ``block``: those that any
    notice has) with the notices: ``id``, ``label`` and the largest ``share`` of the notice's words
    in a run of its reach that has its names.

    Words are ordered from rare to frequent over all blocks. A block that has enough of a notice's
    words shares one among the first of each, so only those meet. Pairs that cannot reach the
    needed number, by their length or by what can still follow the shared word, are dropped before
    the words are counted.
    """
    spark = blocks.sparkSession
    counts = blocks.select(F.explode("block").alias("word")).groupBy("word").count()
    often = {r["word"]: r["count"] for r in counts.collect()}  # no more words than the notices have
    order = sorted({w for n in notices for w in n["words"]}, key=lambda w: (often.get(w, 0), w))
    rows = []
    for notice in notices:
        ranks = sorted(order.index(w) + 1 for w in notice["words"])
        for place, rank in enumerate(ranks[: len(ranks) - notice["needed"] + 1]):
            rows.append((*[notice[k] for k in ("label", "words", "names", "reach", "needed")], ranks, rank, place))
    kinds = (
        "label string, notice array<string>, names array<string>, reach int, needed int, wanted array<int>, "
        "rank int, n_place int"
    )
    prefixes = spark.createDataFrame(rows, kinds)
    least = min(n["needed"] for n in notices)

    known = F.array(*[F.lit(w) for w in order])
    ranked = blocks.select(
        "id",
        "words",
        F.array_sort(F.transform("block", lambda w: F.array_position(known, w).cast("int"))).alias("ranks"),
    )
    size = F.size("ranks")
    prefix = F.posexplode(F.slice("ranks", 1, size - least + 1)).alias("b_place", "rank")
    first = ranked.select("id", "words", "ranks", prefix)
    can_follow = F.least(F.size("wanted") - F.col("n_place"), size - F.col("b_place"))
    runs = F.transform(F.sequence(F.lit(1), F.size("words")), lambda i: F.slice("words", i, F.col("reach")))
    named = F.filter(runs, lambda run: F.size(F.array_except("names", run)) == 0)
    shared = F.array_max(F.transform(named, lambda run: F.size(F.array_intersect(run, "notice"))))
    return (
        first.join(F.broadcast(prefixes), "rank")
        .filter((size >= F.col("needed")) & (can_follow >= F.col("needed")))
        .filter(F.size(F.array_intersect("ranks", "wanted")) >= F.col("needed"))
        .select("id", "label", "needed", F.size("notice").alias("all"), shared.alias("shared"))
        .filter(F.col("shared") >= F.col("needed"))
        .select("id", "label", (F.col("shared") / F.col("all")).alias("share"))
    )


def licence_labels(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    notices: list[tuple[str, str]] = NOTICES,
    containment: float = 0.8,
) -> DataFrame:
    """Licences named in each text, with DataFrame functions only.

    Returns ``id_col``, ``n_words``, ``n_base`` (places of a phrase of ``PHRASES``), ``first_word``
    and ``last_word`` (the first and last such place, in words from 0), ``base_labels`` (of the
    phrases), ``labels`` (also of ``notices`` of which some words in a row, up to twice as many as
    the notice has, hold the share ``containment`` of the distinct words, with those that are in
    ``NAMES``) and ``score``: 1 for a phrase, else the largest share found, else 0.

    Words are runs of letters, digits and non-ASCII characters; case does not matter. Labels are
    sorted. NULL counts as an empty text. Rows that share an id share the labels of ``notices``.
    """
    wanted = _notice_words(notices, containment)
    vocabulary = F.array(*[F.lit(w) for w in sorted({w for n in wanted for w in n["words"]})])
    signs = "|".join(sorted({w.replace("-", " ") for n in wanted for w in n["signs"]}))
    phrases = list(PHRASES)
    # The one-element array makes Spark split a text once, not once per block.
    blocks = F.transform(F.array(_joined(F.col("words"))), lambda words: _blocks(words, wanted))[0]
    text = F.coalesce(F.col(text_col), F.lit(""))
    scanned = docs.select(F.col(id_col).alias("id"), text.alias("text"), _words(text).alias("words")).select(
        "id",
        F.regexp_count("text", F.lit(_SEPARATORS.replace("[", "[^", 1))).cast("long").alias("n_words"),
        *[
            F.when(F.col("words").contains(f" {p} "), _places(F.col("words"), p)).alias(f"places_{i}")
            for i, p in enumerate(phrases)
        ],
        F.when(F.col("words").rlike(f" (?:{signs}) "), blocks).alias("blocks"),
    )
    scanned = stored(scanned, "licence-blocks")
    found = scanned.select("id", F.explode("blocks").alias("words"))
    matches = _matches(found.withColumn("block", F.array_intersect("words", vocabulary)), wanted)
    found = matches.groupBy("id").agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))

    places = F.array_compact(F.array(*[F.col(f"places_{i}") for i in range(len(phrases))]))
    named = [F.when(F.col(f"places_{i}").isNotNull(), F.lit(PHRASES[p])) for i, p in enumerate(phrases)]
    base = F.array_compact(F.array(*named))
    both = F.array_union(base, F.coalesce("more", F.array().cast("array<string>")))
    return scanned.join(found, "id", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.aggregate(places, F.lit(0).cast("long"), lambda total, p: total + p["n"]).alias("n_base"),
        F.array_min(places["first"]).cast("long").alias("first_word"),
        F.array_max(places["last"]).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(both), ",").alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
