"""Violation texts of the wide feed matched to the most similar violation code of the long feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import stored


def word_set(text: Column) -> Column:
    """The distinct lower-cased words of a text, sorted. Words are runs of letters and digits."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))
    return F.array_sort(F.array_distinct(words))


def _indexed(sets: DataFrame, rarity: DataFrame) -> DataFrame:
    """Each word set once per word, with the place of the word among the set's words from the
    rarest to the most frequent."""
    words = sets.select("words", F.explode("words").alias("word")).join(rarity, "word")
    ordered = words.groupBy("words").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ordered"))
    return ordered.select("words", F.posexplode("ordered").alias("place", "at")).select(
        "words", "place", F.col("at.word").alias("word")
    )


def violation_crosswalk(texts: DataFrame, codes: DataFrame) -> DataFrame:
    """For every ``violation_desc`` of ``texts`` the ``violation_code`` and
    ``violation_description`` of ``codes`` that share the largest part of their words with it.

    The similarity is the number of common words over the number of words in either. Ties go to
    the smallest code, then description. A text that has no word in common with any code gets
    NULL and 0.

    Texts with equal word sets are matched once. Two sets meet only at the rarest word that they
    have in common, which spares most of the pairs that share nothing but frequent words: a set is
    first matched over its rarest word, and a pair that meets at a later place can only be better
    than that match if enough words are left from there on.
    """
    sources = stored(texts.select("violation_desc", word_set(F.col("violation_desc")).alias("words")), "crosswalk")
    targets = codes.dropna(subset=["violation_code", "violation_description"]).groupBy(
        word_set(F.col("violation_description")).alias("t_words")
    ).agg(F.min(F.struct("violation_code", "violation_description")).alias("target"))
    targets = stored(targets, "crosswalk")

    target_words = targets.select("t_words", F.explode("t_words").alias("word"))
    rarity = stored(target_words.groupBy("word").agg(F.count("*").alias("n")), "crosswalk")
    wanted = stored(_indexed(sources.select("words").distinct(), rarity), "crosswalk")

    common = F.size(F.array_intersect("words", "t_words"))
    similarity = common / (F.size("words") + F.size("t_words") - common)
    met = wanted.filter("place = 0").join(target_words, "word")
    floor = met.groupBy("words").agg(F.max(similarity).alias("floor"))
    # With `place` of its known words passed over, a set has at most size - place in common.
    reachable = (F.size("words") - F.col("place")) / F.size("words")
    later = wanted.join(floor, "words").filter(reachable >= F.col("floor"))
    pairs = later.join(target_words, "word").select("words", "t_words", "floor").distinct()
    scored = pairs.withColumn("similarity", similarity).filter("similarity >= floor").join(targets, "t_words")
    order = F.struct(-F.col("similarity"), "target.violation_code", "target.violation_description")
    best = scored.groupBy("words").agg(F.min_by(F.struct("target", "similarity"), order).alias("best"))
    return sources.join(best, "words", "left").select(
        "violation_desc",
        F.col("best.target.violation_code").alias("violation_code"),
        F.col("best.target.violation_description").alias("violation_description"),
        F.coalesce("best.similarity", F.lit(0.0)).alias("similarity"),
    )
