"""The text operators applied to whole tables, each as a function of ``(spark, folder)``.

``folder`` holds ``documents``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import licences, line_dedup, link_graph, mixing, ngram_lm, packing, pii, quality, simhash, winnowing


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its fingerprint over 4-word shingles (16 hex digits) and ``component_id``, the
    smallest document linked to it through fingerprints at most 4 bits apart."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its words, how many lie in text shared with the benchmark (10 words in a row,
    or a whole shorter item), and how many items; ``items_sha256`` digests the items' sorted ids."""
    found = winnowing.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a trigram model and under single-word frequencies.

    About a fifth of the documents, chosen by a checksum of their id, are held out of training.
    """
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model = ngram_lm.train(docs.filter(~held_out))
    return ngram_lm.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text with multi-line passages left only where they occur first."""
    return line_dedup.without_repeated_chunks(_table(spark, folder, "documents")).select("doc_id", "text")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mixture takes from each document when sources weigh 1, 2, 3 in turn and
    none is taken more than three times."""
    docs = _table(spark, folder, "documents")
    taken = mixing.mixture(docs, mixing.cycled_weights(docs))
    return taken.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distances to the language's usual text, and whether each document is kept."""
    return quality.judged(_table(spark, folder, "documents"))


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or whose notice one of its lines holds."""
    return licences.licence_labels(_table(spark, folder, "documents"))


#: Beginnings of URLs that are known to be good or bad.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each web page, by ``URL_RULES`` and by the trust its host gets from links."""
    return link_graph.judged_pages(_table(spark, folder, "pages"), URL_RULES)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, IP addresses, card and phone numbers in each document. ``base_sha256`` digests what
    the fixed patterns find as ``kind:start:end``; ``spans`` also lists what the model adds."""
    docs = _table(spark, folder, "documents")
    found = pii.personal_data(docs, pii.fit(pii.sample_regions(docs)))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(k) for k in pii.KINDS],
        F.sha2(listed("base"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document goes in training sequences of 1024 tokens.

    The vocabulary lies in the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.packed_documents(_table(spark, folder, "documents"), vocabulary, capacity=1024, end_id=2)
