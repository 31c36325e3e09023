"""Verdicts on web pages from URL rules and from trust that flows over links between hosts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import stored

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty
    for NULL or a URL without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _CAPITALS, _CAPITALS.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or NULL. A rule is a host and the start of a path, such as
    ``example.com/en/``; it also fits the subdomains of its host."""

    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return F.concat(F.lit("."), host).endswith(f".{name}") & path.startswith(slash + rest)

    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in sorted(rules, key=len, reverse=True)], F.lit(None))


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Links between different hosts: ``host``, ``to`` and the number of ``links``."""
    target = F.explode(F.regexp_extract_all(html_col, F.lit(_LINK), F.lit(1)))
    found = pages.select(url_host(F.col(url_col)).alias("host"), target.alias("link"))
    to = url_host(F.concat(F.lit("x:"), F.regexp_replace("link", "(?i)^https?:", "")))
    found = found.select("host", to.alias("to")).filter("host <> to AND host <> '' AND to <> ''")
    return found.groupBy("host", "to").agg(F.count("*").alias("links"))


def propagated(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    split_distrust: bool = True,
) -> DataFrame:
    """Personalised PageRank of hosts: ``host``, ``trust``, ``distrust``.

    ``seeds`` holds the starting ``trust`` and ``distrust`` of each ``host``. Trust passes from a
    host to those it links to, distrust backwards to those that link to it; a host splits
    ``damping`` of what it gets by number of links. Without ``split_distrust``, distrust is not
    shared out: each linking host gets it by the part of its own links that lead there, however
    many others link there too. Both are scaled so that a host's own seed counts in full. Each
    round passes on only what the last one brought, until all hosts together get no more than
    ``tolerance``: many small scores can meet again at one host. With the usual damping, what is
    left out then adds less than six times ``tolerance`` to any host.
    """
    forward = links.select(F.lit("trust").alias("side"), "host", "to", "links", F.col("host").alias("by"))
    back = links.select(
        F.lit("distrust").alias("side"),
        F.col("to").alias("host"),
        F.col("host").alias("to"),
        "links",
        F.col("to" if split_distrust else "host").alias("by"),
    )
    edges = forward.unionByName(back)
    given = edges.groupBy("side", "by").agg(F.sum("links").alias("all_links"))
    part = (F.col("links") / F.col("all_links")).alias("part")
    edges = stored(edges.join(given, ["side", "by"]).select("side", "host", "to", part), "host-links")
    sides = [
        seeds.select(F.lit(side).alias("side"), "host", F.col(side).cast("double").alias("score"))
        for side in ("trust", "distrust")
    ]
    news = stored(sides[0].unionByName(sides[1]).filter("score > 0"), "host-trust")
    rounds = [news]
    while True:
        passed = news.join(edges, ["side", "host"]).groupBy("side", F.col("to").alias("host"))
        news = stored(passed.agg((damping * F.sum(F.col("score") * F.col("part"))).alias("score")), "host-trust")
        if (news.agg(F.sum("score")).first()[0] or 0) <= tolerance:
            break
        rounds.append(news)
    every = reduce(DataFrame.unionByName, rounds)

    def total(side: str) -> Column:
        return F.sum(F.when(F.col("side") == side, F.col("score")).otherwise(0.0)).alias(side)

    return every.groupBy("host").agg(total("trust"), total("distrust"))


def judged_pages(
    pages: DataFrame,
    rules: dict[str, str],
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    threshold: float = 0.5,
) -> DataFrame:
    """Allow or block every page: ``id_col``, ``host``, ``path``, ``rule``, ``verdict``, ``trust``
    and ``distrust``.

    ``rules`` maps URL beginnings to ``allow`` or ``block``; the longest that fits decides. A host
    starts with trust and distrust equal to the shares of its pages that rules allow and block.
    Other pages are blocked if the distrust that reaches their host is above ``threshold`` and
    above its trust. Distrust is not split among the hosts that link to a blocked one. Pages
    without a host have neither and are allowed.
    """
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    decided = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None))
    ruled = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    ruled = ruled.withColumn("rule", rule).withColumn("decided", decided)

    def share(verdict: str) -> Column:
        return F.avg(F.when(F.col("decided") == verdict, 1.0).otherwise(0.0))

    seeds = ruled.filter("host <> ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    scores = propagated(host_links(pages, url_col, html_col), seeds, split_distrust=False)
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    spread = F.when((distrust > threshold) & (distrust > trust), "block").otherwise("allow")
    return ruled.join(scores, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("decided", spread).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"),
    )
