"""Web archive records that say "not modified", completed from the response they refer to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe the stored body or one connection; a "not modified" answer never changes them.
KEPT_HEADERS = [
    "connection", "content-encoding", "content-length", "content-md5", "content-range", "content-type", "etag",
    "keep-alive", "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
]


def canonical_url(url: Column) -> Column:
    """The URL without fragment and default port, scheme and host in lower case, ``/`` for an
    empty path and query parameters in order. A URL without ``://`` only loses its fragment."""
    parts = r"(?s)^([^:/?#]+)://([^/?#]*)([^?#]*)(\?[^#]*)?.*$"
    scheme, host, path, query = (F.regexp_extract(url, parts, i) for i in range(1, 5))
    host = F.regexp_replace(F.lower(F.concat(scheme, F.lit("://"), host)), "^(http://.*):80$|^(https://.*):443$", "$1$2")
    ordered = F.array_join(F.array_sort(F.split(F.substr(query, F.lit(2)), "&")), "&")
    query = F.when(F.length(query) > 1, F.concat(F.lit("?"), ordered)).otherwise("")
    full = F.concat(host, F.when(path == "", "/").otherwise(path), query)
    return F.when(url.rlike(parts), full).otherwise(F.regexp_replace(url, r"(?s)#.*$", ""))


def _headers(column: str) -> Column:
    """Headers with names in lower case; of names that differ only in case the last in order counts."""
    entries = F.transform(
        F.array_sort(F.coalesce(F.map_entries(column), F.array())),
        lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")),
    )

    def is_last(entry: Column, i: Column) -> Column:
        later = F.slice(entries, i + 2, F.size(entries))
        return ~F.exists(later, lambda other: other["key"] == entry["key"])

    return F.map_from_entries(F.filter(entries, is_last))


def latest_response(records: DataFrame) -> DataFrame:
    """For each revisit (``id``, ``page``, ``at``) the ``response_id`` of the latest full response
    with the same ``page`` at an earlier time; of several at that time the largest id.

    The order is split in two levels, within an hour and across hours. So an address with very
    many captures is spread over as many tasks as it has hours.
    """
    micros = F.unix_micros("at")
    full = F.when(~F.col("is_revisit"), F.struct("at", "id"))
    hour = F.date_trunc("hour", "at").alias("hour")
    rows = records.select("id", "page", "is_revisit", hour, micros.alias("micros"), full.alias("full"))
    earlier = Window.partitionBy("page", "hour").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.select("id", "page", "hour", "is_revisit", F.max("full").over(earlier).alias("same_hour"), "full")
    before = Window.partitionBy("page").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("page", "hour").agg(F.max("full").alias("last"))
    hours = hours.select("page", "hour", F.max("last").over(before).alias("hours_before"))
    return (
        rows.filter("is_revisit")
        .join(hours, ["page", "hour"])
        .select("id", F.coalesce("same_hour", "hours_before")["id"].alias("response_id"))
    )


def resolved_revisits(records: DataFrame) -> DataFrame:
    """Complete every revisit record from the latest earlier full response of the same address.

    ``records`` has ``record_id`` (unique), ``url``, ``captured_at``, ``record_type`` (``response``
    or ``revisit``; others are ignored), ``headers`` (map) and ``payload``. The result has per revisit ``record_id``,
    ``url``, ``captured_at``, ``response_id``, ``outcome``, ``headers`` and ``payload``:

    * ``resolved``: the validators agree. ETags are compared first, without the mark for weak
      ones, else the Last-Modified dates. The payload is the response's, and so are the headers,
      updated by those of the revisit but for ``KEPT_HEADERS``.
    * ``unchecked``: the same, where the two have no validator in common.
    * ``changed``: the validators differ; headers are the revisit's own and the payload is NULL.
    * ``missing``: there is no earlier response, or the URL or time is NULL.
    """
    known = records.filter(F.col("record_type").isin("response", "revisit") & F.col("record_id").isNotNull())
    rows = known.select(
        F.col("record_id").alias("id"),
        "url",
        canonical_url(F.col("url")).alias("page"),
        F.col("captured_at").alias("at"),
        (F.col("record_type") == "revisit").alias("is_revisit"),
        _headers("headers").alias("headers"),
        "payload",
    )
    placed = latest_response(rows.filter("page IS NOT NULL AND at IS NOT NULL"))
    responses = rows.filter("NOT is_revisit").select(
        F.col("id").alias("response_id"), F.col("headers").alias("old"), F.col("payload").alias("body")
    )
    joined = rows.filter("is_revisit").drop("payload").join(placed, "id", "left").join(responses, "response_id", "left")

    def agree(name: str) -> Column:
        mine, theirs = (F.regexp_replace(F.col(side)[name], "^W/", "") for side in ("headers", "old"))
        return mine == theirs

    checked = F.coalesce(agree("etag"), agree("last-modified"))
    outcome = (
        F.when(F.col("response_id").isNull(), "missing")
        .when(checked, "resolved")
        .when(~checked, "changed")
        .otherwise("unchecked")
    )
    news = F.map_filter("headers", lambda k, _: ~k.isin(KEPT_HEADERS))
    kept = F.map_filter("old", lambda k, _: ~F.array_contains(F.map_keys(news), k))
    usable = F.col("outcome").isin("resolved", "unchecked")
    return joined.withColumn("outcome", outcome).select(
        F.col("id").alias("record_id"),
        "url",
        F.col("at").alias("captured_at"),
        "response_id",
        "outcome",
        F.when(usable, F.map_concat(kept, news)).otherwise(F.col("headers")).alias("headers"),
        F.when(usable, F.col("body")).alias("payload"),
    )
