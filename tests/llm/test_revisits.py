"""Resolution of "not modified" records on made-up captures."""

import datetime as dt
import random

from starforge.llm import revisits

SCHEMA = "record_id long, url string, captured_at timestamp, record_type string, headers map<string,string>, payload string, page int"


def at(hours, seconds=0):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hours, seconds=seconds)


def test_outcomes_and_headers(spark):
    old = {"ETag": '"1"', "Content-Length": "9", "Date": "old", "Server": "s"}
    rows = [
        (1, "HTTP://Site.org:80#top", at(0), "response", old, "body"),
        (2, "http://site.org/", at(0, 5), "revisit", {"etag": 'W/"1"', "content-length": "0", "DATE": "new", "date": "newer"}, None),
        (3, "http://site.org/", at(50), "revisit", {"ETag": '"2"'}, None),
        (4, "http://site.org/", at(70), "revisit", None, None),
        (5, "http://site.org/", at(0), "revisit", {"ETag": '"1"'}, None),
        (6, None, at(9), "revisit", {}, None),
        (7, "http://site.org/", None, "revisit", {}, None),
        (8, "http://site.org/?b=2&a=1", at(1), "response", {"last-modified": "x"}, None),
        (9, "http://site.org/?a=1&b=2", at(2), "revisit", {"Last-Modified": "x"}, None),
        (10, "http://site.org/", at(60), "request", {}, "ignored"),
    ]
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    got = {r.record_id: r for r in revisits.resolved_revisits(df).collect()}
    assert {i: (r.outcome, r.response_id, r.payload) for i, r in got.items()} == {
        2: ("resolved", 1, "body"),
        3: ("changed", 1, None),
        4: ("unchecked", 1, "body"),
        5: ("missing", None, None),
        6: ("missing", None, None),
        7: ("missing", None, None),
        9: ("resolved", 8, None),
    }
    assert got[2].headers == {"etag": '"1"', "content-length": "9", "date": "newer", "server": "s"}
    assert revisits.resolved_revisits(df.limit(0)).count() == 0


def test_latest_earlier_response_matches_search(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(600):
        kind = rnd.choice(["response", "revisit", "revisit"])
        url = rnd.choice(["http://hot.org/"] * 5 + ["http://a.org/", "http://b.org/"])
        rows.append((i, url, at(rnd.randint(0, 20), rnd.randint(0, 3) * 600), kind, {}, str(i), 0))
    got = {r.record_id: r.response_id for r in revisits.resolved_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, url, when, kind, *_ in rows:
        if kind == "revisit":
            earlier = [(r[2], r[0]) for r in rows if r[3] == "response" and r[1] == url and r[2] < when]
            assert got[i] == (max(earlier)[1] if earlier else None)
