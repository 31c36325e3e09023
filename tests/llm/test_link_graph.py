"""URL rules and link propagation on a small made-up web."""

import pytest

from starforge.llm import link_graph

RULES = {"com/": "allow", "bad.com/": "block", "bad.com/fine/": "allow", "net/x": "block"}


def page(*links):
    return "".join(f'<p><a class="l" href="{link}">x</a>' for link in links)


def test_rules_and_links(spark):
    rows = [
        (1, "http://Good.com/a?b#c", page("https://friend.org/x", "/local", "//friend.org")),
        (2, "https://bad.com/", ""),
        (3, "https://www.bad.com/fine/1", None),
        (4, "http://spam.org/1", page("http://BAD.com/p")),
        (5, "http://friend.org", page("http://good.com")),
        (6, "http://notbad.com/?/fine/", ""),
        (7, None, None),
        (8, "no scheme/x", page("http://bad.com/")),
        (9, "http://a.net/xyz", ""),
        (9, "http://a.net/", ""),
        (10, "x://y://z/1", ""),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    got = sorted((tuple(r)[:5] for r in link_graph.judged_pages(df, RULES).collect()), key=str)
    want = [
        (1, "good.com", "/a", "com/", "allow"),
        (2, "bad.com", "/", "bad.com/", "block"),
        (3, "www.bad.com", "/fine/1", "bad.com/fine/", "allow"),
        (4, "spam.org", "/1", None, "block"),
        (5, "friend.org", "", None, "allow"),
        (6, "notbad.com", "/", "com/", "allow"),
        (7, "", "", None, "allow"),
        (8, "", "", None, "allow"),
        (9, "a.net", "/xyz", "net/x", "block"),
        (9, "a.net", "/", None, "allow"),
        (10, "y:", "//z/1", None, "allow"),
    ]
    assert got == sorted(want, key=str)
    assert link_graph.judged_pages(df.limit(0), RULES).count() == 0


def test_scores_match_power_iteration(spark):
    links = [("a", "b", 3), ("a", "c", 1), ("b", "a", 2), ("c", "d", 5), ("d", "a", 1), ("e", "d", 1)]
    seeds = {"a": (1.0, 0.0), "d": (0.0, 0.5), "f": (0.25, 0.0)}
    df = spark.createDataFrame(links, "host string, to string, links long")
    start = spark.createDataFrame([(h, *v) for h, v in seeds.items()], "host string, trust double, distrust double")
    got = {r.host: (r.trust, r.distrust) for r in link_graph.propagated(df, start, tolerance=1e-7).collect()}
    for side in (0, 1):
        edges = [(a, b, n) if side == 0 else (b, a, n) for a, b, n in links]
        score = dict.fromkeys("abcdef", 0.0)
        for _ in range(300):
            score = {
                h: seeds.get(h, (0, 0))[side]
                + 0.85 * sum(score[a] * n / sum(m for x, _, m in edges if x == a) for a, b, n in edges if b == h)
                for h in score
            }
        for host, value in score.items():
            assert got.get(host, (0, 0))[side] == pytest.approx(value, abs=1e-5)


def test_many_hosts_link_to_a_blocked_one(spark):
    rows = [(0, "http://bad.com/", "")]
    rows += [(i, f"http://spam{i}.org/", page("http://bad.com/")) for i in range(1, 41)]
    rows += [(50, "http://hub.org/", page(*[f"http://spam{i}.org/" for i in range(1, 41)]))]
    rows += [(51, "http://fair.org/", page("http://bad.com/", "http://good.com/"))]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in link_graph.judged_pages(df, RULES).collect()}
    assert got == {**dict.fromkeys([*range(41), 50], "block"), 51: "allow"}


def test_many_small_scores_meet_at_one_host(spark):
    links = [(a, b, 1) for i in range(1000) for a, b in (("start", f"h{i}"), (f"h{i}", "end"))]
    df = spark.createDataFrame(links, "host string, to string, links long")
    start = spark.createDataFrame([("start", 1.0, 0.0), ("end", 0.0, 1.0)], "host string, trust double, distrust double")
    got = {r.host: (r.trust, r.distrust) for r in link_graph.propagated(df, start).collect()}
    assert got["end"][0] == got["start"][1] == pytest.approx(0.85**2)
