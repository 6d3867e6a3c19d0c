"""URL parts, rules and shrunken host estimates."""

from __future__ import annotations

import re

from tessera.llm.url_reputation import Rule, judge_urls, reputation

RULES = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/")]
URLS = [None, "", "no scheme", "http://A.Example.COM/en/x?q#f", "https://www.example.com/en/", "http://x.example.com", "http://net/es/1",
        "http://a.net/es", "http://anet/es/", "x://", "http://h?x://y/z", "a\nb://É.com/p\nq#r", "http://badcom/", "http://good.org/1", "http://bad.org/1"]


def test_rules_and_parts(spark):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS)], "page_id int, url string, verdict string")
    outcomes = spark.createDataFrame([("bad.org", 0)] * 60 + [("good.org", 1)] * 60 + [("one.org", 0), ("x.org", None)], "host string, good int")
    rows = {r.page_id: r for r in judge_urls(pages, outcomes, RULES).collect()}
    assert len(rows) == len(URLS)
    for i, url in enumerate(URLS):
        m = re.search(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
        fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(str(r)), default=None)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, str(best) if best else None)
        if best:
            assert rows[i].verdict == best.verdict
    assert rows[13].verdict == "allow" and rows[14].verdict == "block"


def test_few_pages_count_little(spark):
    outcomes = spark.createDataFrame([("few.org", 0)] + [("many.org", 0)] * 200 + [(f"h{i}.com", int(i % 5 > 0)) for i in range(300)],
                                     "host string, good int")
    share = {r.host: r.alpha / (r.alpha + r.beta) for r in reputation(outcomes, []).where("level = 'host'").collect()}
    assert share["many.org"] < share["few.org"] < 0.8 and share["many.org"] < 0.05
    empty = judge_urls(spark.createDataFrame([(1, "http://a.b/")], "page_id int, url string"), outcomes.limit(0), [])
    assert empty.first().verdict == "allow"
