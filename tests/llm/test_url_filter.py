import random
import re

from larder.llm import url_filter

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/de/", "block")]
RULES += [("both.org", "/x", "allow"), ("both.org", "/x", "block"), ("a.b.c.d.e.f.g.h", "/", "block"), (None, "/", "block")]


def plain(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1], found[2]) if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [
        (len(h + p), len(h), h + p, v)
        for h, p, v in RULES
        if h and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_verdicts_match_a_plain_search(spark):
    rng = random.Random(6)
    urls = [None, "", "no host", "http://", "http://ORG/", "http://org", "x://É.Example.ORG/es/?/en/1", "http://a.org#/x", "a://b://c.org/"]
    urls += ["http://x.a.b.c.d.e.f.g.h/", "http://notorg/", "http://both.org/x", "http://com:80/de/", "h://org/" + "long/" * 20_000]
    hosts, paths = ["org", "example.org", "www.example.org", "example.com", "myexample.org"], ["", "/", "/es/", "/es", "/en/12", "/de/x"]
    urls += [f"http://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?q=/es/', '#a'])}" for _ in range(200)]
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, rules).collect()}
    assert got == {k: plain(u) for k, u in enumerate(urls)}


def test_repeated_rows_and_empty_tables(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(None, "http://a.org/")] * 3 + [(1, None)] * 2, "page_id long, url string")
    assert sorted(r.rule or "" for r in url_filter.judge(pages, rules).collect()) == ["", "", "org/", "org/", "org/"]
    assert url_filter.judge(pages.limit(0), rules).collect() == []
    assert {r.verdict for r in url_filter.judge(pages, rules.limit(0)).collect()} == {"allow"}
