"""Verdicts on made-up urls equal those of a plain loop over the rules."""

import random
from collections import Counter

from dbfleet.llm.urlrules import judge_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("Com", "/fr/", "allow"),
         ("com", "/de/", "block"), ("a.com", "/de/", "allow"), ("net", "", "block"), ("net", "", "allow"), ("b.net", None, "allow"),
         ("", "/x", "block"), (None, "/", "block"), ("org", "/é", None), ("exam", "ple.org", "block")]


def plain_verdict(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
        host, tail = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:]
        path = tail[:min([i for i in map(tail.find, "?#") if i >= 0], default=len(tail))]
    best = None
    for rule_host, rule_path, verdict in RULES:
        rule_host, rule_path = (rule_host or "").lower(), rule_path or ""
        if rule_host and verdict and ("." + host).endswith("." + rule_host) and path.startswith(rule_path):
            best = max(best or (0,), (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict))
    return host, path, best and best[2], best[3] if best else "allow"


def test_equals_plain_loop(spark):
    pick = random.Random(3)
    urls = [None, "", "x", "example.org/es/", "http://", "http:///es/", "HTTP://EXAMPLE.ORG/es/?a", "http://example.org", "http://org./",
            "a://b://example.org/es/", "http://É.example.org/en/12#/es/", "http://example.org:80/es/", "http://exam/ple.org", "http://x.net?/a",
            "http://notexample.org/es/", "http://" + "a." * 3000 + "org/" + "é/" * 9000, "\nhttp://m.\nexample.org/\nes/"]
    for _ in range(400):
        host = ".".join(pick.choices(["m", "a", "b", "example", "EXAMPLE", ""], k=pick.randrange(3)) + [pick.choice(["com", "org", "net", "de"])])
        urls.append(f"http://{host}{pick.choice(['', '/', '/es/', '/en/1', '/en/', '/fr/', '/de/x', '/ES/'])}{pick.choice(['', '7', '?q=/de/', '#top'])}")
    urls += urls[:50]
    pages = spark.createDataFrame([(i % 300, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, row string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = judge_urls(pages, rules)
    assert got.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert Counter(map(tuple, got.collect())) == Counter((i % 300, *plain_verdict(u)) for i, u in enumerate(urls))
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {tuple(r) for r in judge_urls(pages, rules.limit(0), "block").select("rule", "verdict").collect()} == {(None, "block")}
