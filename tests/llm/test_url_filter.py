"""Url verdicts against a plain rule look-up, over made-up urls."""

from __future__ import annotations

import random
import re

import pytest

from fieldlens.llm.url_filter import FILTERED_KEYS, FilterCascade, judge_urls
from fieldlens.llm.storage import new_folder

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
RULE_COLUMNS = "host string, path string, verdict string"


def plain_verdict(url, rules):
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [(len(h + p), len(h), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fitting, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def some_urls(seed):
    rng = random.Random(seed)
    urls = [None, "", "no url", "http://", "http://net", "://net/", "http://net?x=/", "http://a.net/en/ü", "http://example.NET/en/1?x#y",
            "x://y://net/", "http://example.net/en", "http://.net/", "http://net./", "http://net:80/", "http://a.net/" + "x" * 50_000]
    for _ in range(400):
        host = ".".join(rng.choice(["a", "www", "example", "É"]) for _ in range(rng.randrange(1, 4)))
        urls.append(f"http://{host}.{rng.choice(['net', 'com', 'org', 'NET'])}{rng.choice(['/', '/en/', '/de/x', '/fr/', '?/en/', '#/', '', '/EN/'])}")
    return urls


def many_rules(seed):
    rng = random.Random(seed)
    rules = {}
    for _ in range(120):
        host = ".".join(rng.choice(["a", "www", "example"]) for _ in range(rng.randrange(0, 3))) or "net"
        rules[f"{host}.{rng.choice(['net', 'com', 'org'])}", rng.choice(["", "/", "/en/", "/e", "/de/x"])] = rng.choice(["allow", "block"])
    return [(host, path, verdict) for (host, path), verdict in rules.items()]


@pytest.mark.parametrize("filtered_keys", [FILTERED_KEYS, 2], ids=["cascade", "join"])
@pytest.mark.parametrize("rules", [RULES, many_rules(3), []], ids=["few", "many", "none"])
def test_verdicts_match_a_plain_look_up(spark, rules, filtered_keys):
    urls = some_urls(1)
    # repeated rows, a null id and columns that the filter names itself
    rows = [(k, url, "own host", "own key") for k, url in enumerate(urls)] + [(0, urls[0], "", ""), (None, "http://a.net/", "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, key string")
    found = judge_urls(pages, spark.createDataFrame(rules, RULE_COLUMNS), filtered_keys=filtered_keys).collect()
    expected = [(k, *plain_verdict(url, rules)) for k, url, *_ in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_unusable_rules_and_empty_pages(spark):
    odd = [("", "/", "block"), (None, "/", "block"), ("a.net", None, "block"), ("a.net", "x", "block"), ("a.net", "/", None), ("b.net", "/", "allow"), ("b.net", "/", "block")]
    rules = spark.createDataFrame(odd, RULE_COLUMNS)
    pages = spark.createDataFrame([(1, "http://a.net/x"), (2, "http://b.net/x")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in judge_urls(pages, rules).collect()} == {1: "allow", 2: "block"}
    assert judge_urls(pages.limit(0), rules).collect() == []


def test_cascade_is_exact_where_filters_are_not(spark):
    keys = spark.range(300_000).selectExpr("cast(id as string) as key")
    listed = keys.where("key % 100 = 0")
    cascade = FilterCascade(listed, keys, FILTERED_KEYS, new_folder(spark, "cascade"))
    assert cascade.complete and len(cascade.filters) > 1
    assert keys.where(cascade.holds(keys["key"])).exceptAll(listed).isEmpty()
    assert keys.where(cascade.holds(keys["key"])).count() == 3000


def test_verdicts_use_no_python_and_no_join(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x")], "page_id long, url string").selectExpr("page_id", "url")
    plan = judge_urls(pages, spark.createDataFrame(RULES, RULE_COLUMNS))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Python" not in plan and "Pandas" not in plan
