import random

import numpy as np

from tallyhouse.llm import url_filter
from tallyhouse.llm.jobs import URL_RULES
from tallyhouse.llm.url_filter import UrlRule, judge_urls, split_url


def slow_verdict(url, rules):
    """Longest fitting rule by trying every one."""
    host, path = (x.decode() for x in split_url((url or "").encode()))
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (len(r.host) + len(r.path), len(r.host)), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def urls(seed):
    rng = random.Random(seed)
    for _ in range(400):
        host = ".".join(rng.choices(["a", "b", "WWW", "example", "org", "net", "com", ""], k=rng.randint(1, 5)))
        yield (rng.choice(["http", "https", ""]) + "://" + host
               + rng.choice(["", "/", "/en/", "/en/x", "/de/y", "/fr", "/fr/z", "//en/"])
               + rng.choice(["", "?q=/en/", "#t://", "?://"]))


def check(spark, rules):
    odd = [None, "", "no scheme", "://", "x://", "http://NET", "http://net/", "http://é.org/fr/ü",
           "http://x.net:80/", "a://b://c/", "http://n\net/", "http://" + "a." * 5000 + "net/" + "p" * 9000]
    rows = [(i % 300, u, "clash") for i, u in enumerate([*odd, *urls(2), *urls(2)])]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, rule string"), rules).collect()
    want = [(i, *slow_verdict(u, rules)) for i, u, _ in rows]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_matches_trying_every_rule(spark):
    check(spark, URL_RULES)
    check(spark, [UrlRule("block", "example.org", "/e"), UrlRule("allow", "org", "/en/x"),
                  UrlRule("block", "b.example.org", ""), UrlRule("allow", "com", "/")])
    check(spark, [])


def test_strings_with_one_digest_are_told_apart(monkeypatch):
    monkeypatch.setattr(url_filter, "xxh64_intdigest", lambda s: len(s) % 3)
    known = {f"host{i}.org".encode(): i for i in range(0, 40, 2)}
    digests = url_filter._Digests.build(known)
    rows = digests.find([f"host{i}.org".encode() for i in range(40)])
    assert [digests.values[r] if r >= 0 else None for r in rows] == [
        np.int64(i) if i % 2 == 0 else None for i in range(40)]


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), URL_RULES).collect() == []
