"""URL rules against trying every rule on every URL."""

import random

from keylog.llm import url_rules


def plain_verdict(url, rules):
    """Host, path and the longest fitting rule without wildcards, by string comparison."""
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fitting = []
    for rule in rules:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fitting.append(rule)
    return host, path, max(fitting, key=lambda r: (len(r), r), default=None)


def test_equals_trying_all_rules(spark, monkeypatch):
    rng = random.Random(3)
    names = ["net", "example.net", "EXAMPLE.com", "a.example.com", "notexample.net", "org", "x.org", "ünet", "net:80", "u@x.net", ""]
    urls = [f"{s}{rng.choice(names)}{p}{q}" for s in ("http://", "https://www.", "//", "") for p in ("", "/", "/en/", "/EN/1", "/de/a b/", "/fr") for q in ("", "?u=http://a.org/fr/", "#/fr/") for _ in range(4)]
    urls += [None, "", "://", "http://\nnet/\n", "a://b://net/", "http://net/" + "x" * 100_000]
    rules = {**url_rules.SITE_RULES, "com/": "block", "net/en": "allow", "www.x.org/de/a": "block", "a.example.com/": "allow"}
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for at_once in (50_000, 3):
        monkeypatch.setattr(url_rules, "RULES_AT_ONCE", at_once)
        found = url_rules.judge_urls(df, rules, {}).collect()
        assert len(found) == len(urls)
        for r in found:
            host, path, rule = plain_verdict(r.url, rules)
            assert (r.host, r.path, r.rule) == (host, path, rule), r.url
            assert r.verdict == (rules[rule] if rule else "allow")


def test_unwanted_hosts(spark):
    hosts = {"www.free-bets.example.com": "block", "casino-win.example.com": "block", "ads-track.example.com": "block",
             "loads-of-news.example.com": "allow", "www.farmers.example.com": "allow", "bets.example.com": "allow"}
    df = spark.createDataFrame([(f"https://{h}/en/1",) for h in hosts], "url string")
    assert {r.host: r.verdict for r in url_rules.judge_urls(df, {}).collect()} == hosts
    assert url_rules.judge_urls(df.limit(0), url_rules.SITE_RULES).count() == 0


def test_rules_are_filed_under_their_rarest_whole_word():
    assert url_rules.rule_words("*free-bets.ex*/en/a") == {"bets", "en"}
    index = url_rules.filed(["example.net/en/", "*x*", "net/"], {"example": 9, "net": 5, "en": 7})
    assert index == {"net": ["example.net/en/", "net/"], "": ["*x*"]}
