"""URL rules, and trees that learn from labelled URLs made up for the tests."""

from __future__ import annotations

import random

from rainfare.llm import urls

RULES = {"net/": "allow", "site.net/private/": "block", "site.net/private/ok": "allow", "com/a": "block"}


def judged(spark, addresses, rules=RULES, model=None):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(addresses)], "page_id long, url string, host string, html string")
    rows = urls.filtered_urls(pages, rules, model or urls.UrlModel(0.0)).collect()
    return [(r.host, r.path, r.rule, r.verdict) for r in sorted(rows)]


def test_longest_fitting_rule_decides(spark):
    got = judged(
        spark,
        [
            "HTTP://WWW.Site.NET/private/x?y#z",
            "http://site.net/private/ok/1",
            "http://mysite.net/private/",
            "http://site.net?private/",
            "http://a.com/A",
            "http://com/a://b",
            "site.net/private/",
            "",
            None,
        ],
    )
    assert got == [
        ("www.site.net", "/private/x", "site.net/private/", "block"),
        ("site.net", "/private/ok/1", "site.net/private/ok", "allow"),
        ("mysite.net", "/private/", "net/", "allow"),
        ("site.net", "", None, "allow"),
        ("a.com", "/A", None, "allow"),
        ("com", "/a://b", "com/a", "block"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
    ]


def made_up_urls(rng, n):
    """Unwanted ones have many digits and parameters, or lie on one of a few hosts."""
    out = []
    for i in range(n):
        word = "".join(rng.choice("abcdefghij") for _ in range(8))
        unwanted = rng.random() < 0.4
        if unwanted and rng.random() < 0.5:
            out.append((f"http://{word}.cheap{i % 3}.biz/{word}/{word}", True))
        elif unwanted:
            out.append((f"http://{word}.com/{rng.randrange(10**12)}?a={i}&b={i}&c=1", True))
        else:
            out.append((f"http://{word}.org/{word}/{word}/{i % 10}", False))
    return out


def test_trees_judge_new_urls(spark):
    rng = random.Random(5)
    known = spark.createDataFrame(made_up_urls(rng, 1200) + [(None, True), ("http://x.org/" + "a" * 50_000, None)], "url string, unwanted boolean")
    model = urls.learn_urls(known)
    new = made_up_urls(rng, 400)
    got = judged(spark, [u for u, _ in new], {}, model)
    right = sum((verdict == "block") == unwanted for (*_, verdict), (_, unwanted) in zip(got, new))
    assert right >= 0.97 * len(new)
    assert len(judged(spark, [None, "", "http://" + "1" * 50_000, "é://ü"], {}, model)) == 4


def test_labels_of_one_kind_and_none(spark):
    one = spark.createDataFrame([("http://a.b/c", True)] * 3, "url string, unwanted boolean")
    assert judged(spark, ["http://x.y/"], {}, urls.learn_urls(one))[0][3] == "block"
    assert judged(spark, ["http://x.y/"], {}, urls.learn_urls(one.limit(0)))[0][3] == "allow"
    assert judged(spark, []) == []
