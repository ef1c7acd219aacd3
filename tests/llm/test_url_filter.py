"""Address rules, and the trees on addresses that they did not learn from."""

from __future__ import annotations

import random

from tidewater.llm import url_filter

SCHEMA = "page_id long, url string, host int, path int, features int, label int"


def _frame(spark, urls):
    return spark.createDataFrame([(i, u, 1, 1, 1, 1) for i, u in enumerate(urls)], SCHEMA)


def test_rules(spark):
    cases = {
        "http://Example.COM/en/1?x=/": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://m.example.com/EN/1": ("m.example.com", "/EN/1", "com/", "allow"),
        "ftp://x.net/es/#a/b": ("x.net", "/es/", "net/es/", "block"),
        "http://notexample.com": ("notexample.com", "", None, None),
        "http://x.net?a=://b.com/": ("x.net", "", None, None),
        "x.com/en/": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
        "a\nb://İ.com/é": ("İ.com", "/é", "com/", "allow"),
    }
    found = url_filter.judge_urls(_frame(spark, cases)).orderBy("page_id").collect()
    for row, (host, path, rule, verdict) in zip(found, cases.values(), strict=True):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict or (verdict is None and row.verdict in ("allow", "block"))


def test_unseen_addresses_are_judged_by_their_look(spark):
    rng = random.Random(4)

    def url(bad: bool, top: str) -> str:
        word = "".join(rng.choices("abcdefgh", k=7))
        number = rng.randrange(10**9, 10**10)
        return f"http://{word}.{top}/{'x' if bad else 'ok'}/" + (
            f"{number}/{number}?a={number}&b=2&c=3" if bad else word)

    known = [url(i % 2 == 0, "com") for i in range(600)]
    asked = [url(i % 2 == 0, "org") for i in range(200)]
    rules = (("block", "com/x/"), ("allow", "com/ok/"))
    found = url_filter.judge_urls(_frame(spark, known + asked), rules).orderBy("page_id").collect()
    right = sum((r.verdict == "block") == (r.page_id % 2 == 0) for r in found[600:])
    assert right >= 190 and all(r.rule is None for r in found[600:])


def test_without_anything_to_learn_from(spark):
    urls = ["http://a.org/", None]
    assert {r.verdict for r in url_filter.judge_urls(_frame(spark, urls)).collect()} == {"allow"}
    blocked = url_filter.judge_urls(_frame(spark, [*urls, "http://b.net/es/"]))
    assert {r.verdict for r in blocked.collect()} == {"block"}
    assert url_filter.judge_urls(_frame(spark, [])).count() == 0
