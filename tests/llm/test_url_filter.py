import os
import re

import duckdb

from tickerlake.llm import url_filter

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def by_rules(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1], m[2]) if m else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(r), r, v) for v, r in RULES for h, p in [r.split("/", 1)]
            if ("." + host).endswith("." + h) and host and path.startswith("/" + p)]
    return (host, path, *max(fits)[1:]) if fits else (host, path, None, None)


def test_rules_decide_the_whole_table(spark, data_root):
    for sf in ("sf0.01", "odd"):
        folder = os.path.join(data_root, sf)
        pages = duckdb.sql(f"select page_id, url from '{folder}/pages.parquet'").fetchall()
        rows = url_filter.page_verdicts(spark, folder).collect()
        assert sorted(r.page_id for r in rows) == sorted(p[0] for p in pages)
        urls = dict(pages)
        for r in rows:
            host, path, rule, verdict = by_rules(urls[r.page_id])
            assert (r.host, r.path, r.rule) == (host, path, rule)
            assert r.verdict in (("allow", "block") if rule is None else (verdict,))


def test_models_carry_the_rules_over_to_unknown_hosts(spark):
    """Made-up addresses: unseen hosts follow the wording of those that rules decide."""
    good = [f"https://w{i}.library.org/reading/book-{i}" for i in range(120)]
    bad = [f"https://shop{i}.example.org/es/casino-win-{i}" for i in range(120)]
    new_good = [f"https://n{i}.town.net/reading/book-{i * 7}" for i in range(50)]
    new_bad = [f"https://m{i}.town.net/es/casino-win-{i * 7}" for i in range(50)]
    urls = good + bad + new_good + new_bad
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    verdicts = {r.page_id: r.verdict for r in url_filter.judge_urls(df).collect()}
    right = sum(verdicts[240 + i] == "allow" for i in range(50)) + sum(verdicts[290 + i] == "block" for i in range(50))
    assert right >= 95


def test_odd_addresses(spark):
    urls = [None, "", "no scheme.org/x", "HTTP://A.Example.ORG/es/Q?x#y", "x://org", "x://notorg/", "x://org/", "a://b://c.org/",
            "é://ü.org/ñ/", "https://x.org/" + "long/" * 20_000, "x://org/", "x://example.org/en/1?u"]
    df = spark.createDataFrame([(None if i == 6 else i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = sorted(url_filter.judge_urls(df).collect(), key=lambda r: (r.page_id is None, r.page_id))
    assert len(got) == len(urls)
    for r in got:
        host, path, rule, verdict = by_rules(urls[6 if r.page_id is None else r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
    assert url_filter.judge_urls(df.limit(0)).count() == 0
    assert len(url_filter.ALPHABET) == len(set(url_filter.ALPHABET)) < url_filter.SYMBOLS
