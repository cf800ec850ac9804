"""Mined URL rules against every combination of tokens, and top-k search over several slices."""

import random
from itertools import combinations

import numpy as np

from staffline.llm import top_k, url_filters


def test_verdicts_equal_those_of_all_token_combinations(spark, tmp_path):
    rng = random.Random(4)
    # Made-up URLs; "a" and "b" always come together on labelled pages.
    def url(n):
        keys = [k for k in ("p", "q", "r") if rng.random() < 0.5] + (["a", "b"] if rng.random() < 0.4 else [])
        return f"http://{rng.choice(['x', 'y'])}.org/{rng.choice(['s', 't'])}?" + "&".join(f"{k}={n}" for k in keys)
    urls = [url(n) for n in range(120)] + ["http://z.org/u?a=1", "http://x.org/s?b=2&p=1", "http://w.org/", "", None]
    bad = {n: ("a=" in urls[n] and "p=" in urls[n]) or rng.random() < 0.15 for n in range(100)}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame(list(bad.items()), "page_id long, bad boolean")
    got = {r.page_id: r for r in url_filters.judge_urls(pages, labels, str(tmp_path / "w")).collect()}
    tokens = {r.page_id: frozenset(r.t) for r in pages.select("page_id", url_filters.tokens(
        pages.url, url_filters.host(pages.url), url_filters.path(pages.url)).alias("t")).collect()}
    share = sum(bad.values()) / len(bad)
    confidence = {}
    for n, own in tokens.items():
        if n in bad:
            confidence |= {frozenset(c): None for size in range(1, len(own) + 1) for c in combinations(sorted(own), size)}
    for needs in confidence:
        of = [bad[n] for n in bad if needs <= tokens[n]]
        sure = sum(of) / len(of)
        if sum(of) >= url_filters.MIN_SUPPORT * len(bad) and sum(of) and sure >= url_filters.MIN_CONFIDENCE and sure / share >= url_filters.MIN_LIFT:
            confidence[needs] = sure
    for n, own in tokens.items():
        want = max((c for needs, c in confidence.items() if c and needs <= own), default=None)
        assert got[n].confidence == want and got[n].verdict == ("block" if want else "allow"), urls[n]


def test_many_keys_on_the_same_pages_are_one_item(spark, tmp_path):
    keys = "&".join(f"k{i}=1" for i in range(40))
    pages = spark.createDataFrame([(n, f"http://x.org/?{keys}" if n < 20 else "http://y.org/") for n in range(40)], "page_id long, url string")
    labels = spark.createDataFrame([(n, n < 20) for n in range(40)], "page_id long, bad boolean")
    got = url_filters.judge_urls(pages, labels, str(tmp_path / "w")).filter("verdict = 'block'").count()
    assert got == 20 and spark.read.parquet(str(tmp_path / "w/rules")).count() < 10


def test_top_k_over_many_slices_with_ties(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(top_k, "SLICE_ROWS", 7)
    rng = np.random.default_rng(3)
    v = rng.integers(-3, 4, (700, 6))
    df = spark.createDataFrame([(int(i), [int(x) for x in row]) for i, row in enumerate(v)], "id long, v array<long>")
    got = {}
    for r in top_k.top_k(df, df.filter("id % 50 = 0"), 10, str(tmp_path / "w")).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    for q in range(0, 700, 50):
        want = sorted((-int(v[q] @ v[i]), i) for i in range(700) if i != q)[:10]
        assert [got[q][n] for n in range(1, 11)] == [(i, -s) for s, i in want]
