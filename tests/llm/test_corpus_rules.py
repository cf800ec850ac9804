"""Quality rules, classifier, mixing, url filters, top-k and preference pairs on small made-up tables."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from staffline.llm import mixing, preferences, quality_classifier, quality_rules, top_k, url_filters

WORDS = [a + b for a in ("ba", "co", "di", "fu", "ge", "ho") for b in ("ran", "sel", "tim", "vor", "wup", "xan", "yel")]


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n)) + "."


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    often, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_statistics_equal_a_plain_count(spark):
    rng = random.Random(1)
    texts = [None, "", " \n ", "a", "a b c a b c", "a a a a a", "x\n\nx\n x\nx\r\n", "\v\fé漢 #*$ a|b"] + [
        "".join(rng.choices(["a", "b", "é", " ", " ", "\n", "\t", "#"], k=rng.randint(0, 200))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumn("s", F.lit(1)).withColumn("words", F.lit(2))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for r in quality_rules.with_statistics(docs).select("row.id", "s.*").collect():
        assert tuple(r[c] for c in names) == plain_counts(texts[r.id]), texts[r.id]


def test_close_hashes_are_not_repeats(spark):
    windows = spark.createDataFrame([([0, 1, 1 << 40, 1 << 40],), ([-5, 7, -5, 8, 9, 7],)], "w array<long>").repartition(1)
    assert sorted(r[0] for r in windows.select(quality_rules._repeated_words(F.col("w"))).collect()) == [4, 8]


def test_outliers_go_and_clean_rows_stay_unchanged(spark):
    rng = random.Random(2)
    clean = [(i, prose(rng, rng.randint(80, 500)), "en", None if i % 2 else "a", i) for i in range(900)]
    junk = [(1000 + i, " ".join(w + "%%%" for w in prose(rng, 200).split()), "en", "a", 0) for i in range(20)]
    docs = spark.createDataFrame(clean + junk + clean[:3] + [(2000, None, None, None, None)],
                                 "doc_id long, text string, lang string, source string, kept long")
    left = quality_rules.keep_good(spark, docs)
    assert left.columns == docs.columns
    ids = Counter(r.doc_id for r in left.collect())
    assert not [i for i in ids if i >= 1000]
    assert len(ids) > 0.97 * len(clean) and ids[0] == 2
    assert quality_rules.keep_good(spark, docs.limit(0)).count() == 0


def test_copies_do_not_make_clean_rows_outliers(spark):
    rng = random.Random(6)
    clean = [(i, prose(rng, rng.randint(80, 500)), "en", f"s{i % 2}") for i in range(500)]
    text = prose(rng, 300)
    copies = [(1000 + i, text + f" copy {i}" * (i % 2), "en", f"s{i % 4}") for i in range(1500)]
    docs = spark.createDataFrame(clean + copies, "doc_id long, text string, lang string, source string")
    ids = [r.doc_id for r in quality_rules.keep_good(spark, docs).collect()]
    assert sum(i < 1000 for i in ids) > 0.97 * len(clean) and sum(i >= 1000 for i in ids) == len(copies)


@pytest.mark.parametrize("n", [3, 60])
def test_rare_languages_are_judged(spark, n):
    rng = random.Random(7)
    rows = [(i, prose(rng, rng.randint(80, 500)), "en", "a") for i in range(400)]
    rows += [(1000 + i, prose(rng, rng.randint(80, 500)), f"x{i % 5}", "a") for i in range(5 * n)]
    rows += [(5000 + i, " ".join(w + "%%%" for w in prose(rng, 200).split()), f"x{i}", "a") for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    ids = [r.doc_id for r in quality_rules.keep_good(spark, docs).collect()]
    assert max(ids) < 5000 and len(ids) > 0.97 * (len(rows) - 2)


def test_classifier_shrinks_small_sites_and_finds_bad_words(spark, tmp_path):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(600):
        bad = i % 5 == 0
        rows.append((i, prose(rng, 60) + (" rotten stuff" if bad else ""), f"s{i % 3}" if i else None, "en"))
        labels.append((i, not bad))
    docs = spark.createDataFrame(rows + [(900, None, None, None)], "doc_id long, text string, source string, lang string")
    scored = quality_classifier.classify(docs, spark.createDataFrame(labels[:300], "doc_id long, good boolean"), str(tmp_path / "w"))
    got = {r.doc_id: r for r in scored.collect()}
    assert len(got) == 601
    held_out = [got[i].kept == good for i, good in labels[300:]]
    assert sum(held_out) / len(held_out) > 0.95


def priors(spark, rows):
    scored = spark.createDataFrame(rows, "site string, section string, p double")
    return [(r.site, r.section, r.p, r.prior) for r in quality_classifier.site_averages(scored).join(
        scored, ["site", "section"]).withColumn("prior", quality_classifier.prior(F.col("p"))).collect()]


def test_sparse_sites_get_the_prior_of_all(spark):
    got = {r[:2]: r[3] for r in priors(spark, [("big", "x", p) for p in (0.1, 0.3)] * 250 + [("other", "x", p) for p in (0.7, 0.9)] * 250 + [("tiny", "x", 0.0)])}
    assert got["big", "x"] < 0.25 and abs(got["tiny", "x"] - 0.5) < 0.01
    rng = random.Random(2)
    assert all(abs(r[3] - 0.5) < 0.05 for r in priors(spark, [(f"s{i}", "x", rng.random()) for i in range(1000)]))


def test_priors_equal_a_plain_calculation(spark):
    rng, rows = random.Random(6), []
    for site in range(12):
        for section in range(rng.randint(1, 4)):
            rows += [(f"s{site}", f"p{section}", min(0.99, max(0.01, rng.gauss(0.3 + site / 30 + section / 15, 0.1)))) for _ in range(rng.randint(1, 30))]

    def strength(of, above):
        groups, parents = {}, {}
        for r in rows:
            groups.setdefault(of(r), []).append(r[2])
            parents.setdefault(above(r), {}).setdefault(of(r), []).append(r[2])
        mean = lambda v: sum(v) / len(v)
        chance = sum((p - mean(g)) ** 2 for g in groups.values() for p in g) / (len(rows) - len(groups))
        between = sum(len(g) * (mean(g) - mean([p for h in own.values() for p in h])) ** 2 for own in parents.values() for g in own.values())
        uneven = sum(sum(len(g) ** 2 for g in own.values()) / sum(map(len, own.values())) for own in parents.values())
        beyond = (between - (len(groups) - len(parents)) * chance) / (len(rows) - uneven)
        return chance / beyond if beyond > 0 else 1e6

    k_site, k_section = strength(lambda r: r[0], lambda r: 0), strength(lambda r: r[:2], lambda r: r[0])
    overall = sum(r[2] for r in rows) / len(rows)
    for site, section, p, found in priors(spark, rows):
        of_site, of_section = [r[2] for r in rows if r[0] == site], [r[2] for r in rows if r[:2] == (site, section)]
        site_mean = (sum(of_site) - p + k_site * overall) / (len(of_site) - 1 + k_site)
        assert abs(found - (sum(of_section) - p + k_section * site_mean) / (len(of_section) - 1 + k_section)) < 1e-9


def test_mix_meets_targets(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, s, rng.randint(0, 300)) for i, s in enumerate(rng.choices(["a", "b", "c", None], [60, 5, 30, 5], k=3000))]
    sizes = spark.createDataFrame(rows + [(None, "a", 5)], "id long, source string, size long").withColumn("preference", F.lit(1.0))
    mix = mixing.Mix()
    plan = mixing.plan_mix(sizes, mix, str(tmp_path / "w"))
    out = mixing.with_copies(sizes, plan, mix, id_column="id").select("row.*", "copies", "target").collect()
    total = sum(r.size for r in out)
    targets = {r.source: r.target for r in out}
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-6 * total
    for source, target in targets.items():
        assert abs(sum(r.copies * r.size for r in out if r.source == source) - target) <= 150
    assert max(r.copies for r in out) <= 2
    assert mixing.mix_documents(spark, spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_top_k_equals_brute_force(spark, tmp_path):
    rng = random.Random(5)
    vectors = [(i, [float(rng.randint(-40, 40)) for _ in range(8)]) for i in range(600)]
    vectors += [(600 + i, [7.0] * 8) for i in range(80)] + [(700, [0.0] * 8), (701, None), (None, [1.0] * 8)]
    df = spark.createDataFrame(vectors, "id long, v array<double>")
    queries = df.filter("id % 50 = 0")
    got = {}
    for r in top_k.top_k(df, queries, 10, str(tmp_path / "w")).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    usable = [(i, v) for i, v in vectors if i is not None and v is not None]
    for q, a in [x for x in usable if x[0] % 50 == 0]:
        best = sorted((-int(sum(x * y for x, y in zip(a, b))), i) for i, b in usable if i != q)[:10]
        assert got[q] == {n + 1: (i, -s) for n, (s, i) in enumerate(best)}
    few = df.filter("id < 3")
    assert top_k.top_k(few, few, 10, str(tmp_path / "few")).count() == 6
    bad = spark.createDataFrame([([1.0, None],), ([float("nan")],), ([0.5, -0.0001],), (None,)], "v array<double>")
    assert [r[0] for r in bad.select(top_k.scaled(F.col("v"))).collect()] == [None, None, [512, -1], None]


def test_url_rules_and_mined_tokens(spark, tmp_path):
    urls = ["http://A.com/x", "http://example.com/en/1", "https://www.example.com/en/1", "ftp://b.example.com/en/", "http://x.net/es/1",
            "http://com", "http://notcom/", None, "no scheme", "", "http://spam.org/en/5?utm=1#x"]
    mined = [f"http://spam.org/en/{i}" for i in range(30)] + [f"http://fine.org/en/{i}" for i in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls + mined)), "page_id long, url string").withColumn("verdict", F.lit("old"))
    labels = spark.createDataFrame([(i, i < len(urls) + 30) for i in range(len(urls), len(urls + mined))] + [(0, None)], "page_id long, bad boolean")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge_urls(pages, labels, str(tmp_path / "w")).collect()}
    assert [got[i] for i in range(len(urls))] == [
        ("a.com", "/x", "com/", "allow"), ("example.com", "/en/1", "example.com/en/", "block"),
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("b.example.com", "/en/", "example.com/en/", "block"),
        ("x.net", "/es/1", "net/es/", "block"), ("com", "", None, "allow"), ("notcom", "/", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("spam.org", "/en/5", None, "block")]
    assert got[len(urls) + 40][3] == "allow"


def test_preferences_share_their_prompt(spark):
    # Made-up conversations.
    u, good, bad = ("user", "Hi?"), ("assistant", "Yes."), ("assistant", "No")
    rows = [(1, [u, good], [u, bad]), (2, [u], [u, bad]), (3, [u], [u]), (4, None, [(None, None)]), (5, [good], [bad])]
    t = "array<struct<role:string,text:string>>"
    got = {r.id: r for r in preferences.format_preferences(
        spark.createDataFrame(rows, f"id int, chosen {t}, rejected {t}").withColumn("prompt", F.lit("old"))).collect()}
    r = got[1]
    assert r.prompt == "<|im_start|>user\nHi?<|im_end|>\n" and r.n_prompt_turns == 1
    assert [r.chosen[s.start:s.end] for s in r.chosen_mask] == ["Yes.<|im_end|>"]
    assert [r.rejected[s.start:s.end] for s in r.rejected_mask] == ["No<|im_end|>"]
    assert got[2].chosen == "" and got[2].n_prompt_turns == 1
    assert (got[3].n_prompt_turns, got[3].chosen, got[3].rejected) == (1, "", "")
    assert got[4].n_prompt_turns == 0 and got[4].prompt == "" and got[5].prompt == ""
