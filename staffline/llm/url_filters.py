"""URL filters: fixed rules by host and path, then association rules mined from labels.

FP-growth finds the combinations of URL tokens that labelled bad pages share.
Combinations with enough support and confidence become rules. They are indexed
by their rarest token, so that a URL meets only the rules that could match it.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.session import materialize, new_run_dir

#: (host, path, verdict); a rule holds for the host and its subdomains and for paths that start with its own.
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]
#: Share of the labelled pages that a combination must be in, and how many of those must be bad.
MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.5
#: How many times the share of bad pages among all labelled ones that must be.
MIN_LIFT = 1.5
BAD = "(bad)"


def host(url: Column) -> Column:
    found = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def fixed_rule(host_: Column, path_: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fits = [F.when(((host_ == h) | host_.endswith(f".{h}")) & path_.startswith(p), F.struct(
        F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for h, p, v in sorted(rules, key=lambda r: -len(r[0] + r[1]))]
    return F.coalesce(*fits)


def tokens(url: Column, host_: Column, path_: Column) -> Column:
    """The different tokens of a URL: its host, the parts of host and path, and the keys of its query.

    Parts that are only digits number pages and say nothing about the site.
    """
    named = lambda kind, parts: F.transform(parts, lambda x: F.concat(F.lit(kind), x))
    query = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit("[?&]([^=&#]+)"), F.lit(1))
    telling = lambda parts: F.filter(parts, lambda x: ~x.rlike("^[0-9]*$"))
    return F.sort_array(F.array_distinct(F.concat(
        F.array(F.concat(F.lit("host:"), host_)), named("in host:", telling(F.split(host_, "[.]"))),
        named("in path:", telling(F.split(path_, "/"))), named("query:", query))))


def alike_tokens(labelled: DataFrame) -> DataFrame:
    """``(token, item)`` for each token of ``labelled(tokens, bad)``: tokens that are always on the same pages are one item.

    Rules can't tell such tokens apart, but every choice among them would be a
    rule of its own, twice as many with each further token.
    """
    wide = lambda *parts: F.xxhash64("tokens", *parts).cast("decimal(20,0)")
    places = labelled.select(F.explode("tokens").alias("token"), wide().alias("a"), wide(F.lit(1)).alias("b")).groupBy("token").agg(
        F.count("*").alias("pages"), F.sum("a").alias("a"), F.sum("b").alias("b"))
    return places.select("token", F.min("token").over(Window.partitionBy("pages", "a", "b")).alias("item"))


def mine_rules(labelled: DataFrame) -> DataFrame:
    """``(key, needs, confidence)`` from ``labelled(tokens, bad)``: token sets whose pages are mostly bad.

    The number of token sets is bounded by the support, not by the number of
    pages: each page is in a bounded share of them.
    """
    items = labelled.select(F.when(F.col("bad"), F.array_append("tokens", BAD)).otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(minSupport=MIN_SUPPORT, minConfidence=MIN_CONFIDENCE).fit(items)
    rules = model.associationRules.filter((F.col("consequent") == F.array(F.lit(BAD))) & (F.col("lift") >= MIN_LIFT)).select(
        F.col("antecedent").alias("needs"), "confidence")
    single = model.freqItemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    return (rules.select("needs", "confidence", F.explode("needs").alias("token")).join(single, "token")
            .groupBy("needs", "confidence").agg(F.min_by("token", "freq").alias("key")))


def judge_urls(pages: DataFrame, labels: DataFrame, work_dir: str, id_column: str = "page_id", url: str = "url") -> DataFrame:
    """``(<id>, host, path, rule, verdict, confidence)`` for each row of ``pages``.

    ``labels`` has the same id column and ``bad``, a boolean; null labels are
    not used. ``confidence`` is that of the surest mined rule that blocks the
    URL, null if there is none or a fixed rule decides. Null URLs and those
    without ``://`` have an empty host and path and are allowed.
    """
    u = pages.select(F.col(id_column).alias("id"), F.col(url).alias("url"))
    u = u.select("id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    u = materialize(u.select("id", "host", "path", fixed_rule(F.col("host"), F.col("path")).alias("fixed"),
                             tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens")), f"{work_dir}/urls")
    known = labels.filter("bad is not null").select(F.col(id_column).alias("id"), "bad")
    labelled = u.join(known, "id").select("tokens", "bad")
    alike = materialize(alike_tokens(labelled), f"{work_dir}/alike")
    # URLs with the same tokens share their verdict, so each set is matched once.
    sets = materialize(u.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token")).join(alike, "token")
                       .groupBy("tokens").agg(F.collect_set("item").alias("items")), f"{work_dir}/sets")
    baskets = labelled.join(sets, "tokens", "left").select(F.coalesce("items", F.array().cast("array<string>")).alias("tokens"), "bad")
    rules = materialize(mine_rules(baskets), f"{work_dir}/rules")
    hits = (sets.select("tokens", "items", F.explode("items").alias("key")).join(rules, "key")
            .filter(F.size(F.array_except("needs", "items")) == 0)
            .groupBy("tokens").agg(F.max("confidence").alias("confidence")))
    # Written, its size is known: while it is small, pages needn't meet by their tokens.
    joined = u.join(materialize(hits, f"{work_dir}/hits"), "tokens", "left")
    return joined.select(
        F.col("id").alias(id_column), "host", "path", F.col("fixed")["rule"].alias("rule"),
        F.coalesce(F.col("fixed")["verdict"], F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("fixed").isNull(), F.col("confidence")).alias("confidence"))


def run_url_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for every page's URL; a page is labelled by the document with its number."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), labels, new_run_dir(spark, "url-filters"))
