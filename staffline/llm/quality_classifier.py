"""Quality classifier: evidence from the text, tempered by what is known of the site.

A logistic regression scores each document. Scores are then averaged by site
and by section, and sparse averages are shrunk: a section's towards its site's
and a site's towards the global one, the more so the less groups differ beyond
chance (empirical Bayes). The section's average replaces the global one as
the prior that the document's own evidence updates.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.url_filters import host, path
from staffline.session import materialize, new_run_dir

#: The classifier is fitted on at most this many labelled documents, chosen by a hash of their ids.
MAX_LABELLED = 10_000
FEATURES = 1 << 16
MIN_SCORE = 0.5


def tokens(text: Column) -> Column:
    """Lower-case words, and marks for how repetitive, shouted or full of symbols the text is."""
    t = F.coalesce(text, F.lit(""))
    ws = F.regexp_extract_all(F.lower(t), F.lit("\\p{L}+"), F.lit(0))
    share = lambda part, of: F.least(F.lit(9), F.ceil(20 * part / (of + 1)))
    mark = lambda name, *levels: F.concat_ws(" ", F.lit(name), *levels)
    chars = F.length(t)
    return F.array_append(F.array_append(F.array_append(
        ws, mark("(different words)", F.floor(10 * F.size(F.array_distinct(ws)) / (F.size(ws) + 1)), F.floor(F.log2(F.size(ws) + F.lit(1.0)) / 3))),
        mark("(capitals)", share(F.regexp_count(t, F.lit("\\p{Lu}")), chars))),
        mark("(symbols)", share(F.regexp_count(t, F.lit("[^\\p{L}\\p{N}\\s.,]")), chars)))


def fit_classifier(docs: DataFrame, labels: DataFrame, work_dir: str):
    """A classifier of ``features`` from ``docs(doc_id, text)`` and ``labels(doc_id, good)``; None without both classes."""
    chosen = labels.filter("doc_id is not null and good is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(MAX_LABELLED)
    rows = docs.join(F.broadcast(chosen), "doc_id").select(  # at most MAX_LABELLED rows of two numbers
        tokens(F.col("text")).alias("tokens"), F.col("good").cast("double").alias("label"))
    points = materialize(_hashing().transform(rows).select("features", "label"), f"{work_dir}/labelled")
    if points.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(regParam=0.001, maxIter=60, standardization=False).fit(points)


def _hashing() -> HashingTF:
    return HashingTF(inputCol="tokens", outputCol="features", numFeatures=FEATURES, binary=True)


def _strength(groups: DataFrame, above: str) -> DataFrame:
    """How many documents the average above a group is worth to it, as one row with ``strength``.

    ``groups`` has ``n``, ``total`` and ``squares`` of the scores, and ``above`` names their larger group.
    Averages of small groups differ by chance alone. Only what they differ beyond that speaks
    against the average above. Where no group has two documents, all differences count as chance.
    """
    square = lambda total, n: total * total / n
    sums = groups.groupBy(above).agg(
        F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares"),
        F.sum(square(F.col("total"), F.col("n"))).alias("between"), (F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("uneven"))
    t = sums.agg(F.sum("groups").alias("groups"), F.count("*").alias("above"), F.sum("n").alias("n"), F.sum("squares").alias("squares"),
                 F.sum("between").alias("between"), F.sum(square(F.col("total"), F.col("n"))).alias("whole"), F.sum("uneven").alias("uneven"))
    free = F.col("n") - F.col("groups")
    chance = F.when(free > 0, (F.col("squares") - F.col("between")) / F.greatest(free, F.lit(1)))
    beyond = (F.col("between") - F.col("whole") - (F.col("groups") - F.col("above")) * chance) / F.greatest(F.col("n") - F.col("uneven"), F.lit(1e-9))
    return t.select(F.when(beyond > 1e-12, F.least(F.lit(1e6), F.greatest(F.lit(1e-3), chance / beyond))).otherwise(1e6).alias("strength"), F.lit(0).alias("one"))


def site_averages(scored: DataFrame) -> DataFrame:
    """One row per section of ``scored(site, section, p)`` with what :func:`prior` needs."""
    sections = scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("p").alias("total"), F.sum(F.col("p") * F.col("p")).alias("squares"))
    sites = sections.groupBy("site").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")]).withColumn("one", F.lit(0))
    whole = sites.groupBy("one").agg((F.sum("total") / F.sum("n")).alias("global_mean"))
    whole = whole.join(_strength(sites, "one").withColumnRenamed("strength", "site_strength"), "one").join(
        _strength(sections, "site").withColumnRenamed("strength", "section_strength"), "one")
    sites = sites.join(whole, "one").select(F.col("site").alias("_site"), F.col("n").alias("site_n"), F.col("total").alias("site_total"),
                                            "global_mean", "site_strength", "section_strength")
    return sections.join(sites, sections["site"].eqNullSafe(sites["_site"])).drop("_site", "squares")


def prior(p: Column) -> Column:
    """What a document's section and site say about it, without its own score ``p``."""
    site = (F.col("site_total") - p + F.col("site_strength") * F.col("global_mean")) / (F.col("site_n") - 1 + F.col("site_strength"))
    section = (F.col("total") - p + F.col("section_strength") * site) / (F.col("n") - 1 + F.col("section_strength"))
    return F.least(F.greatest(section, F.lit(1e-6)), F.lit(1 - 1e-6))


def classify(docs: DataFrame, labels: DataFrame, work_dir: str, site: str = "source", section: str = "lang",
             places: DataFrame | None = None) -> DataFrame:
    """``(doc_id, text_score, prior, score, kept)`` for each row of ``docs``.

    ``site`` and ``section`` name the columns of the two levels; null is a
    value of its own. With ``places``, one row per ``doc_id``, they are taken from there. Without labels of both classes every score is 1.
    """
    model = fit_classifier(docs.select("doc_id", "text"), labels, work_dir)
    if model is None:
        return docs.select("doc_id", *[F.lit(1.0).alias(c) for c in ("text_score", "prior", "score")], F.lit(True).alias("kept"))
    levels = [F.col(site).alias("site"), F.col(section).alias("section")]
    t = docs.select("doc_id", *([] if places is not None else levels), tokens(F.col("text")).alias("tokens"))
    good = F.least(F.greatest(vector_to_array("probability")[1], F.lit(1e-6)), F.lit(1 - 1e-6))
    scored = model.transform(_hashing().transform(t)).select(*[c for c in t.columns if c != "tokens"], good.alias("p"))
    if places is not None:  # joined to the scores, so that no text is shuffled
        scored = scored.join(places.select("doc_id", *levels), "doc_id", "left")
    scored = materialize(scored, f"{work_dir}/scored")
    averages = materialize(site_averages(scored), f"{work_dir}/averages").withColumnsRenamed({"site": "_site", "section": "_section"})
    odds = lambda p: p / (1 - p)
    joined = scored.join(averages, scored["site"].eqNullSafe(averages["_site"]) & scored["section"].eqNullSafe(averages["_section"])).withColumn(
        "prior", prior(F.col("p")))
    combined = odds(F.col("p")) * odds(F.col("prior")) / odds(F.col("global_mean"))
    return joined.select("doc_id", F.col("p").alias("text_score"), "prior", (combined / (1 + combined)).alias("score")).withColumn(
        "kept", F.col("score") >= MIN_SCORE)


def run_quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; toxic documents count as bad.

    Host and first part of the path come from the page with the document's
    number; documents without a page share one site.
    """
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select(
        "doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select(
        F.col("page_id").alias("doc_id"), host(F.col("url")).alias("host"), F.split_part(path(F.col("url")), F.lit("/"), F.lit(2)).alias("section"))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return classify(docs, labels, new_run_dir(spark, "quality-classifier"), "host", "section", pages)
