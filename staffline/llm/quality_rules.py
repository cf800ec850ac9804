"""Quality rules: fixed limits on text statistics, then robust multivariate outliers.

Each document gets a vector of transformed statistics. Per language and
source, a minimum-covariance-determinant estimate gives the centre and the
covariance of the most compact three quarters of the texts, each counted once
however many copies there are; a document far from that centre by Mahalanobis
distance is rejected. Everything runs as
DataFrame expressions: the estimate is a few grouped averages over one narrow
table of statistics, never over the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.text import blanks_only, let, without, words
from staffline.session import materialize, new_run_dir

SYMBOLS = "#*$%&|<>"

#: Share of a group's documents that the estimate is made from.
CORE_SHARE = 0.75
#: Concentration steps; each one lowers the determinant of the core's covariance.
STEPS = 3
#: Groups with fewer texts are pooled over the sources of their language, then over languages.
MIN_GROUP = 200
#: Number of the group for languages with too few texts of their own.
REST = 0
#: Squared distance, scaled so that a group's median is 1, beyond which a document is rejected:
#: five times as far out as a typical document.
MAX_DISTANCE = 25.0


def _repeated_words(windows: Column) -> Column:
    """How many words lie in a 3-word window that occurs twice or more.

    ``windows`` has a hash per window. Most texts repeat none. For the others
    one sort of hashes with their positions brings equal windows together.
    """
    n = F.size(windows).cast("long")
    keys = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.cast("long").alias("at"))))
    starts = let(keys, lambda ks: F.sort_array(F.transform(
        F.filter(ks, lambda k, i: (k["hash"] == F.get(ks, i + 1)["hash"]) | (k["hash"] == F.get(ks, i - 1)["hash"])),
        lambda k: k["at"])))
    covered = let(starts, lambda s: F.aggregate(
        F.transform(s, lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(s, i + 1), x + 3) - x)),
        F.lit(0).cast("long"), lambda a, b: a + b))
    return F.when(F.size(F.array_distinct(windows)) == n, F.lit(0).cast("long")).otherwise(covered)


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, and counts over its whole text as the struct ``s``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` and ``n_dup_lines`` (lines with a word, and those equal to an
    earlier one), ``n_repeat_words``, ``n_capitals``. All are zero for a null
    or empty text. ``lowest_window`` is the lowest hash of three words in a
    row, which a text shares with nearly all of its near copies; null below
    three words.
    """
    long = lambda c: c.cast("long")
    size = lambda t: long(F.octet_length(t))
    with_word = F.filter(F.split("text", "\n"), lambda x: F.length(F.trim(blanks_only(x))) > 0)
    # A step for each column that the next one reads more than once: Spark then computes it once.
    t = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(text, F.lit("")).alias("text"))
    t = t.select("*", blanks_only(F.col("text")).alias("blank_text"), with_word.alias("lines"))
    t = t.select("*", words(F.col("blank_text")).alias("words"))
    t = t.select("*", F.transform(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))).alias("windows"))
    return t.select("row", F.struct(
        long(F.size("words")).alias("n_words"),
        (long(F.length("blank_text")) - size("blank_text") + size(without(F.col("blank_text"), " "))).alias("word_chars"),
        (size("text") - size(without(F.col("text"), SYMBOLS))).alias("n_symbols"),
        long(F.size("lines")).alias("n_lines"),
        long(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        _repeated_words(F.col("windows")).alias("n_repeat_words"),
        long(F.regexp_count("text", F.lit("\\p{Lu}"))).alias("n_capitals"),
        F.array_min("windows").alias("lowest_window")).alias("s"))


def base_failed(s: Column) -> Column:
    """Fewer than 50 words, or over half of the words in repeated 3-word windows."""
    return (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


#: Transformed statistics, each with the standard deviation it is given at least: shares of
#: rare things are zero in most documents, and a core without spread would reject all others.
FEATURES = [
    (lambda s: F.log(s["n_words"] + F.lit(1.0)), 0.3),
    (lambda s: F.log((s["word_chars"] + 1.0) / (s["n_words"] + 1.0)), 0.1),
    (lambda s: F.sqrt(s["n_symbols"] / (s["word_chars"] + 1.0)), 0.05),
    (lambda s: F.sqrt(s["n_dup_lines"] / (s["n_lines"] + 1.0)), 0.15),
    (lambda s: F.sqrt(s["n_repeat_words"] / (s["n_words"] + 1.0)), 0.1),
    (lambda s: F.sqrt(s["n_capitals"] / (s["word_chars"] + 1.0)), 0.05),
]
D = len(FEATURES)
LOWER = [(i, j) for i in range(D) for j in range(i + 1)]
total = lambda terms: reduce(lambda a, b: a + b, terms)


def _vector(s: Column) -> list[Column]:
    return [f(s).alias(f"x{i}") for i, (f, _) in enumerate(FEATURES)]


def _whiten(moments: DataFrame) -> DataFrame:
    """From mean ``m*`` and covariance ``c*_*`` to the inverse ``w*_*`` of its Cholesky factor.

    One row per group, so these few dozen divisions cost nothing.
    """
    t = moments
    for i, j in LOWER:
        rest = total([F.lit(0.0)] + [F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}") for k in range(j)])
        cell = F.col(f"c{i}_{j}") - rest
        # Rounding can push a pivot below the variance that was added to the diagonal.
        t = t.withColumn(f"l{i}_{j}", F.sqrt(F.greatest(cell, F.lit(FEATURES[i][1] ** 2 / 4)))
                         if i == j else cell / F.col(f"l{j}_{j}"))
    for j in range(D):
        for i in range(j, D):
            inner = total([F.lit(0.0)] + [F.col(f"l{i}_{k}") * F.col(f"w{k}_{j}") for k in range(j, i)])
            t = t.withColumn(f"w{i}_{j}", (F.lit(1.0) if i == j else -inner) / F.col(f"l{i}_{i}"))
    return t.select("grp", *[f"m{i}" for i in range(D)], *[f"w{i}_{j}" for i, j in LOWER])


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x*`` under the group's ``m*`` and ``w*_*``."""
    return total([F.pow(total([F.col(f"w{i}_{j}") * (F.col(f"x{j}") - F.col(f"m{j}")) for j in range(i + 1)]), 2)
                  for i in range(D)])


def _one_per_text(points: DataFrame, *by: str) -> DataFrame:
    """One point for each ``copy`` in a group, so that a text counts once however often it was copied."""
    return points.groupBy(*by, "copy").agg(*[F.min(f"x{i}").alias(f"x{i}") for i in range(D)])


def fit_groups(stats: DataFrame, work_dir: str) -> DataFrame:
    """One row per (lang, source) with the robust centre, spread and distance scale of its group.

    ``stats`` has ``lang``, ``source`` and the struct ``s`` of
    :func:`with_statistics`. Documents that fail the base rules take no part,
    and copies of a text count once. A source with fewer than ``MIN_GROUP``
    texts is judged with the other small sources of its language, and where
    those are too few, with all such languages together. Should even these
    have fewer texts, the estimate for them is made from the whole table. Null
    is a language or source of its own.
    """
    x = [F.col(f"x{i}") for i in range(D)]
    texts = stats.filter(~base_failed(F.col("s"))).select("lang", "source", "s.lowest_window", *_vector(F.col("s")))
    # Unrelated texts can share a common phrase, but then seldom also their rounded statistics.
    texts = texts.withColumn("copy", F.xxhash64("lowest_window", *[F.round(c / floor) for c, (_, floor) in zip(x, FEATURES)]))
    texts = materialize(_one_per_text(texts, "lang", "source"), f"{work_dir}/texts")
    same = lambda a, b: a["lang"].eqNullSafe(b["lang"]) & a["source"].eqNullSafe(b["source"])
    sizes = materialize(texts.groupBy("lang", "source").agg(F.count("*").alias("n")), f"{work_dir}/sizes")
    small = sizes.filter(F.col("n") < MIN_GROUP)
    pools = materialize(texts.join(small, same(texts, small), "left_semi").groupBy(F.col("lang").alias("_lang")).agg(
        F.count_distinct("copy").alias("pooled")), f"{work_dir}/pools")
    groups = materialize(sizes.join(pools, F.col("lang").eqNullSafe(F.col("_lang")), "left").select(
        "lang", "source", F.when(F.col("n") >= MIN_GROUP, F.xxhash64("lang", F.isnull("lang"), "source", F.isnull("source")))
        .when(F.col("pooled") >= MIN_GROUP, F.xxhash64("lang", F.isnull("lang"))).otherwise(REST).alias("grp")), f"{work_dir}/groups")
    grouped = texts.join(groups, same(texts, groups)).select("grp", "copy", *x)
    rest = grouped.filter(F.col("grp") == REST).agg(F.count_distinct("copy")).first()[0]
    if 0 < rest < MIN_GROUP:
        grouped = grouped.filter(F.col("grp") != REST).unionByName(texts.select(F.lit(REST).alias("grp"), "copy", *x))
    # Once more, for texts that several sources of a group have.
    points = materialize(_one_per_text(grouped, "grp"), f"{work_dir}/points")

    # Start: medians and spreads by coordinate, which outliers can't move far.
    mid = points.groupBy("grp").agg(*[
        F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(D)])
    start = [F.col(f"q{i}")[1].alias(f"m{i}") for i in range(D)] + [
        (F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) + floor ** 2 if i == j else F.lit(0.0)).alias(f"c{i}_{j}")
        for i, j in LOWER for floor in [FEATURES[i][1]]]
    model = materialize(_whiten(mid.select("grp", *start)), f"{work_dir}/model0")
    for step in range(1, STEPS + 1):
        far = points.join(model, "grp").select("grp", *[f"x{i}" for i in range(D)], _distance().alias("d2"))
        # Written, its size is known: one row per group joins without dealing the points out by group.
        limit = materialize(far.groupBy("grp").agg(F.percentile_approx("d2", CORE_SHARE, 1000).alias("edge")), f"{work_dir}/edge{step}")
        core = far.join(limit, "grp").filter("d2 <= edge")
        moments = core.groupBy("grp").agg(
            *[F.avg(f"x{i}").alias(f"m{i}") for i in range(D)],
            *[(F.covar_pop(f"x{i}", f"x{j}") + (FEATURES[i][1] ** 2 if i == j else 0.0)).alias(f"c{i}_{j}")
              for i, j in LOWER])
        model = materialize(_whiten(moments), f"{work_dir}/model{step}")
    scale = (points.join(model, "grp").select("grp", _distance().alias("d2"))
             .groupBy("grp").agg(F.greatest(F.percentile_approx("d2", 0.5, 1000), F.lit(0.1)).alias("scale")))
    return materialize(groups.join(model, "grp").join(scale, "grp").drop("grp"), f"{work_dir}/fitted")


def judge(stats: DataFrame, fitted: DataFrame) -> DataFrame:
    """``stats`` with ``base_failed``, ``distance`` (null where ``fitted`` has no such language and source) and ``kept``.

    A column of ``stats`` with one of these names is replaced.
    """
    own = [c for c in stats.columns if c not in ("base_failed", "distance", "kept")]
    g = fitted.withColumnsRenamed({"lang": "_lang", "source": "_source"}).select(
        "_lang", "_source", F.struct(*[c for c in fitted.columns if c not in ("lang", "source")]).alias("_fit"))
    joined = stats.join(g, stats["lang"].eqNullSafe(g["_lang"]) & stats["source"].eqNullSafe(g["_source"]), "left")
    x = [f(F.col("s")) for f, _ in FEATURES]
    fit = F.col("_fit")
    d2 = total([F.pow(total([fit[f"w{i}_{j}"] * (x[j] - fit[f"m{j}"]) for j in range(i + 1)]), 2) for i in range(D)])
    out = joined.select(*own, base_failed(F.col("s")).alias("base_failed"), (d2 / fit["scale"]).alias("distance"))
    return out.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(True)))


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict for every document: one scan of the texts."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    work = new_run_dir(spark, "quality-rules")
    stats = materialize(with_statistics(docs).select("row.doc_id", "row.lang", "row.source", "s"), f"{work}/stats")
    return judge(stats, fit_groups(stats, work)).select("doc_id", *[F.col("s")[c].alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "base_failed", "kept", "distance")


def keep_good(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, unchanged and with the same columns.

    Rows are written once together with their statistics, so that the texts are
    scanned once; repeated rows each get the same verdict.
    """
    work = new_run_dir(spark, "quality-filter")
    counted = materialize(with_statistics(docs), f"{work}/counted").select("row.lang", "row.source", "s", "row")
    return judge(counted, fit_groups(counted.drop("row"), work)).filter("kept").select("row.*")
