"""Mixing sources to target weights by Pareto order sampling.

A source whose target is above its size gives each document a whole number of
certain copies. What is left of the target is a sample without replacement:
documents are ranked by random odds divided by inclusion odds and taken from
the front until the words suffice. The front is described by one threshold
per source, so applying a mix moves no text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.llm.text import blanks_only, words
from staffline.session import materialize, new_run_dir

#: Slices of the ranking whose words are summed first; only the slice with the threshold is sorted.
SLICES = 4096


@dataclass(frozen=True)
class Mix:
    """Weights repeat over the sources in code-point order, null last."""

    weights: tuple[float, ...] = (3.0, 1.0, 2.0)
    total_share: float = 1.5
    max_copies: int = 2
    seed: int = 17


def source_targets(sizes: DataFrame, mix: Mix) -> DataFrame:
    """``(source, source_size, target)``, one row per source.

    The total is shared by weight; no source gets more than ``max_copies``
    times its size, and what is over goes to the others by weight. In the
    order of size per weight, a source is full exactly if an equal rate for
    all that are left would fill it.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    w = F.array(*map(F.lit, mix.weights))
    t = by_source.withColumn("weight", F.get(w, place % len(mix.weights))).withColumn("most", mix.max_copies * F.col("source_size"))
    whole = Window.partitionBy(F.lit(0))
    order = whole.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before = lambda c: F.coalesce(F.sum(c).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    t = (t.withColumn("rest", mix.total_share * F.sum("source_size").over(whole) - before("most"))
         .withColumn("rest_weight", F.sum("weight").over(whole) - before("weight")))
    t = t.withColumn("full", F.col("most") * F.col("rest_weight") <= F.col("rest") * F.col("weight"))
    rate = F.min(F.when(~F.col("full"), F.struct(F.col("most") / F.col("weight"), F.col("rest") / F.col("rest_weight")))).over(whole)
    return t.select("source", "source_size",
                    F.when(F.col("full"), F.col("most").cast("double")).otherwise(rate["col2"] * F.col("weight")).alias("target"))


def _rank(id_: Column, p: Column, preference: Column, seed: int) -> Column:
    """Random odds ``u / (1 - u)`` over inclusion odds, ``q``, as ``q / (1 + q)``: between 0 and 1 in the same order."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_), 12) + 0.5) / float(1 << 52)
    random, inclusion = u * (1 - p), (1 - u) * preference * p
    return random / (random + inclusion)


def plan_mix(sizes: DataFrame, mix: Mix, work_dir: str) -> DataFrame:
    """How to take each source: ``source, source_size, target, certain, p, cut_rank, cut_id``.

    ``sizes`` has ``id``, ``source``, ``size`` and ``preference``, a factor on
    a document's inclusion odds. Every document is taken ``certain`` times,
    and once more if its ``(rank, id)`` is at or before the cut.
    """
    t = source_targets(sizes, mix)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    t = materialize(t.withColumn("certain", F.floor(ratio + 1e-9)).withColumn("p", F.greatest(ratio - F.col("certain"), F.lit(0.0)))
                    .withColumn("need", F.col("target") - F.col("certain") * F.col("source_size")), f"{work_dir}/targets")
    s = t.select(F.col("source").alias("_source"), "p", "need").filter("p > 0")
    ranked = sizes.join(s, sizes["source"].eqNullSafe(s["_source"])).select(
        "source", "id", "size", "need", _rank(F.col("id"), F.col("p"), F.col("preference"), mix.seed).alias("rank"))
    ranked = ranked.withColumn("slice", F.least(F.floor(F.col("rank") * SLICES), F.lit(SLICES - 1)))
    sums = ranked.groupBy("source", "slice").agg(F.sum("size").alias("words"), F.max("need").alias("need"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("slice"))
    cut = sums.withColumn("before", upto - F.col("words")).filter("before < need").groupBy(F.col("source").alias("_source")).agg(
        F.max(F.struct("slice", "before")).alias("cut"))
    last = ranked.join(cut, ranked["source"].eqNullSafe(cut["_source"]) & (ranked["slice"] == cut["cut"]["slice"]))
    order = Window.partitionBy("source").orderBy("rank", "id", "size")
    # The document on the border is in if that brings the source closer to its target.
    taken = last.withColumn("at", F.col("cut")["before"] + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    edge = taken.groupBy("source").agg(
        F.max(F.when(F.col("at") - F.col("size") / 2 < F.col("need"), F.struct("rank", "id"))).alias("edge"),
        F.min(F.col("slice") / SLICES).alias("floor")).select(
        F.col("source").alias("_source"), F.coalesce(F.col("edge")["rank"], "floor").alias("cut_rank"), F.col("edge")["id"].alias("cut_id"))
    return materialize(t.join(edge, t["source"].eqNullSafe(edge["_source"]), "left").drop("_source", "need"), f"{work_dir}/plan")


def with_copies(docs: DataFrame, plan: DataFrame, mix: Mix, id_column: str = "doc_id", preference: Column | None = None) -> DataFrame:
    """``docs`` as the struct ``row``, with its ``source_size``, ``target`` and number of ``copies``.

    Documents that share an id share their random number; a missing id counts
    as one id.
    """
    p = plan.withColumnRenamed("source", "_source")
    rank = _rank(F.col("row")[id_column], F.col("p"), preference if preference is not None else F.lit(1.0), mix.seed)
    id_ = F.col("row")[id_column]
    in_front = (rank < F.col("cut_rank")) | ((rank == F.col("cut_rank")) & (id_.isNull() | (id_ <= F.col("cut_id"))))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return rows.join(p, F.col("row")["source"].eqNullSafe(F.col("_source")), "left").select(
        "row", "source_size", "target",
        (F.col("certain") + F.when((F.col("p") > 0) & in_front, 1).otherwise(0)).cast("int").alias("copies"))


def _sizes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", F.size(words(blanks_only(F.col("text")))).cast("long").alias("size"))


def _for_plan(sizes: DataFrame) -> DataFrame:
    return sizes.select(F.col("doc_id").alias("id"), "source", "size", F.lit(1.0).alias("preference"))


def run_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document when its source is mixed to its target."""
    mix, work = Mix(), new_run_dir(spark, "mixing")
    sizes = materialize(_sizes(spark.read.parquet(f"{tables_dir}/documents.parquet")), f"{work}/sizes")
    out = with_copies(sizes, plan_mix(_for_plan(sizes), mix, work), mix)
    return out.select("row.doc_id", "row.size", "source_size", "target", (F.col("copies") * F.col("row")["size"]).alias("taken"))


def mix_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, with the same columns."""
    mix, work = Mix(), new_run_dir(spark, "mixed-corpus")
    plan = plan_mix(_for_plan(materialize(_sizes(docs), f"{work}/sizes")), mix, work)
    return with_copies(docs, plan, mix).filter("copies > 0").select(
        F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")
