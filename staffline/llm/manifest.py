"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are the leaves of one tree per group, in order; the groups' roots are the
leaves of the tree above. Nodes of a level find the others of their run by an
equijoin on computed sibling numbers, and the first of each run emits the
parent. Proofs are then handed down level by level: a node's proof is its own
siblings and then its parent's proof.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.session import materialize, new_run_dir

#: One document in how many is checked with a false character count.
TAMPERED = 7
#: Levels of proofs that are handed down before they are written.
STRIDE = 8


def hexed(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def row_digest(*values: Column) -> Column:
    """Digest of a row: ``-`` for a null, else the value's length in bytes, a colon and the value."""
    text = [v.cast("string") for v in values]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.unhex(F.sha2(F.concat(*marked), 256))


def parent(before: Column, node: Column, after: Column) -> Column:
    """Digest of a run in hexadecimal writing: a node between the siblings before and after it."""
    return F.unhex(F.sha2(F.concat(hexed(before), hexed(node), hexed(after)), 256))


def numbered(rows: DataFrame, group: str, order: list[str], path: str) -> DataFrame:
    """``rows`` with ``number``, their place from 0 within ``group``, and ``size``, the group's number of rows.

    Rows are sorted by ranges and written, so that places stay what they are
    if an executor is lost. No task holds a whole group. ``order`` must tell all rows apart.
    """
    keys = [F.asc_nulls_first(c) for c in (group, *order)]
    placed = materialize(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()), path)
    part = F.shiftright("place", 33).alias("part")  # monotonically increasing ids have the partition above 33 bits
    parts = placed.groupBy(group, part).agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    w = Window.partitionBy(group)
    before = F.coalesce(F.sum("rows").over(w.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(group, "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(w).alias("size"))
    return placed.withColumn("part", part).join(parts, [group, "part"]).select(
        *rows.columns, (F.col("place") + F.col("shift")).alias("number"), "size")


def with_siblings(nodes: DataFrame, width: int) -> DataFrame:
    """``nodes`` with the digests of their run's other nodes, joined, ``before`` and ``after`` them."""
    slot, run = F.col("number") % width, [F.col("node")]
    others = nodes.select("tree", F.col("number").alias("sibling"), F.col("node").alias("other"))
    columns = nodes.columns
    for shift in range(1, width):
        sibling = F.col("number").bitwiseXOR(F.lit(1)) if width == 2 else F.col("number") - slot + (slot + shift) % width
        nodes = nodes.withColumn("sibling", sibling).join(others.withColumnRenamed("other", f"other {shift}"), ["tree", "sibling"], "left")
        run.append(F.col(f"other {shift}"))
    none = F.lit(b"")
    at = lambda place: F.coalesce(F.get(F.array(*run), F.pmod(F.lit(place) - slot, F.lit(width)).cast("int")), none)
    beside = lambda wanted: F.concat(*[F.when(wanted(F.lit(place)), at(place)).otherwise(none) for place in range(width)])
    return nodes.select(*columns, beside(lambda p: p < slot).alias("before"), beside(lambda p: p > slot).alias("after"))


def grow(leaves: DataFrame, work_dir: str, width: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels of every tree from the leaves up, and the roots: ``tree``, ``node`` and ``height``, the number of levels below.

    ``leaves`` has ``tree``, ``number``, ``size`` (of the tree), ``node`` and any
    other columns, which the first level keeps. A lone leaf is the root.
    """
    levels, nodes, rooted = [], leaves, []
    size = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        rooted.append(nodes.filter("size = 1").select("tree", "node", F.lit(len(levels)).alias("height")))
        if size <= 1:
            return levels, reduce(DataFrame.unionByName, rooted)
        levels.append(materialize(with_siblings(nodes.filter("size > 1"), width), f"{work_dir}/level-{len(levels)}"))
        nodes = levels[-1].filter(F.col("number") % width == 0).select(
            "tree", F.expr(f"number div {width}").alias("number"), F.expr(f"(size + {width - 1}) div {width}").alias("size"),
            parent(F.lit(b""), F.col("node"), F.col("after")).alias("node"))
        size = -(-size // width)


def hand_down(leaves: DataFrame, levels: list[DataFrame], roots: DataFrame, work_dir: str, width: int) -> DataFrame:
    """``leaves`` with ``proof``: ``before`` and ``after`` for each level up to the root, and then the root's own ``proof``."""
    step = F.array(F.struct("before", "after"))
    below = None  # proofs of the nodes of the level above
    for k in reversed(range(len(levels))):
        top = roots.filter(F.col("height") == k + 1).select("tree", F.lit(0).cast("long").alias("up"), "proof")
        above = top if below is None else top.unionByName(below.select("tree", F.col("number").alias("up"), "proof"))
        below = levels[k].withColumn("up", F.expr(f"number div {width}")).join(above, ["tree", "up"]).select(
            *(leaves.columns if k == 0 else ["tree", "number"]), F.concat(step, "proof").alias("proof"))
        if k and k % STRIDE == 0:
            below = materialize(below, f"{work_dir}/proofs-{k}")
    alone = leaves.filter("size = 1").join(roots.select("tree", "proof"), "tree").select(*leaves.columns, "proof")
    return alone if below is None else below.unionByName(alone)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to."""
    return F.aggregate(proof, leaf, lambda node, s: parent(s["before"], node, s["after"]))


def build_manifest(rows: DataFrame, order: list[str], work_dir: str, width: int = 2) -> DataFrame:
    """``rows`` with ``proof``, ``subroot`` and ``root``, for ``fold(node, proof) == root``.

    ``rows`` has a digest ``node`` and a string ``tree``, never null, which
    says to which tree it belongs; leaves go by ``order``, which must tell all
    rows apart. A run has ``width`` nodes, the last one of a level maybe fewer. No rows give no rows.
    """
    leaves = materialize(numbered(rows, "tree", order, f"{work_dir}/sorted"), f"{work_dir}/leaves")
    levels, subroots = grow(leaves, f"{work_dir}/trees", width)
    subroots = materialize(subroots, f"{work_dir}/subroots")
    upper = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("lower"), "node", F.col("height").alias("lower height"))
    upper = materialize(numbered(upper, "tree", ["lower"], f"{work_dir}/sorted-subroots"), f"{work_dir}/upper-leaves")
    upper_levels, root = grow(upper, f"{work_dir}/upper", width)
    root = materialize(root.withColumn("proof", F.expr("cast(array() as array<struct<before: binary, after: binary>>)")), f"{work_dir}/root")
    tops = hand_down(upper, upper_levels, root, f"{work_dir}/upper", width).join(root.select("tree", F.col("node").alias("root")), "tree")
    tops = materialize(tops.select(F.col("lower").alias("tree"), F.col("lower height").alias("height"), F.col("node").alias("subroot"), "root", "proof"),
                       f"{work_dir}/tops")
    proven = hand_down(leaves, levels, tops, f"{work_dir}/trees", width)
    return proven.join(tops.select("tree", "subroot", "root"), "tree").select(*rows.columns, "proof", "subroot", "root")


def run_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's digest and proof in a manifest with a tree per language, checked with some false character counts."""
    work = new_run_dir(spark, "manifest")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    leaf = lambda n_chars: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    false = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % TAMPERED == 0) & F.col("n_chars").isNotNull()
    rows = docs.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), leaf(F.col("n_chars")).alias("node"),
        F.when(false, leaf(F.col("n_chars") + 1)).alias("false node"), F.monotonically_increasing_id().alias("row"))
    rows = build_manifest(materialize(rows, f"{work}/digests"), ["doc_id", "row"], work)
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(hexed(s["before"]), hexed(s["after"]))), "")
    folded = fold(F.coalesce("false node", "node"), F.col("proof"))
    return rows.select("doc_id", hexed("node").alias("leaf"), hexed("subroot").alias("subroot"), hexed("root").alias("root"),
                       F.sha2(siblings, 256).alias("proof_sha256"), hexed(folded).alias("folded_root")
                       ).withColumn("verified", F.col("folded_root") == F.col("root"))
