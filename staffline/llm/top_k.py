"""Exact top-k search by inner product.

Candidates are ordered by length and cut into blocks. The longest vectors give
each query a first score to beat; by Cauchy-Schwarz, a block whose longest
vector can't reach it is never sent to the query. Inside a block, vectors are
rotated so that most of their length lies in the first coordinates: a partial
product plus the product of the remaining lengths bounds the score, and only
candidates whose bound is high enough are multiplied out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.session import materialize, new_run_dir

#: Rows of a block, of candidates as of queries; small tables still get ``MIN_BLOCKS`` blocks of candidates.
BLOCK_ROWS = 8192
MIN_BLOCKS = 16
#: Candidates of a block that meet its queries at a time, which bounds a task's memory.
SLICE_ROWS = 512
MAX_BANDS = 1024
#: The longest vectors, which give each query its first score to beat.
SEEDS = 1024
#: Rotated coordinates in the partial product, as a share of all.
HEAD_SHARE = 0.25
#: Vectors that the rotation is fitted on. It only affects speed: every rotation keeps the results exact.
ROTATION_SAMPLE = 4096


def scaled(vector: Column, scale: int = 1024) -> Column:
    """Components as ``floor(scale * x)``; null for a vector that is null or has a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _search(k: int, rotation: np.ndarray):
    head = max(1, int(len(rotation) * HEAD_SHARE))
    rest = lambda m: np.sqrt((m[:, head:] ** 2).sum(axis=1))

    def block(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        """Each query's ``k`` best pairs: higher score first, then smaller id."""
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        q, own, beat = _matrix(queries["v"]), queries["id"].to_numpy(), queries["beat"].to_numpy()
        q_turned = q @ rotation
        q_rest = rest(q_turned)
        # In order of ids, a later candidate never goes before an equal score.
        candidates = candidates.sort_values("id")
        best, best_ids = np.full((len(q), k), -np.inf), np.zeros((len(q), k), dtype=np.int64)
        for at in range(0, len(candidates), SLICE_ROWS):
            part = candidates.iloc[at:at + SLICE_ROWS]
            c, ids = _matrix(part["v"]), part["id"].to_numpy()
            c_turned = c @ rotation
            bound = q_turned[:, :head] @ c_turned[:, :head].T + np.outer(q_rest, rest(c_turned))
            # Scores are whole numbers, so half a unit covers rounding in the rotated products.
            possible = bound >= beat[:, None] - 0.5
            rows, some = possible.any(axis=1), possible.any(axis=0)
            if not rows.any():
                continue
            allowed = possible[np.ix_(rows, some)] & (own[rows, None] != ids[some])
            scores = np.hstack([best[rows], np.where(allowed, q[rows] @ c[some].T, -np.inf)])
            all_ids = np.hstack([best_ids[rows], np.broadcast_to(ids[some], allowed.shape)])
            top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            best[rows], best_ids[rows] = np.take_along_axis(scores, top, axis=1), np.take_along_axis(all_ids, top, axis=1)
            beat = np.maximum(beat, best[:, -1])
        row, place = np.nonzero(best > -np.inf)
        return pd.DataFrame({"query_id": own[row], "vec_id": best_ids[row, place], "score": best[row, place].astype(np.int64)})

    return block


def top_k(vectors: DataFrame, queries: DataFrame, k: int, work_dir: str) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` best candidates other than itself.

    Both tables have ``id`` and ``v``, an array of whole numbers small enough
    that products are exact in doubles. Rows with a null ``id`` or ``v`` take
    no part; all vectors have the same length. Equal scores go to smaller ids;
    fewer than ``k`` candidates are all returned. Repeated rows count once.
    """
    spark = vectors.sparkSession
    sized = lambda t: t.filter("id is not null and v is not null").select("id", F.col("v").cast("array<double>").alias("v")).select(
        "id", "v", F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)).alias("length")).dropDuplicates(["id"])
    rows, asked = materialize(sized(vectors), f"{work_dir}/vectors"), materialize(sized(queries), f"{work_dir}/queries")
    n, n_asked = rows.count(), asked.count()
    if not n or not n_asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    bands = min(MAX_BANDS, max(MIN_BLOCKS, n // BLOCK_ROWS))
    edges = sorted(set(rows.agg(F.percentile_approx("length", [i / bands for i in range(1, bands)], 10_000)).first()[0]))
    band_of = lambda length: F.size(F.filter(F.array(*map(F.lit, edges)), lambda e: e < length))

    seeds = rows.orderBy(F.desc("length"), "id").limit(SEEDS).toPandas()
    seed_ids, seed_matrix = seeds["id"].to_numpy(), _matrix(seeds["v"])
    rotation = np.linalg.svd(_matrix(rows.select("v").limit(ROTATION_SAMPLE).toPandas()["v"]), full_matrices=True)[2].T

    @F.pandas_udf("double")
    def to_beat(ids: pd.Series, v: pd.Series) -> pd.Series:
        scores = np.where(ids.to_numpy()[:, None] != seed_ids, _matrix(v) @ seed_matrix.T, -np.inf)
        return pd.Series(np.sort(scores, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(ids), -np.inf))

    # Many vectors can have one length: a band's rows are dealt over as many blocks as they fill.
    block_rows = min(BLOCK_ROWS, -(-n // MIN_BLOCKS))
    banded = rows.withColumn("band", band_of(F.col("length")))
    parts = materialize(banded.groupBy("band").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("parts")), f"{work_dir}/parts")
    query_parts = -(-n_asked // BLOCK_ROWS)
    candidates = banded.join(parts, "band").select(
        "id", "v", "band", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))).alias("query_part"))
    least = F.when((F.col("beat") > 0) & (F.col("length") > 0), F.col("beat") / F.col("length") * (1 - 1e-9)).otherwise(F.lit(-1.0))
    sent = (asked.withColumn("beat", to_beat("id", "v"))
            .select("id", "v", "beat", F.explode(F.sequence(band_of(least), F.lit(len(edges)))).alias("band"))
            .join(parts, "band")
            .select("id", "v", "beat", "band", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                    F.pmod(F.xxhash64("id"), F.lit(query_parts)).cast("int").alias("query_part")))
    key = ["band", "part", "query_part"]
    found = sent.groupBy(*key).cogroup(candidates.groupBy(*key)).applyInPandas(
        _search(k, rotation), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors, by inner product, of every hundredth vector."""
    v = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), scaled(F.col("embedding")).alias("v"))
    return top_k(v, v.filter("id % 100 = 0"), 10, new_run_dir(spark, "top-k"))
