"""Exact order statistics per group without gathering a group in one task.

Values are counted per ``(group, value)`` first, with map-side partial
aggregation. A group can still hold very many distinct values (cents make
salaries nearly unique), so the distinct values are cut into equal-frequency
bands whose bounds come from ``percentile_approx`` (a bounded sketch per
group). Counts per band give, with a running sum over at most ``bands`` rows
per group, the number of values below every band; a window inside one band
then finishes the exact rank. No window ever spans a whole group.

Percentile p of n sorted values v0..v(n-1) is ``v(k) + f * (v(k+1) - v(k))``
with ``k + f = p * (n - 1)``, the same linear interpolation as Spark's
``percentile``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BANDS = 256


def _with_band_totals(df: DataFrame, group: list[str], value: str, bands: int):
    counts = (df.filter(F.col(value).isNotNull())
                .groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c")))
    probs = [i / bands for i in range(1, bands)]
    bounds = (counts.groupBy(*group)
              .agg(F.percentile_approx(value, probs, 10 * bands).alias("_bounds"))
              .withColumnsRenamed({g: "_k_" + g for g in group}))
    on = [F.col(g).eqNullSafe(F.col("_k_" + g)) for g in group]
    banded = (counts.join(bounds, on)
              .withColumn("_band", F.size(F.filter("_bounds", lambda b: b < F.col(value))))
              .drop("_bounds", *["_k_" + g for g in group]))
    per_band = banded.groupBy(*group, "_band").agg(F.sum("_c").alias("_bc"))
    w_band = Window.partitionBy(*group).orderBy("_band")
    per_band = per_band.select(
        *[F.col(g).alias("_k_" + g) for g in group], F.col("_band").alias("_k_band"),
        F.coalesce(F.sum("_bc").over(w_band.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_band_below"),
        F.col("_bc"),
        F.sum("_bc").over(Window.partitionBy(*group)).alias("_n"))
    return banded, per_band


def _join_band(banded: DataFrame, per_band: DataFrame, group: list[str]) -> DataFrame:
    on = ([F.col(g).eqNullSafe(F.col("_k_" + g)) for g in group]
          + [F.col("_band") == F.col("_k_band")])
    return banded.join(per_band, on).drop(*["_k_" + g for g in group], "_k_band")


def value_ranks(df: DataFrame, group: list[str], value: str, bands: int = BANDS) -> DataFrame:
    """One row per (group, distinct non-null value): ``_c`` rows with that value,
    ``_below`` rows of the group with a smaller value, ``_n`` rows in the group."""
    banded, per_band = _with_band_totals(df, group, value, bands)
    w_in = Window.partitionBy(*group, "_band").orderBy(value)
    inside = banded.withColumn("_in_below", F.coalesce(
        F.sum("_c").over(w_in.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    j = _join_band(inside, per_band, group)
    return j.select(*group, value, "_c", (F.col("_band_below") + F.col("_in_below")).alias("_below"),
                    "_n")


def exact_percentiles(df: DataFrame, group: list[str], value: str,
                      percentiles: dict[str, float], bands: int = BANDS) -> DataFrame:
    """One row per group: ``n`` and each named percentile as a double.

    Null values are left out; groups with no value give no row. Only the
    bands that hold a wanted rank are scanned value by value.
    """
    banded, per_band = _with_band_totals(df, group, value, bands)
    # Ranks wanted per group, and the bands that hold them.
    wanted = []
    for name, p in percentiles.items():
        pos = F.lit(p) * (F.col("_n") - 1)
        k = F.floor(pos).cast("bigint")
        wanted.append(F.struct(F.lit(name).alias("name"), k.alias("lo"),
                               F.least(k + 1, F.col("_n") - 1).alias("hi"),
                               (pos - k).alias("f")))
    holding = (per_band.withColumn("_want", F.explode(F.array(*wanted)))
               .withColumn("_rank", F.explode(F.array(F.col("_want.lo"), F.col("_want.hi"))))
               .filter((F.col("_band_below") <= F.col("_rank"))
                       & (F.col("_rank") < F.col("_band_below") + F.col("_bc"))))
    bands_needed = holding.select(*[f"_k_{g}" for g in group], "_k_band", "_band_below", "_n",
                                  "_want", "_rank")
    w_in = Window.partitionBy(*group, "_band").orderBy(value)
    on = ([F.col(g).eqNullSafe(F.col("_k_" + g)) for g in group]
          + [F.col("_band") == F.col("_k_band")])
    needed_keys = bands_needed.select(*[f"_k_{g}" for g in group], "_k_band").distinct()
    inside = (banded.join(needed_keys, on, "left_semi")
              .withColumn("_upto", F.sum("_c").over(w_in.rowsBetween(Window.unboundedPreceding, 0))))
    located = inside.join(bands_needed, on).filter(
        (F.col("_band_below") + F.col("_upto") - F.col("_c") <= F.col("_rank"))
        & (F.col("_rank") < F.col("_band_below") + F.col("_upto")))
    located = located.select(*group, "_n", "_want", "_rank", F.col(value).cast("double").alias("_v"))
    per = located.groupBy(*group, "_n", F.col("_want.name").alias("_name")).agg(
        F.max(F.when(F.col("_rank") == F.col("_want.lo"), F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_rank") == F.col("_want.hi"), F.col("_v"))).alias("_hi"),
        F.first("_want.f").alias("_f"))
    per = per.withColumn("_p", F.col("_lo") + F.col("_f") * (F.col("_hi") - F.col("_lo")))
    out = per.groupBy(*group, "_n").pivot("_name", list(percentiles)).agg(F.first("_p"))
    return out.select(*group, F.col("_n").cast("bigint").alias("n"), *percentiles)
