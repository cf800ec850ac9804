"""Where a role is paid above or below what its department and role levels explain.

The logarithm of pay is taken as one number for the department plus one for the
role, fitted by least squares over all employees. Employees are first summed up per department
and role, so the fit works on a table with a row for each such pair, by conjugate gradients:
each step is a join of that table with the levels, and a few steps are enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.plans import point_in_time as pit
from staffline.session import materialize, new_run_dir
from staffline.sources import tables

AS_OF = "2024-06-30"
#: The fit ends when what is left of the squared error is this share of the error at the start.
PRECISE = 1e-26


def _level(side: str) -> Column:
    """A department or role as text of its own; null is one too."""
    return F.coalesce(F.concat(F.lit(f"{side}="), F.col(side)), F.lit(side)).alias(f"{side}_level")


def _per_level(pairs: DataFrame, **sums: Column) -> DataFrame:
    """``sums`` over the pairs of every ``level``, be it a department or a role."""
    return pairs.select(F.explode(F.array("department_level", "role_level")).alias("level"), *[c.alias(n) for n, c in sums.items()]).groupBy("level").agg(
        *[F.sum(n).alias(n) for n in sums])


def _on_pairs(pairs: DataFrame, levels: DataFrame, value: str) -> DataFrame:
    """``pairs`` with ``value`` of their department plus that of their role."""
    of = lambda side: levels.select(F.col("level").alias(f"{side}_level"), F.col(value).alias(f"{side}_{value}"))
    return pairs.join(of("department"), "department_level").join(of("role"), "role_level").withColumn(
        value, F.col(f"department_{value}") + F.col(f"role_{value}"))


def fit_levels(pairs: DataFrame, work_dir: str) -> DataFrame:
    """``(level, x)``, the numbers whose sums come closest to ``log_pay``, each pair weighing its ``n_paid``."""
    # left: what the fit so far leaves unexplained; way: the direction of the next step.
    start = _per_level(pairs, n=F.col("n_paid"), left=F.col("n_paid") * F.col("log_pay"))
    levels = materialize(start.select("level", "n", F.lit(0.0).alias("x"), "left", (F.col("left") / F.col("n")).alias("way")), f"{work_dir}/fit")
    error = F.sum(F.col("left") * F.col("left") / F.col("n"))
    count, first = levels.agg(F.count("*"), error).first()
    now = first
    for step in range(count):  # without rounding, it takes no more steps than there are levels
        if now <= PRECISE * first:
            break
        moved = _per_level(_on_pairs(pairs, levels, "way"), pull=F.col("n_paid") * F.col("way"))
        moved = materialize(levels.join(moved, "level"), f"{work_dir}/pull-{step}")
        length = now / moved.agg(F.sum(F.col("way") * F.col("pull"))).first()[0]
        moved = moved.withColumns({"x": F.col("x") + length * F.col("way"), "left": F.col("left") - length * F.col("pull")})
        before, now = now, moved.agg(error).first()[0]
        way = F.col("left") / F.col("n") + now / before * F.col("way")
        levels = materialize(moved.select("level", "n", "x", "left", way.alias("way")), f"{work_dir}/fit-{step}")
    return levels.select("level", "x")


def pay_disparities(dim: DataFrame, day, work_dir: str) -> DataFrame:
    """Per department and role on ``day``: people paid, their typical (geometric mean) and expected salary, and the gap in percent.

    Salaries that are null, zero or negative are left out.
    """
    paid = pit.staff_on(dim, day, ["department", "role", "salary"]).filter("salary > 0")
    pairs = paid.groupBy("department", "role").agg(F.count("*").alias("n_paid"), F.avg(F.ln(F.col("salary").cast("double"))).alias("log_pay"))
    pairs = materialize(pairs.select("*", _level("department"), _level("role")), f"{work_dir}/pairs")
    return _on_pairs(pairs, fit_levels(pairs, work_dir), "x").select(
        "department", "role", "n_paid", F.exp("log_pay").alias("typical_salary"), F.exp("x").alias("expected_salary"),
        (F.expm1(F.col("log_pay") - F.col("x")) * 100).alias("gap_pct"))


def run_pay_disparities(spark, tables_dir):
    return pay_disparities(tables.dimension(spark, tables_dir), AS_OF, new_run_dir(spark, "pay-disparities"))
