"""Point-in-time questions on the employee dimension: the "time machine".

Versions are half-open ``[start_date, end_date)``: a version that ends on D
is not valid on D, so a leaver is not counted on the termination day.
Status and ``is_current`` are never consulted for a past day. When an
employee has several valid versions on a day (a dimension left dirty by an
older merge), the one with the latest start_date, then the greatest
emp_sk, counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline import schemas as S
from staffline.functions.events import file_name_for
from staffline.operators.asof import headcount_by_day
from staffline.operators.distribution import exact_percentiles, value_ranks
from staffline.sources import tables


def as_date(day) -> Column:
    if isinstance(day, Column):
        return day
    if isinstance(day, (dt.date, dt.datetime)):
        day = day.isoformat()[:10]
    return F.lit(day).cast("date")


def valid_on(day) -> Column:
    d = as_date(day)
    return (F.col("start_date") <= d) & (F.col("end_date").isNull() | (F.col("end_date") > d))


def snapshot_as_of(dim: DataFrame, day) -> DataFrame:
    """Every version valid on ``day``, unchanged."""
    return dim.filter(valid_on(day))


def one_version_per_employee(versions: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Keep one version per employee (and per ``group`` columns, e.g. a day):
    the latest start_date, then the greatest emp_sk. A partially aggregated
    groupBy, so an employee with many rows never lands whole in one task."""
    group = list(group or [])
    cols = [c for c in versions.columns if c not in group]
    priority = F.struct("start_date", "emp_sk")
    row = F.struct(*[F.col(c) for c in cols])
    return (versions.groupBy(*group, "emp_id")
            .agg(F.max_by(row, priority).alias("_v"))
            .select(*group, "_v.*"))


KEY_COLUMNS = ["emp_id", "emp_sk", "start_date", "end_date"]


def needed(dim: DataFrame, cols) -> DataFrame:
    """Project the interval keys and ``cols`` first, so the scan reads only those."""
    return dim if cols is None else dim.select(*KEY_COLUMNS, *[c for c in cols if c not in KEY_COLUMNS])


def staff_on(dim: DataFrame, day, cols=None) -> DataFrame:
    """One version per employee valid on ``day`` (only ``cols`` carried when given)."""
    return one_version_per_employee(snapshot_as_of(needed(dim, cols), day))


def headcount_as_of(dim: DataFrame, day, by: str = "department") -> DataFrame:
    """Employees per ``by`` value on ``day`` (case, blanks and null kept as groups)."""
    return (staff_on(dim, day, [by]).groupBy(by)
            .agg(F.count(F.lit(1)).alias("headcount")))


def rank_departments(dim: DataFrame, day) -> DataFrame:
    """Departments ranked by headcount on ``day``: 1 is largest, ties share a rank.

    The window runs over one row per department, never over employees.
    """
    hc = headcount_as_of(dim, day)
    return hc.select(F.rank().over(Window.orderBy(F.desc("headcount"))).cast("int").alias("rank"),
                     "department", "headcount")


def salary_heatmap(dim: DataFrame, day) -> DataFrame:
    """Mean salary per (department, role) on ``day`` from an exact sum."""
    staff = staff_on(dim, day, ["department", "role", "salary"])
    g = staff.groupBy("department", "role").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.count("salary").alias("n_paid"),
        F.sum("salary").alias("_total"))
    avg = F.when(F.col("n_paid") > 0, F.col("_total").cast("double") / F.col("n_paid"))
    return g.select("department", "role", "headcount", "n_paid", avg.alias("avg_salary"))


def salary_distribution(dim: DataFrame, day) -> DataFrame:
    """Per department on ``day``: n, min, interpolated quartiles and max of salary."""
    staff = staff_on(dim, day, ["department", "salary"]).filter(F.col("salary").isNotNull())
    q = exact_percentiles(staff, ["department"], "salary", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    ext = staff.groupBy(F.col("department").alias("_dept")).agg(
        F.min("salary").alias("min_salary"), F.max("salary").alias("max_salary"))
    return (q.join(ext, q.department.eqNullSafe(ext._dept))
             .select("department", "n", "min_salary", "p25", "p50", "p75", "max_salary"))


def approx_salary_distribution(dim: DataFrame, day, accuracy: int = 10000) -> DataFrame:
    """Per department on ``day``: exact n and approximate quartiles.

    ``percentile_approx`` keeps a bounded sketch per group, so very large
    departments cost constant memory; each quartile is an actual salary
    within ``n / accuracy`` ranks of the exact one.
    """
    staff = staff_on(dim, day, ["department", "salary"]).filter(F.col("salary").isNotNull())
    # Just above each share: on an exact quarter the sketch would take the rank below.
    q = F.percentile_approx("salary", [p + 1e-9 for p in (0.25, 0.5, 0.75)], accuracy)
    return (staff.groupBy("department")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("department", "n",
                    *[F.col("_q")[i].cast(S.SALARY).alias(n) for i, n in
                      enumerate(["q25", "q50", "q75"])]))


def snapshot_months_ago(dim: DataFrame, day, months: int) -> DataFrame:
    """The snapshot ``months`` calendar months before ``day`` (clamped to month end)."""
    target = F.add_months(as_date(day), -int(months))
    return (dim.filter(valid_on(target))
               .select(target.alias("target_day"), *S.DIMENSION_COLUMNS))


def calendar(spark, start, days: int) -> DataFrame:
    """One row per day from ``start`` for ``days`` days."""
    s = as_date(start)
    return spark.range(1).select(
        F.explode(F.sequence(s, F.date_add(s, int(days) - 1))).alias("day"))


def date_calendar(spark, start, days: int) -> DataFrame:
    """Each day of the range with the name of the daily event file it expects."""
    return calendar(spark, start, days).withColumn("file_name", file_name_for(F.col("day")))


def headcount_timeline(dim: DataFrame, start, days: int) -> DataFrame:
    """headcount_as_of for every day of a range in one job (see
    :func:`staffline.operators.asof.headcount_by_day`)."""
    import datetime as _dt
    first = _dt.date.fromisoformat(str(start)[:10])
    last = first + _dt.timedelta(days=int(days) - 1)
    return headcount_by_day(dim, first.isoformat(), last.isoformat())


def headcount_on_days(dim: DataFrame, days: list, cols=None) -> DataFrame:
    """One version per employee and day for a short list of days (quarter ends, month ends)."""
    ds = F.array(*[as_date(d) for d in days])
    valid = (needed(dim, cols).withColumn("day", F.explode(ds))
                .filter((F.col("start_date") <= F.col("day"))
                        & (F.col("end_date").isNull() | (F.col("end_date") > F.col("day")))))
    return one_version_per_employee(valid, ["day"])


def quarter_end_headcount(dim: DataFrame, year: int) -> DataFrame:
    days = [dt.date(year, 3, 31), dt.date(year, 6, 30), dt.date(year, 9, 30), dt.date(year, 12, 31)]
    return (headcount_on_days(dim, days, ["department"]).groupBy("day", "department")
            .agg(F.count(F.lit(1)).alias("headcount")))


def month_ends(year: int) -> list[dt.date]:
    out = []
    for m in range(1, 13):
        nxt = dt.date(year + (m == 12), m % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
    return out


def payroll_cost_timeline(dim: DataFrame, year: int) -> DataFrame:
    """Headcount and exact total salary per department at each month end of ``year``."""
    return (headcount_on_days(dim, month_ends(year), ["department", "salary"])
            .groupBy("day", "department")
            .agg(F.count(F.lit(1)).alias("headcount"),
                 F.sum("salary").cast("decimal(20,2)").alias("total_salary")))


def current_staff(dim: DataFrame, cols=None) -> DataFrame:
    """One current version per employee: is_current true, latest start, greatest emp_sk."""
    cur = dim.filter(F.col("is_current") == F.lit(True))
    return one_version_per_employee(needed(cur, cols))


def salary_rank_within_department(dim: DataFrame) -> DataFrame:
    """Percent rank of each current employee's salary within the department.

    rank = 1 + number of colleagues paid less. Colleagues paid less are
    counted per distinct salary in equal-frequency bands (see
    :func:`staffline.operators.distribution.value_ranks`), so no window
    spans a whole department.
    """
    staff = current_staff(dim, ["department", "salary"]).filter(F.col("salary").isNotNull())
    ranks = value_ranks(staff, ["department"], "salary").select(
        F.col("department").alias("_dept"), F.col("salary").alias("_sal"), "_below", "_n")
    joined = staff.join(ranks, F.col("department").eqNullSafe(F.col("_dept"))
                        & (F.col("salary") == F.col("_sal")))
    pct = F.when(F.col("_n") == 1, F.lit(0.0)).otherwise(F.col("_below") / (F.col("_n") - 1))
    return joined.select("emp_id", "department", "salary", pct.alias("pct_rank"))


# ---------------------------------------------------------------------------
# Jobs over a table folder


def run_snapshot_as_of(spark, tables_dir, day="2024-06-30"):
    return snapshot_as_of(tables.dimension(spark, tables_dir), day)


def run_headcount_as_of(spark, tables_dir, day="2024-06-30"):
    return headcount_as_of(tables.dimension(spark, tables_dir), day)


def run_headcount_by_role_as_of(spark, tables_dir, day="2024-06-30"):
    return headcount_as_of(tables.dimension(spark, tables_dir), day, by="role")


def run_rank_departments(spark, tables_dir, day="2024-06-30"):
    return rank_departments(tables.dimension(spark, tables_dir), day)


def run_salary_heatmap(spark, tables_dir, day="2024-06-30"):
    return salary_heatmap(tables.dimension(spark, tables_dir), day)


def run_salary_distribution(spark, tables_dir, day="2024-06-30"):
    return salary_distribution(tables.dimension(spark, tables_dir), day)


def run_approx_salary_distribution(spark, tables_dir, day="2024-06-30"):
    return approx_salary_distribution(tables.dimension(spark, tables_dir), day)


def run_snapshot_months_ago(spark, tables_dir, day="2025-08-31", months=6):
    return snapshot_months_ago(tables.dimension(spark, tables_dir), day, months)


def run_headcount_timeline(spark, tables_dir, start="2025-01-01", days=365):
    return headcount_timeline(tables.dimension(spark, tables_dir), start, days)


def run_quarter_end_headcount(spark, tables_dir, year=2025):
    return quarter_end_headcount(tables.dimension(spark, tables_dir), year)


def run_payroll_cost_timeline(spark, tables_dir, year=2025):
    return payroll_cost_timeline(tables.dimension(spark, tables_dir), year)


def run_salary_rank_within_department(spark, tables_dir):
    return salary_rank_within_department(tables.dimension(spark, tables_dir))
