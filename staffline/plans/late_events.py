"""How many events of recent months are still to arrive, judged by how late events came before.

Months are compared at equal age: if events of earlier months grew by a
tenth between their second and third month, a month now in its second is expected to
grow alike. After the first count per month and lateness, tables have a row per pair of months at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.events import file_day
from staffline.session import materialize, new_run_dir
from staffline.sources import tables

#: Months held back to see how well an earlier forecast foretold today's counts.
HELD_BACK = 12


def month_number(day):
    return F.year(day) * 12 + F.month(day)


def arrivals(log: DataFrame) -> DataFrame:
    """Events per ``month`` they took effect and ``lag``, the months until their file came; ``age``: months from there to the latest file.

    Copies of an event count once, as first staged. Events dated after the latest file's
    month, and those from files without a day in their name, are left out.
    """
    staged = log.select("event_id", "log_id", F.to_date("event_timestamp").alias("day"), file_day("source_file").alias("came"))
    latest = staged.agg(F.max(month_number("came"))).first()[0]
    first = staged.groupBy("event_id").agg(F.min_by(F.struct("day", "came"), "log_id").alias("e")).filter("e.came is not null")
    lag = F.greatest(month_number("e.came") - month_number("e.day"), F.lit(0))
    counts = first.groupBy(F.trunc("e.day", "month").alias("month"), lag.alias("lag")).agg(F.count("*").alias("n"))
    return counts.withColumn("age", F.lit(latest).cast("int") - month_number("month")).filter("age >= 0")


def late_event_forecast(counts: DataFrame) -> DataFrame:
    """Events so far and in the end per month, from :func:`arrivals`."""
    # A month shows its growth from lag k - 1 to k only once it is k months old.
    shown = counts.filter("age > 0").select("lag", "n", F.explode(F.sequence(F.lit(1), "age")).alias("k"))
    up_to = lambda k: F.sum(F.when(F.col("lag") <= k, F.col("n")).otherwise(0))
    growth = shown.groupBy("k").agg(F.try_divide(up_to(F.col("k")), up_to(F.col("k") - 1)).alias("g"))
    still = growth.select((F.col("k") - 1).alias("age"), F.product(F.coalesce("g", F.lit(1.0))).over(Window.orderBy(F.desc("k"))).alias("growth"))
    known = counts.groupBy("month", "age").agg(F.sum("n").alias("n_known"))
    return known.join(still, "age", "left").select("month", "n_known", (F.col("n_known") * F.coalesce("growth", F.lit(1.0))).alias("n_expected"))


def forecast_check(log: DataFrame, months: int = HELD_BACK) -> DataFrame:
    """The forecast that files up to ``months`` before the latest one gave, beside the events known today (``n_now``)."""
    until = log.agg(F.last_day(F.add_months(F.max(file_day("source_file")), -months))).first()[0]
    earlier = log.filter(file_day("source_file") <= F.lit(until).cast("date"))
    now = arrivals(log).groupBy("month").agg(F.sum("n").alias("n_now"))
    return late_event_forecast(arrivals(earlier)).join(now, "month", "left").select("month", "n_known", "n_expected", "n_now")


def run_late_event_forecast(spark, tables_dir, out_dir=None):
    """The forecast; how an earlier one turned out is written beside it, to ``forecast_check``."""
    out, log = out_dir or new_run_dir(spark, "late-events"), tables.staged_events(spark, tables_dir)
    forecast_check(log).write.mode("errorifexists").parquet(f"{out}/forecast_check")
    return late_event_forecast(materialize(arrivals(log), f"{out}/arrivals"))
