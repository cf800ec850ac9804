"""What late and corrected events change in the pay of months already paid.

Each monthly payroll knows the files that came up to its month end. Events of
earlier months that it learns of, or sees corrected, change what people should have
earned by then; the difference to what the payroll before would have paid is due now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.functions.events import file_day
from staffline.operators.known import telling_events
from staffline.plans.batch_changes import from_changed_stretches
from staffline.session import new_run_dir
from staffline.sources import tables

DAYS_PER_YEAR = 365


def back_pay(roster: DataFrame, log: DataFrame, work_dir: str) -> DataFrame:
    """One row per month end and employee whose earlier pay changes: ``correction``, negative if too much was paid.

    The files of one month are one batch, named by its first day. Only the
    stretches of history that events from before that day may have changed are
    folded, as known with and without the batch; most events are on time and cost nothing.
    """
    first, last = log.agg(F.min(file_day("source_file")), F.max(file_day("source_file"))).first()
    events = telling_events(roster, log, work_dir, lambda day: F.trunc(day, "month"))
    later_runs = (F.last_day("batch_day") <= F.lit(last).cast("date")) & (F.col("batch_day") > F.lit(first).cast("date"))

    days = F.greatest(F.date_diff(F.least(F.coalesce("end_date", "batch_day"), "batch_day"), "start_date"), F.lit(0))
    change = F.sum(F.col("salary") * days * F.when(F.col("image") == 1, 1).otherwise(-1))
    corrections = lambda versions: versions.filter("salary is not null").groupBy("emp_id", F.last_day("batch_day").alias("month_end")).agg(
        F.round(change / DAYS_PER_YEAR, 2).cast("decimal(20,2)").alias("correction")).filter("correction <> 0")
    return from_changed_stretches(events, work_dir, corrections, late_only=True, only=later_runs).select("month_end", "emp_id", "correction")


def run_back_pay(spark, tables_dir):
    return back_pay(tables.roster(spark, tables_dir), tables.staged_events(spark, tables_dir), new_run_dir(spark, "back-pay"))
