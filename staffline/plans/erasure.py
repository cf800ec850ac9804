"""Removing names and free text of people who left long ago, with every past figure unchanged."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline import schemas as S
from staffline.functions import json_fields as J
from staffline.operators import history as H
from staffline.plans import point_in_time as pit
from staffline.session import new_run_dir, remove_own_folder
from staffline.sources import tables

LEFT_BY = "2023-12-31"
#: What the history needs of a hire payload; names, notes and anything else go.
KEPT_KEYS = ["emp_id", "department", "role", "salary", "hire_date", "status"]


def former_employees(versions: DataFrame, left_by) -> DataFrame:
    """``emp_id`` of people with a history that ended on or before ``left_by``."""
    ended = F.coalesce(F.col("end_date") <= pit.as_date(left_by), F.lit(False))
    return versions.groupBy("emp_id").agg(F.bool_and(ended).alias("former")).filter("former").select("emp_id")


def erased_payload(text: Column) -> Column:
    """A hire payload with only what the history needs; null if the history can't use it anyway."""
    v = J.parse_whole(text)
    fields = F.map_filter(F.try_variant_get(v, "$", "map<string,variant>"), lambda key, _: key.isin(*KEPT_KEYS))
    return F.when(H.hire_payload_usable(v), F.to_json(fields))


def mark_former(table: DataFrame, former: DataFrame) -> DataFrame:
    return table.join(former.withColumn("former", F.lit(True)), "emp_id", "left")


def erased_log(log: DataFrame, former: DataFrame) -> DataFrame:
    """The log with every payload about a former employee reduced, whatever the event."""
    details = F.when(F.col("former"), erased_payload(F.col("new_hire_details"))).otherwise(F.col("new_hire_details"))
    return mark_former(log, former).withColumn("new_hire_details", details).select(*S.STAGED_COLUMNS)


def erased_roster(roster: DataFrame, former: DataFrame) -> DataFrame:
    """The roster without former employees' names.

    Someone whose roster rows differ takes no part in the history. Rows that differ
    only in their names must go on differing, so each further name becomes a number.
    """
    names = F.struct(F.length("first_name"), "first_name", "last_name")
    rank = F.dense_rank().over(Window.partitionBy("emp_id").orderBy(names))
    ranked = mark_former(roster, former).withColumn("rank", rank)
    return ranked.select(*[{
        "first_name": F.when(F.col("former"), F.when(F.col("rank") > 1, F.col("rank").cast("string"))).otherwise(F.col(c)),
        "last_name": F.when(F.col("former"), F.lit(None)).otherwise(F.col(c)),
    }.get(c, F.col(c)).alias(c) for c in S.ROSTER_COLUMNS])


def erase_former_employees(roster: DataFrame, log: DataFrame, left_by, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the erased roster and log to new folders below ``out_dir`` and read them back; the given tables stay as they are."""
    spark, work = roster.sparkSession, f"{out_dir}/_work/{uuid.uuid4().hex[:12]}"
    versions = H.fold_events(H.roster_events(roster), log, work)[0]
    former_employees(versions, left_by).write.mode("errorifexists").parquet(f"{out_dir}/former_employees")
    remove_own_folder(spark, work)  # it holds the names too
    former = spark.read.parquet(f"{out_dir}/former_employees")
    erased_roster(roster, former).write.mode("errorifexists").parquet(f"{out_dir}/initial_roster.parquet")
    erased_log(log, former).write.mode("errorifexists").parquet(f"{out_dir}/staged_events.parquet")
    return tables.roster(spark, out_dir), tables.staged_events(spark, out_dir)


def run_erase_former_employees(spark, tables_dir, left_by=LEFT_BY, out_dir=None):
    return erase_former_employees(tables.roster(spark, tables_dir), tables.staged_events(spark, tables_dir), left_by,
                                  out_dir or new_run_dir(spark, "erasure"))[1]
