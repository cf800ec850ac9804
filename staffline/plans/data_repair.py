"""Finding faults in the roster and mending faults in an existing dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline import schemas as S
from staffline.session import materialize, new_run_dir
from staffline.sources import tables


def strip(text: Column) -> Column:
    """``text`` without white space, in Unicode's sense, at its start and end."""
    return F.regexp_replace(text, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")


def roster_issues(roster: DataFrame) -> DataFrame:
    """``(emp_id, column_name, issue, value, suggestion)``: one row per faulty roster value.

    ``missing`` values are null, empty or blank. ``padded`` ones have white
    space around them. ``case_variant`` ones are not written like most rows
    write them. The last two come with the usual spelling as a suggestion.
    """
    is_text = {f.name: f.dataType.typeName() == "string" for f in roster.schema.fields}
    cells = roster.select("emp_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(text).alias("is_text"), F.col(c).cast("string").alias("value"))
        for c, text in is_text.items()])).alias("c")).select("emp_id", "c.*").filter("is_text or value is null")
    cells = cells.withColumn("stripped", strip(F.col("value")))
    filled = F.coalesce(F.col("stripped") != "", F.lit(False))
    missing = cells.filter(~filled).select("emp_id", "column_name", F.lit("missing").alias("issue"), "value",
                                           F.lit(None).cast("string").alias("suggestion"))
    # A common value can fill most rows: values are counted before their spellings meet.
    values = cells.filter(filled).groupBy("column_name", "value", "stripped").agg(F.count("*").alias("n"))
    usual = values.groupBy("column_name", F.lower("stripped").alias("same")).agg(
        F.min_by("stripped", F.struct(-F.col("n"), "value")).alias("suggestion"))
    judged = values.withColumn("same", F.lower("stripped")).join(usual, ["column_name", "same"]).select(
        "column_name", "value", "suggestion", F.explode(F.array_compact(F.array(
            F.when(F.col("value") != F.col("stripped"), "padded"),
            F.when(F.col("stripped") != F.col("suggestion"), "case_variant")))).alias("issue"))
    return missing.unionByName(cells.select("emp_id", "column_name", "value").join(judged, ["column_name", "value"]))


def roster_quality_report(roster: DataFrame) -> DataFrame:
    """How many roster rows hold each faulty value, by column and issue."""
    return roster_issues(roster).groupBy("column_name", "issue", "value", "suggestion").agg(F.count("*").alias("n_rows"))


def repair_dimension(dim: DataFrame) -> DataFrame:
    """The dimension with consecutive versions per employee, one at most open.

    * An open version that starts the day a termination ended is dropped: a
      change doesn't bring a leaver back.
    * A termination that ended on or before its start keeps its row, of length zero.
    * Of other versions with one start, that with the greatest key stays. Each
      ends when the next starts, unless it ended before that.
    * When a termination is cut short, the version that now ends on its day takes it over.
    """
    terminated = F.coalesce(F.col("status") == S.TERMINATED, F.lit(False))
    left = dim.filter(terminated & F.col("end_date").isNotNull()).select("emp_id", F.col("end_date").alias("start_date")).distinct()
    revived = dim.filter("end_date is null").join(left, ["emp_id", "start_date"], "left_semi").select("emp_sk")
    rows = dim.join(revived, "emp_sk", "left_anti")
    empty = F.coalesce(terminated & (F.col("end_date") <= F.col("start_date")), F.lit(False))
    rest = rows.filter(~empty).groupBy("emp_id", "start_date").agg(
        F.max_by(F.struct(*dim.columns), "emp_sk").alias("v")).select("v.*")
    # One row per employee and day is left, so this window is bounded by the calendar.
    following = F.lead("start_date").over(Window.partitionBy("emp_id").orderBy("start_date"))
    wrong = F.col("end_date").isNull() | (F.col("end_date") > F.col("following")) | (F.col("end_date") <= F.col("start_date"))
    ended = rest.withColumn("following", following).withColumn(
        "ends", F.when(wrong, F.col("following")).otherwise(F.col("end_date")))
    cut = terminated & F.coalesce(F.col("ends") < F.col("end_date"), F.lit(False))
    handed_on = ended.filter(cut).select("emp_id", F.col("end_date").alias("ends"), F.lit(True).alias("takes_over")).distinct()
    status = F.when(F.col("takes_over"), S.TERMINATED).when(cut, S.ACTIVE).otherwise(F.col("status"))
    mended = ended.join(handed_on, ["emp_id", "ends"], "left").withColumn("status", status).withColumn("end_date", F.col("ends"))
    whole = mended.select(*dim.columns).unionByName(rows.filter(empty).withColumn("end_date", F.col("start_date")))
    return whole.withColumn("is_current", F.col("end_date").isNull()).select(*S.DIMENSION_COLUMNS)


def run_roster_quality_report(spark, tables_dir):
    return roster_quality_report(tables.roster(spark, tables_dir))


def run_repair_dimension(spark, tables_dir, out_dir=None):
    """The repaired dimension, written to a new folder with the dropped rows beside it."""
    out, dim = out_dir or new_run_dir(spark, "repair_dimension"), tables.dimension(spark, tables_dir)
    repaired = materialize(repair_dimension(dim), f"{out}/dimension")
    materialize(dim.join(repaired, "emp_sk", "left_anti"), f"{out}/dropped")
    return repaired
