"""Reports on the staged event log and on landed files, and the landed-file jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline import schemas as S
from staffline.functions import json_fields as J
from staffline.functions.events import event_date, file_day, normalized_type
from staffline.operators import history as H
from staffline.operators.ingest import assign_log_ids, ingest, load_audit, max_log_id, reject_rows
from staffline.plans import point_in_time as pit
from staffline.session import new_run_dir
from staffline.sources import deliveries as D
from staffline.sources import storage, tables


def event_volume_by_month(staged: DataFrame) -> DataFrame:
    """Events and distinct employees per month and normalized type (one copy per event_id)."""
    kept, _ = H.split_duplicates(staged)
    return (kept.groupBy(F.trunc(event_date("event_timestamp"), "month").alias("month"),
                         normalized_type("event_type").alias("event_type"))
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_distinct("emp_id").alias("n_employees")))


def approx_distinct_employees_by_month(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct employees per month: constant memory per month."""
    return (staged.groupBy(F.trunc(event_date("event_timestamp"), "month").alias("month"))
            .agg(F.approx_count_distinct("emp_id", rsd).cast("double").alias("approx_employees")))


def late_arrival_report(staged: DataFrame) -> DataFrame:
    """Per staged file: rows, rows arriving a day or more after they take effect, worst lag."""
    lag = F.datediff(file_day("source_file"), event_date("event_timestamp"))
    return (staged.withColumn("_lag", lag).groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("_lag") >= 1, 1)).alias("n_late"),
                 F.greatest(F.max("_lag"), F.lit(0)).cast("int").alias("max_lag_days")))


def file_redelivery_report(deliveries: DataFrame, staged: DataFrame) -> DataFrame:
    """Files landed more than once, or whose latest well-formed landing carries
    events already staged."""
    d = D.with_elements(deliveries)
    per_file = d.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        (F.min(F.sha2("content", 256)) == F.max(F.sha2("content", 256))).alias("same_content"))
    latest = (d.filter(F.col("elements").isNotNull()).groupBy("file_path")
              .agg(F.max_by("elements", "landed_at").alias("elements")))
    ids = (latest.select("file_path", F.explode("elements").alias("element"))
           .select("file_path",
                   F.lower(J.text_at(J.parse(F.col("element")), "event_id")).alias("event_id"))
           .filter(F.col("event_id").isNotNull()).distinct())
    known = ids.join(staged.select("event_id").distinct(), "event_id", "left_semi")
    hits = known.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_already_staged"))
    out = per_file.join(hits, "file_path", "left").withColumn(
        "n_already_staged", F.coalesce(F.col("n_already_staged"), F.lit(0)).cast("bigint"))
    return out.filter((F.col("n_deliveries") > 1) | (F.col("n_already_staged") > 0)) \
        .select("file_path", "n_deliveries", "same_content", "n_already_staged")


def hire_payload_mismatch(staged: DataFrame) -> DataFrame:
    """Hires whose payload disagrees with the event on emp_id, hire_date or status."""
    v = J.parse_whole(F.col("new_hire_details"))
    hires = staged.filter((normalized_type("event_type") == "HIRE") & J.is_object(v))
    day_text = F.date_format(event_date("event_timestamp"), "yyyy-MM-dd")
    checks = [
        ("emp_id", F.col("emp_id").cast("string"),
         ~F.coalesce(J.integer_at(v, "emp_id") == F.col("emp_id"), F.lit(False))),
        ("hire_date", day_text, J.text_at(v, "hire_date") != day_text),
        ("status", F.lit(S.ACTIVE), J.text_at(v, "status") != F.lit(S.ACTIVE)),
    ]
    rows = hires.select("log_id", "emp_id", F.explode(F.array(*[
        F.struct(F.lit(name).alias("field"), ev.alias("event_value"),
                 J.text_at(v, name).alias("payload_value"),
                 (J.has_value(v, name) & F.coalesce(diff, F.lit(True))).alias("_differs"))
        for name, ev, diff in checks])).alias("_m"))
    return rows.filter("_m._differs").select("log_id", "_m.field", "emp_id",
                                             "_m.event_value", "_m.payload_value")


# ---------------------------------------------------------------------------
# Jobs over a table folder


def _elements(spark, tables_dir):
    return D.elements(tables.event_files(spark, tables_dir))


def run_normalize_events(spark, tables_dir):
    return D.normalize_events(_elements(spark, tables_dir))


def run_reject_invalid_events(spark, tables_dir):
    return reject_rows(tables.event_files(spark, tables_dir))


def run_serialize_hire_details(spark, tables_dir):
    return D.serialize_hire_details(_elements(spark, tables_dir))


def run_coerce_event_fields(spark, tables_dir):
    return D.coerce_event_fields(_elements(spark, tables_dir))


def run_assign_log_ids(spark, tables_dir):
    base = max_log_id(tables.staged_events(spark, tables_dir))
    return assign_log_ids(tables.event_files(spark, tables_dir), base).drop("element")


def run_load_audit(spark, tables_dir, start="2025-12-01", days=31):
    return load_audit(tables.event_files(spark, tables_dir), pit.date_calendar(spark, start, days))


def run_ingest_event_files(spark, tables_dir, out_dir=None):
    """Ingest every landed delivery: rejects to their own folder, kept rows
    committed to the staging log one delivery at a time; returns the kept rows."""
    out = out_dir or new_run_dir(spark, "ingest_event_files")
    ing = ingest(tables.event_files(spark, tables_dir),
                 max_log_id(tables.staged_events(spark, tables_dir)))
    ing.rejects.write.mode("errorifexists").parquet(f"{out}/rejects")
    storage.stage(ing.kept, f"{out}/staging", f"{out}/pending")
    return storage.read_staging(spark, f"{out}/staging").drop("batch_day")


def run_stage_events(spark, tables_dir, out_dir=None):
    """Start a staging log from staged_events, append the ingested deliveries and read it back."""
    out = out_dir or new_run_dir(spark, "stage_events")
    staged = tables.staged_events(spark, tables_dir)
    storage.bulk_load(staged, f"{out}/staging")
    ing = ingest(tables.event_files(spark, tables_dir), max_log_id(staged))
    storage.stage(ing.kept, f"{out}/staging", f"{out}/pending_new")
    return storage.read_staging(spark, f"{out}/staging")


def run_drain_staging(spark, tables_dir, applied_through="2025-06-30"):
    return storage.drain(tables.staged_events(spark, tables_dir), applied_through)


def run_scan_table(spark, tables_dir, name="dim_employee"):
    return tables.load(spark, tables_dir, name)


def run_write_dimension(spark, tables_dir, out_dir=None):
    root = out_dir or new_run_dir(spark, "write_dimension")
    path = storage.publish_version(tables.dimension(spark, tables_dir), root)
    return storage.read_version(spark, path)


def run_read_daily_events(spark, landing_dir, day="2025-12-10"):
    rows, _ = D.read_daily_events(spark, landing_dir, day)
    return rows


def run_read_event_range(spark, landing_dir, start="2025-12-01", days=31):
    rows, _ = D.read_event_range(spark, landing_dir, start, days)
    return rows


def run_event_volume_by_month(spark, tables_dir):
    return event_volume_by_month(tables.staged_events(spark, tables_dir))


def run_approx_distinct_employees_by_month(spark, tables_dir):
    return approx_distinct_employees_by_month(tables.staged_events(spark, tables_dir))


def run_late_arrival_report(spark, tables_dir):
    return late_arrival_report(tables.staged_events(spark, tables_dir))


def run_file_redelivery_report(spark, tables_dir):
    return file_redelivery_report(tables.event_files(spark, tables_dir),
                                  tables.staged_events(spark, tables_dir))


def run_hire_payload_mismatch(spark, tables_dir):
    return hire_payload_mismatch(tables.staged_events(spark, tables_dir))
