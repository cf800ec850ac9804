"""History jobs over a table folder: bootstrap, rebuild, incremental apply, daily run.

Every job that persists writes below a fresh run folder inside the shared
folder named by ``spark.checkpoint.dir`` (or an ``out_dir`` you pass), and
returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline import schemas as S
from staffline.functions.events import event_date, file_day, normalized_type
from staffline.functions import json_fields as J
from staffline.functions.events import decimal_from_text
from staffline.operators import history as H
from staffline.operators import merge as M
from staffline.operators.asof import overlapping_employees, versions_as_of, with_last_version
from staffline.operators.ingest import ingest, max_log_id
from staffline.operators.keys import assign_surrogate_keys
from staffline.plans import point_in_time as pit
from staffline.session import materialize, new_run_dir, remove_own_folder
from staffline.sources import storage, tables


#: The table name that dashboards read.
HISTORY_NAME = "hr_analytics.dim_employee"


def _out(spark, out_dir, name):
    return out_dir or new_run_dir(spark, name)


# ---------------------------------------------------------------------------
# Roster and bootstrap


def check_seed_constraints(roster: DataFrame) -> DataFrame:
    """One row per (emp_id, violation): duplicate_key and null_hire_date."""
    row = F.struct(*[F.col(c) for c in S.ROSTER_COLUMNS])
    g = roster.groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct(row).alias("_versions"),
        F.count(F.when(F.col("hire_date").isNull(), 1)).alias("_null_hire"))
    dup = g.filter(F.col("_rows") > 1).select(
        "emp_id", F.lit("duplicate_key").alias("violation"), F.col("_rows").alias("n_rows"),
        F.col("_versions").cast("bigint").alias("distinct_versions"))
    nul = g.filter(F.col("_null_hire") > 0).select(
        "emp_id", F.lit("null_hire_date").alias("violation"), F.col("_null_hire").alias("n_rows"),
        F.lit(None).cast("bigint").alias("distinct_versions"))
    return dup.unionByName(nul)


def bootstrap_dimension(roster: DataFrame) -> DataFrame:
    """One open version per distinct roster row with a hire_date, values as given."""
    rows = roster.filter(F.col("hire_date").isNotNull()).distinct()
    versions = rows.select(
        "emp_id", *S.ATTRIBUTES, "status", F.col("hire_date").alias("start_date"),
        F.lit(None).cast("date").alias("end_date"), F.lit(True).alias("is_current"))
    return assign_surrogate_keys(versions, 0).select(*S.DIMENSION_COLUMNS)


def initial_versions(roster: DataFrame) -> DataFrame:
    """First version of every roster employee without a violation."""
    return bootstrap_dimension(H.valid_roster(roster))


def create_tables(spark: SparkSession, root: str, staging_db: str = "hr_staging",
                  analytics_db: str = "hr_analytics") -> None:
    """Create the staging and analytics namespaces and the typed staging tables under ``root``."""
    def ddl(schema):
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {staging_db} LOCATION '{root}/{staging_db}'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {analytics_db} LOCATION '{root}/{analytics_db}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {staging_db}.raw_daily_events ({ddl(S.STAGED_EVENT)}, "
              f"batch_day date) USING parquet PARTITIONED BY (batch_day) "
              f"LOCATION '{root}/{staging_db}/raw_daily_events'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {staging_db}.seed_employees ({ddl(S.ROSTER)}) "
              f"USING parquet LOCATION '{root}/{staging_db}/seed_employees'")


def publish_name(spark: SparkSession, path: str, name: str = HISTORY_NAME) -> DataFrame:
    """Let ``name`` stand for the complete dimension version at ``path``, and read it by that name.

    The name is a view, replaced in one catalog step: readers get the version
    before or this one, and a load that fails earlier changes nothing.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(S.DIMENSION_COLUMNS)} FROM parquet.`{path}`")
    return spark.table(name)


def publish_history(roster: DataFrame, log: DataFrame, out_dir: str, name: str = HISTORY_NAME) -> DataFrame:
    """Publish the first load, then the history of the whole log, and read it by name."""
    spark = roster.sparkSession
    initial_load(spark, roster, f"{out_dir}/initial", name)
    rebuild_and_publish(roster, log, f"{out_dir}/history")
    return publish_name(spark, storage.latest_version_path(spark, f"{out_dir}/history/dimension"), name)


def initial_load(spark: SparkSession, roster: DataFrame, out_dir: str, name: str | None = None) -> DataFrame:
    """Bootstrap: namespaces and tables, the violations report, the first dimension version.

    With ``name``, that version is also published under it.
    """
    create_tables(spark, f"{out_dir}/warehouse")
    check_seed_constraints(roster).write.mode("errorifexists").parquet(f"{out_dir}/violations")
    path = storage.publish_version(initial_versions(roster), f"{out_dir}/dimension")
    if name:
        publish_name(spark, path, name)
    return storage.read_version(spark, path)


# ---------------------------------------------------------------------------
# Rebuild and rejects


def rebuild_and_publish(roster: DataFrame, log: DataFrame, out_dir: str, key_offset=0
                        ) -> tuple[DataFrame, DataFrame]:
    """Rebuild the whole history, write it and its rejects, and read both back."""
    spark = roster.sparkSession
    work = f"{out_dir}/_work/{uuid.uuid4().hex[:12]}"
    h = H.rebuild_history(roster, log, key_offset, work_dir=work)
    path = storage.publish_version(h.dimension, f"{out_dir}/dimension", log)
    h.rejects.write.mode("errorifexists").parquet(f"{out_dir}/rejects/{path.rsplit('/', 1)[1]}")
    remove_own_folder(spark, work)
    return (storage.read_version(spark, path),
            spark.read.parquet(f"{out_dir}/rejects/{path.rsplit('/', 1)[1]}"))


def staged_through(staged: DataFrame, last_day) -> DataFrame:
    return staged.filter(file_day("source_file") <= F.lit(last_day).cast("date"))


def staged_before(staged: DataFrame, day) -> DataFrame:
    return staged.filter(file_day("source_file") < F.lit(day).cast("date"))


def apply_and_publish(prior: DataFrame, roster: DataFrame, log: DataFrame, batch_day,
                      out_dir: str) -> DataFrame:
    """Apply the batch of ``batch_day`` to ``prior``, publish the new version with
    the batch's deliveries marked as applied, and write its rejects."""
    spark = prior.sparkSession
    work = f"{out_dir}/_work/{uuid.uuid4().hex[:12]}"
    batch = materialize(log.filter(file_day("source_file") == F.lit(batch_day).cast("date")), f"{work}/batch")
    h = M.apply_event_batch(prior, roster, log, batch, work_dir=work)
    path = storage.publish_version(h.dimension, f"{out_dir}/dimension", batch)
    h.rejects.write.mode("errorifexists").parquet(f"{out_dir}/rejects/{path.rsplit('/', 1)[1]}")
    remove_own_folder(spark, work)
    return storage.read_version(spark, path)


def incremental_replay(roster: DataFrame, staged: DataFrame, out_dir: str) -> DataFrame:
    """Bootstrap, then apply every file day's batch in order, one version per batch.

    Resumes with the batches that no version contains yet. The batch days are a
    short list of dates (one per file day), read to the driver to drive the
    loop; all event work stays in Spark.
    """
    spark = roster.sparkSession
    dim_root = f"{out_dir}/dimension"
    if storage.latest_version_path(spark, dim_root) is None:
        storage.publish_version(initial_versions(roster), dim_root)
    days = sorted(r[0] for r in storage.not_applied(staged, dim_root).select(file_day("source_file").alias("d"))
                  .distinct().collect() if r[0] is not None)
    for d in days:
        prior = storage.read_latest(spark, dim_root)
        log = staged_through(staged, d)
        apply_and_publish(prior, roster, log, d, out_dir)
    return storage.read_latest(spark, dim_root)


def daily_history_update(roster: DataFrame, staged: DataFrame, deliveries: DataFrame,
                         through_day, out_dir: str) -> DataFrame:
    """The scheduled run: ingest deliveries landed up to ``through_day``, apply, drain.

    The history of the staged log is built once (the first run) and then
    kept incrementally: each run ingests the landed deliveries, commits the
    ones not yet in the staging log (one commit per delivery, skipped on a
    retry), and applies with :func:`staffline.operators.merge.apply_event_batch`
    every staged delivery that no published version contains. Each version
    records its deliveries in the same commit, so a run that failed after
    staging is made good by the next one, and a run without new deliveries
    publishes nothing.
    Deliveries landed twice and events already staged count once because
    the fold keeps one copy per event_id.
    """
    spark = roster.sparkSession
    run = uuid.uuid4().hex[:12]
    dim_root, staging_dir = f"{out_dir}/dimension", f"{out_dir}/staging"
    if storage.latest_version_path(spark, dim_root) is None:
        rebuild_and_publish(roster, staged, out_dir)
    prior = storage.read_latest(spark, dim_root)
    staged_before = (storage.read_staging(spark, staging_dir)
                     if storage.exists(spark, staging_dir) else None)
    base = max(max_log_id(staged), max_log_id(staged_before) if staged_before is not None else 0)
    landed = deliveries.filter(F.to_date("landed_at") <= F.lit(through_day).cast("date"))
    ing = ingest(landed, base)
    storage.stage(ing.kept, staging_dir, f"{out_dir}/pending/{run}")
    ing.rejects.write.mode("errorifexists").parquet(f"{out_dir}/ingest_rejects/{run}")
    missing_days(landed, staged).write.mode("errorifexists").parquet(
        f"{out_dir}/days_without_file/{run}")
    staging = (storage.read_staging(spark, staging_dir) if storage.exists(spark, staging_dir)
               else staged.limit(0))
    log = staged.select(*S.STAGED_COLUMNS).unionByName(staging.select(*S.STAGED_COLUMNS))
    work = f"{out_dir}/_work/{run}"
    new_rows = materialize(storage.not_applied(log, dim_root), f"{work}/new_rows")
    if not new_rows.isEmpty():
        h = M.apply_event_batch(prior, roster, log, new_rows, work_dir=work)
        path = storage.publish_version(h.dimension, dim_root, new_rows)
        h.rejects.write.mode("errorifexists").parquet(f"{out_dir}/rejects/{path.rsplit('/', 1)[1]}")
    remove_own_folder(spark, work)
    storage.not_applied(log, dim_root).write.mode("errorifexists").parquet(
        f"{out_dir}/staging_after_drain/{run}")
    return storage.read_latest(spark, dim_root)


def missing_days(deliveries: DataFrame, staged: DataFrame) -> DataFrame:
    """Days between the first and last file day that have no delivery."""
    days = deliveries.select(file_day("file_path").alias("day"))
    span = days.agg(F.min("day").alias("a"), F.max("day").alias("b"))
    cal = span.select(F.explode(F.sequence("a", "b")).alias("day"))
    return cal.join(days.distinct(), "day", "left_anti")


# ---------------------------------------------------------------------------
# Questions answered with the rebuilt history


def enrich_events_as_of(history: DataFrame, staged: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Each staged event with the employee's department, role and salary as they
    stood the day before it (one version per employee, as in the snapshots).

    With ``work_dir``, most events meet their employee's versions with one move of both;
    only busy employees and those with overlapping versions, listed there, are looked up day by day.
    """
    values = ["department", "role", "salary"]
    ev = staged.select("log_id", "emp_id",
                       F.date_sub(event_date("event_timestamp"), 1).alias("day"))
    before = lambda t: t.select("log_id", "emp_id", *[F.col(f"version.{v}").alias(f"{v}_before") for v in values])
    by_day = lambda dim, rows: before(rows.join(versions_as_of(dim, rows.select("emp_id", "day").distinct(), values), ["emp_id", "day"], "left"))
    if not work_dir:
        return by_day(history, ev)
    apart = materialize(H.busy_employees(ev).union(overlapping_employees(history)).distinct(), f"{work_dir}/looked_up_by_day")
    most = with_last_version(history, ev.join(apart, "emp_id", "left_anti"), values)
    return before(most).unionByName(by_day(history.join(apart, "emp_id", "left_semi"), ev.join(apart, "emp_id", "left_semi")))


def quarter_ends(first_year: int, last_year: int) -> list[dt.date]:
    return [dt.date(y, m, d) for y in range(first_year, last_year + 1)
            for m, d in ((3, 31), (6, 30), (9, 30), (12, 31))]


def headcount_reconciliation(h: H.HistoryResult, days: list) -> DataFrame:
    """Rebuilt headcount against accepted openings minus accepted terminations.

    The expected figures for all asked days come from one partially
    aggregated pass over the accepted events (one conditional sum per day).
    """
    head = (pit.headcount_on_days(h.dimension, days, []).groupBy("day")
            .agg(F.count(F.lit(1)).alias("headcount")))
    delta = (F.when(F.col("kind") == H.OPEN, 1).when(F.col("kind") == H.TERM, -1).otherwise(0))
    acc = h.accepted.select("day", delta.alias("delta"))
    sums = acc.agg(*[F.sum(F.when(F.col("day") <= F.lit(d), F.col("delta")).otherwise(0))
                     .alias(f"_d{i}") for i, d in enumerate(days)])
    expected = sums.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("day"), F.col(f"_d{i}").alias("expected"))
        for i, d in enumerate(days)])).alias("_s")).select("_s.*")
    out = expected.join(head, "day", "left")
    hc = F.coalesce(F.col("headcount"), F.lit(0)).cast("bigint")
    ex = F.coalesce(F.col("expected"), F.lit(0)).cast("bigint")
    return out.select("day", hc.alias("headcount"), ex.alias("expected"), (hc == ex).alias("matches"))


def compare_histories(left: DataFrame, right: DataFrame) -> DataFrame:
    """Bag difference of two histories on every column but emp_sk (nulls equal).

    Rows of the left side count up and those of the right side down, so that
    equal rows meet with one move of each side.
    """
    counted = lambda t, by: t.select(*S.VERSION_COLUMNS, F.lit(by).cast("bigint").alias("by"))
    more = counted(left, 1).unionByName(counted(right, -1)).groupBy(*S.VERSION_COLUMNS).agg(F.sum("by").alias("more")).filter("more <> 0")
    return more.select(F.when(F.col("more") > 0, "left_only").otherwise("right_only").alias("side"),
                       F.abs("more").alias("n"), *S.VERSION_COLUMNS)


# ---------------------------------------------------------------------------
# Staged-log questions


def extract_hire_fields(staged: DataFrame) -> DataFrame:
    v = J.parse_whole(F.col("new_hire_details"))
    ok = J.is_object(v)
    return (staged.filter(normalized_type("event_type") == "HIRE")
            .select("log_id",
                    *[F.when(ok, J.scalar_text_at(v, a)).alias(a)
                      for a in ("first_name", "last_name", "department", "role")],
                    F.when(ok, J.decimal_at(v, "salary")).alias("salary"),
                    ok.alias("payload_ok")))


def cast_salaries(staged: DataFrame) -> DataFrame:
    """The salary of each hire payload as it is written there, and as an amount."""
    fields = F.from_json("new_hire_details", "map<string,string>")  # a repeated key does no harm here
    read = F.get(F.map_values(F.map_filter("_fields", lambda k, _: k == "salary")), F.lit(0))
    # The reader writes 1500.00 as 1500.0, so the number's own spelling is looked up.
    spelled = F.filter(F.regexp_extract_all("new_hire_details", F.lit(r'"salary"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1)),
                       lambda x: x.try_cast("double") == F.col("_read").try_cast("double"))
    payload = J.parse_whole(F.col("new_hire_details"))
    is_number = J.json_type(J.value_at(payload, "salary")).rlike(J.NUMERIC_TYPES)
    return (staged.select("log_id", "new_hire_details", fields.alias("_fields"))
            .filter(J.is_object(payload) & F.map_contains_key("_fields", "salary")).withColumn("_read", read)
            .select("log_id", F.coalesce(F.when(is_number, F.get(spelled, F.lit(0))), "_read").alias("salary_text"))
            .withColumn("salary", decimal_from_text(F.col("salary_text"))))


def overlay_on_roster(staged: DataFrame, roster: DataFrame) -> DataFrame:
    """Changes laid over the roster row of employees with exactly one distinct roster row."""
    row = F.struct(*[F.col(c) for c in S.ROSTER_COLUMNS])
    single = (roster.groupBy("emp_id").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
              .filter(F.col("lo").eqNullSafe(F.col("hi"))).select("lo.*"))
    changes = M.route_events(staged, S.CHANGE_TYPES)
    j = changes.alias("c").join(single.alias("r"), "emp_id")
    return j.select("log_id", "emp_id",
                    F.coalesce("c.new_department", "r.department").alias("department"),
                    F.coalesce("c.new_role", "r.role").alias("role"),
                    F.coalesce("c.new_salary", "r.salary").alias("salary"))


# ---------------------------------------------------------------------------
# Jobs over a table folder


def run_rebuild_history(spark, tables_dir, out_dir=None):
    out = _out(spark, out_dir, "rebuild_history")
    dim, _ = rebuild_and_publish(tables.roster(spark, tables_dir),
                                 tables.staged_events(spark, tables_dir), out)
    return dim


def run_rejected_events(spark, tables_dir):
    return H.rebuild_history(tables.roster(spark, tables_dir),
                             tables.staged_events(spark, tables_dir)).rejects


def run_check_seed_constraints(spark, tables_dir):
    return check_seed_constraints(tables.roster(spark, tables_dir))


def run_bootstrap_dimension(spark, tables_dir):
    return bootstrap_dimension(tables.roster(spark, tables_dir))


def run_initial_load(spark, tables_dir, out_dir=None):
    return initial_load(spark, tables.roster(spark, tables_dir), _out(spark, out_dir, "initial_load"))


def run_publish_history(spark, tables_dir, out_dir=None, name=HISTORY_NAME):
    return publish_history(tables.roster(spark, tables_dir), tables.staged_events(spark, tables_dir),
                           _out(spark, out_dir, "publish_history"), name)


def run_apply_event_batch(spark, tables_dir, batch_day="2025-06-02", out_dir=None):
    out = _out(spark, out_dir, "apply_event_batch")
    roster = tables.roster(spark, tables_dir)
    staged = tables.staged_events(spark, tables_dir)
    prior, _ = rebuild_and_publish(roster, staged_before(staged, batch_day), out)
    return apply_and_publish(prior, roster, staged_through(staged, batch_day), batch_day, out)


def run_incremental_replay(spark, tables_dir, out_dir=None):
    return incremental_replay(tables.roster(spark, tables_dir),
                              tables.staged_events(spark, tables_dir),
                              _out(spark, out_dir, "incremental_replay"))


def run_daily_history_update(spark, tables_dir, through_day="2025-12-31", out_dir=None):
    return daily_history_update(tables.roster(spark, tables_dir),
                                tables.staged_events(spark, tables_dir),
                                tables.event_files(spark, tables_dir), through_day,
                                _out(spark, out_dir, "daily_history_update"))


def _published_history(spark, tables_dir, out_dir, name) -> tuple[DataFrame, H.HistoryResult]:
    """Rebuild once, publish it, and return the published dimension (read back)
    with the accepted events materialized beside it, so reports that read the
    history several times never fold twice."""
    out = _out(spark, out_dir, name)
    roster, staged = tables.roster(spark, tables_dir), tables.staged_events(spark, tables_dir)
    work = f"{out}/_work"
    h = H.rebuild_history(roster, staged, work_dir=work)
    path = storage.publish_version(h.dimension, f"{out}/dimension")
    return storage.read_version(spark, path), h


def run_enrich_events_as_of(spark, tables_dir, out_dir=None):
    out = _out(spark, out_dir, "enrich_events_as_of")
    dim, _ = _published_history(spark, tables_dir, out, "enrich_events_as_of")
    return enrich_events_as_of(dim, tables.staged_events(spark, tables_dir), out)


def run_headcount_reconciliation(spark, tables_dir, out_dir=None):
    dim, h = _published_history(spark, tables_dir, out_dir, "headcount_reconciliation")
    return headcount_reconciliation(H.HistoryResult(dim, h.rejects, h.accepted),
                                    quarter_ends(2022, 2025))


def run_compare_histories(spark, tables_dir, out_dir=None):
    dim, _ = _published_history(spark, tables_dir, out_dir, "compare_histories")
    return compare_histories(dim, tables.dimension(spark, tables_dir))


def _batch_steps(spark, tables_dir, day):
    roster = tables.roster(spark, tables_dir)
    dim0 = initial_versions(roster)
    batch = M.batch_of_day(tables.staged_events(spark, tables_dir), day)
    return dim0, batch


def run_close_terminated(spark, tables_dir, batch_day="2022-03-01"):
    dim0, batch = _batch_steps(spark, tables_dir, batch_day)
    return M.close_terminated(dim0, batch)


def run_expire_changed(spark, tables_dir, batch_day="2022-03-01"):
    dim0, batch = _batch_steps(spark, tables_dir, batch_day)
    return M.expire_changed(M.close_terminated(dim0, batch), batch)


def run_open_successors(spark, tables_dir, batch_day="2022-03-01"):
    dim0, batch = _batch_steps(spark, tables_dir, batch_day)
    expired = M.expire_changed(M.close_terminated(dim0, batch), batch)
    return M.open_successors(expired, batch)


def run_open_hires(spark, tables_dir, batch_day="2022-03-01"):
    return M.open_hires(M.batch_of_day(tables.staged_events(spark, tables_dir), batch_day))


def run_append_versions(spark, tables_dir):
    dim = tables.dimension(spark, tables_dir)
    return M.append_versions(dim, bootstrap_dimension(tables.roster(spark, tables_dir)))


def run_assign_surrogate_keys(spark, tables_dir):
    dim = tables.dimension(spark, tables_dir)
    return assign_surrogate_keys(dim.drop("emp_sk"), M.max_key(dim)).select(*S.DIMENSION_COLUMNS)


def run_overlay_attributes(spark, tables_dir):
    return overlay_on_roster(tables.staged_events(spark, tables_dir),
                             tables.roster(spark, tables_dir))


def run_route_events(spark, tables_dir, types=S.CHANGE_TYPES):
    return M.route_events(tables.staged_events(spark, tables_dir), types)


def run_current_rows(spark, tables_dir):
    return M.current_rows(tables.dimension(spark, tables_dir))


def run_deduplicate_event_log(spark, tables_dir, out_dir=None):
    out = _out(spark, out_dir, "deduplicate_event_log")
    kept, _ = H.split_duplicates(tables.staged_events(spark, tables_dir))
    kept.select(*S.STAGED_COLUMNS).write.mode("errorifexists").parquet(f"{out}/event_log")
    return spark.read.schema(S.STAGED_EVENT).parquet(f"{out}/event_log")


def run_extract_hire_fields(spark, tables_dir):
    return extract_hire_fields(tables.staged_events(spark, tables_dir))


def run_cast_salaries(spark, tables_dir):
    return cast_salaries(tables.staged_events(spark, tables_dir))


def run_event_dates(spark, tables_dir):
    return tables.staged_events(spark, tables_dir).select(
        "log_id", event_date("event_timestamp").alias("event_date"))
