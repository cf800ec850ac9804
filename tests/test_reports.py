"""Reports without exact SQL: laws, brute-force versions and tolerances."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from staffline.operators.history import rebuild_history
from staffline.plans import history_jobs as hj
from staffline.plans import log_reports as lr
from staffline.plans import point_in_time as pit
from staffline.sources import tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def test_headcount_reconciles_with_accepted_events(spark, folder):
    rows = hj.run_headcount_reconciliation(spark, folder).collect()
    assert len(rows) == 16 and all(r.matches for r in rows)


def test_as_of_enrichment_matches_a_brute_force_join(spark, folder):
    staged = tables.staged_events(spark, folder)
    for hist in (tables.dimension(spark, folder),
                 rebuild_history(tables.roster(spark, folder), staged).dimension):
        got = hj.enrich_events_as_of(hist, staged)
        ev = staged.select("log_id", "emp_id", F.date_sub(F.to_date("event_timestamp"), 1).alias("day"))
        cand = ev.join(hist, "emp_id").filter(pit.valid_on(F.col("day")))
        best = cand.groupBy("log_id").agg(F.max_by(F.struct("department", "role", "salary"),
                                                   F.struct("start_date", "emp_sk")).alias("_v"))
        want = ev.join(best, "log_id", "left").select(
            "log_id", "emp_id", F.col("_v.department").alias("department_before"),
            F.col("_v.role").alias("role_before"), F.col("_v.salary").alias("salary_before"))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_timeline_equals_daily_snapshots(spark, folder):
    dim = tables.dimension(spark, folder)
    tl = pit.headcount_timeline(dim, "2025-01-01", 365)
    for day in ("2025-01-01", "2025-03-31", "2025-07-15", "2025-12-31"):
        a = {(r.department, r.headcount) for r in tl.filter(F.col("day") == day).collect()}
        b = {(r.department, r.headcount) for r in pit.headcount_as_of(dim, day).collect()}
        assert a == b


def test_identical_histories_have_no_difference(spark, folder):
    dim = tables.dimension(spark, folder)
    assert hj.compare_histories(dim, dim).count() == 0
    extra = hj.compare_histories(dim.unionByName(dim.limit(1)), dim).collect()
    assert [(r.side, r.n) for r in extra] == [("left_only", 1)]


def test_histories_meet_with_one_move(spark, folder):
    dim = tables.dimension(spark, folder)
    plan = hj.compare_histories(dim, dim.filter("emp_id > 0"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_approximate_reports_stay_within_their_bounds(spark, folder):
    staged = tables.staged_events(spark, folder)
    exact = {r.month: r.n for r in staged.groupBy(
        F.trunc(F.to_date("event_timestamp"), "month").alias("month")).agg(
        F.count_distinct("emp_id").alias("n")).collect()}
    for r in lr.approx_distinct_employees_by_month(staged).collect():
        assert abs(r.approx_employees - exact[r.month]) <= 0.05 * exact[r.month]
    dim = tables.dimension(spark, folder)
    staff = pit.staff_on(dim, "2024-06-30").filter(F.col("salary").isNotNull()).collect()
    by_dept = {}
    for s in staff:
        by_dept.setdefault(s.department, []).append(s.salary)
    for r in pit.approx_salary_distribution(dim, "2024-06-30").collect():
        vals = sorted(by_dept[r.department])
        n = len(vals)
        assert r.n == n
        for q, p in ((r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75)):
            ranks = [i for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= 0.01 * n + 1


def test_redelivered_files_are_found(spark):
    t0 = dt.datetime(2025, 12, 2)
    content = json.dumps([{"event_id": "0f8fad5b-d9cb-469f-a165-70867728950e"}])
    files = spark.createDataFrame([
        ("feed/hr_events_2025-12-01.json", t0, content),
        ("feed/hr_events_2025-12-01.json", t0 + dt.timedelta(hours=5), content),
        ("feed/hr_events_2025-12-02.json", t0, json.dumps([{"event_id": "X"}])),
    ], "file_path string, landed_at timestamp_ntz, content string")
    staged = spark.createDataFrame([("x",)], "event_id string")
    got = {r.file_path: (r.n_deliveries, r.same_content, r.n_already_staged)
           for r in lr.file_redelivery_report(files, staged).collect()}
    assert got == {"feed/hr_events_2025-12-01.json": (2, True, 0),
                   "feed/hr_events_2025-12-02.json": (1, True, 1)}


def test_hire_payload_mismatch_fields(spark):
    # Made-up hire payloads that disagree with their events.
    rows = [(1, "HIRE", 5, dt.datetime(2025, 1, 2),
             json.dumps({"emp_id": 6, "hire_date": "2025-01-02", "status": "Pending"})),
            (2, " hire", 7, dt.datetime(2025, 1, 3),
             json.dumps({"emp_id": "7", "hire_date": "2024-12-31", "status": None})),
            (3, "HIRE", 8, dt.datetime(2025, 1, 3), "not json")]
    df = spark.createDataFrame(rows, "log_id bigint, event_type string, emp_id bigint, "
                                     "event_timestamp timestamp_ntz, new_hire_details string")
    got = {(r.log_id, r.field, r.event_value, r.payload_value)
           for r in lr.hire_payload_mismatch(df).collect()}
    assert got == {(1, "emp_id", "5", "6"), (1, "status", "Active", "Pending"),
                   (2, "hire_date", "2025-01-03", "2024-12-31")}
