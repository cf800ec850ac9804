"""The history fold against hand-written cases and an event-by-event model."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staffline import schemas as S
from staffline.functions.events import file_day
from staffline.operators import history as H
from staffline.operators.history import rebuild_history
from staffline.plans.history_jobs import enrich_events_as_of
from staffline.plans.point_in_time import headcount_as_of

from tests.model import model

DAY0 = dt.date(2024, 1, 1)


def day(n):
    return DAY0 + dt.timedelta(days=n)


def at(n, hour=0):
    return dt.datetime.combine(day(n), dt.time(hour))


def seed(emp=1, dept="Sales", role="Analyst", salary="100", hire=0, status="Active"):
    return {"emp_id": emp, "first_name": "Ann", "last_name": "Lee", "department": dept, "role": role,
            "salary": Decimal(salary) if salary is not None else None, "hire_date": day(hire),
            "status": status}


class Log:
    """Builds staged-event rows with increasing log_ids and file names."""

    def __init__(self):
        self.rows = []

    def add(self, typ, emp=1, when=None, file_day=None, event_id=None, **payload):
        n = len(self.rows) + 1
        when = when or at(0)
        fd = file_day if file_day is not None else when.date()
        self.rows.append({
            "log_id": n, "event_id": event_id or f"00000000-0000-4000-8000-{n:012d}",
            "event_timestamp": when, "emp_id": emp, "event_type": typ,
            "new_salary": Decimal(payload["salary"]) if payload.get("salary") is not None else None,
            "new_role": payload.get("role"), "new_department": payload.get("dept"),
            "new_hire_details": payload.get("details"),
            "source_file": f"feed/hr_events_{fd.isoformat()}.json", "loaded_at": at(0),
        })
        return self.rows[-1]


def frames(spark, roster, log_rows):
    return (spark.createDataFrame(roster, S.ROSTER),
            spark.createDataFrame([tuple(r[c] for c in S.STAGED_COLUMNS) for r in log_rows],
                                  S.STAGED_EVENT))


def versions(spark, roster, log_rows):
    r, lg = frames(spark, roster, log_rows)
    h = rebuild_history(r, lg)
    rows = h.dimension.orderBy("emp_id", "start_date", F.col("end_date").asc_nulls_last()).collect()
    rejects = {x.log_id: x.reject_reason for x in h.rejects.collect()}
    return rows, rejects


def test_boundary_change_is_half_open(spark):
    log = Log()
    log.add("PROMOTION", when=at(5), salary="110")
    rows, _ = versions(spark, [seed()], log.rows)
    assert [(r.start_date, r.end_date, r.salary) for r in rows] == [
        (day(0), day(5), Decimal("100.00")), (day(5), None, Decimal("110.00"))]
    r, lg = frames(spark, [seed()], log.rows)
    hc = headcount_as_of(rebuild_history(r, lg).dimension, day(5)).collect()
    assert [(x.department, x.headcount) for x in hc] == [("Sales", 1)]


def test_leaver_is_not_counted_on_the_termination_day(spark):
    log = Log()
    log.add("TERMINATION", when=at(5))
    rows, _ = versions(spark, [seed()], log.rows)
    assert [(r.start_date, r.end_date, r.status, r.is_current) for r in rows] == [
        (day(0), day(5), "Terminated", False)]
    r, lg = frames(spark, [seed()], log.rows)
    dim = rebuild_history(r, lg).dimension
    assert headcount_as_of(dim, day(4)).count() == 1
    assert headcount_as_of(dim, day(5)).count() == 0


def test_empty_change_still_opens_a_version(spark):
    log = Log()
    log.add("PROMOTION", when=at(5))
    rows, _ = versions(spark, [seed()], log.rows)
    assert len(rows) == 2 and rows[0].salary == rows[1].salary and rows[1].role == "Analyst"


def test_hire_takes_event_key_day_and_active_status(spark):
    log = Log()
    # A made-up hire payload whose own id, date and status disagree with the event.
    details = json.dumps({"emp_id": 99, "first_name": "Bo", "last_name": "Kim", "department": "HR",
                          "role": "Lead", "salary": 50000, "hire_date": "2020-01-01",
                          "status": "Pending"})
    log.add("HIRE", emp=2, when=at(3), details=details)
    rows, _ = versions(spark, [seed()], log.rows)
    new = [r for r in rows if r.emp_id == 2]
    assert [(r.start_date, r.status, r.department, r.salary) for r in new] == [
        (day(3), "Active", "HR", Decimal("50000.00"))]


def test_rehire_inherits_nothing(spark):
    log = Log()
    log.add("TERMINATION", when=at(5))
    log.add("HIRE", when=at(9), details=json.dumps({"first_name": "Ann", "department": "HR"}))
    rows, _ = versions(spark, [seed()], log.rows)
    assert [(r.start_date, r.end_date, r.role) for r in rows] == [
        (day(0), day(5), "Analyst"), (day(9), None, None)]


def test_same_day_changes_leave_one_version(spark):
    log = Log()
    log.add("PROMOTION", when=at(5), salary="110")
    log.add("DEPARTMENT_TRANSFER", when=at(5), dept="HR")
    rows, _ = versions(spark, [seed()], log.rows)
    assert [(r.start_date, r.department, r.salary) for r in rows] == [
        (day(0), "Sales", Decimal("100.00")), (day(5), "HR", Decimal("110.00"))]


def test_change_then_termination_keeps_the_change(spark):
    log = Log()
    log.add("PROMOTION", when=at(5), salary="110")
    log.add("TERMINATION", when=at(8))
    rows, _ = versions(spark, [seed()], log.rows)
    assert [(r.start_date, r.end_date, r.status, r.salary) for r in rows] == [
        (day(0), day(5), "Active", Decimal("100.00")),
        (day(5), day(8), "Terminated", Decimal("110.00"))]


def test_tied_termination_wins_over_promotion(spark):
    log = Log()
    log.add("PROMOTION", when=at(5), salary="110")
    log.add("TERMINATION", when=at(5))
    rows, rejects = versions(spark, [seed()], log.rows)
    assert [(r.start_date, r.end_date, r.status) for r in rows] == [(day(0), day(5), "Terminated")]
    assert rejects == {1: "not_active"}


def test_ordered_same_day_promotion_then_termination(spark):
    log = Log()
    log.add("PROMOTION", when=at(5, 9), salary="110")
    log.add("TERMINATION", when=at(5, 17))
    rows, _ = versions(spark, [seed()], log.rows)
    assert [(r.start_date, r.end_date, r.status) for r in rows] == [
        (day(0), day(5), "Active"), (day(5), day(5), "Terminated")]


def test_replayed_events_count_once(spark):
    log = Log()
    a = log.add("PROMOTION", when=at(5), salary="110")
    b = log.add("DEPARTMENT_TRANSFER", when=at(8), dept="HR")
    log.add("PROMOTION", when=at(5), salary="110", event_id=a["event_id"])
    log.add("DEPARTMENT_TRANSFER", when=at(8), dept="HR", event_id=b["event_id"])
    rows, rejects = versions(spark, [seed()], log.rows)
    assert len(rows) == 3 and rows[-1].department == "HR" and rows[-1].salary == Decimal("110.00")
    assert rejects == {1: "duplicate_event", 2: "duplicate_event"}


def test_invalid_transitions_and_types_are_rejected(spark):
    log = Log()
    log.add("HIRE", emp=1, when=at(5), details=json.dumps({"department": "HR"}))
    log.add("PROMOTION", emp=99, when=at(5), salary="1")
    log.add("BONUS", emp=1, when=at(6))
    log.add(" promotion ", emp=1, when=at(7), salary="120")
    # A made-up hire whose salary is not a number.
    log.add("HIRE", emp=3, when=at(7), details=json.dumps({"salary": "abc"}))
    rows, rejects = versions(spark, [seed()], log.rows)
    assert rejects == {1: "already_active", 2: "not_active", 3: "unknown_type", 5: "bad_value"}
    assert rows[-1].salary == Decimal("120.00")


def test_roster_rules(spark):
    roster = [seed(1), seed(1), seed(2), seed(2, dept="HR"), seed(3, hire=0)]
    roster[-1]["hire_date"] = None
    rows, _ = versions(spark, roster, [])
    assert [r.emp_id for r in rows] == [1]


def _random_case(rng: random.Random, n_emp: int):
    roster, log = [], Log()
    for emp in range(1, n_emp + 1):
        if rng.random() < 0.7:
            roster.append(seed(emp, dept=rng.choice(["Sales", "HR", None]),
                               salary=rng.choice(["100", "200", None]),
                               hire=rng.randint(0, 3), status=rng.choice(["Active", "active", None])))
            if rng.random() < 0.05:
                roster.append(dict(roster[-1], salary=Decimal("999")))
        for _ in range(rng.randint(0, 8)):
            typ = rng.choice(["HIRE", "PROMOTION", "DEPARTMENT_TRANSFER", "TERMINATION",
                              "promotion ", "BONUS"])
            when = at(rng.randint(0, 12), rng.choice([0, 0, 0, 9, 17]))
            payload = {}
            if "PROMOTION" in typ.upper():
                payload = {"salary": rng.choice(["110", None]), "role": rng.choice(["Lead", None])}
            elif typ == "DEPARTMENT_TRANSFER":
                payload = {"dept": rng.choice(["Ops", None])}
            elif typ == "HIRE":
                payload = {"details": rng.choice([
                    json.dumps({"first_name": "X", "department": "New", "salary": 70000}),
                    json.dumps({"role": "Temp", "salary": "80000.005"}),
                    json.dumps({"department": {"name": "nested"}}),
                    '{"first_name": "cut',
                    None])}
            fd = when.date() + dt.timedelta(days=rng.choice([0, 0, 0, 1, 30]))
            row = log.add(typ, emp=emp, when=when, file_day=fd, **payload)
            if rng.random() < 0.1:
                log.add(typ, emp=emp, when=when, file_day=fd + dt.timedelta(days=1),
                        event_id=row["event_id"], **payload)
    return roster, log.rows


def _bag(rows):
    return Counter(tuple(r[c] for c in S.VERSION_COLUMNS) for r in rows)


@pytest.mark.parametrize("seed_value", [7, 11, 23])
def test_fold_matches_event_by_event_model(spark, seed_value):
    roster, log_rows = _random_case(random.Random(seed_value), 150)
    r, lg = frames(spark, roster, log_rows)
    h = rebuild_history(r, lg)
    got = h.dimension.collect()
    want, want_rejects = model(roster, log_rows)
    assert _bag(got) == Counter(want)
    assert {x.log_id: x.reject_reason for x in h.rejects.collect()} == want_rejects
    assert len({x.emp_sk for x in got}) == len(got)


@pytest.mark.parametrize("busy", [4, 10_000])
def test_history_with_work_folder_matches_the_model(spark, out_dir, monkeypatch, busy):
    monkeypatch.setattr(H, "BUSY", busy)
    roster, log_rows = _random_case(random.Random(3), 150)
    r, lg = frames(spark, roster, log_rows)
    h = rebuild_history(r, lg, work_dir=out_dir)
    want, want_rejects = model(roster, log_rows)
    assert _bag(h.dimension.collect()) == Counter(want)
    assert {x.log_id: x.reject_reason for x in h.rejects.collect()} == want_rejects
    accepted = rebuild_history(r, lg).accepted
    assert Counter(h.accepted.select(*H.FOLD_COLUMNS).collect()) == Counter(accepted.select(*H.FOLD_COLUMNS).collect())


def test_fold_moves_each_event_once(spark):
    roster, _ = frames(spark, [seed()], [])
    events = H.roster_events(roster).localCheckpoint()
    plan = H.fold_whole(events)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_written_history_is_numbered_without_moving_it(spark, out_dir):
    roster, log_rows = _random_case(random.Random(4), 80)
    dimension = rebuild_history(*frames(spark, roster, log_rows), key_offset=50, work_dir=out_dir).dimension
    assert "Exchange" not in dimension._jdf.queryExecution().executedPlan().toString()
    keys = [r.emp_sk for r in dimension.collect()]
    assert len(set(keys)) == len(keys) and min(keys) > 50


def test_rows_replaced_by_later_copies(spark, out_dir):
    log = Log()
    first = log.add("PROMOTION", when=at(1), file_day=day(1), salary="1")["event_id"]
    log.add("PROMOTION", when=at(1), file_day=day(9), salary="2", event_id=first)
    log.add("PROMOTION", emp=2, when=at(1), file_day=day(5), salary="3", event_id=first)
    log.add("PROMOTION", when=at(2), file_day=day(2), salary="4")
    _, lg = frames(spark, [seed()], log.rows)
    found = H.with_replaced_from(lg, out_dir).orderBy("log_id").collect()
    assert [r.replaced_from for r in found] == [day(5), day(5), None, None]


@pytest.mark.parametrize("short", [0, 100])
def test_only_some_employees_are_folded(spark, out_dir, monkeypatch, short):
    monkeypatch.setattr(H, "SHORT_LIST", short)
    log = Log()
    lost = log.add("PROMOTION", when=at(1), file_day=day(1), salary="1")["event_id"]
    log.add("PROMOTION", when=at(2), file_day=day(2), salary="2")
    log.add("PROMOTION", emp=2, when=at(1), file_day=day(5), salary="3", event_id=lost)
    r, lg = frames(spark, [seed(), seed(emp=2)], log.rows)
    versions, rejects, _ = H.fold_events(H.roster_events(r.filter("emp_id = 1")), lg, out_dir, only=r.filter("emp_id = 1").select("emp_id"))
    want = rebuild_history(r, lg)
    assert Counter(versions.collect()) == Counter(want.dimension.filter("emp_id = 1").select(*S.VERSION_COLUMNS).collect())
    assert [(x.log_id, x.reject_reason) for x in rejects.collect()] == [(log.rows[0]["log_id"], S.DUPLICATE_EVENT)]


def file_day_of(row):
    return dt.date.fromisoformat(row["source_file"][-15:-5])


def test_incremental_replay_lands_on_the_rebuild_and_resumes(spark, tmp_path):
    from staffline.plans.history_jobs import incremental_replay
    from staffline.sources import storage
    log = Log()
    log.add("PROMOTION", when=at(5), salary="110")
    log.add("HIRE", emp=2, when=at(6), details=json.dumps({"department": "HR", "salary": 5}))
    log.add("DEPARTMENT_TRANSFER", when=at(3), file_day=day(7), dept="Ops")
    log.add("TERMINATION", emp=2, when=at(7))
    r, lg = frames(spark, [seed()], log.rows)
    out = str(tmp_path / "replay")
    final = incremental_replay(r, lg, out).collect()
    assert _bag(final) == _bag(rebuild_history(r, lg).dimension.collect())
    assert len({x.emp_sk for x in final}) == len(final)
    versions_before = storage.complete_versions(spark, out + "/dimension")
    again = incremental_replay(r, lg, out).collect()
    assert storage.complete_versions(spark, out + "/dimension") == versions_before
    assert _bag(again) == _bag(final)


def test_long_logs_are_sorted_in_more_tasks(spark, out_dir, monkeypatch):
    """However few shuffle partitions are set, a task sorts no more events than fit in its memory."""
    monkeypatch.setattr(H, "SORTED_PER_TASK", 5)
    roster, log_rows = _random_case(random.Random(6), 80)
    r, lg = frames(spark, roster, log_rows)
    assert H.in_enough_tasks(lg, 80, "emp_id").rdd.getNumPartitions() == 17
    assert _bag(rebuild_history(r, lg, work_dir=out_dir).dimension.collect()) == Counter(model(roster, log_rows)[0])


def test_fold_sorts_each_event_once(spark):
    roster, _ = frames(spark, [seed()], [])
    plan = H.fold_whole(H.roster_events(roster).localCheckpoint())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1


@pytest.mark.parametrize("busy", [0, 10_000])
def test_as_of_values_with_overlapping_and_ended_versions(spark, out_dir, monkeypatch, busy):
    monkeypatch.setattr(H, "BUSY", busy)
    date = lambda n: dt.date(2024, 1, n)
    version = lambda sk, emp, role, start, end: (sk, emp, "A", "B", "Sales", role, None, "Active", date(start), end and date(end), end is None)
    history = spark.createDataFrame([version(1, 1, "r1", 2, 5), version(2, 1, "r2", 5, 8), version(3, 2, "long", 1, None), version(4, 2, "short", 3, 5)], S.DIMENSION)
    asked = [(1, 2), (1, 3), (1, 5), (1, 6), (1, 8), (1, 9), (2, 4), (2, 6), (3, 6), (1, 6)]
    events = spark.createDataFrame([(i, emp, dt.datetime(2024, 1, n)) for i, (emp, n) in enumerate(asked)], "log_id long, emp_id long, event_timestamp timestamp_ntz")
    found = {r.log_id: r.role_before for r in enrich_events_as_of(history, events, out_dir).collect()}
    assert [found[i] for i in range(len(asked))] == [None, "r1", "r1", "r2", "r2", None, "short", "long", None, "r2"]
