"""Erased logs and rosters keep everyone's history, and nothing else of those who left."""

import json

import pytest
from pyspark.sql import functions as F

from staffline import schemas as S
from staffline.operators.history import rebuild_history
from staffline.plans.erasure import erase_former_employees
from staffline.sources import tables
from tests.test_history_rules import Log, at, day, frames, seed

NAMES = ["first_name", "last_name"]


def history(roster, log, former):
    """Versions as a sorted list, former employees without names."""
    rows = rebuild_history(roster, log).dimension.select(*S.VERSION_COLUMNS).collect()
    plain = [{**r.asDict(), **(dict.fromkeys(NAMES) if r.emp_id in former else {})} for r in rows]
    return sorted(map(repr, plain))


def test_what_stays_of_a_payload(spark, out_dir):
    log = Log()
    # Made-up hire payloads.
    full = {"emp_id": 5, "first_name": "Ann", "last_name": "Lee", "department": "Legal", "role": None, "salary": "12.50", "hire_date": "2024-01-02",
            "status": "x", "notes": "made up"}
    log.add("HIRE", emp=5, when=at(1), details=json.dumps(full))
    log.add("HIRE", emp=5, when=at(1), details=json.dumps({**full, "address": {"city": "Bonn"}}))
    log.add("promotion ", emp=5, when=at(2), details=json.dumps({"last_name": "Lee", "salary": 1500.00}))
    log.add("BONUS", emp=5, when=at(2), details='{"first_name": "An')
    log.add("TERMINATION", emp=5, when=at(3))
    log.add("HIRE", emp=6, when=at(1), details=json.dumps(full))
    log.add("HIRE", emp=7, when=at(1), details=json.dumps(full))
    log.add("TERMINATION", emp=7, when=at(30))
    log.add("TERMINATION", emp=1, when=at(3))
    # Employee 2 left, and has two roster rows that differ in the name alone.
    log.add("HIRE", emp=2, when=at(1), details="{}")
    log.add("TERMINATION", emp=2, when=at(3))
    roster, events = frames(spark, [seed(1), seed(2), {**seed(2), "first_name": "Anna"}, seed(3)], log.rows)
    new_roster, new_log = erase_former_employees(roster, events, day(20), out_dir)
    details = [r.new_hire_details for r in new_log.orderBy("log_id").collect()]
    kept = {k: v for k, v in full.items() if k not in (*NAMES, "notes")}
    assert [d and json.loads(d) for d in details] == [kept, None, {"salary": 1500}, None, None, full, full, None, None, {}, None]
    assert sorted((r.emp_id, r.first_name or "", r.last_name or "") for r in new_roster.collect()) == [
        (1, "", ""), (2, "", ""), (2, "2", ""), (3, "Ann", "Lee")]
    assert history(new_roster, new_log, {1, 2, 5}) == history(roster, events, {1, 2, 5})


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_history_stays_and_erasing_twice_changes_nothing(spark, data_root, out_dir, folder):
    path = str(data_root / folder)
    roster, log = tables.roster(spark, path), tables.staged_events(spark, path)
    once = erase_former_employees(roster, log, "2023-12-31", f"{out_dir}/1")
    former = {r.emp_id for r in spark.read.parquet(f"{out_dir}/1/former_employees").collect()}
    assert former and history(*once, former) == history(roster, log, former)
    twice = erase_former_employees(*once, "2023-12-31", f"{out_dir}/2")
    for a, b in zip(once, twice):
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    others = lambda t: t.filter(~F.col("emp_id").isin(*former))
    assert others(once[1]).exceptAll(others(log)).isEmpty() and once[1].count() == log.count()
