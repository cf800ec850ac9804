"""Single merge steps, payload fields, publication and repair against rows written by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staffline import schemas as S
from staffline.plans import data_repair
from staffline.plans import history_jobs as hj
from staffline.sources import deliveries as D

DAY = dt.date(2024, 5, 1)


def day(text):
    return text and dt.date.fromisoformat(text)


def version(key, emp, start, end=None, status="Active", department="Sales"):
    return (key, emp, "Ann", "Lee", department, "Clerk", Decimal("10.00"), status, day(start), day(end), end is None)


def dimension(spark, *rows):
    return spark.createDataFrame(list(rows), S.DIMENSION)


def event(log_id, emp, kind, when="2024-05-01", salary=None, role=None, department=None, details=None):
    at = dt.datetime.fromisoformat(when)
    return (log_id, f"e{log_id}", at, emp, kind, salary, role, department, details, "feed/hr_events_2024-05-01.json", at)


def brief(df):
    return sorted((r.emp_id, r.department, r.status, str(r.start_date), str(r.end_date), r.is_current) for r in df.collect())


def test_salary_texts_keep_their_spelling(spark):
    payloads = ['{"salary": 1500.00}', '{"salary":null}', '{"x":{"salary":5}}', '{"salary":" 12.345 "}', '{"salary":100000000}', "[1]", None]
    rows = spark.createDataFrame(list(enumerate(payloads)), "log_id long, new_hire_details string")
    assert {r.log_id: (r.salary_text, r.salary) for r in hj.cast_salaries(rows).collect()} == {
        0: ("1500.00", Decimal("1500.00")), 1: (None, None), 3: (" 12.345 ", Decimal("12.35")), 4: ("100000000", None)}


def test_only_a_lone_array_is_a_delivery(spark):
    texts = {"[]": 0, '[{"a": [1, 2]}, "x"] \n': 2, "﻿[null]": 1, "[1] x": None, "[1],[2]": None, "[1]] x": None, "{}": None, "": None,
             '[{"a": 1}': None, "null": None}
    read = D.with_elements(spark.createDataFrame([(t,) for t in texts], "content string"))
    assert {r.content: r.elements and len(r.elements) if r.elements != [] else 0 for r in read.collect()} == texts


def test_event_keys_as_text(spark):
    elements = ['{"event_id": "A", "emp_id": 7, "new_salary": 1.5, "details": {"a": [1]}}', '{"details": "as text", "event_type": null}']
    rows = spark.createDataFrame([("f", dt.datetime(2024, 5, 1), i, e) for i, e in enumerate(elements)],
                                 "file_path string, landed_at timestamp_ntz, pos int, element string")
    a, b = D.normalize_events(rows).orderBy("pos").collect()
    assert (a.event_id, a.emp_id, a.new_salary, a.details, a.timestamp) == ("A", "7", "1.5", '{"a":[1]}', None)
    assert (b.details, b.event_type) == ("as text", None)
    assert [r.new_hire_details for r in D.serialize_hire_details(rows).orderBy("pos").collect()] == ['{"a":[1]}', '"as text"']


def test_history_is_read_by_name(spark, out_dir):
    roster = spark.createDataFrame([(i, "Ann", "Lee", "Sales", "Clerk", Decimal("10.00"), day("2020-01-01"), "Active") for i in (1, 2, 2)]
                                   + [(3, "Bo", "Li", "Sales", "Clerk", None, None, "Active")], S.ROSTER)
    name = "published_history.employees"
    first = hj.initial_load(spark, roster.filter("emp_id <> 2"), f"{out_dir}/a", name)
    assert brief(first) == brief(spark.table(name)) == [(1, "Sales", "Active", "2020-01-01", "None", True)]
    assert [r.violation for r in spark.read.parquet(f"{out_dir}/a/violations").collect()] == ["null_hire_date"]
    with pytest.raises(Exception):
        hj.initial_load(spark, roster.withColumn("salary", F.raise_error("unreadable")), f"{out_dir}/b", name)
    assert brief(spark.table(name)) == brief(first)
    log = spark.createDataFrame([event(1, 1, "TERMINATION")], S.STAGED_EVENT)
    hj.publish_history(roster, log, f"{out_dir}/c", name)
    assert brief(spark.table(name)) == [(1, "Sales", "Terminated", "2020-01-01", "2024-05-01", False), (2, "Sales", "Active", "2020-01-01", "None", True)]


def test_roster_values_to_mend(spark):
    names = ["Sales", "Sales", "sales", " Sales", "SALES ", " ", None, "Legal"]
    roster = spark.createDataFrame([(i, n, None if i == 0 else DAY) for i, n in enumerate(names)], "emp_id long, department string, hire_date date")
    got = {(r.column_name, r.issue, r.value): (r.suggestion, r.n_rows) for r in data_repair.roster_quality_report(roster).collect()}
    assert got == {("department", "case_variant", "sales"): ("Sales", 1), ("department", "padded", " Sales"): ("Sales", 1),
                   ("department", "padded", "SALES "): ("Sales", 1), ("department", "case_variant", "SALES "): ("Sales", 1),
                   ("department", "missing", " "): (None, 1), ("department", "missing", None): (None, 1), ("hire_date", "missing", None): (None, 1)}
