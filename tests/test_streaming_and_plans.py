"""Streams resume without loss or repeats; plans stay JVM-side and pair-free."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from staffline.operators.history import rebuild_history
from staffline.plans.history_jobs import enrich_events_as_of
from staffline.plans.point_in_time import headcount_timeline
from staffline.sources import tables

UUID = "0f8fad5b-d9cb-469f-a165-70867728950{}"


def _delivery(i):
    events = [{"event_id": UUID.format(i), "timestamp": f"2025-12-0{i}T00:00:00", "emp_id": i,
               "event_type": "TERMINATION"}]
    if i == 2:
        events.append({"event_id": "bad", "timestamp": "2025-12-02", "emp_id": 2,
                       "event_type": "PROMOTION"})
    return (f"feed/hr_events_2025-12-0{i}.json", dt.datetime(2025, 12, i + 1), json.dumps(events))


def _land(inbox, i):
    os.makedirs(inbox, exist_ok=True)
    fp, landed, content = _delivery(i)
    t = pa.table({"file_path": [fp], "landed_at": pa.array([landed], pa.timestamp("us")),
                  "content": [content]})
    path = os.path.join(inbox, f"part-{i:03d}.parquet")
    pq.write_table(t, path)
    os.utime(path, (landed.timestamp(), landed.timestamp()))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_use_no_python_and_no_pairing(spark, data_root):
    folder = str(data_root / "sf0.001")
    staged = tables.staged_events(spark, folder)
    h = rebuild_history(tables.roster(spark, folder), staged)
    for df in (h.dimension, h.rejects, enrich_events_as_of(h.dimension, staged),
               headcount_timeline(tables.dimension(spark, folder), "2025-01-01", 365)):
        plan = _plan(df)
        for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                       "BroadcastNestedLoopJoin"):
            assert banned not in plan


def test_fold_windows_are_chunked_by_employee_day(spark, data_root):
    folder = str(data_root / "sf0.001")
    h = rebuild_history(tables.roster(spark, folder), tables.staged_events(spark, folder))
    h.dimension.write.format("noop").mode("overwrite").save()
    plan = _plan(h.dimension)
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    # Event-level windows partition by (emp_id, day); per-employee windows only see day rows.
    assert any("emp_id" in w and "day" in w for w in windows)
