"""Files in and out: roster CSV, landed event files, ingest rules, staging and versions."""

from __future__ import annotations

import csv
import datetime as dt
import json
import os
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from staffline import schemas as S
from staffline.sources import deliveries as D
from staffline.sources import storage
from staffline.sources.roster import read_seed_csv

UUID = "0f8fad5b-d9cb-469f-a165-70867728950e"


def test_roster_csv_round_trip(spark, tmp_path):
    rows = [
        (1, "Ann", "Lee", "Sales", "Analyst", Decimal("100.50"), dt.date(2020, 1, 2), "Active"),
        (1, "Ann", "Lee", "Sales", "Analyst", Decimal("100.50"), dt.date(2020, 1, 2), "Active"),
        (2, "Zoë, Jr.", 'O"Neil', "  R&D ", "晓ξη", None, None, None),
        (3, None, "", "HR", "Lead", Decimal("7.00"), dt.date(2021, 5, 6), "On Leave"),
    ]
    path = tmp_path / "roster.csv"
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, lineterminator="\n")
        w.writerow(S.ROSTER_COLUMNS)
        for r in rows:
            w.writerow(["" if v is None else (f'"{v}"' if v == "" else v) for v in r])
    # The writer above quotes only when needed; write the leading-blank field quoted as well.
    text = path.read_text(encoding="utf-8").replace(",  R&D ,", ',"  R&D ",').replace('"""""",', '"",')
    path.write_text(text, encoding="utf-8")
    got = Counter(tuple(r) for r in read_seed_csv(spark, str(path)).collect())
    want = Counter(rows[:3] + [(3, None, None, "HR", "Lead", Decimal("7.00"), dt.date(2021, 5, 6),
                                "On Leave")])
    assert got == want


def _land(root, name, text, landed):
    p = os.path.join(root, "feed", name)
    os.makedirs(os.path.dirname(p), exist_ok=True)
    with open(p, "w", encoding="utf-8") as fh:
        fh.write(text)
    t = landed.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(p, (t, t))


def _event(**kw):
    base = {"event_id": UUID, "timestamp": "2025-12-01T00:00:00", "emp_id": 5,
            "event_type": "PROMOTION", "new_salary": 100}
    base.update(kw)
    return {k: v for k, v in base.items() if v is not ...}


def test_landing_folder_range_reads_one_scan(spark, tmp_path):
    root = str(tmp_path / "landing")
    good = json.dumps([_event(), _event(event_type="TERMINATION")], indent=4)
    _land(root, "hr_events_2025-12-01.json", good, dt.datetime(2025, 12, 2))
    _land(root, "hr_events_2025-12-02.json", "﻿" + good, dt.datetime(2025, 12, 3))
    _land(root, "hr_events_2025-12-03.json", "[]", dt.datetime(2025, 12, 4))
    _land(root, "hr_events_2025-12-04.json", good[:40], dt.datetime(2025, 12, 5))
    _land(root, "hr_events_2025-11-30.json", good, dt.datetime(2025, 12, 1))
    rows, bad = D.read_event_range(spark, root, "2025-12-01", 5)
    got = Counter((r.file_day.isoformat(), r.file_path, r.pos) for r in rows.collect())
    assert got == Counter({("2025-12-01", "feed/hr_events_2025-12-01.json", 0): 1,
                           ("2025-12-01", "feed/hr_events_2025-12-01.json", 1): 1,
                           ("2025-12-02", "feed/hr_events_2025-12-02.json", 0): 1,
                           ("2025-12-02", "feed/hr_events_2025-12-02.json", 1): 1})
    assert [r.file_path for r in bad.collect()] == ["feed/hr_events_2025-12-04.json"]
    one, _ = D.read_daily_events(spark, root, "2025-12-02")
    assert json.loads(one.orderBy("pos").first().element)["emp_id"] == 5


def _deliveries(spark, items):
    return spark.createDataFrame(items, S.DELIVERY)


def test_staging_commits_each_delivery_once(spark, tmp_path):
    rows = spark.createDataFrame([
        (1, UUID, dt.datetime(2025, 1, 1), 5, "PROMOTION", None, None, None, None,
         "feed/hr_events_2025-01-01.json", dt.datetime(2025, 1, 2)),
        (2, UUID, dt.datetime(2025, 1, 2), 5, "PROMOTION", None, None, None, None,
         "feed/hr_events_2025-01-02.json", dt.datetime(2025, 1, 3)),
    ], S.STAGED_EVENT)
    log = str(tmp_path / "staging")
    first = storage.stage(rows, log, str(tmp_path / "pending1"))
    again = storage.stage(rows, log, str(tmp_path / "pending2"))
    assert len(first) == 2 and again == []
    back = storage.read_staging(spark, log)
    assert back.count() == 2
    assert {r.batch_day for r in back.collect()} == {dt.date(2025, 1, 1), dt.date(2025, 1, 2)}
    assert storage.drain(back, "2025-01-01").count() == 1


def test_dimension_versions_are_published_whole(spark, tmp_path):
    root = str(tmp_path / "dim")
    dim = spark.createDataFrame([(1, 1, "A", "B", "HR", "R", Decimal("1.00"), "Active",
                                  dt.date(2020, 1, 1), None, True)], S.DIMENSION)
    p1 = storage.publish_version(dim, root)
    p2 = storage.publish_version(dim.withColumn("emp_sk", F.lit(2).cast("bigint")), root)
    assert p1 != p2 and storage.latest_version_path(spark, root) == p2
    assert storage.read_version(spark, p1).first().emp_sk == 1
    os.makedirs(root.replace("file:", "") + "/v=000009")
    assert storage.latest_version_path(spark, root) == p2
