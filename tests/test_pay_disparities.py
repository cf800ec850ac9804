"""Expected pay against a direct least-squares solution over single employees."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from staffline import schemas as S
from staffline.plans import point_in_time as pit
from staffline.plans.pay_disparities import AS_OF, pay_disparities, run_pay_disparities
from staffline.sources import tables


def plain(staff):
    """From (department, role, salary) of each employee."""
    staff = [(d, r, float(s)) for d, r, s in staff if s and s > 0]
    sides = sorted({("d", d) for d, _, _ in staff} | {("r", r) for _, r, _ in staff}, key=repr)
    rows = np.array([[s in (("d", d), ("r", r)) for s in sides] for d, r, _ in staff], dtype=float)
    logs = np.log([s for *_, s in staff])
    expected = np.exp(rows @ np.linalg.lstsq(rows, logs, rcond=None)[0])
    groups = defaultdict(list)
    for (d, r, _), log, e in zip(staff, logs, expected):
        groups[d, r].append((log, e))
    return {k: (len(v), np.exp(np.mean([log for log, _ in v])), v[0][1]) for k, v in groups.items()}


def check(result, staff):
    got, want = {(r.department, r.role): r for r in result.collect()}, plain(staff)
    assert got.keys() == want.keys()
    for k, (n, typical, expected) in want.items():
        r = got[k]
        assert r.n_paid == n and r.typical_salary == pytest.approx(typical) and r.expected_salary == pytest.approx(expected)
        assert r.gap_pct == pytest.approx((typical / expected - 1) * 100, abs=1e-6)
    return got


def test_random_staff_in_two_unconnected_parts(spark, out_dir):
    rng, staff = random.Random(1), []
    for _ in range(300):
        staff.append((rng.choice(["A", "B", "", None]), rng.choice(["x", "y", "z", None]), Decimal(rng.randint(0, 90000))))
    staff += [("Far", "own", Decimal(50)), ("Far", "own", Decimal(70)), ("C", "x", Decimal(9)), ("A", "x", None), ("A", "y", Decimal(-5))]
    rows = [(n, n, None, None, d, r, s, "Active", dt.date(2020, 1, 1), None, True) for n, (d, r, s) in enumerate(staff)]
    got = check(pay_disparities(spark.createDataFrame(rows, S.DIMENSION), "2024-01-01", out_dir), staff)
    assert got["Far", "own"].gap_pct == pytest.approx(0, abs=1e-8) and got["C", "x"].gap_pct == pytest.approx(0, abs=1e-8)


def test_nobody_employed(spark, out_dir):
    assert pay_disparities(spark.createDataFrame([], S.DIMENSION), "2024-01-01", out_dir).count() == 0


def test_given_tables(spark, data_root):
    path = str(data_root / "sf0.001")
    staff = pit.staff_on(tables.dimension(spark, path), AS_OF, ["department", "role", "salary"]).select("department", "role", "salary").collect()
    check(run_pay_disparities(spark, path), [tuple(r) for r in staff])
