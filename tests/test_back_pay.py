"""Back pay per payroll against one rebuild per month by the event-by-event model."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from staffline.plans.back_pay import back_pay, run_back_pay
from tests.model import model
from tests.test_history_rules import Log, _random_case, at, day, file_day_of, frames, seed


def earned(versions, until):
    out = Counter()
    for emp, *_, salary, _, start, end, _ in versions:
        out[emp] += (salary or 0) * max(0, (min(end or until, until) - start).days)
    return out


def by_rebuilding(roster, log):
    days = sorted(file_day_of(e) for e in log)
    month, runs = days[0].replace(day=1), []
    while True:
        following = (month + dt.timedelta(days=31)).replace(day=1)
        if following - dt.timedelta(days=1) > days[-1]:
            break
        runs.append((month, following - dt.timedelta(days=1)))
        month = following
    out, before = {}, None
    for start, end in runs:
        known = model(roster, [e for e in log if file_day_of(e) <= end])[0]
        if before is not None:
            now, then = earned(known, start), earned(before, start)
            for emp in now.keys() | then.keys():
                due = (Decimal(now[emp] - then[emp]) / 365).quantize(Decimal("0.01"), ROUND_HALF_UP)
                if due:
                    out[end, emp] = due
        before = known
    return out


def found(result):
    return {(r.month_end, r.emp_id): r.correction for r in result.collect()}


@pytest.mark.parametrize("seed_value", [5, 6, 7])
def test_random_logs(spark, out_dir, seed_value):
    rng = random.Random(seed_value)
    roster, log = _random_case(rng, 150)
    last_id = max(e["log_id"] for e in log)
    for e in log:  # made-up delays of up to four months
        if rng.random() < 0.4:
            e["source_file"] = f"feed/hr_events_{e['event_timestamp'].date() + dt.timedelta(days=rng.randint(0, 120))}.json"
    people = sorted({e["emp_id"] for e in log})
    for n, old in enumerate(rng.sample(log, 25)):  # made-up corrections, some of which name another employee
        log.append({**old, "log_id": last_id + 1 + n, "emp_id": rng.choice([old["emp_id"], rng.choice(people)]),
                    "new_salary": Decimal(rng.randint(1, 900)),
                    "source_file": f"feed/hr_events_{file_day_of(old) + dt.timedelta(days=rng.randint(0, 90))}.json"})
    want = by_rebuilding(roster, log)
    assert want and found(back_pay(*frames(spark, roster, log), out_dir)) == want


def test_late_raise_and_late_leaving(spark, out_dir):
    log = Log()
    log.add("PROMOTION", emp=3, when=at(0), salary="100")
    log.add("PROMOTION", emp=1, when=at(21), salary="465", file_day=day(35))   # ten days of January at 365 more
    log.add("TERMINATION", emp=2, when=at(26), file_day=day(65))               # paid for five days of January and all of February
    again = log.add("PROMOTION", emp=3, when=at(40), salary="900")             # on time, and staged again
    log.add("PROMOTION", emp=3, when=at(40), salary="900", event_id=again["event_id"], file_day=day(90))
    got = found(back_pay(*frames(spark, [seed(1), seed(2, salary="365"), seed(3)], log.rows), out_dir))
    assert got == {(dt.date(2024, 2, 29), 1): Decimal("10.00"), (dt.date(2024, 3, 31), 2): Decimal("-34.00")}


def test_corrections_stay_with_their_employee(spark, out_dir):
    log = Log()
    for n in range(60):
        log.add("PROMOTION", when=at(n), salary=str(n + 1), file_day=day(n + n % 40))
    plan = back_pay(*frames(spark, [seed()], log.rows), out_dir)._jdf.queryExecution().executedPlan().toString()
    # Events move to their employee once for the changed stretches and once to be folded.
    assert plan.count("Exchange hashpartitioning") == 2


def test_empty_log(spark, out_dir):
    assert back_pay(*frames(spark, [seed()], []), out_dir).count() == 0


def test_tables_with_odd_rows(spark, data_root):
    rows = run_back_pay(spark, str(data_root / "odd")).collect()
    assert rows and all(r.correction for r in rows)
