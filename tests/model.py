"""A plain event-by-event model of the history rules, for checking the Spark fold."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

RANK = {"TERMINATION": 1, "PROMOTION": 2, "DEPARTMENT_TRANSFER": 3, "HIRE": 4}
PLAIN = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")


def _salary(v):
    """Payload salary as Decimal, None when absent/null, 'bad' when unusable."""
    if v is None:
        return None
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return "bad"
    if isinstance(v, str):
        t = v.strip()
        if not PLAIN.match(t):
            return "bad"
        v = t
    try:
        d = Decimal(str(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return "bad"
    return "bad" if abs(d) >= Decimal("100000000") else d


def _text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return json.dumps(v)
    return None


def model(roster: list[dict], log: list[dict]):
    """Return (versions without emp_sk as tuples, {log_id: reason})."""
    rejects = {}
    best = {}
    for e in log:
        if e["event_id"] not in best or e["log_id"] > best[e["event_id"]]["log_id"]:
            best[e["event_id"]] = e
    for e in log:
        if best[e["event_id"]] is not e:
            rejects[e["log_id"]] = "duplicate_event"
    by_emp: dict[int, list] = {}
    for e in best.values():
        t = e["event_type"].strip().upper()
        if t not in RANK:
            rejects[e["log_id"]] = "unknown_type"
            continue
        payload = None
        if t == "HIRE":
            try:
                payload = json.loads(e["new_hire_details"]) if e["new_hire_details"] else None
            except ValueError:
                payload = None
            ok = (isinstance(payload, dict)
                  and not any(isinstance(x, (dict, list)) for x in payload.values())
                  and _salary(payload.get("salary")) != "bad")
            if not ok:
                rejects[e["log_id"]] = "bad_value"
                continue
        by_emp.setdefault(e["emp_id"], []).append((e["event_timestamp"], RANK[t], e["event_id"], t, e, payload))
    rows = {}
    for r in roster:
        rows.setdefault(r["emp_id"], set()).add(tuple(sorted(r.items())))
    for emp, copies in rows.items():
        if len(copies) == 1:
            r = dict(next(iter(copies)))
            if r["hire_date"] is not None:
                ts = dt.datetime.combine(r["hire_date"], dt.time())
                by_emp.setdefault(emp, []).append((ts, 0, "", "ROSTER", r, None))
    versions = []
    for emp, evs in by_emp.items():
        evs.sort(key=lambda x: (x[0], x[1], x[2]))
        cur = None
        employed = False
        mine = []
        for ts, _, _, t, e, payload in evs:
            day = ts.date()
            if t in ("ROSTER", "HIRE"):
                if employed:
                    if t == "HIRE":
                        rejects[e["log_id"]] = "already_active"
                    continue
                if t == "ROSTER":
                    attrs = {k: e[k] for k in ("first_name", "last_name", "department", "role", "salary")}
                    status = e["status"]
                else:
                    attrs = {k: _text(payload.get(k)) for k in ("first_name", "last_name", "department", "role")}
                    attrs["salary"] = _salary(payload.get("salary"))
                    status = "Active"
                cur = {"emp_id": emp, **attrs, "status": status, "start_date": day, "end_date": None}
                mine.append(cur)
                employed = True
                continue
            if not employed:
                rejects[e["log_id"]] = "not_active"
                continue
            cur["end_date"] = day
            if t == "TERMINATION":
                cur["status"] = "Terminated"
                employed = False
                cur = None
                continue
            nxt = dict(cur)
            nxt["end_date"] = None
            nxt["status"] = "Active"
            nxt["start_date"] = day
            for col, key in (("department", "new_department"), ("role", "new_role"), ("salary", "new_salary")):
                if e.get(key) is not None:
                    nxt[col] = e[key]
            mine.append(nxt)
            cur = nxt
        for v in mine:
            if v["end_date"] is not None and v["end_date"] == v["start_date"] and v["status"] != "Terminated":
                continue
            versions.append((v["emp_id"], v["first_name"], v["last_name"], v["department"], v["role"],
                             v["salary"], v["status"], v["start_date"], v["end_date"],
                             v["end_date"] is None))
    return versions, rejects
