"""The SCD2 history fold: roster plus event log in, employee versions out.

History is a function of the roster and the *set* of events: batch
boundaries, arrival order and replays do not change it. Per employee the
events run by ``(event_timestamp, type rank, event_id)`` where the rank is
roster row, TERMINATION, PROMOTION, DEPARTMENT_TRANSFER, HIRE.

Rules:

* a roster row (on its hire_date) or a HIRE opens an employment spell that
  inherits nothing; a HIRE while employed is ``already_active``;
* a PROMOTION or DEPARTMENT_TRANSFER ends the open version on its day and
  opens one with its non-null values laid over the old ones;
* a TERMINATION ends the open version with status ``Terminated``;
* any non-opening event while not employed is ``not_active``;
* zero-length versions are dropped unless they are ``Terminated``.

The employed state before an event equals the last non-null "mark" of the
employee's earlier events (openers true, terminations false, changes
null): a rejected event never changes that state, so one pass is exact.

Scale: a plain ``Window.partitionBy("emp_id")`` would sort all events of
one employee in one task, and one placeholder employee can hold a large
share of the log. The fold therefore works in chunks of one employee-day:
every event-level window is partitioned by ``(emp_id, day)``, and only a
one-row-per-employee-day summary is scanned per employee. That summary
is bounded by the number of calendar days, not by the number of events.
Jobs with a work folder do this for busy employees only; everybody else's
events are few, and one sort per employee moves them just once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline import schemas as S
from staffline.functions import json_fields as J
from staffline.functions.events import event_date, file_day, normalized_type, type_rank
from staffline.operators.keys import assign_surrogate_keys, number_in_place
from staffline.session import materialize

OPEN, TERM, CHANGE = "open", "term", "change"
ORDER = ["ts", "rank", "event_id"]
UNB = Window.unboundedPreceding
#: Rows from files without a day in their name count as known after every month.
NEVER = "9999-12-31"
#: A list of up to this many numbers is sent to every executor, so that the log needn't move to meet it.
SHORT_LIST = 5_000_000
#: Events of one employee that one task sorts; those with more are folded day by day.
BUSY = 10_000
#: Events that one task takes when it folds them for many cases, so that all of these fit in its memory.
EVENTS_PER_TASK = 50_000
#: Events that one task sorts in memory when it folds them once.
SORTED_PER_TASK = 200_000

FOLD_COLUMNS = ["emp_id", "ts", "day", "rank", "event_id", "log_id", "event_type",
                "kind", *S.ATTRIBUTES, "own_status"]


@dataclass
class HistoryResult:
    """A rebuilt history, the events it refused and the events it applied
    (roster openers included, with a null log_id)."""
    dimension: DataFrame
    rejects: DataFrame
    accepted: DataFrame


# ---------------------------------------------------------------------------
# Inputs


def valid_roster(roster: DataFrame) -> DataFrame:
    """Roster rows that may open history: one per emp_id, with a hire_date.

    Exact copies count once; an employee whose copies differ in any column
    is left out, as is one with a null hire_date. The min and max of the
    whole row per employee are equal exactly when all copies agree, which
    needs only a partially aggregated groupBy.
    """
    row = F.struct(*[F.col(c) for c in S.ROSTER_COLUMNS])
    g = roster.groupBy("emp_id").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    return (g.filter(F.col("lo").eqNullSafe(F.col("hi")) & F.col("lo.hire_date").isNotNull())
             .select("lo.*"))


def split_duplicates(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep the copy of each event_id with the greatest log_id.

    Returns ``(kept, duplicates)``. One window over event_id: copies of an
    event are few, so no group is large.
    """
    w = Window.partitionBy("event_id")
    marked = log.withColumn("_max_log", F.max("log_id").over(w))
    kept = marked.filter(F.col("log_id") == F.col("_max_log")).drop("_max_log")
    dups = marked.filter(F.col("log_id") != F.col("_max_log")).drop("_max_log")
    return kept, dups


def known_from(path="source_file") -> F.Column:
    """The day from which a row is known, that of its file."""
    return F.coalesce(file_day(path), F.lit(NEVER).cast("date"))


def _short(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= SHORT_LIST else table


def resent_events(log: DataFrame, work_dir: str) -> DataFrame:
    """Rows of events that the log has more than once, with ``replaced_from`` as in :func:`with_replaced_from`.

    Only hashes of event ids are moved to find them; a few events that come once
    may be among them. Two small tables go below ``work_dir``.
    """
    hashed = log.withColumn("_id_hash", F.xxhash64("event_id"))
    twice = materialize(hashed.groupBy("_id_hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("_id_hash"), f"{work_dir}/repeated")
    later = Window.partitionBy("event_id").orderBy(F.desc("log_id")).rangeBetween(UNB, -1)
    copies = hashed.join(_short(twice), "_id_hash", "left_semi").select(
        "log_id", "emp_id", "event_id", "_id_hash", F.min(known_from()).over(later).alias("replaced_from"))
    return materialize(copies, f"{work_dir}/resent")


def with_replaced_from(log: DataFrame, work_dir: str, resent: DataFrame | None = None) -> DataFrame:
    """``log`` with ``replaced_from``, the earliest day of a later copy of the same event; null if there is none.

    ``resent``, if given, is what :func:`resent_events` found in this log.
    """
    resent = resent_events(log, work_dir) if resent is None else resent
    replaced = resent.filter("replaced_from is not null").select("log_id", "_id_hash", "replaced_from").distinct()
    return log.withColumn("_id_hash", F.xxhash64("event_id")).join(_short(replaced), ["log_id", "_id_hash"], "left").select(*log.columns, "replaced_from")


def hire_payload_usable(v) -> F.Column:
    """A hire payload (as VARIANT) is usable when it is a JSON object of scalars
    whose salary, if given, fits decimal(10,2)."""
    salary_ok = ~J.has_value(v, "salary") | J.decimal_at(v, "salary").isNotNull()
    return J.is_object(v) & J.all_values_scalar(v) & salary_ok


def classify_events(log: DataFrame, *more: str) -> DataFrame:
    """Normalize types and attach the fold columns to each logged event; ``more`` names columns to keep.

    Adds ``_reason`` for events refused before the fold (unknown_type,
    bad_value); the rest carry ``kind`` and the attributes they set. The
    hire payload is parsed once into its own column and read from there.
    """
    typ = normalized_type("event_type")
    prepared = log.withColumn("_type", typ).withColumn(
        "_v", F.when(F.col("_type") == "HIRE", J.parse_whole(F.col("new_hire_details"))))
    typ = F.col("_type")
    v = F.col("_v")
    rank = type_rank(typ)
    hire = typ == "HIRE"
    reason = (F.when(rank.isNull(), F.lit(S.UNKNOWN_TYPE))
              .when(hire & ~hire_payload_usable(v), F.lit(S.BAD_VALUE)))
    kind = (F.when(hire, F.lit(OPEN)).when(typ == "TERMINATION", F.lit(TERM))
            .otherwise(F.lit(CHANGE)))
    change = typ.isin(*S.CHANGE_TYPES)
    return prepared.select(
        "emp_id",
        F.col("event_timestamp").alias("ts"),
        event_date("event_timestamp").alias("day"),
        rank.alias("rank"),
        "event_id", "log_id", "event_type",
        kind.alias("kind"),
        F.when(hire, J.scalar_text_at(v, "first_name")).alias("first_name"),
        F.when(hire, J.scalar_text_at(v, "last_name")).alias("last_name"),
        F.when(hire, J.scalar_text_at(v, "department"))
         .when(change, F.col("new_department")).alias("department"),
        F.when(hire, J.scalar_text_at(v, "role"))
         .when(change, F.col("new_role")).alias("role"),
        F.when(hire, J.decimal_at(v, "salary"))
         .when(change, F.col("new_salary")).cast(S.SALARY).alias("salary"),
        F.when(typ != "TERMINATION", F.lit(S.ACTIVE)).alias("own_status"),
        reason.alias("_reason"),
        *more,
    )


def roster_events(roster: DataFrame) -> DataFrame:
    """Valid roster rows as opening events at midnight of their hire_date."""
    r = valid_roster(roster)
    return r.select(
        "emp_id",
        F.col("hire_date").cast("timestamp_ntz").alias("ts"),
        F.col("hire_date").alias("day"),
        F.lit(S.ROSTER_RANK).alias("rank"),
        F.lit(None).cast("string").alias("event_id"),
        F.lit(None).cast("bigint").alias("log_id"),
        F.lit(None).cast("string").alias("event_type"),
        F.lit(OPEN).alias("kind"),
        *S.ATTRIBUTES,
        F.col("status").alias("own_status"),
    )


# ---------------------------------------------------------------------------
# The fold


def _order_cols():
    return [F.col(c).asc_nulls_first() for c in ORDER]


def decide_acceptance(events: DataFrame, keys=("emp_id",)) -> DataFrame:
    """Add ``accepted``: whether each event is valid in the employed state before it.

    Each value of ``keys`` is folded on its own; further keys must not be null.
    """
    chunk = [*keys, "day"]
    mark = F.when(F.col("kind") == OPEN, F.lit(True)).when(F.col("kind") == TERM, F.lit(False))
    ev = events.withColumn("_mark", mark)
    w_day = Window.partitionBy(*chunk).orderBy(*_order_cols())
    ev = ev.withColumn("_before_in_day",
                       F.last("_mark", ignorenulls=True).over(w_day.rowsBetween(UNB, -1)))
    # Last mark of each employee-day; partial aggregation keeps this shuffle small.
    ordering = F.when(F.col("_mark").isNotNull(), F.struct(*ORDER))
    days = events.withColumn("_mark", mark).groupBy(*chunk).agg(
        F.max_by("_mark", ordering).alias("_day_last"))
    w_emp = Window.partitionBy(*keys).orderBy("day").rowsBetween(UNB, -1)
    days = days.withColumn("_carry", F.last("_day_last", ignorenulls=True).over(w_emp))
    ev = ev.join(days.select(*chunk, "_carry"), chunk)
    before = F.coalesce(F.col("_before_in_day"), F.col("_carry"), F.lit(False))
    accepted = F.when(F.col("kind") == OPEN, ~before).otherwise(before)
    return ev.withColumn("accepted", accepted).drop("_mark", "_before_in_day", "_carry")


def _pair(value: str, group: str) -> F.Column:
    return F.when(F.col(value).isNotNull(),
                  F.struct(F.col(group).alias("g"), F.col(value).alias("v")))


def _in_group(last_pair: str, group: str) -> F.Column:
    """The value of a carried (group, value) pair when it belongs to ``group``."""
    return F.when(F.col(last_pair)["g"] == F.col(group), F.col(last_pair)["v"])


def build_versions(accepted: DataFrame, *more: str, keys=("emp_id",)) -> DataFrame:
    """Turn accepted events into versions (without emp_sk).

    ``more`` names columns of the opening event to keep, such as ``own_status``,
    the status before a termination. ``keys`` are as in :func:`decide_acceptance`.

    Within an employee-day: running count of openers (``_seg``), attributes
    carried forward inside a segment, and the next event. Across days, a
    per-employee scan of day summaries gives the spell and attributes
    carried in from earlier days, and the first event of the next day.

    A value carried "within the current segment" is the last non-null
    (segment, value) pair, kept only when its segment is the current one:
    segments never decrease along the order, so no window over the segment
    itself (and no extra sort) is needed. All window expressions of one
    window spec are computed in a single ``select`` so Spark evaluates them
    in one pass.
    """
    chunk = [*keys, "day"]
    is_open = (F.col("kind") == OPEN).cast("int")
    w_day = Window.partitionBy(*chunk).orderBy(*_order_cols())
    acc = accepted.select("*", F.sum(is_open).over(w_day.rowsBetween(UNB, 0)).alias("_seg"),
                          F.lead("kind").over(w_day).alias("_next_kind_in"))
    upto_here = w_day.rowsBetween(UNB, 0)
    acc = acc.select("*", *[F.last(_pair(a, "_seg"), ignorenulls=True).over(upto_here)
                            .alias("_l_" + a) for a in S.ATTRIBUTES])
    acc = acc.select(*[c for c in acc.columns if not c.startswith("_l_")],
                     *[_in_group("_l_" + a, "_seg").alias("_f_" + a) for a in S.ATTRIBUTES])

    # One row per employee-day: openers, first event and the attributes in
    # force at the end of the day's last segment.
    last_row = F.struct(*ORDER)
    days = acc.groupBy(*chunk).agg(
        F.sum(is_open).alias("_opens"),
        F.min_by("kind", last_row).alias("_first_kind"),
        *[F.max_by("_f_" + a, last_row).alias("_d_" + a) for a in S.ATTRIBUTES])
    w_emp = Window.partitionBy(*keys).orderBy("day")
    days = days.select("*", F.coalesce(F.sum("_opens").over(w_emp.rowsBetween(UNB, -1)),
                                       F.lit(0)).alias("_spell0"),
                       F.lead("day").over(w_emp).alias("_next_day"),
                       F.lead("_first_kind").over(w_emp).alias("_next_first_kind"))
    days = days.withColumn("_spell1", F.col("_spell0") + F.col("_opens"))
    # Attributes carried into a day: the last non-null value of earlier days
    # whose closing spell is the spell the day opens in.
    before = w_emp.rowsBetween(UNB, -1)
    days = days.select("*", *[F.last(_pair("_d_" + a, "_spell1"), ignorenulls=True).over(before)
                              .alias("_l_" + a) for a in S.ATTRIBUTES])
    days = days.select(*chunk, "_next_day", "_next_first_kind",
                       *[_in_group("_l_" + a, "_spell0").alias("_c_" + a) for a in S.ATTRIBUTES])

    rows = acc.filter(F.col("kind") != TERM).join(days, chunk)
    carried = F.col("_seg") == 0
    attrs = [F.when(carried, F.coalesce(F.col("_f_" + a), F.col("_c_" + a)))
             .otherwise(F.col("_f_" + a)).alias(a) for a in S.ATTRIBUTES]
    same_day_next = F.col("_next_kind_in").isNotNull()
    next_kind = F.when(same_day_next, F.col("_next_kind_in")).otherwise(F.col("_next_first_kind"))
    end_date = F.when(same_day_next, F.col("day")).otherwise(F.col("_next_day"))
    status = F.when(next_kind == TERM, F.lit(S.TERMINATED)).otherwise(F.col("own_status"))
    versions = rows.select(
        *keys, *attrs, status.alias("status"),
        F.col("day").alias("start_date"), end_date.alias("end_date"), *more)
    keep = (F.col("end_date").isNull() | (F.col("end_date") != F.col("start_date"))
            | F.coalesce(F.col("status") == S.TERMINATED, F.lit(False)))
    return (versions.filter(keep)
            .withColumn("is_current", F.col("end_date").isNull())
            .select(*S.VERSION_COLUMNS, *keys[1:], *more))


def busy_employees(events: DataFrame) -> DataFrame:
    """Employees with more than ``BUSY`` events: few, as each has that many."""
    return events.groupBy("emp_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > BUSY).select("emp_id")


def fold_whole(events: DataFrame, keys=("emp_id",)) -> DataFrame:
    """``events`` with ``accepted`` and the ``version`` that each opens (null if none), employee by employee.

    Gives what :func:`decide_acceptance` and :func:`build_versions` give, but
    moves every event once, or not at all if it already is with its employee. All
    events of an employee are sorted in one task, so this is for employees who aren't busy.
    """
    mark = F.when(F.col("kind") == OPEN, F.lit(True)).when(F.col("kind") == TERM, F.lit(False))
    earlier = Window.partitionBy(*keys).orderBy(*_order_cols()).rowsBetween(UNB, -1)
    before = F.coalesce(F.last(mark, ignorenulls=True).over(earlier), F.lit(False))
    decided = events.withColumn("_before", before).withColumn(
        "accepted", F.when(F.col("kind") == OPEN, ~F.col("_before")).otherwise(F.col("_before"))).drop("_before")

    # Versions follow from accepted events only. Passing over refused ones keeps the order, so that rows are sorted just once.
    in_order = f"partition by {', '.join(keys)} order by {', '.join(f'{c} asc nulls first' for c in ORDER)}"
    upto_here = Window.partitionBy(*keys).orderBy(*_order_cols()).rowsBetween(UNB, 0)
    decided = decided.withColumn("_step", F.when(F.col("accepted"), F.struct("kind", "day")))
    rows = decided.select("*", F.sum((F.col("_step.kind") == OPEN).cast("int")).over(upto_here).alias("_spell"),
                          F.expr(f"lead(_step) ignore nulls over ({in_order})").alias("_next"))
    rows = rows.select("*", F.col("_next.kind").alias("_next_kind"), F.col("_next.day").alias("_next_day"),
                       *[F.last(F.when(F.col("accepted"), _pair(a, "_spell")), ignorenulls=True).over(upto_here).alias("_l_" + a) for a in S.ATTRIBUTES])
    status = F.when(F.col("_next_kind") == TERM, F.lit(S.TERMINATED)).otherwise(F.col("own_status"))
    lasts = (F.col("_next_day").isNull() | (F.col("_next_day") != F.col("day"))
             | F.coalesce(status == S.TERMINATED, F.lit(False)))
    version = F.struct(*[_in_group("_l_" + a, "_spell").alias(a) for a in S.ATTRIBUTES], status.alias("status"),
                       F.col("day").alias("start_date"), F.col("_next_day").alias("end_date"),
                       F.col("_next_day").isNull().alias("is_current"))
    return rows.select(*events.columns, "accepted",
                       F.when(F.col("accepted") & (F.col("kind") != TERM) & lasts, version).alias("version"))


def folds_by_case(events: DataFrame, work_dir: str, *case: str) -> list[tuple[DataFrame, Callable[[DataFrame], DataFrame]]]:
    """``events``, read from tables, in parts, each with the function that folds what is made of it into versions.

    The columns ``case`` tell apart several histories of one employee, each folded on
    its own. The first part has each employee's events in one task, where joins,
    windows and the fold leave them. Busy employees form a second part, if there are any.
    """
    keys = ("emp_id", *case)
    columns = [*S.VERSION_COLUMNS, *case]
    busy = materialize(busy_employees(events), f"{work_dir}/busy")
    parts = max(int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")), events.count() // EVENTS_PER_TASK + 1)
    together = events.join(F.broadcast(busy), "emp_id", "left_anti").repartition(parts, "emp_id")
    out = [(together, lambda rows: fold_whole(rows, keys).filter("version is not null").select(*keys, "version.*").select(*columns))]
    if not busy.isEmpty():
        by_day = lambda rows: build_versions(decide_acceptance(rows, keys).filter("accepted"), keys=keys)
        out.append((events.join(F.broadcast(busy), "emp_id", "left_semi"), by_day))
    return out


def in_enough_tasks(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """``rows``, about ``size`` of them, in more tasks than usual if these could not sort them in memory."""
    tasks = size // SORTED_PER_TASK + 1
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *keys) if tasks > usual else rows


def fold_once(events: DataFrame, work_dir: str, *more: str, busy: DataFrame | None = None, size: int = 0,
              only: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Decided events and versions, written below ``work_dir``; only busy employees are folded day by day.

    ``more`` is as in :func:`build_versions`. ``busy``, if given, lists the busy
    employees. ``size`` is about the number of events. ``only`` lists the employees
    to fold, if not all; their events meet that list where they are folded.
    """
    asked = lambda rows: rows if only is None else rows.join(only, "emp_id", "left_semi")
    busy = materialize(busy_employees(events) if busy is None else busy, f"{work_dir}/busy")
    others = asked(in_enough_tasks(events.join(F.broadcast(busy), "emp_id", "left_anti"), size, "emp_id"))
    whole = materialize(fold_whole(others), f"{work_dir}/folded")
    decided = whole.drop("version")
    versions = whole.filter("version is not null").select("emp_id", "version.*", *more).select(*S.VERSION_COLUMNS, *more)
    if busy.isEmpty():
        return decided, versions
    many = materialize(asked(events.join(F.broadcast(busy), "emp_id", "left_semi")), f"{work_dir}/many-events")
    by_day = materialize(decide_acceptance(many), f"{work_dir}/decided")
    return decided.unionByName(by_day), versions.unionByName(build_versions(by_day.filter("accepted"), *more))


def fold_events(openers: DataFrame, log: DataFrame, work_dir: str | None = None, size: int | None = None,
                only: DataFrame | None = None, resent: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fold opening rows (fold columns) and a logged event stream into versions.

    Returns ``(versions without emp_sk, rejects, accepted events)``. With
    ``work_dir`` (a folder on the shared file system) the decided events are
    written there and read back, so later writes do not fold twice and a lost
    executor recomputes from those tables. ``size`` is about the number of
    events, for a log that isn't a table and takes work to count. With ``work_dir``,
    ``only`` can list the employees to fold, while later copies of their events count
    whoever they name, and ``resent`` is as in :func:`with_replaced_from`.
    """
    log = log.filter("log_id is not null")
    if work_dir:
        copies = with_replaced_from(log, work_dir, resent).withColumn("_replaced", F.col("replaced_from").isNotNull())
    else:
        copies = log.withColumn("_replaced", F.col("log_id") != F.max("log_id").over(Window.partitionBy("event_id")))
    classified = classify_events(copies, "_replaced").withColumn(
        "_reason", F.when(F.col("_replaced"), F.lit(S.DUPLICATE_EVENT)).otherwise(F.col("_reason"))).drop("_replaced")
    if only is not None and only.count() <= SHORT_LIST:
        # A short list picks the events before they move, and nothing is left to pick later.
        picked = F.broadcast(only)
        log, classified, only = log.join(picked, "emp_id", "left_semi"), classified.join(picked, "emp_id", "left_semi"), None
    openers = openers.select(*FOLD_COLUMNS)
    if work_dir:
        openers = materialize(openers, f"{work_dir}/openers")
    refused = classified.filter(F.col("_reason").isNotNull())
    if only is not None:
        refused = refused.join(only, "emp_id", "left_semi")
    candidates = classified.filter(F.col("_reason").isNull()).drop("_reason")
    ev = openers.unionByName(candidates.select(*FOLD_COLUMNS))
    if work_dir:
        size = openers.count() + (log.count() if size is None else size)
        all_decided, versions = fold_once(ev, work_dir, busy=busy_employees(log), size=size, only=only)
    else:
        all_decided = decide_acceptance(ev)
        versions = build_versions(all_decided.filter("accepted"))
    decided = all_decided.filter(F.col("log_id").isNotNull())
    state_rejects = decided.filter(~F.col("accepted")).select(
        "log_id", "event_id", "emp_id", "event_type",
        F.when(F.col("kind") == OPEN, F.lit(S.ALREADY_ACTIVE))
         .otherwise(F.lit(S.NOT_ACTIVE)).alias("reject_reason"))
    rejects = refused.select("log_id", "event_id", "emp_id", "event_type",
                             F.col("_reason").alias("reject_reason")).unionByName(state_rejects)
    # Applied events, opening rows included (their log_id is null).
    accepted = all_decided.filter("accepted").drop("accepted")
    return versions, rejects, accepted


def rebuild_history(roster: DataFrame, log: DataFrame, key_offset=0,
                    work_dir: str | None = None) -> HistoryResult:
    """Whole history from the roster and an event log (staged_events columns).

    The result has the dimension columns; ``emp_sk`` values are unique and
    above ``key_offset``. ``work_dir`` cuts the lineage as in :func:`fold_events`;
    ``emp_sk`` then stays the same only once the history is written.
    """
    versions, rejects, accepted = fold_events(roster_events(roster), log, work_dir)
    number = number_in_place if work_dir else assign_surrogate_keys
    dim = number(versions, key_offset).select(*S.DIMENSION_COLUMNS)
    return HistoryResult(dim, rejects, accepted)
