"""Landed daily event files: deliveries, their array elements and typed fields.

A delivery is one landing of one file: ``(file_path, landed_at, content)``,
as read from a landing folder with ``wholetext`` or from a table of
landings. The content is one indented JSON array. It is split into element
texts with ``from_json(..., "array<string>")``, which needs no size limit
and keeps the array position; every element is then read as a VARIANT so
JSON types stay visible. Content that is not a JSON array (truncated, an
object, empty) gives a null array and the delivery is ``malformed_file``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline import schemas as S
from staffline.functions import events as E
from staffline.functions import json_fields as J

BOM = "\ufeff"  # byte-order mark some senders put before the array
EVENT_KEYS = ["event_id", "timestamp", "emp_id", "event_type",
              "new_salary", "new_role", "new_department", "details"]
REQUIRED_KEYS = EVENT_KEYS[:4]


def with_elements(deliveries: DataFrame) -> DataFrame:
    """Add ``elements``: the content's array of element texts, null when not an array.

    A JSON reader stops at the end of the first value. An end mark read as the
    content's neighbour shows that nothing follows the array.
    """
    content = F.regexp_replace(F.col("content"), "^" + BOM, "")
    read = F.from_json(F.concat(F.lit("["), content, F.lit(f',["{J.END_MARK}"]]')), "array<array<string>>")
    whole = (F.size("_read") == 2) & (F.get("_read", F.lit(1)) == F.array(F.lit(J.END_MARK)))
    return (deliveries.withColumn("_read", read)
            .withColumn("elements", F.when(whole, F.get("_read", F.lit(0)))).drop("_read"))


def malformed_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries whose content is not a JSON array."""
    return (with_elements(deliveries).filter(F.col("elements").isNull())
            .select("file_path", "landed_at", F.lit(S.MALFORMED_FILE).alias("reject_reason")))


def elements(deliveries: DataFrame) -> DataFrame:
    """One row per array element: file_path, landed_at, pos (0-based) and element text."""
    d = with_elements(deliveries).filter(F.col("elements").isNotNull())
    return d.select("file_path", "landed_at",
                    F.posexplode("elements").alias("pos", "element"))


def normalize_events(elems: DataFrame) -> DataFrame:
    """The eight event keys of each element as text; absent keys and JSON null are null.

    Strings give their content, numbers their JSON text and ``details`` its
    JSON object text. Nothing is checked, trimmed or case-changed.
    """
    v = J.parse(F.col("element"))
    return elems.select("file_path", "landed_at", F.col("pos").cast("int").alias("pos"),
                        *[J.text_at(v, k).alias(k) for k in EVENT_KEYS])


def element_check(element) -> tuple[dict, dict, F.Column]:
    """Raw texts, typed values and the reject reason of one element's JSON text.

    The reason is the first broken rule: missing_field, bad_value, then
    too_long; null when the element may be staged. Works on any column,
    including the element variable of a higher-order array function.
    """
    v = J.parse(element)
    raw = {k: J.text_at(v, k) for k in EVENT_KEYS}
    typed = {
        "event_id": E.coerce_uuid(raw["event_id"]),
        "event_timestamp": E.coerce_timestamp(raw["timestamp"]),
        "emp_id": J.integer_at(v, "emp_id"),
        "new_salary": J.decimal_at(v, "new_salary"),
    }
    missing = None
    for k in REQUIRED_KEYS:
        m = ~J.has_value(v, k)
        missing = m if missing is None else missing | m
    bad = (typed["event_id"].isNull() | typed["event_timestamp"].isNull()
           | typed["emp_id"].isNull()
           | (J.has_value(v, "new_salary") & typed["new_salary"].isNull()))
    too_long = (F.coalesce(F.length(raw["event_type"]) > S.EVENT_TYPE_MAX_LEN, F.lit(False))
                | F.coalesce(F.length(raw["new_role"]) > S.TEXT_MAX_LEN, F.lit(False))
                | F.coalesce(F.length(raw["new_department"]) > S.TEXT_MAX_LEN, F.lit(False)))
    reason = (F.when(missing, F.lit(S.MISSING_FIELD)).when(bad, F.lit(S.BAD_VALUE))
              .when(too_long, F.lit(S.TOO_LONG)))
    return raw, typed, reason


def typed_fields(elems: DataFrame, extra: tuple = ()) -> DataFrame:
    """Elements with their raw texts, typed values and ``reject_reason`` side by side."""
    raw, typed, reason = element_check(F.col("element"))
    return elems.select(
        "file_path", "landed_at", F.col("pos").cast("int").alias("pos"), "element", *extra,
        raw["event_id"].alias("raw_event_id"),
        typed["event_id"].alias("event_id"), typed["event_timestamp"].alias("event_timestamp"),
        typed["emp_id"].alias("emp_id"),
        raw["event_type"].alias("event_type"), typed["new_salary"].alias("new_salary"),
        raw["new_role"].alias("new_role"), raw["new_department"].alias("new_department"),
        raw["details"].alias("new_hire_details"),
        reason.alias("reject_reason"))


def delivery_counts(deliveries: DataFrame) -> DataFrame:
    """Per delivery: file day, elements read, elements that pass the rules, malformed flag.

    Counted inside the row with array functions, so it needs no explode and
    also works on a stream.
    """
    d = with_elements(deliveries)
    loaded = F.size(F.filter("elements", lambda e: element_check(e)[2].isNull()))
    return d.select(
        E.file_day("file_path").alias("day"),
        F.coalesce(F.size("elements"), F.lit(0)).alias("n_read"),
        F.coalesce(loaded, F.lit(0)).alias("n_loaded"),
        F.col("elements").isNull().cast("int").alias("n_malformed"))


def serialize_hire_details(elems: DataFrame) -> DataFrame:
    """Each element's hire details as JSON text (a plain text keeps its quotes), null when absent or null."""
    v = J.parse(F.col("element"))
    details = F.when(J.has_value(v, "details"), F.to_json(J.value_at(v, "details")))
    return elems.select("file_path", "landed_at", F.col("pos").cast("int").alias("pos"),
                        details.alias("new_hire_details"))


def coerce_event_fields(elems: DataFrame) -> DataFrame:
    """Each element's event_id as a lower-case UUID and timestamp as timestamp_ntz,
    null where the shape is wrong."""
    v = J.parse(F.col("element"))
    return elems.select("file_path", "landed_at", F.col("pos").cast("int").alias("pos"),
                        E.coerce_uuid(J.text_at(v, "event_id")).alias("event_id"),
                        E.coerce_timestamp(J.text_at(v, "timestamp")).alias("event_timestamp"))


def delivery_sizes(deliveries: DataFrame) -> DataFrame:
    """One row per well-formed delivery with its number of elements."""
    return (with_elements(deliveries).filter(F.col("elements").isNotNull())
            .select("file_path", "landed_at", F.size("elements").cast("bigint").alias("n")))


# ---------------------------------------------------------------------------
# Reading landing folders


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def read_landing_folder(spark: SparkSession, root: str, first_day=None, last_day=None
                        ) -> DataFrame:
    """Deliveries from a folder of ``hr_events_YYYY-MM-DD.json`` files, in one scan.

    ``file_path`` is the path below ``root``; ``landed_at`` is the file's
    modification time; ``file_day`` the date in its name. A day range keeps
    only the files of those days (a filter on the file name, so other days'
    files are never opened).
    """
    base = _qualified(spark, root)
    df = (spark.read.text(root, wholetext=True, recursiveFileLookup=True,
                          pathGlobFilter="hr_events_*.json")
          .select(F.col("value").alias("content"),
                  F.col("_metadata.file_path").alias("_abs"),
                  F.col("_metadata.file_name").alias("_name"),
                  F.col("_metadata.file_modification_time").alias("_mtime")))
    df = df.withColumn("file_day", E.file_day(F.col("_name")))
    if first_day is not None:
        df = df.filter(F.col("file_day") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        df = df.filter(F.col("file_day") <= F.lit(last_day).cast("date"))
    rel = F.expr(f"substring(_abs, {len(base) + 2})")
    return df.select("file_day", rel.alias("file_path"),
                     F.col("_mtime").cast("timestamp_ntz").alias("landed_at"), "content")


def read_daily_events(spark: SparkSession, root: str, day) -> tuple[DataFrame, DataFrame]:
    """One day's file(s) as one row per array element, and the malformed report."""
    return read_event_range(spark, root, day, 1, with_day=False)


def read_event_range(spark: SparkSession, root: str, start, days: int, with_day: bool = True
                     ) -> tuple[DataFrame, DataFrame]:
    """The files of ``days`` days from ``start`` in one folder scan.

    Returns ``(rows, malformed)``: rows are file_day, file_path, pos and
    element text; days with no file add nothing.
    """
    import datetime as dt
    s = dt.date.fromisoformat(str(start)[:10])
    e = s + dt.timedelta(days=int(days) - 1)
    d = read_landing_folder(spark, root, s.isoformat(), e.isoformat())
    cols = ["file_path", "pos", "element"]
    rows = (d.select("file_day", "file_path", "landed_at", "content")
             .transform(lambda x: with_elements(x).filter(F.col("elements").isNotNull())
                        .select("file_day", "file_path",
                                F.posexplode("elements").alias("pos", "element")))
             .withColumn("pos", F.col("pos").cast("int")))
    rows = rows.select(*(["file_day"] if with_day else []), *cols)
    return rows, malformed_deliveries(d.select("file_path", "landed_at", "content"))
