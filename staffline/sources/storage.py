"""Folders on the shared file system: the staging log and dimension versions.

Plain Parquet has no UPDATE or MERGE, and overwriting a path the same plan
reads empties it. So:

* the staging log is a folder partitioned by ``batch_day`` and
  ``delivery``; a delivery is written once to a pending folder and then
  committed by one atomic directory rename, so a failed run leaves earlier
  deliveries committed and the failed one absent, and a retry never stages
  a delivery twice;
* every dimension version goes to a new folder ``v=<n>``; Spark writes
  ``_SUCCESS`` only when the job commits, and readers take the highest
  version that has it, so a reader never sees a partial version.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline import schemas as S
from staffline.functions.events import file_day


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomic folder rename on the shared file system; creates the parent first."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))


# ---------------------------------------------------------------------------
# Staging log


def delivery_key() -> F.Column:
    """Column form of the delivery folder name: a hash of file path and landing time."""
    return F.substring(F.sha1(F.concat_ws("|", F.col("source_file"),
                                          F.col("loaded_at").cast("string"))), 1, 16)


def with_staging_partitions(rows: DataFrame) -> DataFrame:
    return (rows.withColumn("batch_day", file_day("source_file"))
                .withColumn("delivery", delivery_key()))


def stage(rows: DataFrame, staging_dir: str, pending_dir: str) -> list[str]:
    """Append staged-event rows to the staging log, one commit per delivery.

    All rows are written in one job to ``pending_dir``; each delivery's
    folder is then moved into the log with one rename. A delivery already
    in the log is left as it is, so re-running after a failure stages
    nothing twice. Returns the committed delivery folders.
    """
    spark = rows.sparkSession
    # One task per delivery folder: one file per delivery instead of one per task and folder.
    (with_staging_partitions(rows.select(*S.STAGED_COLUMNS))
        .repartition("batch_day", "delivery")
        .write.mode("errorifexists").partitionBy("batch_day", "delivery").parquet(pending_dir))
    committed = []
    for day_dir in sorted(d for d in list_dirs(spark, pending_dir) if d.startswith("batch_day=")):
        for dv in sorted(list_dirs(spark, f"{pending_dir}/{day_dir}")):
            target = f"{staging_dir}/{day_dir}/{dv}"
            if exists(spark, target):
                continue
            if not rename(spark, f"{pending_dir}/{day_dir}/{dv}", target):
                raise IOError(f"could not commit delivery {day_dir}/{dv}")
            committed.append(f"{day_dir}/{dv}")
    return committed


def bulk_load(rows: DataFrame, staging_dir: str) -> None:
    """Start a new staging log from rows that are already staged elsewhere.

    The log must not exist yet; the whole copy is one job commit, with the
    same ``batch_day``/``delivery`` layout that later appends use.
    """
    (with_staging_partitions(rows.select(*S.STAGED_COLUMNS))
        .repartition("batch_day", "delivery")
        .write.mode("errorifexists").partitionBy("batch_day", "delivery").parquet(staging_dir))


def read_staging(spark: SparkSession, staging_dir: str, with_delivery: bool = False) -> DataFrame:
    """The staging log with its ``batch_day`` (and, if asked, ``delivery``) partition column."""
    schema = T.StructType(S.STAGED_EVENT.fields + [T.StructField("batch_day", T.DateType()),
                                                   T.StructField("delivery", T.StringType())])
    df = spark.read.schema(schema).option("basePath", staging_dir).parquet(staging_dir)
    return df if with_delivery else df.drop("delivery")


def drain(staged: DataFrame, applied_through) -> DataFrame:
    """Rows of batches not yet applied: file day after ``applied_through``.

    Rows of one file share a file day, so they are kept or dropped together.
    """
    return staged.filter(file_day("source_file") > F.lit(applied_through).cast("date"))


# ---------------------------------------------------------------------------
# Dimension versions

_VERSION = re.compile(r"^v=(\d+)$")
_APPLIED = "_applied"  # inside a version's folder, where readers of the version don't look


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in list_dirs(spark, root):
        m = _VERSION.match(name)
        if m and exists(spark, f"{root}/{name}/_SUCCESS"):
            out.append(int(m.group(1)))
    return sorted(out)


def latest_version_path(spark: SparkSession, root: str) -> str | None:
    v = complete_versions(spark, root)
    return f"{root}/v={v[-1]:06d}" if v else None


def publish_version(dim: DataFrame, root: str, applied: DataFrame | None = None) -> str:
    """Write ``dim`` as the next version under ``root``; returns its folder.

    The new folder never existed before, so the plan never writes over what
    it reads, and the previous version stays readable until this one is
    complete. ``applied`` holds the deliveries (``source_file, loaded_at``)
    that this version is the first to contain; they and the version appear
    together, by one rename.
    """
    spark = dim.sparkSession
    taken = [int(_VERSION.match(n).group(1)) for n in list_dirs(spark, root) if _VERSION.match(n)]
    path = f"{root}/v={(max(taken) + 1 if taken else 1):06d}"
    if applied is None:
        dim.select(*S.DIMENSION_COLUMNS).write.mode("errorifexists").parquet(path)
        return path
    pending = f"{root}/_pending-{uuid.uuid4().hex[:12]}"
    dim.select(*S.DIMENSION_COLUMNS).write.mode("errorifexists").parquet(pending)
    applied.select("source_file", "loaded_at").distinct().write.parquet(f"{pending}/{_APPLIED}")
    rename_version(spark, pending, path)
    return path


def rename_version(spark: SparkSession, pending: str, path: str) -> None:
    if not rename(spark, pending, path):
        raise IOError(f"could not publish {path}")


def applied_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The deliveries that the complete versions under ``root`` contain."""
    paths = [f"{root}/v={v:06d}/{_APPLIED}" for v in complete_versions(spark, root)]
    paths = [p for p in paths if exists(spark, p)]
    schema = "source_file string, loaded_at timestamp_ntz"
    return (spark.read.schema(schema).parquet(*paths) if paths
            else spark.createDataFrame([], schema)).distinct()


def not_applied(log: DataFrame, root: str) -> DataFrame:
    """Rows of ``log`` from deliveries that no published version contains yet."""
    return log.join(applied_deliveries(log.sparkSession, root), ["source_file", "loaded_at"],
                    "left_anti").select(*log.columns)


def read_version(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.DIMENSION).parquet(path)


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    p = latest_version_path(spark, root)
    return read_version(spark, p) if p else None
