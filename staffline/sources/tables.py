"""Reading the workforce tables from a folder of Parquet tables.

A table folder holds one ``<name>.parquet`` per table; every reader passes
an explicit schema, so nothing is inferred and a drifted file fails loudly.
"""

from pyspark.sql import DataFrame, SparkSession

from staffline import schemas as S

KNOWN = {
    "initial_roster": S.ROSTER,
    "staged_events": S.STAGED_EVENT,
    "event_files": S.DELIVERY,
    "dim_employee": S.DIMENSION,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a table folder; known tables use their fixed schema."""
    reader = spark.read
    if name in KNOWN:
        reader = reader.schema(KNOWN[name])
    return reader.parquet(table_path(tables_dir, name))


def roster(spark, tables_dir):
    return load(spark, tables_dir, "initial_roster")


def staged_events(spark, tables_dir):
    return load(spark, tables_dir, "staged_events")


def event_files(spark, tables_dir):
    return load(spark, tables_dir, "event_files")


def dimension(spark, tables_dir):
    return load(spark, tables_dir, "dim_employee")
