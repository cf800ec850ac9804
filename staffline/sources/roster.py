"""The roster CSV: header line, comma separated, quotes doubled inside quoted fields."""

from pyspark.sql import DataFrame, SparkSession

from staffline import schemas as S

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "enforceSchema": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def read_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed roster rows read by position with the explicit roster schema.

    Empty fields are null; blanks inside quoted fields are kept. A folder of
    part files is read the same way, each file's header skipped.
    """
    return spark.read.schema(S.ROSTER).options(**CSV_OPTIONS).csv(path)
