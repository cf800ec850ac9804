"""Surrogate keys and arrival numbers without funnelling rows through one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign_surrogate_keys(df: DataFrame, offset, key_col: str = "emp_sk",
                          buckets: int | None = None) -> DataFrame:
    """Give every row a unique bigint key greater than ``offset``.

    Rows are spread over ``buckets`` hash buckets of their own content, so
    even one employee with a huge number of versions is split across
    tasks. Within a bucket rows are numbered in content order and the key
    interleaves bucket and row number: ``offset + 1 + bucket + buckets * (n - 1)``.
    Keys are unique across buckets because their residues differ; each bucket
    is one task, and no count has to be gathered first, so the input is
    evaluated once.
    """
    spark = df.sparkSession
    nb = int(buckets or spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [c for c in df.columns if c != key_col]
    bucket = F.pmod(F.xxhash64(*cols), F.lit(nb))
    numbered = (df.drop(key_col) if key_col in df.columns else df) \
        .withColumn("_bucket", bucket) \
        .withColumn("_n", F.row_number().over(
            Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in cols])))
    key = (F.lit(offset).cast("bigint") + F.lit(1) + F.col("_bucket")
           + F.lit(nb) * (F.col("_n") - F.lit(1)))
    return numbered.select(key.cast("bigint").alias(key_col), *cols)


def number_in_place(df: DataFrame, offset, key_col: str = "emp_sk") -> DataFrame:
    """Give every row a unique bigint key greater than ``offset`` without moving any.

    Keys follow from where a row is read, so they only last once the result is written.
    """
    return df.select((F.lit(offset).cast("bigint") + F.lit(1) + F.monotonically_increasing_id()).alias(key_col),
                     *[c for c in df.columns if c != key_col])


def dense_numbers_by_group(groups: DataFrame, group_order: list[str], size_col: str,
                           base) -> DataFrame:
    """First number of each group when groups are numbered densely in ``group_order``.

    ``groups`` has one row per group (a delivered file, say) with its row
    count in ``size_col``; the result adds ``first_no`` so that member ``i``
    (0-based) of a group gets ``first_no + i``. The window runs over one row
    per group, never over the member rows.
    """
    w = Window.orderBy(*group_order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(size_col).over(w), F.lit(0))
    return groups.withColumn("first_no", F.lit(base).cast("bigint") + before + F.lit(1))
