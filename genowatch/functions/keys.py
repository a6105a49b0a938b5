"""Dense integer keys in sort order, computed without a single-task window.

The rows are range-partitioned on the sort columns and sorted inside each
partition; each row's local index comes from ``monotonically_increasing_id``
(partition id in the upper bits, row number in the lower 33), and each
partition's offset is the running row count of the partitions before it. Only
the per-partition counts -- one row per partition, bounded by the partition
count and not by the data -- are combined in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def dense_keys(df: DataFrame, order_cols: list[str], key_col: str = "key",
               start: int | F.Column = 0, num_partitions: int | None = None, ties: Sequence[str] = ()) -> DataFrame:
    """Adds ``key_col``: the 0-based rank of each row in ascending order of
    ``order_cols`` (byte order for strings), plus ``start``; nulls sort first. Rows
    equal in ``order_cols`` are ordered by ``ties``, whose values are only
    compared within a task, so they may be long. The rows are pinned in the session's
    shared checkpoint folder, since ranks must not move when a task runs again."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        raise RuntimeError("spark.checkpoint.dir is not set; dense keys need it to pin the order of rows")
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order_cols])
              .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in [*order_cols, *ties]])
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), _LOCAL_BITS)))
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    start_col = start if isinstance(start, F.Column) else F.lit(start)
    return (ranged.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
            .withColumn(key_col, (F.col("_offset") + F.col("_local") + start_col).cast("long"))
            .drop("_pid", "_local", "_offset"))
