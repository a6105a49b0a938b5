"""Depth files: per-position sequencing depth of every delivered run.

Input is the depth table of decompressed ``.coverage.gz`` members:
``snapshot, member, depth`` where ``depth[i]`` is the depth at position
``i + 1`` (null where the line could not be parsed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genowatch.functions.files import run_of_member


def scan_coverage(coverage_files: DataFrame) -> DataFrame:
    """One row per element of every depth list, re-deliveries included:
    ``snapshot, ena_run, pos, coverage``. Empty lists give no rows."""
    return coverage_files.select(
        "snapshot", run_of_member("member").alias("ena_run"),
        F.posexplode("depth").alias("i", "coverage"),
    ).select("snapshot", "ena_run", (F.col("i") + 1).cast("int").alias("pos"),
             F.col("coverage").cast("int").alias("coverage"))


def low_depth_rows(coverage_files: DataFrame, below: int | None, *keep: str) -> DataFrame:
    """``keep`` columns plus ``(pos, coverage)`` for every position with depth
    strictly below ``below`` (all positions when ``below`` is None).

    ``posexplode`` followed by a filter stays inside whole-stage code
    generation, so the 29,903-element lists are filtered as they are
    generated; array higher-order functions would be interpreted per element."""
    exploded = coverage_files.select(*keep, F.posexplode("depth").alias("_i", "_depth"))
    if below is not None:
        exploded = exploded.where(F.col("_depth") < F.lit(below))
    return exploded.select(*keep, (F.col("_i") + 1).cast("int").alias("pos"),
                           F.col("_depth").cast("int").alias("coverage"))
