"""Archive listings: one row per member of every delivered tar archive.

A listing row is ``archive, member, size_bytes, modified_ts, readable``; the
decompressed contents of members live in the line table (variant calls) and the
depth table (coverage). An unreadable member is flagged, never fatal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genowatch.functions.files import (COVERAGE_SUFFIX, VCF_SUFFIX, run_of_member,
                                       snapshot_of_archive)


def scan_archives(members: DataFrame) -> DataFrame:
    """Every member with its snapshot, run, size and an error flag (true exactly
    when the member cannot be read)."""
    return members.select(
        snapshot_of_archive("archive").alias("snapshot"),
        run_of_member("member").alias("ena_run"),
        F.col("member"),
        F.col("size_bytes").cast("long").alias("size"),
        (~F.col("readable")).alias("error"),
    )


def route_members(members: DataFrame) -> DataFrame:
    """Sorts members into variant-call (``vcf``) and depth (``coverage``) files
    by name alone and drops everything else (BAM files, checksums, readmes,
    resource forks)."""
    kind = (F.when(F.col("member").endswith(VCF_SUFFIX), F.lit("vcf"))
            .when(F.col("member").endswith(COVERAGE_SUFFIX), F.lit("coverage")))
    return (members
            .where(F.col("member").endswith(VCF_SUFFIX) | F.col("member").endswith(COVERAGE_SUFFIX))
            .select(snapshot_of_archive("archive").alias("snapshot"),
                    run_of_member("member").alias("ena_run"),
                    F.col("member"),
                    kind.alias("kind")))


def delivered_files(members: DataFrame, suffix: str) -> DataFrame:
    """Members of one kind with their archive, snapshot and run."""
    return (members.where(F.col("member").endswith(suffix))
            .select("archive", "member",
                    snapshot_of_archive("archive").alias("snapshot"),
                    run_of_member("member").alias("ena_run"),
                    "size_bytes", "readable"))
