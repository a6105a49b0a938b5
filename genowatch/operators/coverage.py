"""Sparse coverage: only low-depth positions are stored, so no row means
well covered. A million runs are about 30 billion raw depth values; the
filter runs on the arrays before they become rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genowatch.functions.files import run_of_member
from genowatch.sources.coverage import low_depth_rows

# Gene S on the reference genome, 1-based inclusive.
S_START, S_END = 21563, 25384


def sparse_rows(coverage_files: DataFrame, files: DataFrame, below: int | None = 100) -> DataFrame:
    """``(ena_run, pos, coverage)`` for positions with depth strictly below
    ``below`` in the depth files listed in ``files`` (snapshot, member).

    The low-depth filter runs first, inside the scan's task, and only the
    surviving positions meet the file list: a join that cannot be broadcast
    then shuffles a few percent of the positions instead of every
    29,903-element depth array."""
    low = low_depth_rows(coverage_files.select("snapshot", "member", "depth"), below,
                         "snapshot", "member")
    wanted = files.select("snapshot", "member")
    return (low.join(wanted, ["snapshot", "member"], "left_semi")
            .select(run_of_member("member").alias("ena_run"), "pos", "coverage"))


def sparse_coverage(coverage_files: DataFrame, intact: DataFrame, below: int | None = 100) -> DataFrame:
    """Low-depth positions of the intact depth file of each run (its earliest
    delivery); ``below=None`` keeps every position."""
    return sparse_rows(coverage_files, intact, below).select("ena_run", "pos", "coverage")


def low_coverage_codons(cov: DataFrame, start: int = S_START, end: int = S_END,
                        depth: int = 30) -> DataFrame:
    """Codons of one gene where any base has depth ``depth`` or less:
    ``pos_aa = floor((pos - start) / 3) + 1``."""
    return (cov.where(F.col("pos").between(start, end) & (F.col("coverage") <= depth))
            .select("ena_run",
                    (F.floor((F.col("pos") - start) / 3) + 1).cast("int").alias("pos_aa"))
            .distinct())


def coverage_gaps(cov: DataFrame, depth: int = 30) -> DataFrame:
    """Each run's stretches of positions with depth ``depth`` or less: ``start_pos`` and
    ``end_pos`` (both included) and the lowest depth in between."""
    low = cov.where(F.col("coverage") <= depth).groupBy("ena_run", "pos").agg(F.min("coverage").alias("coverage"))
    # Positions in a row keep their distance from their rank.
    rank = F.row_number().over(Window.partitionBy("ena_run").orderBy("pos"))
    return (low.withColumn("_stretch", F.col("pos") - rank).groupBy("ena_run", "_stretch")
            .agg(F.min("pos").alias("start_pos"), F.max("pos").alias("end_pos"), F.min("coverage").alias("min_depth"))
            .drop("_stretch"))


def codons_in_gaps(gaps: DataFrame, start: int = S_START, end: int = S_END) -> DataFrame:
    """The codons of one gene that stretches touch: :func:`low_coverage_codons` from far fewer rows."""
    def codon(pos):
        return (F.floor((pos - start) / 3) + 1).cast("int")
    inside = gaps.where((F.col("end_pos") >= start) & (F.col("start_pos") <= end))
    touched = F.sequence(codon(F.greatest("start_pos", F.lit(start))), codon(F.least("end_pos", F.lit(end))))
    return inside.select("ena_run", F.explode(touched).alias("pos_aa")).distinct()
