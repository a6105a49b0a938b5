"""File integrity verdicts (``ok``, ``empty file``, ``corrupt file``) and the
choice of which delivery of a run counts.

Both verdicts are built from the archive listing, so zero-byte and unreadable
members -- which have no content rows at all -- still get a verdict. Content is
reduced per file with partial (map-side) aggregation before any shuffle, so
only one small row per file and task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genowatch.functions.files import COVERAGE_SUFFIX, VCF_SUFFIX
from genowatch.sources.archives import delivered_files
from genowatch.sources.vcf import is_record, malformed_record

OK, EMPTY, CORRUPT = "ok", "empty file", "corrupt file"
GENOME_LENGTH = 29903
# Numeric codes of the first-generation ledger.
LEGACY_CODES = {OK: 0, EMPTY: 1, CORRUPT: 2}


def vcf_file_stats(lines: DataFrame) -> DataFrame:
    """Per delivered file: number of record lines and of malformed ones."""
    line = F.col("line")
    rec = is_record(line)
    return (lines.groupBy("snapshot", "member")
            .agg(F.count_if(rec).alias("n_records"),
                 F.count_if(rec & malformed_record(line)).alias("n_bad")))


def vcf_integrity(members: DataFrame, lines: DataFrame, with_code: bool = True) -> DataFrame:
    """Verdict for every delivered ``.annot.vcf.gz`` member, every delivery
    included: corrupt when unreadable or when any record line is malformed;
    empty when it has no record line (zero-byte files included); else ok."""
    files = delivered_files(members, VCF_SUFFIX)
    stats = vcf_file_stats(lines)
    verdict = (F.when(~F.col("readable"), F.lit(CORRUPT))
               .when(F.coalesce(F.col("n_bad"), F.lit(0)) > 0, F.lit(CORRUPT))
               .when(F.coalesce(F.col("n_records"), F.lit(0)) == 0, F.lit(EMPTY))
               .otherwise(F.lit(OK)))
    out = (files.join(stats, ["snapshot", "member"], "left")
           .select("ena_run", "snapshot", "member", "archive", verdict.alias("integrity")))
    if with_code:
        out = out.withColumn("code", legacy_code(F.col("integrity")))
    return out


def legacy_code(integrity):
    """Numeric verdict of the first-generation ledger: 0 ok, 1 empty, 2 corrupt."""
    return (F.when(integrity == OK, F.lit(0)).when(integrity == EMPTY, F.lit(1))
            .when(integrity == CORRUPT, F.lit(2)).cast("int"))


def coverage_file_stats(coverage_files: DataFrame) -> DataFrame:
    """Per delivered depth file: element count and whether any is null. The
    arrays are reduced to two scalars before the shuffle."""
    return (coverage_files
            .select("snapshot", "member",
                    F.size("depth").alias("n"),
                    F.exists("depth", lambda x: x.isNull()).alias("has_null"))
            .groupBy("snapshot", "member")
            .agg(F.max("n").alias("n_elements"), F.max("has_null").alias("has_null")))


def coverage_integrity(members: DataFrame, coverage_files: DataFrame,
                       genome_length: int = GENOME_LENGTH) -> DataFrame:
    """Verdict for every delivered ``.coverage.gz`` member: corrupt when
    unreadable; empty when zero bytes or no elements; ok with exactly
    ``genome_length`` elements and none null; else corrupt."""
    files = delivered_files(members, COVERAGE_SUFFIX)
    stats = coverage_file_stats(coverage_files)
    n = F.coalesce(F.col("n_elements"), F.lit(0))
    verdict = (F.when(~F.col("readable"), F.lit(CORRUPT))
               .when((F.col("size_bytes") == 0) | (n == 0), F.lit(EMPTY))
               .when((n == genome_length) & ~F.coalesce(F.col("has_null"), F.lit(False)), F.lit(OK))
               .otherwise(F.lit(CORRUPT)))
    return (files.join(stats, ["snapshot", "member"], "left")
            .select("ena_run", "snapshot", "member", "archive", verdict.alias("integrity")))


def earliest_delivery(verdicts: DataFrame) -> DataFrame:
    """The delivery of each run that counts: its earliest snapshot (then archive
    and member name). Later re-deliveries never replace it, whatever its
    verdict."""
    first = F.min(F.struct("snapshot", "archive", "member", "integrity")).alias("first")
    return (verdicts.groupBy("ena_run").agg(first)
            .select("ena_run", "first.snapshot", "first.archive", "first.member", "first.integrity"))


def intact_files(verdicts: DataFrame) -> DataFrame:
    """Files whose content is loaded: the counting delivery of each run, when ok."""
    return (earliest_delivery(verdicts).where(F.col("integrity") == OK)
            .select("ena_run", "snapshot", "member"))
