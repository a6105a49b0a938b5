"""Names of delivered files: the run, the snapshot and the kind of a member."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VCF_SUFFIX = ".annot.vcf.gz"
COVERAGE_SUFFIX = ".coverage.gz"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def run_of_member(member: str | Column) -> Column:
    """Run id of an archive member: its file name (directories stripped) up to
    the first dot. ``vcf/ERR1.annot.vcf.gz`` gives ``ERR1``."""
    base = F.substring_index(_col(member), "/", -1)
    return F.substring_index(base, ".", 1)


def snapshot_of_archive(archive: str | Column) -> Column:
    """Snapshot of an archive: its name before the first underscore."""
    return F.substring_index(_col(archive), "_", 1)


def file_kind(member: str | Column, vcf: str = "vcf", coverage: str = "cov") -> Column:
    """``vcf`` for variant-call members, ``cov`` for depth members, else null.
    Suffixes are case-sensitive."""
    m = _col(member)
    return (F.when(m.endswith(VCF_SUFFIX), F.lit(vcf))
            .when(m.endswith(COVERAGE_SUFFIX), F.lit(coverage)))
