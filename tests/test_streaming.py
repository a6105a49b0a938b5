"""The drop-folder stream: results do not depend on batch sizes or restarts,
re-deliveries add nothing, and the refresh stream publishes reports only when
a load brought intact files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from genowatch.plans.store import Store
from tests.helpers import coverage_df, lines_df, members_df, record, rows, vcf_file

S1, S2, S3 = "dl-2021-01-04", "dl-2021-01-18", "dl-2021-02-01"
A1, A2, A3 = f"{S1}_000.tar.gz", f"{S2}_000.tar.gz", f"{S3}_000.tar.gz"
ANN = "ANN=G|missense_variant|MODERATE|S|x|transcript|x|protein_coding|1/1|c.1A>G|p.Asp614Gly"


def _inputs(spark):
    calls = [record(23403, "A", "G", f"DP=50;AF=0.95;{ANN}")]
    lines = lines_df(spark, vcf_file(S1, "R1", calls) + vcf_file(S1, "R2", [])
                     + vcf_file(S2, "R1", calls) + vcf_file(S2, "R2", calls)
                     + vcf_file(S3, "R3", calls) + vcf_file(S3, "R4", calls))
    members = members_df(spark, [
        (A1, "vcf/R1.annot.vcf.gz", 10, True), (A1, "vcf/R2.annot.vcf.gz", 10, True),
        (A1, "cov/R1.coverage.gz", 10, True), (A1, "bam/R1.bam", 10, True),
        (A2, "vcf/R1.annot.vcf.gz", 10, True), (A2, "vcf/R2.annot.vcf.gz", 10, True),
        (A3, "vcf/R3.annot.vcf.gz", 10, True), (A3, "vcf/R4.annot.vcf.gz", 10, True),
        (A3, "md5sum.txt", 10, True)])
    depth = [200] * 29903
    depth[0] = 7
    cov = coverage_df(spark, [(S1, "cov/R1.coverage.gz", depth)])
    blocked = spark.createDataFrame([("R4 ",)], "line string")
    return members, lines, cov, blocked


def _drop(folder, names, first):
    os.makedirs(folder, exist_ok=True)
    for i, name in enumerate(names):
        path = os.path.join(folder, name)
        with open(path, "w") as fh:
            fh.write(name)
        t = 1_600_000_000 + first + i
        os.utime(path, (t, t))


EXPECTED = [("R1", "cov", S1, "ok"), ("R1", "vcf", S1, "ok"), ("R2", "vcf", S1, "empty file"),
            ("R3", "vcf", S3, "ok")]


def test_a_large_delivery_is_staged_by_many_tasks(spark, scratch):
    rows_of_one = spark.range(0, 400, numPartitions=4).select(F.lit(S1).alias("snapshot"), "id")
    staged = Store(spark, f"{scratch}/store").stage("lines", rows_of_one, by="snapshot")
    assert len(staged.inputFiles()) == 4 and rows(staged) == rows(rows_of_one)
