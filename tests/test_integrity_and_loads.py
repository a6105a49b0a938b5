"""File verdicts, the delivery that counts, ledger skips, the blocklist and
idempotent loads, on hand-built deliveries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from genowatch.operators import integrity as I
from genowatch.plans import jobs
from genowatch.plans.store import EmptyInputError, Store
from tests.helpers import coverage_df, lines_df, members_df, record, rows, vcf_file

G = I.GENOME_LENGTH
SNAP = "dl-2021-01-04"


def _vcf_delivery(spark):
    # A made-up delivery: one good file, one header-only file and three
    # deliberately malformed ones (POS 0, a repeated INFO key, 7 fields).
    good = vcf_file(SNAP, "OK1", [record(1, "A", "G", "DP=1;AF=0.9;ANN=G|missense_variant|M|S|x|t|x|pc")])
    header_only = vcf_file(SNAP, "EMPTY1", [])
    bad_pos = vcf_file(SNAP, "BAD1", [record(0, "A", "G", "AF=1")])
    repeated = vcf_file(SNAP, "BAD2", [record(5, "A", "G", "AF=1;AF=0.5")])
    short = vcf_file(SNAP, "BAD3", ["MN908947.3\t5\t.\tA\tG\t60\tPASS"])
    lines = lines_df(spark, good + header_only + bad_pos + repeated + short)
    arch = f"{SNAP}_000.tar.gz"
    members = members_df(spark, [
        (arch, "vcf/OK1.annot.vcf.gz", 100, True), (arch, "vcf/EMPTY1.annot.vcf.gz", 50, True),
        (arch, "vcf/BAD1.annot.vcf.gz", 50, True), (arch, "vcf/BAD2.annot.vcf.gz", 50, True),
        (arch, "vcf/BAD3.annot.vcf.gz", 50, True), (arch, "vcf/ZERO.annot.vcf.gz", 0, True),
        (arch, "vcf/UNREAD.annot.vcf.gz", 70, False), (arch, "bam/OK1.bam", 999, True),
        (arch, "._vcf/OK1.annot.vcf.gz.txt", 4, True)])
    return members, lines


def test_vcf_integrity_verdicts_and_codes(spark):
    members, lines = _vcf_delivery(spark)
    got = rows(I.vcf_integrity(members, lines), ["ena_run", "integrity", "code"])
    assert got == [("BAD1", "corrupt file", 2), ("BAD2", "corrupt file", 2), ("BAD3", "corrupt file", 2),
                   ("EMPTY1", "empty file", 1), ("OK1", "ok", 0), ("UNREAD", "corrupt file", 2),
                   ("ZERO", "empty file", 1)]


def test_coverage_integrity_counts_elements(spark):
    arch = f"{SNAP}_000.tar.gz"
    members = members_df(spark, [(arch, f"cov/{r}.coverage.gz", s, ok) for r, s, ok in [
        ("FULL", 10, True), ("SHORT", 10, True), ("HOLE", 10, True), ("NONE", 10, True),
        ("ZERO", 0, True), ("BROKEN", 10, False)]])
    depth = [100] * G
    cov = coverage_df(spark, [
        (SNAP, "cov/FULL.coverage.gz", depth), (SNAP, "cov/SHORT.coverage.gz", depth[:-1]),
        (SNAP, "cov/HOLE.coverage.gz", depth[:5] + [None] + depth[6:]), (SNAP, "cov/NONE.coverage.gz", [])])
    got = rows(I.coverage_integrity(members, cov), ["ena_run", "integrity"])
    assert got == [("BROKEN", "corrupt file"), ("FULL", "ok"), ("HOLE", "corrupt file"),
                   ("NONE", "empty file"), ("SHORT", "corrupt file"), ("ZERO", "empty file")]


def test_earliest_delivery_counts_even_when_bad(spark):
    v = spark.createDataFrame([
        ("R1", "dl-2021-01-04", "dl-2021-01-04_000.tar.gz", "vcf/R1.annot.vcf.gz", "empty file"),
        ("R1", "dl-2021-01-18", "dl-2021-01-18_000.tar.gz", "vcf/R1.annot.vcf.gz", "ok"),
        ("R2", "dl-2021-01-18", "dl-2021-01-18_001.tar.gz", "vcf/R2.annot.vcf.gz", "ok"),
        ("R2", "dl-2021-01-04", "dl-2021-01-04_002.tar.gz", "vcf/R2.annot.vcf.gz", "ok"),
    ], "ena_run string, snapshot string, archive string, member string, integrity string")
    assert rows(I.intact_files(v)) == [("R2", "dl-2021-01-04", "vcf/R2.annot.vcf.gz")]


def test_ingest_is_idempotent_and_skips_ledger(spark, scratch):
    members, lines = _vcf_delivery(spark)
    blocked = spark.createDataFrame([("BAD3",)], "line string")
    prior = spark.createDataFrame([("EMPTY1", "x", "ok", "vcf")],
                                  "ena_run string, snapshot string, integrity string, file_kind string") \
        .withColumn("insertion_ts", F.current_timestamp())
    store = Store(spark, scratch)
    first = jobs.ingest_vcf_archives(spark, members, lines, prior, blocked, store, "load-1")
    assert rows(first, ["ena_run", "integrity"]) == [
        ("BAD1", "corrupt file"), ("BAD2", "corrupt file"), ("OK1", "ok"),
        ("UNREAD", "corrupt file"), ("ZERO", "empty file")]
    # the same delivery again: nothing new
    second = jobs.ingest_vcf_archives(spark, members, lines, prior, blocked, store, "load-2")
    assert second.count() == 0
    # a retry of the first load rewrites its own partition instead of skipping its runs
    retry = jobs.ingest_vcf_archives(spark, members, lines, prior, blocked, store, "load-1")
    assert retry.count() == 5
    facts = store.loaded("vcf_all", jobs.VCF_LEDGER)
    assert rows(facts, ["ena_run", "pos", "ann_num"]) == [("OK1", 1, 1)]


def test_refresh_of_empty_report_keeps_old_table(spark, scratch, data_dir):
    store = Store(spark, scratch)
    raw = spark.read.parquet(f"{data_dir}/sf0.001/run_metadata.parquet")
    jobs.refresh_run_metadata(raw, store)
    before = store.current("meta").count()
    with pytest.raises(EmptyInputError):
        jobs.refresh_run_metadata(raw.limit(0), store)
    assert store.current("meta").count() == before > 0


def test_half_finished_load_is_invisible_and_retry_supersedes(spark, scratch):
    store = Store(spark, scratch)
    facts = spark.createDataFrame([("R1", 1)], "ena_run string, pos int")
    ledger = spark.createDataFrame([("R1", "s", "ok", "vcf")],
                                   "ena_run string, snapshot string, integrity string, file_kind string")
    # an attempt that wrote its facts and failed before its ledger rows
    store._append(facts, "facts", "load-1", "v0")
    store.append_load("load-2", {"facts": facts}, "ledger", ledger)
    assert store.loaded("facts", "ledger").count() == 1
    # the failed load retried, twice: only its newest attempt counts
    store.append_load("load-1", {"facts": facts}, "ledger", ledger)
    store.append_load("load-1", {"facts": facts.union(facts)}, "ledger", ledger)
    assert store.loaded("facts", "ledger").count() == 3
    assert store.ledger("ledger").count() == 2


def test_empty_first_load_reads_as_no_rows(spark, scratch):
    store = Store(spark, scratch)
    empty = spark.createDataFrame([], "ena_run string, snapshot string, integrity string, file_kind string")
    store.append_load("load-0", {"facts": spark.createDataFrame([], "ena_run string")}, "ledger", empty)
    assert store.ledger("ledger").count() == store.loaded("facts", "ledger").count() == 0
    assert "ena_run" in store.loaded("facts", "ledger").columns


def test_load_with_nothing_new_adds_nothing(spark, scratch):
    members = members_df(spark, [("dl-2021-01-04_000.tar.gz", "md5sum.txt", 10, True)])
    blocked = spark.createDataFrame([], "line string")
    loaded = jobs.ingest_vcf_archives(spark, members, lines_df(spark, []), None, blocked, Store(spark, scratch), "load-0")
    assert loaded.count() == 0
