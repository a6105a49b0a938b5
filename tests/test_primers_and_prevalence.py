"""Primer schemes, mutation prevalence, withdrawn runs and searches in SQL, on
small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

from genowatch.operators import primers as P
from genowatch.operators import reports as R
from genowatch.operators import search as S
from genowatch.plans import jobs
from genowatch.plans.catalog import SEARCH_FUNCTION
from genowatch.plans.store import Store
from tests.helpers import coverage_df, rows

SCHEME = "chrom string, start int, end int, name string, primerpool int, strand string, sequence string"


def _scheme(spark, primers):
    return spark.createDataFrame([("ref", a, b, name, 1, "+", seq) for name, a, b, seq in primers], SCHEME)


def test_primers_take_their_own_or_the_listed_sequence(spark):
    scheme = _scheme(spark, [("s_1_LEFT", 0, 4, "acgt"), ("s_1_RIGHT", 9, 12, None), ("s_2_LEFT", 9, 12, None), ("s_1_LEFT", 0, 4, "acgt")])
    listed = spark.createDataFrame([("S_1_right", "ggt"), ("s_1_RIGHT", "ggt"), ("gone", "a")], "name string, sequence string")
    got = rows(P.primers_with_sequences(scheme, listed), ["name", "start", "end", "sequence"])
    assert got == [("s_1_LEFT", 1, 4, "ACGT"), ("s_1_RIGHT", 10, 12, "GGT"), ("s_2_LEFT", 10, 12, None)]


def test_insert_lies_between_the_innermost_primers(spark):
    scheme = _scheme(spark, [("a_b_1_LEFT", 0, 3, None), ("a_b_1_LEFT_alt1", 1, 4, None), ("a_b_1_RIGHT", 8, 10, None),
                             ("a_b_2_LEFT", 0, 3, None), ("a_b_3_LEFT", 0, 5, None), ("a_b_3_RIGHT", 5, 9, None), ("other", 0, 3, None)])
    assert rows(P.amplicon_inserts(scheme)) == [("a_b", 1, 5, 8)]


def test_dropout_counts_runs_with_a_low_mean(spark):
    scheme = _scheme(spark, [("s_1_LEFT", 0, 1, None), ("s_1_RIGHT", 3, 4, None)])  # positions 2 and 3
    files = coverage_df(spark, [("d1", "R1", [0, 20, 40, 0]), ("d1", "R2", [0, 30, 31, 0]), ("d1", "R3", [0, 0, 0, 0])])
    intact = spark.createDataFrame([("R1", "d1", "R1"), ("R2", "d1", "R2")], "ena_run string, snapshot string, member string")
    lineage = spark.createDataFrame([("R1", "Beta"), ("R2", "Beta"), ("R3", "Beta")], "ena_run string, variant_id string")
    assert rows(P.amplicon_dropout(scheme, files, intact, lineage)) == [("s", 1, "Beta", 1, 2, 50.0)]


def test_amplicon_means_equal_the_average_of_each_stretch(spark):
    files = [("d1", "long", [5, None, 7, 8, 0, 9]), ("d1", "cut off", [5, 6]), ("d1", "empty", []), ("d1", "none", None),
             ("d2", "unreadable", [None] * 6), ("d2", "long", [1, 2, 3, 4, 5, 6])]
    inserts = [("a", 1, 1, 3), ("a", 2, 3, 6), ("b", 1, 2, 2), ("b", 2, 5, 90)]
    expected = {}
    for snapshot, member, depths in files:
        for scheme, amplicon, first, last in inserts:
            if stretch := (depths or [])[first - 1:last]:
                known = [d for d in stretch if d is not None]
                expected[snapshot, member, scheme, amplicon] = sum(known) / len(known) if known else None
    got = P.amplicon_means(coverage_df(spark, files).repartition(2), spark.createDataFrame(inserts, "scheme string, amplicon int, first int, last int"))
    got = got.collect()
    assert len(got) == len(expected) and {tuple(r[:4]): r[4] for r in got} == expected
    no_amplicon = spark.createDataFrame([], "scheme string, amplicon int, first int, last int")
    assert P.amplicon_means(coverage_df(spark, files), no_amplicon).isEmpty()


def test_deletion_that_reaches_into_a_site_counts(spark):
    scheme = _scheme(spark, [("p", 9, 12, None)])  # positions 10 to 12
    calls = spark.createDataFrame([("R1", 8, "ACG", "A"), ("R2", 8, "AC", "A"), ("R2", 12, "C", "T"), ("R3", 13, "C", "T"), ("R1", 10, "C", None)],
                                  "ena_run string, pos int, ref string, alt string")
    got = rows(P.primer_site_mutations(scheme, calls, calls), ["name", "start", "end", "pos", "alt", "n_run", "n_all"])
    assert got == [("p", 10, 12, 8, "A", 1, 3), ("p", 10, 12, 12, "T", 1, 3)]


def test_prevalence_counts_a_change_once_per_sample(spark):
    day = dt.date(2021, 1, 4)
    eligible = spark.createDataFrame([("R1", "Chile", day), ("R2", "Chile", day), ("R3", "Chile", day)],
                                     "ena_run string, country string, collection_date date")
    vcf = spark.createDataFrame([("R1", "S", "p.A"), ("R1", "S", "p.A"), ("R2", None, None)], "ena_run string, gene_name string, hgvs_p string")
    assert rows(R.mutation_prevalence(eligible, vcf)) == [("Chile", 2021, 1, "S", "p.A", 1, 2, 50.0)]


def test_withdrawn_runs_leave_all_tables_once(spark, scratch):
    store = Store(spark, scratch + "/store")
    runs = spark.createDataFrame([("R1",), ("R1",), ("R2",)], "ena_run string")
    store.publish({"vcf_all": runs, "cov": runs.where("ena_run = 'R2'"), "meta": runs})
    listed = spark.createDataFrame([(" R1\t",), ("# note",), ("R9",), ("R1",)], "line string")
    assert rows(jobs.withdraw_runs(listed, store)) == [("R1", 2, 0, 2), ("R9", 0, 0, 0)]
    assert rows(store.current("vcf_all")) == rows(store.current("cov")) == [("R2",)]
    assert rows(jobs.withdraw_runs(listed, store)) == [("R1", 0, 0, 0), ("R9", 0, 0, 0)]


def _aa(spark):
    day = dt.date(2021, 2, 1)
    return spark.createDataFrame([("R1", c, "Chile", day) for c in ("p.Asn501Tyr", "p.Asp614Gly")]
                                 + [("R2", "p.Asp614Gly", "Chile", day), ("R3", "p.Asp614Gly", "Peru", day), ("R3", "p.Glu484Lys", "Peru", day)],
                                 "ena_run string, hgvs_p string, country string, collection_date date")


def test_searches_in_sql_take_any_two_lists(spark):
    low = spark.createDataFrame([("R2", 614)], "ena_run string, pos_aa int")
    S.run_profiles(_aa(spark), low).createOrReplaceTempView("search_profiles")
    spark.sql(SEARCH_FUNCTION)

    def found(arguments):
        return [r[0] for r in rows(spark.sql(f"SELECT ena_run FROM search_mutations({arguments})"))]
    assert found("array('p.Asp614Gly'), array(), false") == ["R1", "R2", "R3"]
    assert found("array('p.Asp614Gly', 'p.Asp614Gly'), array('p.Glu484Lys'), true") == ["R1"]
    assert found("array(), array(), false") == []  # the default seven


def test_equal_searches_are_answered_alike(spark):
    searches = spark.createDataFrame([(i, "D614G" if i % 2 else " D614G,D614G", "E484K", False) for i in range(50)],
                                     "search_id long, included string, excluded string, only_high_coverage boolean")
    low = spark.createDataFrame([], "ena_run string, pos_aa int")
    assert S.stored_requests(searches).drop("search_id").distinct().count() == 1
    assert rows(S.run_mutation_search(searches, _aa(spark), low)) == [(i, "Chile", 2) for i in range(50)]
