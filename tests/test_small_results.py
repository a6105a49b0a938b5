"""Expected rows of small reports and scans, worked out by hand."""

from __future__ import annotations

import datetime as dt

from genowatch.operators import lineage as L
from genowatch.operators import metadata as M
from genowatch.operators import normalize as N
from genowatch.operators import reports as R
from genowatch.operators import search as S
from genowatch.sources.archives import route_members, scan_archives
from genowatch.sources.coverage import scan_coverage
from tests.helpers import coverage_df, members_df, rows

D1, D2 = dt.date(2021, 1, 3), dt.date(2021, 1, 4)  # a Sunday and the Monday after it


def _eligible(spark):
    return spark.createDataFrame([("R1", "Chile", D1), ("R2", "Chile", D1), ("R3", "Chile", D2), ("R4", "Peru", D1)],
                                 "ena_run string, country string, collection_date date")


def _lineage(spark):
    return spark.createDataFrame([("R1", "Beta"), ("R2", L.OTHER), ("R3", "Beta"), ("R4", L.NOT_ANALYSED), ("R5", "Beta")],
                                 "ena_run string, variant_id string")


def test_lineage_share_against_a_separate_denominator(spark):
    share = rows(R.lineage_share(_eligible(spark), _lineage(spark)))
    assert share == [("2021-01-03", "Chile", "Beta", 1, 2, 50.0), ("2021-01-03", "Chile", L.OTHER, 1, 2, 50.0),
                     ("2021-01-03", "Peru", L.NOT_ANALYSED, 1, 1, 100.0), ("2021-01-04", "Chile", "Beta", 1, 1, 100.0)]
    denominator = {r[:2]: r[2] for r in rows(R.samples_daily(_eligible(spark)))}
    assert denominator == {("2021-01-03", "Chile"): 2, ("2021-01-03", "Peru"): 1, ("2021-01-04", "Chile"): 1}
    assert all(r[4] == denominator[r[:2]] for r in share)
    assert rows(R.observed_lineages(R.lineage_share(_eligible(spark), _lineage(spark)))) == [("Beta",)]


def test_first_and_last_sample_of_a_lineage(spark):
    assert rows(R.lineage_first_seen(_eligible(spark), _lineage(spark))) == [("Chile", "Beta", "2021-01-03", "2021-01-04", 2)]


def test_country_samples_have_a_logarithm(spark):
    ten = spark.createDataFrame([("Chile",)] * 10 + [("Peru",)], "country string")
    assert rows(R.country_samples(ten)) == [("Chile", 10, 1.0), ("Peru", 1, 0.0)]


def test_sequenced_percent_skips_weeks_without_cases(spark):
    weekly = R.weekly_samples(_eligible(spark))
    cases = spark.createDataFrame([("CHL", "Chile", 2020, 53, 30), ("CHL", "Chile", 2021, 1, 0)],
                                  "iso_a3 string, country_name string, date_year int, date_week int, ecdc_covid_country_weekly_cases long")
    assert rows(R.sequenced_pct(weekly, cases), ["country", "date_year", "date_week", "pct"]) == [("Chile", 2020, 53, 6.67)]


def test_search_base_keeps_changes_of_one_gene_once(spark):
    vcf = spark.createDataFrame([("R1", "S", "p.A"), ("R1", "S", "p.A"), ("R1", "N", "p.B"), ("R2", "S", None), ("R9", "S", "p.A")],
                                "ena_run string, gene_name string, hgvs_p string")
    assert rows(S.aa_mutations(vcf, _eligible(spark))) == [("R1", "p.A", "Chile", "2021-01-03")]


def test_lineage_sites_are_codons_of_one_gene(spark):
    defs = spark.createDataFrame([("Beta", "S", 501), ("Beta", "S", 501), ("Beta", "N", 205), ("Iota", "S", None)],
                                 "variant_id string, gene string, protein_codon_position int")
    assert rows(L.lineage_sites(defs)) == [("Beta", 501)]


def test_members_are_listed_and_routed(spark):
    members = members_df(spark, [("d1_001.tar.gz", "vcf/R1.annot.vcf.gz", 5, True), ("d1_001.tar.gz", "R1.coverage.gz", 0, False),
                                 ("d1_001.tar.gz", "R1.bam", 9, True)])
    assert len(rows(scan_archives(members))) == 3
    assert rows(scan_archives(members).where("error"), ["snapshot", "ena_run", "size"]) == [("d1", "R1", 0)]
    assert rows(route_members(members), ["ena_run", "kind"]) == [("R1", "coverage"), ("R1", "vcf")]


def test_depths_are_numbered_from_one(spark):
    files = coverage_df(spark, [("d1", "cov/R1.coverage.gz", [7, None]), ("d1", "cov/R2.coverage.gz", [])])
    assert rows(scan_coverage(files)) == [("d1", "R1", 1, 7), ("d1", "R1", 2, None)]


def test_country_spellings_match_exactly(spark):
    meta = spark.createDataFrame([("USA",), ("usa",), ("USA",), (None,)], "clean_country string")
    aliases = spark.createDataFrame([("USA", "United States")], "alias string, country_name string")
    countries = spark.createDataFrame([("United States", "USA")], "country_name string, iso_a3 string")
    assert rows(M.harmonize_countries(meta, aliases, countries)) == [("USA", "United States", "USA"), ("usa", "usa", None)]


def test_repeated_call_has_one_key_and_one_row(spark):
    columns = ("snapshot string, line_no int, ena_run string, pos int, ref string, alt string, qual int, dp int, af double, sb int, "
               "count_ref_forward_base int, count_ref_reverse_base int, count_alt_forward_base int, count_alt_reverse_base int, "
               "hrun int, indel boolean, lof string, nmd string, major int, ann string")

    def call(line, af, ann, lof=None):
        return ("d1", line, "R1", 5, "A", "T", 1, 1, af, 0, 1, 1, 1, 1, 1, False, lof, None, 0, ann)
    entry = "T|missense_variant|" + "|" * 13
    calls = spark.createDataFrame([call(1, 0.05, entry), call(2, 0.5, f"{entry},{entry}", "(S|x),(S|y)"), call(3, 0.9, entry)], columns)
    tables = N.normalize_calls(N.distinct_calls(calls))
    assert rows(tables["vcf_key"]) == [(0, "R1", 5, "A", "T")]
    assert rows(tables["vcf"], ["key", "af", "ann_num"]) == [(0, 0.5, 2)]
    assert rows(tables["annotation"], ["key", "annotation"]) == [(0, "missense_variant")] * 2
    assert rows(tables["vcf_lof"]) == [(0, "(S|x)"), (0, "(S|y)")]
    assert rows(N.filtered_calls(tables), ["ena_run", "pos", "af"]) == [("R1", 5, 0.5)]
