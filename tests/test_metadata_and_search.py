"""Metadata cleaning, the eligible cohort, ISO weeks, mutation names and the
mutation search, on hand-built rows with the dirty spellings of real
submissions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from genowatch.functions.isoweek import iso_week, iso_year, monday_of_iso_week, week_monday
from genowatch.functions.mutations import codon_of, split_list, to_hgvs_p
from genowatch.operators import metadata as M
from genowatch.operators import search as S
from genowatch.operators.reports import weekly_cases
from genowatch.operators.search import searched_codons
from tests.helpers import rows


def _raw(spark, data):
    """Raw run-report rows from dicts; unnamed columns are null."""
    full = [tuple(d.get(c) for c in M.RAW_COLUMNS) for d in data]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in M.RAW_COLUMNS))


def test_dedup_keeps_checklist_rows(spark):
    raw = _raw(spark, [
        {"run_accession": "A"},
        {"run_accession": "B", "checklist": "x"}, {"run_accession": "B"},
        {"run_accession": "C", "checklist": "x"}, {"run_accession": "C", "checklist": "x"},
        {"run_accession": "D"}, {"run_accession": "D"},
    ])
    assert rows(M.dedup_metadata(raw), ["run_accession", "checklist"]) == [
        ("A", None), ("B", "x"), ("C", "x"), ("C", "x")]


def test_clean_metadata_country_host_and_dates(spark):
    raw = _raw(spark, [
        {"run_accession": "A", "country": "Spain: Madrid", "host": "Human",
         "collection_date": "2021-03-04", "collection_date_submitted": "2021-03-04",
         "host_tax_id": "9606", "base_count": ""},
        {"run_accession": "B", "country": " Spain", "host": "Human ",
         "collection_date": "2021-03-01", "collection_date_submitted": "2021-03"},
        {"run_accession": "C", "country": None, "host": "homo sapiens",
         "collection_date": "2021-01-03", "collection_date_submitted": "03/01/2021x",
         "host_tax_id": "human", "base_count": "123"},
    ])
    got = {r["ena_run"]: r for r in M.clean_metadata(raw).collect()}
    assert got["A"]["clean_country"] == "Spain" and got["A"]["clean_host"] == "Homo sapiens"
    assert got["A"]["clean_collection_date"] == dt.date(2021, 3, 4) and got["A"]["host_tax_id"] == 9606
    assert got["A"]["base_count"] is None and got["A"]["date_isoweek"] == 9
    assert got["B"]["clean_country"] == " Spain" and got["B"]["clean_host"] == "Human "
    assert got["B"]["collection_date"] == dt.date(2021, 3, 1) and got["B"]["clean_collection_date"] is None
    assert got["C"]["clean_country"] is None and got["C"]["clean_host"] == "Homo sapiens"
    assert got["C"]["clean_collection_date"] is None and got["C"]["host_tax_id"] is None
    assert got["C"]["base_count"] == 123.0


def test_eligible_bounds_are_strict_and_aliases_exact(spark):
    meta = spark.createDataFrame([
        ("A", "USA", "Homo sapiens", dt.date(2020, 1, 1)),
        ("B", "USA", "Homo sapiens", dt.date(2020, 1, 2)),
        ("C", "usa", "Homo sapiens", dt.date(2020, 5, 2)),
        ("D", "Spain", "Felis catus", dt.date(2020, 5, 2)),
        ("E", None, "Homo sapiens", dt.date(2020, 5, 2)),
        ("F", "Spain", "Homo sapiens", None),
        ("G", "Spain", "Homo sapiens", dt.date(2020, 6, 1)),
    ], "ena_run string, clean_country string, clean_host string, clean_collection_date date")
    aliases = spark.createDataFrame([("USA", "United States of America")], "alias string, country_name string")
    got = rows(M.eligible_samples(meta, aliases, after="2020-01-01", before="2020-06-01"))
    assert got == [("B", "United States of America", "2020-01-02"), ("C", "usa", "2020-05-02")]


def test_iso_weeks_both_ways(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 3),), (dt.date(2020, 12, 31),), (dt.date(2021, 1, 4),),
                                (dt.date(2019, 12, 30),)], "d date")
    out = df.select("d", iso_year("d").alias("y"), iso_week("d").alias("w"), week_monday("d").alias("m"))
    out = out.withColumn("back", monday_of_iso_week("y", "w"))
    got = rows(out)
    assert got == [("2019-12-30", 2020, 1, "2019-12-30", "2019-12-30"),
                   ("2020-12-31", 2020, 53, "2020-12-28", "2020-12-28"),
                   ("2021-01-03", 2020, 53, "2020-12-28", "2020-12-28"),
                   ("2021-01-04", 2021, 1, "2021-01-04", "2021-01-04")]


def test_short_names_to_protein_notation(spark):
    df = spark.createDataFrame([("A63T",), ("D80A",), ("n501y",), ("N501Y",), ("del69",), (None,)], "s string")
    got = [r[0] for r in df.select(to_hgvs_p("s")).collect()]
    assert got == ["p.Ala63Thr", "p.Asp80Ala", "p.n501y", "p.Asn501Tyr", "p.del69", None]
    assert df.select(codon_of(to_hgvs_p("s"))).collect()[1][0] == 80


def test_split_list_strips_and_dedups(spark):
    df = spark.createDataFrame([(" N501Y, ,d614g,N501Y,",), (None,), ("",)], "t string")
    assert [r[0] for r in df.select(split_list("t")).collect()] == [["N501Y", "d614g"], [], []]


def _aa(spark):
    d = dt.date(2021, 2, 1)
    data = [("R1", "p.Asn501Tyr"), ("R1", "p.Asp614Gly"),
            ("R2", "p.Asn501Tyr"), ("R2", "p.Asp614Gly"), ("R2", "p.Glu484Lys"),
            ("R3", "p.Asn501Tyr"),
            ("R4", "p.Asn501Tyr"), ("R4", "p.Asp614Gly")]
    return spark.createDataFrame([(r, h, "Italy" if r != "R4" else "Chile", d) for r, h in data],
                                 "ena_run string, hgvs_p string, country string, collection_date date")


def test_search_excludes_whole_runs_and_coverage_drops_poor_runs(spark):
    aa = _aa(spark)
    inc, exc = ["p.Asn501Tyr", "p.Asp614Gly"], ["p.Glu484Lys"]
    samples = S.custom_variant_samples(aa, inc, exc)
    assert [r[0] for r in rows(samples, ["ena_run"])] == ["R1", "R4"]
    literal = S.custom_variant_samples(aa, inc, exc, exclusion="row")
    assert [r[0] for r in rows(literal, ["ena_run"])] == ["R1", "R2", "R4"]
    low = spark.createDataFrame([("R4", 484), ("R1", 700)], "ena_run string, pos_aa int")
    covered = S.custom_variant_covered(samples, low, inc, exc)
    assert [r[0] for r in rows(covered, ["ena_run"])] == ["R1"]
    assert rows(S.custom_variant_countries(covered)) == [("Italy", 1)]


def test_timeline_zero_fills_and_top_country(spark):
    background = spark.createDataFrame([(dt.date(2021, 2, 1), "Italy", 5), (dt.date(2021, 2, 2), "Italy", 2),
                                        (dt.date(2021, 2, 1), "Chile", 3)],
                                       "collection_date date, country string, n_all long")
    hits = spark.createDataFrame([("R1", "Italy", dt.date(2021, 2, 1)), ("R4", "Chile", dt.date(2021, 2, 1))],
                                 "ena_run string, country string, collection_date date")
    tl = S.custom_variant_timeline(hits, background)
    assert rows(tl) == [("2021-02-01", "Chile", 2, 1), ("2021-02-01", "Italy", 4, 1),
                        ("2021-02-02", "Italy", 2, 0)]
    # equal hit counts: the name decides
    top = S.top_country_timeline(S.custom_variant_countries(hits), tl)
    assert rows(top, ["country"]) == [("Chile",)]


def test_stored_searches_default_list_and_case(spark):
    aa = _aa(spark)
    searches = spark.createDataFrame([
        (1, "N501Y, D614G", "E484K", False), (2, "n501y", "", False), (3, "", None, False),
        (4, "N501Y,D614G", "", True)],
        "search_id long, included string, excluded string, only_high_coverage boolean") \
        .withColumn("submitted_ts", F.current_timestamp())
    low = spark.createDataFrame([("R4", 614)], "ena_run string, pos_aa int")
    got = rows(S.run_mutation_search(searches, aa, low))
    # search 3 falls back to seven defaults, which no run carries in full
    assert got == [(1, "Chile", 1), (1, "Italy", 1), (4, "Italy", 2)]


def test_runs_per_country_counts_canonical_names(spark):
    meta = spark.createDataFrame([("USA",), ("United States",), ("Chile",), (None,), ("Atlantis",)],
                                 "clean_country string")
    aliases = spark.createDataFrame([("USA", "United States")], "alias string, country_name string")
    lookup = spark.createDataFrame([("USA", "US", "United States", "United States"),
                                    ("CHL", "CL", "Chile", "Chile"), ("NAM", "NA", "Namibia", "Namibia")],
                                   "iso_a3 string, iso_a2 string, country_name string, country_name_local string")
    got = rows(M.runs_per_country(meta, aliases, lookup), ["iso_a3", "n_runs"])
    assert got == [("CHL", 1), ("NAM", 0), ("USA", 2)]


def test_case_rows_that_differ_in_unused_columns_count_once(spark):
    counts = spark.createDataFrame(
        [("BEL", 11, "2020-10", "cases", 568, "a"), ("BEL", 11, "2020-10", "cases", 568, "b")],
        "country_code string, population long, year_week string, indicator string, weekly_count long, source string")
    countries = spark.createDataFrame([("BEL", "BE", "Belgium", "Belgique")],
                                      "iso_a3 string, iso_a2 string, country_name string, country_name_local string")
    assert weekly_cases(counts, countries).first()["ecdc_covid_country_weekly_cases"] == 568


def test_deletion_is_searched_at_its_first_codon():
    assert searched_codons(["p.His69_Val70del", "N501Y"]) == [69, 501]
