"""Optional behaviours of the jobs: schema-only copies, long-form timelines,
one description per lineage, unfiltered coverage and report slices."""

from __future__ import annotations

import datetime as dt

from genowatch.operators import coverage as CV
from genowatch.operators import lineage as L
from genowatch.operators import reports as R
from genowatch.operators import search as S
from genowatch.plans.store import copy_table
from tests.helpers import coverage_df, rows


def test_copy_table_with_and_without_rows(spark, scratch, data_dir):
    src = spark.read.parquet(f"{data_dir}/odd/run_metadata.parquet")
    full = copy_table(spark, src, f"{scratch}/full")
    empty = copy_table(spark, src, f"{scratch}/empty", with_data=False)
    assert full.schema == src.schema == empty.schema
    assert rows(full) == rows(src) and empty.count() == 0


def test_timeline_long_form(spark):
    tl = spark.createDataFrame([(dt.date(2021, 2, 1), "Italy", 4, 1)],
                               "collection_date date, country string, other_count long, variant_count long")
    assert rows(S.timeline_long(tl)) == [("2021-02-01", "Italy", "Other variant", 4),
                                         ("2021-02-01", "Italy", "Selected variant", 1)]


def test_one_description_per_lineage(spark):
    defs = spark.createDataFrame([("Iota", "B.1.526", "b text"), ("Iota", "B.1.526", "a text"),
                                  ("Iota", "B.1.526", "a text"), ("Beta", "B.1.351", "c")],
                                 "variant_id string, pango string, description string")
    assert len(rows(L.lineage_descriptions(defs))) == 3
    assert rows(L.lineage_descriptions(defs, one_per_lineage=True)) == [
        ("Beta", "B.1.351", "c"), ("Iota", "B.1.526", "a text")]


def test_sparse_coverage_threshold_and_all_positions(spark):
    depth = [5, 99, 100, 150, None]
    cov = coverage_df(spark, [("s", "cov/R1.coverage.gz", depth)])
    files = spark.createDataFrame([("s", "cov/R1.coverage.gz")], "snapshot string, member string")
    assert rows(CV.sparse_coverage(cov, files)) == [("R1", 1, 5), ("R1", 2, 99)]
    assert len(rows(CV.sparse_coverage(cov, files, below=None))) == 5
    low = spark.createDataFrame([("R", 21563, 30), ("R", 21565, 31), ("R", 21566, 0), ("R", 25385, 0)],
                                "ena_run string, pos int, coverage int")
    assert rows(CV.low_coverage_codons(low)) == [("R", 1), ("R", 2)]


def test_slice_report_by_codes_and_lineage(spark):
    report = spark.createDataFrame([(dt.date(2021, 1, 1), "Italy", "Alpha", 1, 2, 50.0),
                                    (dt.date(2021, 1, 1), "Italy", "Beta", 1, 2, 50.0),
                                    (dt.date(2021, 1, 1), "Chile", "Alpha", 3, 3, 100.0)],
                                   "collection_date date, country string, variant_id string, n long, "
                                   "n_all long, pct double")
    countries = spark.createDataFrame([("ITA", "Italy"), ("CHL", "Chile")], "iso_a3 string, country_name string")
    assert [r[1] for r in rows(R.slice_report(report, countries))] == ["Italy", "Italy"]
    only = R.slice_report(report, countries, codes=("CHL", "ITA"), variant_id="Alpha")
    assert [r[1] for r in rows(only)] == ["Chile", "Italy"]


def test_generic_rules_lengths_and_foreign_keys(spark):
    from genowatch.operators import quality as Q
    runs = spark.createDataFrame([("R1", "H1", "ok"), ("R2", "H9", "much too long"), ("R3", None, "ok"),
                                  ("R1", "H1", "ok")], "ena_run string, host_id string, note string")
    hosts = spark.createDataFrame([("H1",), ("H2",)], "id string")
    rules = [Q.unique("duplicate_run", "ena_run"), Q.max_length("long_note", "note", 5)]
    fks = [Q.ForeignKey("unknown_host", ("host_id",), hosts, ("id",))]
    valid, bad = Q.split_valid(runs, rules, fks)
    assert rows(valid) == [("R3", None, "ok")]
    assert rows(bad, ["ena_run", "violations"]) == [
        ("R1", ("duplicate_run",)), ("R1", ("duplicate_run",)), ("R2", ("long_note", "unknown_host"))]
    assert bad.columns == runs.columns + ["violations"]


def test_new_cases_with_monday(spark):
    weekly = spark.createDataFrame([("Italy", 2020, 53, 4)],
                                   "country string, date_year int, date_week int, weekly_sample long")
    cases = spark.createDataFrame([("ITA", "IT", "Italy", "Italia", 60, 2020, 53, 100, 3)],
                                  "iso_a3 string, iso_a2 string, country_name string, country_name_local string, "
                                  "population long, date_year int, date_week int, "
                                  "ecdc_covid_country_weekly_cases long, ecdc_covid_country_weekly_deaths long")
    r = R.new_cases(weekly, cases, with_date=True).collect()[0]
    assert (r["date"], r["ecdc_covid_country_weekly_cases"]) == (dt.date(2020, 12, 28), 100)
