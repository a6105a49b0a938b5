"""Lineage classification and the reports built on it: relational division,
largest-lineage choice, placeholders, and the share and weekly invariants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from genowatch.operators import lineage as L
from genowatch.operators import reports as R
from genowatch.plans import results
from genowatch.plans.warehouse import Warehouse
from tests.helpers import rows


def _defs(spark):
    data = []
    for k, (name, n) in enumerate([("Big", 9), ("Mid", 4), ("Small", 3), ("TieB", 2), ("TieA", 2)]):
        for i in range(n):
            data.append((name, 1000 * (k + 1) + i, "A", "T"))
    return spark.createDataFrame(data, "variant_id string, pos int, ref string, alt string")


def _vcf(spark, calls):
    return (spark.createDataFrame(calls, "ena_run string, pos int, ref string, alt string, af double")
            .withColumn("major", F.lit(None).cast("int")))


def test_largest_full_match_wins_and_ties_go_to_smallest_name(spark):
    defs = _defs(spark)
    d = {r["variant_id"]: [x["pos"] for x in defs.where(F.col("variant_id") == r["variant_id"]).collect()]
         for r in defs.select("variant_id").distinct().collect()}
    calls = []
    calls += [("R1", p, "A", "T", 0.9) for v in ("Big", "Mid", "Small") for p in d[v]]
    calls += [("R2", p, "A", "T", 0.9) for v in ("TieA", "TieB") for p in d[v]]
    calls += [("R3", p, "A", "T", 0.9) for p in d["Big"][:-1]]          # one short of Big
    calls += [("R4", p, "A", "T", 0.3) for p in d["Small"]]            # not confident
    vcf = _vcf(spark, calls)
    m = L.lineage_matches(vcf, defs)
    assert rows(m) == [("R1", "Big", 9, 9), ("R1", "Mid", 4, 4), ("R1", "Small", 3, 3),
                       ("R2", "TieA", 2, 2), ("R2", "TieB", 2, 2)]
    assert rows(L.lineage_base(m)) == [("R1", "Big", 9, 9), ("R2", "TieA", 2, 2)]
    meta = spark.createDataFrame([("R1",), ("R5",), ("R5",), (None,)], "ena_run string")
    got = rows(L.lineage_assignment(vcf, meta, defs))
    assert got == [("R1", "Big", 9, 9), ("R2", "TieA", 2, 2), ("R3", "Other variant", 0, 0),
                   ("R4", "Other variant", 0, 0), ("R5", "Not analysed yet ", 0, 0)]


def test_one_label_per_run_on_real_tables(spark, data_dir):
    lin = results.lineage_assignment(spark, f"{data_dir}/odd")
    assert lin.count() == lin.select("ena_run").distinct().count()


def test_share_sums_to_100_per_day_and_country(spark, data_dir):
    share = results.lineage_share(spark, f"{data_dir}/sf0.01")
    totals = share.groupBy("collection_date", "country").agg(F.sum("pct").alias("t"),
                                                              F.sum("n").alias("n"),
                                                              F.max("n_all").alias("n_all"))
    for r in totals.collect():
        assert abs(r["t"] - 100.0) < 1e-9 and r["n"] == r["n_all"]


def test_variants_weekly_sums_to_weekly_samples(spark, data_dir):
    wh = Warehouse(spark, f"{data_dir}/sf0.01", today=dt.date(2024, 1, 1))
    by_variant = (wh.variants_weekly.groupBy("country", "date_year", "date_week")
                  .agg(F.sum("weekly_variant_sample").alias("weekly_sample")))
    assert rows(by_variant) == rows(wh.weekly_counts, ["country", "date_year", "date_week", "weekly_sample"])


def test_cumulative_samples_running_total(spark):
    weekly = spark.createDataFrame([
        ("A", 2020, 12, dt.date(2020, 3, 16), 2), ("A", 2020, 14, dt.date(2020, 3, 30), 5),
        ("B", 2020, 12, dt.date(2020, 3, 16), 1)],
        "country string, date_year int, date_week int, date date, weekly_sample long")
    assert [r[-1] for r in rows(R.cumulative_samples(weekly))] == [2, 7, 1]


def test_variants_wide_and_master(spark):
    weekly = spark.createDataFrame([("A", 2021, 1, "Alpha", 2), ("A", 2021, 1, "Other variant", 1),
                                    ("A", 2021, 2, "Alpha", 4)],
                                   "country string, date_year int, date_week int, variant_id string, "
                                   "weekly_variant_sample long")
    wide = R.variants_wide(weekly, ["Alpha", "Beta", "Other variant"])
    assert rows(wide) == [("A", 2021, 1, 2, None, 1, 3), ("A", 2021, 2, 4, None, None, 4)]
    cases = spark.createDataFrame([("A", 2021, 1, 3, 10), ("A", 2021, 2, 4, 2)],
                                  "country string, date_year int, date_week int, weekly_sample long, "
                                  "ecdc_covid_country_weekly_cases long")
    master = R.variant_master(cases, weekly, ["Alpha", "Beta"])
    week2 = {r["name"]: r["value"] for r in master.where("date_week = 2").collect()}
    assert week2 == {"Alpha": 4.0, "Beta": None, R.NON_SEQUENCED: -2.0}
    rel = R.variant_master(cases, weekly, ["Alpha", "Beta"], relative=True)
    week1 = {r["name"]: r["value"] for r in rel.where("date_week = 1").collect()}
    assert abs(week1["Alpha"] - 2 / 9 * 100) < 1e-9 and week1["Beta"] is None


def test_samples_per_million_rounding_and_log(spark):
    counts = spark.createDataFrame([("A", 3, 0.477), ("B", 1, 0.0), ("C", 5, 0.7)],
                                   "country string, n_sample long, log_n_sample double")
    cases = spark.createDataFrame([("A", 2_000_000), ("B", 10_000_000_000), ("D", 5)],
                                  "country_name string, population long")
    got = {r["country"]: r for r in R.samples_per_million(counts, cases).collect()}
    assert got["A"]["relative_n_sample"] == 1.5 and abs(got["A"]["relative_log_n_sample"] - 0.176091) < 1e-6
    assert got["B"]["relative_n_sample"] == 0.0 and got["B"]["relative_log_n_sample"] is None
    assert got["C"]["population"] is None and got["C"]["relative_n_sample"] is None


def test_wide_and_master_reports_agree_with_weekly_counts(spark, data_dir):
    wh = Warehouse(spark, f"{data_dir}/sf0.01")
    names = wh.lineage_names()
    wide = R.variants_wide(wh.variants_weekly, names)
    assert wide.columns[:3] == ["country", "date_year", "date_week"] and wide.columns[3:-1] == names
    # the row total equals the week's samples: every sample has one label
    totals = rows(wide, ["country", "date_year", "date_week", "cases_with_variant_id"])
    assert totals == rows(wh.weekly_counts, ["country", "date_year", "date_week", "weekly_sample"])
    master = R.variant_master(wh.new_cases, wh.variants_weekly, names)
    assert master.count() == wh.new_cases.count() * (len(names) + 1)
    rel = R.variant_master(wh.new_cases, wh.variants_weekly, names, relative=True, non_sequenced=False)
    sums = rel.groupBy("country", "date_year", "date_week").agg(F.sum("value").alias("s")).collect()
    assert sums and all(abs(r["s"] - 100.0) < 1e-9 for r in sums if r["s"] is not None)
