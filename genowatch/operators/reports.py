"""Report tables: counts and shares by country, day, ISO week and lineage,
and their joins to reported cases.

Day and week buckets are plain batch ``GROUP BY``s with partial aggregation,
so a country holding a large share of all runs only costs one pre-aggregated
row per bucket and task. Late samples are absorbed by recomputing, never by
a watermark that would drop them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genowatch.functions.isoweek import iso_week, iso_year, monday_of_iso_week, week_monday
from genowatch.operators.lineage import PLACEHOLDERS

# Cohort bounds of the reports (exclusive).
DAILY_AFTER = dt.date(2020, 1, 1)
WEEKLY_AFTER = dt.date(2020, 3, 15)
SEARCH_BACKGROUND_AFTER = dt.date(2019, 4, 24)

# ISO alpha-3 codes of the European Union member states plus the United Kingdom.
EU_UK_CODES = ("AUT", "BEL", "BGR", "HRV", "CYP", "CZE", "DNK", "EST", "FIN", "FRA", "DEU",
               "GRC", "HUN", "IRL", "ITA", "LVA", "LTU", "LUX", "MLT", "NLD", "POL", "PRT",
               "ROU", "SVK", "SVN", "ESP", "SWE", "GBR")

NON_SEQUENCED = "Non-sequenced new cases"

CASE_COLUMNS = ["iso_a3", "iso_a2", "country_name", "country_name_local", "population",
                "date_year", "date_week", "ecdc_covid_country_weekly_cases",
                "ecdc_covid_country_weekly_deaths"]


def country_samples(eligible: DataFrame) -> DataFrame:
    """Eligible samples per country and the base-10 logarithm."""
    return (eligible.groupBy("country").agg(F.count(F.lit(1)).alias("n_sample"))
            .withColumn("log_n_sample", F.log10(F.col("n_sample").cast("double"))))


def samples_daily(eligible: DataFrame) -> DataFrame:
    """The daily denominator: eligible samples per collection day and country."""
    return eligible.groupBy("collection_date", "country").agg(F.count(F.lit(1)).alias("n_all"))


def lineage_share(eligible: DataFrame, lineage: DataFrame) -> DataFrame:
    """Daily count of each lineage per country and its percent of the day's
    samples, unrounded. Every eligible run has exactly one lineage row, so the
    day's total of ``n`` is the daily denominator; it is taken with a window
    over the pre-aggregated counts instead of a second pass and join."""
    counts = (eligible.join(lineage.select("ena_run", "variant_id"), "ena_run")
              .groupBy("collection_date", "country", "variant_id")
              .agg(F.count(F.lit(1)).alias("n")))
    day = Window.partitionBy("collection_date", "country")
    return (counts.withColumn("n_all", F.sum("n").over(day).cast("long"))
            .withColumn("pct", F.col("n") / F.col("n_all") * 100.0)
            .select("collection_date", "country", "variant_id", "n", "n_all", "pct"))


def _with_week(df: DataFrame) -> DataFrame:
    return (df.withColumn("date_year", iso_year("collection_date"))
            .withColumn("date_week", iso_week("collection_date")))


def weekly_samples(eligible: DataFrame) -> DataFrame:
    """Eligible samples per country and ISO week, with the week's Monday."""
    return (_with_week(eligible).withColumn("date", week_monday("collection_date"))
            .groupBy("country", "date_year", "date_week", "date")
            .agg(F.count(F.lit(1)).alias("weekly_sample"))
            .select("country", "date_year", "date_week", "date", "weekly_sample"))


def variants_weekly(eligible: DataFrame, lineage: DataFrame) -> DataFrame:
    """Weekly samples per lineage and country; placeholders count as lineages."""
    return (_with_week(eligible.join(lineage.select("ena_run", "variant_id"), "ena_run"))
            .groupBy("country", "date_year", "date_week", "variant_id")
            .agg(F.count(F.lit(1)).alias("weekly_variant_sample")))


def mutation_prevalence(eligible: DataFrame, vcf: DataFrame) -> DataFrame:
    """Weekly share of every protein change among each country's analysed
    samples (those whose run has a filtered call), to see a mutation rise
    before a lineage is defined for it. Several calls of a run with one change
    count once."""
    week = ["country", "date_year", "date_week"]
    analysed = _with_week(eligible).join(vcf.select("ena_run").distinct(), "ena_run").select("ena_run", *week)
    totals = analysed.groupBy(*week).agg(F.count(F.lit(1)).alias("n_all"))
    changes = (vcf.where(F.col("gene_name").isNotNull() & F.col("hgvs_p").isNotNull())
               .select("ena_run", "gene_name", "hgvs_p").distinct())
    carriers = (analysed.join(changes, "ena_run").groupBy(*week, "gene_name", "hgvs_p")
                .agg(F.count(F.lit(1)).alias("n")))
    return (carriers.join(totals, week)
            .select(*week, "gene_name", "hgvs_p", "n", "n_all", (F.col("n") / F.col("n_all") * 100).alias("pct")))


def lineage_first_seen(eligible: DataFrame, lineage: DataFrame) -> DataFrame:
    """Per country and lineage: the first and last collection date of its
    samples and their number -- when a lineage arrived in a country and how
    long it circulated. Placeholder labels are left out. The grouping key
    holds no date, so a country with many samples costs one pre-aggregated
    row per lineage and task."""
    return (eligible.join(lineage.select("ena_run", "variant_id"), "ena_run")
            .where(~F.col("variant_id").isin(*PLACEHOLDERS))
            .groupBy("country", "variant_id")
            .agg(F.min("collection_date").alias("first_seen"),
                 F.max("collection_date").alias("last_seen"),
                 F.count(F.lit(1)).alias("n_samples")))


def cumulative_samples(weekly: DataFrame) -> DataFrame:
    """Running total of weekly samples per country; missing weeks are not
    filled. One row per country and week, so each window partition is at most
    a few hundred rows."""
    w = (Window.partitionBy("country").orderBy("date")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return weekly.withColumn("sum_weekly_sample", F.sum("weekly_sample").over(w).cast("long"))


def observed_lineages(share: DataFrame) -> DataFrame:
    """Lineages seen in the daily share report, without the placeholders."""
    return share.select("variant_id").where(~F.col("variant_id").isin(*PLACEHOLDERS)).distinct()


def slice_report(report: DataFrame, countries: DataFrame, codes=EU_UK_CODES,
                 variant_id: str | None = None) -> DataFrame:
    """Rows of a report whose country is one of ``codes`` (by canonical name),
    optionally for one lineage."""
    names = countries.where(F.col("iso_a3").isin(*codes)).select(F.col("country_name").alias("country"))
    out = report.join(names, "country", "left_semi")
    if variant_id is not None:
        out = out.where(F.col("variant_id") == variant_id)
    return out.select(*report.columns)


def weekly_cases(case_counts: DataFrame, countries: DataFrame) -> DataFrame:
    """Weekly cases and deaths per country: rows without a country code are
    dropped, rows that agree in all columns used count once, ``indicator`` is pivoted into two
    columns per (code, population, week), and the country list is left-joined
    to the result so a country without data keeps one all-null row."""
    used = case_counts.select("country_code", "population", "year_week", "indicator", "weekly_count")
    counts = (used.where(F.col("country_code").isNotNull()).distinct()
              .groupBy("country_code", "population", "year_week")
              .agg(F.sum(F.when(F.col("indicator") == "cases", F.col("weekly_count")))
                   .alias("ecdc_covid_country_weekly_cases"),
                   F.sum(F.when(F.col("indicator") == "deaths", F.col("weekly_count")))
                   .alias("ecdc_covid_country_weekly_deaths"))
              .withColumn("date_year", F.split("year_week", "-").getItem(0).try_cast("int"))
              .withColumn("date_week", F.split("year_week", "-").getItem(1).try_cast("int")))
    c = countries.select("iso_a3", "iso_a2", "country_name", "country_name_local")
    return (c.join(counts, F.col("iso_a3") == F.col("country_code"), "left")
            .select(*CASE_COLUMNS))


def new_cases(weekly_counts: DataFrame, cases: DataFrame, with_date: bool = False) -> DataFrame:
    """Weekly sample counts beside the week's cases and deaths (null where no
    case row matches the country's canonical name, year and week); with
    ``with_date`` also the week's Monday, for plotting on a date axis."""
    w = weekly_counts.select("country", "date_year", "date_week", "weekly_sample")
    c = cases.select(F.col("country_name").alias("country"), "date_year", "date_week",
                     "iso_a3", "iso_a2", "country_name_local", "population",
                     "ecdc_covid_country_weekly_cases", "ecdc_covid_country_weekly_deaths")
    out = w.join(c, ["country", "date_year", "date_week"], "left")
    if with_date:
        out = out.withColumn("date", monday_of_iso_week("date_year", "date_week"))
    return out


def samples_per_million(country_counts: DataFrame, cases: DataFrame) -> DataFrame:
    """Samples per million inhabitants, rounded half away from zero to 3
    places, and the base-10 logarithm of the rounded figure."""
    pop = (cases.where(F.col("population").isNotNull())
           .select(F.col("country_name").alias("country"), "population").distinct())
    rel = F.round(F.try_divide(F.col("n_sample").cast("double"), F.col("population")) * 1e6, 3)
    return (country_counts.join(pop, "country", "left")
            .withColumn("relative_n_sample", rel)
            .withColumn("relative_log_n_sample",
                        F.when(F.col("relative_n_sample") > 0, F.log10("relative_n_sample")))
            .select("country", "n_sample", "log_n_sample", "population", "relative_n_sample",
                    "relative_log_n_sample"))


def sequenced_pct(weekly_counts: DataFrame, cases: DataFrame) -> DataFrame:
    """Percent of the week's reported cases that were sequenced, rounded to 2
    places; weeks with null or zero cases and negative percentages dropped."""
    c = cases.select(F.col("country_name").alias("country"), "iso_a3", "date_year", "date_week",
                     F.col("ecdc_covid_country_weekly_cases").alias("cases"))
    joined = (weekly_counts.select("country", "date_year", "date_week", "weekly_sample")
              .join(c, ["country", "date_year", "date_week"])
              .where(F.col("cases").isNotNull() & (F.col("cases") != 0)))
    pct = F.round(F.col("weekly_sample").cast("double") / F.col("cases") * 100.0, 2)
    return (joined.withColumn("pct", pct).where(F.col("pct") >= 0)
            .select("country", "iso_a3", "date_year", "date_week",
                    monday_of_iso_week("date_year", "date_week").alias("date"),
                    "weekly_sample", "cases", "pct"))


def variants_wide(weekly: DataFrame, variants: list[str]) -> DataFrame:
    """One column per lineage (null where unseen) plus the null-skipping row
    total ``cases_with_variant_id``. ``variants`` fixes the column set, so the
    pivot needs no extra pass to discover it."""
    wide = (weekly.groupBy("country", "date_year", "date_week")
            .pivot("variant_id", variants).agg(F.sum("weekly_variant_sample")))
    total = sum((F.coalesce(F.col(f"`{v}`"), F.lit(0)) for v in variants), F.lit(0))
    return wide.withColumn("cases_with_variant_id", total.cast("long"))


def variant_master(cases_weekly: DataFrame, weekly: DataFrame, variants: list[str],
                   relative: bool = False, non_sequenced: bool = True) -> DataFrame:
    """Dense week-by-lineage series per country in long form (``name``,
    ``value``): every lineage column of the wide table, NULLs kept, plus
    ``Non-sequenced new cases`` = cases - samples, which may be negative.
    With ``relative`` each value is a percent of the week's total."""
    wide = variants_wide(weekly, variants)
    base = (cases_weekly.select("country", "date_year", "date_week", "weekly_sample",
                                F.col("ecdc_covid_country_weekly_cases").alias("_cases"))
            .join(wide, ["country", "date_year", "date_week"], "left")
            .withColumn("date", monday_of_iso_week("date_year", "date_week")))
    value_cols = [F.col(f"`{v}`").cast("double").alias(v) for v in variants]
    if non_sequenced:
        value_cols.append((F.col("_cases") - F.col("weekly_sample")).cast("double").alias(NON_SEQUENCED))
    names = variants + ([NON_SEQUENCED] if non_sequenced else [])
    staged = base.select("country", "date", "date_year", "date_week", *value_cols)
    long = staged.unpivot(["country", "date", "date_year", "date_week"],
                          [F.col(f"`{n}`") for n in names], "name", "value")
    if relative:
        week = Window.partitionBy("country", "date_year", "date_week")
        long = long.withColumn("value", F.col("value") / F.sum("value").over(week) * 100.0)
    return long
