"""Run metadata: de-duplication, cleaning, country harmonization and the
eligible cohort behind every report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genowatch.functions.isoweek import iso_week, iso_year, week_monday
from genowatch.functions.joins import join_dimension

RAW_COLUMNS = [
    "run_accession", "accession", "sample_accession", "experiment_accession", "study_accession",
    "description", "country", "collection_date", "first_created", "first_public", "host",
    "host_sex", "host_tax_id", "host_body_site", "bio_material", "culture_collection",
    "instrument_model", "instrument_platform", "library_layout", "library_name",
    "library_selection", "library_source", "library_strategy", "sequencing_method", "isolate",
    "strain", "base_count", "collected_by", "broker_name", "center_name",
    "sample_capture_status", "fastq_ftp", "collection_date_submitted", "checklist",
]

META_COLUMNS = [
    "ena_run", "collection_date", "clean_country", "clean_host", "accession", "sample_accession",
    "experiment_accession", "study_accession", "description", "country", "first_created",
    "first_public", "host", "host_sex", "host_tax_id", "host_body_site", "bio_material",
    "culture_collection", "instrument_model", "instrument_platform", "library_layout",
    "library_name", "library_selection", "library_source", "library_strategy",
    "sequencing_method", "isolate", "strain", "base_count", "collected_by", "broker_name",
    "center_name", "sample_capture_status", "fastq_ftp", "collection_date_submitted",
    "checklist", "clean_collection_date", "date_isoweek", "date_isoyear",
]

# Host spellings that mean a human sample; matched exactly (case and spaces matter).
HUMAN_HOST_SPELLINGS = ("homan", "homo sapiens", "Homo sapiens", "Homo Sapiens",
                        "homosapiens", "Human", "sapiens")
HUMAN = "Homo sapiens"


def dedup_metadata(raw: DataFrame) -> DataFrame:
    """Run ids occurring once keep their row; of a repeated id every row with a
    checklist is kept -- none, one or several, so an id may remain twice."""
    w = Window.partitionBy("run_accession")
    return (raw.withColumn("_n", F.count(F.lit(1)).over(w))
            .where((F.col("_n") == 1) | F.col("checklist").isNotNull())
            .drop("_n"))


def _date(c: str):
    return F.try_to_date(F.col(c), "yyyy-MM-dd")


def clean_metadata(raw: DataFrame) -> DataFrame:
    """The cleaned metadata table from the raw run report: de-duplicated, with
    ``clean_country`` (text before the first ``:``), ``clean_host``, typed
    dates and numbers, ``clean_collection_date`` (only when the submitted date
    has all 10 characters) and its ISO week and year."""
    d = dedup_metadata(raw)
    clean_date = F.when(F.length("collection_date_submitted") == 10, _date("collection_date"))
    host = F.when(F.col("host").isin(*HUMAN_HOST_SPELLINGS), F.lit(HUMAN)).otherwise(F.col("host"))
    typed = {
        "ena_run": F.col("run_accession"),
        "collection_date": _date("collection_date"),
        "clean_country": F.substring_index("country", ":", 1),
        "clean_host": host,
        "first_created": _date("first_created"),
        "first_public": _date("first_public"),
        "host_tax_id": F.col("host_tax_id").try_cast("int"),
        "base_count": F.when(F.col("base_count") != "", F.col("base_count").try_cast("double")),
        "clean_collection_date": clean_date,
    }
    staged = d.select(*[typed[c].alias(c) if c in typed else F.col(c)
                        for c in META_COLUMNS if c not in ("date_isoweek", "date_isoyear")])
    return (staged.withColumn("date_isoweek", iso_week("clean_collection_date"))
            .withColumn("date_isoyear", iso_year("clean_collection_date"))
            .select(*META_COLUMNS))


def canonical_country(df: DataFrame, aliases: DataFrame, col: str = "clean_country",
                      out: str = "country") -> DataFrame:
    """Adds ``out``: ``col`` replaced by its canonical name where it equals an
    alias exactly, else unchanged. One country holds a large share of all
    runs, so the alias table is joined as a dimension (size-checked
    broadcast, salted beyond it), never by shuffling runs on the country."""
    a = aliases.select(F.col("alias").alias("_key"), F.col("country_name").alias("_canonical"))
    return (join_dimension(df.withColumn("_key", F.col(col)), a, "_key", "left")
            .withColumn(out, F.coalesce(F.col("_canonical"), F.col(col)))
            .drop("_key", "_canonical"))


def eligible_samples(meta: DataFrame, aliases: DataFrame, after: str | dt.date | None = None,
                     before: str | dt.date | F.Column | None = None) -> DataFrame:
    """The report cohort: human runs with a valid collection date and a known
    (harmonized) country, strictly between the optional bounds. A run kept
    twice by the de-duplication rule appears twice."""
    m = meta.where((F.col("clean_host") == HUMAN) & F.col("clean_collection_date").isNotNull()
                   & F.col("clean_country").isNotNull())
    if after is not None:
        m = m.where(F.col("clean_collection_date") > F.lit(after).cast("date"))
    if before is not None:
        b = before if isinstance(before, F.Column) else F.lit(before).cast("date")
        m = m.where(F.col("clean_collection_date") < b)
    m = m.select("ena_run", "clean_country", "clean_collection_date")
    return (canonical_country(m, aliases)
            .where(F.col("country").isNotNull())
            .select("ena_run", "country", F.col("clean_collection_date").alias("collection_date")))


def harmonize_countries(meta: DataFrame, aliases: DataFrame, countries: DataFrame) -> DataFrame:
    """Every distinct submitted country spelling with its canonical name and
    ISO alpha-3 code (null when unknown). No trimming or case folding."""
    names = meta.select("clean_country").where(F.col("clean_country").isNotNull()).distinct()
    named = canonical_country(names, aliases, out="country_name")
    codes = countries.select(F.col("country_name").alias("_name"), "iso_a3")
    return (named.join(codes, F.col("country_name") == F.col("_name"), "left")
            .select("clean_country", "country_name", "iso_a3"))


def iso_weeks(meta: DataFrame) -> DataFrame:
    """Every distinct valid collection date with its ISO year, week and Monday."""
    d = (meta.select(F.col("clean_collection_date").alias("collection_date"))
         .where(F.col("collection_date").isNotNull()).distinct())
    return d.select("collection_date", iso_year("collection_date").alias("date_isoyear"),
                    iso_week("collection_date").alias("date_isoweek"),
                    week_monday("collection_date").alias("monday"))


def runs_per_country(meta: DataFrame, aliases: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every country of a country lookup with the number of metadata rows
    whose canonical country it names (0 when none): how well the lookup covers
    what submitters wrote. Runs are counted per submitted country first, so
    aliases and lookup meet one row per country, however many runs it has."""
    submitted = meta.groupBy("clean_country").agg(F.count(F.lit(1)).alias("n"))
    counts = (canonical_country(submitted, aliases)
              .where(F.col("country").isNotNull())
              .groupBy("country").agg(F.sum("n").alias("n_runs")))
    return (lookup.join(counts, lookup["country_name"] == counts["country"], "left")
            .select(*[lookup[c] for c in lookup.columns],
                    F.coalesce(F.col("n_runs"), F.lit(0)).cast("long").alias("n_runs")))
