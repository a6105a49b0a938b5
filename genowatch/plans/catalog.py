"""Ad-hoc SQL over the warehouse: every input table and named result set as
a temporary view, plus the ``convert_single_aa`` SQL function that turns a
short protein change (``N501Y``) into protein notation (``p.Asn501Tyr``).

The function is a SQL function, not a Python UDF: Spark inlines its body into
the calling expression, so predicates that use it stay in whole-stage code
generation and can still be pushed down.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from genowatch.functions.mutations import DEFAULT_INCLUDED, convert_single_aa_sql
from genowatch.operators import lineage as L
from genowatch.operators import reports as R
from genowatch.operators import search as S
from genowatch.operators import summary as U
from genowatch.plans.warehouse import INPUT_TABLES, Warehouse

# Result sets under the names users query them by, each as a function of the
# warehouse; several names denote the same result.
RESULT_SETS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "vcf_all": lambda wh: wh.vcf_all,
    "vcf": lambda wh: wh.vcf,
    "cov": lambda wh: wh.cov,
    "meta": lambda wh: wh.meta,
    "lineage_def": lambda wh: wh.defs,
    "lineage0": lambda wh: wh.matches,
    "lineage_base": lambda wh: L.lineage_base(wh.matches),
    "lineage_other": lambda wh: L.lineage_other(wh.vcf, wh.matches),
    "lineage_not_analyzed": lambda wh: L.lineage_not_analyzed(wh.meta, wh.vcf),
    "lineage": lambda wh: wh.lineage,
    "unique_ena_run_summary": lambda wh: U.run_summary(wh.vcf, wh.cov, wh.meta),
    "ecdc_covid_country_weekly": lambda wh: wh.cases,
    "country_samples": lambda wh: wh.country_samples,
    "app_country_samples": lambda wh: wh.country_samples,
    "app_country_samples_full": lambda wh: R.samples_per_million(wh.country_samples, wh.cases),
    "app_lineage": lambda wh: wh.lineage_share,
    "app_lineage_def_description": lambda wh: L.lineage_descriptions(wh.defs),
    "new_cases": lambda wh: wh.new_cases,
    "app_new_cases": lambda wh: wh.new_cases,
    "new_cases_jhd": lambda wh: R.new_cases(wh.weekly_counts, wh.cases, with_date=True),
    "variants_weekly": lambda wh: wh.variants_weekly,
    "app_variants_weekly": lambda wh: wh.variants_weekly,
    "worldplot_data": lambda wh: wh.weekly_samples,
    "app_worldplot_data": lambda wh: wh.weekly_samples,
    "ebi_weekly_samples": lambda wh: R.weekly_samples(wh.eligible()),
    "human_meta_mv": lambda wh: wh.weekly_samples,
    "human_meta_mv_jhd": lambda wh: R.sequenced_pct(wh.weekly_counts, wh.cases),
    "app_samples_daily": lambda wh: wh.samples_daily,
    "filter_custom_browser": lambda wh: S.custom_variant_countries(wh.search_samples()),
    "filter_custom_browser_cov": lambda wh: S.custom_variant_countries(wh.search_covered()),
    "filter_custom_browser_cov_time": lambda wh: wh.search_timeline(),
}


def register_function(spark: SparkSession) -> None:
    """Registers ``convert_single_aa(x STRING) RETURNS STRING`` for this session."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION convert_single_aa(x STRING) RETURNS STRING "
              f"RETURN {convert_single_aa_sql()}")


# A run matches if it carries all included changes and no excluded one; with
# the coverage option, no searched codon may be poorly covered in it.
SEARCH_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION search_mutations(
  included ARRAY<STRING>, excluded ARRAY<STRING>, only_high_coverage BOOLEAN)
RETURNS TABLE(ena_run STRING, country STRING, collection_date DATE)
RETURN SELECT p.ena_run, p.country, p.collection_date FROM search_profiles p
WHERE size(array_except(if(size(included) > 0, included, array({", ".join(f"'{c}'" for c in DEFAULT_INCLUDED)})), p.changes)) = 0
  AND size(array_intersect(excluded, p.changes)) = 0
  AND (NOT only_high_coverage OR size(array_intersect(p.low_codons, transform(
    concat(if(size(included) > 0, included, array({", ".join(f"'{c}'" for c in DEFAULT_INCLUDED)})), excluded),
    x -> try_cast(regexp_extract(x, '([0-9]+)', 1) AS INT)))) = 0)"""

TIMELINE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION search_timeline(
  included ARRAY<STRING>, excluded ARRAY<STRING>, only_high_coverage BOOLEAN)
RETURNS TABLE(collection_date DATE, country STRING, other_count BIGINT, variant_count BIGINT)
RETURN SELECT b.collection_date, b.country, b.n_all - coalesce(m.n, 0), coalesce(m.n, 0)
FROM search_background b LEFT JOIN (
  SELECT s.collection_date, s.country, count(*) AS n
  FROM search_mutations(included, excluded, only_high_coverage) s GROUP BY s.collection_date, s.country) m
ON m.collection_date = b.collection_date AND m.country = b.country"""


def register_search(spark: SparkSession, wh: Warehouse) -> None:
    """Registers two SQL table functions over the runs of ``wh``:
    ``search_mutations(included, excluded, only_high_coverage)`` gives the
    matching runs, ``search_timeline`` with the same arguments the matching and
    other samples per day and country. An empty ``included`` means the default
    seven changes."""
    S.run_profiles(wh.aa, wh.low_codons).createOrReplaceTempView("search_profiles")
    wh.search_background.createOrReplaceTempView("search_background")
    spark.sql(SEARCH_FUNCTION)
    spark.sql(TIMELINE_FUNCTION)


def register_sql(spark: SparkSession, wh: Warehouse) -> list[str]:
    """Registers every input table and result set of ``wh`` as a temporary view,
    and the mutation-name and search functions; returns the view names. Views
    are lazy: nothing is written, and a query runs only the result sets it
    names. A ``wh`` over loaded tables answers from those."""
    register_function(spark)
    register_search(spark, wh)
    names = []
    for name in INPUT_TABLES:
        wh.table(name).createOrReplaceTempView(name)
        names.append(name)
    for name, build in RESULT_SETS.items():
        build(wh).createOrReplaceTempView(name)
        names.append(name)
    return names


# Runs per lineage carrying one protein change named in short form.
RUNS_PER_LINEAGE_WITH_CHANGE = """
SELECT l.variant_id, count(DISTINCT v.ena_run) AS n_runs
FROM vcf v JOIN lineage l ON l.ena_run = v.ena_run
WHERE v.gene_name = 'S' AND v.hgvs_p = convert_single_aa('{short}')
GROUP BY l.variant_id"""
