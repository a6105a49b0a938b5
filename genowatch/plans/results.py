"""Every named result of the warehouse as a job over one input folder.

Each function takes ``(spark, root)`` -- a session and the folder holding the
input tables -- and returns the result as a DataFrame. Jobs that write (loads,
refreshes, publication) write into a fresh store under the session's shared
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genowatch.functions.batches import small_batches
from genowatch.operators import calls as C
from genowatch.operators import coverage as CV
from genowatch.operators import integrity as I
from genowatch.operators import lineage as L
from genowatch.operators import loads as LD
from genowatch.operators import metadata as M
from genowatch.operators import mutation_index as X
from genowatch.operators import normalize as N
from genowatch.operators import oplog as O
from genowatch.operators import primers as P
from genowatch.operators import quality as Q
from genowatch.operators import reports as R
from genowatch.operators import search as S
from genowatch.operators import summary as U
from genowatch.plans import jobs
from genowatch.plans.call_key_store import load_calls
from genowatch.plans.incremental_report import LineageReport
from genowatch.plans.store import Store, copy_table as _copy, session_store_root
from genowatch.plans.warehouse import COHORT, INPUT_TABLES, LINEAGE_CALLS, SEARCH_CALLS, Warehouse
from genowatch.sources import archives as A
from genowatch.sources import coverage as SC
from genowatch.sources import vcf as SV
from genowatch.streaming.outages import OUTAGES, start_outage_stream


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


def _lineage_wh(spark: SparkSession, root: str) -> Warehouse:
    """A warehouse that stages what the lineage chain and the cohort read several times."""
    return Warehouse(spark, root, stage={"vcf": LINEAGE_CALLS, "meta": COHORT})


def _search_wh(spark: SparkSession, root: str) -> Warehouse:
    """A warehouse that stages what mutation searches read several times."""
    return Warehouse(spark, root, stage={"vcf": SEARCH_CALLS, "meta": COHORT})


def _store(spark: SparkSession, name: str) -> Store:
    return Store(spark, session_store_root(spark, name))


# --- metadata, countries and weeks ---------------------------------------------
def dedup_metadata(spark, root):
    """Raw run report without repeated run ids: a repeated id keeps only its rows with a checklist."""
    return M.dedup_metadata(_wh(spark, root).raw_meta)


def refresh_run_metadata(spark, root):
    """Replaces the cleaned metadata table from the raw run report and returns it as published."""
    wh, store = _wh(spark, root), _store(spark, "refresh_run_metadata")
    jobs.refresh_run_metadata(wh.raw_meta, store)
    return store.current("meta")


def eligible_samples(spark, root):
    """The report cohort: human runs with a valid collection date and a known country."""
    return _wh(spark, root).eligible()


def harmonize_countries(spark, root):
    """Every submitted country spelling with its canonical name and ISO alpha-3 code."""
    wh = _wh(spark, root)
    return M.harmonize_countries(wh.meta, wh.aliases, wh.countries)


def with_iso_week(spark, root):
    """Every valid collection date with its ISO year, ISO week and that week's Monday."""
    return M.iso_weeks(_wh(spark, root).meta)


def check_constraints(spark, root):
    """Cleaned metadata rows that break a key or domain rule, with the rules they break."""
    wh, store = _wh(spark, root), _store(spark, "check_constraints")
    valid, quarantined = Q.check_constraints(wh.meta)
    store.publish({"meta_valid": valid, "meta_quarantine": quarantined})
    return store.current("meta_quarantine").select("ena_run", "sample_accession", "violations")


def normalize_metadata(spark, root):
    """Publishes metadata split into run, extension and dimension tables; returns the run table."""
    wh, store = _wh(spark, root), _store(spark, "normalize_metadata")
    store.publish(N.normalize_metadata(store.stage("runs", N.distinct_runs(wh.meta))))
    return store.current("metadata")


def copy_table(spark, root):
    """A backup copy of the raw run report, written as a new table."""
    wh = _wh(spark, root)
    dest = session_store_root(spark, "copy_table") + "/run_metadata_copy"
    return _copy(spark, wh.raw_meta, dest, with_data=True)


# --- case counts ----------------------------------------------------------------
def scan_case_counts(spark, root):
    """Weekly case counts reduced to five fields, rows without a country code dropped."""
    cc = _wh(spark, root).table("case_counts")
    return (cc.where(F.col("country_code").isNotNull())
            .select("country_code", "population", "year_week", "indicator", "weekly_count"))


def refresh_case_counts(spark, root):
    """Replaces the weekly cases-and-deaths table per country, keeping countries without data."""
    wh = _wh(spark, root)
    return jobs.refresh_case_counts(wh.table("case_counts"), wh.countries,
                                    _store(spark, "refresh_case_counts"))


def new_cases(spark, root):
    """Weekly sample counts per country beside the week's reported cases and deaths."""
    return _wh(spark, root).new_cases


def samples_per_million(spark, root):
    """Samples per million inhabitants per country and its base-10 logarithm."""
    wh = _wh(spark, root)
    return R.samples_per_million(wh.country_samples, wh.cases)


def sequenced_pct(spark, root):
    """Percent of each week's reported cases that were sequenced, per country."""
    wh = _wh(spark, root)
    return R.sequenced_pct(wh.weekly_counts, wh.cases)


# --- deliveries -----------------------------------------------------------------
def scan_archives(spark, root):
    """Every delivered archive member with run, snapshot, size and a readability flag."""
    return A.scan_archives(_wh(spark, root).members)


def route_members(spark, root):
    """Variant-call and depth members of the archives; other members are dropped."""
    return A.route_members(_wh(spark, root).members)


def scan_vcf(spark, root):
    """Variant-call records of every delivered file as eight typed fields."""
    return SV.scan_vcf(_wh(spark, root).lines)


def detect_platform(spark, root):
    """Calling platform (default, old or new nanopore layout) of every delivered call file."""
    return SV.detect_platform(_wh(spark, root).lines)


def parse_calls(spark, root):
    """Typed INFO columns of every call record, read by key for all platform layouts."""
    return C.parse_calls(SV.scan_vcf(_wh(spark, root).lines))


def explode_annotations(spark, root):
    """One row per functional annotation entry of every call, with typed positions."""
    return C.explode_annotations(C.parse_info(SV.scan_vcf(_wh(spark, root).lines)))


def explode_lof(spark, root):
    """One row per loss-of-function entry of every call."""
    return C.explode_lof(C.parse_info(SV.scan_vcf(_wh(spark, root).lines)))


def scan_coverage(spark, root):
    """Per-position depth of every delivered depth file."""
    return SC.scan_coverage(_wh(spark, root).coverage_files)


def vcf_integrity(spark, root):
    """Verdict (ok, empty, corrupt) and legacy code of every delivered call file."""
    wh = _wh(spark, root)
    return I.vcf_integrity(wh.members, wh.lines).select("ena_run", "snapshot", "member",
                                                         "integrity", "code")


def coverage_integrity(spark, root):
    """Verdict (ok, empty, corrupt) of every delivered depth file."""
    return _wh(spark, root).cov_verdicts.select("ena_run", "snapshot", "member", "integrity")


def new_runs(spark, root):
    """Delivered call and depth files whose run the ledger has not seen for that file kind."""
    wh = _wh(spark, root)
    return LD.new_runs(wh.members, wh.table("load_ledger"))


def split_by_blocklist(spark, root):
    """Delivered run files marked good or wrong against the withdrawn-run list."""
    wh = _wh(spark, root)
    return LD.split_by_blocklist(wh.members, wh.table("blocked_runs"))


def _load_id() -> str:
    return f"load-{uuid.uuid4().hex[:12]}"


def ingest_vcf_archives(spark, root):
    """Loads new call files (facts, then ledger rows) and returns the ledger rows of this load."""
    wh = _wh(spark, root)
    return jobs.ingest_vcf_archives(spark, wh.members, wh.lines, wh.table("load_ledger"),
                                    wh.table("blocked_runs"), _store(spark, "ingest_vcf"), _load_id())


def ingest_coverage_archives(spark, root):
    """Loads new depth files (sparse rows, then ledger rows) and returns this load's ledger rows."""
    wh = _wh(spark, root)
    return jobs.ingest_coverage_archives(spark, wh.members, wh.coverage_files,
                                         wh.table("load_ledger"), wh.table("blocked_runs"),
                                         _store(spark, "ingest_cov"), _load_id())


# --- calls and coverage -----------------------------------------------------------
def build_vcf_all(spark, root):
    """Appends the wide call table of intact files and returns it as loaded."""
    wh, store = _wh(spark, root), _store(spark, "build_vcf_all")
    store.append_load(_load_id(), {"vcf_all": wh.vcf_all}, jobs.VCF_LEDGER,
                      wh.intact_vcf.select(F.current_timestamp().alias("insertion_ts"), "ena_run",
                                           "snapshot", F.lit(I.OK).alias("integrity"),
                                           F.lit("vcf").alias("file_kind")))
    return store.loaded("vcf_all", jobs.VCF_LEDGER).select(*C.VCF_ALL_COLUMNS)


def filter_calls(spark, root):
    """Publishes the filtered call table (frequency at least 0.1, one row per call)."""
    wh, store = _wh(spark, root), _store(spark, "filter_calls")
    store.publish({"vcf": wh.vcf})
    return store.current("vcf")


def confident_calls(spark, root):
    """Filtered calls that are confidently present: frequency above one half or flagged major."""
    return C.confident_calls(_wh(spark, root).vcf)


def normalize_calls(spark, root):
    """Publishes the integer-keyed call tables and returns the key table."""
    wh, store = _wh(spark, root), _store(spark, "normalize_calls")
    store.publish(N.normalize_calls(store.stage("calls", N.distinct_calls(wh.loaded_calls))))
    return store.current("vcf_key")


def sparse_coverage(spark, root):
    """Low-depth positions of every intact depth file; no row means well covered."""
    return _wh(spark, root).cov


def low_coverage_codons(spark, root):
    """Codons of gene S with a base at depth 30 or less, per run."""
    return _wh(spark, root).low_codons


def run_summary(spark, root):
    """Publishes the distinct run counts of calls, coverage and metadata."""
    wh, store = _wh(spark, root), _store(spark, "run_summary")
    store.publish({"unique_ena_run_summary": U.run_summary(wh.vcf, wh.cov, wh.meta)})
    return store.current("unique_ena_run_summary")


# --- lineages -------------------------------------------------------------------
def refresh_lineage_defs(spark, root):
    """Replaces the lineage definition table from the curated definitions."""
    wh = _wh(spark, root)
    return jobs.refresh_lineage_defs(wh.table("lineage_defs"), _store(spark, "refresh_lineage_defs"))


def lineage_matches(spark, root):
    """Runs carrying every defining mutation of a lineage."""
    return _wh(spark, root).matches


def lineage_base(spark, root):
    """Per run, the fully matched lineage with the most defining mutations."""
    return L.lineage_base(_wh(spark, root).matches)


def lineage_other(spark, root):
    """Runs with filtered calls but no full lineage match, labelled as other variants."""
    wh = _lineage_wh(spark, root)
    return L.lineage_other(wh.vcf, wh.matches)


def lineage_not_analyzed(spark, root):
    """Runs with metadata but no filtered call, labelled as not analysed yet."""
    wh = _wh(spark, root)
    return L.lineage_not_analyzed(wh.meta, wh.vcf)


def lineage_assignment(spark, root):
    """Publishes exactly one lineage label for every run known from calls or metadata."""
    wh, store = _lineage_wh(spark, root), _store(spark, "lineage_assignment")
    store.publish({"lineage": wh.lineage})
    wh.release()
    return store.current("lineage")


def classify_runs(spark, root):
    """Daily classification stage: publishes filtered calls, lineages and run counts together."""
    wh = Warehouse(spark, root, stage={"vcf": None, "meta": COHORT})
    lineage = jobs.classify_runs(wh, _store(spark, "classify_runs"))
    wh.release()
    return lineage


def lineage_sites(spark, root):
    """Codon positions in gene S that define each lineage."""
    return L.lineage_sites(_wh(spark, root).defs)


def lineage_descriptions(spark, root):
    """Distinct lineage names with their pango label and description."""
    return L.lineage_descriptions(_wh(spark, root).defs)


def preview(spark, root):
    """The first six rows of the lineage table by run id."""
    return U.preview(_lineage_wh(spark, root).lineage, 6, ["ena_run"])


# --- reports ----------------------------------------------------------------------
def country_samples(spark, root):
    """Eligible samples per country and the base-10 logarithm."""
    return _wh(spark, root).country_samples


def samples_daily(spark, root):
    """Eligible samples per collection day and country: the daily denominator."""
    return _wh(spark, root).samples_daily


def lineage_share(spark, root):
    """Publishes the daily share of each lineage among a country's samples."""
    wh, store = _lineage_wh(spark, root), _store(spark, "lineage_share")
    store.publish({"app_lineage": wh.lineage_share})
    wh.release()
    return store.current("app_lineage")


def observed_lineages(spark, root):
    """Lineages seen in the daily share report, without the placeholder labels."""
    return R.observed_lineages(_lineage_wh(spark, root).lineage_share)


def slice_report(spark, root):
    """The daily share report restricted to European Union countries and the United Kingdom."""
    wh = _lineage_wh(spark, root)
    return R.slice_report(wh.lineage_share, wh.countries)


def lineage_first_seen(spark, root):
    """Per country and lineage, the first and last sample date and the number of samples."""
    wh = _lineage_wh(spark, root)
    return R.lineage_first_seen(wh.eligible(after=R.DAILY_AFTER), wh.lineage)


def weekly_samples(spark, root):
    """Eligible samples per country and ISO week, with the week's Monday."""
    return _wh(spark, root).weekly_samples


def cumulative_samples(spark, root):
    """Running total of weekly samples per country."""
    return R.cumulative_samples(_wh(spark, root).weekly_samples)


def variants_weekly(spark, root):
    """Weekly samples per lineage and country."""
    return _lineage_wh(spark, root).variants_weekly


def variants_wide(spark, root):
    """Weekly lineage counts pivoted to one column per lineage, with a row total."""
    wh = _lineage_wh(spark, root)
    return R.variants_wide(wh.variants_weekly, wh.lineage_names())


def variant_master(spark, root):
    """Dense week-by-lineage series per country with non-sequenced new cases, in long form."""
    wh = _lineage_wh(spark, root)
    return R.variant_master(wh.new_cases, wh.variants_weekly, wh.lineage_names())


def refresh_reports(spark, root):
    """Daily stage that republishes calls, lineage chain, run summary and reports together."""
    wh = Warehouse(spark, root, stage={"vcf": None, "meta": COHORT})
    counts = jobs.refresh_reports(wh, _store(spark, "refresh_reports"))
    wh.release()
    return counts


def table_counts(spark, root):
    """Row count of every input table."""
    wh = _wh(spark, root)
    return U.table_counts({name: wh.table(name) for name in INPUT_TABLES})


# --- search -----------------------------------------------------------------------
def aa_mutations(spark, root):
    """Search base: each eligible run's protein changes in gene S with country and date."""
    return _wh(spark, root).aa


def custom_variant_samples(spark, root):
    """Runs carrying both standard searched changes and not the excluded one."""
    return _wh(spark, root).search_samples()


def custom_variant_covered(spark, root):
    """The standard search without runs poorly covered at a searched codon."""
    return _wh(spark, root).search_covered()


def custom_variant_countries(spark, root):
    """Hits of the standard covered search per country."""
    return S.custom_variant_countries(_search_wh(spark, root).search_covered())


def custom_variant_timeline(spark, root):
    """Daily hits and other samples per country for the standard search, zero-filled."""
    return _search_wh(spark, root).search_timeline()


def top_country_timeline(spark, root):
    """The search timeline of the country with the most hits."""
    wh, store = _search_wh(spark, root), _store(spark, "top_country_timeline")
    matches = store.stage("matches", wh.search_covered())
    return S.top_country_timeline(S.custom_variant_countries(matches),
                                  S.custom_variant_timeline(matches, wh.search_background))


def search_timeline_long(spark, root):
    """The standard search's timeline in long form, as dashboards plot it."""
    return S.timeline_long(_search_wh(spark, root).search_timeline())


def lookup_mutations(spark, root):
    """Every stored search piece in protein notation with the number of filtered calls carrying it."""
    wh = _wh(spark, root)
    return S.lookup_mutations(wh.table("mutation_searches"), wh.vcf)


def run_mutation_search(spark, root):
    """Every stored search answered at once: matching runs per search and country."""
    wh = _search_wh(spark, root)
    return S.run_mutation_search(wh.table("mutation_searches"), wh.aa, wh.low_codons)


# --- loader log -------------------------------------------------------------------
def new_file_count(spark, root):
    """Files loaded since the last successful staging step: the gate of the refresh."""
    return O.new_file_count(_wh(spark, root).table("operation_log"))


def operation_transitions(spark, root):
    """Every loader event with the stage and exit code of the event before it."""
    return O.operation_transitions(_wh(spark, root).table("operation_log"))


def latest_operations(spark, root):
    """The newest loader event."""
    return O.latest_operations(_wh(spark, root).table("operation_log"), 1)



# --- ad-hoc SQL and lookups ---------------------------------------------------------
def register_sql(spark, root):
    """Registers the views and the mutation-name function, then answers one
    ad-hoc question through them: runs per lineage carrying N501Y."""
    from genowatch.plans.catalog import RUNS_PER_LINEAGE_WITH_CHANGE, register_sql as register
    register(spark, _wh(spark, root))
    return spark.sql(RUNS_PER_LINEAGE_WITH_CHANGE.format(short="N501Y"))


def sql_mutation_search(spark, root):
    """Two mutation searches asked in SQL, each counted per country."""
    from genowatch.plans.catalog import register_search
    register_search(spark, _search_wh(spark, root))
    return spark.sql("""
        SELECT 1 AS search, country, count(*) AS count
        FROM search_mutations(array('p.Asn501Tyr', 'p.Asp614Gly'), array('p.Glu484Lys'), true) GROUP BY country
        UNION ALL
        SELECT 2 AS search, country, count(*) AS count
        FROM search_mutations(array('p.Asp614Gly'), array(), false) GROUP BY country""")


# --- primers and early signals --------------------------------------------------------
def load_primers(spark, root):
    """Every placed primer with a 1-based start and its sequence."""
    wh = _wh(spark, root)
    return P.primers_with_sequences(wh.table("primer_scheme"), wh.table("primer_sequences"))


def amplicon_dropout(spark, root):
    """Amplicons of each primer scheme that fail to be sequenced, by lineage."""
    wh = _lineage_wh(spark, root)
    with small_batches(spark, 100):  # a depth file has 30,000 numbers
        return _store(spark, "amplicon_dropout").stage("amplicon_dropout", P.amplicon_dropout(
            wh.table("primer_scheme"), wh.coverage_files, I.intact_files(wh.cov_verdicts), wh.lineage))


def primer_site_mutations(spark, root):
    """Mutations where a primer binds, with the share of runs carrying them."""
    wh = _lineage_wh(spark, root)
    return P.primer_site_mutations(wh.table("primer_scheme"), C.confident_calls(wh.vcf), wh.vcf)


def mutation_prevalence(spark, root):
    """Weekly share of every protein change among each country's analysed samples."""
    wh = _search_wh(spark, root)
    return R.mutation_prevalence(wh.eligible(after=R.WEEKLY_AFTER), wh.vcf)


# --- jobs over loaded and normalized tables ---------------------------------------------
def normalized_reports(spark, root):
    """Publishes the report tables built from the normalized tables; returns the daily lineage share."""
    wh, store = _wh(spark, root), _store(spark, "normalized_reports")
    tables = (N.normalize_calls(store.stage("parsed", N.distinct_calls(wh.loaded_calls)))
              | N.normalize_metadata(store.stage("runs", N.distinct_runs(wh.meta))))
    store.publish(tables)
    return jobs.normalized_reports({name: store.current(name) for name in tables}, wh.defs, wh.aliases, wh.cases, store)


def withdraw_runs(spark, root):
    """Loads everything delivered, takes the withdrawn runs out again and
    rebuilds lineages and reports; returns the number of rows removed per run."""
    wh, store = _wh(spark, root), _store(spark, "withdraw_runs")
    store.publish({"vcf_all": wh.vcf_all, "cov": wh.cov, "meta": wh.meta})
    removed = jobs.withdraw_runs(wh.table("blocked_runs"), store)
    left = Warehouse(spark, root, stage={"vcf": None}, loaded_vcf_all=store.current("vcf_all"),
                     loaded_cov=store.current("cov"), loaded_meta=store.current("meta"))
    jobs.refresh_reports(left, store)
    left.release()
    return removed


# --- indexes and upkeep -------------------------------------------------------------
def mutation_index(spark, root):
    """Stores the mutation search index and the answers to all stored searches that it gives; returns, per
    protein change, the runs that carry it and how many of them are well covered there."""
    wh, store = _search_wh(spark, root), _store(spark, "mutation_index")
    store.publish(X.build_index(store.stage("aa", wh.aa), wh.low_codons))
    index = {name: store.current(name) for name in ("index_runs", "index_changes", "index_codons", "index_countries")}
    store.publish({"search_answers": X.answer_searches(index, wh.table("mutation_searches")), "index_summary": X.index_summary(index)})
    return store.current("index_summary")


def coverage_gaps(spark, root):
    """Stores each run's poorly sequenced stretches as intervals, and the codons they touch; returns the intervals."""
    store = _store(spark, "coverage_gaps")
    store.publish({"coverage_gaps": CV.coverage_gaps(_wh(spark, root).cov)})
    gaps = store.current("coverage_gaps")
    store.publish({"low_codons": CV.codons_in_gaps(gaps)})
    return gaps


def assign_call_keys(spark, root):
    """Loads the calls of every intact delivered file under integer keys that go on from
    delivery to delivery; returns the keys that each delivery brought."""
    wh, store = _wh(spark, root), _store(spark, "assign_call_keys")
    intact = wh.vcf_verdicts.where(F.col("integrity") == I.OK).select("snapshot", "member").distinct()
    return load_calls(store, "deliveries", C.calls_of_files(wh.lines, intact))


def check_calls(spark, root):
    """Splits the loaded calls into valid ones and a quarantine of those that break a rule; returns the latter's rules."""
    wh, store = _wh(spark, root), _store(spark, "check_calls")
    checked = store.stage("checked", Q.check_calls(wh.loaded_calls, wh.meta))
    store.publish({"calls_valid": checked.where(F.size("violations") == 0).drop("violations"),
                   "calls_quarantine": checked.where(F.size("violations") > 0)})
    return store.current("calls_quarantine").select("snapshot", "ena_run", "line_no", "violations")


def incremental_reports(spark, root):
    """Updates the daily lineage report with each delivery and then takes withdrawn runs out;
    returns the counts that every step changed."""
    wh, store = _wh(spark, root), _store(spark, "incremental_reports")
    report = LineageReport(store, store.stage("cohort", wh.eligible(after=R.DAILY_AFTER)), wh.defs)
    delivered = report.deliver(wh.members, wh.lines, "deliveries")
    return delivered.unionByName(report.withdraw(wh.table("blocked_runs"), "withdrawal"))


def stream_stage_outages(spark, root):
    """Follows the loader's event log as a stream and returns each stage's outages."""
    store, path = _store(spark, "stage_outages"), f"{root}/operation_log.parquet"
    # A pattern, since the stream's source takes a single file only that way.
    log = spark.readStream.schema(spark.read.parquet(path).schema).parquet(f"{root}/operation_log.parque[t]")
    start_outage_stream(log, store, store.path("_progress"), available_now=True).awaitTermination()
    return store.current(OUTAGES)
