"""Warehouse jobs with side effects: loading deliveries, full refreshes of
curated tables and the daily classification and report stages.

Every job writes through :class:`~genowatch.plans.store.Store`, so a retried
job overwrites its own partial output instead of duplicating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genowatch.functions.batches import small_batches
from genowatch.functions.files import COVERAGE_SUFFIX, VCF_SUFFIX
from genowatch.functions.joins import join_dimension
from genowatch.operators import calls as C
from genowatch.operators import coverage as CV
from genowatch.operators import integrity as I
from genowatch.operators import lineage as L
from genowatch.operators import metadata as M
from genowatch.operators import normalize as N
from genowatch.operators import reports as R
from genowatch.operators import summary as U
from genowatch.operators.loads import blocklist
from genowatch.plans.store import EmptyInputError, Store
from genowatch.plans.warehouse import Warehouse
from genowatch.sources.archives import delivered_files
from genowatch.sources.tar_archives import archive_contents, delivery_tables

VCF_LEDGER, COV_LEDGER = "unique_vcf", "unique_cov"


def pending_files(members: DataFrame, suffix: str, kind: str, ledger: DataFrame | None,
                  blocked_lines: DataFrame, load_id: str | None = None) -> DataFrame:
    """Delivered members of one kind whose run is neither blocked nor in the
    ledger for that kind (whatever its integrity). Ledger rows of the current
    ``load_id`` are ignored, so a retried load does not skip its own runs."""
    files = delivered_files(members, suffix)
    files = files.join(blocklist(blocked_lines), "ena_run", "left_anti")
    if ledger is not None:
        seen = ledger.where(F.col("file_kind") == kind)
        if load_id is not None and "load_id" in ledger.columns:
            seen = seen.where(~F.col("load_id").eqNullSafe(load_id))
        files = files.join(seen.select("ena_run").distinct(), "ena_run", "left_anti")
    return files


def _ledger_rows(verdicts: DataFrame, kind: str) -> DataFrame:
    return verdicts.select(F.current_timestamp().alias("insertion_ts"), "ena_run", "snapshot",
                           "integrity", F.lit(kind).alias("file_kind"))


def vcf_load(members: DataFrame, lines: DataFrame, ledger: DataFrame | None, blocked_lines: DataFrame,
             load_id: str | None = None, store: Store | None = None) -> tuple[DataFrame, DataFrame]:
    """Verdicts of the pending variant-call files and the wide call rows of
    the intact ones (earliest delivery per run). With a ``store`` the verdicts
    are staged once, so the pass over the lines that judges every file is not
    repeated for the facts and again for the ledger."""
    pending = pending_files(members, VCF_SUFFIX, "vcf", ledger, blocked_lines, load_id)
    # Deliveries without a pending file are left out before anything is parsed;
    # their number is that of delivery dates, so the list is always short.
    lines = lines.join(F.broadcast(pending.select("snapshot").distinct()), "snapshot", "left_semi")
    # Per-file statistics are reduced map-side, and only the per-file rows meet
    # the pending files: no line is shuffled for them.
    verdicts = I.vcf_integrity(pending.select("archive", "member", "size_bytes", "readable"),
                               lines, with_code=False)
    if store is not None:
        verdicts = store.stage("vcf_verdicts", verdicts)
    return verdicts, C.build_vcf_all(C.calls_of_files(lines, I.intact_files(verdicts)))


def coverage_load(members: DataFrame, coverage_files: DataFrame, ledger: DataFrame | None,
                  blocked_lines: DataFrame, load_id: str | None = None,
                  below: int = 100, store: Store | None = None) -> tuple[DataFrame, DataFrame]:
    """Verdicts of the pending depth files and the sparse rows of the intact
    ones (earliest delivery per run); verdicts are staged as in
    :func:`vcf_load`."""
    pending = pending_files(members, COVERAGE_SUFFIX, "cov", ledger, blocked_lines, load_id)
    coverage_files = coverage_files.join(F.broadcast(pending.select("snapshot").distinct()), "snapshot", "left_semi")
    verdicts = I.coverage_integrity(pending.select("archive", "member", "size_bytes", "readable"),
                                    coverage_files)
    if store is not None:
        verdicts = store.stage("cov_verdicts", verdicts)
    return verdicts, CV.sparse_coverage(coverage_files, I.intact_files(verdicts), below)


def _combined_ledger(prior: DataFrame | None, store: Store, name: str) -> DataFrame | None:
    parts = [p.select(*Store.LEDGER_COLUMNS, F.lit(None).cast("string").alias("load_id"))
             for p in [prior] if p is not None]
    own = store.ledger(name)
    if own is not None:
        parts.append(own.select(*Store.LEDGER_COLUMNS, F.col("load_id").cast("string")))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_vcf_archives(spark: SparkSession, members: DataFrame, lines: DataFrame,
                        prior_ledger: DataFrame | None, blocked_lines: DataFrame, store: Store,
                        load_id: str) -> DataFrame:
    """Loads newly delivered variant-call files: appends the wide call rows of
    intact files, then one ledger row per judged file. Runs already in the
    ledger (the prior one or the store's) and blocked runs are skipped, so
    rerunning the same delivery adds nothing."""
    ledger = _combined_ledger(prior_ledger, store, VCF_LEDGER)
    verdicts, facts = vcf_load(members, lines, ledger, blocked_lines, load_id, store)
    store.append_load(load_id, {"vcf_all": facts}, VCF_LEDGER, _ledger_rows(verdicts, "vcf"))
    return loaded_ledger(store, VCF_LEDGER, load_id)


def ingest_coverage_archives(spark: SparkSession, members: DataFrame, coverage_files: DataFrame,
                             prior_ledger: DataFrame | None, blocked_lines: DataFrame, store: Store,
                             load_id: str) -> DataFrame:
    """Loads newly delivered depth files: appends sparse rows (depth below
    100) of intact files, then one ledger row per judged file."""
    ledger = _combined_ledger(prior_ledger, store, COV_LEDGER)
    verdicts, facts = coverage_load(members, coverage_files, ledger, blocked_lines, load_id,
                                    store=store)
    store.append_load(load_id, {"cov": facts}, COV_LEDGER, _ledger_rows(verdicts, "cov"))
    return loaded_ledger(store, COV_LEDGER, load_id)


def loaded_ledger(store: Store, name: str, load_id: str) -> DataFrame:
    """Ledger rows written by the effective attempt of one load."""
    led = store.ledger(name)
    return led.where(F.col("load_id") == load_id).select("ena_run", "snapshot", "integrity")


def refresh_run_metadata(raw: DataFrame, store: Store) -> DataFrame:
    """Replaces the cleaned metadata table from the raw run report. An empty
    report fails before anything is written, keeping the old table. Returns
    the row counts of the refresh (raw, cleaned)."""
    if raw.isEmpty():
        raise EmptyInputError("the run report is empty; the metadata table is kept")
    store.publish({"meta": M.clean_metadata(raw)})
    return U.table_counts({"run_metadata": raw, "meta": store.current("meta")})


def refresh_case_counts(case_counts: DataFrame, countries: DataFrame, store: Store) -> DataFrame:
    """Replaces the weekly cases-and-deaths table whole."""
    store.publish({"ecdc_covid_country_weekly": R.weekly_cases(case_counts, countries)})
    return store.current("ecdc_covid_country_weekly")


def refresh_lineage_defs(raw: DataFrame, store: Store) -> DataFrame:
    """Replaces the lineage definition table whole."""
    store.publish({"lineage_def": L.lineage_definitions(raw)}, )
    return store.current("lineage_def")


def classify_runs(wh: Warehouse, store: Store) -> DataFrame:
    """Daily classification stage: filters the wide call table, assigns every
    run one lineage and records per-table run counts; the three tables are
    published together, only after all of them are written."""
    vcf = filtered_calls(wh)
    lineage = L.lineage_assignment(vcf, wh.meta, wh.defs)
    store.publish({"vcf": vcf, "lineage": lineage,
                   "unique_ena_run_summary": U.run_summary(vcf, wh.cov, wh.meta)})
    return store.current("lineage")


def checkpointed(df: DataFrame) -> DataFrame:
    """Cuts lineage at a shared reliable checkpoint when the session names one,
    so a lost executor does not recompute the whole parse."""
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df


def filtered_calls(wh: Warehouse) -> DataFrame:
    """The warehouse's filtered calls with lineage cut: already written when
    the warehouse stages its tables, else checkpointed here."""
    return wh.vcf if wh.stages("vcf") else checkpointed(wh.vcf)


def report_tables(wh: Warehouse, vcf: DataFrame | None = None,
                  store: Store | None = None) -> dict[str, DataFrame]:
    """The filtered calls, the lineage chain, the run summary and the report
    tables, as one set to publish. With a ``store`` the matches and the
    lineage table, which four of the tables read, are staged once."""
    vcf = vcf if vcf is not None else wh.vcf
    matches = L.lineage_matches(vcf, wh.defs)
    if store is not None:
        matches = store.stage("lineage0", matches)
    return {"vcf": vcf, "lineage0": matches, **run_reports(wh, vcf, matches, store)}


def run_reports(wh: Warehouse, called: DataFrame, matches: DataFrame, store: Store | None = None) -> dict[str, DataFrame]:
    """The report tables that need no calls, only the runs that have some
    (``ena_run`` in ``called``) and their lineage ``matches``."""
    lineage = L.lineage_assignment(called, wh.meta, wh.defs, matches)
    if store is not None:
        lineage = store.stage("lineage", lineage)
    eligible_daily = wh.eligible(after=R.DAILY_AFTER)
    eligible_weekly = wh.eligible(after=R.WEEKLY_AFTER)
    weekly = R.weekly_samples(eligible_weekly)
    return {
        "lineage_base": L.lineage_base(matches),
        "lineage": lineage,
        "unique_ena_run_summary": U.run_summary(called, wh.cov, wh.meta),
        "app_country_samples": R.country_samples(wh.eligible()),
        "app_lineage": R.lineage_share(eligible_daily, lineage),
        "app_lineage_def_description": L.lineage_descriptions(wh.defs),
        "app_new_cases": R.new_cases(weekly, wh.cases),
        "app_variants_weekly": R.variants_weekly(eligible_weekly, lineage),
        "app_worldplot_data": wh.weekly_samples,
    }


def refresh_reports(wh: Warehouse, store: Store) -> DataFrame:
    """Daily stage after new files arrive: rebuilds and publishes the filtered
    calls, the lineage chain, the run summary and the report tables together.
    Returns the row count of every published table."""
    vcf = filtered_calls(wh)
    tables = report_tables(wh, vcf, store)
    store.publish(tables)
    return U.table_counts({name: store.current(name) for name in tables})


# Tables that hold rows of single runs, with the name of their count in a withdrawal's report.
RUN_TABLES = {"vcf_all": "vcf_rows", "cov": "cov_rows", "meta": "meta_rows"}


def withdraw_runs(blocked_lines: DataFrame, store: Store) -> DataFrame:
    """Takes the listed runs out of the store's call, coverage and metadata
    tables and publishes the three anew together. Returns one row per listed
    run with the number of rows removed from each, 0 where it had none; once
    they are gone, the same list removes nothing."""
    listed = store.stage("listed_runs", blocklist(blocked_lines))
    report, kept = listed, {}
    for name, counted in RUN_TABLES.items():
        table = store.current(name)
        removed = join_dimension(table.select("ena_run"), listed, "ena_run", "left_semi")
        report = report.join(removed.groupBy("ena_run").agg(F.count(F.lit(1)).alias(counted)), "ena_run", "left")
        kept[name] = join_dimension(table, listed, "ena_run", "left_anti")
    report = report.fillna(0, list(RUN_TABLES.values()))
    store.publish({**kept, "withdrawn_runs": report})
    return store.current("withdrawn_runs")


def normalized_reports(tables: dict[str, DataFrame], defs: DataFrame, aliases: DataFrame, cases: DataFrame,
                       store: Store) -> DataFrame:
    """Builds and publishes the report tables from the normalized run, host and
    call tables alone; returns the daily lineage share."""
    vcf = store.stage("calls", N.filtered_calls(tables))
    eligible = store.stage("cohort", N.cohort(tables, aliases))
    lineage = store.stage("lineage", L.lineage_assignment(vcf, tables["metadata"], defs))
    recent = eligible.where(F.col("collection_date") > F.lit(R.WEEKLY_AFTER))
    weekly = R.weekly_samples(recent)
    store.publish({
        "app_lineage": R.lineage_share(eligible.where(F.col("collection_date") > F.lit(R.DAILY_AFTER)), lineage),
        "app_country_samples": R.country_samples(eligible),
        "app_new_cases": R.new_cases(weekly, cases),
        "app_variants_weekly": R.variants_weekly(recent, lineage),
        "app_worldplot_data": weekly,
    })
    return store.current("app_lineage")


def ingest_raw_archives(spark: SparkSession, folder: str, store: Store) -> DataFrame:
    """Unpacks every archive in ``folder`` once and publishes the member list, call lines and depth lists
    that the other jobs read. Returns what each archive held: members, damaged call and
    depth files, text lines and numeric depths."""
    with small_batches(spark, 1):
        contents = store.stage("contents", archive_contents(spark, folder))
    store.publish(delivery_tables(contents))
    named = F.col("member") != ""
    damaged = ~F.col("readable") & (F.col("member").endswith(VCF_SUFFIX) | F.col("member").endswith(COVERAGE_SUFFIX))
    return contents.groupBy("archive").agg(
        F.count_if(named).alias("n_members"), F.count_if(damaged).alias("n_damaged"),
        F.sum(F.coalesce(F.array_size("lines"), F.lit(0)).cast("long")).alias("n_lines"),
        F.sum("n_depths").alias("n_depths"))
