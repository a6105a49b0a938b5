"""The warehouse's derived tables over one folder of input tables.

Input tables are Parquet files named ``<table>.parquet`` under one root:

* ``vcf_lines``, ``archive_members``, ``coverage_files`` -- deliveries;
* ``run_metadata``, ``case_counts``, ``lineage_defs`` -- curated inputs;
* ``countries``, ``country_aliases``, ``blocked_runs``, ``load_ledger``,
  ``operation_log``, ``mutation_searches`` -- lookups and logs.

``Warehouse`` builds each derived table lazily, once, as a DataFrame over
those files; nothing is computed until an action runs, so Catalyst sees each
query whole and prunes columns and pushes filters into the Parquet scans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genowatch.operators import calls as C
from genowatch.operators import coverage as CV
from genowatch.operators import integrity as I
from genowatch.operators import lineage as L
from genowatch.operators import metadata as M
from genowatch.operators import reports as R
from genowatch.operators import search as S
from genowatch.plans.store import session_store_root

INPUT_TABLES = ("vcf_lines", "archive_members", "coverage_files", "run_metadata", "case_counts",
                "lineage_defs", "countries", "country_aliases", "blocked_runs", "load_ledger",
                "operation_log", "mutation_searches")

# The search asked for by the standard report: two changes in, one out.
REPORT_INCLUDED = ("p.Asn501Tyr", "p.Asp614Gly")
REPORT_EXCLUDED = ("p.Glu484Lys",)


# What the lineage chain, the mutation search and the cohort read of the shared tables.
LINEAGE_CALLS = ("ena_run", "pos", "ref", "alt", "af", "major")
SEARCH_CALLS = ("ena_run", "gene_name", "hgvs_p")
COHORT = ("ena_run", "clean_host", "clean_country", "clean_collection_date")


class Warehouse:
    """Derived tables of one input folder. Each attribute is a DataFrame.

    ``stage`` names tables that a job reads several times (``vcf``, ``cov`` or
    ``meta``) with the columns it needs, None for all. Each is written once as
    Parquet under the session's shared checkpoint folder and read back, so the
    deliveries are parsed once, and a lost executor recomputes from the staged
    files. A job that publishes its results calls :meth:`release` afterwards."""

    def __init__(self, spark: SparkSession, root: str, today: dt.date | None = None,
                 stage: Mapping[str, Sequence[str] | None] | None = None,
                 loaded_vcf_all: DataFrame | None = None, loaded_cov: DataFrame | None = None,
                 loaded_meta: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.today = today
        self._stage = dict(stage or {})
        self._stage_root = session_store_root(spark, "stage") if stage else None
        # Loaded tables replace the ones derived from the raw deliveries.
        self._loaded_vcf_all = loaded_vcf_all
        self._loaded_cov = loaded_cov
        self._loaded_meta = loaded_meta

    def stages(self, name: str) -> bool:
        """True when the table is written once and read back."""
        return name in self._stage

    def release(self) -> None:
        """Removes the staged tables, which this object wrote itself; nothing
        built from them can be read afterwards."""
        if self._stage_root is not None:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._stage_root)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def _staged(self, name: str, df: DataFrame) -> DataFrame:
        if name not in self._stage:
            return df
        path = f"{self._stage_root}/{name}"
        df.select(*(self._stage[name] or df.columns)).write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    # --- inputs -----------------------------------------------------------
    @cached_property
    def members(self) -> DataFrame:
        return self.table("archive_members")

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("vcf_lines")

    @cached_property
    def coverage_files(self) -> DataFrame:
        return self.table("coverage_files")

    @cached_property
    def raw_meta(self) -> DataFrame:
        return self.table("run_metadata")

    @cached_property
    def aliases(self) -> DataFrame:
        return self.table("country_aliases")

    @cached_property
    def countries(self) -> DataFrame:
        return self.table("countries")

    # --- calls ------------------------------------------------------------
    @cached_property
    def vcf_verdicts(self) -> DataFrame:
        return I.vcf_integrity(self.members, self.lines, with_code=False)

    @cached_property
    def intact_vcf(self) -> DataFrame:
        return I.intact_files(self.vcf_verdicts)

    @cached_property
    def loaded_calls(self) -> DataFrame:
        """Parsed records of the intact, counting delivery of every run."""
        return C.calls_of_files(self.lines, self.intact_vcf)

    @cached_property
    def vcf_all_lines(self) -> DataFrame:
        if self._loaded_vcf_all is not None:
            return self._loaded_vcf_all.select(*C.VCF_ALL_COLUMNS)
        return C.build_vcf_all(self.loaded_calls, keep_line=True)

    @cached_property
    def vcf_all(self) -> DataFrame:
        return self.vcf_all_lines.select(*C.VCF_ALL_COLUMNS)

    @cached_property
    def vcf(self) -> DataFrame:
        return self._staged("vcf", C.filter_calls(self.vcf_all_lines))

    # --- coverage ---------------------------------------------------------
    @cached_property
    def cov_verdicts(self) -> DataFrame:
        return I.coverage_integrity(self.members, self.coverage_files)

    @cached_property
    def cov(self) -> DataFrame:
        if self._loaded_cov is not None:
            return self._loaded_cov.select("ena_run", "pos", "coverage")
        return self._staged("cov", CV.sparse_coverage(self.coverage_files,
                                                      I.intact_files(self.cov_verdicts)))

    @cached_property
    def low_codons(self) -> DataFrame:
        return CV.low_coverage_codons(self.cov)

    # --- metadata and lineages ---------------------------------------------
    @cached_property
    def meta(self) -> DataFrame:
        if self._loaded_meta is not None:
            return self._loaded_meta
        return self._staged("meta", M.clean_metadata(self.raw_meta))

    @cached_property
    def defs(self) -> DataFrame:
        return L.lineage_definitions(self.table("lineage_defs"))

    @cached_property
    def matches(self) -> DataFrame:
        return L.lineage_matches(self.vcf, self.defs)

    @cached_property
    def lineage(self) -> DataFrame:
        return L.lineage_assignment(self.vcf, self.meta, self.defs, self.matches)

    def eligible(self, after=None, before=None) -> DataFrame:
        return M.eligible_samples(self.meta, self.aliases, after=after, before=before)

    @cached_property
    def cases(self) -> DataFrame:
        return R.weekly_cases(self.table("case_counts"), self.countries)

    # --- reports ------------------------------------------------------------
    @cached_property
    def lineage_share(self) -> DataFrame:
        return R.lineage_share(self.eligible(after=R.DAILY_AFTER), self.lineage)

    @cached_property
    def samples_daily(self) -> DataFrame:
        return R.samples_daily(self.eligible(after=R.DAILY_AFTER))

    @cached_property
    def weekly_counts(self) -> DataFrame:
        """Samples per country and week after the weekly cut-off, no upper bound."""
        return R.weekly_samples(self.eligible(after=R.WEEKLY_AFTER))

    @cached_property
    def weekly_samples(self) -> DataFrame:
        before = F.lit(self.today) if self.today else F.current_date()
        return R.weekly_samples(self.eligible(after=R.WEEKLY_AFTER, before=before))

    @cached_property
    def variants_weekly(self) -> DataFrame:
        return R.variants_weekly(self.eligible(after=R.WEEKLY_AFTER), self.lineage)

    @cached_property
    def country_samples(self) -> DataFrame:
        return R.country_samples(self.eligible())

    @cached_property
    def new_cases(self) -> DataFrame:
        return R.new_cases(self.weekly_counts, self.cases)

    # --- search -------------------------------------------------------------
    @cached_property
    def aa(self) -> DataFrame:
        return S.aa_mutations(self.vcf, self.eligible())

    def search_samples(self, included=REPORT_INCLUDED, excluded=REPORT_EXCLUDED) -> DataFrame:
        return S.custom_variant_samples(self.aa, included, excluded)

    def search_covered(self, included=REPORT_INCLUDED, excluded=REPORT_EXCLUDED) -> DataFrame:
        return S.custom_variant_covered(self.search_samples(included, excluded), self.low_codons,
                                        included, excluded)

    @cached_property
    def search_background(self) -> DataFrame:
        """Daily samples per country that a search's timeline is drawn against."""
        return R.samples_daily(self.eligible(after=R.SEARCH_BACKGROUND_AFTER))

    def search_timeline(self, included=REPORT_INCLUDED, excluded=REPORT_EXCLUDED) -> DataFrame:
        return S.custom_variant_timeline(self.search_covered(included, excluded), self.search_background)

    def lineage_names(self) -> list[str]:
        """Lineage labels for pivoted reports, placeholders last. The list is
        bounded by the curated definition table, not by the data."""
        names = [r[0] for r in self.defs.select("variant_id").distinct()
                 .orderBy("variant_id").collect()]
        return names + list(L.PLACEHOLDERS)
