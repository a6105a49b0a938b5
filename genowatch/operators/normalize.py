"""Normalized (second-generation) table shapes: integer-keyed calls and
metadata split into run, extension and dimension tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genowatch.functions.joins import join_dimension
from genowatch.functions.keys import dense_keys
from genowatch.operators.calls import CALL_KEY, COUNT_COLUMNS, FLANKING_ANNOTATIONS, explode_annotations, explode_lof
from genowatch.operators.metadata import HUMAN, canonical_country


def call_keys(calls: DataFrame, existing_keys: DataFrame | None = None) -> DataFrame:
    """``key, ena_run, pos, ref, alt`` for every distinct call key. Keys already
    in ``existing_keys`` are reused; new ones are dense in key order from
    ``max(key) + 1`` (0 when there are none). Calls with a null key part are
    left out."""
    distinct = (calls.select(*CALL_KEY).where(F.col("pos").isNotNull() & F.col("ref").isNotNull()
                                              & F.col("alt").isNotNull()).distinct())
    if existing_keys is None:
        return dense_keys(distinct, CALL_KEY).select("key", *CALL_KEY)
    known = existing_keys.select("key", *CALL_KEY)
    fresh = distinct.join(known, CALL_KEY, "left_anti")
    start = F.coalesce(known.select(F.max("key") + 1).scalar(), F.lit(0))
    reused = known.join(distinct, CALL_KEY, "left_semi")
    return (reused.select("key", *CALL_KEY)
            .unionByName(dense_keys(fresh, CALL_KEY, start=start).select("key", *CALL_KEY)))


def distinct_calls(calls: DataFrame, min_af: float = 0.1) -> DataFrame:
    """One line per call key, the one that the wide call table's filter takes: of those with a frequency of at least
    ``min_af`` the one whose first annotation that counts stands earliest, then the first line."""
    counts = F.transform(F.split("ann", ","), lambda e: ~F.coalesce(F.get(F.split(e, r"\|"), 1).isin(*FLANKING_ANNOTATIONS), F.lit(False)))
    first = F.nullif(F.array_position(counts, True), F.lit(0))
    w = Window.partitionBy(*CALL_KEY).orderBy(F.coalesce(F.col("af") >= F.lit(min_af), F.lit(False)).desc(), first.asc_nulls_last(), "snapshot", "line_no")
    return calls.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def normalize_calls(calls: DataFrame, existing_keys: DataFrame | None = None) -> dict[str, DataFrame]:
    """Splits parsed calls, one line per call key, into ``vcf_key``, ``vcf``
    (``ann_num`` is the number of a call's annotation entries), ``annotation``
    and ``vcf_lof``, all keyed by the integer ``key``. Each table reads
    ``calls``, so stage them first."""
    keys = call_keys(calls, existing_keys)
    keyed = calls.join(keys, CALL_KEY)
    n_ann = F.when(F.col("ann").isNotNull() & (F.col("ann") != ""),
                   F.size(F.split("ann", ","))).otherwise(F.lit(0))
    vcf = keyed.select("key", "qual", "dp", "af", "sb", *COUNT_COLUMNS, "hrun", "indel", "nmd",
                       (F.col("major") != 0).alias("major"), n_ann.cast("int").alias("ann_num"))
    ann = (explode_annotations(calls).join(keys, CALL_KEY)
           .drop("snapshot", "line_no", *CALL_KEY, "ann_num"))
    lof = explode_lof(calls).join(keys, CALL_KEY).select("key", "lof")
    return {"vcf_key": keys, "vcf": vcf, "annotation": ann.select("key", *[c for c in ann.columns if c != "key"]),
            "vcf_lof": lof}


# Dimension tables of the normalized metadata and the columns they hold.
DIMENSIONS = {
    "host": ("host_id", ["clean_host", "host_tax_id"]),
    "instrument": ("instrument_id", ["instrument_platform", "instrument_model"]),
    "library": ("library_id", ["library_layout", "library_source", "library_selection",
                               "library_strategy"]),
    "collector": ("collector_id", ["broker_name", "collected_by", "center_name"]),
}


def filtered_calls(tables: Mapping[str, DataFrame], min_af: float = 0.1) -> DataFrame:
    """Calls of the normalized tables that the reports count: frequency at
    least ``min_af`` and an annotation other than an up- or downstream one."""
    annotated = (tables["annotation"].where(~F.coalesce(F.col("annotation").isin(*FLANKING_ANNOTATIONS), F.lit(False)))
                 .select("key"))
    return (tables["vcf"].where(F.col("af") >= F.lit(min_af)).select("key", "af", F.col("major").cast("int").alias("major"))
            .join(annotated, "key", "left_semi").join(tables["vcf_key"], "key").drop("key"))


def distinct_runs(meta: DataFrame) -> DataFrame:
    """One row per run of the cleaned metadata: of several, the smallest by
    collection date, country and host, then by all other columns, so that
    every reader gets the same one."""
    first = ["clean_collection_date", "clean_country", "clean_host"]
    order = [F.col(c).asc_nulls_last() for c in [*first, *[c for c in meta.columns if c not in first]]]
    w = Window.partitionBy("ena_run").orderBy(*order)
    return (meta.where(F.col("ena_run").isNotNull())
            .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn"))


def cohort(tables: Mapping[str, DataFrame], aliases: DataFrame) -> DataFrame:
    """Human runs of the normalized tables with a valid collection date and a
    known country: ``ena_run, country, collection_date``."""
    humans = tables["host"].where(F.col("clean_host") == HUMAN).select("host_id")
    runs = tables["metadata"].where(F.col("collection_date_valid") & F.col("country").isNotNull())
    runs = join_dimension(runs, humans, "host_id", "left_semi")
    runs = runs.select("ena_run", F.col("country").alias("clean_country"), "collection_date")
    return canonical_country(runs, aliases).where(F.col("country").isNotNull()).select("ena_run", "country", "collection_date")


def normalize_metadata(runs: DataFrame) -> dict[str, DataFrame]:
    """Splits the rows of :func:`distinct_runs` into ``metadata``,
    ``metaextension`` and four dimension tables with 1-based integer ids in
    value order. Dimension values are matched null-safely. Each table reads
    ``runs``, so stage them first."""
    out: dict[str, DataFrame] = {}
    keyed = runs
    for name, (id_col, cols) in DIMENSIONS.items():
        dim = dense_keys(runs.select(*cols).distinct(), cols, key_col=id_col, start=1)
        out[name] = dim.select(id_col, *cols)
        # One platform or host holds most runs, so the value tuple is matched
        # through a dimension join on an exact text key: the JSON of the tuple
        # keeps nulls apart from every value, which gives null-safe equality.
        key = F.to_json(F.struct(*cols))
        keyed = join_dimension(keyed.withColumn("_dim_key", key),
                               dim.select(key.alias("_dim_key"), id_col), "_dim_key", "left"
                               ).drop("_dim_key")
    out["metadata"] = keyed.select(
        "ena_run", F.col("clean_collection_date").alias("collection_date"),
        F.col("clean_collection_date").isNotNull().alias("collection_date_valid"),
        F.col("clean_country").alias("country"), "host_id", "host_sex", "instrument_id",
        "sample_accession", "study_accession", "experiment_accession")
    out["metaextension"] = keyed.select(
        "ena_run", "description", "fastq_ftp", "isolate", "sample_capture_status", "strain",
        "checklist", "base_count", "library_name", "library_id", "first_created", "first_public",
        "collector_id", F.col("country").alias("country_raw"))
    return out
