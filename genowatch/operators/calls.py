"""Variant calls: INFO parsing, annotation and loss-of-function explosion, the
wide call table and the filtered call table.

A call is keyed by ``(ena_run, pos, ref, alt)``; ``pos`` is 1-based.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genowatch.sources.vcf import NUMBER_PATTERN, integer_text, info_keys, scan_vcf

CALL_KEY = ["ena_run", "pos", "ref", "alt"]

# Fields 2..16 of an ANN entry (the first, the allele, is dropped).
ANNOTATION_FIELDS = [
    "annotation", "annotation_impact", "gene_name", "gene_id", "feature_type",
    "feature_id", "transcript_biotype", "rank_", "hgvs_c", "hgvs_p",
    "cdna_pos__cdna_length", "cds_pos__cds_length", "aa_pos__aa_length",
    "distance", "errors_warnings_info",
]
# Annotation kinds left out of the wide call table.
FLANKING_ANNOTATIONS = ("upstream_gene_variant", "downstream_gene_variant")

COUNT_COLUMNS = ["count_ref_forward_base", "count_ref_reverse_base",
                 "count_alt_forward_base", "count_alt_reverse_base"]

PARSED_COLUMNS = ["qual", "dp", "af", "sb", *COUNT_COLUMNS, "hrun", "indel", "lof", "nmd",
                  "major", "ann"]

VCF_ALL_COLUMNS = [
    "ena_run", "chrom", "pos", "ref", "alt", "qual", "filter", "dp", "af", "sb",
    *COUNT_COLUMNS, "hrun", "indel", "lof", "nmd", "major", "ann_num",
    "annotation", "annotation_impact", "gene_name", "gene_id", "feature_type", "feature_id",
    "transcript_biotype", "rank_", "hgvs_c", "hgvs_p", "cdna_pos__cdna_length",
    "cds_pos__cds_length", "aa_pos__aa_length", "distance", "errors_warnings_info",
]


def _double_text(v: Column) -> Column:
    return F.when(v.rlike(NUMBER_PATTERN), v.try_cast("double"))


def parse_info(records: DataFrame) -> DataFrame:
    """Adds the typed INFO columns to scanned records, reading INFO by key so
    every platform layout parses alike. A row whose INFO repeats a key gets
    null in all parsed columns.

    The key-value map is built once per record in its own projection; the
    optimizer keeps that projection apart because the map is referenced by
    every parsed column and is not cheap, so the split and the key checks
    run once per record rather than once per column."""
    info = F.col("info")
    items = F.filter(F.split(info, ";"), lambda x: x != F.lit(""))
    keys = info_keys(info)
    # The value is everything after the first '='.
    values = F.transform(items, lambda x: F.when(F.instr(x, "=") > 0,
                                                 F.substr(x, F.instr(x, "=") + 1)))
    repeated = F.size(F.array_distinct(keys)) < F.size(keys)
    mapped = records.select(
        "*",
        F.when(~repeated, F.map_from_arrays(keys, values)).alias("_info"),
        F.when(~repeated, F.array_contains(keys, F.lit("INDEL"))).alias("_has_indel"))

    def get(k: str) -> Column:
        return F.element_at(F.col("_info"), F.lit(k))

    dp4 = F.split(get("DP4"), ",")
    indel_value = get("INDEL")
    has_indel = F.coalesce(F.col("_has_indel"), F.lit(False))
    indel = (F.when(~has_indel, F.lit(None).cast("boolean"))
             .when(indel_value.isNull() | (indel_value == ""), F.lit(True))
             .when(_double_text(indel_value) == 0, F.lit(False))
             .otherwise(F.lit(True)))
    return mapped.select(
        *[F.col(f"`{c}`") for c in records.columns],
        integer_text(get("DP")).alias("dp"),
        _double_text(get("AF")).alias("af"),
        integer_text(get("SB")).alias("sb"),
        *[integer_text(F.get(dp4, i)).alias(c) for i, c in enumerate(COUNT_COLUMNS)],
        integer_text(get("HRUN")).alias("hrun"),
        indel.alias("indel"),
        get("LOF").alias("lof"),
        get("NMD").alias("nmd"),
        integer_text(get("MAJOR")).alias("major"),
        get("ANN").alias("ann"),
    )


def calls_of_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parsed records of the listed ``files`` (``snapshot, member``, no repeats).

    The records are parsed before they meet the list, and the join is an inner
    one, which the optimizer leaves where it is: where the list is too long to
    broadcast, parsed columns cross the network and the raw lines don't."""
    parsed = parse_info(scan_vcf(lines, "member")).drop("info")
    return parsed.join(files.select("snapshot", "member"), ["snapshot", "member"]).drop("member")


def parse_calls(records: DataFrame) -> DataFrame:
    """Typed call columns of every record line, with the line's snapshot and
    number."""
    return parse_info(records).select("snapshot", "line_no", *CALL_KEY, *PARSED_COLUMNS)


def annotation_entries(calls: DataFrame) -> DataFrame:
    """One row per comma-separated ANN entry of each call (null or empty ANN
    gives none), ``ann_num`` its 1-based ordinal; the 15 fields after the
    allele are text, empty ones null."""
    entries = F.when(F.col("ann").isNotNull() & (F.col("ann") != ""), F.split("ann", ","))
    exploded = calls.select("*", F.posexplode(entries).alias("_i", "_entry"))
    parts = F.split(F.col("_entry"), r"\|")
    fields = [F.get(parts, i + 1) for i in range(len(ANNOTATION_FIELDS))]
    return exploded.select(
        *calls.columns,
        (F.col("_i") + 1).cast("int").alias("ann_num"),
        *[F.when(f != "", f).alias(name) for f, name in zip(fields, ANNOTATION_FIELDS)],
    )


def _pair(text: Column, i: int) -> Column:
    return integer_text(F.get(F.split(text, "/"), i))


def explode_annotations(calls: DataFrame) -> DataFrame:
    """Annotation entries with typed positions: each ``a/b`` field split into
    two integers and ``distance`` an integer."""
    e = annotation_entries(calls.select("snapshot", "line_no", *CALL_KEY, "ann"))
    return e.select(
        "snapshot", "line_no", *CALL_KEY, "ann_num", *ANNOTATION_FIELDS[:10],
        _pair(F.col("cdna_pos__cdna_length"), 0).alias("cdna_pos"),
        _pair(F.col("cdna_pos__cdna_length"), 1).alias("cdna_length"),
        _pair(F.col("cds_pos__cds_length"), 0).alias("cds_pos"),
        _pair(F.col("cds_pos__cds_length"), 1).alias("cds_length"),
        _pair(F.col("aa_pos__aa_length"), 0).alias("aa_pos"),
        _pair(F.col("aa_pos__aa_length"), 1).alias("aa_length"),
        integer_text(F.col("distance")).alias("distance"),
        "errors_warnings_info",
    )


def explode_lof(calls: DataFrame) -> DataFrame:
    """One row per comma-separated loss-of-function entry, kept as written;
    empty pieces give no row."""
    return (calls.where(F.col("lof").isNotNull())
            .select("snapshot", "line_no", *CALL_KEY, F.explode(F.split("lof", ",")).alias("lof"))
            .where(F.col("lof") != ""))


def build_vcf_all(calls: DataFrame, keep_line: bool = False) -> DataFrame:
    """The wide call table: each call beside each of its annotation entries,
    except up- and downstream ones; ``ann_num`` keeps its ordinal from before
    that drop, and a call with no other entry has no row. ``calls`` are the
    parsed records of the files to load."""
    cols = ["ena_run", "chrom", "pos", "ref", "alt", "filter", *PARSED_COLUMNS, "snapshot", "line_no"]
    e = annotation_entries(calls.select(*cols))
    e = e.where(~F.coalesce(F.col("annotation").isin(*FLANKING_ANNOTATIONS), F.lit(False)))
    out = e.select(*VCF_ALL_COLUMNS[:-2],
                   integer_text(F.col("distance")).alias("distance"),
                   "errors_warnings_info", "snapshot", "line_no")
    return out if keep_line else out.drop("snapshot", "line_no")


def filter_calls(vcf_all: DataFrame, min_af: float = 0.1) -> DataFrame:
    """Calls with ``af >= min_af`` (null af dropped), one row per call key:
    the row with the lowest ``ann_num`` (then the earliest line)."""
    order = [F.col("ann_num").asc()]
    if "line_no" in vcf_all.columns:
        order.append(F.col("line_no").asc())
    w = Window.partitionBy(*CALL_KEY).orderBy(*order)
    return (vcf_all.where(F.col("af") >= F.lit(float(min_af)))
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .select(*VCF_ALL_COLUMNS))


def confident_calls(vcf: DataFrame, af: float = 0.5) -> DataFrame:
    """Calls confidently present: ``af > 0.5`` or flagged major; with one of
    the two null, the other decides."""
    return vcf.where(F.coalesce(F.col("af") > F.lit(float(af)), F.lit(False))
                     | F.coalesce(F.col("major") == 1, F.lit(False)))
