"""Variant-call files (VCF): records from text lines, and the calling platform.

Input is the line table of decompressed ``.annot.vcf.gz`` members:
``snapshot, member, line_no, line``. Lines starting ``#`` are headers; the
rest are tab-separated records CHROM POS ID REF ALT QUAL FILTER INFO.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genowatch.functions.files import run_of_member

INT_PATTERN = r"^[+-]?[0-9]+$"
POSITIVE_INT_PATTERN = r"^[0-9]*[1-9][0-9]*$"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NULL_TOKENS = ("", ".", "NA")


def is_record(line: Column) -> Column:
    """True for a record line (not a ``#`` header line)."""
    return ~line.startswith("#")


def vcf_fields(line: Column) -> Column:
    """The tab-separated fields of a line."""
    return F.split(line, "\t")


def _field(fields: Column, i: int, extra_null: tuple[str, ...] = ()) -> Column:
    v = F.get(fields, i)
    return F.when(~v.isin(*NULL_TOKENS, *extra_null), v)


def integer_text(v: Column) -> Column:
    """Integer value of a text field; null unless it is an integer."""
    return F.when(v.rlike(INT_PATTERN), v.try_cast("int"))


def truncated_number(v: Column) -> Column:
    """Numeric text truncated toward zero (``49.7`` gives 49); null if not numeric."""
    return F.when(v.rlike(NUMBER_PATTERN), v.try_cast("double").try_cast("int"))


def scan_vcf(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per record line of every delivered file, re-deliveries included:
    ``snapshot, ena_run, line_no, chrom, pos, ref, alt, qual, filter, info``,
    behind the columns of ``lines`` named in ``keep``.
    Empty, ``.`` and ``NA`` fields are null, as is a QUAL of ``None``."""
    f = vcf_fields(F.col("line"))
    return (lines.where(is_record(F.col("line")))
            .select(*keep, "snapshot",
                    run_of_member("member").alias("ena_run"),
                    F.col("line_no").cast("int").alias("line_no"),
                    F.col("line"))
            .select(*keep, "snapshot", "ena_run", "line_no",
                    _field(f, 0).alias("chrom"),
                    integer_text(_field(f, 1)).alias("pos"),
                    _field(f, 3).alias("ref"),
                    _field(f, 4).alias("alt"),
                    truncated_number(_field(f, 5, ("None",))).alias("qual"),
                    _field(f, 6).alias("filter"),
                    _field(f, 7).alias("info")))


def info_keys(info: Column) -> Column:
    """Keys of the ``;``-separated INFO items (the text before ``=``); empty
    items, as left by a doubled or trailing ``;``, name no key."""
    items = F.filter(F.split(info, ";"), lambda x: x != F.lit(""))
    return F.transform(items, lambda x: F.substring_index(x, "=", 1))


def has_repeated_info_key(info: Column) -> Column:
    """True when an INFO text names one key twice."""
    keys = info_keys(info)
    return F.size(F.array_distinct(keys)) < F.size(keys)


def malformed_record(line: Column) -> Column:
    """True for a record line that makes its file corrupt: fewer than 8 fields,
    a POS that is not a positive integer, or an INFO key given twice."""
    f = vcf_fields(line)
    pos = F.get(f, 1)
    return ((F.size(f) < 8)
            | ~F.coalesce(pos.rlike(POSITIVE_INT_PATTERN), F.lit(False))
            | F.coalesce(has_repeated_info_key(F.get(f, 7)), F.lit(False)))


def detect_platform(lines: DataFrame) -> DataFrame:
    """Calling platform of each delivered file that has lines:
    ``nanopore_new`` when header line 3 names ``bam_to_vcf.py`` and the first
    record's INFO has ``MAJOR``; ``nanopore`` when only line 3 names it;
    otherwise (fewer than 3 lines included) ``default``."""
    line = F.col("line")
    # One number holds the line's place and, in its last bit, the flag: the
    # minimum of a number is kept in a hash table, that of a struct needs a sort.
    major = F.coalesce(F.get(vcf_fields(line), 7).contains("MAJOR"), F.lit(False)).cast("long")
    first_record = F.min(F.when(is_record(line), F.col("line_no").cast("long") * 2 + major))
    per_file = (lines.groupBy("snapshot", "member")
                .agg(F.max(F.when(F.col("line_no") == 3, line.contains("bam_to_vcf.py")))
                     .alias("nanopore"),
                     first_record.alias("first")))
    platform = (F.when(F.coalesce(F.col("nanopore"), F.lit(False)),
                       F.when(F.coalesce(F.col("first") % 2 == 1, F.lit(False)),
                              F.lit("nanopore_new")).otherwise(F.lit("nanopore")))
                .otherwise(F.lit("default")))
    return per_file.select("snapshot", run_of_member("member").alias("ena_run"),
                           platform.alias("platform"))
