"""Key and domain rules: rows that break a rule are quarantined with the
names of the rules they break.

A rule is a name and a column expression that is true when a row breaks it
(enumerations, required values, maximum text lengths, keys that must occur
once). Foreign keys need the referenced table and are checked by a join to
its distinct keys, joined as a dimension so a value shared by most rows (one
host, one platform) never gathers them in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genowatch.functions.joins import join_dimension

# Allowed values of the enumerated metadata columns.
INSTRUMENT_PLATFORMS = ("ILLUMINA", "OXFORD_NANOPORE", "ION_TORRENT", "PACBIO_SMRT", "BGISEQ",
                        "CAPILLARY", "LS454", "DNBSEQ")
LIBRARY_LAYOUTS = ("PAIRED", "SINGLE")


@dataclass(frozen=True)
class Rule:
    """A named row rule; ``broken`` is true for a row that breaks it."""

    name: str
    broken: Column


@dataclass(frozen=True)
class ForeignKey:
    """``columns`` of the checked rows must occur as ``referenced_columns`` of
    ``referenced`` (rows with a null key part are not checked)."""

    name: str
    columns: tuple[str, ...]
    referenced: DataFrame
    referenced_columns: tuple[str, ...]


def one_of(name: str, col: str, allowed: Sequence[str]) -> Rule:
    """``col`` must be one of ``allowed``; a null breaks the rule too."""
    return Rule(name, ~F.coalesce(F.col(col).isin(*allowed), F.lit(False)))


def required(name: str, col: str) -> Rule:
    """``col`` must not be null."""
    return Rule(name, F.col(col).isNull())


def max_length(name: str, col: str, n: int) -> Rule:
    """Text no longer than ``n`` characters (null passes)."""
    return Rule(name, F.coalesce(F.length(col) > n, F.lit(False)))


def unique(name: str, *cols: str) -> Rule:
    """The non-null key ``cols`` occurs once; every copy of a repeated key
    breaks the rule. The count is a window per key, so no key is gathered
    with others."""
    key_present = F.lit(True)
    for c in cols:
        key_present = key_present & F.col(c).isNotNull()
    n = F.count(F.lit(1)).over(Window.partitionBy(*cols))
    return Rule(name, key_present & (n > 1))


def with_violations(df: DataFrame, rules: Sequence[Rule],
                    foreign_keys: Sequence[ForeignKey] = ()) -> DataFrame:
    """Adds ``violations``: the sorted names of the rules each row breaks
    (empty when it breaks none). A foreign key with a null part is not
    checked."""
    out = df
    flags = [F.when(r.broken, F.lit(r.name)) for r in rules]
    for i, fk in enumerate(foreign_keys):
        marker = f"_fk{i}"
        keys = (fk.referenced.select(*[F.col(r).alias(c) for c, r in zip(fk.columns, fk.referenced_columns)])
                .distinct().withColumn(marker, F.lit(True)))
        out = join_dimension(out, keys, list(fk.columns), "left")
        present = F.lit(True)
        for c in fk.columns:
            present = present & F.col(c).isNotNull()
        flags.append(F.when(present & F.col(marker).isNull(), F.lit(fk.name)))
    violations = F.array_sort(F.array_compact(F.array(*flags)))
    return out.select(*[F.col(f"`{c}`") for c in df.columns], violations.alias("violations"))


def split_valid(df: DataFrame, rules: Sequence[Rule],
                foreign_keys: Sequence[ForeignKey] = ()) -> tuple[DataFrame, DataFrame]:
    """Valid rows, and quarantined rows with their ``violations``."""
    flagged = with_violations(df, rules, foreign_keys)
    return (flagged.where(F.size("violations") == 0).drop("violations"),
            flagged.where(F.size("violations") > 0))


ANNOTATION_IMPACTS = ("HIGH", "MODERATE", "LOW", "MODIFIER")
# Effects, joined by "&", that an annotation entry may name.
ANNOTATIONS = (
    "upstream_gene_variant", "downstream_gene_variant", "frameshift_variant", "missense_variant", "disruptive_inframe_deletion",
    "synonymous_variant", "stop_gained", "intergenic_region", "conservative_inframe_deletion", "stop_gained&disruptive_inframe_deletion",
    "frameshift_variant&stop_gained", "conservative_inframe_insertion", "disruptive_inframe_insertion", "start_lost",
    "splice_region_variant&stop_retained_variant", "stop_lost&splice_region_variant", "gene_fusion", "initiator_codon_variant",
    "stop_lost&conservative_inframe_deletion", "frameshift_variant&start_lost", "conservative_inframe_insertion&splice_region_variant",
    "stop_lost&disruptive_inframe_deletion", "transcript_ablation", "start_lost&disruptive_inframe_insertion",
    "start_lost&conservative_inframe_deletion", "missense_variant&splice_region_variant",
    "stop_lost&disruptive_inframe_deletion&splice_region_variant", "frameshift_variant&stop_lost&splice_region_variant",
    "start_lost&disruptive_inframe_deletion", "frameshift_variant&splice_region_variant", "stop_gained&conservative_inframe_insertion",
    "stop_gained&disruptive_inframe_insertion", "stop_lost", "splice_region_variant&synonymous_variant",
    "stop_lost&conservative_inframe_deletion&splice_region_variant", "disruptive_inframe_deletion&splice_region_variant",
    "disruptive_inframe_insertion&splice_region_variant", "frameshift_variant&stop_lost", "intragenic_variant",
    "frameshift_variant&stop_gained&splice_region_variant", "stop_lost&disruptive_inframe_insertion&splice_region_variant",
    "start_lost&conservative_inframe_insertion",
)


def call_rules() -> list[Rule]:
    """The rules on parsed calls that a call's own line and the other lines of its run decide. The
    annotations are checked inside their text, so calls and entries needn't be joined."""
    copies = F.count(F.lit(1)).over(Window.partitionBy("ena_run", "pos", "ref", "alt"))
    entries = F.split(F.coalesce("ann", F.lit("")), ",")

    def any_other(field: int, allowed: Sequence[str]) -> Column:
        def other(entry: Column) -> Column:
            value = F.get(F.split(entry, r"\|"), field)
            return F.coalesce((value != "") & ~value.isin(*allowed), F.lit(False))
        return F.exists(entries, other)
    return [
        Rule("duplicate_call", copies > 1),
        Rule("no_annotation", F.coalesce("ann", F.lit("")) == ""),
        Rule("bad_annotation", any_other(1, ANNOTATIONS)),
        Rule("bad_impact", any_other(2, ANNOTATION_IMPACTS)),
    ]


def check_calls(calls: DataFrame, meta: DataFrame) -> DataFrame:
    """Parsed calls with ``violations``: the sorted rules that each breaks, ``unknown_run``
    among them where the metadata lacks the run."""
    known = meta.where("ena_run IS NOT NULL").select("ena_run").distinct().withColumn("_known", F.lit(True))
    rules = [*call_rules(), Rule("unknown_run", F.col("_known").isNull())]
    return with_violations(calls.join(known, "ena_run", "left"), rules).drop("_known")


def metadata_rules() -> list[Rule]:
    """The rules on cleaned run metadata."""
    return [
        unique("duplicate_run", "ena_run"),
        required("null_run", "ena_run"),
        one_of("bad_platform", "instrument_platform", INSTRUMENT_PLATFORMS),
        one_of("bad_layout", "library_layout", LIBRARY_LAYOUTS),
        required("no_valid_date", "clean_collection_date"),
    ]


def check_constraints(meta: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits cleaned metadata into valid rows and quarantined rows (the
    latter with ``violations``). Both copies of a repeated run are flagged."""
    return split_valid(meta, metadata_rules())
