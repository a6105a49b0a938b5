"""Lineage definitions and the classification chain:
matches -> base -> other / not analysed -> one label per run.

A run belongs to a lineage when it carries every defining mutation of it
(relational division). The definition table is a curated, fixed-size
dimension (about a hundred rows), so its joins are broadcast by the planner;
the call side is never shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genowatch.functions.joins import join_dimension
from genowatch.operators.calls import confident_calls

OTHER = "Other variant"
# The trailing space is part of the label; report consumers match on it.
NOT_ANALYSED = "Not analysed yet "
PLACEHOLDERS = (OTHER, NOT_ANALYSED)

LINEAGE_COLUMNS = ["ena_run", "variant_id", "n", "required_mutation"]
DEF_COLUMNS = ["variant_id", "pango", "type_variant", "amino_acid_change",
               "protein_codon_position", "ref_protein", "alt_protein", "gene", "effect",
               "snpeff_original_mut", "ref_pos_alt", "ref", "alt", "pos", "description"]


def lineage_definitions(raw: DataFrame) -> DataFrame:
    """The definition table from the curated file: ``variant_id`` is the WHO
    label; ``pos`` comes from the digits of ``ref_pos_alt`` between its leading
    and trailing letters (``GGTGA21986G`` gives 21986)."""
    pos_text = F.regexp_extract("ref_pos_alt", r"^[A-Za-z]*([0-9]+)[A-Za-z]*$", 1)
    return raw.select(
        F.col("who_label").alias("variant_id"), "pango", "type_variant", "amino_acid_change",
        F.when(F.col("protein_codon_position").rlike(r"^[+-]?[0-9]+$"),
               F.col("protein_codon_position").try_cast("int")).alias("protein_codon_position"),
        "ref_protein", "alt_protein", "gene", "effect",
        F.lit(None).cast("string").alias("snpeff_original_mut"),
        "ref_pos_alt", "ref", "alt",
        F.when(pos_text != "", pos_text.try_cast("int")).alias("pos"),
        "description")


def lineage_matches(vcf: DataFrame, defs: DataFrame) -> DataFrame:
    """Runs carrying all defining mutations of a lineage: confident calls
    joined to definition rows on ``(pos, ref, alt)``, counted per run and
    lineage, kept where the count equals the lineage's definition size."""
    # Each definition row carries its lineage's size, so no second join on
    # variant_id is needed after the grouping.
    size = F.count(F.lit(1)).over(Window.partitionBy("variant_id"))
    d = defs.select("variant_id", "pos", "ref", "alt", size.alias("required_mutation"))
    calls = confident_calls(vcf).select("ena_run", "pos", "ref", "alt")
    # Almost every run carries one of the defining changes, so the definitions
    # are joined as a dimension rather than shuffling calls on (pos, ref, alt).
    counted = (join_dimension(calls, d, ["pos", "ref", "alt"])
               .groupBy("ena_run", "variant_id", "required_mutation")
               .agg(F.count(F.lit(1)).alias("n")))
    return counted.where(F.col("n") == F.col("required_mutation")).select(*LINEAGE_COLUMNS)


def lineage_base(matches: DataFrame) -> DataFrame:
    """Per run, the matched lineage with the most defining mutations; ties go
    to the smallest ``variant_id``. The top-1 filter is planned as a window
    group limit, so only one row per run and task is shuffled."""
    w = Window.partitionBy("ena_run").orderBy(F.col("required_mutation").desc(),
                                              F.col("variant_id").asc())
    return (matches.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).select(*LINEAGE_COLUMNS))


def _label(runs: DataFrame, label: str) -> DataFrame:
    return runs.select("ena_run", F.lit(label).alias("variant_id"),
                       F.lit(0).cast("long").alias("n"),
                       F.lit(0).cast("long").alias("required_mutation"))


def lineage_other(vcf: DataFrame, matches: DataFrame) -> DataFrame:
    """Runs with filtered calls but no full lineage match."""
    runs = vcf.select("ena_run").distinct()
    return _label(runs.join(matches.select("ena_run"), "ena_run", "left_anti"), OTHER)


def lineage_not_analyzed(meta: DataFrame, vcf: DataFrame) -> DataFrame:
    """Runs with metadata but no filtered call (all calls below the frequency
    cut, or empty and corrupt files, included)."""
    runs = meta.select("ena_run").where(F.col("ena_run").isNotNull()).distinct()
    return _label(runs.join(vcf.select("ena_run"), "ena_run", "left_anti"), NOT_ANALYSED)


def lineage_assignment(vcf: DataFrame, meta: DataFrame, defs: DataFrame,
                       matches: DataFrame | None = None) -> DataFrame:
    """Exactly one label for every run in the filtered calls or the metadata:
    its base lineage, ``Other variant`` or ``Not analysed yet ``. The three
    parts are disjoint by construction, so a plain union suffices."""
    m = matches if matches is not None else lineage_matches(vcf, defs)
    return (lineage_base(m).unionByName(lineage_other(vcf, m))
            .unionByName(lineage_not_analyzed(meta, vcf)))


def lineage_sites(defs: DataFrame, gene: str = "S") -> DataFrame:
    """Codon positions defining each lineage in one gene."""
    return (defs.where((F.col("gene") == gene) & F.col("protein_codon_position").isNotNull())
            .select("variant_id", "protein_codon_position").distinct())


def lineage_descriptions(defs: DataFrame, one_per_lineage: bool = False) -> DataFrame:
    """Distinct ``(variant_id, pango, description)``; with ``one_per_lineage``
    only the smallest description of each lineage is kept."""
    d = defs.select("variant_id", "pango", "description").distinct()
    if one_per_lineage:
        d = (d.groupBy("variant_id")
             .agg(F.min(F.struct("description", "pango")).alias("_m"))
             .select("variant_id", "_m.pango", "_m.description"))
    return d
