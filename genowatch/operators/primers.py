"""Primer schemes: sequences and positions of the primers, amplicons that fail
to be sequenced, and mutations where a primer binds.

A stored ``start`` is 0-based and ``end`` exclusive, as in BED files; results
have 1-based positions, both included."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genowatch.functions.joins import join_dimension

AMPLICON_PRIMER = r"^(.+)_([0-9]+)_(LEFT|RIGHT)(_alt[0-9]+)?$"


def primers_with_sequences(scheme: DataFrame, sequences: DataFrame) -> DataFrame:
    """Every distinct placed primer with a 1-based ``start`` and its sequence in
    capitals: its own, else that listed under its name in any case (the
    smallest of several), else null."""
    listed = (sequences.where(F.col("sequence").isNotNull()).groupBy(F.upper("name").alias("_name"))
              .agg(F.min(F.upper("sequence")).alias("_listed")))
    placed = scheme.distinct().withColumn("_name", F.upper("name"))
    return (placed.join(listed, "_name", "left")
            .select("chrom", (F.col("start") + 1).alias("start"), "end", "name", "primerpool", "strand",
                    F.coalesce(F.upper("sequence"), F.col("_listed")).alias("sequence")))


def amplicon_inserts(scheme: DataFrame) -> DataFrame:
    """``scheme, amplicon, first, last`` for each amplicon: the positions
    between its innermost LEFT and RIGHT primers. Amplicons without both sides
    or without a position between them are left out."""
    part = lambda i: F.regexp_extract("name", AMPLICON_PRIMER, i)
    return (scheme.where(F.col("name").rlike(AMPLICON_PRIMER))
            .groupBy(part(1).alias("scheme"), part(2).cast("int").alias("amplicon"))
            .agg((F.max(F.when(part(3) == "LEFT", F.col("end"))) + 1).alias("first"),
                 F.min(F.when(part(3) == "RIGHT", F.col("start"))).alias("last"))
            .where(F.col("first") <= F.col("last")))


def amplicon_means(coverage_files: DataFrame, inserts: DataFrame) -> DataFrame:
    """``snapshot, member, scheme, amplicon, mean``: each file's mean depth over the insert of each amplicon that it
    reaches, unparsable depths left out (null if none is left).

    Depths are added up once along the genome; the sum over an insert is then the difference between two of these
    sums, however many amplicons overlap. Whole depth lists go to Python, so run it with
    :func:`~genowatch.functions.batches.small_batches`."""
    amplicons = inserts.orderBy("scheme", "amplicon").toPandas()  # a scheme has about a hundred
    first, last = (amplicons[c].to_numpy() for c in ("first", "last"))

    def means(batches):
        for batch in batches:
            depth = batch["depth"]
            size = pc.fill_null(pc.list_value_length(depth), 0).to_numpy().astype(np.int64)
            values = depth.flatten()
            known = np.concatenate([[0], np.cumsum(pc.is_valid(values).to_numpy(zero_copy_only=False))])
            total = np.concatenate([[0], np.cumsum(pc.fill_null(values, 0).to_numpy().astype(np.int64))])
            file, amplicon = np.nonzero(size[:, None] >= first)
            start = (np.cumsum(size) - size)[file]
            begin, end = start + first[amplicon] - 1, start + np.minimum(last[amplicon], size[file])
            n = known[end] - known[begin]
            mean = (total[end] - total[begin]) / np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays(
                [batch["snapshot"].take(pa.array(file)), batch["member"].take(pa.array(file)),
                 pa.array(amplicons["scheme"].to_numpy()[amplicon], pa.string()),
                 pa.array(amplicons["amplicon"].to_numpy()[amplicon], pa.int32()), pa.array(mean, pa.float64(), mask=n == 0)],
                names=["snapshot", "member", "scheme", "amplicon", "mean"])

    return (coverage_files.select("snapshot", "member", F.col("depth").cast("array<int>").alias("depth"))
            .mapInArrow(means, "snapshot string, member string, scheme string, amplicon int, mean double"))


def amplicon_dropout(scheme: DataFrame, coverage_files: DataFrame, intact: DataFrame,
                     lineage: DataFrame, depth: float = 30) -> DataFrame:
    """Per amplicon and lineage: the runs with an intact depth file, those whose
    mean depth over the amplicon's insert is ``depth`` or less, and their percent.

    Only each file's means meet the list of intact files and the lineages."""
    means = amplicon_means(coverage_files, amplicon_inserts(scheme))
    judged = means.join(intact, ["snapshot", "member"]).join(lineage.select("ena_run", "variant_id"), "ena_run")
    return (judged.groupBy("scheme", "amplicon", "variant_id")
            .agg(F.count_if(F.col("mean") <= depth).alias("n_low"), F.count(F.lit(1)).alias("n_all"))
            .withColumn("pct", F.col("n_low") / F.col("n_all") * 100))


def primer_site_mutations(scheme: DataFrame, confident: DataFrame, vcf: DataFrame) -> DataFrame:
    """Mutations that share a position with a primer's binding site, with the
    number of runs carrying them and their percent of all runs in ``vcf``.
    ``confident`` holds one row per run and mutation.

    Runs are counted per mutation first. Mutations and primers then meet at
    each position they cover, so a deletion that starts before a site counts."""
    mutations = (confident.where(F.col("pos").isNotNull() & F.col("ref").isNotNull() & F.col("alt").isNotNull())
                 .groupBy("pos", "ref", "alt").agg(F.count("ena_run").alias("n_run")))
    covered = mutations.select("*", F.explode(F.sequence("pos", F.col("pos") + F.greatest(F.length("ref"), F.lit(1)) - 1)).alias("_at"))
    sites = (scheme.select("name", (F.col("start") + 1).alias("start"), "end").where(F.col("start") <= F.col("end")).distinct()
             .select("*", F.explode(F.sequence("start", "end")).alias("_at")))
    n_all = vcf.agg(F.count_distinct("ena_run")).scalar()
    return (join_dimension(covered, sites, "_at")
            .select("name", "start", "end", "pos", "ref", "alt", "n_run").distinct()
            .withColumn("n_all", n_all).withColumn("pct", F.col("n_run") / F.col("n_all") * 100))
