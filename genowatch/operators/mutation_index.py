"""A stored index that answers any mutation search without reading calls or
coverage again.

Every run has a number. For each protein change, poorly covered codon and
country the index keeps the set of its runs as bits: a row holds 64
consecutive runs as one integer, and rows without a run are left out. A search combines the
rows of the changes it names with bit operations, so its work follows the number of
runs over 64, however many changes each run has.

Runs are numbered by country, so the runs of a country lie together and most countries have
full rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genowatch.functions.joins import join_dimension
from genowatch.functions.keys import dense_keys
from genowatch.functions.mutations import codon_of
from genowatch.operators.search import requested, searched_codons, stored_requests

RUNS_PER_ROW = 64


def _as_bits(runs: DataFrame, *keys: str) -> DataFrame:
    """One row per value of ``keys`` and 64 run numbers with the bits of its runs in ``runs``."""
    bit = F.expr(f"shiftleft(1L, CAST(run_no % {RUNS_PER_ROW} AS int))")
    return runs.groupBy(*keys, F.expr(f"run_no div {RUNS_PER_ROW}").alias("part")).agg(F.bit_or(bit).alias("runs"))


def build_index(aa: DataFrame, low_codons: DataFrame) -> dict[str, DataFrame]:
    """The index tables over the search base ``aa`` (see
    :func:`~genowatch.operators.search.aa_mutations`) and the poorly covered
    codons: ``index_runs``, ``index_changes``, ``index_codons`` and ``index_countries``. Each
    reads ``aa``, so stage it first."""
    numbers = dense_keys(aa.groupBy("ena_run").agg(F.min("country").alias("_country")), ["_country", "ena_run"], key_col="run_no").drop("_country")
    runs = aa.select("ena_run", "country", "collection_date").distinct().join(numbers, "ena_run")
    changes = aa.select("ena_run", "hgvs_p").distinct().join(numbers, "ena_run").withColumn("pos_aa", codon_of("hgvs_p"))
    return {
        "index_runs": runs.select("run_no", "ena_run", "country", "collection_date"),
        "index_changes": _as_bits(changes, "hgvs_p", "pos_aa"),
        "index_codons": _as_bits(low_codons.join(numbers, "ena_run"), "pos_aa"),
        "index_countries": _as_bits(runs, "country"),
    }


def _without(runs: str | Column, ruled_out: str) -> Column:
    return F.col(runs).bitwiseAND(F.bitwise_not(F.coalesce(F.col(ruled_out), F.lit(0).cast("long"))))


def search_index(index: Mapping[str, DataFrame], included: Sequence[str], excluded: Sequence[str] = (),
                 only_covered: bool = True) -> DataFrame:
    """``(ena_run, country, collection_date)`` of runs with every ``included`` and no ``excluded`` change and, with
    ``only_covered``, without poor coverage at any searched codon."""
    inc, exc = requested(included, excluded)
    changes = index["index_changes"]
    hits = (changes.where(F.col("hgvs_p").isin(*inc)).groupBy("part")
            .agg(F.bit_and("runs").alias("runs"), F.count(F.lit(1)).alias("n")).where(F.col("n") == len(inc)))
    out = changes.where(F.col("hgvs_p").isin(*exc)).select("part", "runs")
    if only_covered:
        out = out.unionAll(index["index_codons"].where(F.col("pos_aa").isin(*searched_codons(inc, exc))).select("part", "runs"))
    out = out.groupBy("part").agg(F.bit_or("runs").alias("ruled_out"))
    left = hits.join(out, "part", "left").select("part", _without("runs", "ruled_out").alias("runs")).where("runs <> 0")
    numbers = left.select(F.explode(F.expr(
        f"transform(filter(sequence(0, {RUNS_PER_ROW - 1}), i -> getbit(runs, i) = 1), i -> part * {RUNS_PER_ROW} + i)")).alias("run_no"))
    return index["index_runs"].join(numbers, "run_no", "left_semi").select("ena_run", "country", "collection_date")


def answer_searches(index: Mapping[str, DataFrame], searches: DataFrame) -> DataFrame:
    """Every stored search at once: ``search_id``, ``country`` and the number of matching runs there.
    Equal searches are answered once."""
    requests = stored_requests(searches)
    terms = ["included", "excluded", "high", "codons"]
    distinct = requests.select(*terms).distinct()
    named = distinct.select("*", F.explode(F.concat(
        F.transform("included", lambda c: F.struct(F.lit(True).alias("wanted"), c.alias("hgvs_p"))),
        F.transform("excluded", lambda c: F.struct(F.lit(False).alias("wanted"), c.alias("hgvs_p"))))).alias("t")).select(*terms, "t.*")
    codons = distinct.select("*", F.explode("codons").alias("pos_aa"))
    runs = (join_dimension(index["index_changes"].drop("pos_aa"), named, "hgvs_p").select(*terms, "part", "runs", "wanted")
            .unionAll(join_dimension(index["index_codons"], codons, "pos_aa").select(*terms, "part", "runs", F.lit(False))))
    found = runs.groupBy(*terms, "part").agg(
        F.bit_and(F.when(F.col("wanted"), F.col("runs"))).alias("runs"), F.count_if("wanted").alias("n"),
        F.bit_or(F.when(~F.col("wanted"), F.col("runs"))).alias("ruled_out"))
    left = found.where(F.col("n") == F.size("included")).select(*terms, "part", _without("runs", "ruled_out").alias("found"))
    answers = (left.where("found <> 0").join(index["index_countries"], "part")
               .groupBy(*terms, "country").agg(F.sum(F.bit_count(F.col("found").bitwiseAND(F.col("runs")))).alias("count")).where("count > 0"))
    return requests.join(answers, terms).select("search_id", "country", "count")


def index_summary(index: Mapping[str, DataFrame]) -> DataFrame:
    """Per protein change the number of runs that carry it, and of those the well covered ones at its codon."""
    poor = index["index_codons"].withColumnRenamed("runs", "ruled_out")
    return (index["index_changes"].join(poor, ["pos_aa", "part"], "left").groupBy("hgvs_p", "pos_aa")
            .agg(F.sum(F.bit_count("runs")).alias("n_runs"), F.sum(F.bit_count(_without("runs", "ruled_out"))).alias("n_covered"))
            .select("hgvs_p", "pos_aa", "n_runs", "n_covered"))
