"""Mutation search: runs carrying every included protein change and none of
the excluded ones, optionally only where all searched codons are well
covered, counted by country and by day.

One S-gene change is carried by almost every run, so nothing here groups by
``hgvs_p`` before calls are counted or reduced per run.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genowatch.functions.joins import join_dimension
from genowatch.functions.mutations import DEFAULT_INCLUDED, codon_of, split_list, to_hgvs_p


def aa_mutations(vcf: DataFrame, eligible: DataFrame, gene: str = "S") -> DataFrame:
    """Search base: each eligible run's protein changes in one gene, with its
    country and collection date; distinct rows."""
    calls = (vcf.where((F.col("gene_name") == gene) & F.col("hgvs_p").isNotNull())
             .select("ena_run", "hgvs_p"))
    return (calls.join(eligible, "ena_run")
            .select("ena_run", "hgvs_p", "country", "collection_date").distinct())


def requested(included: Sequence[str], excluded: Sequence[str]) -> tuple[list[str], list[str]]:
    """The distinct changes that a search names; it wants the default ones if it names none."""
    inc = list(dict.fromkeys(included)) or list(DEFAULT_INCLUDED)
    exc = list(dict.fromkeys(excluded))
    return inc, exc


def custom_variant_samples(aa: DataFrame, included: Sequence[str],
                           excluded: Sequence[str] = (), exclusion: str = "run") -> DataFrame:
    """Distinct ``(ena_run, country, collection_date)`` of runs whose changes
    include every ``included`` value and, with ``exclusion='run'``, no
    ``excluded`` value anywhere. ``exclusion='row'`` only drops the excluded
    rows themselves before checking the included ones."""
    inc, exc = requested(included, excluded)
    searched = aa.where(F.col("hgvs_p").isin(*inc, *exc))
    if exclusion == "row":
        searched = searched.where(~F.col("hgvs_p").isin(*exc)) if exc else searched
        hits = (searched.groupBy("ena_run")
                .agg(F.count_distinct(F.when(F.col("hgvs_p").isin(*inc), F.col("hgvs_p"))).alias("_inc"))
                .where(F.col("_inc") == len(inc)))
    else:
        exc_hit = F.col("hgvs_p").isin(*exc) if exc else F.lit(False)
        hits = (searched.groupBy("ena_run")
                .agg(F.count_distinct(F.when(F.col("hgvs_p").isin(*inc), F.col("hgvs_p"))).alias("_inc"),
                     F.count_if(exc_hit).alias("_exc"))
                .where((F.col("_inc") == len(inc)) & (F.col("_exc") == 0)))
    return (aa.join(hits.select("ena_run"), "ena_run", "left_semi")
            .select("ena_run", "country", "collection_date").distinct())


def searched_codons(included: Sequence[str], excluded: Sequence[str] = ()) -> list[int]:
    """Codon numbers of the searched changes; a change over several codons counts as its first."""
    found = (re.search(r"[0-9]+", name) for name in [*included, *excluded])
    return sorted({int(codon[0]) for codon in found if codon})


def custom_variant_covered(samples: DataFrame, low_codons: DataFrame, included: Sequence[str],
                           excluded: Sequence[str] = ()) -> DataFrame:
    """Search hits without runs poorly covered at any included or excluded
    codon; a run without an intact depth file is kept."""
    inc, exc = requested(included, excluded)
    poor = low_codons.where(F.col("pos_aa").isin(*searched_codons(inc, exc))).select("ena_run")
    return samples.join(poor, "ena_run", "left_anti")


def custom_variant_countries(matches: DataFrame) -> DataFrame:
    """Search hits per country."""
    return matches.groupBy("country").agg(F.count(F.lit(1)).alias("count"))


def custom_variant_timeline(matches: DataFrame, background: DataFrame) -> DataFrame:
    """Every background day and country, zero-filled: ``variant_count`` hits
    and ``other_count`` the remaining samples. ``background`` is the daily
    denominator (``collection_date, country, n_all``)."""
    hits = matches.groupBy("collection_date", "country").agg(F.count(F.lit(1)).alias("_hits"))
    return (background.join(hits, ["collection_date", "country"], "left")
            .select("collection_date", "country",
                    (F.col("n_all") - F.coalesce(F.col("_hits"), F.lit(0))).cast("long").alias("other_count"),
                    F.coalesce(F.col("_hits"), F.lit(0)).cast("long").alias("variant_count")))


def timeline_long(timeline: DataFrame) -> DataFrame:
    """The timeline in long form, as dashboards plot it: one row per day,
    country and kind of sample."""
    named = timeline.select("collection_date", "country", F.col("other_count").alias("Other variant"),
                            F.col("variant_count").alias("Selected variant"))
    return named.unpivot(["collection_date", "country"], ["Other variant", "Selected variant"], "name", "value")


def top_country_timeline(countries: DataFrame, timeline: DataFrame, rank: int = 1) -> DataFrame:
    """Timeline of the country at ``rank`` when countries are ranked by hits
    (descending, ties by name). The choice stays a DataFrame, so nothing is
    collected to the driver."""
    chosen = (countries.orderBy(F.col("count").desc(), F.col("country").asc())
              .offset(rank - 1).limit(1).select("country"))
    return timeline.join(chosen, "country", "left_semi").select(*timeline.columns)


def request_pieces(searches: DataFrame) -> DataFrame:
    """Stored search requests exploded to one row per distinct piece of the
    ``included`` and ``excluded`` lists, with its protein notation."""
    lists = F.array(F.struct(F.lit("included").alias("list"), split_list("included").alias("p")),
                    F.struct(F.lit("excluded").alias("list"), split_list("excluded").alias("p")))
    return (searches.select("search_id", F.inline(lists))
            .select("search_id", "list", F.explode("p").alias("short_name"))
            .withColumn("hgvs_p", to_hgvs_p("short_name")))


def lookup_mutations(searches: DataFrame, vcf: DataFrame, gene: str = "S") -> DataFrame:
    """Each request piece with its protein notation and the number of filtered
    calls in ``gene`` carrying it. Calls are counted per protein change first,
    so a change that almost every run carries meets the pieces as one row."""
    counts = vcf.where(F.col("gene_name") == gene).groupBy("hgvs_p").agg(F.count(F.lit(1)).alias("n_calls"))
    return (request_pieces(searches).join(counts, "hgvs_p", "left")
            .select("search_id", "list", "short_name", "hgvs_p",
                    F.coalesce(F.col("n_calls"), F.lit(0)).cast("long").alias("n_calls")))


def run_profiles(aa: DataFrame, low_codons: DataFrame) -> DataFrame:
    """Per run and place (all columns of ``aa`` but the change): the sorted
    protein changes of the run and its poorly covered codons, both bounded by
    the gene's length. A search reads a row alone to know whether it matches."""
    changes = (aa.groupBy(*[c for c in aa.columns if c != "hgvs_p"])
               .agg(F.array_sort(F.collect_set("hgvs_p")).alias("changes")))
    low = low_codons.groupBy("ena_run").agg(F.array_sort(F.collect_set("pos_aa")).alias("low_codons"))
    return (changes.join(low, "ena_run", "left")
            .withColumn("low_codons", F.coalesce("low_codons", F.array().cast("array<int>"))))


def stored_requests(searches: DataFrame) -> DataFrame:
    """Per search id the sorted protein changes it wants (the default seven if
    it names none) and those it rules out, their codons, and whether it asks
    for high coverage."""
    pieces = request_pieces(searches)

    def changes(name: str):
        return F.array_sort(F.collect_set(F.when(F.col("list") == name, F.col("hgvs_p"))))
    asked = pieces.groupBy("search_id").agg(changes("included").alias("included"), changes("excluded").alias("excluded"))
    high = searches.groupBy("search_id").agg(F.coalesce(F.bool_or("only_high_coverage"), F.lit(False)).alias("high"))
    none = F.array().cast("array<string>")
    defaults = F.array(*[F.lit(v) for v in sorted(DEFAULT_INCLUDED)])
    included = F.when(F.size(F.coalesce("included", none)) > 0, F.col("included")).otherwise(defaults)
    return (high.join(asked, "search_id", "left")
            .select("search_id", included.alias("included"), F.coalesce("excluded", none).alias("excluded"), "high")
            .withColumn("codons", F.when(F.col("high"), F.transform(F.concat("included", "excluded"), codon_of)).otherwise(
                F.array().cast("array<int>"))))


def run_mutation_search(searches: DataFrame, aa: DataFrame, low_codons: DataFrame) -> DataFrame:
    """Answers every stored search at once: runs with all included and no
    excluded change (an empty include list means the default seven), minus
    poorly covered runs for searches that ask for high coverage; one row per
    search and country with the number of matching runs.

    Runs that agree in country, searched changes and searched low codons are
    counted as one group, and equal searches are answered once, so the work
    after that count doesn't grow with runs times searches."""
    requests = stored_requests(searches)
    terms = ["included", "excluded", "high", "codons"]
    distinct = requests.select(*terms).distinct()
    names = distinct.select(F.explode(F.concat("included", "excluded")).alias("hgvs_p")).distinct()
    codons = distinct.select(F.explode("codons").alias("pos_aa")).where(F.col("pos_aa").isNotNull()).distinct()
    searched = join_dimension(aa.select("ena_run", "country", "hgvs_p"), names, "hgvs_p", "left_semi")
    profiles = run_profiles(searched, join_dimension(low_codons, codons, "pos_aa", "left_semi"))
    groups = profiles.groupBy("country", "changes", "low_codons").agg(F.count(F.lit(1)).alias("n"))
    # A group meets a search at the search's first included change, so each such pair arises once.
    met = join_dimension(groups.select("*", F.explode("changes").alias("_first")),
                         distinct.withColumn("_first", F.get("included", 0)), "_first")
    answers = (met.where((F.size(F.array_except("included", "changes")) == 0)
                         & (F.size(F.array_intersect("excluded", "changes")) == 0)
                         & (F.size(F.array_intersect("codons", "low_codons")) == 0))
               .groupBy(*terms, "country").agg(F.sum("n").alias("count")))
    return requests.join(answers, terms).select("search_id", "country", "count")
