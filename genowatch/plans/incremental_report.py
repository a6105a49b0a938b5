"""The daily lineage report, updated by each delivery instead of rebuilt.

A delivery gives the runs it brings a lineage, which moves each from ``Not analysed yet ``
to its label on its own collection day. Only those runs are classified, and only
the days and countries they belong to get new report rows. A withdrawal takes runs out in the same way.

Every step keeps its rows, so the report can be read as it was after any of them. Each load
is appended under its id: a repeated load finds its runs already labelled and changes nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genowatch.operators import calls as C
from genowatch.operators import integrity as I
from genowatch.operators import lineage as L
from genowatch.operators.loads import blocklist
from genowatch.plans.store import Store

LABELS, ROWS, CHANGES, STEPS = "run_labels", "report_rows", "report_changes", "report_steps"
DAY = ["collection_date", "country"]


class LineageReport:
    """The report of ``eligible`` samples (``ena_run``, ``collection_date``, ``country``) in a
    :class:`~genowatch.plans.store.Store`."""

    def __init__(self, store: Store, eligible: DataFrame, defs: DataFrame):
        self.store, self.eligible, self.defs = store, eligible, defs

    def _loaded(self, name: str, but: str | None = None) -> DataFrame | None:
        rows = self.store.loaded(name, STEPS)
        return rows if rows is None or but is None else rows.where(F.col("load_id") != but)

    def deliver(self, members: DataFrame, lines: DataFrame, load_id: str) -> DataFrame:
        """Adds one or more deliveries, each as a step of its own named by its snapshot; returns what they changed."""
        first = I.earliest_delivery(I.vcf_integrity(members, lines, with_code=False))
        if (known := self._loaded(LABELS, load_id)) is not None:
            first = first.join(known.select("ena_run").distinct(), "ena_run", "left_anti")
        first = self.store.stage("new_files", first)
        files = first.where(F.col("integrity") == I.OK)
        calls = C.build_vcf_all(C.calls_of_files(lines, files), keep_line=True)
        vcf = self.store.stage("new_calls", C.filter_calls(calls).select("ena_run", "pos", "ref", "alt", "af", "major"))
        matches = L.lineage_matches(vcf, self.defs)
        found = L.lineage_base(matches).unionByName(L.lineage_other(vcf, matches)).select("ena_run", "variant_id")
        labels = first.join(found, "ena_run", "left").select(
            "ena_run", F.col("snapshot").alias("step"), F.coalesce("variant_id", F.lit(L.NOT_ANALYSED)).alias("variant_id"))
        return self._change(labels, load_id)

    def withdraw(self, blocked_lines: DataFrame, load_id: str, step: str = "withdrawn") -> DataFrame:
        """Takes the listed runs out of the report; returns what that changed."""
        labels = blocklist(blocked_lines).select("ena_run", F.lit(step).alias("step"), F.lit(None).cast("string").alias("variant_id"))
        return self._change(labels, load_id)

    def _change(self, labels: DataFrame, load_id: str) -> DataFrame:
        """Applies new ``labels`` (``ena_run``, ``step``, ``variant_id``; null takes the run out)."""
        store, known, last = self.store, self._loaded(LABELS, load_id), 0
        before, is_new = F.lit(L.NOT_ANALYSED), F.lit(True)
        if known is not None:
            # A run's newest label is the one that counts.
            current = known.groupBy("ena_run").agg(F.max_by(F.struct("variant_id"), "seq").alias("_was"))
            labels = labels.join(current, "ena_run", "left")
            is_new = F.col("_was").isNull()
            before = F.when(is_new, before).otherwise(F.col("_was.variant_id"))
            last = known.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
        labels = store.stage("labels", labels.withColumn("before", before).where(is_new | ~before.eqNullSafe(F.col("variant_id"))))
        # One row per delivery.
        steps = sorted(r[0] for r in labels.select("step").distinct().collect())
        order = store.spark.createDataFrame([(s, last + i) for i, s in enumerate(steps, 1)], "step string, seq long")
        labels = labels.join(F.broadcast(order), "step").select("ena_run", "step", "seq", "before", "variant_id")

        moves = F.array(F.struct(F.col("before").alias("variant_id"), F.lit(-1).alias("by")), F.struct("variant_id", F.lit(1).alias("by")))
        changes = (labels.join(self.eligible, "ena_run").select("step", "seq", *DAY, F.inline(moves)).where("variant_id IS NOT NULL")
                   .groupBy("step", "seq", *DAY, "variant_id").agg(F.sum("by").alias("by")))
        changes = store.stage("changes", changes.where("by <> 0"))

        # The rows of each day that a step touches, from the counts before and the changes up to that step.
        counts = self._counts(changes.select(*DAY).distinct(), load_id)
        touched = changes.select("step", "seq", *DAY).distinct()
        variants = counts.select(*DAY, "variant_id").unionByName(changes.select(*DAY, "variant_id")).distinct()
        upto = Window.partitionBy(*DAY, "variant_id").orderBy("seq")
        rows = (touched.join(variants, DAY).join(changes, ["step", "seq", *DAY, "variant_id"], "left").join(counts, [*DAY, "variant_id"], "left")
                .withColumn("by", F.coalesce("by", F.lit(0)))
                .withColumn("n", F.coalesce("n", F.lit(0)) + F.sum("by").over(upto)))
        n_all = F.sum("n").over(Window.partitionBy("seq", *DAY))
        rows = store.stage("rows", rows.select("step", "seq", *DAY, "variant_id", (F.col("n") - F.col("by")).alias("n_before"), "n", n_all.alias("n_all"))
                           .withColumn("pct", F.when(F.col("n_all") > 0, F.col("n") / F.col("n_all") * 100.0)))
        store.append_load(load_id, {LABELS: labels.drop("before"), ROWS: rows}, STEPS, order)
        return rows.where("n <> n_before").select("step", *DAY, "variant_id", "n_before", F.col("n").alias("n_after"))

    def _counts(self, days: DataFrame, but: str | None = None) -> DataFrame:
        """Stored counts of ``days``; a day that no step touched yet has its samples under ``Not analysed yet ``."""
        untouched = (self.eligible.join(days, DAY, "left_semi").groupBy(*DAY).agg(F.count(F.lit(1)).alias("n"))
                     .select(*DAY, F.lit(L.NOT_ANALYSED).alias("variant_id"), "n"))
        rows = self._loaded(ROWS, but)
        if rows is None:
            return untouched
        stored = rows.join(days, DAY, "left_semi")
        newest = stored.groupBy(*DAY).agg(F.max("seq").alias("seq"))
        return (stored.join(newest, [*DAY, "seq"], "left_semi").select(*DAY, "variant_id", "n")
                .unionByName(untouched.join(newest, DAY, "left_anti")))

    def report(self, after_step: str | None = None) -> DataFrame:
        """The stored report: as it is now, or as it was after a step."""
        start = (self.eligible.groupBy(*DAY).agg(F.count(F.lit(1)).alias("n"))
                 .select(*DAY, F.lit(L.NOT_ANALYSED).alias("variant_id"), "n", F.col("n").alias("n_all"), F.lit(100.0).alias("pct")))
        rows = self._loaded(ROWS)
        if rows is None:
            return start
        if after_step is not None:
            last = self._loaded(LABELS).where(F.col("step") == after_step).agg(F.max("seq")).first()[0]
            rows = rows.where(F.col("seq") <= F.lit(last))
        newest = rows.groupBy(*DAY).agg(F.max("seq").alias("seq"))
        current = rows.join(newest, [*DAY, "seq"], "left_semi").where("n > 0").select(*DAY, "variant_id", "n", "n_all", "pct")
        return current.unionByName(start.join(newest, DAY, "left_anti"))
