"""The loader's event log: transitions, newest events and the refresh gate.

The log holds about one event per stage per day, yet nothing here moves it
into one task: the global order is a range-partitioned sort, the newest
events a per-partition top-k, and the refresh gate a scalar aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genowatch.functions.keys import dense_keys


def parsed_events(log: DataFrame) -> DataFrame:
    """Events whose ``extra_info`` is a JSON object, with ``command`` and
    ``n_files`` read from it; malformed or null text is left out."""
    v = F.try_parse_json("extra_info")
    return (log.withColumn("_v", v)
            .where(F.col("_v").isNotNull() & F.schema_of_variant("_v").startswith("OBJECT"))
            .withColumn("command", F.try_variant_get("_v", "$.command", "string"))
            .withColumn("n_files", F.try_variant_get("_v", "$.n_files", "bigint"))
            .drop("_v"))


def new_file_count(log: DataFrame, kinds=("cov", "vcf")) -> DataFrame:
    """Files loaded since the last successful staging step (stage 1, exit 0):
    the sum of ``n_files`` over later successful stage-2 loads whose command
    names one of ``kinds``; 0 when there are none, null when no staging step
    ever succeeded. One row."""
    ev = parsed_events(log)
    # A one-row scalar subquery: the planner evaluates it once, not per event.
    t = (ev.where((F.col("stage") == 1) & (F.col("exit_code") == 0))
         .select(F.max("event_ts")).scalar())
    names = F.lit(False)
    for k in kinds:
        names = names | F.coalesce(F.col("command").contains(k), F.lit(False))
    loads = ev.where((F.col("stage") == 2) & (F.col("exit_code") == 0) & names
                     & (F.col("event_ts") > t))
    return loads.agg(F.when(t.isNotNull(), F.coalesce(F.sum("n_files"), F.lit(0)))
                     .cast("long").alias("n_files"))


def operation_transitions(log: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Each event with the stage and exit code of the event before it (ties
    ordered by stage, then exit code); -1 for the first event.

    With ``by`` the previous event is taken within each group by a window.
    Without it the log has one global order: events get a dense rank from a
    range-partitioned sort (no single-task window), and each event is joined
    to the event one rank earlier. Events tied on all three order columns
    carry the same values, so the order among them does not change the
    result."""
    order = ["event_ts", "stage", "exit_code"]
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return log.select(
            *by, *order,
            F.lag("stage", 1, -1).over(w).cast("int").alias("last_stage"),
            F.lag("exit_code", 1, -1).over(w).cast("int").alias("last_exit_code"))
    ranked = dense_keys(log.select(*order), order, key_col="_rank")
    previous = ranked.select((F.col("_rank") + 1).alias("_rank"),
                             F.col("stage").alias("last_stage"),
                             F.col("exit_code").alias("last_exit_code"))
    return (ranked.join(previous, "_rank", "left")
            .select(*order,
                    F.coalesce(F.col("last_stage"), F.lit(-1)).cast("int").alias("last_stage"),
                    F.coalesce(F.col("last_exit_code"), F.lit(-1)).cast("int").alias("last_exit_code")))


def latest_operations(log: DataFrame, n: int | None = 1) -> DataFrame:
    """The ``n`` newest events, newest first (``n=None`` for the whole log);
    planned as a top-k, not a full sort. Events with equal timestamps are
    ordered by stage, exit code and text, all descending, so the choice among
    them is repeatable."""
    out = log.select("event_ts", "stage", "exit_code", "extra_info").orderBy(
        F.col("event_ts").desc_nulls_last(), F.col("stage").desc_nulls_last(),
        F.col("exit_code").desc_nulls_last(), F.col("extra_info").desc_nulls_last())
    return out.limit(n) if n is not None else out


def stage_outages(events: DataFrame) -> DataFrame:
    """Each stage's outages, one row each: ``started_ts`` of the first failure, ``ended_ts`` of the
    success that ends it (null while it lasts), the number of failures and the last
    one's exit code. A stage's events are taken in order of time, then exit
    code; repeated events count once."""
    failed = F.col("exit_code") != 0
    order = Window.partitionBy("stage").orderBy("event_ts", "exit_code")
    began = failed & (F.coalesce(F.lag("exit_code").over(order), F.lit(0)) == 0)
    numbered = (events.select("stage", "event_ts", "exit_code").distinct()
                .withColumn("_began", began.cast("int")).withColumn("_outage", F.sum("_began").over(order)))
    # A success belongs to the outage before it, and the first one ended that.
    return (numbered.where("_outage > 0").groupBy("stage", "_outage")
            .agg(F.min(F.when(failed, F.col("event_ts"))).alias("started_ts"), F.min(F.when(~failed, F.col("event_ts"))).alias("ended_ts"),
                 F.count_if(failed).alias("n_failed"),
                 F.max(F.when(failed, F.struct("event_ts", "exit_code")))["exit_code"].cast("int").alias("last_exit_code"))
            .drop("_outage"))
