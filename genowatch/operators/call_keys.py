"""Integer keys for calls that go on from load to load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genowatch.functions.keys import dense_keys
from genowatch.operators.calls import CALL_KEY

KEY_COLUMNS = ["key", *CALL_KEY, "snapshot"]


def delivered_calls(calls: DataFrame) -> DataFrame:
    """The distinct calls of each delivery; those without position or alleles have no key."""
    return calls.where("pos IS NOT NULL AND ref IS NOT NULL AND alt IS NOT NULL").select("snapshot", *CALL_KEY).distinct()


def new_call_keys(delivered: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``key``, the call and the delivery that first brought it, for every call of ``delivered`` that ``known``
    lacks. Keys follow the highest known one (or start at 0), first all of the
    earliest delivery, so loading several deliveries together or one after the other
    gives each the same range."""
    first = delivered.groupBy(*CALL_KEY).agg(F.min("snapshot").alias("snapshot"))
    start = 0
    if known is not None:
        first = first.join(known.select(*CALL_KEY), CALL_KEY, "left_anti")
        start = known.agg(F.coalesce(F.max("key") + 1, F.lit(0))).first()[0]
    return dense_keys(first, ["snapshot", *CALL_KEY], start=start).select(*KEY_COLUMNS)


def key_ranges(delivered: DataFrame, keys: DataFrame) -> DataFrame:
    """Per delivery: its calls, how many were new, and the lowest and highest key given out."""
    counts = delivered.groupBy("snapshot").agg(F.count(F.lit(1)).alias("n_calls"))
    given = keys.groupBy("snapshot").agg(F.count(F.lit(1)).alias("n_new"), F.min("key").alias("first_key"), F.max("key").alias("last_key"))
    return (counts.join(given, "snapshot", "left")
            .select("snapshot", "n_calls", F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"), "first_key", "last_key"))
