"""The history of run metadata over refreshes, and ids that outlive them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genowatch.functions.keys import dense_keys

SHOWN = ("clean_country", "clean_host")


def extend_history(seen: DataFrame, history: DataFrame | None = None, shown: Sequence[str] = SHOWN) -> DataFrame:
    """``history`` after one or more refreshes: ``ena_run``, ``valid_from``, ``valid_to`` (null while the values hold) and the
    columns ``shown``. ``seen`` has a row per run and refresh day ``seen_on`` with the run's values on that day; rows
    may be left out where nothing changed. A repeated refresh adds nothing, and a run that a
    refresh no longer lists keeps its last values."""
    values = F.struct(*shown).alias("_values")
    rows = seen.select("ena_run", F.col("seen_on").alias("valid_from"), values)
    if history is not None:
        rows = rows.unionByName(history.select("ena_run", "valid_from", values))
    order = Window.partitionBy("ena_run").orderBy("valid_from")
    first = F.row_number().over(order) == 1
    changed = (rows.distinct().withColumn("_new", first | ~F.col("_values").eqNullSafe(F.lag("_values").over(order)))
               .where("_new").drop("_new"))
    return changed.select("ena_run", "valid_from", F.lead("valid_from").over(order).alias("valid_to"), "_values.*")


def as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """Each run that was known on ``day``, with its values then."""
    return history.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))


def samples_as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """Runs per country as a report of ``day`` showed them."""
    return as_of(history, day).where("clean_country IS NOT NULL").groupBy("clean_country").agg(F.count(F.lit(1)).alias("n_sample"))


def extend_dimension(runs: DataFrame, columns: Sequence[str], id_col: str, known: DataFrame | None = None) -> DataFrame:
    """The dimension table of ``columns``: values in ``known`` keep their id and new ones follow the highest."""
    values = runs.select(*columns).distinct()
    if known is None:
        return dense_keys(values, list(columns), key_col=id_col, start=1)
    # Set difference compares nulls as equal.
    new = dense_keys(values.exceptAll(known.select(*columns)), list(columns), key_col=id_col,
                     start=known.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0] + 1)
    return known.unionByName(new)
