"""Follows the loader's event log and keeps a table of each stage's outages.

Events may arrive in any order and in batches of any size, so what decides an
outage is the set of events so far: each batch is appended once, under its own id, and only the stages it
touches are looked at anew. A repeated batch replaces itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from genowatch.operators.oplog import stage_outages
from genowatch.plans.store import Store

EVENTS, BATCHES, OUTAGES = "stage_events", "stage_event_batches", "stage_outages"


def follow_batch(store: Store, batch: DataFrame, batch_id: int) -> None:
    """Adds one batch of events and publishes the outages known after it."""
    batch = store.stage("events", batch.select("stage", "event_ts", "exit_code").distinct())
    touched = batch.select("stage").distinct()
    store.append_load(f"batch-{batch_id}", {EVENTS: batch}, BATCHES, touched)
    known = store.loaded(EVENTS, BATCHES).join(F.broadcast(touched), "stage", "left_semi")  # a handful of stages
    outages = stage_outages(known)
    if store.current_versions(OUTAGES):
        outages = outages.unionByName(store.current(OUTAGES).join(F.broadcast(touched), "stage", "left_anti"))
    store.publish({OUTAGES: outages})


def start_outage_stream(events: DataFrame, store: Store, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """``events`` is a streaming DataFrame of the event log; the stream goes on from ``checkpoint`` after a stop."""
    writer = (events.select("stage", "event_ts", "exit_code").writeStream
              .foreachBatch(lambda batch, batch_id: follow_batch(store, batch, batch_id)).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
