"""Loads that keep one key table for all deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genowatch.operators import normalize as N
from genowatch.operators.call_keys import delivered_calls, key_ranges, new_call_keys
from genowatch.plans.store import Store

KEYS, LOADS = "vcf_key", "key_loads"


def load_calls(store: Store, load_id: str, calls: DataFrame) -> DataFrame:
    """Gives the new calls of a load their keys and writes its call, annotation and loss-of-function rows under the keys of all
    its calls. Returns the load's :func:`~genowatch.operators.call_keys.key_ranges`.

    Keys are appended with the load and count once its last table is written, so a load that failed leaves no gap. A load
    under an earlier ``load_id`` replaces that one, and gets the same keys if no other load followed."""
    calls = store.stage("calls", calls)
    delivered = store.stage("delivered_calls", delivered_calls(calls))
    known = store.loaded(KEYS, LOADS)
    if known is not None:
        known = known.where(F.col("load_id") != load_id)
    new = store.stage("new_keys", new_call_keys(delivered, known))
    keys = new.drop("snapshot") if known is None else new.drop("snapshot").unionByName(known.select(*[c for c in new.columns if c != "snapshot"]))
    tables = N.normalize_calls(store.stage("call_lines", N.distinct_calls(calls)), keys)
    ranges = store.stage("key_ranges", key_ranges(delivered, new))
    store.append_load(load_id, {KEYS: new, **{f"keyed_{name}": df for name, df in tables.items() if name != KEYS}}, LOADS, ranges)
    return ranges
