"""Dense integer keys, the normalized shapes and the loader event log."""

from __future__ import annotations

import datetime as dt

from genowatch.functions.keys import dense_keys
from genowatch.operators import normalize as N
from genowatch.operators import oplog as O
from tests.helpers import rows


def test_dense_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 500).selectExpr("cast(id * 7919 % 500 as string) as k", "id % 3 as g")
    expected = sorted(str(i) for i in range(500))
    for parts in (1, 3, 16):
        keyed = dense_keys(df.repartition(parts), ["k"], num_partitions=parts, start=5)
        got = sorted((r["key"], r["k"]) for r in keyed.collect())
        assert got == [(i + 5, k) for i, k in enumerate(expected)]


def test_call_keys_reuse_existing_and_continue(spark):
    calls = spark.createDataFrame([("R1", 5, "A", "G"), ("R1", 5, "A", "G"), ("R0", 9, "C", "T"),
                                   ("R2", 1, "A", None)], "ena_run string, pos int, ref string, alt string")
    keys = N.call_keys(calls)
    assert rows(keys) == [(0, "R0", 9, "C", "T"), (1, "R1", 5, "A", "G")]
    more = spark.createDataFrame([("R1", 5, "A", "G"), ("R3", 2, "G", "A")], calls.schema)
    assert rows(N.call_keys(more, keys)) == [(1, "R1", 5, "A", "G"), (2, "R3", 2, "G", "A")]


def _log(spark, events):
    return spark.createDataFrame(
        [(dt.datetime(2021, 1, d, h), s, e, x) for d, h, s, e, x in events],
        "event_ts timestamp, stage int, exit_code int, extra_info string")


def test_new_file_count_gate(spark):
    log = _log(spark, [
        (1, 1, 1, 0, "{}"), (1, 2, 2, 0, '{"command": "load vcf", "n_files": 5}'),
        (2, 1, 1, 0, '{"command": "stage"}'),
        (2, 2, 2, 0, '{"command": "load vcf", "n_files": 3}'),
        (2, 3, 2, 0, '{"command": "load cov", "n_files": 4}'),
        (2, 4, 2, 1, '{"command": "load cov", "n_files": 100}'),
        (2, 5, 2, 0, '{"command": "load meta", "n_files": 100}'),
        (2, 6, 2, 0, "{not json"), (2, 7, 2, 0, None), (2, 8, 2, 0, "[1, 2]"),
    ])
    assert O.new_file_count(log).collect()[0][0] == 7
    no_stage = log.where("stage <> 1")
    assert O.new_file_count(no_stage).collect()[0][0] is None
    nothing_after = _log(spark, [(1, 1, 1, 0, "{}")])
    assert O.new_file_count(nothing_after).collect()[0][0] == 0


def test_transitions_and_latest(spark):
    log = _log(spark, [(1, 1, 0, 0, None), (1, 2, 1, 0, None), (1, 2, 2, 3, None)])
    got = rows(O.operation_transitions(log), ["stage", "exit_code", "last_stage", "last_exit_code"])
    assert got == [(0, 0, -1, -1), (1, 0, 0, 0), (2, 3, 1, 0)]
    assert O.latest_operations(log, 1).collect()[0]["event_ts"] == dt.datetime(2021, 1, 1, 2)


def test_normalized_metadata_round_trips_dimension_values(spark, data_dir):
    from pyspark.sql import functions as F

    from genowatch.plans.warehouse import Warehouse
    for folder in ("odd", "sf0.01"):
        meta = Warehouse(spark, f"{data_dir}/{folder}").meta
        out = N.normalize_metadata(N.distinct_runs(meta))
        runs = meta.where("ena_run IS NOT NULL").select("ena_run").distinct().count()
        md, ext = out["metadata"], out["metaextension"]
        assert md.count() == runs == md.select("ena_run").distinct().count()
        ids = md.select("ena_run", "host_id", "instrument_id").join(
            ext.select("ena_run", "library_id", "collector_id"), "ena_run")
        for name, (id_col, cols) in N.DIMENSIONS.items():
            dim = out[name]
            assert dim.count() == dim.select(id_col).distinct().count()
            resolved = ids.join(dim, id_col, "left").select("ena_run", *[F.col(c).alias(f"d_{c}") for c in cols])
            original = meta.select("ena_run", *cols)
            same = F.lit(True)
            for c in cols:
                same = same & F.col(f"d_{c}").eqNullSafe(F.col(c))
            # a run kept twice by the checklist rule keeps one of its rows
            matched = resolved.join(original, "ena_run").where(same).select("ena_run").distinct().count()
            assert matched == runs, (folder, name)


def test_latest_operation_ties_are_broken_repeatably(spark):
    log = _log(spark, [(3, 5, 2, 0, "b"), (3, 5, 2, 1, "a"), (3, 5, 1, 9, None), (2, 1, 6, 0, None)])
    got = O.latest_operations(log, 2).collect()
    assert [(r["stage"], r["exit_code"]) for r in got] == [(2, 1), (2, 0)]
