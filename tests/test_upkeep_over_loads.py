"""Jobs that carry something from load to load: loading piece by piece, together or twice gives the same."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from genowatch.operators import calls as C
from genowatch.operators import coverage as CV
from genowatch.operators import history as H
from genowatch.operators import mutation_index as X
from genowatch.operators import normalize as N
from genowatch.operators import search as S
from genowatch.operators.oplog import stage_outages
from genowatch.plans.call_key_store import KEYS, LOADS, load_calls
from genowatch.plans.store import Store
from genowatch.plans.warehouse import Warehouse
from genowatch.streaming.outages import OUTAGES, start_outage_stream
from tests.helpers import lines_df, record, rows, vcf_file

SHARE = ["collection_date", "country", "variant_id", "n", "n_all", "pct"]


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return Warehouse(spark, f"{data_dir}/sf0.001")


def _delivered(wh, snapshots) -> tuple:
    members = wh.members.where(F.substring_index("archive", "_", 1).isin(*snapshots))
    return members, wh.lines.where(F.col("snapshot").isin(*snapshots))


def test_call_keys_go_on(spark, scratch):
    def calls(snapshot, *positions):
        files = [vcf_file(snapshot, "ERR1", [record(p, "A", "T", "AF=0.9;ANN=T|missense_variant|HIGH|S") for p in positions])]
        return C.parse_calls(C.scan_vcf(lines_df(spark, sum(files, []))))
    store = Store(spark, f"{scratch}/keys")
    assert rows(load_calls(store, "1", calls("dl-1", 5, 7, 9))) == [("dl-1", 3, 3, 0, 2)]
    assert rows(load_calls(store, "2", calls("dl-2", 7, 8).unionByName(calls("dl-3", 7, 8, 4)))) == [("dl-2", 2, 1, 3, 3), ("dl-3", 3, 1, 4, 4)]
    before = rows(store.loaded(KEYS, LOADS), ["pos", "key"])
    assert rows(load_calls(store, "3", calls("dl-2", 7, 8))) == [("dl-2", 2, 0, None, None)]
    assert rows(load_calls(store, "3", calls("dl-2", 7, 8))) == [("dl-2", 2, 0, None, None)]  # a retry
    assert rows(store.loaded(KEYS, LOADS), ["pos", "key"]) == before and sorted(key for _, key in before) == [0, 1, 2, 3, 4]
    keyed = store.loaded("keyed_annotation", LOADS)
    assert keyed.join(store.loaded(KEYS, LOADS), "key", "left_anti").count() == 0 and keyed.count() == 3 + 3 + 2


# Made-up changes of made-up runs; 70 of them, so that the bits of one row don't suffice.
@pytest.mark.parametrize("included, excluded", [(["p.A1B"], []), (["p.A1B", "p.C2D"], ["p.E3F"]), (["p.none"], []), ([], ["p.A1B"])])
def test_index_answers_searches(spark, scratch, included, excluded):
    pick = random.Random(4)
    changes = ["p.A1B", "p.C2D", "p.E3F", "p.ter", *S.DEFAULT_INCLUDED]
    aa = [(f"ERR{i}", c, pick.choice(["France", "Chad"]) if i % 9 else country, dt.date(2021, 1, 1 + i % 5))
          for i in range(150) for country in ("France", "Chad") for c in changes if (i * 7 + changes.index(c)) % 4 or i % 10 == 0]
    aa = spark.createDataFrame(aa, "ena_run string, hgvs_p string, country string, collection_date date").distinct()
    low = spark.createDataFrame([(f"ERR{i}", 1 + i % 3) for i in range(0, 200, 6)], "ena_run string, pos_aa int")
    store = Store(spark, f"{scratch}/index")
    store.publish(X.build_index(aa, low))
    index = {name: store.current(name) for name in ("index_runs", "index_changes", "index_codons", "index_countries")}
    samples = S.custom_variant_samples(aa, included, excluded)
    assert rows(X.search_index(index, included, excluded, only_covered=False)) == rows(samples)
    assert rows(X.search_index(index, included, excluded)) == rows(S.custom_variant_covered(samples, low, included, excluded))


def test_index_answers_stored_searches(spark, wh, data_dir, scratch):
    for folder in ("odd", "sf0.01"):
        own = Warehouse(spark, f"{data_dir}/{folder}")
        store = Store(spark, f"{scratch}/{folder}")
        store.publish(X.build_index(store.stage("aa", own.aa), own.low_codons))
        index = {name: store.current(name) for name in ("index_runs", "index_changes", "index_codons", "index_countries")}
        searches = own.table("mutation_searches")
        want = rows(S.run_mutation_search(searches, own.aa, own.low_codons))
        assert rows(X.answer_searches(index, searches)) == want and want


def test_gaps_hold_the_low_positions(spark, wh):
    gaps = CV.coverage_gaps(wh.cov)
    apart = gaps.select("ena_run", F.explode(F.sequence("start_pos", "end_pos")).alias("pos"))
    assert rows(apart) == rows(wh.cov.where("coverage <= 30").select("ena_run", "pos").distinct())
    assert rows(CV.codons_in_gaps(gaps)) == rows(wh.low_codons)


def test_outages_do_not_depend_on_batches(spark, scratch):
    pick = random.Random(5)
    start = dt.datetime(2021, 1, 1)
    events = [(start + dt.timedelta(hours=pick.randrange(40)), stage, pick.choice([0, 0, 1, 7])) for stage in range(3) for _ in range(30)]
    log = spark.createDataFrame(events, "event_ts timestamp, stage int, exit_code int")
    store, folder = Store(spark, f"{scratch}/outages"), f"{scratch}/log"
    for part in range(3):  # the stream stops after each and goes on from its checkpoint
        some = spark.createDataFrame(events[part::3], log.schema)
        some.repartition(2).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(folder)
        start_outage_stream(stream, store, f"{scratch}/progress", available_now=True).awaitTermination()
    want = []
    for stage in range(3):
        open_ = None
        for ts, _, code in sorted({e for e in events if e[1] == stage}, key=lambda e: (e[0], e[2])):
            if code and open_ is None:
                open_ = [stage, ts, None, 1, code]
                want.append(open_)
            elif code:
                open_[3:] = [open_[3] + 1, code]
            elif open_:
                open_[2], open_ = ts, None
    columns = ["stage", "started_ts", "ended_ts", "n_failed", "last_exit_code"]
    expected = rows(spark.createDataFrame(want, "stage int, started_ts timestamp, ended_ts timestamp, n_failed long, last_exit_code int"))
    assert rows(store.current(OUTAGES), columns) == rows(stage_outages(log), columns) == expected


def test_history_of_refreshes(spark):
    def seen(day, *runs):
        return spark.createDataFrame([(r, dt.date(2021, day, 1), c, "Homo sapiens") for r, c in runs],
                                     "ena_run string, seen_on date, clean_country string, clean_host string")
    first = seen(1, ("a", None), ("b", "Chad"))
    second = seen(2, ("a", "France"), ("b", "Chad"), ("c", "Chad"))
    history = H.extend_history(second, H.extend_history(first))
    want = [("a", "2021-01-01", "2021-02-01", None), ("a", "2021-02-01", None, "France"), ("b", "2021-01-01", None, "Chad"), ("c", "2021-02-01", None, "Chad")]
    columns = ["ena_run", "valid_from", "valid_to", "clean_country"]
    assert set(rows(history, columns)) == set(want) == set(rows(H.extend_history(first.unionByName(second)), columns))
    assert rows(H.extend_history(second, history)) == rows(history) == rows(H.extend_history(first, history))
    assert rows(H.samples_as_of(history, dt.date(2021, 1, 20))) == [("Chad", 1)]
    assert rows(H.samples_as_of(history, dt.date(2021, 2, 1))) == [("Chad", 2), ("France", 1)]
    known = H.extend_dimension(first, ["clean_country"], "id")
    assert rows(H.extend_dimension(second, ["clean_country"], "id", known)) == [("Chad", 2), ("France", 3), (None, 1)]


def test_normalized_calls_keep_the_line_that_counts(spark):
    """A call on two lines, the first of which has only an annotation that doesn't count."""
    lines = vcf_file("dl-1", "ERR1", [record(23063, "A", "T", "AF=0.9;ANN=T|upstream_gene_variant|MODIFIER|S"),
                                      record(23063, "A", "T", "AF=0.6;ANN=T|missense_variant|MODERATE|S")])
    calls = C.parse_calls(C.scan_vcf(lines_df(spark, lines)))
    assert rows(N.filtered_calls(N.normalize_calls(N.distinct_calls(calls))), ["ena_run", "pos", "af"]) == [("ERR1", 23063, 0.6)]
