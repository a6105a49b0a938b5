"""Invariants: results do not depend on the number of shuffle partitions, and
the protein-name conversion agrees with a plain statement of its rule."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from genowatch.functions.mutations import AMINO_ACIDS, to_hgvs_p
from genowatch.plans import results
from tests.helpers import rows


@pytest.mark.parametrize("name", ["normalize_calls", "lineage_share", "run_mutation_search",
                                  "operation_transitions"])
def test_result_does_not_depend_on_partition_count(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows(getattr(results, name)(spark, folder))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows(getattr(results, name)(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def _expected(short: str) -> str:
    """The conversion rule written out: first and last character by the
    one-letter table (unknown ones unchanged), the middle kept."""
    first, last = short[0], short[-1]
    middle = short[1:-1] if len(short) > 2 else ""
    return "p." + AMINO_ACIDS.get(first, first) + middle + AMINO_ACIDS.get(last, last)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="ARNDCQEGHILKMFPSTWYVxyz0123456789*", min_size=1, max_size=7),
                min_size=1, max_size=20))
def test_protein_names_follow_the_rule(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "s string")
    got = [r[0] for r in df.select(to_hgvs_p("s")).collect()]
    assert got == [_expected(n) for n in names]
