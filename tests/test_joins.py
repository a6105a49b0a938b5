"""The dimension join gives the plain join's rows on both of its paths:
size-checked broadcast and the salted shuffle join beyond the limit."""

from __future__ import annotations

import pytest

from genowatch.functions.joins import join_dimension
from tests.helpers import rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [0, 1_000])
def test_dimension_join_equals_plain_join(spark, how, limit):
    # one hot key holding most fact rows, repeated fact rows, a null key
    facts = [("UK", i % 7) for i in range(300)] + [("FR", 1), ("FR", 1), ("XX", 2), (None, 3)]
    fact = spark.createDataFrame(facts, "k string, v int")
    dim = spark.createDataFrame([("UK", "United Kingdom"), ("FR", "France"), ("FR", "Francia"),
                                 (None, "none")], "k string, name string")
    got = join_dimension(fact, dim, "k", how, max_broadcast_rows=limit, salt_buckets=5)
    assert got.columns == fact.join(dim, "k", how).columns
    assert rows(got) == rows(fact.join(dim, "k", how))
