"""Joining a large fact table to a small dimension table without letting a
hot key land in one task.

The dimension is broadcast only behind a check of its size: one count on the
dimension itself. Beyond the limit, the join runs as a salted shuffle join:
every fact row gets a deterministic salt in ``[0, buckets)`` from a hash of
its own values, and every dimension row is replicated once per salt, so the
rows of a key that holds a third of the facts are spread over ``buckets``
tasks. Each fact row still meets every matching dimension row exactly once,
so inner, left, semi and anti joins give the same rows as the plain join.

The salt is a hash, not a random number, so a recomputed map task sends its
rows to the same reducers as the first attempt.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension rows up to which a broadcast is allowed; a few hundred thousand
# short rows stay well under typical executor memory.
MAX_BROADCAST_ROWS = 200_000
SALT_BUCKETS = 64


_ROW_COUNTS: OrderedDict[tuple, int] = OrderedDict()
_MAX_REMEMBERED = 256


def dimension_rows(dim: DataFrame) -> int:
    """Row count of a dimension, remembered per plan and input files: the
    same alias or definition table is joined several times in one job, and a
    rewritten input has new file names, so it is counted afresh."""
    key = (dim.semanticHash(), tuple(sorted(dim.inputFiles())))
    if key in _ROW_COUNTS:
        _ROW_COUNTS.move_to_end(key)
        return _ROW_COUNTS[key]
    n = dim.count()
    _ROW_COUNTS[key] = n
    if len(_ROW_COUNTS) > _MAX_REMEMBERED:
        _ROW_COUNTS.popitem(last=False)
    return n


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "inner",
                   max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                   salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """``fact.join(dim, on, how)`` for a dimension ``dim`` that is small next
    to ``fact``; ``on`` names the join columns, present in both."""
    keys = [on] if isinstance(on, str) else list(on)
    if dimension_rows(dim) <= max_broadcast_rows:
        return fact.join(F.broadcast(dim), keys, how)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(salt_buckets)).cast("int")
    salted_fact = fact.withColumn("_salt", salt)
    replicated = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_fact.join(replicated, keys + ["_salt"], how).drop("_salt")
