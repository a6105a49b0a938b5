"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genowatch.functions.joins import join_dimension
from genowatch.plans.store import session_store_root


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the key's text leaves ``fold`` modulo ``folds``; false for a null key."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def fresh_name(stem: str, taken: Iterable[str]) -> str:
    """``stem``, with underscores behind until no column in ``taken`` has that name."""
    used = {c.lower() for c in taken}
    while stem.lower() in used:
        stem += "_"
    return stem


def stage(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once under the session's shared checkpoint folder and
    reads it back: later jobs, and tasks rerun after a lost executor, start
    from those files."""
    path = f"{session_store_root(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Removes the shuffle files of each job inside when it ends, for jobs that write their results and are
    not read again; otherwise they stay until the driver happens to collect garbage. Afterwards the session has its own setting back."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def passing_stage(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like :func:`stage` for steps that nobody reads once the work inside has
    written its result; their files, all written here, are removed at the end."""
    root = session_store_root(spark, name)

    def keep(df: DataFrame, step: str) -> DataFrame:
        df.write.parquet(f"{root}/{step}")
        return spark.read.schema(df.schema).parquet(f"{root}/{step}")
    try:
        with brief_shuffles(spark):
            yield keep
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(root)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def sample_per_group(rows: DataFrame, group: str, key: str, per_group: int) -> DataFrame:
    """About ``per_group`` rows of each value of ``group`` (all of a smaller
    group), chosen by a hash of ``key``, so every run takes the same rows.
    Rows with a null group are left out."""
    rows = rows.filter(F.col(group).isNotNull())
    share = rows.groupBy(group).agg((F.lit(per_group * 1_000_000) / F.count("*")).alias("_share"))
    chosen = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) < F.col("_share")
    return join_dimension(rows, share, group).filter(chosen).drop("_share")


def join_few(many: DataFrame, few: DataFrame, on: list[str], how: str = "inner", max_rows: int = 200_000) -> DataFrame:
    """``many.join(few, on, how)`` where ``few`` has short rows and is usually
    small: sent to every task once a count shows that it is, else joined by a shuffle."""
    return many.join(F.broadcast(few) if few.count() <= max_rows else few, on, how)


def release_memory() -> None:
    """Gives free memory back: a Python worker lives on between tasks, and other work needs the room."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)
