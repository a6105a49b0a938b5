"""Storage on plain Parquet: idempotent appends of loads and all-or-nothing
publication of derived tables. Nothing is ever deleted or overwritten.

* Facts of a load are appended under ``<table>/load_id=<id>/attempt=<a>``, and
  the load's ledger rows are appended last under the same two partitions.
  Readers see, for each load id, only the newest attempt that reached the
  ledger: a load that failed half-way is invisible, and a retry (same
  ``load_id``, new attempt) supersedes any earlier attempt instead of adding
  to it.
* Derived tables are published as new versions under
  ``<table>/version=<v>``; a publish marker written after every table of the
  version has committed makes them visible together. A version replaces the
  table or adds rows to it.
* Intermediate results a job reads several times are staged once under
  ``_staging/`` in a fresh folder.

The root must be a folder every executor can reach (a cluster file system or
object store). :func:`session_store_root` takes it from the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException


# Row order and Parquet bloom filters of published tables that are searched by
# value: files sorted by the searched columns give row groups with tight
# min/max statistics, so an equality filter skips most of each file; the bloom
# filter answers "not in this row group" for the rest.
LAYOUTS: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "vcf": (("gene_name", "hgvs_p"), ("hgvs_p",)),
    "cov": (("ena_run", "pos"), ()),
}


class EmptyInputError(ValueError):
    """Raised when a full refresh would replace a table with nothing."""


def session_store_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the session's shared checkpoint folder."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; pass a shared store root explicitly")
    return f"{base.rstrip('/')}/genowatch/{name}-{uuid.uuid4().hex[:12]}"


def run_concurrently(actions: list[Callable[[], object]], parallelism: int = 4) -> list[object]:
    """Runs independent Spark actions from a few driver threads, so their
    jobs share the executors; the first failure is raised after all finish."""
    if parallelism <= 1 or len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        wait(futures)
        return [f.result() for f in futures]


def new_version() -> str:
    """Increasing, unique version or attempt id. A letter prefix keeps
    partition discovery from reading it as a number."""
    return f"v{time.time_ns():020d}{uuid.uuid4().hex[:6]}"


class Store:
    """Tables under one shared root folder."""

    LEDGER_COLUMNS = ["insertion_ts", "ena_run", "snapshot", "integrity", "file_kind"]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, path: str) -> bool:
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs.exists(p)

    # --- loads --------------------------------------------------------------
    def append_load(self, load_id: str, facts: Mapping[str, DataFrame], ledger_name: str,
                    ledger: DataFrame) -> str:
        """Appends every fact table of the load, then its ledger rows, as one new
        attempt of ``load_id``; returns the attempt id."""
        attempt = new_version()
        for name, df in facts.items():
            self._append(df, name, load_id, attempt)
        self._append(ledger, ledger_name, load_id, attempt)
        return attempt

    def _append(self, df: DataFrame, name: str, load_id: str, attempt: str) -> None:
        rows = df.withColumn("load_id", F.lit(load_id)).withColumn("attempt", F.lit(attempt))
        # A partitioned write of no rows leaves no file, so the columns are kept apart.
        self.spark.createDataFrame([], rows.schema).coalesce(1).write.mode("ignore").parquet(self._columns_path(name))
        rows.write.mode("append").partitionBy("load_id", "attempt").parquet(self.path(name))

    def _columns_path(self, name: str) -> str:
        return f"{self.path('_columns')}/{name}"

    def stage(self, name: str, df: DataFrame, by: str | None = None) -> DataFrame:
        """Writes ``df`` once to a fresh staging folder and returns it read back. With
        ``by`` each value of that column has a folder, so a filter on it reads nothing else. Every
        task writes its own rows there, so a value with many rows isn't left to one task."""
        path = f"{self.path('_staging')}/{name}-{new_version()}"
        if by is None:
            df.write.mode("errorifexists").parquet(path)
            return self.spark.read.parquet(path)
        df.write.mode("errorifexists").partitionBy(by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(df.columns)

    def ledger(self, ledger_name: str) -> DataFrame | None:
        """Ledger rows of the effective attempt of every load: the newest
        attempt of each load id."""
        rows = self._read_if_any(ledger_name)
        if rows is None:
            return None
        newest = rows.groupBy("load_id").agg(F.max("attempt").alias("attempt"))
        return rows.join(newest, ["load_id", "attempt"], "left_semi")

    def loaded(self, name: str, ledger_name: str) -> DataFrame | None:
        """Fact rows of the effective attempt of every load the ledger records."""
        led = self.ledger(ledger_name)
        facts = self._read_if_any(name)
        if led is None or facts is None:
            return None
        loads = led.select("load_id", "attempt").distinct()
        return facts.join(loads, ["load_id", "attempt"], "left_semi")

    def _read_if_any(self, name: str) -> DataFrame | None:
        """A table of loads: without rows where loads brought none, None before the first load."""
        if not self._exists(self._columns_path(name)):
            return None
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException as exc:
            if "UNABLE_TO_INFER_SCHEMA" in str(exc) or "PATH_NOT_FOUND" in str(exc):
                return self.spark.read.parquet(self._columns_path(name))
            raise

    # --- published tables ---------------------------------------------------
    def publish(self, tables: Mapping[str, DataFrame], version: str | None = None,
                parallelism: int = 4, added: Collection[str] = ()) -> str:
        """Writes a new version of every table, then the marker that makes them
        current together. A failure before the marker leaves the previous
        versions current. The rows of tables named in ``added`` join those
        already current; other tables are replaced. The tables are independent, so up to
        ``parallelism`` of them are written as concurrent Spark jobs."""
        v = version or new_version()

        def write(name: str, df: DataFrame) -> None:
            sort, bloom = LAYOUTS.get(name, ((), ()))
            if sort and all(c in df.columns for c in sort):
                df = df.sortWithinPartitions(*sort)
            writer = df.write.mode("errorifexists")
            for c in bloom:
                if c in df.columns:
                    writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
            writer.parquet(f"{self.path(name)}/version={v}")

        run_concurrently([lambda n=n, d=d: write(n, d) for n, d in tables.items()], parallelism)
        marker = self.spark.createDataFrame([(name, name in added) for name in tables], "table_name string, added boolean")
        marker.coalesce(1).write.mode("errorifexists").parquet(f"{self.path('_publish')}/version={v}")
        return v

    def current_versions(self, name: str) -> list[str]:
        """The last version that replaced the table and those that added to it since."""
        path = self.path("_publish")
        if not self._exists(path):
            return []
        published = self.spark.read.schema("table_name string, added boolean, version string").parquet(path)
        versions = sorted(published.where(F.col("table_name") == name).select("version", "added").collect())
        replaced = [i for i, (_, added) in enumerate(versions) if not added]
        return [v for v, _ in versions[replaced[-1] if replaced else 0:]]

    def current(self, name: str) -> DataFrame:
        versions = self.current_versions(name)
        if not versions:
            raise KeyError(f"no published version of {name}")
        return self.spark.read.parquet(*[f"{self.path(name)}/version={v}" for v in versions])

    def replace_table(self, name: str, df: DataFrame, forbid_empty: bool = False) -> str:
        """Full refresh of one table; with ``forbid_empty`` an empty input fails
        before anything is written, so the old version stays current."""
        if forbid_empty and df.isEmpty():
            raise EmptyInputError(f"refusing to replace {name} with an empty table")
        return self.publish({name: df})


def copy_table(spark: SparkSession, source: DataFrame, destination: str, with_data: bool = True) -> DataFrame:
    """Backup or staging copy of a table, with its rows or as an empty copy of
    the same schema; returns the copy as written."""
    out = source if with_data else spark.createDataFrame([], source.schema)
    out.write.mode("errorifexists").parquet(destination)
    return spark.read.parquet(destination)
