"""Helpers for building small input tables and comparing results.

Every variant-call record, annotation and file built here is made up for the
tests; only the layout follows the delivered files."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = ("vcf_lines", "archive_members", "coverage_files", "run_metadata", "case_counts",
                "lineage_defs", "countries", "country_aliases", "blocked_runs", "load_ledger",
                "operation_log", "mutation_searches", "primer_scheme", "primer_sequences")

ANN_TAIL = "|HIGH|S|GU280_gp02|transcript|GU280_gp02|protein_coding|1/1"


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows(df: DataFrame, cols: Iterable[str] | None = None) -> list[tuple]:
    """Rows of ``df`` (optionally only ``cols``) as sorted normalised tuples."""
    if cols is not None:
        df = df.select(*cols)
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_sort_key)


def duck_rows(con, sql: str, cols: list[str]) -> list[tuple]:
    cur = con.execute(sql)
    names = [c[0] for c in cur.description]
    idx = [names.index(c) for c in cols]
    return sorted((tuple(norm(r[i]) for i in idx) for r in cur.fetchall()), key=_sort_key)


def duck_over(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def vcf_file(snapshot: str, run: str, records: list[str], header: list[str] | None = None,
             tool: str = "lofreq") -> list[tuple]:
    """Rows of the line table for one delivered variant-call file."""
    head = header if header is not None else [
        "##fileformat=VCFv4.0", "##fileDate=20210101", f"##source={tool}",
        "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO"]
    lines = head + records
    member = f"vcf/{run}.annot.vcf.gz"
    return [(snapshot, member, i + 1, line) for i, line in enumerate(lines)]


def record(pos, ref, alt, info, qual="60", chrom="MN908947.3", filt="PASS") -> str:
    return "\t".join([chrom, str(pos), ".", ref, alt, str(qual), filt, info])


def lines_df(spark: SparkSession, rows_: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows_, "snapshot string, member string, line_no int, line string")


def members_df(spark: SparkSession, rows_: list[tuple]) -> DataFrame:
    """Archive listing rows ``(archive, member, size_bytes, readable)``."""
    full = [(a, m, s, dt.datetime(2021, 1, 1), r) for a, m, s, r in rows_]
    return spark.createDataFrame(
        full, "archive string, member string, size_bytes long, modified_ts timestamp, readable boolean")


def coverage_df(spark: SparkSession, rows_: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows_, "snapshot string, member string, depth array<int>")


def write_tables(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> str:
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
