"""Readers of the curated text inputs: the archive's run report and the
lineage definition file. Both become the same tables the warehouse reads
from Parquet (``run_metadata``, ``lineage_defs``), every column as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genowatch.operators.metadata import RAW_COLUMNS
from genowatch.plans.store import EmptyInputError

# Columns of the lineage definition file, in the table's (lower-case) names.
DEFINITION_COLUMNS = ["who_label", "pango", "type_variant", "description", "amino_acid_change",
                      "protein_codon_position", "ref_protein", "alt_protein", "gene", "effect",
                      "ref_pos_alt", "ref", "alt"]

_BOM = "\ufeff"  # UTF-8 byte-order mark, as some spreadsheet exports begin


def _text_table(spark: SparkSession, path: str, sep: str) -> DataFrame:
    # No schema inference: every column stays text, so values such as dates
    # in mixed formats or "not collected" reach the cleaning step unchanged.
    return (spark.read.option("header", True).option("sep", sep).option("inferSchema", False)
            .option("encoding", "UTF-8").csv(path))


def scan_metadata(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """The run report (run id and 33 fields) as text columns in the table's
    order. An empty extract is an error, so a failed download can never
    replace the metadata table with nothing."""
    raw = _text_table(spark, path, sep)
    missing = [c for c in RAW_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"run report lacks columns {missing}")
    out = raw.select(*RAW_COLUMNS)
    if out.isEmpty():
        raise EmptyInputError(f"the run report at {path} has no rows")
    return out


def read_lineage_defs(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """The lineage definition file as the ``lineage_defs`` table. Header names
    are matched case-insensitively (``WHO_label``, ``REF_protein``) and a
    leading byte-order mark is ignored, so the older semicolon-separated
    exports read alike (pass ``sep=';'``)."""
    raw = _text_table(spark, path, sep)
    names = {c.lstrip(_BOM).strip().lower(): c for c in raw.columns}
    missing = [c for c in DEFINITION_COLUMNS if c not in names]
    if missing:
        raise ValueError(f"definition file lacks columns {missing}")
    return raw.select(*[F.col(f"`{names[c]}`").alias(c) for c in DEFINITION_COLUMNS])
