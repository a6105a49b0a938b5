"""Typed loads of the warehouse's lookup files: primer schemes, PCR and LAMP
primers, amino-acid symbols, genes, countries and the data dictionary.

Every file is read with a fixed schema (never inferred), so a malformed value
becomes null instead of changing a column's type between loads. ``NA`` is
read as text, not as a missing value: it is Namibia's two-letter code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Columns of each lookup file as its header names them, its separator, and whether it has a header line.
LOOKUPS = {
    "amino_acid_symbol": ("aa_full_name string, aa_three_letter_symbol string, aa_single_letter_symbol string", "\t", True),
    "country_iso": ("iso_a3 string, iso_a2 string, country_name string, country_name_local string", "\t", True),
    "gene": ("row_index int, gene_id string, gene_name string", ",", True),
    "table_description": ("type string, table_name string, title string, description string", "\t", True),
    "column_description": ("table_name string, column_name string, description string", "\t", True),
    "pcr_primers": (
        "target_gene string, origin string, country string, type string, primer_name string, primer_set "
        "string, original_primer_name string, target_sequence string, target_sequence_start_pos int, "
        "target_sequence_end_pos int, primer_size_bp int, reference_genome string, update_time string, "
        "doi string, reference string, other_reference string", "\t", True),
    "lamp_primers": (
        "target_gene string, origin string, country string, cat_type string, primer_set string, "
        "primer_name string, primer_name_type string, type string, original_primer_name string, "
        "primer_sequence_5_3 string, target_sequence_start_pos int, target_sequence_end_pos int, "
        "primer_size_bp int, reference_genome string, update_time string, doi string, reference string", "\t", True),
}

BED6 = "chrom string, start int, end int, name string, primerpool int, strand string"
BED7 = BED6 + ", sequence string"
PRIMER_SEQUENCES = "name string, pool string, sequence string, length string, gc_pct string, tm string"


def _read(spark: SparkSession, path: str, schema: str, sep: str, header: bool) -> DataFrame:
    return (spark.read.schema(schema).option("sep", sep).option("header", header)
            .option("mode", "PERMISSIVE").option("nullValue", "")
            .csv(path))


def load_lookup(spark: SparkSession, name: str, path: str) -> DataFrame:
    """One lookup file as a typed table (see :data:`LOOKUPS`); the gene file's
    leading row index is dropped."""
    if name not in LOOKUPS:
        raise KeyError(f"unknown lookup {name!r}; known: {sorted(LOOKUPS)}")
    schema, sep, header = LOOKUPS[name]
    df = _read(spark, path, schema, sep, header)
    return df.drop("row_index") if name == "gene" else df


def load_primers(spark: SparkSession, bed_path: str, sequences_path: str | None = None,
                 header: bool = False) -> DataFrame:
    """A primer scheme in BED form with 1-based starts. Without
    ``sequences_path`` the BED has a seventh column holding each primer's
    sequence; otherwise the six-column BED is right-joined on ``name`` to the
    sequence file, so every sequenced primer appears, placed or not."""
    cols = ["chrom", "start", "end", "name", "primerpool", "strand", "sequence"]
    if sequences_path is None:
        bed = _read(spark, bed_path, BED7, "\t", header)
        return bed.withColumn("start", F.col("start") + 1).select(*cols)
    bed = _read(spark, bed_path, BED6, "\t", header)
    seq = _read(spark, sequences_path, PRIMER_SEQUENCES, "\t", False).select("name", "sequence")
    return (bed.withColumn("start", F.col("start") + 1)
            .join(seq, "name", "right").select(*cols))
