"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the one
before kept and ``folder`` holds the ``labels`` and ``benchmark`` tables, and
returns the documents it keeps with all their columns; the last returns token
pieces with their places. Nulls in any column, empty texts, repeated rows and
further columns pass as the operators define; an empty table stays empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genowatch.functions.batches import small_batches
from genowatch.llm.common import fresh_name, stage
from genowatch.llm.decontamination import benchmark_overlaps
from genowatch.llm.lines import without_repeated_lines
from genowatch.llm.packing import packed_documents
from genowatch.llm.quality import fit_quality, quality_verdict
from genowatch.llm.queries import table, tokenizer_file
from genowatch.llm.simhash import near_duplicates


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep. Short ones aren't bad for that alone, nor are those in
    languages that write without spaces."""
    verdict = fresh_name("verdict", docs.columns)
    with small_batches(spark):
        model = fit_quality(docs, table(spark, folder, "labels"), min_words=1)
        return stage(docs.withColumn(verdict, quality_verdict(model)("text")).filter(F.col(verdict)["kept"]).drop(verdict), "good-documents")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that repeat an earlier one; ``n_chars`` follows the text."""
    kept = without_repeated_lines(docs)
    kept = kept.select(kept.columns[:-1])
    return kept.withColumn("n_chars", F.length("text").cast(kept.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id."""
    found = near_duplicates(docs, shingle_words=3, max_bits=3)
    own_hash = fresh_name("text_hash", docs.columns)
    first_id, first_hash = (fresh_name(c, [*docs.columns, own_hash]) for c in ("first_id", "first_hash"))
    firsts = found.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias(first_id), F.col("text_hash").alias(first_hash)).distinct()
    hashed = docs.withColumn(own_hash, F.xxhash64("text"))
    kept = hashed.join(firsts, F.col("doc_id").eqNullSafe(F.col(first_id)) & (F.col(own_hash) == F.col(first_hash)), "left_semi")
    return kept.dropDuplicates(["doc_id", own_hash]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    # An id may be null or stand in several rows, so a document goes by its text as well.
    row = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    leaked = fresh_name("leaked", docs.columns)
    leaks = benchmark_overlaps(docs.select(row.alias("doc_id"), "text"), table(spark, folder, "benchmark"))
    return docs.join(leaks.select(F.col("doc_id").alias(leaked)).distinct(), row == F.col(leaked), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents, placed in sequences of 1024."""
    return packed_documents(docs, tokenizer_file("byte_bpe_50k.json"), capacity=1024, end_id=2)


STAGES = [("quality rules", keep_good), ("line dedup", drop_repeated_lines), ("near-duplicates", drop_near_duplicates),
          ("benchmark decontamination", drop_benchmark_leaks), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; what each returns is written once and read back for the next."""
    docs = table(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
