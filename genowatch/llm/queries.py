"""The corpus operators over a folder of tables: ``documents``, ``labels``,
``benchmark`` and ``pages``. Each function takes ``(spark, folder)`` and returns
a row per document, page, piece or passage of the whole table.

Tokenizer files come from the folder that TOKENIZER_DIR names."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genowatch.llm.bpe import trie_encoder
from genowatch.llm.common import in_fold, stage
from genowatch.llm.decontamination import benchmark_overlaps
from genowatch.llm.extraction import extract_main_text
from genowatch.llm.language import fit_languages, language_of
from genowatch.llm.lines import without_repeated_lines
from genowatch.llm.packing import packed_documents
from genowatch.llm.scoring import count_words, fit_words, score_texts
from genowatch.llm.simhash import near_duplicates
from genowatch.llm.tokens import read_vocabulary
from genowatch.llm.toxicity import fit_toxicity, toxicity_of
from genowatch.llm.wavelet import read_documents, write_shards
from genowatch.plans.store import session_store_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = fit_toxicity(docs, table(spark, folder, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_of(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 1024 tokens."""
    return packed_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), capacity=1024, end_id=2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = fit_languages(docs.filter(~held_out))
    judged = docs.select("doc_id", held_out.alias("held_out"), language_of(model)("text").alias("found"))
    return judged.select("doc_id", "held_out", "found.*")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of benchmark items in documents."""
    return benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every document's token ids to compressed shards and reads them back."""
    path = f"{session_store_root(spark, 'token-shards')}/shards"
    write_shards(table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_documents(spark, path, checksums=True)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 7, 2)
    training = docs.filter(~held_out)
    counts = stage(count_words(training), "word-counts")
    model = fit_words(training, counts)
    return score_texts(docs, counts, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).alias("train_tokens"), "base_score", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"), "text")
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, and which lines those were."""
    return without_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it is in."""
    found = near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    vocabulary = read_vocabulary(tokenizer_file("word_bpe_49k.json"))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            encoder = trie_encoder(vocabulary)
            yield pd.DataFrame([(len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
                                for ids in encoder.encode_each(texts.tolist())], columns=["n_tokens", "ids_sha256", "decoded_sha256"])
    found = table(spark, folder, "documents").select("doc_id", digests.asNondeterministic()("text").alias("found"))
    return found.select("doc_id", "found.*")
