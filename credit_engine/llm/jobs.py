"""Corpus jobs: each takes the session and a folder of ``<table>.parquet`` and returns its report."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from credit_engine.llm.collocations import collocations
from credit_engine.llm.grading import fit_grades, grade
from credit_engine.llm.language import identify, train
from credit_engine.llm.leakage import find_leaks
from credit_engine.llm.licences import find_licences
from credit_engine.llm.neighbours import nearest
from credit_engine.llm.packing import pack
from credit_engine.llm.repeats import remove_repeats
from credit_engine.llm.rules import clean_lines
from credit_engine.llm.similarity import group_similar
from credit_engine.llm.wrappers import extract_text
from credit_engine.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_path() -> str:
    """The vocabulary with word ends in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document consists of 400-byte strings that also occur elsewhere."""
    cut = remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"), with_text=False)
    return cut.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85% alike."""
    groups = group_similar(_table(spark, folder, "documents"), words=4, percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("group_id").alias("component_id"))


def _held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a checksum of their id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the labelled documents that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    models = train(docs.where(~_held_out(F.col("doc_id"))))
    found = identify(docs.select("doc_id", "text"), models)
    return found.select("doc.doc_id", F.coalesce(_held_out(F.col("doc.doc_id")), F.lit(False)).alias("held_out"), "lang_pred", "score", "cross_entropy", "accepted")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """What the line rules measure in each document, and whether it is kept."""
    rules = clean_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_chars")
    return rules.select("doc.doc_id", *(f"rules.{c}" for c in columns))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return pack(_table(spark, folder, "documents"), tokenizer_path()).withColumnRenamed("id", "doc_id")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents name."""
    return find_licences(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of each document: 0 toxic, 1 of low quality, 2 good; toxic documents are not selected."""
    docs, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    rated = labels.select("doc_id", F.when(F.col("toxic") == 1, 0).otherwise(1 + F.col("quality")).alias("grade"))
    found = grade(docs, fit_grades(docs.join(rated, "doc_id")))
    return found.select("doc.doc_id", "expected_grade", "tail_probability", "selected")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document contains."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = find_leaks(docs, _table(spark, folder, "benchmark"))
    return found.select("doc.doc_id", (F.size("item_ids") > 0).alias("leaked"), "item_ids", "covered")


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two or three words of each language whose words belong together most."""
    return collocations(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    found = nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
    return found.withColumnRenamed("id", "vec_id")
