"""The corpus pipeline: from raw documents to packed training sequences.

Each stage reads what the one before kept and returns documents with the same
columns; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontaminate import contaminated
from tessera.llm.lines import remove_repeated_lines
from tessera.llm.packing import pack_documents, read_vocabulary
from tessera.llm.simhash import near_duplicate_groups
from tessera.llm.store import stored
from tessera.llm.toxicity import THRESHOLD, fit_on_corpus, score_documents
from tessera.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold."""
    model = fit_on_corpus(docs, read_table(spark, sf_dir, "labels"))
    return score_documents(docs, *model).where(F.col("toxicity") < THRESHOLD).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier line repeats; ``n_chars`` follows the text."""
    cleaned = remove_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def _one_row_per_id(docs: DataFrame) -> DataFrame:
    """``docs`` with the longest text of every repeated doc_id; rows without a doc_id all stay."""
    repeated = stored(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1"), "repeated-ids")
    row = F.struct(F.length("text").alias("length"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    longest = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.max(row).alias("longest"))
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(longest.select("longest.row.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every group of near duplicates.

    Of rows that share a doc_id only the one with the longest text takes part.
    Documents without a doc_id are passed on as they are.
    """
    single = _one_row_per_id(docs)
    later = near_duplicate_groups(single.where("doc_id IS NOT NULL")).where("doc_id > component_id").select("doc_id")
    return single.join(later, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage; those without a doc_id are told apart by their text."""
    key = F.coalesce("doc_id", F.xxhash64(F.lit("no doc_id"), "text"))
    leaks = contaminated(docs.select(key.alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    leaks = leaks.select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, key == F.col("_leak"), "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All remaining documents as pieces of training sequences."""
    return pack_documents(docs, read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
