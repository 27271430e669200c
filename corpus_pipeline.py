"""Clean a corpus of documents and pack it for training.

Stages run one after another. Each works on all documents its predecessor kept,
and its result is written as Parquet and read again, so a stage that fails is
repeated from stored input. All stages but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm import decontamination, language, near_duplicates, packing, repeated_lines
from casebook.sources.storage import work_root, write_parquet
from casebook.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a clear language."""
    found = language.identify(docs.select(F.struct("*").alias("row"), "text"), language.learn_dictionaries(docs))
    return found.where("accepted").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus; documents left without text go."""
    cut = repeated_lines.drop_repeated_lines(docs).where("n_removed = 0 or trim(text) <> ''")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.char_length("text")))
    return cut.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    kept = near_duplicates.group_near_duplicates(docs, percent=80).where("not kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    leaks = decontamination.find_passages(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of what is left into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; intermediate tables go to the session's shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = spark.read.parquet(write_parquet(stage(spark, docs, sf_dir), f"{work_root(spark)}/corpus/{name.replace(' ', '_')}"))
    return docs
