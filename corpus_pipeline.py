"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder), where folder holds the tables the
stage learns from, and returns a DataFrame that run() writes to the shared
work folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.mixing import mix_documents
from marketlens.llm.near_duplicates import near_duplicate_groups
from marketlens.llm.packing import pack_documents
from marketlens.llm.quality import fit_quality, score_quality
from marketlens.llm.repeated_lines import drop_repeated_lines
from marketlens.llm.tables import stored

#: Documents with a lower quality score are rejected.
MIN_QUALITY = 0.5


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents of poor quality, as the labels table of `folder` marks it."""
    network = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), F.col("doc_id").isNotNull())
    return score_quality(docs, network).where(F.col("score") >= MIN_QUALITY).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that an earlier document or line already holds; a document left without any text goes."""
    cleaned = drop_repeated_lines(docs).where("n_repeated = 0 or trim(text) <> ''")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    repeats = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents to its target weight, in shuffled order."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents' tokens into single-document sequences of power-of-two lengths."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in `folder`; returns the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
