"""Prepares a text corpus for training: from raw documents to packed sequences.

The stages run in the order of ``STAGES``. Each takes the documents that the one before kept, and all but the last
return documents with the same columns. ``run`` writes each stage's result as Parquet, so a lost executor
costs no more than the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm import line_dedup, mixing, near_dedup, packing, quality, queries
from repolens.session import fresh_work_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rejects documents that score below the least quality."""
    model = queries.quality_model(docs, spark, folder)
    return quality.score(docs, model, name="_score").where(F.col("_score") >= queries.LEAST_QUALITY).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes passages of three and more lines that earlier documents have. Documents stay, with the rest of their
    text; one that only repeats others is left without text."""
    left = line_dedup.drop_repeated_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    kept = near_dedup.near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_id"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources' words stand in the ratio of their weights."""
    mixed = mixing.mix_sources(docs, queries.word_count(), queries.source_weight)
    return mixing.repeat_copies(mixed).select(*docs.columns)


def pack_for_training(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into sequences of 2048 words; copies of one document go to different sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_passages),
    ("MinHash near-dedup", keep_one_of_near_copies),
    ("source mixing", mix_to_weights),
    ("best-fit packing", pack_for_training),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed sequences, one row a piece."""
    work = fresh_work_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
