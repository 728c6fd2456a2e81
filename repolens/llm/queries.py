"""The corpus operators as jobs over a folder of tables: each applies one operator, with
production settings, to a whole table and returns its full result in compact columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm import (
    conversation_tree, fingerprints, language_model, lexical_search, line_dedup, mixing, near_dedup, packing, quality, secret_scan, sharding,
    substring_dedup, topk_search,
)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def shard_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Deals the documents into shards of near equal bytes, equal texts beside each other, for readers
    that take one shard each."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = _documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        sharding.text_key(text, F.col("doc_id")).alias("key"),
    )
    placed = sharding.shard_by_size(docs, F.col("key"), F.col("size"), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Lists where each document holds passwords, keys and other secrets, with a digest of the spans
    that the patterns alone find, to redact them and to notice when the patterns' results change."""
    found = secret_scan.find_secrets(_documents(spark, folder).select("doc_id", "text"))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(secret_scan.spans_text(known), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("secrets")).alias("spans"), count("entropy"),
    )


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of three and more lines that earlier documents have."""
    return line_dedup.drop_repeated_lines(_documents(spark, folder)).select("doc_id", "text", "lines_removed")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints every document, and measures how well fingerprints tell a document whose last quarter
    was edited from an unrelated one."""
    pairs = fingerprints.edited_documents(_documents(spark, folder))
    return pairs.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("fingerprint")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        fingerprints.resemblance(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.resemblance(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


#: Words are parted by ASCII white space.
WORDS = r"[^\x20\x09-\x0D]+"
#: Documents that score less are rejected.
LEAST_QUALITY = 0.3


def held_out(row_id: str = "doc_id"):
    """Whether a document is kept from training: a fifth of all, by a hash of the id."""
    return F.crc32(F.col(row_id).cast("string")) % 5 == 0


def quality_model(docs: DataFrame, spark: SparkSession, folder: str) -> quality.Model:
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality.fit(docs, labels, ~held_out())


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Scores the quality of every document, as people labelled some, and says which ones to keep. The documents
    marked as held out never train, so their labels tell how good the scores are."""
    docs = _documents(spark, folder).select("doc_id", "text")
    scored = quality.score(docs, quality_model(docs, spark, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def word_count(text: str = "text"):
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_weight(place: int) -> int:
    """Sources in alphabetical order weigh 1, 2, 3, 1, 2, 3, and so on."""
    return place % 3 + 1


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Plans a mix of all sources with weights 1, 2, 3, 1, ...: how many words it takes of each document."""
    mixed = mixing.mix_sources(_documents(spark, folder), word_count(), source_weight)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 words for training."""
    return packing.pack(_documents(spark, folder))


def search_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors most similar to each hundredth one, exactly: the truth that approximate indexes are measured by."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), topk_search.integer_weights(F.col("embedding"), 1024).alias("weights")
    )
    return topk_search.top_k(vectors, vectors.where("id % 100 = 0"), 10)


def dedup_near(spark: SparkSession, folder: str) -> DataFrame:
    """Groups documents that share four fifths of their four-word shingles, and names the one to keep of each group."""
    return near_dedup.near_duplicates(_documents(spark, folder), length=4)


def dedup_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the strings of 100 bytes that occur earlier in the corpus."""
    left = substring_dedup.drop_repeated_strings(_documents(spark, folder))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return left.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def trace_beginnings(spark: SparkSession, folder: str) -> DataFrame:
    """What a cache of shared beginnings saves when conversations branch off: the first up to three turns of each are
    those of the first conversation of its twenty, as if users had gone on from a few common openings."""
    turns = conversation_tree.number_turns(spark.read.parquet(f"{folder}/conversations.parquet"))
    conv_id = F.col("conv_id")
    branched = conversation_tree.branch_off(turns, conv_id - conv_id % 20, (F.crc32(conv_id.cast("string")) % 4).cast("int"), 3)
    return conversation_tree.beginnings_tree(branched).withColumnRenamed("saved_words", "saved_tokens")


def search_benchmark_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that best match the terms of each benchmark item, to find where benchmarks leaked into the corpus."""
    return lexical_search.search(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), 50)


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a model of four fifths of them. The documents marked as held out never
    train; a twenty-fifth of all sets the mixture weights."""
    part = F.crc32(F.col("doc_id").cast("string"))
    scored = language_model.score_texts(_documents(spark, folder), part % 5 != 1, part % 25 == 2)
    return scored.select("doc_id", (part % 5 == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
