"""Document fingerprints: a sketch whose size follows the document's.

A fingerprint keeps every hash of five consecutive words that lies below a fixed share of
the hash range. Fingerprints of parts merge by union, and since both sides are cut at the
same height, the overlap of a short and a very long document is estimated without bias.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens.llm.ranges import range_of

WORDS = 5
#: One hash in so many is kept.
SCALE = 2
_CUT = -(1 << 63) + (1 << 64) // SCALE


def fingerprint(text: Column) -> Column:
    """The ascending distinct hashes below the cut, of every five consecutive words of the whole
    text. Words are parted by ASCII white space. A text of fewer words is one shingle; a null
    text or one without words has an empty fingerprint, and a short text may have one too."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def shingles(w: Column) -> Column:
        ends = F.sequence(F.lit(1), F.greatest(F.size(w) - (WORDS - 1), F.lit(1)))
        return F.when(F.size(w) > 0, F.filter(F.transform(ends, lambda i: F.xxhash64(F.slice(w, i, WORDS))), lambda h: h < _CUT))

    # transform() over one element evaluates the words once for all uses.
    kept = F.element_at(F.transform(F.array(words), shingles), 1)
    return F.coalesce(F.sort_array(F.array_distinct(kept)), F.array().cast("array<bigint>"))


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all of both; 0 when neither has a hash."""
    both, common = F.size(F.array_union(a, b)), F.size(F.array_intersect(a, b))
    return F.when(both > 0, common / both).otherwise(F.lit(0.0))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of a's shingles that b has too; 0 when a has no hash."""
    return F.when(F.size(a) > 0, F.size(F.array_intersect(a, b)) / F.size(a)).otherwise(F.lit(0.0))


def as_text(hashes: Column) -> Column:
    """The hashes as 16 hex digits each."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def edited_documents(docs: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pairs each document with the next one by id (after the last comes the first) and with an edit
    of its text: the last quarter of its characters replaced by as many first characters of the next.

    Returns row_id, ``text``, ``edited`` and their fingerprints ``fingerprint``, ``edited_fingerprint``
    and ``next_fingerprint``. A null text counts as empty. A null id sorts first; rows with the same id
    follow each other by the hash of their text. A single document is its own next.

    Rows are cut into ranges of ids, and each range also gets the first row of the next one, so a task
    sees no more than its range.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        F.col(row_id).alias("_id"),
        F.coalesce(F.col(row_id), F.lit(-(1 << 63))).cast("long").alias("_order"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    cuts = rows.agg(F.percentile_approx("_order", [i / parts for i in range(1, parts)], 20 * parts)).first()[0]
    rows = rows.withColumns({"_range": range_of(F.col("_order"), sorted(set(cuts or ()))), "_after": F.lit(False)})
    firsts = sorted(tuple(r) for r in rows.groupBy("_range").agg(F.min("_order")).collect())
    before = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    guests = spark.createDataFrame(before, "_order long, _range int")
    heads = rows.where(F.col("_order").isin([first for first, _ in before])).drop("_range", "_after")
    heads = heads.join(F.broadcast(guests), "_order").withColumn("_after", F.lit(True))

    in_range = Window.partitionBy("_range").orderBy("_after", "_order", F.xxhash64("text"))
    size = F.length("text")
    changed = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - changed), F.substring("_next", F.lit(1), changed))
    return (
        rows.unionByName(heads)
        .withColumn("_next", F.lead("text").over(in_range))
        .withColumn("fingerprint", fingerprint(F.col("text")))
        .withColumn("next_fingerprint", F.lead("fingerprint").over(in_range))
        .where(~F.col("_after"))
        .withColumn("edited", edited)
        .withColumn("edited_fingerprint", fingerprint(F.col("edited")))
        .select(F.col("_id").alias(row_id), "text", "edited", "fingerprint", "edited_fingerprint", "next_fingerprint")
    )
