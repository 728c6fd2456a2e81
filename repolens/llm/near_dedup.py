"""Groups near-duplicate documents by MinHash.

One hash permutation gives each document a whole signature; bins that stay empty borrow from filled ones
(optimal densification). Documents that agree in a band of bins share a bucket. A bucket proposes a star of
links, from one member to all others, never all pairs, and every link is confirmed on the full shingle
sets. Buckets whose members are not one group by then propose another star. What a few stars leave open, as in
families of documents built on one template, is compared by an exact join on rare shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.llm import shingles
from repolens.llm.prefix_join import candidate_pairs
from repolens.operators.components import contract
from repolens.session import stored

#: Two documents at similarity 0.8 share no bucket with a chance below 1 in 1,000, however unequal in size.
BANDS, ROWS = 50, 7
#: Stars a bucket proposes before its other members are joined by rare shingles. Most buckets are one group after the first.
STARS = 5


def _bucket_ids(found: np.ndarray, order: np.ndarray, offsets: np.ndarray, similarity: float) -> list[int]:
    """A bucket for each band. It tells apart sets of very unequal size, which can't be similar: the classes are four
    times as wide as a similar pair can differ, with edges that shift from band to band."""
    bins = shingles.one_permutation_signature(found, order).reshape(BANDS, ROWS)
    of_size = np.floor(np.log(len(found)) / -np.log(similarity) / 4 + offsets).astype(np.uint64)
    mixed = (np.arange(BANDS, dtype=np.uint64) << np.uint64(32)) | of_size
    for row in bins.T:
        mixed = (mixed ^ row) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64).tolist()


def near_duplicates(docs: DataFrame, length: int = 5, similarity: float = 0.8, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row a document: row_id, ``n_shingles``, ``component_id`` and ``kept``.

    A document's set is its distinct shingles of ``length`` words, lower-cased in A-Z and parted by ASCII
    white space; fewer words make one shingle. Documents are linked when their sets' Jaccard similarity reaches
    ``similarity``, and ``component_id`` is the smallest id that links lead to. ``kept`` marks that document.
    Documents without words, and null texts, are linked with nothing. Rows without an id are kept and
    have no component. Rows that share an id count as one document if their texts are equal, and are linked otherwise.

    Ids are longs. Documents with equal sets are counted as one from the start, so large groups of copies cost one row.
    """
    order = shingles.densification_order(BANDS * ROWS)
    offsets = np.random.default_rng(2).random(BANDS)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = shingles.WordHashes()
        for rows in batches:
            sets = [shingles.shingle_set(t, length, hashes) for t in rows["text"]]
            yield pd.DataFrame({
                "id": rows["id"], "n_shingles": [len(s) for s in sets],
                "content": [blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                "buckets": [_bucket_ids(s, order, offsets, similarity) if len(s) else [] for s in sets],
            })

    # The first half of each hash is compared and moved; the second half settles the pairs that this leaves in doubt.
    def list_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = shingles.WordHashes()
        for rows in batches:
            sets = [shingles.shingle_set(t, length, hashes) for t in rows["text"]]
            halves = [[(s >> np.uint64(bits)).astype(np.uint32).view(np.int32) for s in sets] for bits in (32, 0)]
            yield pd.DataFrame({"id": rows["id"], "shingles": halves[0], "rest": halves[1]})

    texts = docs.select(F.col(row_id).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = stored(texts.mapInPandas(sketch, "id long, n_shingles long, content binary, buckets array<long>"))
    linkable = sketches.where("id IS NOT NULL AND n_shingles > 0")
    unique = linkable.groupBy("content").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("buckets").alias("buckets"))
    members = unique.select("id", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").select("bucket")
    members = stored(members.join(shared, "bucket"))
    labels = stored(unique.select("id", "n", F.col("id").alias("label")).join(members.select("id").distinct(), "id"))
    sets = texts.join(labels.select("id"), "id", "left_semi").mapInPandas(list_shingles, "id long, shingles array<int>, rest array<int>")
    sets = stored(sets.dropDuplicates(["id"]))

    def compared(pairs: DataFrame, shingles: Column) -> DataFrame:
        """Pairs with ``over``: by how many common shingles, times 1 + similarity, they exceed the limit."""
        both = sets.select("id", shingles.alias("set"))
        joined = pairs.join(both.select(F.col("id").alias("b"), F.col("set").alias("set_b")), "b")
        joined = joined.join(both.select(F.col("id").alias("a"), F.col("set").alias("set_a")), "a")
        common = F.size(F.array_intersect("set_a", "set_b"))
        over = common * (1 + similarity) - similarity * (F.size("set_a") + F.size("set_b")) + 1e-9
        return joined.select("a", "b", over.alias("over"), (F.size("set_a") * F.size("set_b").cast("double")).alias("chances"))

    def link(labels: DataFrame, pairs: DataFrame) -> DataFrame:
        """The labels after merging the groups of those pairs that are similar."""
        # Halves of hashes that are equal by chance are fewer than this, but for one pair in billions.
        margin = (1 + similarity) * (3 + 8 * F.col("chances") / 2**32)
        halves = stored(compared(pairs, F.col("shingles")))
        doubtful = halves.where(F.abs("over") < margin).select("a", "b")
        exact = compared(doubtful, F.arrays_zip("shingles", "rest")).where("over >= 0")
        links = halves.where(F.col("over") >= margin).unionByName(exact)
        of = lambda end: labels.select(F.col("id").alias(end), F.col("label").alias(f"label_{end}"))
        joined = links.select("a", "b").join(of("a"), "a").join(of("b"), "b").select(F.col("label_a").alias("a"), F.col("label_b").alias("b"))
        return contract(labels, joined)

    tested = docs.sparkSession.createDataFrame([], "a long, b long")
    for _ in range(STARS):
        grouped = members.join(labels, "id")
        groups = grouped.groupBy("bucket", "label").agg(F.count("*").alias("size"), F.min(F.struct("id", "n")).alias("hub"))
        # The star starts in the smallest group: one star then settles a bucket that is one group but for one member.
        hubs = groups.groupBy("bucket").agg(F.min(F.struct("size", "hub", "label")).alias("from"), F.count("*").alias("groups"))
        hubs = hubs.where("groups > 1").select("bucket", "from.hub", F.col("from.label").alias("hub_label"))
        members = stored(grouped.join(hubs, "bucket"))
        pairs = members.where((F.col("label") != F.col("hub_label")) & (F.least("n", "hub.n") >= similarity * F.greatest("n", "hub.n")))
        pairs = pairs.select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct()
        pairs = stored(pairs.join(tested, ["a", "b"], "left_anti"))
        members = members.where("id != hub.id").select("id", "bucket")
        if pairs.isEmpty():
            break
        tested = tested.unionByName(pairs)
        labels = link(labels, pairs)

    grouped = members.join(labels, "id")
    mixed = grouped.groupBy("bucket").agg(F.min("label").alias("first"), F.max("label").alias("last")).where("first != last")
    open_ids = stored(grouped.join(mixed, "bucket", "left_semi").select("id").distinct())
    if not open_ids.isEmpty():
        pairs = candidate_pairs(sets.join(open_ids, "id").join(labels, "id"), similarity)
        labels = link(labels, pairs.join(tested, ["a", "b"], "left_anti"))

    component = unique.select("content", "id").join(labels.drop("n"), "id", "left").select("content", F.coalesce("label", "id").alias("component_id"))
    return (
        sketches.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("content")).alias("content"))
        .join(component, "content", "left")
        .select(
            F.col("id").alias(row_id), "n_shingles",
            F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
            (F.col("id").isNull() | (F.col("id") == F.coalesce("component_id", "id"))).alias("kept"),
        )
    )
