"""Candidates for set similarity from the rarest members of each set.

With all members in one order, rarest first, two sets that overlap enough share a member so early in both that enough of
either set is left from there on. Text that a whole family of documents shares comes late in that order, so it
pairs documents only if it makes up enough of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.session import stored

#: Members are counted by their last bits. Counts that mix members only make the order less apt, never the result less complete.
COUNTERS = 1 << 18


def candidate_pairs(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of ids, a below b, with different labels. Every such pair whose Jaccard similarity reaches
    ``similarity`` is among them.

    ``sets`` has a row for each set: ``id``, ``label`` and ``shingles``, an array of ints.
    """
    counted = sets.select(F.explode("shingles").alias("shingle")).groupBy(F.col("shingle").bitwiseAND(COUNTERS - 1).alias("counter")).count().toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[counted["counter"].to_numpy()] = counted["count"].to_numpy()
    sent = sets.sparkSession.sparkContext.broadcast(counts)

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for shingles in rows["shingles"]:
                own = np.unique(shingles)
                own = own[np.lexsort((own, sent.value[own & (COUNTERS - 1)]))]
                # The largest set that is similar if this is the first common member and all later ones are common too.
                reach = np.floor(np.arange(len(own), 0, -1) * (1 + similarity) / similarity - len(shingles) + 1e-6).astype(np.int64)
                early = reach >= similarity * len(shingles) - 1e-6
                found.append((len(shingles), own[early], reach[early]))
            yield pd.DataFrame({"id": rows["id"], "label": rows["label"], "n": [x[0] for x in found], "shingle": [x[1] for x in found], "reach": [x[2] for x in found]})

    held = sets.select("id", "label", "shingles").mapInPandas(rarest, "id long, label long, n long, shingle array<int>, reach array<long>")
    held = stored(held.select("id", "label", "n", F.inline(F.arrays_zip("shingle", "reach"))))
    groups = held.groupBy("shingle", "label").agg(F.count("*").alias("size"), F.min("n").alias("least"), F.max("reach").alias("most"))
    shared = groups.groupBy("shingle").agg(
        F.max(F.struct("size", "label"))["label"].alias("main"), F.min("least").alias("least"), F.max("most").alias("most"), F.count("*").alias("groups")
    )
    held = stored(held.join(shared.where("groups > 1"), "shingle").where("reach >= least AND n <= most").drop("least", "most", "groups"))
    # The largest group of a shingle meets the others, never itself.
    a, b = held.where("label != main").alias("a"), held.alias("b")
    similar = "a.label != b.label AND a.n <= b.reach AND b.n <= a.reach AND (b.label = b.main OR a.id < b.id)"
    pairs = a.join(b, F.col("a.shingle") == F.col("b.shingle")).where(similar)
    return pairs.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()
