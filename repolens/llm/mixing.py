"""Mixes sources to target weights by taking each document a whole number of times.

Every source has a target size, so each of its documents should be taken target / size
times: a whole number and a fraction. Pivotal rounding settles the fractions: two documents
are paired, and one gains what the other loses, in words, until one of them is taken
or left for good. Which one gains is drawn so that every document keeps its expected share.
Groups of documents are rounded apart from each other; the one fraction that each group leaves is
settled in ever fewer groups, so a source misses its target by at most one document.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.session import ensure_checkpoint_dir

#: Documents rounded in one group, and groups whose leftovers meet in one.
GROUP_ROWS, FAN_IN = 1000, 64


def targets(sizes: dict[str | None, int], weights: dict[str | None, float], most: float) -> dict[str | None, float]:
    """Shares the total size among sources by weight. A share stops at ``most`` times the source's
    own size, and the excess is shared again by weight among the others."""
    shares, free, left = {}, {s for s, size in sizes.items() if size > 0}, float(sum(sizes.values()))
    while free:
        unit = left / sum(weights[s] for s in free)
        full = {s for s in free if unit * weights[s] >= most * sizes[s]}
        for s in full or free:
            shares[s] = float(most * sizes[s]) if full else unit * weights[s]
        left -= sum(shares[s] for s in full)
        free = free - full if full else set()
    return {s: shares.get(s, 0.0) for s in sizes}


def round_in_pairs(share: np.ndarray, size: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Shares between 0 and 1, moved to 0 or 1 but for one at most, with the sum of share * size
    unchanged. Each row keeps its share as its chance."""
    done, held = share.tolist(), -1
    for i, (p, a, u) in enumerate(zip(share.tolist(), size.tolist(), draws.tolist(), strict=True)):
        if not 0 < p < 1:
            continue
        if held < 0:
            held = i
            continue
        q, b = done[held], float(size[held])
        up, down = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)
        if u * (up + down) < down:  # this row gains, the held one loses
            done[i], done[held] = (1.0, q - up / b) if (1 - p) * a <= q * b else (p + up / a, 0.0)
        else:
            done[i], done[held] = (0.0, q + down / b) if p * a <= (1 - q) * b else (p - down / a, 1.0)
        if not 0 < done[held] < 1:
            held = i if 0 < done[i] < 1 else -1
    return np.array(done)


def _round_group(level: int):
    def settle(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_id", "_text", "size"])
        rng = np.random.default_rng(zlib.crc32(repr((level, *map(str, key))).encode()))
        return rows.assign(share=round_in_pairs(rows["share"].to_numpy(), rows["size"].to_numpy(), rng.random(len(rows))))

    return settle


def mix_sources(
    docs: DataFrame, size: Column, weight_of, most: int = 3, row_id: str = "doc_id", text: str = "text", source: str = "source"
) -> DataFrame:
    """Adds ``size``, ``source_size``, ``target`` (of the source, in the unit of size) and ``copies``: how
    often the mix takes the document, from 0 to ``most``.

    ``weight_of`` gives the weight of the source with a given place in code-point order, null last.
    Documents of size 0 (or null) are not taken. Rows equal in id, text and source count as one document
    and get the same copies. Columns of the same names are replaced. Reruns agree. An empty table gives an
    empty result. One row a source reaches Spark's driver.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.drop("source_size", "target", "copies").withColumns(
        {"size": F.coalesce(size, F.lit(0)).cast("long"), "_id": F.col(row_id).cast("string"), "_text": F.xxhash64(text), "_source": F.col(source)}
    )
    keys = ["_id", "_text", "_source"]
    totals = {r[0]: (r[1], r[2]) for r in rows.groupBy("_source").agg(F.sum("size"), F.count("*")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    goal = targets({s: totals[s][0] for s in names}, {s: weight_of(i) for i, s in enumerate(names)}, most)
    plan = spark.createDataFrame(
        [(s, totals[s][0], goal[s], -(-totals[s][1] // GROUP_ROWS)) for s in names],
        "_name string, source_size long, target double, _groups long",
    )
    same_source = F.col("_source").eqNullSafe(F.col("_name"))
    share = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    group = F.pmod(F.xxhash64("_id", "_text"), F.col("_groups"))
    level = (
        rows.groupBy(*keys).agg(F.sum("size").alias("size"))
        .join(F.broadcast(plan), same_source)
        .select(*keys, "size", F.floor(share).alias("whole"), (share - F.floor(share)).alias("share"), group.alias("group"))
    )
    fraction = (F.col("share") > 0) & (F.col("share") < 1)
    groups = max([-(-n // GROUP_ROWS) for _, n in totals.values()], default=1)
    settled, depth = [], 0
    while True:
        level = level.groupBy("_source", "group").applyInPandas(_round_group(depth), level.schema)
        if not depth:
            level = level.checkpoint()  # the only large level: later ones read what it leaves
        if groups == 1:
            break
        settled.append(level.where(~fraction))
        level = level.where(fraction).withColumn("group", F.floor(F.col("group") / FAN_IN))
        groups, depth = -(-groups // FAN_IN), depth + 1
    # The last fraction of a source goes to the nearer side.
    taken = level.withColumn("share", F.round("share"))
    for part in settled:
        taken = taken.unionByName(part)
    taken = taken.select(*[F.col(k).alias(f"{k}2") for k in keys], (F.col("whole") + F.col("share")).cast("int").alias("copies"))
    same = [F.col(k).eqNullSafe(F.col(f"{k}2")) for k in keys]
    added = ["size", "source_size", "target", "copies"]
    return rows.join(F.broadcast(plan), same_source).join(taken, same).select(*[c for c in docs.columns if c not in added], *added)


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """Each row as often as its ``copies`` say."""
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).drop("_copy")
