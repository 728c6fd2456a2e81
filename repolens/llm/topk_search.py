"""Exact search for the vectors with the greatest inner product.

Vectors are rows of terms (components) with integer weights. For a block of candidates each term has
a posting list; a query adds its terms' weighted postings into a dense array of scores, from
which each task selects its best, and Spark merges the tasks' selections.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Queries sent to all tasks at once (with 64 terms 32 MB), and candidates scored at once.
QUERY_BLOCK, CANDIDATE_BLOCK = 65_536, 8192


def integer_weights(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null if the vector or one of its components is null or not finite."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def select_best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k greatest scores with their ids, ties to the smaller id."""
    if len(scores) > k:
        keep = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, ids = scores[keep], ids[keep]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _postings(weights: pa.ListArray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each term the rows that have it, and their weights."""
    lengths = np.diff(weights.offsets.to_numpy())
    values = weights.flatten().to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    terms = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    rows, terms, values = (x[values != 0] for x in (rows, terms, values))
    order = np.argsort(terms, kind="stable")
    found, starts = np.unique(terms[order], return_index=True)
    parts = zip(np.split(rows[order], starts[1:]), np.split(values[order], starts[1:]), strict=True)
    return dict(zip(found.tolist(), parts, strict=True)) if len(found) else {}


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best candidates of each query: query_id, rank (from 1), vec_id, score.

    Both tables have ``id`` (long) and ``weights`` (array of longs; missing terms count as 0). Candidates are
    all rows but those with the query's own id. Rows with a null id or null weights take no part. With fewer
    candidates than k a query gets them all. Rows that share a query id are one query, the one seen first.

    Queries go to the tasks in blocks of bounded size, so memory doesn't grow with their number; each block
    reads the candidates once.
    """
    spark = vectors.sparkSession
    usable = "id IS NOT NULL AND weights IS NOT NULL"
    vectors, queries = (x.select("id", "weights").where(usable) for x in (vectors, queries))
    blocks = max(1, -(-queries.count() * 5 // (QUERY_BLOCK * 4)))
    schema = "query_id long, vec_id long, score long"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).dropDuplicates(["id"]).toArrow()
        terms = [(x := np.array(w, dtype=np.int64), np.flatnonzero(x)) for w in rows["weights"].to_pylist()]
        sent = spark.sparkContext.broadcast((rows["id"].to_numpy(), [(t.tolist(), w[t].tolist()) for w, t in terms]))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            query_ids, query_terms = sent.value
            best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in query_ids]
            for batch in batches:
                for at in range(0, batch.num_rows, CANDIDATE_BLOCK):
                    part = batch.slice(at, CANDIDATE_BLOCK)
                    ids, postings = part["id"].to_numpy(), _postings(part["weights"])
                    scores = np.empty(len(ids), np.int64)
                    for q, (terms, weights) in enumerate(query_terms):
                        scores[:] = 0
                        for term, weight in zip(terms, weights, strict=True):
                            if term in postings:
                                rows, values = postings[term]
                                scores[rows] += weight * values
                        other = ids != query_ids[q]
                        new = select_best(scores[other], ids[other], k)
                        best[q] = select_best(*(np.concatenate(x) for x in zip(best[q], new, strict=True)), k)
            counts = [len(ids) for _, ids in best]
            if sum(counts):
                score, vec_id = (np.concatenate(x) for x in zip(*best, strict=True))
                columns = [np.repeat(query_ids, counts), vec_id, score]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["query_id", "vec_id", "score"])

        found = found.unionByName(vectors.mapInArrow(search, schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
