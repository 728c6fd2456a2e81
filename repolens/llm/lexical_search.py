"""Exact ranked search for words, by bit-sliced Bloom signatures.

Each document has a signature: a Bloom filter of its terms, and of the steps that their frequencies reach. For a group of
documents the signatures are turned into slices, one bitmap over the documents for each bit. A term is present at
most where all its slices have a bit, so sums of weighted slices bound every score from above. The documents with
the greatest bounds are scored first; every document whose bound reaches what they score is then scored
on its whole text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from repolens.llm.ranges import long_table
from repolens.llm.topk_search import select_best
from repolens.session import fresh_work_folder

#: Letters, digits and all characters beyond ASCII make terms; A-Z count as a-z and all else parts them.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Frequencies that a signature tells apart. A score grows little beyond the last.
STEPS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 16, 24, 40, 80])
#: Bits that an entry sets, and the least number of bits a signature has for each.
BITS, BITS_AN_ENTRY = 6, 12
#: Bytes of queries searched for at once; terms times documents looked at together.
QUERY_BYTES, CELLS = 1 << 18, 1 << 22


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TERM_BYTES).split()


def _places(words: np.ndarray, step: np.ndarray | int) -> np.ndarray:
    """Where an entry has its bits, before they are cut to a signature's width: one row for each word."""
    mixed = (words + np.uint64(1) + np.asarray(step, np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed[..., None] + np.arange(BITS, dtype=np.uint64) * ((mixed >> np.uint64(17)) | np.uint64(1))[..., None]


def signature(counts: Counter) -> bytes:
    """The Bloom filter of a document, about twice as wide as another when it has twice the entries."""
    words = np.fromiter(map(crc32, counts), np.uint64, len(counts))
    reached = np.searchsorted(STEPS, np.fromiter(counts.values(), np.int64, len(counts)), "right")
    first = np.cumsum(reached) - reached
    step = np.arange(reached.sum()) - np.repeat(first, reached)
    bits = np.zeros(1 << max(6, int(len(step) * BITS_AN_ENTRY - 1).bit_length()), bool)
    bits[_places(np.repeat(words, reached), step) & np.uint64(len(bits) - 1)] = True
    return np.packbits(bits).tobytes()


def index_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [terms(text.as_py()) for text in batch["text"]]
        signatures = [signature(Counter(x)) for x in found]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array([len(x) for x in found], pa.int64()), pa.array(signatures)], ["id", "n_terms", "signature"])


def document_frequency(wanted: set[bytes]):
    """Counts the documents that hold each wanted term; a task gives each term once."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(wanted.intersection(terms(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], ["term", "n"])

    return count


class Queries:
    """A block of queries with the weights of their terms and the corpus figures that scores need."""

    def __init__(self, items: dict[int, set[bytes]], frequency: dict[bytes, int], documents: int, length: int):
        self.ids, self.documents, self.length = list(items), documents, length
        self.weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in frequency.items()}
        known = {t: i for i, t in enumerate(self.weights)}
        self.words = np.fromiter(map(crc32, known), np.uint64, len(known))
        self.held = [[t for t in found if t in known] for found in items.values()]
        self.rows = [np.array([known[t] for t in found], int) for found in self.held]

    def norm(self, n_terms):
        return 50 + 50 * n_terms * self.documents // self.length

    def scores(self, text: bytes, wanted: list[int]) -> list[int]:
        """The exact scores of one text for some of the queries, by number."""
        found = terms(text)
        norm, counts = self.norm(len(found)), Counter(found)
        worth = lambda t: self.weights[t] * (1_000_000_000 * counts[t] // (1000 * counts[t] + 20 * norm))
        return [sum(worth(t) for t in self.held[q] if t in counts) for q in wanted]

    def bounds(self, n_terms: np.ndarray, signatures: np.ndarray) -> np.ndarray:
        """For each query and document a score that the document can't exceed. All signatures are of one width."""
        slices = np.packbits(np.unpackbits(signatures, axis=1).T, axis=1)
        at = _places(self.words[:, None], np.arange(len(STEPS))) & np.uint64(len(slices) - 1)
        present = np.bitwise_and.reduce(slices[at], axis=2)
        present = np.bitwise_and.accumulate(present, axis=1)
        reached = np.unpackbits(present, axis=2, count=len(n_terms)).sum(axis=1, dtype=np.uint8)
        # A frequency that reaches one step and not the next is below that. None exceeds the document's length.
        most = np.minimum(np.append([0], np.append(STEPS[1:] - 1, np.iinfo(np.int64).max))[:, None], n_terms)
        worth = 1_000_000_000 * most // (1000 * most + 20 * self.norm(n_terms))
        worth = worth[reached, np.arange(len(n_terms))] * np.array(list(self.weights.values()), np.int64)[:, None]
        return np.stack([worth[rows].sum(axis=0) for rows in self.rows])


def _bounded(queries: Queries, pick):
    """Passes groups of documents with their bounds to ``pick``, which gives (query, id, bound) arrays."""
    size = max(64, CELLS // (len(STEPS) * max(1, len(queries.words))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = {}
        for batch in batches:
            ids, n_terms = (batch[x].to_numpy() for x in ("id", "n_terms"))
            texts = batch["signature"].to_pylist()
            width = np.array([len(x) for x in texts])
            for own in (np.flatnonzero(width == w) for w in np.unique(width)):
                for rows in np.split(own, range(size, len(own), size)):
                    packed = np.frombuffer(b"".join(texts[i] for i in rows), np.uint8).reshape(len(rows), -1)
                    yield from pick(state, ids[rows], queries.bounds(n_terms[rows], packed))
        yield from pick(state, None, None)

    return search


def _pairs(query, ids, bounds) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (query, ids, bounds)], ["query", "id", "score"])


def _greatest(k: int):
    """Keeps the k greatest bounds of each query in a task."""
    def pick(state: dict, ids, bounds) -> Iterator[pa.RecordBatch]:
        if ids is None:
            yield from (_pairs(np.full(len(own[1]), q), own[1], own[0]) for q, own in state.items())
            return
        for q, row in enumerate(bounds):
            if q not in state or len(state[q][0]) < k or row.max() > state[q][0][-1]:
                known = state.get(q, (row[:0], ids[:0]))
                state[q] = select_best(np.concatenate([known[0], row]), np.concatenate([known[1], ids]), k)

    return pick


def _reaching(least: np.ndarray):
    """All documents whose bound is above 0 and reaches what a query asks for."""
    def pick(state: dict, ids, bounds) -> Iterator[pa.RecordBatch]:
        if ids is not None:
            query, at = np.nonzero(bounds >= np.maximum(least, 1)[:, None])
            yield _pairs(query, ids[at], bounds[query, at])

    return pick


def _rescore(queries: Queries):
    def rescore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch["queries"].to_pylist()
            scores = [queries.scores(text.as_py(), own) for text, own in zip(batch["text"], wanted, strict=True)]
            ids = np.repeat(batch["id"].to_numpy(), [len(own) for own in wanted])
            yield _pairs(list(chain(*wanted)), ids, list(chain(*scores)))

    return rescore


def _best(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int, row_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The k best documents of each item: item_id, ``rank`` (from 1), row_id and ``score``, an integer.

    A term weighs floor(1000 ln((2N + 2) / (2 df + 1))) for N documents that have terms and df that hold it. It adds its weight times
    (10^9 tf) div (1000 tf + 20 m) to a score, with m = 50 + (50 n N) div L for a document of n terms in a corpus of L. Only scores
    above 0 are listed, ties by ascending id. Ids are longs.

    Null texts have no terms. Documents without an id count in the statistics and are not listed; rows that share an id are
    ranked each for itself. Items that share an id are one query; items without terms find nothing.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(row_id).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    folder = fresh_work_folder(spark, "lexical-search")
    rows.mapInArrow(index_documents, "id long, n_terms long, signature binary").write.parquet(f"{folder}/index")
    index = spark.read.schema("id long, n_terms long, signature binary").parquet(f"{folder}/index")
    documents, length = index.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    index = index.where("id IS NOT NULL AND n_terms > 0")

    asked = items.select(F.col(item_id).cast("long").alias("id"), F.col(text).cast("binary").alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    blocks = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    found = spark.createDataFrame([], f"`{item_id}` long, rank int, `{row_id}` long, score long")
    for block in range(blocks if documents else 0):
        wanted: dict[int, set[bytes]] = {}
        for item in asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toLocalIterator():
            wanted.setdefault(item["id"], set()).update(terms(bytes(item["text"])))
        counted = rows.mapInArrow(document_frequency(set().union(*wanted.values())), "term binary, n long").groupBy("term").agg(F.sum("n")).collect()
        if not counted:
            continue
        queries = Queries(wanted, {bytes(t): n for t, n in counted}, documents, length)

        def pairs(pick, queries: Queries = queries) -> DataFrame:
            return index.mapInArrow(_bounded(queries, pick), "query long, id long, score long")

        def rescored(pairs: DataFrame, name: str, queries: Queries = queries) -> DataFrame:
            # Written first, so that Spark knows how few they are before it decides whether the texts must move.
            chosen = pairs.groupBy("id").agg(F.collect_set("query").alias("queries"))
            chosen.write.parquet(f"{folder}/{name}-{block}")
            chosen = spark.read.schema("id long, queries array<long>").parquet(f"{folder}/{name}-{block}")
            scored = rows.join(chosen, "id").select("id", "text", "queries").mapInArrow(_rescore(queries), "query long, id long, score long")
            return _best(scored.where("score > 0"), k)

        least = np.zeros(len(queries.ids), np.int64)
        for row in rescored(_best(pairs(_greatest(k)), k), "greatest").where(F.col("rank") == k).collect():
            least[row["query"]] = row["score"]
        item = F.get(long_table(queries.ids), F.col("query").cast("int"))
        found = found.unionByName(rescored(pairs(_reaching(least)), "reaching").select(item.alias(item_id), "rank", F.col("id").alias(row_id), "score"))
    return found
