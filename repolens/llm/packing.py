"""Packs documents into training sequences of a fixed length by conflict-constrained best fit.

Documents go from the longest to the shortest into the fullest sequence that still has room. Each open
sequence carries a bitmap of its sources and one of its duplicate clusters; where a bitmap
forbids the document, the search goes on to the sequence with the next more room.
"""

from __future__ import annotations

import re
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: UTF-8 bytes of text packed by one task at a time.
CHUNK_BYTES = 8 << 20


def split_words(text: str, most: int) -> list[tuple[str, int]]:
    """Consecutive pieces of at most ``most`` words, with their word counts. Joined they are the text."""
    starts = [m.start() for m in WORD.finditer(text)]
    cuts = [0, *starts[most::most], len(text)]
    return [(text[a:b], min(most, len(starts) - i * most)) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], length: int, per_source: int) -> list[int]:
    """The number of the sequence that each piece goes to. Sizes descend and are at most ``length``;
    sources and clusters are bits (0: no constraint). A sequence takes a cluster once and a source
    ``per_source`` times."""
    room: dict[int, list[int]] = {}  # open sequences by the words they have left
    roomy = 0  # bit r: some open sequence has r words left
    held: list[list[int]] = []  # of each sequence: clusters, then sources seen once, twice, ...
    placed = []
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        left, found = roomy >> size << size, -1
        while left and found < 0:
            space = (left & -left).bit_length() - 1
            found = next((i for i, b in enumerate(room[space]) if not (held[b][0] & cluster or held[b][-1] & source)), -1)
            left &= left - 1
        if found < 0:
            space, bin_ = length, len(held)
            held.append([0] * (per_source + 1))
        else:
            bin_ = room[space].pop(found)
            if not room[space]:
                roomy &= ~(1 << space)
        held[bin_][0] |= cluster
        for i in range(1, per_source + 1):
            if not held[bin_][i] & source:
                held[bin_][i] |= source
                break
        if space > size:
            room.setdefault(space - size, []).append(bin_)
            roomy |= 1 << (space - size)
        placed.append(bin_)
    return placed


def pack(docs: DataFrame, length: int = 2048, per_source: int = 2, row_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Packs whole texts into sequences of at most ``length`` words.

    Returns one row a piece: ``sequence`` (unique over the table), ``position`` in it (from 0), row_id, source,
    ``piece`` (from 0), ``n_words`` and ``text``. Texts of more than ``length`` words are cut before a word;
    a document's pieces joined in order are its text. No sequence holds two pieces of equal documents or
    more than ``per_source`` pieces of a source; documents without a source count as one source. Null
    texts and texts without words are left out.

    Chunks of some megabytes, dealt by a hash of the document, are packed apart from each other, which
    costs a few part-filled sequences a chunk.
    """
    rows = docs.select(
        F.col(row_id).alias("_id"), F.col(source).cast("string").alias("source"), F.col(text).alias("text"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("n_words"), F.xxhash64(text).alias("cluster"),
    ).where("n_words > 0")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = -(-size // CHUNK_BYTES) or 1

    def pack_chunk(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        pieces = []
        repeated = part["cluster"].duplicated(keep=False) | (part["n_words"] > length)
        bits, next_bit = {}, count()
        codes = pd.factorize(part["source"], use_na_sentinel=False)[0]
        for i, (whole, words, cluster, shared) in enumerate(zip(part["text"], part["n_words"], part["cluster"], repeated, strict=True)):
            if shared and cluster not in bits:
                bits[cluster] = 1 << next(next_bit)
            for n, (piece, size) in enumerate(split_words(whole, length) if words > length else [(whole, words)]):
                pieces.append((-size, cluster, i, n, piece, bits.get(cluster, 0)))
        pieces.sort(key=lambda p: p[:4])
        bins = best_fit([-p[0] for p in pieces], [1 << int(codes[p[2]]) for p in pieces], [p[5] for p in pieces], length, per_source)
        out = part[["_id", "source"]].iloc[[p[2] for p in pieces]].reset_index(drop=True)
        out = out.assign(sequence=[key[0] << 32 | b for b in bins], piece=[p[3] for p in pieces], n_words=[-p[0] for p in pieces], text=[p[4] for p in pieces])
        return out.assign(position=out.groupby("sequence").cumcount())[["sequence", "position", "_id", "source", "piece", "n_words", "text"]]

    kind = docs.schema[row_id].dataType.simpleString()
    packed = rows.withColumn("_chunk", F.pmod(F.xxhash64("_id", "cluster"), F.lit(chunks))).groupBy("_chunk").applyInPandas(
        pack_chunk, f"sequence long, position int, _id {kind}, source string, piece int, n_words int, text string"
    )
    return packed.withColumnRenamed("_id", row_id)
