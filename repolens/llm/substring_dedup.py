"""Removes every passage that occurs earlier in the corpus, at the level of bytes.

Repeated strings are found by an index over the places where they can be. Each string of the least length has
an anchor: the smallest hash of the short strings in it. Occurrences of the same string have the same anchor,
so strings whose anchor is unique in the corpus are unique. The passages around the other anchors meet by
anchor, equal ones are counted once before that, and a Burrows-Wheeler transform of each few thousand
passages gives the strings they have in common.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from repolens.llm.repeats_index import repeated_strings

#: Bytes hashed for an anchor; bytes of a document looked at together.
ANCHOR, BLOCK = 24, 1 << 22
_BYTE = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each place on, from hashes of 8 and of 16 bytes."""
    def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        n = min(len(a), len(b))
        mixed = (a[:n] * _MIX + b[:n]) * _MIX
        return mixed ^ (mixed >> np.uint64(32))

    short = _BYTE[raw]
    for step in (1, 2, 4):
        short = pair(short, short[step:])
    return pair(pair(short, short[8:]), short[16:])


def anchors(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """The anchors of all strings of ``length`` bytes: hash, the first and last start of the strings that share it, and
    where it is."""
    out = []
    for at in range(0, len(text) - length + 1, BLOCK):
        hashes = _hashes(np.frombuffer(text, np.uint8)[at : at + BLOCK + length - 1])
        least = (hashes & ~np.uint64((1 << 23) - 1)) | np.arange(len(hashes), dtype=np.uint64)
        width, step = length - ANCHOR + 1, 1
        while step * 2 <= width:
            least, step = np.minimum(least[:-step], least[step:]), step * 2
        if step < width:
            least = np.minimum(least[: len(least) - (width - step)], least[width - step :])
        place = (least & np.uint64((1 << 23) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        out.append((hashes[place[first]].view(np.int64), first + at, np.append(first[1:], len(place)) - 1 + at, place[first] + at))
    if not out:
        return (np.empty(0, np.int64),) * 4
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ascending spans without overlap or contact."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return [(a, b) for a, b in merged]


def _find_anchors(length: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), 500):
                part = rows.iloc[at : at + 500]
                found = [anchors(t.encode(), length) for t in part["text"]]
                counts = [len(f[0]) for f in found]
                anchor, first, last, where = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pd.DataFrame({
                    "anchor": anchor, "id": np.repeat(part["id"].to_numpy(), counts), "version": np.repeat(part["version"].to_numpy(), counts),
                    "place": first << 16 | (last - first) << 8 | (where - first),
                })

    return find


def _cut_passages(length: int):
    """The passage around each repeated anchor. Of equal passages in a batch only the earliest goes on; the others
    are covered."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            first: dict[tuple[int, bytes, int], tuple[int, int, int]] = {}
            covered = defaultdict(list)
            for id_, version, text, hits in zip(rows["id"], rows["version"], rows["text"], rows["hits"], strict=True):
                raw = text.encode()
                for hit in hits:
                    start, more, at = hit["place"] >> 16, hit["place"] >> 8 & 255, hit["place"] & 255
                    key, here = (hit["anchor"], raw[start : start + more + length], at), (id_, version, start)
                    known = first.setdefault(key, here)
                    if known != here:
                        first[key] = min(known, here)
                        *document, start = max(known, here)
                        covered[tuple(document)].append((start, start + len(key[1])))
            kept = [(anchor, *place, len(passage), at, passage) for (anchor, passage, at), place in first.items()]
            # Covered spans go anywhere: their place stands for the anchor.
            gone = [(a, *document, a, b - a, 0, None) for document, spans in covered.items() for a, b in merge_spans(spans)]
            yield pd.DataFrame(kept + gone, columns=["anchor", "id", "version", "start", "size", "at", "passage"])

    return cut


def _may_share(rows: pd.DataFrame, side: int) -> np.ndarray:
    """Whether another passage with the same anchor has the same ``side`` bytes before it or after it. A string that two
    passages share reaches that far on one side at least."""
    found = np.zeros(len(rows), bool)
    for start in (-side, ANCHOR):
        beside = [p[at + start : at + start + side] if at + start >= 0 else b"" for p, at in zip(rows["passage"], rows["at"], strict=True)]
        keys = pd.DataFrame({"anchor": rows["anchor"].to_numpy(), "beside": beside})
        found |= keys.duplicated(keep=False).to_numpy() & (keys["beside"].str.len() == side).to_numpy()
    return found


def _cover_repeats(length: int):
    """Spans that later occurrences cover, from passages sorted by anchor. A batch ends with an anchor's last passage."""
    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.iloc[np.lexsort((rows["start"], rows["version"], rows["id"]))]
        later = rows.duplicated(["anchor", "passage"])
        spans = [rows.loc[later, ["id", "version", "start", "size"]]]
        rows = rows[~later]
        rows = rows[_may_share(rows, (length - ANCHOR) // 2)].reset_index(drop=True)
        if len(rows):
            string, passage, at = repeated_strings(rows["passage"].tolist(), length)
            found = rows.loc[passage, ["id", "version", "start"]].assign(string=string, size=length)
            found["start"] += at
            found = found.sort_values(["string", "id", "version", "start"])
            places = ["id", "version", "start"]
            earliest = found.groupby("string")[places].transform("first")
            found = found[(found[places] != earliest).any(axis=1)].drop_duplicates(places).sort_values(places)
            # Strings that start side by side make one span.
            run = ((found[["id", "version"]].diff() != 0).any(axis=1) | (found["start"].diff() != 1)).cumsum()
            runs = found.groupby(run).agg(id=("id", "first"), version=("version", "first"), start=("start", "first"), size=("start", "count"))
            spans.append(runs.assign(size=runs["size"] + length - 1))
        return pd.concat(spans)

    def cover(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for rows in batches:
            whole = rows["passage"].isna()
            yield rows.loc[whole, ["id", "version", "start", "size"]]
            rows = rows[~whole]
            if not len(rows):
                continue
            last = rows["anchor"] == rows["anchor"].iloc[-1]
            if not last.all():
                yield settle(pd.concat([*waiting, rows[~last]]))
                waiting = []
            waiting.append(rows[last])
        if waiting:
            yield settle(pd.concat(waiting))

    return cover


def drop_repeated_strings(docs: DataFrame, length: int = 100, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row a document: row_id, ``n_bytes``, ``removed`` (array of spans start, end of UTF-8 bytes) and ``kept``, the
    other bytes joined.

    Removes each byte covered by a string of ``length`` bytes (at most 256) that also starts earlier: in a document with a
    smaller id, or further up in the same one. Strings are judged on the input, overlaps count, and none crosses
    documents. A null text counts as empty. A null id comes first. Rows equal in id and text are one document;
    rows with the same id and other texts follow each other by a short hash of their text.
    """
    # Neither key is ever null, so that both joins below read the texts from the same shuffle.
    rows = docs.select(
        F.coalesce(F.col(row_id), F.lit(-(1 << 63))).cast("long").alias("id"), F.coalesce(F.pmod(F.xxhash64(text), F.lit(4096)), F.lit(0)).alias("version"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    place = "id long, version long"
    found = rows.mapInPandas(_find_anchors(length), f"anchor long, {place}, place long")
    counted = found.withColumn("n", F.count("*").over(Window.partitionBy("anchor")))
    hits = counted.where("n > 1").groupBy("id", "version").agg(F.collect_list(F.struct("anchor", "place")).alias("hits"))
    passages = rows.join(hits, ["id", "version"]).mapInPandas(
        _cut_passages(length), f"anchor long, {place}, start long, size long, at int, passage binary"
    )
    covers = passages.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_cover_repeats(length), f"{place}, start long, size long")
    spans = covers.groupBy("id", "version").agg(F.collect_list(F.struct("start", "size")).alias("spans"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            removed, kept = [], []
            for text_, spans_ in zip(part["text"], part["spans"], strict=True):
                raw = text_.encode()
                gone = merge_spans([(s["start"], s["start"] + s["size"]) for s in spans_]) if spans_ is not None else []
                removed.append([{"start": a, "end": b} for a, b in gone])
                edges = [0, *(x for span in gone for x in span), len(raw)]
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield part[["id"]].assign(n_bytes=part["text"].str.encode("utf-8").str.len(), removed=removed, kept=kept)

    done = rows.join(spans, ["id", "version"], "left").mapInPandas(
        remove, "id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    )
    return done.select(F.when(F.col("id") != -(1 << 63), F.col("id")).alias(row_id), "n_bytes", "removed", "kept")
