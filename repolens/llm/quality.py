"""Scores document quality by the votes of the nearest labelled documents.

Texts become counts of neighbouring byte pairs, which show language, case, punctuation and
noise alike, and of words said twice in a row. A truncated singular value decomposition of labelled texts gives a latent space; the
labelled vectors are sent to every task, which computes the cosine of each document with all
of them in blocks. The nearest ones vote for their label with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents the model holds at most, terms, latent dimensions, voters, and documents scored at once.
LABELLED, TERMS, DIMENSIONS, VOTERS, BLOCK = 4096, 2048, 48, 15, 512
#: The last term counts words that repeat the one before; so many times as much as a byte pair.
REPEAT_WEIGHT = 2

_TERM_OF = ((np.arange(1 << 16, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(53)).astype(np.int64)


class Model(NamedTuple):
    rarity: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def term_counts(texts: list[str | None]) -> np.ndarray:
    """For each text how often each hashed pair of neighbouring bytes and a repeated word occur in it, as
    shares of the text, dampened by a square root."""
    out = np.zeros((len(texts), TERMS + 1), np.float32)
    for i, text in enumerate(texts):
        raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        if len(raw) > 1:
            pairs = raw[:-1].astype(np.uint16) << np.uint16(8) | raw[1:]
            out[i, :TERMS] = np.sqrt(np.bincount(_TERM_OF[pairs], minlength=TERMS) / len(pairs))
            words = text.split()
            again = sum(map(eq, words, words[1:]))
            out[i, TERMS] = REPEAT_WEIGHT * np.sqrt(again / max(1, len(words)))
    return out


def _units(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The parts of a model as bytes, from all labelled term counts; nothing without any."""
    parts = [x for x in batches if len(x)]
    if parts:
        rows = pd.concat(parts).sort_values(["id", "terms"])
        counts = np.frombuffer(b"".join(rows["terms"]), np.float32).reshape(-1, TERMS + 1)
        rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        terms = counts * rarity
        _, axes = np.linalg.eigh(terms.T @ terms)
        basis = axes[:, ::-1][:, :DIMENSIONS].astype(np.float32)
        model = Model(rarity, basis, _units(terms @ basis), rows["label"].to_numpy(np.float32))
        yield pd.DataFrame({name: [part.tobytes()] for name, part in model._asdict().items()})


def fit(docs: DataFrame, labels: DataFrame, usable: Column, row_id: str = "doc_id", text: str = "text", label: str = "quality") -> Model:
    """Learns from at most ``LABELLED`` labelled documents, those with the smallest hash of their id among
    rows of ``labels`` that are ``usable`` and have a label. Without any, all scores are 0.5."""
    chosen = labels.where(usable & F.col(label).isNotNull() & F.col(row_id).isNotNull()).select(row_id, F.col(label).cast("double").alias("_label"))
    chosen = chosen.dropDuplicates([row_id]).orderBy(F.xxhash64(row_id), row_id).limit(LABELLED)

    def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"id": rows["id"], "label": rows["_label"], "terms": [x.tobytes() for x in term_counts(rows["_text"].tolist())]})

    texts = docs.select(row_id, F.col(text).alias("_text")).join(F.broadcast(chosen), row_id).select(F.col(row_id).cast("string").alias("id"), "_label", "_text")
    rows = texts.mapInPandas(count_terms, "id string, label double, terms binary").repartition(1)
    # One task learns from these few rows, so the driver holds only the short vectors.
    learned = rows.mapInPandas(_learn, "rarity binary, basis binary, vectors binary, labels binary").first()
    rarity, basis, vectors, known = (np.frombuffer(x, np.float32) for x in learned or [b""] * 4)
    return Model(rarity, basis.reshape(-1, DIMENSIONS), vectors.reshape(-1, DIMENSIONS), known)


def vote(model: Model, texts: list[str | None]) -> np.ndarray:
    """The share of label 1 among the nearest labelled vectors, each weighted by its cosine. Texts
    without two bytes get the share of all labelled documents."""
    usual = float(model.labels.mean()) if len(model.labels) else 0.5
    scores = np.full(len(texts), usual)
    k = min(VOTERS, len(model.labels))
    for at in range(0, len(texts) if k else 0, BLOCK):
        vectors = _units(term_counts(texts[at : at + BLOCK]) * model.rarity @ model.basis)
        cosines = vectors @ model.vectors.T
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(cosines, near, axis=1), 0).astype(np.float64)
        total = weights.sum(axis=1)
        votes = (weights * model.labels[near]).sum(axis=1)
        scores[at : at + BLOCK] = np.where(total > 0, votes / np.maximum(total, 1e-9), usual)
    return np.clip(scores, 0, 1)


def score(docs: DataFrame, model: Model, text: str = "text", name: str = "score") -> DataFrame:
    """Adds the chance, from 0 to 1, that a document has label 1; only its text counts. A column of the same
    name is replaced. A null text counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def votes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(vote(sent.value, texts.tolist()))

    return docs.withColumn(name, votes(F.col(text)))
